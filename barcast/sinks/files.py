"""Parquet, CSV and JSON writers. Each overwrites existing output and reads the result back."""

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from barcast.storage import Storage, escape_glob

# Use standard quoting and disable trimming, since trailing whitespace in a symbol is significant.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Snappy, the default codec, compresses doubles poorly.
PARQUET_OPTIONS = {"compression": "zstd"}

# Prefixes of the files and directories left by a completed or interrupted Spark write.
_SPARK_OUTPUT_PREFIXES = (
    "part-",
    ".part-",
    "file=",
    "_SUCCESS",
    "._SUCCESS",
    "_temporary",
    "__magic",
    ".spark-staging",
)


def write_table(rows: DataFrame, path: str, **options: str | int | bool) -> DataFrame:
    """Write ``rows`` as Parquet and read the result back, truncating the lineage."""
    get_overwrite_writer(rows, path).options(**PARQUET_OPTIONS | options).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(escape_glob(path))


def write_json(rows: DataFrame, path: str) -> DataFrame:
    """Write UTF-8 JSON Lines, including null fields."""
    get_overwrite_writer(rows, path).json(
        path, encoding="UTF-8", ignoreNullFields=False
    )
    return rows.sparkSession.read.schema(rows.schema).json(
        escape_glob(path), mode="FAILFAST"
    )


def write_csv(rows: DataFrame, path: str) -> DataFrame:
    """Write CSV with a header, ISO dates, full numeric precision and empty fields for nulls."""
    get_overwrite_writer(rows, path).csv(path, **CSV_OPTIONS)
    return read_csv(rows.sparkSession, path, rows.schema)


def read_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read CSV output using ``schema``, failing if the header does not match it."""
    reader = spark.read.schema(schema).options(**CSV_OPTIONS)
    df = reader.csv(
        escape_glob(path), multiLine=True, enforceSchema=False, mode="FAILFAST"
    )
    # CSV does not distinguish empty strings from nulls, and a symbol is never null.
    return df.fillna({"ts_code": ""}) if "ts_code" in df.columns else df


def get_overwrite_writer(rows: DataFrame, path: str) -> DataFrameWriter:
    """Return an overwrite-mode writer, raising if ``path`` is a directory of unrelated files."""
    storage = Storage(rows.sparkSession, path)
    if not storage.exists(f"{path}/_SUCCESS"):
        for entry in storage.glob(f"{escape_glob(path)}/*"):
            if not entry.name.startswith(_SPARK_OUTPUT_PREFIXES):
                raise ValueError(
                    f"Writing {path} would delete the unrelated {entry.path}"
                )
    return rows.write.mode("overwrite")
