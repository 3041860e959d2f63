"""Schemas and batch and streaming readers for the input tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barcast.schema import MEASURES, double_columns_ddl
from barcast.storage import escape_glob

# Process a backlog in micro-batches of this size to limit the work lost on interruption.
BATCH_BYTES = 256 * 2**30

# By default Spark ignores files over a week older than the newest one, which can skip backfills.
_MAX_FILE_AGE = "3650000d"

_RAW_BAR_DDL = (
    f"bar_id bigint, ts_code string, trade_date string, {double_columns_ddl(MEASURES)}, "
    "fetched_at timestamp_ntz"
)

SCHEMAS = {
    "daily_bars": _RAW_BAR_DDL,
    "index_bars": _RAW_BAR_DDL,
    "watchlist": "ts_code string, start_date string, end_date string, index_code string",
    "api_responses": (
        "response_id bigint, api_name string, ts_code string, start_date string, "
        "end_date string, fetched_at timestamp_ntz, http_status int, body string"
    ),
    "csv_files": "file_id bigint, ts_code string, received_at timestamp_ntz, csv_text string",
    "saved_forecasts": (
        "run_id bigint, ts_code string, fold int, trade_date date, actual_next_close double, "
        "pred_rf double, pred_naive double, pred_linear double, saved_at timestamp_ntz"
    ),
    "trade_calendar": "cal_date date, is_open boolean",
}
REJECTED_BAR_DDL = f"{_RAW_BAR_DDL}, reason string"


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet file or directory, converting timestamps to ``timestamp_ntz`` in UTC."""
    return with_utc_timestamps(spark.read.parquet(path))


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read ``<base_dir>/<name>.parquet``, which may be a single file or a directory."""
    return read_parquet(spark, f"{escape_glob(base_dir)}/{name}.parquet")


def stream_table(
    spark: SparkSession, base_dir: str, name: str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Stream a table in micro-batches of whole files totaling about ``batch_bytes``.

    The braces make the path a glob, which lets the file source accept a single file too.
    """
    reader = spark.readStream.options(
        maxBytesPerTrigger=batch_bytes, maxFileAge=_MAX_FILE_AGE
    )
    return reader.schema(SCHEMAS[name]).parquet(
        f"{escape_glob(base_dir)}/{{{name}.parquet}}"
    )


def with_utc_timestamps(df: DataFrame) -> DataFrame:
    """Convert timestamps to UTC ``timestamp_ntz`` so the session time zone has no effect."""
    ltz_cols = [name for name, data_type in df.dtypes if data_type == "timestamp"]
    if not ltz_cols:
        return df
    epoch = F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    microsecond = F.expr("INTERVAL '0.000001' SECOND")
    return df.withColumns(
        {name: epoch + F.unix_micros(name) * microsecond for name in ltz_cols}
    )
