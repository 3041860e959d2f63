"""Shared test helpers for building small inputs and comparing tables."""

import os
from collections.abc import Callable, Hashable, Iterable, Iterator, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from datetime import date, datetime, timedelta
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from barcast.queries import plain_sql
from barcast.schema import BAR_DDL, MEASURES
from barcast.sources.tables import SCHEMAS

FIRST_DAY = date(2024, 1, 1)
NOON = datetime(2024, 6, 1, 12)
CSV_HEADER = "trade_date,open,high,low,close,pre_close,vol,amount"


def get_sample_tables_path(scale_factor: str) -> str:
    """Return the directory containing the sample tables for a scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)


def run_concurrently(
    job: Callable, cases: Iterable[Hashable]
) -> Iterator[dict[Hashable, Future]]:
    """Submit one job per case and yield the futures keyed by case, for use in a fixture.

    Jobs run concurrently because a single job on small data leaves most cores idle.
    """
    with ThreadPoolExecutor(4) as pool:
        yield {case: pool.submit(job, case) for case in cases}
        pool.shutdown(cancel_futures=True)


def day(offset: int) -> date:
    """Return the date ``offset`` days after Monday, 1 January 2024."""
    return FIRST_DAY + timedelta(days=offset)


def make_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame; ``schema`` is an input table name or a DDL string."""
    return spark.createDataFrame(
        spark.sparkContext.parallelize(list(rows), 2), SCHEMAS.get(schema, schema)
    )


def make_bars_from_closes(
    spark: SparkSession, closes: Sequence[float | None]
) -> DataFrame:
    """Create consecutive normalized daily bars for symbol A, with all measures set to the close."""
    float_closes = [None if close is None else float(close) for close in closes]
    return make_dataframe(
        spark, [("A", day(i), *[x] * 7) for i, x in enumerate(float_closes)], BAR_DDL
    )


def make_raw_bar(
    bar_id: int, symbol: str, raw_date: str | None, fetched_at=NOON, **measures
) -> tuple:
    """Build a ``daily_bars`` row; unspecified measures default to 10."""
    return (
        bar_id,
        symbol,
        raw_date,
        *(measures.get(name, 10.0) for name in MEASURES),
        fetched_at,
    )


def generate_random_walk(
    symbol: str, n_bars: int, seed: int, first_id: int = 0
) -> list[tuple]:
    """Generate valid synthetic ``daily_bars`` rows that follow a random walk on consecutive days."""
    rng = np.random.default_rng(seed)
    rows, pre_close = [], 20.0
    for i in range(n_bars):
        close, open_price = (pre_close * (1 + rng.normal(0, [0.02, 0.005]))).tolist()
        high = max(close, open_price) * rng.uniform(1, 1.02)
        low = min(close, open_price) * rng.uniform(0.98, 1)
        volume = rng.uniform(1e4, 9e4)
        measures = (open_price, high, low, close, pre_close, volume, volume * close)
        rows.append((first_id + i, symbol, f"{day(i):%Y%m%d}", *measures, NOON))
        pre_close = close
    return rows


def column(df: DataFrame, col_name: str, order_by: str = "trade_date") -> list:
    """Collect the values of one column, sorted by ``order_by``."""
    return [
        row[col_name] for row in sorted(df.collect(), key=lambda row: row[order_by])
    ]


def collect_sorted_tuples(df: DataFrame, *col_names: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, with nulls last."""
    rows = map(tuple, df.select(*(col_names or ["*"])).collect())
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])


def run_sql_query(query_name: str, tables_path: str) -> pa.Table:
    """Run a query's SQL statement in DuckDB against the Parquet tables in ``tables_path``."""
    with duckdb.connect(config={"threads": 2}) as connection:
        for table_name in SCHEMAS:
            path = Path(tables_path, f"{table_name}.parquet")
            if path.exists():
                file_pattern = path / "*.parquet" if path.is_dir() else path
                connection.read_parquet(str(file_pattern)).create_view(table_name)
        return connection.sql(plain_sql.build_statement(query_name)).to_arrow_table()


def assert_same_rows(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table,
    tolerance: float = 1e-9,
) -> None:
    """Assert that column names, types and rows match, ignoring row order.

    Floating-point values are compared within ``tolerance``.
    """
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    fields_floats_last = sorted(
        actual.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sort_keys = [(field.name, "ascending") for field in fields_floats_last]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        assert (
            actual[name].is_null().equals(expected[name].is_null())
        ), f"nulls differ in {name}"
    pd.testing.assert_frame_equal(
        actual.to_pandas(), expected.to_pandas(), rtol=tolerance, atol=tolerance
    )
