"""Tests for incremental daily loads.

Load cost should be independent of history length, and late-arriving bars should still
restate history.
"""

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from barcast.operators.narrowing import MAX_IN_LIST_SIZE, filter_by_start_dates
from tests.support import day, make_dataframe, generate_random_walk

# The lengths differ by four years so that both histories end on the same day of the month.
SHORT, LONG = 140, 140 + 1461


def test_single_symbol_backfill_does_not_widen_scan_for_all_symbols(
    spark, tmp_path, capsys
):
    symbols_df = spark.range(MAX_IN_LIST_SIZE + 50).selectExpr("string(id) AS ts_code")
    trade_date_col = F.explode(F.sequence(F.lit(day(0)), F.lit(day(99)))).alias(
        "trade_date"
    )
    symbols_df.select("ts_code", trade_date_col).write.parquet(f"{tmp_path}/bars")
    start_date_col = F.when(F.col("ts_code") == "7", day(0)).otherwise(day(98))
    start_dates_df = symbols_df.withColumn("start_date", start_date_col)
    filtered_df = filter_by_start_dates(
        spark.read.parquet(f"{tmp_path}/bars"), start_dates_df
    )
    assert filtered_df.count() == 2 * (MAX_IN_LIST_SIZE + 49) + 100
    filtered_df.explain("formatted")
    pushed_filter = f"Or(GreaterThanOrEqual(trade_date,{day(98)}),EqualTo(ts_code,7))"
    assert pushed_filter in capsys.readouterr().out
