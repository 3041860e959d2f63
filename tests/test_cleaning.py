"""Tests for normalizing stored bars. The invalid rows are synthetic."""

import math
from datetime import datetime

import pytest
from pyspark.errors import PySparkException

from barcast.operators.cleaning import bad_date_rows, normalize_bars
from barcast.schema import MEASURES
from barcast.sources.tables import with_utc_timestamps
from tests.support import day, make_dataframe, make_raw_bar, collect_sorted_tuples


@pytest.fixture
def raw(spark):
    rows = [
        make_raw_bar(3, "A", "20240102", close=3.0),
        make_raw_bar(2, "A", "2024-01-02", close=math.nan, vol=0.0),
        make_raw_bar(1, "a", "20240102", close=-1.0),
        make_raw_bar(0, "A", "20241340"),
    ]
    return make_dataframe(spark, rows, "daily_bars")


def test_deduplication_keeps_entire_lowest_id_row_including_nulls(raw):
    assert collect_sorted_tuples(
        normalize_bars(raw), "ts_code", "trade_date", "bar_id", "close", "vol"
    ) == [
        ("A", day(1), 2, None, 0.0),
        ("a", day(1), 1, -1.0, 10.0),
    ]


def test_normalize_bars_is_idempotent(raw):
    assert collect_sorted_tuples(
        normalize_bars(normalize_bars(raw))
    ) == collect_sorted_tuples(normalize_bars(raw))


def test_invalid_dates_are_quarantined_unchanged(raw):
    assert collect_sorted_tuples(bad_date_rows(raw), "trade_date", "reason") == [
        ("20241340", "bad_date")
    ]


def test_strict_mode_error_includes_invalid_date(raw):
    with pytest.raises(PySparkException, match="Invalid trade_date '20241340'"):
        normalize_bars(raw, strict=True).collect()
    assert normalize_bars(raw.filter("bar_id > 0"), strict=True).count() == 2


def test_error_lists_all_missing_columns(raw):
    with pytest.raises(ValueError, match="ts_code, vol, amount"):
        normalize_bars(raw.drop("vol", "amount", "ts_code"))


def test_string_input_without_ids_is_deduplicated_by_parsed_values(spark):
    string_columns_ddl = ", ".join(f"{name} string" for name in MEASURES[:-1])
    schema = (
        f"ts_code string, trade_date int, {string_columns_ddl}, amount int, `a.b` int"
    )
    rows = [
        ("A", 20240102, open_price, *["1"] * 5, 5, 7)
        for open_price in ("n/a", "9", " 8 ")
    ]
    bars_df = normalize_bars(make_dataframe(spark, rows, schema), sequence=None)
    assert collect_sorted_tuples(bars_df, "trade_date", "open", "amount", "`a.b`") == [
        (day(1), 8.0, 5.0, 7)
    ]


def test_timezone_aware_timestamps_are_converted_to_utc(spark):
    tz_aware_df = spark.sql(
        "SELECT TIMESTAMP '2026-02-28 23:59:59.999999Z' AS fetched_at"
    )
    assert collect_sorted_tuples(with_utc_timestamps(tz_aware_df)) == [
        (datetime(2026, 2, 28, 23, 59, 59, 999999),)
    ]
