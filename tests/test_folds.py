"""Tests for per-symbol and market-calendar walk-forward folds."""

import pytest
from pyspark.sql import functions as F

from barcast.operators.folds import (
    WalkForward,
    assign_folds,
    assign_last_fold,
    assign_market_folds,
    market_folds,
)
from tests.support import column, day, make_dataframe, collect_sorted_tuples

SMALL_WALK_FORWARD = WalkForward(max_folds=None, first_train_rows=3, test_rows=2)


def make_numbered_rows(spark, **day_offsets_by_symbol):
    rows = [
        (symbol, i, day(trade_offset), day(target_offset))
        for symbol, offsets in day_offsets_by_symbol.items()
        for i, (trade_offset, target_offset) in enumerate(zip(offsets, offsets[1:]))
    ]
    return make_dataframe(
        spark, rows, "ts_code string, row_idx bigint, trade_date date, target_date date"
    )


def test_fold_requires_a_row_after_its_test_window(spark):
    expected = {0: 0, 315: 0, 316: 1, 378: 1, 379: 2, 567: 4, 568: 5, 1955: 5}
    row_counts_df = make_dataframe(spark, [(n,) for n in expected], "n bigint")
    assert (
        dict(row_counts_df.select("n", WalkForward().fold_count(F.col("n"))).collect())
        == expected
    )


def test_assign_folds_respects_walk_forward_config(spark):
    folds_df = assign_folds(
        make_numbered_rows(spark, A=range(9), SHORT=range(6)), folds=SMALL_WALK_FORWARD
    )
    assert collect_sorted_tuples(folds_df, "ts_code", "fold", "row_idx", "role") == [
        ("A", fold, i, "train" if i < test_start else "test")
        for fold, test_start in ((1, 3), (2, 5))
        for i in range(test_start + 2)
    ]


def test_last_fold_is_assigned_per_symbol(spark):
    last_fold_df = assign_last_fold(
        make_numbered_rows(spark, A=range(9), B=range(7)), folds=SMALL_WALK_FORWARD
    )
    assert set(collect_sorted_tuples(last_fold_df, "ts_code", "fold")) == {
        ("A", 2),
        ("B", 1),
    }


def test_settings_must_be_positive():
    with pytest.raises(ValueError, match="positive"):
        WalkForward(test_rows=0)


def test_market_folds_match_per_symbol_folds_for_single_symbol(spark):
    df = make_numbered_rows(spark, A=[0, 1, 4, 5, 9, 10, 11, 20, 21])
    market_folds_df = assign_market_folds(df, market_folds(df, SMALL_WALK_FORWARD))
    col_names = ("fold", "trade_date", "role")
    assert collect_sorted_tuples(market_folds_df, *col_names) == collect_sorted_tuples(
        assign_folds(df, folds=SMALL_WALK_FORWARD), *col_names
    )


def test_purges_training_rows_with_target_date_after_test_start(spark):
    df = make_numbered_rows(spark, A=range(7), HALTED=[0, 1, 4, 5])
    halted_df = assign_market_folds(df, market_folds(df, SMALL_WALK_FORWARD)).filter(
        "ts_code = 'HALTED'"
    )
    assert column(halted_df, "role") == ["train", "purged", "test"]
