"""Tests for technical indicators (against hand-computed values) and feature table invariants."""

import pytest
from pyspark.sql import functions as F
from pytest import approx

from barcast.operators import features
from barcast.operators.cleaning import normalize_bars
from barcast.operators.design import as_extra_features, complete_rows, design_matrix
from barcast.operators.features import FEATURES, TARGETS, with_features
from barcast.operators.smoothing import with_macd
from barcast.queries import inputs
from barcast.schema import BAR_DDL, BAR_KEY
from tests.support import (
    make_bars_from_closes,
    column,
    day,
    make_dataframe,
    generate_random_walk,
    collect_sorted_tuples,
)


def test_spreads_use_correct_signs_and_denominators(spark):
    prices = [(10.0, 12.0, 9.0, 11.0), (0.0, 1.0, 1.0, 2.0), (1e-300, 1.0, 1.0, 1e300)]
    rows = [("A", day(i), *bar, 1.0, 1.0, 1.0) for i, bar in enumerate(prices)]
    spreads_df = features.with_spreads(make_dataframe(spark, rows, BAR_DDL))
    assert column(spreads_df, "intraday_return") == approx([1 / 10, None, None])
    assert column(spreads_df, "high_low_spread") == approx([3 / 11, 0, 0])
    assert column(spreads_df, "open_close_spread") == approx([-1 / 11, -1, -1])


def test_raw_and_filled_returns_with_null_close(spark):
    returns_df = features.with_filled_returns(
        features.with_returns(make_bars_from_closes(spark, [10, None, 12, 15]))
    )
    assert column(returns_df, "return_1") == [None, None, None, 0.25]
    assert column(returns_df, "return_1_filled") == approx([None, 0, 0.2, 0.25])


def test_rolling_mean_requires_full_window(spark):
    returns_df = features.with_returns(
        make_bars_from_closes(spark, [1, 2, 3, None, 5, 6, 7])
    )
    rolling_df = features.with_rolling_statistics(returns_df, sizes=[3])
    assert column(rolling_df, "ma_3") == [None, None, 2, None, None, None, 6]


def test_ema_starts_at_first_non_null_value_and_decays_weights_across_gaps(spark):
    assert column(
        with_macd(make_bars_from_closes(spark, [10, 12, 11, 15]), fast=3), "ema_3"
    ) == [10, 11, 11, 13]
    gaps_df = with_macd(make_bars_from_closes(spark, [None, 10, None, 12, 13]), fast=9)
    assert column(gaps_df, "ema_9") == approx([None, 10, 10, 10.476190, 10.980952])


def test_constant_close_has_zero_momentum_and_volatility(spark):
    last_row = (
        with_features(make_bars_from_closes(spark, [0.1] * 30))
        .filter("target_date IS NULL")
        .first()
    )
    assert {
        last_row[name] for name in (*features.MACD, "volatility_20", "bb_width_20")
    } == {0}
    assert last_row.bb_lower_20 == last_row.bb_mid_20 == last_row.bb_upper_20
    assert last_row.rsi_14 is None


def test_rsi_is_null_without_losses_and_zero_without_gains(spark):
    rising_df = features.with_rsi(
        make_bars_from_closes(spark, [10, 11, 10, 12, 13, 14]), size=3
    )
    falling_df = features.with_rsi(make_bars_from_closes(spark, [4, 3, 2, 1]), size=3)
    assert column(rising_df, "rsi_3") == [None, None, None, 75, 75, None]
    assert column(falling_df, "rsi_3") == [None, None, None, 0]


def test_bollinger_bands_are_two_sample_stddevs_from_mean(spark):
    bands_df = features.with_bands(
        make_bars_from_closes(spark, [1, 2, 3]), size=3
    ).dropna()
    assert collect_sorted_tuples(
        bands_df, "bb_mid_3", "bb_upper_3", "bb_lower_3", "bb_width_3"
    ) == [(2, 4, 0, 2)]


def test_derived_pre_close_does_not_skip_nulls(spark):
    derived_df = features.with_derived_pre_close(
        make_bars_from_closes(spark, [10, None, 12])
    )
    assert column(derived_df, "derived_pre_close") == [10, 10, None]


def test_returns_compound_from_base_value(spark):
    bars_df = make_bars_from_closes(spark, [1.1, 0.5, None, -3, 2]).withColumn(
        "pre_close", F.lit(1.0)
    )
    compounded_df = features.with_compounded_value(bars_df)
    assert column(compounded_df, "compounded") == approx([22, 11, 11, 11, 22])


def test_complete_rows_drops_warmup_and_last_bar_of_clean_history(spark):
    bars_df = normalize_bars(
        make_dataframe(spark, generate_random_walk("A", 60, seed=1), "daily_bars")
    )
    complete_df = complete_rows(with_features(bars_df))
    assert collect_sorted_tuples(complete_df, "row_idx", "trade_date") == [
        (i, day(20 + i)) for i in range(39)
    ]


def test_complete_rows_matches_dropna_on_features_and_targets(spark, odd_tables):
    features_df = inputs.features(spark, odd_tables)
    expected_df = features_df.dropna(subset=[*FEATURES, *TARGETS])
    assert collect_sorted_tuples(
        complete_rows(features_df), *BAR_KEY
    ) == collect_sorted_tuples(expected_df, *BAR_KEY)


def test_features_have_no_lookahead_or_cross_symbol_leakage(spark, odd_tables):
    bars_df = inputs.bars(spark, odd_tables)
    predicate = "ts_code = 'DIRTY.X' AND trade_date < '2024-04-15'"
    expected_df = with_features(bars_df).filter(predicate)
    actual_df = with_features(bars_df.filter(predicate).repartition(5))
    assert collect_sorted_tuples(
        actual_df, *BAR_KEY, *FEATURES
    ) == collect_sorted_tuples(expected_df, *BAR_KEY, *FEATURES)


def test_feature_vector_order_matches_feature_names(spark, odd_tables):
    matrix_df = design_matrix(inputs.features_with_index(spark, odd_tables))
    rows = matrix_df.filter("row_idx = 0").collect()
    assert {row.n_features for row in rows} == {43, 44}
    for row in rows:
        assert row.features == [row[name] for name in row.feature_names]
        assert row.label == row.target_next_close


def test_design_matrix_drops_rows_with_null_extra_feature(spark):
    bars_df = normalize_bars(
        make_dataframe(spark, generate_random_walk("A", 24, seed=1), "daily_bars")
    )
    with_rate_df = bars_df.selectExpr("*", "nullif(bar_id, 21) AS rate")
    matrix_df = design_matrix(with_features(as_extra_features(with_rate_df, ["rate"])))
    assert [vector[43] for vector in column(matrix_df, "features")] == [20, 22]
