"""Tests for missing days, trading halts and anomalies against hand-computed results."""

from barcast.operators.quality import flag_anomalies
from tests.support import (
    make_bars_from_closes,
    day,
    make_dataframe,
    collect_sorted_tuples,
)

BARS = "ts_code string, trade_date date, close double, vol double"


def test_flags_any_price_change_after_twenty_zero_returns_as_outlier(spark):
    assert flag_anomalies(make_bars_from_closes(spark, [10] * 20 + [10.01])).isEmpty()
    anomalies_df = flag_anomalies(make_bars_from_closes(spark, [10] * 21 + [10.01]))
    assert collect_sorted_tuples(
        anomalies_df, "trade_date", "is_outlier", "non_positive"
    ) == [(day(21), True, False)]
