"""Data quality checks: anomalous bars, dropped rows per symbol and feed health."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barcast.functions.indicators import rolling, timeline
from barcast.operators.calendar import fill_days
from barcast.operators.cleaning import deduplicate_by_key, cast_bars
from barcast.operators.design import is_complete
from barcast.operators.features import with_returns, with_window_features
from barcast.operators.folds import WalkForward
from barcast.schema import BAR_KEY, MEASURES


def with_anomaly_flags(
    returns: DataFrame, window_size: int = 20, n_std: float = 3.0
) -> DataFrame:
    """Add ``non_positive``, ``is_outlier``, ``prior_mean`` and ``prior_std``. Requires ``return_1``.

    A return is an outlier if it is more than ``n_std`` standard deviations from the mean of the
    preceding ``window_size`` returns, all of which must be present.
    """
    prior_stats = {
        "prior_mean": rolling(F.avg, "return_1", window_size, timeline(), until=-1),
        "prior_std": rolling(
            F.stddev_samp, "return_1", window_size, timeline(), until=-1
        ),
    }
    abs_deviation = F.abs(F.col("return_1") - F.col("prior_mean"))
    flags = {
        "non_positive": _has_non_positive_measure(),
        "is_outlier": F.coalesce(
            abs_deviation > F.col("prior_std") * n_std, F.lit(False)
        ),
    }
    return returns.withColumns(prior_stats).withColumns(flags)


def flag_anomalies(
    bars: DataFrame, window_size: int = 20, n_std: float = 3.0
) -> DataFrame:
    """Return the bars with a non-positive measure or an outlier return."""
    return (
        with_anomaly_flags(with_returns(bars), window_size, n_std)
        .filter("non_positive OR is_outlier")
        .select(
            *BAR_KEY,
            "non_positive",
            "is_outlier",
            "return_1",
            "prior_mean",
            "prior_std",
        )
    )


def quality_report(
    raw_bars: DataFrame,
    calendar: DataFrame | None = None,
    folds: WalkForward = WalkForward(),
) -> DataFrame:
    """Count rows dropped by cleaning, quality issues and rows usable for backtesting, per symbol.

    The table is scanned once. A symbol's rows with invalid dates collapse into one null placeholder
    row before its first bar, which window functions treat the same as the start of the series.
    """
    has_valid_date = F.isnotnull("trade_date")
    bars = deduplicate_by_key(
        cast_bars(raw_bars), BAR_KEY, "bar_id", copies=F.count("*")
    )
    bars = bars.withColumns(
        {name: F.when(has_valid_date, F.col(name)) for name in MEASURES}
    )
    features = with_anomaly_flags(with_window_features(bars))
    flagged_bars = features.select(
        *BAR_KEY,
        "vol",
        "copies",
        (has_valid_date & _has_missing_measure()).alias("lacks_measure"),
        F.expr("non_positive OR is_outlier").alias("is_anomaly"),
        is_complete(features).alias("is_complete"),
    )

    has_bar = F.col("has_bar")
    stored_rows = F.sum(F.when(has_bar, F.col("copies")))
    bad_date_rows = F.sum(F.when(has_valid_date, 0).otherwise(F.col("copies")))
    n_bars = F.count_if(has_bar & has_valid_date)
    model_rows = F.count_if(has_bar & F.col("is_complete"))
    return (
        fill_days(flagged_bars, calendar)
        .groupBy("ts_code")
        .agg(
            stored_rows.alias("stored_rows"),
            bad_date_rows.alias("bad_date_rows"),
            (stored_rows - bad_date_rows - n_bars).alias("duplicate_rows"),
            n_bars.alias("n_bars"),
            F.count_if(has_bar & F.col("lacks_measure")).alias("null_bars"),
            F.count("reason").alias("missing_days"),
            F.count_if(has_bar & F.col("is_anomaly")).alias("anomalies"),
            model_rows.alias("model_rows"),
            folds.fold_count(model_rows).cast("long").alias("folds"),
        )
    )


def feed_health(raw_bars: DataFrame) -> DataFrame:
    """Count invalid and late-arriving rows per fetch date. Supports batch and streaming input."""
    bars = cast_bars(raw_bars).withColumn("fetch_day", F.to_date("fetched_at"))
    delay_days = F.datediff("fetch_day", "trade_date")
    return bars.groupBy("fetch_day").agg(
        F.count("*").alias("n_rows"),
        F.count_if(F.isnull("trade_date")).alias("bad_date_rows"),
        F.count_if(_has_missing_measure()).alias("missing_rows"),
        F.count_if(_has_non_positive_measure()).alias("non_positive_rows"),
        F.count_if(delay_days > 0).alias("late_rows"),
        F.max(delay_days).alias("max_delay_days"),
    )


def _has_missing_measure() -> Column:
    return F.expr(" OR ".join(f"{name} IS NULL" for name in MEASURES))


def _has_non_positive_measure() -> Column:
    return F.coalesce(F.least(*MEASURES) <= 0, F.lit(False))
