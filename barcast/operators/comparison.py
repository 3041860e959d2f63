"""Model comparisons: against the baseline, per fold, across symbols and by price move category."""

from collections.abc import Sequence
from itertools import permutations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barcast.functions.metrics import METRICS, has_lower_error, mape
from barcast.functions.numeric import growth, safe_divide
from barcast.functions.reshape import explode_records
from barcast.operators.cleaning import deduplicate_by_key
from barcast.operators.quantiles import exact_median
from barcast.operators.scoring import (
    ACTUAL,
    MODEL_SPECS,
    NAIVE,
    RUN_KEYS,
    ModelSpec,
    unpivot_by_model,
    fold_metrics,
    mean_metrics,
)
from barcast.schema import SYMBOL_KEY


def relative_error(
    means: DataFrame, keys: Sequence[str], baseline: ModelSpec = NAIVE
) -> DataFrame:
    """Compute the percentage by which each other model's mean errors exceed the baseline's."""
    baseline_mean_col = f"{baseline.name}_mean"
    comparisons = [
        (F.lit(metric), F.lit(model.name), model.error(metric), baseline.error(metric))
        for metric in METRICS
        for model in MODEL_SPECS
        if model != baseline
    ]
    return means.select(
        *keys,
        explode_records(
            ("metric", "model", "model_mean", baseline_mean_col), comparisons
        ),
    ).withColumn(
        f"percent_above_{baseline.name}", growth("model_mean", baseline_mean_col) * 100
    )


def fold_wins(by_fold: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count the folds each model wins, ties and loses against every other model, per metric."""
    comparisons = [
        (
            *map(F.lit, (metric, model.name, rival.name)),
            model.error(metric),
            rival.error(metric),
        )
        for metric in METRICS
        for model, rival in permutations(MODEL_SPECS, 2)
    ]
    n_folds = F.count("error")
    wins = F.count_if(has_lower_error("error", "rival_error"))
    losses = F.count_if(has_lower_error("rival_error", "error"))
    return (
        by_fold.select(
            *keys,
            explode_records(
                ("metric", "model", "rival", "error", "rival_error"), comparisons
            ),
        )
        .groupBy(*keys, "metric", "model", "rival")
        .agg(
            n_folds.alias("folds"),
            wins.alias("wins"),
            (n_folds - wins - losses).alias("ties"),
            losses.alias("losses"),
        )
    )


def baseline_significance(
    forecasts: DataFrame, keys: Sequence[str], critical_value: float = 1.96
) -> DataFrame:
    """Test whether each model's squared errors differ significantly from the baseline's.

    Uses the Diebold-Mariano test for one-step forecasts: ``statistic`` is the mean daily loss
    differential (model minus baseline) divided by its standard error. The default critical value
    is for a two-sided test at the 5% level, which needs a few dozen rows to be reliable.
    """
    squared_errors = {m: (F.col(ACTUAL) - F.col(m.column)) ** 2 for m in MODEL_SPECS}
    baseline_error = squared_errors.pop(NAIVE)
    loss_diffs = [
        (F.lit(model.name), error - baseline_error)
        for model, error in squared_errors.items()
    ]
    statistic = safe_divide(
        F.avg("excess") * F.sqrt(F.count("*")), F.stddev_samp("excess")
    )
    verdict = (
        F.when(F.col("statistic") < -critical_value, "better")
        .when(F.col("statistic") > critical_value, "worse")
        .otherwise("undecided")
    )
    return (
        forecasts.select(*keys, explode_records(("model", "excess"), loss_diffs))
        .groupBy(*keys, "model")
        .agg(
            F.count("*").alias("n_rows"),
            F.avg("excess").alias("excess_squared_error"),
            statistic.alias("statistic"),
        )
        .withColumn("verdict", verdict)
    )


def latest_run_means(forecasts: DataFrame) -> DataFrame:
    """Return the mean errors of each symbol's latest saved run, breaking ties by highest ``run_id``."""
    max_saved_at = F.max("saved_at").alias("saved_at")
    means = mean_metrics(
        fold_metrics(forecasts, RUN_KEYS, max_saved_at), RUN_KEYS, max_saved_at
    )
    return deduplicate_by_key(
        means, SYMBOL_KEY, F.struct("saved_at", "run_id"), F.max_by
    )


def leaderboard(means: DataFrame) -> DataFrame:
    """Count the symbols where each model is best or beats the baseline, with mean and median MAPE.

    ``means`` has one row per symbol and is read more than once.
    """
    with_benchmarks = means.withColumns(
        {
            "best_rmse": F.least(*(model.error("rmse") for model in MODEL_SPECS)),
            "naive_rmse": F.col(NAIVE.error("rmse")),
        }
    )
    model_errors = unpivot_by_model(with_benchmarks, ["best_rmse", "naive_rmse"])
    model_stats = model_errors.groupBy("model").agg(
        F.count("*").alias("n_symbols"),
        F.count_if(~has_lower_error("best_rmse", "rmse")).alias("best_symbols"),
        F.count_if(has_lower_error("rmse", "naive_rmse")).alias("beats_naive"),
        F.avg("mape").alias("mean_mape"),
    )
    medians = exact_median(model_errors, "model", "mape").withColumnRenamed(
        "median", "median_mape"
    )
    return model_stats.join(medians, "model", "left")


def bias_by_move(
    forecasts: DataFrame, sharp_fall_ratio: float = 0.95, sharp_rise_ratio: float = 1.05
) -> DataFrame:
    """Compute each model's signed and absolute percentage error by next-day price move category.

    ``sharp_fall_ratio`` and ``sharp_rise_ratio`` are thresholds, as multiples of the day's close.
    """
    actual = F.col(ACTUAL)
    close = F.col(NAIVE.column)
    forecast = F.col("forecast")
    price_move = (
        F.when(actual < close * sharp_fall_ratio, "sharp_fall")
        .when(actual < close, "fall")
        .when(actual == close, "flat")
        .when(actual > close * sharp_rise_ratio, "sharp_rise")
        .otherwise("rise")
    )
    model_forecasts = explode_records(
        ("model", "forecast"), [(F.lit(m.name), m.column) for m in MODEL_SPECS]
    )
    return (
        forecasts.filter((actual > 0) & (close > 0))
        .select(price_move.alias("price_move"), ACTUAL, model_forecasts)
        .groupBy("price_move", "model")
        .agg(
            F.count("*").alias("n_rows"),
            F.count_if(forecast > actual).alias("too_high"),
            (F.avg((forecast - actual) / actual) * 100).alias("bias_percent"),
            mape(actual, forecast).alias("mape"),
        )
    )
