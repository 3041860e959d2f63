"""Score forecasts per fold and aggregate the metrics across folds.

A forecast table has key columns, ``fold``, ``trade_date``, ``actual_next_close`` and one column
per model. New backtests and saved runs share that schema, so these operators apply to both.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barcast.functions.metrics import METRICS, error_columns
from barcast.functions.numeric import finite
from barcast.functions.reshape import explode_records
from barcast.schema import require_columns


class ModelSpec(NamedTuple):
    """A model's name in long reports, forecast column, suffix in wide reports and chart label."""

    name: str
    column: str
    suffix: str
    label: str

    def error(self, metric: str) -> str:
        """Return the column name for this model's ``metric`` in a wide-format report."""
        return metric + self.suffix


FOREST = ModelSpec("random_forest", "pred_rf", "_model", "Random Forest")
NAIVE = ModelSpec("naive", "pred_naive", "_naive", "Naive")
LINEAR = ModelSpec("linear", "pred_linear", "_linear", "Linear")
MODEL_SPECS = (FOREST, NAIVE, LINEAR)

RUN_KEYS = ("run_id", "ts_code")
ACTUAL = "actual_next_close"
FORECAST_VALUES = (ACTUAL, *(model.column for model in MODEL_SPECS))
ERROR_COLUMNS = tuple(
    model.error(metric) for model in MODEL_SPECS for metric in METRICS
)


def deduplicate_forecasts(forecasts: DataFrame) -> DataFrame:
    """Drop duplicate forecasts left by retried writes and replace non-finite values with null."""
    dedup_keys = [*RUN_KEYS, "fold", "trade_date"]
    require_columns(forecasts, [*dedup_keys, *FORECAST_VALUES])
    return forecasts.withColumns(
        {name: finite(name) for name in FORECAST_VALUES}
    ).dropDuplicates(dedup_keys)


def select_complete_forecasts(forecasts: DataFrame) -> DataFrame:
    """Select deduplicated forecasts with all four values, so models are scored on the same rows."""
    return deduplicate_forecasts(forecasts).dropna(subset=FORECAST_VALUES)


def select_last_fold_forecasts(forecasts: DataFrame) -> DataFrame:
    """Select the deduplicated forecasts from each run's last fold."""
    last_folds = forecasts.groupBy(*RUN_KEYS).agg(F.max("fold").alias("fold"))
    return (
        deduplicate_forecasts(forecasts)
        .join(last_folds, [*RUN_KEYS, "fold"], "left_semi")
        .select(*RUN_KEYS, "fold", "trade_date", *FORECAST_VALUES)
    )


def model_error_aggregates() -> list[Column]:
    """Return the aggregate expressions that produce ``ERROR_COLUMNS``."""
    return [
        error
        for m in MODEL_SPECS
        for error in error_columns(ACTUAL, m.column, m.suffix)
    ]


def fold_period_aggregates() -> list[Column]:
    """Return the ``test_start`` and ``test_end`` aggregate expressions for a fold's test rows."""
    return [
        F.min("trade_date").alias("test_start"),
        F.max("trade_date").alias("test_end"),
    ]


def fold_metrics(
    forecasts: DataFrame, keys: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Aggregate to one row per fold: any ``extra_aggs``, the test period and nine error metrics."""
    return forecasts.groupBy(*keys, "fold").agg(
        *extra_aggs, *fold_period_aggregates(), *model_error_aggregates()
    )


def mean_metrics(
    by_fold: DataFrame, keys: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Aggregate to one row per series: any ``extra_aggs``, the fold count and nine mean errors.

    Folds are weighted equally, regardless of size.
    """
    means = (F.avg(name).alias(name) for name in ERROR_COLUMNS)
    return by_fold.groupBy(*keys).agg(*extra_aggs, F.count("*").alias("folds"), *means)


def unpivot_by_model(errors: DataFrame, id_cols: Sequence[str]) -> DataFrame:
    """Unpivot the nine error columns into one row per model with one column per metric."""
    records = [(F.lit(model.name), *map(model.error, METRICS)) for model in MODEL_SPECS]
    return errors.select(*id_cols, explode_records(("model", *METRICS), records))


def average_metrics() -> Column:
    """Pack the nine error columns of ``mean_metrics`` into an array with one struct per metric."""
    return F.array(
        *(
            F.struct(
                F.lit(metric).alias("metric"),
                *(
                    F.col(model.error(metric)).alias(f"{model.name}_mean")
                    for model in MODEL_SPECS
                ),
            )
            for metric in METRICS
        )
    )


def metrics_summary(means: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Reshape ``mean_metrics`` output into one row per metric with one column per model."""
    return means.select(*keys, F.inline(average_metrics()))


def forecast_errors(forecasts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the three error metrics per fold and model, with the underlying row counts."""
    by_fold = fold_metrics(
        forecasts,
        keys,
        F.count("*").alias("n_rows"),
        F.count_if(F.col(ACTUAL) == 0).alias("n_zero_actuals"),
    )
    count_cols = ("n_rows", "n_zero_actuals")
    errors = unpivot_by_model(by_fold, [*keys, "fold", *count_cols])
    return errors.select(*keys, "fold", "model", *count_cols, *METRICS)


def run_summaries(by_fold: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Build one nested record per run: test dates as strings, fold count and ``average_metrics``."""
    means = mean_metrics(
        by_fold,
        keys,
        F.min("test_start").cast("string").alias("test_start"),
        F.max("test_end").cast("string").alias("test_end"),
    )
    return means.withColumn("average_metrics", average_metrics()).drop(*ERROR_COLUMNS)
