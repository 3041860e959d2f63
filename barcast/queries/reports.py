"""Queries for metrics, model comparisons and chart data based on previously saved forecasts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barcast.operators import charts, comparison, profiles, scoring, trading
from barcast.operators.scoring import RUN_KEYS
from barcast.queries import inputs
from barcast.sinks.files import write_csv, write_json
from barcast.sources.tables import read_table
from barcast.workspace import materialize, new_folder


def forecast_errors(spark: SparkSession, tables: str) -> DataFrame:
    """Compute RMSE, MAE and MAPE per run, fold and model."""
    return scoring.forecast_errors(inputs.scored(spark, tables), RUN_KEYS)


def metrics_by_fold(spark: SparkSession, tables: str) -> DataFrame:
    """Write each fold's test period and nine error metrics in wide format."""
    return write_csv(
        _compute_fold_metrics(spark, tables), new_folder(spark, "metrics-by-fold")
    )


def metrics_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Write each run's mean fold errors, with one row per metric and one column per model."""
    summary_df = scoring.metrics_summary(
        scoring.mean_metrics(_compute_fold_metrics(spark, tables), RUN_KEYS), RUN_KEYS
    )
    return write_csv(summary_df, new_folder(spark, "metrics-summary"))


def write_run_summaries(spark: SparkSession, tables: str) -> DataFrame:
    """Write a nested JSON summary per run, then read it back and explode ``average_metrics``."""
    summaries_df = scoring.run_summaries(_compute_fold_metrics(spark, tables), RUN_KEYS)
    saved_df = write_json(summaries_df, new_folder(spark, "run-summaries"))
    return saved_df.select(
        "*", F.posexplode("average_metrics").alias("index", "means")
    ).selectExpr(
        *RUN_KEYS,
        "test_start",
        "test_end",
        "folds",
        "index + 1 AS list_position",
        "means.*"
    )


def reload_last_fold_forecasts(spark: SparkSession, tables: str) -> DataFrame:
    """Write each run's last fold as CSV and read it back with typed dates and numbers."""
    return write_csv(
        _read_last_fold_forecasts(spark, tables),
        new_folder(spark, "predictions-last-fold"),
    )


def actual_vs_predicted(spark: SparkSession, tables: str) -> DataFrame:
    """Return actual, random forest and naive prices in each run's last fold for charting."""
    return charts.actual_vs_predicted(
        _read_last_fold_forecasts(spark, tables), RUN_KEYS
    )


def rmse_by_fold(spark: SparkSession, tables: str) -> DataFrame:
    """Return each model's RMSE trend across folds for the fold chart."""
    return charts.rmse_by_fold(_compute_fold_metrics(spark, tables), RUN_KEYS)


def relative_error(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the percentage by which each model's mean errors exceed the baseline's."""
    return comparison.relative_error(
        scoring.mean_metrics(_compute_fold_metrics(spark, tables), RUN_KEYS), RUN_KEYS
    )


def fold_wins(spark: SparkSession, tables: str) -> DataFrame:
    """Count fold-level wins, ties and losses for each pair of models."""
    return comparison.fold_wins(_compute_fold_metrics(spark, tables), RUN_KEYS)


def baseline_significance(spark: SparkSession, tables: str) -> DataFrame:
    """Test the statistical significance of each model's difference from the baseline, per run."""
    return comparison.baseline_significance(inputs.scored(spark, tables), RUN_KEYS)


def model_leaderboard(spark: SparkSession, tables: str) -> DataFrame:
    """Rank models over each symbol's latest run and report how often they beat the baseline."""
    mean_metrics_df = comparison.latest_run_means(inputs.scored(spark, tables))
    return comparison.leaderboard(materialize(mean_metrics_df, "latest-runs"))


def bias_by_move(spark: SparkSession, tables: str) -> DataFrame:
    """Measure forecast bias: overprediction in sharp falls and underprediction in sharp rises."""
    return comparison.bias_by_move(inputs.scored(spark, tables))


def trading_rule_backtest(
    spark: SparkSession, tables: str, trade_cost: float = trading.TRADE_COST
) -> DataFrame:
    """Backtest trading on each model's forecasts against buy-and-hold, net of transaction costs."""
    return trading.trading_results(inputs.scored(spark, tables), RUN_KEYS, trade_cost)


def approx_error_quantiles(spark: SparkSession, tables: str) -> DataFrame:
    """Compute approximate central and tail quantiles of percentage error per fold and model."""
    return profiles.error_quantiles(inputs.scored(spark, tables))


def _compute_fold_metrics(spark: SparkSession, tables: str) -> DataFrame:
    return scoring.fold_metrics(inputs.scored(spark, tables), RUN_KEYS)


def _read_last_fold_forecasts(spark: SparkSession, tables: str) -> DataFrame:
    return scoring.select_last_fold_forecasts(
        read_table(spark, tables, "saved_forecasts")
    )
