"""Queries that run each streaming job until all available input has been processed."""

from pyspark.sql import DataFrame, SparkSession

from barcast.sources.tables import stream_table
from barcast.streaming.bars import (
    CleanBars,
    FeedHealth,
    LatestIndicators,
    MonthlyNaiveErrors,
)
from barcast.streaming.forecasts import RunningErrors
from barcast.streaming.ingest import ExportIngest, ResponseIngest
from barcast.streaming.job import StreamJob
from barcast.workspace import new_folder


def stream_ingest_responses(spark: SparkSession, tables: str) -> DataFrame:
    """Upsert bars from incoming API responses, keeping the latest download of each bar."""
    return _run_stream_job(ResponseIngest, spark, tables)


def stream_import_csv_files(spark: SparkSession, tables: str) -> DataFrame:
    """Import incoming CSV exports and report each symbol's history coverage."""
    return _run_stream_job(ExportIngest, spark, tables)


def stream_normalize_bars(spark: SparkSession, tables: str) -> DataFrame:
    """Normalize and deduplicate incoming bars."""
    return _run_stream_job(CleanBars, spark, tables)


def stream_latest_indicators(spark: SparkSession, tables: str) -> DataFrame:
    """Maintain each symbol's latest indicators, recomputing them for late-arriving bars."""
    return _run_stream_job(LatestIndicators, spark, tables)


def stream_naive_errors(spark: SparkSession, tables: str) -> DataFrame:
    """Update the naive baseline's monthly error metrics as new bars arrive."""
    return _run_stream_job(MonthlyNaiveErrors, spark, tables)


def stream_feed_health(spark: SparkSession, tables: str) -> DataFrame:
    """Count invalid-date, missing-value, non-positive and late rows per download date."""
    return _run_stream_job(FeedHealth, spark, tables)


def stream_forecast_errors(spark: SparkSession, tables: str) -> DataFrame:
    """Update each run's pooled error metrics as its forecasts are saved."""
    return _run_stream_job(RunningErrors, spark, tables)


def _run_stream_job(
    job: type[StreamJob], spark: SparkSession, tables: str
) -> DataFrame:
    stream_df = stream_table(spark, tables, job.source)
    return job(spark, new_folder(spark, job.__name__)).catch_up(stream_df)
