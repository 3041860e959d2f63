"""Cleaned input tables shared by most queries."""

from pyspark.sql import DataFrame, SparkSession

from barcast.operators.cleaning import normalize_core_bars
from barcast.operators.design import complete_rows
from barcast.operators.features import with_features, with_window_features
from barcast.operators.market_index import with_index_feature
from barcast.operators.scoring import select_complete_forecasts
from barcast.operators.watchlist import typed_watchlist, without_ranges
from barcast.sources.tables import read_table


def bars(spark: SparkSession, tables: str) -> DataFrame:
    """Read and normalize the stock bars."""
    return normalize_core_bars(read_table(spark, tables, "daily_bars"))


def index_bars(spark: SparkSession, tables: str) -> DataFrame:
    """Read and normalize the index bars."""
    return normalize_core_bars(read_table(spark, tables, "index_bars"))


def read_typed_watchlist(spark: SparkSession, tables: str) -> DataFrame:
    """Read the watchlist and parse its start and end dates."""
    return typed_watchlist(read_table(spark, tables, "watchlist"))


def features(spark: SparkSession, tables: str) -> DataFrame:
    """Build the feature table from the normalized stock bars."""
    return with_features(bars(spark, tables))


def features_with_index(spark: SparkSession, tables: str) -> DataFrame:
    """Build the feature table with each symbol's control index, ignoring watchlist date ranges."""
    watchlist_df = without_ranges(read_typed_watchlist(spark, tables))
    joined_df = with_index_feature(
        bars(spark, tables), index_bars(spark, tables), watchlist_df
    )
    return with_features(joined_df)


def model_rows(spark: SparkSession, tables: str) -> DataFrame:
    """Return the complete rows of the feature table with a row index."""
    return complete_rows(features(spark, tables))


def get_numbered_rows(spark: SparkSession, tables: str) -> DataFrame:
    """Return the rows of ``model_rows`` without MACD, for queries that do not fit a model."""
    return complete_rows(with_window_features(bars(spark, tables)))


def scored(spark: SparkSession, tables: str) -> DataFrame:
    """Return deduplicated saved forecasts that have an actual value and all three predictions."""
    return select_complete_forecasts(read_table(spark, tables, "saved_forecasts"))
