"""Queries that clean the stored bars and run data quality checks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barcast.functions.parsing import date_key, parse_date
from barcast.operators import calendar, cleaning, profiles, quality
from barcast.operators.features import with_derived_pre_close
from barcast.plans.feature_store import quarantine_bad_dates
from barcast.queries import inputs
from barcast.schema import BAR_KEY, MEASURES
from barcast.sources.tables import read_table
from barcast.workspace import new_folder


def normalize_bars(spark: SparkSession, tables: str) -> DataFrame:
    """Return one typed bar per symbol and day, and quarantine rows with invalid dates."""
    raw_df = read_table(spark, tables, "daily_bars")
    bars_df = cleaning.normalize_bars(raw_df)
    quarantine_bad_dates(raw_df, new_folder(spark, "cleaning"))
    return bars_df.select(*BAR_KEY, *MEASURES, "bar_id")


def parse_trade_dates(spark: SparkSession, tables: str) -> DataFrame:
    """Return each row's raw and parsed trade date, with a validity flag and compact date key."""
    parsed_date = parse_date("trade_date")
    return read_table(spark, tables, "daily_bars").select(
        "bar_id",
        F.col("trade_date").alias("raw_date"),
        parsed_date.isNotNull().alias("is_valid"),
        parsed_date.alias("trade_date"),
        date_key(parsed_date).alias("date_key"),
    )


def duplicate_bars(spark: SparkSession, tables: str) -> DataFrame:
    """Report duplicate bars, whether their values conflict and which record is retained."""
    return cleaning.find_duplicate_bars(read_table(spark, tables, "daily_bars"))


def derive_pre_close(spark: SparkSession, tables: str) -> DataFrame:
    """Compare the source ``pre_close`` with the previous bar's close and flag mismatches."""
    return with_derived_pre_close(inputs.bars(spark, tables)).selectExpr(
        *BAR_KEY,
        "pre_close",
        "derived_pre_close",
        "pre_close != derived_pre_close AS differs"
    )


def missing_trading_days(spark: SparkSession, tables: str) -> DataFrame:
    """Find trading days on which a listed symbol has no bar or no volume."""
    calendar_df = read_table(spark, tables, "trade_calendar")
    return calendar.missing_trading_days(inputs.bars(spark, tables), calendar_df)


def trading_halts(spark: SparkSession, tables: str) -> DataFrame:
    """Find gaps of consecutive trading days, with their length and the closes before and after."""
    calendar_df = read_table(spark, tables, "trade_calendar")
    return calendar.trading_halts(inputs.bars(spark, tables), calendar_df)


def flag_anomalies(spark: SparkSession, tables: str) -> DataFrame:
    """Flag bars with a non-positive measure or an outlier return relative to recent history."""
    return quality.flag_anomalies(inputs.bars(spark, tables))


def data_quality_report(spark: SparkSession, tables: str) -> DataFrame:
    """Report dropped rows, anomalous bars and remaining folds per symbol."""
    return quality.quality_report(
        read_table(spark, tables, "daily_bars"),
        read_table(spark, tables, "trade_calendar"),
    )


def approx_feed_coverage(spark: SparkSession, tables: str) -> DataFrame:
    """Compute approximate distinct counts of symbols and bars per download month."""
    return profiles.feed_coverage(read_table(spark, tables, "daily_bars"))
