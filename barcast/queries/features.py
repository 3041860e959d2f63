"""Queries for individual indicator groups, the full feature table, and feature statistics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barcast.operators import (
    charts,
    correlation,
    design,
    features,
    market_index,
    profiles,
)
from barcast.operators.features import (
    BANDS,
    FEATURES,
    LAGGED,
    SPREADS,
    TARGETS,
    WINDOWS,
)
from barcast.operators.market_index import INDEX_FEATURE
from barcast.operators.smoothing import with_macd
from barcast.operators.watchlist import without_ranges
from barcast.plans.feature_store import FeatureStore, build_feature_table
from barcast.queries import inputs
from barcast.schema import BAR_KEY
from barcast.sources.tables import read_table
from barcast.workspace import new_folder

# One representative of each feature type that is recomputed when a bar is inserted or updated.
_RESTATED_COLUMNS = (
    "close",
    "return_1",
    "close_lag_5",
    "ma_20",
    "volatility_20",
    "macd",
    "macd_signal",
    "rsi_14",
    "bb_width_20",
    "target_next_close",
)


def feature_table(spark: SparkSession, tables: str) -> DataFrame:
    """Compute and write the 43 features and two targets for every bar."""
    raw_df = read_table(spark, tables, "daily_bars")
    return build_feature_table(raw_df, new_folder(spark, "features"))


def refresh_feature_table(
    spark: SparkSession, tables: str, second_load_from: str = "2026-03-01"
) -> DataFrame:
    """Build the feature store from the earlier downloads, then upsert the later ones."""
    raw_df = read_table(spark, tables, "daily_bars")
    is_before_cutoff = F.col("fetched_at") < F.lit(second_load_from).cast(
        "timestamp_ntz"
    )
    store = FeatureStore(spark, new_folder(spark, "feature-store"))
    initial_load_no = store.refresh(raw_df.filter(is_before_cutoff))
    store.refresh(raw_df.filter(~is_before_cutoff))
    return store.read_since(initial_load_no).select(
        *BAR_KEY, *_RESTATED_COLUMNS, "is_new"
    )


def price_history(spark: SparkSession, tables: str) -> DataFrame:
    """Return each symbol's closing prices with a time index for the price chart."""
    return charts.price_history(inputs.bars(spark, tables))


def bar_spreads(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the intraday return and both spreads for each bar."""
    return features.with_spreads(inputs.bars(spark, tables)).select(*BAR_KEY, *SPREADS)


def daily_returns(spark: SparkSession, tables: str) -> DataFrame:
    """Compute close-to-close returns, with and without forward-filling null closes."""
    returns_df = features.with_filled_returns(_read_returns(spark, tables))
    return returns_df.select(*BAR_KEY, "return_1", "return_1_filled")


def lag_features(spark: SparkSession, tables: str) -> DataFrame:
    """Compute lags 1 to 5 of close, return and volume for each bar."""
    return features.with_lags(_read_returns(spark, tables)).select(*BAR_KEY, *LAGGED)


def moving_averages(spark: SparkSession, tables: str) -> DataFrame:
    """Compute moving averages of close and volume over 5, 10 and 20 bars."""
    columns = [
        f"{prefix}_{size}" for prefix in ("ma", "volume_mean") for size in WINDOWS
    ]
    return features.with_rolling_statistics(_read_returns(spark, tables)).select(
        *BAR_KEY, *columns
    )


def rolling_volatility(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the rolling standard deviation of returns over 5, 10 and 20 bars."""
    columns = [f"volatility_{size}" for size in WINDOWS]
    return features.with_rolling_statistics(_read_returns(spark, tables)).select(
        *BAR_KEY, *columns
    )


def macd_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Compute both EMAs of the close, plus the MACD, its signal line and its histogram."""
    return with_macd(inputs.bars(spark, tables).select(*BAR_KEY, "close")).drop("close")


def relative_strength(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the 14-bar relative strength index (RSI)."""
    return features.with_rsi(inputs.bars(spark, tables)).select(*BAR_KEY, "rsi_14")


def bollinger_bands(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the 20-bar Bollinger bands and their relative width."""
    return features.with_bands(inputs.bars(spark, tables)).select(*BAR_KEY, *BANDS)


def next_day_targets(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the forecast targets: the next bar's date, close and return."""
    targets_df = features.with_targets(inputs.bars(spark, tables))
    return targets_df.select(*BAR_KEY, "target_date", *TARGETS)


def compound_returns(spark: SparkSession, tables: str) -> DataFrame:
    """Compute a compounded value series per symbol, adjusted for dividends and splits."""
    compounded_df = features.with_compounded_value(inputs.bars(spark, tables))
    return compounded_df.select(*BAR_KEY, "day_return", "compounded")


def index_returns(spark: SparkSession, tables: str) -> DataFrame:
    """Compute each market index's daily returns on its own trading calendar."""
    return market_index.index_returns(inputs.index_bars(spark, tables)).drop(
        "previous_date"
    )


def join_index_returns(spark: SparkSession, tables: str) -> DataFrame:
    """Join each stock bar to the same-day return of its control index."""
    joined_df = market_index.with_index_return(
        inputs.bars(spark, tables),
        inputs.index_bars(spark, tables),
        without_ranges(inputs.read_typed_watchlist(spark, tables)),
    )
    return joined_df.select(*BAR_KEY, "close", "index_code", INDEX_FEATURE)


def complete_rows(spark: SparkSession, tables: str) -> DataFrame:
    """Return bars with no missing features or targets, indexed for train/test splitting."""
    return inputs.get_numbered_rows(spark, tables).select(
        *BAR_KEY, "row_idx", "close", *TARGETS
    )


def design_matrix(spark: SparkSession, tables: str) -> DataFrame:
    """Build the design matrix: 43 feature columns (44 with a control index) and the label."""
    matrix_df = design.design_matrix(inputs.features_with_index(spark, tables))
    return matrix_df.select(
        *BAR_KEY, "row_idx", "n_features", *FEATURES, INDEX_FEATURE, "label"
    )


def feature_correlation(spark: SparkSession, tables: str) -> DataFrame:
    """Compute per-symbol correlations among 11 key features and the target for the heatmap."""
    return correlation.feature_correlation(inputs.features(spark, tables))


def close_persistence(spark: SparkSession, tables: str) -> DataFrame:
    """Compute each symbol's autocorrelation of closes and returns at lags 1 to 5."""
    return correlation.autocorrelation(inputs.bars(spark, tables))


def approx_return_quantiles(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the approximate median and tail quantiles of each day's returns across symbols."""
    return profiles.return_quantiles(inputs.bars(spark, tables))


def approx_feature_profile(spark: SparkSession, tables: str) -> DataFrame:
    """Profile each feature across symbols: missing values, range and approximate quantiles."""
    return profiles.feature_profile(inputs.features(spark, tables))


def _read_returns(spark: SparkSession, tables: str) -> DataFrame:
    return features.with_returns(inputs.bars(spark, tables))
