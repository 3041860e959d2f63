"""Build the feature table: 43 features and the next-day targets for every bar.

Each transform takes normalized bars and adds columns. ``keys`` lists the columns that identify a
series. The window transforms share one shuffle on those keys, and Catalyst prunes columns that a
downstream ``select`` does not use.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barcast.functions import indicators
from barcast.functions.indicators import rolling, timeline
from barcast.functions.numeric import growth
from barcast.operators.smoothing import with_macd
from barcast.schema import MEASURES, SYMBOL_KEY
from barcast.workspace import repartition_if_large

# Lag offsets and rolling window sizes, in bars.
LAGS = (1, 2, 3, 4, 5)
WINDOWS = (5, 10, 20)

# Maximum number of preceding bars that any feature except the MACD depends on.
LOOKBACK = 20

SPREADS = ("intraday_return", "high_low_spread", "open_close_spread")
LAGGED = tuple(
    f"{name}_lag_{lag}" for lag in LAGS for name in ("close", "return", "vol")
)
ROLLING = tuple(
    f"{name}_{n}" for n in WINDOWS for name in ("ma", "volatility", "volume_mean")
)
MACD = ("macd", "macd_signal", "macd_hist")
BANDS = ("bb_mid_20", "bb_upper_20", "bb_lower_20", "bb_width_20")
FEATURES = (*MEASURES, "return_1", *SPREADS, *LAGGED, *ROLLING, *MACD, "rsi_14", *BANDS)
TARGETS = ("target_next_close", "target_next_return")


def with_features(bars: DataFrame, keys: Sequence[str] = SYMBOL_KEY) -> DataFrame:
    """Add all ``FEATURES``, ``TARGETS`` and ``target_date`` after the other input columns.

    Warm-up rows are retained with nulls. No feature looks ahead to a later bar.
    """
    derived_cols = (*FEATURES, *TARGETS, "target_date")
    passthrough_cols = [
        f"`{name}`" for name in bars.columns if name not in derived_cols
    ]
    macd_df = with_macd(repartition_if_large(bars, *keys), keys)
    return with_window_features(macd_df, keys).select(*passthrough_cols, *derived_cols)


def with_window_features(
    bars: DataFrame, keys: Sequence[str] = SYMBOL_KEY
) -> DataFrame:
    """Add all ``with_features`` columns except the MACD, the only part that cannot be pruned.

    Each dependent step adds a pass over the rows, so the window columns are computed in one step.
    """
    window = timeline(keys)
    window_cols = {
        **indicators.lag_columns(LAGS, window),
        **indicators.rolling_columns(WINDOWS, window),
        **indicators.target_columns(window),
        "rsi_14": indicators.relative_strength("_move", 14, window),
        "_deviation": rolling(F.stddev_samp, "close", 20, window),
    }
    row_level_cols = indicators.spread_columns() | indicators.band_columns(
        "ma_20", "_deviation", 20
    )
    return (
        with_returns(bars, keys)
        .withColumn("_move", indicators.change("close", window))
        .withColumns(window_cols)
        .withColumns(row_level_cols)
        .drop("_move", "_deviation")
    )


def with_spreads(bars: DataFrame) -> DataFrame:
    """Add the intraday return and the high-low and open-close spreads."""
    return bars.withColumns(indicators.spread_columns())


def with_returns(bars: DataFrame, keys: Sequence[str] = SYMBOL_KEY) -> DataFrame:
    """Add ``return_1``, the close-to-close return, which is null if either close is missing."""
    return bars.withColumn(
        "return_1", indicators.simple_return("close", timeline(keys))
    )


def with_filled_returns(bars: DataFrame, keys: Sequence[str] = SYMBOL_KEY) -> DataFrame:
    """Add ``return_1_filled``, the return after forward-filling missing closes."""
    window = timeline(keys)
    return (
        bars.withColumn("_filled", indicators.forward_fill("close", window))
        .withColumn("return_1_filled", indicators.simple_return("_filled", window))
        .drop("_filled")
    )


def with_lags(
    bars: DataFrame, keys: Sequence[str] = SYMBOL_KEY, lags: Sequence[int] = LAGS
) -> DataFrame:
    """Add lagged close, return and volume columns. Requires ``return_1``."""
    return bars.withColumns(indicators.lag_columns(lags, timeline(keys)))


def with_rolling_statistics(
    bars: DataFrame, keys: Sequence[str] = SYMBOL_KEY, sizes: Sequence[int] = WINDOWS
) -> DataFrame:
    """Add rolling volatility and moving averages of close and volume. Requires ``return_1``."""
    return bars.withColumns(indicators.rolling_columns(sizes, timeline(keys)))


def with_rsi(
    bars: DataFrame, keys: Sequence[str] = SYMBOL_KEY, size: int = 14
) -> DataFrame:
    """Add the relative strength index of the close."""
    window = timeline(keys)
    return (
        bars.withColumn("_move", indicators.change("close", window))
        .withColumn(f"rsi_{size}", indicators.relative_strength("_move", size, window))
        .drop("_move")
    )


def with_bands(
    bars: DataFrame,
    keys: Sequence[str] = SYMBOL_KEY,
    size: int = 20,
    n_std: float = 2.0,
) -> DataFrame:
    """Add the Bollinger bands of the close and their relative width."""
    window = timeline(keys)
    window_cols = {
        "_mean": rolling(F.avg, "close", size, window),
        "_deviation": rolling(F.stddev_samp, "close", size, window),
    }
    band_cols = indicators.band_columns("_mean", "_deviation", size, n_std)
    return bars.withColumns(window_cols).withColumns(band_cols).drop(*window_cols)


def with_targets(bars: DataFrame, keys: Sequence[str] = SYMBOL_KEY) -> DataFrame:
    """Add the next bar's date, close and return."""
    return bars.withColumns(indicators.target_columns(timeline(keys)))


def with_row_index(df: DataFrame, keys: Sequence[str] = SYMBOL_KEY) -> DataFrame:
    """Add ``row_idx``, a zero-based row number within each series, ordered by date."""
    return df.withColumn(
        "row_idx", F.row_number().over(timeline(keys)).cast("long") - 1
    )


def with_derived_pre_close(
    bars: DataFrame, keys: Sequence[str] = SYMBOL_KEY
) -> DataFrame:
    """Add ``derived_pre_close``: the previous close, or the current close for the first bar."""
    window = timeline(keys).rowsBetween(-1, 0)
    return bars.withColumn("derived_pre_close", F.first("close").over(window))


def with_compounded_value(
    bars: DataFrame, keys: Sequence[str] = SYMBOL_KEY, base: float = 20.0
) -> DataFrame:
    """Add ``day_return`` relative to the source's ``pre_close``, and ``base`` compounded by it.

    ``pre_close`` is already adjusted for dividends and splits, so they cause no discontinuity.
    """
    has_positive_prices = (F.col("close") > 0) & (F.col("pre_close") > 0)
    return bars.withColumn(
        "day_return", F.when(has_positive_prices, growth("close", "pre_close"))
    ).withColumn(
        "compounded", indicators.compounded_value("day_return", base, timeline(keys))
    )
