"""Technical indicators as window expressions over a time series of bars.

Window frames are row-based, not date-based. A series has at most one bar per day, so the date
range bounds the window partition size no matter how often the bars were downloaded. All
indicators over the same ``timeline`` share a single shuffle and sort.
"""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F

from barcast.functions.memo import memoized
from barcast.functions.numeric import ColumnOrName, as_column, growth, safe_divide
from barcast.schema import SYMBOL_KEY


@memoized
def timeline(keys: Sequence[str] = SYMBOL_KEY) -> WindowSpec:
    """Return a window partitioned by ``keys`` and ordered by trade date."""
    return Window.partitionBy(*keys).orderBy("trade_date")


def expanding_window(window: WindowSpec, until: int = 0) -> WindowSpec:
    """Return a frame from the start of the partition to ``until`` rows after the current row."""
    return window.rowsBetween(Window.unboundedPreceding, until)


@memoized
def rolling(
    agg_func: Callable[[ColumnOrName], Column],
    value: ColumnOrName,
    size: int,
    window: WindowSpec,
    until: int = 0,
) -> Column:
    """Aggregate the last ``size`` values, returning null unless all of them are present.

    The frame ends at the current row, or at the previous row with ``until=-1``. Spark aggregates
    skip nulls, so nulls are replaced with NaN, which propagates to the result. This is cheaper
    than counting the non-null values in every frame.
    """
    frame = window.rowsBetween(until + 1 - size, until)
    result = agg_func(F.coalesce(value, F.lit(math.nan))).over(frame)
    return F.when(
        F.row_number().over(window) >= size - until, F.nanvl(result, F.lit(None))
    )


@memoized
def lagged(value: ColumnOrName, offset: int, window: WindowSpec) -> Column:
    """Return the value ``offset`` bars earlier, without skipping nulls."""
    return F.lag(value, offset).over(window)


def forward_fill(value: ColumnOrName, window: WindowSpec) -> Column:
    """Fill nulls with the most recent non-null value."""
    return F.last(value, ignorenulls=True).over(expanding_window(window))


@memoized
def change(price: ColumnOrName, window: WindowSpec) -> Column:
    """Compute the price change from the previous bar."""
    return as_column(price) - lagged(price, 1, window)


@memoized
def simple_return(price: ColumnOrName, window: WindowSpec) -> Column:
    """Compute the simple return since the previous bar, regardless of date gaps."""
    return growth(price, lagged(price, 1, window))


def compounded_value(returns: ColumnOrName, base: float, window: WindowSpec) -> Column:
    """Compound ``base`` by the returns through the current bar, treating null returns as zero."""
    return (
        F.product(F.coalesce(returns, F.lit(0.0)) + 1).over(expanding_window(window))
        * base
    )


@memoized
def relative_strength(delta: ColumnOrName, size: int, window: WindowSpec) -> Column:
    """Compute the relative strength index (RSI) over the last ``size`` price changes.

    Uses simple averages of gains and losses. Returns null, not 100, when there are no losses.
    """
    delta = as_column(delta)
    gains = rolling(F.sum, F.when(delta < 0, 0.0).otherwise(delta), size, window)
    losses = rolling(F.sum, F.when(delta > 0, 0.0).otherwise(-delta), size, window)
    return 100 - 100 / (1 + F.try_divide(gains, losses))


@memoized
def lag_columns(lags: Sequence[int], window: WindowSpec) -> dict[str, Column]:
    """Build lag features for close, ``return_1`` and volume, keyed by column name."""
    source_cols = {"close": "close", "return": "return_1", "vol": "vol"}
    return {
        f"{name}_lag_{lag}": lagged(source_col, lag, window)
        for lag in lags
        for name, source_col in source_cols.items()
    }


@memoized
def rolling_columns(sizes: Sequence[int], window: WindowSpec) -> dict[str, Column]:
    """Build close and volume moving averages and ``return_1`` volatility, keyed by column name."""
    aggregations = {
        "ma": (F.avg, "close"),
        "volatility": (F.stddev_samp, "return_1"),
        "volume_mean": (F.avg, "vol"),
    }
    return {
        f"{name}_{size}": rolling(agg_func, source_col, size, window)
        for size in sizes
        for name, (agg_func, source_col) in aggregations.items()
    }


@memoized
def target_columns(window: WindowSpec) -> dict[str, Column]:
    """Build the prediction targets (next bar's date, close and return), keyed by column name."""
    next_close = F.lead("close").over(window)
    return {
        "target_date": F.lead("trade_date").over(window),
        "target_next_close": next_close,
        "target_next_return": growth(next_close, "close"),
    }


@memoized
def band_columns(
    mean: ColumnOrName, stddev: ColumnOrName, size: int, num_stddevs: float = 2.0
) -> dict[str, Column]:
    """Build Bollinger bands from a ``size``-bar mean and stddev, keyed by column name."""
    mid = as_column(mean)
    half_width = as_column(stddev) * num_stddevs
    upper, lower = mid + half_width, mid - half_width
    bands = {
        "mid": mid,
        "upper": upper,
        "lower": lower,
        "width": safe_divide(upper - lower, mid),
    }
    return {f"bb_{name}_{size}": value for name, value in bands.items()}


@memoized
def spread_columns() -> dict[str, Column]:
    """Build the intraday return and the high-low and open-close spreads, keyed by column name."""
    open_price = F.col("open")
    close_price = F.col("close")
    return {
        "intraday_return": safe_divide(close_price - open_price, open_price),
        "high_low_spread": safe_divide(F.col("high") - F.col("low"), close_price),
        "open_close_spread": safe_divide(open_price - close_price, close_price),
    }
