"""Recursive exponential moving averages (EMAs) and the MACD.

Spark has no recursive window aggregate, so each series is collected into an array and aggregated.
A series has at most one bar per day, which bounds the array size. Rows stay partitioned by series,
so downstream windows need no shuffle. Column pruning does not work through the array, so select
the required columns first.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barcast.functions.memo import memoized
from barcast.functions.numeric import finite, is_finite
from barcast.functions.reshape import evaluate_once
from barcast.schema import SYMBOL_KEY

# Appending to an array copies it, so results are accumulated in chunks of this size.
_SCAN_CHUNK_SIZE = 32


def with_macd(
    bars: DataFrame,
    keys: Sequence[str] = SYMBOL_KEY,
    fast: int = 12,
    slow: int = 26,
    signal: int = 9,
    resume: bool = False,
) -> DataFrame:
    """Add ``ema_<fast>``, ``ema_<slow>``, ``macd``, ``macd_signal`` and ``macd_hist``.

    Each EMA is seeded with the first input and carried forward over null inputs. An input ``x``
    that comes ``n`` bars after the previous one updates it from ``e`` to
    ``(q * e + a * x) / (q + a)``, where ``a = 2 / (span + 1)`` and ``q = (1 - a) ** n``.

    With ``resume``, the input must already have the three EMA columns. Each EMA resumes from its
    value on the series' first bar unless that is null. A bar used as the seed must have a close.
    """
    macd_cols = (f"ema_{fast}", f"ema_{slow}", "macd", "macd_signal", "macd_hist")
    passthrough_cols = [name for name in bars.columns if name not in macd_cols]
    non_key_cols = [name for name in passthrough_cols if name not in keys]
    state_cols = [*macd_cols[:2], "macd_signal"] if resume else []
    bar_struct = F.struct(*(f"`{name}`" for name in non_key_cols + state_cols))
    series = bars.groupBy(*keys).agg(
        F.array_sort(F.collect_list(bar_struct), _compare_by_date).alias("_bar")
    )
    for generator in _macd_steps(fast, slow, signal, resume):
        series = series.select("*", generator)
    macd_exprs = ("_fast", "_slow", "_line", "_signal", "_line - _signal")
    return series.select(
        *keys, F.inline(F.arrays_zip("_bar", *macd_exprs[:4]))
    ).selectExpr(
        *(
            f"_bar.`{name}` AS `{name}`" if name in non_key_cols else f"`{name}`"
            for name in passthrough_cols
        ),
        *(f"{expr} AS {name}" for expr, name in zip(macd_exprs, macd_cols)),
    )


@memoized
def _macd_steps(fast: int, slow: int, signal: int, resume: bool) -> list[Column]:
    """Build generator expressions that, applied in order, add MACD arrays parallel to ``_bar``."""

    def build_ema(values_col: str, span: int, state_col: str) -> Column:
        first_value = finite(F.get(values_col, 0))
        seed = (
            F.coalesce(finite(F.get("_bar", 0)[state_col]), first_value)
            if resume
            else first_value
        )
        return _exponential_average(F.col(values_col), span, seed)

    return [
        evaluate_once(_close=F.col("_bar.close").cast("array<double>")),
        evaluate_once(
            _fast=build_ema("_close", fast, f"ema_{fast}"),
            _slow=build_ema("_close", slow, f"ema_{slow}"),
        ),
        evaluate_once(_line=F.zip_with("_fast", "_slow", lambda a, b: a - b)),
        evaluate_once(_signal=build_ema("_line", signal, "macd_signal")),
    ]


def _exponential_average(values: Column, span: int, seed: Column) -> Column:
    """Compute the EMA at each element of ``values``, using ``seed`` as the first result."""
    alpha = 2 / (span + 1)

    def make_state(mean: Column, weight: Column) -> Column:
        return F.struct(mean.alias("mean"), weight.alias("weight"))

    def update_state(state: Column, value: Column) -> Column:
        mean, weight = state["mean"], state["weight"]
        # Skip the arithmetic when the input equals the EMA, to avoid floating-point drift.
        new_mean = F.when(
            mean != value, (weight * mean + alpha * value) / (weight + alpha)
        )
        new_state = make_state(new_mean.otherwise(value), F.lit(1 - alpha))
        return F.when(is_finite(value), new_state).otherwise(
            make_state(mean, weight * (1 - alpha))
        )

    return _prefix_scan(values, make_state(seed, F.lit(1 - alpha)), update_state)[
        "mean"
    ]


def _prefix_scan(
    values: Column, initial_state: Column, update_fn: Callable[[Column, Column], Column]
) -> Column:
    """Return one state per element: ``initial_state``, then ``update_fn(previous_state, value)``."""

    def append_state(chunk: Column, value: Column) -> Column:
        return F.concat(chunk, F.array(update_fn(F.element_at(chunk, -1), value)))

    def append_chunk(chunks: Column, offset: Column) -> Column:
        chunk_seed = F.array(F.element_at(F.element_at(chunks, -1), -1))
        chunk = F.aggregate(
            F.slice(values, offset + 1, _SCAN_CHUNK_SIZE), chunk_seed, append_state
        )
        return F.concat(chunks, F.array(F.slice(chunk, 2, _SCAN_CHUNK_SIZE)))

    offsets = F.sequence(F.lit(1), F.size(values), F.lit(_SCAN_CHUNK_SIZE))
    return F.flatten(
        F.aggregate(offsets, F.array(F.array(initial_state)), append_chunk)
    )


def _compare_by_date(bar: Column, other: Column) -> Column:
    bar_date = bar["trade_date"]
    other_date = other["trade_date"]
    return F.when(bar_date < other_date, -1).when(bar_date > other_date, 1).otherwise(0)
