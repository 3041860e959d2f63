"""Cast and deduplicate raw bars into one typed row per series and day."""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barcast.functions.memo import memoized
from barcast.functions.numeric import ColumnOrName, as_column, finite
from barcast.functions.parsing import parse_date, parse_number
from barcast.functions.reshape import evaluate_once
from barcast.schema import BAR_COLUMNS, BAR_KEY, MEASURES, SYMBOL_KEY, require_columns
from barcast.workspace import repartition_if_large


def deduplicate_by_key(
    rows: DataFrame,
    keys: Sequence[str],
    rank: ColumnOrName,
    pick: Callable[[ColumnOrName, ColumnOrName], Column] = F.min_by,
    **aggregates: Column,
) -> DataFrame:
    """Keep the row with the lowest ``rank`` per key, or the highest with ``pick=F.max_by``.

    Rows with the same key and rank must be identical. ``aggregates`` are computed over all rows of
    a key and add or replace columns. This uses an aggregation rather than a window, so partial
    aggregation reduces a heavily skewed key to one row per task before the shuffle.
    """
    value_cols = [
        name for name in rows.columns if name not in keys and name not in aggregates
    ]
    grouped = rows.groupBy(*keys)
    agg_exprs = [expr.alias(name) for name, expr in aggregates.items()]
    if isinstance(rank, str):
        # Aggregating numeric columns separately keeps the hash aggregate and allows column pruning.
        return grouped.agg(
            *(_pick_by_rank(pick, name, rank) for name in value_cols), *agg_exprs
        )
    selected_row = pick(F.struct(*(f"`{name}`" for name in value_cols)), rank).alias(
        "_winner"
    )
    return grouped.agg(selected_row, *agg_exprs).select(*keys, "_winner.*", *aggregates)


def cast_bars(raw_df: DataFrame, strict: bool = False) -> DataFrame:
    """Cast ``trade_date`` to a date and measures to finite doubles. Invalid values become null.

    With ``strict``, an invalid date fails the job instead. Invalid measures never do.
    """
    require_columns(raw_df, BAR_COLUMNS)
    parsed_date = parse_date("trade_date")
    if strict:
        message = F.format_string(
            "Invalid trade_date '%s'", F.col("trade_date").cast("string")
        )
        parsed_date = F.coalesce(parsed_date, F.raise_error(message))
    dtypes = dict(raw_df.dtypes)
    measures = {name: _cast_measure(name, dtypes[name]) for name in MEASURES}
    parsed_df = raw_df.select("*", evaluate_once(_day=parsed_date))
    return parsed_df.withColumns({"trade_date": as_column("_day"), **measures}).drop(
        "_day"
    )


def valid_date_bars(raw_df: DataFrame, strict: bool = False) -> DataFrame:
    """Return the rows from ``cast_bars`` that have a valid date, including duplicates."""
    return cast_bars(raw_df, strict).filter("trade_date IS NOT NULL")


def bad_date_rows(raw_df: DataFrame) -> DataFrame:
    """Return the raw rows that ``normalize_bars`` rejects for invalid dates, with a ``reason``."""
    return raw_df.filter(parse_date("trade_date").isNull()).withColumn(
        "reason", F.lit("bad_date")
    )


def normalize_bars(
    raw_df: DataFrame, sequence: str | None = "bar_id", strict: bool = False
) -> DataFrame:
    """Return one typed row per symbol and valid date. Extra columns pass through.

    Deduplication keeps the entire row with the lowest value in the unique ``sequence`` column. For
    a feed without such a column, pass ``None`` to keep the row with the lowest measures, nulls
    last. ``strict`` fails on an invalid date instead of dropping the row.

    Most bars have no duplicates, so map-side aggregation would hold a whole file split in memory.
    Large tables are first repartitioned by symbol and date, which also spreads out skewed symbols.
    """
    require_columns(raw_df, [*SYMBOL_KEY, *BAR_COLUMNS, *filter(None, [sequence])])
    rank = sequence or F.struct(
        *(F.coalesce(name, F.lit(math.inf)) for name in MEASURES)
    )
    return deduplicate_by_key(
        repartition_if_large(valid_date_bars(raw_df, strict), *BAR_KEY), BAR_KEY, rank
    )


def normalize_core_bars(raw_df: DataFrame) -> DataFrame:
    """Apply ``normalize_bars`` and select only the symbol, date and measure columns."""
    return normalize_bars(raw_df).select(*BAR_KEY, *MEASURES)


def find_duplicate_bars(raw_df: DataFrame) -> DataFrame:
    """Report each duplicated bar's row count, distinct versions, retained id and close range."""
    versions = (
        valid_date_bars(raw_df)
        .groupBy(*BAR_KEY, *MEASURES)
        .agg(F.count("*").alias("copies"), F.min("bar_id").alias("bar_id"))
    )
    return (
        versions.groupBy(*BAR_KEY)
        .agg(
            F.sum("copies").alias("copies"),
            F.count("*").alias("versions"),
            F.min("bar_id").alias("kept_bar_id"),
            F.min("close").alias("min_close"),
            F.max("close").alias("max_close"),
        )
        .filter(F.col("copies") > 1)
    )


@memoized
def _pick_by_rank(pick: Callable[..., Column], name: str, rank: ColumnOrName) -> Column:
    return pick(f"`{name}`", rank).alias(name)


def _cast_measure(name: str, data_type: str) -> Column:
    if data_type == "string":
        return parse_number(name)
    return finite(name if data_type == "double" else F.col(name).cast("double"))
