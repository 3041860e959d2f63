"""Quantiles for groups of any size, using sketches that merge map-side."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# An estimate's rank error is at most the group size divided by the accuracy.
_ESTIMATE_ACCURACY = 2_000
_BRACKET_ACCURACY = 100_000


def estimate_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, float],
    *extra_aggs: Column,
) -> DataFrame:
    """Compute exact ``extra_aggs`` and approximate ``quantiles`` (column name to level) per group."""
    estimates = F.percentile_approx(
        value_col, list(quantiles.values()), _ESTIMATE_ACCURACY
    )
    return (
        df.groupBy(*keys)
        .agg(*extra_aggs, estimates.alias("_estimates"))
        .withColumns({name: F.get("_estimates", i) for i, name in enumerate(quantiles)})
        .drop("_estimates")
    )


def exact_median(df: DataFrame, key: str, value_col: str) -> DataFrame:
    """Compute the exact ``median`` of a few groups of any size in two passes, ignoring nulls.

    Spark's built-in median collects an entire group in one task. Instead, a sketch first finds
    bounds around the median. Values are clamped to those bounds, which preserves the median, and
    equal values are counted map-side. Only the few distinct values within the bounds are sorted.
    """
    values = df.select(key, value_col).dropna(subset=[value_col])
    margin = 2 / _BRACKET_ACCURACY
    bounds = values.groupBy(key).agg(
        F.count("*").alias("_size"),
        F.percentile_approx(
            value_col, [0.5 - margin, 0.5 + margin], _BRACKET_ACCURACY
        ).alias("_edges"),
    )
    clamped = F.least(F.greatest(value_col, F.get("_edges", 0)), F.get("_edges", 1))
    # Broadcast the bounds (one row per group); a shuffle join would send each group to one task.
    with_bounds = values.join(F.broadcast(bounds), key)
    counts = with_bounds.groupBy(key, "_size", clamped.alias(value_col)).count()
    ranked = counts.withColumn(
        "_rank", F.sum("count").over(Window.partitionBy(key).orderBy(value_col))
    )
    lower_median = F.min(F.when(F.expr("2 * _rank >= _size"), F.col(value_col)))
    upper_median = F.min(F.when(F.expr("2 * _rank > _size"), F.col(value_col)))
    return ranked.groupBy(key).agg(((lower_median + upper_median) / 2).alias("median"))
