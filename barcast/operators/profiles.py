"""Market-wide profiles of returns, features, errors and downloads, estimated with sketches."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barcast.functions.reshape import explode_records, text_array
from barcast.operators.cleaning import valid_date_bars
from barcast.operators.features import FEATURES, with_returns
from barcast.operators.quantiles import estimate_quantiles
from barcast.operators.scoring import ACTUAL, MODEL_SPECS
from barcast.schema import BAR_KEY

# 2 ** 14 HyperLogLog registers give distinct counts a standard error of 0.8%.
_HLL_BITS = 14


def return_quantiles(bars: DataFrame) -> DataFrame:
    """Estimate the median and tail percentiles of each day's returns across all symbols."""
    return estimate_quantiles(
        with_returns(bars).filter("return_1 IS NOT NULL"),
        ["trade_date"],
        "return_1",
        {"p01": 0.01, "p05": 0.05, "p50": 0.5, "p95": 0.95, "p99": 0.99},
        F.count("*").alias("n_returns"),
    )


def error_quantiles(forecasts: DataFrame) -> DataFrame:
    """Estimate absolute percentage error percentiles per fold number and model, across all runs."""
    actual = F.col(ACTUAL)
    errors = [
        (F.lit(model.name), F.abs((actual - F.col(model.column)) / actual) * 100)
        for model in MODEL_SPECS
    ]
    return estimate_quantiles(
        forecasts.filter(actual != 0).select(
            "fold", explode_records(("model", "error"), errors)
        ),
        ["fold", "model"],
        "error",
        {"p50": 0.5, "p90": 0.9, "p99": 0.99},
        F.count("*").alias("n_rows"),
    )


def feature_profile(
    features: DataFrame, columns: Sequence[str] = FEATURES
) -> DataFrame:
    """Compute each feature's exact counts, min and max, and approximate median and tail percentiles."""
    profiles = estimate_quantiles(
        features.select(F.posexplode(F.array(*columns)).alias("position", "value")),
        ["position"],
        "value",
        {"p01": 0.01, "p50": 0.5, "p99": 0.99},
        F.count("value").alias("n_values"),
        F.count_if(F.isnull("value")).alias("n_nulls"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
    )
    feature_lookup = features.sparkSession.tvf.posexplode(text_array(columns)).toDF(
        "position", "feature"
    )
    return (
        feature_lookup.join(profiles, "position", "left")
        .fillna(0, subset=["n_values", "n_nulls"])
        .drop("position")
    )


def feed_coverage(raw_bars: DataFrame) -> DataFrame:
    """Count rows and approximate distinct symbols and bars per fetch month, plus an 'all' total.

    The total merges the monthly sketches, so the table is scanned once.
    """
    monthly_sketches = (
        valid_date_bars(raw_bars)
        .groupBy(F.trunc(F.to_date("fetched_at"), "month").alias("month"))
        .agg(
            F.count("*").alias("n_rows"),
            F.hll_sketch_agg(F.xxhash64("ts_code"), _HLL_BITS).alias("symbols"),
            F.hll_sketch_agg(F.xxhash64(*BAR_KEY), _HLL_BITS).alias("bars"),
        )
    )
    periods = F.array(F.col("month").cast("string").substr(1, 7), F.lit("all"))
    return (
        monthly_sketches.withColumn("fetch_month", F.explode(periods))
        .groupBy("fetch_month")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.hll_sketch_estimate(F.hll_union_agg("symbols")).alias("approx_symbols"),
            F.hll_sketch_estimate(F.hll_union_agg("bars")).alias("approx_bars"),
        )
    )
