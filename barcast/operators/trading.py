"""Backtest forecast-driven trading strategies against a buy-and-hold benchmark."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barcast.functions.indicators import expanding_window, timeline
from barcast.functions.reshape import explode_records
from barcast.operators.cleaning import deduplicate_by_key
from barcast.operators.scoring import ACTUAL, FOREST, LINEAR, NAIVE, RUN_KEYS

TRADE_COST = 0.001


def trading_results(
    forecasts: DataFrame, keys: Sequence[str] = RUN_KEYS, trade_cost: float = TRADE_COST
) -> DataFrame:
    """Compute the trade count, gross and net returns and maximum drawdown per run and strategy.

    A model's strategy holds the stock on days when it forecasts a rise, and cash otherwise.
    Each position change costs the fraction ``trade_cost`` of the portfolio value, and the final
    position is not liquidated. Days without positive prices are excluded. If a day appears in
    several folds, the last fold is used.
    """
    if not 0 <= trade_cost < 1:
        raise ValueError(
            f"The cost of a trade is a share from 0 to below 1, not {trade_cost}"
        )
    close = F.col(NAIVE.column)
    group_keys = [*keys, "strategy"]
    valid_forecasts = forecasts.filter((close > 0) & (F.col(ACTUAL) > 0))
    daily_forecasts = deduplicate_by_key(
        valid_forecasts, [*keys, "trade_date"], "fold", F.max_by
    )
    signals = {model.name: F.col(model.column) > close for model in (FOREST, LINEAR)}
    signals["buy_and_hold"] = F.lit(True)
    positions = explode_records(
        ["strategy", "held"],
        ((F.lit(name), signal) for name, signal in signals.items()),
    )

    window = timeline(group_keys)
    is_held = F.col("held")
    growth_factor = F.when(is_held, F.col(ACTUAL) / close).otherwise(1.0)
    portfolio_value = F.product(
        growth_factor * F.when(F.col("traded"), 1 - trade_cost).otherwise(1.0)
    )
    return (
        daily_forecasts.select("*", positions)
        .withColumn("traded", is_held != F.lag(is_held, default=False).over(window))
        .withColumn("value", portfolio_value.over(expanding_window(window)))
        .withColumn(
            "peak",
            F.greatest(F.max("value").over(expanding_window(window)), F.lit(1.0)),
        )
        .groupBy(group_keys)
        .agg(
            F.count("*").alias("n_days"),
            F.count_if(is_held).alias("days_held"),
            F.count_if("traded").alias("trades"),
            (F.product(growth_factor) - 1).alias("gross_return"),
            (F.max_by("value", "trade_date") - 1).alias("net_return"),
            F.max(1 - F.col("value") / F.col("peak")).alias("max_drawdown"),
        )
    )
