"""Streaming jobs that process downloaded bars."""

from abc import abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barcast.functions.metrics import METRICS, error_columns
from barcast.operators.cleaning import bad_date_rows, valid_date_bars
from barcast.operators.features import (
    LOOKBACK,
    MACD,
    with_targets,
    with_window_features,
)
from barcast.operators.quality import feed_health
from barcast.operators.smoothing import with_macd
from barcast.plans.history import MACD_STATE, BarHistory
from barcast.schema import BAR_DDL, BAR_KEY, SYMBOL_KEY, double_columns_ddl
from barcast.sinks.upserts import UpsertTable
from barcast.sources.tables import REJECTED_BAR_DDL
from barcast.streaming.job import StreamJob
from barcast.workspace import run_in_parallel

INDICATORS = (
    "close",
    "return_1",
    "ma_5",
    "ma_10",
    "ma_20",
    "volatility_20",
    "volume_mean_20",
    "macd",
    "macd_signal",
    "macd_hist",
    "rsi_14",
    "bb_width_20",
)

_CLEAN_BAR_DDL = f"{BAR_DDL}, bar_id bigint, copies bigint"
_INDICATORS_DDL = (
    f"ts_code string, trade_date date, n_bars bigint, {double_columns_ddl(INDICATORS)}"
)
_MONTH_DDL = (
    f"ts_code string, month_start date, n_pairs bigint, {double_columns_ddl(METRICS)}"
)
_HEALTH_DDL = (
    "fetch_day date, n_rows bigint, bad_date_rows bigint, missing_rows bigint, "
    "non_positive_rows bigint, late_rows bigint, max_delay_days int"
)


class CleanBars(StreamJob):
    """Normalize bars and count ``copies``, keeping the lowest ``bar_id`` in any arrival order."""

    source = "daily_bars"

    def __init__(self, spark: SparkSession, output_dir: str) -> None:
        super().__init__(spark, output_dir)
        self.bars = self._table(
            "bars",
            _CLEAN_BAR_DDL,
            BAR_KEY,
            rank="bar_id",
            pick=F.min_by,
            summed=["copies"],
        )
        self.rejected = self._table("rejected_bars", REJECTED_BAR_DDL, ["bar_id"])

    def merge(self, batch_df: DataFrame, batch_id: int) -> None:
        deduplicated_df = self.bars.winners(
            valid_date_bars(batch_df).withColumn("copies", F.lit(1))
        )
        run_in_parallel(
            self.spark,
            lambda: self.bars.upsert(deduplicated_df, batch_id),
            lambda: self.rejected.upsert(bad_date_rows(batch_df), batch_id),
        )

    def result(self) -> DataFrame:
        return self.bars.read()


class SymbolView(StreamJob):
    """Base job that maintains a bar history and an incrementally refreshed materialized view."""

    source = "daily_bars"
    history: BarHistory
    view: UpsertTable

    @property
    def rejected(self) -> UpsertTable:
        """The quarantine table for rows with invalid dates."""
        return self.history.rejected

    @abstractmethod
    def restated(self, load_no: int) -> DataFrame:
        """Recompute the view rows that may be affected by the latest history load."""

    def merge(self, batch_df: DataFrame, batch_id: int) -> None:
        self.history.refresh(batch_df, batch_id)
        self.view.upsert(self.restated(batch_id), batch_id)

    def result(self) -> DataFrame:
        return self.view.read()


class LatestIndicators(SymbolView):
    """Maintain indicators for each symbol's latest bar, recomputing them for late-arriving bars."""

    def __init__(self, spark: SparkSession, output_dir: str) -> None:
        super().__init__(spark, output_dir)
        macd_cols = list(dict.fromkeys([*MACD_STATE, *MACD]))
        self.history = BarHistory(
            spark, output_dir, macd_cols, lambda df: with_macd(df, resume=True)
        )
        self.view = self._table("latest_indicators", _INDICATORS_DDL, SYMBOL_KEY)

    def restated(self, load_no: int) -> DataFrame:
        recent_df = self.history.latest_bars(load_no, LOOKBACK + 1)
        latest_df = with_window_features(recent_df).filter("target_date IS NULL")
        return latest_df.join(self.history.symbols.read_load(load_no), "ts_code")


class MonthlyNaiveErrors(SymbolView):
    """Maintain errors of the naive baseline (next close = current close) per symbol and month.

    Months with no valid pair of closes are also written, so that they overwrite any stale row.
    """

    def __init__(self, spark: SparkSession, output_dir: str) -> None:
        super().__init__(spark, output_dir)
        self.history = BarHistory(spark, output_dir)
        self.view = self._table("naive_errors", _MONTH_DDL, ["ts_code", "month_start"])

    def restated(self, load_no: int) -> DataFrame:
        month = F.trunc("trade_date", "month")
        changes_by_symbol = self.history.bars.read_load(load_no).groupBy("ts_code")
        return (
            with_targets(
                self.history.read_from(
                    changes_by_symbol.agg(F.min(month).alias("start_date"))
                )
            )
            .groupBy("ts_code", month.alias("month_start"))
            .agg(
                F.regr_count("target_next_close", "close").alias("n_pairs"),
                *error_columns("target_next_close", "close"),
            )
        )

    def result(self) -> DataFrame:
        return self.view.read().filter("n_pairs > 0")


class FeedHealth(StreamJob):
    """Count invalid and late-arriving rows per download date.

    This streaming aggregation keeps one state row per day and upserts the days that change.
    """

    source = "daily_bars"
    output_mode = "update"

    def __init__(self, spark: SparkSession, output_dir: str) -> None:
        super().__init__(spark, output_dir)
        self.days = self._table("feed_health", _HEALTH_DDL, ["fetch_day"])

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return feed_health(stream_df)

    def merge(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.days.last_load() == batch_id:
            # The batch is already written, but must still be evaluated to advance the state store.
            batch_df.write.format("noop").mode("append").save()
        else:
            self.days.upsert(batch_df, batch_id)

    def result(self) -> DataFrame:
        return self.days.read()
