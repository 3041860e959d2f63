"""Streaming job that updates forecast error metrics as runs are saved."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barcast.functions.metrics import METRICS
from barcast.operators.scoring import (
    RUN_KEYS,
    unpivot_by_model,
    model_error_aggregates,
    select_complete_forecasts,
)
from barcast.schema import double_columns_ddl
from barcast.sources.tables import SCHEMAS
from barcast.streaming.job import StreamJob

_ERRORS_DDL = f"run_id bigint, ts_code string, model string, n_rows bigint, last_fold int, {double_columns_ddl(METRICS)}"


class RunningErrors(StreamJob):
    """Maintain error metrics per run and model, aggregated over all rows scored so far.

    Scored rows are upserted by key, so a retried save is counted once however late it arrives.
    """

    source = "saved_forecasts"

    def __init__(self, spark: SparkSession, base_dir: str) -> None:
        super().__init__(spark, base_dir)
        self.scored = self._table(
            "scored", SCHEMAS[self.source], [*RUN_KEYS, "fold", "trade_date"]
        )
        self.errors = self._table("running_errors", _ERRORS_DDL, [*RUN_KEYS, "model"])

    def merge(self, batch_df: DataFrame, batch_id: int) -> None:
        self.scored.upsert(select_complete_forecasts(batch_df), batch_id)
        affected_runs_df = self.scored.read_touched("run_id")
        errors_df = affected_runs_df.groupBy(*RUN_KEYS).agg(
            F.count("*").alias("n_rows"),
            F.max("fold").alias("last_fold"),
            *model_error_aggregates(),
        )
        self.errors.upsert(
            unpivot_by_model(errors_df, [*RUN_KEYS, "n_rows", "last_fold"]), batch_id
        )

    def result(self) -> DataFrame:
        return self.errors.read()
