"""Streaming ingestion jobs for API responses and CSV exports."""

from pyspark.sql import DataFrame, SparkSession

from barcast.plans.ingest import BarStore
from barcast.schema import BAR_DDL
from barcast.sources.api_responses import (
    API_BAR_COLUMNS,
    API_BAR_KEY,
    REJECTION_DDL,
    decoded_items,
    rejected_responses,
    unpack_responses,
)
from barcast.streaming.job import StreamJob
from barcast.workspace import cached, run_in_parallel

_ITEM_DDL = f"api_name string, {BAR_DDL}, response_id bigint, item_no int, fetched_at timestamp_ntz"


class ResponseIngest(StreamJob):
    """Upsert bars from API responses, keeping the latest download regardless of arrival order.

    Ties are broken by the highest ``response_id``, then the lowest ``item_no``.
    """

    source = "api_responses"

    def __init__(self, spark: SparkSession, base_dir: str) -> None:
        super().__init__(spark, base_dir)
        recency_rank = "struct(fetched_at, response_id, -item_no)"
        self.bars = self._table("bars", _ITEM_DDL, API_BAR_KEY, rank=recency_rank)
        self.rejected = self._table(
            "rejected_responses", REJECTION_DDL, ["response_id"]
        )

    def merge(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(unpack_responses(batch_df)) as unpacked_df:
            run_in_parallel(
                self.spark,
                lambda: self.bars.upsert(
                    self.bars.winners(decoded_items(unpacked_df)), batch_id
                ),
                lambda: self.rejected.upsert(rejected_responses(unpacked_df), batch_id),
            )

    def result(self) -> DataFrame:
        return self.bars.read().select(*API_BAR_COLUMNS)


class ExportIngest(StreamJob):
    """Merge valid exports into each symbol's history, using the last received file per date."""

    source = "csv_files"

    def __init__(self, spark: SparkSession, base_dir: str) -> None:
        super().__init__(spark, base_dir)
        self.store = BarStore(spark, base_dir)
        self.rejected = self.store.rejected

    def merge(self, batch_df: DataFrame, batch_id: int) -> None:
        self.store.merge_files(batch_df, batch_id)

    def result(self) -> DataFrame:
        return self.store.coverage()
