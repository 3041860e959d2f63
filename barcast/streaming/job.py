"""Base class for streaming jobs: output directory, checkpointing and idempotent micro-batches."""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from typing import Any, ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from barcast.sinks.upserts import UpsertTable


class StreamJob(ABC):
    """Incrementally update tables under ``base_dir`` from a stream of the input table ``source``.

    Jobs use no watermark because rows may arrive years late and must still be processed. Unbounded
    state is therefore kept in the tables rather than the state store. Every write is an upsert
    tagged with the batch ID, so replaying a batch after a restart creates no duplicates. The
    checkpoint and the tables must always be moved or dropped together.
    """

    source: ClassVar[str]
    output_mode: ClassVar[str] = "append"

    def __init__(self, spark: SparkSession, base_dir: str) -> None:
        self.spark = spark
        self.folder = base_dir

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply streaming transformations. By default, return the input unchanged."""
        return stream_df

    @abstractmethod
    def merge(self, batch_df: DataFrame, batch_id: int) -> None:
        """Merge one micro-batch into the job's tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current snapshot of the job's main table."""

    def start(self, stream_df: DataFrame, **trigger: str | bool) -> StreamingQuery:
        """Start the job with a trigger such as ``processingTime="1 minute"``."""
        writer = self.prepare(stream_df).writeStream.outputMode(self.output_mode)
        writer = writer.option("checkpointLocation", f"{self.folder}/checkpoint")
        return (
            (writer.trigger(**trigger) if trigger else writer)
            .foreachBatch(self.merge)
            .start()
        )

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all data available since the last checkpoint, then stop and return the result."""
        self.start(stream_df, availableNow=True).awaitTermination()
        return self.result()

    def _table(
        self, name: str, schema: str, keys: Sequence[str], **upsert_options: Any
    ) -> UpsertTable:
        return UpsertTable(
            self.spark, f"{self.folder}/{name}", schema, keys, **upsert_options
        )
