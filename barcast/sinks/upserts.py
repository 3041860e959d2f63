"""Keyed upserts on plain Parquet, for clusters without a transactional table format."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from barcast.operators.cleaning import deduplicate_by_key
from barcast.operators.narrowing import filter_by_keys
from barcast.sinks.files import PARQUET_OPTIONS
from barcast.storage import Storage, escape_glob

_MAX_LOADS = 10**9

RowFilter = Callable[[DataFrame], DataFrame]


class _LoadRange(NamedTuple):
    """The inclusive range of load numbers stored in one directory."""

    first: int
    last: int


@dataclass(frozen=True)
class UpsertTable:
    """A merge-on-read table with one row per key that supports inserts and updates.

    Each load is written to its own numbered directory, so its cost depends only on its size and it
    cannot corrupt existing data. A load is committed once Spark writes its ``_SUCCESS`` marker.
    Reads deduplicate by key. Every ``merge_every`` directories with the same number of loads are
    compacted into one, limiting read and write amplification. ``merge_every`` must not change for
    an existing table. A directory whose load range is contained in another's is retained only as
    history. Concurrent writers are not supported.

    ``rank`` is a SQL expression over the columns and ``load_no``, and ``pick`` selects the row with
    its maximum or minimum value. By default, the row from the latest load is retained. ``summed``
    columns are summed across versions instead. Files are sorted by the ``clustered_by`` SQL
    expressions and then by key to enable data skipping.
    """

    spark: SparkSession
    path: str
    schema: str
    keys: Sequence[str]
    rank: str = "load_no"
    pick: Callable[..., Column] = F.max_by
    summed: Sequence[str] = ()
    clustered_by: Sequence[str] = ()
    merge_every: int = 16

    def __post_init__(self) -> None:
        if self.merge_every < 2:
            raise ValueError("A merge needs at least two folders")

    def upsert(self, df: DataFrame, load_no: int | None = None) -> int:
        """Upsert ``df``, which must have unique keys, and return the load number.

        Streaming jobs pass their batch ID so that a replay of the last batch is skipped. Any ID
        other than the last or the next raises, as the checkpoint and table are out of sync.
        """
        last_load_no = self.last_load()
        load_no = last_load_no + 1 if load_no is None else load_no
        if load_no not in (last_load_no, last_load_no + 1):
            raise ValueError(
                f"Load {load_no} comes after load {last_load_no} of {self.path}"
            )
        if load_no > last_load_no:
            self._write(df, _LoadRange(load_no, load_no))
        self._merge_if_due(load_no)
        return load_no

    def last_load(self) -> int:
        """Return the latest committed load number (zero-based), or -1 if there is none."""
        return max((load_range.last for load_range in self._current()), default=-1)

    def winners(self, df: DataFrame) -> DataFrame:
        """Deduplicate by key using the table's ``rank``, ``pick`` and ``summed`` settings."""
        rank = self.rank if self.rank in df.columns else F.expr(self.rank)
        sum_exprs = {name: F.sum(name) for name in self.summed}
        return deduplicate_by_key(df, self.keys, rank, self.pick, **sum_exprs)

    def read(
        self, as_of: int | None = None, narrow: RowFilter | None = None
    ) -> DataFrame:
        """Read the current snapshot, or the snapshot after load ``as_of``.

        ``narrow`` filters rows by key before deduplication.
        """
        return self._read(self._current(as_of), narrow)

    def read_load(self, load_no: int) -> DataFrame:
        """Read the rows written by a single load."""
        return self._read([_LoadRange(load_no, load_no)])

    def read_after(self, load_no: int) -> DataFrame:
        """Read all loads after ``load_no``, deduplicated by key."""
        return self._read(self._current(first=load_no + 1))

    def read_matching(self, keys_df: DataFrame, key: str) -> DataFrame:
        """Read the rows whose ``key`` value appears in ``keys_df``."""
        return self.read(narrow=lambda df: filter_by_keys(df, keys_df, key))

    def read_touched(self, key: str) -> DataFrame:
        """Read the rows whose ``key`` value appears in the latest load."""
        load_no = self.last_load()
        return (
            self.read_matching(self.read_load(load_no), key)
            if load_no > 0
            else self.read()
        )

    def _read(
        self, ranges: Sequence[_LoadRange], narrow: RowFilter | None = None
    ) -> DataFrame:
        reader = self.spark.read.schema(f"{self.schema}, load_no bigint")
        df = reader.parquet(
            *(escape_glob(self._folder(load_range)) for load_range in ranges)
        )
        df = narrow(df) if narrow else df
        return (self.winners(df) if len(ranges) > 1 else df).select(*self._fields.names)

    def _write(self, df: DataFrame, load_range: _LoadRange) -> None:
        casts = (
            f"CAST({f.name} AS {f.dataType.simpleString()}) AS {f.name}"
            for f in self._fields
        )
        versioned_df = df.selectExpr(*casts, f"{load_range.last}L AS load_no")
        sort_keys = (*map(F.expr, self.clustered_by), *self.keys)
        writer = versioned_df.sortWithinPartitions(*sort_keys).write.mode("overwrite")
        writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True)
        writer.options(**PARQUET_OPTIONS).parquet(self._folder(load_range))

    def _merge_if_due(self, load_no: int) -> None:
        target = _LoadRange(load_no + 1 - self._sizes_at(load_no + 1)[0], load_no)
        ranges = [
            load_range
            for load_range in self._current()
            if load_range.first >= target.first
        ]
        if len(ranges) > 1:
            self._write(self._read(ranges), target)

    def _current(self, as_of: int | None = None, first: int = 0) -> list[_LoadRange]:
        """Return the fewest committed ranges covering loads ``first`` through ``as_of``.

        Directory names are derived from load numbers, which avoids listing the table's history.
        """
        ranges = []
        while True:
            candidates = (
                _LoadRange(first, first + size - 1) for size in self._sizes_at(first)
            )
            eligible = (r for r in candidates if as_of is None or r.last <= as_of)
            committed_range = next(filter(self._is_complete, eligible), None)
            if committed_range is None:
                return ranges
            ranges.append(committed_range)
            first = committed_range.last + 1

    def _sizes_at(self, boundary: int) -> list[int]:
        """Return the sizes of load ranges that can start or end at ``boundary``, largest first."""
        sizes = [1]
        while sizes[0] < _MAX_LOADS and boundary % (sizes[0] * self.merge_every) == 0:
            sizes.insert(0, sizes[0] * self.merge_every)
        return sizes

    def _is_complete(self, load_range: _LoadRange) -> bool:
        return self._storage.exists(f"{self._folder(load_range)}/_SUCCESS")

    def _folder(self, load_range: _LoadRange) -> str:
        return f"{self.path}/loads-{load_range.first:08d}-{load_range.last:08d}"

    @cached_property
    def _fields(self) -> StructType:
        return StructType.fromDDL(self.schema)

    @cached_property
    def _storage(self) -> Storage:
        return Storage(self.spark, self.path)
