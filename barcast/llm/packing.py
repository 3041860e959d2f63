"""Pack document pieces into training sequences using bounded-space online best-fit bin packing."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from barcast.llm.tokens import token_pieces

SEQUENCE_LENGTH = 2048
MAX_OPEN_BINS = 4096
DOCS_PER_SHARD = 8192

_PLACEMENT_SCHEMA = "sequence_id long, offset long"


class BestFitPacker:
    """Bin packer with up to ``max_open_bins`` open bins, indexed by free space using a bitset.

    Bit n is set if an open bin has exactly n tokens of free space.
    """

    def __init__(self, capacity: int, max_open_bins: int):
        self._capacity = capacity
        self._open_bins = max_open_bins
        self._by_free_space: list[list[int]] = [[] for _ in range(capacity)]
        self._bitset = self._n_open = self._n_bins = 0

    def place(self, length: int) -> tuple[int, int]:
        """Place an item in the best-fitting open bin or a new one. Return the bin id and offset."""
        if not 0 < length <= self._capacity:
            raise ValueError(
                f"A piece must have 1 to {self._capacity} tokens, not {length}"
            )
        if fit_mask := self._bitset >> length:
            free_space = length + _lowest_set_bit(fit_mask)
            bin_id = self._take(free_space)
        else:
            free_space, bin_id = self._capacity, self._n_bins
            self._n_bins += 1
        if free_space > length:
            self._keep(bin_id, free_space - length)
        return bin_id, self._capacity - free_space

    def _keep(self, bin_id: int, free_space: int) -> None:
        """Keep a bin open, permanently closing the fullest bin if the limit is exceeded."""
        self._by_free_space[free_space].append(bin_id)
        self._bitset |= 1 << free_space
        self._n_open += 1
        if self._n_open > self._open_bins:
            self._take(_lowest_set_bit(self._bitset))

    def _take(self, free_space: int) -> int:
        bins = self._by_free_space[free_space]
        if len(bins) == 1:
            self._bitset ^= 1 << free_space
        self._n_open -= 1
        return bins.pop()


def pack_documents(
    docs: DataFrame, tokenizer_path: str, capacity: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Split documents with ``token_pieces`` and add each piece's ``sequence_id`` and ``offset``."""
    return pack_pieces(
        token_pieces(docs, tokenizer_path, capacity),
        compute_shard_count(docs),
        capacity,
    )


def compute_shard_count(docs: DataFrame) -> int:
    """Return the number of packing shards. Each leaves about one sequence partially filled."""
    return max(1, math.ceil(docs.count() / DOCS_PER_SHARD))


def pack_pieces(
    pieces: DataFrame,
    n_shards: int,
    capacity: int = SEQUENCE_LENGTH,
    max_open_bins: int = MAX_OPEN_BINS,
) -> DataFrame:
    """Assign each row ``(doc_id, piece, length, ...)`` a ``sequence_id`` and contiguous ``offset``.

    Rows are distributed round-robin over ``n_shards`` partitions to avoid skew. Each partition is
    packed in a single pass, longest first, keeping only open bins in memory. Ties are broken by
    content, so task retries are deterministic. Duplicate rows are packed separately and ids may be
    null. Existing output columns are overwritten and others are preserved.
    """

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = BestFitPacker(capacity, max_open_bins)
        base_id = TaskContext.get().partitionId() << 32
        for batch in batches:
            placements = [
                packer.place(length) for length in batch["length"].to_pylist()
            ]
            bin_ids, offsets = np.array(placements, np.int64).reshape(-1, 2).T
            output = batch.append_column("sequence_id", pa.array(base_id + bin_ids))
            yield output.append_column("offset", pa.array(offsets))

    df = pieces.drop("sequence_id", "offset")
    return (
        df.repartition(n_shards)
        .sortWithinPartitions(F.desc("length"), "doc_id", "piece", *_tiebreak_keys(df))
        .mapInArrow(
            pack_partition,
            StructType([*df.schema, *StructType.fromDDL(_PLACEMENT_SCHEMA)]),
        )
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Aggregate to one row per sequence, with its ``length``, token ``ids`` and ``pieces``."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "length", "doc_id", "piece"))
    )
    return packed.groupBy("sequence_id").agg(
        F.sum("length").alias("length"),
        F.expr("listagg(ids) WITHIN GROUP (ORDER BY `offset`)").alias("ids"),
        sorted_pieces.alias("pieces"),
    )


def _tiebreak_keys(df: DataFrame) -> list:
    """Return sort keys that distinguish pieces of different texts with the same id."""
    return [
        F.col(f"`{name}`") for name, dtype in df.dtypes if dtype in ("binary", "bigint")
    ]


def _lowest_set_bit(bits: int) -> int:
    return (bits & -bits).bit_length() - 1
