"""Approximate nearest neighbour search by inner product, using one pruned graph per shard.

Vectors are hash-partitioned by id into bounded shards, so clusters and duplicates cannot cause
skew. The graphs are stored as a table. Each query block searches every shard, and Spark merges the
results.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barcast.llm import pruned_graph
from barcast.llm.arrays import lengths_to_offsets, list_array, concat_ranges
from barcast.llm.frames import explode_range
from barcast.llm.pruned_graph import NO_NODE, GraphPruning
from barcast.workspace import materialize, repartition_by_keys

SHARD_ROWS = 8192
BLOCK_QUERIES = 8192

_MIN_SHARDS = 4
_SEARCH_BATCH_SIZE = 512
_NODE_SCHEMA = (
    "dimension int, shard long, node int, vec_ids array<long>, vector array<double>, "
    "edges array<int>"
)


@dataclass(frozen=True)
class GraphIndex:
    """Index with a ``nodes`` row per distinct vector in a shard, and a shard count per dimension.

    Rows ``(vec_id, embedding)`` are dropped from both candidates and queries if the id is null or
    the vector is null, zero or has a null or non-finite component. Duplicate ids keep the greatest
    vector. Only vectors of equal dimension are compared. Other columns are ignored.
    """

    nodes: DataFrame
    shards: dict[int, int]

    @classmethod
    def build(
        cls,
        embeddings: DataFrame,
        pruning: GraphPruning = GraphPruning(),
        shard_rows: int = SHARD_ROWS,
    ) -> Self:
        """Build an index over all valid embeddings."""

        def build_graph(shard: pa.Table) -> pa.Table:
            return _build_shard_nodes(shard, pruning)

        shard_counts = _partition_counts(embeddings, shard_rows, _MIN_SHARDS)
        sharded = _prepare_vectors(embeddings).withColumn(
            "shard", _partition_id(shard_counts)
        )
        grouped = repartition_by_keys(sharded, "dimension", "shard").groupBy(
            "dimension", "shard"
        )
        return cls(
            materialize(grouped.applyInArrow(build_graph, _NODE_SCHEMA), "graph-index"),
            shard_counts,
        )

    def search(
        self,
        queries: DataFrame,
        k: int,
        beam_width: int = 64,
        block_queries: int = BLOCK_QUERIES,
    ) -> DataFrame:
        """Return the top ``k`` ``(query_id, rank, vec_id, score)`` per query, excluding itself.

        Scores are double-precision inner products of the input vectors. Ties go to the smaller id.
        A larger ``beam_width`` improves recall, and the search is exact once it covers a shard.
        """

        def search_block(shard: pa.Table, query_block: pa.Table) -> pa.Table:
            return pa.concat_tables(
                _search_shard(shard, query_block, k, max(beam_width, k + 1))
            )

        block_counts = _partition_counts(queries, block_queries, 1)
        keys = ("dimension", "shard", "block")
        replicated_nodes = self.nodes.withColumn(
            "block", explode_range(_lookup_by_dimension(block_counts))
        )
        replicated_queries = (
            _prepare_vectors(queries)
            .withColumn("block", _partition_id(block_counts))
            .withColumn("shard", explode_range(_lookup_by_dimension(self.shards)))
        )
        candidates = (
            repartition_by_keys(replicated_nodes, *keys)
            .groupBy(*keys)
            .cogroup(repartition_by_keys(replicated_queries, *keys).groupBy(*keys))
            .applyInArrow(search_block, "query_id long, vec_id long, score double")
        )
        rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        ranked = candidates.withColumn("rank", F.row_number().over(rank_window))
        return ranked.filter(F.col("rank") <= k).select(
            "query_id", "rank", "vec_id", "score"
        )


def _filter_valid_embeddings(embeddings: DataFrame) -> DataFrame:
    vectors = embeddings.select(
        F.col("vec_id").cast("long"),
        F.col("embedding").cast("array<double>").alias("vector"),
        F.size("embedding").alias("dimension"),
    )
    is_finite = F.forall("vector", lambda x: F.abs(x) < math.inf)
    return vectors.filter(
        F.col("vec_id").isNotNull() & is_finite & F.exists("vector", lambda x: x != 0)
    )


def _prepare_vectors(embeddings: DataFrame) -> DataFrame:
    deduplicated = (
        _filter_valid_embeddings(embeddings)
        .groupBy("vec_id")
        .agg(F.max("vector").alias("vector"))
    )
    return deduplicated.withColumn("dimension", F.size("vector"))


def _partition_counts(
    embeddings: DataFrame, rows_per_partition: int, min_partitions: int
) -> dict[int, int]:
    counts = _filter_valid_embeddings(embeddings).groupBy("dimension").count().collect()
    return {
        dimension: max(min_partitions, math.ceil(n / rows_per_partition))
        for dimension, n in counts
    }


def _lookup_by_dimension(counts: dict[int, int]) -> Column:
    """Look up each row's ``dimension`` in ``counts``, returning null if it is missing."""
    keys, values = (
        F.lit(list(items)).cast("array<int>") for items in (counts, counts.values())
    )
    return F.map_from_arrays(keys, values)[F.col("dimension")].cast("long")


def _partition_id(counts: dict[int, int]) -> Column:
    return F.pmod(F.xxhash64("vec_id"), _lookup_by_dimension(counts))


def _column_to_matrix(table: pa.Table, name: str) -> np.ndarray:
    return pc.list_flatten(table[name]).to_numpy().reshape(len(table), -1)


def _build_shard_nodes(shard: pa.Table, pruning: GraphPruning) -> pa.Table:
    """Build a shard's graph, merging duplicate vectors so they do not fill up neighbour lists."""
    vectors, inverse_indices = np.unique(
        _column_to_matrix(shard, "vector"), axis=0, return_inverse=True
    )
    order = pruned_graph.insertion_order(vectors)
    vectors = vectors[order]
    nodes = np.argsort(order)[inverse_indices]
    ids = shard["vec_id"].to_numpy()
    edges = pruning.build(vectors).astype(np.int32)
    n_nodes = len(vectors)
    return pa.table(
        {
            "dimension": shard["dimension"][:n_nodes],
            "shard": shard["shard"][:n_nodes],
            "node": np.arange(n_nodes, dtype=np.int32),
            "vec_ids": list_array(ids[np.lexsort((ids, nodes))], np.bincount(nodes)),
            "vector": list_array(vectors.ravel(), np.full(n_nodes, vectors.shape[1])),
            "edges": list_array(edges.ravel(), np.full(n_nodes, edges.shape[1])),
        }
    )


def _search_shard(
    shard: pa.Table, query_block: pa.Table, k: int, beam_width: int
) -> Iterator[pa.Table]:
    """Yield each query's top ``k`` ids within one shard, reranked by exact score."""
    yield pa.schema(
        {"query_id": "int64", "vec_id": "int64", "score": "double"}
    ).empty_table()
    if len(shard) == 0:
        return
    shard = shard.sort_by("node")
    vectors = _column_to_matrix(shard, "vector")
    edges = _column_to_matrix(shard, "edges").astype(np.intp)
    ids = pc.list_flatten(shard["vec_ids"]).to_numpy()
    n_ids = pc.list_value_length(shard["vec_ids"]).to_numpy()
    for start in range(0, len(query_block), _SEARCH_BATCH_SIZE):
        batch = query_block.slice(start, _SEARCH_BATCH_SIZE)
        queries, query_ids = (
            _column_to_matrix(batch, "vector"),
            batch["vec_id"].to_numpy(),
        )
        beams = pruned_graph.search(vectors, edges, queries, beam_width)
        exact_scores = np.column_stack(
            [(queries * vectors[nodes]).sum(axis=1) for nodes in beams.T]
        )
        is_valid = beams != NO_NODE
        id_counts = np.minimum(n_ids[beams[is_valid]], k + 1)
        candidate_ids = ids[
            concat_ranges(lengths_to_offsets(n_ids)[beams[is_valid]], id_counts)
        ]
        query_rows = np.repeat(np.nonzero(is_valid)[0], id_counts)
        scores = np.repeat(exact_scores[is_valid], id_counts)
        order = np.lexsort((candidate_ids, -scores, query_rows))
        order = order[candidate_ids[order] != query_ids[query_rows[order]]]
        top_k = order[concat_ranges(0, np.bincount(query_rows[order])) < k]
        yield pa.table(
            {
                "query_id": query_ids[query_rows[top_k]],
                "vec_id": candidate_ids[top_k],
                "score": scores[top_k],
            }
        )
