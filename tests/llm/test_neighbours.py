"""Tests for graph-based nearest neighbour search against brute-force search."""

import math

import numpy as np
import pytest
from pytest import approx

from barcast.llm import pruned_graph, queries
from barcast.llm.neighbours import GraphIndex
from barcast.llm.pruned_graph import NO_NODE, GraphPruning
from tests.llm import brute_force
from tests.llm.corpus import read_sample_table, with_clashing_columns
from tests.support import make_dataframe, get_sample_tables_path, collect_sorted_tuples

EMBEDDINGS_DDL = "vec_id long, embedding array<float>"


def test_query_has_high_recall_and_exact_scores(spark):
    embeddings = read_sample_table("embeddings", "sf0.1")
    ids = embeddings.vec_id.to_numpy()
    vectors = np.stack(embeddings.embedding)
    results = (
        queries.nearest_neighbours(spark, get_sample_tables_path("sf0.1"))
        .toPandas()
        .sort_values("rank")
    )
    recalls = []
    for query_idx in np.flatnonzero(ids % 20 == 0):
        neighbours = results[results.query_id == ids[query_idx]]
        scores = dict(
            brute_force.find_nearest_neighbours(ids, vectors, query_idx, len(ids))
        )
        assert neighbours["rank"].tolist() == list(range(1, 21))
        assert neighbours.score.is_monotonic_decreasing
        assert neighbours.score.tolist() == approx(
            [scores[vec_id] for vec_id in neighbours.vec_id], abs=1e-15
        )
        recalls.append(neighbours.vec_id.isin(list(scores)[:20]).mean())
    assert np.mean(recalls) >= 0.95


@pytest.mark.parametrize("shape", ["sphere", "uneven lengths", "tight clusters"])
def test_recall_when_shard_size_far_exceeds_beam_width(shape):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(3000, 32))
    if shape == "tight clusters":
        vectors = vectors[np.arange(3000) % 15] + 0.05 * vectors
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    if shape == "uneven lengths":
        vectors *= rng.lognormal(0, 0.7, (3000, 1))
    vectors = vectors[pruned_graph.insertion_order(vectors)]
    approx_top_k = pruned_graph.search(
        vectors, GraphPruning().build(vectors), vectors[-200:], 64
    )[:, :10]
    exact_top_k = np.argsort(-vectors[-200:] @ vectors.T)[:, :10]
    assert (
        np.mean(
            [
                np.isin(actual, expected)
                for actual, expected in zip(approx_top_k, exact_top_k)
            ]
        )
        >= 0.9
    )


def test_relaxed_pruning_keeps_long_range_edge_that_strict_pruning_drops():
    points = np.array([[0, 0], [1, 0], [2, 0], [0, 3], [20, 0]], np.float32)
    candidates = np.array([[4, 3, NO_NODE, 2, 1]])
    strict, relaxed = (
        GraphPruning(degree=8, relaxation=factor).prune(
            points, np.array([0]), candidates
        )[0]
        for factor in (1, 1.2)
    )
    assert strict[strict != NO_NODE].tolist() == [1, 3]
    assert relaxed[relaxed != NO_NODE].tolist() == [1, 3, 4]


def test_search_skips_invalid_vectors_and_mismatched_dimensions(spark):
    invalid_vectors = (
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
    )
    rows = [
        (1, [1.0, 0.0]),
        (1, [1.0, 0.0]),
        (2, [-3.0, 0.0]),
        (3, [1.0]),
        (None, [1.0, 1.0]),
    ]
    df = with_clashing_columns(
        make_dataframe(spark, [*rows, *enumerate(invalid_vectors, 10)], EMBEDDINGS_DDL)
    )
    assert collect_sorted_tuples(GraphIndex.build(df).search(df, 5)) == [
        (1, 1, 2, -3.0),
        (2, 1, 1, -3.0),
    ]


def test_duplicate_vectors_tie_break_by_lowest_id_across_query_blocks(spark):
    df = make_dataframe(
        spark, [(i, [1.0, float(i % 3 == 0)]) for i in range(900)], EMBEDDINGS_DDL
    )
    index = GraphIndex.build(df, shard_rows=200)
    neighbours_df = index.search(df.where("vec_id IN (0, 1, 897)"), 3, block_queries=2)
    expected = {0: [3, 6, 9], 1: [0, 2, 3], 897: [0, 3, 6]}
    assert collect_sorted_tuples(neighbours_df, "query_id", "rank", "vec_id") == [
        (query_id, rank, vec_id)
        for query_id, ids in expected.items()
        for rank, vec_id in enumerate(ids, 1)
    ]
