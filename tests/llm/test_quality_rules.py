"""Tests for document statistics (against brute force) and boosted-tree monotonic constraints."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from barcast.llm import queries
from barcast.llm.boosting import GradientBoosting
from barcast.llm.quality_rules import fit_quality_rules
from barcast.llm.statistics import COUNTS, text_counts
from barcast.llm.training import held_out
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    make_labels,
    read_sample_table,
    with_clashing_columns,
)
from tests.support import get_sample_tables_path, collect_sorted_tuples

BASE_COUNTS = COUNTS[:5]


@settings(deadline=None)
@given(st.lists(st.text("ab#é😀  \n\n\r ", max_size=40), min_size=1, max_size=6))
def test_text_counts_match_brute_force(texts):
    counts = text_counts(pa.array(["before", *texts])[1:])
    assert list(zip(*(counts[name] for name in BASE_COUNTS))) == list(
        map(brute_force.base_counts, texts)
    )


def test_monotonic_constraints_hold_for_non_monotonic_labels():
    rng = np.random.default_rng(0)
    features = rng.random((3000, 3))
    signal = features[:, 0] - features[:, 1] + np.sin(12 * features).sum(axis=1) / 3
    model = GradientBoosting().fit(
        features, (signal > 0) * 1, np.ones(3000), np.array([1, -1, 0])
    )
    assert np.mean((model.log_odds(features) > 0) == (signal > 0)) > 0.8
    score_deltas = [
        model.log_odds(features + step) - model.log_odds(features)
        for step in 0.1 * np.eye(3)
    ]
    assert [(delta.min() < -1e-12, delta.max() > 1e-12) for delta in score_deltas] == [
        (False, True),
        (True, False),
        (True, True),
    ]


def test_query_returns_exact_counts_and_matches_held_out_labels(spark):
    assessed_df = queries.quality_rules(spark, get_sample_tables_path("sf0.01"))
    docs = (
        assessed_df.withColumn("held_out", held_out())
        .toPandas()
        .merge(read_sample_table("documents"))
    )
    assert list(docs[list(BASE_COUNTS)].itertuples(False)) == list(
        map(brute_force.base_counts, docs.text)
    )
    assert docs.base_failed.equals(
        (docs.n_words < 50) | (2 * docs.n_repeat_words > docs.n_words)
    )
    assert not docs.kept[docs.base_failed].any()
    held_out_docs = docs[docs.held_out & ~docs.base_failed].merge(
        read_sample_table("labels")
    )
    assert held_out_docs.quality.nunique() == 2
    assert (held_out_docs.kept == held_out_docs.quality).mean() >= 0.98


def test_edge_case_rows_fall_back_to_base_rules_without_labels(spark):
    unique_words = [f"w{i}" for i in range(50)]
    boundary_cases = (
        unique_words[:49],
        unique_words,
        unique_words[:45] + unique_words[:15],
        unique_words[:44] + unique_words[:15],
    )
    texts = [*EDGE_CASE_TEXTS, *map(" ".join, boundary_cases)]
    docs_df = with_clashing_columns(make_documents(spark, texts))
    assessed_df = fit_quality_rules(docs_df, make_labels(spark, [])).assess(
        docs_df.union(docs_df)
    )
    expected_kept = [
        *[False] * (len(EDGE_CASE_TEXTS) - 1),
        True,
        False,
        True,
        True,
        False,
    ]
    expected = [
        (i, *brute_force.base_counts(text), expected_kept[i], "mine")
        for i, text in enumerate(texts)
    ]
    assert collect_sorted_tuples(
        assessed_df, "doc_id", *BASE_COUNTS, "kept", "found"
    ) == sorted(2 * expected)
