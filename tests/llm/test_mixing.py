"""Tests for source mixing budgets and truncation against an iterative reference allocation."""

from collections import Counter
from dataclasses import replace

import pytest
from pytest import approx

from barcast.llm import queries
from barcast.llm.mixing import Mixture, cycled_weights, named_weights
from tests.llm import brute_force
from tests.llm.corpus import (
    DOCUMENTS_DDL,
    EDGE_CASE_TEXTS,
    generate_text,
    read_sample_table,
    with_clashing_columns,
)
from tests.support import make_dataframe, get_sample_tables_path, collect_sorted_tuples

DOCUMENT_SIZES_DDL = "doc_id long, source string, size long"


def assert_meets_targets(plan_pdf, weights, budget_share=1.0):
    plans_by_source = {
        source: plan_pdf[plan_pdf.source.isin([source])] for source in weights
    }
    sizes = {
        source: source_pdf["size"].sum()
        for source, source_pdf in plans_by_source.items()
    }
    targets = brute_force.targets(sizes, weights, budget_share * sum(sizes.values()), 3)
    for source, source_pdf in plans_by_source.items():
        assert set(source_pdf.source_size) == {sizes[source]}
        assert source_pdf.target.to_numpy() == approx(targets[source])
        assert source_pdf.taken.sum() == approx(targets[source], abs=0.5)
        epochs = (source_pdf.taken / source_pdf["size"]).dropna()
        assert (epochs % 1 != 0).sum() <= 1
        assert epochs.empty or epochs.max() <= min(3, epochs.min() + 1)


def test_query_samples_each_source_to_its_budget(spark):
    docs_pdf = read_sample_table("documents")
    plan_pdf = queries.source_mixing(spark, get_sample_tables_path("sf0.01")).toPandas()
    sizes = {
        doc_id: len(brute_force.words(text))
        for doc_id, text in zip(docs_pdf.doc_id, docs_pdf.text)
    }
    assert dict(zip(plan_pdf.doc_id, plan_pdf["size"])) == sizes
    assert_meets_targets(
        plan_pdf,
        {name: 1 + i % 3 for i, name in enumerate(sorted(set(docs_pdf.source)))},
    )


@pytest.mark.parametrize("budget_share", [0.4, 1.0, 5.0])
def test_redistributes_excess_budget_from_small_empty_and_null_sources(
    spark, budget_share
):
    doc_counts = {"": 2, "Z": 700, "a": 30, "～": 1, "😀": 90, None: 200}
    sizes = {
        source: [i % 7 or None for i in range(n)] for source, n in doc_counts.items()
    }
    rows = [(i // 2 or None, s, size) for s in sizes for i, size in enumerate(sizes[s])]
    mixture = Mixture(cycled_weights([1, 2, 3]), budget_share)
    plan_pdf = mixture.plan(
        make_dataframe(spark, rows * 2, DOCUMENT_SIZES_DDL)
    ).toPandas()
    assert len(plan_pdf) == 2 * len(rows)
    assert_meets_targets(
        plan_pdf, dict(zip(doc_counts, [1, 2, 3, 1, 2, 3])), budget_share
    )


def test_sampling_depends_on_seed_but_not_partitioning(spark):
    sizes_df = make_dataframe(
        spark, [(i, "ab"[i % 2], 1 + i % 5) for i in range(300)], DOCUMENT_SIZES_DDL
    )
    mixture = Mixture(named_weights({"a": 1}), budget_share=0.2)
    baseline = collect_sorted_tuples(mixture.plan(sizes_df))
    assert_meets_targets(mixture.plan(sizes_df).toPandas(), {"a": 1, "b": 0}, 0.2)
    assert (
        collect_sorted_tuples(
            replace(mixture, range_bits=2).plan(sizes_df.repartition(7))
        )
        == baseline
    )
    assert collect_sorted_tuples(replace(mixture, seed=1).plan(sizes_df)) != baseline


def test_apply_repeats_and_truncates_texts_to_exact_word_budget(spark):
    rows = [(i, text, None, "odd", None) for i, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [
        (100 + i // 2, generate_text(1000, i // 2), "en", None, 0) for i in range(10)
    ]
    docs_df = with_clashing_columns(make_dataframe(spark, rows, DOCUMENTS_DDL))
    mixed_df = Mixture(named_weights({"odd": 1, None: 2})).apply(docs_df)
    assert mixed_df.columns == docs_df.columns
    texts_by_id = {row[0]: row[1] for row in rows}
    word_counts = Counter()
    for row in mixed_df.collect():
        assert texts_by_id[row.doc_id].startswith(row.text)
        assert row.taken == row["with.point"] == "mine"
        word_counts[row.source] += len(brute_force.words(row.text))
    total_words = sum(len(brute_force.words(row[1])) for row in rows)
    assert word_counts == {
        "odd": round(total_words / 3),
        None: round(2 * total_words / 3),
    }
