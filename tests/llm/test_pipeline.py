"""End-to-end tests for the corpus pipeline, and empty-input tests for every corpus query."""

from fractions import Fraction

import pytest
from pytest import approx

import corpus_pipeline
from barcast.llm import queries
from barcast.sources.tables import read_table
from barcast.workspace import materialize
from tests.llm import brute_force
from tests.llm.corpus import (
    DOCUMENTS_DDL,
    EDGE_CASE_TEXTS,
    read_sample_table,
    with_clashing_columns,
)
from tests.support import make_dataframe, get_sample_tables_path, run_concurrently

TEXT_QUERIES = (
    queries.jaccard_join,
    queries.best_fit_packing,
    queries.source_mixing,
    queries.quality_rules,
    queries.quality_classifier,
    queries.language_id,
    queries.toxicity,
    queries.secret_scan,
)
ALL_JOBS = (corpus_pipeline.run, *TEXT_QUERIES, queries.nearest_neighbours)


def n_words(docs) -> int:
    return sum(len(brute_force.words(text)) for text in docs.text)


def test_each_stage_transforms_previous_stage_output(spark):
    tables_path = get_sample_tables_path("sf0.01")
    docs_df = read_table(spark, tables_path, "documents")
    outputs = []
    for name, stage in corpus_pipeline.STAGES:
        docs_df = materialize(stage(spark, docs_df, tables_path), name)
        outputs.append(docs_df.toPandas())
    filtered, deduplicated, redacted, mixed, packed = outputs
    assert all(
        output.dtypes.equals(read_sample_table("documents").dtypes)
        for output in outputs[:-1]
    )

    labels = read_sample_table("labels")
    assert (labels.doc_id.isin(filtered.doc_id) == labels.quality).mean() >= 0.98
    shingle_sets = {
        doc_id: brute_force.shingles(text, 5)
        for doc_id, text in zip(filtered.doc_id, filtered.text)
    }
    component_ids = brute_force.connected_components(
        shingle_sets, brute_force.find_similar_pairs(shingle_sets, Fraction(4, 5))
    )
    assert (
        sorted(deduplicated.doc_id)
        == sorted(redacted.doc_id)
        == sorted(set(component_ids.values()))
    )
    joined = deduplicated.merge(redacted, on="doc_id")
    has_secrets = joined.text_x.map(brute_force.base_secrets).map(bool)
    assert has_secrets.any()
    assert (has_secrets == (joined.text_x != joined.text_y)).all()
    assert not any(map(brute_force.base_secrets, redacted.text))
    assert n_words(mixed) == approx(
        n_words(redacted), abs=redacted.source.nunique() / 2
    )
    assert mixed.doc_id.value_counts().max() <= 3
    assert (mixed.n_chars == mixed.text.str.len()).all()
    assert sorted(packed.doc_id[packed.piece == 0]) == sorted(mixed.doc_id)


def test_pipeline_handles_edge_case_and_duplicate_rows(spark, tmp_path):
    rows = [
        (i or None, text, None, None, None)
        for i, text in enumerate(EDGE_CASE_TEXTS[::-1])
    ]
    docs_df = with_clashing_columns(make_dataframe(spark, rows * 2, DOCUMENTS_DDL))
    docs_df.write.parquet(f"{tmp_path}/documents.parquet")
    labels_df = make_dataframe(
        spark, [(None, 1, 1), (1, None, None)], "doc_id long, quality int, toxic int"
    )
    labels_df.write.parquet(f"{tmp_path}/labels.parquet")
    distinct_shingle_sets = {
        brute_force.shingles(text, 5) for text in EDGE_CASE_TEXTS
    } - {frozenset()}
    packed_df = corpus_pipeline.run(spark, str(tmp_path))
    assert packed_df.where("piece = 0").count() == len(distinct_shingle_sets)


@pytest.fixture(scope="module")
def no_rows(spark, tmp_path_factory):
    tables_path = tmp_path_factory.mktemp("no-corpus")
    for name in ("documents", "labels", "embeddings"):
        df = read_table(spark, get_sample_tables_path("sf0.001"), name)
        df.limit(0).write.parquet(f"{tables_path}/{name}.parquet")
    yield from run_concurrently(
        lambda job: job(spark, str(tables_path)).collect(), ALL_JOBS
    )


@pytest.mark.parametrize("job", ALL_JOBS)
def test_empty_input_returns_no_rows(no_rows, job):
    assert no_rows[job].result() == []


@pytest.fixture(scope="module")
def no_words(spark, tmp_path_factory):
    tables_path = tmp_path_factory.mktemp("no-words")
    # The last text is deliberately invalid UTF-8.
    rows = [
        (i, text, "en", None) for i, text in enumerate((None, b"", b" \n", b"\xff\xc3"))
    ]
    docs_df = make_dataframe(
        spark, rows, "doc_id long, text binary, lang string, source string"
    )
    docs_df.withColumn("text", docs_df.text.cast("string")).write.parquet(
        f"{tables_path}/documents.parquet"
    )
    labels_df = docs_df.selectExpr("doc_id", "1 AS quality", "int(doc_id % 2) AS toxic")
    labels_df.write.parquet(f"{tables_path}/labels.parquet")
    yield from run_concurrently(
        lambda query: query(spark, str(tables_path)).collect(), TEXT_QUERIES
    )


@pytest.mark.parametrize("query", TEXT_QUERIES)
def test_blank_or_invalid_utf8_texts_return_one_row_each(no_words, query):
    assert sorted(row.doc_id for row in no_words[query].result()) == [0, 1, 2, 3]
