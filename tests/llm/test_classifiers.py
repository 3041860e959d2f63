"""Tests for the quality and toxicity classifiers. The spam text and the insult are synthetic."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pytest import approx

from barcast.llm import quality_classifier, queries, recurrent
from barcast.llm.quality_classifier import fit_quality_classifier
from barcast.llm.toxicity import WINDOW_STRIDE, WINDOW_WORDS, WordWindows, fit_toxicity
from barcast.llm.training import held_out
from barcast.sources.tables import read_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    make_labels,
    generate_text,
    read_sample_table,
    with_clashing_columns,
)
from tests.support import get_sample_tables_path, collect_sorted_tuples

INSULT = "zorgwit"
JUNK = "BUY!! NOW!! " * 40


def insert_text(text: str, snippet: str, position: int) -> str:
    words = text.split()
    return " ".join([*words[:position], snippet, *words[position:]])


def fit_on_injected_text(spark, fit, snippet, label):
    """Fit a model on a corpus where every fourth document contains ``snippet`` and has ``label``."""
    texts = [
        insert_text(generate_text(300, i), snippet * (i % 4 == 0), 7 * i % 300)
        for i in range(160)
    ]
    labels_df = make_labels(
        spark, (label if i % 4 == 0 else 1 - label for i in range(160))
    )
    return fit(with_clashing_columns(make_documents(spark, texts)), labels_df)


def assert_gradient(loss_fn, values, gradient, rng):
    direction = rng.normal(size=values.shape)
    values += 1e-6 * direction
    loss_plus = loss_fn()
    values -= 2e-6 * direction
    loss_minus = loss_fn()
    values += 1e-6 * direction
    assert (gradient * direction).sum() == approx(
        (loss_plus - loss_minus) / 2e-6, rel=1e-4
    )


def cross_entropy(logits, targets, weights):
    return np.mean(weights * (np.logaddexp(0, logits) - targets * logits))


def test_attention_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    initial_params = quality_classifier.init_parameters(rng)
    params = {
        name: rng.normal(0, 0.3, values.shape)
        for name, values in initial_params.items()
    }
    bags = (rng.random((9, quality_classifier.N_FEATURES)), np.array([1, 5, 3]))
    targets_and_weights = (np.array([1, 0, 1]), np.array([0.5, 1.0, 1.5]))

    def compute_loss():
        return cross_entropy(
            quality_classifier.forward(params, *bags).log_odds, *targets_and_weights
        )

    for name, gradient in quality_classifier.compute_gradients(
        params, *bags, *targets_and_weights
    ).items():
        assert_gradient(compute_loss, params[name], gradient, rng)


def test_recurrent_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    initial_params = recurrent.initial_parameters(4, rng)
    params = {
        name: rng.normal(0, 0.5, values.shape)
        for name, values in initial_params.items()
    }
    inputs = rng.normal(size=(6, 3, 4))
    mask = np.arange(6)[:, None] < [6, 1, 4]
    targets_and_weights = (np.array([1, 0, 1]), np.array([0.5, 1.0, 1.5]))

    def compute_loss():
        return cross_entropy(
            recurrent.log_odds(params, inputs, mask), *targets_and_weights
        )

    param_gradients, input_gradient = recurrent.gradients(
        params, inputs, mask, *targets_and_weights
    )
    assert_gradient(compute_loss, inputs, input_gradient, rng)
    for name, gradient in param_gradients.items():
        assert_gradient(compute_loss, params[name], gradient, rng)


def test_attention_focuses_on_single_spam_passage(spark):
    model = fit_on_injected_text(spark, fit_quality_classifier, JUNK, label=0)
    spam_texts = pa.array([insert_text(generate_text(2000, 999), JUNK, 2000)])
    features = quality_classifier.passage_features(spam_texts)
    assert (
        quality_classifier.forward(model.parameters, *features).attention[-2:].sum()
        > 0.5
    )
    assert (
        model.scores(spam_texts)
        < 0.3
        < 0.9
        < model.scores(pa.array([generate_text(2000, 999)]))
    )


def test_detects_insult_and_spelling_variant_anywhere_in_long_text(spark):
    model = fit_on_injected_text(spark, fit_toxicity, INSULT, label=1)
    clean_text = generate_text(20_000, 999)
    positions = (0, WINDOW_STRIDE, WINDOW_WORDS - 1, 12_345, 20_000)
    toxic_texts = [
        insert_text(clean_text, word, position)
        for position in positions
        for word in (INSULT, "Zorgwits!")
    ]
    assert (
        model.scores(pa.array(toxic_texts)).min()
        > 0.5
        > model.scores(pa.array([clean_text]))
    )


def test_false_positive_rate_on_unseen_texts_is_low_with_few_toxic_examples(spark):
    tables_dir = get_sample_tables_path("sf0.01")
    labels_df = queries.read_training_labels(spark, tables_dir, "toxic")
    model = fit_toxicity(read_table(spark, tables_dir, "documents"), labels_df)
    labelled_pdf = (
        read_sample_table("documents", "sf0.1")
        .merge(read_sample_table("labels", "sf0.1"))
        .dropna()
    )
    unseen_pdf = labelled_pdf[
        ~labelled_pdf.text.isin(read_sample_table("documents").text)
    ]
    flagged = model.scores(pa.array(unseen_pdf.text.tolist())) >= 0.5
    assert flagged[unseen_pdf.toxic == 0].mean() < 0.02
    assert flagged[unseen_pdf.toxic == 1].mean() > 2 / 3


def test_windows_overlap_and_cover_every_word():
    lengths = (0, 1, WINDOW_WORDS, WINDOW_WORDS + 1, 1000)
    windows = WordWindows.of(pa.array(" ".join(map(str, range(n))) for n in lengths))
    window_iter = iter(windows.texts(np.arange(windows.counts.sum())).to_pylist())
    for n_words, n_windows in zip(lengths, windows.counts):
        doc_windows = [list(map(int, next(window_iter))) for _ in range(n_windows)]
        assert {word for window in doc_windows for word in window} == set(
            range(n_words)
        )
        assert all(
            current[0] < previous[-1]
            for previous, current in zip(doc_windows, doc_windows[1:])
        )


@pytest.mark.parametrize(
    ("query", "column", "threshold"),
    [(queries.quality_classifier, "quality", 0.3), (queries.toxicity, "toxic", 0.5)],
)
def test_held_out_recall_is_high_for_both_classes(spark, query, column, threshold):
    result_pdf = query(spark, get_sample_tables_path("sf0.1")).toPandas()
    assert sorted(result_pdf.doc_id) == sorted(
        read_sample_table("documents", "sf0.1").doc_id
    )
    assert (result_pdf.predicted == (result_pdf.score >= threshold)).all()
    held_out_pdf = result_pdf[result_pdf.held_out].merge(
        read_sample_table("labels", "sf0.1")
    )
    assert (held_out_pdf.predicted == held_out_pdf[column]).groupby(
        held_out_pdf[column]
    ).mean().min() >= 0.9


@pytest.mark.parametrize(
    "query", [queries.quality_classifier, queries.toxicity, queries.language_id]
)
def test_held_out_labels_languages_and_sources_do_not_leak_into_scores(
    spark, tmp_path, query
):
    tables_dir = get_sample_tables_path("sf0.001")
    flipped_labels = {
        name: F.abs(F.col(name) - held_out().cast("int"))
        for name in ("quality", "toxic")
    }
    masked_metadata = {
        "lang": F.when(held_out(), "xx").otherwise(F.col("lang")),
        "source": F.lit("other"),
    }
    for name, overrides in (("labels", flipped_labels), ("documents", masked_metadata)):
        modified_df = read_table(spark, tables_dir, name).withColumns(overrides)
        modified_df.write.parquet(f"{tmp_path}/{name}.parquet")
    before = dict(collect_sorted_tuples(query(spark, tables_dir), "doc_id", "score"))
    after = dict(collect_sorted_tuples(query(spark, str(tmp_path)), "doc_id", "score"))
    assert after == approx(before, abs=1e-5)


@pytest.mark.parametrize("known", [[], [1] * 14, [0] * 14, [0, 1, 1, None, 0, 1]])
@pytest.mark.parametrize("fit", [fit_quality_classifier, fit_toxicity])
def test_edge_case_texts_get_valid_scores_for_any_labels(spark, fit, known):
    docs_df = make_documents(spark, EDGE_CASE_TEXTS)
    model = fit(docs_df, make_labels(spark, known), steps=2)
    scores = [
        score
        for _, score in collect_sorted_tuples(
            docs_df.union(docs_df).select("doc_id", model.score())
        )
    ]
    assert scores[:6] == [0] * 6
    assert scores[::2] == approx(scores[1::2], abs=1e-6)
    assert all(0 <= score <= 1 for score in scores)
