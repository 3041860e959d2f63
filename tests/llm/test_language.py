"""Tests for cross-parsing against a substring search and for language ID on held-out documents."""

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from barcast.llm import queries
from barcast.llm.language import fit_languages
from barcast.llm.suffix_automaton import SuffixAutomaton
from tests.llm import brute_force
from tests.llm.corpus import (
    DOCUMENTS_DDL,
    EDGE_CASE_TEXTS,
    make_documents,
    generate_text,
    read_sample_table,
    with_clashing_columns,
)
from tests.support import make_dataframe, get_sample_tables_path, collect_sorted_tuples

GREEK_SYLLABLES = "κα λο μι ρεν τους"


@settings(deadline=None)
@given(
    st.text("abc", max_size=50),
    st.lists(st.text("abcd", max_size=30), min_size=1, max_size=5),
)
def test_phrase_counts_match_brute_force(reference, texts):
    padded = b"".join(text.encode().ljust(30, b"\0") for text in texts)
    columns = np.frombuffer(padded, np.uint8).reshape(-1, 30).T
    phrase_counts = SuffixAutomaton.of(reference.encode()).count_phrases(columns)
    assert list(phrase_counts) == [
        brute_force.count_phrases(text.encode(), reference.encode()) for text in texts
    ]


def test_identifies_language_of_held_out_documents(spark):
    result_pdf = (
        queries.language_id(spark, get_sample_tables_path("sf0.01"))
        .toPandas()
        .merge(read_sample_table("documents"))
    )
    assert len(result_pdf) == len(read_sample_table("documents"))
    assert result_pdf.score.between(0, 1).all()
    assert (result_pdf.lang_pred == result_pdf.lang)[result_pdf.held_out].mean() >= 0.98


def test_prediction_uses_full_text_and_handles_imbalanced_training_data(spark):
    training_rows = [
        (0, generate_text(4000, 0), "la"),
        (1, generate_text(40, 1, GREEK_SYLLABLES), "el"),
        (2, "unlabelled", None),
    ]
    model = fit_languages(
        make_dataframe(
            spark, [(*row, None, None) for row in training_rows], DOCUMENTS_DDL
        )
    )
    texts = (
        f"{generate_text(500, 2)} {generate_text(5000, 3, GREEK_SYLLABLES)}",
        generate_text(5, 4, GREEK_SYLLABLES).upper(),
        generate_text(5, 5),
    )
    predictions_df = model.identify(make_documents(spark, texts))
    assert collect_sorted_tuples(predictions_df, "doc_id", "lang_pred") == [
        (0, "el"),
        (1, "el"),
        (2, "la"),
    ]


def test_tie_resolves_to_first_language_with_zero_score(spark):
    docs_df = make_dataframe(
        spark,
        [(0, "same", "b", None, None), (1, "same", "a", None, None)],
        DOCUMENTS_DDL,
    )
    assert (
        collect_sorted_tuples(
            fit_languages(docs_df).identify(docs_df), "lang_pred", "score"
        )
        == [("a", 0)] * 2
    )


def test_language_is_undetermined_without_letters_or_training_data(spark):
    docs_df = with_clashing_columns(make_documents(spark, EDGE_CASE_TEXTS))
    letter_flags = [any(map(str.isalpha, text or "")) for text in EDGE_CASE_TEXTS]
    expected = [
        (i, "en" if has_letter else "und", has_letter, "mine")
        for i, has_letter in enumerate(letter_flags)
    ]
    predictions_df = fit_languages(docs_df).identify(docs_df.union(docs_df))
    assert collect_sorted_tuples(
        predictions_df, "doc_id", "lang_pred", "score", "found"
    ) == sorted(2 * expected)
    untrained_predictions_df = fit_languages(docs_df.limit(0)).identify(docs_df)
    assert set(
        collect_sorted_tuples(untrained_predictions_df, "lang_pred", "score")
    ) == {("und", 0)}
