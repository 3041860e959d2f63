"""Assess document quality from text statistics using two fixed rules and gradient-boosted trees."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from barcast.llm.arrays import sigmoid, struct_array
from barcast.llm.boosting import GradientBoosting, FlatTrees
from barcast.llm.statistics import COUNTS, text_counts
from barcast.llm.text import map_texts
from barcast.llm.training import SampleBounds, collect_sample, labelled_sample

SAMPLE_BOUNDS = SampleBounds(rows=10_000, text_bytes=256 * 2**20)

# Each feature is (numerator count, optional denominator count, monotonic constraint).
FEATURES = (
    ("n_words", None, 1),
    ("word_chars", "n_words", 0),
    ("n_lines", "n_words", 0),
    ("n_numeric_words", "n_words", 0),
    ("n_punctuated_words", "n_words", 0),
    ("n_symbols", "n_words", -1),
    ("n_dup_lines", "n_lines", -1),
    ("n_repeat_words", "n_words", -1),
    ("n_shouted_words", "n_words", -1),
    ("n_letterless_words", "n_words", -1),
)

_COUNT_SCHEMA = ", ".join(f"{name} long" for name in COUNTS)


@dataclass(frozen=True)
class QualityRules:
    """Quality filter whose monotonic constraints ensure that more noise never raises a score."""

    trees: FlatTrees
    min_words: int = 50
    max_repeated_percent: int = 50
    min_score: float = 0.5

    def assess(self, docs: DataFrame) -> DataFrame:
        """Add the per-document ``COUNTS``, ``score``, ``base_failed`` and ``kept`` columns.

        A document is kept if it passes the fixed rules and scores at least ``min_score``. Null and
        empty texts have no words and fail. Rows are evaluated independently, without a shuffle.
        Input columns are preserved unless an output column has the same name.
        """

        def compute_metrics(texts: pa.Array) -> pa.Array:
            counts = text_counts(texts)
            return struct_array(
                **counts,
                score=sigmoid(self.trees.log_odds(_build_feature_matrix(counts))),
            )

        metrics_col = map_texts(
            compute_metrics, f"{_COUNT_SCHEMA}, score double", "text"
        )
        metrics = {name: metrics_col[name] for name in (*COUNTS, "score")}
        is_repetitive = (
            100 * metrics["n_repeat_words"]
            > self.max_repeated_percent * metrics["n_words"]
        )
        base_failed = (metrics["n_words"] < self.min_words) | is_repetitive
        passes_filter = ~base_failed & (metrics["score"] >= self.min_score)
        return docs.withColumns(
            {**metrics, "base_failed": base_failed, "kept": passes_filter}
        )


def fit_quality_rules(
    docs: DataFrame,
    labels: DataFrame,
    bounds: SampleBounds = SAMPLE_BOUNDS,
    boosting: GradientBoosting = GradientBoosting(),
) -> QualityRules:
    """Train on a sample of ``labels (doc_id, label)``, where 1 marks a high-quality document.

    Counts are collected to the driver instead of the sampled text. With no labels, every score is
    0.5, so only the fixed rules take effect.
    """
    counts_col = map_texts(
        lambda texts: struct_array(**text_counts(texts)), _COUNT_SCHEMA, "text"
    )
    sample_df = labelled_sample(docs, labels, bounds).withColumn("counts", counts_col)
    columns = collect_sample(sample_df.select("key", "label", "weight", "counts.*"))
    sample = {name: values.to_numpy() for name, values in columns.items()}
    constraints = np.array([constraint for *_, constraint in FEATURES])
    trees = boosting.fit(
        _build_feature_matrix(sample), sample["label"], sample["weight"], constraints
    )
    return QualityRules(trees)


def _build_feature_matrix(counts: dict[str, np.ndarray]) -> np.ndarray:
    return np.column_stack(
        [
            counts[name] / (np.maximum(counts[denom], 1) if denom else 1)
            for name, denom, _ in FEATURES
        ]
    )
