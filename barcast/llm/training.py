"""Shared classifier training utilities: holdout split, bounded sampling and an optimiser."""

from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from barcast.llm.text import sanitize_text
from barcast.workspace import cached, create_small_dataframe

FOLDS = 5
MAX_CLASSES = 500

Parameters = dict[str, np.ndarray]


def held_out(id_col: str = "doc_id") -> Column:
    """Return whether a document is in the 20% evaluation holdout, or null if its id is null."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % FOLDS == 0


@dataclass(frozen=True)
class SampleBounds:
    """Per-class limits on a training sample: the number of distinct texts and their total bytes."""

    rows: int
    text_bytes: int


def labelled_sample(
    docs: DataFrame, labels: DataFrame, bounds: SampleBounds
) -> DataFrame:
    """Draw a hash-based stratified sample of whole texts as ``(key, text, label, weight)``.

    ``labels`` has ``doc_id`` and ``label``. Null labels, null ids and empty texts are dropped, and
    texts are deduplicated per label. Weights restore the original class proportions and average 1.
    The sample does not depend on partitioning. If every text in a class exceeds the byte limit on
    its own, the class is represented by one text truncated to the limit.
    """
    texts = docs.select("doc_id", sanitize_text().alias("text")).withColumn(
        "key", F.xxhash64("text")
    )
    candidates = (
        texts.select("doc_id", "key", F.octet_length("text").alias("n_bytes"))
        .join(labels.select("doc_id", "label").dropna().distinct(), "doc_id")
        .groupBy("label", "key")
        .agg(F.min("doc_id").alias("doc_id"), F.max("n_bytes").alias("n_bytes"))
        .filter(F.col("n_bytes") > 0)
    )
    with cached(candidates):
        class_counts = dict(
            candidates.groupBy("label").count().limit(MAX_CLASSES + 1).collect()
        )
        if len(class_counts) > MAX_CLASSES:
            raise ValueError(f"The labels have more than {MAX_CLASSES} distinct values")
        sampled_rows = _limit_to_bounds(
            _collect_lowest_keys(candidates, class_counts, bounds), bounds
        )
    sample_counts = Counter(row.label for row in sampled_rows)
    sample_fraction = len(sampled_rows) / max(sum(class_counts.values()), 1)
    weights = {
        label: sample_fraction * class_counts[label] / n
        for label, n in sample_counts.items()
    }
    dtypes = dict(candidates.dtypes)
    sampled_keys = create_small_dataframe(
        docs.sparkSession,
        [(row.doc_id, row.key, row.label, weights[row.label]) for row in sampled_rows],
        f"doc_id {dtypes['doc_id']}, key long, label {dtypes['label']}, weight double",
    )
    return (
        texts.join(F.broadcast(sampled_keys), ["doc_id", "key"])
        .select(
            "key",
            F.substring("text", 1, bounds.text_bytes).alias("text"),
            "label",
            "weight",
        )
        .distinct()
    )


def collect_sample(sample: DataFrame) -> dict[str, pa.Array]:
    """Collect a bounded sample to the driver as Arrow columns, in deterministic row order."""
    table = sample.toArrow().sort_by([("key", "ascending"), ("label", "ascending")])
    return {name: table[name].combine_chunks() for name in table.column_names}


def _collect_lowest_keys(
    candidates: DataFrame, class_counts: dict, bounds: SampleBounds
) -> list[Row]:
    """Collect about twice the row limit per class, using a per-class threshold on the hash key."""
    if not class_counts:
        return []
    count_map = F.create_map(
        *(F.lit(value) for entry in class_counts.items() for value in entry)
    )
    expected_rank = (F.col("key") / 2.0**64 + 0.5) * count_map[F.col("label")]
    per_class = 2 * bounds.rows + 50
    filtered = candidates.filter(expected_rank <= per_class)
    return filtered.orderBy(expected_rank).head(2 * per_class * len(class_counts))


def _limit_to_bounds(rows: list[Row], bounds: SampleBounds) -> list[Row]:
    """Select rows in key order up to the per-class limits.

    Oversized texts are considered last so that they do not exhaust the byte budget.
    """
    n_rows = Counter()
    n_bytes = Counter()
    selected = []
    for row in sorted(
        rows, key=lambda row: (max(row.n_bytes, bounds.text_bytes // 8), row.key)
    ):
        within_budget = n_bytes[row.label] + row.n_bytes <= bounds.text_bytes
        if n_rows[row.label] < (bounds.rows if within_budget else 1):
            n_rows[row.label] += 1
            n_bytes[row.label] += row.n_bytes
            selected.append(row)
    return selected


class Adam:
    """Adam optimiser with decoupled weight decay (AdamW). Updates parameters in place."""

    def __init__(self, parameters: Parameters, weight_decay: float = 0.0):
        self._parameters = parameters
        self._decay = weight_decay
        self._steps = 0
        self._means = {name: np.zeros_like(value) for name, value in parameters.items()}
        self._squares = {
            name: np.zeros_like(value) for name, value in parameters.items()
        }

    def step(self, gradients: Parameters, learning_rate: float) -> None:
        """Apply one bias-corrected update, with a step size of about ``learning_rate``."""
        self._steps += 1
        for name, gradient in gradients.items():
            self._means[name] += 0.1 * (gradient - self._means[name])
            self._squares[name] += 0.01 * (gradient**2 - self._squares[name])
            m_hat = self._means[name] / (1 - 0.9**self._steps)
            v_hat = self._squares[name] / (1 - 0.99**self._steps)
            param = self._parameters[name]
            param -= learning_rate * (
                m_hat / (np.sqrt(v_hat) + 1e-8) + self._decay * param
            )
