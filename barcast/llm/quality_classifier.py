"""Score document quality with attention-based multiple-instance learning.

Each document is a bag of passages, labelled only at the bag level. Passages are encoded and pooled
with gated attention (Ilse, Tomczak and Welling, 2018), and the pooled encoding is scored.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame

from barcast.llm.arrays import (
    lengths_to_offsets,
    hash_strings,
    list_array,
    parent_indices,
    concat_ranges,
    sigmoid,
)
from barcast.llm.statistics import word_shapes
from barcast.llm.text import TokenizedWords, map_texts
from barcast.llm.training import (
    Adam,
    Parameters,
    SampleBounds,
    collect_sample,
    labelled_sample,
)

SAMPLE_BOUNDS = SampleBounds(rows=5_000, text_bytes=16 * 2**20)
PASSAGE_WORDS = 64

_LENGTH_BINS, _WORD_BINS = 8, 64
_SHAPE_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(
    np.float64
)
N_FEATURES = _SHAPE_BITS.shape[1] + _LENGTH_BINS + _WORD_BINS + 3
# Scale down the many word-length and word-hash features to avoid overitting a small sample.
_SPELLING_SCALE = 0.2

_ENCODING, _ATTENTION = 32, 16
_BATCH_DOCS = 64
_LEARNING_RATE = 0.02
_WEIGHT_DECAY = 0.05


@dataclass(frozen=True)
class QualityClassifier:
    """Classifier made up of a passage encoder, gated attention pooling and a linear scorer."""

    parameters: Parameters

    def score(self, text: Column | str = "text") -> Column:
        """Return the probability that a text is high quality, or 0 if it is null or has no words."""
        return map_texts(lambda texts: pa.array(self.scores(texts)), "double", text)

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return quality probabilities for an in-memory array of non-null texts."""
        features, bag_sizes = passage_features(texts)
        scores = np.zeros(len(texts))
        scores[bag_sizes > 0] = sigmoid(
            forward(self.parameters, features, bag_sizes[bag_sizes > 0]).log_odds
        )
        return scores


def fit_quality_classifier(
    docs: DataFrame,
    labels: DataFrame,
    bounds: SampleBounds = SAMPLE_BOUNDS,
    steps: int = 600,
    seed: int = 0,
) -> QualityClassifier:
    """Train on a sample of ``labels (doc_id, label)``, where 1 marks a high-quality document.

    Passage features are collected to the driver instead of the sampled text. With no labels,
    every text containing at least one word scores 0.5.
    """
    features_col = map_texts(_flat_features, "array<float>", "text").alias("passages")
    sample = collect_sample(
        labelled_sample(docs, labels, bounds).select("*", features_col).drop("text")
    )
    features = sample["passages"].flatten().to_numpy().reshape(-1, N_FEATURES)
    bag_sizes = pc.list_value_length(sample["passages"]).to_numpy() // N_FEATURES
    offsets = lengths_to_offsets(bag_sizes)
    non_empty_bags = np.flatnonzero(bag_sizes)
    targets = sample["label"].to_numpy()
    weights = sample["weight"].to_numpy()

    rng = np.random.default_rng(seed)
    parameters = init_parameters(rng)
    optimiser = Adam(parameters, _WEIGHT_DECAY)
    for step in range(steps if len(non_empty_bags) else 0):
        batch = rng.choice(non_empty_bags, _BATCH_DOCS)
        inputs = features[concat_ranges(offsets[batch], bag_sizes[batch])]
        grads = compute_gradients(
            parameters, inputs, bag_sizes[batch], targets[batch], weights[batch]
        )
        optimiser.step(grads, _LEARNING_RATE * (1 - step / steps))
    return QualityClassifier(parameters)


def passage_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a feature matrix with one row per passage, and the passage count of each text.

    Each text is split evenly into passages of at most ``PASSAGE_WORDS`` words. Features are the
    fractions of a passage's words by character class, length, hash bucket and repetition.
    """
    words = TokenizedWords.of(texts)
    bag_sizes = -(-words.counts // PASSAGE_WORDS)
    text_ids = parent_indices(words.counts)
    positions = concat_ranges(0, words.counts)
    passage_ids = (
        lengths_to_offsets(bag_sizes)[text_ids]
        + positions * bag_sizes[text_ids] // words.counts[text_ids]
    )
    n_passages = int(bag_sizes.sum())

    def histogram(bin_ids: np.ndarray, n_bins: int) -> np.ndarray:
        flat_idx = passage_ids * n_bins + bin_ids.astype(np.intp)[words.ids]
        return np.bincount(flat_idx, minlength=n_passages * n_bins).reshape(-1, n_bins)

    length_bins = np.minimum(
        pc.utf8_length(words.vocabulary).to_numpy() // 2, _LENGTH_BINS - 1
    )
    is_adjacent_repeat = (words.ids == np.roll(words.ids, 1)) & (positions > 0)
    repeat_masks = (
        is_adjacent_repeat,
        words.in_repeated_window(1),
        words.in_repeated_window(3),
    )
    n_words = np.bincount(passage_ids, minlength=n_passages)[:, None]
    counts = np.column_stack(
        [
            histogram(word_shapes(words.vocabulary), len(_SHAPE_BITS)) @ _SHAPE_BITS,
            histogram(length_bins, _LENGTH_BINS) * _SPELLING_SCALE,
            histogram(hash_strings(words.vocabulary) % _WORD_BINS, _WORD_BINS)
            * _SPELLING_SCALE,
            *(
                np.bincount(passage_ids[mask], minlength=n_passages)
                for mask in repeat_masks
            ),
        ]
    )
    return (counts / n_words).astype(np.float32), bag_sizes


class Activations(NamedTuple):
    """Forward-pass activations. The first four fields are per passage and the rest are per bag."""

    encoded: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    pooled: np.ndarray
    log_odds: np.ndarray


def init_parameters(rng: np.random.Generator) -> Parameters:
    """Initialise hidden weights randomly and the scorer to zero, so predictions start at 0.5."""
    return {
        "encoder": rng.normal(0, 0.3, (N_FEATURES, _ENCODING)),
        "encoder_bias": np.zeros(_ENCODING),
        "content": rng.normal(0, _ENCODING**-0.5, (_ENCODING, _ATTENTION)),
        "gate": rng.normal(0, _ENCODING**-0.5, (_ENCODING, _ATTENTION)),
        "attention": rng.normal(0, _ATTENTION**-0.5, _ATTENTION),
        "scorer": np.zeros(_ENCODING),
        "scorer_bias": np.zeros(1),
    }


def forward(
    parameters: Parameters, features: np.ndarray, bag_sizes: np.ndarray
) -> Activations:
    """Run the forward pass on bags of ``bag_sizes`` passages. Every bag must be non-empty."""
    offsets = lengths_to_offsets(bag_sizes)[:-1]
    bag_ids = parent_indices(bag_sizes)
    encoded = np.tanh(features @ parameters["encoder"] + parameters["encoder_bias"])
    content = np.tanh(encoded @ parameters["content"])
    gate = sigmoid(encoded @ parameters["gate"])
    attn_logits = (content * gate) @ parameters["attention"]
    attention = np.exp(attn_logits - np.maximum.reduceat(attn_logits, offsets)[bag_ids])
    attention /= np.add.reduceat(attention, offsets)[bag_ids]
    pooled = np.add.reduceat(attention[:, None] * encoded, offsets)
    logits = pooled @ parameters["scorer"] + parameters["scorer_bias"]
    return Activations(encoded, content, gate, attention, pooled, logits)


def compute_gradients(
    parameters: Parameters,
    features: np.ndarray,
    bag_sizes: np.ndarray,
    labels: np.ndarray,
    weights: np.ndarray,
) -> Parameters:
    """Compute gradients of the weighted cross-entropy loss, averaged over bags."""
    encoded, content, gate, attention, pooled, logits = forward(
        parameters, features, bag_sizes
    )
    bag_ids = parent_indices(bag_sizes)
    d_logits = weights * (sigmoid(logits) - labels) / len(bag_sizes)
    d_passage_logits = attention * d_logits[bag_ids]
    d_attn_logits = d_passage_logits * (
        (encoded - pooled[bag_ids]) @ parameters["scorer"]
    )
    d_gated = np.outer(d_attn_logits, parameters["attention"])
    d_content = d_gated * gate * (1 - content**2)
    d_gate = d_gated * content * gate * (1 - gate)
    d_encoded = np.outer(d_passage_logits, parameters["scorer"])
    d_encoded += d_content @ parameters["content"].T + d_gate @ parameters["gate"].T
    d_encoded *= 1 - encoded**2
    return {
        "encoder": features.T @ d_encoded,
        "encoder_bias": d_encoded.sum(axis=0),
        "content": encoded.T @ d_content,
        "gate": encoded.T @ d_gate,
        "attention": d_attn_logits @ (content * gate),
        "scorer": d_logits @ pooled,
        "scorer_bias": d_logits.sum(keepdims=True),
    }


def _flat_features(texts: pa.Array) -> pa.Array:
    features, bag_sizes = passage_features(texts)
    return list_array(features.ravel(), bag_sizes * N_FEATURES)
