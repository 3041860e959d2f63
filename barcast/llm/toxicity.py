"""Score toxicity with a bidirectional gated recurrent network over word and character features.

A text's score is the maximum over its overlapping windows, so an insult counts the same
regardless of text length. Labels apply to documents, not windows (multiple-instance learning):
training alternates between selecting each document's top-scoring window and fitting to those.

Each word is represented by a learned word embedding, a character n-gram embedding, and the
log-count ratios of both between toxic and clean documents. The ratios make a few dozen toxic
examples sufficient, whereas embeddings alone would overfit.
"""

import string
from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame

from barcast.llm import recurrent
from barcast.llm.arrays import (
    lengths_to_offsets,
    hash_strings,
    parent_indices,
    concat_ranges,
    sigmoid,
    string_bytes,
)
from barcast.llm.text import TokenizedWords, chunk_texts, map_texts
from barcast.llm.training import (
    Adam,
    Parameters,
    SampleBounds,
    collect_sample,
    labelled_sample,
)

SAMPLE_BOUNDS = SampleBounds(rows=4_000, text_bytes=10 * 2**20)
WINDOW_WORDS, WINDOW_STRIDE = 48, 40
GRAM_BYTES = (3, 4, 5, 6)

_HASH_BITS = 20
_EMBEDDING_ROWS = 2**15
_EMBEDDING = 5
_N_RATIOS = 1 + len(GRAM_BYTES)
_WORD_EMBEDDING_SLICE = slice(_N_RATIOS, _N_RATIOS + _EMBEDDING)
_CHAR_EMBEDDING_SLICE = slice(
    _WORD_EMBEDDING_SLICE.stop, _WORD_EMBEDDING_SLICE.stop + _EMBEDDING
)
_N_INPUTS = _CHAR_EMBEDDING_SLICE.stop + 1
_PRIOR_DOCS = 8.0
# An n-gram is counted once per distinct word containing it, up to this cap per document.
_VOTES_PER_DOCUMENT = 4
# Prior log-odds that a word or n-gram is uninformative about toxicity.
_NEUTRAL_LOG_ODDS = 8.0
_SCORED_WINDOWS, _BATCH_WINDOWS = 512, 64
_LEARNING_RATE = 0.02
_EMBEDDING_RATE = 0.05
_WEIGHT_DECAY = 0.02


@dataclass(frozen=True)
class WordHashes:
    """Hashes of distinct words, and of the n-grams that start at each of their ``sizes`` bytes."""

    words: np.ndarray
    grams: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(cls, vocabulary: pa.Array) -> Self:
        """Hash words and their n-grams, padding each word with a space on both sides for n-grams.

        N-grams are truncated at the end of the padded word.
        """
        padded = pc.binary_join_element_wise("", vocabulary.cast(pa.string()), "", " ")
        data, offsets = string_bytes(padded)
        sizes = np.diff(offsets)
        lookahead = np.ndarray(len(data), "<u8", np.pad(data, (0, 8)), strides=(1,))
        remaining_bytes = np.minimum(
            np.repeat(offsets[1:], sizes) - np.arange(len(data)), 7
        )
        lookahead = lookahead & ((1 << 8 * remaining_bytes) - 1).view(np.uint64)
        ngrams = [
            _hash_to_buckets(lookahead & np.uint64(256**n - 1)) for n in GRAM_BYTES
        ]
        return cls(_hash_to_buckets(hash_strings(vocabulary)), np.stack(ngrams), sizes)


@dataclass(frozen=True)
class WordWindows:
    """Sliding windows over texts, stored as columns of ``ids`` into ``words``, padded with -1."""

    words: TokenizedWords
    ids: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Self:
        """Build windows of lowercased words with leading and trailing punctuation stripped.

        The last window is aligned to the end of its text.
        """
        words = TokenizedWords.of(texts)
        words = words.respelled(
            pc.ascii_trim(pc.utf8_lower(words.vocabulary), string.punctuation)
        )
        last_start = np.maximum(words.counts - WINDOW_WORDS, 0)
        counts = -(-last_start // WINDOW_STRIDE) + (words.counts > 0)
        text_indices = parent_indices(counts)
        offsets = lengths_to_offsets(words.counts)
        starts = offsets[text_indices] + np.minimum(
            concat_ranges(0, counts) * WINDOW_STRIDE, last_start[text_indices]
        )
        positions = starts + np.arange(WINDOW_WORDS)[:, None]
        ids = np.where(
            positions < offsets[text_indices + 1],
            words.ids.take(positions, mode="clip"),
            -1,
        )
        return cls(words, ids, counts)

    def worst(self, scores: np.ndarray) -> np.ndarray:
        """Return the index of each text's top-scoring window, skipping texts with no windows."""
        order = np.lexsort((-scores, parent_indices(self.counts)))
        return order[lengths_to_offsets(self.counts)[:-1][self.counts > 0]]

    def texts(self, window_indices: np.ndarray) -> pa.ListArray:
        """Return the list of words in each selected window."""
        ids = self.ids[:, window_indices].T
        offsets = pa.array(lengths_to_offsets((ids >= 0).sum(axis=1)), pa.int32())
        return pa.ListArray.from_arrays(
            offsets, self.words.vocabulary.take(ids[ids >= 0])
        )


@dataclass(frozen=True)
class ToxicityClassifier:
    """Network parameters and hash-indexed feature tables, under 6 MB in total."""

    network: Parameters
    ratios: np.ndarray
    word_vectors: np.ndarray
    gram_vectors: np.ndarray

    def score(self, text: Column | str = "text") -> Column:
        """Return the maximum toxicity probability over a text's windows; 0 if null or wordless."""
        return map_texts(lambda texts: pa.array(self.scores(texts)), "double", text)

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return toxicity probabilities for an in-memory array of non-null texts."""
        windows = WordWindows.of(texts)
        inputs = self.inputs(WordHashes.of(windows.words.vocabulary), self.ratios)
        log_odds = self.log_odds(inputs, windows.ids)
        scores = np.zeros(len(texts))
        scores[windows.counts > 0] = sigmoid(log_odds[windows.worst(log_odds)])
        return scores

    def inputs(self, hashes: WordHashes, ratios: np.ndarray) -> np.ndarray:
        """Build one feature row per word, ending in 1 for the gate biases, plus a padding row."""
        starts = lengths_to_offsets(hashes.sizes)[:-1]
        ngram_embeddings = self.gram_vectors.take(
            hashes.grams[1] % _EMBEDDING_ROWS, axis=0
        )
        inputs = np.zeros((len(starts) + 1, _N_INPUTS), np.float32)
        inputs[:-1, 0] = ratios[hashes.words]
        inputs[:-1, 1:_N_RATIOS] = np.maximum.reduceat(
            ratios[hashes.grams], starts, axis=1
        ).T
        inputs[:-1, _WORD_EMBEDDING_SLICE] = self.word_vectors[
            hashes.words % _EMBEDDING_ROWS
        ]
        inputs[:-1, _CHAR_EMBEDDING_SLICE] = (
            np.add.reduceat(ngram_embeddings, starts) / hashes.sizes[:, None]
        )
        inputs[:-1, -1] = 1
        return inputs

    def log_odds(self, inputs: np.ndarray, ids: np.ndarray) -> np.ndarray:
        """Compute the log-odds for each column of ``ids``, which index the rows of ``inputs``."""
        logits = np.zeros(ids.shape[1])
        for start in range(0, len(logits), _SCORED_WINDOWS):
            batch = slice(start, start + _SCORED_WINDOWS)
            batch_ids = ids[:, batch]
            logits[batch] = recurrent.log_odds(
                self.network, inputs.take(batch_ids, axis=0), batch_ids >= 0
            )
        return logits


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    bounds: SampleBounds = SAMPLE_BOUNDS,
    passes: int = 3,
    steps: int = 120,
    seed: int = 0,
) -> ToxicityClassifier:
    """Train a classifier on a sample of ``labels (doc_id, label)``, where 1 means toxic.

    Each of the ``passes`` reselects the top-scoring windows and runs ``steps`` gradient steps. If
    there are no toxic examples, the model scores every text as non-toxic.
    """
    sample = collect_sample(labelled_sample(docs, labels, bounds))
    targets = sample["label"].to_numpy()
    weights = sample["weight"].to_numpy()
    texts_by_class = [sample["text"].filter(targets == label) for label in (0, 1)]
    class_priors = np.bincount(targets, weights, 2) / max(len(targets), 1)
    return _TrainingState(texts_by_class, class_priors, seed).run(passes, steps)


class _TrainingState:
    """Training state for clean and toxic texts, whose corpus proportions are ``class_priors``."""

    def __init__(
        self, texts_by_class: list[pa.Array], class_priors: np.ndarray, seed: int
    ):
        self._classes = texts_by_class
        self._shares = class_priors
        self._random = np.random.default_rng(seed)
        clean, toxic = map(_bucket_document_frequencies, texts_by_class)
        prior = (toxic.sum() + 1) / (toxic.sum() + clean.sum() + 2)
        network = recurrent.initial_parameters(_N_INPUTS, self._random)
        embeddings = np.zeros((2, _EMBEDDING_ROWS, _EMBEDDING), np.float32)
        self._model = ToxicityClassifier(
            network, _ratios(toxic, clean, prior), *embeddings
        )
        self._optimiser = Adam(network, _WEIGHT_DECAY)
        self._has_examples = toxic.any()
        # Leave-one-out ratios exclude a training document's own counts, as for an unseen document.
        self._ratios = (
            _ratios(toxic, clean - 1, prior),
            _ratios(toxic - 1, clean, prior),
        )

    def run(self, passes: int, steps: int) -> ToxicityClassifier:
        """Train the model. Windows selected in earlier passes stay in the training set."""
        if not self._has_examples:
            self._model.network["scorer_bias"] -= 10
            return self._model
        examples = ([], [])
        for pass_index in range(passes):
            for label, windows in enumerate(examples):
                windows.extend(self._worst_windows(label, trained=pass_index > 0))
            pools = [pa.concat_arrays(windows) for windows in examples]
            for step in range(pass_index * steps, (pass_index + 1) * steps):
                self._descend(pools, pace=1 - step / (passes * steps))
        return self._model

    def _worst_windows(self, label: int, trained: bool) -> Iterator[pa.Array]:
        """Yield each text's top-scoring window, ranked by log-count ratios until ``trained``."""
        for chunk in chunk_texts(self._classes[label]):
            windows = WordWindows.of(self._classes[label][chunk])
            inputs = self._model.inputs(
                WordHashes.of(windows.words.vocabulary), self._ratios[label]
            )
            if trained:
                scores = self._model.log_odds(inputs, windows.ids)
            else:
                scores = inputs[:, :_N_RATIOS].sum(axis=1)[windows.ids].max(axis=0)
            yield windows.texts(windows.worst(scores))

    def _descend(self, pools: list[pa.Array], pace: float) -> None:
        """Take one gradient step on a class-balanced minibatch, weighted by the class priors."""
        model = self._model
        per_class = _BATCH_WINDOWS // 2
        sampled = [
            pool and pool.take(self._random.choice(len(pool), per_class))
            for pool in pools
        ]
        labels = np.repeat([0, 1], [len(windows) for windows in sampled])
        hashes_by_class = [WordHashes.of(windows.flatten()) for windows in sampled]
        lengths = pc.list_value_length(pa.concat_arrays(sampled)).to_numpy()
        positions = (concat_ranges(0, lengths), parent_indices(lengths))
        inputs = np.zeros((WINDOW_WORDS, len(labels), _N_INPUTS), np.float32)
        inputs[positions] = np.vstack(
            [model.inputs(*args)[:-1] for args in zip(hashes_by_class, self._ratios)]
        )
        gradients, d_inputs = recurrent.gradients(
            model.network, inputs, inputs[..., -1] > 0, labels, 2 * self._shares[labels]
        )
        self._optimiser.step(gradients, _LEARNING_RATE * pace)
        updates = np.split(
            -_EMBEDDING_RATE * pace * d_inputs[positions],
            [len(hashes_by_class[0].words)],
        )
        for hashes, update in zip(hashes_by_class, updates):
            ngram_update = update[:, _CHAR_EMBEDDING_SLICE] / hashes.sizes[
                :, None
            ].astype(np.float32)
            _scatter_add_rows(
                model.word_vectors, hashes.words, update[:, _WORD_EMBEDDING_SLICE]
            )
            _scatter_add_rows(
                model.gram_vectors,
                hashes.grams[1],
                np.repeat(ngram_update, hashes.sizes, 0),
            )


def _hash_to_buckets(keys: np.ndarray) -> np.ndarray:
    """Map keys to ``2 ** _HASH_BITS`` buckets with multiply-shift hashing."""
    return (keys * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - _HASH_BITS)).view(
        np.int64
    )


def _scatter_add_rows(
    table: np.ndarray, buckets: np.ndarray, updates: np.ndarray
) -> None:
    for column, update in zip(table.T, updates.T):
        np.add.at(column, buckets % _EMBEDDING_ROWS, update)


def _bucket_document_frequencies(texts: pa.Array) -> np.ndarray:
    """Count texts per hash bucket. Row n counts those with over n distinct words in the bucket.

    This gives a stem used with several suffixes more weight than the n-grams of an incidental word.
    """
    doc_frequencies = np.zeros((_VOTES_PER_DOCUMENT, 2**_HASH_BITS), np.int32)
    for chunk in chunk_texts(texts):
        words = WordWindows.of(texts[chunk]).words
        hashes = WordHashes.of(words.vocabulary)
        starts = lengths_to_offsets(hashes.sizes)
        for doc_word_ids in np.split(words.ids, np.cumsum(words.counts)[:-1]):
            ids = np.unique(doc_word_ids)
            ngrams = hashes.grams[:, concat_ranges(starts[ids], hashes.sizes[ids])]
            # Deduplicate n-grams of different lengths that are identical after end-of-word truncation.
            feature_hashes = [
                hashes.words[ids],
                ngrams[0],
                ngrams[1:][ngrams[1:] != ngrams[:-1]],
            ]
            buckets, n_words = np.unique(
                np.concatenate(feature_hashes, dtype=np.int32), return_counts=True
            )
            for threshold, row in enumerate(doc_frequencies):
                row[buckets[n_words > threshold]] += 1
    return doc_frequencies


def _ratios(
    toxic_counts: np.ndarray, clean_counts: np.ndarray, prior: float
) -> np.ndarray:
    """Compute each feature's smoothed toxic-versus-clean log-odds, relative to the prior.

    With a million features, many correlate with a class by chance. Each ratio is therefore weighted
    by the probability that the association is real, based on the likelihood ratio of its counts.
    """
    toxic, clean = (
        np.maximum(counts, 0).sum(axis=0) for counts in (toxic_counts, clean_counts)
    )
    total = np.maximum(toxic + clean, 1)
    log_odds = 0
    log_likelihood_ratio = 0
    for sign, counts, class_prior in ((1, toxic, prior), (-1, clean, 1 - prior)):
        log_odds += sign * np.log1p(counts / (_PRIOR_DOCS * class_prior))
        log_likelihood_ratio += counts * np.log(
            np.maximum(counts, 1) / (total * class_prior)
        )
    return (log_odds * sigmoid(log_likelihood_ratio - _NEUTRAL_LOG_ODDS)).astype(
        np.float32
    )
