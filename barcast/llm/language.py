"""Identify languages by cross-parsing entropy (Ziv and Merhav, 1993).

A text is parsed into the longest phrases that occur in a sample of each language. Each phrase costs
the bits needed to encode a reference into that sample. The lowest-cost language is predicted.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barcast.llm.arrays import lengths_to_offsets, string_bytes, struct_array
from barcast.llm.frames import broadcast_with_code
from barcast.llm.suffix_automaton import PADDING, SuffixAutomaton
from barcast.llm.text import map_texts
from barcast.llm.training import SampleBounds, collect_sample, labelled_sample

SAMPLE_BOUNDS = SampleBounds(rows=1_000, text_bytes=64 * 2**10)
UNDETERMINED = "und"

# Texts are split into segments of this many bytes for vectorised parsing. No phrase spans segments.
SEGMENT_BYTES = 512

_CHUNK_BYTES = 8 * 2**20
_LENGTH_BITS = 3
_SPACE = ord(" ")
_NORMALISATION_TABLE = bytes(
    byte if byte >= 128 or chr(byte).isalpha() else _SPACE for byte in range(256)
)


@dataclass(frozen=True)
class LanguageIdentifier:
    """Classifier with a suffix automaton and phrase bit cost per language, in code point order."""

    languages: tuple[str, ...]
    automata: tuple[SuffixAutomaton, ...]
    phrase_bits: tuple[float, ...]

    def identify(self, docs: DataFrame) -> DataFrame:
        """Add ``lang_pred`` and ``score``, the fraction of bits saved over the next best language.

        Null texts and texts without letters get ``und`` and 0, as do all if the model is empty.
        Ties go to the first language in code point order. Each row is parsed in full, independently
        and without a shuffle. Existing output columns are overwritten and others are preserved.
        """
        broadcast_model = broadcast_with_code(docs.sparkSession, self)
        schema = "lang_pred string, score double"
        prediction = map_texts(
            lambda texts: broadcast_model.value.predict(texts),
            schema,
            "text",
            _CHUNK_BYTES,
        )
        return docs.withColumns(
            {"lang_pred": prediction.lang_pred, "score": prediction.score}
        )

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """Compute ``lang_pred`` and ``score`` as in ``identify``, for non-null texts in memory."""
        # Pad with two maximum-cost sentinel columns in case there are fewer than two languages.
        costs = np.pad(
            self.bits(texts), ((0, 0), (0, 2)), constant_values=np.finfo(float).max
        )
        best, second_best = np.sort(costs, axis=1)[:, :2].T
        has_letters = pc.match_substring_regex(texts, r"\p{L}").to_numpy(
            zero_copy_only=False
        )
        lang_indices = np.where(has_letters, costs.argmin(axis=1), len(self.languages))
        return struct_array(
            lang_pred=pa.array([*self.languages, UNDETERMINED]).take(lang_indices),
            score=np.where(has_letters, 1 - best / second_best, 0.0),
        )

    def bits(self, texts: pa.Array) -> np.ndarray:
        """Return the encoding cost in bits of each text (rows) in each language (columns)."""
        normalised = normalise(texts)
        segment_counts = [-(-len(text) // SEGMENT_BYTES) for text in normalised]
        pad_byte = bytes([PADDING])
        padded = b"".join(
            text.ljust(n * SEGMENT_BYTES, pad_byte)
            for text, n in zip(normalised, segment_counts)
        )
        segment_matrix = (
            np.frombuffer(padded, np.uint8).reshape(-1, SEGMENT_BYTES).T.copy()
        )
        offsets = lengths_to_offsets(segment_counts)
        phrase_counts = np.zeros((len(texts), len(self.languages)))
        for lang_index, automaton in enumerate(self.automata):
            phrase_counts[:, lang_index] = np.diff(
                lengths_to_offsets(automaton.count_phrases(segment_matrix))[offsets]
            )
        return phrase_counts * self.phrase_bits


def fit_languages(
    docs: DataFrame, bounds: SampleBounds = SAMPLE_BOUNDS
) -> LanguageIdentifier:
    """Fit a language identifier on a sample of each non-null ``lang`` that has text.

    The model uses at most 27 bytes per byte of sampled text.
    """
    labels = docs.select("doc_id", F.col("lang").alias("label"))
    sample = collect_sample(labelled_sample(docs, labels, bounds))
    languages = sorted(set(sample["label"].to_pylist()))
    reference_texts = [
        b"".join(normalise(sample["text"].filter(pc.equal(sample["label"], language))))
        for language in languages
    ]
    phrase_bits = tuple(
        math.log2(len(text) + 256) + _LENGTH_BITS for text in reference_texts
    )
    return LanguageIdentifier(
        tuple(languages), tuple(map(SuffixAutomaton.of, reference_texts)), phrase_bits
    )


def normalise(texts: pa.Array) -> list[bytes]:
    """Return lower-case UTF-8 with one space at each end and for each run of ASCII non-letters."""
    data, offsets = string_bytes(pc.utf8_lower(texts))
    translated, offsets = (
        data.tobytes().translate(_NORMALISATION_TABLE),
        offsets.tolist(),
    )
    return [
        b" %b " % b" ".join(translated[start:end].split())
        for start, end in zip(offsets, offsets[1:])
    ]
