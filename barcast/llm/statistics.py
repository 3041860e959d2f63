"""Document-level text statistics for length, symbol usage and repetition."""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from barcast.llm.arrays import lengths_to_offsets, parent_indices, string_bytes
from barcast.llm.text import TokenizedWords

SYMBOLS = "#*$%&|<>"

COUNTS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_shouted_words",
    "n_letterless_words",
    "n_numeric_words",
    "n_punctuated_words",
)

# Character class bit flags. A word's shape is the bitwise OR of its characters' classes.
LOWER, UPPER, DIGIT, PAUSE, EXCLAMATION, SYMBOL, NON_ASCII, OTHER = (
    1 << bit for bit in range(8)
)


def _build_byte_classes() -> np.ndarray:
    byte_classes = np.where(np.arange(256) < 128, OTHER, NON_ASCII).astype(np.uint8)
    for char_class, characters in (
        (LOWER, string.ascii_lowercase),
        (UPPER, string.ascii_uppercase),
        (DIGIT, string.digits),
        (PAUSE, ".,;:"),
        (EXCLAMATION, "!?"),
        (SYMBOL, SYMBOLS),
    ):
        byte_classes[list(characters.encode())] = char_class
    return byte_classes


_BYTE_CLASSES = _build_byte_classes()


def word_shapes(vocabulary: pa.Array) -> np.ndarray:
    """Return the character class bitmask of each word. Words must be non-empty."""
    data, offsets = string_bytes(vocabulary)
    return np.bitwise_or.reduceat(_BYTE_CLASSES[data], offsets[:-1])


def text_counts(texts: pa.Array) -> dict[str, np.ndarray]:
    """Compute the ``COUNTS`` statistics for each text.

    ``word_chars`` counts code points. ``n_lines`` counts non-blank lines, and ``n_dup_lines``
    counts those that duplicate an earlier line. ``n_repeat_words`` counts the words in any trigram
    that occurs more than once in the text, including its first occurrence.
    """
    words = TokenizedWords.of(texts)
    text_offsets = lengths_to_offsets(words.counts)

    def sum_per_text(word_values: np.ndarray) -> np.ndarray:
        return np.diff(lengths_to_offsets(word_values)[text_offsets])

    data, offsets = string_bytes(words.vocabulary)
    symbol_counts = np.diff(lengths_to_offsets(_BYTE_CLASSES[data] == SYMBOL)[offsets])
    shapes = word_shapes(words.vocabulary)[words.ids]
    n_lines, n_distinct_lines = _line_counts(texts)
    return {
        "n_words": words.counts,
        "word_chars": sum_per_text(
            pc.utf8_length(words.vocabulary).to_numpy()[words.ids]
        ),
        "n_symbols": sum_per_text(symbol_counts[words.ids]),
        "n_dup_lines": n_lines - n_distinct_lines,
        "n_repeat_words": sum_per_text(words.in_repeated_window(3)),
        "n_lines": n_lines,
        "n_shouted_words": sum_per_text(shapes & (LOWER | UPPER) == UPPER),
        "n_letterless_words": sum_per_text(shapes & (LOWER | UPPER | NON_ASCII) == 0),
        "n_numeric_words": sum_per_text(shapes & DIGIT != 0),
        "n_punctuated_words": sum_per_text(shapes & PAUSE != 0),
    }


def _line_counts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the total and distinct counts of non-blank lines for each text."""
    lines_per_text = pc.split_pattern(texts, "\n")
    lines = lines_per_text.flatten()
    non_blank = pc.binary_length(pc.ascii_ltrim_whitespace(lines)).to_numpy() > 0
    text_ids = parent_indices(pc.list_value_length(lines_per_text).to_numpy())[
        non_blank
    ]
    distinct_keys = np.unique(
        text_ids << 32 | lines.dictionary_encode().indices.to_numpy()[non_blank]
    )
    return tuple(
        np.bincount(ids, minlength=len(texts))
        for ids in (text_ids, distinct_keys >> 32)
    )
