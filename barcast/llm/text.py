"""Word tokenization and size-bounded batching of whole texts for vectorised processing."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from barcast.llm.arrays import lengths_to_offsets, parent_indices, splitmix64

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
CHUNK_BYTES = 2 * 2**20


def sanitize_text(text: Column | str = "text") -> Column:
    """Replace null with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(text), F.lit(""))


def word_count(text: Column | str = "text") -> Column:
    """Count words, splitting on ASCII whitespace only. Null counts as 0."""
    return F.regexp_count(sanitize_text(text), F.lit(WORD_PATTERN)).cast("long")


def chunk_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Group items into consecutive slices, each exceeding ``limit`` by at most its first item."""
    boundaries = np.flatnonzero(np.diff(np.cumsum(sizes, dtype=np.int64) // limit)) + 1
    return (
        slice(start, stop)
        for start, stop in pairwise([0, *boundaries.tolist(), len(sizes)])
    )


def chunk_texts(texts: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[slice]:
    """Group texts into slices by byte length using ``chunk_by_size``."""
    return chunk_by_size(pc.binary_length(texts).to_numpy(), limit)


def map_texts(
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    text: Column | str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Column:
    """Apply ``func`` to chunks of non-null texts in an Arrow UDF, producing one value per text."""

    def apply_in_chunks(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts[chunk]) for chunk in chunk_texts(texts, chunk_bytes)]
        )

    return F.arrow_udf(apply_in_chunks, return_type)(sanitize_text(text))


@dataclass(frozen=True)
class TokenizedWords:
    """Dictionary-encoded words of a batch of texts, as flattened ``ids`` into ``vocabulary``."""

    vocabulary: pa.Array
    ids: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Self:
        """Tokenize non-null texts on ASCII whitespace."""
        token_lists = pc.ascii_split_whitespace(texts)
        tokens = token_lists.flatten()
        non_empty = pc.binary_length(tokens).to_numpy() > 0
        encoded = (
            tokens if non_empty.all() else tokens.filter(non_empty)
        ).dictionary_encode()
        counts = np.diff(lengths_to_offsets(non_empty)[token_lists.offsets.to_numpy()])
        return cls(
            encoded.dictionary, encoded.indices.to_numpy().astype(np.intp), counts
        )

    def respelled(self, replacements: pa.Array) -> Self:
        """Return a re-encoded copy with each vocabulary entry mapped to its replacement."""
        encoded = replacements.dictionary_encode()
        ids = encoded.indices.to_numpy().astype(np.intp)[self.ids]
        return type(self)(encoded.dictionary, ids, self.counts)

    def in_repeated_window(self, width: int) -> np.ndarray:
        """Flag each word that is part of an n-gram of ``width`` words repeated within its text."""
        text_indices = parent_indices(self.counts)
        n_starts = max(len(text_indices) - width + 1, 0)
        hashes = splitmix64(text_indices[:n_starts])
        for shift in range(width):
            hashes = splitmix64(
                hashes ^ self.ids[shift : shift + n_starts].view(np.uint64)
            )
        starts = np.flatnonzero(text_indices[:n_starts] == text_indices[width - 1 :])
        starts = starts[np.argsort(hashes[starts])]
        duplicates = np.flatnonzero(np.diff(hashes[starts]) == 0)
        repeated_starts = np.concatenate([starts[duplicates], starts[duplicates + 1]])
        mask = np.zeros(len(text_indices), bool)
        for shift in range(width):
            mask[repeated_starts + shift] = True
        return mask
