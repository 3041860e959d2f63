"""Tokenize documents and split them into pieces that fit a training sequence."""

import os
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from barcast.llm.arrays import binary_array, parent_indices, concat_ranges
from barcast.llm.encoders import Encoder
from barcast.llm.frames import broadcast_with_code
from barcast.llm.text import chunk_texts, sanitize_text

WORD_TOKENIZER = "word_bpe_49k.json"

_PIECE_SCHEMA = "piece int, start long, length long, ids binary"


def tokenizer_file(name: str = WORD_TOKENIZER, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory`` (default: ``$TOKENIZER_DIR``)."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def token_pieces(
    docs: DataFrame, tokenizer_path: str, max_length: int = 2048, eos_id: int = 0
) -> DataFrame:
    """Tokenize documents and return one ``(doc_id, piece, start, length, ids)`` row per piece.

    Each text is encoded in full without special tokens, then ``eos_id`` is appended. Only documents
    longer than ``max_length`` are split, and only the last piece may be shorter. ``ids`` holds
    little-endian uint32 values. Null or empty text yields only the EOS token, duplicate rows are
    separate documents, and other columns are ignored. The tokenizer is broadcast, so executors do
    not need access to its file.
    """
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    encoder = broadcast_with_code(docs.sparkSession, Encoder(tokenizer_json))

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunk_texts(batch["text"]):
                ids, lengths = encoder.value.encode(batch["text"][chunk])
                ids_with_eos = np.insert(ids, np.cumsum(lengths), eos_id)
                yield _split_into_pieces(
                    batch["doc_id"][chunk], ids_with_eos, lengths + 1, max_length
                )

    texts = docs.select("doc_id", sanitize_text().alias("text"))
    return texts.mapInArrow(
        tokenize_batches,
        StructType([texts.schema[0], *StructType.fromDDL(_PIECE_SCHEMA)]),
    )


def _split_into_pieces(
    doc_ids: pa.Array, ids: np.ndarray, doc_lengths: np.ndarray, max_length: int
) -> pa.RecordBatch:
    n_pieces = -(-doc_lengths // max_length)
    doc_indices = parent_indices(n_pieces)
    piece_indices = concat_ranges(0, n_pieces)
    lengths = np.minimum(
        doc_lengths[doc_indices] - piece_indices * max_length, max_length
    )
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "piece": piece_indices.astype(np.int32),
            "start": piece_indices * max_length,
            "length": lengths,
            "ids": binary_array(ids, lengths),
        }
    )
