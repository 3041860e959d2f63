"""Batch tokenization with ``tokenizers``, using a cache to avoid re-encoding common words."""

import json
import os
from functools import cached_property
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from barcast.llm.arrays import (
    binary_array,
    lengths_to_offsets,
    concat_ranges,
    string_bytes,
)
from barcast.llm.text import TokenizedWords

TOKEN_ID = np.dtype("<u4")

_PUNCTUATION = '.,;:!?)"#$%&*'
_LATIN_WORD_PATTERN = rf"\A[A-Za-zÀ-ÖØ-öø-ɏ]+[{_PUNCTUATION}]*\z"
_STEMS_PER_CALL = 64
_MAX_CACHE_BYTES = 128 * 2**20
_BYTES_PER_ENTRY = 128


class Encoder:
    """A tokenizer built from its JSON definition and reused for the lifetime of a worker.

    Some tokenizers are case-insensitive and encode each word and its trailing punctuation
    independently. For those, each distinct stem is encoded once and stored in a size-bounded
    cache. Other tokenizers encode the full texts. Both paths produce the same token IDs as the
    underlying tokenizer.
    """

    def __init__(self, definition: str):
        self._definition = definition
        self._word_end = json.loads(definition)["model"].get("end_of_word_suffix")
        self._known: dict[str, bytes] = {}
        self._known_bytes = 0

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token IDs of all texts and the token count of each text."""
        if not self._works_by_stem:
            return self._encode_each(texts.to_pylist())
        words = TokenizedWords.of(texts)
        data, offsets = string_bytes(self._word_ids(words.vocabulary.cast(pa.string())))
        offsets = offsets // TOKEN_ID.itemsize
        lengths = np.diff(offsets)[words.ids]
        ids = data.view(TOKEN_ID)[concat_ranges(offsets[words.ids], lengths)]
        return ids, np.diff(
            lengths_to_offsets(lengths)[lengths_to_offsets(words.counts)]
        )

    def _word_ids(self, words: pa.Array) -> pa.Array:
        """Return each word's token IDs as bytes, encoding words that are not plain Latin whole."""
        is_latin = pc.match_substring_regex(words, _LATIN_WORD_PATTERN)
        stems = pc.if_else(
            is_latin, pc.ascii_lower(pc.ascii_rtrim(words, _PUNCTUATION)), words
        )
        data, offsets = string_bytes(words)
        n_punct = np.diff(offsets) - pc.binary_length(stems).to_numpy()
        punct = binary_array(
            data[concat_ranges(offsets[1:] - n_punct, n_punct)], n_punct
        ).cast(pa.string())
        return pc.binary_join_element_wise(
            self._recall(stems), self._recall(punct), b""
        )

    def _recall(self, parts: pa.Array) -> pa.Array:
        if self._known_bytes > _MAX_CACHE_BYTES:
            self._known, self._known_bytes = {}, 0
        dict_array = parts.dictionary_encode()
        distinct = dict_array.dictionary.to_numpy(zero_copy_only=False)
        cached = pa.array(list(map(self._known.get, distinct)), pa.binary())
        is_miss = cached.is_null()
        misses = distinct[is_miss.to_numpy(zero_copy_only=False)]
        encoded = self._encode_parts(misses)
        self._known.update(zip(misses, encoded.to_numpy(zero_copy_only=False)))
        self._known_bytes += 2 * encoded.nbytes + _BYTES_PER_ENTRY * len(misses)
        return pc.replace_with_mask(cached, is_miss, encoded).take(dict_array.indices)

    def _encode_parts(self, parts: np.ndarray) -> pa.Array:
        """Encode word parts, batching the alphabetic ones to halve their cost.

        End-of-word tokens mark the boundaries between the parts in a batch.
        """
        is_alpha = np.fromiter(map(str.isalpha, parts), bool, len(parts))
        stems = parts[is_alpha]
        batches = (
            stems[i : i + _STEMS_PER_CALL]
            for i in range(0, len(stems), _STEMS_PER_CALL)
        )
        ids, _ = self._encode_each(list(map(" ".join, batches)))
        lengths = np.diff(np.flatnonzero(self._ends_word[ids]), prepend=-1)
        stem_tokens = (
            (ids, lengths)
            if len(lengths) == len(stems)
            else self._encode_each(stems.tolist())
        )
        other_tokens = self._encode_each(parts[~is_alpha].tolist())
        encoded = pa.concat_arrays(
            [binary_array(*other_tokens), binary_array(*stem_tokens)]
        )
        return encoded.take(np.argsort(np.argsort(is_alpha, kind="stable")))

    def _encode_each(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        id_lists = [
            e.ids
            for e in self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ]
        lengths = np.fromiter(map(len, id_lists), np.int64, len(id_lists))
        return (
            np.fromiter(chain.from_iterable(id_lists), TOKEN_ID, lengths.sum()),
            lengths,
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Avoid CPU oversubscription: Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _works_by_stem(self) -> bool:
        text_tokens = self._encode_each([f"Word{mark}\n\tÉtÉ" for mark in _PUNCTUATION])
        part_tokens = self._encode_each(
            [part for mark in _PUNCTUATION for part in ("word", mark, "ÉtÉ")]
        )
        return bool(self._word_end) and np.array_equal(text_tokens[0], part_tokens[0])

    @cached_property
    def _ends_word(self) -> np.ndarray:
        vocabulary = self._tokenizer.get_vocab()
        mask = np.zeros(max(vocabulary.values()) + 1, bool)
        mask[list(vocabulary.values())] = [
            token.endswith(self._word_end) for token in vocabulary
        ]
        return mask
