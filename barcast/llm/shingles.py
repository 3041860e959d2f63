"""Shingle sets and prefix-filter signatures for set similarity joins.

A token is the 64-bit hash of a shingle. Tokens are sorted by ascending frequency and bucketed into
frequency classes. A signature combines one token of the first class, two of the second or three of
the third (Wang et al., 2016). To limit the number of combinations, each class is hash-partitioned
into groups, and tokens are only combined within a group.

A group with n tokens of class k has no matching signature only if at least n - k + 1 of them are
missing from the other set. The prefix is extended until the sum of these counts exceeds the misses
allowed by the threshold. This guarantees that similar sets share a signature in their prefixes.
"""

from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from barcast.llm.arrays import (
    lengths_to_offsets,
    hash_strings,
    parent_indices,
    concat_ranges,
    splitmix64,
)
from barcast.llm.text import TokenizedWords

# Maximum document frequency for tokens in the first and second classes.
CLASS_LIMITS = (16, 256)

_ROLLING_HASH_BASE = np.uint64(0xD6E8FEB86659FD93)


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct tokens in one flat array, and the count per text.

    Lowercasing is ASCII-only. A text with fewer than ``width`` words yields a single shingle, or
    none if it has no words.
    """
    words = TokenizedWords.of(pc.ascii_lower(texts))
    starts = lengths_to_offsets(words.counts + width)
    padded_hashes = np.zeros(starts[-1] + width, np.uint64)
    padded_hashes[concat_ranges(starts[:-1], words.counts)] = hash_strings(
        words.vocabulary
    )[words.ids]
    rolling_hashes = np.zeros(starts[-1], np.uint64)
    for shift in range(width):
        rolling_hashes *= _ROLLING_HASH_BASE
        rolling_hashes += padded_hashes[shift : shift + len(rolling_hashes)]
    counts = np.maximum(words.counts - width + 1, words.counts > 0)
    tokens = splitmix64(rolling_hashes[concat_ranges(starts[:-1], counts)])
    offsets = lengths_to_offsets(counts)
    for start, stop in pairwise(offsets.tolist()):
        tokens[start:stop].sort()
    is_first = tokens != np.roll(tokens, 1)
    is_first[offsets[:-1][counts > 0]] = True
    return tokens[is_first], np.diff(lengths_to_offsets(is_first)[offsets])


def allowed_misses(sizes: np.ndarray, threshold: Fraction) -> np.ndarray:
    """Return how many of a set's tokens another set can lack and still meet ``threshold``."""
    return (
        sizes * (threshold.denominator - threshold.numerator) // threshold.denominator
    )


def prefix_signatures(
    sizes: np.ndarray,
    n_shared: np.ndarray,
    tokens: np.ndarray,
    frequencies: np.ndarray,
    threshold: Fraction,
    class_limits: tuple[int, ...] = CLASS_LIMITS,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return (set index, signature, reach) arrays from the tokens each set shares with any other.

    Reach is the upper bound for length filtering: the maximum size of a set that can be similar to
    this one if the signature is the first they have in common.
    """
    order = np.lexsort((tokens, frequencies, parent_indices(n_shared)))
    set_ids, n_groups = _size_band_groupings(sizes, threshold, len(class_limits))
    grouping_ids = parent_indices(n_shared[set_ids])
    token_idx = order[
        concat_ranges(lengths_to_offsets(n_shared)[set_ids], n_shared[set_ids])
    ]
    tokens = tokens[token_idx]
    n_groups = n_groups[grouping_ids]
    n_extra = np.searchsorted(class_limits, frequencies[token_idx]) * (n_groups > 0)
    group_ids = tokens.view(np.int64) % np.maximum(n_groups, 1)

    # Sort tokens by group and count the preceding tokens that each can be combined with.
    group_keys = (grouping_ids * (len(class_limits) + 1) + n_extra) << 32 | group_ids
    group_order = np.argsort(group_keys, kind="stable")
    positions = np.argsort(group_order)
    n_preceding = concat_ranges(0, np.unique(group_keys, return_counts=True)[1])[
        positions
    ]

    ends_signature = n_preceding >= n_extra
    cum_ends = lengths_to_offsets(ends_signature)
    n_unshared = (sizes - n_shared)[set_ids]
    n_misses = (
        cum_ends[:-1]
        + (n_unshared - cum_ends[lengths_to_offsets(n_shared[set_ids])[:-1]])[
            grouping_ids
        ]
    )
    end_idx = np.flatnonzero(
        ends_signature
        & (n_misses <= allowed_misses(sizes, threshold)[set_ids][grouping_ids])
    )
    source_idx, signatures = _hash_combinations(
        tokens[group_order], positions[end_idx], n_preceding[end_idx], n_extra[end_idx]
    )

    sig_set_ids = set_ids[grouping_ids[end_idx[source_idx]]]
    n_misses = n_misses[end_idx[source_idx]]
    max_overlap = sizes[sig_set_ids] - n_misses
    max_sizes = max_overlap * threshold.denominator // threshold.numerator - n_misses
    order = np.lexsort((-max_sizes, signatures, sig_set_ids))
    is_first = np.ones(len(order), bool)
    is_first[1:] = (np.diff(sig_set_ids[order]) != 0) | (
        np.diff(signatures[order]) != 0
    )
    return (
        sig_set_ids[order[is_first]],
        signatures[order[is_first]],
        max_sizes[order[is_first]],
    )


def _size_band_groupings(
    sizes: np.ndarray, threshold: Fraction, n_limits: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the set index and group count for each size band in which a set can be compared.

    Both sets in a pair must use the same grouping, so the band is the smaller size rounded down to
    a power of two. The group count is capped so that a full prefix always exists. A count of 0
    means that tokens are not combined.
    """
    min_match_sizes = sizes - allowed_misses(sizes, threshold)
    min_band, max_band = (np.frexp(n)[1] - 1 for n in (min_match_sizes, sizes))
    band_sizes = 2 ** concat_ranges(min_band, max_band - min_band + 1)
    n_misses = allowed_misses(band_sizes, threshold)
    overhead_per_group = n_limits * (n_limits + 1) // 2
    n_groups = np.minimum(
        n_misses + 1, (band_sizes - n_misses - 1) // max(overhead_per_group, 1)
    )
    return parent_indices(max_band - min_band + 1), n_groups


def _hash_combinations(
    tokens: np.ndarray,
    positions: np.ndarray,
    n_preceding: np.ndarray,
    n_extra: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Hash the token at each position with every choice of ``n_extra`` of the preceding tokens.

    Only the previous ``n_preceding`` tokens are considered. Returns each signature's index into
    ``positions``, and the signatures.
    """
    source_idx = np.arange(len(positions))
    signatures = tokens[positions]
    while n_extra.any():
        n_choices = np.where(n_extra > 0, n_preceding, 1)
        parents = parent_indices(n_choices)
        active = n_extra[parents] > 0
        lag = concat_ranges(1, n_choices) * active
        source_idx = source_idx[parents]
        positions = positions[parents] - lag
        n_preceding = n_preceding[parents] - lag
        signatures = signatures[parents]
        n_extra = n_extra[parents] - active
        signatures[active] = splitmix64(signatures[active]) ^ tokens[positions[active]]
    return source_idx, signatures
