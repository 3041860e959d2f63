"""Brute-force Python reference implementations of the corpus operators."""

import re
import string
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations

import numpy as np

_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_SECRET_PATTERNS = (
    (
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    ("access", r"AKIA[A-Z0-9]+", 0, 16),
    ("hex", r"[0-9a-f]+", 0, 32),
)


def words(text: str | None) -> list[str]:
    return re.findall(r"[^ \t\n\v\f\r]+", text or "")


def base_counts(text: str | None) -> tuple[int, ...]:
    """Count words, code points in words, symbols, duplicate lines and words in repeated trigrams."""
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    return (
        len(tokens),
        sum(map(len, tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def base_secrets(text: str | None) -> list[tuple[str, int, int]]:
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in _SECRET_PATTERNS
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def shingles(text: str | None, width: int) -> frozenset:
    tokens = words((text or "").translate(_ASCII_LOWER))
    starts = range(max(len(tokens) - width + 1, bool(tokens)))
    return frozenset(" ".join(tokens[start : start + width]) for start in starts)


def find_similar_pairs(
    sets: dict[int, frozenset], threshold: Fraction
) -> set[tuple[int, int]]:
    """Return ID pairs of overlapping sets with Jaccard similarity of at least ``threshold``."""
    inverted_index = defaultdict(list)
    for doc_id in sorted(sets):
        for token in sets[doc_id]:
            inverted_index[token].append(doc_id)
    candidates = {
        pair
        for ids in set(map(tuple, inverted_index.values()))
        for pair in combinations(ids, 2)
    }
    similarities = {
        (a, b): Fraction(len(sets[a] & sets[b]), len(sets[a] | sets[b]))
        for a, b in candidates
    }
    return {
        pair for pair, similarity in similarities.items() if similarity >= threshold
    }


def connected_components(nodes, edges) -> dict[int, int]:
    labels = {node: node for node in nodes}
    while active_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in active_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def targets(sizes: dict, weights: dict, budget: float, max_epochs: int) -> dict:
    """Allocate the budget by weight, cap sources at ``max_epochs`` and redistribute the excess."""
    capped = {source: 0 for source in sizes if not weights[source]}
    while True:
        remaining_budget, uncapped = (
            budget - sum(capped.values()),
            sizes.keys() - capped.keys(),
        )
        allocations = {
            s: remaining_budget * weights[s] / sum(weights[o] for o in uncapped)
            for s in uncapped
        }
        newly_capped = {
            s: max_epochs * sizes[s]
            for s in uncapped
            if allocations[s] > max_epochs * sizes[s]
        }
        if not newly_capped:
            return capped | allocations
        capped |= newly_capped


def count_phrases(text: bytes, reference: bytes) -> int:
    count = start = 0
    while start < len(text):
        end = start + 1
        while end < len(text) and text[start : end + 1] in reference:
            end += 1
        count, start = count + 1, end
    return count


def pack_best_fit(lengths: list[int], capacity: int, max_open_bins: int) -> list[int]:
    """Return each item's offset within its bin under best-fit bin packing."""
    bin_loads, offsets = [], []
    for length in lengths:
        offsets.append(
            max((load for load in bin_loads if load + length <= capacity), default=0)
        )
        if offsets[-1]:
            bin_loads.remove(offsets[-1])
        bin_loads.append(offsets[-1] + length)
        if max(bin_loads) == capacity or len(bin_loads) > max_open_bins:
            bin_loads.remove(max(bin_loads))
    return offsets


def find_nearest_neighbours(
    ids: np.ndarray, vectors: np.ndarray, query_index: int, k: int
) -> list[tuple[int, float]]:
    scores = (vectors.astype(np.float64) * vectors[query_index].astype(np.float64)).sum(
        axis=1
    )
    ranked_indices = [
        i for i in np.lexsort((ids, -scores))[: k + 1] if i != query_index
    ]
    return [(int(ids[i]), float(scores[i])) for i in ranked_indices[:k]]
