"""Robust-pruned directed graph (Subramanya et al., 2019) for inner-product search on one shard.

Edges are selected by Euclidean distance after applying sphere inversion (Zhou et al., 2019).
Inversion preserves the geometry when all norms are equal. Otherwise it turns high-norm vectors,
which dominate search results, into hubs. Points are inserted in batches, with every step
vectorised over the batch.
"""

from dataclasses import dataclass

import numpy as np

from barcast.llm.arrays import parent_indices, concat_ranges

NO_NODE = -1

_BATCH_SIZE = 512
_N_ENTRY_POINTS = 16
# Beam slot layout, from high to low bits: negated score, node id, "expanded" flag.
_EMPTY_SLOT = np.iinfo(np.int64).max


@dataclass(frozen=True)
class GraphPruning:
    """Graph builder that selects up to ``degree`` edges per node from a search of width ``beam``.

    A candidate is pruned if an already selected neighbour is at least ``relaxation`` times closer
    to it than the node itself is.
    """

    degree: int = 40
    beam: int = 48
    relaxation: float = 1.2

    def build(self, vectors: np.ndarray) -> np.ndarray:
        """Build adjacency lists for distinct, non-zero vectors given in ``insertion_order``.

        One extra edge per node forms a ring, so every node stays reachable after pruning.
        """
        points = _invert_in_sphere(vectors)
        # Augment the points so that maximising the inner product minimises Euclidean distance.
        targets = np.column_stack([points, -0.5 * (points**2).sum(axis=1)])
        queries = np.column_stack([points, np.ones_like(points[:, 0])])
        edges = np.full((len(points), self.degree), NO_NODE)
        n_added = 1
        while n_added < len(points):
            batch = np.arange(
                n_added, min(n_added + min(1 + n_added // 4, _BATCH_SIZE), len(points))
            )
            candidates = beam_search(
                targets[:n_added], edges[:n_added], queries[batch], self.beam
            )
            edges[batch] = self.prune(points, batch, candidates)
            self._link_back(points, edges, batch)
            n_added += len(batch)
        return np.column_stack([edges, np.roll(np.arange(len(points)), -1)])

    def prune(
        self, points: np.ndarray, nodes: np.ndarray, candidates: np.ndarray
    ) -> np.ndarray:
        """Select diverse edges, nearest first: a strict pass, then a relaxed pass up to capacity.

        A quarter of the degree is reserved for reverse edges from nodes inserted later.
        """
        deltas = points[candidates] - points[nodes, None]
        sq_dists = np.where(
            candidates == NO_NODE, np.inf, np.einsum("ncd,ncd->nc", deltas, deltas)
        )
        order = (
            np.arange(len(nodes))[:, None],
            np.argsort(sq_dists, axis=1, kind="stable"),
        )
        candidates = candidates[order]
        deltas = deltas[order]
        sq_dists = sq_dists[order]
        pair_sq_dists = (
            sq_dists[:, :, None]
            + sq_dists[:, None]
            - 2 * (deltas @ deltas.transpose(0, 2, 1))
        )
        selected = np.zeros(candidates.shape, bool)
        capacity = np.full(len(nodes), self.degree - self.degree // 4)
        for factor in (1, self.relaxation**2):
            unpruned = factor * pair_sq_dists > sq_dists[:, None]
            eligible = candidates != NO_NODE
            for rank in range(candidates.shape[1]):
                added = eligible[:, rank] & ~selected[:, rank] & (capacity > 0)
                selected[:, rank] |= added
                capacity -= added
                eligible &= unpruned[:, rank] | ~selected[:, rank, None]
        edges = np.full((len(nodes), self.degree), NO_NODE)
        edges[np.arange(self.degree) < selected.sum(axis=1)[:, None]] = candidates[
            selected
        ]
        return edges

    def _link_back(
        self, points: np.ndarray, edges: np.ndarray, batch: np.ndarray
    ) -> None:
        """Add reverse edges for a new batch and re-prune nodes that exceed the degree limit."""
        rows, cols = np.nonzero(edges[batch] != NO_NODE)
        targets = edges[batch[rows], cols]
        nodes, counts = np.unique(targets, return_counts=True)
        slots = concat_ranges((edges[nodes] != NO_NODE).sum(axis=1), counts)
        sources = batch[rows[np.argsort(targets, kind="stable")]]
        in_bounds = slots < self.degree * 3 // 2
        candidates = np.pad(
            edges[nodes], ((0, 0), (0, self.degree // 2)), constant_values=NO_NODE
        )
        candidates[parent_indices(counts)[in_bounds], slots[in_bounds]] = sources[
            in_bounds
        ]
        edges[nodes] = candidates[:, : self.degree]
        overflow_rows = np.flatnonzero(
            (candidates[:, self.degree :] != NO_NODE).any(axis=1)
        )
        for start in range(0, len(overflow_rows), _BATCH_SIZE):
            chunk = overflow_rows[start : start + _BATCH_SIZE]
            edges[nodes[chunk]] = self.prune(points, nodes[chunk], candidates[chunk])


def insertion_order(vectors: np.ndarray) -> np.ndarray:
    """Return indices of the highest-norm vectors (the entry points), then the rest shuffled.

    The shuffle uses a fixed seed.
    """
    order = np.argsort(-_log_norms(vectors), kind="stable")
    np.random.default_rng(0).shuffle(order[_N_ENTRY_POINTS:])
    return order


def search(
    vectors: np.ndarray, edges: np.ndarray, queries: np.ndarray, beam_width: int
) -> np.ndarray:
    """Rescale vectors of any magnitude and run ``beam_search`` in single precision."""
    points = (vectors / np.abs(vectors).max()).astype(np.float32)
    return beam_search(
        points, edges, _unit_vectors(queries).astype(np.float32), beam_width
    )


def beam_search(
    points: np.ndarray, edges: np.ndarray, queries: np.ndarray, beam_width: int
) -> np.ndarray:
    """Return the top ``beam_width`` nodes found per query, best first, padded with ``NO_NODE``.

    Each search expands its best unexpanded node until every node in the beam has been expanded.
    """
    visited = np.zeros((len(queries), len(points) + 1), bool)
    visited[:, NO_NODE] = True
    results = np.empty((len(queries), beam_width), np.int64)
    rows = np.arange(len(queries))
    slots = np.full_like(results, _EMPTY_SLOT)
    frontier = np.tile(np.arange(min(_N_ENTRY_POINTS, len(points))), (len(queries), 1))
    while len(rows):
        scores = (points.take(frontier, axis=0) @ queries[rows, :, None])[..., 0]
        new_slots = np.where(
            visited[rows[:, None], frontier],
            _EMPTY_SLOT,
            _encode_slots(scores, frontier),
        )
        visited[rows[:, None], frontier] = True
        slots = np.sort(np.hstack([slots, new_slots]), axis=1)[:, :beam_width]
        best_idx = (np.arange(len(rows)), (slots & 1).argmin(axis=1))
        best_slots = slots[best_idx]
        slots[best_idx] |= 1
        active = best_slots & 1 == 0
        results[rows[~active]] = slots[~active]
        rows = rows[active]
        slots = slots[active]
        frontier = edges[_decode_nodes(best_slots[active])]
    return np.where(results == _EMPTY_SLOT, NO_NODE, _decode_nodes(results))


def _encode_slots(scores: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    bits = (-scores).view(np.int32)
    sort_keys = bits ^ (bits >> 31 & 0x7FFFFFFF)
    return sort_keys.astype(np.int64) << 32 | nodes << 1


def _decode_nodes(slots: np.ndarray) -> np.ndarray:
    return slots >> 1 & 0x7FFFFFFF


def _invert_in_sphere(vectors: np.ndarray) -> np.ndarray:
    """Apply sphere inversion about the median norm, clipping radii to suit single precision."""
    log_norms = _log_norms(vectors)
    radii = np.exp(np.clip(np.median(log_norms) - log_norms, -3, 3))
    return (_unit_vectors(vectors) * radii[:, None]).astype(np.float32)


def _unit_vectors(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _log_norms(vectors: np.ndarray) -> np.ndarray:
    max_abs = np.abs(vectors).max(axis=1)
    return np.log(max_abs) + np.log(np.linalg.norm(vectors / max_abs[:, None], axis=1))
