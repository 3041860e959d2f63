"""Gradient-boosted classification trees with monotonic constraints, which MLlib lacks."""

from dataclasses import dataclass

import numpy as np

from barcast.llm.arrays import sigmoid


@dataclass(frozen=True)
class FlatTrees:
    """A tree ensemble with all nodes stored in parallel arrays.

    A sample goes to node ``left`` if its feature value is at most the threshold, and to
    ``left + 1`` otherwise. A leaf is its own left child and has an infinite threshold, so samples
    that reach it stay there.
    """

    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    value: np.ndarray
    depth: int
    prior: float

    def log_odds(self, samples: np.ndarray) -> np.ndarray:
        """Predict log-odds with a level-by-level traversal, vectorized over samples and trees."""
        nodes = np.tile(self.roots, (len(samples), 1))
        for _ in range(self.depth):
            feature_values = np.take_along_axis(samples, self.feature[nodes], axis=1)
            nodes = self.left[nodes] + (feature_values > self.threshold[nodes])
        return self.prior + self.value[nodes].sum(axis=1)


@dataclass(frozen=True)
class GradientBoosting:
    """Newton boosting with logistic loss, using ``bins`` quantile bins per feature."""

    trees: int = 80
    depth: int = 3
    learning_rate: float = 0.2
    bins: int = 64
    penalty: float = 1.0

    def fit(
        self,
        samples: np.ndarray,
        labels: np.ndarray,
        weights: np.ndarray,
        constraints: np.ndarray,
    ) -> FlatTrees:
        """Fit the ensemble to 0/1 labels, subject to per-feature monotonic ``constraints``.

        A constraint of 1 makes the odds non-decreasing in that feature, and -1 non-increasing.
        An empty training set yields log-odds of zero.
        """
        prior = float(np.log((weights @ labels + 1) / (weights @ (1 - labels) + 1)))
        bin_edges = np.array([self._cuts(column) for column in samples.T])
        binned = np.column_stack(
            [np.searchsorted(e, column) for e, column in zip(bin_edges, samples.T)]
        )
        log_odds = np.full(len(samples), prior)
        nodes = []
        roots = []
        for _ in range(self.trees):
            probs = sigmoid(log_odds)
            grad_hess = weights * np.stack([probs - labels, probs * (1 - probs)])
            roots.append(len(nodes))
            nodes.append(None)
            stack = [(roots[-1], np.arange(len(samples)), 0, (-np.inf, np.inf))]
            while stack:
                node, indices, level, bounds = stack.pop()
                split = level < self.depth and self._best_split(
                    binned[indices], grad_hess[:, indices], constraints, bounds
                )
                if split:
                    feature, split_bin, left_bounds, right_bounds = split
                    left_mask = binned[indices, feature] <= split_bin
                    left = len(nodes)
                    nodes[node] = (feature, bin_edges[feature, split_bin], left, 0.0)
                    nodes += [None, None]
                    stack.append((left, indices[left_mask], level + 1, left_bounds))
                    stack.append(
                        (left + 1, indices[~left_mask], level + 1, right_bounds)
                    )
                else:
                    value, _ = self._leaf(grad_hess[:, indices].sum(axis=1), bounds)
                    nodes[node] = (0, np.inf, node, self.learning_rate * value)
                    log_odds[indices] += self.learning_rate * value
        return FlatTrees(
            np.array(roots), *map(np.array, zip(*nodes)), self.depth, prior
        )

    def _cuts(self, column: np.ndarray) -> np.ndarray:
        """Compute bin edges as midpoints between values, at quantiles and in the widest gaps."""
        values = np.unique(column)
        bin_edges = np.full(self.bins - 1, np.inf)
        if len(values) > 1:
            n_gaps = self.bins // 4
            levels = np.linspace(0, 1, self.bins - n_gaps - 1, endpoint=False)
            quantile_idx = np.searchsorted(
                values, np.quantile(column, levels, method="lower")
            )
            widest_gap_idx = np.argsort(np.diff(values), kind="stable")[-n_gaps:]
            lower_idx = np.union1d(
                quantile_idx[quantile_idx < len(values) - 1], widest_gap_idx
            )
            bin_edges[: len(lower_idx)] = (
                values[lower_idx] + values[lower_idx + 1]
            ) / 2
        return bin_edges

    def _leaf(
        self, grad_hess_sums: np.ndarray, bounds: tuple
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the optimal leaf value within ``bounds`` and its loss reduction."""
        gradient = grad_hess_sums[0]
        hessian = grad_hess_sums[1] + self.penalty
        value = np.clip(-gradient / hessian, *bounds)
        return value, -value * (gradient + 0.5 * hessian * value)

    def _best_split(
        self,
        binned: np.ndarray,
        grad_hess: np.ndarray,
        constraints: np.ndarray,
        bounds: tuple,
    ) -> tuple | None:
        """Find the valid split with the highest gain, or None if the gain is negligible.

        Returns the feature index, the left child's last bin and the value bounds of each subtree.
        """
        histograms = [
            [np.bincount(bins, stat, self.bins) for bins in binned.T]
            for stat in grad_hess
        ]
        cumulative = np.cumsum(histograms, axis=2)
        left, left_gain = self._leaf(cumulative[..., :-1], bounds)
        right, right_gain = self._leaf(
            cumulative[..., -1:] - cumulative[..., :-1], bounds
        )
        gain = left_gain + right_gain - self._leaf(cumulative[..., -1:], bounds)[1]
        gain[constraints[:, None] * (right - left) < 0] = 0
        best = np.unravel_index(gain.argmax(), gain.shape)
        if gain[best] <= 1e-9:
            return None
        midpoint = (left[best] + right[best]) / 2
        lower = (bounds[0], midpoint)
        upper = (midpoint, bounds[1])
        child_bounds = {0: (bounds, bounds), 1: (lower, upper), -1: (upper, lower)}
        return *best, *child_bounds[constraints[best[0]]]
