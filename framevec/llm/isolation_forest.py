"""An isolation forest (Liu, Ting and Zhou, 2008) that scores anomalies relative to clean rows."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

N_TREES = 100
SAMPLES_PER_TREE = 256
MAX_DEPTH = 8


def _average_path_length(n_rows: int) -> float:
    """Return the expected number of further random splits needed to isolate one of ``n_rows``."""
    if n_rows <= 2:
        return max(n_rows - 1.0, 0.0)
    return 2 * (np.log(n_rows - 1) + np.euler_gamma) - 2 * (n_rows - 1) / n_rows


@dataclass(frozen=True)
class IsolationForest:
    """Trees stored as ``[tree, node]`` arrays. Node 1 is the root; ``n`` has children ``2n`` and ``2n+1``.

    A leaf above the maximum depth is extended through left children, so every path ends on the
    last level.
    """

    features: np.ndarray
    cuts: np.ndarray
    path_lengths: np.ndarray

    @classmethod
    def fit(
        cls, rows: np.ndarray, is_clean: np.ndarray, seed: int = 0
    ) -> IsolationForest:
        """Fit each tree on a subsample of ``rows``, splitting random features at random thresholds.

        Low-quality rows form clusters whose members would mask each other in a standard forest. So
        all rows determine the range of split thresholds, but only clean rows count towards node size.
        """
        shape = N_TREES, 2 << MAX_DEPTH
        forest = cls(np.zeros(shape, np.intp), np.full(shape, np.inf), np.zeros(shape))
        rng = np.random.default_rng(seed)
        for tree in range(N_TREES):
            sample_indices = rng.permutation(len(rows))[:SAMPLES_PER_TREE]
            forest._grow(tree, 1, rows[sample_indices], is_clean[sample_indices], rng)
            forest.path_lengths[tree] /= max(
                1.0, _average_path_length(is_clean[sample_indices].sum())
            )
        return forest

    def _grow(
        self,
        tree: int,
        node: int,
        rows: np.ndarray,
        is_clean: np.ndarray,
        rng: np.random.Generator,
    ) -> None:
        depth = node.bit_length() - 1
        n_clean = is_clean.sum()
        split_features = (
            np.flatnonzero(np.ptp(rows, axis=0))
            if n_clean > 1 and depth < MAX_DEPTH
            else ()
        )
        if not len(split_features):
            self.path_lengths[tree, node << (MAX_DEPTH - depth)] = (
                depth + _average_path_length(n_clean)
            )
            return
        self.features[tree, node] = feature = rng.choice(split_features)
        self.cuts[tree, node] = threshold = rng.uniform(
            rows[:, feature].min(), rows[:, feature].max()
        )
        goes_right = rows[:, feature] > threshold
        self._grow(tree, 2 * node, rows[~goes_right], is_clean[~goes_right], rng)
        self._grow(tree, 2 * node + 1, rows[goes_right], is_clean[goes_right], rng)

    def scores(self, rows: np.ndarray) -> np.ndarray:
        """Return anomaly scores in (0, 1]: at most 0.5 for inliers, and higher for shorter paths."""
        total_path_length = np.zeros(len(rows))
        row_indices = np.arange(len(rows))
        for features, thresholds, path_lengths in zip(
            self.features, self.cuts, self.path_lengths
        ):
            nodes = np.ones(len(rows), np.intp)
            for _ in range(MAX_DEPTH):
                nodes = 2 * nodes + (
                    rows[row_indices, features[nodes]] > thresholds[nodes]
                )
            total_path_length += path_lengths[nodes]
        return 2 ** (-total_path_length / len(self.cuts))
