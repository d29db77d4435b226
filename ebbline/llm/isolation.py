"""Isolation forests (Liu, Ting and Zhou, 2008).

Random splits isolate outliers in few steps, so a short mean path length indicates an anomaly. By
design, each tree is trained on a small subsample regardless of the table size.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from ebbline.llm.trees import Split, Tree, total


def expected_depth(num_rows: int) -> float:
    """Return the expected number of random splits needed to isolate one of ``num_rows`` rows."""
    return 2.0 * sum(1 / size for size in range(2, num_rows + 1))


def _grow_tree(
    rows: np.ndarray, depth: int, max_depth: int, rng: np.random.Generator
) -> Tree:
    mins, maxs = rows.min(axis=0), rows.max(axis=0)
    splittable_features = np.flatnonzero(mins < maxs)
    if depth == max_depth or not len(splittable_features):
        return depth + expected_depth(len(rows))
    feature = int(rng.choice(splittable_features))
    max_threshold = np.nextafter(maxs[feature], -np.inf)
    threshold = float(min(rng.uniform(mins[feature], maxs[feature]), max_threshold))
    is_left = rows[:, feature] <= threshold
    children = (
        _grow_tree(rows[mask], depth + 1, max_depth, rng)
        for mask in (is_left, ~is_left)
    )
    return Split(feature, threshold, *children)


@dataclass(frozen=True)
class IsolationForest:
    """Isolation trees with path lengths as leaf values, each trained on ``rows_per_tree`` rows."""

    trees: Sequence[Tree]
    rows_per_tree: int

    @classmethod
    def grow(cls, sample: np.ndarray, trees: int, rows_per_tree: int, seed: int):
        """Fit each tree on its own subsample. With fewer than two rows, return an empty forest."""
        size = min(rows_per_tree, len(sample))
        rng = np.random.default_rng(seed)
        if size < 2:
            return cls([], size)
        subsamples = (rng.choice(sample, size, replace=False) for _ in range(trees))
        return cls(
            [
                _grow_tree(rows, 0, math.ceil(math.log2(size)), rng)
                for rows in subsamples
            ],
            size,
        )

    def anomaly(self, columns: Sequence[np.ndarray]) -> np.ndarray:
        """Return anomaly scores from 0 to 1.

        Inliers score up to about 0.5. An empty forest scores every row 0.5.
        """
        if not self.trees:
            return np.full(len(columns[0]), 0.5)
        mean_path_length = total(self.trees, columns) / len(self.trees)
        return 2 ** (-mean_path_length / expected_depth(self.rows_per_tree))
