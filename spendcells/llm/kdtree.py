"""A balanced kd-tree with vectorized batch queries."""

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class KdTree:
    """Array-backed kd-tree in which node n has children 2n + 1 and 2n + 2.

    A point goes to the right child if its coordinate on ``axes[n]`` exceeds ``cuts[n]``. The leaves
    partition the whole space and are numbered from 0. ``lows`` and ``highs`` hold their bounding boxes.
    """

    axes: np.ndarray
    cuts: np.ndarray
    lows: np.ndarray
    highs: np.ndarray

    @classmethod
    def fit(cls, points: np.ndarray, min_leaves: int) -> "KdTree":
        """Build a tree with at least ``min_leaves`` leaves by splitting at the median of the highest-variance axis."""
        num_internal = (1 << (max(min_leaves, 1) - 1).bit_length()) - 1
        axes = np.zeros(num_internal, int)
        cuts = np.full(num_internal, np.inf)
        highs = np.full((2 * num_internal + 1, points.shape[1]), np.inf)
        lows = -highs
        points_by_node = {0: points}
        for node in range(num_internal):
            node_points = points_by_node.pop(node)
            left = 2 * node + 1
            right = 2 * node + 2
            if len(node_points):
                axes[node] = node_points.var(axis=0).argmax()
                cuts[node] = np.median(node_points[:, axes[node]])
            is_right = node_points[:, axes[node]] > cuts[node]
            points_by_node[left], points_by_node[right] = (
                node_points[~is_right],
                node_points[is_right],
            )
            lows[[left, right]], highs[[left, right]] = lows[node], highs[node]
            highs[left, axes[node]] = lows[right, axes[node]] = cuts[node]
        return cls(axes, cuts, lows[num_internal:], highs[num_internal:])

    def leaf_of(self, points: np.ndarray) -> np.ndarray:
        """Return the index of the leaf containing each point."""
        node = np.zeros(len(points), int)
        for _ in range(len(self.axes).bit_length()):
            node = (
                2 * node
                + 1
                + (points[np.arange(len(points)), self.axes[node]] > self.cuts[node])
            )
        return node - len(self.axes)

    def gaps(self, points: np.ndarray) -> np.ndarray:
        """Return the squared distance from each point to each leaf's bounding box, indexed by ``[point, leaf]``."""
        squared_distances = np.zeros((len(points), len(self.lows)))
        for coords, lows, highs in zip(points.T[:, :, None], self.lows.T, self.highs.T):
            squared_distances += np.square(
                np.maximum(np.maximum(lows - coords, coords - highs), 0)
            )
        return squared_distances
