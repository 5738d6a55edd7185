"""Partition vectors into k-means Voronoi cells and find the adjacent cells to probe for near neighbours."""

from dataclasses import dataclass

import numpy as np

ITERATIONS = 8
# Number of vectors per batch when computing distances to all centroids.
BLOCK_ROWS = 1_024


@dataclass(frozen=True)
class Cells:
    """A Voronoi partition of the vector space.

    Each vector is assigned to its nearest centroid's cell and probes every cell whose boundary is within ``margin``.
    """

    centres: np.ndarray
    margin: float

    @classmethod
    def fit(
        cls,
        sample: np.ndarray,
        num_cells: int,
        max_distance: float,
        num_std_devs: float,
    ) -> "Cells":
        """Fit cells on a randomly ordered sample, for finding pairs within ``max_distance``.

        If a boundary separates a pair, one vector is within half the pair's perpendicular offset of it. That
        offset has standard deviation max_distance / √d, where d is the effective dimensionality of the
        data. The margin covers ``num_std_devs`` standard deviations; at √d or more, no pairs are missed.
        """
        if len(sample) < 2:
            return cls(np.zeros((1, sample.shape[1])), max_distance / 2)
        centroids = sample[: max(num_cells, 1)].copy()
        for _ in range(ITERATIONS):
            assignments = np.concatenate(
                [
                    _relative_distances(block, centroids).argmin(axis=1)
                    for block in blocks(sample)
                ]
            )
            sums = np.zeros_like(centroids)
            sizes = np.bincount(assignments, minlength=len(centroids))
            np.add.at(sums, assignments, sample)
            centroids = sums[sizes > 0] / sizes[sizes > 0, None]
        covariance = np.atleast_2d(np.cov(sample.T))
        effective_dim = max(
            covariance.trace() ** 2
            / max(np.square(covariance).sum(), np.finfo(float).tiny),
            1,
        )
        return cls(
            centroids, max_distance / 2 * min(num_std_devs / np.sqrt(effective_dim), 1)
        )

    def route(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each vector's assigned cell and a boolean mask of the cells to probe, including the assigned one."""
        distances = _relative_distances(vectors, self.centres)
        assignments = distances.argmin(axis=1)
        nearest_centroids = self.centres[assignments]
        centroid_distances = np.sqrt(
            np.maximum(
                np.square(nearest_centroids).sum(axis=1, keepdims=True)
                + 2 * _relative_distances(nearest_centroids, self.centres),
                0,
            )
        )
        return (
            assignments,
            distances - distances.min(axis=1, keepdims=True)
            <= self.margin * centroid_distances,
        )


def blocks(matrix: np.ndarray) -> list[np.ndarray]:
    """Split the matrix into consecutive blocks of at most ``BLOCK_ROWS`` rows."""
    return np.split(matrix, range(BLOCK_ROWS, len(matrix), BLOCK_ROWS))


def _relative_distances(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return half the squared distance to each centroid, omitting the term that is constant across centroids."""
    return np.square(centroids).sum(axis=1) / 2 - vectors @ centroids.T
