"""The two quantisers of an inverted multi-index, and the order in which a query visits its cells.

(Babenko and Lempitsky, "The inverted multi-index", CVPR 2012.)
"""

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

_ITERATIONS = 12
_ROWS_PER_CHUNK = 4096


@dataclass(frozen=True, eq=False)
class Codebooks:
    """Centroids for the first and second halves of a vector. A cell pairs one from each half."""

    first: np.ndarray
    second: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, num_centroids: int) -> "Codebooks":
        """Run k-means separately on the first and second halves of the sample vectors."""
        return cls(
            *(_k_means(half, num_centroids) for half in _split_subvectors(sample))
        )

    @property
    def dimension(self) -> int:
        return self.first.shape[1] + self.second.shape[1]

    @property
    def cell_count(self) -> int:
        return len(self.first) * len(self.second)

    def cells_of(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's cell ID, derived from the nearest centroid for each half."""
        first, second = map(
            _nearest_centroids, _split_subvectors(vectors), (self.first, self.second)
        )
        return (first * len(self.second) + second).astype(np.int32)

    def traverse(self, query: np.ndarray) -> Iterator[int]:
        """Yield all cell IDs in ascending order of summed query-to-centroid distance.

        The distance is the negated inner product, which is additive over the halves. With both
        lists sorted, the next cell is always adjacent to a visited one; a heap holds that frontier.
        """
        first_half, second_half = _split_subvectors(query)
        row_dists, rows = _sort_distances(-self.first @ first_half)
        col_dists, columns = _sort_distances(-self.second @ second_half)
        frontier = [(row_dists[0] + col_dists[0], 0, 0)]
        while frontier:
            _, row, column = heapq.heappop(frontier)
            yield rows[row] * len(columns) + columns[column]
            if column + 1 < len(columns):
                heapq.heappush(
                    frontier, (row_dists[row] + col_dists[column + 1], row, column + 1)
                )
            if column == 0 and row + 1 < len(rows):
                heapq.heappush(
                    frontier, (row_dists[row + 1] + col_dists[0], row + 1, 0)
                )


def _split_subvectors(vectors: np.ndarray) -> list[np.ndarray]:
    return np.array_split(vectors, 2, axis=-1)


def _sort_distances(distances: np.ndarray) -> tuple[list[float], list[int]]:
    order = np.argsort(distances, kind="stable")
    return distances[order].tolist(), order.tolist()


def _nearest_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    half_sq_norms = (centroids**2).sum(axis=1) / 2
    chunks = np.split(points, range(_ROWS_PER_CHUNK, len(points), _ROWS_PER_CHUNK))
    return np.concatenate(
        [(half_sq_norms - chunk @ centroids.T).argmin(axis=1) for chunk in chunks]
    )


def _k_means(points: np.ndarray, num_centroids: int) -> np.ndarray:
    """Run Lloyd's algorithm, seeded with distinct points to avoid duplicate centroids."""
    distinct = np.unique(points, axis=0)
    centroids = distinct[
        np.random.default_rng(0).permutation(len(distinct))[:num_centroids]
    ]
    for _ in range(_ITERATIONS):
        assignments = _nearest_centroids(points, centroids)
        sums = np.zeros_like(centroids)
        sizes = np.bincount(assignments, minlength=len(centroids))
        np.add.at(sums, assignments, points)
        centroids[sizes > 0] = sums[sizes > 0] / sizes[sizes > 0, None]
    return centroids
