"""The inverted multi-index (Babenko and Lempitsky, 2012).

Each half of a unit vector is quantized with its own codebook. A *cell* is a pair of codewords, so
two codebooks of a thousand codewords partition the space into a million cells.
"""

from typing import NamedTuple

import numpy as np

_KMEANS_STEPS = 12
_BATCH_ROWS = 1024


class MultiIndex(NamedTuple):
    front: np.ndarray
    back: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, codewords: int, seed: int) -> "MultiIndex":
        rng = np.random.default_rng(seed)
        return cls(
            *(_fit_kmeans(half, codewords, rng) for half in _split_subvectors(sample))
        )

    @property
    def cell_count(self) -> int:
        return len(self.front) * len(self.back)

    def nearest_cells(self, vectors: np.ndarray, n_probes: int) -> np.ndarray:
        """Return the `n_probes` nearest cells for each unit vector, closest first."""
        batches = np.split(vectors, range(_BATCH_ROWS, len(vectors), _BATCH_ROWS))
        return np.vstack(
            [self._traverse(batch, min(n_probes, self.cell_count)) for batch in batches]
        )

    def _traverse(self, vectors: np.ndarray, n_probes: int) -> np.ndarray:
        """Run the multi-sequence algorithm, vectorized over a batch.

        With both codebooks sorted by distance, the nearest unvisited cell is the next one in some
        row of the grid, so only a frontier of one cell per row needs to be searched.
        """
        front_half, back_half = _split_subvectors(vectors)
        front_codes, front_distances = _rank_codewords(front_half, self.front)
        back_codes, back_distances = _rank_codewords(back_half, self.back)
        back_distances = np.pad(
            back_distances, ((0, 0), (0, 1)), constant_values=np.inf
        )
        frontier = front_distances[:, :n_probes] + back_distances[:, :1]
        visited = np.zeros(frontier.shape, np.int64)
        vector_idx = np.arange(len(vectors))

        cells = np.empty((len(vectors), n_probes), np.int32)
        for step in range(n_probes):
            row = frontier[:, : step + 1].argmin(axis=1)
            col = visited[vector_idx, row]
            cells[:, step] = (
                front_codes[vector_idx, row] * len(self.back)
                + back_codes[vector_idx, col]
            )
            visited[vector_idx, row] = col + 1
            frontier[vector_idx, row] = (
                front_distances[vector_idx, row] + back_distances[vector_idx, col + 1]
            )
        return cells


def _split_subvectors(vectors: np.ndarray) -> list[np.ndarray]:
    return np.hsplit(vectors, [vectors.shape[1] // 2])


def _codeword_distances(points: np.ndarray, codebook: np.ndarray) -> np.ndarray:
    """Return squared distances minus each point's squared norm, which does not affect ranking."""
    return (codebook**2).sum(axis=1) - 2 * points @ codebook.T


def _rank_codewords(
    points: np.ndarray, codebook: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    distances = _codeword_distances(points, codebook)
    order = np.argsort(distances, axis=1, kind="stable")
    return order, np.take_along_axis(distances, order, axis=1)


def _fit_kmeans(
    points: np.ndarray, n_clusters: int, rng: np.random.Generator
) -> np.ndarray:
    centroids = points[rng.permutation(len(points))[:n_clusters]]
    batches = np.split(points, range(_BATCH_ROWS, len(points), _BATCH_ROWS))
    for _ in range(_KMEANS_STEPS):
        nearest = np.concatenate(
            [_codeword_distances(batch, centroids).argmin(axis=1) for batch in batches]
        )
        sums = np.zeros_like(centroids)
        sizes = np.bincount(nearest, minlength=len(centroids))
        np.add.at(sums, nearest, points)
        centroids[sizes > 0] = sums[sizes > 0] / sizes[sizes > 0, None]
    return centroids
