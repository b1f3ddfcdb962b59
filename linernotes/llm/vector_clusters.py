"""Overlapping clusters of unit vectors, based on an inverted multi-index (Babenko and Lempitsky, 2012).

The dimensions are split into two subspaces with separate k-means centres, and a cluster is a pair of centres, one
from each. A few thousand centres, which fit in every task's memory, can therefore index millions of clusters.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

MAX_CENTRES = 4096
SAMPLES_PER_CENTRE = 50

_PASSES, _ROWS_AT_ONCE = 10, 1024


@dataclass(frozen=True)
class Clusters:
    """The k-means centres of each subspace, and the mean squared distance from each centre to its points."""

    centres: tuple[np.ndarray, ...]
    spreads: tuple[np.ndarray, ...]

    @staticmethod
    def centres_for(num_clusters: float) -> int:
        return min(MAX_CENTRES, max(1, math.ceil(math.sqrt(num_clusters))))

    @classmethod
    def fit(cls, shuffled_sample: np.ndarray, centres: int) -> Clusters:
        return cls(
            *zip(
                *(
                    _k_means(subvectors, centres)
                    for subvectors in np.array_split(shuffled_sample, 2, axis=1)
                )
            )
        )

    @property
    def count(self) -> int:
        return math.prod(map(len, self.centres))

    def near(self, vectors: np.ndarray, probes: int, radius: float) -> list[list[int]]:
        """Return the ids of the clusters to probe for each vector.

        These are its own cluster and those with the nearest boundaries, up to `probes` in total, plus all clusters
        in range. A cluster is in range if the root mean squared distance to its members is within `radius`, so many
        are in range only where there are matching pairs.
        """
        batch_size = max(1, _ROWS_AT_ONCE * 64 // max(probes**2, 64))
        batches = (
            vectors[start : start + batch_size]
            for start in range(0, len(vectors), batch_size)
        )
        return [
            cluster_ids
            for batch in batches
            for cluster_ids in self._near(batch, probes, radius)
        ]

    def _near(self, vectors: np.ndarray, probes: int, radius: float) -> list[list[int]]:
        distances = list(
            map(_squared_distances, np.array_split(vectors, 2, axis=1), self.centres)
        )
        (x_ids, x), (y_ids, y) = (
            _nearest_borders(*subspace, probes)
            for subspace in zip(distances, self.centres)
        )
        candidate_ids = (x_ids[:, :, None] * MAX_CENTRES + y_ids[:, None]).reshape(
            len(vectors), -1
        )
        order = (
            (x[:, :, None] + y[:, None])
            .reshape(len(vectors), -1)
            .argsort(axis=1, kind="stable")
        )
        cluster_ids = np.take_along_axis(
            candidate_ids, order[:, :probes], axis=1
        ).tolist()
        x, y = (
            subspace_distances + spreads
            for subspace_distances, spreads in zip(distances, self.spreads)
        )
        for row in np.flatnonzero(x.min(axis=1) + y.min(axis=1) <= radius**2):
            x_ids = np.flatnonzero(x[row] + y[row].min() <= radius**2)
            positions, y_ids = np.nonzero(x[row, x_ids, None] + y[row] <= radius**2)
            cluster_ids[row] = list(
                dict.fromkeys(
                    cluster_ids[row] + (x_ids[positions] * MAX_CENTRES + y_ids).tolist()
                )
            )
        return cluster_ids


def l2_normalize(vectors: Sequence[Sequence[float]], dim: int) -> np.ndarray:
    """Scale non-zero, finite vectors to unit length in double precision, zero-padded to `dim` dimensions."""
    matrix = np.zeros((len(vectors), dim))
    for row, vector in zip(matrix, vectors):
        row[: len(vector)] = vector
    # Scaling by a power of two is lossless and avoids overflow or underflow when the components are squared.
    matrix = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _k_means(points: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    centres = np.unique(points[:k], axis=0)
    for _ in range(_PASSES):
        labels = np.concatenate(
            [
                _squared_distances(batch, centres).argmin(axis=1)
                for batch in _split_into_batches(points)
            ]
        )
        sums = np.zeros_like(centres)
        sizes = np.bincount(labels, minlength=len(centres))
        np.add.at(sums, labels, points)
        centres = sums[sizes > 0] / sizes[sizes > 0, None]
    squared_sums = np.bincount(labels, np.square(points).sum(axis=1), len(sizes))
    return centres, squared_sums[sizes > 0] / sizes[sizes > 0] - np.square(centres).sum(
        axis=1
    )


def _nearest_borders(
    distances: np.ndarray, centres: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each point's top `k` centres by boundary distance, its own centre first, along with those distances."""
    centre_distances = np.sqrt(
        _squared_distances(centres[distances.argmin(axis=1)], centres).clip(1e-12)
    )
    boundary_distances = (distances - distances.min(axis=1, keepdims=True)) / (
        2 * centre_distances
    )
    nearest = boundary_distances.argsort(axis=1, kind="stable")[:, :k]
    return nearest, np.take_along_axis(boundary_distances, nearest, axis=1)


def _squared_distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return (
        np.square(points).sum(axis=1)[:, None]
        - 2 * points @ centres.T
        + np.square(centres).sum(axis=1)
    )


def _split_into_batches(points: np.ndarray) -> list[np.ndarray]:
    return np.array_split(points, 1 + len(points) // _ROWS_AT_ONCE)
