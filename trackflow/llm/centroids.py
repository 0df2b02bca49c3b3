"""In-memory part of the vector index: balanced unit-norm centroids and their neighbour graph."""

import math
from typing import NamedTuple

import numpy as np

_DEGREE = 16
_REFINEMENTS = 4
_ROWS_PER_BATCH = 512


def squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return squared distances between unit vectors, clamped above zero to keep ratios defined."""
    return np.maximum(2 - 2 * points @ centroids.T, 1e-12)


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=-1, keepdims=True), 1e-300)


def balanced_centroids(points: np.ndarray, cluster_count: int) -> np.ndarray:
    """Compute centroids of ``cluster_count`` equal-sized clusters using bisecting k-means.

    Clusters are split by rank rather than at the midpoint, so dense regions get more centroids. A
    few Lloyd iterations then refine them. Adjacent centroids in the result are close in space.
    """
    centroids = []
    pending = [(points, min(cluster_count, len(points)))]
    while pending:
        cluster, k = pending.pop()
        if k == 1:
            centroids.append(l2_normalize(cluster.mean(axis=0)))
            continue
        split = len(cluster) * (k // 2) // k
        axis = cluster[0] - cluster[-1]
        for _ in range(_REFINEMENTS):
            cluster = cluster[np.argsort(cluster @ axis, kind="stable")]
            axis = cluster[split:].mean(axis=0) - cluster[:split].mean(axis=0)
        pending += (cluster[:split], k // 2), (cluster[split:], k - k // 2)

    centroids = np.array(centroids)
    for _ in range(_REFINEMENTS):
        sums = centroids.copy()
        for batch in batch_slices(len(points)):
            np.add.at(sums, (points[batch] @ centroids.T).argmax(axis=1), points[batch])
        centroids = l2_normalize(sums)
    return centroids[
        np.sort(np.unique(centroids.round(9), axis=0, return_index=True)[1])
    ]


def batch_slices(row_count: int) -> list[slice]:
    return [
        slice(start, start + _ROWS_PER_BATCH)
        for start in range(0, row_count, _ROWS_PER_BATCH)
    ]


def assign_to_lists(
    points: np.ndarray, centroids: np.ndarray, replicas: int, slack: float
) -> list:
    """Assign each point to its nearest posting list and others at most ``1 + slack`` times as far.

    A centroid is pruned if it is closer to an already selected centroid than to the point, which
    spreads the replicas in different directions.
    """
    distances = squared_distances(points, centroids)
    k = min(2 * replicas, len(centroids))
    top_k = np.argpartition(distances, k - 1, axis=1)[:, :k]
    top_k = np.take_along_axis(
        top_k, np.take_along_axis(distances, top_k, 1).argsort(axis=1), 1
    )
    distances = np.take_along_axis(distances, top_k, 1)
    pairwise = 2 - 2 * centroids[top_k] @ centroids[top_k].transpose(0, 2, 1)
    selected = distances <= (1 + slack) ** 2 * distances[:, :1]
    for rank in range(1, k):
        pruned = (
            selected[:, :rank] & (pairwise[:, rank, :rank] < distances[:, [rank]])
        ).any(axis=1)
        selected[:, rank] &= ~pruned & (selected[:, :rank].sum(axis=1) < replicas)
    return [row[mask] for row, mask in zip(top_k, selected)]


class CentroidGraph(NamedTuple):
    """Nearest-neighbour graph of centroids. Each also links to the next to ensure connectivity."""

    centres: np.ndarray
    links: np.ndarray

    @classmethod
    def build(cls, centroids: np.ndarray) -> "CentroidGraph":
        count = len(centroids)
        degree = min(_DEGREE, len(centroids) - 1)
        nearest = [
            squared_distances(centroids[batch], centroids)
            .argpartition(degree)[:, : degree + 1]
            .copy()
            for batch in batch_slices(count)
        ]
        return cls(centroids, np.c_[np.vstack(nearest), (np.arange(count) + 1) % count])

    def search(self, points: np.ndarray, ratio: float, beam: int) -> np.ndarray:
        """Return a mask of each point's ``beam`` nearest centroids and all within the distance ratio.

        Runs a batched beam search from a few entry points. Only currently selected centroids are
        expanded, and distances are computed only for the centroids that the search reaches.
        """
        count = len(self.centres)
        beam = min(beam, len(self.centres))
        distances = np.full((len(points), count), np.inf)
        entry_points = slice(0, count, math.isqrt(count))
        distances[:, entry_points] = squared_distances(
            points, self.centres[entry_points]
        )
        expanded = np.zeros(distances.shape, bool)
        while True:
            beam_distances = np.partition(distances, beam - 1, axis=1)[:, :beam]
            bound = np.maximum(
                beam_distances[:, -1], ratio**2 * beam_distances.min(axis=1)
            )
            selected = (distances <= bound[:, None]) & np.isfinite(distances)
            rows, nodes = np.nonzero(selected & ~expanded)
            if not len(rows):
                return selected
            expanded |= selected
            frontier = np.zeros(distances.shape, bool)
            frontier[rows[:, None], self.links[nodes]] = True
            frontier &= np.isinf(distances)
            for row in np.flatnonzero(frontier.any(axis=1)):
                mask = frontier[row]
                distances[row, mask] = squared_distances(
                    points[row], self.centres[mask]
                )
