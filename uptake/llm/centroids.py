"""Balanced unit-norm centroids and their neighbour graph: the part of a vector index replicated to every task."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

_SPLIT_STEPS = 6
_REFINING_STEPS = 8
_GRAPH_DEGREE = 24
_BEAM_WIDTH = 24
_VALUES_PER_CHUNK = 2**22


def fit_balanced_centroids(
    points: np.ndarray, n_clusters: int, seed: int
) -> np.ndarray:
    """Fit centroids for `n_clusters` clusters of roughly equal size.

    The points are recursively bisected at the median along the direction between two means. K-means iterations then
    refine the boundaries, penalizing oversized clusters.
    """
    rng = np.random.default_rng(seed)

    def bisect(members: np.ndarray, k: int) -> list[np.ndarray]:
        if k == 1:
            return [members.mean(axis=0)]
        split_index = len(members) * (k // 2) // k
        direction = rng.normal(size=members.shape[1])
        for _ in range(_SPLIT_STEPS):
            members = members[np.argpartition(members @ direction, split_index)]
            direction = members[split_index:].mean(axis=0) - members[:split_index].mean(
                axis=0
            )
        return bisect(members[:split_index], k // 2) + bisect(
            members[split_index:], k - k // 2
        )

    centroids, penalties = l2_normalize(np.array(bisect(points, n_clusters))), np.ones(
        n_clusters
    )
    for _ in range(_REFINING_STEPS):
        labels = np.concatenate(
            [
                (chunk * penalties).argmin(axis=1)
                for chunk in _iter_distance_chunks(points, centroids)
            ]
        )
        sums = np.zeros_like(centroids)
        sizes = np.bincount(labels, minlength=n_clusters)
        np.add.at(sums, labels, points)
        centroids[sizes > 0] = l2_normalize(sums[sizes > 0])
        penalties *= ((sizes + 1) / (sizes.mean() + 1)) ** 0.01
    return centroids


def assign_posting_lists(
    points: np.ndarray, centroids: np.ndarray, max_lists: int, boundary_ratio: float
) -> np.ndarray:
    """Return a row of posting list ids per point: its nearest centroid, then its replicas, with -1 in unused slots.

    A boundary point is replicated to centroids within `boundary_ratio` times the nearest distance. A candidate is
    pruned if it is closer to a selected centroid than to the point, since that direction is already covered.
    """
    n_candidates = min(max_lists, len(centroids))
    assignments = []
    for chunk in _iter_distance_chunks(points, centroids):
        list_ids = _smallest_k_indices(chunk, n_candidates)
        distances = np.take_along_axis(chunk, list_ids, axis=1)
        is_selected = distances <= boundary_ratio * distances[:, :1]
        for i in range(1, n_candidates):
            for j in range(i):
                centroid_distances = np.linalg.norm(
                    centroids[list_ids[:, j]] - centroids[list_ids[:, i]], axis=1
                )
                is_selected[:, i] &= ~is_selected[:, j] | (
                    centroid_distances >= distances[:, i]
                )
        assignments.append(np.where(is_selected, list_ids, -1))
    return np.concatenate(assignments)


@dataclass(frozen=True)
class CentroidGraph:
    """A graph storing each centroid's `neighbours` and the number of vectors for which it is the nearest centroid."""

    centroids: np.ndarray
    neighbours: np.ndarray
    own_vectors: np.ndarray

    @classmethod
    def of(cls, centroids: np.ndarray, cluster_sizes: np.ndarray) -> CentroidGraph:
        """Build a k-NN graph with reverse edges, plus a ring over the centroid ids to guarantee connectivity."""
        ids = np.arange(len(centroids))
        degree = min(_GRAPH_DEGREE + 1, len(centroids))
        nearest = np.concatenate(
            [
                _smallest_k_indices(chunk, degree)
                for chunk in _iter_distance_chunks(centroids, centroids)
            ]
        )
        # An outlier is not in any other centroid's k-NN list, so the search needs reverse edges to reach it.
        in_neighbours = [[] for _ in ids]
        for targets in nearest.T.tolist():
            for source, target in enumerate(targets):
                in_neighbours[target].append(source)
        back_edges = [np.resize(sources, degree) for sources in in_neighbours]
        return cls(
            centroids,
            np.column_stack([nearest, back_edges, np.roll(ids, -1)]).astype(np.intp),
            cluster_sizes,
        )

    def lists_for(
        self, query: np.ndarray, distance_ratio: float, min_vectors: int
    ) -> np.ndarray:
        """Return the ids of the posting lists to probe for `query`.

        Selects lists within `distance_ratio` times the nearest distance, and enough of the nearest lists to cover
        `min_vectors`. The search starts at evenly spaced entry points and expands those lists along with a beam of the
        nearest candidates found so far.
        """
        frontier = np.arange(0, len(self.centroids), int(len(self.centroids) ** 0.5))
        seen = frontier[:0]
        distances = np.zeros(0)
        is_expanded = np.zeros(0, bool)
        while True:
            seen = np.append(seen, frontier)
            distances = np.append(
                distances, _to_distances(self.centroids[frontier] @ query)
            )
            is_expanded = np.append(is_expanded, np.zeros(len(frontier), bool))
            order = np.argsort(distances)
            sorted_distances = np.append(distances[order], np.inf)
            cutoff_index = np.searchsorted(
                np.cumsum(self.own_vectors[seen[order]]), min_vectors
            )
            radius = max(
                distance_ratio * max(sorted_distances[0], 1e-9),
                sorted_distances[cutoff_index],
            )

            should_expand = ~is_expanded & (
                distances <= max(radius, sorted_distances[min(_BEAM_WIDTH, len(seen))])
            )
            if not should_expand.any():
                return np.sort(seen[distances <= radius])
            is_expanded |= should_expand
            frontier = np.setdiff1d(self.neighbours[seen[should_expand]], seen)


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(
        np.linalg.norm(vectors, axis=1, keepdims=True), np.finfo(float).tiny
    )


def _to_distances(inner_products: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * inner_products, 0))


def _iter_distance_chunks(
    points: np.ndarray, centroids: np.ndarray
) -> Iterator[np.ndarray]:
    rows_per_chunk = max(_VALUES_PER_CHUNK // len(centroids), 1)
    for start in range(0, len(points), rows_per_chunk):
        yield _to_distances(points[start : start + rows_per_chunk] @ centroids.T)


def _smallest_k_indices(values: np.ndarray, k: int) -> np.ndarray:
    """Return the column indices of the `k` smallest values in each row, sorted by ascending value."""
    indices = np.argpartition(values, k - 1, axis=1)[:, :k]
    return np.take_along_axis(
        indices, np.take_along_axis(values, indices, axis=1).argsort(axis=1), axis=1
    )
