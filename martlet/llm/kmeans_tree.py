"""A hierarchical k-means tree with best-bin-first traversal (Muja and Lowe, 2014) for maximum inner product search."""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

_LLOYD_PASSES = 20


@dataclass(frozen=True)
class _InternalNode:
    """An internal tree node. Each child is the index of another internal node, or ``~leaf_id`` for a leaf."""

    centres: np.ndarray
    spreads: np.ndarray
    children: list[int]


class KMeansTree:
    """A tree fitted to ``sample`` with about ``leaf_count`` leaves. Leaves in a subtree have consecutive ids."""

    def __init__(
        self, sample: np.ndarray, leaf_count: int, branching: int, seed: int = 0
    ):
        self.leaf_count = 0
        self._branches: list[_InternalNode] = []
        self._scale = np.abs(sample).max()
        self._grow(
            sample / self._scale,
            len(sample) / leaf_count,
            branching,
            np.random.default_rng(seed),
        )

    def leaves_of(self, vectors: np.ndarray) -> np.ndarray:
        """Assign each vector to a leaf by following the nearest centroid at every level."""
        leaves = np.empty(len(vectors), np.int32)
        stack = [(0, np.arange(len(vectors)))]
        while stack:
            node, rows = stack.pop()
            if node < 0:
                leaves[rows] = ~node
            elif len(rows):
                branch = self._branches[node]
                nearest = _nearest_centroids(
                    vectors[rows] / self._scale, branch.centres
                )
                stack += [
                    (child, rows[nearest == index])
                    for index, child in enumerate(branch.children)
                ]
        return leaves

    def best_bins(self, query: np.ndarray) -> Iterator[int]:
        """Yield every leaf id in best-bin-first order.

        A node's priority is its centroid's inner product with the normalized query, plus the expected gain of its
        best member over the centroid. This makes high-variance branches and compact leaves comparable in the queue.
        """
        direction = query / np.abs(query).max()
        direction /= np.linalg.norm(direction)
        queue = [(0.0, 0)]
        while queue:
            _, node = heapq.heappop(queue)
            if node < 0:
                yield ~node
            else:
                branch = self._branches[node]
                for entry in zip(
                    (-(branch.centres @ direction) - branch.spreads).tolist(),
                    branch.children,
                ):
                    heapq.heappush(queue, entry)

    def _grow(
        self,
        points: np.ndarray,
        target_leaf_size: float,
        branching: int,
        rng: np.random.Generator,
    ) -> int:
        centroids, labels = _fit_kmeans(
            points, min(branching, math.ceil(len(points) / target_leaf_size)), rng
        )
        clusters = [points[labels == label] for label in range(len(centroids))]
        # The maximum of n normal samples is about sqrt(2 ln n) standard deviations above their mean.
        spreads = [
            math.sqrt(2 * math.log(len(cluster)) * cluster.var(axis=0).mean())
            for cluster in clusters
        ]
        branch_index = len(self._branches)
        branch = _InternalNode(centroids, np.array(spreads), [])
        self._branches.append(branch)
        for cluster in clusters:
            if len(clusters) > 1 and len(cluster) > 2 * target_leaf_size:
                branch.children.append(
                    self._grow(cluster, target_leaf_size, branching, rng)
                )
            else:
                branch.children.append(~self.leaf_count)
                self.leaf_count += 1
        return branch_index


def _fit_kmeans(
    points: np.ndarray, count: int, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """Fit at most ``count`` non-empty clusters and return their centroids and each point's cluster label."""
    centroids, labels = (
        points[rng.choice(len(points), min(count, len(points)), replace=False)],
        None,
    )
    for _ in range(_LLOYD_PASSES):
        previous_labels, labels = (
            labels,
            np.unique(_nearest_centroids(points, centroids), return_inverse=True)[1],
        )
        centroids = np.array(
            [points[labels == label].mean(axis=0) for label in range(labels.max() + 1)]
        )
        if np.array_equal(previous_labels, labels):
            break
    return centroids, labels


def _nearest_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return (points @ centroids.T - (centroids**2).sum(axis=1) / 2).argmax(axis=1)
