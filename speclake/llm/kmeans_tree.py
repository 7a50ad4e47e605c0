"""A hierarchical k-means tree and its best-bin-first traversal (Muja and Lowe, 2009)."""

import heapq
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

LLOYD_ITERATIONS = 10


class KMeansTree(NamedTuple):
    """Node `n` has centroid `centres[n]` and child nodes `children[n]` (empty for a leaf). Node 0 is the root."""

    centres: np.ndarray
    children: list[range]

    def leaves_of(self, vectors: np.ndarray) -> np.ndarray:
        """Assign each vector to a leaf by greedily descending to the nearest child."""
        leaves = np.zeros(len(vectors), np.int64)
        stack = [(0, np.arange(len(vectors)))]
        while stack:
            node, indices = stack.pop()
            leaves[indices] = node
            if (children := self.children[node]) and len(indices):
                assignments = _assign_nearest_centroids(
                    vectors[indices], self.centres[children.start : children.stop]
                )
                stack += [
                    (child, indices[assignments == i])
                    for i, child in enumerate(children)
                ]
        return leaves

    def best_bins(self, query: np.ndarray) -> Iterator[int]:
        """Yield all leaves in best-bin-first order, starting with the leaf the query is assigned to.

        The first descent follows the nearest child and pushes its siblings onto a priority queue keyed by distance.
        The search then continues from the nearest queued branch.
        """
        queue, is_first_descent = [(0.0, 0)], True
        while queue:
            _, node = heapq.heappop(queue)
            if children := self.children[node]:
                distances = np.square(
                    self.centres[children.start : children.stop] - query
                ).sum(axis=1)
                if is_first_descent:
                    distances[distances.argmin()] = -1.0
                for branch in zip(distances.tolist(), children):
                    heapq.heappush(queue, branch)
            else:
                is_first_descent = False
                yield node


def fit_tree(
    sample: np.ndarray, branching: int, leaf_size: int, seed: int = 0
) -> KMeansTree:
    """Split a sample with k-means until each leaf has at most `leaf_size` vectors, or only identical ones."""
    rng = np.random.default_rng(seed)
    centroids = [sample.mean(axis=0)]
    node_indices = [np.arange(len(sample))]
    children = []
    for indices in node_indices:
        clusters = _kmeans(
            sample[indices], min(branching, -(-len(indices) // leaf_size)), rng
        )
        clusters = clusters if len(clusters) > 1 else []
        children.append(range(len(centroids), len(centroids) + len(clusters)))
        centroids += [sample[indices[cluster]].mean(axis=0) for cluster in clusters]
        node_indices += [indices[cluster] for cluster in clusters]
    return KMeansTree(np.array(centroids), children)


def _kmeans(
    vectors: np.ndarray, num_clusters: int, rng: np.random.Generator
) -> list[np.ndarray]:
    """Run Lloyd's algorithm and return the row indices of each non-empty cluster."""
    centroids = vectors[rng.choice(len(vectors), num_clusters, replace=False)]
    for _ in range(LLOYD_ITERATIONS if num_clusters > 1 else 1):
        assignments = _assign_nearest_centroids(vectors, centroids)
        clusters = [
            np.flatnonzero(assignments == cluster_id)
            for cluster_id in np.unique(assignments)
        ]
        centroids = np.array([vectors[cluster].mean(axis=0) for cluster in clusters])
    return clusters


def _assign_nearest_centroids(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    # Use one centroid as the origin to avoid catastrophic cancellation for tight clusters far from zero.
    offsets = centroids - centroids[0]
    return (
        np.square(offsets).sum(axis=1) - 2 * (vectors - centroids[0]) @ offsets.T
    ).argmin(axis=1)
