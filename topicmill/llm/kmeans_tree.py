"""Hierarchical k-means tree with best-bin-first traversal (Muja and Lowe, 2009) for maximum inner product search."""

import heapq
from typing import NamedTuple

import numpy as np

BRANCHES = 16
LLOYD_ITERATIONS = 10


class KMeansTree(NamedTuple):
    """A tree stored in breadth-first order. The children of node n are `range(children[n], children[n + 1])`."""

    centres: np.ndarray
    # Expected margin by which a node's best point outscores its centroid, for a unit-norm query.
    promises: np.ndarray
    children: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, leaf_rows: int, seed: int) -> "KMeansTree":
        """Split `sample` by k-means again and again, until a node has at most `leaf_rows` rows or only equal ones."""
        rng = np.random.default_rng(seed)
        node_rows = [np.arange(len(sample))]
        centroids = [sample.mean(axis=0)]
        score_margins = []
        child_offsets = [1]
        for node, rows in enumerate(node_rows):
            points = sample[rows]
            score_margins.append(
                np.sqrt(
                    np.mean((points - centroids[node]) ** 2) * 2 * np.log(len(rows))
                )
            )
            if len(rows) > leaf_rows:
                child_centroids = _k_means(
                    points, min(BRANCHES, -(-len(rows) // leaf_rows)), rng
                )
                assignments = _nearest_centroids(points, child_centroids)
                if len(nonempty_clusters := np.unique(assignments)) > 1:
                    node_rows += [
                        rows[assignments == cluster] for cluster in nonempty_clusters
                    ]
                    centroids += list(child_centroids[nonempty_clusters])
            child_offsets.append(len(node_rows))
        return cls(
            np.array(centroids), np.array(score_margins), np.array(child_offsets)
        )

    def leaves_of(self, points: np.ndarray) -> np.ndarray:
        """Assign each point to a leaf by descending to the nearest child at every level."""
        leaves = np.empty(len(points), np.int32)
        queue = [(0, np.arange(len(points)))]
        for node, rows in queue:
            start, stop = self.children[node : node + 2]
            if start == stop:
                leaves[rows] = node
            else:
                assignments = _nearest_centroids(points[rows], self.centres[start:stop])
                queue += [
                    (start + child, rows[assignments == child])
                    for child in np.unique(assignments)
                ]
        return leaves

    def best_bins(
        self, query: np.ndarray, leaf_sizes: list[int], num_probes: int, min_rows: int
    ) -> list[int]:
        """Return `num_probes` non-empty leaves in best-bin-first order for `query`, or more to cover `min_rows`."""
        priorities = (
            -(self.centres @ query) - np.sqrt(query @ query) * self.promises
        ).tolist()
        child_offsets = self.children.tolist()
        heap = [(priorities[0], 0)]
        leaves = []
        num_rows = 0
        while heap and (len(leaves) < num_probes or num_rows < min_rows):
            _, node = heapq.heappop(heap)
            for child in range(child_offsets[node], child_offsets[node + 1]):
                heapq.heappush(heap, (priorities[child], child))
            if leaf_sizes[node]:
                leaves.append(node)
                num_rows += leaf_sizes[node]
        return leaves


def _nearest_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return np.argmax(points @ centroids.T - (centroids**2).sum(axis=1) / 2, axis=1)


def _k_means(
    points: np.ndarray, num_clusters: int, rng: np.random.Generator
) -> np.ndarray:
    centroids = rng.choice(points, num_clusters, replace=False)
    for _ in range(LLOYD_ITERATIONS):
        membership = (
            _nearest_centroids(points, centroids) == np.arange(len(centroids))[:, None]
        ).astype(float)
        membership = membership[membership.any(axis=1)]
        centroids = membership @ points / membership.sum(axis=1, keepdims=True)
    return centroids
