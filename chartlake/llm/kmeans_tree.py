"""A hierarchical k-means tree over unit vectors (based on Muja and Lowe, 2009)."""

import heapq
from collections.abc import Iterator

import numpy as np

_ITERATIONS = 10


def _kmeans(points: np.ndarray, k: int, rng: np.random.Generator) -> np.ndarray:
    """Run spherical k-means and return up to `k` unit centroids, dropping empty clusters."""
    candidates = np.unique(points[rng.permutation(len(points))[: 32 * k]], axis=0)
    centroids = rng.permutation(candidates)[:k]
    for _ in range(_ITERATIONS):
        labels = (points @ centroids.T).argmax(axis=1)
        sums = (labels == np.arange(len(centroids))[:, None]) @ points
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        centroids = np.divide(sums, norms, out=centroids, where=norms > 0)
    return centroids[np.unique((points @ centroids.T).argmax(axis=1))]


class KMeansTree:
    """Recursively clusters a sample until each leaf has at most `leaf_points` or cannot be split.

    Node ids start at 0 for the root. Leaves are identified by their node id.
    """

    def __init__(
        self, sample: np.ndarray, leaf_points: int, branching: int, seed: int = 0
    ):
        rng = np.random.default_rng(seed)
        # Maps each internal node to (first child id, child centroids).
        self._splits: dict[int, tuple[int, np.ndarray]] = {}
        self.nodes = 1
        stack = [(0, sample)]
        while stack:
            node, points = stack.pop()
            k = min(branching, -(-len(points) // leaf_points))
            if k > 1 and len(centroids := _kmeans(points, k, rng)) > 1:
                self._splits[node] = self.nodes, centroids
                labels = (points @ centroids.T).argmax(axis=1)
                clusters = (points[labels == child] for child in range(len(centroids)))
                stack += (
                    p
                    for p in enumerate(clusters, self.nodes)
                    if len(p[1]) < len(points)
                )
                self.nodes += len(centroids)

    def leaves_of(self, vectors: np.ndarray) -> np.ndarray:
        """Assign each vector to a leaf by greedily descending to the nearest child."""
        leaves = np.zeros(len(vectors), np.int64)
        stack = [(0, np.arange(len(vectors)))]
        while stack:
            node, indices = stack.pop()
            leaves[indices] = node
            if node in self._splits and len(indices):
                first_child, centroids = self._splits[node]
                labels = (vectors[indices] @ centroids.T).argmax(axis=1)
                stack += (
                    (first_child + i, indices[labels == i])
                    for i in range(len(centroids))
                )
        return leaves

    def best_bins_first(self, vector: np.ndarray) -> Iterator[int]:
        """Lazily yield all leaves: descend greedily, then resume at the best unexplored branch."""
        frontier = [(0.0, 0)]
        while frontier:
            _, node = heapq.heappop(frontier)
            while node in self._splits:
                first_child, centroids = self._splits[node]
                similarities = enumerate((centroids @ vector).tolist(), first_child)
                (_, node), *siblings = sorted(
                    (-cosine, child) for child, cosine in similarities
                )
                for branch in siblings:
                    heapq.heappush(frontier, branch)
            yield node
