"""The in-memory part of the index: balanced centroids and their nearest-neighbor search graph."""

from dataclasses import dataclass

import numpy as np

GRAPH_DEGREE = 16
ENTRY_POINTS = 16
SPLIT_ITERATIONS = 8
REFINE_ITERATIONS = 8
_CELLS_PER_BATCH = 1 << 21


@dataclass(frozen=True)
class CentroidGraph:
    """A graph that links each centroid to its nearest neighbors and to the next centroid by index."""

    points: np.ndarray
    edges: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, n_lists: int) -> "CentroidGraph":
        """Fit up to ``n_lists`` centroids that split ``sample`` into clusters of similar size."""
        points = np.unique(_fit_balanced_centroids(sample, n_lists), axis=0)
        points = points[np.unique(nearest(sample, points, 1)[0])]
        # Ring edges keep the graph connected regardless of how the data is clustered.
        ring = np.roll(np.arange(len(points)), -1)
        neighbors = nearest(points, points, GRAPH_DEGREE + 1)[0][:, 1:]
        return cls(points, np.column_stack([neighbors, ring]))

    def search(self, queries: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return indices and distances of the approximate ``width`` nearest centroids, nearest first."""
        batches = np.array_split(
            queries, len(queries) * len(self.points) // _CELLS_PER_BATCH + 1
        )
        results = [self._walk(batch, min(width, len(self.points))) for batch in batches]
        return tuple(np.vstack(arrays) for arrays in zip(*results))

    def _walk(self, queries: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Run a vectorized best-first search, expanding each query's nearest open centroid per step."""
        beam = np.zeros((len(queries), width), int)
        distances = np.full(beam.shape, np.inf)
        is_open = np.zeros(beam.shape, bool)
        visited = np.zeros((len(queries), len(self.points)), bool)
        entry_points = np.linspace(0, len(self.points) - 1, ENTRY_POINTS).astype(int)
        active = np.arange(len(queries))
        candidates = np.tile(entry_points, (len(queries), 1))
        while len(active):
            is_new = np.zeros(candidates.shape, bool)
            for column, centroid in enumerate(candidates.T):
                is_new[:, column], visited[active, centroid] = (
                    ~visited[active, centroid],
                    True,
                )
            new_distances = np.full(candidates.shape, np.inf)
            differences = (
                self.points[candidates[is_new]] - queries[active[is_new.nonzero()[0]]]
            )
            new_distances[is_new] = np.linalg.norm(differences, axis=1)
            order = np.hstack([distances[active], new_distances]).argsort(
                axis=1, kind="stable"
            )[:, :width]
            for state, new in (
                (beam, candidates),
                (distances, new_distances),
                (is_open, is_new),
            ):
                state[active] = np.take_along_axis(
                    np.hstack([state[active], new]), order, axis=1
                )
            active = active[is_open[active].any(axis=1)]
            best = is_open[active].argmax(axis=1)
            is_open[active, best], candidates = False, self.edges[beam[active, best]]
        return beam, distances


def nearest(
    vectors: np.ndarray, points: np.ndarray, k: int, penalty: np.ndarray | float = 0.0
) -> tuple[np.ndarray, np.ndarray]:
    """Return indices and distances of each vector's exact ``k`` nearest points, nearest first.

    Each point's ``penalty`` is added to its squared distances.
    """
    k = min(k, len(points))
    indices = []
    distances = []
    for batch in np.array_split(
        vectors, len(vectors) * len(points) // _CELLS_PER_BATCH + 1
    ):
        sq_dists = (points**2).sum(axis=1) + penalty - 2 * batch @ points.T
        top_k = sq_dists.argpartition(np.arange(k), axis=1)[:, :k]
        sq_dists = np.take_along_axis(sq_dists, top_k, axis=1) + (batch**2).sum(
            axis=1, keepdims=True
        )
        indices.append(top_k)
        distances.append(np.sqrt(sq_dists.clip(0)))
    return np.vstack(indices), np.vstack(distances)


def _fit_balanced_centroids(sample: np.ndarray, n_lists: int) -> np.ndarray:
    """Split the sample evenly, then refine with k-means, penalizing oversized clusters."""
    clusters = _split_balanced_clusters(sample, min(n_lists, len(sample)))
    centroids = np.array([cluster.mean(axis=0) for cluster in clusters])
    penalty = np.zeros(len(centroids))
    for _ in range(REFINE_ITERATIONS):
        indices, distances = nearest(sample, centroids, 2, penalty)
        sizes = np.bincount(indices[:, 0], minlength=len(centroids))
        sums = np.column_stack(
            [np.bincount(indices[:, 0], axis, len(centroids)) for axis in sample.T]
        )
        centroids[sizes > 0] = sums[sizes > 0] / sizes[sizes > 0, None]
        margin = np.median(distances[:, -1] ** 2 - distances[:, 0] ** 2)
        penalty += 0.5 * margin * np.log(sizes.clip(1) / sizes.mean()).clip(-1, 1)
    return centroids


def _split_balanced_clusters(vectors: np.ndarray, n_clusters: int) -> list[np.ndarray]:
    """Bisect recursively with 2-means, sizing each side in proportion to its number of clusters."""
    if n_clusters == 1:
        return [vectors]
    split = len(vectors) * (n_clusters // 2) // n_clusters
    direction = vectors[0] - vectors.mean(axis=0)
    for _ in range(SPLIT_ITERATIONS):
        low, high = np.split(
            vectors[np.argpartition(vectors @ direction, split)], [split]
        )
        direction = high.mean(axis=0) - low.mean(axis=0)
    return _split_balanced_clusters(low, n_clusters // 2) + _split_balanced_clusters(
        high, n_clusters - n_clusters // 2
    )
