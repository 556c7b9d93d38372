"""The in-memory part of a vector index: posting list centroids and a graph for searching them."""

import numpy as np

_SPLIT_ITERATIONS = 4
_REFINEMENT_ITERATIONS = 2
_GRAPH_DEGREE = 24
_BEAM_WIDTH = 32
# Number of pairwise distances computed per block.
_BLOCK_CELLS = 1_000_000


class CentroidGraph:
    """A nearest-neighbour graph of centroids, kept connected by skip links at index offsets 1, 2, 4, etc."""

    def __init__(self, centroids: np.ndarray):
        self.centroids = centroids
        n = len(centroids)
        skip_links = (np.arange(n)[:, None] + 2 ** np.arange(n.bit_length())) % n
        self._links = np.hstack(
            [
                _find_nearest_centroids(centroids, centroids, _GRAPH_DEGREE + 1)[0],
                skip_links,
            ]
        ).astype(np.int32)
        self._entries = np.arange(0, n, max(1, int(n**0.5) // 2))

    def lists_of(
        self, vectors: np.ndarray, max_replicas: int, boundary_ratio: float
    ) -> np.ndarray:
        """Assign each vector to its nearest posting list and any within ``boundary_ratio`` times that distance.

        Returns up to ``max_replicas`` list ids per vector, padded with -1.
        """
        list_ids, distances = _find_nearest_centroids(
            vectors, self.centroids, max_replicas
        )
        return np.where(distances <= boundary_ratio * distances[:, :1], list_ids, -1)

    def search(self, query: np.ndarray, ratio: float, min_lists: int) -> np.ndarray:
        """Find the posting lists within ``ratio`` times the nearest list's distance, returning at least ``min_lists``.

        The beam search expands every centroid that is within that distance or among the nearest visited so far.
        """
        distances = np.full(len(self.centroids), np.inf)
        expanded = np.zeros(len(self.centroids), dtype=bool)
        visited = frontier = self._entries
        while len(frontier):
            distances[frontier] = np.linalg.norm(
                self.centroids[frontier] - query, axis=1
            )
            candidates = _filter_by_distance_ratio(
                visited, distances, ratio, max(min_lists, _BEAM_WIDTH)
            )
            frontier = np.unique(self._links[candidates[~expanded[candidates]]])
            frontier = frontier[np.isinf(distances[frontier])]
            expanded[candidates], visited = True, np.append(visited, frontier)
        return _filter_by_distance_ratio(visited, distances, ratio, min_lists)

    def lists_in_reach(self, query: np.ndarray, radius: float) -> np.ndarray:
        """Return every posting list that could be the primary list of a vector within ``radius`` of the query.

        A list's vectors lie beyond the hyperplane halfway between its centroid and the one nearest to the query.
        """
        if np.isinf(radius):
            return np.arange(len(self.centroids))
        sq_distances = ((self.centroids - query) ** 2).sum(axis=1)
        centroid_distances = np.linalg.norm(
            self.centroids - self.centroids[sq_distances.argmin()], axis=1
        )
        tolerance = 1e-12 * (query @ query + sq_distances + radius**2)
        return np.flatnonzero(
            sq_distances - sq_distances.min()
            <= 2 * radius * centroid_distances + tolerance
        )


def fit_balanced_centroids(sample: np.ndarray, n_lists: int) -> np.ndarray:
    """Fit up to ``n_lists`` centroids that split the sample into non-empty clusters of roughly equal size."""
    centroids = np.array(_bisect_points(sample, n_lists))
    for _ in range(_REFINEMENT_ITERATIONS):
        _, labels, sizes = np.unique(
            _find_nearest_centroids(sample, centroids, 1)[0][:, 0],
            return_inverse=True,
            return_counts=True,
        )
        centroids = (
            np.stack([np.bincount(labels, values) for values in sample.T], axis=1)
            / sizes[:, None]
        )
    return centroids[np.unique(_find_nearest_centroids(sample, centroids, 1)[0])]


def _bisect_points(points: np.ndarray, n_lists: int) -> list[np.ndarray]:
    """Compute centroids by hierarchical 2-means, sizing each side of a split in proportion to its list count."""
    centre = points.mean(axis=0)
    if n_lists == 1:
        return [centre]
    n_left = len(points) * (n_lists // 2) // n_lists
    direction = points[np.linalg.norm(points - centre, axis=1).argmax()] - centre
    for _ in range(_SPLIT_ITERATIONS):
        left, right = np.split(
            points[np.argpartition(points @ direction, n_left)], [n_left]
        )
        direction = right.mean(axis=0) - left.mean(axis=0)
    return _bisect_points(left, n_lists // 2) + _bisect_points(
        right, n_lists - n_lists // 2
    )


def _find_nearest_centroids(
    vectors: np.ndarray, centroids: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and distances of up to ``k`` nearest centroids per vector, nearest first."""
    k = min(k, len(centroids))
    sq_norms = (centroids**2).sum(axis=1)
    results = []
    for block in np.array_split(
        vectors, len(vectors) * len(centroids) // _BLOCK_CELLS + 1
    ):
        scores = sq_norms - 2 * block @ centroids.T
        top_k = (
            scores.argmin(axis=1)[:, None]
            if k == 1
            else np.argpartition(scores, k - 1, axis=1)[:, :k]
        )
        top_k = np.take_along_axis(
            top_k, np.take_along_axis(scores, top_k, axis=1).argsort(axis=1), axis=1
        )
        sq_distances = np.take_along_axis(scores, top_k, axis=1) + (block**2).sum(
            axis=1, keepdims=True
        )
        results.append((top_k, np.sqrt(sq_distances.clip(0))))
    return tuple(map(np.concatenate, zip(*results)))


def _filter_by_distance_ratio(
    indices: np.ndarray, distances: np.ndarray, ratio: float, min_count: int
) -> np.ndarray:
    sorted_distances = np.sort(distances[indices])
    return indices[
        distances[indices]
        <= max(ratio * sorted_distances[0], sorted_distances[:min_count][-1])
    ]
