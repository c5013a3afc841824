"""The in-memory part of the nearest-neighbour index: a graph over balanced cluster centroids.

Routing uses Euclidean distance, so inner product search is first reduced to nearest-neighbour
search (Neyshabur & Srebro, 2015): vectors are scaled into the unit ball and augmented with an extra
coordinate that gives them unit norm. That coordinate is 0 for queries.
"""

from dataclasses import dataclass

import numpy as np

from matchlytics.llm.vectors import l2_normalize

_DEGREE = 24
_BEAM_WIDTH = 24
_ENTRY_POINTS = 8
_BATCH_ROWS = 1024


@dataclass(frozen=True)
class CentroidGraph:
    """Proximity graph over centroids, each of which represents one posting list.

    ``longest`` is the vector norm that is scaled to 1. Centroids with nearby ids are close in space.
    """

    centroids: np.ndarray
    edges: list[np.ndarray]
    longest: float

    @classmethod
    def fit(cls, sample: np.ndarray, n_lists: int, max_norm: float) -> "CentroidGraph":
        """Partition the sample into equal-sized clusters and build a graph over their centroids."""
        clusters = _balanced_clusters(
            _augment_vectors(sample, max_norm), n_lists, np.random.default_rng(0)
        )
        means = np.array([cluster.mean(axis=0) for cluster in clusters])
        # The means of diffuse clusters lie near the origin, so project them onto the unit sphere.
        centroids = means / np.linalg.norm(means, axis=1, keepdims=True).clip(1e-12)
        return cls(centroids, _link(centroids), max_norm)

    def assign(
        self, vectors: np.ndarray, replicas: int, max_ratio: float
    ) -> np.ndarray:
        """Return each vector's list ids, nearest first, padded with -1 to ``replicas`` columns.

        A boundary vector is replicated to lists up to ``max_ratio`` times as far as its nearest,
        unless a list's centroid is closer to an already selected centroid than to the vector.
        """
        list_ids = np.full((len(vectors), replicas), -1)
        for start in range(0, len(vectors), _BATCH_ROWS):
            rows = slice(start, start + _BATCH_ROWS)
            points = _augment_vectors(vectors[rows], self.longest)
            nearest, dists = _nearest_centroids(points, self.centroids, 3 * replicas)
            selected = _prune_candidates(
                self.centroids[nearest], dists, dists <= max_ratio * dists[:, :1]
            )
            order = np.argsort(~selected, axis=1, kind="stable")[:, :replicas]
            batch_list_ids = np.take_along_axis(
                np.where(selected, nearest, -1), order, axis=1
            )
            list_ids[rows, : batch_list_ids.shape[1]] = batch_list_ids
        return list_ids

    def distances(self, query: np.ndarray, list_ids: np.ndarray) -> np.ndarray:
        """Return the Euclidean distances from ``query`` to the centroids of ``list_ids``.

        The query must already be transformed with ``transform_queries``.
        """
        diffs = self.centroids[list_ids] - query
        return np.sqrt(np.einsum("...i,...i->...", diffs, diffs))

    def probe(
        self,
        query: np.ndarray,
        max_ratio: float,
        primary_counts: np.ndarray,
        min_vectors: int,
    ) -> np.ndarray:
        """Return the lists within ``max_ratio`` times the nearest list's distance, nearest first.

        A beam search finds the nearest list, then expands breadth-first, one frontier at a time.
        Farther lists are included until their ``primary_counts`` total at least ``min_vectors``.
        """
        visited, expanded = np.zeros((2, len(self.centroids)), bool)
        new_ids = np.arange(0, len(visited), max(1, len(visited) // _ENTRY_POINTS))
        list_ids = np.zeros(0, np.int64)
        dists = np.zeros(0)
        while True:
            visited[new_ids] = True
            list_ids = np.append(list_ids, new_ids)
            dists = np.append(dists, self.distances(query, new_ids))
            order = np.lexsort((list_ids, dists))
            list_ids, dists = list_ids[order], dists[order]
            selected = (dists <= max_ratio * dists[0]) | (
                np.cumsum(primary_counts[list_ids]) - primary_counts[list_ids]
                < min_vectors
            )
            frontier = (
                list_ids[selected]
                if expanded[list_ids[:_BEAM_WIDTH]].all()
                else list_ids[:_BEAM_WIDTH]
            )
            frontier = frontier[~expanded[frontier]]
            if not len(frontier):
                return list_ids[selected]
            expanded[frontier] = True
            neighbours = np.concatenate([self.edges[node] for node in frontier])
            new_ids = np.unique(neighbours[~visited[neighbours]])


def transform_queries(vectors: np.ndarray) -> np.ndarray:
    """Map query vectors into centroid space by L2-normalizing and appending a zero coordinate."""
    return np.pad(l2_normalize(vectors), [(0, 0), (0, 1)]).astype(np.float32)


def _augment_vectors(vectors: np.ndarray, max_norm: float) -> np.ndarray:
    scaled = vectors / max_norm
    extra_coord = np.sqrt(np.maximum(1 - np.square(scaled).sum(axis=1), 0))
    return np.column_stack([scaled, extra_coord]).astype(np.float32)


def _balanced_clusters(
    points: np.ndarray, n_clusters: int, rng: np.random.Generator
) -> list[np.ndarray]:
    """Run bisecting k-means, sizing each side of a split in proportion to its cluster count."""
    if n_clusters == 1:
        return [points]
    n_left = len(points) * (n_clusters // 2) // n_clusters
    direction = rng.normal(size=points.shape[1])
    for _ in range(8):
        left, right = np.split(
            points[np.argpartition(points @ direction, n_left)], [n_left]
        )
        direction = right.mean(axis=0) - left.mean(axis=0)
    return [
        *_balanced_clusters(left, n_clusters // 2, rng),
        *_balanced_clusters(right, n_clusters - n_clusters // 2, rng),
    ]


def _nearest_centroids(
    points: np.ndarray, centroids: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ids and distances of each point's ``k`` nearest centroids, nearest first."""
    ranking_dists = np.square(centroids).sum(axis=1) - 2 * points @ centroids.T
    k = min(k, len(centroids))
    nearest = np.argpartition(ranking_dists, k - 1, axis=1)[:, :k]
    dists = np.linalg.norm(centroids[nearest] - points[:, None], axis=2)
    order = np.argsort(dists, axis=1)
    return np.take_along_axis(nearest, order, axis=1), np.take_along_axis(
        dists, order, axis=1
    )


def _prune_candidates(
    candidates: np.ndarray, dists: np.ndarray, eligible: np.ndarray
) -> np.ndarray:
    """Return a mask of the eligible candidates that pass relative-neighbourhood pruning.

    A candidate is pruned if it is closer to an already selected candidate than to the source point.
    """
    dot_products = candidates @ candidates.transpose(0, 2, 1)
    squared_norms = np.einsum("pii->pi", dot_products)
    occluded = (
        squared_norms[:, :, None] + squared_norms[:, None] - 2 * dot_products
        < np.square(dists)[:, None]
    )
    selected = eligible.copy()
    for rank in range(dists.shape[1]):
        selected[:, rank + 1 :] &= ~(
            selected[:, [rank]] & occluded[:, rank, rank + 1 :]
        )
    return selected


def _link(centroids: np.ndarray) -> list[np.ndarray]:
    """Build undirected adjacency lists of pruned neighbours, plus a ring to ensure connectivity."""
    n_nodes = len(centroids)
    edges = [{(node - 1) % n_nodes, (node + 1) % n_nodes} for node in range(n_nodes)]
    for start in range(0, n_nodes, _BATCH_ROWS // 4):
        rows = np.arange(start, min(n_nodes, start + _BATCH_ROWS // 4))
        nearest, dists = _nearest_centroids(centroids[rows], centroids, 2 * _DEGREE)
        selected = _prune_candidates(
            centroids[nearest], dists, nearest != rows[:, None]
        )
        for node, neighbours, mask in zip(rows.tolist(), nearest, selected):
            for neighbour in neighbours[mask][:_DEGREE].tolist():
                edges[node].add(neighbour)
                edges[neighbour].add(node)
    return [np.array(sorted(neighbours)) for neighbours in edges]
