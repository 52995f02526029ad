"""An M-tree for maximum inner product search over one shard of integer vectors.

See Ciaccia et al., "M-tree: An Efficient Access Method for Similarity Search in Metric Spaces"
(1997). The inner product is not a metric, so vectors are augmented with one coordinate that
equalizes their norms and is zero for queries. The nearest neighbours then have the highest scores.
"""

import heapq
import math
from dataclasses import dataclass

import numpy as np

# Bounds are widened by this fraction of the vector norms, well above any floating-point error.
_TOLERANCE = 1e-6


@dataclass(frozen=True)
class Page:
    """A tree node. Each entry holds a vector's row index and its distance to the routing vector.

    Entries of an internal node also hold a child page and the covering radius of its subtree.
    """

    rows: np.ndarray
    parent_distances: np.ndarray
    radii: np.ndarray
    children: np.ndarray | None


class MetricTree:
    """An M-tree that is bulk-loaded bottom-up, one level at a time."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, page_size: int):
        self._ids, self._vectors = ids, vectors
        squared_norms = np.einsum("ij,ij->i", vectors, vectors).astype(np.float64)
        self._sphere = squared_norms.max()
        points = np.column_stack([vectors, np.sqrt(self._sphere - squared_norms)])
        self.pages: list[Page] = []
        self.n_scored = 0

        rows = np.arange(len(ids))
        radii = np.zeros(len(ids))
        children = None
        while children is None or len(rows) > 1:
            routing_rows = []
            covering_radii = []
            first_page = len(self.pages)
            for members in _split_into_pages(points[rows], page_size):
                page_points = points[rows[members]]
                routing_index = np.argmin(
                    _distances(page_points, page_points.mean(axis=0))
                )
                distances = _distances(page_points, page_points[routing_index])
                child_pages = None if children is None else children[members]
                self.pages.append(
                    Page(rows[members], distances, radii[members], child_pages)
                )
                routing_rows.append(rows[members[routing_index]])
                covering_radii.append((distances + radii[members]).max())
            rows = np.array(routing_rows)
            radii = np.array(covering_radii)
            children = np.arange(first_page, len(self.pages))
        self._root_router = rows[0]

    def search(
        self, query: np.ndarray, k: int, excluded_id: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and scores of the top ``k`` vectors, breaking ties by smallest id.

        Pages are visited best-first, by the lower bound on their distance to the query. An entry
        is only scored if it can't be pruned using its stored distance to the parent.
        """
        squared_norm_sum = float(query @ query) + self._sphere
        slack = _TOLERANCE * math.sqrt(squared_norm_sum)

        def to_distance(scores: np.ndarray) -> np.ndarray:
            return np.sqrt(np.maximum(squared_norm_sum - 2.0 * scores, 0))

        best_ids = self._ids[:0]
        best_scores = np.zeros(0, np.int64)
        search_radius = math.inf
        queue = [
            (
                0.0,
                to_distance(self._vectors[self._root_router] @ query),
                len(self.pages) - 1,
            )
        ]
        while queue and queue[0][0] <= search_radius:
            _, parent_distance, page_index = heapq.heappop(queue)
            page = self.pages[page_index]
            is_candidate = (
                np.abs(page.parent_distances - parent_distance) - page.radii
                <= search_radius
            )
            rows = page.rows[is_candidate]
            scores = self._vectors.take(rows, axis=0) @ query
            self.n_scored += len(rows)
            if page.children is not None:
                distances = to_distance(scores)
                entries = (
                    distances - page.radii[is_candidate],
                    distances,
                    page.children[is_candidate],
                )
                for entry in zip(*(column.tolist() for column in entries), strict=True):
                    if entry[0] <= search_radius:
                        heapq.heappush(queue, entry)
            elif len(rows) and (len(best_ids) < k or scores.max() >= best_scores[-1]):
                is_eligible = self._ids[rows] != excluded_id
                ids = np.concatenate([best_ids, self._ids[rows[is_eligible]]])
                scores = np.concatenate([best_scores, scores[is_eligible]])
                order = np.lexsort([ids, -scores])[:k]
                best_ids, best_scores = ids[order], scores[order]
                if len(order) == k:
                    search_radius = to_distance(best_scores[-1]) + slack
        return best_ids, best_scores


def _distances(points: np.ndarray, origin: np.ndarray) -> np.ndarray:
    differences = points - origin
    return np.sqrt(np.einsum("ij,ij->i", differences, differences))


def _split_into_pages(points: np.ndarray, page_size: int) -> list[np.ndarray]:
    """Partition points into full pages by repeatedly bisecting between two distant pivots."""
    clusters, pending = [], [np.arange(len(points))]
    while pending:
        members = pending.pop()
        if len(members) <= page_size:
            clusters.append(members)
            continue
        cluster_points = points[members]
        pivot_a = cluster_points[
            np.argmax(_distances(cluster_points, cluster_points[0]))
        ]
        pivot_b = cluster_points[np.argmax(_distances(cluster_points, pivot_a))]
        split_index = -(-len(members) // page_size) // 2 * page_size
        pending += np.split(
            members[np.argsort(cluster_points @ (pivot_a - pivot_b))], [split_index]
        )
    return clusters
