"""An M-tree for best-first maximum inner product search over integer vectors.

The inner product is not a metric, so each vector is augmented with a coordinate that raises its
norm to the maximum norm ``M``. Its squared distance from a query ``q`` is then
``|q|^2 + M^2 - 2 * score``, so the nearest vectors have the highest scores. Distances are used only
for pruning, with a tolerance for rounding error; results are ranked by exact integer scores.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass, field
from itertools import count

import numpy as np

from gapsight.llm.arrays import group_indices, concat_ranges, run_offsets

PAGE_ENTRIES = 256
NO_SCORE = np.iinfo(np.int64).min + 1

_EPSILON = 1e-6
_EXACT_DOUBLE_LIMIT = 2.0**52


@dataclass
class _Page:
    """A tree node. Each entry is a vector and its distance from the node's routing vector.

    In an internal node, each entry points to a subtree that lies within its covering radius.
    """

    rows: np.ndarray
    parent_distances: np.ndarray
    radii: np.ndarray
    children: list[_Page] = field(default_factory=list)


class MTree:
    """A bulk-loaded M-tree over the rows of ``vectors``, identified by ``ids``."""

    def __init__(
        self, ids: np.ndarray, vectors: np.ndarray, page_entries: int = PAGE_ENTRIES
    ):
        self.scores_computed = 0
        self._ids = ids
        self._vectors = vectors
        self._page_entries = page_entries
        squared_norms = np.square(vectors, dtype=np.float64).sum(axis=1)
        self._longest = np.sqrt(squared_norms.max())
        self._points = np.column_stack(
            [vectors, np.sqrt(squared_norms.max() - squared_norms)]
        )
        rows = np.arange(len(ids))
        self._root = self._load(rows, self._distances(rows, rows[:1])[:, 0])

    def search(
        self, ids: np.ndarray, queries: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and scores of each query's top ``k`` rows, excluding its own id.

        Ties are broken by the smaller id, and unfilled slots hold ``NO_SCORE``. Queries traverse
        the tree as a batch: the page with the lowest bound for any query is visited next, and only
        by the queries whose results it can still improve.
        """
        top_k = _TopK(len(ids), k)
        squared_norm_sums = (
            np.square(queries, dtype=np.float64).sum(axis=1) + self._longest**2
        )
        tolerances = _EPSILON * np.sqrt(squared_norm_sums)
        exact_dtype = (
            np.float64 if squared_norm_sums.max() < _EXACT_DOUBLE_LIMIT else np.int64
        )
        queries = queries.astype(exact_dtype)
        vectors = self._vectors.astype(exact_dtype)

        def scores_to_distances(active: np.ndarray, scores: np.ndarray) -> np.ndarray:
            return np.sqrt(
                np.maximum(squared_norm_sums[active, None] - 2.0 * scores, 0)
            )

        def get_search_radii(active: np.ndarray) -> np.ndarray:
            return (
                scores_to_distances(active, top_k.scores[active, -1:])
                + tolerances[active, None]
            )

        active, tiebreaker = np.arange(len(ids)), count()
        root_distances = scores_to_distances(active, queries @ vectors[:1].T)
        heap = [(0.0, next(tiebreaker), self._root, active, root_distances)]
        while heap:
            _, _, page, active, query_distances = heapq.heappop(heap)
            # Prune entries before scoring, using stored distances and the triangle inequality.
            is_candidate = np.abs(
                query_distances - page.parent_distances
            ) - page.radii <= get_search_radii(active)
            active, entries = active[is_candidate.any(axis=1)], np.flatnonzero(
                is_candidate.any(axis=0)
            )
            scores = (queries[active] @ vectors[page.rows[entries]].T).astype(np.int64)
            self.scores_computed += scores.size
            if not page.children:
                top_k.offer(active, ids[active], self._ids[page.rows[entries]], scores)
                continue
            pivot_distances = scores_to_distances(active, scores)
            lower_bounds = pivot_distances - page.radii[entries]
            in_range = lower_bounds <= get_search_radii(active)
            for i in np.flatnonzero(in_range.any(axis=0)):
                query_mask = in_range[:, i]
                child = page.children[entries[i]]
                child_state = (
                    child,
                    active[query_mask],
                    pivot_distances[query_mask, i, None],
                )
                heapq.heappush(
                    heap,
                    (lower_bounds[query_mask, i].min(), next(tiebreaker), *child_state),
                )
        return top_k.ids, top_k.scores

    def _distances(self, rows: np.ndarray, pivots: np.ndarray) -> np.ndarray:
        inner_products = self._points[rows] @ self._points[pivots].T
        return np.sqrt(np.maximum(2 * (self._longest**2 - inner_products), 0))

    def _load(self, rows: np.ndarray, parent_distances: np.ndarray) -> _Page:
        """Build a subtree by assigning each row to the nearest sampled routing vector (pivot)."""
        if len(rows) <= self._page_entries:
            return _Page(rows, parent_distances, np.zeros(len(rows)))
        fanout = min(self._page_entries, 2 * len(rows) // self._page_entries)
        pivots = np.random.default_rng(len(rows)).choice(
            len(rows), fanout, replace=False
        )
        distances = self._distances(rows, rows[pivots])
        nearest = distances.argmin(axis=1)
        if np.bincount(nearest).max() > 0.9 * len(rows):
            # Distance cannot separate duplicate vectors, so fall back to round-robin assignment.
            nearest = np.arange(len(rows)) % fanout
        clusters = [
            (rows[members], distances[members, nearest[members]])
            for members in group_indices(nearest)
        ]
        pivots = pivots[np.unique(nearest)]
        radii = np.array([pivot_distances.max() for _, pivot_distances in clusters])
        children = [self._load(*cluster) for cluster in clusters]
        return _Page(rows[pivots], parent_distances[pivots], radii, children)


class _TopK:
    """The running top ``k`` ``ids`` and ``scores`` for each query, in descending score order."""

    def __init__(self, num_queries: int, k: int) -> None:
        self.ids = np.zeros((num_queries, k), np.int64)
        self.scores = np.full((num_queries, k), NO_SCORE)

    def offer(
        self,
        query_indices: np.ndarray,
        query_ids: np.ndarray,
        ids: np.ndarray,
        scores: np.ndarray,
    ):
        """Merge candidate ``ids`` and ``scores`` into the results for ``query_indices``."""
        k = self.ids.shape[1]
        rows, cols = np.nonzero(
            (scores >= self.scores[query_indices, -1:]) & (ids != query_ids[:, None])
        )
        updated_queries = query_indices[rows[run_offsets(rows)[:-1]]]
        candidate_queries = np.concatenate(
            [np.repeat(updated_queries, k), query_indices[rows]]
        )
        ids = np.concatenate([self.ids[updated_queries].ravel(), ids[cols]])
        scores = np.concatenate(
            [self.scores[updated_queries].ravel(), scores[rows, cols]]
        )
        order = np.lexsort((ids, -scores, candidate_queries))
        top_indices = order[
            concat_ranges(
                run_offsets(candidate_queries[order])[:-1],
                np.full(len(updated_queries), k),
            )
        ]
        top_indices = top_indices.reshape(-1, k)
        self.ids[updated_queries], self.scores[updated_queries] = (
            ids[top_indices],
            scores[top_indices],
        )
