"""An M-tree (Ciaccia, Patella and Zezula, 1997) over one task's shard of integer vectors.

Maximum inner product search is reduced to nearest neighbour search by adding a component that pads
each vector to the tree's maximum norm, and is zero for queries. The squared distance from a query q
to a vector x is then |q|^2 + max_norm^2 - 2 q.x, so the nearest vector has the highest score.
Distances are used only for pruning, with a margin for rounding error; scores are exact integers.
"""

import heapq
import math
from collections.abc import Sequence
from itertools import count
from typing import NamedTuple

import numpy as np

_NO_SCORE = np.iinfo(np.int64).min

# Tolerance relative to the vector norms, well above the floating-point error of a computed distance.
_ROUNDING_MARGIN = 1e-6


class Page(NamedTuple):
    """An M-tree node. Each entry holds a vector and its distance to the parent routing vector.

    In an internal page, entry i routes to page `children[i]`, whose entire subtree lies within the
    covering radius `radii[i]`. A leaf page has no children and its radii are zero.
    """

    ids: np.ndarray
    vectors: np.ndarray
    parent_distances: np.ndarray
    radii: np.ndarray
    children: np.ndarray


def squared_norms(vectors: np.ndarray) -> np.ndarray:
    """Return the squared L2 norm of each row."""
    return np.square(vectors, dtype=float).sum(axis=1)


def build_pages(ids: np.ndarray, vectors: np.ndarray, page_size: int) -> list[Page]:
    """Bulk-load a tree that stays balanced even with duplicate vectors. The root is the last page."""
    sq_norms = squared_norms(vectors)
    points = np.column_stack([vectors, np.sqrt(sq_norms.max() - sq_norms)])
    pages = []

    def distances_to(members: np.ndarray, point: np.ndarray) -> np.ndarray:
        return np.sqrt(squared_norms(points[members] - point))

    def split(members: np.ndarray, num_parts: int) -> list[np.ndarray]:
        if num_parts == 1:
            return [members]
        left_pivot = points[members[distances_to(members, points[members[0]]).argmax()]]
        right_pivot = points[members[distances_to(members, left_pivot).argmax()]]
        ordered = members[
            np.argsort(points[members] @ (right_pivot - left_pivot), kind="stable")
        ]
        split_idx = len(members) * (num_parts // 2) // num_parts
        return split(ordered[:split_idx], num_parts // 2) + split(
            ordered[split_idx:], num_parts - num_parts // 2
        )

    def add_page(members: np.ndarray, parent: int, child_capacity: int) -> int:
        entries = members
        radii = np.zeros(len(members))
        children = []
        if child_capacity > 1:
            groups = split(members, math.ceil(len(members) / child_capacity))
            entries = np.array(
                [
                    group[distances_to(group, points[group].mean(axis=0)).argmin()]
                    for group in groups
                ]
            )
            subtrees = list(zip(groups, entries, strict=True))
            radii = np.array(
                [distances_to(group, points[entry]).max() for group, entry in subtrees]
            )
            children = [
                add_page(group, entry, child_capacity // page_size)
                for group, entry in subtrees
            ]
        parent_dists = distances_to(entries, points[parent])
        pages.append(
            Page(
                ids[entries],
                vectors[entries],
                parent_dists,
                radii,
                np.array(children, np.int64),
            )
        )
        return len(pages) - 1

    root_child_capacity = 1
    while root_child_capacity * page_size < len(ids):
        root_child_capacity *= page_size
    add_page(np.arange(len(ids)), 0, root_child_capacity)
    return pages


class BestFirstSearch:
    """Best-first top-k search of one tree for a batch of queries.

    The queries share one priority queue. Each item holds a page and the queries that have not pruned
    it. Every query first descends greedily to a leaf through its nearest entries; the remaining pages
    are visited in order of their distance lower bound. `computed` counts the inner products evaluated.
    """

    def __init__(
        self,
        query_ids: np.ndarray,
        queries: np.ndarray,
        greatest_square: float,
        k: int,
        skip_own: bool,
    ):
        self._query_ids = query_ids
        self._skip_own = skip_own
        self._base = squared_norms(queries) + greatest_square
        self._margin = _ROUNDING_MARGIN * np.sqrt(self._base)
        # Floating-point multiplication is much faster, and is exact while every partial sum stays below 2**53.
        self._queries = queries.astype(float) if self._base.max() < 2**53 else queries
        self._scores = np.full((len(queries), k), _NO_SCORE)
        self._ids = np.zeros((len(queries), k), np.int64)
        self._reach = np.full(len(queries), np.inf)
        self.computed = 0

    def run(self, pages: Sequence[Page]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each query's top-k results as arrays of query indices, vector ids and scores."""
        all_query_idx = np.arange(len(self._queries))
        tiebreaker = count()
        initial_dists = np.zeros(len(all_query_idx))
        queue = [
            (
                False,
                0.0,
                next(tiebreaker),
                len(pages) - 1,
                all_query_idx,
                initial_dists,
                initial_dists,
            )
        ]
        while queue:
            is_deferred, _, _, page_idx, query_idx, parent_dists, min_dists = (
                heapq.heappop(queue)
            )
            page = pages[page_idx]
            is_active = min_dists <= self._reach[query_idx]
            query_idx, entries = self._unpruned(
                page, query_idx[is_active], parent_dists[is_active]
            )
            if not len(query_idx):
                continue
            scores = (self._queries[query_idx] @ page.vectors[entries].T).astype(
                np.int64
            )
            self.computed += scores.size
            if not len(page.children):
                self._offer(query_idx, page.ids[entries], scores)
                continue
            distances = self._distances(query_idx[:, None], scores)
            nearest = entries[distances.argmin(axis=1)]
            for entry, entry_dists in zip(entries, distances.T, strict=True):
                min_dists = entry_dists - page.radii[entry]
                should_defer = is_deferred | (nearest != entry)
                for defer in (False, True):
                    if (
                        mask := (should_defer == defer)
                        & (min_dists <= self._reach[query_idx])
                    ).any():
                        item = (
                            page.children[entry],
                            query_idx[mask],
                            entry_dists[mask],
                            min_dists[mask],
                        )
                        heapq.heappush(
                            queue,
                            (defer, min_dists[mask].min(), next(tiebreaker), *item),
                        )
        has_result = self._scores != _NO_SCORE
        return (
            np.nonzero(has_result)[0],
            self._ids[has_result],
            self._scores[has_result],
        )

    def _unpruned(
        self, page: Page, query_idx: np.ndarray, parent_dists: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the query and entry indices left after triangle inequality pruning on the stored distances."""
        min_dists = abs(parent_dists[:, None] - page.parent_distances) - page.radii
        is_candidate = min_dists <= self._reach[query_idx, None]
        return query_idx[is_candidate.any(axis=1)], np.flatnonzero(
            is_candidate.any(axis=0)
        )

    def _distances(self, query_idx: np.ndarray, scores: np.ndarray) -> np.ndarray:
        return np.sqrt(np.maximum(self._base[query_idx] - 2.0 * scores, 0))

    def _offer(
        self, query_idx: np.ndarray, ids: np.ndarray, scores: np.ndarray
    ) -> None:
        if self._skip_own:
            scores[self._query_ids[query_idx, None] == ids] = _NO_SCORE
        can_improve = scores.max(axis=1) >= self._scores[query_idx, -1]
        query_idx = query_idx[can_improve]
        scores = scores[can_improve]
        all_ids = np.hstack([self._ids[query_idx], np.broadcast_to(ids, scores.shape)])
        all_scores = np.hstack([self._scores[query_idx], scores])
        top_k = np.lexsort((all_ids, ~all_scores))[:, : self._ids.shape[1]]
        self._ids[query_idx] = np.take_along_axis(all_ids, top_k, axis=1)
        self._scores[query_idx] = np.take_along_axis(all_scores, top_k, axis=1)
        self._reach[query_idx] = (
            self._distances(query_idx, self._scores[query_idx, -1])
            + self._margin[query_idx]
        )
