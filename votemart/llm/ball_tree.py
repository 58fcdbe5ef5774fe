"""Maximum inner product search within one shard, using branch and bound on a ball tree (Ram and Gray, 2012)."""

from __future__ import annotations

import heapq
from dataclasses import dataclass
from itertools import count

import numpy as np

LEAF_SIZE = 128

# Scores are clipped to [-MAX_SCORE, MAX_SCORE], so the NO_SCORE sentinel is lower than any valid score.
MAX_SCORE = 2**63 - 2
NO_SCORE = -MAX_SCORE - 1

_ROUNDING_TOLERANCE = 1e-9


def _select_exact_dtype(bound: float) -> type:
    """Return the fastest dtype that computes integer inner products up to ``bound`` exactly."""
    return np.float64 if bound < 2.0**52 else np.int64 if bound < 2.0**62 else object


@dataclass(frozen=True)
class _BallNode:
    centre: np.ndarray
    radius: float
    members: np.ndarray
    children: tuple[_BallNode, ...]


class _TopKMatches:
    """Running top-k matches per query. ``bars`` holds the score threshold that a new candidate must reach."""

    def __init__(self, min_scores: np.ndarray, k: int) -> None:
        self.bars = min_scores.copy()
        self.scores = np.full((len(min_scores), k), NO_SCORE)
        self.ids = np.zeros((len(min_scores), k), np.int64)

    def offer(self, query_idx: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        meets_threshold = scores.max(axis=1) >= self.bars[query_idx]
        query_idx = query_idx[meets_threshold]
        scores = scores[meets_threshold]
        all_scores = np.hstack([self.scores[query_idx], scores])
        all_ids = np.hstack([self.ids[query_idx], np.broadcast_to(ids, scores.shape)])
        order = np.lexsort((all_ids, -all_scores))[:, : self.scores.shape[1]]
        self.scores[query_idx], self.ids[query_idx] = (
            np.take_along_axis(arr, order, 1) for arr in (all_scores, all_ids)
        )
        self.bars[query_idx] = np.maximum(
            self.bars[query_idx], self.scores[query_idx, -1]
        )


class BallTree:
    """Ball tree index over integer vectors with ids. ``scored`` counts the inner products computed by searches."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        self.ids = ids
        self.vectors = vectors
        self.scored = 0
        self.root = self._ball(np.arange(len(ids)))

    def _ball(self, members: np.ndarray) -> _BallNode:
        points = self.vectors[members].astype(float)
        centre = points.mean(axis=0)
        points -= centre
        distances = np.sqrt(np.einsum("ij,ij->i", points, points))
        radius = distances.max() + _ROUNDING_TOLERANCE * (
            distances.max() + np.linalg.norm(centre)
        )
        if len(members) <= LEAF_SIZE:
            return _BallNode(centre, radius, members, ())
        farthest_point = points[distances.argmax()]
        projections = points @ (
            farthest_point - points[(points @ farthest_point).argmin()]
        )
        halves = np.array_split(members[np.argsort(projections, kind="stable")], 2)
        return _BallNode(centre, radius, members, tuple(map(self._ball, halves)))

    def search(
        self, query_ids: np.ndarray, queries: np.ndarray, min_scores: np.ndarray, k: int
    ) -> np.ndarray:
        """Return each query's top-k matches as (query id, vector id, score) rows.

        Self-matches and scores below the query's entry in ``min_scores`` are excluded. Scores within a node are
        bounded above by q . centre + |q| * radius. Nodes are visited best-first by that bound, and are pruned for
        queries whose current kth score exceeds it.
        """
        float_queries = queries.astype(float)
        top_k = _TopKMatches(min_scores, k)
        tiebreaker = count()
        norms = np.linalg.norm(float_queries, axis=1)

        def make_heap_entry(node: _BallNode, active: np.ndarray) -> tuple:
            bounds = np.maximum(
                float_queries[active] @ node.centre + norms[active] * node.radius,
                -MAX_SCORE,
            )
            return -bounds.max(), next(tiebreaker), node, active, bounds

        frontier = [make_heap_entry(self.root, np.arange(len(queries)))]
        while frontier:
            *_, node, active, bounds = heapq.heappop(frontier)
            active = active[bounds >= top_k.bars[active]]
            if not len(active):
                continue
            for child in node.children:
                heapq.heappush(frontier, make_heap_entry(child, active))
            if not node.children:
                dtype = _select_exact_dtype(
                    norms[active].max() * (np.linalg.norm(node.centre) + node.radius)
                )
                products = queries[active].astype(dtype) @ self.vectors[
                    node.members
                ].T.astype(dtype)
                scores = products.clip(-MAX_SCORE, MAX_SCORE).astype(np.int64)
                scores[query_ids[active, None] == self.ids[node.members]] = NO_SCORE
                top_k.offer(active, scores, self.ids[node.members])
                self.scored += scores.size
        rows, ranks = np.nonzero(
            (top_k.scores > NO_SCORE) & (top_k.scores >= min_scores[:, None])
        )
        return np.column_stack(
            [query_ids[rows], top_k.ids[rows, ranks], top_k.scores[rows, ranks]]
        )
