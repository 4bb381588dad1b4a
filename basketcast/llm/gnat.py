"""A geometric near-neighbour access tree (GNAT; Brin, 1995) for exact inner product search.

Each node assigns its rows to the nearest of several split points, and records the minimum and
maximum distance from every split point to the rows of every subtree. By the triangle inequality,
these ranges give lower and upper bounds on the distance from a query to a subtree.

Inner product search is reduced to Euclidean search by augmenting the vectors: each row gets an
extra coordinate that places it on a sphere around the origin, and each query gets a zero there.
Then ``distance ** 2`` is ``|query| ** 2 + radius ** 2 - 2 * score``, so a score window corresponds
to an annulus around the query.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

from basketcast.llm.arrays import concat_ranges, run_offsets

DEGREE = 16
CANDIDATES_PER_POINT = 3
LEAF_ROWS = 512
MAX_DEPTH = 16
# Scores are exact but distances have rounding error, so widen annuli by this fraction of the radius.
TOLERANCE = 1e-6
LOWEST, HIGHEST = -(2**62), 2**62

# A predicate on query and row indices that returns a mask of the pairs eligible to match.
Rule = Callable[[np.ndarray, np.ndarray], np.ndarray]


@dataclass(frozen=True)
class VectorSpace:
    """A space of integer vectors with ``width`` dimensions and norms of at most ``radius``."""

    width: int
    radius: float

    @property
    def dtype(self) -> type:
        """Use the much faster float64 if it represents every inner product exactly, else int64."""
        return np.float64 if self.radius**2 < 2**53 else np.int64

    def between_rows(self, vectors: np.ndarray, points: np.ndarray) -> np.ndarray:
        """Return the distance from each vector to each split point in the augmented space."""
        extra_coords = [
            np.sqrt(np.maximum(self.radius**2 - squares(v), 0))
            for v in (vectors, points)
        ]
        products = vectors @ points.T + np.outer(*extra_coords)
        return np.sqrt(np.maximum(2 * (self.radius**2 - products), 0))

    def at_score(self, query_sq_norms: np.ndarray, scores: np.ndarray) -> np.ndarray:
        """Convert each query's ``scores`` to distances in the augmented space."""
        return np.sqrt(
            np.maximum(query_sq_norms[:, None] + self.radius**2 - 2.0 * scores, 0)
        )


@dataclass(frozen=True)
class Split:
    """Split points. ``low[j, i]`` and ``high[j, i]`` bound distances from point ``i`` to subtree ``j``."""

    points: np.ndarray
    low: np.ndarray
    high: np.ndarray

    @classmethod
    def of(
        cls, space: VectorSpace, points: np.ndarray, vectors: np.ndarray
    ) -> tuple["Split", np.ndarray]:
        """Return the split and each vector's subtree index. An empty subtree has empty ranges."""
        distances = space.between_rows(vectors, points)
        subtrees = distances.argmin(axis=1)
        subtree_distances = [distances[subtrees == j] for j in range(len(points))]
        low = np.array([d.min(axis=0, initial=np.inf) for d in subtree_distances])
        high = np.array([d.max(axis=0, initial=-np.inf) for d in subtree_distances])
        return cls(points, low, high), subtrees

    def bounds(
        self, point_distances: np.ndarray, subtree: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Bound each query's distance to a subtree's rows, given its distances to the split points."""
        low, high = self.low[subtree], self.high[subtree]
        lower_bound = np.maximum(point_distances - high, low - point_distances).max(
            axis=1
        )
        return lower_bound, (point_distances + high).min(axis=1)


@dataclass(frozen=True)
class Node:
    """An internal node with its split and children. A leaf is a plain array of row indices."""

    split: Split
    children: list["Node | np.ndarray"]


class QueryBlock:
    """A batch of queries, each with several score windows, and their current top matches.

    ``low`` and ``high`` have a row per query and a column per window. Once a window has ``count``
    matches, ``low`` is raised to the lowest of their scores, which narrows its annulus.
    """

    def __init__(
        self,
        space: VectorSpace,
        vectors: np.ndarray,
        low: np.ndarray,
        high: np.ndarray,
        count: int,
    ):
        self.space = space
        self.vectors = vectors
        self.squares = squares(vectors)
        self.low, self.high = low.copy(), high
        self.scores = np.full((low.size, count), LOWEST - 1)
        self.rows = np.full((low.size, count), HIGHEST)

    def distances(self, query_idx: np.ndarray, points: np.ndarray) -> np.ndarray:
        """Return the distance from each query in ``query_idx`` to each split point."""
        return self.space.at_score(
            self.squares[query_idx], self.vectors[query_idx] @ points.T
        )

    def reach(
        self, query_idx: np.ndarray, min_dist: np.ndarray, max_dist: np.ndarray
    ) -> np.ndarray:
        """Filter ``query_idx`` to queries with an annulus that overlaps their given distance range."""
        low = self.low[query_idx]
        high = self.high[query_idx]
        tolerance = TOLERANCE * self.space.radius
        inner, outer = (
            self.space.at_score(self.squares[query_idx], bound) for bound in (high, low)
        )
        overlaps = (min_dist[:, None] <= outer + tolerance) & (
            max_dist[:, None] >= inner - tolerance
        )
        return query_idx[(overlaps & (low <= high)).any(axis=1)]

    def offer(
        self, query_idx: np.ndarray, row_idx: np.ndarray, scores: np.ndarray
    ) -> None:
        """Merge candidate matches into the top-k results of each window."""
        in_window = (scores[:, None] >= self.low[query_idx]) & (
            scores[:, None] <= self.high[query_idx]
        )
        match, window = np.nonzero(in_window)
        slots = query_idx[match] * in_window.shape[1] + window
        row_idx = row_idx[match]
        scores = scores[match]
        is_better = (scores > self.scores[slots, -1]) | (row_idx < self.rows[slots, -1])

        updated = np.unique(slots[is_better])
        count = self.scores.shape[1]
        slots = np.concatenate([updated.repeat(count), slots[is_better]])
        row_idx = np.concatenate([self.rows[updated].ravel(), row_idx[is_better]])
        scores = np.concatenate([self.scores[updated].ravel(), scores[is_better]])
        order = np.lexsort((row_idx, -scores, slots))
        top_k = order[
            concat_ranges(0, np.diff(run_offsets(slots[order]))) < count
        ].reshape(-1, count)
        self.rows[updated], self.scores[updated] = row_idx[top_k], scores[top_k]
        self.low.flat[updated] = np.maximum(
            self.low.flat[updated], self.scores[updated, -1]
        )

    def results(self) -> tuple[np.ndarray, ...]:
        """Return the query index, window index, row index and score of every match."""
        slots, ranks = np.nonzero(self.scores >= LOWEST)
        matches = self.rows[slots, ranks], self.scores[slots, ranks]
        return *np.divmod(slots, self.low.shape[1]), *matches


class GnatIndex:
    """An in-memory index of one task's rows. Score ties are broken by the lower row index."""

    def __init__(
        self, space: VectorSpace, vectors: np.ndarray, leaf_rows: int = LEAF_ROWS
    ):
        self.space = space
        self.vectors = vectors
        self.leaf_rows = leaf_rows
        self.root = self._build(np.arange(len(vectors)), np.random.default_rng(0), 0)

    def search(self, queries: QueryBlock, predicate: Rule) -> int:
        """Store the top matches in ``queries`` and return the number of scores computed in leaves."""
        return self._visit(
            self.root, queries, np.arange(len(queries.vectors)), predicate
        )

    def _build(
        self, row_idx: np.ndarray, rng: np.random.Generator, depth: int
    ) -> Node | np.ndarray:
        if len(row_idx) <= self.leaf_rows or depth == MAX_DEPTH:
            return row_idx
        degree = min(DEGREE, math.ceil(2 * len(row_idx) / self.leaf_rows))
        candidates = self.vectors[rng.choice(row_idx, CANDIDATES_PER_POINT * degree)]
        points = farthest_first_traversal(self.space, candidates, degree)
        split, subtrees = Split.of(self.space, points, self.vectors[row_idx])
        if not subtrees.any():
            return row_idx
        children = [
            self._build(row_idx[subtrees == j], rng, depth + 1)
            for j in range(len(points))
        ]
        return Node(split, children)

    def _visit(
        self,
        node: Node | np.ndarray,
        queries: QueryBlock,
        query_idx: np.ndarray,
        predicate: Rule,
    ) -> int:
        if not isinstance(node, Node):
            for start in range(0, len(node), self.leaf_rows):
                self._scan(
                    node[start : start + self.leaf_rows], queries, query_idx, predicate
                )
            return len(query_idx) * len(node)

        point_distances = queries.distances(query_idx, node.split.points)
        num_scored = 0
        nearest_subtree = point_distances.argmin(axis=1)
        # Visit each query's nearest subtree first, so tighter bounds can prune the other subtrees.
        for is_nearest in (True, False):
            for subtree, child in enumerate(node.children):
                mask = (nearest_subtree == subtree) == is_nearest
                active_idx = queries.reach(
                    query_idx[mask], *node.split.bounds(point_distances[mask], subtree)
                )
                if len(active_idx):
                    num_scored += self._visit(child, queries, active_idx, predicate)
        return num_scored

    def _scan(
        self,
        row_idx: np.ndarray,
        queries: QueryBlock,
        query_idx: np.ndarray,
        predicate: Rule,
    ) -> None:
        scores = queries.vectors[query_idx] @ self.vectors[row_idx].T
        low, high = queries.low[query_idx].min(axis=1), queries.high[query_idx].max(
            axis=1
        )
        low, high = (bound.astype(scores.dtype)[:, None] for bound in (low, high))
        hits = np.flatnonzero((scores >= low) & (scores <= high))
        hit_queries = query_idx[hits // len(row_idx)]
        hit_rows = row_idx[hits % len(row_idx)]
        if (eligible := predicate(hit_queries, hit_rows)).any():
            queries.offer(
                hit_queries[eligible],
                hit_rows[eligible],
                scores.flat[hits[eligible]].astype(np.int64),
            )


def farthest_first_traversal(
    space: VectorSpace, candidates: np.ndarray, count: int
) -> np.ndarray:
    """Select up to ``count`` distinct candidates, each the farthest from those already selected."""
    candidates = np.unique(candidates, axis=0)
    distances = space.between_rows(candidates, candidates)
    selected = [0]
    np.fill_diagonal(distances, -1)
    while len(selected) < min(count, len(candidates)):
        selected.append(distances[selected].min(axis=0).argmax())
    return candidates[selected]


def squares(vectors: np.ndarray) -> np.ndarray:
    """Return the squared L2 norm of each vector."""
    return np.einsum("ij,ij->i", vectors, vectors)
