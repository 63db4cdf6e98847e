"""Exact top-k inner-product search with two cover trees, one over the queries and one over the vectors.

A node of a cover tree has a centre and a covering radius; its children's
centres lie further apart than the radius that covers each child. Queries and
vectors are searched together: a pair of nodes is dropped once no vector in one
can beat the worst k-th score of any query in the other. What is left at the
leaves is scored by matrix products. Vectors are compared as whole numbers,
floor(scale * x), so scores and ties are exact.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from heapq import heappop, heappush

import numpy as np
from pyspark.sql import Column, DataFrame

from checkin_analytics.llm.vector_blocks import search_blocks, usable_vectors
from checkin_analytics.runtime import cut_lineage

SCALE = 64
BLOCK = 16_384
QUERY_BLOCK = 16_384
LEAF = 64
CHILDREN = 48
SHRINK = 1.5  # a node gets no more children once their radius is smaller by this factor
TOGETHER = 512  # rows of several leaves that are scored by one matrix product


@dataclass
class Node:
    rows: np.ndarray
    centre: np.ndarray
    radius: float
    children: list["Node"] = field(default_factory=list)


def cover_tree(points: np.ndarray, rows: np.ndarray, centre: int | None = None) -> Node:
    """A cover tree over some rows of a matrix, around the given row or the first.

    Each new centre is the row furthest from those before, so at any number of
    children their centres are further apart than the largest child's radius.
    """
    centre = int(rows[0]) if centre is None else centre
    own = points[rows]
    away = np.linalg.norm(own - points[centre], axis=1)
    node = Node(rows, points[centre], float(away.max()))
    if len(rows) <= LEAF or node.radius == 0:
        return node
    centres, nearest, owner = [centre], away, np.zeros(len(rows), np.int64)
    while nearest.max() > node.radius / SHRINK and len(centres) < CHILDREN or len(centres) == 1:
        new = int(rows[nearest.argmax()])
        away = np.linalg.norm(own - points[new], axis=1)
        closer = away < nearest
        owner[closer], nearest = len(centres), np.minimum(nearest, away)
        centres.append(new)
    node.children = [cover_tree(points, rows[owner == i], c) for i, c in enumerate(centres)]
    return node


class DualTreeSearch:
    """Best scores so far of every query; a score and a row's place are one number, so ties go to the smaller id.

    ``scored`` counts the pairs of a query and a vector whose product was taken
    for the answer.
    """

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, k: int) -> None:
        self.ids, self.vectors, self.query_ids, self.queries, self.k = ids, vectors, query_ids, queries, k
        largest = np.abs(vectors).max() * np.abs(queries).max() * vectors.shape[1] * (len(ids) + 1)
        if largest >= 2**62:
            raise ValueError("vectors are too large for exact scores")
        self.lengths = np.linalg.norm(queries, axis=1)
        self.best = np.full((len(query_ids), k), np.iinfo(np.int64).min)
        self.reached = np.full(len(query_ids), -np.inf)  # a score that the k-th answer has at least
        self.scored = 0

    def run(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Query ids, vector ids and scores of all answers."""
        asking = cover_tree(self.queries, np.arange(len(self.queries)))
        root = cover_tree(self.vectors, np.arange(len(self.vectors)))
        self._start(asking, root)
        self._visit(asking, [root])
        query, place = np.nonzero(self.best > np.iinfo(np.int64).min)
        score, rest = np.divmod(self.best[query, place], len(self.ids))
        return self.query_ids[query], self.ids[len(self.ids) - 1 - rest], score

    def _start(self, asking: Node, near: Node) -> None:
        """A first k-th score for the queries of each leaf, from the vectors around the likeliest centre."""
        for child in asking.children:
            self._start(child, near)
        if asking.children:
            return
        while len(near.rows) > TOGETHER:
            full = [n for n in near.children if len(n.rows) > self.k]
            if not full:
                break
            near = max(full, key=lambda n: n.centre @ asking.centre)
        if len(near.rows) > self.k:
            scores = self._products(asking.rows, near.rows)
            self.reached[asking.rows] = np.partition(scores, -self.k, axis=1)[:, -self.k] // len(self.ids)

    def _visit(self, asking: Node, nodes: list[Node]) -> None:
        if not asking.children:
            self._answer(asking.rows, nodes)
            return
        nodes = self._left(asking, [c for n in nodes for c in (n.children or [n])])
        for child in asking.children:
            self._visit(child, nodes)

    def _left(self, asking: Node, nodes: list[Node]) -> list[Node]:
        """The nodes that can still hold an answer for some query of the group, by both covering radii."""
        centres = np.stack([n.centre for n in nodes])
        radii = np.array([n.radius for n in nodes])
        length = np.linalg.norm(asking.centre) + asking.radius
        bounds = _safe(centres @ asking.centre + asking.radius * np.linalg.norm(centres, axis=1) + radii * length)
        return [nodes[i] for i in np.flatnonzero(bounds >= self.reached[asking.rows].min())]

    def _answer(self, asking: np.ndarray, nodes: list[Node]) -> None:
        """Score what is left for a leaf's queries, the most promising nodes first, so that k-th scores rise early."""
        heap: list[tuple[float, int, np.ndarray, Node]] = []
        waiting: list[np.ndarray] = []
        made = n_rows = 0
        while nodes or heap:
            if nodes:
                centres = np.stack([n.centre for n in nodes])
                radii = np.array([n.radius for n in nodes])
                bounds = _safe(centres @ self.queries[asking].T + radii[:, None] * self.lengths[asking])
                for i in np.flatnonzero((bounds >= self.reached[asking]).any(axis=1)):
                    made += 1
                    heappush(heap, (-bounds[i].max(), made, bounds[i], nodes[i]))
                nodes = []
                continue
            _, _, bound, node = heappop(heap)
            if (bound < self.reached[asking]).all():
                continue
            nodes = node.children
            if not nodes:
                waiting.append(node.rows)
                n_rows += len(node.rows)
            if n_rows >= TOGETHER:
                self._score(asking, np.concatenate(waiting))
                waiting, n_rows = [], 0
        if waiting:
            self._score(asking, np.concatenate(waiting))

    def _products(self, asking: np.ndarray, rows: np.ndarray) -> np.ndarray:
        scores = np.rint(self.queries[asking] @ self.vectors[rows].T).astype(np.int64)
        scores = scores * len(self.ids) + (len(self.ids) - 1 - rows)
        scores[self.query_ids[asking][:, None] == self.ids[rows]] = np.iinfo(np.int64).min
        return scores

    def _score(self, asking: np.ndarray, rows: np.ndarray) -> None:
        for i in range(0, len(rows), TOGETHER):
            both = np.concatenate([self.best[asking], self._products(asking, rows[i : i + TOGETHER])], axis=1)
            self.best[asking] = np.partition(both, both.shape[1] - self.k, axis=1)[:, -self.k :]
        self.scored += len(asking) * len(rows)
        worst = self.best[asking].min(axis=1)
        full = worst > np.iinfo(np.int64).min
        self.reached[asking[full]] = np.maximum(self.reached[asking[full]], worst[full] // len(self.ids))


def _safe(bounds: np.ndarray) -> np.ndarray:
    """Bounds raised a little, so that rounding never drops an answer."""
    return bounds + 1e-12 * np.abs(bounds) + 1e-6


def _whole(vector: np.ndarray) -> np.ndarray | None:
    return np.floor(SCALE * vector) if np.isfinite(vector).all() else None


def exact_top_k(table: DataFrame, queries: Column, k: int, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """The k highest inner products of each query with all other rows: query_id, rank, vec_id, score.

    ``queries`` is a condition on the column id. Ties go to the smaller id, and
    a query gets fewer rows only if there are fewer others. Vectors that are
    null, empty or hold null or non-finite numbers take no part; vectors of
    different lengths are not compared. Numbers too large for exact 64-bit
    scores raise an error.
    """
    vectors = cut_lineage(usable_vectors(table, id_column, vector_column, _whole))
    search = lambda *block: DualTreeSearch(*block, k).run()
    return search_blocks(vectors, queries, search, "long", k, BLOCK, QUERY_BLOCK)
