"""Approximate nearest neighbours by cosine on robust-pruned directed graphs, one for each shard.

After Subramanya et al., "DiskANN" (NeurIPS 2019). Vectors join a shard's graph
in batches: a greedy beam search from fixed starts proposes neighbours, and
pruning keeps one only if no kept neighbour is closer to it by the factor
``RELAXED``, so edges point in diverse directions. Beam search then answers all
queries in every shard, and the best answers of all shards are merged. Equal
vectors share one node. Every vector is in the index.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame

from checkin_analytics.llm.batches import ranges
from checkin_analytics.llm.vector_blocks import search_blocks, usable_vectors
from checkin_analytics.runtime import cut_lineage

SHARD = 4096
QUERY_BLOCK = 16_384
DEGREE = 32
BEAM = 64
SEARCH_BEAM = 128
RELAXED = 1.2
STARTS = 16
BATCH = 512


def _beam_search(unit: np.ndarray, graph: np.ndarray, asked: np.ndarray, starts: np.ndarray, beam: int) -> np.ndarray:
    """The ``beam`` nearest nodes that a greedy search of each row of ``asked`` meets, nearest first; -1 fills up."""
    n = len(asked)
    nodes = np.full((n, beam), -1)
    near = np.full((n, beam), -np.inf, np.float32)
    width = min(beam, len(starts))
    first = asked @ unit[starts].T
    order = np.argsort(-first, axis=1)[:, :width]
    nodes[:, :width], near[:, :width] = starts[order], np.take_along_axis(first, order, 1)
    done = nodes < 0
    active = np.arange(n)
    while len(active):
        at = np.argmin(done[active], axis=1)  # the nearest node not yet expanded
        open_rows = ~done[active, at]
        active, at = active[open_rows], at[open_rows]
        if len(active) == 0:
            break
        done[active, at] = True
        new = graph[nodes[active, at]]
        known = (new[:, :, None] == nodes[active][:, None, :]).any(axis=2) | (new < 0)
        close = np.einsum("nkd,nd->nk", unit[new], asked[active], optimize=False)
        close[known] = -np.inf
        all_near = np.concatenate([near[active], close], axis=1)
        order = np.argsort(-all_near, axis=1, kind="stable")[:, :beam]
        near[active] = np.take_along_axis(all_near, order, 1)
        nodes[active] = np.take_along_axis(np.concatenate([nodes[active], np.where(known, -1, new)], axis=1), order, 1)
        done[active] = np.take_along_axis(np.concatenate([done[active], known], axis=1), order, 1)
    return nodes


def _pruned(unit: np.ndarray, points: np.ndarray, proposed: np.ndarray) -> np.ndarray:
    """Up to DEGREE diverse neighbours of each point among the proposed ones (-1 for none)."""
    distance = lambda cosine: np.sqrt(np.maximum(2 - 2 * cosine, 0))
    vectors = unit[proposed]
    away = distance(np.einsum("nkd,nd->nk", vectors, unit[points]))
    away[(proposed < 0) | (proposed == points[:, None])] = np.inf
    between = distance(vectors @ vectors.transpose(0, 2, 1))
    kept = np.full((len(points), DEGREE), -1)
    rows = np.arange(len(points))
    left = away.copy()
    for i in range(DEGREE):
        best = left.argmin(axis=1)
        some = np.isfinite(left[rows, best])
        if not some.any():
            break
        kept[some, i] = proposed[rows, best][some]
        left[RELAXED * between[rows, best] <= away] = np.inf
        left[rows, best] = np.inf
    return kept


def build_graph(unit: np.ndarray, seed: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """The graph over unit vectors (a row of neighbours each, -1 for none) and the nodes where searches start."""
    order = np.random.default_rng(seed).permutation(len(unit))
    graph = np.full((len(unit), DEGREE), -1)
    starts = order[:STARTS]
    done = min(len(order), 2 * BEAM)
    graph[order[:done]] = _pruned(unit, order[:done], np.tile(order[:done], (done, 1)))
    while done < len(order):
        new = order[done : done + min(BATCH, done)]
        graph[new] = _pruned(unit, new, _beam_search(unit, graph, unit[new], starts, BEAM))
        source, place = np.nonzero(graph[new] >= 0)
        target, source = graph[new][source, place], new[source]
        by_target = np.argsort(target, kind="stable")
        target, source = target[by_target], source[by_target]
        points, first, counts = np.unique(target, return_index=True, return_counts=True)
        for size in (DEGREE, len(new)):  # few nodes get very many edges at once
            own = (counts <= size) & (counts > (0 if size == DEGREE else DEGREE))
            for part in np.array_split(np.flatnonzero(own), max(1, int(own.sum()) * size // (BATCH * DEGREE))):
                if len(part) == 0:
                    continue
                back = np.full((len(part), int(counts[part].max())), -1)
                back[np.repeat(np.arange(len(part)), counts[part]), ranges(np.zeros(len(part), np.int64), counts[part])] = source[
                    ranges(first[part], counts[part])
                ]
                graph[points[part]] = _pruned(unit, points[part], np.concatenate([graph[points[part]], back], axis=1))
        done += len(new)
    return graph, starts


def nearest(
    ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """About the k nearest vectors of each query, as query ids, vector ids and exact cosines; ``ids`` ascend."""
    different, member = np.unique(vectors, axis=0, return_inverse=True)
    member = member.ravel()
    by_node = np.argsort(member, kind="stable")  # ids of a node ascend
    copies = np.bincount(member)
    first = np.cumsum(copies) - copies
    exact = different / np.linalg.norm(different, axis=1, keepdims=True)
    unit = exact.astype(np.float32)
    graph, starts = build_graph(unit)
    found = []
    for i in range(0, len(queries), BATCH):
        asked = queries[i : i + BATCH]
        length = np.linalg.norm(asked, axis=1, keepdims=True)
        nodes = _beam_search(unit, graph, (asked / length).astype(np.float32), starts, max(SEARCH_BEAM, 2 * k))
        row, place = np.nonzero(nodes >= 0)
        node = nodes[row, place]
        score = np.einsum("nd,nd->n", asked[row], different[node]) / (length[row, 0] * np.linalg.norm(different[node], axis=1))
        taken = np.minimum(copies[node], k + 1)  # one of them may be the query itself
        row, score = np.repeat(row, taken), np.repeat(score, taken)
        member_ids = ids[by_node[ranges(first[node], taken)]]
        other = member_ids != query_ids[i : i + BATCH][row]
        row, score, member_ids = row[other], score[other], member_ids[other]
        order = np.lexsort((member_ids, -score, row))
        row, score, member_ids = row[order], score[order], member_ids[order]
        rank = np.arange(len(row)) - np.searchsorted(row, row)
        found.append((query_ids[i : i + BATCH][row[rank < k]], member_ids[rank < k], score[rank < k]))
    return tuple(np.concatenate(x) for x in zip(*found))


def _nonzero(vector: np.ndarray) -> np.ndarray | None:
    length = np.linalg.norm(vector)
    return vector if np.isfinite(length) and length > 0 else None


def nearest_neighbours(table: DataFrame, queries: Column, k: int, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """The k nearest rows found for each query by cosine: query_id, rank, vec_id, score.

    ``queries`` is a condition on the column id. Scores are exact, ties go to
    the smaller id, and a query gets fewer rows only if there are fewer others.
    Vectors that are null, empty, zero or hold null or non-finite numbers take
    no part; vectors of different lengths are not compared.
    """
    vectors = cut_lineage(usable_vectors(table, id_column, vector_column, _nonzero))
    search = lambda *block: nearest(*block, k)
    return search_blocks(vectors, queries, search, "double", k, SHARD, QUERY_BLOCK)
