"""Community and reach semantics on small graphs, a long chain and a large hub."""

from __future__ import annotations

import random

import pytest
from frames import checkins_df, friends_df
from hypothesis import strategies as st

from checkin_analytics.operators import communities
from checkin_analytics.operators.components import ComponentsNotConverged, connected_components


def both(*pairs):
    return [p for a, b in pairs for p in [(a, b), (b, a)]]


# (visitors, listed rows, undirected largest community, directed largest reach)
CASES = {
    "no friendships": ([1, 2, 3], [], 1, 1),
    "chain, not a clique": ([1, 2, 3], both((1, 2), (2, 3)), 3, 3),
    "linking friend absent": ([1, 3], both((1, 2), (2, 3)), 1, 1),
    "two components": ([1, 2, 3, 4, 5], both((1, 2), (3, 4), (4, 5)), 3, 3),
    "self-loop and duplicate": ([1, 2], [(1, 1)] + both((1, 2)) + both((1, 2)), 2, 2),
    "one-way cycle": ([1, 2, 3], [(1, 2), (2, 3), (3, 1)], 3, 3),
    "one-way cycle with a tail, beside a pair": ([1, 2, 3, 4, 5, 6], [(1, 2), (2, 3), (3, 1), (3, 4), (5, 6)], 4, 4),
    "one-way cycle behind a follower": ([1, 2, 3, 4], [(4, 1), (1, 2), (2, 3), (3, 1)], 4, 4),
    "inward star":([1, 2, 3], [(1, 3), (2, 3)], 3, 2),
    "outward star": ([1, 2, 3], [(3, 1), (3, 2)], 3, 3),
    "diamond, end counted once": ([1, 2, 3, 4], [(1, 2), (1, 3), (2, 4), (3, 4)], 4, 4),
    "mutual pair with two followers": ([1, 2, 3, 4], both((1, 2)) + [(3, 1), (4, 2)], 4, 3),
}


def test_path_through_non_visitor_does_not_link(spark):
    c = checkins_df(spark, [(1, "2010-01-01T00:00:00Z", 5), (3, "2010-01-01T00:00:00Z", 5),
                            (2, "2010-01-01T00:00:00Z", 6)])
    f = friends_df(spark, both((1, 2), (2, 3)))
    members = {tuple(r) for r in communities.community_members(c, f).collect()}
    assert members == {(5, 1, 1), (5, 3, 3), (6, 2, 2)}


def test_long_chain_converges(spark):
    n = 1000
    c = checkins_df(spark, [(u, "2010-01-01T00:00:00Z", 1) for u in range(1, n + 1)])
    f = friends_df(spark, both(*[(u, u + 1) for u in range(1, n)]))
    assert communities.largest_communities(c, f).collect() == [(1, n)]


def test_round_limit_raises_instead_of_partial_labels(spark):
    edges = spark.createDataFrame([(u, u + 1) for u in range(1, 200)], "src BIGINT, dst BIGINT")
    with pytest.raises(ComponentsNotConverged):
        connected_components(edges, [], max_rounds=1).collect()


def _components(nodes, edges):
    parent = {v: v for v in nodes}

    def find(v):
        while parent[v] != v:
            parent[v] = parent[parent[v]]
            v = parent[v]
        return v

    for a, b in edges:
        if a in parent and b in parent:
            ra, rb = find(a), find(b)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for v in nodes:
        groups.setdefault(find(v), []).append(v)
    return {v: min(g) for g in groups.values() for v in g}


def _reach_sets(nodes, arcs):
    out = {v: set() for v in nodes}
    for a, b in arcs:
        if a in out and b in out:
            out[a].add(b)
    sets = {}
    for start in nodes:
        seen, todo = {start}, [start]
        while todo:
            for nxt in out[todo.pop()]:
                if nxt not in seen:
                    seen.add(nxt)
                    todo.append(nxt)
        sets[start] = seen
    return sets


def _reach_sizes(nodes, arcs):
    return {v: len(s) for v, s in _reach_sets(nodes, arcs).items()}


visits_strategy = st.lists(st.tuples(st.integers(1, 12), st.integers(1, 3)), min_size=1, max_size=30)
rows_strategy = st.lists(st.tuples(st.integers(1, 12), st.integers(1, 12)), max_size=40)
