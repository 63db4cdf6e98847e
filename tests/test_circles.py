"""Circles of friends against a plain search that moves one user at a time."""

from __future__ import annotations

import os
import random
from collections import Counter, defaultdict

from checkin_analytics.operators import circles
from checkin_analytics.operators.circles import friend_circles
from checkin_analytics.plans import catalog
from checkin_analytics.runtime import cut_lineage
from frames import friends_df


def _pairs(friends):
    return {(min(p), max(p)) for p in friends if p[0] != p[1]}


def _modularity(pairs, group):
    inside, degree = Counter(), Counter()
    for a, b in pairs:
        inside[group[a]] += group[a] == group[b]
        degree[group[a]] += 1
        degree[group[b]] += 1
    return sum(inside[g] / len(pairs) - (degree[g] / (2 * len(pairs))) ** 2 for g in degree)


def _plain(pairs):
    """Groups by the Louvain method, one move after the other."""
    near = defaultdict(Counter)
    for a, b in pairs:
        near[a][b] += 1
        near[b][a] += 1
    whole, of = 2 * len(pairs), {u: u for u in near}
    while True:
        degree = {u: sum(n.values()) for u, n in near.items()}
        group, total, moved = {u: u for u in near}, Counter(degree), True
        while moved:
            moved = False
            for u in sorted(near):
                total[group[u]] -= degree[u]
                linked = Counter({group[u]: 0})
                for v, w in near[u].items():
                    if v != u:
                        linked[group[v]] += w
                gain = lambda g: linked[g] - degree[u] * total[g] / whole
                best = max(sorted(linked), key=gain)
                if gain(best) > gain(group[u]) + 1e-9:
                    group[u], moved = best, True
                total[group[u]] += degree[u]
        if len(set(group.values())) == len(near):
            return of
        of = {u: group[g] for u, g in of.items()}
        merged = defaultdict(Counter)
        for u, around in near.items():
            for v, w in around.items():
                merged[group[u]][group[v]] += w
        near = merged


def _check(rows, friends):
    pairs = _pairs(friends)
    group = {r.user_id: r.circle_id for r in rows}
    assert len(rows) == len(group) and set(group) == {u for p in pairs for u in p}
    sizes, lowest = Counter(group.values()), {}
    for u, g in group.items():
        lowest[g] = min(u, lowest.get(g, u))
    assert all(r.circle_size == sizes[r.circle_id] and lowest[r.circle_id] == r.circle_id for r in rows)
    near = defaultdict(set)
    for a, b in pairs:
        if group[a] == group[b]:
            near[a].add(b)
            near[b].add(a)
    seen = set()
    for start in sizes:  # every member is reached from the circle's smallest user
        waiting = [start]
        while waiting:
            u = waiting.pop()
            if u not in seen:
                seen.add(u)
                waiting += near[u]
    assert seen == set(group)
    got, plain = _modularity(pairs, group), _modularity(pairs, _plain(pairs))
    assert got >= 0.95 * plain, (got, plain)


def test_planted_circles_are_found(spark):
    rng = random.Random(1)
    friends = [(a, b) for a in range(120) for b in range(a) if rng.random() < (0.5 if a // 12 == b // 12 else 0.01)]
    friends += [(b, a) for a, b in friends[::3]] + friends[:9] + [(7, 7), (900, 900), (500, 501)]
    rows = friend_circles(friends_df(spark, friends)).collect()
    _check(rows, friends)
    assert {r.circle_id for r in rows if r.user_id >= 500} == {500}


def test_no_friendships_no_circles(spark):
    assert friend_circles(friends_df(spark, [(1, 1)])).count() == 0


def test_circles_of_the_tables_are_as_good_as_a_plain_search(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    friends = [tuple(r) for r in spark.read.parquet(f"{folder}/friendships.parquet").select("user_id", "friend_id").collect()]
    _check(catalog.friend_circles(spark, folder).collect(), friends)


def test_many_nodes_are_not_sent_to_the_driver(spark):
    edges = spark.createDataFrame([(1, 2, 1), (2, 1, 1), (2, 3, 1), (3, 2, 1)], "node long, other long, weight long")
    nodes = spark.createDataFrame([(1, 1, 1, 0), (2, 2, 2, 0), (3, 3, 1, 0)], "node long, group long, degree long, inside long")
    plan = lambda size: circles._weighed(cut_lineage(edges), cut_lineage(nodes), size, 4, 0)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastExchange" in plan(3)
    assert "BroadcastExchange" not in plan(circles.FEW + 1)
