"""Bridges of many graphs at once against a plain search."""

from __future__ import annotations

import random

from checkin_analytics.operators import bridges as module
from checkin_analytics.operators.bridges import bridges, community_bridges
from frames import checkins_df, friends_df


def _plain(links):
    """Links whose ends have no other path, by searching each graph without the link."""
    around = {}
    for g, a, b in links:
        around.setdefault((g, a), set()).add(b)
        around.setdefault((g, b), set()).add(a)
    found = set()
    for g, a, b in {(g, min(a, b), max(a, b)) for g, a, b in links if a != b}:
        seen, waiting = {a}, [a]
        while waiting:
            node = waiting.pop()
            for other in around[g, node] - seen:
                if (node, other) != (a, b):
                    seen.add(other)
                    waiting.append(other)
        if b not in seen:
            found.add((g, a, b))
    return found


def test_bridges_equal_a_plain_search(spark):
    rng = random.Random(5)
    links = []
    for group in range(60):
        nodes = rng.randint(2, 40)
        links += [(group, rng.randrange(nodes), rng.randrange(nodes)) for _ in range(int(nodes * rng.uniform(0.5, 1.6)) + 1)]
    links += [(100, 0, i) for i in range(1, 80)] + [(100, 3, 4)]  # a hub, and one cycle through it
    links += [(101, i, i % 50 + 1) for i in range(1, 51)]  # a ring
    frame = spark.createDataFrame(links, "g LONG, a LONG, b LONG")
    got = [tuple(r) for r in bridges(frame, ["g"]).collect()]
    assert len(got) == len(set(got))
    assert set(got) == _plain(links)


def test_a_long_chain_needs_few_rounds(spark):
    names = list(range(400))
    random.Random(2).shuffle(names)
    chain = spark.createDataFrame(list(zip(names, names[1:])), "a LONG, b LONG")
    assert len(module._contract(chain, [])) <= 14
    assert bridges(chain).count() == 399


def test_friendships_hold_communities_together_per_location(spark):
    time = "2010-01-01T00:00:00Z"
    visits = [(u, time, 1) for u in (1, 2, 3, 4, 5)] + [(u, time, 2) for u in (1, 2, 3)] + [(1, time, 2), (9, time, 3)]
    friends = [(1, 2), (2, 1), (2, 3), (1, 3), (4, 3), (4, 3), (5, 5), (1, 7)]
    got = community_bridges(checkins_df(spark, visits), friends_df(spark, friends)).collect()
    assert [tuple(r) for r in got] == [(1, 3, 4)]
    without = community_bridges(checkins_df(spark, visits), friends_df(spark, [(2, 3), (5, 5)])).collect()
    assert sorted(tuple(r) for r in without) == [(1, 2, 3), (2, 2, 3)]
    assert community_bridges(checkins_df(spark, visits), friends_df(spark, [])).count() == 0
