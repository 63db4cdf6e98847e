"""Cores of communities against peeling each location's friendships one user at a time."""

from __future__ import annotations

import os
import random

from checkin_analytics.operators.cores import community_cores
from checkin_analytics.plans import catalog
from frames import checkins_df, friends_df


def _peeled(visits, friends):
    """(location, level, size) by removing, for each k in turn, whoever has fewer than k friends left."""
    around = {}
    for a, b in friends:
        if a != b:
            around.setdefault(a, set()).add(b)
            around.setdefault(b, set()).add(a)
    visitors = {}
    for location, user in visits:
        visitors.setdefault(location, set()).add(user)
    found = set()
    for location, left in visitors.items():
        near = {u: around.get(u, set()) & left for u in left}
        level = 0
        while left:
            best = (location, level, len(left))
            level += 1
            while weak := [u for u in left if len(near[u]) < level]:
                left = left - set(weak)
                near = {u: near[u] & left for u in left}
        found.add(best)
    return found


def test_cores_equal_peeling_on_random_locations(spark):
    rng = random.Random(8)
    visits, friends = [], [(5, 5), (1, 2), (2, 1), (1, 2)]
    for location in range(40):
        visits += [(rng.randrange(60), "2010-01-01T00:00:00Z", location) for _ in range(rng.randint(1, 70))]
    friends += [(rng.randrange(60), rng.randrange(60)) for _ in range(260)]
    visits += [(u, "2010-01-01T00:00:00Z", 90) for u in range(100, 112)]  # a tight group of 5 with a tail
    friends += [(a, b) for a in range(100, 105) for b in range(100, a)] + [(u, u + 1) for u in range(104, 111)]
    visits += [(u, "2010-01-01T00:00:00Z", 91) for u in range(200, 260)]  # a hub whose friends don't know each other
    friends += [(200, u) for u in range(201, 260)]
    got = {tuple(r) for r in community_cores(checkins_df(spark, visits), friends_df(spark, friends)).collect()}
    assert got == _peeled([(v[2], v[0]) for v in visits], friends)
    assert {(90, 4, 5), (91, 1, 60)} <= got


def test_visitors_without_friends_are_all_the_core(spark):
    visits = checkins_df(spark, [(1, "t", 1), (2, "t", 1), (2, "t", 1), (3, "t", 2)])
    assert {tuple(r) for r in community_cores(visits, friends_df(spark, [(1, 3), (2, 2)])).collect()} == {(1, 0, 2), (2, 0, 1)}
    assert community_cores(visits.limit(0), friends_df(spark, [(1, 3)])).count() == 0


def test_cores_equal_peeling_on_the_tables(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    read = lambda name, *columns: [tuple(r) for r in spark.read.parquet(f"{folder}/{name}.parquet").select(*columns).distinct().collect()]
    want = _peeled(read("checkins", "location_id", "user_id"), read("friendships", "user_id", "friend_id"))
    assert {tuple(r) for r in catalog.community_cores(spark, folder).collect()} == want
