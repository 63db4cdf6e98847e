"""Suggestions, moves between places and friend-led visits on small cases, hubs and hot keys among them."""

from __future__ import annotations

import os
import random
from collections import Counter

import duckdb
import pytest

from checkin_analytics.operators.movement import USER_TRAVEL_SQL, friend_led_visits, location_moves
from checkin_analytics.plans import catalog
from frames import checkins_df, friends_df

T = "2010-01-01T0{}:00:00Z"


def _network(seed, users=150, links=300):
    """Random friends, a hub that most users know, and a place that most users visit."""
    rng = random.Random(seed)
    friends = [(rng.randrange(users), rng.randrange(users)) for _ in range(links)] + [(0, i) for i in range(users) if i % 4]
    visits = [(rng.randrange(users), T.format(rng.randrange(9)), rng.randrange(60)) for _ in range(600)]
    return friends, visits + [(i, T.format(1), 7) for i in range(users) if i % 3]


def _around(friends):
    around = {}
    for a, b in friends:
        if a != b:
            around.setdefault(a, set()).add(b)
            around.setdefault(b, set()).add(a)
    return around


def _best(counts, k=10):
    ranked = sorted(counts.items(), key=lambda x: (-x[1], x[0]))[:k]
    return [(c, n, rank) for rank, (c, n) in enumerate(ranked, 1)]


def test_moves_of_a_user_who_fills_many_tasks(spark):
    rng = random.Random(1)
    rows = [(5, f"2010-01-{d:02d}T{h:02d}:{m:02d}:00Z", rng.randrange(4)) for d in range(1, 20) for h in range(24) for m in (0, 30)]
    rows += [(user, T.format(h), h % 3) for user in (1, 2, 9) for h in range(5)]
    rows += rows[::7] + [(3, "2010-01-01T01:00:00Z", 8), (3, "2010-01-01T01:30:00+01:00", 9), (3, "2010-01-01T01:00:00.000Z", 6)]
    rng.shuffle(rows)
    own = {}
    for user, at, place in rows:
        at = "2010-01-01T00:30:00Z" if "+" in at else at.replace(".000", "")
        own.setdefault(user, []).append((at, place))
    want = Counter()
    for visits in own.values():
        visits.sort()
        want.update((a[1], b[1]) for a, b in zip(visits, visits[1:]) if a[1] != b[1])
    before = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    try:
        for merge in ("false", "true"):  # with many tasks, then with few
            spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", merge)
            got = {(r[0], r[1]): r[2] for r in location_moves(checkins_df(spark, rows)).collect()}
            assert got == dict(want)
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", before)


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
@pytest.mark.parametrize("merge", ["false", "true"])  # with many tasks, then with few
def test_travel_matches_reference_sql(spark, data_dir, tables, merge):
    folder = os.path.join(data_dir, tables)
    before = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", merge)
    try:
        got = sorted(tuple(r) for r in catalog.user_travel(spark, folder).collect())
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", before)
    con = duckdb.connect()
    con.execute(f"CREATE VIEW checkins AS SELECT * FROM read_parquet('{folder}/checkins.parquet')")
    want = sorted(con.execute(USER_TRAVEL_SQL).fetchall())
    assert [(r[0], r[3]) for r in got] == [(r[0], r[3]) for r in want]
    for column in (1, 2):
        assert [r[column] for r in got] == pytest.approx([r[column] for r in want], rel=1e-9, abs=1e-6)
    assert sum(r[3] for r in got) > 0


def test_only_an_earlier_friend_leads(spark):
    visits = [
        (1, "2010-01-01T10:00:00Z", 1), (2, "2010-01-01T12:00:00+03:00", 1),  # 2 came an hour before 1
        (3, "2010-01-01T09:00:00Z", 1),  # the same instant as 2
        (4, "2010-01-01T23:00:00Z", 1), (4, "2010-01-01T08:00:00Z", 1), (4, "2010-01-01T08:00:00Z", 1),  # first of all, delivered late
        (5, "2010-01-02T00:00:00Z", 1),  # no friends
        (1, "2010-01-01T00:00:00Z", 2), (2, "2010-01-01T00:00:00Z", 2),
    ]
    friends = [(1, 2), (2, 3), (3, 2), (3, 4), (5, 5), (1, 3)]
    got = sorted(tuple(r) for r in friend_led_visits(checkins_df(spark, visits), friends_df(spark, friends)).collect())
    assert got == [(1, 5, 2), (2, 2, 0)]
