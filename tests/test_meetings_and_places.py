"""Meetings of friends, duplicate places and the run over both exports, on small cases."""

from __future__ import annotations

import datetime
import math
import os
import random
from checkin_analytics.operators.places import EARTH_M, duplicate_places
from checkin_analytics.plans import jobs
from frames import checkins_df


def _metres(a, b):
    (y, x), (v, u) = ([math.radians(c) for c in p] for p in (a, b))
    return 2 * EARTH_M * math.asin(math.sqrt(math.sin((y - v) / 2) ** 2 + math.cos(y) * math.cos(v) * math.sin((x - u) / 2) ** 2))


def test_places_are_chains_of_near_positions(spark):
    rng = random.Random(3)
    step = 1 / 111_195  # about a metre of latitude
    spots = [(48 + rng.uniform(0, 400) * step, 11 + rng.uniform(0, 600) * step) for _ in range(250)]
    spots += [(10 + rng.uniform(0, 5) * step, 20 + rng.uniform(0, 5) * step) for _ in range(60)]  # two crowds, about 25 m apart
    spots += [(10 + rng.uniform(25, 33) * step, 20 + rng.uniform(0, 5) * step) for _ in range(60)]
    spots += [(5, 180 - 4 * step), (5, -180 + 4 * step), (5, 180.0), (90, 7), (90 - 9 * step, -120), (-90, 7), (30, 30)]
    group = list(range(len(spots)))
    for i, a in enumerate(spots):
        for j in range(i):
            if group[i] != group[j] and _metres(a, spots[j]) <= 25:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    want = sorted((i, g, group.count(g)) for i, g in enumerate(group) if group.count(g) > 1)
    rows = [(1, "", float(y), float(x), i) for i, (y, x) in enumerate(spots)]
    rows += [(1, "", 0.0, 0.0, 900), (1, "", None, 5.0, 901), (1, "", 91.0, 5.0, 902)]  # no usable position
    rows += [(1, "", 30.0, 30.0, 903), (1, "", 60.0, 60.0, 903), (1, "", 60.0, 60.0, 903)]  # mostly elsewhere
    assert sorted(tuple(r) for r in duplicate_places(checkins_df(spark, rows)).collect()) == want


def test_no_places_without_positions(spark):
    assert duplicate_places(checkins_df(spark, [(1, "", 1)])).count() == 0


def test_export_sets_bad_lines_aside(spark, scratch_dir):
    # Lines made up for the test, some of them damaged on purpose.
    checkins = ["1\t2010-01-01T10:00:00Z\t1.5\t2.5\t7", "2\t2010-01-01T10:30:00Z\t\t\t7", "x\t2010-01-01T10:30:00Z\t1\t2\t7", "3\tnever\t1\t2\t9", ""]
    friends = ["1\t2", "2\t", "1\tx"]
    lines = lambda rows: spark.createDataFrame([("f", i, r) for i, r in enumerate(rows, 1)], "file_name string, line_no long, line string")
    out = os.path.join(scratch_dir, "out")
    got = sorted(tuple(r) for r in jobs.run_export(lines(checkins), lines(friends), out).collect())
    assert got == [("community", 1, "7", 2), ("hour", 1, "[10:00, 11:00)", 2), ("location", 1, "7", 2), ("user", 1, "1", 1), ("user", 2, "2", 1)]
    bad = spark.read.parquet(f"{out}/rejected_checkins").orderBy("line_no").collect()
    assert [(r.line_no, r.bad_fields) for r in bad] == [(3, ["user_id"]), (4, ["checkin_time"]), (5, ["user_id", "checkin_time", "location_id"])]
    assert spark.read.parquet(f"{out}/rejected_friendships").count() == 2
    assert [r.value for r in spark.read.text(f"{out}/user_report").collect()][-2:] == ["1, 1", "2, 1"]
