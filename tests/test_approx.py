"""Sketch-based answers stay within their stated error against the exact answers."""

from __future__ import annotations

import bisect
import os

import pytest
from pyspark.sql import functions as F

from checkin_analytics.operators import approx, rankings
from checkin_analytics.sources.tables import read_checkins


@pytest.fixture(scope="module", params=["sf0.01", "sf0.1", "odd"])
def checkins(spark, data_dir, request):
    folder = os.path.join(data_dir, request.param)
    if not os.path.isdir(folder):
        pytest.skip("table folder missing")
    return read_checkins(spark, folder)


def test_top_locations_estimates(checkins):
    n = checkins.count()
    exact = dict(tuple(r) for r in rankings.top_locations(checkins).collect())
    got = approx.approx_top_locations(checkins).collect()
    assert 1 <= len(got) <= 10
    assert len({r.location_id for r in got}) == len(got)
    assert [r.rank for r in got] == list(range(1, len(got) + 1))
    for r in got:
        assert abs(r.freq_estimate - exact[r.location_id]) <= 0.001 * n
    ordered = sorted(exact.values(), reverse=True)
    eleventh = ordered[10] if len(ordered) > 10 else 0
    must = {k for k, v in exact.items() if v > eleventh + 0.002 * n}
    assert must <= {r.location_id for r in got}


def test_visitor_estimates(checkins):
    exact = dict(tuple(r) for r in rankings.top_locations_by_visitors(checkins).collect())
    got = dict(tuple(r) for r in approx.approx_visitors_per_location(checkins).collect())
    assert set(got) == set(exact)
    for k, v in exact.items():
        assert got[k] >= 1
        assert abs(got[k] - v) <= 0.05 * v


def test_quantiles_of_checkins_per_user(checkins):
    counts = sorted(r.freq for r in rankings.top_users(checkins).collect())
    users = len(counts)
    got = approx.approx_checkins_per_user_quantiles(checkins).collect()
    assert [r.quantile for r in got] == [0.5, 0.9, 0.99, 0.999]
    values = [r.checkins_at_quantile for r in got]
    assert values == sorted(values)
    for r in got:
        low = bisect.bisect_left(counts, r.checkins_at_quantile)
        high = bisect.bisect_right(counts, r.checkins_at_quantile)
        target = r.quantile * users
        assert low - 0.01 * users <= target <= high + 0.01 * users


def test_shared_visitors_stay_within_their_error(spark, data_dir):
    """Also when later check-ins are added to stored summaries."""
    checkins = read_checkins(spark, os.path.join(data_dir, "sf0.1"))
    top = {r["location_id"] for r in rankings.top_locations_by_visitors(checkins).limit(100).collect()}
    visitors = {}
    for row in checkins.select("location_id", "user_id").distinct().collect():
        if row["location_id"] in top:
            visitors.setdefault(row["location_id"], set()).add(row["user_id"])
    half = F.xxhash64("user_id", "checkin_time") % 2 == 0
    added = approx.add_to_summaries(approx.visitor_summaries(checkins.where(half)), checkins.where(~half))
    for pairs in (approx.approx_shared_visitors(checkins), approx.shared_visitors(added, rankings.top_locations_by_visitors(checkins).limit(100))):
        rows = pairs.collect()
        assert len(rows) == len(top) * (len(top) - 1) // 2
        for a, b, estimate in rows:
            shared, either = len(visitors[a] & visitors[b]), len(visitors[a] | visitors[b])
            assert a < b and abs(estimate - shared) <= 0.1 * (either * shared) ** 0.5
