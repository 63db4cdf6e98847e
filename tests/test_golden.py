"""A small hand-worked example: the four rankings, their order and their reports."""

from __future__ import annotations

import glob
import os

from frames import checkins_df, friends_df

from checkin_analytics.operators import communities, rankings
from checkin_analytics.plans import jobs
from checkin_analytics.sources import reports

# user, time, latitude, longitude, location (two identical rows at location 10)
GOLDEN_CHECKINS = [
    (1, "2010-10-01T07:00:00Z", 10.0, 20.0, 10),
    (1, "2010-10-01T07:00:00Z", 10.0, 20.0, 10),
    (2, "2010-10-02T07:59:59Z", 10.0, 20.0, 10),
    (3, "2009-03-03T18:10:00Z", 10.0, 20.0, 10),
    (6, "2010-10-04T23:59:59Z", 10.0, 20.0, 10),
    (1, "2010-10-05T18:00:00Z", 11.0, 21.0, 20),
    (3, "2010-10-05T18:30:00Z", 11.0, 21.0, 20),
    (1, "2010-10-06T07:15:00Z", 12.0, 22.0, 30),
    (2, "2010-10-06T07:45:00Z", 12.0, 22.0, 30),
    (4, "2010-10-07T00:00:00Z", 12.0, 22.0, 30),
    (5, "2010-10-07T18:20:00Z", 12.0, 22.0, 30),
    (6, "2010-10-08T23:00:00Z", 13.0, 23.0, 40),
    (6, "2010-10-09T00:30:00Z", 13.0, 23.0, 40),
]
# 1-2, 2-3, 4-5 and 5-9, each listed both ways; user 9 never checks in.
GOLDEN_FRIENDS = [(a, b) for x, y in [(1, 2), (2, 3), (4, 5), (5, 9)] for a, b in [(x, y), (y, x)]]

LOCATION_REPORT = [
    "Lists the top checked-in locations", "location_id, freq", "10, 5", "30, 4", "20, 2", "40, 2",
]
USER_REPORT = [
    "Lists the top checked-in users", "user_id, freq",
    "1, 4", "6, 3", "2, 2", "3, 2", "4, 1", "5, 1",
]
HOUR_REPORT = [
    "Lists the most popular time for check-ins", "hour, freq",
    "[07:00, 08:00), 5", "[18:00, 19:00), 4", "[00:00, 01:00), 2", "[23:00, 24:00), 2",
]
COMMUNITY_REPORT = [
    'Lists the locations with the largest "check-in community"',
    "location_id, largest_community_size",
    "10, 3", "30, 2", "20, 1", "40, 1",
]


def _rows(df):
    return [tuple(r) for r in df.collect()]


def _lines(df):
    return [r.line for r in df.orderBy("line_no").collect()]


def test_report_lines(spark):
    c = checkins_df(spark, GOLDEN_CHECKINS)
    f = friends_df(spark, GOLDEN_FRIENDS)
    assert _lines(reports.location_report(rankings.top_locations(c))) == LOCATION_REPORT
    assert _lines(reports.user_report(rankings.top_users(c))) == USER_REPORT
    assert _lines(reports.hour_report(rankings.hour_counts(c))) == HOUR_REPORT
    assert _lines(reports.community_report(communities.largest_communities(c, f))) == COMMUNITY_REPORT


def test_empty_input_gives_only_headings(spark):
    c = checkins_df(spark, [])
    assert _lines(reports.location_report(rankings.top_locations(c))) == LOCATION_REPORT[:2]


def _write_tsv(path, rows):
    with open(path, "w", encoding="utf-8") as out:
        for r in rows:
            out.write("\t".join("" if v is None else str(v) for v in r) + "\n")


def _read_report(folder):
    lines = []
    for part in sorted(glob.glob(os.path.join(folder, "part-*"))):
        with open(part, encoding="utf-8") as f:
            lines.extend(f.read().splitlines())
    return lines


def test_text_jobs_write_reports(spark, scratch_dir):
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        checkins = os.path.join(scratch_dir, "checkins.tsv")
        friends = os.path.join(scratch_dir, "friends.tsv")
        _write_tsv(checkins, GOLDEN_CHECKINS)
        _write_tsv(friends, GOLDEN_FRIENDS)
        jobs.run_top_locations(spark, checkins, os.path.join(scratch_dir, "loc"))
        jobs.run_top_users(spark, checkins, os.path.join(scratch_dir, "usr"))
        jobs.run_top_hours(spark, checkins, os.path.join(scratch_dir, "hrs"))
        jobs.run_largest_communities(spark, checkins, friends, os.path.join(scratch_dir, "com"))
        jobs.run_largest_communities(spark, checkins, friends, os.path.join(scratch_dir, "rch"), directed=True)
        assert _read_report(os.path.join(scratch_dir, "rch")) == COMMUNITY_REPORT  # every friendship is mutual
        assert _read_report(os.path.join(scratch_dir, "loc")) == LOCATION_REPORT
        assert _read_report(os.path.join(scratch_dir, "usr")) == USER_REPORT
        assert _read_report(os.path.join(scratch_dir, "hrs")) == HOUR_REPORT
        assert _read_report(os.path.join(scratch_dir, "com")) == COMMUNITY_REPORT
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")


def test_existing_report_is_kept_unless_overwrite(spark, scratch_dir):
    checkins = os.path.join(scratch_dir, "checkins.tsv")
    _write_tsv(checkins, GOLDEN_CHECKINS)
    out = os.path.join(scratch_dir, "loc")
    jobs.run_top_locations(spark, checkins, out)
    try:
        jobs.run_top_locations(spark, checkins, out)
        raise AssertionError("second write without overwrite should fail")
    except Exception as e:
        assert "already exists" in str(e).lower() or "path_already_exists" in str(e).lower()
    jobs.run_top_locations(spark, checkins, out, overwrite=True)
    assert _read_report(out) == LOCATION_REPORT


def test_command_line_job(scratch_dir):
    import subprocess
    import sys

    checkins = os.path.join(scratch_dir, "checkins.tsv")
    friends = os.path.join(scratch_dir, "friends.tsv")
    _write_tsv(checkins, GOLDEN_CHECKINS)
    _write_tsv(friends, GOLDEN_FRIENDS)
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    out = os.path.join(scratch_dir, "com")
    subprocess.run(
        [sys.executable, "-m", "checkin_analytics.plans.jobs", "communities", checkins, friends, out,
         "--checkpoint-dir", os.path.join(scratch_dir, "ckpt")],
        cwd=root, check=True, timeout=600, capture_output=True,
    )
    assert _read_report(out) == COMMUNITY_REPORT


def test_directed_switch(spark):
    c = checkins_df(spark, [(u, "2010-01-01T00:00:00Z", 1) for u in (1, 2, 3)])
    f = friends_df(spark, [(1, 3), (2, 3)])
    assert _rows(communities.largest_communities(c, f)) == [(1, 3)]
    assert _rows(communities.largest_communities(c, f, directed=True)) == [(1, 2)]
