"""Damaged input lines fail exactly the jobs that read the damaged field."""

from __future__ import annotations

import os

import pytest

from checkin_analytics.operators import communities, rankings
from checkin_analytics.operators.social import distinct_visits
from checkin_analytics.sources.text import read_checkin_text, read_friendship_text
from frames import checkins_df

GOOD = "1\t2010-10-19T23:55:27Z\t10.0\t20.0\t7"

# damaged line -> queries that must fail (L locations, U users, H hours, C communities)
DAMAGE = {
    "1\t2010-10-19T23:55:27Z\tx\t20.0\t7": "",
    "1\t2010-10-19T23:55:27Z\t10.0\t20.0\t7\textra": "",
    "1\t2010-10-19T23:55:27Z": "LC",
    "1\t2010-10-19T23:55:27Z\t10.0\t20.0\t": "LC",
    "1\t2010-10-19T23:55:27Z\t10.0\t20.0\tx": "LC",
    "x\t2010-10-19T23:55:27Z\t10.0\t20.0\t7": "UC",
    "7.0\t2010-10-19T23:55:27Z\t10.0\t20.0\t7": "UC",
    "2147483648\t2010-10-19T23:55:27Z\t10.0\t20.0\t7": "",
    " 1\t2010-10-19T23:55:27Z\t10.0\t20.0\t7": "",
    "1\t2010-10-19\t10.0\t20.0\t7": "H",
    "1\t2010-10-19T2\t10.0\t20.0\t7": "H",
    "1\t2010-13-45T99:00:00Z\t10.0\t20.0\t7": "",
    "1\t2010-10-19T23:55:27+02:00\t10.0\t20.0\t7": "",
    "": "LUHC",
    "user_id\tcheckin_time\tlatitude\tlongitude\tlocation_id": "LUHC",
    "1,2010-10-19T23:55:27Z,10.0,20.0,7": "LUHC",
}


def _run(spark, folder, checkins_lines, friend_lines=("1\t2",)):
    cpath, fpath = os.path.join(folder, "c.tsv"), os.path.join(folder, "f.tsv")
    with open(cpath, "w", encoding="utf-8") as f:
        f.write("\n".join(checkins_lines) + "\n")
    with open(fpath, "w", encoding="utf-8") as f:
        f.write("\n".join(friend_lines) + "\n")
    c, fr = read_checkin_text(spark, cpath), read_friendship_text(spark, fpath)
    jobs = {
        "L": lambda: rankings.top_locations(c).collect(),
        "U": lambda: rankings.top_users(c).collect(),
        "H": lambda: rankings.top_hours(c).collect(),
        "C": lambda: communities.largest_communities(c, fr).collect(),
    }
    failed = ""
    for code, job in jobs.items():
        try:
            job()
        except Exception:
            failed += code
    return failed


@pytest.mark.parametrize("line", list(DAMAGE))
def test_damage_fails_only_readers_of_the_field(spark, scratch_dir, line):
    assert _run(spark, scratch_dir, [GOOD, line]) == DAMAGE[line]


def test_unchecked_hour_keeps_its_label(spark, scratch_dir):
    path = os.path.join(scratch_dir, "c.tsv")
    with open(path, "w", encoding="utf-8") as f:
        f.write("1\t2010-13-45T99:00:00Z\t\t\t7\n1\t2010-10-19T23:55:27+02:00\t\t\t7\n")
    hours = {r.hour for r in rankings.top_hours(read_checkin_text(spark, path)).collect()}
    assert hours == {"[99:00, 100:00)", "[23:00, 24:00)"}


def test_friendship_line_with_one_field_fails_communities(spark, scratch_dir):
    assert _run(spark, scratch_dir, [GOOD], ["1\t2", "3"]) == "C"


def test_hour_is_independent_of_session_time_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Taipei")
        df = spark.createDataFrame(
            [(1, "2010-10-19T23:55:27Z", None, None, 7)],
            "user_id BIGINT, checkin_time STRING, latitude DOUBLE, longitude DOUBLE, location_id BIGINT",
        )
        assert rankings.top_hours(df).collect()[0].hour == "[23:00, 24:00)"
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


@pytest.mark.parametrize("line", [
    "1\t2010-10-19T23:55:27Z\t10.0\t20.0\tx",
    "x\t2010-10-19T23:55:27Z\t10.0\t20.0\t7",
    "1\t2010-10-19\t10.0\t20.0\t7",
    "1\t2010-10-19T23:55:27Z\tx\t20.0\t7",
])
def test_same_failures_with_ansi_mode_off(spark, scratch_dir, line):
    before = spark.conf.get("spark.sql.ansi.enabled")
    try:
        spark.conf.set("spark.sql.ansi.enabled", "false")
        assert _run(spark, scratch_dir, [GOOD, line]) == DAMAGE[line]
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)


def test_a_final_line_terminator_is_not_ignored(spark):
    from checkin_analytics.functions import parse_instant, parse_long

    row = spark.createDataFrame([("5\u0085", "5\r")], "a string, b string").select(parse_long("a"), parse_long("b")).first()
    assert tuple(row) == (None, 5)
    with pytest.raises(Exception, match="2010"):
        spark.createDataFrame([("2010-01-01T10:00:00Z\n",)], "t string").select(parse_instant("t")).collect()


def test_a_null_key_fails_only_the_jobs_that_read_it(spark):
    checkins = checkins_df(spark, [(1, "2010-01-01T00:00:00Z", 7), (2, "2010-01-01T00:00:00Z", None)])
    assert rankings.top_users(checkins).count() == 2
    for job in (rankings.top_locations, distinct_visits):
        with pytest.raises(Exception, match="location_id is null"):
            job(checkins).collect()
