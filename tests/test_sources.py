"""Text reading with line numbers, strict field parsing and report files."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from checkin_analytics.functions import parse_long
from checkin_analytics.plans import jobs
from checkin_analytics.sources.events import checkins_from_events
from checkin_analytics.sources.text import read_text_lines


def test_line_numbers_across_file_blocks(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "in")
    os.makedirs(os.path.join(folder, "sub"))
    expected = []
    for name, count in [("a.tsv", 5000), ("sub/b.tsv", 3), ("c.tsv", 1)]:
        with open(os.path.join(folder, name), "w", encoding="utf-8") as f:
            for i in range(1, count + 1):
                f.write(f"{i}\t{name}\n")
                expected.append((name, i, f"{i}\t{name}"))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        got = read_text_lines(spark, folder).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    rows = sorted((r.file_name.split("/in/")[-1], r.line_no, r.line) for r in got)
    assert rows == sorted(expected)


def test_integer_parsing_rules(spark):
    # Made-up field texts covering the accepted and rejected integer forms.
    cases = {
        "12": 12, " 12\r": 12, "+7": 7, "-3": -3, "007": 7, "7.0": None, "x": None, "": None,
        "﻿5": None, "９": None, "99999999999999999999": None, "9223372036854775807": 9223372036854775807,
    }
    df = spark.createDataFrame([(k,) for k in cases], "s STRING")
    got = {r.s: r.v for r in df.select("s", parse_long("s").alias("v")).collect()}
    assert got == cases


def test_load_text_folder_with_quarantine(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "in")
    os.makedirs(folder)
    with open(os.path.join(folder, "x.tsv"), "w", encoding="utf-8") as f:
        f.write("1\t2010-10-19T23:55:27Z\t1.0\t2.0\t7\n\nx\t2010-10-19\t1.0\t2.0\t\n")
    typed, bad = os.path.join(scratch_dir, "typed"), os.path.join(scratch_dir, "bad")
    jobs.run_load_checkin_text(spark, folder, typed, bad)
    assert [tuple(r)[1:] for r in spark.read.parquet(typed).collect()] == [
        (1, 1, "2010-10-19T23:55:27Z", 1.0, 2.0, 7)
    ]
    rejected = sorted((r.line_no, tuple(r.bad_fields)) for r in spark.read.parquet(bad).collect())
    assert rejected == [
        (2, ("user_id", "checkin_time", "location_id")),
        (3, ("user_id", "checkin_time", "location_id")),
    ]
    assert spark.read.parquet(typed).where(F.col("user_id").isNull()).count() == 0


def test_load_friendship_text_folder(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "in")
    os.makedirs(folder)
    with open(os.path.join(folder, "f.tsv"), "w", encoding="utf-8") as f:
        f.write("1\t2\n2\tx\n3\n")
    typed, bad, every = (os.path.join(scratch_dir, n) for n in ("typed", "bad", "every"))
    jobs.run_load_friendship_text(spark, folder, typed, bad)
    jobs.run_load_friendship_text(spark, folder, every)
    assert [tuple(r)[1:] for r in spark.read.parquet(typed).collect()] == [(1, 1, 2)]
    rejected = sorted((r.line_no, tuple(r.bad_fields)) for r in spark.read.parquet(bad).collect())
    assert rejected == [(2, ("friend_id",)), (3, ("friend_id",))]
    kept = sorted((r.line_no, r.user_id, r.friend_id) for r in spark.read.parquet(every).collect())
    assert kept == [(1, 1, 2), (2, 2, None), (3, 3, None)]


def test_event_place_must_be_an_integer(spark):
    ddl = "ts STRING, user_id BIGINT, props STRING"
    place = lambda props: checkins_from_events(spark.createDataFrame([("t", 1, props)], ddl)).select("location_id").collect()
    assert place('{"a": 1, "k": 5}') == [(5,)]
    for props in ('{"k": "5"}', '{"k": 5.5}', '{"a": 1}', "{", None):
        with pytest.raises(Exception, match="key k"):
            place(props)
