"""Streaming jobs reach the batch answer, in batches of any size and across restarts."""

from __future__ import annotations

import datetime
import os
import random
import time

from pyspark.sql import functions as F

from checkin_analytics import runtime
from checkin_analytics.operators import communities, rankings, social
from checkin_analytics.runtime import cut_lineage
from checkin_analytics.sources import lines as raw_lines
from checkin_analytics.sources.tables import read_checkin_lines, read_checkins, read_friendships
from checkin_analytics.streaming import jobs
from checkin_analytics.streaming.communities import community_batches, community_state
from frames import checkins_df, friends_df, rows_in, tables_written


def _split(spark, df, folder, parts):
    """Write ``df`` as ``parts`` separate Parquet files in random order."""
    shuffled = df.orderBy(F.rand(7))
    for i, piece in enumerate(shuffled.randomSplit([1.0] * parts, seed=11)):
        piece.coalesce(1).write.parquet(os.path.join(folder, f"part-{i:03d}"))
    return [os.path.join(folder, f"part-{i:03d}") for i in range(parts)]


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def _stream_folder(scratch, name):
    path = os.path.join(scratch, name)
    os.makedirs(path)
    return path


def _publish(piece_dirs, inbox):
    """Move finished part files into the watched folder (files appear atomically)."""
    for d in piece_dirs:
        for f in os.listdir(d):
            if f.endswith(".parquet"):
                os.rename(os.path.join(d, f), os.path.join(inbox, f"{os.path.basename(d)}-{f}"))


def test_counts_survive_a_restart(spark, data_dir, scratch_dir):
    checkins = read_checkins(spark, os.path.join(data_dir, "sf0.001"))
    pieces = _split(spark, checkins, os.path.join(scratch_dir, "pieces"), 6)
    inbox = _stream_folder(scratch_dir, "inbox")
    out, ckpt = os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "ckpt")
    _publish(pieces[:3], inbox)
    jobs.start_keyed_counts(jobs.location_counts(jobs.checkin_stream(spark, inbox, max_files=1)), out, ckpt)
    first = dict(_rows(jobs.read_result(spark, out, ["location_id"], "freq", "location_id BIGINT, freq BIGINT")))
    _publish(pieces[3:], inbox)
    jobs.start_keyed_counts(jobs.location_counts(jobs.checkin_stream(spark, inbox, max_files=2)), out, ckpt)
    final = jobs.read_result(spark, out, ["location_id"], "freq", "location_id BIGINT, freq BIGINT")
    assert _rows(final) == _rows(rankings.top_locations(checkins))
    final_map = dict(_rows(final))
    assert all(final_map[k] >= v for k, v in first.items())


def test_distinct_visits_emitted_once_across_restart(spark, data_dir, scratch_dir):
    checkins = read_checkins(spark, os.path.join(data_dir, "sf0.001"))
    pieces = _split(spark, checkins, os.path.join(scratch_dir, "pieces"), 4)
    inbox = _stream_folder(scratch_dir, "inbox")
    out, ckpt = os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "ckpt")
    _publish(pieces[:2], inbox)
    jobs.start_distinct_visits(jobs.checkin_stream(spark, inbox, max_files=1), out, ckpt)
    _publish(pieces[2:], inbox)
    jobs.start_distinct_visits(jobs.checkin_stream(spark, inbox, max_files=1), out, ckpt)
    got = spark.read.parquet(out).select("location_id", "user_id")
    assert got.count() == got.distinct().count()
    assert _rows(got) == _rows(social.distinct_visits(checkins))


def test_communities_kept_current_across_restart(spark, data_dir, scratch_dir):
    folder = os.path.join(data_dir, "sf0.001")
    checkins, friendships = read_checkins(spark, folder), read_friendships(spark, folder)
    pieces = _split(spark, checkins, os.path.join(scratch_dir, "pieces"), 4)
    inbox = _stream_folder(scratch_dir, "inbox")
    out, state, ckpt = (os.path.join(scratch_dir, n) for n in ("out", "state", "ckpt"))
    _publish(pieces[:2], inbox)
    jobs.start_largest_communities(
        spark, jobs.checkin_stream(spark, inbox, max_files=1), friendships, out, state, ckpt
    )
    _publish(pieces[2:], inbox)
    jobs.start_largest_communities(
        spark, jobs.checkin_stream(spark, inbox, max_files=1), friendships, out, state, ckpt
    )
    final = jobs.read_result(
        spark, out, ["location_id"], "largest_community_size",
        "location_id BIGINT, largest_community_size BIGINT",
    )
    assert _rows(final) == _rows(communities.largest_communities(checkins, friendships))


def test_line_ingest_puts_every_line_in_one_output(spark, data_dir, scratch_dir):
    lines = read_checkin_lines(spark, os.path.join(data_dir, "sf0.001"))
    pieces = _split(spark, lines, os.path.join(scratch_dir, "pieces"), 3)
    inbox = _stream_folder(scratch_dir, "inbox")
    typed, quarantine, ckpt = (os.path.join(scratch_dir, n) for n in ("typed", "bad", "ckpt"))
    _publish(pieces[:1], inbox)
    jobs.start_line_ingest(jobs.line_stream(spark, inbox, max_files=1), typed, quarantine, ckpt)
    _publish(pieces[1:], inbox)
    jobs.start_line_ingest(jobs.line_stream(spark, inbox, max_files=1), typed, quarantine, ckpt)
    good = jobs.read_ingested(spark, typed)
    bad = jobs.read_quarantine(spark, quarantine)
    assert good.count() + bad.count() == lines.count()
    assert _rows(good) == _rows(raw_lines.good_checkin_lines(lines))
    assert _rows(bad.select("file_name", "line_no")) == _rows(
        raw_lines.checkin_line_rejects(lines).select("file_name", "line_no")
    )


def test_line_ingest_from_text_files(spark, scratch_dir):
    inbox = _stream_folder(scratch_dir, "inbox")
    # Lines made up for the test; the second has no location.
    for name, text in [("a.tsv", "1\t2010-01-01T10:00:00Z\t0\t0\t7\n2\t2010-01-01T10:00:00Z\n"), ("b.tsv", "3\t2010-01-02T11:00:00Z\t0\t0\t7")]:
        with open(os.path.join(inbox, name), "w", encoding="utf-8") as f:
            f.write(text)
    typed, quarantine, ckpt = (os.path.join(scratch_dir, n) for n in ("typed", "bad", "ckpt"))
    for _ in range(2):
        jobs.start_line_ingest(jobs.text_line_stream(spark, inbox), typed, quarantine, ckpt)
    good = _rows(spark.read.parquet(typed).select("file_name", "line_no", "user_id", "location_id"))
    assert good == [("a.tsv", 1, 1, 7), ("b.tsv", 1, 3, 7)]
    assert _rows(jobs.read_quarantine(spark, quarantine).select("file_name", "line_no")) == [("a.tsv", 2)]


def test_large_text_files_are_ingested_in_blocks(spark, scratch_dir):
    inbox = _stream_folder(scratch_dir, "inbox")
    with open(os.path.join(inbox, "a.tsv"), "w", encoding="utf-8") as f:  # lines made up for the test
        f.writelines(f"{i}\t2010-01-01T10:00:00Z\t0\t0\t7\n" for i in range(1, 1001))
    typed, quarantine, ckpt = (os.path.join(scratch_dir, n) for n in ("typed", "bad", "ckpt"))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "8000")
    try:
        jobs.start_line_ingest(jobs.text_line_stream(spark, inbox), typed, quarantine, ckpt)
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    rows = jobs.read_ingested(spark, typed)
    assert _rows(rows.select("line_no", "user_id")) == [(i, i) for i in range(1, 1001)]
    assert spark.read.parquet(typed).select("_metadata.file_path").distinct().count() > 1


def test_streams_read_tables_of_several_part_files(spark, data_dir, scratch_dir):
    source = os.path.join(data_dir, "sf0.001")
    for name in ("checkins", "friendships", "checkin_lines"):
        spark.read.parquet(f"{source}/{name}.parquet").repartition(3).write.parquet(f"{scratch_dir}/{name}.parquet")
    checkins = read_checkins(spark, source)
    assert _rows(jobs.streaming_top_locations(spark, scratch_dir)) == _rows(rankings.top_locations(checkins))
    assert _rows(jobs.streaming_top_users(spark, scratch_dir)) == _rows(rankings.top_users(checkins))
    assert _rows(jobs.streaming_distinct_visits(spark, scratch_dir)) == _rows(social.distinct_visits(checkins))
    assert jobs.streaming_checkin_line_ingest(spark, scratch_dir).count() == raw_lines.good_checkin_lines(
        read_checkin_lines(spark, source)
    ).count()


def test_late_rows_of_a_later_batch_are_counted(spark, scratch_dir):
    inbox = _stream_folder(scratch_dir, "inbox")
    out, ckpt = os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "ckpt")
    for i, time in enumerate(["2010-03-01T10:30:00Z", "2010-03-01T12:00:00Z", "2010-02-01T10:59:00Z"]):
        piece = os.path.join(scratch_dir, f"piece-{i}")
        checkins_df(spark, [(1, time, 7)]).coalesce(1).write.parquet(piece)
        _publish([piece], inbox)
        jobs.start_keyed_counts(jobs.hourly_window_counts(jobs.checkin_stream(spark, inbox)), out, ckpt)
    schema = "location_id BIGINT, window_start TIMESTAMP, freq BIGINT"
    assert jobs.read_result(spark, out, ["location_id", "window_start"], "freq", schema).count() == 3


def test_daily_communities_take_late_rows_after_a_restart(spark, scratch_dir):
    """Friends 1-2-3-4 in a row: a late visitor joins two communities of a day that has long passed."""
    inbox = _stream_folder(scratch_dir, "inbox")
    folders = [os.path.join(scratch_dir, n) for n in ("out", "state", "ckpt")]
    friends = friends_df(spark, [(5, 2), (3, 2), (3, 4), (3, 3), (1, 5)])
    batches = [
        [(5, "2010-02-01T10:00:00Z", 7), (4, "2010-02-01T23:30:00-01:00", 7), (3, "2010-02-01T00:30:00Z", 7)],
        [(2, "2010-03-04T00:00:00Z", 7), (4, "2010-02-01T09:00:00Z", 7), (4, "2010-02-01T09:00:00Z", 7)],
        [(2, "2010-02-01T12:00:00Z", 7), (9, "2010-02-01T12:00:00Z", 8)],
        [(1, "2010-02-02T00:30:00+01:00", 7)],
    ]
    for i, rows in enumerate(batches):
        piece = os.path.join(scratch_dir, f"piece-{i}")
        checkins_df(spark, rows).coalesce(1).write.parquet(piece)
        _publish([piece], inbox)
        jobs.start_daily_communities(spark, jobs.checkin_stream(spark, inbox), friends, *folders)
    schema = "location_id BIGINT, day DATE, largest_community_size BIGINT"
    final = jobs.read_result(spark, folders[0], ["location_id", "day"], "largest_community_size", schema)
    assert [(a, str(b), c) for a, b, c in _rows(final)] == [(7, "2010-02-01", 5), (7, "2010-02-02", 1), (7, "2010-03-04", 1), (8, "2010-02-01", 1)]


def test_communities_grow_by_random_batches(spark, scratch_dir):
    """Many small batches: merged communities merge again, and the state is compacted on the way."""
    rng = random.Random(8)
    friends = friends_df(spark, [(rng.randrange(60), rng.randrange(60)) for _ in range(60)])
    visits = [(user, "2010-01-01T00:00:00Z", place) for user in range(60) for place in (1, 2) if rng.random() < 0.9]
    rng.shuffle(visits)
    state = community_state(spark, os.path.join(scratch_dir, "state"), {"location_id": "BIGINT"})
    both = social.undirected_friendships(friends)
    result = jobs.result_table(spark, os.path.join(scratch_dir, "out"), ["location_id"], "largest_community_size", "location_id BIGINT, largest_community_size BIGINT")
    write = community_batches(state, ["location_id"], lambda b: b.select("location_id", F.col("user_id").alias("node")), both, result.add)
    for i in range(12):
        batch = checkins_df(spark, visits[i * 9 : (i + 1) * 9 if i < 11 else None])
        write(batch, i)
        if i % 5 == 0:
            write(batch, i)  # tried again after a failure
    assert _rows(result.current()) == _rows(communities.largest_communities(checkins_df(spark, visits), friends))


def _rows_of_batches(spark, folder, groups, batches, friends):
    """Rows of intermediate tables that each batch has written when it publishes."""
    state, written, before = community_state(spark, folder, groups), [], tables_written(spark)
    write = community_batches(state, list(groups), lambda b: b, friends, lambda rows, n: written.append(rows_in(spark, tables_written(spark) - before)))
    for n, batch in enumerate(batches):
        write(spark.createDataFrame(batch, ", ".join(f"{name} {kind}" for name, kind in groups.items()) + ", node BIGINT"), n)
    return written


def test_visits_are_not_multiplied_by_friends_elsewhere(spark, scratch_dir):
    """Thirty users, all friends, each at twenty places and days of their own."""
    day = datetime.date(2010, 1, 1)
    friends = friends_df(spark, [(a, b) for a in range(30) for b in range(30) if a != b])
    visits = [(100 * u + i, day + datetime.timedelta(i), u) for u in range(30) for i in range(20)]
    written = _rows_of_batches(spark, os.path.join(scratch_dir, "state"), {"location_id": "BIGINT", "day": "DATE"}, [visits], friends)
    assert written[0] < 5 * len(visits)


def test_later_visits_are_not_multiplied_by_friends_elsewhere(spark, scratch_dir):
    """The same friends come in two batches, each user to places of their own."""
    friends = friends_df(spark, [(a, b) for a in range(30) for b in range(30) if a != b])
    batches = [[(100 * u + i, u) for u in users for i in range(20)] for users in (range(15), range(15, 30))]
    written = _rows_of_batches(spark, os.path.join(scratch_dir, "state"), {"location_id": "BIGINT"}, batches, friends)
    assert max(written) < 5 * sum(map(len, batches))


def test_tables_of_a_batch_are_deleted_once_used(spark, scratch_dir):
    """Sixty friends in a row at each of twenty places: the search for their communities takes several rounds."""
    friends = friends_df(spark, [(u + i, u + 1 - i) for u in range(59) for i in (0, 1)])
    visits = [(place, user) for place in range(20) for user in range(60)]
    written = _rows_of_batches(spark, os.path.join(scratch_dir, "state"), {"location_id": "BIGINT"}, [visits], friends)
    assert written[0] < 1.5 * len(visits)


def test_shuffle_files_go_with_the_job_that_wrote_them(spark):
    blocks = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    shuffled = lambda: {f for f in blocks.getAllFiles().toList().mkString("\n").split("\n") if "shuffle" in f}
    before = shuffled()
    table = cut_lineage(spark.range(1000).groupBy((F.col("id") % 100).alias("key")).count())
    deadline = time.monotonic() + 10
    while shuffled() - before and time.monotonic() < deadline:
        time.sleep(0.1)
    assert not shuffled() - before
    assert table.count() == 100


def test_earlier_visits_are_shuffled_once_at_a_time(spark, scratch_dir, monkeypatch):
    """Friends of 400 users who were at thirty places each come later, some to more places, some to fewer."""
    blocks = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    shuffled = lambda: {f for f in blocks.getAllFiles().toList().mkString("\n").split("\n") if f.endswith(".data")}
    sizes = []

    def write_and_measure(rows, path):
        before = shuffled()
        rows.write.parquet(path)
        sizes.append(sum(os.path.getsize(f) for f in shuffled() - before if os.path.exists(f)))

    monkeypatch.setattr(runtime, "write_table", write_and_measure)
    friends = friends_df(spark, [pair for u in range(0, 400, 10) for pair in ((u, 1000 + u), (1000 + u, u))])
    earlier = [((7 * u + i) % 900, u) for u in range(400) for i in range(30)]
    later = [((7 * u + i) % 900, 1000 + u) for u in range(0, 400, 10) for i in range(10 if u % 20 else 40)]
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        _rows_of_batches(spark, os.path.join(scratch_dir, "state"), {"location_id": "BIGINT"}, [earlier], friends)
        sizes.clear()
        state = community_state(spark, os.path.join(scratch_dir, "state"), {"location_id": "BIGINT"})
        community_batches(state, ["location_id"], lambda b: b, friends, lambda rows, n: None)(spark.createDataFrame(later, "location_id BIGINT, node BIGINT"), 1)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    reading_the_state, *rest = sizes  # shuffles every earlier visit once
    assert max(rest) < reading_the_state


def test_stored_results_stay_bounded(spark, scratch_dir):
    out = os.path.join(scratch_dir, "out")
    schema = "location_id BIGINT, freq BIGINT"
    table = jobs.result_table(spark, out, ["location_id"], "freq", schema)
    for i in range(100):
        if i == 55:
            reader = table.current()
        table.add(spark.createDataFrame([(i % 3, i), (7, i)], schema), i)
        if i == 60:  # a reader of an earlier version can still finish
            assert _rows(reader) == [(0, 54), (1, 52), (2, 53), (7, 54)]
    assert _rows(table.current()) == [(0, 99), (1, 97), (2, 98), (7, 99)]
    folders = [f for f in os.listdir(out) if not f.startswith(".")]
    assert len(folders) <= 22
    assert spark.read.option("recursiveFileLookup", "true").parquet(out).count() <= 2 * 20 + 2 * 4
    assert not [f for f in folders if f.startswith("_")]
