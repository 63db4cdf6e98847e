"""Structured Streaming versions of the rankings, visits, windows and communities.

Each job reads a folder of newly arriving check-in files, keeps its state in
Spark's state store under a checkpoint folder, and writes a result table that
is updated by key. Restarts resume from the checkpoint; no row is lost or
counted twice.

Keyed results are written by ``foreachBatch`` into a versioned table that is
compacted as it grows (see ``versions``). Counts only grow, so the current value
of a key is its largest written value. Append-only outputs (distinct visits) use
Spark's exactly-once file sink.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from checkin_analytics.functions import hour_label, parse_instant, require_hour
from checkin_analytics.operators.social import undirected_friendships
from checkin_analytics.runtime import cut_lineage, scratch_path
from checkin_analytics.sources.lines import judge_checkin_lines
from checkin_analytics.sources.tables import (
    CHECKIN_SCHEMA,
    LINE_SCHEMA,
    read_friendships,
)
from checkin_analytics.sources.text import line_blocks
from checkin_analytics.streaming.communities import community_batches, community_state
from checkin_analytics.streaming.versions import VersionedTable, write_once

# Files taken per micro-batch: bounds the size of a batch on a large backlog.
MAX_FILES_PER_TRIGGER = 64
# Lateness accepted by the hourly windows: rows up to 31 days behind later rows,
# plus one window length, so that no such row is ever dropped as late.
WINDOW_LATENESS = "32 days"


# Sources ---------------------------------------------------------------------


def _file_stream(
    spark: SparkSession, schema: str, folder: str, pattern: str | None, max_files: int
) -> DataFrame:
    reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files)
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    return reader.parquet(folder)


def checkin_stream(
    spark: SparkSession,
    folder: str,
    pattern: str | None = None,
    max_files: int = MAX_FILES_PER_TRIGGER,
) -> DataFrame:
    """Check-ins from Parquet files arriving in ``folder`` (optionally only names matching ``pattern``)."""
    return _file_stream(spark, CHECKIN_SCHEMA, folder, pattern, max_files)


def line_stream(
    spark: SparkSession,
    folder: str,
    pattern: str | None = None,
    max_files: int = MAX_FILES_PER_TRIGGER,
) -> DataFrame:
    """Raw (file_name, line_no, line) rows from Parquet files arriving in ``folder``."""
    return _file_stream(spark, LINE_SCHEMA, folder, pattern, max_files)


def _table_stream(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One table of a folder of tables, read as a stream of its files."""
    schema = LINE_SCHEMA if name.endswith("_lines") else CHECKIN_SCHEMA
    # A table is one file or a folder of part files; a pattern lists either, a plain path only folders.
    return _file_stream(spark, schema, f"{tables_dir}/{name}.parque[t]", None, MAX_FILES_PER_TRIGGER)


def text_line_stream(spark: SparkSession, folder: str, max_files: int = MAX_FILES_PER_TRIGGER) -> DataFrame:
    """Lines of text files arriving in ``folder``: (file_name, file_path, block_start, line).

    Large files are split into blocks. :func:`start_line_ingest` numbers the
    lines, as that takes the line counts of a file's earlier blocks.
    """
    reader = spark.readStream.option("maxFilesPerTrigger", max_files)
    return reader.text(folder, lineSep="\n").select(
        F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_block_start").alias("block_start"),
        F.col("value").alias("line"),
    )


# Result tables -----------------------------------------------------------------


def _run(writer, checkpoint: str, once: bool) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="10 seconds")
    query = writer.start()
    if once:
        query.awaitTermination()
    return query


def result_table(spark: SparkSession, output: str, keys: Sequence[str], measure: str, schema: str) -> VersionedTable:
    """A keyed result table whose measure only grows."""
    return VersionedTable(spark, output, schema, lambda rows: rows.groupBy(*keys).agg(F.max(measure).alias(measure)))


def read_result(spark: SparkSession, output: str, keys: list[str], measure: str, schema: str) -> DataFrame:
    """Current value of every key of a keyed result table."""
    return result_table(spark, output, keys, measure, schema).current()


def start_keyed_counts(
    counts: DataFrame, output: str, checkpoint: str, once: bool = True
) -> StreamingQuery:
    """Run a streaming aggregation in update mode into a keyed result table; its last column is the count."""
    *keys, measure = counts.columns
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in counts.schema)
    table = result_table(counts.sparkSession, output, keys, measure, schema)
    return _run(counts.writeStream.outputMode("update").foreachBatch(table.add), checkpoint, once)


# Rankings kept current -----------------------------------------------------------


def location_counts(checkins: DataFrame) -> DataFrame:
    return checkins.groupBy("location_id").agg(F.count(F.lit(1)).alias("freq"))


def user_counts(checkins: DataFrame) -> DataFrame:
    return checkins.groupBy("user_id").agg(F.count(F.lit(1)).alias("freq"))


def hour_slot_counts(checkins: DataFrame) -> DataFrame:
    """Counts per hour slot; unreadable time text fails the stream as in the batch job."""
    hours = checkins.select(require_hour("checkin_time").alias("hour_number"))
    return hours.groupBy("hour_number").agg(F.count(F.lit(1)).alias("freq"))


def hourly_window_counts(checkins: DataFrame) -> DataFrame:
    """Counts per location and one-hour UTC event-time window, late rows accepted."""
    timed = checkins.select("location_id", parse_instant("checkin_time").alias("at"))
    return (
        timed.withWatermark("at", WINDOW_LATENESS)
        .groupBy("location_id", F.window("at", "1 hour"))
        .agg(F.count(F.lit(1)).alias("freq"))
        .select("location_id", F.col("window.start").alias("window_start"), "freq")
    )


def _stream_counts(
    spark: SparkSession,
    tables_dir: str,
    build: Callable[[DataFrame], DataFrame],
    keys: list[str],
    schema: str,
    kind: str,
) -> DataFrame:
    run = scratch_path(spark, kind)
    stream = _table_stream(spark, tables_dir, "checkins")
    start_keyed_counts(build(stream), f"{run}/result", f"{run}/checkpoint")
    return read_result(spark, f"{run}/result", keys, "freq", schema)


def streaming_top_locations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-location check-in counts kept current from the check-in stream (final state)."""
    return _stream_counts(
        spark, tables_dir, location_counts, ["location_id"],
        "location_id BIGINT, freq BIGINT", "stream-locations",
    )


def streaming_top_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-user check-in counts kept current from the check-in stream (final state)."""
    return _stream_counts(
        spark, tables_dir, user_counts, ["user_id"], "user_id BIGINT, freq BIGINT", "stream-users"
    )


def streaming_top_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-hour-slot counts kept current from the check-in stream (final state)."""
    counts = _stream_counts(
        spark, tables_dir, hour_slot_counts, ["hour_number"],
        "hour_number INT, freq BIGINT", "stream-hours",
    )
    return counts.select(hour_label("hour_number").alias("hour"), "freq")


def hourly_location_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Check-ins per location in one-hour event-time windows, from a stream with late rows."""
    return _stream_counts(
        spark, tables_dir, hourly_window_counts, ["location_id", "window_start"],
        "location_id BIGINT, window_start TIMESTAMP, freq BIGINT", "stream-windows",
    )


# New visits ------------------------------------------------------------------------


def start_distinct_visits(
    checkins: DataFrame, output: str, checkpoint: str, once: bool = True
) -> StreamingQuery:
    """Append each (location_id, user_id) pair once, the first time it is seen."""
    visits = checkins.select("location_id", "user_id").dropDuplicates(["location_id", "user_id"])
    writer = visits.writeStream.outputMode("append").format("parquet").option("path", output)
    return _run(writer, checkpoint, once)


def streaming_distinct_visits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every visit pair emitted once by the streaming de-duplication (final output)."""
    run = scratch_path(spark, "stream-visits")
    stream = _table_stream(spark, tables_dir, "checkins")
    start_distinct_visits(stream, f"{run}/result", f"{run}/checkpoint")
    return spark.read.parquet(f"{run}/result").select("location_id", "user_id")


# Communities kept current --------------------------------------------------------


LARGEST_SCHEMA = "largest_community_size BIGINT"


def _start_communities(
    spark: SparkSession, checkins: DataFrame, friendships: DataFrame, groups: dict[str, str], output: str, state: str, checkpoint: str, once: bool
) -> StreamingQuery:
    friends = cut_lineage(undirected_friendships(friendships))
    schema = ", ".join(f"{name} {kind}" for name, kind in groups.items()) + ", " + LARGEST_SCHEMA
    result = result_table(spark, output, list(groups), "largest_community_size", schema)
    visitors = lambda batch: batch.select(*groups, F.col("user_id").alias("node"))
    write = community_batches(community_state(spark, state, groups), list(groups), visitors, friends, result.add)
    return _run(checkins.writeStream.foreachBatch(write), checkpoint, once)


def start_largest_communities(
    spark: SparkSession,
    checkins: DataFrame,
    friendships: DataFrame,
    output: str,
    state: str,
    checkpoint: str,
    once: bool = True,
) -> StreamingQuery:
    """Keep each location's largest community size current as check-ins arrive.

    Starting it again with the same folders goes on where it stopped.
    """
    return _start_communities(spark, checkins, friendships, {"location_id": "BIGINT"}, output, state, checkpoint, once)


def start_daily_communities(
    spark: SparkSession,
    checkins: DataFrame,
    friendships: DataFrame,
    output: str,
    state: str,
    checkpoint: str,
    once: bool = True,
) -> StreamingQuery:
    """Keep the largest community size of each location and UTC day current; rows may come in any order, however late."""
    day = F.date_from_unix_date(F.floor(F.unix_seconds(parse_instant("checkin_time")) / 86_400).cast("int"))
    groups = {"location_id": "BIGINT", "day": "DATE"}
    return _start_communities(spark, checkins.withColumn("day", day), friendships, groups, output, state, checkpoint, once)


def _stream_communities(spark: SparkSession, tables_dir: str, start: Callable[..., StreamingQuery], keys: dict[str, str], kind: str) -> DataFrame:
    run = scratch_path(spark, kind)
    stream, friendships = _table_stream(spark, tables_dir, "checkins"), read_friendships(spark, tables_dir)
    start(spark, stream, friendships, f"{run}/result", f"{run}/state", f"{run}/checkpoint")
    schema = ", ".join(f"{name} {kind}" for name, kind in keys.items()) + ", " + LARGEST_SCHEMA
    return read_result(spark, f"{run}/result", list(keys), "largest_community_size", schema)


def streaming_largest_communities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Largest community per location, maintained from the check-in stream (final state)."""
    return _stream_communities(spark, tables_dir, start_largest_communities, {"location_id": "BIGINT"}, "stream-communities")


def hourly_community_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Largest community per location among the visitors of each UTC day, maintained from the check-in stream (final state)."""
    return _stream_communities(spark, tables_dir, start_daily_communities, {"location_id": "BIGINT", "day": "DATE"}, "stream-days")


# Raw line ingestion ------------------------------------------------------------------


def _numbered(batch: DataFrame) -> DataFrame:
    """(file_name, line_no, line) rows of a batch of :func:`text_line_stream`, which holds whole files."""
    raw = batch.withColumn("row_id", F.monotonically_increasing_id())
    blocks = F.broadcast(line_blocks(raw, "file_path"))
    line_no = F.col("lines_before") + F.col("row_id") - F.col("first_row_id") + 1
    return raw.join(blocks, ["file_path", "block_start"]).select("file_name", line_no.alias("line_no"), "line")


def start_line_ingest(
    lines: DataFrame, typed: str, quarantine: str, checkpoint: str, once: bool = True
) -> tuple[StreamingQuery, StreamingQuery]:
    """Load streamed (file_name, line_no, line) rows, or those of :func:`text_line_stream`, into a typed table and a quarantine.

    Each table is written by a query of its own, so that a batch that is tried
    again leaves no copies: numbered rows through Spark's exactly-once file
    sink, lines of text files into one folder per batch.
    """

    def good(rows: DataFrame) -> DataFrame:
        return judge_checkin_lines(rows).where(F.size("bad_fields") == 0).select(
            "file_name", "line_no", "user_id", "checkin_time", "latitude", "longitude", "location_id"
        )

    def bad(rows: DataFrame) -> DataFrame:
        judged = judge_checkin_lines(rows).where(F.size("bad_fields") > 0)
        return judged.select("file_name", "line_no", "line", "bad_fields")

    def writer(select: Callable[[DataFrame], DataFrame], output: str):
        if "line_no" in lines.columns:
            return select(lines).writeStream.format("parquet").option("path", output)
        return lines.writeStream.foreachBatch(lambda batch, n: write_once(select(_numbered(batch)), f"{output.rstrip('/')}/batch={n}"))

    good_writer, bad_writer = writer(good, typed), writer(bad, quarantine)
    return _run(good_writer, f"{checkpoint}/typed", once), _run(bad_writer, f"{checkpoint}/quarantine", once)


def read_ingested(spark: SparkSession, typed: str) -> DataFrame:
    """The typed check-in table of an ingest job."""
    return spark.read.schema("file_name STRING, line_no BIGINT, " + CHECKIN_SCHEMA).parquet(typed).drop("batch")


def read_quarantine(spark: SparkSession, quarantine: str) -> DataFrame:
    """The quarantined lines of an ingest job."""
    schema = "file_name STRING, line_no BIGINT, line STRING, bad_fields ARRAY<STRING>"
    return spark.read.schema(schema).parquet(quarantine).drop("batch")


def streaming_checkin_line_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed check-ins loaded from the raw line stream; bad lines go to a quarantine."""
    run = scratch_path(spark, "stream-ingest")
    start_line_ingest(
        _table_stream(spark, tables_dir, "checkin_lines"),
        f"{run}/typed",
        f"{run}/quarantine",
        f"{run}/checkpoint",
    )
    return read_ingested(spark, f"{run}/typed")


# Reference SQL (DuckDB dialect): the final state of the hourly windows.
HOURLY_LOCATION_WINDOWS_SQL = """
SELECT location_id,
       date_trunc('hour', CAST(checkin_time AS TIMESTAMPTZ) AT TIME ZONE 'UTC') AS window_start,
       count(*) AS freq
FROM checkins GROUP BY 1, 2
"""

# The final state of the daily communities; spreads ids as the query for all days does.
DAILY_COMMUNITIES_SQL = """
WITH RECURSIVE
visits AS (SELECT DISTINCT location_id, user_id, CAST(CAST(checkin_time AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS DATE) AS day
           FROM checkins),
links AS (SELECT user_id, friend_id FROM friendships UNION SELECT friend_id, user_id FROM friendships),
met AS MATERIALIZED (
  SELECT a.location_id, a.day, f.user_id, f.friend_id FROM visits a JOIN links f USING (user_id)
  JOIN visits b ON b.location_id = a.location_id AND b.day = a.day AND b.user_id = f.friend_id),
spread(location_id, day, user_id, root) AS (
  SELECT location_id, day, user_id, user_id FROM visits
  UNION
  SELECT e.location_id, e.day, e.friend_id, r.root FROM spread r
  JOIN met e ON e.location_id = r.location_id AND e.day = r.day AND e.user_id = r.user_id WHERE r.root < e.friend_id),
members AS (SELECT location_id, day, user_id, min(root) AS root FROM spread GROUP BY ALL),
sizes AS (SELECT location_id, day, root, count(*) AS n FROM members GROUP BY ALL)
SELECT location_id, day, max(n) AS largest_community_size FROM sizes GROUP BY ALL
"""
