"""Headerless tab-separated text: check-in logs and friendship lists.

The readers are lazy and fail only on the fields a query reads: a line whose
location is not an integer fails the location ranking and the community jobs,
but not the user or hour rankings. Catalyst prunes the checks of unread fields.

Reading a folder of exported files with their line numbers is done without a
global sort: each file block is read in order by one task, so a row's position
inside its block plus the line count of the earlier blocks of the same file is
its line number.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from checkin_analytics.functions import field, parse_double, require_long


def line_blocks(raw: DataFrame, file_col: str = "file_name") -> DataFrame:
    """Per file block of (block_start, row_id) rows: its first row id and the file's lines before it."""
    # At most a few rows per file.
    blocks = raw.groupBy(file_col, "block_start").agg(
        F.min("row_id").alias("first_row_id"), F.count(F.lit(1)).alias("lines")
    )
    earlier = Window.partitionBy(file_col).orderBy("block_start").rowsBetween(
        Window.unboundedPreceding, -1
    )
    return blocks.withColumn(
        "lines_before", F.coalesce(F.sum("lines").over(earlier), F.lit(0))
    ).drop("lines")


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of every text file under ``path``: (file_name, line_no, line).

    ``line_no`` is 1-based within each file. Works on folders, globs and
    compressed files, and on files split into several blocks.
    """
    raw = (
        spark.read.option("recursiveFileLookup", "true")
        .text(path)
        .select(
            F.col("value").alias("line"),
            F.col("_metadata.file_path").alias("file_name"),
            F.col("_metadata.file_block_start").alias("block_start"),
            F.monotonically_increasing_id().alias("row_id"),
        )
    )
    return raw.join(line_blocks(raw), ["file_name", "block_start"]).select(
        "file_name",
        (F.col("lines_before") + F.col("row_id") - F.col("first_row_id") + 1).alias("line_no"),
        "line",
    )


def checkins_from_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Typed check-ins from text lines; an unreadable id fails the query that reads it.

    Coordinates are parsed leniently (null when not a number) because no job
    reads them. The time text is kept verbatim.
    """
    line = F.col(line_col)
    return lines.select(
        require_long(field(line, 1), "check-in user field").alias("user_id"),
        field(line, 2).alias("checkin_time"),
        parse_double(field(line, 3)).alias("latitude"),
        parse_double(field(line, 4)).alias("longitude"),
        require_long(field(line, 5), "check-in location field").alias("location_id"),
    )


def friendships_from_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Typed friendship rows from text lines, direction as listed."""
    line = F.col(line_col)
    return lines.select(
        require_long(field(line, 1), "friendship user field").alias("user_id"),
        require_long(field(line, 2), "friendship friend field").alias("friend_id"),
    )


def read_checkin_text(spark: SparkSession, path: str) -> DataFrame:
    """Read headerless tab-separated check-in text into the typed check-in schema."""
    return checkins_from_lines(spark.read.text(path), "value")


def read_friendship_text(spark: SparkSession, path: str) -> DataFrame:
    """Read headerless tab-separated friendship text, keeping each row's direction."""
    return friendships_from_lines(spark.read.text(path), "value")
