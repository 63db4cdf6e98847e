"""Typed Parquet tables: check-ins, friendships and their raw line exports."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CHECKIN_SCHEMA = (
    "user_id BIGINT, checkin_time STRING, latitude DOUBLE, longitude DOUBLE, location_id BIGINT"
)
FRIENDSHIP_SCHEMA = "user_id BIGINT, friend_id BIGINT"
LINE_SCHEMA = "file_name STRING, line_no BIGINT, line STRING"


def table_path(tables_dir: str, name: str) -> str:
    """Path of the Parquet table ``name`` inside a folder of tables."""
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def read_checkins(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The typed check-in log, one row per check-in, repeats kept."""
    df = read_table(spark, tables_dir, "checkins")
    return df.select(
        F.col("user_id").cast("long"),
        F.col("checkin_time"),
        F.col("latitude").cast("double"),
        F.col("longitude").cast("double"),
        F.col("location_id").cast("long"),
    )


def read_friendships(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Friendship rows as listed: one row per listed direction, repeats kept."""
    df = read_table(spark, tables_dir, "friendships")
    return df.select(F.col("user_id").cast("long"), F.col("friend_id").cast("long"))


def read_checkin_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw check-in export, one row per text line."""
    return read_table(spark, tables_dir, "checkin_lines").select("file_name", "line_no", "line")


def read_friendship_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw friendship export, one row per text line."""
    return read_table(spark, tables_dir, "friendship_lines").select("file_name", "line_no", "line")


def read_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shared event log, used to build stand-in check-ins and friendships."""
    return read_table(spark, tables_dir, "events")


def save_bucketed(df: DataFrame, name: str, column: str, buckets: int) -> DataFrame:
    """Save a frame as a table of the session's catalog, dealt and sorted by ``column``, and read it back.

    Joins and aggregates on the column then start without a shuffle. Two tables
    meet without one if they have the same number of buckets. Worth it for tables
    that many queries read: check-ins by user for friends, by location for
    visitors. An existing table is an error.
    """
    df.write.bucketBy(buckets, column).sortBy(column).saveAsTable(name)
    return df.sparkSession.table(name)
