"""Small DataFrames built by the tests from Python rows."""

from __future__ import annotations

import os

CHECKIN_DDL = "user_id BIGINT, checkin_time STRING, latitude DOUBLE, longitude DOUBLE, location_id BIGINT"
FRIEND_DDL = "user_id BIGINT, friend_id BIGINT"


def checkins_df(spark, rows):
    """Check-ins from (user, time, location) or full five-field tuples."""
    full = [r if len(r) == 5 else (r[0], r[1], None, None, r[2]) for r in rows]
    return spark.createDataFrame(full, CHECKIN_DDL)


def friends_df(spark, pairs):
    return spark.createDataFrame(list(pairs), FRIEND_DDL)


def tables_written(spark) -> set[str]:
    """Folders of the intermediate tables written so far in this session."""
    root = spark.sparkContext.getCheckpointDir().removeprefix("file:")
    return {os.path.join(root, name) for name in os.listdir(root) if name.startswith("cut-")}


def rows_in(spark, folders) -> int:
    return sum(spark.read.parquet(folder).count() for folder in folders)
