"""Parsing and validation of raw export lines, keyed by (file_name, line_no).

Parsing never fails: an unusable field becomes null. Validation lists the
lines that would fail a job, with the fields that make them fail, so that a
loader can quarantine them instead of stopping the whole run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from checkin_analytics.functions import field, hour_of_text, parse_double, parse_long

CHECKIN_FIELDS = ("user_id", "checkin_time", "location_id")
FRIENDSHIP_FIELDS = ("user_id", "friend_id")


def parse_checkin_lines(lines: DataFrame) -> DataFrame:
    """Typed check-in fields by position, one row per line, nulls for unusable fields."""
    return _parse_keep_line(lines).drop("line")


def _bad_fields(checks: list[tuple[str, F.Column]]) -> F.Column:
    return F.array_compact(F.array(*[F.when(bad, F.lit(name)) for name, bad in checks]))


def judge_checkin_lines(lines: DataFrame) -> DataFrame:
    """Parsed check-in lines plus ``line`` and ``bad_fields`` (empty when usable)."""
    parsed = _parse_keep_line(lines)
    bad = _bad_fields(
        [
            ("user_id", F.col("user_id").isNull()),
            ("checkin_time", F.col("hour").isNull()),
            ("location_id", F.col("location_id").isNull()),
        ]
    )
    return parsed.withColumn("bad_fields", bad)


def _parse_keep_line(lines: DataFrame) -> DataFrame:
    line = F.col("line")
    time_text = field(line, 2)
    return lines.select(
        "file_name",
        "line_no",
        "line",
        parse_long(field(line, 1)).alias("user_id"),
        time_text.alias("checkin_time"),
        parse_double(field(line, 3)).alias("latitude"),
        parse_double(field(line, 4)).alias("longitude"),
        parse_long(field(line, 5)).alias("location_id"),
        hour_of_text(time_text).alias("hour"),
    )


def checkin_line_rejects(lines: DataFrame) -> DataFrame:
    """Lines that would fail a check-in job, with the unusable fields named."""
    judged = judge_checkin_lines(lines)
    return judged.where(F.size("bad_fields") > 0).select(
        "file_name", "line_no", "line", "bad_fields"
    )


def good_checkin_lines(lines: DataFrame) -> DataFrame:
    """Typed check-ins of the usable lines, keyed by (file_name, line_no)."""
    judged = judge_checkin_lines(lines)
    return judged.where(F.size("bad_fields") == 0).select(
        "file_name", "line_no", "user_id", "checkin_time", "latitude", "longitude", "location_id"
    )


def parse_friendship_lines(lines: DataFrame) -> DataFrame:
    """Typed (user_id, friend_id) by position, direction kept, nulls for unusable fields."""
    line = F.col("line")
    return lines.select(
        "file_name",
        "line_no",
        parse_long(field(line, 1)).alias("user_id"),
        parse_long(field(line, 2)).alias("friend_id"),
    )


def judge_friendship_lines(lines: DataFrame) -> DataFrame:
    line = F.col("line")
    parsed = lines.select(
        "file_name",
        "line_no",
        "line",
        parse_long(field(line, 1)).alias("user_id"),
        parse_long(field(line, 2)).alias("friend_id"),
    )
    bad = _bad_fields(
        [
            ("user_id", F.col("user_id").isNull()),
            ("friend_id", F.col("friend_id").isNull()),
        ]
    )
    return parsed.withColumn("bad_fields", bad)


def friendship_line_rejects(lines: DataFrame) -> DataFrame:
    """Lines that would fail the community job, with the unusable fields named."""
    judged = judge_friendship_lines(lines)
    return judged.where(F.size("bad_fields") > 0).select(
        "file_name", "line_no", "line", "bad_fields"
    )


# Reference SQL (DuckDB dialect). Fields split at every tab; an integer allows
# surrounding ASCII white space, a sign and ASCII digits that fit 64 bits.
_FIELD_SQL = "string_split(line, chr(9))[{i}]"
_INT_SQL = (
    "TRY_CAST(regexp_extract({f}, '^[\\x00-\\x20]*([+-]?[0-9]+)[\\x00-\\x20]*$', 1) AS BIGINT)"
)
_DOUBLE_SQL = (
    "TRY_CAST(regexp_extract({f}, "
    "'^[\\x00-\\x20]*([+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?)[\\x00-\\x20]*$', 1) "
    "AS DOUBLE)"
)
_HOUR_OF_SQL = (
    "CASE WHEN regexp_matches(substr({t}, 12, 2), '^[0-9]{{2}}$') "
    "THEN CAST(substr({t}, 12, 2) AS INTEGER) END"
)

PARSE_CHECKIN_LINES_SQL = f"""
SELECT file_name, line_no,
       {_INT_SQL.format(f=_FIELD_SQL.format(i=1))} AS user_id,
       {_FIELD_SQL.format(i=2)} AS checkin_time,
       {_DOUBLE_SQL.format(f=_FIELD_SQL.format(i=3))} AS latitude,
       {_DOUBLE_SQL.format(f=_FIELD_SQL.format(i=4))} AS longitude,
       {_INT_SQL.format(f=_FIELD_SQL.format(i=5))} AS location_id,
       {_HOUR_OF_SQL.format(t=_FIELD_SQL.format(i=2))} AS hour
FROM checkin_lines
"""

CHECKIN_LINE_REJECTS_SQL = f"""
SELECT file_name, line_no, line, bad_fields FROM (
  SELECT c.file_name, c.line_no, c.line,
         list_filter([CASE WHEN p.user_id IS NULL THEN 'user_id' END,
                      CASE WHEN p.hour IS NULL THEN 'checkin_time' END,
                      CASE WHEN p.location_id IS NULL THEN 'location_id' END],
                     lambda x: x IS NOT NULL) AS bad_fields
  FROM checkin_lines c JOIN ({PARSE_CHECKIN_LINES_SQL}) p USING (file_name, line_no))
WHERE len(bad_fields) > 0
"""

PARSE_FRIENDSHIP_LINES_SQL = f"""
SELECT file_name, line_no,
       {_INT_SQL.format(f=_FIELD_SQL.format(i=1))} AS user_id,
       {_INT_SQL.format(f=_FIELD_SQL.format(i=2))} AS friend_id
FROM friendship_lines
"""

FRIENDSHIP_LINE_REJECTS_SQL = f"""
SELECT file_name, line_no, line, bad_fields FROM (
  SELECT c.file_name, c.line_no, c.line,
         list_filter([CASE WHEN p.user_id IS NULL THEN 'user_id' END,
                      CASE WHEN p.friend_id IS NULL THEN 'friend_id' END],
                     lambda x: x IS NOT NULL) AS bad_fields
  FROM friendship_lines c JOIN ({PARSE_FRIENDSHIP_LINES_SQL}) p USING (file_name, line_no))
WHERE len(bad_fields) > 0
"""

GOOD_CHECKIN_LINES_SQL = f"""
SELECT file_name, line_no, user_id, checkin_time, latitude, longitude, location_id
FROM ({PARSE_CHECKIN_LINES_SQL})
WHERE user_id IS NOT NULL AND hour IS NOT NULL AND location_id IS NOT NULL
"""
