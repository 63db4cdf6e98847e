"""Titled text reports: a title line, a header line, then one line per ranked row.

A report is produced as a distributed DataFrame (line_no, line) and written as
UTF-8 text part files whose names, in order, give the lines in order. No row
passes through the driver: line numbers come from a range-partitioned sort,
materialized once, plus per-partition offsets (one row per partition).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from checkin_analytics.functions import hour_label, report_line
from checkin_analytics.runtime import cut_lineage_keep_partitions

# Titles and column headers of the four reports, as the original jobs print them.
LOCATION_TITLE = "Lists the top checked-in locations"
LOCATION_HEADER = "location_id, freq"
USER_TITLE = "Lists the top checked-in users"
USER_HEADER = "user_id, freq"
HOUR_TITLE = "Lists the most popular time for check-ins"
HOUR_HEADER = "hour, freq"
COMMUNITY_TITLE = 'Lists the locations with the largest "check-in community"'
COMMUNITY_HEADER = "location_id, largest_community_size"


def number_rows(df: DataFrame, order: Sequence[Column], first: int = 1) -> DataFrame:
    """Add a consecutive ``line_no`` (starting at ``first``) in the given total order.

    The sort is range-partitioned and materialized in the checkpoint folder so
    that partition contents are fixed; each row's number is its partition's
    offset plus its position inside the partition.
    """
    ordered = cut_lineage_keep_partitions(df.orderBy(*order))
    tagged = ordered.select(
        "*",
        F.spark_partition_id().alias("_part"),
        F.monotonically_increasing_id().alias("_row_id"),
    )
    per_part = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_part.select(
        "_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset")
    )
    position = F.col("_row_id") - F.shiftleft(F.col("_part").cast("long"), 33)
    return (
        tagged.join(F.broadcast(offsets), "_part")
        .withColumn("line_no", F.col("_offset") + position + F.lit(first))
        .drop("_part", "_row_id", "_offset")
    )


def report_lines(
    ranking: DataFrame,
    key: str,
    measure: str,
    title: str,
    header: str,
    order: Sequence[Column] | None = None,
) -> DataFrame:
    """The report of ``ranking`` as rows (line_no, line).

    ``order`` defaults to ``measure`` descending then ``key`` ascending.
    """
    order = list(order) if order is not None else [F.desc(measure), F.asc(key)]
    return titled_lines(number_rows(ranking, order), key, measure, title, header)


def titled_lines(numbered: DataFrame, key: str, measure: str, title: str, header: str) -> DataFrame:
    """Report lines (line_no, line) of a ranking whose rows are numbered from 1 in ``line_no``."""
    body = numbered.select(
        (F.col("line_no") + 2).alias("line_no"), report_line(F.col(key), F.col(measure)).alias("line")
    )
    heading = numbered.sparkSession.createDataFrame([(1, title), (2, header)], "line_no BIGINT, line STRING")
    return heading.unionByName(body)


def write_report(lines: DataFrame, path: str, overwrite: bool = False) -> None:
    """Write report lines as UTF-8 text part files; name order is line order.

    Existing output is replaced only when ``overwrite`` is true.
    """
    (
        lines.repartitionByRange(F.col("line_no"))
        .sortWithinPartitions("line_no")
        .select("line")
        .write.mode("overwrite" if overwrite else "errorifexists")
        .text(path)
    )


def location_report(ranking: DataFrame) -> DataFrame:
    """Report lines of a (location_id, freq) ranking."""
    return report_lines(ranking, "location_id", "freq", LOCATION_TITLE, LOCATION_HEADER)


def user_report(ranking: DataFrame) -> DataFrame:
    """Report lines of a (user_id, freq) ranking."""
    return report_lines(ranking, "user_id", "freq", USER_TITLE, USER_HEADER)


def hour_report(hour_counts: DataFrame) -> DataFrame:
    """Report lines of (hour_number, freq) counts: slot labels, ties by hour number."""
    labelled = hour_counts.select("hour_number", hour_label("hour_number").alias("hour"), "freq")
    return report_lines(
        labelled, "hour", "freq", HOUR_TITLE, HOUR_HEADER,
        order=[F.desc("freq"), F.asc("hour_number")],
    )


def community_report(ranking: DataFrame) -> DataFrame:
    """Report lines of a (location_id, largest_community_size) ranking."""
    return report_lines(
        ranking, "location_id", "largest_community_size", COMMUNITY_TITLE, COMMUNITY_HEADER
    )


# Reference SQL (DuckDB dialect) for the report lines of the three counting
# rankings; the community reports use the same shape over their rankings.
def _report_sql(title: str, header: str, ranking_sql: str, key_sql: str, order_sql: str) -> str:
    quoted_title = title.replace("'", "''")
    return f"""
SELECT 1 AS line_no, '{quoted_title}' AS line
UNION ALL SELECT 2, '{header}'
UNION ALL SELECT 2 + row_number() OVER (ORDER BY {order_sql}), {key_sql} || ', ' || freq
FROM ({ranking_sql})
"""


LOCATION_REPORT_TEXT_SQL = _report_sql(
    LOCATION_TITLE, LOCATION_HEADER,
    "SELECT location_id, count(*) AS freq FROM checkins GROUP BY 1",
    "location_id", "freq DESC, location_id",
)

USER_REPORT_TEXT_SQL = _report_sql(
    USER_TITLE, USER_HEADER,
    "SELECT user_id, count(*) AS freq FROM checkins GROUP BY 1",
    "user_id", "freq DESC, user_id",
)

HOUR_REPORT_TEXT_SQL = _report_sql(
    HOUR_TITLE, HOUR_HEADER,
    "SELECT CAST(substr(checkin_time, 12, 2) AS INTEGER) AS h, count(*) AS freq FROM checkins GROUP BY 1",
    "printf('[%02d:00, %02d:00)', h, h + 1)", "freq DESC, h",
)
