"""Data-quality checks on the check-in log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CHECKIN_COLUMNS = ["user_id", "checkin_time", "latitude", "longitude", "location_id"]


def duplicate_checkins(checkins: DataFrame) -> DataFrame:
    """Check-in rows delivered more than once, with their number of copies.

    Rows are copies when all five columns are equal; a null coordinate equals
    only a null. The rankings still count every copy.
    """
    copies = checkins.groupBy(*CHECKIN_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    return copies.where(F.col("copies") >= 2)


# Reference SQL (DuckDB dialect); GROUP BY treats nulls as equal.
DUPLICATE_CHECKINS_SQL = """
SELECT user_id, checkin_time, latitude, longitude, location_id, count(*) AS copies
FROM checkins GROUP BY ALL HAVING count(*) >= 2
"""
