"""Approximate answers in bounded memory, for check-in logs too large to count exactly.

All are built-in mergeable sketches: each task summarizes its rows,
summaries are merged after the shuffle, and memory does not grow with the
number of rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from checkin_analytics.operators.rankings import frequency, top_locations_by_visitors
from checkin_analytics.runtime import cut_lineage

# Frequent-items sketch size: the count error is at most about 3.5 / 16384 of
# all rows (the sketch rounds 10,000 up to a power of two).
TOP_K_ITEMS_TRACKED = 10000
# log2 of the HyperLogLog sketch size (DataSketches HLL): relative standard
# error about 0.4%; small visitor sets are counted exactly (list/set modes).
DISTINCT_LG_K = 16
# Rank accuracy of the quantile sketch: error at most 1 / ACCURACY of the users.
QUANTILE_ACCURACY = 10000
QUANTILES = (0.5, 0.9, 0.99, 0.999)
# log2 of the number of visitors that a theta sketch keeps. With u visitors at either
# of two places and s at both, the standard error of s is at most sqrt(u * s / 4096).
SHARED_LG_K = 12


def approx_top_locations(checkins: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most checked-in locations with estimated counts, in one pass."""
    sketch = checkins.agg(
        F.expr(f"approx_top_k(location_id, {int(k)}, {TOP_K_ITEMS_TRACKED})").alias("top")
    )
    items = sketch.select(F.explode("top").alias("t")).select(
        F.col("t.item").cast("long").alias("location_id"),
        F.col("t.count").cast("long").alias("freq_estimate"),
    )
    order = Window.orderBy(F.desc("freq_estimate"), F.asc("location_id"))
    return items.withColumn("rank", F.row_number().over(order))


def approx_visitors_per_location(checkins: DataFrame) -> DataFrame:
    """Estimated distinct visitors of every location (HyperLogLog sketch per location).

    The per-location sketches are built in a partial aggregate, so a location
    holding a large share of all check-ins is merged from per-task sketches.
    """
    sketches = checkins.groupBy("location_id").agg(
        F.hll_sketch_agg("user_id", DISTINCT_LG_K).alias("sketch")
    )
    return sketches.select(
        "location_id",
        F.greatest(F.hll_sketch_estimate("sketch").cast("double"), F.lit(1.0)).alias(
            "visitors_estimate"
        ),
    )


def approx_checkins_per_user_quantiles(checkins: DataFrame) -> DataFrame:
    """Estimated quantiles of check-ins per user, showing the skew of activity."""
    per_user = frequency(checkins.select("user_id"), "user_id")
    probabilities = F.array(*[F.lit(q) for q in QUANTILES])
    estimate = per_user.agg(
        F.percentile_approx("freq", probabilities, QUANTILE_ACCURACY).alias("values")
    )
    return estimate.select(
        F.explode(F.arrays_zip(probabilities.alias("quantile"), F.col("values").alias("value"))).alias("q")
    ).select(
        F.col("q.quantile").cast("double").alias("quantile"),
        F.col("q.value").cast("long").alias("checkins_at_quantile"),
    )


def visitor_summaries(checkins: DataFrame) -> DataFrame:
    """(location_id, visitors): a theta sketch of bounded size of every location's visitors, to be stored."""
    return checkins.groupBy("location_id").agg(F.theta_sketch_agg("user_id", SHARED_LG_K).alias("visitors"))


def add_to_summaries(summaries: DataFrame, checkins: DataFrame) -> DataFrame:
    """Stored summaries brought up to date with new check-ins; old check-ins are not read again."""
    both = summaries.unionByName(visitor_summaries(checkins))
    return both.groupBy("location_id").agg(F.theta_union_agg("visitors", SHARED_LG_K).alias("visitors"))


def shared_visitors(summaries: DataFrame, locations: DataFrame) -> DataFrame:
    """(location_id, other_location_id, shared_estimate) for every pair of the given few locations, from summaries alone."""
    chosen = cut_lineage(summaries.join(locations.select("location_id"), "location_id", "left_semi"))
    other = chosen.withColumnsRenamed({"location_id": "other_location_id", "visitors": "others"})
    shared = F.theta_sketch_estimate(F.theta_intersection("visitors", "others")).cast("double")
    return chosen.join(other, F.col("location_id") < F.col("other_location_id")).select(
        "location_id", "other_location_id", shared.alias("shared_estimate")
    )


def approx_shared_visitors(checkins: DataFrame, k: int = 100) -> DataFrame:
    """Estimated common visitors of every two of the ``k`` locations with the most visitors."""
    summaries = cut_lineage(visitor_summaries(checkins))
    return shared_visitors(summaries, top_locations_by_visitors(checkins).limit(k))
