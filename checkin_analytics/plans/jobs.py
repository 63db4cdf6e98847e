"""Batch jobs from raw tab-separated text to titled text reports.

Each job reads headerless tab-separated input (a file, folder or glob),
fields by position, computes its ranking and writes the titled report as
UTF-8 text part files to an output folder; the files in name order form the
report. A line whose field the job reads is not an integer (or, for the hour
ranking, has no two-digit hour) fails the run. Existing output is replaced
only when ``overwrite`` is set.

Run from the command line with ``spark-submit``::

    spark-submit -m checkin_analytics.plans.jobs locations CHECKINS OUT
    spark-submit -m checkin_analytics.plans.jobs communities CHECKINS FRIENDSHIPS OUT
    spark-submit -m checkin_analytics.plans.jobs export CHECKINS FRIENDSHIPS OUT

``export`` writes all four reports and sets unusable lines aside instead.

Add ``--overwrite`` to replace an existing report, and ``--checkpoint-dir``
when the cluster sets no ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from checkin_analytics.operators import communities, rankings, reach
from checkin_analytics.functions import hour_label
from checkin_analytics.runtime import cut_lineage
from checkin_analytics.sources import reports
from checkin_analytics.sources import lines as raw_lines
from checkin_analytics.sources.text import read_checkin_text, read_friendship_text, read_text_lines


def _write(lines: DataFrame, output_dir: str, overwrite: bool) -> DataFrame:
    reports.write_report(lines, output_dir, overwrite=overwrite)
    return lines


def run_top_locations(spark: SparkSession, checkins_path: str, output_dir: str, overwrite: bool = False) -> DataFrame:
    """Location ranking report from check-in text; returns the ranking."""
    ranking = rankings.top_locations(read_checkin_text(spark, checkins_path))
    _write(reports.location_report(ranking), output_dir, overwrite)
    return ranking


def run_top_users(spark: SparkSession, checkins_path: str, output_dir: str, overwrite: bool = False) -> DataFrame:
    """User ranking report from check-in text; returns the ranking."""
    ranking = rankings.top_users(read_checkin_text(spark, checkins_path))
    _write(reports.user_report(ranking), output_dir, overwrite)
    return ranking


def run_top_hours(spark: SparkSession, checkins_path: str, output_dir: str, overwrite: bool = False) -> DataFrame:
    """Hour ranking report from check-in text; returns the ranking."""
    checkins = read_checkin_text(spark, checkins_path)
    _write(reports.hour_report(rankings.hour_counts(checkins)), output_dir, overwrite)
    return rankings.top_hours(checkins)


def run_largest_communities(
    spark: SparkSession,
    checkins_path: str,
    friendships_path: str,
    output_dir: str,
    overwrite: bool = False,
    directed: bool = False,
) -> DataFrame:
    """Community ranking report from check-in and friendship text; returns the ranking.

    With ``directed`` the friendship rows are followed only as listed (the
    reach ranking) under the same title and header.
    """
    checkins = read_checkin_text(spark, checkins_path)
    friendships = read_friendship_text(spark, friendships_path)
    if directed:
        ranking = reach.largest_reach(checkins, friendships)
    else:
        ranking = communities.largest_communities(checkins, friendships)
    _write(reports.community_report(ranking), output_dir, overwrite)
    return ranking


def run_load_checkin_text(
    spark: SparkSession,
    input_dir: str,
    typed_path: str,
    quarantine_path: str | None = None,
    overwrite: bool = False,
) -> None:
    """Parse every check-in text file under ``input_dir`` into a typed Parquet table.

    With ``quarantine_path`` only usable lines go to the typed table and the
    others, with their unusable fields, to the quarantine; otherwise every
    line is kept with nulls for unusable fields.
    """
    mode = "overwrite" if overwrite else "errorifexists"
    text = read_text_lines(spark, input_dir)
    if quarantine_path is None:
        raw_lines.parse_checkin_lines(text).write.mode(mode).parquet(typed_path)
        return
    judged = cut_lineage(raw_lines.judge_checkin_lines(text))
    judged.where("size(bad_fields) = 0").select(
        "file_name", "line_no", "user_id", "checkin_time", "latitude", "longitude", "location_id"
    ).write.mode(mode).parquet(typed_path)
    judged.where("size(bad_fields) > 0").select(
        "file_name", "line_no", "line", "bad_fields"
    ).write.mode(mode).parquet(quarantine_path)


def run_load_friendship_text(
    spark: SparkSession,
    input_dir: str,
    typed_path: str,
    quarantine_path: str | None = None,
    overwrite: bool = False,
) -> None:
    """Parse every friendship text file under ``input_dir`` into typed pairs, direction kept."""
    mode = "overwrite" if overwrite else "errorifexists"
    text = read_text_lines(spark, input_dir)
    if quarantine_path is None:
        raw_lines.parse_friendship_lines(text).write.mode(mode).parquet(typed_path)
        return
    judged = cut_lineage(raw_lines.judge_friendship_lines(text))
    judged.where("size(bad_fields) = 0").select(
        "file_name", "line_no", "user_id", "friend_id"
    ).write.mode(mode).parquet(typed_path)
    judged.where("size(bad_fields) > 0").select(
        "file_name", "line_no", "line", "bad_fields"
    ).write.mode(mode).parquet(quarantine_path)


def _good_lines(judged: DataFrame, columns: list[str], output_dir: str, name: str, mode: str) -> DataFrame:
    """Write the usable lines as a typed table and the others to a quarantine; returns the typed table."""
    judged = cut_lineage(judged)
    judged.where("size(bad_fields) > 0").select("file_name", "line_no", "line", "bad_fields").write.mode(mode).parquet(f"{output_dir}/rejected_{name}")
    good = judged.where("size(bad_fields) = 0").select("file_name", "line_no", *columns)
    good.write.mode(mode).parquet(f"{output_dir}/{name}")
    return judged.sparkSession.read.schema(good.schema).parquet(f"{output_dir}/{name}")


def run_export(checkin_lines: DataFrame, friendship_lines: DataFrame, output_dir: str, overwrite: bool = False) -> DataFrame:
    """All four rankings from the lines of both exports, without the lines that a job could not use.

    The lines come as (file_name, line_no, line). ``output_dir`` gets the typed tables
    ``checkins`` and ``friendships``, the quarantines ``rejected_checkins`` and
    ``rejected_friendships``, and a titled text report for each ranking. Returns
    (report, position, key, measure), one row for each line of the reports.
    """
    mode = "overwrite" if overwrite else "errorifexists"
    checkins = _good_lines(
        raw_lines.judge_checkin_lines(checkin_lines),
        ["user_id", "checkin_time", "latitude", "longitude", "location_id"], output_dir, "checkins", mode,
    )
    friendships = _good_lines(
        raw_lines.judge_friendship_lines(friendship_lines), ["user_id", "friend_id"], output_dir, "friendships", mode
    )
    hours = rankings.hour_counts(checkins).withColumn("hour", hour_label("hour_number"))
    ranked = [
        ("location", rankings.frequency(checkins, "location_id"), "location_id", "location_id", "freq", reports.LOCATION_TITLE, reports.LOCATION_HEADER),
        ("user", rankings.frequency(checkins, "user_id"), "user_id", "user_id", "freq", reports.USER_TITLE, reports.USER_HEADER),
        ("hour", hours, "hour_number", "hour", "freq", reports.HOUR_TITLE, reports.HOUR_HEADER),
        ("community", communities.largest_communities(checkins, friendships), "location_id", "location_id", "largest_community_size",
         reports.COMMUNITY_TITLE, reports.COMMUNITY_HEADER),
    ]
    rows = None
    for report, ranking, ties, key, measure, title, header in ranked:
        numbered = reports.number_rows(ranking, [F.desc(measure), F.asc(ties)])
        reports.write_report(reports.titled_lines(numbered, key, measure, title, header), f"{output_dir}/{report}_report", overwrite)
        listed = numbered.select(
            F.lit(report).alias("report"), F.col("line_no").alias("position"), F.col(key).cast("string").alias("key"), F.col(measure).alias("measure")
        )
        rows = listed if rows is None else rows.unionByName(listed)
    return rows


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description="Check-in ranking jobs: text in, titled report out.")
    parser.add_argument("job", choices=["locations", "users", "hours", "communities", "reach", "export"])
    parser.add_argument("paths", nargs="+", help="input path(s) then the output folder")
    parser.add_argument("--overwrite", action="store_true", help="replace existing output")
    parser.add_argument(
        "--checkpoint-dir",
        help="shared folder for intermediate tables, used when spark.checkpoint.dir is not set",
    )
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"checkin-{args.job}").getOrCreate()
    if args.checkpoint_dir and not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(args.checkpoint_dir)
    if args.job in ("communities", "reach", "export"):
        if len(args.paths) != 3:
            parser.error(f"{args.job} takes CHECKINS FRIENDSHIPS OUTPUT")
        checkins_path, friendships_path, output_dir = args.paths
        if args.job == "export":
            run_export(read_text_lines(spark, checkins_path), read_text_lines(spark, friendships_path), output_dir, args.overwrite)
            return
        run_largest_communities(
            spark, checkins_path, friendships_path, output_dir, args.overwrite,
            directed=args.job == "reach",
        )
        return
    if len(args.paths) != 2:
        parser.error(f"{args.job} takes CHECKINS OUTPUT")
    runner = {"locations": run_top_locations, "users": run_top_users, "hours": run_top_hours}[args.job]
    runner(spark, args.paths[0], args.paths[1], args.overwrite)


if __name__ == "__main__":
    main()
