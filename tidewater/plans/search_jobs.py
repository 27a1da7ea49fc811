"""Daily heavy hitters among search terms of the line stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.encoding import day_of_timestamp
from tidewater.sources.tables import stream_lines
from tidewater.streaming import jobs as stream_jobs


def heavy_hitters(terms: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Per day, the terms holding at least ``min_share`` of the day's searches.

    Counts per (day, term) are combined inside each task before the shuffle,
    so a term making a tenth of all searches costs one partial row per task;
    the per-day totals are a second, tiny aggregate. The counts are exact,
    which is inside any approximation tolerance.
    """
    daily = terms.select(day_of_timestamp(F.col("ts")).alias("day"), "term")
    counts = daily.groupBy("day", "term").agg(F.count(F.lit(1)).alias("n"))
    totals = daily.groupBy("day").agg(F.count(F.lit(1)).alias("total"))
    return (counts.join(totals, "day")
            .filter(F.col("n") >= F.col("total") * min_share)
            .select("day", "term", F.col("n").cast("double").alias("n_approx"),
                    (F.col("n") / F.col("total")).cast("double").alias("share_approx")))


def search_heavy_hitters_approx(spark: SparkSession, base: str) -> DataFrame:
    return heavy_hitters(stream_jobs.search_terms(stream_lines(spark, base, "search")), 0.01)
