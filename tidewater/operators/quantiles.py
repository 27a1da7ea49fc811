"""Exact medians of groups of any size."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

STEPS = 64  # ranges of values for each doubling


def join_keys(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Join on equal ``keys``, where null equals null; the keys stay once."""
    renamed = right.withColumnsRenamed({k: f"_{k}_right" for k in keys})
    return left.join(renamed, reduce(and_, [F.col(k).eqNullSafe(F.col(f"_{k}_right")) for k in keys]), how).drop(*[f"_{k}_right" for k in keys])


def exact_median(rows: DataFrame, keys: list[str], value: str, name: str = "median") -> DataFrame:
    """``keys`` and the median of ``value`` as a double; the mean of the middle two where their number is even.

    Nulls don't count, and a group without other values gives no row. Equal values are counted before the shuffle. Values are
    then cut into ranges that grow with their size, and only the range that holds the middle is put in order, so that a large
    group does not meet in one task.
    """
    size = F.log2(F.abs(F.col("_value").cast("double")) + 1)
    counts = (rows.filter(F.col(value).isNotNull()).groupBy(*keys, F.col(value).alias("_value")).agg(F.count(F.lit(1)).alias("_n"))
              .withColumn("_range", F.floor(F.signum(F.col("_value").cast("double")) * size * STEPS)))
    group = Window.partitionBy(*keys)
    upto = group.orderBy("_range").rowsBetween(Window.unboundedPreceding, 0)
    ranges = (counts.groupBy(*keys, "_range").agg(F.sum("_n").alias("_m"))
              .withColumn("_before", F.sum("_m").over(upto) - F.col("_m")).withColumn("_all", F.sum("_m").over(group))
              .withColumn("_low", F.expr("(_all - 1) div 2")).withColumn("_high", F.expr("_all div 2"))
              .filter("_before <= _high and _before + _m > _low").drop("_m"))
    within = Window.partitionBy(*keys, "_range").orderBy("_value").rowsBetween(Window.unboundedPreceding, 0)
    middle = join_keys(counts, ranges, [*keys, "_range"])
    placed = middle.withColumn("_end", F.col("_before") + F.sum("_n").over(within)).withColumn("_start", F.col("_end") - F.col("_n"))

    def at(rank: str) -> Column:
        return F.max(F.when((F.col("_start") <= F.col(rank)) & (F.col("_end") > F.col(rank)), F.col("_value")))

    return placed.groupBy(*keys).agg(((at("_low") + at("_high")).cast("double") / 2).alias(name))
