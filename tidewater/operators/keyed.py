"""Keyed collections: combine, fold, group, cogroup, flatten and grids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def combine_by_key(df: DataFrame, key: str, value: str) -> DataFrame:
    """``key, total, n``: sum and count per key in one aggregate (partial sums
    are combined inside each task before the shuffle)."""
    return df.groupBy(key).agg(F.coalesce(F.sum(value), F.lit(0)).cast("long").alias("total"),
                               F.count(F.lit(1)).cast("long").alias("n"))


def group_values(df: DataFrame, key: str, value: str, name: str = "values") -> DataFrame:
    """All non-null values of each key, sorted (empty array when none)."""
    return df.filter(F.col(key).isNotNull()).groupBy(key).agg(F.sort_array(F.collect_list(value)).alias(name))



def cogroup(left: DataFrame, right: DataFrame, key: str, lv: str, rv: str) -> DataFrame:
    """Per key on either side, both sides' values as sorted arrays (empty, never null).

    One tagged union and one ``groupBy`` — a single shuffle for both sides.
    """
    l = left.select(F.col(key).alias("_k"), F.col(lv).cast("string").alias("_l"), F.lit(None).cast(right.schema[rv].dataType).alias("_r"))
    r = right.select(F.col(key).alias("_k"), F.lit(None).cast("string").alias("_l"), F.col(rv).alias("_r"))
    return (l.unionByName(r).groupBy("_k")
            .agg(F.sort_array(F.collect_list("_l")).alias("left"), F.sort_array(F.collect_list("_r")).alias("right"))
            .withColumnRenamed("_k", key))


def flat_map_values(df: DataFrame, keys, array_col: str, name: str, pos: str = "pos") -> DataFrame:
    """One row per non-null array element with its 0-based position; the key columns repeat."""
    out = df.select(*keys, F.posexplode(array_col).alias(pos, name))
    return out.filter(F.col(name).isNotNull()).withColumn(pos, F.col(pos).cast("int"))
