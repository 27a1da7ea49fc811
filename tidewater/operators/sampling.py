"""Repeatable sampling and splitting keyed by a hash of each row's key.

``u`` = first 8 hex digits of md5(seed:key) / 2^32 is uniform per key and
independent of partitioning, so results repeat across runs and layouts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.functions.encoding import poisson_quantile, unit_hash


def sample_fraction(df: DataFrame, key: str, fraction: float, seed) -> DataFrame:
    """Bernoulli sample without replacement: rows with ``u < fraction``."""
    return df.filter(unit_hash(seed, F.col(key)) < fraction)


def sample_with_replacement(df: DataFrame, key: str, fraction: float, seed, name: str = "copy") -> DataFrame:
    """Each row repeated a Poisson(``fraction``) number of times (inverse CDF at ``u``)."""
    k = poisson_quantile(unit_hash(seed, F.col(key)), fraction)
    return df.select("*", F.explode(F.when(k >= 1, F.sequence(F.lit(1), k))).alias(name))


def sample_exact(df: DataFrame, key: str, n: int, seed, tie=()) -> DataFrame:
    """Exactly ``min(n, rows)`` rows: the ``n`` smallest ``u`` (a bounded top-k)."""
    u = unit_hash(seed, F.col(key))
    return df.withColumn("_u", u).orderBy("_u", *tie).limit(n).drop("_u")


def random_split(df: DataFrame, key: str, weights, seed, name: str = "split") -> DataFrame:
    """Label each row with the first part whose cumulative normalised weight
    exceeds ``u``; parts are disjoint and cover the input."""
    total = float(sum(weights))
    cum, acc = [], 0.0
    for w in weights[:-1]:
        acc += w / total
        cum.append(acc)
    u = unit_hash(seed, F.col(key))
    label = F.lit(len(weights) - 1)
    for i in reversed(range(len(cum))):
        label = F.when(u < cum[i], F.lit(i)).otherwise(label)
    return df.withColumn(name, label.cast("int"))
