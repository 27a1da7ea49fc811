"""Global positions, top-k and ranks.

``with_position`` numbers rows of a total order without funnelling them
through one task: the sort range-partitions the rows, every partition numbers
its own rows, and a per-partition count table (one row per partition, so its
size is bounded by the partition count) supplies the offsets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.session import cut_lineage

_MID = "_tw_mid"


def with_position(df: DataFrame, order, name: str = "pos", start: int = 1) -> DataFrame:
    """Add a consecutive position (from ``start``) following ``order``.

    ``order`` must be a total order (break ties explicitly); the sorted frame
    is checkpointed once so range bounds cannot change between the count pass
    and the numbering pass.
    """
    cols = df.columns
    ordered = cut_lineage(df.orderBy(*order).withColumn(_MID, F.monotonically_increasing_id()))
    part = F.shiftright(F.col(_MID), 33)
    counts = ordered.groupBy(part.alias("_tw_p")).agg(F.count(F.lit(1)).alias("_tw_n"))
    before = Window.orderBy("_tw_p").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_tw_p", F.coalesce(F.sum("_tw_n").over(before), F.lit(0)).alias("_tw_off"))
    local = F.col(_MID) - F.shiftleft(F.shiftright(F.col(_MID), 33), 33)
    joined = ordered.join(F.broadcast(offsets), part == F.col("_tw_p"))
    pos = (F.col("_tw_off") + local + F.lit(start)).cast("long").alias(name)
    return joined.select(pos, *cols)


def top_k(df: DataFrame, order, k: int, name: str = "rank") -> DataFrame:
    """The first ``k`` rows of ``order`` numbered from 1.

    The limit plans as a bounded per-partition top-k (TakeOrderedAndProject),
    so only ``k`` rows per partition move; numbering then runs over at most k rows.
    """
    limited = df.orderBy(*order).limit(k)
    return limited.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("int"))
