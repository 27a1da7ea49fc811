"""Find the rows of a large table whose ids are in a list, without moving the table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LEAST, MOST = 1 << 17, 1 << 21  # words of 64 bits in a bitmap of ids; every task gets a copy of it
SPARE = 16  # bits for each id, so that about one in sixteen other rows is marked too


def bitmap_words(ids: int) -> int | None:
    """Size of the bitmap for so many ids; None if they are too many for one, at less than a quarter of the usual bits."""
    words = max(LEAST, 1 << (ids * SPARE // 64).bit_length())
    return None if words > 4 * MOST else min(words, MOST)


def mark_ids(docs: DataFrame, ids: DataFrame, doc_id: str) -> DataFrame:
    """``docs`` with _marked, true for all rows whose id is in ``ids`` (one column, id) and for few others.

    Hashed ids are kept as a bitmap that grows with their number up to MOST words. Ids that do not fit are joined instead,
    which moves the table but marks no other row. A caller must be able to do with more rows than it asked for: an exact join
    or grouping follows. Null is an id like any other; repeated ids count once.
    """
    size = bitmap_words(ids.count())
    if size is None:
        listed = ids.select(F.col("id").alias("_listed"), F.lit(True).alias("_found")).distinct()
        return (docs.join(listed, F.col(f"`{doc_id}`").eqNullSafe(F.col("_listed")), "left")
                .withColumn("_marked", F.coalesce("_found", F.lit(False))).drop("_listed", "_found"))

    def word(hashed: Column) -> Column:
        return F.pmod(F.shiftright(hashed, 6), F.lit(size))

    bit = F.expr("shiftleft(1L, cast(_hash & 63 as int))")
    words = (ids.select(F.xxhash64("id").alias("_hash")).groupBy(word(F.col("_hash")).alias("_word"))
             .agg(F.bit_or(bit).alias("_bits")))
    hashed = docs.withColumn("_hash", F.xxhash64(F.col(f"`{doc_id}`"))).withColumn("_word", word(F.col("_hash")))
    # At most MOST rows.
    return (hashed.join(F.broadcast(words), "_word", "left")
            .withColumn("_marked", F.coalesce(F.col("_bits").bitwiseAND(bit) != 0, F.lit(False))).drop("_hash", "_word", "_bits"))
