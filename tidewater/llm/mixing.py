"""Mix sources by weight with fair queueing.

Every source serves its documents in a shuffled order, each document twice at most: once in a first and again in a
second pass. A served copy finishes at the virtual time "words its source has served so far / the source's target", so
all sources use up their targets at time 1. Ordering by that time interleaves the sources in proportion, and cutting the
order at time 1 is the same as cutting it at the total budget.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.sources.tables import read_table

WORD = r"[^\x20\x09-\x0D]+"
PASSES = 2  # times a document may be served
BUDGET = 1.5  # words to serve, as a multiple of all words
WEIGHTS = (3, 1, 2)  # of the sources in order of their names, repeating
MADE = ("size", "source_size", "target", "taken", "finish")  # columns that serving adds
GROUPS = 1024  # parts of a source's shuffled order, so that a large source is spread over many tasks


def word_count(text: str = "text") -> Column:
    """Number of words; null counts as empty. Each word shrinks to one letter first, so no list of words is built."""
    return F.length(F.regexp_replace(F.regexp_replace(F.coalesce(text, F.lit("")), WORD, "w"), r"[^w]+", "")).cast("long")


def source_targets(sizes: DataFrame, budget: float = BUDGET, weights: tuple = WEIGHTS) -> DataFrame:
    """Words to take from each row of ``sizes`` (source, source_size): its share by weight of ``budget`` times all words,
    at most PASSES times its size. What a full source leaves is shared out again by weight.

    Filling in order of size per weight finds the final level at once: a source is full if the level reached by filling
    all sources up to its own limit does not use up the budget. There is one row per source, so one task orders them.
    """
    every = Window.partitionBy(F.lit(0))
    turn = F.row_number().over(every.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (turn % len(weights) + 1).cast("int"))
    filling = every.orderBy("level", F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    placed = (sizes.withColumn("weight", weight.cast("double"))
              .withColumn("limit", F.col("source_size") * float(PASSES))
              .withColumn("level", F.col("limit") / F.col("weight"))
              .withColumn("total", F.sum("source_size").over(every) * budget)
              .withColumn("left", F.col("total") - F.coalesce(F.sum("limit").over(filling), F.lit(0.0)))
              .withColumn("open", F.sum("weight").over(every) - F.coalesce(F.sum("weight").over(filling), F.lit(0.0)))
              # The level at which the sources from this one on would share what is left.
              .withColumn("reach", F.col("left") / F.col("open")))
    final = F.max(F.when(F.col("reach") <= F.col("level"), F.col("reach"))).over(every)
    return placed.select("source", "source_size",
                         F.least("limit", F.col("weight") * F.coalesce(final, F.col("level"))).alias("target"))


def serve(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", source: str = "source", budget: float = BUDGET,
          weights: tuple = WEIGHTS) -> DataFrame:
    """``docs`` with size, source_size, target, taken (words of the mix that the document gives) and finish (virtual
    time at which its first copy ends).

    The last copy of a source is taken as far as its target reaches. Null sources form one source; null and empty texts
    have size 0 and give nothing. Equal rows are served one after the other. Columns with these names are replaced.
    """
    kept = [c for c in docs.columns if c.lower() not in MADE]
    sized = docs.select(*[F.col(f"`{c}`") for c in kept], word_count(text).alias("size"),
                        F.xxhash64(F.lit("order"), F.col(doc_id).cast("string"), text).alias("_order"))
    sized = sized.withColumn("_group", F.pmod(F.shiftrightunsigned("_order", 40), F.lit(GROUPS)))
    groups = sized.groupBy(F.col(source).alias("source"), "_group").agg(F.sum("size").alias("words"))
    targets = source_targets(groups.groupBy("source").agg(F.sum("words").alias("source_size")), budget, weights)
    before = F.sum("words").over(Window.partitionBy("source").orderBy("_group")) - F.col("words")
    # GROUPS rows per source.
    starts = (groups.withColumn("before", before).withColumnRenamed("source", "_source").withColumnRenamed("_group", "_part")
              .join(targets, F.col("_source").eqNullSafe(F.col("source"))).drop("source"))
    within = Window.partitionBy(source, "_group").orderBy("_order", doc_id).rowsBetween(Window.unboundedPreceding, 0)
    running = sized.withColumn("_served", F.sum("size").over(within))
    joined = running.join(starts, F.col(f"`{source}`").eqNullSafe(F.col("_source")) & (F.col("_group") == F.col("_part")))
    end = F.col("before") + F.col("_served")
    goal = F.round("target").cast("long")
    taken = sum((F.greatest(F.lit(0), F.least(F.col("size"), goal - F.col("source_size") * k - end + F.col("size")))
                 for k in range(PASSES)), F.lit(0))
    return joined.select(*[F.col(f"`{c}`") for c in kept], "size", "source_size", "target", taken.cast("long").alias("taken"),
                         F.when(F.col("target") > 0, end / F.col("target")).otherwise(F.lit(0.0)).alias("finish"))


def mix(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", source: str = "source", **shares) -> DataFrame:
    """The mixed corpus: a row of ``docs`` for each copy served, ordered by virtual finish time and cut at the budget.

    A copy that the budget cuts is left whole, so that no text ends in the middle. All columns of ``docs`` keep their values.
    """
    own = {c: f"_own_{i}" if c.lower() in MADE else c for i, c in enumerate(docs.columns)}
    served = serve(docs.withColumnsRenamed(own), *(own.get(c, c) for c in (doc_id, text, source)), **shares).filter("taken > 0")
    copies = F.sequence(F.lit(1).cast("long"), F.ceil(F.col("taken") / F.col("size")))
    rows = served.withColumn("_copy", F.explode(copies))
    finish = F.col("finish") + (F.col("_copy") - 1) * F.col("source_size") / F.col("target")
    return rows.orderBy(finish, own.get(doc_id, doc_id)).select(*[F.col(f"`{o}`").alias(c) for c, o in own.items()])


def mixed_sources(spark, base: str) -> DataFrame:
    """How many words of each document the mix takes, in the order in which the mix first serves them."""
    docs = read_table(spark, base, "documents").select("doc_id", "source", "text")
    served = serve(docs).orderBy("finish", "doc_id")
    return served.select("doc_id", "size", "source_size", "target", "taken", "source", "finish")
