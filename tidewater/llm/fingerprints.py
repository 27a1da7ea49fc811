"""Fingerprints of texts that can be added up: a multiset hash of paragraphs and their sentences.

Each paragraph stands for a wide vector of small numbers drawn from its hash, and so does each sentence of a paragraph that
has several. A fingerprint is the sum of all these vectors, each number modulo a power of two. The order of paragraphs does
not matter, and a paragraph can be added or taken away without the rest of the text. The vectors of different pieces are
nearly at right angles, so the cosine of two fingerprints tells how much two texts share, also when an edit leaves no
paragraph whole. An edit that leaves no sentence whole either leaves nothing to share. Blank lines are no paragraphs.
"""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.sources.tables import read_table

LANES = 128
MODULUS = 1 << 24  # of each number
BLOCKS, BLOCK_ROWS = 2000, 50_000  # least number of id ranges in which neighbours are looked up, most rows in one, about
SENTENCE_END = r"(?<=[.!?…])\s+|(?<=[。！？])"


def text_lanes(text: Column) -> Column:
    """The fingerprint of a text as an array of numbers; its lines are its paragraphs. Null, empty and blank texts have no
    paragraph, so all their numbers are 0."""
    def pieces(paragraph: Column) -> Column:
        sentences = F.filter(F.split(paragraph, SENTENCE_END, -1), lambda s: s != "")
        # One pass of transform binds the sentences, so they are split once.
        inner = F.transform(F.array(sentences), lambda s: F.when(F.size(s) > 1, s).otherwise(F.array().cast("array<string>")))
        return F.concat(F.array(paragraph), F.element_at(inner, 1))

    paragraphs = F.filter(F.split(F.coalesce(text, F.lit("")), "\n", -1), lambda p: p.rlike(r"\S"))
    digests = F.transform(F.flatten(F.transform(paragraphs, pieces)), lambda p: F.sha2(p, 256))

    def lane(digests: Column) -> Column:
        def total(i: Column) -> Column:
            return F.aggregate(digests, F.lit(0).cast("long"), lambda s, d: s + F.shiftright(F.xxhash64(i, d), 48))
        return F.transform(F.sequence(F.lit(1), F.lit(LANES)), lambda i: F.pmod(total(i), F.lit(MODULUS)))

    # One pass of transform binds the digests, so they are computed once.
    return F.element_at(F.transform(F.array(digests), lane), 1)


def add_lanes(a: Column, b: Column) -> Column:
    """Fingerprint of the paragraphs of both texts."""
    return F.zip_with(a, b, lambda x, y: F.pmod(x + y, F.lit(MODULUS)))


def remove_lanes(a: Column, b: Column) -> Column:
    """Fingerprint of ``a`` without the paragraphs of ``b``."""
    return F.zip_with(a, b, lambda x, y: F.pmod(x - y, F.lit(MODULUS)))


def lanes_text(lanes: Column) -> Column:
    """A fingerprint as hexadecimal text."""
    digits = (MODULUS.bit_length() - 1) // 4
    return F.concat_ws("", F.transform(lanes, lambda x: F.lower(F.lpad(F.hex(x), digits, "0"))))


def likeness(a: Column, b: Column) -> Column:
    """Cosine of two fingerprints, from 0 (nothing shared) to 1 (the same paragraphs)."""
    def signed(x: Column) -> Column:
        return (F.pmod(x + MODULUS // 2, F.lit(MODULUS)) - MODULUS // 2).cast("double")

    def total(values: Column) -> Column:
        return F.aggregate(values, F.lit(0.0), lambda s, v: s + v)

    dot = total(F.zip_with(a, b, lambda x, y: signed(x) * signed(y)))
    size = F.sqrt(total(F.transform(a, lambda x: signed(x) * signed(x))) * total(F.transform(b, lambda x: signed(x) * signed(x))))
    return F.when(a == b, F.lit(1.0)).when(size == 0, F.lit(0.0)).otherwise(F.greatest(F.lit(0.0), F.least(F.lit(1.0), dot / size)))


def with_next(docs: DataFrame, columns: list[str], doc_id: str = "doc_id") -> DataFrame:
    """``docs`` with next_<column> of the document that follows by descending id; the first follows the last.

    Null ids come last; equal ids are ordered by ``columns``. Ids are cut into ranges of about equal size; the first row
    of each range also goes to the range before it, so a single shuffle brings all neighbours together.
    """
    lowest = -float(1 << 63)
    placed = docs.withColumn("_place", F.coalesce(F.col(doc_id).cast("double"), F.lit(lowest)))
    blocks = max(BLOCKS, docs.count() // BLOCK_ROWS)
    cuts = placed.select("_place").approxQuantile("_place", [i / blocks for i in range(1, blocks)], 1 / (4 * blocks))
    splits = [-float("inf"), *sorted(set(cuts)), float("inf")]
    if len(splits) > 2:
        placed = Bucketizer(splits=splits, inputCol="_place", outputCol="_block").transform(placed)
    else:
        placed = placed.withColumn("_block", F.lit(0.0))
    every = Window.partitionBy(F.lit(0)).orderBy("_block")
    heads = (placed.groupBy("_block").agg(F.max("_place").alias("_head"))
             .withColumn("_before", F.coalesce(F.lead("_block").over(every), F.first("_block").over(every))))
    # One row for each range.
    joined = placed.join(F.broadcast(heads), "_block")
    borrowed = F.when(F.col("_place") == F.col("_head"), F.array(F.struct(F.lit(1).alias("late"), F.col("_before").alias("block"))))
    homes = F.concat(F.array(F.struct(F.lit(0).alias("late"), F.col("_block").alias("block"))), F.coalesce(borrowed, F.array()))
    spread = joined.withColumn("_home", F.explode(homes))
    order = Window.partitionBy("_home.block").orderBy("_home.late", F.col(doc_id).desc_nulls_last(), *columns)
    return (spread.select("*", *[F.lead(c).over(order).alias(f"next_{c}") for c in columns])
            .filter("_home.late = 0").drop("_place", "_block", "_head", "_before", "_home"))


def compare_edited(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Fingerprints of each text and of its edited form, whose second half is the beginning of the next document."""
    own = docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    own = own.withColumn("lanes", text_lanes(F.col("text")))
    half = F.floor(F.length("text") / 2).cast("int")
    edited = F.concat(F.substring(F.col("text"), F.lit(1), F.length("text") - half), F.substring(F.col("next_text"), F.lit(1), half))
    rows = with_next(own, ["text", "lanes"]).withColumn("edited", edited).withColumn("edited_lanes", text_lanes(F.col("edited")))
    return rows.select("doc_id", F.length("text").cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"),
                       lanes_text(F.col("lanes")).alias("fingerprint"), lanes_text(F.col("edited_lanes")).alias("edited_fingerprint"),
                       likeness(F.col("lanes"), F.col("edited_lanes")).alias("near_edited"),
                       likeness(F.col("lanes"), F.col("next_lanes")).alias("near_next"))


def document_fingerprints(spark, base: str) -> DataFrame:
    """Fingerprint every document and its edited form."""
    return compare_edited(read_table(spark, base, "documents"))
