"""Exact duplicates by an exchange of compressed fingerprints.

Texts are equal when they are identical after each run of blanks becomes one space. Every part of the corpus sends its
sorted distinct fingerprints, Golomb-coded, to the owners of their ranges. An owner answers with one bit per
fingerprint: seen in another part or not. Only the texts behind set bits, and those repeated inside a part, can have a
copy; they alone are grouped by their bytes.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.llm.marking import mark_ids
from tidewater.session import materialize
from tidewater.sources.tables import read_table

BLANKS = r"[\x20\x09-\x0D]+"
BITS = 60  # of a fingerprint
OWNED = 500_000  # fingerprints that one owner compares, about


def normal_text(text: str = "text") -> Column:
    """The text with single spaces; null counts as empty."""
    return F.regexp_replace(F.coalesce(F.col(text), F.lit("")), BLANKS, " ")


def golomb_encode(values: np.ndarray) -> tuple[int, bytes, bytes]:
    """Ascending distinct numbers as (bits of a remainder, gap quotients in unary, remainders)."""
    gaps = np.diff(values, prepend=0)
    low = max(int(gaps.mean()).bit_length() - 1, 0)
    ends = np.cumsum((gaps >> low) + 1)
    unary = np.zeros(int(ends[-1]), dtype=np.uint8)
    unary[ends - 1] = 1
    remainders = (gaps[:, None] >> np.arange(low)) & 1
    return low, np.packbits(unary).tobytes(), np.packbits(remainders.astype(np.uint8)).tobytes()


def golomb_decode(low: int, unary: bytes, remainders: bytes) -> np.ndarray:
    ends = np.flatnonzero(np.unpackbits(np.frombuffer(unary, np.uint8)))
    quotients = np.diff(ends, prepend=-1) - 1
    bits = np.unpackbits(np.frombuffer(remainders, np.uint8), count=len(ends) * low).reshape(-1, low)
    return np.cumsum((quotients << low) + bits.astype(np.int64) @ (1 << np.arange(low, dtype=np.int64)))


def ranges(prints: np.ndarray, owners: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ascending distinct fingerprints, how often each occurs, and where each owner's range begins."""
    values, counts = np.unique(prints, return_counts=True)
    owner = (values >> (BITS // 2)) * owners >> (BITS // 2)
    return values, counts, np.searchsorted(owner, np.arange(owners + 1))


def find_suspects(prints: DataFrame) -> DataFrame:
    """Rows of ``prints`` (part int, fingerprint long, ...) whose fingerprint occurs more than once."""
    owners = 1 + prints.count() // OWNED

    def send(rows: pd.DataFrame) -> pd.DataFrame:
        values, _, edges = ranges(rows["fingerprint"].to_numpy(), owners)
        part = int(rows["part"].iloc[0])
        return pd.DataFrame([(o, part, *golomb_encode(values[a:b])) for o, (a, b) in enumerate(zip(edges, edges[1:])) if b > a],
                            columns=["owner", "part", "low", "unary", "remainders"])

    def answer(messages: pd.DataFrame) -> pd.DataFrame:
        lists = [golomb_decode(*m) for m in zip(messages["low"], messages["unary"], messages["remainders"])]
        values, counts = np.unique(np.concatenate(lists), return_counts=True)
        shared = values[counts > 1]
        return pd.DataFrame({"part": messages["part"], "owner": messages["owner"],
                             "seen": [np.packbits(np.isin(v, shared)).tobytes() for v in lists]})

    def mark(rows: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        values, counts, edges = ranges(rows["fingerprint"].to_numpy(), owners)
        repeated = counts > 1
        for owner, seen in zip(answers["owner"], answers["seen"]):
            a, b = edges[owner], edges[owner + 1]
            repeated[a:b] |= np.unpackbits(np.frombuffer(seen, np.uint8), count=b - a).astype(bool)
        return rows[repeated[np.searchsorted(values, rows["fingerprint"].to_numpy())]]

    messages = prints.select("part", "fingerprint").groupBy("part").applyInPandas(
        send, "owner int, part int, low int, unary binary, remainders binary")
    answers = messages.groupBy("owner").applyInPandas(answer, "part int, owner int, seen binary")
    return prints.groupBy("part").cogroup(answers.groupBy("part")).applyInPandas(mark, prints.schema)


def fingerprints(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    """A stored row (part, row, id, digest, fingerprint) for each document; the part is the task that read it."""
    digest = F.sha2(normal_text(text), 256)
    rows = docs.select(F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("row"),
                       F.col(doc_id).alias("id"), digest.alias("digest"))
    number = F.conv(F.substring("digest", 1, BITS // 4), 16, 10).cast("long")
    return materialize(rows.withColumn("fingerprint", number), "fingerprints")


def group_copies(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """For each row of ``docs``: doc_id, keep_id (the smallest id with an equal text, null last), group_size, kept and
    text_sha256 (of the text with single spaces). Of repeated rows one is kept."""
    prints = fingerprints(docs, doc_id, text)
    suspects = materialize(find_suspects(prints), "suspects")
    same_bytes = (mark_ids(docs, suspects.select("id"), doc_id).filter("_marked").groupBy(normal_text(text).alias("normal"))
                  .agg(F.count(F.lit(1)).alias("size")).filter("size > 1")
                  .select(F.sha2("normal", 256).alias("digest"), "size"))
    first = F.min(F.struct(F.col("id").isNull().alias("none"), "id", "row")).alias("first")
    groups = same_bytes.join(suspects.groupBy("digest").agg(first), "digest")
    return prints.join(groups, "digest", "left").select(
        F.col("id").alias("doc_id"),
        F.when(F.col("size").isNull(), F.col("id")).otherwise(F.col("first.id")).alias("keep_id"),
        F.coalesce("size", F.lit(1)).cast("long").alias("group_size"),
        F.coalesce(F.col("first.row") == F.col("row"), F.lit(True)).alias("kept"),
        F.col("digest").alias("text_sha256"))


def drop_copies(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with one row for each text: that of the smallest id, null last."""
    suspects = materialize(find_suspects(fingerprints(docs, doc_id, text)), "suspects")
    marked = mark_ids(docs, suspects.select("id"), doc_id)
    columns = [F.col(f"`{c}`") for c in docs.columns]
    order = F.struct(F.col(f"`{doc_id}`").isNull(), F.col(f"`{doc_id}`"))
    first = (marked.filter("_marked").groupBy(normal_text(text)).agg(F.min_by(F.struct(*columns), order).alias("_row"))
             .select("_row.*"))
    return marked.filter("not _marked").select(*columns).unionByName(first)


def exact_copies(spark, base: str) -> DataFrame:
    """The group of equal texts of every document."""
    return group_copies(read_table(spark, base, "documents"))
