"""Bounded samples of labelled documents for fitting classifiers on the driver."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class Sample(NamedTuple):
    texts: list[str]
    marks: np.ndarray  # 0 or 1 for each text
    weights: np.ndarray  # how many labelled rows each text stands for


def held_out(doc_id: str = "doc_id") -> Column:
    """The quarter of documents kept for measuring: crc32 of the id's text leaves 2 when divided by 4."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 4 == 2, F.lit(False))


def sample_labelled(docs: DataFrame, labels: DataFrame, mark: str, per_class: int, doc_id: str = "doc_id",
                    text: str = "text") -> Sample:
    """At most ``per_class`` documents of each class, chosen by a hash of their id among all labelled rows
    that are not held out. Ids with conflicting labels and null texts are left out."""
    known = (labels.filter(F.col(mark).isNotNull() & F.col(doc_id).isNotNull() & ~held_out(doc_id))
             .groupBy(F.col(doc_id).alias("id")).agg(F.min(mark).alias("mark"), F.max(mark).alias("most"))
             .filter("mark = most").select("id", F.col("mark").cast("int").alias("mark")))
    sizes = {r["mark"]: r["count"] for r in known.filter("mark in (0, 1)").groupBy("mark").count().collect()}
    order = F.xxhash64("id")
    chosen = (known.filter("mark = 0").orderBy(order, "id").limit(per_class)
              .unionAll(known.filter("mark = 1").orderBy(order, "id").limit(per_class)))
    texts = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text")).filter(F.col("text").isNotNull())
    # At most 2 * per_class rows are broadcast.
    rows = (texts.join(F.broadcast(chosen), "id").groupBy("id", "mark").agg(F.min("text").alias("text"))
            .orderBy("id").collect())
    marks = np.array([r["mark"] for r in rows], dtype=np.int64)
    got = np.bincount(marks, minlength=2)
    weights = np.array([sizes[m] / got[m] for m in marks.tolist()])
    return Sample([r["text"] for r in rows], marks, weights)
