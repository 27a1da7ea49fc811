"""Compress vectors to short codes with product quantisation, by exact ball k-means.

A vector is cut into parts, and each part is replaced by the number of the nearest entry in its position's codebook. The parts
that chose an entry form its ball. If a part lies nearer to its entry than half the way to any other entry, it can't change
(the ball's stable core). Further out, each ring between the half distances to one neighbour and the next leaves only the
neighbours inside as candidates. All arithmetic is on integers, so the codebooks do not depend on how rows are spread.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType, StructField, StructType

from tidewater.session import materialize
from tidewater.sources.tables import read_table

SCALE = 4096
PARTS = 8
ENTRIES = 16
ROUNDS = 6


def to_integers(vectors: DataFrame, vector: str, kept: list[str]) -> DataFrame:
    """The usable rows of ``vectors`` with their scaled components as ``numbers``."""
    usable = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return (vectors.filter(F.col(vector).isNotNull() & usable)
            .select(*kept, F.transform(vector, lambda x: F.floor(x.cast("double") * SCALE)).alias("numbers")))


def squares(differences: np.ndarray) -> np.ndarray:
    return np.einsum("...i,...i->...", differences, differences)


def nearest_entries(parts: np.ndarray, own: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry of each part and its squared distance, starting from the entry that each part had before.

    Ties go to the lower entry.
    """
    apart = squares(entries[:, None] - entries[None])
    order = np.argsort(apart, axis=1, kind="stable")
    best, distance = own.copy(), squares(parts - entries[own])
    # An entry can only be as near as the own one if it is at most twice as far from that, which is four times in squares.
    reach = 4 * distance
    neighbours = np.zeros(len(parts), np.int64)
    for entry in range(len(entries)):
        ball = own == entry
        neighbours[ball] = np.searchsorted(apart[entry][order[entry]], reach[ball], side="right")
    rows = np.arange(len(parts))
    for ring in range(len(entries)):
        rows = rows[neighbours[rows] > ring]
        if not len(rows):
            break
        other = order[own[rows], ring]
        far = squares(parts[rows] - entries[other])
        nearer = (far < distance[rows]) | ((far == distance[rows]) & (other < best[rows]))
        best[rows[nearer]], distance[rows[nearer]] = other[nearer], far[nearer]
    return best, distance


def assign(rows: DataFrame, books: np.ndarray) -> DataFrame:
    """``rows`` with new codes and errors, and one row of totals for each task: for each part position and entry, the number
    of its parts and their sum. A row of totals has neither numbers nor codes."""
    names = [c for c in rows.columns if c not in ("code", "error", "totals")]
    schema = StructType([StructField(n, rows.schema[n].dataType) for n in names])
    schema.add("code", BinaryType()).add("error", LongType()).add("totals", ArrayType(LongType()))
    n_parts, n_entries, width = books.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((n_parts, n_entries, width + 1), np.int64)
        for batch in batches:
            numbers = batch["numbers"].flatten().to_numpy(zero_copy_only=False).reshape(-1, n_parts, width)
            codes = np.frombuffer(b"".join(batch["code"].to_pylist()), np.uint8).reshape(-1, n_parts).astype(np.int64)
            errors = np.zeros(len(numbers), np.int64)
            for p in range(n_parts):
                codes[:, p], distance = nearest_entries(numbers[:, p], codes[:, p], books[p])
                errors += distance
                np.add.at(totals[p], codes[:, p], np.c_[np.ones(len(numbers), np.int64), numbers[:, p]])
            made = [pa.array([c.tobytes() for c in codes.astype(np.uint8)], pa.binary()), pa.array(errors),
                    pa.nulls(len(numbers), pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays([*(batch[n] for n in names), *made], names=schema.names)
        if totals.any():
            gaps = [pa.nulls(1, column.type) for column in (*(batch[n] for n in names), *made[:2])]
            yield pa.RecordBatch.from_arrays([*gaps, pa.array([totals.ravel().tolist()])], names=schema.names)

    return rows.mapInArrow(run, schema)


def renew(books: np.ndarray, assigned: DataFrame) -> np.ndarray:
    """Codebooks whose entries are the means of their parts, rounded down; unused entries stay."""
    summed = (assigned.filter("totals is not null").select(F.posexplode("totals").alias("at", "n"))
              .groupBy("at").agg(F.sum("n").alias("n")).collect())  # one row for each number in the codebooks and each entry
    totals = np.zeros(books.size // books.shape[2] * (books.shape[2] + 1), np.int64)
    for row in summed:
        totals[row.at] = row.n
    totals = totals.reshape(*books.shape[:2], -1)
    counts = totals[..., :1]
    return np.where(counts > 0, totals[..., 1:] // np.maximum(counts, 1), books)


def compress(vectors: DataFrame, vec_id: str = "vec_id", vector: str = "embedding", keep: tuple[str, ...] = (),
             parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> tuple[DataFrame, np.ndarray]:
    """``vec_id``, the columns of ``keep``, code (an entry number for each part) and error of each usable vector, and the
    codebooks as [part, entry, component].

    Vectors that are null or hold null or non-finite components are left out. Rows that share an id or a vector each get their
    own row. With fewer vectors than entries the codebooks have fewer entries; without vectors the result is empty. All vectors
    must have the same length, a multiple of ``parts``, and components so small that squared distances fit 64 bits.

    Each round writes the vectors' integers and codes anew, so that a lost executor costs one round at most.
    """
    spark = vectors.sparkSession
    own = [F.col(f"`{vec_id}`").alias("_id"), *[F.col(f"`{c}`").alias(f"_keep_{c}") for c in keep]]
    numbers = to_integers(vectors.select(*own, F.col(f"`{vector}`").alias("_vector")), "_vector", ["_id", *[f"_keep_{c}" for c in keep]])
    first = [r.numbers for r in numbers.orderBy("_id", "numbers").limit(entries).select("numbers").collect()]
    names = [F.col("_id").alias(vec_id), *[F.col(f"_keep_{c}").alias(c) for c in keep], "code", "error"]
    if not first:
        empty = numbers.withColumn("code", F.lit(b"")).withColumn("error", F.lit(0).cast("long"))
        return empty.select(*names), np.zeros((parts, 0, 0), np.int64)
    books = np.array(first, np.int64).reshape(len(first), parts, -1).transpose(1, 0, 2)
    # The parts of all vectors begin in the ball of entry 0.
    state = numbers.withColumn("code", F.lit(bytes(parts)))
    for i in range(rounds):
        state = materialize(assign(state, books), f"vector-codes-{i}")
        books = renew(books, state)
        state = state.filter("totals is null")
    done = materialize(assign(state, books).filter("totals is null").select(*names), "vector-codes")
    return done, books


def embedding_codes(spark, base: str) -> DataFrame:
    """The code of every embedding, its error and that of all embeddings with its label."""
    codes, books = compress(read_table(spark, base, "embeddings"), keep=("label",))
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    labels = codes.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error"))
    rows = codes.join(labels, F.col("label").eqNullSafe(F.col("_label")), "left")
    text = F.lower(F.hex("code"))
    return rows.select("vec_id", text.alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
