"""Token ids on disk: a Parquet dataset of blocks coded with word-aligned selectors (Simple-8b).

Each 64-bit word holds a selector in its upper 4 bits and as many ids of one width as fit in the other 60. An id too
wide for the widest selector is written as that selector's largest value and kept in full in the block's list of
escapes. A block codes the documents of one row by themselves and names their token counts, so blocks can be read in
any order and decoded with whole-array operations.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.llm.batches import text_slices, texts_of
from tidewater.llm.tokens import Encoder, vocabulary_path
from tidewater.session import work_path
from tidewater.sources.tables import read_table

WIDTHS = (6, 10, 12, 15, 20)  # bits of an id, by selector
COUNTS = tuple(60 // w for w in WIDTHS)
ESCAPE = (1 << WIDTHS[-1]) - 1

# first_token counts the tokens of the shard that come before the block.
BLOCK_SCHEMA = ("shard int, first_token long, doc_ids array<long>, lengths array<long>, words binary, escapes binary")


def pack_words(ids: np.ndarray) -> tuple[bytes, bytes]:
    """Code ids as 64-bit words, each with the narrowest selector that its next ids allow."""
    values = np.minimum(ids, ESCAPE).astype(np.uint32)
    n, room = len(values), max(COUNTS)
    padded = np.concatenate([values, np.zeros(room, np.uint32)])
    choice = np.full(n, len(WIDTHS) - 1, dtype=np.uint8)
    for s in range(len(WIDTHS) - 2, -1, -1):
        wide = np.concatenate([[0], np.cumsum(padded >= 1 << WIDTHS[s], dtype=np.int32)])
        choice[wide[COUNTS[s]:COUNTS[s] + n] == wide[:n]] = s
    jump = np.array(COUNTS, np.uint8)[choice].tobytes()
    starts, at = [], 0
    while at < n:
        starts.append(at)
        at += jump[at]
    starts = np.array(starts, dtype=np.int64)
    picked = choice[starts]
    words = picked.astype(np.uint64) << np.uint64(60)
    for s, (width, count) in enumerate(zip(WIDTHS, COUNTS)):
        own = np.flatnonzero(picked == s)
        for k in range(count):
            words[own] |= padded[starts[own] + k].astype(np.uint64) << np.uint64(k * width)
    return words.astype("<u8").tobytes(), ids[ids >= ESCAPE].astype("<u4").tobytes()


def unpack_words(words: bytes, escapes: bytes, n: int) -> np.ndarray:
    """The ``n`` ids that ``pack_words`` coded."""
    coded = np.frombuffer(words, dtype="<u8")
    picked = (coded >> np.uint64(60)).astype(np.int64)
    counts = np.array(COUNTS)[picked]
    starts = np.cumsum(counts) - counts
    ids = np.zeros(int(counts.sum()), dtype=np.uint32)
    for s, (width, count) in enumerate(zip(WIDTHS, COUNTS)):
        own = np.flatnonzero(picked == s)
        for k in range(count):
            ids[starts[own] + k] = (coded[own] >> np.uint64(k * width)) & np.uint64((1 << width) - 1)
    ids = ids[:n]
    ids[ids == ESCAPE] = np.frombuffer(escapes, dtype="<u4")
    return ids


def write_tokens(docs: DataFrame, path: str, vocabulary: str | None = None, doc_id: str = "doc_id",
                 text: str = "text") -> str:
    """Encode all documents and write them to ``path`` in ascending order of id (null ids first, equal ids by text).

    Null and empty texts hold the end token alone; repeated rows are written as often as they occur.
    """
    encoder = Encoder(vocabulary or vocabulary_path())
    ordered = (docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
               .repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text"))

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, before = TaskContext.get().partitionId(), 0
        for batch in batches:
            for part in text_slices(batch, "text"):
                ids = encoder.ids(texts_of(part, "text"))
                words, escapes = pack_words(np.concatenate(ids))
                lengths = [len(i) for i in ids]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([shard], pa.int32()), pa.array([before]), pa.array([part.column("doc_id").to_pylist()], pa.list_(pa.int64())),
                     pa.array([lengths], pa.list_(pa.int64())), pa.array([words]), pa.array([escapes])],
                    names=["shard", "first_token", "doc_ids", "lengths", "words", "escapes"])
                before += sum(lengths)

    ordered.mapInArrow(blocks, BLOCK_SCHEMA).write.mode("errorifexists").parquet(path)
    return path


def read_tokens(spark: SparkSession, path: str, with_ids: bool = True) -> DataFrame:
    """One row per document: doc_id, start (tokens of all documents before it), n_tokens, ids_crc32 and, if wanted,
    ids."""
    blocks = spark.read.schema(BLOCK_SCHEMA).parquet(path)
    # One row for each task that wrote.
    shards = blocks.groupBy("shard").agg(F.sum(F.aggregate("lengths", F.lit(0).cast("long"), lambda a, n: a + n)).alias("n"))
    before = shards.select("shard", (F.sum("n").over(Window.orderBy("shard")) - F.col("n")).alias("before"))
    schema = "doc_id long, start long, n_tokens long, ids_crc32 long" + ", ids array<long>" * with_ids

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                lengths = np.array(row["lengths"], dtype=np.int64)
                ends = np.cumsum(lengths)
                ids = unpack_words(row["words"], row["escapes"], int(ends[-1])).astype("<u4")
                own = [ids[e - n:e] for e, n in zip(ends.tolist(), lengths.tolist())]
                columns = [pa.array(row["doc_ids"], pa.int64()), pa.array(row["before"] + row["first_token"] + ends - lengths),
                           pa.array(lengths), pa.array([zlib.crc32(i.tobytes()) for i in own], pa.int64())]
                if with_ids:
                    columns.append(pa.array([i.astype(np.int64) for i in own], pa.list_(pa.int64())))
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "start", "n_tokens", "ids_crc32", "ids"][:len(columns)])

    return blocks.join(F.broadcast(before), "shard").mapInArrow(documents, schema)


def token_file_round_trip(spark, base: str) -> DataFrame:
    """Write the token files of all documents, then report what they hold."""
    docs = read_table(spark, base, "documents")
    return read_tokens(spark, write_tokens(docs, work_path(spark, "token-files")), with_ids=False)
