"""Pack documents into training sequences in their own order.

The tokens of neighbouring documents form one stream. Dynamic programming picks the cuts: a sequence costs its padding,
and a cut costs nothing between documents, a little between sentences and more inside one. The cheapest way to reach a
cut takes the smallest value among the cuts at most one sequence back, which a monotone queue keeps at its head.
"""

from __future__ import annotations

import zlib
from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.batches import text_slices, texts_of
from tidewater.llm.tokens import Encoder, vocabulary_path
from tidewater.sources.tables import read_table

LENGTH = 1024  # tokens in a full sequence
SENTENCE_COST, WORD_COST = 2, 6  # of a cut, in padding tokens
GRID = 32  # cuts inside sentences lie at multiples of this
STREAM_BYTES = 4 << 20  # text packed at once; the few tokens left at its end go into sequences of powers of two
SENTENCE_MARKS = (".", "!", "?", "Ċ")  # the last one is a line end in the byte-level alphabet

PIECES = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long")


def choose_cuts(places: list[int], costs: list[int], length: int = LENGTH) -> list[int]:
    """The cheapest cuts of a stream from 0 to ``places[-1]``, in order, both ends included.

    ``places`` ascend from 0 and leave no gap over ``length``; ``costs`` belong to them. Sequences are padded to
    ``length``, but one whose size is a power of two needs no padding; such short ones are used only at the end.
    """
    last = places[-1]
    total, back = [0] * len(places), [0] * len(places)
    queue = deque([(0, 0)])  # (cost so far + place, number of the cut), smallest first
    late, powers = {0: 0} if last <= 2 * length else {}, [1 << k for k in range(length.bit_length()) if 1 << k < length]
    for k in range(1, len(places)):
        place = places[k]
        while places[queue[0][1]] < place - length:
            queue.popleft()
        value, from_cut = queue[0]
        value += length - place
        if place > last - 2 * length:
            for p in powers:
                if (j := late.get(place - p)) is not None and total[j] < value:
                    value, from_cut = total[j], j
            late[place] = k
        value += costs[k]
        total[k], back[k] = value, from_cut
        key = value + place
        while queue and queue[-1][0] >= key:
            queue.pop()
        queue.append((key, k))
    cuts, k = [last], len(places) - 1
    while k:
        k = back[k]
        cuts.append(places[k])
    return cuts[::-1]


def cut_places(ids: np.ndarray, ends: np.ndarray, closes: np.ndarray) -> tuple[list[int], list[int]]:
    """Where a stream may be cut, and at what cost. ``closes`` tells for each id whether it ends a sentence."""
    n = len(ids)
    sentence = np.flatnonzero(closes[ids]) + 1
    inside = np.r_[np.arange(0, n, GRID), np.arange(max(0, n - GRID), n)]
    places = np.unique(np.r_[0, ends, sentence, inside])
    costs = np.full(len(places), WORD_COST)
    costs[np.searchsorted(places, sentence)] = SENTENCE_COST
    costs[np.searchsorted(places, np.r_[0, ends])] = 0
    return places.tolist(), costs.tolist()


def pack_documents(docs: DataFrame, vocabulary: str | None = None, doc_id: str = "doc_id", text: str = "text",
                   with_ids: bool = False) -> DataFrame:
    """One row per piece of a document, in ascending order of id within each task.

    start and length place the piece among its document's doc_tokens tokens (the end token counts), offset within
    sequence sequence_id. Null and empty texts hold the end token alone; each repeated row is packed.
    """
    encoder = Encoder(vocabulary or vocabulary_path())
    ordered = (docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
               .repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text"))
    names = [f.split()[0] for f in PIECES.split(", ")] + ["ids"] * with_ids

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequence = TaskContext.get().partitionId() << 33
        closes = None
        for batch in batches:
            for part in text_slices(batch, "text", STREAM_BYTES):
                own = encoder.ids(texts_of(part, "text"))
                if closes is None:
                    vocab = encoder.tokenizer.get_vocab()
                    closes = np.zeros(max(vocab.values()) + 1, dtype=bool)
                    closes[[i for t, i in vocab.items() if t.endswith(SENTENCE_MARKS)]] = True
                ids, sizes = np.concatenate(own), np.array([len(i) for i in own])
                ends = np.cumsum(sizes)
                cuts = np.array(choose_cuts(*cut_places(ids, ends, closes)))
                edges = np.union1d(cuts, ends)
                starts, lengths = edges[:-1], np.diff(edges)
                owner = np.searchsorted(ends, starts, side="right")
                window = np.searchsorted(cuts, starts, side="right") - 1
                raw = memoryview(ids.tobytes())
                columns = [part.column("doc_id").take(pa.array(owner)), starts - (ends - sizes)[owner], lengths,
                           [zlib.crc32(raw[4 * a:4 * b]) for a, b in zip(starts.tolist(), edges[1:].tolist())],
                           sizes[owner], sequence + window, starts - cuts[window]]
                columns = [c if isinstance(c, pa.Array) else pa.array(c, pa.int64()) for c in columns]
                if with_ids:
                    columns.append(pa.array([ids[a:b].astype(np.int64) for a, b in zip(starts, edges[1:])], pa.list_(pa.int64())))
                yield pa.RecordBatch.from_arrays(columns, names=names)
                sequence += len(cuts) - 1

    return ordered.mapInArrow(pieces, PIECES + ", ids array<long>" * with_ids)


def packed_pieces(spark, base: str) -> DataFrame:
    """Pack every document into sequences of at most 1024 tokens."""
    return pack_documents(read_table(spark, base, "documents"))
