"""Text quality from raw bytes: a small convolutional network written in numpy.

Each filter looks at eight neighbouring bytes. A document is covered by overlapping chunks of 256 bytes; in each
chunk every filter keeps its largest answer. The mean of these maxima over all chunks goes through one logistic
unit. Junk that fills a chunk changes which filters find their pattern there, and repeated text leaves most of them
without one. Training needs a bounded labelled sample; scoring reads every byte of every text.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, StructField, StructType

from tidewater.llm.batches import with_text_columns
from tidewater.llm.labelled import Sample, held_out, sample_labelled
from tidewater.sources.tables import read_table

WIDTH, HOP = 8, 2  # bytes under a filter, bytes between its positions
HALF = 128  # a chunk is two neighbouring halves
FILTERS = 32
PER_CLASS = 600  # labelled texts of each class used for training
RUN = 2048  # halves answered at a time, which bounds the memory that a long text takes
# A byte is its eight bits as -1 and 1; padding, entry 256, is all zeros.
BITS = np.vstack([((np.arange(256)[:, None] >> np.arange(8)) & 1) * 2 - 1, np.zeros((1, 8))]).astype(np.float32)


class Network(NamedTuple):
    filters: np.ndarray  # (WIDTH * 8, FILTERS)
    shifts: np.ndarray  # (FILTERS,)
    weights: np.ndarray  # (FILTERS,)
    intercept: np.ndarray  # (1,)


def lay_out(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """All texts in one buffer of byte numbers, each padded to whole halves, and the halves of each text."""
    halves = np.array([-(-(len(t) + WIDTH) // HALF) for t in texts], dtype=np.int64)
    buffer = np.full(int(halves.sum()) * HALF + WIDTH, 256, dtype=np.int16)
    for t, at in zip(texts, ((np.cumsum(halves) - halves) * HALF).tolist()):
        buffer[at:at + len(t)] = np.frombuffer(t, dtype=np.uint8)
    return buffer, halves


def answers(net: Network, buffer: np.ndarray) -> np.ndarray:
    """The filters' answers, (halves, positions in a half, FILTERS)."""
    bits = BITS[buffer].reshape(-1)
    n = (len(buffer) - WIDTH) // HOP
    out = np.empty((n, FILTERS), dtype=np.float32)
    for phase in range(WIDTH // HOP):  # windows of one phase do not overlap, so they need no copy
        rows = len(range(phase, n, WIDTH // HOP))
        start = phase * HOP * 8
        out[phase::WIDTH // HOP] = bits[start:start + rows * WIDTH * 8].reshape(rows, -1) @ net.filters
    return out.reshape(-1, HALF // HOP, FILTERS)


def largest_answers(net: Network, buffer: np.ndarray) -> np.ndarray:
    """Each filter's largest answer in every half, (halves, FILTERS)."""
    count = (len(buffer) - WIDTH) // HALF
    return np.concatenate([answers(net, buffer[at * HALF:min(at + RUN, count) * HALF + WIDTH]).max(axis=1)
                           for at in range(0, count, RUN)])


def chunk_maxima(best: np.ndarray, halves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Largest answer in each chunk, and whether it lies in the chunk's second half. Every half opens a chunk;
    the last half of a text is a chunk by itself."""
    after = np.roll(best, -1, axis=0)
    after[np.cumsum(halves) - 1] = -np.inf
    return np.maximum(best, after), after > best


def document_means(pooled: np.ndarray, halves: np.ndarray) -> np.ndarray:
    return np.add.reduceat(pooled, np.cumsum(halves) - halves, axis=0) / halves[:, None]


def probabilities(net: Network, texts: list[str]) -> np.ndarray:
    buffer, halves = lay_out([t.encode("utf-8", "replace") for t in texts])
    pooled, _ = chunk_maxima(largest_answers(net, buffer), halves)
    features = document_means(np.maximum(pooled + net.shifts, 0), halves)
    return 1 / (1 + np.exp(-(features @ net.weights + net.intercept).astype(np.float64)))


def train(sample: Sample, steps: int = 300, batch: int = 48, rate: float = 0.01, seed: int = 7) -> Network:
    """Fit by Adam on balanced batches; the intercept then moves to the classes' true shares.
    Without both classes the network answers with the share of class 1 (one half without any label)."""
    rng = np.random.default_rng(seed)
    net = Network(rng.normal(0, 0.2, (WIDTH * 8, FILTERS)).astype(np.float32), np.zeros(FILTERS, np.float32),
                  np.zeros(FILTERS, np.float32), np.zeros(1, np.float32))
    raw = [t.encode("utf-8", "replace") for t in sample.texts]
    classes = [np.flatnonzero(sample.marks == c) for c in (0, 1)]
    totals = [sample.weights[c].sum() + 1 for c in classes]
    prior = np.log(totals[1] / totals[0])
    if not min(map(len, classes)):
        return net._replace(intercept=np.array([prior], np.float32))
    first, second = [np.zeros_like(p) for p in net], [np.zeros_like(p) for p in net]
    for step in range(1, steps + 1):
        rows = np.concatenate([rng.choice(c, batch // 2) for c in classes])
        buffer, halves = lay_out([raw[r] for r in rows])
        found = answers(net, buffer)
        at = found.argmax(axis=1)
        pooled, later = chunk_maxima(found.max(axis=1), halves)
        active = pooled + net.shifts > 0
        features = document_means(np.maximum(pooled + net.shifts, 0), halves)
        error = 1 / (1 + np.exp(-(features @ net.weights + net.intercept))) - sample.marks[rows]
        # Back through the mean, the rectifier and the maximum to the one window that gave it.
        back = np.repeat(error / halves, halves)[:, None] * net.weights * active / batch
        half = np.arange(len(at))[:, None] + later
        window = half * HALF + at[half, np.arange(FILTERS)] * HOP
        slope = np.zeros_like(net.filters)
        for j in range(WIDTH):
            bits = BITS[buffer[window + j]]
            slope[j * 8:j * 8 + 8] = np.einsum("ck,ckb->bk", back, bits)
        slopes = [slope, back.sum(0), features.T @ error / batch + 1e-4 * net.weights, error.mean(keepdims=True)]
        moved = []
        for k, (p, g) in enumerate(zip(net, slopes)):
            first[k] = 0.9 * first[k] + 0.1 * g
            second[k] = 0.999 * second[k] + 0.001 * g * g
            moved.append((p - rate * first[k] / (1 - 0.9 ** step)
                          / (np.sqrt(second[k] / (1 - 0.999 ** step)) + 1e-8)).astype(np.float32))
        net = Network(*moved)
    return net._replace(intercept=(net.intercept + prior).astype(np.float32))


def score_quality(docs: DataFrame, net: Network, text: str = "text") -> DataFrame:
    """``docs`` with ``score``, the probability that a text is good. Null and empty texts get the score of padding
    alone; a column named ``score`` is replaced; repeated rows stay."""
    fields = StructType([StructField("score", DoubleType(), False)])
    return with_text_columns(docs, fields, lambda texts: [probabilities(net, texts)], text)


def quality_scores(spark, base: str, threshold: float = 0.7) -> DataFrame:
    """Quality of every document, learnt from ``labels.quality`` without the held-out quarter."""
    docs = read_table(spark, base, "documents").select("doc_id", "text")
    net = train(sample_labelled(docs, read_table(spark, base, "labels"), "quality", PER_CLASS))
    scored = score_quality(docs, net)
    return scored.select("doc_id", held_out().alias("held_out"), "score",
                         (scored.score >= threshold).cast("int").alias("predicted"))
