"""Toxic spans by a linear-chain conditional random field.

Only documents carry labels, so training first labels tokens: a stem is toxic when it turns up in labelled toxic
documents far more often than in clean ones. The field then learns weights of word stems and of neighbouring tags
from those tokens. A sentence is one chain; forward and backward sums give each token's probability of lying in a
toxic span. A document's score is its largest token probability.
"""

from __future__ import annotations

import re
from collections import Counter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, StructField, StructType

from tidewater.llm.batches import with_text_columns
from tidewater.llm.labelled import Sample, held_out, sample_labelled
from tidewater.sources.tables import read_table

TOKEN = re.compile(r"\w+|[.!?\n]")  # words, and the marks that end a sentence
ENDS = frozenset(".!?\n")
PER_CLASS = 1500
STEMS = (3, 4, 5, 6, 7)  # lengths of the word beginnings used as features of longer words, beside the whole word
CACHE = 400_000  # words whose weight a task remembers


class Field(NamedTuple):
    weights: dict[str, float]  # weight of each feature for the toxic tag; others have none
    bias: float
    change: np.ndarray  # (2, 2) weight of a tag after a tag


def features(word: str) -> list[str]:
    word = word.lower()
    return [word, *(f"{word[:n]}*" for n in STEMS if len(word) > n)]


def sentences(texts: list[str], value) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A value for each word of all texts, the sentence of each word, and the text of each word."""
    values, chain, owner = [], [], []
    at = 0
    for i, text in enumerate(texts):
        found = [value[w] for w in TOKEN.findall(text)]
        values.append(np.array(found, dtype=np.float64))
        owner.append(np.full(len(found), i))
    values, owner = np.concatenate([*values, np.zeros(0)]), np.concatenate([*owner, np.zeros(0, np.int64)])
    ends = np.isnan(values)
    chain = np.cumsum(ends) + owner  # a new text opens a sentence too
    return values[~ends], chain[~ends], owner[~ends]


def marginals(emission: np.ndarray, chain: np.ndarray, change: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each token's probability of the toxic tag, and the expected number of each tag pair.

    All sentences advance together, longest first, so a step covers those that still have a token.
    """
    if not len(emission):
        return np.zeros(0), np.zeros((2, 2))
    starts = np.flatnonzero(np.r_[True, chain[1:] != chain[:-1]])
    lengths = np.diff(np.r_[starts, len(chain)])
    order = np.argsort(-lengths, kind="stable")
    starts, lengths = starts[order], lengths[order]
    alive = np.searchsorted(-lengths, -np.arange(lengths[0]), side="left")  # sentences with a token at each step
    step = np.exp(change)
    local = np.stack([np.ones(len(emission)), np.exp(np.clip(emission, -30, 30))], axis=1)
    ahead, behind = np.empty_like(local), np.ones_like(local)
    now = None
    for t, n in enumerate(alive.tolist()):
        at = starts[:n] + t
        now = local[at] if t == 0 else (now[:n] @ step) * local[at]
        now = now / now.sum(1, keepdims=True)
        ahead[at] = now
    pairs = np.zeros((2, 2))
    for t in range(len(alive) - 1, 0, -1):
        at = starts[:alive[t]] + t
        message = local[at] * behind[at]
        both = ahead[at - 1][:, :, None] * step * message[:, None, :]
        pairs += (both / both.sum((1, 2), keepdims=True)).sum(0)
        back = message @ step.T
        behind[at - 1] = back / back.sum(1, keepdims=True)
    joint = ahead * behind
    return joint[:, 1] / joint.sum(1), pairs


def toxic_stems(sample: Sample, ratio: float = 20.0, chance: float = 0.05) -> set[str]:
    """Stems seen at least ``ratio`` times as often in toxic texts as in clean ones, if it is no accident: over all
    stems together, texts without toxic words would give one with probability ``chance`` at most."""
    seen = (Counter(), Counter())
    sizes, lines = np.ones(2), (set(), set())
    for text, mark in zip(sample.texts, sample.marks):
        own = {s.strip() for s in re.split(r"[.!?\n]", text)} - {""}  # nearly all texts have an empty one
        copied = len(own & lines[mark]) > 0.2 * len(own)
        lines[mark].update(own)
        if not copied:  # near copies share all their words, so only the first counts
            seen[mark].update({f for w in set(TOKEN.findall(text)) if w not in ENDS for f in features(w)})
            sizes[mark] += 1
    share = sizes[1] / sizes.sum()
    needed = np.log(len(seen[0] | seen[1]) + 1) - np.log(chance)

    def surprise(toxic: int, clean: int) -> float:
        n = toxic + clean
        return toxic * np.log(toxic / n / share) + (clean and clean * np.log(clean / n / (1 - share)))

    return {f for f, n in seen[1].items()
            if n / sizes[1] >= ratio * (seen[0][f] + 0.25) / sizes[0] and surprise(n, seen[0][f]) >= needed}


def train(sample: Sample, rounds: int = 30, rate: float = 0.5, plain: int = 10) -> Field:
    """Fit by gradient ascent on the tokens' labels. Without a toxic stem, no token counts as toxic.

    All sentences with such a stem are learnt from, and one in ``plain`` of the many others, which only tell how rare toxic
    words are.
    """
    stems = toxic_stems(sample)
    if not stems:
        return Field({}, -8.0, np.zeros((2, 2)))
    # In a clean text such a stem is no toxic token.
    chains, tags = [], []
    for text, mark in zip(sample.texts, sample.marks):
        for k, line in enumerate(re.split(r"[.!?\n]", text)):
            found = [features(w) for w in re.findall(r"\w+", line)]
            marks = [any(f in stems for f in fs) for fs in found]
            if found and (any(marks) or k % plain == 0):
                chains.append(found)
                tags.append([m and mark == 1 for m in marks])
    names = sorted(stems)
    number = {f: i for i, f in enumerate(names)}
    tokens = [fs for c in chains for fs in c]
    gold = np.array([m for ms in tags for m in ms], dtype=np.float64)
    chain = np.repeat(np.arange(len(chains)), [len(c) for c in chains])
    token, feature = np.array([(i, number[f]) for i, fs in enumerate(tokens) for f in fs if f in number]).T
    same = chain[1:] == chain[:-1]
    true_pairs = np.zeros((2, 2))
    np.add.at(true_pairs, (gold[:-1][same].astype(int), gold[1:][same].astype(int)), 1)
    weights, bias, change = np.zeros(len(names)), -2.0, np.zeros((2, 2))
    sums = [np.full(len(names), 1e-8), 1e-8, np.full((2, 2), 1e-8)]
    for _ in range(rounds):
        emission = bias + np.bincount(token, weights[feature], len(tokens))
        likely, pairs = marginals(emission, chain, change)
        miss = gold - likely
        slopes = [np.bincount(feature, miss[token], len(names)) - 0.05 * weights, miss.sum() - 0.05 * bias,
                  true_pairs - pairs - 0.05 * change]
        sums = [s + g * g for s, g in zip(sums, slopes)]
        weights, bias, change = [p + rate * g / np.sqrt(s) for p, g, s in zip((weights, bias, change), slopes, sums)]
    return Field(dict(zip(names, weights.tolist())), float(bias), change)


class Emissions(dict):
    """Weight of the toxic tag for each word seen so far; not a number for the end of a sentence."""

    def __init__(self, field: Field):
        super().__init__()
        self.field = field

    def __missing__(self, word: str) -> float:
        if word in ENDS:
            value = float("nan")
        else:
            value = self.field.bias + sum(self.field.weights.get(f, 0.0) for f in features(word))
        if len(self) >= CACHE:
            self.clear()
        self[word] = value
        return value


def spans(text: str, likely: np.ndarray, least: float) -> list[dict[str, int]]:
    """Character offsets of runs of neighbouring words whose probability reaches ``least``."""
    words = [m.span() for m in TOKEN.finditer(text) if m[0] not in ENDS]
    found, last = [], -2
    for k in np.flatnonzero(likely >= least).tolist():
        if k == last + 1 and not ENDS & set(text[words[last][1]:words[k][0]]):
            found[-1]["end"] = words[k][1]
        else:
            found.append({"start": words[k][0], "end": words[k][1]})
        last = k
    return found


SPANS = ArrayType(StructType([StructField("start", IntegerType(), False), StructField("end", IntegerType(), False)]))
SPAN_TYPE = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))


def tag_toxic(docs: DataFrame, field: Field, text: str = "text", least: float = 0.5) -> DataFrame:
    """``docs`` with ``score`` (0 to 1) and ``toxic_spans``, the character offsets of toxic words.

    Null and empty texts score 0 and have no span; repeated rows stay; columns of these names are replaced.
    """
    emissions = Emissions(field)

    def compute(texts: list[str]) -> list:
        emission, chain, owner = sentences(texts, emissions)
        likely, _ = marginals(emission, chain, field.change)
        edges = np.searchsorted(owner, np.arange(len(texts) + 1))
        scores, offsets = np.zeros(len(texts)), []
        for i, (lo, hi) in enumerate(zip(edges, edges[1:])):
            scores[i] = likely[lo:hi].max(initial=0.0)
            offsets.append(spans(texts[i], likely[lo:hi], least) if scores[i] >= least else [])
        return [scores, pa.array(offsets, SPAN_TYPE)]

    fields = StructType([StructField("score", DoubleType(), False), StructField("toxic_spans", SPANS, False)])
    return with_text_columns(docs, fields, compute, text)


def train_from(docs: DataFrame, labels: DataFrame) -> Field:
    return train(sample_labelled(docs, labels, "toxic", PER_CLASS))


def toxicity_scores(spark, base: str, threshold: float = 0.3) -> DataFrame:
    """Toxicity of every document, learnt from ``labels.toxic`` without the held-out quarter."""
    docs = read_table(spark, base, "documents").select("doc_id", "text")
    scored = tag_toxic(docs, train_from(docs, read_table(spark, base, "labels")))
    return scored.select("doc_id", held_out().alias("held_out"), "score",
                         (scored.score >= threshold).cast("int").alias("predicted"), "toxic_spans")
