"""Documents whose shingle sets are similar, by shared passages of their sets.

The hashed shingles of a set are cut into passages by their value. Similar sets differ in so few shingles that some
passages are the same in both, so each set is looked up by as many passages as can differ, and MATCHED more. The rarest are
taken: common phrases alone do not make two texts candidates.

Sets that are too small for passages are looked up by single shingles. These have one order, rare ones first. If two sets
are similar enough, their first shingles overlap: with the beginning of each set made long enough for ``m`` matches, similar
sets share at least ``m`` shingles there. Every document picks its own ``m``: a longer beginning costs more lookups but
leaves fewer candidates. A pair must share the smaller of its two numbers.

Candidates are then compared in full. Equal sets count as one from the start. A key that many sets are looked up by links
them in a chain instead of pairing them all, which puts them into one family; each family's sets are counted against each
other in place, and only one link for each set leaves the task. So no list of all pairs is ever made, and no link
is missed.

In a large corpus such chains may tie many unlike texts together. Before a family is sent to more than one task, its sets are
therefore looked up again by single shingles, those first that are rare among the sets of large families.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.batches import text_slices, texts_of
from tidewater.llm.marking import mark_ids
from tidewater.llm.shingles import BASE, mixed, set_number, shingle_sets
from tidewater.operators.graph import connected_components
from tidewater.session import materialize
from tidewater.sources.tables import read_table

CELLS, CELL_BLOCK = 1 << 21, 1 << 15  # counters of the shingle statistics; the driver holds 8 MB of them
MATCHES = (1, 2, 3, 4, 6, 8)  # shared shingles that a document may ask for
MATCHED = 3  # passages that two similar sets share at least
CUT_FROM = 75  # percentage from which passages hold enough shingles
BOUNDS = np.array([64 * 3 ** k // 2 ** k for k in range(48)])  # set sizes at which the number of passages changes
SET = np.dtype([("node", "<i8"), ("size", "<u4"), ("matches", "u1")])
PAIRED = 16  # longest list of documents whose pairs are written out
BUCKET = 2_000_000  # keys looked up in one task, about
FAMILY = 2_000_000  # shingles of documents compared in one task, about
SLICE = 4 << 20


def least_share(n, percent: int):
    """The overlap that a set of ``n`` shingles needs with any similar set."""
    return -(-n * percent // 100)


def survey(docs: DataFrame, width: int) -> DataFrame:
    """A stored row (id, node, n) for each document, node standing for its set (null if empty), and rows (block, counts)
    with each task's shingle counts."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(CELLS, dtype=np.uint32)
        for batch in batches:
            for part in text_slices(batch, "text", SLICE):
                sets = shingle_sets(texts_of(part, "text"), width)
                counts += np.bincount((np.concatenate(sets) % np.uint64(CELLS)).astype(np.int64), minlength=CELLS).astype(np.uint32)
                yield pa.RecordBatch.from_pydict({
                    "id": part.column("id"), "node": pa.array([set_number(s) if len(s) else None for s in sets], pa.int64()),
                    "n": pa.array([len(s) for s in sets], pa.int32()), "block": pa.nulls(len(sets), pa.int32()),
                    "counts": pa.nulls(len(sets), pa.binary())})
        rows = [(i, c.tobytes()) for i, c in enumerate(counts.reshape(-1, CELL_BLOCK)) if c.any()]
        yield pa.RecordBatch.from_pydict({
            "id": pa.nulls(len(rows), pa.int64()), "node": pa.nulls(len(rows), pa.int64()), "n": pa.nulls(len(rows), pa.int32()),
            "block": pa.array([r[0] for r in rows], pa.int32()), "counts": pa.array([r[1] for r in rows], pa.binary())})

    return materialize(docs.mapInArrow(run, "id long, node long, n int, block int, counts binary"), "shingle-survey")


def shingle_counts(rows: DataFrame) -> np.ndarray:
    """How often the shingles of each cell occur in the corpus: CELLS numbers, whatever its size."""
    def add(table: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(c, np.uint32).astype(np.uint64) for c in table.column("counts").to_pylist())
        return pa.table({"block": table.column("block")[:1], "counts": pa.array([np.minimum(total, 0xFFFFFFFF).astype(np.uint32).tobytes()])})

    counts = np.zeros((CELLS // CELL_BLOCK, CELL_BLOCK), dtype=np.uint32)
    for row in rows.filter("block is not null").select("block", "counts").groupBy("block").applyInArrow(add, "block int, counts binary").collect():
        counts[row["block"]] = np.frombuffer(row["counts"], np.uint32)
    return counts.reshape(-1)


def beginning(shingles: np.ndarray, counts: np.ndarray, usual: float, percent: int) -> tuple[np.ndarray, int]:
    """A set's first shingles in the common order, and how many of them a similar set shares at least.

    The number is the one of MATCHES with the smallest estimated cost: lookups, plus the documents found by them that
    share that many.
    """
    often = counts[(shingles % np.uint64(CELLS)).astype(np.int64)]
    order = np.argsort((often.astype(np.uint64) << np.uint64(32)) | (shingles >> np.uint64(32)), kind="stable")
    needed = least_share(len(shingles), percent)
    spare = len(shingles) - needed
    expected = np.cumsum(np.maximum(often[order[:spare + MATCHES[-1]]] - usual, 0) + 1)
    options = [m for m in MATCHES if m <= needed]
    best = min(options, key=lambda m: expected[spare + m - 1] * (1 + 20 / m))
    return shingles[order[:spare + best]], best


def most_different(n, percent: int):
    """How many shingles at most are in only one of two similar sets, the smaller one having ``n``."""
    return (100 - percent) * (n + 100 * n // percent) // (100 + percent)


def passages(sets: list[np.ndarray], counts: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Numbers of the passages that sets are looked up by, and the place of each one's set in the list. A passage is as rare as
    its rarest shingle.

    Sets between two BOUNDS are cut alike. One that may be similar to sets beyond the next bound is also cut as they are. Empty
    passages do not count. There are a quarter more than needed, so hardly any set fills too few, and one that does is only
    missed if every passage differs.
    """
    size = np.array([len(s) for s in sets], dtype=np.int64)
    level = np.searchsorted(BOUNDS, size, side="right")
    own, above = np.flatnonzero(level > 0), np.flatnonzero(100 * size >= percent * BOUNDS[level])
    owner, level = np.r_[own, above], np.r_[level[own], level[above] + 1]
    if not len(owner):
        return np.zeros(0, np.uint64), owner
    n = size[owner]
    ends = np.cumsum(n)
    run = np.repeat(np.arange(len(owner)), n)
    shingles = np.concatenate([sets[i] for i in owner])
    widest = most_different(BOUNDS[level] - 1, percent)
    cuts = (widest + widest // 4 + 8 + MATCHED).astype(np.uint64)
    part = ((shingles >> np.uint64(32)) * cuts[run]) >> np.uint64(32)  # ascending, as the shingles of a set are
    starts = np.flatnonzero(np.r_[True, (part[1:] != part[:-1]) | (run[1:] != run[:-1])])
    first = np.searchsorted(starts, ends - n)
    run, part = run[starts], part[starts]
    keys = mixed(np.add.reduceat(mixed(shingles + BASE), starts) + mixed(part * BASE + level[run].astype(np.uint64)))
    often = np.minimum.reduceat(counts[(shingles % np.uint64(CELLS)).astype(np.int64)], starts)
    rarest = np.lexsort((often, run))
    used = rarest[np.arange(len(starts)) - first[run] < most_different(n, percent)[run] + MATCHED]
    return keys[used], owner[run[used]]


def lookups(docs: DataFrame, counts: np.ndarray, width: int, percent: int, buckets: int, cut: bool) -> DataFrame:
    """The keys of all sets, dealt to buckets. A row holds what one slice of documents sends to one bucket: its sets and for
    each key the place of its set among them. Without ``cut``, all keys are single shingles."""
    usual = float(counts.mean())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text", SLICE):
                sets = {set_number(s): s for s in shingle_sets(texts_of(part, "text"), width) if len(s)}
                if not sets:
                    continue
                table = np.array([(k, len(s), MATCHED) for k, s in sets.items()], dtype=SET)
                found, owners = ([a] for a in passages(list(sets.values()), counts, percent)) if cut else ([], [])
                for i, s in enumerate(sets.values()):
                    if not cut or len(s) < BOUNDS[0]:
                        first, matches = beginning(s, counts, usual, percent)
                        found.append(first)
                        owners.append(np.full(len(first), i))
                        # A set that is looked up both ways must find its similar ones by either.
                        table["matches"][i] = min(matches, MATCHED) if cut and 100 * len(s) >= percent * BOUNDS[0] else matches
                keys, owner = np.concatenate(found), np.concatenate(owners)
                bucket = ((keys >> np.uint64(32)) % np.uint64(buckets)).astype(np.int64)
                order = np.argsort(bucket, kind="stable")
                edges = np.searchsorted(bucket[order], np.arange(buckets + 1))
                rows = []
                for b, (lo, hi) in enumerate(zip(edges, edges[1:])):
                    if hi > lo:
                        own = order[lo:hi]
                        used, place = np.unique(owner[own], return_inverse=True)
                        rows.append((b, keys[own].astype(np.uint32).tobytes(), place.astype(np.uint32).tobytes(), table[used].tobytes()))
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], names=["bucket", "keys", "places", "sets"])

    return docs.mapInArrow(run, "bucket long, keys binary, places binary, sets binary")


def smallest_linked(a: np.ndarray, b: np.ndarray, n: int) -> np.ndarray:
    """For each of the numbers below ``n``, the smallest one reachable by the links ``a`` - ``b``."""
    group = np.arange(n)
    while len(a):
        a, b = group[a], group[b]
        a, b = np.maximum(a, b)[a != b], np.minimum(a, b)[a != b]
        np.minimum.at(group, a, b)
        while (group[group] != group).any():
            group = group[group]
    return group


def relatives(messages: pa.Table, percent: int) -> pa.Table:
    """Pairs of sets (a, b) with the number of keys they share in a bucket and the number they need.

    Lists of more than PAIRED sets are chained in order of size instead, broken where sizes are too far apart. What hangs
    together by such chains is returned as links to its smallest member, which need nothing more.
    """
    tables = [np.frombuffer(t, SET) for t in messages.column("sets").to_pylist()]
    offsets = np.cumsum([0, *map(len, tables)])
    sets = np.concatenate(tables)
    keys = np.concatenate([np.frombuffer(k, np.uint32) for k in messages.column("keys").to_pylist()])
    places = np.concatenate([np.frombuffer(p, np.uint32) + np.int64(o) for p, o in zip(messages.column("places").to_pylist(), offsets)])
    nodes, first, same = np.unique(sets["node"], return_index=True, return_inverse=True)
    size, matches = sets["size"][first].astype(np.int64), sets["matches"][first].astype(np.int64)
    # One entry for each key and set, by key and then size.
    by_size = np.argsort(size, kind="stable")
    rank = np.empty_like(by_size)
    rank[by_size] = np.arange(len(by_size))
    entries = np.unique(keys.astype(np.uint64) << np.uint64(32) | rank[same[places]].astype(np.uint64))
    token, node = entries >> np.uint64(32), by_size[(entries & np.uint64(0xFFFFFFFF)).astype(np.int64)]
    starts = np.flatnonzero(np.r_[True, token[1:] != token[:-1]])
    length = np.repeat(np.diff(np.r_[starts, len(token)]), np.diff(np.r_[starts, len(token)]))
    # Long lists: every set is linked to the smallest one that it can be reached from.
    chain = (token[:-1] == token[1:]) & (length[1:] > PAIRED) & (size[node[:-1]] >= least_share(size[node[1:]], percent))
    group = smallest_linked(node[:-1][chain], node[1:][chain], len(nodes))
    chained = np.flatnonzero(group != np.arange(len(nodes)))
    found = []
    for step in range(1, PAIRED):
        a, b = node[:-step], node[step:]
        ok = (token[:-step] == token[step:]) & (length[step:] <= PAIRED) & (group[a] != group[b])
        ok &= size[a] >= least_share(size[b], percent)
        found.append(a[ok] * len(nodes) + b[ok])
    keys, shared = np.unique(np.concatenate(found), return_counts=True)
    a, b = keys // len(nodes), keys % len(nodes)
    return pa.table({"a": nodes[np.r_[a, chained]], "b": nodes[np.r_[b, group[chained]]],
                     "shared": np.r_[shared, np.ones_like(chained)],
                     "needed": np.r_[np.minimum(matches[a], matches[b]), np.zeros_like(chained)]})


def candidates(docs: DataFrame, rows: DataFrame, width: int, percent: int, cut: bool) -> DataFrame:
    """``node, group_id`` of the sets that may have similar ones, which are all in the same group. ``rows`` is the survey of ``docs``."""
    total = rows.agg(F.sum("n")).first()[0] or 0
    buckets = 1 + total * (100 - percent) * 17 // 1000 // BUCKET
    sent = lookups(docs, shingle_counts(rows), width, percent, buckets, cut)
    pairs = (sent.groupBy("bucket").applyInArrow(lambda t: relatives(t, percent), "a long, b long, shared long, needed long")
             .groupBy("a", "b").agg(F.sum("shared").alias("shared"), F.min("needed").alias("needed")).filter("shared >= needed"))
    return connected_components(pairs.select("a", "b"))


def split_large(related: DataFrame, docs: DataFrame, width: int, percent: int) -> DataFrame:
    """``related`` with families of more than FAMILY shingles split into those that single shingles leave."""
    large = related.groupBy("group_id").agg(F.sum("n").alias("weight")).filter(F.col("weight") > FAMILY).select("group_id")
    if large.isEmpty():
        return related
    sets = related.join(large, "group_id", "left_semi").drop("group_id")
    ids = sets.select(F.col("id").alias("_id"))
    own = mark_ids(docs, sets.select("id"), "id").filter("_marked").join(ids, F.col("id").eqNullSafe(F.col("_id")), "left_semi").select("id", "text")
    families = candidates(own, survey(own, width), width, percent, cut=False)
    return materialize(related.join(large, "group_id", "left_anti").unionByName(sets.join(families, "node")), "shingle-families-split")


def compare(table: pa.Table, width: int, percent: int) -> pa.Table:
    """Compare all sets of a family, or of two parts of a large one.

    Returns rows (a, b) that link each set to the smallest one of its group, and rows (a, links) with the number of
    documents that a set's documents are linked to, equal sets aside. Pairs inside one part count only where that part is
    alone.
    """
    rows = {}
    texts = table.column("text").to_pylist()
    for s, part, copies in zip(shingle_sets([t or "" for t in texts], width), table.column("part").to_pylist(), table.column("copies").to_pylist()):
        if len(s):
            rows.setdefault(set_number(s), (s, part, copies))
    rows = dict(sorted(rows.items()))
    nodes = np.array(list(rows), dtype=np.int64)
    sets = [r[0] for r in rows.values()]
    part, copies = np.array([r[1] for r in rows.values()], dtype=np.int64), np.array([r[2] for r in rows.values()], dtype=np.int64)
    size = np.array([len(s) for s in sets], dtype=np.int64)
    owner = np.repeat(np.arange(len(sets)), size)
    _, token = np.unique(np.concatenate([*sets, np.zeros(0, np.uint64)]), return_inverse=True)
    listed = owner[np.argsort(token, kind="stable")]
    spread = np.bincount(token)
    start = np.cumsum(spread) - spread
    ends = np.cumsum(size)
    group, links = np.arange(len(sets)), np.zeros(len(sets), np.int64)
    alone = len(np.unique(part)) < 2
    for i in range(len(sets)):
        own = token[ends[i] - size[i]:ends[i]]
        own = own[spread[own] > 1]
        many = spread[own]
        if not len(own):
            continue
        at = np.repeat(start[own] - (np.cumsum(many) - many), many) + np.arange(many.sum())
        shared = np.bincount(listed[at], minlength=len(sets))
        near = np.flatnonzero(100 * shared >= percent * (size[i] + size - shared))
        near = near[near != i]
        links[i] = copies[near if alone else near[part[near] != part[i]]].sum()
        _, one = np.unique(group[near], return_index=True)
        for j in near[one]:
            if group[j] != group[i]:
                low, high = sorted((group[i], group[j]))
                group[group == high] = low
    joined = np.flatnonzero(group != np.arange(len(sets)))
    linked = np.flatnonzero(links)
    return pa.table({"a": nodes[np.r_[joined, linked]], "b": pa.concat_arrays([pa.array(nodes[group[joined]]), pa.nulls(len(linked), pa.int64())]),
                     "links": np.r_[np.zeros_like(joined), links[linked]]})


def link_similar(docs: DataFrame, width: int = 5, percent: int = 80, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """doc_id, n_shingles, component_id and n_links of each row of ``docs``.

    Two documents are linked when 100 * shared shingles >= ``percent`` * shingles of both; component_id is the smallest id
    reachable by links, and n_links counts the documents linked directly. Null, empty and blank texts have no shingles and no
    link. Repeated rows are linked with each other.
    """
    own = docs.select(F.col(doc_id).cast("long").alias("id"), F.col(text).alias("text"))
    rows = survey(own, width)
    members = rows.filter("block is null").select("id", "node", "n")
    families = candidates(own, rows, width, percent, cut=percent >= CUT_FROM)
    sets = members.filter("node is not null").groupBy("node").agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("copies"), F.max("n").alias("n"))
    related = split_large(materialize(sets.join(families, "node"), "shingle-families"), own, width, percent)
    # Small families share a task; a large one is cut into parts, and every two parts meet in a task.
    weight = related.groupBy("group_id").agg(F.sum("n").alias("weight")).withColumn("parts", F.ceil(F.col("weight") / FAMILY))
    tasks = 1 + (related.agg(F.sum("n")).first()[0] or 0) * 2 // FAMILY
    part = F.pmod(F.xxhash64("node"), F.col("parts"))
    meetings = F.explode(F.transform(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1), lambda p: F.struct(
        F.least(p, F.col("part")).alias("low"), F.greatest(p, F.col("part")).alias("high"))))
    single = F.col("parts") == 1
    placed = (related.join(weight, "group_id").withColumn("part", part).withColumn("meeting", meetings)
              .select(F.col("id").alias("_id"), "copies", F.when(single, 0).otherwise(F.col("part")).alias("part"),
                      F.when(single, F.pmod(F.xxhash64("group_id"), F.lit(tasks))).otherwise(F.col("group_id")).alias("place"),
                      F.when(single, -1).otherwise(F.col("meeting.low")).alias("low"), F.when(single, -1).otherwise(F.col("meeting.high")).alias("high")))
    compared = mark_ids(own, related.select("id"), "id").filter("_marked").join(placed, F.col("id").eqNullSafe(F.col("_id"))).select("text", "copies", "part", "place", "low", "high")
    found = materialize(compared.groupBy("place", "low", "high").applyInArrow(lambda t: compare(t, width, percent), "a long, b long, links long"), "shingle-links")
    groups = connected_components(found.filter("b is not null").select("a", "b"))
    smallest = groups.join(sets.select("node", "id"), "node")
    first = smallest.groupBy("group_id").agg(F.min("id").alias("first"))
    links = found.filter("b is null").groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("links"))
    known = (sets.select("node", "copies", F.col("id").alias("own")).join(groups.join(first, "group_id").select("node", "first"), "node", "left")
             .join(links, "node", "left")
             .select("node", F.coalesce("first", "own").alias("component"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links")))
    return members.join(known, "node", "left").select(
        F.col("id").alias("doc_id"), F.col("n").cast("long").alias("n_shingles"), F.coalesce("component", "id").alias("component_id"),
        F.coalesce("links", F.lit(0)).cast("long").alias("n_links"))


def drop_similar(docs: DataFrame, width: int = 5, percent: int = 80, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` without those that have a smaller id in their component. Rows that share the smallest id all stay."""
    later = link_similar(docs, width, percent, doc_id, text).filter("doc_id != component_id").select(F.col("doc_id").alias("_id"))
    return docs.join(later.distinct(), F.col(f"`{doc_id}`") == F.col("_id"), "left_anti")


def similar_documents(spark, base: str) -> DataFrame:
    """Components of documents that share 85 in 100 of their four-word shingles."""
    return link_similar(read_table(spark, base, "documents"), width=4, percent=85)
