"""Checks for jobs whose result SQL cannot state: brute-force folds in Python,
tolerances of estimates, laws of layout-dependent labels, exact round trips,
and small hand-built inputs with odd rows."""

import json
import random
from collections import defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tidewater.functions.text import tokenize
from tidewater.operators import cell_updates as U
from tidewater.operators import text as T
from tidewater.operators.graph import connected_components
from tidewater.plans import cell_jobs, doc_jobs, probe_jobs, search_jobs

DEFAULT_TS = U.DEFAULT_TS


def _table(base, name):
    return pq.read_table(f"{base}/{name}.parquet").to_pylist()


# ---------------------------------------------------------------- tokenizers and small inputs

def test_tokenizers_on_odd_lines(spark):
    rows = [(" a  b ",), ("",), ("  ",), ("To be,\tor",)]
    df = spark.createDataFrame(rows, "line string")
    got = {t: [r[0] for r in df.select(tokenize(F.col("line"), t)).collect()] for t in ("space", "whitespace", "word")}
    assert got["space"] == [["", "a", "", "b"], [""], [], ["To", "be,\tor"]]
    assert got["whitespace"] == [["a", "b"], [], [], ["To", "be,", "or"]]
    assert got["word"] == [["a", "b"], [], [], ["to", "be", "or"]]


def test_word_count_and_groups_small(spark):
    df = spark.createDataFrame([("oak fir",), ("oak elm",), ("ash yew elm",)], "line string")
    assert {r.word: r.n for r in T.word_count(df).collect()} == {"oak": 2, "fir": 1, "ash": 1, "yew": 1, "elm": 2}
    assert {r.n: r.words for r in T.frequency_groups(df).collect()} == {2: "elm,oak", 1: "ash,fir,yew"}


def test_keyword_count_small(spark):
    df = spark.createDataFrame([("hello hello hello",), ("othello",), ("Hello",)], "line string")
    r = T.keyword_count(df, "hello").first()
    assert (r.n_tokens, r.n_lines) == (3, 2)


def test_inverted_index_small(spark):
    df = spark.createDataFrame([("file1", "x y x"), ("file2", "y")], "path string, line string")
    got = {r.word: r.postings for r in T.inverted_index(df).collect()}
    assert got == {"x": "file1:2;", "y": "file1:1;file2:1;"}


def test_assemble_records_marker_in_body(spark):
    rows = [("f", 0, "noise"), ("f", 1, "0x01"), ("f", 2, "Disk full\r"), ("f", 3, "0x02"), ("f", 4, "Free")]
    df = spark.createDataFrame(rows, "path string, line_no long, line string")
    got = sorted(tuple(r) for r in T.assemble_records(df).collect())
    assert got == [("f", 1, "0x01", "Disk full", "0x02"), ("f", 3, "0x02", "Free", None)]


# ---------------------------------------------------------------- folds against brute force

def _fold_cells(versions, changes):
    state = defaultdict(dict)
    for v in versions:
        state[(v["rowkey"], v["family"], v["qualifier"])][v["ts"]] = bytes(v["value"])

    def cur(cell):
        d = state.get(cell)
        return d[max(d)] if d else None

    def as_int(b):
        if b is None:
            return None
        t = b.decode("utf-8", "replace").strip(" ")
        s = t[1:] if t[:1] in "+-" else t
        return int(t) if s.isdigit() and s.isascii() and -2**63 <= int(t) < 2**63 else None

    for c in sorted(changes, key=lambda c: c["seq"]):
        op = c["op"].lower()
        ts = c["ts"] if c["ts"] is not None else DEFAULT_TS
        cell = (c["rowkey"], c["family"], c["qualifier"])
        val = bytes(c["value"]) if c["value"] is not None else None
        if op == "put":
            state[cell][ts] = val
        elif op == "check_put":
            exp = bytes(c["expected"]) if c["expected"] is not None else None
            now = cur(cell)
            if (exp is None and not state.get(cell)) or (now is not None and now == exp):
                state[cell][ts] = val
        elif op == "append":
            state[cell][ts] = (cur(cell) or b"") + (val or b"")
        elif op == "increment":
            now = cur(cell)
            start = 0 if not state.get(cell) else as_int(now)
            delta = as_int(val)
            if start is not None and delta is not None:
                state[cell][ts] = str(start + delta).encode()
        elif op == "delete_latest":
            d = state.get(cell)
            if d:
                del d[max(d)]
        elif op == "delete_family":
            for k in list(state):
                if k[0] == c["rowkey"] and k[1] == c["family"]:
                    state[k].clear()
        elif op == "delete_row":
            for k in list(state):
                if k[0] == c["rowkey"]:
                    state[k].clear()
    return sorted(((k[0], k[1], k[2], ts, v) for k, d in state.items() for ts, v in d.items()),
                  key=_cell_order)


def _cell_order(row):
    return [(v is None, v) if v is not None else (True, 0) for v in row]


def _b(v):
    return b"<null>" if v is None else bytes(v)


def test_apply_changes_matches_sequential_fold(spark, base):
    got = sorted(((r.rowkey, r.family, r.qualifier, r.ts, _b(r.value))
                 for r in cell_jobs.apply_changes(spark, base).collect()), key=_cell_order)
    want = [(a, b, c, d, _b(e)) for a, b, c, d, e in _fold_cells(_table(base, "cell_versions"), _table(base, "cell_changes"))]
    assert got == want


def test_apply_changes_on_odd_rows(spark, odd):
    got = sorted(((r.rowkey, r.family, r.qualifier, r.ts, _b(r.value))
                 for r in cell_jobs.apply_changes(spark, odd).collect()), key=_cell_order)
    want = [(a, b, c, d, _b(e)) for a, b, c, d, e in _fold_cells(_table(odd, "cell_versions"), _table(odd, "cell_changes"))]
    assert got == want


def test_apply_changes_on_busy_cells(spark):
    rng, ops = random.Random(6), ["put", "put", "increment", "increment", "increment", "append", "append", "check_put", "delete_latest", "delete_family"]
    cells = [("r", "f", f"q{i % 3}", i // 3, b"5") for i in range(12)]
    changes, op = [], "put"
    for seq in range(600):
        op = rng.choice(ops) if rng.random() < 0.4 else op
        column = (None, None) if op == "delete_row" else ("f", None) if op == "delete_family" else ("f", f"q{rng.randrange(3)}")
        value = rng.choice([b"1", b"20", b"-3", b"x", None]) if rng.random() < 0.3 else b"2"
        changes.append((seq, op, "r", *column, rng.choice([None, seq, 3, 5, 7]), value, rng.choice([None, b"2", b"5"])))
    columns = "rowkey string, family string, qualifier string, ts long, value binary"
    got = U.apply_changes(spark.createDataFrame(cells, columns),
                          spark.createDataFrame(changes, f"seq long, op string, {columns}, expected binary")).collect()
    names = ["rowkey", "family", "qualifier", "ts", "value"]
    want = _fold_cells([dict(zip(names, c)) for c in cells], [dict(zip(["seq", "op", *names, "expected"], c)) for c in changes])
    assert sorted((r.rowkey, r.family, r.qualifier, r.ts, _b(r.value)) for r in got) == sorted((*w[:4], _b(w[4])) for w in want)


def test_a_hundred_thousand_increments_of_one_cell(spark):
    columns = "rowkey string, family string, qualifier string, ts long, value binary"
    changes = spark.range(100_000).selectExpr("id as seq", "'increment' as op", "'r' as rowkey", "'f' as family", "'q' as qualifier", "id as ts",
                                              "cast('1' as binary) as value", "cast(null as binary) as expected")
    made = U.apply_changes(spark.createDataFrame([("r", "f", "q", 50_000, b"7")], columns), changes)
    values = {r.ts: int(bytes(r.value)) for r in made.collect()}
    full = U.apply_changes(spark.createDataFrame([("r", "f", "q", -1, str(2**63 - 1).encode())], columns), changes.filter("seq = 0")).collect()
    assert [r.ts for r in full] == [-1]
    assert len(values) == 100_000 and values[10] == 8 and values[50_000] == 8 and values[99_999] == 7 + 50_000


def test_apply_doc_changes_matches_sequential_fold(spark, base):
    fields = ["user", "post_date", "message", "location", "sex"]
    docs = {(p["_index"], p["_id"]): {f: p[f] for f in fields} for p in _table(base, "posts")}
    for c in sorted(_table(base, "doc_changes"), key=lambda c: c["seq"]):
        key = (c["_index"], c["_id"])
        if c["op"] == "index":
            docs[key] = {f: c[f] for f in fields}
        elif c["op"] == "patch" and key in docs:
            for f in ["user", "post_date", "message", "location"]:
                if c[f] is not None:
                    docs[key][f] = c[f]
        elif c["op"] == "set" and key in docs:
            docs[key]["sex"] = c["sex"]
    got = {(r["_index"], r["_id"]): (r.user, r.message, r.sex, r.location.asDict() if r.location else None)
           for r in doc_jobs.apply_doc_changes(spark, base).collect()}
    want = {k: (d["user"], d["message"], d["sex"], d["location"]) for k, d in docs.items()}
    assert got == want


def test_upsert_is_idempotent(spark, base):
    from tidewater.sources.tables import cell_changes, cells
    once = U.upsert_cells(cells(spark, base), cell_changes(spark, base))
    twice = U.upsert_cells(once, cell_changes(spark, base))
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0


# ---------------------------------------------------------------- estimates, laws and round trips


def test_cardinality_within_five_percent(spark, base):
    docs = [d for d in _table(base, "track_docs") if d["msg_type"] == "3" and d["mac_address"] is not None]
    exact = len({d["mac_address"] for d in docs})
    got = doc_jobs.cardinality_approx(spark, base).first().n_approx
    assert abs(got - exact) <= 0.05 * exact


def test_device_daily_macs_within_five_percent(spark, base):
    s = probe_jobs.valid_sightings(spark, base)
    exact = {(r.dev_no, r.day): r.n for r in s.groupBy("dev_no", F.date_from_unix_date(
        F.floor(F.col("collect_time") / 86400000).cast("int")).alias("day")).agg(
        F.count_distinct(F.lower("mac")).alias("n")).collect()}
    got = {(r.dev_no, r.day): r.n_macs_approx for r in probe_jobs.device_daily_macs_approx(spark, base).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def test_heavy_hitters_cover_one_percent_terms(spark, base):
    got = search_jobs.search_heavy_hitters_approx(spark, base).collect()
    assert got and all(r.share_approx >= 0.005 for r in got)


def test_tag_partition_laws(spark, base):
    rows = probe_jobs.tag_partition(spark, base).join(
        spark.read.parquet(f"{base}/posts.parquet").select("_index", "_id", "user"), ["_index", "_id"]).collect()
    for r in rows:
        if r.user is None:
            assert r.label is None
        else:
            head, _, n = r.label.rpartition("_")
            assert head == r.user and int(n) >= 1


def test_partition_profile_sums_to_rows(spark, base):
    total = sum(r.n for r in probe_jobs.partition_profile(spark, base).collect())
    assert total == spark.read.parquet(f"{base}/probe_messages.parquet").count()


def test_export_json_round_trip(spark, base):
    posts = {(p["_index"], p["_id"]): p for p in _table(base, "posts")}
    for r in doc_jobs.export_json(spark, base).collect():
        doc = json.loads(r.json)
        p = posts[(r["_index"], r["_id"])]
        assert doc.get("user") == p["user"] and doc.get("message") == p["message"]
        assert all(v is not None for v in doc.values())
        if p["post_date"] is not None:
            assert doc["postDate"].endswith("+00:00") and len(doc["postDate"]) == 29


def test_random_split_is_disjoint_and_complete(spark, base):
    parts = doc_jobs.random_split(spark, base)
    assert parts.count() == spark.read.parquet(f"{base}/posts.parquet").count()
    assert set(r.split for r in parts.select("split").distinct().collect()) <= {0, 1}


def test_connected_components_small(spark):
    edges = spark.createDataFrame([("a", "x"), ("b", "x"), ("c", "y"), ("y", "d")], "a string, b string")
    nodes = spark.createDataFrame([("e",)], "node string")
    got = {r.node: r.group_id for r in connected_components(edges, nodes).collect()}
    assert got == {"a": "a", "b": "a", "x": "a", "c": "c", "y": "c", "d": "c", "e": "e"}


def test_mac_identity_groups_match_union_find(spark, base):
    rows = probe_jobs.mac_identity_groups(spark, base).collect()
    s = probe_jobs.valid_sightings(spark, base).collect()
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for r in s:
        m = r.mac.lower()
        find(m)
        for link in (r.link_body_mac_id, r.link_face_mac_id, r.link_rfid_mac_id, r.link_vehicle_mac_id):
            if link:
                a, b = find(m), find(link)
                if a != b:
                    parent[max(a, b)] = min(a, b)
    groups = defaultdict(list)
    for n in list(parent):
        groups[find(n)].append(n)
    smallest = {n: min(members) for members in groups.values() for n in members}
    assert {r.node: r.group_id for r in rows} == smallest


@pytest.mark.parametrize("job", [cell_jobs.filter_value, cell_jobs.cell_word_count, cell_jobs.value_counts_to_table])
def test_decoding_jobs_match_python_decode(spark, base, job):
    versions = _table(base, "cell_versions")
    cur = {}
    for v in versions:
        k = (v["rowkey"], v["family"], v["qualifier"])
        if k not in cur or v["ts"] > cur[k]["ts"]:
            cur[k] = v
    text = {k: bytes(v["value"]).decode("utf-8", "replace") for k, v in cur.items()}
    first = {}
    for k in sorted(cur):
        first.setdefault(k[0], text[k])
    got = job(spark, base).collect()
    if job is cell_jobs.filter_value:
        assert sorted((r.rowkey, r.family, r.qualifier) for r in got) == sorted(k for k, t in text.items() if "an" in t.lower())
    elif job is cell_jobs.cell_word_count:
        want = defaultdict(int)
        for t in first.values():
            toks = [""] if t == "" else t.rstrip(" ").split(" ") if t.strip(" ") else []
            for w in toks:
                want[w] += 1
        assert {r.word: r.n for r in got} == dict(want)
    else:
        want = defaultdict(int)
        for t in first.values():
            want[t] += 1
        assert {r.rowkey: int(r.value) for r in got} == dict(want)
