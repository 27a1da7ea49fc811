"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os

import duckdb


def duck(base: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in glob.glob(os.path.join(base, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return _norm(v.asDict())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def spark_rows(df):
    rows = df.collect()
    out = []
    for r in rows:
        vals = []
        for v in r:
            if isinstance(v, dt.datetime) and v.tzinfo is None:
                # pyspark returns naive local time; make it UTC
                v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
            vals.append(_norm(v))
        out.append(tuple(vals))
    return out


def _key(row):
    return tuple((x is None, str(type(x)), x if not isinstance(x, tuple) else repr(x)) for x in row)


def assert_same(df, base: str, sql: str, check_names: bool = True):
    cols, drows = duck(base, sql)
    if check_names:
        assert list(df.columns) == cols, (df.columns, cols)
    srows = spark_rows(df)
    drows = [tuple(_norm(v) for v in r) for r in drows]
    assert len(srows) == len(drows), (len(srows), len(drows))
    s_sorted = sorted(srows, key=_key)
    d_sorted = sorted(drows, key=_key)
    for a, b in zip(s_sorted, d_sorted):
        assert a == b, (a, b)
