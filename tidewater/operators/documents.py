"""Search, facets and updates over JSON document tables.

A document table has ``_index, _id`` plus typed fields (nested objects as
structs). Search clauses are ``Column`` predicates with exact, unscored
semantics, so they compose with ``&``/``|`` and push down to the scan.
"""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.functions.encoding import iso_utc
from tidewater.operators.ordering import top_k

DOC_KEY = ["_index", "_id"]


# ---------------------------------------------------------------- clauses

def range_clause(field: str, gte=None, lte=None) -> Column:
    """``gte <= field <= lte``; a null field never matches."""
    c = F.col(field)
    cond = c.isNotNull()
    if gte is not None:
        cond = cond & (c >= gte)
    if lte is not None:
        cond = cond & (c <= lte)
    return cond


def terms_clause(field: str, values, is_array: bool = False) -> Column:
    """Exact match on any listed value; an array field matches when any element does."""
    vals = list(dict.fromkeys(values))
    if is_array:
        return F.coalesce(F.exists(F.col(field), lambda x: x.isin(vals)), F.lit(False))
    return F.coalesce(F.col(field).isin(vals), F.lit(False))


def exists_clause(field: str, is_array: bool = False) -> Column:
    """The field has a value; an array needs at least one non-null element."""
    if is_array:
        return F.coalesce(F.exists(F.col(field), lambda x: x.isNotNull()), F.lit(False))
    return F.col(field).isNotNull()


def bool_clause(*clauses: Column) -> Column:
    """AND of all clauses; with none every document matches."""
    return reduce(operator.and_, clauses, F.lit(True))


def geo_box_clause(field: str, top_left: tuple, bottom_right: tuple) -> Column:
    """Point inside a latitude/longitude box, edges included; handles boxes
    crossing 180 degrees."""
    (top, left), (bottom, right) = top_left, bottom_right
    lat, lon = F.col(f"{field}.lat"), F.col(f"{field}.lon")
    lat_ok = lat.between(bottom, top)
    lon_ok = lon.between(left, right) if left <= right else ((lon >= left) | (lon <= right))
    return F.coalesce(lat_ok & lon_ok, F.lit(False))


def search(docs: DataFrame, *clauses: Column) -> DataFrame:
    return docs.filter(bool_clause(*clauses))


def search_many(tables, *clauses: Column) -> DataFrame:
    """One query over several document tables; missing columns are null."""
    merged = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), tables)
    return search(merged, *clauses)


# ---------------------------------------------------------------- aggregations

def terms_facet(docs: DataFrame, field: str, size: int = 10) -> DataFrame:
    """Most frequent values: ``rank, key, doc_count`` by count, then key."""
    counts = (docs.filter(F.col(field).isNotNull())
              .groupBy(F.col(field).alias("key")).agg(F.count(F.lit(1)).alias("doc_count")))
    return top_k(counts, [F.col("doc_count").desc(), F.col("key").asc()], size).select("rank", "key", "doc_count")


def cardinality(docs: DataFrame, field: str, exact: bool = False, rsd: float = 0.01) -> DataFrame:
    """Distinct non-null values: HyperLogLog++ estimate, or exact."""
    agg = F.count_distinct(field) if exact else F.approx_count_distinct(field, rsd)
    return docs.agg(agg.cast("double").alias("n_approx"))


def search_page(docs: DataFrame, sort, offset: int = 0, size: int = 10, fields=None) -> DataFrame:
    """One page of hits in ``sort`` order (ties by ``_index, _id``), numbered from 1.

    ``offset + size`` rows at most leave each partition (a bounded top-k).
    """
    order = list(sort) + [F.col("_index").asc(), F.col("_id").asc()]
    first = docs.orderBy(*order).limit(offset + size)
    numbered = first.withColumn("pos", F.row_number().over(Window.orderBy(*order)).cast("int"))
    page = numbered.filter(F.col("pos") > offset).withColumn("pos", (F.col("pos") - offset).cast("int"))
    cols = ["pos", *DOC_KEY] + ([f for f in fields if f not in DOC_KEY] if fields else
                                [c for c in docs.columns if c not in DOC_KEY])
    return page.select(*cols)


def get_documents(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Documents named by ``(_index, _id)`` pairs of ``ids``."""
    return docs.join(ids.select(*DOC_KEY).distinct(), DOC_KEY, "left_semi")


# ---------------------------------------------------------------- updates

POST_FIELDS = ["user", "post_date", "message", "location", "sex"]


def upsert_documents(docs: DataFrame, changes: DataFrame, fields=POST_FIELDS) -> DataFrame:
    """'index' changes: per id the greatest ``seq`` replaces the whole document
    or inserts it."""
    idx = changes.filter(F.col("op") == "index")
    newest = (idx.groupBy(*DOC_KEY).agg(F.max_by(F.struct(*fields), "seq").alias("d"))
              .select(*DOC_KEY, *[F.col(f"d.{f}").alias(f) for f in fields]))
    kept = docs.join(newest.select(*DOC_KEY), DOC_KEY, "left_anti")
    return kept.select(*DOC_KEY, *fields).unionByName(newest)


def patch_documents(docs: DataFrame, changes: DataFrame, fields=("user", "post_date", "message", "location")) -> DataFrame:
    """'patch' changes in ``seq`` order on existing documents: each field takes
    the value of the last patch that sets it (non-null)."""
    p = changes.filter(F.col("op") == "patch")
    last = [F.max_by(F.col(f), F.when(F.col(f).isNotNull(), F.col("seq"))).alias(f"_p_{f}") for f in fields]
    patches = p.groupBy(*DOC_KEY).agg(*last)
    joined = docs.join(patches, DOC_KEY, "left")
    out = [F.coalesce(F.col(f"_p_{f}"), F.col(f)).alias(f) if f in fields else F.col(f) for f in docs.columns
           if f not in DOC_KEY]
    return joined.select(*DOC_KEY, *out)


def update_documents(docs: DataFrame, changes: DataFrame, field: str = "sex") -> DataFrame:
    """'set' changes: the greatest ``seq`` per document sets ``field``, adding
    it where missing; unknown ids are ignored."""
    s = changes.filter(F.col("op") == "set")
    newest = s.groupBy(*DOC_KEY).agg(F.max_by(F.col(field), "seq").alias("_new"), F.lit(True).alias("_hit"))
    joined = docs.join(newest, DOC_KEY, "left")
    out = [F.when(F.col("_hit"), F.col("_new")).otherwise(F.col(c)).alias(c) if c == field else F.col(c)
           for c in docs.columns if c not in DOC_KEY]
    return joined.select(*DOC_KEY, *out)


def apply_doc_changes(docs: DataFrame, changes: DataFrame, fields=POST_FIELDS) -> DataFrame:
    """Mixed 'index', 'patch' and 'set' changes in ``seq`` order, each seeing the
    document as the earlier ones left it. Only documents named by a change go
    through the per-document fold; the rest pass through unchanged."""
    ev = F.struct("seq", "op", F.struct(*fields).alias("d")).alias("e")
    events = changes.select(*DOC_KEY, ev).groupBy(*DOC_KEY).agg(F.array_sort(F.collect_list("e")).alias("events"))
    current = docs.select(*DOC_KEY, F.struct(*fields).alias("doc"))
    patched = ", ".join(f"'{f}', " + f"coalesce(e.d.{f}, acc.doc.{f})" for f in fields)
    with_sex = ", ".join(f"'{f}', " + ("e.d.sex" if f == "sex" else f"acc.doc.{f}") for f in fields)
    fold = f"""aggregate(events, named_struct('live', doc IS NOT NULL, 'doc', doc), (acc, e) ->
      CASE WHEN e.op = 'index' THEN named_struct('live', true, 'doc', e.d)
           WHEN e.op = 'patch' AND acc.live THEN named_struct('live', true, 'doc', named_struct({patched}))
           WHEN e.op = 'set' AND acc.live THEN named_struct('live', true, 'doc', named_struct({with_sex}))
           ELSE acc END)"""
    folded = (events.join(current, DOC_KEY, "left")
              .select(*DOC_KEY, F.expr(fold).alias("r"))
              .filter("r.live")
              .select(*DOC_KEY, *[F.col(f"r.doc.{f}").alias(f) for f in fields]))
    untouched = docs.join(events.select(*DOC_KEY), DOC_KEY, "left_anti").select(*DOC_KEY, *fields)
    return untouched.unionByName(folded)


# ---------------------------------------------------------------- export

def to_json_lines(docs: DataFrame, renames: dict | None = None, time_fields=("post_date",)) -> DataFrame:
    """``_index, _id, json``: one JSON object per document. Null fields are
    left out (also inside nested objects, and an object whose fields are all
    null), times are ISO-8601 with offset in UTC, and keys may be renamed."""
    renames = renames or {}
    parts = []
    for f in docs.columns:
        c = F.col(f)
        dtype = docs.schema[f].dataType.typeName()
        if f in time_fields:
            c = iso_utc(c)
        elif dtype == "struct":
            sub = docs.schema[f].dataType.fieldNames()
            c = F.when(reduce(operator.or_, [F.col(f)[s].isNotNull() for s in sub]), F.col(f))
        elif dtype == "binary":
            c = F.base64(c)
        parts.append(c.alias(renames.get(f, f)))
    return docs.select(*DOC_KEY, F.to_json(F.struct(*parts), {"ignoreNullFields": "true"}).alias("json"))
