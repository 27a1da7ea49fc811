"""Jobs over the device-track and post document tables: searches, facets,
paging, lookups, updates, export, sampling and row numbering."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater import sinks
from tidewater.operators import documents as D
from tidewater.operators import monitoring as M
from tidewater.operators import sampling as S
from tidewater.operators.ordering import with_position
from tidewater.session import materialize, work_path
from tidewater.sources.tables import read_table

DAY4 = 1772668800000  # 2026-03-05 00:00 UTC
BOX = ((39.990481, 116.277144), (39.927323, 116.405638))
_BOX_SQL = "location.lat BETWEEN 39.927323 AND 39.990481 AND location.lon BETWEEN 116.277144 AND 116.405638"


def _tracks(spark, base):
    return read_table(spark, base, "track_docs")


def _posts(spark, base):
    return read_table(spark, base, "posts")


def _changes(spark, base):
    return read_table(spark, base, "doc_changes")


def _write_back(spark, df, name):
    path = work_path(spark, name)
    sinks.write_table(df, path)
    return spark.read.parquet(path)


def search_range(spark: SparkSession, base: str) -> DataFrame:
    hits = D.search(_tracks(spark, base), D.range_clause("collect_time", 1772409600000, 1772496000000))
    return hits.select("_index", "_id", "collect_time")


SEARCH_RANGE_SQL = "SELECT _index, _id, collect_time FROM track_docs WHERE collect_time BETWEEN 1772409600000 AND 1772496000000"


def search_terms(spark: SparkSession, base: str) -> DataFrame:
    c = D.terms_clause("msg_type", ["3", "3", "5"]) | D.terms_clause("link_ids", ["F-00000007", "B-00000011"], is_array=True)
    return D.search(_tracks(spark, base), c).select("_index", "_id")


SEARCH_TERMS_SQL = """SELECT _index, _id FROM track_docs WHERE coalesce(msg_type IN ('3', '5'), false)
OR coalesce(len(list_filter(link_ids, lambda x: x IN ('F-00000007', 'B-00000011'))) > 0, false)"""


def search_exists(spark: SparkSession, base: str) -> DataFrame:
    return D.search(_tracks(spark, base), D.exists_clause("link_ids", is_array=True)).select("_index", "_id")


SEARCH_EXISTS_SQL = "SELECT _index, _id FROM track_docs WHERE coalesce(len(list_filter(link_ids, lambda x: x IS NOT NULL)) > 0, false)"


def search_bool(spark: SparkSession, base: str) -> DataFrame:
    hits = D.search(_tracks(spark, base),
                    D.range_clause("start_time", 0, DAY4), D.range_clause("end_time", 0, DAY4),
                    D.exists_clause("collect_time"), D.exists_clause("msg_type"), D.terms_clause("msg_type", ["3"]))
    return hits.select("_index", "_id")


SEARCH_BOOL_SQL = f"""SELECT _index, _id FROM track_docs WHERE start_time BETWEEN 0 AND {DAY4} AND end_time BETWEEN 0 AND {DAY4}
AND collect_time IS NOT NULL AND msg_type = '3'"""


def search_geo_box(spark: SparkSession, base: str) -> DataFrame:
    return D.search(_posts(spark, base), D.geo_box_clause("location", *BOX)).select("_index", "_id", "user")


SEARCH_GEO_BOX_SQL = f"SELECT _index, _id, user FROM posts WHERE {_BOX_SQL}"


def search_many(spark: SparkSession, base: str) -> DataFrame:
    tables = [_tracks(spark, base), _posts(spark, base)]
    return D.search_many(tables, D.geo_box_clause("location", *BOX)).select("_index", "_id")


SEARCH_MANY_SQL = f"""SELECT _index, _id FROM track_docs WHERE {_BOX_SQL}
UNION ALL SELECT _index, _id FROM posts WHERE {_BOX_SQL}"""


def terms_facet(spark: SparkSession, base: str) -> DataFrame:
    hits = D.search(_tracks(spark, base), D.range_clause("collect_time", 1772323200000, 1772409600000))
    return D.terms_facet(hits, "dev_no", 10)


TERMS_FACET_SQL = """SELECT row_number() OVER (ORDER BY doc_count DESC, key)::INTEGER AS rank, key, doc_count FROM
(SELECT dev_no AS key, count(*)::BIGINT AS doc_count FROM track_docs
 WHERE collect_time BETWEEN 1772323200000 AND 1772409600000 AND dev_no IS NOT NULL GROUP BY dev_no)
ORDER BY doc_count DESC, key LIMIT 10"""


def cardinality_approx(spark: SparkSession, base: str) -> DataFrame:
    hits = D.search(_tracks(spark, base), D.terms_clause("msg_type", ["3"]))
    return D.cardinality(hits, "mac_address", exact=False, rsd=0.01)


def search_page(spark: SparkSession, base: str) -> DataFrame:
    hits = D.search(_tracks(spark, base), D.range_clause("start_time", 0, DAY4), D.range_clause("end_time", 0, DAY4))
    return D.search_page(hits, [F.col("start_time").asc()], offset=0, size=10, fields=["row_key"])


SEARCH_PAGE_SQL = f"""SELECT row_number() OVER (ORDER BY start_time, _index, _id)::INTEGER AS pos, _index, _id, row_key
FROM track_docs WHERE start_time BETWEEN 0 AND {DAY4} AND end_time BETWEEN 0 AND {DAY4}
ORDER BY start_time, _index, _id LIMIT 10"""


def get_documents(spark: SparkSession, base: str) -> DataFrame:
    return D.get_documents(_posts(spark, base), _changes(spark, base))


GET_DOCUMENTS_SQL = "SELECT * FROM posts WHERE (_index, _id) IN (SELECT (_index, _id) FROM doc_changes)"


def upsert_documents(spark: SparkSession, base: str) -> DataFrame:
    return _write_back(spark, D.upsert_documents(_posts(spark, base), _changes(spark, base)), "upserted_docs")


UPSERT_DOCUMENTS_SQL = """WITH n AS (SELECT _index, _id, arg_max(struct_pack(user, post_date, message, location, sex), seq) AS d
  FROM doc_changes WHERE op = 'index' GROUP BY ALL)
SELECT * FROM posts p WHERE NOT EXISTS (SELECT 1 FROM n WHERE n._index = p._index AND n._id = p._id)
UNION ALL SELECT _index, _id, d.user, d.post_date, d.message, d.location, d.sex FROM n"""


def patch_documents(spark: SparkSession, base: str) -> DataFrame:
    return _write_back(spark, D.patch_documents(_posts(spark, base), _changes(spark, base)), "patched_docs")


PATCH_DOCUMENTS_SQL = """WITH p AS (SELECT _index, _id,
    arg_max(user, seq) FILTER (WHERE user IS NOT NULL) AS u, arg_max(post_date, seq) FILTER (WHERE post_date IS NOT NULL) AS pd,
    arg_max(message, seq) FILTER (WHERE message IS NOT NULL) AS m, arg_max(location, seq) FILTER (WHERE location IS NOT NULL) AS l
  FROM doc_changes WHERE op = 'patch' GROUP BY ALL)
SELECT posts._index, posts._id, coalesce(p.u, posts.user) AS user, coalesce(p.pd, posts.post_date) AS post_date,
  coalesce(p.m, posts.message) AS message, coalesce(p.l, posts.location) AS location, posts.sex
FROM posts LEFT JOIN p USING (_index, _id)"""


def update_documents(spark: SparkSession, base: str) -> DataFrame:
    return _write_back(spark, D.update_documents(_posts(spark, base), _changes(spark, base)), "updated_docs")


UPDATE_DOCUMENTS_SQL = """WITH s AS (SELECT _index, _id, arg_max(sex, seq) AS sx FROM doc_changes WHERE op = 'set' GROUP BY ALL)
SELECT posts._index, posts._id, user, post_date, message, location,
  CASE WHEN s._id IS NOT NULL THEN s.sx ELSE posts.sex END AS sex
FROM posts LEFT JOIN s USING (_index, _id)"""


def apply_doc_changes(spark: SparkSession, base: str) -> DataFrame:
    return _write_back(spark, D.apply_doc_changes(_posts(spark, base), _changes(spark, base)), "changed_docs")


def export_json(spark: SparkSession, base: str) -> DataFrame:
    """Posts as JSON lines (``postDate`` renamed, nulls dropped, UTC offsets),
    written to an output folder."""
    out = materialize(D.to_json_lines(_posts(spark, base), {"post_date": "postDate"}), "posts_json")
    sinks.write_lines(out, "json", work_path(spark, "posts_json_text"))
    return out


# ---------------------------------------------------------------- sampling and numbering

def sample_fraction(spark: SparkSession, base: str) -> DataFrame:
    return S.sample_fraction(_posts(spark, base), "_id", 0.1, 42).select("_index", "_id")


_U = "(('0x' || substr(md5('42:' || _id), 1, 8))::UBIGINT::DOUBLE / 4294967296.0)"
SAMPLE_FRACTION_SQL = f"SELECT _index, _id FROM posts WHERE {_U} < 0.1"


def sample_with_replacement(spark: SparkSession, base: str) -> DataFrame:
    return S.sample_with_replacement(_posts(spark, base), "_id", 0.5, 42).select("_index", "_id", "copy")


def sample_exact(spark: SparkSession, base: str) -> DataFrame:
    return S.sample_exact(_posts(spark, base), "_id", 100, 42, tie=["_index", "_id"]).select("_index", "_id")


SAMPLE_EXACT_SQL = f"SELECT _index, _id FROM posts ORDER BY {_U}, _index, _id LIMIT 100"


def random_split(spark: SparkSession, base: str) -> DataFrame:
    return S.random_split(_posts(spark, base), "_id", [3, 1], 42).select("_index", "_id", "split")


RANDOM_SPLIT_SQL = f"SELECT _index, _id, CASE WHEN {_U} < 0.75 THEN 0 ELSE 1 END::INTEGER AS split FROM posts"


def zip_with_index(spark: SparkSession, base: str) -> DataFrame:
    posts = _posts(spark, base).select("_index", "_id")
    return with_position(posts, [F.col("_index").asc(), F.col("_id").asc()], name="idx", start=0).select(
        "_index", "_id", "idx")


ZIP_WITH_INDEX_SQL = "SELECT _index, _id, (row_number() OVER (ORDER BY _index, _id) - 1)::BIGINT AS idx FROM posts"


def device_occupancy(spark: SparkSession, base: str) -> DataFrame:
    """How many addresses were at each device at the busiest moment of each day, and when."""
    return M.device_occupancy(read_table(spark, base, "track_docs"))


DEVICE_OCCUPANCY_SQL = """WITH s AS (SELECT DISTINCT dev_no, lower(mac_address) AS mac, start_time, end_time, start_time // 86400000 AS day
  FROM track_docs WHERE start_time <= end_time AND dev_no IS NOT NULL AND mac_address IS NOT NULL),
m AS (SELECT dev_no, day, start_time AS moment FROM s UNION SELECT dev_no, day, day * 86400000 FROM s),
n AS (SELECT m.dev_no, m.day, moment, count(DISTINCT mac)::BIGINT AS n FROM m LEFT JOIN s ON s.dev_no = m.dev_no AND moment BETWEEN start_time AND end_time GROUP BY ALL)
SELECT dev_no, DATE '1970-01-01' + day::INTEGER AS day, max(n) AS peak, arg_min(moment, (-n, moment)) AS peak_at FROM n GROUP BY dev_no, day"""


def cross_join(spark: SparkSession, base: str) -> DataFrame:
    t = _tracks(spark, base)
    devices = t.select("dev_no").filter(F.col("dev_no").isNotNull()).distinct()
    indexes = t.select("_index").distinct()
    return devices.crossJoin(indexes)


CROSS_JOIN_SQL = """SELECT dev_no, _index FROM (SELECT DISTINCT dev_no FROM track_docs WHERE dev_no IS NOT NULL)
CROSS JOIN (SELECT DISTINCT _index FROM track_docs)"""
