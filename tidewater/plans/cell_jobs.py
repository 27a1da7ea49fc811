"""Jobs over the versioned wide-column table and its change batches: scans,
filters, exports, counts and bulk updates.

Each job takes ``(spark, base)``. Jobs that produce a new table write it to
a fresh location under the checkpoint root and return it read back, so the
result is exactly what was stored. The ``*_SQL`` constants state the
results in DuckDB SQL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater import sinks
from tidewater.functions.text import INT_PATTERN
from tidewater.operators import cell_updates as U
from tidewater.operators import cells as C
from tidewater.operators.ordering import with_position
from tidewater.session import materialize, work_path
from tidewater.sources.tables import cell_changes, cells

DEFAULT_TS = U.DEFAULT_TS

_CUR = """(SELECT rowkey, family, qualifier, ts, value FROM cell_versions
QUALIFY row_number() OVER (PARTITION BY rowkey, family, qualifier ORDER BY ts DESC) = 1)"""
_FIRST = f"""(SELECT rowkey, family, qualifier, value FROM {_CUR}
QUALIFY row_number() OVER (PARTITION BY rowkey ORDER BY family, qualifier) = 1)"""
_TXT = "coalesce(try(decode(value)), '')"


def _write_back(spark: SparkSession, df: DataFrame, name: str, **kw) -> DataFrame:
    path = work_path(spark, name)
    sinks.write_table(df, path, **kw)
    return spark.read.parquet(path)


# ---------------------------------------------------------------- reads

def scan_rows(spark: SparkSession, base: str) -> DataFrame:
    return C.scan_rows(cells(spark, base))


def scan_rows_long(spark: SparkSession, base: str) -> DataFrame:
    """Current cells as rows, for row keys with too many cells for one map."""
    return C.scan_rows_long(cells(spark, base))


SCAN_ROWS_LONG_SQL = f"SELECT rowkey, family || ':' || qualifier AS \"column\", value FROM {_CUR}"


def profile_history(spark: SparkSession, base: str) -> DataFrame:
    """Which name, sex, age and department each row key had, from when to when."""
    return _write_back(spark, C.value_history(cells(spark, base), "info", ["name", "sex", "age", "department"]), "profile_history")


PROFILE_HISTORY_SQL = """WITH t AS (SELECT rowkey, ts, max(value) FILTER (WHERE qualifier = 'name') AS name, max(value) FILTER (WHERE qualifier = 'sex') AS sex,
  max(value) FILTER (WHERE qualifier = 'age') AS age, max(value) FILTER (WHERE qualifier = 'department') AS department FROM cell_versions
  WHERE family = 'info' AND qualifier IN ('name', 'sex', 'age', 'department') GROUP BY ALL),
s AS (SELECT rowkey, ts, last_value(name IGNORE NULLS) OVER w AS name, last_value(sex IGNORE NULLS) OVER w AS sex,
  last_value(age IGNORE NULLS) OVER w AS age, last_value(department IGNORE NULLS) OVER w AS department FROM t
  WINDOW w AS (PARTITION BY rowkey ORDER BY ts)),
c AS (SELECT *, lag(ts) OVER w IS NULL OR (lag(name) OVER w, lag(sex) OVER w, lag(age) OVER w, lag(department) OVER w)
  IS DISTINCT FROM (name, sex, age, department) AS changed FROM s WINDOW w AS (PARTITION BY rowkey ORDER BY ts))
SELECT rowkey, ts AS valid_from, lead(ts) OVER (PARTITION BY rowkey ORDER BY ts) AS valid_to, name, sex, age, department
FROM c WHERE changed"""


def scan_key_range(spark: SparkSession, base: str) -> DataFrame:
    return C.current_view(C.key_range(cells(spark, base), "000000100", "000000200"))


SCAN_KEY_RANGE_SQL = f"SELECT * FROM {_CUR} WHERE rowkey >= '000000100' AND rowkey < '000000200'"


def scan_time_range(spark: SparkSession, base: str) -> DataFrame:
    return C.scan_time_range(cells(spark, base), 0, 1772668800000)


SCAN_TIME_RANGE_SQL = """SELECT rowkey, family, qualifier, ts, value FROM cell_versions WHERE ts >= 0 AND ts < 1772668800000
QUALIFY row_number() OVER (PARTITION BY rowkey, family, qualifier ORDER BY ts DESC) = 1"""


def filter_timestamps(spark: SparkSession, base: str) -> DataFrame:
    return C.filter_timestamps(cells(spark, base), [1772323200000, 1772323200700, 1772323201400])


FILTER_TIMESTAMPS_SQL = """SELECT rowkey, family, qualifier, ts, value FROM cell_versions
WHERE ts IN (1772323200000, 1772323200700, 1772323201400)
QUALIFY row_number() OVER (PARTITION BY rowkey, family, qualifier ORDER BY ts DESC) = 1"""


def select_columns(spark: SparkSession, base: str) -> DataFrame:
    return C.current_view(C.select_columns(cells(spark, base), ["info", "stats:visits"]))


SELECT_COLUMNS_SQL = f"SELECT * FROM {_CUR} WHERE family = 'info' OR (family = 'stats' AND qualifier = 'visits')"


def filter_rowkey(spark: SparkSession, base: str) -> DataFrame:
    return C.current_view(C.filter_rowkey(cells(spark, base), ">", "000000500"))


FILTER_ROWKEY_SQL = f"SELECT * FROM {_CUR} WHERE rowkey > '000000500'"


def filter_key_prefix(spark: SparkSession, base: str) -> DataFrame:
    return C.current_view(C.filter_key_prefix(cells(spark, base), "0000001"))


FILTER_KEY_PREFIX_SQL = f"SELECT * FROM {_CUR} WHERE starts_with(rowkey, '0000001')"


def filter_family(spark: SparkSession, base: str) -> DataFrame:
    return C.current_view(C.filter_family(cells(spark, base), "=", "stats"))


FILTER_FAMILY_SQL = f"SELECT * FROM {_CUR} WHERE family = 'stats'"


def filter_qualifier(spark: SparkSession, base: str) -> DataFrame:
    return C.current_view(C.filter_qualifier(cells(spark, base), "=", "age"))


FILTER_QUALIFIER_SQL = f"SELECT * FROM {_CUR} WHERE qualifier = 'age'"


def filter_qualifier_prefix(spark: SparkSession, base: str) -> DataFrame:
    return C.current_view(C.filter_qualifier_prefix(cells(spark, base), "tag_"))


FILTER_QUALIFIER_PREFIX_SQL = f"SELECT * FROM {_CUR} WHERE starts_with(qualifier, 'tag_')"


def filter_value(spark: SparkSession, base: str) -> DataFrame:
    return C.filter_value(C.current_view(cells(spark, base)), "an")


FILTER_VALUE_SQL = f"SELECT * FROM {_CUR} WHERE contains(lower({_TXT}), 'an')"

_AGE_OK = f"(regexp_full_match(trim({_TXT}, ' '), '{INT_PATTERN}') AND try_cast(trim({_TXT}, ' ') AS BIGINT) >= 30)"


def filter_rows_by_column(spark: SparkSession, base: str) -> DataFrame:
    return C.rows_matching(cells(spark, base), "info", "age", C.int_at_least(30))


FILTER_ROWS_BY_COLUMN_SQL = f"""SELECT * FROM {_CUR} WHERE rowkey IN
(SELECT rowkey FROM {_CUR} WHERE family = 'info' AND qualifier = 'age' AND {_AGE_OK})"""


def filter_rows_excluding_column(spark: SparkSession, base: str) -> DataFrame:
    m = C.rows_matching(cells(spark, base), "info", "age", C.int_at_least(30))
    return m.filter(~((F.col("family") == "info") & (F.col("qualifier") == "age")))


FILTER_ROWS_EXCLUDING_COLUMN_SQL = f"""{FILTER_ROWS_BY_COLUMN_SQL} AND NOT (family = 'info' AND qualifier = 'age')"""


def get_rows(spark: SparkSession, base: str) -> DataFrame:
    return C.get_rows(cells(spark, base), cell_changes(spark, base))


GET_ROWS_SQL = f"SELECT * FROM {_CUR} WHERE rowkey IN (SELECT rowkey FROM cell_changes)"


def latest_versions(spark: SparkSession, base: str) -> DataFrame:
    """Newest two versions of every cell; the trimmed table is written as the
    retention result."""
    out = C.latest_versions(cells(spark, base), 2, "version")
    return _write_back(spark, out, "retained_versions")


LATEST_VERSIONS_SQL = """SELECT rowkey, family, qualifier, ts, value,
row_number() OVER (PARTITION BY rowkey, family, qualifier ORDER BY ts DESC)::INTEGER AS version
FROM cell_versions QUALIFY version <= 2"""


# ---------------------------------------------------------------- aggregates

def cell_row_count(spark: SparkSession, base: str) -> DataFrame:
    return C.cell_row_count(cells(spark, base), "0000001", "0000003", 1772323200000, 1772582400000,
                            ["info:age", "stats"])


CELL_ROW_COUNT_SQL = """SELECT count(DISTINCT rowkey)::BIGINT AS n FROM cell_versions
WHERE rowkey >= '0000001' AND rowkey < '0000003' AND ts >= 1772323200000 AND ts < 1772582400000
AND ((family = 'info' AND qualifier = 'age') OR family = 'stats')"""


def column_avg(spark: SparkSession, base: str) -> DataFrame:
    return C.column_avg(cells(spark, base), "info", "age")


COLUMN_AVG_SQL = f"""WITH v AS (SELECT trim({_TXT}, ' ') AS t FROM {_CUR} WHERE family = 'info' AND qualifier = 'age'),
x AS (SELECT try_cast(t AS BIGINT) AS x FROM v WHERE regexp_full_match(t, '{INT_PATTERN}'))
SELECT count(x)::BIGINT AS n, avg(x)::DOUBLE AS avg FROM x"""


def export_first_values(spark: SparkSession, base: str) -> DataFrame:
    """First-cell values in byte order, numbered, written as text lines."""
    vals = C.first_values(cells(spark, base)).select("value")
    pos = materialize(with_position(vals, [F.col("value").asc()]), "first_values")
    sinks.write_lines(pos.orderBy("pos"), "value", work_path(spark, "first_values_text"))
    return pos.select("pos", "value")


EXPORT_FIRST_VALUES_SQL = f"""SELECT row_number() OVER (ORDER BY {_TXT})::BIGINT AS pos, {_TXT} AS value FROM {_FIRST}"""


def cell_word_count(spark: SparkSession, base: str) -> DataFrame:
    return C.cell_word_count(cells(spark, base))


CELL_WORD_COUNT_SQL = f"""WITH f AS (SELECT {_TXT} AS line FROM {_FIRST})
SELECT word, count(*)::BIGINT AS n FROM (SELECT unnest(CASE WHEN line = '' THEN [''] WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[]
  ELSE string_split(rtrim(line, ' '), ' ') END) AS word FROM f) GROUP BY word"""


def top_frequency_groups(spark: SparkSession, base: str) -> DataFrame:
    """The three highest word counts of first cells with their tied words,
    written as ``rank<TAB>words<TAB>n`` lines."""
    top = materialize(C.top_frequency_groups(C.cell_word_count(cells(spark, base)), 3), "top_groups")
    sinks.write_delimited(top.orderBy("rank"), work_path(spark, "top_groups_text"), ["rank", "words", "n"])
    return top.select("rank", "n", "words")


TOP_FREQUENCY_GROUPS_SQL = f"""WITH c AS ({CELL_WORD_COUNT_SQL}),
t AS (SELECT n, dense_rank() OVER (ORDER BY n DESC)::INTEGER AS rank FROM (SELECT DISTINCT n FROM c))
SELECT rank, t.n, string_agg(word, ',' ORDER BY word) AS words FROM t JOIN c USING (n) WHERE rank <= 3 GROUP BY rank, t.n"""


def value_counts_to_table(spark: SparkSession, base: str) -> DataFrame:
    """Row counts per first-cell value stored as cells in a recreated table."""
    counts = C.value_counts(C.first_values(cells(spark, base)), "info", "count")
    return _write_back(spark, counts, "value_counts", mode="overwrite")


VALUE_COUNTS_TO_TABLE_SQL = f"""SELECT {_TXT} AS rowkey, 'info' AS family, 'count' AS qualifier, count(*)::VARCHAR AS value
FROM {_FIRST} GROUP BY 1"""


# ---------------------------------------------------------------- writes

def copy_column(spark: SparkSession, base: str) -> DataFrame:
    """Every version of info:age upserted into an empty destination table."""
    src = C.select_columns(cells(spark, base), ["info:age"])
    empty = spark.createDataFrame([], cells(spark, base).schema)
    return _write_back(spark, U.upsert(empty, src), "copied_column")


COPY_COLUMN_SQL = "SELECT * FROM cell_versions WHERE family = 'info' AND qualifier = 'age'"


def upsert_cells(spark: SparkSession, base: str) -> DataFrame:
    return _write_back(spark, U.upsert_cells(cells(spark, base), cell_changes(spark, base)), "upserted")


_PUTS = f"""(SELECT rowkey, family, qualifier, coalesce(ts, {DEFAULT_TS}) AS ts, arg_max(value, seq) AS value
FROM cell_changes WHERE lower(op) = 'put' GROUP BY rowkey, family, qualifier, coalesce(ts, {DEFAULT_TS}))"""
UPSERT_CELLS_SQL = f"""SELECT * FROM cell_versions c WHERE NOT EXISTS (SELECT 1 FROM {_PUTS} p
WHERE p.rowkey = c.rowkey AND p.family = c.family AND p.qualifier = c.qualifier AND p.ts = c.ts)
UNION ALL SELECT * FROM {_PUTS}"""


def mirror_writes(spark: SparkSession, base: str) -> DataFrame:
    """Puts go to the primary table and, unchanged, to a mirror that starts
    empty; the puts are computed once and the mirror is returned."""
    puts = materialize(U.puts_of(cell_changes(spark, base)), "puts")
    _write_back(spark, U.upsert(cells(spark, base), puts), "primary")
    empty = spark.createDataFrame([], puts.schema)
    return _write_back(spark, U.upsert(empty, puts), "mirror")


MIRROR_WRITES_SQL = f"SELECT * FROM {_PUTS}"


def conditional_upsert(spark: SparkSession, base: str) -> DataFrame:
    new, report = U.conditional_upsert(cells(spark, base), cell_changes(spark, base))
    report = materialize(report, "check_report")
    _write_back(spark, new, "checked_cells")
    return report


CONDITIONAL_UPSERT_SQL = f"""WITH cp AS (SELECT * FROM cell_changes WHERE lower(op) = 'check_put'),
f AS (SELECT *, min(seq) OVER (PARTITION BY rowkey, family, qualifier) AS s FROM cp)
SELECT f.seq, (f.seq = f.s AND coalesce((f.expected IS NULL AND cur.value IS NULL) OR cur.value = f.expected, false)) AS applied
FROM f LEFT JOIN {_CUR} cur USING (rowkey, family, qualifier)"""


def append_values(spark: SparkSession, base: str) -> DataFrame:
    return _write_back(spark, U.append_values(cells(spark, base), cell_changes(spark, base)), "appended")


APPEND_VALUES_SQL = f"""WITH a AS (SELECT rowkey, family, qualifier, list_reduce(list(coalesce(value, ''::BLOB) ORDER BY seq), lambda x, y: x || y) AS suffix
  FROM cell_changes WHERE lower(op) = 'append' GROUP BY ALL),
w AS (SELECT a.rowkey, a.family, a.qualifier, {DEFAULT_TS}::BIGINT AS ts, coalesce(cur.value, ''::BLOB) || a.suffix AS value
  FROM a LEFT JOIN {_CUR} cur USING (rowkey, family, qualifier))
SELECT * FROM cell_versions c WHERE NOT EXISTS (SELECT 1 FROM w WHERE w.rowkey = c.rowkey AND w.family = c.family
  AND w.qualifier = c.qualifier AND w.ts = c.ts)
UNION ALL SELECT * FROM w"""


def increment_counters(spark: SparkSession, base: str) -> DataFrame:
    return _write_back(spark, U.increment_counters(cells(spark, base), cell_changes(spark, base)), "incremented")


INCREMENT_COUNTERS_SQL = f"""WITH d AS (SELECT rowkey, family, qualifier, trim({_TXT}, ' ') AS d FROM cell_changes WHERE lower(op) = 'increment'),
s AS (SELECT rowkey, family, qualifier, sum(d::BIGINT) AS s FROM d
      WHERE regexp_full_match(d, '{INT_PATTERN}') AND try_cast(d AS BIGINT) IS NOT NULL GROUP BY ALL),
j AS (SELECT s.*, trim({_TXT.replace('value', 'cur.value')}, ' ') AS c, cur.value IS NULL AS absent
      FROM s LEFT JOIN {_CUR} cur USING (rowkey, family, qualifier)),
w AS (SELECT rowkey, family, qualifier, {DEFAULT_TS}::BIGINT AS ts,
        encode(((CASE WHEN absent THEN 0 ELSE c::BIGINT END) + s)::VARCHAR) AS value
      FROM j WHERE absent OR (regexp_full_match(c, '{INT_PATTERN}') AND try_cast(c AS BIGINT) IS NOT NULL))
SELECT * FROM cell_versions c WHERE NOT EXISTS (SELECT 1 FROM w WHERE w.rowkey = c.rowkey AND w.family = c.family
  AND w.qualifier = c.qualifier AND w.ts = c.ts)
UNION ALL SELECT * FROM w"""


def delete_cells(spark: SparkSession, base: str) -> DataFrame:
    return _write_back(spark, U.delete_cells(cells(spark, base), cell_changes(spark, base)), "deleted")


DELETE_CELLS_SQL = """WITH l AS (SELECT * FROM cell_versions c
  WHERE rowkey NOT IN (SELECT rowkey FROM cell_changes WHERE lower(op) = 'delete_row')
  AND NOT EXISTS (SELECT 1 FROM cell_changes d WHERE lower(d.op) = 'delete_family' AND d.rowkey = c.rowkey AND d.family = c.family)),
m AS (SELECT rowkey, family, qualifier, count(*) AS m FROM cell_changes WHERE lower(op) = 'delete_latest' GROUP BY ALL),
r AS (SELECT l.*, row_number() OVER (PARTITION BY l.rowkey, l.family, l.qualifier ORDER BY l.ts DESC) AS r, coalesce(m.m, 0) AS m
  FROM l LEFT JOIN m USING (rowkey, family, qualifier))
SELECT rowkey, family, qualifier, ts, value FROM r WHERE r > m"""


def apply_changes(spark: SparkSession, base: str) -> DataFrame:
    return _write_back(spark, U.apply_changes(cells(spark, base), cell_changes(spark, base)), "changed")


def migrate_families(spark: SparkSession, base: str) -> DataFrame:
    """Drop the err family and keep one version per cell, written partitioned
    by family with snappy compression."""
    out = U.migrate_families(cells(spark, base), drop=["err"], max_versions=1)
    back = _write_back(spark, out, "migrated", partition_by="family", compression="snappy")
    return back.select(*C.CELL_COLUMNS)


MIGRATE_FAMILIES_SQL = """SELECT rowkey, family, qualifier, ts, value FROM cell_versions WHERE family <> 'err'
QUALIFY row_number() OVER (PARTITION BY rowkey, family, qualifier ORDER BY ts DESC) <= 1"""


SCAN_ROWS_SQL = f"""SELECT rowkey, map_from_entries(list(struct_pack(k := family || ':' || qualifier, v := value))) AS cells
FROM {_CUR} GROUP BY rowkey"""
