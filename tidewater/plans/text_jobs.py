"""Jobs over the text files table: word statistics, indexes, line sets and
fault-code records.

Each job takes ``(spark, base)`` where ``base`` is the folder holding the
tables, runs the operator, performs the job's sink step and returns the
result frame. The ``*_SQL`` constants state each result in DuckDB SQL over
the same tables (registered as views by name); the test suite compares the
two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater import sinks
from tidewater.operators import text as T
from tidewater.sources.tables import CODES_PREFIX, notes, stream_lines, text_files
from tidewater.session import materialize, work_path
from tidewater.streaming.jobs import search_terms

# Java-style single-space split in DuckDB: trailing empties dropped, '' -> [''], all spaces -> [].
_SPACE_TOKENS = ("CASE WHEN line = '' THEN [''] WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[] "
                 "ELSE string_split(rtrim(line, ' '), ' ') END")
_WS_TOKENS = r"list_filter(regexp_split_to_array(line, '[ \t\n\r\f]+'), lambda x: x <> '')"
_NOTES = "SELECT * FROM text_lines WHERE starts_with(path, '/data/text/notes/')"


def word_count(spark: SparkSession, base: str) -> DataFrame:
    """Word count of the notes files, also written as ``word<TAB>n`` lines."""
    counts = materialize(T.word_count(notes(spark, base), "space").select("word", "n"), "word_count")
    sinks.write_delimited(counts, work_path(spark, "word_count_text"), ["word", "n"])
    return counts


WORD_COUNT_SQL = f"""
WITH t AS ({_NOTES})
SELECT word, count(*)::BIGINT AS n FROM (SELECT unnest({_SPACE_TOKENS}) AS word FROM t) GROUP BY word
"""


def words_by_frequency(spark: SparkSession, base: str) -> DataFrame:
    return T.words_by_frequency(notes(spark, base), "space")


WORDS_BY_FREQUENCY_SQL = f"""
WITH c AS ({WORD_COUNT_SQL})
SELECT row_number() OVER (ORDER BY n DESC, word ASC)::BIGINT AS pos, word, n FROM c
"""


def frequency_groups(spark: SparkSession, base: str) -> DataFrame:
    return T.frequency_groups(notes(spark, base), "whitespace").select("n", "words")


FREQUENCY_GROUPS_SQL = f"""
WITH t AS ({_NOTES}),
c AS (SELECT word, count(*)::BIGINT AS n FROM (SELECT unnest({_WS_TOKENS}) AS word FROM t) GROUP BY word)
SELECT n, string_agg(word, ',' ORDER BY word) AS words FROM c GROUP BY n
"""


def keyword_count(spark: SparkSession, base: str) -> DataFrame:
    return T.keyword_count(notes(spark, base), "hello")


KEYWORD_COUNT_SQL = f"""
WITH t AS ({_NOTES})
SELECT coalesce(sum(len(list_filter({_SPACE_TOKENS}, lambda x: x = 'hello'))), 0)::BIGINT AS n_tokens,
       count(*) FILTER (WHERE contains(line, 'hello'))::BIGINT AS n_lines
FROM t
"""


def row_count(spark: SparkSession, base: str) -> DataFrame:
    return T.row_count(text_files(spark, base))


ROW_COUNT_SQL = "SELECT count(*)::BIGINT AS n FROM text_lines"


def distinct_lines(spark: SparkSession, base: str) -> DataFrame:
    """Distinct note lines, also written as text files."""
    lines = materialize(T.distinct_lines(notes(spark, base)).select("line"), "distinct_lines")
    sinks.write_lines(lines, "line", work_path(spark, "distinct_lines_text"))
    return lines


DISTINCT_LINES_SQL = f"SELECT DISTINCT line FROM ({_NOTES})"


def inverted_index_long(spark: SparkSession, base: str) -> DataFrame:
    """Postings as rows, for words found in too many documents for one string."""
    return T.inverted_index_long(notes(spark, base), "path", "whitespace").select("word", F.col("doc").alias("path"), "n")


INVERTED_INDEX_LONG_SQL = f"""SELECT word, path, count(*)::BIGINT AS n FROM (SELECT path, unnest({_WS_TOKENS}) AS word FROM ({_NOTES}))
GROUP BY ALL"""


def key_terms(spark: SparkSession, base: str) -> DataFrame:
    """The ten words that set each notes file apart."""
    return T.key_terms(T.inverted_index_long(notes(spark, base))).withColumnRenamed("doc", "path")


KEY_TERMS_SQL = f"""WITH p AS ({INVERTED_INDEX_LONG_SQL}), d AS (SELECT word, count(*)::BIGINT AS n_files FROM p GROUP BY word),
w AS (SELECT path, word, n, n_files, round(n * ln((SELECT count(DISTINCT path) FROM p) / n_files), 6) AS weight FROM p JOIN d USING (word))
SELECT path, (row_number() OVER (PARTITION BY path ORDER BY weight DESC, word))::INTEGER AS rank, word, n, n_files, weight FROM w QUALIFY rank <= 10"""


def search_log_results(spark: SparkSession, base: str) -> DataFrame:
    """The ten notes files that answer each searched term best, and the terms that find nothing."""
    terms = search_terms(stream_lines(spark, base, "search"))
    return T.search_results(terms, notes(spark, base)).withColumnRenamed("doc", "path")


SEARCH_LOG_RESULTS_SQL = f"""WITH s AS (SELECT string_split(line, ' ')[2] AS term, count(*)::BIGINT AS n_searches FROM stream_lines
  WHERE channel = 'search' AND len(string_split(line, ' ')) >= 2 GROUP BY 1),
p AS ({INVERTED_INDEX_LONG_SQL}), f AS (SELECT word, count(*)::BIGINT AS n_files FROM p GROUP BY word),
r AS (SELECT *, row_number() OVER (PARTITION BY word ORDER BY n DESC, path) AS rank FROM p QUALIFY rank <= 10)
SELECT term, coalesce(rank, 0)::INTEGER AS rank, path, n, n_searches, coalesce(n_files, 0) AS n_files
FROM s LEFT JOIN f ON f.word = term LEFT JOIN r ON r.word = term"""


def frequency_groups_long(spark: SparkSession, base: str) -> DataFrame:
    """Words with their frequency as rows, for frequencies that too many words share for one string."""
    return T.frequency_groups_long(notes(spark, base), "whitespace")


FREQUENCY_GROUPS_LONG_SQL = f"""SELECT count(*)::BIGINT AS n, word FROM (SELECT unnest({_WS_TOKENS}) AS word FROM ({_NOTES}))
GROUP BY word"""


def inverted_index(spark: SparkSession, base: str) -> DataFrame:
    """Posting strings per word, written as ``word<TAB>postings`` lines."""
    idx = materialize(T.inverted_index(notes(spark, base), "path", "whitespace"), "inverted_index")
    sinks.write_delimited(idx, work_path(spark, "inverted_index_text"), ["word", "postings"])
    return idx


INVERTED_INDEX_SQL = f"""
WITH t AS ({_NOTES}),
p AS (SELECT word, path, count(*)::BIGINT AS n FROM (SELECT path, unnest({_WS_TOKENS}) AS word FROM t) GROUP BY word, path)
SELECT word, string_agg(path || ':' || n::VARCHAR || ';', '' ORDER BY path) AS postings FROM p GROUP BY word
"""


def word_count_with_metrics(spark: SparkSession, base: str) -> DataFrame:
    """Lower-cased word count; the line count is observed during the same
    scan and attached to every row."""
    counts, obs = T.word_count_with_metrics(notes(spark, base), "word")
    counts = materialize(counts, "word_count_with_metrics")
    n_lines = obs.get.get("n_lines", 0)
    return counts.withColumn("n_lines", F.lit(n_lines).cast("long"))


WORD_COUNT_WITH_METRICS_SQL = f"""
WITH t AS ({_NOTES}),
c AS (SELECT word, count(*)::BIGINT AS n
      FROM (SELECT unnest(list_filter(regexp_split_to_array(lower(line), '[^a-z0-9_]+'), lambda x: x <> '')) AS word FROM t)
      GROUP BY word)
SELECT word, n, (SELECT count(*) FROM t)::BIGINT AS n_lines FROM c
"""


def assemble_records(spark: SparkSession, base: str) -> DataFrame:
    """Fault-code records, written as ``code.description=`` and
    ``code.suggestion=`` property outputs."""
    recs = materialize(T.assemble_records(text_files(spark, base, CODES_PREFIX)), "assemble_records")
    T.property_lines(recs, "description").write.mode("overwrite").option("lineSep", "\n").text(
        work_path(spark, "descriptions"))
    T.property_lines(recs, "suggestion").write.mode("overwrite").option("lineSep", "\n").text(
        work_path(spark, "suggestions"))
    return recs


ASSEMBLE_RECORDS_SQL = r"""
WITH c AS (SELECT path, line_no, regexp_replace(line, '\r$', '') AS line
           FROM text_lines WHERE starts_with(path, '/data/text/codes/'))
SELECT m.path, m.line_no, m.line AS code, d.line AS description, s.line AS suggestion
FROM c m
LEFT JOIN c d ON d.path = m.path AND d.line_no = m.line_no + 1
LEFT JOIN c s ON s.path = m.path AND s.line_no = m.line_no + 2
WHERE starts_with(m.line, '0x0')
"""


def line_counts_to_table(spark: SparkSession, base: str) -> DataFrame:
    """Counts of trimmed lines loaded into a freshly created cell table
    (``rowkey``=line, ``cf:count``=n as text)."""
    counts = T.trimmed_line_counts(notes(spark, base))
    cells = counts.select(F.col("line").alias("rowkey"), F.lit("cf").alias("family"),
                          F.lit("count").alias("qualifier"), F.col("n").cast("string").alias("value"))
    dest = work_path(spark, "line_counts_table")
    sinks.write_table(cells, dest, mode="overwrite")
    return spark.read.parquet(dest)


LINE_COUNTS_TO_TABLE_SQL = rf"""
WITH t AS (SELECT regexp_replace(line, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS l FROM ({_NOTES}))
SELECT l AS rowkey, 'cf' AS family, 'count' AS qualifier, count(*)::VARCHAR AS value FROM t WHERE l <> '' GROUP BY l
"""
