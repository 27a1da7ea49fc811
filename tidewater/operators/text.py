"""Word counts, indexes and line statistics over line-oriented text.

Input frames carry one row per physical line (``line``), usually with the
file it came from (``path``) and its 0-based ``line_no``. Every aggregate is a
``groupBy`` so Spark combines partial counts before the shuffle; hot words
never put more than one partial row per task into the exchange.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F

from tidewater.functions.text import java_trim, tokenize, tokens_space, tokens_whitespace
from tidewater.operators.ordering import with_position


def words(lines: DataFrame, tokenizer: str = "space", col: str = "line") -> DataFrame:
    """One row per token occurrence."""
    return lines.select(F.explode(tokenize(F.col(col), tokenizer)).alias("word"))


def word_count(lines: DataFrame, tokenizer: str = "space", col: str = "line") -> DataFrame:
    """``word, n``: occurrences of each distinct token."""
    return words(lines, tokenizer, col).groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def words_by_frequency(lines: DataFrame, tokenizer: str = "space", ascending: bool = False) -> DataFrame:
    """Word count in count order (ties by word), numbered from 1 as ``pos``."""
    counts = word_count(lines, tokenizer)
    n_order = F.col("n").asc() if ascending else F.col("n").desc()
    return with_position(counts, [n_order, F.col("word").asc()]).select("pos", "word", "n")


def frequency_groups(lines: DataFrame, tokenizer: str = "whitespace") -> DataFrame:
    """``n, words``: one row per distinct count with its words sorted and joined by ','."""
    counts = word_count(lines, tokenizer)
    return counts.groupBy("n").agg(
        F.array_join(F.sort_array(F.collect_list("word")), ",").alias("words"))


def frequency_groups_long(lines: DataFrame, tokenizer: str = "whitespace") -> DataFrame:
    """The same grouping in long form (``n, word``), for groups too large for one row."""
    return word_count(lines, tokenizer).select("n", "word")


def keyword_count(lines: DataFrame, word: str = "hello") -> DataFrame:
    """``n_tokens``: single-space tokens equal to ``word``; ``n_lines``: lines containing it."""
    toks = tokens_space(F.col("line"))
    return lines.agg(
        F.coalesce(F.sum(F.size(F.filter(toks, lambda t: t == F.lit(word)))), F.lit(0)).cast("long").alias("n_tokens"),
        F.count_if(F.col("line").contains(word)).cast("long").alias("n_lines"))


def row_count(lines: DataFrame) -> DataFrame:
    return lines.agg(F.count(F.lit(1)).cast("long").alias("n"))


def distinct_lines(lines: DataFrame) -> DataFrame:
    return lines.select("line").distinct()


def inverted_index_long(lines: DataFrame, doc: str = "path", tokenizer: str = "whitespace") -> DataFrame:
    """``word, doc, n``: one row per (token, document) pair."""
    return (lines.select(F.col(doc).alias("doc"), F.explode(tokenize(F.col("line"), tokenizer)).alias("word"))
            .groupBy("word", "doc").agg(F.count(F.lit(1)).alias("n")))


def key_terms(postings: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` words of each document that set it apart, from an ``inverted_index_long``: doc, rank, word, n, n_files, weight.

    The weight is n * ln(documents / documents with the word). Spark keeps the best ``k`` of a document in each task before
    they are compared.
    """
    spread = postings.groupBy("word").agg(F.count(F.lit(1)).alias("n_files"))
    total = postings.agg(F.count_distinct("doc").alias("total"))  # one row
    weight = F.round(F.col("n") * F.log(F.col("total") / F.col("n_files")), 6)
    best = Window.partitionBy("doc").orderBy(F.col("weight").desc(), "word")
    return (postings.join(spread, "word").crossJoin(F.broadcast(total)).withColumn("weight", weight)
            .withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k).select("doc", "rank", "word", "n", "n_files", "weight"))


LINES = 100_000  # lines whose words are counted in one task, about


def search_results(terms: DataFrame, lines: DataFrame, doc: str = "path", k: int = 10, tokenizer: str = "whitespace") -> DataFrame:
    """For each different ``term`` the ``k`` documents that hold it most often: term, rank, doc, n, n_searches, n_files.

    Whole documents are dealt to tasks of about LINES lines, so the words that a task counts at once do not grow with the table.
    A term that no document holds has one row of rank 0. Words that nobody searched are dropped before they are counted, and
    Spark keeps the best ``k`` of a term in each task, so no list of all documents of a term is built.
    """
    asked = terms.groupBy("term").agg(F.count(F.lit(1)).alias("n_searches"))
    dealt = lines.select(F.col(doc).alias("doc"), "line").repartition(1 + lines.count() // LINES, "doc")
    words = dealt.select("doc", F.explode(tokenize(F.col("line"), tokenizer)).alias("term"))
    held = words.join(asked, "term", "left_semi").groupBy("term", "doc").agg(F.count(F.lit(1)).alias("n"))
    files = held.groupBy("term").agg(F.count(F.lit(1)).alias("n_files"))
    best = Window.partitionBy("term").orderBy(F.col("n").desc(), "doc")
    top = held.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
    return (asked.join(files, "term", "left").join(top, "term", "left")
            .select("term", F.coalesce("rank", F.lit(0)).alias("rank"), "doc", "n", "n_searches", F.coalesce("n_files", F.lit(0)).alias("n_files")))


def inverted_index(lines: DataFrame, doc: str = "path", tokenizer: str = "whitespace") -> DataFrame:
    """``word, postings``: ``doc:n;`` for every document holding the word, by document."""
    pairs = inverted_index_long(lines, doc, tokenizer)
    postings = F.sort_array(F.collect_list(F.struct("doc", "n")))
    text = F.array_join(F.transform(postings, lambda p: F.concat(p["doc"], F.lit(":"), p["n"].cast("string"), F.lit(";"))), "")
    return pairs.groupBy("word").agg(text.alias("postings"))


def word_count_with_metrics(lines: DataFrame, tokenizer: str = "word"):
    """Word count plus the number of input lines, counted in the same scan.

    Returns ``(counts, observation)``; the observation holds ``n_lines`` once
    an action has run over ``counts``.
    """
    obs = Observation("line_metrics")
    observed = lines.observe(obs, F.count(F.lit(1)).alias("n_lines"))
    return word_count(observed, tokenizer), obs


def trimmed_line_counts(lines: DataFrame) -> DataFrame:
    """``line, n``: whole lines trimmed of control characters and spaces; blank ones skipped."""
    t = java_trim(F.col("line"))
    return (lines.select(t.alias("line")).filter(F.col("line") != "")
            .groupBy("line").agg(F.count(F.lit(1)).alias("n")))


def assemble_records(lines: DataFrame, marker: str = "0x0") -> DataFrame:
    """Three-line records: every line starting with ``marker`` opens one, and
    the lines at ``line_no + 1`` and ``+ 2`` of the same file are its
    description and suggestion (null past the end of the file).

    Lines are matched by (path, line_no) equi-joins, so a large file is spread
    over many tasks instead of being sorted in one.
    """
    clean = lines.select("path", "line_no", F.regexp_replace("line", r"\r\z", "").alias("line"))
    markers = clean.filter(F.col("line").startswith(marker)).select(
        "path", "line_no", F.col("line").alias("code"))
    d = clean.select(F.col("path").alias("_dp"), (F.col("line_no") - 1).alias("_dl"),
                     F.col("line").alias("description"))
    s = clean.select(F.col("path").alias("_sp"), (F.col("line_no") - 2).alias("_sl"),
                     F.col("line").alias("suggestion"))
    out = (markers
           .join(d, (F.col("path") == F.col("_dp")) & (F.col("line_no") == F.col("_dl")), "left")
           .join(s, (F.col("path") == F.col("_sp")) & (F.col("line_no") == F.col("_sl")), "left"))
    return out.select("path", "line_no", "code", "description", "suggestion")


def property_lines(records: DataFrame, field: str) -> DataFrame:
    """``code.<field>=<value>`` lines of assembled records (missing values empty)."""
    return records.select(F.concat(F.col("code"), F.lit(f".{field}="), F.coalesce(F.col(field), F.lit(""))).alias("value"))


__all__ = [
    "words", "word_count", "words_by_frequency", "frequency_groups", "frequency_groups_long",
    "keyword_count", "row_count", "distinct_lines", "inverted_index", "inverted_index_long",
    "word_count_with_metrics", "trimmed_line_counts", "assemble_records", "property_lines",
    "tokens_whitespace",
]
