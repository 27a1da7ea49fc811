"""Versioned wide-column tables held as cell versions.

A cell table is an ordinary frame ``rowkey, family, qualifier, ts, value``
(value is bytes), unique on the first four columns. The *current view* keeps
the version with the greatest ``ts`` of each cell; a row's *first cell* is its
current cell with the smallest ``(family, qualifier)``. Row keys compare as
bytes, which is how Spark compares strings.

Filters on key, family, qualifier or time are plain predicates, so they reach
the Parquet scan. Time filters are applied *before* the current view (they
choose among versions) and value filters after it.
"""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.functions.encoding import utf8
from tidewater.functions.text import INT_PATTERN, space_trim, tokens_space

CELL_KEY = ["rowkey", "family", "qualifier"]
CELL_COLUMNS = ["rowkey", "family", "qualifier", "ts", "value"]

_OPS = {
    "<": operator.lt, "<=": operator.le, "=": operator.eq, "==": operator.eq,
    "!=": operator.ne, "<>": operator.ne, ">=": operator.ge, ">": operator.gt,
}


def compare(col: Column, op: str, value) -> Column:
    try:
        return _OPS[op](col, F.lit(value))
    except KeyError:
        raise ValueError(f"unknown comparison {op!r}")


# ---------------------------------------------------------------- views

def current_view(cells: DataFrame) -> DataFrame:
    """The newest version of every cell.

    A grouped ``max`` over ``struct(ts, value)`` combines partially inside each
    task before the shuffle, so a cell's many versions cost one row per task.
    """
    newest = F.max(F.struct("ts", "value")).alias("_v")
    return (cells.groupBy(*CELL_KEY).agg(newest)
            .select(*CELL_KEY, F.col("_v.ts").alias("ts"), F.col("_v.value").alias("value")))


def value_history(versions: DataFrame, family: str, qualifiers: list[str]) -> DataFrame:
    """The states that some columns of a row took in turn: rowkey, valid_from, valid_to and a column for each qualifier.

    A state begins when one of the values changes and ends where the next begins; the last has no end. A column is null before
    its first version. Versions with equal ts take effect together.
    """
    held = F.struct("value")  # tells a null value from no version
    times = (versions.filter((F.col("family") == family) & F.col("qualifier").isin(qualifiers)).groupBy("rowkey", "ts")
             .agg(*[F.max(F.when(F.col("qualifier") == q, held)).alias(q) for q in qualifiers]))
    order = Window.partitionBy("rowkey").orderBy("ts")
    now = times.select("rowkey", "ts", F.struct(*[F.last(q, ignorenulls=True).over(order)["value"].alias(q) for q in qualifiers]).alias("state"))
    changed = now.withColumn("before", F.lag("state").over(order)).filter(F.col("before").isNull() | (F.col("before") != F.col("state")))
    return changed.select("rowkey", F.col("ts").alias("valid_from"), F.lead("ts").over(order).alias("valid_to"), "state.*")


def latest_versions(cells: DataFrame, n: int, name: str = "version") -> DataFrame:
    """The newest ``n`` versions of every cell, numbered 1 for the newest.

    The rank filter plans as a per-partition group limit before the shuffle,
    so at most ``n`` versions per cell and task are exchanged.
    """
    w = Window.partitionBy(*CELL_KEY).orderBy(F.col("ts").desc())
    return (cells.withColumn(name, F.row_number().over(w).cast("int"))
            .filter(F.col(name) <= n))


def in_time_range(cells: DataFrame, lo=None, hi=None) -> DataFrame:
    """Versions with ``lo <= ts < hi``; a missing bound is open."""
    cond = F.lit(True)
    if lo is not None:
        cond = cond & (F.col("ts") >= lo)
    if hi is not None:
        cond = cond & (F.col("ts") < hi)
    return cells.filter(cond)


def scan_time_range(cells: DataFrame, lo=None, hi=None) -> DataFrame:
    """As-of read: the newest version among those inside the time range."""
    return current_view(in_time_range(cells, lo, hi))


def filter_timestamps(cells: DataFrame, timestamps) -> DataFrame:
    """Versions whose ``ts`` is listed, newest of those per cell."""
    return current_view(cells.filter(F.col("ts").isin(list(timestamps))))


def first_cells(cells: DataFrame) -> DataFrame:
    """``rowkey, family, qualifier, value`` of each row's first current cell."""
    cur = current_view(cells)
    first = F.min(F.struct("family", "qualifier", "value")).alias("_f")
    return (cur.groupBy("rowkey").agg(first)
            .select("rowkey", F.col("_f.family").alias("family"), F.col("_f.qualifier").alias("qualifier"),
                    F.col("_f.value").alias("value")))


def first_values(cells: DataFrame) -> DataFrame:
    """``rowkey, value``: each row's first-cell value decoded as UTF-8."""
    return first_cells(cells).select("rowkey", utf8("value").alias("value"))


def scan_rows_long(cells: DataFrame) -> DataFrame:
    """``rowkey, column, value``: a row for each current cell, ``column`` being ``family:qualifier``."""
    return current_view(cells).select("rowkey", F.concat("family", F.lit(":"), "qualifier").alias("column"), "value")


def scan_rows(cells: DataFrame) -> DataFrame:
    """One record per row key: ``cells`` maps ``family:qualifier`` to the current value."""
    cur = current_view(cells)
    entry = F.struct(F.concat(F.col("family"), F.lit(":"), F.col("qualifier")).alias("k"), F.col("value").alias("v"))
    return cur.groupBy("rowkey").agg(F.map_from_entries(F.collect_list(entry)).alias("cells"))


# ---------------------------------------------------------------- filters

def key_range(cells: DataFrame, start=None, stop=None) -> DataFrame:
    """Row filter ``start <= rowkey < stop`` (bytewise); a missing bound is open."""
    cond = F.lit(True)
    if start is not None:
        cond = cond & (F.col("rowkey") >= start)
    if stop is not None:
        cond = cond & (F.col("rowkey") < stop)
    return cells.filter(cond)


def filter_rowkey(cells: DataFrame, op: str, key: str) -> DataFrame:
    return cells.filter(compare(F.col("rowkey"), op, key))


def filter_key_prefix(cells: DataFrame, prefix: str) -> DataFrame:
    return cells.filter(F.col("rowkey").startswith(prefix))


def filter_family(cells: DataFrame, op: str, name: str) -> DataFrame:
    return cells.filter(compare(F.col("family"), op, name))


def filter_qualifier(cells: DataFrame, op: str, name: str) -> DataFrame:
    return cells.filter(compare(F.col("qualifier"), op, name))


def filter_qualifier_prefix(cells: DataFrame, prefix: str) -> DataFrame:
    return cells.filter(F.col("qualifier").startswith(prefix))


def filter_value(cells: DataFrame, substring: str) -> DataFrame:
    """Cells whose UTF-8 value contains ``substring``, ignoring letter case."""
    return cells.filter(F.lower(utf8("value")).contains(substring.lower()))


def column_spec(specs) -> Column:
    """Predicate for ``["family", "family:qualifier", ...]`` column lists."""
    preds = []
    for spec in specs:
        if ":" in spec:
            fam, qual = spec.split(":", 1)
            preds.append((F.col("family") == fam) & (F.col("qualifier") == qual))
        else:
            preds.append(F.col("family") == spec)
    return reduce(operator.or_, preds, F.lit(False))


def select_columns(cells: DataFrame, specs) -> DataFrame:
    return cells.filter(column_spec(specs))


def column_value(cur: DataFrame, family: str, qualifier: str) -> DataFrame:
    """``rowkey, v``: the current value of one column, decoded and trimmed of spaces."""
    return (cur.filter((F.col("family") == family) & (F.col("qualifier") == qualifier))
            .select("rowkey", space_trim(utf8("value")).alias("v")))


def rows_matching(cells: DataFrame, family: str, qualifier: str, test) -> DataFrame:
    """Current cells of rows whose current ``family:qualifier`` passes ``test``
    (a function of the decoded, trimmed text). Rows without the column drop out."""
    column = cells.filter((F.col("family") == family) & (F.col("qualifier") == qualifier))
    keys = column_value(current_view(column), family, qualifier).filter(test(F.col("v"))).select("rowkey")
    return current_view(cells.join(keys, "rowkey", "left_semi"))


def int_at_least(threshold: int):
    def test(v: Column) -> Column:
        return v.rlike(INT_PATTERN) & (v.try_cast("bigint") >= threshold)
    return test


def get_rows(cells: DataFrame, keys: DataFrame) -> DataFrame:
    """Current cells of the rows named in ``keys.rowkey``. The semi-join never
    repeats a cell for a repeated key; adaptive execution broadcasts the key
    side when its measured size is small."""
    return current_view(cells.join(keys.select("rowkey").distinct(), "rowkey", "left_semi"))


# ---------------------------------------------------------------- aggregates

def cell_row_count(cells: DataFrame, start=None, stop=None, lo=None, hi=None, columns=None) -> DataFrame:
    """Rows with at least one version inside the key range, time range and column list."""
    v = in_time_range(key_range(cells, start, stop), lo, hi)
    if columns:
        v = select_columns(v, columns)
    return v.agg(F.count_distinct("rowkey").cast("long").alias("n"))


def column_avg(cells: DataFrame, family: str = "info", qualifier: str = "age") -> DataFrame:
    """Average of an integer column stored as text over rows that hold one."""
    cur = current_view(select_columns(cells, [f"{family}:{qualifier}"]))
    v = column_value(cur, family, qualifier).select(
        F.when(F.col("v").rlike(INT_PATTERN), F.col("v").try_cast("bigint")).alias("x"))
    return v.agg(F.count("x").cast("long").alias("n"), F.avg("x").cast("double").alias("avg"))


def cell_word_count(cells: DataFrame) -> DataFrame:
    """Single-space word count over every row's first-cell value."""
    vals = first_values(cells)
    return (vals.select(F.explode(tokens_space(F.col("value"))).alias("word"))
            .groupBy("word").agg(F.count(F.lit(1)).alias("n")))


def top_frequency_groups(counts: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` greatest distinct counts, each with all words tied at it.

    Only the ``k`` chosen counts (a bounded set) are joined back to the words.
    """
    top = counts.select("n").distinct().orderBy(F.col("n").desc()).limit(k)
    ranked = top.select("n", F.row_number().over(Window.orderBy(F.col("n").desc())).cast("int").alias("rank"))
    tied = counts.join(F.broadcast(ranked), "n")
    return tied.groupBy("rank", "n").agg(F.array_join(F.sort_array(F.collect_list("word")), ",").alias("words"))


def value_counts(first: DataFrame, family: str = "info", qualifier: str = "count") -> DataFrame:
    """Count rows per first-cell value, as cells ``value -> family:qualifier = n``."""
    return (first.groupBy("value").agg(F.count(F.lit(1)).alias("n"))
            .select(F.col("value").alias("rowkey"), F.lit(family).alias("family"),
                    F.lit(qualifier).alias("qualifier"), F.col("n").cast("string").alias("value")))
