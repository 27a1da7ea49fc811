"""Bulk changes to a cell table: puts, checked puts, appends, counter
increments, deletes and mixed batches.

A change batch is a frame ``seq, op, rowkey, family, qualifier, ts, value,
expected`` applied in ``seq`` order; ``op`` is matched without letter case and
a null ``ts`` means ``default_ts``. Every operator returns the new table as a
frame and never rewrites its input.

Only cells named by a change are reshaped. The untouched rest of the table
passes through an anti-join, which Spark plans as a broadcast hash join when
the change side is under the broadcast threshold and as a shuffle join
otherwise.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.functions.encoding import utf8
from tidewater.functions.text import INT_PATTERN, space_trim
from tidewater.operators.cells import CELL_COLUMNS, CELL_KEY, current_view, latest_versions
from tidewater.session import materialize

DEFAULT_TS = 1773014400000  # 2026-03-09 00:00 UTC, the batch's write time
VERSION_KEY = CELL_KEY + ["ts"]
CELL_OPS = ("put", "check_put", "append", "increment", "delete_latest")


def _op(changes: DataFrame, *ops: str) -> DataFrame:
    return changes.filter(F.lower(F.col("op")).isin(list(ops)))


def _with_ts(df: DataFrame, default_ts: int) -> DataFrame:
    return df.withColumn("ts", F.coalesce(F.col("ts"), F.lit(default_ts)).cast("long"))


def puts_of(changes: DataFrame, default_ts: int = DEFAULT_TS) -> DataFrame:
    """Winning puts: per (cell, ts) the put with the greatest ``seq``."""
    p = _with_ts(_op(changes, "put"), default_ts)
    return (p.groupBy(*VERSION_KEY).agg(F.max_by("value", "seq").alias("value"))
            .select(*CELL_COLUMNS))


def upsert(cells: DataFrame, writes: DataFrame) -> DataFrame:
    """Add versions; a write at an existing (cell, ts) replaces it."""
    kept = cells.join(writes.select(*VERSION_KEY), VERSION_KEY, "left_anti")
    return kept.select(*CELL_COLUMNS).unionByName(writes.select(*CELL_COLUMNS))


def upsert_cells(cells: DataFrame, changes: DataFrame, default_ts: int = DEFAULT_TS) -> DataFrame:
    return upsert(cells, puts_of(changes, default_ts))


def _current_of(cells: DataFrame, keys: DataFrame) -> DataFrame:
    """Current view restricted to the cells in ``keys`` (semi-join first)."""
    return current_view(cells.join(keys.select(*CELL_KEY).distinct(), CELL_KEY, "left_semi"))


def conditional_upsert(cells: DataFrame, changes: DataFrame, default_ts: int = DEFAULT_TS):
    """Checked puts against the input table. Per cell only the change with the
    smallest ``seq`` is considered. Returns ``(new_cells, report)`` where the
    report holds ``seq, applied`` for every check_put change."""
    cp = _with_ts(_op(changes, "check_put"), default_ts)
    # A cell is compared as one value, so a change without family or qualifier keeps its row.
    cur = _current_of(cells, cp).select(F.struct(*CELL_KEY).alias("_cell"), F.col("value").alias("_cur"))
    checked = (cp.withColumn("_first", F.min("seq").over(Window.partitionBy(*CELL_KEY)))
              .withColumn("_cell", F.struct(*CELL_KEY)).join(cur, "_cell", "left")
              .withColumn("applied",
                          (F.col("seq") == F.col("_first")) &
                          F.coalesce((F.col("expected").isNull() & F.col("_cur").isNull()) |
                                     (F.col("_cur") == F.col("expected")), F.lit(False))))
    report = checked.select(F.col("seq").cast("long"), F.col("applied"))
    writes = checked.filter("applied").select(*CELL_COLUMNS)
    return upsert(cells, writes), report


def append_values(cells: DataFrame, changes: DataFrame, default_ts: int = DEFAULT_TS) -> DataFrame:
    """Append each cell's suffixes (in ``seq`` order) to its current value,
    written as one new version at ``default_ts``; a missing cell starts empty."""
    ap = _op(changes, "append")
    parts = F.array_sort(F.collect_list(F.struct("seq", "value")))
    suffix = F.aggregate(parts, F.lit(bytearray()), lambda acc, x: F.concat(acc, F.coalesce(x["value"], F.lit(bytearray()))))
    suffixes = ap.groupBy(*CELL_KEY).agg(suffix.alias("_suffix"))
    cur = _current_of(cells, ap).select(*CELL_KEY, F.col("value").alias("_cur"))
    writes = (suffixes.join(cur, CELL_KEY, "left")
              .select(*CELL_KEY, F.lit(default_ts).cast("long").alias("ts"),
                      F.concat(F.coalesce("_cur", F.lit(bytearray())), F.col("_suffix")).alias("value")))
    return upsert(cells, writes)


def _int_text(c):
    return F.when(c.rlike(INT_PATTERN), c.try_cast("bigint"))


def increment_counters(cells: DataFrame, changes: DataFrame, default_ts: int = DEFAULT_TS) -> DataFrame:
    """Add summed integer deltas to counters held as decimal text, as a new
    version at ``default_ts``; a missing cell starts at 0 and a cell holding
    something other than an integer, or a sum beyond 64 bits, is left alone."""
    inc = _op(changes, "increment").withColumn("_d", _int_text(space_trim(utf8("value"))))
    deltas = inc.filter(F.col("_d").isNotNull()).groupBy(*CELL_KEY).agg(F.sum(F.col("_d").cast("decimal(20,0)")).alias("_sum"))
    cur = _current_of(cells, deltas).select(*CELL_KEY, space_trim(utf8("value")).alias("_cur"))
    start = F.when(F.col("_cur").isNull(), F.lit(0)).otherwise(_int_text(F.col("_cur")))
    writes = (deltas.join(cur, CELL_KEY, "left").withColumn("_start", start)
              .withColumn("_total", (F.col("_start") + F.col("_sum")).try_cast("bigint")).filter("_total is not null")
              .select(*CELL_KEY, F.lit(default_ts).cast("long").alias("ts"),
                      F.col("_total").cast("string").cast("binary").alias("value")))
    return upsert(cells, writes)


def delete_cells(cells: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply row, family and newest-version deletes.

    Deletes commute with each other, so no ordering pass is needed: rows and
    families are removed by anti-joins, and a cell named by ``m`` newest-version
    deletes loses its ``m`` newest versions (ranked only within those cells).
    """
    rows = _op(changes, "delete_row").select("rowkey").distinct()
    fams = _op(changes, "delete_family").select("rowkey", "family").distinct()
    latest = _op(changes, "delete_latest").groupBy(*CELL_KEY).agg(F.count(F.lit(1)).alias("_m"))
    left = (cells.join(rows, "rowkey", "left_anti")
            .join(fams, ["rowkey", "family"], "left_anti"))
    hit = left.join(latest, CELL_KEY, "inner")
    newest = F.row_number().over(Window.partitionBy(*CELL_KEY).orderBy(F.col("ts").desc()))
    ranked = hit.withColumn("_r", newest).filter(F.col("_r") > F.col("_m")).select(*CELL_COLUMNS)
    untouched = left.join(latest.select(*CELL_KEY), CELL_KEY, "left_anti")
    return untouched.select(*CELL_COLUMNS).unionByName(ranked)


STATE = "array<struct<ts:bigint,value:binary>>"


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once."""
    return F.get(F.transform(F.array(value), use), 0)


def _runs(events: DataFrame) -> DataFrame:
    """The changes of each cell in runs that one step can apply: cell, run, op, times and items (one for each time).

    Neighbouring puts join, and so do newest-version deletes, increments whose times do not fall, and appends of one time. An
    item holds the last value written at its time, the last delta, the sum of the deltas up to it, and all suffixes in a row.
    """
    order = Window.partitionBy("cell").orderBy("seq")
    same = F.col("op") == F.lag("op").over(order)
    joins = (F.when(F.col("op").isin("put", "delete_latest", "clear"), same)
             .when(F.col("op") == "increment", same & (F.col("ts") >= F.lag("ts").over(order)))
             .when(F.col("op") == "append", same & (F.col("ts") == F.lag("ts").over(order))))
    delta = F.when(F.col("op") == "increment", _int_text(space_trim(utf8("value")))).cast("decimal(38,0)")
    known = events.withColumn("delta", delta).filter("op <> 'increment' or delta is not null")
    numbered = (known.withColumn("begins", F.when(joins, 0).otherwise(1))
                .withColumn("run", F.sum("begins").over(order.rowsBetween(Window.unboundedPreceding, 0)))
                .withColumn("total", F.sum("delta").over(Window.partitionBy("cell", "run").orderBy("seq"))))
    suffixes = F.expr("listagg(value) WITHIN GROUP (ORDER BY seq)")
    items = (numbered.groupBy("cell", "run", "op", "ts")
             .agg(F.max_by(F.struct("value", "expected", "delta", "total"), "seq").alias("last"), suffixes.alias("suffixes"), F.count(F.lit(1)).alias("n"))
             .select("cell", "run", "op", F.struct("ts", "last.*", "suffixes", "n").alias("item")))
    return items.groupBy("cell", "run", "op").agg(F.sort_array(F.collect_list("item")).alias("items"))


def _written(state: Column, made: Column) -> Column:
    """The versions of a cell after those in ``made`` were written."""
    times = F.transform(made, lambda m: m["ts"])
    return _bound(times, lambda t: F.concat(F.filter(state, lambda v: ~F.array_contains(t, v["ts"])), made))


def _apply_run(state: Column, run: Column) -> Column:
    """The versions of a cell after a run. Only a write at or after the newest version changes what later changes see."""
    items, first, none = run["items"], F.get(run["items"], 0), F.array().cast(STATE)

    def version(ts: Column, value: Column) -> Column:
        return F.struct(ts.alias("ts"), value.cast("binary").alias("value"))

    def after(now: Column) -> Column:
        late = now.isNull() | (first["ts"] >= now["ts"])
        text = space_trim(utf8(now["value"]))
        count = F.when(now.isNull(), F.lit(0)).otherwise(_int_text(text))

        def raised(start: Column) -> Column:
            def add(i: Column) -> Column:
                total = count + F.when(i["ts"] < now["ts"], i["delta"]).otherwise(i["total"] - start)
                return version(i["ts"], total.try_cast("bigint").cast("string"))
            return F.filter(F.transform(items, add), lambda v: v["value"].isNotNull())

        earlier = F.get(F.reverse(F.filter(items, lambda i: i["ts"] < now["ts"])), 0)
        holds = F.when(first["expected"].isNull(), now.isNull()).otherwise(F.coalesce(now["value"] == first["expected"], F.lit(False)))
        suffix = F.when(late, first["suffixes"]).otherwise(first["value"])
        appended = F.concat(F.coalesce(now["value"], F.lit(b"")), F.coalesce(suffix, F.lit(b"")))
        return (F.when(run["op"] == "put", F.transform(items, lambda i: version(i["ts"], i["value"])))
                .when(run["op"] == "increment", F.when(count.isNotNull(), _bound(F.coalesce(earlier["total"], F.lit(0)), raised)))
                .when(run["op"] == "append", F.array(version(first["ts"], appended)))
                .when((run["op"] == "check_put") & holds, F.array(version(first["ts"], first["value"]))))

    removed = F.aggregate(items, F.lit(0).cast("long"), lambda n, i: n + i["n"])
    left = F.greatest(F.size(state) - removed, F.lit(0)).cast("int")
    return (F.when(run["op"] == "clear", none).when(run["op"] == "delete_latest", F.slice(F.sort_array(state), F.lit(1), left))
            .otherwise(_bound(_bound(F.array_max(state), after), lambda made: F.when(made.isNull(), state).otherwise(_written(state, made)))))


def apply_changes(cells: DataFrame, changes: DataFrame, default_ts: int = DEFAULT_TS) -> DataFrame:
    """Apply a mixed batch in ``seq`` order, each change seeing the state the
    earlier ones left.

    Work is split by *cell*, not by row: a row or family delete becomes a
    'clear' event on every cell it covers (cells already stored or created by
    the batch), so a row key holding a large share of the table is still
    spread over many groups. Neighbouring changes of one kind are summed up
    first and applied in one step, so the time for a busy cell grows with its
    changes. A counter that would leave 64 bits is not written. Cells
    without changes pass through.
    """
    ch = _with_ts(changes.withColumn("op", F.lower(F.col("op"))), default_ts)
    ev = F.struct("seq", "op", "ts", "value", "expected").alias("e")
    cell_ev = ch.filter(F.col("op").isin(list(CELL_OPS))).select(*CELL_KEY, ev)

    touched_rows = ch.select("rowkey").distinct()
    stored = cells.join(touched_rows, "rowkey", "left_semi")
    universe = stored.select(*CELL_KEY).unionByName(cell_ev.select(*CELL_KEY)).distinct()

    def clear(df):
        return df.select(*CELL_KEY, F.struct("seq", F.lit("clear").alias("op"), F.lit(None).cast("long").alias("ts"),
                                             F.lit(None).cast("binary").alias("value"),
                                             F.lit(None).cast("binary").alias("expected")).alias("e"))

    fam_del = ch.filter(F.col("op") == "delete_family").select("rowkey", "family", "seq")
    row_del = ch.filter(F.col("op") == "delete_row").select("rowkey", "seq")
    fam_ev = clear(universe.join(fam_del, ["rowkey", "family"]))
    row_ev = clear(universe.join(row_del, "rowkey"))
    # Stored once for both joins. A cell is compared as one value, so that a missing family or qualifier equals itself.
    cell = F.struct(*CELL_KEY).alias("cell")
    runs = _runs(cell_ev.unionByName(fam_ev).unionByName(row_ev).select(cell, "e.*"))
    events = materialize(runs.groupBy("cell").agg(F.array_sort(F.collect_list(F.struct("run", "op", "items"))).alias("runs")), "cell_events")
    keyed = cells.select(cell, "ts", "value")
    state = (keyed.join(events.select("cell"), "cell", "left_semi")
             .groupBy("cell").agg(F.collect_list(F.struct("ts", "value")).alias("state")))
    final = F.aggregate("runs", F.coalesce("state", F.array().cast(STATE)), _apply_run)
    folded = (events.join(state, "cell", "left").select("cell", F.explode(final).alias("v"))
              .select("cell.*", F.col("v.ts").alias("ts"), F.col("v.value").alias("value")))
    untouched = keyed.join(events.select("cell"), "cell", "left_anti").select("cell.*", "ts", "value")
    return untouched.select(*CELL_COLUMNS).unionByName(folded)


def migrate_families(cells: DataFrame, drop=(), max_versions: int | None = None) -> DataFrame:
    """The data effect of a schema change: dropped families vanish and each
    remaining cell keeps its ``max_versions`` newest versions."""
    out = cells.filter(~F.col("family").isin(list(drop))) if drop else cells
    if max_versions is not None:
        out = latest_versions(out, max_versions, "_v").drop("_v")
    return out.select(*CELL_COLUMNS)
