"""Web requests: typed access logs, visits and page statistics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.functions.json import evaluated

_MONTH = "(?:Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)"
_WORD = r'((?:[^"\\\x20\n]++|\\[^\n])++)'
_QUOTED = r'"((?:[^"\\\n]++|\\[^\n])*+)"'
_GAP = r"[\x20\t]++"
# Address, ident, user, [time], "method url protocol", status, bytes, "referer" and "agent" of the combined log format.
LOG_LINE = (r"^[\x20\t\r]*+([^\x20\t\n]++)" + _GAP + r"[^\x20\t\n]++" + _GAP + r"[^\x20\t\n]++" + _GAP
            + rf"\[([0-9]{{2}}/{_MONTH}/[0-9]{{4}}:[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}\x20[+-][0-9]{{4}})\]" + _GAP
            + rf'"{_WORD}\x20{_WORD}\x20{_WORD}"' + _GAP + r"([0-9]{3})" + _GAP + r"([0-9]++|-)" + _GAP + _QUOTED + _GAP + _QUOTED
            + r"[\x20\t\r]*+\z")
LOG_FIELDS = ["ip", "time", "method", "url", "protocol", "status", "bytes", "referer", "agent"]
REQUEST_COLUMNS = ["path", "line_no", "ip", "request_time", "method", "url", "status", "bytes", "referer", "agent"]

IDLE_MINUTES = 30


def read_requests(lines: DataFrame) -> DataFrame:
    """``lines`` with typed columns and ``fits``, false for a line that is not one request in the combined log format.

    ``-`` gives null for ip, bytes, referer and agent.
    """
    # One pass of the expression: a line that fits becomes its fields, divided by line feeds, which no line holds.
    parts = F.split(F.regexp_replace("line", LOG_LINE, "\n".join(f"${i + 1}" for i in range(len(LOG_FIELDS)))), "\n", -1)
    whole = ~F.col("line").contains("\n")
    fields = lines.withColumn("_f", parts).withColumn("_f", F.when(whole & (F.size("_f") == len(LOG_FIELDS)), F.col("_f")))
    field = {name: F.get("_f", i) for i, name in enumerate(LOG_FIELDS)}
    known = {name: F.when(field[name] != "-", field[name]) for name in ("ip", "bytes", "referer", "agent")}
    typed = fields.select(
        "path", "line_no", "line", known["ip"].alias("ip"),
        F.try_to_timestamp(field["time"], F.lit("dd/MMM/yyyy:HH:mm:ss Z")).alias("request_time"), field["method"].alias("method"),
        field["url"].alias("url"), field["status"].cast("int").alias("status"), known["bytes"].try_cast("bigint").alias("bytes"),
        known["referer"].alias("referer"), known["agent"].alias("agent"), field["bytes"].alias("_bytes"))
    fits = F.col("request_time").isNotNull() & ((F.col("_bytes") == "-") | F.col("bytes").isNotNull())
    return evaluated(typed.withColumn("fits", fits).drop("_bytes"))


def visits(requests: DataFrame, idle_minutes: int = IDLE_MINUTES) -> DataFrame:
    """Runs of a visitor's requests without a pause longer than ``idle_minutes``: ip, started_at, ended_at, n_requests, entry_url
    and exit_url. Requests without an ip belong to no visit.

    Time is cut into slots as long as the allowed pause. Requests in one slot always belong to one visit, so they are summed up
    before the shuffle, and only one row for each visitor and slot is put in order, however many requests a visitor makes.
    """
    idle = idle_minutes * 60_000_000
    micros = F.unix_micros("request_time")
    place = F.struct("request_time", "path", "line_no")
    slots = (requests.filter("ip is not null").groupBy("ip", (micros - F.pmod(micros, F.lit(idle))).alias("slot"))
             .agg(F.min("request_time").alias("first"), F.max("request_time").alias("last"), F.count(F.lit(1)).alias("n"),
                  F.min_by("url", place).alias("entry"), F.max_by("url", place).alias("exit")))
    order = Window.partitionBy("ip").orderBy("slot")
    pause = F.unix_micros("first") - F.unix_micros(F.lag("last").over(order))
    numbered = (slots.withColumn("begins", F.when(pause <= idle, 0).otherwise(1))
                .withColumn("visit", F.sum("begins").over(order.rowsBetween(Window.unboundedPreceding, 0))))
    return (numbered.groupBy("ip", "visit")
            .agg(F.min("first").alias("started_at"), F.max("last").alias("ended_at"), F.sum("n").alias("n_requests"),
                 F.min_by("entry", "slot").alias("entry_url"), F.max_by("exit", "slot").alias("exit_url")).drop("visit"))


def page_of(url: str) -> Column:
    return F.substring_index(url, "?", 1)


def page_report(requests: DataFrame, idle_minutes: int = IDLE_MINUTES) -> DataFrame:
    """Requests, visitors and errors of each page (a url without its query), and the visits that begin, end or bounce there."""
    seen = (requests.filter("ip is not null").groupBy(page_of("url").alias("page"))
            .agg(F.count(F.lit(1)).alias("n_requests"), F.count_distinct("ip").alias("n_visitors"),
                 F.count_if(F.col("status") >= 400).alias("n_errors")))
    ends = F.array(F.struct(page_of("entry_url").alias("page"), F.lit(1).alias("entry"), (F.col("n_requests") == 1).cast("int").alias("bounce")),
                   F.struct(page_of("exit_url").alias("page"), F.lit(0).alias("entry"), F.lit(0).alias("bounce")))
    turns = (visits(requests, idle_minutes).select(F.inline(ends)).groupBy("page")
             .agg(F.sum("entry").alias("n_entries"), F.sum(1 - F.col("entry")).alias("n_exits"), F.sum("bounce").alias("n_bounces")))
    counts = [F.coalesce(c, F.lit(0)).alias(c) for c in ("n_entries", "n_exits", "n_bounces")]
    return seen.join(turns, "page", "left").select("page", "n_requests", "n_visitors", "n_errors", *counts)
