"""Find personal data in texts, and learn from its surroundings where more of it stands.

Expressions find e-mail addresses, IP addresses, card and phone numbers. These seeds induce lexical patterns: the two words
before them. Other things that look like identifiers (long numbers, codes, spelt-out addresses) stand behind such words too.
Patterns and instances form a graph, and both are scored in turn: a pattern is trusted if most of what follows it is known to
be of one kind, and an instance is believed if trusted patterns precede it. Believed instances count as known in the next
round, and wherever they stand they are reported as "<kind>_like".
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.session import cut_lineage, materialize
from tidewater.sources.tables import read_table


class Rule(NamedTuple):
    kind: str
    hint: Callable[[Column], Column]  # quick test that every text with a match passes
    pattern: str
    accepts: Callable[[Column], Column]


def digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def passes_luhn(number: Column) -> Column:
    """Whether the check digit of a string of digits is right."""
    backwards = F.reverse(number)

    def add(total: Column, i: Column) -> Column:
        digit = F.substring(backwards, i, F.lit(1)).cast("int")
        doubled = digit * 2
        return total + F.when(i % 2 == 1, digit).when(doubled > 9, doubled - 9).otherwise(doubled)

    return F.aggregate(F.sequence(F.lit(1), F.length(number)), F.lit(0), add) % 10 == 0


def is_card(value: Column) -> Column:
    return F.when(F.length(digits(value)).between(16, 19), passes_luhn(digits(value))).otherwise(F.lit(False))


def is_address(value: Column) -> Column:
    return F.forall(F.split(value, r"\."), lambda part: F.length(F.ltrim(part, F.lit("0"))) <= 3) & F.forall(
        F.split(value, r"\."), lambda part: F.coalesce(part.try_cast("int"), F.lit(0)) <= 255)


# Quantifiers are possessive and runs start where a run can start, so the time stays linear in the text and a long match
# needs no deep stack; the matches are those of the plain expressions.
RULES = (
    Rule("email", lambda t: t.contains("@"),
         r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", lambda v: F.lit(True)),
    Rule("ip", lambda t: t.rlike(r"\.[0-9]"), r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", is_address),
    Rule("card", lambda t: t.rlike(r"[0-9](?:[\x20-]?[0-9]){15}"), r"[0-9](?:[\x20-]?[0-9]){15,}+", is_card),
    Rule("phone", lambda t: t.contains("+"), r"\+[0-9][\x20().0-9-]+[0-9]", lambda v: F.length(digits(v)).between(8, 15)),
)
# What else may be an identifier: a code with five digits or more, or an address with a spelt-out at sign.
UNSEEN = Rule("unseen", lambda t: t.contains("at)") | t.contains("at]") | t.rlike(r"[0-9](?:[\x20().\x2F-]{0,2}[0-9]){4}"),
              r"(?<![A-Za-z0-9+@._%-])(?:[A-Z]{0,3}[0-9](?:[\x20().\x2F-]{0,2}[0-9]){4,}+"
              r"|[A-Za-z0-9._-]++\x20?[(\[]at[)\]]\x20?[A-Za-z0-9.-]++)", lambda v: F.lit(True))
CUE = r"(?U)(\p{L}++)[^\p{L}\p{N}]{1,3}(\p{L}++)[^\p{L}\p{N}]{1,3}\z"
CUE_REACH = 60  # characters before an instance in which its two words must stand

ROUNDS = 3
LEAST_SEEDS = 5  # different known instances that a pattern needs
TRUST = 0.75  # share of known instances of one kind from which a pattern counts
BELIEF = 0.7  # score from which an instance counts

SPAN = "struct<kind_order:int,start:int,end:int,cue:string,value:string>"


def matches(text: str, rule: Rule, order: int) -> Column:
    """Accepted matches as SPAN, in code points. The text before each match gives its place and its cue."""
    def before(gap: Column) -> Column:
        near = F.right(gap, F.lit(CUE_REACH))
        cue = F.concat_ws(" ", F.regexp_extract(near, CUE, 1), F.regexp_extract(near, CUE, 2))
        return F.struct(F.length(gap).alias("size"), F.lower(F.btrim(cue)).alias("cue"))

    found = F.arrays_zip(F.transform(F.split(F.col(text), rule.pattern, -1), before).alias("gap"),
                         F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0)).alias("value"))
    zero = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{SPAN}>").alias("out"))

    def step(state: Column, m: Column) -> Column:
        start = state["at"] + m["gap"]["size"]
        end = start + F.coalesce(F.length(m["value"]), F.lit(0))
        made = F.struct(F.lit(order).alias("kind_order"), start.alias("start"), end.alias("end"), m["gap"]["cue"].alias("cue"),
                        m["value"].alias("value"))
        keep = m["value"].isNotNull() & rule.accepts(m["value"])
        return F.struct(end.alias("at"), F.when(keep, F.concat(state["out"], F.array(made))).otherwise(state["out"]).alias("out"))

    return F.when(rule.hint(F.col(text)), F.aggregate(found, zero, step, lambda state: state["out"])).otherwise(
        F.array().cast(f"array<{SPAN}>"))


def trusted_patterns(edges: DataFrame, known: DataFrame) -> DataFrame:
    """``cue, kind, trust`` of the patterns that mostly precede known instances of one kind.

    ``edges`` holds each different (cue, value) once, ``known`` (value, kind, belief). Unknown instances count half.
    """
    seen = edges.join(known, "value", "left")
    by_kind = seen.groupBy("cue", "kind").agg(F.sum("belief").alias("weight"), F.count(F.lit(1)).alias("n"))
    totals = by_kind.groupBy("cue").agg(F.sum(F.when(F.col("kind").isNull(), F.col("n") * 0.5).otherwise(F.col("weight"))).alias("all"))
    return (by_kind.filter(F.col("kind").isNotNull() & (F.col("weight") >= LEAST_SEEDS)).join(totals, "cue")
            .select("cue", "kind", (F.col("weight") / F.col("all")).alias("trust")).filter(F.col("trust") >= TRUST))


def believed_instances(unknown: DataFrame, patterns: DataFrame) -> DataFrame:
    """``value, kind, belief`` of unknown instances; each trusted pattern before an instance removes part of the doubt."""
    doubt = F.exp(F.sum(F.log(F.greatest(F.lit(1e-6), 1 - F.col("trust")))))
    scored = unknown.join(patterns, "cue").groupBy("value", "kind").agg((1 - doubt).alias("belief")).filter(F.col("belief") >= BELIEF)
    best = F.max(F.struct("belief", "kind"))  # one kind for each value
    return scored.groupBy("value").agg(best.alias("best")).select("value", "best.kind", "best.belief")


def discover(mentions: DataFrame) -> DataFrame:
    """``value, kind, belief`` of instances without a kind that the surroundings of the others give away.

    ``mentions`` has cue, value and kind, null where unknown. Copies of a text add nothing, as different values are counted.
    """
    edges = cut_lineage(mentions.filter("cue != ''").select("cue", "value", "kind").distinct())
    seeds = edges.filter("kind is not null").groupBy("value").agg(F.min("kind").alias("kind")).withColumn("belief", F.lit(1.0))
    pairs = edges.select("cue", "value").distinct()
    unknown = edges.filter("kind is null").join(seeds, "value", "left_anti").select("cue", "value")
    found = believed_instances(unknown, trusted_patterns(pairs, seeds))
    for _ in range(ROUNDS - 1):
        found = cut_lineage(found)
        if found.isEmpty():
            break
        found = believed_instances(unknown, trusted_patterns(pairs, seeds.unionByName(found)))
    return found


def find_personal_data(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """doc_id, base and added spans of each row of ``docs``: (kind, start, end), by kind and start.

    Null and empty texts have none. Rows that share an id, or have none, keep their own spans. Spans added by context never
    overlap those of the expressions. Other columns of ``docs`` are not read.
    """
    own = docs.select(F.col(f"`{doc_id}`").alias("doc_id"), F.coalesce(F.col(f"`{text}`"), F.lit("")).alias("text"))
    base = F.concat(*[matches("text", r, i) for i, r in enumerate(RULES)])
    unseen = matches("text", UNSEEN, len(RULES))
    rows = materialize(own.select("doc_id", F.monotonically_increasing_id().alias("row"), base.alias("base"), unseen.alias("unseen")),
                       "personal-data")
    free = F.filter("unseen", lambda u: ~F.exists("base", lambda b: (b["start"] < u["end"]) & (u["start"] < b["end"])))
    kinds = F.array(*[F.lit(r.kind) for r in RULES])
    mentions = (rows.filter("size(base) + size(unseen) > 0").select("row", F.explode(F.concat("base", free)).alias("m"))
                .select("row", "m.*").withColumn("value", F.lower("value")).withColumn("kind", F.get(kinds, F.col("kind_order"))))
    found = discover(mentions).select("value", F.col("kind").alias("like"))
    place = F.array_position(kinds, F.col("like")).cast("int") - 1 + len(RULES)
    added = (mentions.filter("kind is null").join(found, "value").groupBy("row").agg(F.array_sort(F.collect_list(F.struct(
        place.alias("kind_order"), "start", "end", F.concat("like", F.lit("_like")).alias("kind")))).alias("added")))

    def listed(spans: str, kind: Callable[[Column], Column]) -> Column:
        return F.transform(spans, lambda s: F.struct(kind(s).alias("kind"), s["start"].alias("start"), s["end"].alias("end")))

    empty = F.array().cast("array<struct<kind:string,start:int,end:int>>")
    return rows.join(added, "row", "left").select(
        "doc_id", listed("base", lambda s: F.get(kinds, s["kind_order"])).alias("base"),
        F.coalesce(listed("added", lambda s: s["kind"]), empty).alias("added"))


def document_personal_data(spark, base: str) -> DataFrame:
    """Personal data in every document, with a digest of what the expressions find."""
    found = find_personal_data(read_table(spark, base, "documents"))

    def joined(spans: Column) -> Column:
        return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))

    def number(kind: str) -> Column:
        return F.size(F.filter("base", lambda s: s["kind"] == F.lit(kind))).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *[number(r.kind) for r in RULES], F.sha2(joined(F.col("base")), 256).alias("base_sha256"),
                        joined(F.concat("base", "added")).alias("spans"))
