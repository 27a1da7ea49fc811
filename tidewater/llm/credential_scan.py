"""Find secrets in texts with a trigram index.

Every rule is a regular expression. What it must contain gives a query on trigrams: all trigrams of one of several
strings. The index lists, for each trigram that some rule asks for, the documents that hold it. Intersecting these lists
leaves a few documents per rule, and only there does the expression run. A rule without a mandatory trigram runs on
every document.
"""

from __future__ import annotations

import re
from itertools import product
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.sources.tables import read_table


class Rule(NamedTuple):
    kind: str
    pattern: str
    group: int = 0  # the part of a match whose length counts
    least: int = 0  # characters it needs


# The expressions take the longest run, so a run that is too short never hides a longer one.
BASE_RULES = (
    Rule("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    Rule("access", r"AKIA[A-Z0-9]{14,}"),
    Rule("hex", r"[0-9a-f]{16,}"),
)
MORE_RULES = (
    Rule("github", r"gh[opsu]_[A-Za-z0-9]{36,}"),
    Rule("google", r"AIza[A-Za-z0-9_-]{35,}"),
    Rule("slack", r"xox[abp]-[A-Za-z0-9-]{10,}"),
    Rule("jwt", r"eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]+"),
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
)
CHOICES = 64  # strings considered for one stretch of an expression


def stretches(parsed) -> list[set[str] | None]:
    """What each piece of a parsed expression can match: a few strings, or None for anything else."""
    pieces: list[set[str] | None] = []
    for kind, value in parsed:
        name = str(kind)
        if name == "LITERAL":
            pieces.append({chr(value).lower()})
        elif name == "IN" and all(str(k) == "LITERAL" for k, _ in value):
            pieces.append({chr(v).lower() for _, v in value})
        elif name == "SUBPATTERN":
            pieces.extend(stretches(value[-1]))
        elif name == "BRANCH":
            options = [whole(stretches(option)) for option in value[1]]
            pieces.append(None if None in options else set().union(*options))
        elif name == "MAX_REPEAT":
            low, high, inner = value
            once = whole(stretches(inner))
            if once is not None and high <= 4:
                pieces.append({"".join(p) for n in range(low, high + 1) for p in product(once, repeat=n)})
            else:
                pieces.extend([once] * min(low, 3) + [None])
        elif name != "AT":
            pieces.append(None)
    return pieces


def whole(pieces: list[set[str] | None]) -> set[str] | None:
    strings = {""}
    for piece in pieces:
        if piece is None or len(strings) * len(piece) > CHOICES:
            return None
        strings = {a + b for a in strings for b in piece}
    return strings


def trigram_query(pattern: str) -> list[set[frozenset[str]]]:
    """Trigrams, in lower case, that every match holds: for each clause, all those of one of its sets.
    No clause means that nothing is mandatory."""
    clauses, run = [], {""}

    def close(strings: set[str]) -> None:
        if min(map(len, strings)) >= 3:
            sets = {frozenset(s[i:i + 3] for i in range(len(s) - 2)) for s in strings}
            clauses.append({s for s in sets if not any(other < s for other in sets)})

    for piece in [*stretches(re._parser.parse(pattern)), None]:
        if piece is not None and len(run) * len(piece) <= CHOICES:
            run = {a + b for a in run for b in piece}
        else:
            close(run)
            run = piece or {""}
    return clauses


def build_index(docs: DataFrame, trigrams: list[str], doc_id: str, text: str) -> DataFrame:
    """Postings (trigram, id) of the given trigrams."""
    lowered = docs.select(F.col(doc_id).alias("id"), F.lower(text).alias("low"))
    held = F.array_compact(F.array(*[F.when(F.contains("low", F.lit(t)), F.lit(t)) for t in trigrams]))
    return lowered.select("id", F.explode(held).alias("trigram"))


def candidates(index: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """Ids with the kinds of secrets whose trigram queries they answer."""
    held = index.groupBy("id").agg(F.collect_set("trigram").alias("held"))  # no longer than the rules' trigrams

    def answers(rule: Rule) -> Column:
        found = F.lit(True)
        for clause in trigram_query(rule.pattern):
            any_set = F.lit(False)
            for grams in sorted(map(sorted, clause)):
                wanted = F.array(*map(F.lit, grams))
                any_set = any_set | (F.size(F.array_intersect("held", wanted)) == len(grams))
            found = found & any_set
        return found

    kinds = F.array_compact(F.array(*[F.when(answers(r), F.lit(r.kind)) for r in rules]))
    return held.select("id", kinds.alias("kinds")).filter(F.size("kinds") > 0)


def rule_spans(rule: Rule, number: int, text: str) -> Column:
    """Matches as (start, order of the kind, end, kind), in code points. The text between matches gives their places."""
    pattern = F.lit(rule.pattern)
    found = F.arrays_zip(F.transform(F.split(F.col(text), rule.pattern, -1), F.length).alias("gap"),
                         F.transform(F.regexp_extract_all(text, pattern, F.lit(0)), F.length).alias("size"),
                         F.transform(F.regexp_extract_all(text, pattern, F.lit(rule.group)), F.length).alias("part"))
    span = "struct<start:int,kind_order:int,end:int,kind:string>"
    zero = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{span}>").alias("out"))

    def step(state: Column, m: Column) -> Column:
        start = state["at"] + m["gap"]
        end = start + F.coalesce(m["size"], F.lit(0))
        made = F.struct(start.alias("start"), F.lit(number).alias("kind_order"), end.alias("end"), F.lit(rule.kind).alias("kind"))
        keep = F.coalesce(m["part"] >= rule.least, F.lit(False))
        return F.struct(end.alias("at"), F.when(keep, F.concat(state["out"], F.array(made))).otherwise(state["out"]).alias("out"))

    return F.aggregate(found, zero, step, lambda state: state["out"])


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = BASE_RULES + MORE_RULES, doc_id: str = "doc_id",
                 text: str = "text") -> DataFrame:
    """doc_id and spans of each row of ``docs``: (start, kind_order, end, kind) in order of start, then of the rules.

    Null and empty texts have none. Rows that share an id share their candidates, which costs time but changes nothing.
    """
    indexed = tuple(r for r in rules if trigram_query(r.pattern))
    trigrams = sorted({t for r in indexed for clause in trigram_query(r.pattern) for grams in clause for t in grams})
    own = docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    if indexed:
        hits = candidates(build_index(own, trigrams, "doc_id", "text"), indexed)
        own = own.join(hits, F.col("doc_id").eqNullSafe(F.col("id")), "left").drop("id")
    none = F.array().cast("array<struct<start:int,kind_order:int,end:int,kind:string>>")
    spans = [F.when(F.array_contains("kinds", r.kind) if r in indexed else F.col("text").rlike(r.pattern),
                    rule_spans(r, i, "text")).otherwise(none) for i, r in enumerate(rules)]
    return own.select("doc_id", F.array_sort(F.concat(*spans)).alias("spans"))


def document_secrets(spark, base: str) -> DataFrame:
    """Secrets of every document, with a digest of those that the base rules find."""
    found = find_secrets(read_table(spark, base, "documents"))

    def listed(spans: Column) -> Column:
        return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))

    def number(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == F.lit(kind))).cast("long").alias(f"n_{kind}")

    basic = F.filter("spans", lambda s: s["kind_order"] < len(BASE_RULES))
    counts = [number(r.kind) for r in BASE_RULES]
    return found.select("doc_id", *counts, F.sha2(listed(basic), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
