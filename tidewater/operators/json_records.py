"""Load JSON objects into typed columns, with a reason for every line that does not fit."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.functions.json import as_integer, as_text, is_object, mark_values, read_object


class Field(NamedTuple):
    """A column and the keys that lead to its value; a dot in a key belongs to its name."""
    name: str
    keys: tuple[str, ...]
    kind: str = "string"  # or "int", "bigint"


def _convert(value: Column, kind: str) -> tuple[Column, Column]:
    """The typed value, and whether the marked one may stand there. An empty string is no integer but stands for none."""
    if kind == "string":
        made = as_text(value)
        return made, value.isNull() | made.isNotNull()
    made = as_integer(value, kind)
    return made, value.isNull() | made.isNotNull() | (value == '"/')


def _open(rows: DataFrame, source: str, fields: list[Field], depth: int = 0) -> tuple[DataFrame, dict, list]:
    """``rows`` with a helper column for each inner object, the typed value of each field and the checks as (name, holds)."""
    made, checks = {}, []
    for i, key in enumerate(dict.fromkeys(f.keys[depth] for f in fields)):
        value = F.col(source)[key]
        here = [f for f in fields if f.keys[depth] == key]
        inner = [f for f in here if len(f.keys) > depth + 1]
        for f in here:
            if f not in inner:
                made[f.name], holds = _convert(value, f.kind)
                checks.append((f.name, holds))
        if inner:
            checks.append((key, value.isNull() | is_object(value)))
            opened = read_object(value, list(dict.fromkeys(f.keys[depth + 1] for f in inner)))
            rows, more, further = _open(rows.withColumn(f"{source}_{i}", opened), f"{source}_{i}", inner, depth + 1)
            made |= more
            checks += further
    return rows, made, checks


def read_records(lines: DataFrame, fields: list[Field], line: str = "line") -> DataFrame:
    """``lines`` with a column for each field and ``reason``, null for a line that fits.

    A line must hold one JSON object. The reason is ``not_an_object``, or ``bad_<name>`` of the first field whose value has
    another type or does not fit its column, or of the key on the way to it that holds no object. A missing key and null give
    null. Columns of ``lines`` with the names of new ones are replaced.
    """
    new = {f.name for f in fields} | {"reason"}
    kept = [F.col(f"`{c}`") for c in lines.columns if c not in new]
    whole = lines.withColumn("_json", read_object(mark_values(F.col(f"`{line}`")), list(dict.fromkeys(f.keys[0] for f in fields))))
    rows, made, checks = _open(whole, "_json", fields)
    reason = F.when(F.col("_json").isNull(), "not_an_object")
    for name, holds in checks:
        reason = reason.when(~holds, f"bad_{name}")
    return rows.select(*kept, *[made[f.name].alias(f.name) for f in fields], reason.alias("reason"))
