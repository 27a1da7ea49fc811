"""Turn texts into fill-in-the-middle examples.

A text is cut into units (words, and single characters between them) and at two places into prefix, middle and suffix, which
are put in another order behind marks. The cuts and the form follow from the document's id alone, so reruns agree.
Each batch goes through one chain of Arrow functions: split into lists of units, flatten them, number the units of each text,
pick those of each role, build lists again and join them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.llm.batches import text_slices
from tidewater.sources.tables import read_table

PREFIX, SUFFIX, MIDDLE = MARKS = ("<P>", "<S>", "<M>")
PLAIN_FROM = 90  # percent of the texts that are transformed
SUFFIX_FIRST = 20  # percent of those that begin with the suffix

# Over bytes, so that the byte FF, which no text holds, can stand between the units.
UNIT = rb"([A-Za-z]+|[^A-Za-z\x80-\xBF][\x80-\xBF]*)"
BREAK = b"\xff"
SLICE_BYTES = 1 << 20


def remainder(a: pa.Array, b: pa.Array) -> pa.Array:
    return pc.subtract(a, pc.multiply(pc.divide(a, b), b))


def cut_texts(texts: pa.Array, first: pa.Array, second: pa.Array) -> tuple[pa.Array, list[pa.Array]]:
    """The number of units of each text, and its prefix, middle and suffix; the two numbers of a text choose the cuts."""
    marked = pc.replace_substring_regex(texts.cast(pa.binary()), pattern=UNIT, replacement=rb"\1" + BREAK)
    units = pc.split_pattern(marked, BREAK)  # each list ends with an empty string, which falls to the suffix
    lengths = pc.list_value_length(units).cast(pa.int64())
    n = pc.subtract(lengths, 1)
    cuts = [remainder(h, lengths) for h in (first, second)]
    begin, end = pc.min_element_wise(*cuts), pc.max_element_wise(*cuts)
    flat, parent = pc.list_flatten(units), pc.list_parent_indices(units)
    before = pc.subtract(pc.cumulative_sum(lengths), lengths)
    ordinal = pc.subtract(pa.array(np.arange(len(flat))), before.take(parent))
    in_prefix, in_suffix = pc.less(ordinal, begin.take(parent)), pc.greater_equal(ordinal, end.take(parent))
    roles = [(in_prefix, begin), (pc.invert(pc.or_(in_prefix, in_suffix)), pc.subtract(end, begin)), (in_suffix, pc.subtract(lengths, end))]
    return n, [join_units(flat.filter(role), counts) for role, counts in roles]


def join_units(units: pa.Array, counts: pa.Array) -> pa.Array:
    """One string for each text from the next ``counts`` units."""
    offsets = pa.concat_arrays([pa.array([0]), pc.cumulative_sum(counts)]).cast(pa.int32())
    return pc.binary_join(pa.ListArray.from_arrays(offsets, units), b"").cast(pa.string())


def rearrange(texts: pa.Array, h: list[pa.Array]) -> list[pa.Array]:
    """n, form, prefix_chars, middle_chars and output of each text; ``h`` holds four numbers for each."""
    n, (prefix, middle, suffix) = cut_texts(texts, h[0], h[1])
    taken = [pc.match_substring(texts, mark) for mark in MARKS]
    hundred = pa.scalar(100, pa.int64())
    plain = pc.or_(pc.or_(pc.or_(*taken[:2]), taken[2]),
                   pc.or_(pc.equal(n, 0), pc.greater_equal(remainder(h[2], hundred), PLAIN_FROM)))
    spm = pc.less(remainder(h[3], hundred), SUFFIX_FIRST)
    form = pc.if_else(plain, "plain", pc.if_else(spm, "spm", "psm"))
    output = pc.if_else(plain, texts, pc.if_else(spm, pc.binary_join_element_wise(SUFFIX, suffix, PREFIX, prefix, MIDDLE, middle, ""),
                                                 pc.binary_join_element_wise(PREFIX, prefix, SUFFIX, suffix, MIDDLE, middle, "")))
    none = pa.scalar(None, pa.int64())
    return [n, form, *(pc.if_else(plain, none, pc.utf8_length(part).cast(pa.int64())) for part in (prefix, middle)), output]


def to_examples(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """doc_id, n (units), form (plain, psm or spm), prefix_chars, middle_chars and output of each row of ``docs``.

    Null and empty texts stay plain and empty, and so do texts that hold one of the marks, unchanged. Rows that share an id
    are cut by the same numbers; a null id counts as an empty one. Other columns are not read. A task holds about 1 MB of text
    at a time, or one longer text with some 60 bytes for each of its units.
    """
    digest = F.sha2(F.concat(F.lit("1:"), F.coalesce(F.col(f"`{doc_id}`").cast("string"), F.lit(""))), 256)
    numbers = [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long").alias(f"h{i}") for i in range(4)]
    own = docs.select(F.col(f"`{doc_id}`").alias("doc_id"), F.coalesce(F.col(f"`{text}`"), F.lit("")).alias("text"), *numbers)
    schema = f"doc_id {own.schema['doc_id'].dataType.simpleString()}, n long, form string, prefix_chars long, middle_chars long, output string"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text", SLICE_BYTES):
                made = rearrange(part["text"].cast(pa.string()), part.columns[2:])
                yield pa.RecordBatch.from_arrays([part["doc_id"], *made],
                                                 names=["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"])

    return own.mapInArrow(run, schema)


def restore(output: Column, form: Column) -> Column:
    """The text that an example was made from."""
    part = F.split(output, "|".join(MARKS), -1)
    return (F.when(form == "psm", F.concat(F.get(part, 1), F.get(part, 3), F.get(part, 2)))
            .when(form == "spm", F.concat(F.get(part, 2), F.get(part, 3), F.get(part, 1))).otherwise(output))


def document_examples(spark, base: str) -> DataFrame:
    """Digests of the fill-in-the-middle example of every document, and of the text restored from it."""
    made = to_examples(read_table(spark, base, "documents"))
    return made.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                       F.sha2(restore(F.col("output"), F.col("form")), 256).alias("restored_sha256"))
