"""Fill-in-the-middle examples against a plain version, and back to the text."""

import hashlib
import re

from pyspark.sql import functions as F

from tidewater.llm import fill_in_middle

TEXTS = [None, "", "a", " ", "one two\n\nthree", "日本 é1  x\x00y", "has <S> inside", "<P>", "a<", "<S", "word " * 3000, *(f"Text {i}, é{i}!" for i in range(60))]


def plain_example(doc_id, text):
    units = re.findall("[A-Za-z]+|[^A-Za-z]", text)
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[8 * i:8 * i + 8], 16) for i in range(4)]
    a, b = sorted(x % (len(units) + 1) for x in h[:2])
    prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
        return len(units), "plain", None, None, text
    if h[3] % 100 < 20:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_examples_equal_a_plain_version_and_restore(spark):
    rows = [(i, t, "mine") for i, t in enumerate(TEXTS)] + [(None, "no id", None), (4, TEXTS[4], None)]
    made = fill_in_middle.to_examples(spark.createDataFrame(rows, "doc_id long, text string, form string"))
    found = made.withColumn("text", fill_in_middle.restore(F.col("output"), F.col("form"))).collect()
    want = [(i, *plain_example(i, t or ""), t or "") for i, t, _ in rows]
    assert {w[2] for w in want} == {"plain", "psm", "spm"}
    assert sorted(map(str, map(tuple, found))) == sorted(map(str, want))


def test_empty_table(spark):
    assert fill_in_middle.to_examples(spark.createDataFrame([], "doc_id string, text string")).count() == 0
