"""Plan shape checks: filters reach the Parquet scan, top-k stays bounded and
no Python runs outside map_partitions."""

from tidewater.operators import text
from tidewater.plans import cell_jobs, probe_jobs, text_jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_key_range_is_pushed_to_scan(spark, base):
    plan = _plan(cell_jobs.scan_key_range(spark, base))
    assert "PushedFilters" in plan and "rowkey" in plan.split("PushedFilters")[1].split("]")[0]


def test_notes_prefix_is_pushed_to_scan(spark, base):
    plan = _plan(text_jobs.frequency_groups(spark, base))
    assert "StringStartsWith(path,/data/text/notes/)" in plan


def test_no_python_in_hot_paths(spark, base):
    for df in (text_jobs.frequency_groups(spark, base), cell_jobs.scan_key_range(spark, base)):
        plan = _plan(df)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_searched_documents_are_dealt_to_more_tasks_as_they_grow(spark, monkeypatch):
    monkeypatch.setattr(text, "LINES", 10)
    terms = spark.createDataFrame([("a",), ("a",), ("none",)], "term string")
    lines = spark.createDataFrame([(f"f{i % 30:02}", "a b a") for i in range(95)], "path string, line string")
    found = text.search_results(terms, lines)
    assert ", 10), REPARTITION_BY_NUM" in _plan(found)
    rows = sorted((r.term, r["rank"], r.doc, r.n, r.n_searches, r.n_files) for r in found.collect())
    assert rows == [*(("a", i + 1, f"f{i:02}", 8 if i < 5 else 6, 2, 30) for i in range(10)), ("none", 0, None, None, 1, 0)]


def test_identity_groups_parse_messages_once(spark, base):
    assert "probe_messages" not in _plan(probe_jobs.mac_identity_groups(spark, base))
