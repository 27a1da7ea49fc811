"""Strict JSON reading against Python's parser."""

import json
import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tidewater.functions.json import quote_numbers, read_object
from tidewater.operators.json_records import read_records
from tidewater.plans import json_jobs

# Deliberately broken and odd texts, made up for the test.
ODD = ['{"name":"a"}] junk', '{"name":"a"} {}', "{'name':'a'}", '{"age":NaN}', '[{"age":1}]', '{"age":01}', '{"age":1', "", " ", "null", "5",
       '{"age":1},{"end of text":0}', '{"age":1},{"end of text":0}] ', '{"name":"tab\there"}', '{"name":"t: 5, \\u00e9 \\/ \\\\"}', '{"age":tru}',
       '{"age":1,}', '{"name" : "b" , "x":\n"k":1}', "{}", ' \t{"age":"+7","name":1.50}\r', '{"age":2147483648}', '{"age":"2147483647"}',
       '{"project_id.idd":-9223372036854775808}', '{"project_id.idd":9223372036854775808}', '{"age":1e1}', '{"age":1.0}', '{"age":""," name":3}',
       '{"age":true}', '{"name":true,"age":5,"age":null}', '{"name":{"a":1}}', '{"name":[1]}', '{"address":"x"}', '{"address":null}',
       '{"address":{"num":"x"}}', '{"address":{"num":4,"add":"\\"/"},"z":[{"a":[-0.0]}]}', '{"name":"/5"}', '{"project_id":{"idd":4}}', '{"age":-}',
       '{"name":"' + "x\\n" * 20_000 + '"}']


class Number(str):
    pass


def plain_record(line):
    """The columns of a line, or None where it is rejected."""
    def stop(_):
        raise ValueError

    def integer(value, bits):
        if value is None or value == "" and not isinstance(value, Number):
            return None
        if isinstance(value, str) and re.fullmatch("[+-]?[0-9]+", value) and -2 ** (bits - 1) <= int(value) < 2 ** (bits - 1):
            return int(value)
        raise ValueError

    def text(value):
        if isinstance(value, (dict, list)):
            raise ValueError
        return value if value is None or isinstance(value, str) else str(value).lower()

    try:
        record = json.loads(line, parse_int=Number, parse_float=Number, parse_constant=stop)
        address = record.get("address") if isinstance(record, dict) else stop(0)
        address = {} if address is None else address if isinstance(address, dict) else stop(0)
        made = (integer(record.get("project_id.idd"), 64), text(record.get("name")), integer(record.get("age"), 32), text(address.get("add")),
                integer(address.get("num"), 32))
    except ValueError:
        return None
    return tuple(str(v) if isinstance(v, Number) else v for v in made)


def test_odd_lines(spark):
    lines = spark.createDataFrame([(i, t, 1) for i, t in enumerate(ODD)], "at int, line string, age int")
    found = {r.at: r for r in read_records(lines, json_jobs.STUDENT_FIELDS).collect()}
    for i, text in enumerate(ODD):
        r = found[i]
        made = None if r.reason else (r.project_id, r.name, r.age, r.address_add, r.address_num)
        assert made == plain_record(text), text[:80]


@pytest.mark.parametrize("folder", ["base", "odd"])
def test_every_line_is_loaded_or_rejected_once(spark, folder, request, monkeypatch):
    base, written = request.getfixturevalue(folder), {}
    monkeypatch.setattr(json_jobs, "work_path", lambda s, name, make=json_jobs.work_path: written.setdefault(name, make(s, name)))
    loaded = {(r.path, r.line_no): tuple(r)[2:] for r in json_jobs.ingest_json(spark, base).collect()}
    rejected = spark.read.parquet(written["json_quarantine"]).collect()
    want = {(r["path"], r["line_no"]): plain_record(r["line"]) for r in pq.read_table(f"{base}/json_lines.parquet").to_pylist()}
    assert loaded == {k: v for k, v in want.items() if v is not None}
    assert sorted((r.path, r.line_no) for r in rejected) == sorted(k for k, v in want.items() if v is None)
    assert all(r.reason for r in rejected)


def test_numbers_keep_their_spelling(spark):
    # Each number alone, so that the others don't make it look respelt.
    texts = ["1.50", "1e5", "-0", "0.0005", "12345678.5", "123456789012345678901234567890", "3.141592653589793238", "7", "1.25", "2.", "100", "-1.0"]
    df = spark.createDataFrame([(t, f'{{"a":{t},"b":"1.0, 2"}}') for t in texts], "n string, t string")
    found = {r.n: r.a for r in df.select("n", read_object(quote_numbers(F.col("t")), ["a"])["a"].alias("a")).collect()}
    assert found == {t: None if t == "2." else t for t in texts}
