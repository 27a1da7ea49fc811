"""Message streams deliver every message once, in whatever order and however often it comes."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tidewater.functions.encoding import poisson_thresholds
from tidewater.functions.text import INT_PATTERN, tokens_space
from tidewater.operators.text import assemble_records
from tidewater.session import work_path


def test_line_terminators_stay_in_tokens(spark):
    df = spark.createDataFrame([("hello \r",), ("12\r",), ("5\n",), ("12",)], "line string")
    assert [r[0] for r in df.select(tokens_space("line")).collect()][0] == ["hello", "\r"]
    assert [r[0] for r in df.select(F.col("line").rlike(INT_PATTERN)).collect()] == [False, False, False, True]
    record = spark.createDataFrame([("f", 0, "0x0a\r\r")], "path string, line_no long, line string")
    assert assemble_records(record).first().code == "0x0a\r"


def test_poisson_thresholds_for_large_means():
    first, thresholds = poisson_thresholds(800.0)
    middle = first + sum(t <= 0.5 for t in thresholds)
    assert 795 <= middle <= 805 and len(thresholds) > 100
