"""Readers for the platform's raw tables.

Each table is one Parquet dataset under a folder; folder paths are always
arguments. Path-prefix selections are plain filters so Catalyst pushes them to
the Parquet scan, and every reader selects only what callers ask for.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

NOTES_PREFIX = "/data/text/notes/"
CODES_PREFIX = "/data/text/codes/"


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base, name))


def text_files(spark: SparkSession, base: str, prefix: str | None = None) -> DataFrame:
    """Rows of ``text_lines`` (path, line_no, line), optionally under a path prefix."""
    df = read_table(spark, base, "text_lines")
    if prefix:
        df = df.filter(F.col("path").startswith(prefix))
    return df


def notes(spark: SparkSession, base: str) -> DataFrame:
    return text_files(spark, base, NOTES_PREFIX)


def records(spark: SparkSession, base: str, kind: str) -> DataFrame:
    """Rows of ``record_lines`` whose path holds ``/records/<kind>/``."""
    df = read_table(spark, base, "record_lines")
    return df.filter(F.col("path").contains(f"/records/{kind}/"))


def access_lines(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "web_access_lines")


def cells(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "cell_versions")


def cell_changes(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "cell_changes")


def topic(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "probe_messages")


def stream_lines(spark: SparkSession, base: str, channel: str | None = None) -> DataFrame:
    df = read_table(spark, base, "stream_lines")
    if channel:
        df = df.filter(F.col("channel") == channel)
    return df
