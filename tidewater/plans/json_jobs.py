"""Jobs over files of JSON records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidewater import sinks
from tidewater.operators.json_records import Field, read_records
from tidewater.session import materialize, work_path
from tidewater.sources.tables import read_table

STUDENT_FIELDS = [
    Field("project_id", ("project_id.idd",), "bigint"),
    Field("name", ("name",)),
    Field("age", ("age",), "int"),
    Field("address_add", ("address", "add")),
    Field("address_num", ("address", "num"), "int"),
]


def ingest_json(spark: SparkSession, base: str) -> DataFrame:
    """Load the student records into a typed table, and the lines that do not fit, with the reason, into a quarantine table."""
    read = materialize(read_records(read_table(spark, base, "json_lines"), STUDENT_FIELDS), "json_records")
    sinks.write_table(read.filter("reason is not null").select("path", "line_no", "line", "reason"), work_path(spark, "json_quarantine"))
    dest = work_path(spark, "json_students")
    sinks.write_table(read.filter("reason is null").select("path", "line_no", *[f.name for f in STUDENT_FIELDS]), dest)
    return spark.read.parquet(dest)
