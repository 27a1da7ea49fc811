"""Writers for the text, table and property outputs jobs produce.

Text outputs use ``\\n`` as the only line separator, so tokens that hold a
carriage return survive a write and read-back unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def write_delimited(df: DataFrame, path: str, cols, sep: str = "\t", mode: str = "overwrite") -> str:
    """Write ``c1<sep>c2...`` lines; an existing folder is replaced by default
    (``mode="errorifexists"`` refuses to touch it)."""
    line = F.concat_ws(sep, *[F.col(c).cast("string") for c in cols]).alias("value")
    df.select(line).write.mode(mode).option("lineSep", "\n").text(path)
    return path


def write_lines(df: DataFrame, col: str, path: str, mode: str = "overwrite") -> str:
    df.select(F.col(col).cast("string").alias("value")).write.mode(mode).option("lineSep", "\n").text(path)
    return path


def read_lines(spark, path: str) -> DataFrame:
    return spark.read.option("lineSep", "\n").text(path)


def write_table(df: DataFrame, path: str, mode: str = "overwrite", partition_by=None,
                compression: str | None = None) -> str:
    w = df.write.mode(mode)
    if partition_by:
        w = w.partitionBy(*([partition_by] if isinstance(partition_by, str) else partition_by))
    if compression:
        w = w.option("compression", compression)
    w.parquet(path)
    return path
