"""Operators that look at or change how a table is split into partitions."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def rewrite_files(df: DataFrame, dest: str, n: int, shuffle: bool = True, mode: str = "overwrite") -> str:
    """Write ``df`` as exactly ``n`` Parquet files (at most ``n`` without a
    shuffle, which can only merge partitions)."""
    out = df.repartition(n) if shuffle else df.coalesce(n)
    out.write.mode(mode).parquet(dest)
    return dest


def tag_partition(df: DataFrame, col: str, name: str = "label") -> DataFrame:
    """``<col>_<partition number + 1>``; null when the column is null."""
    return df.withColumn(name, F.concat(F.col(col), F.lit("_"), (F.spark_partition_id() + 1).cast("string")))


def partition_profile(df: DataFrame) -> DataFrame:
    """Rows per partition as read: a skew report that builds no arrays."""
    return (df.select(F.spark_partition_id().alias("partition_id"))
            .groupBy("partition_id").agg(F.count(F.lit(1)).cast("long").alias("n")))


def map_partitions(df: DataFrame, fn: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
                   schema) -> DataFrame:
    """Apply a user's function to each partition as a stream of Arrow batches."""
    return df.mapInArrow(fn, schema)


def reverse_with_suffix(col: str, suffix: str):
    """A partition function that emits the partition's rows in reverse order
    with ``suffix`` appended to ``col``.

    Reversal needs the whole partition, so it holds the partition's Arrow
    batches (bounded by ``spark.sql.files.maxPartitionBytes`` at the scan),
    never the table.
    """
    def fn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import pyarrow.compute as pc
        held = list(batches)
        for batch in reversed(held):
            if batch.num_rows == 0:
                continue
            rev = batch.take(pa.array(range(batch.num_rows - 1, -1, -1)))
            i = rev.schema.get_field_index(col)
            cols = list(rev.columns)
            cols[i] = pc.binary_join_element_wise(cols[i], pa.scalar(suffix), "")
            yield pa.RecordBatch.from_arrays(cols, schema=rev.schema)
    return fn
