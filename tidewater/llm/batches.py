"""Add columns computed by numpy to a DataFrame, one bounded slice of text at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

SLICE_BYTES = 1 << 20


def text_slices(batch: pa.RecordBatch, column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows whose text takes about ``limit`` bytes (one row at least)."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    cuts = np.flatnonzero(np.diff((np.cumsum(sizes) - sizes) // limit)) + 1
    edges = [0, *cuts.tolist(), batch.num_rows]
    for lo, hi in zip(edges, edges[1:]):
        if hi > lo:
            yield batch.slice(lo, hi - lo)


def texts_of(batch: pa.RecordBatch, column: str) -> list[str]:
    """Texts of a column; null counts as empty."""
    return pc.fill_null(batch.column(column), "").to_pylist()


def with_text_columns(docs: DataFrame, fields: StructType, compute: Callable[[list[str]], list],
                      text: str = "text", limit: int = SLICE_BYTES) -> DataFrame:
    """``docs`` plus the columns ``compute`` makes from a list of texts.

    A column of ``docs`` that bears the name of a new one is replaced.
    """
    taken = {f.name.lower() for f in fields}
    kept = [f for f in docs.schema if f.name.lower() not in taken]
    names = [f.name for f in kept]
    source = docs.select(*[docs[f"`{n}`"] for n in names]) if len(kept) < len(docs.columns) else docs
    schema = StructType(kept + fields.fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, text, limit):
                made = compute(texts_of(part, text))
                yield pa.RecordBatch.from_arrays([*part.columns, *map(pa.array, made)], names=schema.names)

    return source.mapInArrow(run, schema)
