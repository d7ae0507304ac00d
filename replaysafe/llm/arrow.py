"""Small pieces shared by functions that run over Arrow batches in tasks."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

#: Text or bytes handled at once in a task.
SLICE_BYTES = 8 << 20


def slices(batches: Iterator[pa.RecordBatch], column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that ``column`` holds about ``limit`` bytes in each, or
    one row, so that memory depends on the longest text and not on the batch.
    At the end Arrow's unused memory is given back, as the worker lives on."""
    for batch in batches:
        rows = batch.num_rows
        size = batch.column(column).nbytes
        step = max(1, rows * limit // max(size, limit))
        start = 0
        while start < rows:
            part = batch.slice(start, step)
            while part.num_rows > 1 and part.column(column).nbytes > 2 * limit:
                part = part.slice(0, part.num_rows // 2)
            yield part
            start += part.num_rows
        batch = part = None
    pa.default_memory_pool().release_unused()


def schema_with(df: DataFrame, drop: tuple[str, ...] = (), **kinds: str) -> StructType:
    """The columns of ``df`` but for ``drop``, whatever their names, and new ones
    of the types ``kinds`` at the end."""
    added = StructType.fromDDL(", ".join(f"{name} {kind}" for name, kind in kinds.items()))
    return StructType([f for f in df.schema.fields if f.name not in drop] + added.fields)


def whole_row(df: DataFrame, drop: tuple[str, ...] = ()) -> Column:
    """``_row``: all columns but ``drop`` in one, so that no column that is added
    on the way can clash with them. ``select("_row.*")`` gives them back."""
    names = [f"`{c.replace('`', '``')}`" for c in df.columns if c not in drop]
    return F.struct(*map(F.col, names)).alias("_row")


def with_columns(batch: pa.RecordBatch, drop: tuple[str, ...] = (), **columns) -> pa.RecordBatch:
    """``batch`` without ``drop`` and with new columns at its end."""
    kept = {n: batch.column(n) for n in batch.schema.names if n not in drop and n not in columns}
    return pa.RecordBatch.from_pydict(kept | columns)
