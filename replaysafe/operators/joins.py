"""Joins of a heavy side with a small decision table.

The small side (one row per member, per delivery or per call) is measured first.
Under a bound in bytes it is broadcast, so the heavy side (record text, request
rows) is never shuffled; above the bound the join is a normal shuffle join, which
AQE may still split on skewed keys.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

BROADCAST_BYTES = 32 << 20


def _width(field: T.StructField) -> Column:
    """About the bytes a value takes in a row."""
    if isinstance(field.dataType, (T.StringType, T.BinaryType)):
        return F.coalesce(F.octet_length(F.col(f"`{field.name}`")), F.lit(0)) + 16
    if isinstance(field.dataType, T.ArrayType):
        return F.greatest(F.size(F.col(f"`{field.name}`")), F.lit(0)) * 8 + 16
    return F.lit(8)


def join_small(
    big: DataFrame,
    small: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    max_bytes: int = BROADCAST_BYTES,
    parts: Callable[[], int] | None = None,
) -> DataFrame:
    """``big.join(small, on, how)``, broadcasting ``small`` only when its rows
    take at most ``max_bytes``. ``small`` should be cheap to read (a persisted
    table or a short plan); it is read once more for this. ``parts`` gives the number of
    partitions of a shuffled join, for rows of which a task can hold only so many; Spark
    would otherwise choose it and merge small ones."""
    width = sum((_width(f) for f in small.schema.fields), F.lit(16))
    size = small.agg(F.sum(width.cast("long"))).first()[0] or 0
    if size <= max_bytes:
        return big.join(F.broadcast(small), list(on), how)
    if parts:
        n = parts()
        big, small = big.repartition(n, *on), small.repartition(n, *on)
    return big.join(small, list(on), how)
