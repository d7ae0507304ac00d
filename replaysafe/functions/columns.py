"""Column expressions: lineage, money, and equality that treats NaN and null
as values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def source_of(archive: Column, member: Column) -> Column:
    """Lineage tag of a record: archive base name, '/', member name."""
    return F.concat(archive, F.lit("/"), member)


def cents(amount: Column) -> Column:
    """An amount rounded half-up to cents as DECIMAL(38,2); null for null,
    NaN, infinite values and values too large for the type."""
    finite = amount.isNotNull() & ~F.isnan(amount) & (F.abs(amount) != F.lit(float("inf")))
    return F.when(finite, amount.try_cast("decimal(38,2)"))


def revenue(amount: Column) -> Column:
    """Sum of amounts in cents; 0.00 when no amount is left."""
    return F.coalesce(F.sum(cents(amount)), F.lit(0).cast("decimal(38,2)")).cast("decimal(38,2)")


def canonical_double(x: Column) -> Column:
    """-0.0 as 0.0 and every NaN as one NaN, so that hashes match equality."""
    return F.when(x == F.lit(0.0), F.lit(0.0)).when(F.isnan(x), F.lit(float("nan"))).otherwise(x)


def row_hash(*cols: Column, seed: str = "a") -> Column:
    """A 64-bit hash of a row in which null differs from every value and from
    a null in another column, and NaN and -0.0 hash as they compare."""
    parts = [F.lit(seed)]
    for c in cols:
        parts += [c.isNull(), c]
    return F.xxhash64(*parts)
