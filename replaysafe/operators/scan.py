"""Running aggregates over an ordered key that stay parallel on hot keys.

A plain window partitioned by the key puts every row of a hot key into one
task. Here rows are first cut into blocks of consecutive order values; each
block is scanned on its own, block totals are scanned per key (few rows), and
the carry is joined back. One hot key then spreads over as many tasks as it
has blocks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK = 1 << 16


def running(
    df: DataFrame,
    keys: Sequence[str],
    order: str | Sequence[str],
    value: Column,
    out: str,
    how: str = "max",
    inclusive: bool = False,
    block: int = BLOCK,
    block_of: Column | None = None,
) -> DataFrame:
    """Add ``out``: the max or sum of ``value`` over the rows of the same
    ``keys`` that come before this one by ``order`` (and this one when
    ``inclusive``). ``order`` is a unique integer column, cut into blocks of
    ``block`` values, or several columns with ``block_of``, a block number
    that never decreases along the order. Nulls in ``value`` are ignored;
    with no earlier value, max is null and sum is 0.
    """
    agg = F.max if how == "max" else F.sum
    keys = list(keys)
    order_cols = [order] if isinstance(order, str) else list(order)
    blk = "_blk_" + out
    val = "_val_" + out
    blocks = block_of if block_of is not None else F.floor(F.col(order_cols[0]) / F.lit(block))
    d = df.withColumn(blk, blocks.cast("long")).withColumn(val, value)
    upto = 0 if inclusive else -1
    inner = Window.partitionBy(*keys, blk).orderBy(*order_cols).rowsBetween(Window.unboundedPreceding, upto)
    d = d.withColumn("_loc_" + out, agg(val).over(inner))
    totals = d.groupBy(*keys, blk).agg(agg(val).alias("_tot"))
    before = Window.partitionBy(*keys).orderBy(blk).rowsBetween(Window.unboundedPreceding, -1)
    carry = totals.withColumn("_carry_" + out, agg("_tot").over(before)).drop("_tot")
    carry = carry.select([F.col(c).alias("_r_" + c) for c in keys + [blk]] + [F.col("_carry_" + out)])
    # Keys may be null (a call without an application id), so match null-safely.
    on = [d[c].eqNullSafe(carry["_r_" + c]) for c in keys + [blk]]
    d = d.join(carry, on, "left").drop(*["_r_" + c for c in keys + [blk]])
    if how == "max":
        result = F.greatest(F.col("_loc_" + out), F.col("_carry_" + out))
    else:
        result = F.coalesce(F.col("_loc_" + out), F.lit(0)) + F.coalesce(F.col("_carry_" + out), F.lit(0))
    return d.withColumn(out, result).drop(blk, val, "_loc_" + out, "_carry_" + out)
