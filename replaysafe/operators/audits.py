"""Audits of an orders table: duplicates, replay damage, totals, listings.

Rows compare as Spark groups them: nulls equal nulls, NaN equals NaN, -0.0
equals 0.0, and text compares exactly (UTF-8 bytes). Every audit is a
grouping with partial aggregation before the shuffle, so a hot source or a
hot group of copies is combined map-side instead of landing in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from replaysafe.functions.columns import revenue

ROW = ["order_id", "customer", "amount"]

# The same result in SQL: rows of the orders table that occur more than once.
DUPLICATE_ROWS_SQL = """
SELECT order_id, customer, amount, source, count(*) AS count
FROM ingested_orders
GROUP BY order_id, customer, amount, source
HAVING count(*) > 1
"""

# The same result in SQL: rows, distinct order ids and revenue in cents per source.
SOURCE_TOTALS_SQL = """
SELECT source,
       count(*) AS n_rows,
       count(DISTINCT order_id) AS n_orders,
       CAST(coalesce(sum(CASE WHEN NOT isnan(amount) AND NOT isinf(amount)
                              THEN CAST(CAST(amount AS VARCHAR) AS DECIMAL(38, 2)) END), 0)
            AS DECIMAL(38, 2)) AS revenue
FROM ingested_orders
GROUP BY source
"""

# The same result in SQL: the first twenty rows in listing order.
ORDERED_LISTING_SQL = """
SELECT CAST(row_number() OVER (ORDER BY source NULLS FIRST, order_id NULLS FIRST,
                                        customer NULLS FIRST, amount NULLS FIRST) AS INTEGER) AS pos,
       order_id, customer, amount, source
FROM ingested_orders
ORDER BY pos
LIMIT 20
"""

# The same result in SQL: the table with replayed sources halved.
REPAIR_REPLAYED_SQL = """
WITH g AS (
  SELECT source, order_id, customer, amount, count(*) AS c FROM ingested_orders GROUP BY ALL
), flagged AS (
  SELECT source FROM g GROUP BY source HAVING max(c % 2) = 0
)
SELECT order_id, customer, amount, source FROM ingested_orders
WHERE source NOT IN (SELECT source FROM flagged)
UNION ALL
SELECT order_id, customer, amount, source
FROM (SELECT g.*, unnest(range(c // 2)) AS k FROM g JOIN flagged USING (source))
"""

# The same result in SQL: sources in which every distinct row occurs an even number of times.
REPLAYED_SOURCES_SQL = """
WITH g AS (
  SELECT source, order_id, customer, amount, count(*) AS c
  FROM ingested_orders GROUP BY ALL
)
SELECT source, sum(c) AS n_rows, count(*) AS n_distinct
FROM g GROUP BY source HAVING max(c % 2) = 0
"""


def duplicates(df: DataFrame, count_col: str = "count", cols: Sequence[str] | None = None) -> DataFrame:
    """Groups of identical rows (all columns by default) with more than one
    row, and their size in ``count_col``."""
    cols = list(cols or df.columns)
    return df.groupBy(*cols).agg(F.count(F.lit(1)).alias(count_col)).where(F.col(count_col) > 1)


def source_totals(df: DataFrame) -> DataFrame:
    """Per source: rows, distinct non-null order ids, revenue in cents."""
    return df.groupBy("source").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.countDistinct("order_id").alias("n_orders"),
        revenue(F.col("amount")).alias("revenue"),
    )


def revenue_by_source(df: DataFrame) -> DataFrame:
    """Per source: rows and revenue in cents."""
    return df.groupBy("source").agg(F.count(F.lit(1)).alias("n_orders"), revenue(F.col("amount")).alias("revenue"))


def replayed_sources(df: DataFrame) -> DataFrame:
    """Sources in which every distinct row occurs an even number of times,
    the mark of a member written twice by a replay."""
    groups = df.groupBy("source", *ROW).agg(F.count(F.lit(1)).alias("_c"))
    per_source = groups.groupBy("source").agg(
        F.sum("_c").alias("n_rows"),
        F.count(F.lit(1)).alias("n_distinct"),
        F.max(F.col("_c") % 2).alias("_odd"),
    )
    return per_source.where(F.col("_odd") == 0).select("source", "n_rows", "n_distinct")


def replicate(df: DataFrame, times: str, chunk: int = 4096) -> DataFrame:
    """Repeat each row ``times`` times without building one huge array for a
    large count: rows become chunks of at most ``chunk`` copies first, and the
    chunks are spread over tasks before they expand."""
    n = F.col(times)
    chunks = df.where(n > 0).withColumn(
        "_chunk", F.explode(F.sequence(F.lit(0), ((n - 1) / F.lit(chunk)).cast("long")))
    )
    size = F.least(F.lit(chunk), n - F.col("_chunk") * F.lit(chunk))
    spread = chunks.repartition(F.col("_chunk"), *[F.col(c) for c in df.columns if c != times])
    return spread.withColumn("_i", F.explode(F.sequence(F.lit(1), size))).drop("_chunk", "_i", times)


def repair_replayed(df: DataFrame) -> DataFrame:
    """Undo replay damage: rows of flagged sources (see
    :func:`replayed_sources`) are kept half as many times; every other row
    passes through unchanged, genuine repeats included."""
    flagged = replayed_sources(df).select("source", F.lit(True).alias("_flag"))
    tagged = df.join(flagged, "source", "left")
    keep = tagged.where(F.col("_flag").isNull()).select(*df.columns)
    halves = (
        tagged.where(F.col("_flag"))
        .groupBy("source", *ROW)
        .agg((F.count(F.lit(1)) / 2).cast("long").alias("_half"))
    )
    return keep.unionByName(replicate(halves, "_half").select(*df.columns))


def ordered(df: DataFrame, keys: Sequence[str], limit: int = 20) -> DataFrame:
    """The first ``limit`` rows in ``keys`` order (ascending, nulls first, NaN
    after every number), numbered from 1 in ``pos``. Spark keeps only the top
    rows per task (no global sort)."""
    top = df.orderBy(*[F.col(k).asc_nulls_first() for k in keys]).limit(limit)
    w = Window.orderBy(*[F.col(k).asc_nulls_first() for k in keys])
    return top.withColumn("pos", F.row_number().over(w).cast("int")).select("pos", *df.columns)
