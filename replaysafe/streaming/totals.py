"""Totals per key that a stream keeps up to date, each row counted once.

A micro-batch is summed up first; its sums are appended to a ledger table in one commit
that also records the query and the micro-batch. A repeated micro-batch is skipped, and
readers add up the sums of whole micro-batches only. Now and then the stored sums are
merged into one row per key, which keeps reading cheap.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from replaysafe.functions.columns import revenue
from replaysafe.sinks.ledger import LedgerTable
from replaysafe.streaming.drain import RunResult, current_query_id, drain

# The same result in SQL: rows and revenue in cents per customer.
CUSTOMER_TOTALS_SQL = """
SELECT customer, count(*) AS n_rows,
       CAST(coalesce(sum(CASE WHEN NOT isnan(amount) AND NOT isinf(amount)
                              THEN CAST(CAST(amount AS VARCHAR) AS DECIMAL(38, 2)) END), 0)
            AS DECIMAL(38, 2)) AS revenue
FROM ingested_orders
GROUP BY customer
"""


class RunningTotals:
    """``n_rows`` and ``revenue`` (the column ``amount`` in cents) for each value of
    ``keys``, stored at ``path`` and merged after every ``merge_after`` commits."""

    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str], merge_after: int = 20,
                 on_stage: Callable[[str, int], None] | None = None):
        self.table = LedgerTable(spark, path)
        self.keys = list(keys)
        self.merge_after = merge_after
        self.on_stage = on_stage

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        sums = batch.groupBy(*self.keys).agg(F.count(F.lit(1)).alias("n_rows"), revenue(F.col("amount")).alias("revenue"))
        self.table.append(sums, current_query_id(batch), batch_id, on_stage=self.on_stage)
        merged = F.max(F.when(F.col("replaces"), F.col("commit_id")))
        latest, since = self.table.ledger().agg(F.max("commit_id"), F.coalesce(merged, F.lit(-1))).first()
        if latest is not None and latest - since >= self.merge_after:
            self.table.replace(self._merged(self.table.read()), "merged-totals", latest)

    def _merged(self, sums: DataFrame) -> DataFrame:
        return sums.groupBy(*self.keys).agg(F.sum("n_rows").alias("n_rows"), F.sum("revenue").cast("decimal(38,2)").alias("revenue"))

    def run(self, stream: DataFrame, checkpoint: str) -> RunResult:
        """Add all rows that ``stream`` has now, then stop."""
        return drain(stream, self.process_batch, checkpoint)

    def read(self, key_schema: str) -> DataFrame:
        """The totals, one row per key; ``key_schema`` types the keys of an empty table."""
        empty = self.table.spark.createDataFrame([], f"{key_schema}, n_rows long, revenue decimal(38,2)")
        return self._merged(self.table.read(default_schema=empty.schema))
