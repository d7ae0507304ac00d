"""Streaming ingest of a log of deliveries.

A landing folder shows only what lies in it now. A log keeps every delivery, so it can
be read as a stream in which one archive waits for its repair while others go on.
Across micro-batches the ledger remembers which members have committed and which
paths are complete; both are recorded in the commit that makes them so. A micro-batch
that is repeated after a crash finds them there and adds nothing twice.

The log's files must come in time order: a micro-batch sorts its own deliveries, but
cannot be undone by an earlier one that arrives later.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from replaysafe.plans.deliveries import DeliveryHistory
from replaysafe.schemas import BINARY_FILE_SCHEMA
from replaysafe.sinks.ledger import LedgerTable
from replaysafe.sources.landing import archive_deliveries
from replaysafe.storage import Scratch
from replaysafe.streaming.drain import RunResult, drain

PATH_PREFIX = "zip-path/"


class DeliveryLogIngest:
    """Ingest a delivery log into the table at ``table_path``."""

    def __init__(
        self, spark: SparkSession, table_path: str, exactly_once: bool = True, on_stage: Callable[[str, int], None] | None = None
    ):
        self.spark = spark
        self.table = LedgerTable(spark, table_path)
        self.exactly_once = exactly_once
        self.on_stage = on_stage

    def completed_paths(self) -> DataFrame:
        found = self.table.ledger().where(F.col("app_id").startswith(PATH_PREFIX))
        return found.select(F.expr(f"substring(app_id, {len(PATH_PREFIX) + 1})").alias("path"))

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        with Scratch(self.spark) as scratch:
            numbered = archive_deliveries(batch).withColumn("delivery_id", F.monotonically_increasing_id())
            deliveries = scratch.persist(numbered, f"deliveries-{batch_id}")
            history = DeliveryHistory(deliveries, scratch.persist(self.completed_paths(), "completed-paths"))
            done = history.newly_completed().select(
                F.concat(F.lit(PATH_PREFIX), "path").alias("app_id"), F.lit(batch_id).cast("long").alias("txn_version"), F.lit(0).cast("long").alias("n_rows")
            )
            if self.exactly_once:
                history.write_exactly_once(self.table.path, self.on_stage, batch_id, done)
            else:
                rows = history.at_least_once()
                plain = history.at_least_once_writes().agg(F.sum("n_records").alias("n_rows")).where("n_rows > 0")
                plain = plain.select(F.lit(None).cast("string").alias("app_id"), F.lit(None).cast("long").alias("txn_version"), "n_rows")
                self.table.commit(rows, plain.unionByName(done), on_stage=self.on_stage)

    def run(self, log: str, checkpoint: str, max_files_per_trigger: int | None = None) -> RunResult:
        """Read what is new in the Parquet log at ``log`` (a path or glob), then stop."""
        reader = self.spark.readStream.schema(BINARY_FILE_SCHEMA)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
        return drain(reader.parquet(log), self.process_batch, checkpoint)
