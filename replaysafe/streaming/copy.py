"""Exactly-once table copies and change feeds.

A copy streams a source into a ledger table and records (query id, batch id)
with every commit, so a replayed batch is skipped. The query id lives in the
checkpoint: it survives restarts, and a new checkpoint brings a new id, and
with it a full second copy.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from replaysafe.sinks.ledger import LedgerTable, TableGroup, is_missing
from replaysafe.streaming.drain import RunResult, current_query_id, drain

# The same results in SQL: a copy holds the source's rows once per checkpoint.
TABLE_COPY_SQL = "SELECT order_id, customer, amount, source FROM ingested_orders"
TABLE_COPY_TWO_CHECKPOINTS_SQL = TABLE_COPY_SQL + " UNION ALL " + TABLE_COPY_SQL


def copy_stream(spark: SparkSession, stream: DataFrame, target_path: str, checkpoint: str,
                on_stage=None) -> RunResult:
    """Append every micro-batch of ``stream`` to the target, exactly once.
    ``on_stage(stage, version)`` is called inside each commit."""
    target = LedgerTable(spark, target_path)

    def process(batch: DataFrame, batch_id: int) -> None:
        target.append(batch, app_id=current_query_id(batch), txn_version=batch_id, on_stage=on_stage)

    return drain(stream, process, checkpoint)


def copy_parquet(spark: SparkSession, source: str, schema: T.StructType, target_path: str, checkpoint: str,
                 max_files_per_trigger: int | None = None, glob: str | None = None, on_stage=None) -> RunResult:
    """Stream the Parquet files of the folder ``source`` (those matching
    ``glob``, if given) into the target table."""
    reader = spark.readStream.schema(schema)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return copy_stream(spark, reader.parquet(source), target_path, checkpoint, on_stage)


_WRITE = T.StructType().add("table", "string").add("batch", "long")


def commit_stream(spark: SparkSession, table: LedgerTable | TableGroup, feed_path: str, max_commits_per_trigger: int | None = None) -> DataFrame:
    """The finished writes of a table, or of a group of tables, as a stream of
    (table, batch). Writes that finished since the last call are first listed in a
    folder of the feed, one file each, and the stream reads that list. So its
    offsets count finished writes: a write that is still going on, or was torn, has
    none and comes once it is finished."""
    listed = f"{feed_path.rstrip('/')}/listed-writes"
    try:
        known = {tuple(r) for r in spark.read.schema(_WRITE).parquet(listed).collect()}  # a row per write
    except AnalysisException as e:
        if not is_missing(e):
            raise
        known = set()
        spark.createDataFrame([], _WRITE).write.parquet(listed)
    new = [w for w in table.finished_writes() if w not in known]
    if new:
        spark.createDataFrame(new, _WRITE).repartition(len(new), "batch", "table").write.mode("append").parquet(listed)
    reader = spark.readStream.schema(_WRITE)
    if max_commits_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_commits_per_trigger))
    return reader.parquet(listed)


def _deliver(feed: LedgerTable, rows: DataFrame, batch: DataFrame, commit: Column) -> None:
    """Append each commit's rows unless the feed has them. A commit's ledger can
    lie in several files, which may come in different micro-batches."""
    feed.append_keyed(rows, current_query_id(batch), 0, commit)


def change_feed(spark: SparkSession, table: LedgerTable, feed_path: str, checkpoint: str, tag: dict | None = None,
                max_commits_per_trigger: int | None = None) -> RunResult:
    """Deliver every commit of ``table`` once into the feed table, each row
    tagged with ``table_version``, the commit that added it."""
    feed = LedgerTable(spark, feed_path)

    def process(batch: DataFrame, batch_id: int) -> None:
        rows = table.rows_of(table.ledger().join(F.broadcast(batch.select("batch")), "batch", "left_semi"))
        for k, v in (tag or {}).items():
            rows = rows.withColumn(k, F.lit(v))
        _deliver(feed, rows, batch, F.col("table_version").cast("string"))

    return drain(commit_stream(spark, table, feed_path, max_commits_per_trigger), process, checkpoint)


def group_change_feed(spark: SparkSession, group: TableGroup, body: T.StructType, feed_path: str, checkpoint: str,
                      max_commits_per_trigger: int | None = None) -> RunResult:
    """One stream over the ledgers of every table of a group: each commit of
    each table is delivered once into the feed table, tagged with ``table``
    and ``table_version``."""
    feed = LedgerTable(spark, feed_path)
    commits = commit_stream(spark, group, feed_path, max_commits_per_trigger)

    def process(batch: DataFrame, batch_id: int) -> None:
        _deliver(feed, group.rows_of(body, group.ledger().join(F.broadcast(batch), ["table", "batch"], "left_semi")), batch, F.concat_ws("/", "table", "table_version"))

    return drain(commits, process, checkpoint)
