"""Ready-made jobs over a folder of tables, one function per report.

Every function takes a SparkSession and the folder that holds the input
tables as ``<name>.parquet``, and returns a DataFrame. Jobs that write tables
put them in a new folder under the session's shared ``spark.checkpoint.dir``.

Input tables:

- ``landing_files``: every delivery made to a landing folder, as rows of the
  binary-file schema (a path may be delivered several times);
- ``landing_drops``: files put into a landing folder, those of a drop with one time;
- ``events``: events with their ``event_type``;
- ``ingested_orders``: an orders table loaded at-least-once, with ``source``;
- ``write_requests`` / ``request_rows``: a log of append calls and their rows;
- ``commit_log``: lines of transaction-log files of existing tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from replaysafe.plans.deliveries import DeliveryHistory
from replaysafe.schemas import ORDER_SCHEMA
from replaysafe.sinks.ledger import LedgerTable
from replaysafe.sources.landing import archive_deliveries, read_delivery_log
from replaysafe.storage import new_work_dir

# Rows of an ingested orders table: the record fields and the lineage tag.
_ORDERS_SCHEMA = T.StructType(ORDER_SCHEMA.fields + [T.StructField("source", T.StringType())])


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def delivery_history(spark: SparkSession, tables_dir: str) -> DeliveryHistory:
    log = read_delivery_log(spark, f"{tables_dir.rstrip('/')}/landing_files.parquet")
    return DeliveryHistory(archive_deliveries(log))


# ------------------------------------------------------------ landing scans
def archive_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deliveries a ``*.zip`` landing scan yields, repeated paths included."""
    log = read_delivery_log(spark, f"{tables_dir.rstrip('/')}/landing_files.parquet")
    return archive_deliveries(log).select("path", "archive", "modificationTime", "length")


def zip_members(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every zip entry of every delivery, or one not_zip row per unreadable one."""
    return delivery_history(spark, tables_dir).zip_members()


def json_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Strictly decoded records of every good member of every delivery."""
    return delivery_history(spark, tables_dir).json_records()


def fail_fast_cut(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which members a strict ingest writes: those before the first bad one."""
    return delivery_history(spark, tables_dir).cut()


def archive_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per delivery: opens, member counts, records in good members, first bad."""
    return delivery_history(spark, tables_dir).inventory()


def member_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every bad member and unreadable archive, with one reason, to a
    quarantine table, and read it."""
    bad = delivery_history(spark, tables_dir).quarantine()
    table = LedgerTable(spark, new_work_dir(spark, "quarantine"))
    table.append(bad)
    return table.read(default_schema=bad.schema)


def schema_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """JSON fields and value types that arrive, declared or not, and since when."""
    from replaysafe.operators.drift import field_types

    return field_types(archive_deliveries(read_delivery_log(spark, f"{tables_dir.rstrip('/')}/landing_files.parquet")))


def redelivery_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Paths delivered more than once, with distinct contents and completion."""
    return delivery_history(spark, tables_dir).redeliveries()


# ------------------------------------------------------- ingest of history
def stream_run_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the exactly-once ingest does with each delivery."""
    return delivery_history(spark, tables_dir).run_outcomes()


def committed_tasks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ledger the exactly-once ingest leaves: one row per committed task.

    The table and its ledger are written, and a task counts once it has a ledger
    row; the delivery that committed it comes from the history."""
    history = delivery_history(spark, tables_dir)
    ledger = history.write_exactly_once(new_work_dir(spark, "orders")).ledger()
    tasks = history.committed_tasks().drop("n_rows")
    return tasks.join(ledger.select("app_id", "n_rows"), "app_id").select("app_id", "source", "n_rows", "committed_from")


def replay_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per source: member writes without transaction ids, and extra rows."""
    return delivery_history(spark, tables_dir).replay_damage()


def ignored_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Committed members corrected by a later delivery, ignored by design."""
    return delivery_history(spark, tables_dir).ignored_corrections()


# ------------------------------------------------------------ append calls
def _call_log(spark: SparkSession, tables_dir: str, mode: str = "versioned"):
    from replaysafe.plans.calls import CallLog, KeyedCallLog

    requests = table(spark, tables_dir, "write_requests")
    rows = table(spark, tables_dir, "request_rows")
    return KeyedCallLog(requests, rows) if mode == "keyed" else CallLog(requests, rows, mode)


ORDER_BODY = "order_id string, customer string, amount double"
KEYED_BODY = "task string, order_id string, customer string, amount double"


def _replayed_targets(spark: SparkSession, tables_dir: str, mode: str):

    log = _call_log(spark, tables_dir, mode)
    return log, log.materialize(spark, new_work_dir(spark, f"{mode}-targets"))


def _final(group, body: str) -> DataFrame:
    from pyspark.sql.types import _parse_datatype_string

    return group.read(_parse_datatype_string(body)).withColumnRenamed("table", "target")


def plain_append(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every call appended with no identity: repeated calls duplicate rows."""
    _, group = _replayed_targets(spark, tables_dir, "plain")
    return _final(group, ORDER_BODY).select("target", "order_id", "customer", "amount")


def versioned_append(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calls replayed under the idempotent-write rule; the final targets."""
    _, group = _replayed_targets(spark, tables_dir, "versioned")
    return _final(group, ORDER_BODY).select("target", "order_id", "customer", "amount")


def write_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per call: appended, skipped, rejected or empty; rows; version after it."""
    return _call_log(spark, tables_dir).outcomes()


def txn_marks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Highest committed version per target and application id."""
    return _call_log(spark, tables_dir).marks()


def skipped_new_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Skipped calls that carried rows their target does not hold."""
    log, group = _replayed_targets(spark, tables_dir, "versioned")
    return log.skipped_new_data(_final(group, ORDER_BODY))


def recover_skipped_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append the rows of skipped calls that their target lacks; the targets after it."""
    from replaysafe.plans.recovery import recover

    log, group = _replayed_targets(spark, tables_dir, "versioned")
    recover(log, group, _final(group, ORDER_BODY))
    return _final(group, ORDER_BODY).select("target", "order_id", "customer", "amount")


def target_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row count and latest version per target; -1 for one never written."""
    _, group = _replayed_targets(spark, tables_dir, "versioned")
    led = group.ledger().groupBy(F.col("table").alias("target")).agg(
        F.sum("n_rows").alias("n"), F.max("commit_id").alias("v")
    )
    names = table(spark, tables_dir, "write_requests").select("target").distinct()
    return names.join(led, "target", "left").select(
        "target",
        F.coalesce("n", F.lit(0)).cast("long").alias("n_rows"),
        F.coalesce("v", F.lit(-1)).cast("long").alias("latest_version"),
    )


def target_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every versioned commit of every target, in commit order."""
    _, group = _replayed_targets(spark, tables_dir, "versioned")
    led = group.ledger().where(F.col("app_id").isNotNull())
    return led.select(
        F.col("table").alias("target"), F.col("commit_id").alias("table_version"), "app_id", "txn_version"
    ).orderBy("target", "table_version")


def keyed_append(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Task-keyed idempotent appends; the final targets."""
    _, group = _replayed_targets(spark, tables_dir, "keyed")
    return _final(group, KEYED_BODY).select("target", "task", "order_id", "customer", "amount")


def keyed_write_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per call and task: committed, skipped or rejected, and its rows."""
    return _call_log(spark, tables_dir, "keyed").outcomes()


# ----------------------------------------------------------- log analysis
def _log_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(spark, tables_dir, "commit_log")


def commit_log_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One parsed row per line of every commit file of the exported logs."""
    from replaysafe.sources.commit_log import parse_log_lines

    return parse_log_lines(_log_lines(spark, tables_dir)).select(
        "table_path", "version", "line_no", "action", "app_id", "txn_version"
    )


def log_table_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest and first commit file version and file count per logged table."""
    from replaysafe.sources.commit_log import log_table_status as status, parse_log_lines

    return status(parse_log_lines(_log_lines(spark, tables_dir)))


def txn_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every transaction identity in the logs, in commit order."""
    from replaysafe.sources.commit_log import parse_log_lines, txn_history as history

    return history(parse_log_lines(_log_lines(spark, tables_dir)))


def txn_latest_marks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The skip gate of each logged table, per application id."""
    from replaysafe.sources.commit_log import parse_log_lines, txn_latest_marks as marks

    return marks(parse_log_lines(_log_lines(spark, tables_dir)))


def log_integrity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing versions, blank and corrupt lines, torn tails, checkpoint pointers."""
    from replaysafe.sources.commit_log import log_integrity as integrity, parse_log_lines

    lines = _log_lines(spark, tables_dir)
    return integrity(lines, parse_log_lines(lines))


def log_action_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files added and removed, bytes, transaction lines and streaming commits."""
    from replaysafe.sources.commit_log import log_action_counts as counts, parse_log_lines

    return counts(parse_log_lines(_log_lines(spark, tables_dir)))


# ------------------------------------------------------ orders table audits
def _orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(spark, tables_dir, "ingested_orders").select("order_id", "customer", "amount", "source")


def duplicate_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of the orders table that occur more than once, with their count."""
    from replaysafe.operators.audits import duplicates

    return duplicates(_orders(spark, tables_dir))


def source_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, distinct orders and revenue per source member."""
    from replaysafe.operators.audits import source_totals as totals

    return totals(_orders(spark, tables_dir))


def replayed_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sources whose every distinct row occurs an even number of times."""
    from replaysafe.operators.audits import replayed_sources as flagged

    return flagged(_orders(spark, tables_dir))


def repair_replayed_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The orders table rebuilt without replay damage, written as a new table."""
    from replaysafe.operators.audits import repair_replayed

    out = new_work_dir(spark, "repaired-orders")
    repaired = repair_replayed(_orders(spark, tables_dir))
    repaired.write.mode("overwrite").parquet(out)
    return spark.read.schema(repaired.schema).parquet(out)


def ordered_listing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first twenty rows by source, order id, customer and amount."""
    from replaysafe.operators.audits import ordered

    return ordered(_orders(spark, tables_dir), ["source", "order_id", "customer", "amount"], 20)


# ------------------------------------------------------ ingest into tables
def ingest_exactly_once(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The orders table that an exactly-once ingest leaves, which streams the log of
    deliveries with a checkpoint and a transaction ledger."""
    return _stream_deliveries(spark, tables_dir, exactly_once=True)


def _stream_deliveries(spark: SparkSession, tables_dir: str, exactly_once: bool) -> DataFrame:
    from replaysafe.streaming.deliveries import DeliveryLogIngest

    work = new_work_dir(spark, "orders")
    ingest = DeliveryLogIngest(spark, f"{work}/orders", exactly_once)
    result = ingest.run(f"{tables_dir}/landing_files.parque[t]", f"{work}/checkpoint")
    if not result.ok:
        raise RuntimeError(f"ingest of the delivery log failed: {result.error}")
    return ingest.table.read(default_schema=_ORDERS_SCHEMA)


def ingest_commit_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest every delivery exactly once, then check each commit of the
    table: the rows its ledger records against the rows its write holds."""
    table = delivery_history(spark, tables_dir).write_exactly_once(new_work_dir(spark, "orders"))
    return table.audit()


def ingest_at_least_once(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The orders table the same ingest leaves without transaction ids."""
    return _stream_deliveries(spark, tables_dir, exactly_once=False)


def apply_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest every delivery exactly once, then give each loaded member the records
    of its newest good version."""
    history = delivery_history(spark, tables_dir)
    table = history.write_exactly_once(new_work_dir(spark, "orders"))
    history.apply_corrections(table)
    return table.read(default_schema=_ORDERS_SCHEMA)


def _folder_stream(spark: SparkSession, tables_dir: str, work: str | None = None):
    from replaysafe.streaming.drops import ingest_drops
    from replaysafe.streaming.ingest import ArchiveIngest

    work = work or new_work_dir(spark, "folder-stream")
    ingest = ArchiveIngest(spark, f"{work}/orders")
    runs = ingest_drops(ingest, table(spark, tables_dir, "landing_drops"), f"{work}/landing", f"{work}/checkpoint")
    return ingest, runs


def folder_stream_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The orders table that one stream leaves over a folder filling drop by drop."""
    ingest, _ = _folder_stream(spark, tables_dir)
    return ingest.table.read(default_schema=_ORDERS_SCHEMA)


def ingest_stream_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each run of that stream: the micro-batches it tried, how many members they
    committed and where they failed. A run without work has one row, without a batch."""
    ingest, runs = _folder_stream(spark, tables_dir)
    numbers = spark.range(1, runs + 1).withColumnRenamed("id", "run_no")
    return numbers.join(ingest.tries(), "run_no", "left").select(
        "run_no", "batch_id", F.coalesce("status", F.lit("ok")).alias("status"),
        F.coalesce("n_committed", F.lit(0)).cast("long").alias("n_committed"), "failed_at",
    )


def ingest_member_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every member that stream reached, each time: appended, or skipped because it
    had committed before."""
    ingest, _ = _folder_stream(spark, tables_dir)
    return ingest.member_outcomes()


def landing_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compare the table that stream leaves with the archives then in its folder."""
    from replaysafe.operators.reconcile import reconcile
    from replaysafe.sources.landing import copy_landing

    work = new_work_dir(spark, "folder-stream")
    ingest, _ = _folder_stream(spark, tables_dir, work)
    return reconcile(ingest.table.read(default_schema=_ORDERS_SCHEMA), copy_landing(spark, f"{work}/landing"))


def duplicate_watch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fill a table from the same folder without transaction ids, and audit it for
    duplicates after every run, at the cost of the new rows."""
    from replaysafe.streaming.drops import ingest_drops
    from replaysafe.streaming.ingest import ArchiveIngest
    from replaysafe.streaming.watch import DuplicateWatch

    work = new_work_dir(spark, "watched-stream")
    ingest = ArchiveIngest(spark, f"{work}/orders", exactly_once=False, each_entry=False)
    watch = DuplicateWatch(ingest.table, f"{work}/audit")
    runs: list[tuple[int, int]] = []
    drops = table(spark, tables_dir, "landing_drops")
    ingest_drops(ingest, drops, f"{work}/landing", f"{work}/checkpoint", lambda run_no: runs.append((run_no, watch.update())))
    audited = spark.createDataFrame(runs, "run_no long, table_version long").join(watch.history(), "table_version", "left")
    return audited.select("run_no", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("n_rows", "n_groups", "n_extra")])


def event_fanout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream events into one table per event type; the rows of all tables."""
    from replaysafe.streaming.fanout import Fanout

    work = new_work_dir(spark, "events")
    schema = table(spark, tables_dir, "events").schema
    tables = Fanout(spark, f"{work}/tables", "event_type")
    result = tables.run(spark.readStream.schema(schema).parquet(f"{tables_dir}/events.parque[t]"), f"{work}/checkpoint")
    if not result.ok:
        raise RuntimeError(f"writing events by type failed: {result.error}")
    return tables.read(schema)


def ingest_revenue_by_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest every delivery exactly once, then orders and revenue per source."""
    from replaysafe.operators.audits import revenue_by_source

    return revenue_by_source(ingest_exactly_once(spark, tables_dir))


def ingest_duplicate_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows the at-least-once ingest holds more than once, and how often."""
    from replaysafe.operators.audits import duplicates

    return duplicates(ingest_at_least_once(spark, tables_dir))


def ingest_after_checkpoint_reset(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest exactly once, then again with a new checkpoint over the folder
    as it stands; the table after both runs. Keys already in the ledger are
    skipped whatever their version, so no committed member loads twice."""
    history = delivery_history(spark, tables_dir)
    table = history.write_exactly_once(new_work_dir(spark, "orders"))
    history.write_after_reset(table, skip="any")
    return table.read(default_schema=_ORDERS_SCHEMA)


# ------------------------------------------------------ export and copies
ORDERS_SCHEMA_DDL = "order_id string, customer string, amount double, source string"


def archive_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the orders table back into zip archives (one per archive name,
    one member per source) from executors; one row per member written."""
    from replaysafe.sinks.archives import export_orders
    from replaysafe.storage import persist

    # The export runs once, when its report is written; reading the report
    # back never writes the archives again.
    return persist(export_orders(_orders(spark, tables_dir), new_work_dir(spark, "export")), spark, "exported")


def export_reingest_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export the orders table into an empty landing folder, stream-ingest
    the folder exactly once, and return the ingested table."""
    from replaysafe.sinks.archives import export_orders
    from replaysafe.streaming.ingest import ingest

    work = new_work_dir(spark, "roundtrip")
    export_orders(_orders(spark, tables_dir), f"{work}/landing").count()
    result = ingest(spark, f"{work}/landing", f"{work}/orders", f"{work}/checkpoint")
    if not result.ok:
        raise RuntimeError(f"ingest of the exported archives failed: {result.error}")

    return LedgerTable(spark, f"{work}/orders").read(default_schema=_ORDERS_SCHEMA)


def _copy(spark: SparkSession, tables_dir: str, checkpoints: int, runs_per_checkpoint: int) -> DataFrame:
    from pyspark.sql.types import _parse_datatype_string

    from replaysafe.streaming.copy import copy_parquet

    work = new_work_dir(spark, "copy")
    schema = _parse_datatype_string(ORDERS_SCHEMA_DDL)
    for k in range(checkpoints):
        for _ in range(runs_per_checkpoint):
            # As a pattern the path names a single file as well as a folder of part files.
            source = f"{tables_dir}/ingested_orders.parque[t]"
            result = copy_parquet(spark, source, schema, f"{work}/copy", f"{work}/checkpoint-{k}")
            if not result.ok:
                raise RuntimeError(f"table copy failed: {result.error}")
    return LedgerTable(spark, f"{work}/copy").read(default_schema=schema)


def customer_totals_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the orders table into stored totals per customer."""
    from replaysafe.streaming.totals import RunningTotals

    work = new_work_dir(spark, "customer-totals")
    totals = RunningTotals(spark, f"{work}/totals", ["customer"])
    stream = spark.readStream.schema(ORDERS_SCHEMA_DDL).parquet(f"{tables_dir}/ingested_orders.parque[t]")
    result = totals.run(stream, f"{work}/checkpoint")
    if not result.ok:
        raise RuntimeError(f"totals failed: {result.error}")
    return totals.read("customer string")


def table_copy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the orders table into a copy, twice on one checkpoint: the
    second run adds nothing."""
    return _copy(spark, tables_dir, checkpoints=1, runs_per_checkpoint=2)


def table_copy_new_checkpoint(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The copy run again with a new checkpoint: a new query id, so every
    row is copied a second time."""
    return _copy(spark, tables_dir, checkpoints=2, runs_per_checkpoint=1)


def target_change_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every target of the versioned replay read as a stream of commits, each
    commit delivered once and tagged with its version; the stream runs twice
    on one checkpoint, and the second run adds nothing."""
    from pyspark.sql.types import _parse_datatype_string

    from replaysafe.streaming.copy import group_change_feed

    _, group = _replayed_targets(spark, tables_dir, "versioned")
    work = new_work_dir(spark, "feed")
    body = _parse_datatype_string(ORDER_BODY)
    for _ in range(2):
        result = group_change_feed(spark, group, body, f"{work}/feed", f"{work}/checkpoint")
        if not result.ok:
            raise RuntimeError(f"change feed failed: {result.error}")
    feed = LedgerTable(spark, f"{work}/feed")
    if feed.latest_version() < 0:
        return spark.createDataFrame([], "target string, table_version long, order_id string, customer string, amount double")
    return feed.read().select(F.col("table").alias("target"), "table_version", "order_id", "customer", "amount")
