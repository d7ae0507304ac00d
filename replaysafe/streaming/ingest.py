"""Streaming ingest of zipped JSON from a landing folder into a ledger table.

Each micro-batch is one plan on the executors: archives are opened and members
checked where they are read; the batch is cut in (archive, member) order before its
first bad member; the records before the cut are appended in one write. With
transaction ids (exactly-once) every member is its own task
``zip-ingest/<archive>/<member>`` with the batch id as version, and a member that has
committed is skipped from then on, under whatever batch id it comes again; without
them (at-least-once) a replay writes members again. After writing, a batch with a bad
member fails, which leaves it uncommitted in the checkpoint for the replay.

Every try of a micro-batch leaves an outcome: whether it went through, where it
stopped, and for each member whether it was appended or skipped.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from replaysafe.functions.columns import source_of
from replaysafe.operators.archives import explode_archives
from replaysafe.operators.decode import read_records
from replaysafe.schemas import ORDER_SCHEMA
from replaysafe.sinks.ledger import LedgerTable, exists, is_missing
from replaysafe.sources.landing import NOTES_SCHEMA, note_arrivals, read_landing
from replaysafe.storage import Scratch
from replaysafe.streaming.drain import RunResult, drain

#: One row per try (``source`` null) and one per member that it reached. ``commit_id``
#: is the commit that holds an appended member, null in all other rows.
OUTCOME_SCHEMA = (
    T.StructType().add("source", "string").add("status", "string").add("n_rows", "long").add("failed_at", "string")
    .add("commit_id", "long").add("run_no", "long").add("batch_id", "long")
)


class BadMemberError(RuntimeError):
    """A micro-batch held a member that cannot be decoded."""


def first_bad_member(entries: DataFrame) -> tuple[str, str | None] | None:
    """The smallest (archive, member) that is bad in a batch, or None.

    An archive that does not open counts as bad before all members, which it has
    none of. This is one global minimum, returned to the driver as a single row.
    """
    bad = entries.where(F.col("error").isNotNull() | (F.col("is_last") & ~F.col("good")))
    row = bad.agg(F.min(F.struct("archive", "member")).alias("k")).first()
    return None if row["k"] is None else (row["k"]["archive"], row["k"]["member"])


def before_cut(entries: DataFrame, cut: tuple[str, str | None] | None) -> DataFrame:
    """Rows strictly before ``cut`` in (archive, member) order; all rows if None."""
    if cut is None:
        return entries
    archive, member = cut
    earlier = F.col("archive") < F.lit(archive)
    if member is not None:
        earlier = earlier | ((F.col("archive") == F.lit(archive)) & (F.col("member") < F.lit(member)))
    return entries.where(earlier)


class ArchiveIngest:
    """Ingest archives from ``landing`` into the table at ``table_path``."""

    def __init__(
        self,
        spark: SparkSession,
        table_path: str,
        exactly_once: bool = True,
        app_prefix: str = "zip-ingest",
        record_schema: T.StructType = ORDER_SCHEMA,
        on_stage: Callable[[str, int], None] | None = None,
        each_entry: bool = True,
    ):
        """Without ``exactly_once``, a name that an archive holds several times is
        written once for ``each_entry``, or else once."""
        self.spark = spark
        self.table = LedgerTable(spark, table_path)
        self.exactly_once = exactly_once
        self.app_prefix = app_prefix
        self.record_schema = record_schema
        self.on_stage = on_stage
        self.each_entry = each_entry
        self.run_no = 1

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        """The foreachBatch body: cut, append, then fail on a bad member.

        The batch's archives are copied once, while their members are checked, into a
        table that is removed when the batch ends, so that a file replaced meanwhile is
        not read in two versions. The cut and, with transaction ids, the ledger decide
        which members to write; only their records are read, and they are committed in
        one write, with one ledger row per member (or one per batch without transaction ids).
        """
        with Scratch(self.spark) as scratch:
            opened = explode_archives(batch, ("archive",), self.record_schema, keep_content=True)
            opened = scratch.persist(opened, f"batch-{batch_id}")
            entries = opened.drop("content")
            cut = first_bad_member(entries)
            reached = before_cut(entries.where(F.col("good") & (F.col("n_records") > 0)), cut)
            reached = reached.withColumn("source", source_of(F.col("archive"), F.col("member")))
            status = F.lit("appended")
            if self.exactly_once or not self.each_entry:
                reached = reached.where("is_last")
            app_id = F.concat(F.lit(self.app_prefix + "/"), F.col("source")).alias("app_id")
            if self.exactly_once:
                known = self.table.marks().select("app_id", F.lit(True).alias("_known"))
                reached = reached.withColumn("app_id", app_id).join(known, "app_id", "left")
                status = F.when(F.col("_known"), "skipped").otherwise(status)
            latest, schema = self.table.head()
            failed_at = cut and "/".join(x for x in cut if x is not None)
            noted = self._note(reached.select("source", "n_records", status.alias("status")), batch_id, latest, failed_at, scratch)
            slash = F.instr("source", "/")  # archives have none in their names
            wanted = noted.where("status = 'appended'").select(
                F.substring("source", F.lit(1), slash - 1).alias("archive"), F.expr("substring(source, instr(source, '/') + 1)").alias("member"),
                "source", app_id, F.col("n_rows").alias("n_records"),
            )
            n_rows = wanted.agg(F.sum("n_records")).first()[0]
            if n_rows:
                fields = [f.name for f in self.record_schema.fields]
                archives = opened.where(F.col("content").isNotNull()).select("archive", "content")
                records = read_records(archives, wanted, ["archive"], ["source"], self.record_schema).select(*fields, "source")
                if self.exactly_once:
                    entries = wanted.select("app_id", F.lit(batch_id).cast("long").alias("txn_version"), F.col("n_records").alias("n_rows"))
                else:
                    entries = self.spark.createDataFrame([(None, None, n_rows)], "app_id string, txn_version long, n_rows long")
                commit = F.lit(latest + 1).cast("long")
                records, entries = (df.withColumn("commit_id", commit) for df in (records, entries))
                self.table.commit_all(records, entries, latest + 1, self.on_stage, schema)
        if cut is not None:
            raise BadMemberError(f"{failed_at} in batch {batch_id}")

    # -------------------------------------------------------------- outcomes
    def _note(self, reached: DataFrame, batch_id: int, latest: int, failed_at: str | None, scratch: Scratch) -> DataFrame:
        """Write the outcome of this try, before its commit, and return it as it was
        written. If the process dies in between, the version never appears and the
        repeated try writes anew. If it dies after the commit, the outcome stands and
        the repeated try, which would find all members committed, leaves it."""
        new = F.col("status") == "appended"
        none = F.lit(None).cast("string")
        members = reached.select("source", "status", F.when(new, F.col("n_records")).otherwise(0).alias("n_rows"),
                                 none.alias("failed_at"), F.when(new, F.lit(latest + 1)).cast("long").alias("commit_id"))
        head = self.spark.range(1).select(
            none.alias("source"), F.lit("failed" if failed_at else "ok").alias("status"), F.lit(0).cast("long").alias("n_rows"),
            F.lit(failed_at).cast("string").alias("failed_at"), F.lit(None).cast("long").alias("commit_id"),
        )
        rows = head.unionByName(members).repartition(1)  # one file, so it is there whole or not at all
        folder = f"{self.table.path}/outcomes/run_no={self.run_no}/batch_id={batch_id}"
        if exists(self.spark, folder):
            last = self.spark.read.schema(rows.schema).parquet(folder).agg(F.max("commit_id")).first()[0]
            if last is not None and last <= latest:
                return scratch.persist(rows, f"batch-{batch_id}-repeated")
        rows.write.mode("overwrite").parquet(folder)
        return self.spark.read.schema(rows.schema).parquet(folder)

    def _noted(self) -> DataFrame:
        try:
            return self.spark.read.schema(OUTCOME_SCHEMA).parquet(f"{self.table.path}/outcomes")
        except AnalysisException as e:
            if is_missing(e):
                return self.spark.createDataFrame([], OUTCOME_SCHEMA)
            raise

    def tries(self) -> DataFrame:
        """Each try of a micro-batch: run_no, batch_id, status ('ok' or 'failed'),
        n_committed (members it appended) and failed_at (the member, or the archive
        that does not open, where it stopped)."""
        head = F.col("source").isNull()
        return self._noted().groupBy("run_no", "batch_id").agg(
            F.max(F.when(head, F.col("status"))).alias("status"),
            F.count(F.when(~head & (F.col("status") == "appended"), 1)).alias("n_committed"),
            F.max("failed_at").alias("failed_at"),
        )

    def member_outcomes(self) -> DataFrame:
        """Each member with records that a try reached: run_no, batch_id, source,
        status ('appended' or 'skipped') and n_rows appended."""
        return self._noted().where(F.col("source").isNotNull()).select("run_no", "batch_id", "source", "status", "n_rows")

    def run(self, landing: str, checkpoint: str, max_files_per_trigger: int | None = None, run_no: int = 1) -> RunResult:
        """One run: drain the landing folder, stop, report ok or failed. ``run_no``
        names the run in the outcomes. The checkpoint also keeps the notes of what has
        arrived; one without them, from an earlier release, goes on as it began."""
        self.run_no = run_no
        notes = f"{checkpoint}/arrivals"
        if exists(self.spark, f"{checkpoint}/sources") and not exists(self.spark, notes):
            stream = read_landing(self.spark, landing, streaming=True, max_files_per_trigger=max_files_per_trigger)
            return drain(stream.select("archive", "content"), self.process_batch, checkpoint)
        note_arrivals(self.spark, landing, notes, max_files_per_trigger)
        reader = self.spark.readStream.schema(NOTES_SCHEMA)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", "1")
        return drain(reader.parquet(notes), self.process_batch, checkpoint)


def ingest(
    spark: SparkSession,
    landing: str,
    table_path: str,
    checkpoint: str,
    exactly_once: bool = True,
    max_files_per_trigger: int | None = None,
) -> RunResult:
    """Stream the landing folder into the table once, then stop."""
    return ArchiveIngest(spark, table_path, exactly_once).run(landing, checkpoint, max_files_per_trigger)
