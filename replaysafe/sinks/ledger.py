"""A Parquet table with a transaction ledger: appends that a replay can skip.

Layout of a table at ``<path>``::

    <path>/data/batch=<b>/    rows of the commits of one write, with commit_id
    <path>/ledger/batch=<b>/  one file: one row per (commit, application id)

A write holds one commit (an append) or many (a replay of a whole log); ``b``
is its first commit id. It writes its data folder first and its ledger file
last: the ledger file appearing is the commit of all its versions. Readers
take the highest ledger ``commit_id`` as the table version and prune every
data folder above the last committed write, so half-written or abandoned data
is never read, and a retry of the same write overwrites it.

A versioned write records ``(app_id, txn_version)`` in the same commit as its
rows, and commits only when its version is above every version recorded for
that application id on this table: an equal or lower version is skipped
without error, even with new data. Version 0 is a real version. One writer
per table at a time is assumed.
"""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from replaysafe.operators.joins import join_small
from replaysafe.schemas import LEDGER_FILE_SCHEMA, LEDGER_SCHEMA
from replaysafe.storage import Scratch, persist

OUTCOME_SCHEMA = T.StructType(
    [
        T.StructField("app_id", T.StringType()),
        T.StructField("txn_version", T.LongType()),
        T.StructField("n_rows", T.LongType()),
        T.StructField("status", T.StringType()),
        T.StructField("table_version", T.LongType()),
    ]
)


class CommitStages:
    """Names of the points inside a commit, for ``on_stage`` callbacks."""

    DATA_WRITTEN = "data_written"
    LEDGER_WRITTEN = "ledger_written"


def is_missing(e: AnalysisException) -> bool:
    return "PATH_NOT_FOUND" in str(e) or "Path does not exist" in str(e)


def exists(spark: SparkSession, path: str) -> bool:
    path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(path)


def _same_schema(a: T.StructType, b: T.StructType) -> bool:
    return [(f.name, f.dataType) for f in a.fields] == [(f.name, f.dataType) for f in b.fields]


def _ledger_file(entries: DataFrame, body: T.StructType, single_file: bool = True, replaces: bool = False) -> DataFrame:
    """Ledger rows in file layout; in one file for an append (its entries are
    bounded by one write's tasks), in parallel files for a bulk replay."""
    rows = (
        entries.withColumn("committed_at", F.current_timestamp())
        .withColumn("table_schema", F.lit(body.json()))
        .withColumn("replaces", F.lit(replaces))
        .select([F.col(f.name).cast(f.dataType) for f in LEDGER_FILE_SCHEMA.fields])
    )
    return rows.coalesce(1) if single_file else rows


class LedgerTable:
    """A path-addressed, append-only table whose commits carry transaction ids."""

    def __init__(
        self, spark: SparkSession, path: str, data_dir: str | None = None, ledger_dir: str | None = None, bulk_dir: str | None = None
    ):
        """The folders and ``bulk_dir``, where a bulk write of many tables is
        finished, are given for a table of a :class:`TableGroup`."""
        self.spark = spark
        self.bulk_dir = bulk_dir
        self.path = path.rstrip("/")
        self.data_dir = data_dir or f"{self.path}/data"
        self.ledger_dir = ledger_dir or f"{self.path}/ledger"

    # ----------------------------------------------------------------- reads
    def ledger(self) -> DataFrame:
        """Every ledger row of finished writes, with ``batch``; empty when
        there is no table."""
        try:
            rows = self.spark.read.schema(LEDGER_SCHEMA).parquet(self.ledger_dir)
            torn = self._unfinished()
            return rows.where(~F.col("batch").isin(torn)) if torn else rows
        except AnalysisException as e:
            if is_missing(e):
                return self.spark.createDataFrame([], LEDGER_SCHEMA)
            raise

    def _writes(self) -> dict[int, bool]:
        """Every write that has a ledger folder, and whether it is finished.

        Spark adds a ``_SUCCESS`` file after the last file of a ledger. That one
        file is the commit, so a ledger in many files appears at once or not at
        all. Readers, writers and change feeds all go by this rule. The first
        write of a table in a group is finished with that of the whole group.
        """
        started, done = (self._batches(f"{self.ledger_dir}/batch=*{end}") for end in ("", "/_SUCCESS"))
        if self.bulk_dir and exists(self.spark, f"{self.bulk_dir}/_SUCCESS"):
            done.add(0)
        return {b: b in done for b in started}

    def _batches(self, pattern: str) -> set[int]:
        path = self.spark._jvm.org.apache.hadoop.fs.Path(pattern)
        found = path.getFileSystem(self.spark._jsc.hadoopConfiguration()).globStatus(path) or []
        return {int(f.getPath().toString().rsplit("batch=", 1)[1].split("/")[0]) for f in found}

    def _unfinished(self) -> list[int]:
        return sorted(b for b, done in self._writes().items() if not done)

    def finished_writes(self) -> list[tuple[str | None, int]]:
        """The writes that a change feed may deliver, as (table, batch)."""
        return [(None, b) for b, done in sorted(self._writes().items()) if done]

    def _first_batch(self) -> int:
        """The write that readers start at: the last one that replaced all rows."""
        return self.ledger().where("replaces").agg(F.coalesce(F.max("batch"), F.lit(0))).first()[0]

    def _state(self) -> tuple[int, int, T.StructType | None]:
        """Latest version, last committed write and row schema, in one scan
        of the ledger."""
        return self._state_to_read()[:3]

    def _state_to_read(self) -> tuple[int, int, T.StructType | None, int]:
        """The same, and the write that readers start at."""
        row = self.ledger().agg(
            F.max("commit_id").alias("v"), F.max("batch").alias("b"), F.max_by("table_schema", "commit_id").alias("s"),
            F.coalesce(F.max(F.when(F.col("replaces"), F.col("batch"))), F.lit(0)).alias("f"),
        ).first()
        if row is None or row["v"] is None:
            return -1, -1, None, 0
        return int(row["v"]), int(row["b"]), T.StructType.fromJson(json.loads(row["s"])), int(row["f"])

    def latest_version(self) -> int:
        """Highest committed version, -1 for a table with no commit."""
        return self._state()[0]

    def schema(self) -> T.StructType | None:
        """The row schema recorded with the latest write."""
        return self._state()[2]

    def head(self) -> tuple[int, T.StructType | None]:
        """The latest version and the row schema, in one scan of the ledger."""
        version, _, schema = self._state()
        return version, schema

    def _data(self, schema: T.StructType) -> DataFrame:
        full = T.StructType(
            schema.fields + [T.StructField("commit_id", T.LongType()), T.StructField("batch", T.LongType())]
        )
        return self.spark.read.schema(full).parquet(self.data_dir)

    def read(self, with_version: bool = False, default_schema: T.StructType | None = None) -> DataFrame:
        """The rows of every committed version.

        Data folders of writes without a ledger file are pruned by a literal
        partition filter, so their files are never opened. ``with_version``
        adds ``table_version``, the commit that added each row. A table with
        no commit reads as empty, with ``default_schema`` when given.
        """
        latest, last_batch, schema, first_batch = self._state_to_read()
        if schema is None or latest < 0:
            empty = schema or default_schema or T.StructType([])
            if with_version:
                empty = T.StructType(empty.fields + [T.StructField("table_version", T.LongType())])
            return self.spark.createDataFrame([], empty)
        current = F.col("batch").between(first_batch, last_batch)
        df = self._data(schema).where(current & (F.col("commit_id") <= F.lit(latest)))
        df = df.drop("batch")
        if with_version:
            return df.withColumnRenamed("commit_id", "table_version")
        return df.drop("commit_id")

    def rows_of(self, commits: DataFrame) -> DataFrame:
        """Rows of the commits listed in ``commits`` (columns batch and
        commit_id, e.g. ledger rows), tagged with ``table_version``. The join
        is on the partition column, so only the listed writes are read."""
        wanted = commits.select("batch", "commit_id").distinct()
        return (
            self._data(self.schema())
            .join(wanted, ["batch", "commit_id"], "left_semi")
            .drop("batch")
            .withColumnRenamed("commit_id", "table_version")
        )

    def recorded_at_or_above(self, version: int) -> DataFrame:
        """Application ids with a recorded version at or above ``version``:
        exactly those a write at ``version`` must skip. The version filter
        reaches the Parquet scan, so ledger files of older writes are passed
        over by their statistics instead of being read."""
        return (
            self.ledger()
            .where(F.col("app_id").isNotNull() & (F.col("txn_version") >= F.lit(int(version))))
            .select("app_id")
            .distinct()
        )

    def marks(self) -> DataFrame:
        """The skip gate: highest recorded version per application id."""
        return (
            self.ledger()
            .where(F.col("app_id").isNotNull() & F.col("txn_version").isNotNull())
            .groupBy("app_id")
            .agg(F.max("txn_version").alias("txn_version"))
        )

    def history(self) -> DataFrame:
        """Every recorded transaction in commit order, superseded ones included;
        plain appends record none."""
        return (
            self.ledger()
            .where(F.col("app_id").isNotNull())
            .select(F.col("commit_id").alias("table_version"), "app_id", "txn_version")
            .orderBy("table_version", "app_id")
        )

    def audit(self) -> DataFrame:
        """Check every commit: the rows its ledger entries record against the
        rows its committed write holds. One row per commit: table_version,
        n_entries, ledger_rows, data_rows, consistent. A commit whose data was
        lost or altered after its ledger entry shows as inconsistent."""
        latest, last_batch, schema = self._state()
        entries = self.ledger().groupBy(F.col("commit_id").alias("table_version")).agg(
            F.count(F.when(F.col("n_rows") > 0, 1)).alias("n_entries"), F.sum("n_rows").cast("long").alias("ledger_rows")
        )
        if schema is None:
            return entries.select(
                "table_version", "n_entries", "ledger_rows", F.lit(0).cast("long").alias("data_rows"),
                (F.col("ledger_rows") == 0).alias("consistent"),
            )
        data = (
            self._data(schema)
            .where((F.col("batch") <= F.lit(last_batch)) & (F.col("commit_id") <= F.lit(latest)))
            .groupBy(F.col("commit_id").alias("table_version"))
            .agg(F.count(F.lit(1)).alias("data_rows"))
        )
        out = entries.join(data, "table_version", "full_outer")
        return out.select(
            "table_version",
            F.coalesce("n_entries", F.lit(0)).cast("long").alias("n_entries"),
            F.coalesce("ledger_rows", F.lit(0)).cast("long").alias("ledger_rows"),
            F.coalesce("data_rows", F.lit(0)).cast("long").alias("data_rows"),
        ).withColumn("consistent", F.col("ledger_rows") == F.col("data_rows"))

    def status(self) -> DataFrame:
        """One row: ``n_rows`` and ``latest_version`` (-1 for no commit)."""
        held = F.when(F.col("batch") >= self._first_batch(), F.col("n_rows"))
        agg = self.ledger().agg(F.sum(held).alias("n"), F.max("commit_id").alias("v"))
        return agg.select(
            F.coalesce("n", F.lit(0)).cast("long").alias("n_rows"),
            F.coalesce("v", F.lit(-1)).cast("long").alias("latest_version"),
        )

    # ---------------------------------------------------------------- writes
    def _check_schema(self, df: DataFrame, current: T.StructType | None = None) -> None:
        current = current if current is not None else self.schema()
        if current is not None and not _same_schema(current, df.schema):
            raise ValueError(
                f"rows do not match the table: {df.schema.simpleString()} vs {current.simpleString()}"
            )

    def _write_data(self, rows: DataFrame, batch: int) -> None:
        rows.write.mode("overwrite").parquet(f"{self.data_dir}/batch={batch}")

    def _write_ledger(self, entries: DataFrame, body: T.StructType, batch: int, single_file: bool = True, replaces: bool = False) -> None:
        _ledger_file(entries, body, single_file, replaces).write.mode("overwrite").parquet(f"{self.ledger_dir}/batch={batch}")

    def _count_written(self, body: T.StructType, batch: int) -> int:
        full = T.StructType(body.fields + [T.StructField("commit_id", T.LongType())])
        return self.spark.read.schema(full).parquet(f"{self.data_dir}/batch={batch}").count()

    def append(
        self,
        df: DataFrame,
        app_id: str | None = None,
        txn_version: int | None = None,
        on_stage: Callable[[str, int], None] | None = None,
    ) -> DataFrame:
        """Append ``df`` as one commit, or skip it when its version is not new.

        Both ``app_id`` and ``txn_version`` or neither: one without the other
        is rejected. A write without rows commits nothing and records no
        version. Returns one outcome row: app_id, txn_version, n_rows, status
        ('appended', 'skipped', 'empty') and table_version after the call.
        """
        if (app_id is None) != (txn_version is None):
            raise ValueError("give both app_id and txn_version, or neither")
        latest, _, current = self._state()
        self._check_schema(df, current)
        if app_id is not None:
            if not self.recorded_at_or_above(txn_version).where(F.col("app_id") == F.lit(app_id)).isEmpty():
                return self._outcome(app_id, txn_version, 0, "skipped", latest)
        n = latest + 1
        self._write_data(df.withColumn("commit_id", F.lit(n).cast("long")), n)
        written = self._count_written(df.schema, n)
        if on_stage:
            on_stage(CommitStages.DATA_WRITTEN, n)
        if written == 0:
            return self._outcome(app_id, txn_version, 0, "empty", latest)
        entry = self.spark.createDataFrame(
            [(n, app_id, None if txn_version is None else int(txn_version), written)],
            "commit_id long, app_id string, txn_version long, n_rows long",
        )
        self._write_ledger(entry, df.schema, n)
        if on_stage:
            on_stage(CommitStages.LEDGER_WRITTEN, n)
        return self._outcome(app_id, txn_version, written, "appended", n)

    def _outcome(self, app_id, txn_version, n_rows, status, table_version) -> DataFrame:
        return self.spark.createDataFrame(
            [(app_id, None if txn_version is None else int(txn_version), int(n_rows), status, int(table_version))],
            OUTCOME_SCHEMA,
        )

    def append_keyed(
        self,
        df: DataFrame,
        app_id: str,
        txn_version: int,
        task: Column | str,
        on_stage: Callable[[str, int], None] | None = None,
    ) -> DataFrame:
        """Give every logical write (task) inside ``df`` its own identity.

        A row's identity is ``<app_id>/<task>`` and its version ``txn_version``; a
        task commits when the version is above every one recorded for its
        identity, else it is skipped. Rows with a null task are rejected. All
        committing tasks go in one write and one commit. A repeated call skips
        what it wrote before only if each row falls to the same task again.
        ``df`` is computed once.

        Returns one row per task: task, app_id (the identity), n_rows,
        status ('appended', 'skipped', 'rejected') and table_version.
        """
        task_col = F.col(task) if isinstance(task, str) else task
        latest, _, current = self._state()
        self._check_schema(df, current)
        n = latest + 1
        with Scratch(self.spark) as scratch:
            keyed = scratch.persist(df.select(task_col.cast("string").alias("_task"), F.struct(*df.columns).alias("_row")), "keyed-rows")
            recorded = self.recorded_at_or_above(txn_version).select("app_id", F.lit(True).alias("_recorded"))
            parts = (
                keyed.groupBy(F.col("_task").alias("task"))
                .agg(F.count(F.lit(1)).alias("n_rows"))
                .withColumn("app_id", F.concat(F.lit(app_id + "/"), F.col("task")))
                .join(recorded, "app_id", "left")
            )
            status = F.when(F.col("task").isNull(), "rejected").when(F.col("_recorded"), "skipped").otherwise("appended")
            parts = persist(parts.select("task", "app_id", "n_rows", status.alias("status")), self.spark, "keyed-outcome")
            new = parts.where("status = 'appended'")
            some = not new.isEmpty()
            if some:
                rows = join_small(keyed, new.select(F.col("task").alias("_task")), ["_task"], "left_semi").select("_row.*")
                self._write_data(rows.withColumn("commit_id", F.lit(n).cast("long")), n)
                if on_stage:
                    on_stage(CommitStages.DATA_WRITTEN, n)
                entries = new.select(
                    F.lit(n).cast("long").alias("commit_id"), "app_id", F.lit(int(txn_version)).cast("long").alias("txn_version"), "n_rows"
                )
                self._write_ledger(entries, df.schema, n)
                if on_stage:
                    on_stage(CommitStages.LEDGER_WRITTEN, n)
        return parts.withColumn("table_version", F.lit(n if some else latest).cast("long"))

    def commit(
        self, rows: DataFrame, entries: DataFrame, on_stage: Callable[[str, int], None] | None = None
    ) -> int:
        """Write ``rows`` and their ledger ``entries`` (app_id, txn_version,
        n_rows) as the next commit, for callers that have already decided what
        commits. Returns the new version, or the current one when there is
        nothing to record."""
        latest, _, current = self._state()
        self._check_schema(rows, current)
        n = latest + 1
        self._write_data(rows.withColumn("commit_id", F.lit(n).cast("long")), n)
        if on_stage:
            on_stage(CommitStages.DATA_WRITTEN, n)
        entries = entries.withColumn("commit_id", F.lit(n).cast("long"))
        if entries.isEmpty():
            return latest
        self._write_ledger(entries, rows.schema, n)
        if on_stage:
            on_stage(CommitStages.LEDGER_WRITTEN, n)
        return n

    def replace(self, rows: DataFrame, app_id: str, txn_version: int, on_stage: Callable[[str, int], None] | None = None) -> DataFrame:
        """Put ``rows`` in place of all rows of the table, in one commit.

        Readers see either the earlier rows or the new ones. Every recorded version
        stays, so earlier writes that are repeated are still skipped. ``rows`` may be
        read from this table: its earlier files are left where they are. The call is
        skipped like an append when ``txn_version`` is not new. Returns an outcome row.
        """
        latest, _, current = self._state()
        self._check_schema(rows, current)
        if not self.recorded_at_or_above(txn_version).where(F.col("app_id") == F.lit(app_id)).isEmpty():
            return self._outcome(app_id, txn_version, 0, "skipped", latest)
        n = latest + 1
        self._write_data(rows.withColumn("commit_id", F.lit(n).cast("long")), n)
        written = self._count_written(rows.schema, n)
        if on_stage:
            on_stage(CommitStages.DATA_WRITTEN, n)
        entry = self.spark.createDataFrame([(n, app_id, int(txn_version), written)], "commit_id long, app_id string, txn_version long, n_rows long")
        self._write_ledger(entry, rows.schema, n, replaces=True)
        if on_stage:
            on_stage(CommitStages.LEDGER_WRITTEN, n)
        return self._outcome(app_id, txn_version, written, "replaced", n)

    # ----------------------------------------------------------- bulk replay
    def commit_all(
        self,
        rows: DataFrame,
        entries: DataFrame,
        first: int,
        on_stage: Callable[[str, int], None] | None = None,
        schema: T.StructType | None = None,
    ) -> None:
        """Write many commits, numbered from ``first``, as one write.

        ``rows`` carry ``commit_id``; ``entries`` are ledger rows (commit_id,
        app_id, txn_version, n_rows). All data is written before any ledger
        row, so every ledger row a reader sees names complete data; the
        ledger is written by many tasks, as a whole history can record very
        many tasks. A rerun overwrites the same folders. ``schema`` is the
        table's, if the rows are to be compared with it.
        """
        body = rows.drop("commit_id")
        if schema is not None:
            self._check_schema(body, schema)
        self._write_data(rows, first)
        if on_stage:
            on_stage(CommitStages.DATA_WRITTEN, first)
        self._write_ledger(entries, body.schema, first, single_file=False)
        if on_stage:
            on_stage(CommitStages.LEDGER_WRITTEN, first)


class KeyedWriter:
    """Appends to ledger tables on behalf of one application.

    A micro-batch that is delivered again leaves no second copy of the rows whose
    ``task`` already has a ledger entry for it. ``task`` names the part of the
    input a row came from: one string for all rows, or a column.
    """

    def __init__(self, app_id: str):
        self.app_id = app_id

    def append(self, df: DataFrame, table_path: str, batch_id: int, task) -> DataFrame:
        table = LedgerTable(df.sparkSession, table_path)
        task_col = F.lit(task) if isinstance(task, str) else task
        return table.append_keyed(df, self.app_id, batch_id, task_col)


class TableGroup:
    """Many ledger tables under one folder, written together.

    Table ``name`` keeps its data in ``<root>/data/table=<name>/batch=<b>`` and
    its ledger in ``<root>/ledger/table=<name>/batch=<b>``, so a replay of many
    tables writes all data in one job and all ledger files in a second one. A ``_SUCCESS`` file
    beside the tables' ledgers then finishes that write for all of them.
    Each table is also an ordinary :class:`LedgerTable`.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.data_dir = f"{self.root}/data"
        self.ledger_dir = f"{self.root}/ledger"

    def table(self, name: str) -> LedgerTable:
        return LedgerTable(
            self.spark,
            f"{self.root}/{name}",
            data_dir=f"{self.data_dir}/table={name}",
            ledger_dir=f"{self.ledger_dir}/table={name}",
            bulk_dir=self.ledger_dir,
        )

    def commit_all(self, rows: DataFrame, entries: DataFrame) -> None:
        """First writes of many tables: ``rows`` and ``entries`` carry
        ``table`` and ``commit_id`` (from 0 per table); data first, then one
        ledger file per table."""
        body = rows.drop("table", "commit_id")
        # No clustering by table before the write: every task writes its own
        # files for the tables it holds, so a hot table spreads over tasks.
        (
            rows.withColumn("batch", F.lit(0).cast("long"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("table", "batch")
            .parquet(self.data_dir)
        )
        ledger = (
            entries.withColumn("committed_at", F.current_timestamp())
            .withColumn("table_schema", F.lit(body.schema.json()))
            .withColumn("replaces", F.lit(False))
            .select("table", *[F.col(f.name).cast(f.dataType) for f in LEDGER_FILE_SCHEMA.fields])
            .withColumn("batch", F.lit(0).cast("long"))
        )
        (
            ledger.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("table", "batch")
            .parquet(self.ledger_dir)
        )
        # Spark leaves no such file when it replaces partitions.
        done = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.ledger_dir}/_SUCCESS")
        done.getFileSystem(self.spark._jsc.hadoopConfiguration()).create(done, True).close()

    def ledger(self) -> DataFrame:
        """Ledger rows of every table, with ``table``."""
        schema = T.StructType([T.StructField("table", T.StringType())] + LEDGER_SCHEMA.fields)
        try:
            rows = self.spark.read.schema(schema).parquet(self.ledger_dir)
            return rows if exists(self.spark, f"{self.ledger_dir}/_SUCCESS") else rows.where("batch > 0")
        except AnalysisException as e:
            if is_missing(e):
                return self.spark.createDataFrame([], schema)
            raise

    def finished_writes(self) -> list[tuple[str | None, int]]:
        """The writes that a change feed may deliver, as (table, batch)."""
        return [tuple(r) for r in self.ledger().select("table", "batch").distinct().collect()]  # a row per write

    def rows_of(self, body: T.StructType, commits: DataFrame) -> DataFrame:
        """Rows of the commits listed in ``commits`` (table, batch, commit_id),
        tagged with ``table`` and ``table_version``."""
        schema = T.StructType(
            body.fields
            + [
                T.StructField("commit_id", T.LongType()),
                T.StructField("table", T.StringType()),
                T.StructField("batch", T.LongType()),
            ]
        )
        wanted = commits.select("table", "batch", "commit_id").distinct()
        data = self.spark.read.schema(schema).parquet(self.data_dir)
        return (
            data.join(wanted, ["table", "batch", "commit_id"], "left_semi")
            .drop("batch")
            .withColumnRenamed("commit_id", "table_version")
        )

    def read(self, body: T.StructType, with_version: bool = False) -> DataFrame:
        """Committed rows of every table, with ``table``: data without a
        ledger entry is left out."""
        schema = T.StructType(
            body.fields
            + [
                T.StructField("commit_id", T.LongType()),
                T.StructField("table", T.StringType()),
                T.StructField("batch", T.LongType()),
            ]
        )
        try:
            data = self.spark.read.schema(schema).parquet(self.data_dir)
        except AnalysisException as e:
            if is_missing(e):
                data = self.spark.createDataFrame([], schema)
            else:
                raise
        committed = self.ledger().select("table", "batch", "commit_id").distinct()
        out = data.join(committed, ["table", "batch", "commit_id"], "left_semi").drop("batch")
        if with_version:
            return out.withColumnRenamed("commit_id", "table_version")
        return out.drop("commit_id")
