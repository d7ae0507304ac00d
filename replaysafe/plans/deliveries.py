"""The outcome of ingesting a history of deliveries, as one batch plan.

An exactly-once ingest treats each delivery of an archive path as its own
micro-batch, in time order per path. Members are taken in name order (UTF-8
bytes, which is Spark's string order) and each good member commits its records
under the task key ``<archive>/<member>``; the first bad member stops the
delivery, and an archive that does not open stops it at once. A delivery
without a stop completes its path, and later deliveries of that path are
ignored, as a file source ignores a path it has already committed. After a
stop the path stays open and its next delivery is the replay. A key already
committed is skipped, even if its content has changed since.

Every decision depends only on earlier deliveries of the same path, so this
module computes the whole history with windows over small per-delivery rows,
partitioned by path, and touches record data only to extract the records of
the committing members: one pass validates members (no record data is kept),
a second unzips again and extracts the chosen members. Nothing is collected
to the driver.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from replaysafe.functions.columns import canonical_double, row_hash, source_of
from replaysafe.operators.archives import explode_archives
from replaysafe.operators.decode import PART_BYTES, partitions_for, read_records
from replaysafe.operators.scan import running
from replaysafe.sinks.ledger import LedgerTable
from replaysafe.storage import persist

KEY = ["path", "modificationTime", "delivery_id"]
APP_PREFIX = "zip-ingest/"


def spread(deliveries: DataFrame) -> DataFrame:
    """Unzipping is CPU work per archive, and a worker holds the archives that it is
    sent. When the input arrives in fewer partitions than the cluster has cores, or in
    larger ones than ``PART_BYTES`` on average, hash the deliveries over enough
    partitions first. A log spread over many files is left as it is read, with no shuffle."""
    parts = partitions_for(deliveries, PART_BYTES)
    if deliveries.rdd.getNumPartitions() < parts:
        return deliveries.repartition(parts, "delivery_id")
    return deliveries


class DeliveryHistory:
    """Decisions of the exactly-once and at-least-once ingest over deliveries.

    ``deliveries`` has ``path, archive, modificationTime, length, content,
    delivery_id`` (see :mod:`replaysafe.sources.landing`). ``completed`` lists the
    paths (path) that deliveries before these have completed.
    """

    def __init__(self, deliveries: DataFrame, completed: DataFrame | None = None):
        self.deliveries = spread(deliveries)
        self.completed = completed

    # ------------------------------------------------------------ members
    @cached_property
    def entries(self) -> DataFrame:
        """Every zip entry, validated, without text; not-zip rows included.

        These rows are small (no record data) and every decision reads them,
        so they are written once to the shared work folder: archives are
        validated once, and a lost executor costs a re-read.
        """
        return persist(explode_archives(self.deliveries), self.deliveries.sparkSession, "entries")

    @cached_property
    def members(self) -> DataFrame:
        """One row per member name (its last entry) of deliveries that open."""
        return self.entries.where(F.col("is_last")).withColumn("source", source_of(F.col("archive"), F.col("member")))

    @cached_property
    def listing(self) -> DataFrame:
        return self.deliveries.select(*KEY, "archive", "length")

    @cached_property
    def summary(self) -> DataFrame:
        """One row per delivery: opens, member counts, first bad member, and
        whether it completes, is ignored, or is processed."""
        per_delivery = self.entries.groupBy(*KEY).agg(
            F.max(F.col("error").isNotNull()).alias("_broken"),
            F.count(F.when(F.col("is_last"), 1)).alias("n_members"),
            F.count(F.when(F.col("is_last") & F.col("good"), 1)).alias("n_good"),
            F.count(F.when(F.col("is_last") & ~F.col("good"), 1)).alias("n_bad"),
            F.sum(F.when(F.col("is_last") & F.col("good"), F.col("n_records"))).alias("n_records"),
            F.min(F.when(F.col("is_last") & ~F.col("good"), F.col("member"))).alias("first_bad"),
        )
        s = self.listing.join(per_delivery, KEY, "left")
        s = s.select(
            *KEY,
            "archive",
            "length",
            (~F.coalesce(F.col("_broken"), F.lit(False))).alias("opens"),
            *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("n_members", "n_good", "n_bad", "n_records")],
            "first_bad",
        )
        s = s.withColumn("completes", F.col("opens") & (F.col("n_bad") == 0))
        # "An earlier delivery of this path completed", as a blocked scan so a
        # path delivered very many times still spreads over tasks.
        day = F.floor(F.unix_seconds(F.col("modificationTime")) / F.lit(86400))
        s = running(s, ["path"], ["modificationTime", "delivery_id"], F.col("completes").cast("int"), "_prior",
                    how="max", block_of=day)
        ignored = F.coalesce(F.col("_prior"), F.lit(0)) == 1
        if self.completed is not None:
            s = s.join(self.completed.select("path", F.lit(True).alias("_before")).distinct(), "path", "left")
            ignored = ignored | F.coalesce("_before", F.lit(False))
        s = s.withColumn("ignored", ignored).drop("_prior", "_before")
        # One row per delivery, read by every later decision: written once.
        return persist(s, self.deliveries.sparkSession, "delivery-summary")

    @cached_property
    def written(self) -> DataFrame:
        """Members that a processed delivery writes: good, before its stop."""
        heads = self.summary.where(~F.col("ignored") & F.col("opens")).select(*KEY, "first_bad")
        m = self.members.where(F.col("good")).join(heads, KEY)
        return m.where(F.col("first_bad").isNull() | (F.col("member") < F.col("first_bad"))).drop("first_bad")

    @cached_property
    def commits(self) -> DataFrame:
        """Exactly-once: one row per committed task key with the delivery that
        committed it. Members without records record no task."""
        first = F.min(F.struct("modificationTime", "delivery_id", "path", "member", "n_records")).alias("c")
        c = self.written.where(F.col("n_records") > 0).groupBy("source").agg(first)
        c = c.select(
            "source",
            F.col("c.path").alias("path"),
            F.col("c.modificationTime").alias("modificationTime"),
            F.col("c.delivery_id").alias("delivery_id"),
            F.col("c.member").alias("member"),
            F.col("c.n_records").alias("n_rows"),
        )
        # One row per committed task, read by several reports: written once.
        return persist(c, self.deliveries.sparkSession, "committed-tasks")

    @cached_property
    def batch_ids(self) -> DataFrame:
        """Per path, its micro-batch id. A path is one micro-batch: a failed
        delivery is replayed by the next delivery of its path under the same
        id, and after completion the path is ignored. Ids follow the first
        delivery of each path in time order."""
        heads = self.summary.groupBy("path").agg(F.min(F.struct("modificationTime", "delivery_id")).alias("f"))
        heads = heads.select("path", F.col("f.modificationTime").alias("_t"), F.col("f.delivery_id").alias("_d"))
        hour = F.floor(F.unix_seconds(F.col("_t")) / F.lit(3600))
        ranked = running(heads, [], ["_t", "_d", "path"], F.lit(1), "_n", how="sum", inclusive=True, block_of=hour)
        return ranked.select("path", (F.col("_n") - 1).cast("long").alias("batch_id"))

    @cached_property
    def commit_ids(self) -> DataFrame:
        """Per delivery that committed a task: its table version, in order."""
        d = self.commits.select(*KEY).distinct()
        hour = F.floor(F.unix_seconds(F.col("modificationTime")) / F.lit(3600))
        ranked = running(d, [], ["modificationTime", "delivery_id", "path"], F.lit(1), "_n", how="sum",
                         inclusive=True, block_of=hour)
        return ranked.select(*KEY, (F.col("_n") - 1).cast("long").alias("commit_id"))

    # ------------------------------------------------------------ records
    def _records_of(self, chosen: DataFrame, carry: list[str] | None = None) -> DataFrame:
        """Records of the chosen members (KEY, member, source, n_records), from a
        second pass over their archives; ``carry`` names columns of ``chosen`` to
        keep on every record."""
        carry = carry or []
        return read_records(self.deliveries, chosen, KEY, ["source", *carry]).select(
            "order_id", "customer", "amount", "source", *carry
        )

    def write_exactly_once(
        self, table_path: str, on_stage=None, batch_id: int | None = None, notes: DataFrame | None = None
    ) -> LedgerTable:
        """Write the exactly-once result as a ledger table: one commit per
        delivery that committed tasks, one ledger row per task with
        ``zip-ingest/<source>`` as application id and its batch id as version.

        Tasks whose key the table's ledger already holds are skipped, so a
        rerun after a crash at any point writes what is missing and nothing
        twice; leftover data of an unfinished write is overwritten. ``batch_id`` is
        the micro-batch that all deliveries come from, if they come as one. ``notes``
        are further ledger entries (app_id, txn_version, n_rows) of the same write.
        """
        table = LedgerTable(self.deliveries.sparkSession, table_path)
        base = table.latest_version() + 1
        marks = table.marks().select(F.col("app_id").alias("_app"))
        c = self.commits.withColumn("_app", F.concat(F.lit(APP_PREFIX), F.col("source")))
        c = c.join(marks, "_app", "left_anti")
        c = c.join(self.commit_ids, KEY)
        c = c.join(self.batch_ids, "path") if batch_id is None else c.withColumn("batch_id", F.lit(batch_id).cast("long"))
        c = c.withColumn("commit_id", F.col("commit_id") + F.lit(base))
        # One row per task to commit: written once, read by the data and the
        # ledger write alike.
        c = persist(c, self.deliveries.sparkSession, "tasks-to-commit")
        if c.isEmpty() and (notes is None or notes.isEmpty()):
            return table
        rows = self._records_of(c.withColumnRenamed("n_rows", "n_records"), carry=["commit_id"])
        entries = c.select(F.col("_app").alias("app_id"), F.col("batch_id").alias("txn_version"), "n_rows", "commit_id")
        if notes is not None:
            entries = entries.unionByName(notes.withColumn("commit_id", F.lit(base).cast("long")))
        table.commit_all(rows, entries, first=base, on_stage=on_stage)
        return table

    def newly_completed(self) -> DataFrame:
        """The paths (path) that these deliveries complete."""
        return self.summary.where(F.col("completes") & ~F.col("ignored")).select("path").distinct()

    def corrections(self) -> DataFrame:
        """Committed members with a newer good version: KEY, member, source and
        n_records of the newest one. At equal times the committed one counts."""
        committed = self.commits.select("path", "member", "source", F.col("delivery_id").alias("_committed"))
        versions = self.members.where("good").drop("source").join(committed, ["path", "member"])
        own = F.col("delivery_id") == F.col("_committed")
        newest = F.max(F.struct("modificationTime", own.alias("own"), "delivery_id", "n_records")).alias("v")
        found = versions.groupBy("path", "member", "source").agg(newest).where("not v.own")
        return found.select("path", "v.modificationTime", "v.delivery_id", "member", "source", "v.n_records")

    def apply_corrections(self, table: LedgerTable) -> None:
        """Replace the records of corrected members in ``table``, which
        :meth:`write_exactly_once` has filled, in one commit. Its version is the time
        of the newest delivery, so applying the same corrections again is skipped."""
        corrected = persist(self.corrections(), self.deliveries.sparkSession, "corrections")
        if corrected.isEmpty():
            return
        rows = table.read()
        kept = rows.join(corrected.select("source"), "source", "left_anti").select(*rows.columns)
        until = self.summary.agg(F.unix_micros(F.max("modificationTime"))).first()[0]
        table.replace(kept.unionByName(self._records_of(corrected.where("n_records > 0"))), "corrections", until)

    def write_after_reset(self, table: LedgerTable, skip: str = "version") -> None:
        """Run again with a new, empty checkpoint over the folder as it stands
        (the latest delivery of each path), batch ids restarting at 0, and
        the table and ledger kept.

        With ``skip='version'`` a task is skipped when its key has a recorded
        version at or above the new batch id: the idempotent-write rule as it
        stands, under which a member whose new batch id exceeds its recorded
        version loads again. ``skip='any'`` skips every key with a recorded
        version, which keeps each committed member once across the reset.
        """
        latest = self.summary.groupBy("path").agg(F.max(F.struct("modificationTime", "delivery_id")).alias("l"))
        latest = latest.select("path", F.col("l.modificationTime").alias("modificationTime"),
                               F.col("l.delivery_id").alias("delivery_id"))
        hour = F.floor(F.unix_seconds(F.col("modificationTime")) / F.lit(3600))
        ids = running(latest, [], ["modificationTime", "delivery_id", "path"], F.lit(1), "_n", how="sum",
                      inclusive=True, block_of=hour).select(*KEY, (F.col("_n") - 1).cast("long").alias("batch_id"))
        stops = self.summary.where(F.col("opens")).select(*KEY, "first_bad").join(ids, KEY)
        m = self.members.where(F.col("good") & (F.col("n_records") > 0)).join(stops, KEY)
        m = m.where(F.col("first_bad").isNull() | (F.col("member") < F.col("first_bad")))
        marks = table.marks().select(F.col("app_id").alias("_app"), F.col("txn_version").alias("_mark"))
        m = m.withColumn("_app", F.concat(F.lit(APP_PREFIX), F.col("source"))).join(marks, "_app", "left")
        if skip == "any":
            m = m.where(F.col("_mark").isNull())
        else:
            m = m.where(F.col("_mark").isNull() | (F.col("_mark") < F.col("batch_id")))
        base = table.latest_version() + 1
        per_delivery = m.select(*KEY).distinct()
        ranked = running(per_delivery, [], ["modificationTime", "delivery_id", "path"], F.lit(1), "_n", how="sum",
                         inclusive=True, block_of=F.floor(F.unix_seconds(F.col("modificationTime")) / F.lit(3600)))
        ranked = ranked.select(*KEY, (F.col("_n") - 1 + F.lit(base)).cast("long").alias("commit_id"))
        m = m.join(ranked, KEY)
        rows = self._records_of(m, carry=["commit_id"])
        entries = m.select(F.col("_app").alias("app_id"), F.col("batch_id").alias("txn_version"),
                           F.col("n_records").alias("n_rows"), "commit_id")
        table.commit_all(rows, entries, first=base)

    def exactly_once(self) -> DataFrame:
        """The final table of the exactly-once ingest."""
        return self._records_of(self.commits.withColumnRenamed("n_rows", "n_records"))

    def at_least_once_writes(self) -> DataFrame:
        """Every member write of the ingest without transaction ids: each
        processed delivery writes its members again, and a name repeated in
        an archive is written once per entry, with the last entry's content."""
        heads = self.summary.where(~F.col("ignored") & F.col("opens")).select(*KEY, "first_bad")
        e = self.entries.where(F.col("good") & F.col("error").isNull()).join(heads, KEY)
        e = e.where(F.col("first_bad").isNull() | (F.col("member") < F.col("first_bad")))
        return e.withColumn("source", source_of(F.col("archive"), F.col("member")))

    def at_least_once(self) -> DataFrame:
        """The final table of the ingest without transaction ids."""
        return self._records_of(self.at_least_once_writes())

    # ------------------------------------------------------------ reports
    def committed_tasks(self) -> DataFrame:
        return self.commits.select(
            F.concat(F.lit(APP_PREFIX), F.col("source")).alias("app_id"),
            "source",
            "n_rows",
            F.col("modificationTime").alias("committed_from"),
        )

    def run_outcomes(self) -> DataFrame:
        """Per delivery: completed, failed (and where), or ignored, and how
        many members with records it newly committed."""
        newly = self.commits.groupBy(*KEY).agg(F.count(F.lit(1)).alias("_new"))
        s = self.summary.join(newly, KEY, "left")
        status = F.when(F.col("ignored"), "ignored").when(~F.col("completes"), "failed").otherwise("completed")
        return s.select(
            "path",
            "modificationTime",
            status.alias("status"),
            F.when(F.col("ignored"), 0).otherwise(F.coalesce(F.col("_new"), F.lit(0))).cast("long").alias("n_written"),
            F.when(~F.col("ignored") & F.col("opens"), F.col("first_bad")).alias("stop_member"),
        )

    def replay_damage(self) -> DataFrame:
        """Per source written more than once without transaction ids: how many
        times, and how many rows beyond the exactly-once table."""
        w = self.at_least_once_writes().where(F.col("n_records") > 0)
        alo = w.groupBy("source").agg(F.count(F.lit(1)).alias("writes"), F.sum("n_records").alias("_alo"))
        eo = self.commits.select("source", F.col("n_rows").alias("_eo"))
        return (
            alo.where(F.col("writes") > 1)
            .join(eo, "source", "left")
            .select("source", "writes", (F.col("_alo") - F.coalesce(F.col("_eo"), F.lit(0))).alias("extra_rows"))
        )

    def inventory(self) -> DataFrame:
        return self.summary.select(
            "path",
            "modificationTime",
            "length",
            "opens",
            "n_members",
            "n_good",
            "n_bad",
            "n_records",
            F.when(F.col("opens"), F.col("first_bad")).alias("first_bad"),
        )

    def cut(self) -> DataFrame:
        """Per member of every delivery that opens: good, and written by a
        strict ingest (it and every member before it are good)."""
        stops = self.summary.select(*KEY, "first_bad")
        m = self.members.join(stops, KEY)
        return m.select(
            "path",
            "modificationTime",
            "member",
            "good",
            (F.col("good") & (F.col("first_bad").isNull() | (F.col("member") < F.col("first_bad")))).alias("written"),
        )

    def quarantine(self) -> DataFrame:
        """Every bad member and every archive that does not open, with a reason."""
        bad = self.entries.where((F.col("is_last") & ~F.col("good")) | F.col("error").isNotNull())
        return bad.select("path", "modificationTime", "member", "reason")

    def fingerprints(self) -> DataFrame:
        """Per good member of every delivery: a multiset fingerprint of its
        records, equal for equal multisets (nulls equal, NaN equals NaN).
        Members holding ``[]`` get the fingerprint of the empty multiset."""
        good = self.members.where(F.col("good"))
        recs = read_records(self.deliveries, good, KEY, KEY + ["member"])
        amount = canonical_double(F.col("amount"))
        h1 = row_hash(F.col("order_id"), F.col("customer"), amount, seed="a")
        h2 = row_hash(F.col("order_id"), F.col("customer"), amount, seed="b")
        # Hashes are summed as decimals: exact, order independent, no overflow.
        sums = recs.groupBy(*KEY, "member").agg(
            F.sum(h1.cast("decimal(38,0)")).alias("h1"),
            F.sum(h2.cast("decimal(38,0)")).alias("h2"),
        )
        good = good.select(*KEY, "member", F.col("n_records").alias("n"))
        zero = F.lit(0).cast("decimal(38,0)")
        return good.join(sums, KEY + ["member"], "left").select(
            *KEY, "member", "n", F.coalesce("h1", zero).alias("h1"), F.coalesce("h2", zero).alias("h2")
        )

    def ignored_corrections(self) -> DataFrame:
        """Committed members whose content a later delivery of the same path
        changed, which the exactly-once ingest ignores."""
        fp = self.fingerprints()
        committed = self.commits.join(fp, KEY + ["member"]).select(
            "source", "path", "member",
            F.col("modificationTime").alias("committed_from"),
            F.col("delivery_id").alias("_cid"),
            F.col("n_rows").alias("committed_rows"),
            F.col("n").alias("_n0"), F.col("h1").alias("_a0"), F.col("h2").alias("_b0"),
        )
        later = fp.select(
            "path", "member", F.col("modificationTime").alias("corrected_at"), F.col("delivery_id").alias("_did"),
            F.col("n").alias("corrected_rows"), F.col("h1").alias("_a1"), F.col("h2").alias("_b1"),
        )
        j = committed.join(later, ["path", "member"])
        j = j.where((F.col("corrected_at") > F.col("committed_from")) & (F.col("_did") != F.col("_cid")))
        differs = (F.col("_n0") != F.col("corrected_rows")) | (F.col("_a0") != F.col("_a1")) | (F.col("_b0") != F.col("_b1"))
        return j.where(differs).select("source", "committed_from", "corrected_at", "committed_rows", "corrected_rows")

    def good_records(self) -> DataFrame:
        """The records of :meth:`json_records` with their source alone."""
        return self._records_of(self.members.where("good"))

    def json_records(self) -> DataFrame:
        """Every record of every good member of every delivery."""
        good = self.members.where(F.col("good"))
        return read_records(self.deliveries, good, KEY, ["path", "modificationTime", "member", "source"]).select(
            "path", "modificationTime", "member", "order_id", "customer", "amount", "source"
        )

    def zip_members(self) -> DataFrame:
        return self.entries.select("path", "modificationTime", "archive", "member", "n_bytes", "error")

    def redeliveries(self) -> DataFrame:
        """Paths delivered more than once: times, distinct contents, completed."""
        contents = self.deliveries.select("path", "modificationTime", F.sha2(F.col("content"), 256).alias("_h"))
        per_path = contents.groupBy("path").agg(
            F.count(F.lit(1)).alias("n_deliveries"),
            F.min("modificationTime").alias("first_time"),
            F.max("modificationTime").alias("last_time"),
            F.countDistinct("_h").alias("n_contents"),
        )
        done = self.summary.groupBy("path").agg(F.max("completes").alias("completed"))
        return per_path.where(F.col("n_deliveries") > 1).join(done, "path").select(
            "path", "n_deliveries", "first_time", "last_time", "n_contents", "completed"
        )
