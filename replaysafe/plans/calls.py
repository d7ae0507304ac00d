"""Replaying a log of append calls against ledger tables, as one batch.

Each call names a target table and may carry an application id and a version.
Replayed in call order, a versioned call commits only when its version is
above every version committed before for the same target and application id.
A call that is skipped never raises that maximum (its version is at most the
current one), so "above every committed version" equals "above every earlier
eligible version": the whole replay is a running maximum per (target, app_id)
and needs no sequential loop. The table version after a call is a running
count of commits per target. Both run as blocked prefix scans
(:mod:`replaysafe.operators.scan`), so a hot target or id is not one task.

The resulting commits are then written to real ledger tables in one job per
table for data and one for the ledger, laid out exactly as call-by-call
appends would leave them.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from replaysafe.operators.joins import join_small
from replaysafe.operators.scan import running
from replaysafe.sinks.ledger import TableGroup
from replaysafe.storage import persist

ROW_COLS = ["order_id", "customer", "amount"]

# The same result in SQL: per call, its status, committed rows and the target version
# after it, replaying calls in request_id order under the idempotent rule.
WRITE_OUTCOMES_SQL = """
WITH n AS (SELECT request_id, count(*) AS n FROM request_rows GROUP BY request_id),
c AS (
  SELECT w.request_id, w.target, w.app_id, w.txn_version, coalesce(n.n, 0) AS n_req
  FROM write_requests w LEFT JOIN n ON w.request_id = n.request_id
),
p AS (
  SELECT *, max(CASE WHEN app_id IS NOT NULL AND txn_version IS NOT NULL AND n_req > 0 THEN txn_version END)
            OVER (PARTITION BY target, app_id ORDER BY request_id
                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior
  FROM c
),
s AS (
  SELECT *, CASE WHEN (app_id IS NULL) <> (txn_version IS NULL) THEN 'rejected'
                 WHEN app_id IS NOT NULL AND prior IS NOT NULL AND txn_version <= prior THEN 'skipped'
                 WHEN n_req = 0 THEN 'empty'
                 ELSE 'appended' END AS status
  FROM p
)
SELECT request_id, target, status,
       CAST(CASE WHEN status = 'appended' THEN n_req ELSE 0 END AS BIGINT) AS n_rows,
       CAST(sum(CASE WHEN status = 'appended' THEN 1 ELSE 0 END)
              OVER (PARTITION BY target ORDER BY request_id ROWS UNBOUNDED PRECEDING) - 1 AS BIGINT) AS table_version
FROM s
"""

# The same result in SQL: marks after the versioned replay.
TXN_MARKS_SQL = f"""
WITH o AS ({WRITE_OUTCOMES_SQL})
SELECT o.target, w.app_id, max(w.txn_version) AS max_version, count(*) AS n_commits,
       arg_max(o.request_id, w.txn_version) AS last_request_id
FROM o JOIN write_requests w ON o.request_id = w.request_id
WHERE o.status = 'appended' AND w.app_id IS NOT NULL
GROUP BY o.target, w.app_id
"""

# The same result in SQL: row count and latest version per target.
TARGET_STATUS_SQL = f"""
WITH o AS ({WRITE_OUTCOMES_SQL})
SELECT target, CAST(sum(n_rows) AS BIGINT) AS n_rows, max(table_version) AS latest_version
FROM o GROUP BY target
"""

# The same result in SQL: every versioned commit of every target.
TARGET_HISTORY_SQL = f"""
WITH o AS ({WRITE_OUTCOMES_SQL})
SELECT o.target, o.table_version, w.app_id, w.txn_version
FROM o JOIN write_requests w ON o.request_id = w.request_id
WHERE o.status = 'appended' AND w.app_id IS NOT NULL
"""

# The same result in SQL: every committed row with the version that added it.
TARGET_CHANGE_FEED_SQL = f"""
WITH o AS ({WRITE_OUTCOMES_SQL})
SELECT o.target, o.table_version, r.order_id, r.customer, r.amount
FROM request_rows r JOIN o ON r.request_id = o.request_id
WHERE o.status = 'appended'
"""

# The same result in SQL: every call appended with no identity.
PLAIN_APPEND_SQL = """
SELECT w.target, r.order_id, r.customer, r.amount
FROM request_rows r JOIN write_requests w ON r.request_id = w.request_id
"""

# The same result in SQL: skipped calls with rows, and rows the target lacks.
SKIPPED_NEW_DATA_SQL = f"""
WITH o AS ({WRITE_OUTCOMES_SQL}),
final AS (
  SELECT DISTINCT o.target, r.order_id, r.customer, r.amount
  FROM request_rows r JOIN o ON r.request_id = o.request_id WHERE o.status = 'appended'
),
s AS (
  SELECT o.request_id, o.target, w.app_id, w.txn_version
  FROM o JOIN write_requests w ON o.request_id = w.request_id WHERE o.status = 'skipped'
)
SELECT s.request_id, s.target, s.app_id, s.txn_version, count(*) AS n_rows,
       count(*) FILTER (WHERE NOT EXISTS (
         SELECT 1 FROM final f WHERE f.target = s.target AND f.order_id IS NOT DISTINCT FROM r.order_id
           AND f.customer IS NOT DISTINCT FROM r.customer AND f.amount IS NOT DISTINCT FROM r.amount)) AS n_absent
FROM s JOIN request_rows r ON r.request_id = s.request_id
GROUP BY s.request_id, s.target, s.app_id, s.txn_version
"""

# The same result in SQL: per call and task, the task-keyed outcome.
KEYED_WRITE_OUTCOMES_SQL = """
WITH parts AS (
  SELECT request_id, task, count(*) AS n_rows FROM request_rows GROUP BY request_id, task
), p AS (
  SELECT parts.*, w.target, w.app_id || '/' || parts.task AS identity, w.txn_version
  FROM parts JOIN write_requests w ON parts.request_id = w.request_id
  WHERE w.app_id IS NOT NULL AND w.txn_version IS NOT NULL
), g AS (
  SELECT *, max(CASE WHEN task IS NOT NULL THEN txn_version END)
            OVER (PARTITION BY target, identity ORDER BY request_id
                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior
  FROM p
)
SELECT request_id, task, CASE WHEN task IS NOT NULL THEN identity END AS app_id,
       CASE WHEN task IS NULL THEN 'rejected'
            WHEN prior IS NOT NULL AND txn_version <= prior THEN 'skipped'
            ELSE 'appended' END AS status,
       n_rows
FROM g
"""

# The same result in SQL: the final targets of the task-keyed replay.
KEYED_APPEND_SQL = f"""
WITH k AS ({KEYED_WRITE_OUTCOMES_SQL})
SELECT w.target, r.task, r.order_id, r.customer, r.amount
FROM request_rows r
JOIN k ON r.request_id = k.request_id AND r.task = k.task
JOIN write_requests w ON r.request_id = w.request_id
WHERE k.status = 'appended'
"""

# The same result in SQL: the final targets after the versioned replay.
VERSIONED_APPEND_SQL = f"""
WITH o AS ({WRITE_OUTCOMES_SQL})
SELECT o.target, r.order_id, r.customer, r.amount
FROM request_rows r JOIN o ON r.request_id = o.request_id
WHERE o.status = 'appended'
"""


class CallLog:
    """Decisions of replaying ``requests`` (request_id, target, app_id,
    txn_version) with their ``rows`` (request_id, task, order_id, customer,
    amount). ``mode`` is 'versioned' (the idempotent-write rule), 'plain'
    (identities ignored) or 'keyed' (one identity per task in each call)."""

    def __init__(self, requests: DataFrame, rows: DataFrame, mode: str = "versioned"):
        self.requests = requests.select("request_id", "target", "app_id", "txn_version")
        self.rows = rows
        self.mode = mode

    @cached_property
    def calls(self) -> DataFrame:
        """One row per call: status, committed rows and table version after it."""
        counts = self.rows.groupBy("request_id").agg(F.count(F.lit(1)).alias("_n"))
        c = self.requests.join(counts, "request_id", "left").withColumn("_n", F.coalesce("_n", F.lit(0)).cast("long"))
        if self.mode == "plain":
            c = c.withColumn("status", F.when(F.col("_n") > 0, "appended").otherwise("empty"))
        else:
            versioned = F.col("app_id").isNotNull() & F.col("txn_version").isNotNull()
            rejected = F.col("app_id").isNull() != F.col("txn_version").isNull()
            eligible = versioned & (F.col("_n") > 0)
            c = running(c, ["target", "app_id"], "request_id", F.when(eligible, F.col("txn_version")), "_prior")
            c = c.withColumn(
                "status",
                F.when(rejected, "rejected")
                .when(versioned & F.col("_prior").isNotNull() & (F.col("txn_version") <= F.col("_prior")), "skipped")
                .when(F.col("_n") == 0, "empty")
                .otherwise("appended"),
            ).drop("_prior")
        appended = F.col("status") == "appended"
        c = running(c, ["target"], "request_id", F.when(appended, F.lit(1)), "_commits", how="sum", inclusive=True)
        c = c.select(
            "request_id",
            "target",
            "app_id",
            "txn_version",
            "status",
            F.col("_n").alias("n_request_rows"),
            F.when(appended, F.col("_n")).otherwise(0).cast("long").alias("n_rows"),
            (F.col("_commits") - 1).cast("long").alias("table_version"),
        )
        return persist(c, c.sparkSession, "call-decisions")

    @cached_property
    def committed_rows(self) -> DataFrame:
        """Rows of committed calls, with target and the version that added them."""
        done = self.calls.where(F.col("status") == "appended").select("request_id", "target", "table_version")
        return join_small(self.rows, done, ["request_id"]).select("target", *ROW_COLS, "table_version")

    def outcomes(self) -> DataFrame:
        return self.calls.select("request_id", "target", "status", "n_rows", "table_version")

    def marks(self) -> DataFrame:
        """Highest committed version per (target, app_id), with the committing call."""
        done = self.calls.where((F.col("status") == "appended") & F.col("app_id").isNotNull())
        return done.groupBy("target", "app_id").agg(
            F.max("txn_version").alias("max_version"),
            F.count(F.lit(1)).alias("n_commits"),
            F.max_by("request_id", "txn_version").alias("last_request_id"),
        )

    def skipped_new_data(self, final_rows: DataFrame) -> DataFrame:
        """Skipped calls with rows, and how many of their rows the target lacks."""
        skipped = self.calls.where((F.col("status") == "skipped") & (F.col("n_request_rows") > 0))
        held = final_rows.select("target", *ROW_COLS).distinct().withColumn("_held", F.lit(True))
        rows = self.rows.join(skipped.select("request_id", "target"), "request_id")
        cond = [rows["target"] == held["target"]] + [rows[c].eqNullSafe(held[c]) for c in ROW_COLS]
        flagged = rows.join(held, cond, "left").select(rows["request_id"], F.col("_held"))
        absent = flagged.groupBy("request_id").agg(F.count(F.when(F.col("_held").isNull(), 1)).alias("n_absent"))
        return skipped.join(absent, "request_id", "left").select(
            "request_id",
            "target",
            "app_id",
            "txn_version",
            F.col("n_request_rows").alias("n_rows"),
            F.coalesce("n_absent", F.lit(0)).cast("long").alias("n_absent"),
        )

    def materialize(self, spark: SparkSession, warehouse: str) -> TableGroup:
        """Write every target as a ledger table of one group under ``warehouse``."""
        group = TableGroup(spark, warehouse)
        done = self.calls.where(F.col("status") == "appended")
        data = self.committed_rows.select(
            *ROW_COLS, F.col("target").alias("table"), F.col("table_version").alias("commit_id")
        )
        versioned = F.lit(self.mode == "versioned")
        entries = done.select(
            F.col("target").alias("table"),
            F.when(versioned, F.col("app_id")).alias("app_id"),
            F.when(versioned, F.col("txn_version")).alias("txn_version"),
            "n_rows",
            F.col("table_version").alias("commit_id"),
        )
        group.commit_all(data, entries)
        return group


class KeyedCallLog:
    """Task-keyed replay: inside each versioned call, each task is its own
    identity ``<app_id>/<task>`` with the call's version; all committing tasks
    of a call go in one commit. Rows with a null task are rejected."""

    def __init__(self, requests: DataFrame, rows: DataFrame):
        self.requests = requests.where(F.col("app_id").isNotNull() & F.col("txn_version").isNotNull()).select(
            "request_id", "target", "app_id", "txn_version"
        )
        self.rows = rows

    @cached_property
    def parts(self) -> DataFrame:
        """One row per (call, task) part: identity, status, rows."""
        p = self.rows.groupBy("request_id", "task").agg(F.count(F.lit(1)).alias("n_rows"))
        p = p.join(self.requests, "request_id")
        p = p.withColumn("identity", F.concat(F.col("app_id"), F.lit("/"), F.col("task")))
        # Parts of one call share its version, so only strictly earlier calls
        # can raise the mark: order by call, and let a part see earlier calls.
        p = p.withColumn("_ord", F.col("request_id"))
        eligible = F.col("task").isNotNull()
        p = running(p, ["target", "identity"], "_ord", F.when(eligible, F.col("txn_version")), "_prior")
        p = p.withColumn(
            "status",
            F.when(F.col("task").isNull(), "rejected")
            .when(F.col("_prior").isNotNull() & (F.col("txn_version") <= F.col("_prior")), "skipped")
            .otherwise("appended"),
        ).drop("_prior", "_ord")
        return persist(p, p.sparkSession, "part-decisions")

    @cached_property
    def calls(self) -> DataFrame:
        """Per call with a committing part: its commit id on the target."""
        c = self.parts.where(F.col("status") == "appended").groupBy("request_id", "target").agg(
            F.sum("n_rows").alias("n_rows")
        )
        c = running(c, ["target"], "request_id", F.lit(1), "_commits", how="sum", inclusive=True)
        c = c.withColumn("table_version", (F.col("_commits") - 1).cast("long")).drop("_commits")
        return persist(c, c.sparkSession, "call-commits")

    def outcomes(self) -> DataFrame:
        return self.parts.select(
            "request_id",
            "task",
            F.when(F.col("task").isNotNull(), F.col("identity")).alias("app_id"),
            "status",
            "n_rows",
        )

    @cached_property
    def committed_rows(self) -> DataFrame:
        ok = self.parts.where(F.col("status") == "appended").select("request_id", "task")
        r = self.rows.join(ok, ["request_id", "task"])
        r = r.join(self.calls.select("request_id", "target", "table_version"), "request_id")
        return r.select("target", "task", *ROW_COLS, "table_version")

    def materialize(self, spark: SparkSession, warehouse: str) -> TableGroup:
        group = TableGroup(spark, warehouse)
        entries = self.parts.where(F.col("status") == "appended").join(
            self.calls.select("request_id", "table_version"), "request_id"
        )
        data = self.committed_rows.select(
            "task", *ROW_COLS, F.col("target").alias("table"), F.col("table_version").alias("commit_id")
        )
        group.commit_all(
            data,
            entries.select(
                F.col("target").alias("table"),
                F.col("identity").alias("app_id"),
                "txn_version",
                "n_rows",
                F.col("table_version").alias("commit_id"),
            ),
        )
        return group


