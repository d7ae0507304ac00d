"""Rows that the version rule dropped although their target lacks them.

A call whose version is not new is skipped, even when it carries new data. The recovery
appends those rows to their targets, under a transaction identity of its own: once done
it is skipped when it is sent again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from replaysafe.operators.audits import replicate
from replaysafe.operators.joins import join_small
from replaysafe.plans.calls import ROW_COLS, VERSIONED_APPEND_SQL, WRITE_OUTCOMES_SQL, CallLog
from replaysafe.sinks.ledger import TableGroup
from replaysafe.storage import Scratch

RECOVERY = "recover-skipped-rows"

# The same result in SQL: the targets of the versioned replay and the lost rows, each as
# often as in the skipped call that holds it most often.
RECOVERED_TARGETS_SQL = f"""
WITH outcome AS ({WRITE_OUTCOMES_SQL}), held AS ({VERSIONED_APPEND_SQL}),
sent AS (
  SELECT o.target, r.request_id, r.order_id, r.customer, r.amount, count(*) AS n
  FROM request_rows r JOIN outcome o ON r.request_id = o.request_id WHERE o.status = 'skipped' GROUP BY ALL
), most AS (SELECT target, order_id, customer, amount, max(n) AS n FROM sent GROUP BY ALL)
SELECT target, order_id, customer, amount FROM held
UNION ALL
SELECT target, order_id, customer, amount FROM (
  SELECT m.*, unnest(range(n)) AS k FROM most m WHERE NOT EXISTS (
    SELECT 1 FROM held h WHERE h.target = m.target AND h.order_id IS NOT DISTINCT FROM m.order_id
      AND h.customer IS NOT DISTINCT FROM m.customer AND h.amount IS NOT DISTINCT FROM m.amount))
"""


def lost_rows(log: CallLog, held: DataFrame) -> DataFrame:
    """Distinct rows of skipped calls that occur nowhere in ``held`` (target and row), and
    in ``times`` how often the skipped call with most of them has each. Skipped calls can
    be retries of each other, so their rows are not added up. Rows meet by grouping, in
    which nulls, NaN and both zeros are equal and a hot row is combined before the shuffle."""
    skipped = log.calls.where("status = 'skipped'").select("request_id", "target")
    sent = join_small(log.rows, skipped, ["request_id"]).groupBy("target", *ROW_COLS, "request_id").agg(F.count(F.lit(1)).alias("_n"))
    both = sent.drop("request_id").unionByName(held.select("target", *ROW_COLS, F.lit(None).cast("long").alias("_n")))
    rows = both.groupBy("target", *ROW_COLS).agg(F.max("_n").alias("times"), F.count(F.when(F.col("_n").isNull(), 1)).alias("_held"))
    return rows.where("_held = 0").drop("_held")


def recover(log: CallLog, group: TableGroup, held: DataFrame) -> None:
    """Append the lost rows to the tables of ``group``, one commit a table. The version is
    the last call of ``log``, so a longer log can be recovered again. If it stops between
    two tables, another call does the rest."""
    with Scratch(group.spark) as scratch:
        lost = scratch.persist(lost_rows(log, held), "lost-rows")
        version = log.requests.agg(F.max("request_id")).first()[0]
        for (target,) in lost.select("target").distinct().orderBy("target").collect():  # one for each table
            rows = replicate(lost.where(F.col("target") == F.lit(target)), "times").select(*ROW_COLS)
            group.table(target).append(rows, RECOVERY, version)
