"""A duplicate audit that keeps up with a growing table.

The audit stores how often each distinct row occurs, as counts under a 128-bit hash of
the row. After new commits it reads their rows and the counts stored so far, and adds
the counts of the new rows only. Earlier rows are never read again, and no row text is
stored. The state is a ledger table: an audit that is repeated after a crash is skipped
or done anew, but never counted twice.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from replaysafe.functions.columns import canonical_double, row_hash
from replaysafe.operators.joins import join_small
from replaysafe.sinks.ledger import LedgerTable
from replaysafe.storage import Scratch

_AUDIT, _KEY = "duplicate-watch", ["hash_a", "hash_b"]
#: ``n`` rows came with this audit, after ``held`` equal ones.
_COUNTS = T.StructType([T.StructField(c, T.LongType()) for c in (*_KEY, "n", "held")])


class DuplicateWatch:
    """Counts repeated rows of ``table``; keeps its state at ``path``. Rows are equal
    when ``cols`` (all columns by default) are: nulls equal nulls, NaN equals NaN."""

    def __init__(self, table: LedgerTable, path: str, cols: Sequence[str] | None = None):
        self.table = table
        self.cols = cols
        self.state = LedgerTable(table.spark, path)

    def audited_version(self) -> int:
        """The table version up to which rows are counted, -1 before the first audit."""
        last = self.state.ledger().agg(F.max("txn_version")).first()[0]
        return -1 if last is None else last

    def update(self) -> int:
        """Count the rows committed since the last audit; the version that is audited now.
        If a commit replaced the table's rows, counting starts anew from its present rows."""
        done, commits = self.audited_version(), self.table.ledger()
        replacing = F.max(F.when(F.col("replaces"), F.col("commit_id")))
        latest, since = commits.agg(F.coalesce(F.max("commit_id"), F.lit(-1)), F.coalesce(replacing, F.lit(-1))).first()
        if latest <= done:
            return done
        replaced = since > done
        rows = self.table.read() if replaced else self.table.rows_of(commits.where(F.col("commit_id") > done)).drop("table_version")
        with Scratch(self.table.spark) as scratch:
            added = scratch.persist(self._counted(rows), "new-row-counts")
            if replaced:
                self.state.replace(added.withColumn("held", F.lit(0).cast("long")), _AUDIT, latest)
                return latest
            known = join_small(self.state.read(default_schema=_COUNTS), added.select(*_KEY), _KEY, "left_semi")
            known = known.groupBy(*_KEY).agg(F.sum("n").alias("held"))
            counts = added.join(known, _KEY, "left").select(*_KEY, "n", F.coalesce("held", F.lit(0)).cast("long").alias("held"))
            self.state.append(counts, _AUDIT, latest)
        return latest

    def _counted(self, rows: DataFrame) -> DataFrame:
        real = (T.DoubleType, T.FloatType)
        fields = [rows.schema[c] for c in self.cols or rows.columns]
        values = [canonical_double(F.col(f"`{f.name}`")) if isinstance(f.dataType, real) else F.col(f"`{f.name}`") for f in fields]
        keys = [row_hash(*values, seed=name).alias(name) for name in _KEY]
        return rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))

    def history(self) -> DataFrame:
        """What each audit found in the whole table: table_version, n_rows, n_groups
        (distinct rows that occur more than once) and n_extra (rows beyond the first of
        each). Starts at the last commit that replaced the table's rows."""
        held, now = F.col("held"), F.col("held") + F.col("n")
        found = self.state.read(with_version=True, default_schema=_COUNTS).groupBy(F.col("table_version").alias("commit_id")).agg(
            F.sum("n").alias("n_rows"),
            F.count(F.when((held <= 1) & (now > 1), 1)).alias("n_groups"),
            F.sum(now - 1 - F.greatest(held - 1, F.lit(0))).alias("n_extra"),
        )
        audits = self.state.ledger().select("commit_id", F.col("txn_version").alias("table_version"))
        so_far = Window.orderBy("table_version").rowsBetween(Window.unboundedPreceding, Window.currentRow)  # a row an audit
        sums = [F.sum(c).over(so_far).cast("long").alias(c) for c in ("n_rows", "n_groups", "n_extra")]
        return found.join(audits, "commit_id").select("table_version", *sums)
