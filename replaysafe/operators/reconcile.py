"""Comparison of a loaded table with the archives that now lie in its landing folder."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from replaysafe.functions.columns import source_of
from replaysafe.operators.archives import explode_archives
from replaysafe.operators.audits import ROW
from replaysafe.operators.decode import read_records
from replaysafe.storage import persist


def reconcile(table: DataFrame, archives: DataFrame) -> DataFrame:
    """One row per source of ``table`` (order fields and source) or ``archives`` (archive
    and content): source, status, table_rows, file_rows. The status is the first that holds:

    - ``unreadable``: a bad member, or an archive that does not open, named as source;
    - ``gone``: only the table has the source;
    - ``equal``: both hold the same records, repeats included, also none at all;
    - ``missing``: the table has no row of it;
    - ``changed``.

    Both sides are counted per distinct row in one grouping, so no records are joined.
    """
    entries = explode_archives(archives, ("archive",)).where(F.col("error").isNotNull() | F.col("is_last"))
    source = F.coalesce(source_of(F.col("archive"), F.col("member")), F.col("archive"))
    members = persist(entries.select("archive", "member", source.alias("source"), "good", "n_records"), archives.sparkSession, "landed-members")
    records = read_records(archives, members.where("good and n_records > 0"), ["archive"], ["source"])
    sides = [df.select("source", *ROW, F.lit(t).alias("t"), F.lit(1 - t).alias("f")) for df, t in ((table, 1), (records, 0))]
    rows = sides[0].unionByName(sides[1]).groupBy("source", *ROW).agg(F.sum("t").alias("t"), F.sum("f").alias("f"))
    counts = rows.groupBy("source").agg(
        F.sum("t").alias("table_rows"), F.sum("f").alias("file_rows"), F.bool_and(F.col("t") == F.col("f")).alias("same")
    )
    status = (
        F.when(~F.col("good"), "unreadable").when(F.col("good").isNull(), "gone").when(F.coalesce("same", F.lit(True)), "equal")
        .when(F.col("table_rows") == 0, "missing").otherwise("changed")
    )
    found = counts.join(members.select("source", "good"), "source", "full_outer")
    return found.select("source", status.alias("status"), *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("table_rows", "file_rows")])
