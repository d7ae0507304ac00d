"""One stream over a landing folder that fills drop by drop.

Files that land together are a drop. After each drop the ingest runs once on the same
checkpoint: it repeats a failed micro-batch with what its files hold now, and takes the
new archives once that went through.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from replaysafe.sinks.archives import write_files
from replaysafe.streaming.ingest import ArchiveIngest


def land(drops: DataFrame, time, folder: str) -> None:
    """Put the files of one drop into ``folder``. Of files with the same name the one
    with the highest ``file_id`` stays; a file from an earlier drop is replaced."""
    cores = drops.sparkSession.sparkContext.defaultParallelism  # a drop is few bytes for Spark, but many files
    drop = drops.where(F.col("dropped_at") == F.lit(time)).repartition(cores, "file_name")
    files = drop.groupBy("file_name").agg(F.max_by("content", "file_id").alias("content"))
    write_files(files.withColumnRenamed("file_name", "name"), folder).count()


def ingest_drops(
    ingest: ArchiveIngest, drops: DataFrame, folder: str, checkpoint: str, after_run: Callable[[int], None] | None = None
) -> int:
    """Land each drop of ``drops`` (file_id, dropped_at, file_name, content) in time
    order and run ``ingest`` after it. Failed runs are reported by the ingest's
    outcomes. ``after_run`` is called with the number of each run that ended, failed or
    not. Returns the number of runs, which are numbered from 1."""
    times = [r[0] for r in drops.select("dropped_at").distinct().orderBy("dropped_at").collect()]  # one a day at most
    for run_no, time in enumerate(times, 1):
        land(drops, time, folder)
        ingest.run(folder, checkpoint, run_no=run_no)
        if after_run:
            after_run(run_no)
    return len(times)
