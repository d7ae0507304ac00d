"""Archive scans: a landing folder, or a log of every delivery made to one.

A landing folder holds one file per name; a file delivered again replaces the
old one. A delivery log keeps every delivery, with its bytes, as rows of the
binary-file schema, so the history of a folder can be replayed in one batch.
Both yield *deliveries*: ``path, archive, modificationTime, length, content``
plus a ``delivery_id`` that tells two deliveries of one path apart.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from replaysafe.schemas import BINARY_FILE_SCHEMA
from replaysafe.sources.files import list_files, matching, with_content
from replaysafe.storage import Scratch, filesystem, persist

ARCHIVE_GLOB = "*.zip"
NOTES_SCHEMA = "path string, archive string"

# The same result in SQL: the deliveries a *.zip landing scan yields.
ARCHIVE_SCAN_SQL = """
SELECT path, regexp_extract(path, '[^/]*$') AS archive, modificationTime, length
FROM landing_files
WHERE regexp_extract(path, '[^/]*$') LIKE '%.zip'
  AND left(regexp_extract(path, '[^/]*$'), 1) NOT IN ('_', '.')
  AND length > 0
"""


def base_name(path: Column) -> Column:
    """Text after the last '/' of a path; spaces and case are kept."""
    return F.substring_index(path, "/", -1)


def is_archive_name(path: Column, suffix: str = ".zip") -> Column:
    """The rule a landing scan applies: the base name ends in ``suffix`` with
    exactly that case and is not hidden (no leading '_' or '.')."""
    name = base_name(path)
    return name.endswith(suffix) & ~name.startswith("_") & ~name.startswith(".")


def archive_deliveries(listing: DataFrame, suffix: str = ".zip") -> DataFrame:
    """Keep the rows of a binary-file listing that a ``*.zip`` scan delivers.

    Decoys (``.ZIP``, ``.zip.tmp``, manifests, hidden and zero-length files)
    are dropped; content is not inspected, so a broken zip still appears. The
    filter is on listing columns only, so it reaches the Parquet scan.
    """
    return listing.where(is_archive_name(F.col("path"), suffix) & (F.col("length") > 0)).withColumn(
        "archive", base_name(F.col("path"))
    )


def read_landing(
    spark: SparkSession,
    folder: str,
    glob: str = ARCHIVE_GLOB,
    streaming: bool = False,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Scan a landing folder with the binary-file source and an explicit schema.

    Spark skips hidden files itself; zero-length files are dropped here, as a
    stream never delivers them. In a folder a path is unique, so the path and
    time identify the delivery.
    """
    reader = spark.readStream if streaming else spark.read
    reader = reader.format("binaryFile").schema(BINARY_FILE_SCHEMA).option("pathGlobFilter", glob)
    if streaming and max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    df = reader.load(folder)
    return archive_deliveries(df).withColumn(
        "delivery_id", F.xxhash64("path", "modificationTime")
    )


def list_landing(spark: SparkSession, folder: str) -> DataFrame:
    """The archives that lie in ``folder``: path, archive, modificationTime, length."""
    return archive_deliveries(list_files(spark, matching(spark, folder)))


def copy_landing(spark: SparkSession, folder: str) -> DataFrame:
    """The deliveries of :func:`read_landing`, from a copy of the folder in few files:
    each archive is opened once, and none changes between two readings."""
    copied = with_content(list_landing(spark, folder))
    return persist(copied.withColumn("delivery_id", F.xxhash64("path", "modificationTime")), spark, "landing-copy")


def note_arrivals(spark: SparkSession, folder: str, notes: str, max_files: int | None = None) -> None:
    """Add the archives of ``folder`` that ``notes`` does not list yet to that Parquet
    folder (path, archive), oldest first in files of ``max_files`` if that is given.

    A stream over the notes delivers each archive once, as one over the folder does, but
    it keeps track of a few files of notes instead of every archive. If writing them
    stops half-way, the next call adds the rest.
    """
    fs, inner = filesystem(notes)
    fs.create_dir(inner, recursive=True)
    known = spark.read.schema(NOTES_SCHEMA).parquet(notes).select("path")
    new = list_landing(spark, folder).join(known, "path", "left_anti")
    with Scratch(spark) as scratch:
        new = scratch.persist(new.select("path", "archive", "modificationTime"), "arrivals")
        if new.isEmpty():
            return
        if max_files:
            new = new.coalesce(1).sortWithinPartitions("modificationTime", "path")
        new.select("path", "archive").write.mode("append").option("maxRecordsPerFile", max_files or 0).parquet(notes)


def read_delivery_log(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet log of deliveries (rows of the binary-file schema).

    One path may occur many times. Each row gets a ``delivery_id`` from its
    position in the log's files, which is stable across task retries, so that
    identical repeated deliveries stay distinct.
    """
    df = spark.read.schema(BINARY_FILE_SCHEMA).parquet(path)
    return df.withColumn(
        "delivery_id", F.xxhash64(F.col("_metadata.file_path"), F.col("_metadata.row_index"))
    )
