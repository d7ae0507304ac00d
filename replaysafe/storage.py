"""Where jobs keep their tables and checkpoints, and file access from tasks."""

from __future__ import annotations

import uuid
from contextvars import ContextVar

from pyspark.sql import SparkSession

#: Where :func:`persist` notes its folders while a nested :class:`Scratch` is open.
_NOTED: ContextVar[list | None] = ContextVar("noted", default=None)


def shared_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Executors and the driver must all see it, so it is the only place a job
    puts working tables. Raises when the session names none.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise ValueError("set spark.checkpoint.dir to a folder that every executor can reach")
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the shared root for one job run."""
    return f"{shared_root(spark)}/replaysafe/{name}-{uuid.uuid4().hex[:12]}"


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so that pyarrow treats the path as local."""
    if path.startswith("file://"):
        return path[len("file://"):] or "/"
    if path.startswith("file:"):
        return path[len("file:"):]
    return path


def filesystem(path: str):
    """A pyarrow filesystem and in-filesystem path for a folder URI or path."""
    from pyarrow import fs

    scheme, sep, rest = path.partition("://")
    if sep and scheme in ("s3a", "s3n"):  # Hadoop's names for what pyarrow calls s3
        path = f"s3://{rest}"
    if "://" in path and not path.startswith("file:"):
        return fs.FileSystem.from_uri(path)
    return fs.LocalFileSystem(), local_path(path)


def persist(df, spark: SparkSession, name: str, made: list | None = None):
    """Write ``df`` as a Parquet table under the shared root and read it back.

    Used for small, reused intermediate results (one row per call or per
    delivery): later plans read the table instead of recomputing the lineage,
    and a lost executor costs a re-read, not a recomputation. The folder is
    appended to ``made`` when given, so that its maker can remove it.
    """
    path = new_work_dir(spark, name)
    df.write.mode("overwrite").parquet(path)
    made = _NOTED.get() if made is None else made
    if made is not None:
        made.append(path)
    return spark.read.schema(df.schema).parquet(path)


class Scratch:
    """Folders a step makes for itself and removes when it ends.

    Only folders created through this object are removed, never a path that
    came from an argument, a setting or the data. A ``nested`` one also removes what
    functions called inside it store by :func:`persist`, so no result of theirs may be
    read later, unless it was stored with a list of its own.
    """

    def __init__(self, spark: SparkSession, nested: bool = False):
        self.spark = spark
        self.nested = nested
        self.made: list[str] = []

    def persist(self, df, name: str):
        return persist(df, self.spark, name, self.made)

    def __enter__(self):
        self._before = _NOTED.set(self.made) if self.nested else None
        return self

    def __exit__(self, *exc):
        if self._before:
            _NOTED.reset(self._before)
        for path in self.made:
            folder = self.spark._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(folder, True)
        self.made.clear()
        return False
