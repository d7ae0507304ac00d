"""Folders of very many files, listed and read by tasks.

Spark's own file sources list every file for the driver and plan its reading there. A
landing folder or a set of transaction logs can hold millions of small files, so here
the driver knows only folders: tasks list them, and tasks read the files.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from replaysafe import storage
from replaysafe.schemas import BINARY_FILE_SCHEMA
from replaysafe.storage import filesystem

#: Rows of a listing, and bytes of content, that are sent on at once.
FLUSH_ROWS, FLUSH_BYTES = 20_000, 16 << 20
LISTING_SCHEMA = T.StructType(BINARY_FILE_SCHEMA.fields[:3])

# Tasks get these modules' functions by value, so executors need no install.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
cloudpickle.register_pickle_by_value(storage)


class _Places:
    """Finds the filesystem of a path; connects once to each."""

    def __init__(self):
        self.known = {}

    def find(self, path: str):
        scheme, sep, rest = path.partition("://")
        if not sep or scheme == "file":
            return filesystem(path)
        root = f"{scheme}://{rest.partition('/')[0]}"
        if root not in self.known:
            self.known[root] = filesystem(root)
        fs, base = self.known[root]
        return fs, base.rstrip("/") + path[len(root) :]


def matching(spark: SparkSession, pattern: str) -> list[str]:
    """The full paths that ``pattern`` stands for; an error if there are none."""
    path = spark._jvm.org.apache.hadoop.fs.Path(pattern)
    found = path.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(path)
    if not found:
        raise FileNotFoundError(pattern)
    return [f.getPath().toString() for f in found]


def list_files(spark: SparkSession, folders: list[str]) -> DataFrame:
    """The files directly in ``folders`` (full paths): path, modificationTime, length."""
    import pyarrow as pa

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyarrow import fs as pafs

        places = _Places()
        for batch in batches:
            for folder in batch.column(0).to_pylist():
                fs, inner = places.find(folder)
                found = fs.get_file_info(pafs.FileSelector(inner))
                for i in range(0, len(found), FLUSH_ROWS):
                    files = [f for f in found[i : i + FLUSH_ROWS] if f.type == pafs.FileType.File]
                    times = [(f.mtime_ns or 0) // 1_000_000 * 1000 for f in files]
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array([f"{folder}/{f.base_name}" for f in files], pa.string()),
                            pa.array(times, pa.timestamp("us", "UTC")),
                            pa.array([f.size for f in files], pa.int64()),
                        ],
                        names=LISTING_SCHEMA.names,
                    )

    given = spark.createDataFrame(pa.table({"folder": pa.array(folders, pa.string())}))
    tasks = max(1, min(len(folders), spark.sparkContext.defaultParallelism))
    return given.repartition(tasks, "folder").mapInArrow(run, LISTING_SCHEMA)


def add_contents(batches: Iterator) -> Iterator:
    """Add ``content``, what each file (``path``) holds now, to Arrow batches. Files that
    are gone or empty are left out."""
    import pyarrow as pa

    places = _Places()
    for batch in batches:
        held: list[pa.Buffer] = []
        at: list[int] = []
        size = 0
        for k, path in enumerate(batch.column("path").to_pylist()):
            fs, inner = places.find(path)
            try:
                with fs.open_input_file(inner) as f:
                    data = f.read_buffer()
            except FileNotFoundError:
                continue
            if data.size:
                held.append(data)
                at.append(k)
                size += data.size
            if size >= FLUSH_BYTES:
                yield _filled(batch, at, held)
                held, at, size = [], [], 0
        if held:
            yield _filled(batch, at, held)


def dealt(files: DataFrame) -> DataFrame:
    """The files (``path``) spread over all cores, as each is opened by a task."""
    return files.repartition(files.sparkSession.sparkContext.defaultParallelism, "path")


def with_content(files: DataFrame) -> DataFrame:
    """Add ``content``, what each file (``path``) holds now. Files that are gone or
    empty are left out."""
    return dealt(files).mapInArrow(add_contents, T.StructType([*files.schema.fields, BINARY_FILE_SCHEMA["content"]]))


def _filled(batch, at: list[int], held: list):
    import pyarrow as pa

    if len(held) == 1:  # maybe a very large file, which is not copied
        ends = pa.array([0, held[0].size], pa.int32()).buffers()[1]
        content = pa.Array.from_buffers(pa.binary(), 1, [None, ends, held[0]])
    else:
        content = pa.array([memoryview(b).tobytes() for b in held], pa.binary())
    return pa.RecordBatch.from_arrays([*batch.take(pa.array(at, pa.int64())).columns, content], names=[*batch.schema.names, "content"])
