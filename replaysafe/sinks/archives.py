"""Writing files and zip archives from executors.

Each output file is written by one task under a hidden temporary name in the
target folder (a leading '.' and a random suffix, which neither a ``*.zip``
scan nor Spark's file sources pick up) and then renamed over its final name,
so no reader ever sees half a file and a retried task simply writes it again.
Files go through pyarrow's filesystem layer, so the folder may be local or on
any filesystem pyarrow can reach from the executors.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from replaysafe import storage
from replaysafe.storage import filesystem

# Tasks get these modules' functions by value, so executors need no install.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
cloudpickle.register_pickle_by_value(storage)

# The same result in SQL: the members an export of the orders table writes.
ARCHIVE_EXPORT_SQL = """
SELECT split_part(source, '/', 1) AS archive, substr(source, strpos(source, '/') + 1) AS member,
       count(*) AS n_records
FROM ingested_orders
WHERE strpos(source, '/') > 1 AND split_part(source, '/', 1) NOT IN ('.', '..') AND substr(source, strpos(source, '/') + 1) <> ''
  AND NOT ends_with(substr(source, strpos(source, '/') + 1), '/')
GROUP BY ALL
"""

# The same result in SQL: the rows an export and exactly-once ingest bring back.
EXPORT_ROUNDTRIP_SQL = """
SELECT order_id, customer, amount, source FROM ingested_orders
WHERE strpos(source, '/') > 0
  AND ends_with(split_part(source, '/', 1), '.zip')
  AND left(split_part(source, '/', 1), 1) NOT IN ('_', '.')
  AND substr(source, strpos(source, '/') + 1) <> ''
  AND NOT ends_with(substr(source, strpos(source, '/') + 1), '/')
"""

#: Records packed at once.
PACKED_ROWS = 1000

WRITTEN_FILES = T.StructType([T.StructField("name", T.StringType()), T.StructField("n_bytes", T.LongType())])
WRITTEN_MEMBERS = T.StructType(
    [
        T.StructField("archive", T.StringType()),
        T.StructField("member", T.StringType()),
        T.StructField("n_records", T.LongType()),
    ]
)


def _publish(fs, folder: str, name: str, write) -> None:
    """Write through ``write(stream)`` to a hidden temp file, then rename. Folders
    in ``name`` are made."""
    import uuid

    inner, _, name = name.rpartition("/")
    if inner:
        folder = f"{folder}/{inner}"
        fs.create_dir(folder, recursive=True)
    tmp = f"{folder}/.{name}.{uuid.uuid4().hex}.tmp"
    with fs.open_output_stream(tmp) as out:
        write(out)
    fs.move(tmp, f"{folder}/{name}")


def write_files(files: DataFrame, folder: str) -> DataFrame:
    """Write each row's ``content`` to ``folder/<name>``, replacing a file of
    that name. Returns one row per file written (name, n_bytes)."""
    fs_root = folder

    def run(batches: Iterator):
        import pyarrow as pa

        fs, base = filesystem(fs_root)
        fs.create_dir(base, recursive=True)
        for batch in batches:
            names, sizes = [], []
            for name, blob in zip(batch.column("name").to_pylist(), batch.column("content").to_pylist()):
                blob = blob or b""
                _publish(fs, base, name, lambda out, b=blob: out.write(b))
                names.append(name)
                sizes.append(len(blob))
            yield pa.RecordBatch.from_arrays([pa.array(names, pa.string()), pa.array(sizes, pa.int64())],
                                             names=["name", "n_bytes"])

    return files.select("name", "content").mapInArrow(run, WRITTEN_FILES)


def record_json() -> F.Column:
    """A record as one JSON object with keys order_id, customer and amount:
    nulls as null, NaN and infinities bare, and every amount written with a
    fraction or exponent, so that strict decoding reads it back as a double."""
    head = F.to_json(F.struct("order_id", "customer"), {"ignoreNullFields": "false"})
    a = F.col("amount")
    amount = (
        F.when(a.isNull(), F.lit("null"))
        .when(F.isnan(a), F.lit("NaN"))
        .when(a == F.lit(float("inf")), F.lit("Infinity"))
        .when(a == F.lit(float("-inf")), F.lit("-Infinity"))
        .otherwise(a.cast("string"))
    )
    opening = F.regexp_replace(head, "}$", "")
    return F.concat(opening, F.lit(', "amount": '), amount, F.lit("}"))


def write_archives(members: DataFrame, folder: str, partitions: int | None = None) -> DataFrame:
    """Write zip archives from executors: one archive per ``archive`` value.

    ``members`` has ``archive, member`` and ``json`` (one record as a JSON
    object per row; a member becomes one JSON array of its rows), ``payload``
    (the member's bytes, written unchanged), or both, one of them set per
    member. Rows are clustered by archive and sorted by member, and each task
    streams its archives into the zip writer, so a member is never built as
    one value in memory. Returns one row per member written: archive, member,
    n_records (rows written into it).
    """
    has_json = "json" in members.columns
    has_payload = "payload" in members.columns
    cols = ["archive", "member",
            F.col("json") if has_json else F.lit(None).cast("string").alias("json"),
            F.col("payload") if has_payload else F.lit(None).cast("binary").alias("payload")]
    n = partitions or members.sparkSession.sparkContext.defaultParallelism
    rows = members.select(*cols).repartition(n, "archive").sortWithinPartitions("archive", "member")
    fs_root = folder

    def run(batches: Iterator):
        import uuid
        import zipfile

        import pyarrow as pa

        fs, base = filesystem(fs_root)
        fs.create_dir(base, recursive=True)
        out = {"archive": [], "member": [], "n_records": []}
        state = {"archive": None, "member": None, "zip": None, "entry": None, "raw": False, "count": 0,
                 "stream": None, "tmp": None}
        waiting: list[str] = []  # text of a member that is not packed yet

        def pack():
            state["entry"].write("".join(waiting).encode("utf-8"))
            waiting.clear()

        def close_member():
            if state["entry"] is not None:
                if not state["raw"]:
                    waiting.append("]")
                    pack()
                state["entry"].close()
                out["archive"].append(state["archive"])
                out["member"].append(state["member"])
                out["n_records"].append(state["count"])
                state["entry"] = None

        def close_archive():
            close_member()
            if state["zip"] is not None:
                state["zip"].close()
                state["stream"].close()
                fs.move(state["tmp"], f"{base}/{state['archive']}")
                state["zip"] = None

        def flush():
            batch = pa.RecordBatch.from_arrays(
                [pa.array(out["archive"], pa.string()), pa.array(out["member"], pa.string()),
                 pa.array(out["n_records"], pa.int64())],
                names=["archive", "member", "n_records"],
            )
            for v in out.values():
                v.clear()
            return batch

        for batch in batches:
            columns = [batch.column(c).to_pylist() for c in ("archive", "member", "json", "payload")]
            for archive, member, text, payload in zip(*columns):
                if archive != state["archive"]:
                    close_archive()
                    state["tmp"] = f"{base}/.{archive}.{uuid.uuid4().hex}.tmp"
                    state["stream"] = fs.open_output_stream(state["tmp"])
                    state["zip"] = zipfile.ZipFile(state["stream"], "w", compression=zipfile.ZIP_DEFLATED)
                    state["archive"] = archive
                    state["member"] = None
                if member != state["member"] or state["entry"] is None:
                    close_member()
                    state["member"] = member
                    state["entry"] = state["zip"].open(member, "w", force_zip64=True)
                    state["count"] = 0
                    state["raw"] = payload is not None
                    if not state["raw"]:
                        waiting.append("[")
                if state["raw"]:
                    state["entry"].write(payload or b"")
                else:
                    waiting.append(f", {text}" if state["count"] else text)
                    if len(waiting) >= PACKED_ROWS:
                        pack()
                state["count"] += 1
            if len(out["archive"]) > 1000:
                yield flush()
        close_archive()
        if out["archive"]:
            yield flush()

    return rows.mapInArrow(run, WRITTEN_MEMBERS)


def export_orders(orders: DataFrame, folder: str) -> DataFrame:
    """Export an orders table as archives: ``source`` splits at its first '/'
    into archive and member. Sources without '/' are not exported, nor those
    whose member part is empty or ends in '/', which a zip can only hold as
    a directory entry."""
    src = F.col("source")
    cut = F.instr(src, "/")
    member = F.expr("substring(source, instr(source, '/') + 1)")
    # Names that no file can have are left out too.
    named = (cut > 1) & ~F.substring_index(src, "/", 1).isin(".", "..")
    members = orders.where(named & (member != "") & ~member.endswith("/")).select(
        F.substring(src, F.lit(1), cut - 1).alias("archive"),
        F.expr("substring(source, instr(source, '/') + 1)").alias("member"),
        record_json().alias("json"),
    )
    return write_archives(members, folder)
