"""Web archives (WARC 1.1) with a reader that splits compressed files.

Every record is a gzip member of its own. A reading task gets a range of bytes,
looks for gzip's magic number from the range's start, and takes a place for a
member once it decompresses to a WARC header. It owns the records that start in
its range and reads past the end to finish the last, so each record is read once
whatever the ranges are. Of pages with equal payloads one is stored in full; the
others are ``revisit`` records that name it.
"""

from __future__ import annotations

import base64
import datetime
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from replaysafe.llm.arrow import slices
from replaysafe.operators.joins import join_small
from replaysafe.storage import filesystem, persist

GZIP_MAGIC = b"\x1f\x8b\x08"
VERSION = b"WARC/1."
GZIP_BITS = 31
SPLIT_BYTES = 16 << 20
BLOCK_BYTES = 1 << 20
STEP_BYTES = 16 << 10
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD_ID = "urn:x-page:"


def _record(kind: str, page_id: int | None, url: str | None, date: str, digest: str, payload: bytes, original: int | None) -> bytes:
    """One compressed record. A revisit keeps the HTTP header, so it still tells the payload's length."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + payload if kind == "response" else http
    name = "" if page_id is None else page_id
    fields = [
        ("WARC-Type", kind), ("WARC-Record-ID", f"<{RECORD_ID}{name}>"), ("WARC-Date", date),
        ("WARC-Target-URI", " ".join((url or "").split())),
        ("WARC-Payload-Digest", "sha1:" + base64.b32encode(bytes.fromhex(digest)).decode()),
        ("Content-Type", "application/http; msgtype=response"), ("Content-Length", str(len(block))),
    ]
    if kind == "revisit":
        fields += [("WARC-Profile", REVISIT_PROFILE), ("WARC-Refers-To", f"<{RECORD_ID}{original}>")]
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields) + "\r\n"
    for strategy in (zlib.Z_DEFAULT_STRATEGY, zlib.Z_FIXED):
        pack = zlib.compressobj(6, zlib.DEFLATED, GZIP_BITS, strategy=strategy)
        record = pack.compress(head.encode() + block + b"\r\n\r\n") + pack.flush()
        # A payload that is compressed itself may be stored as it is. If it holds an archive, a
        # reader that starts inside would find its records; fixed codes leave no byte in place.
        if record.find(GZIP_MAGIC, 1) < 0:
            break
    return record


def write_archives(pages: DataFrame, folder: str, revisit_bytes: int = 1000) -> DataFrame:
    """Write a record for each row of ``pages`` (page_id, url, html) under ``folder``.

    Payloads are the html in UTF-8; null is empty. Of equal payloads of at least
    ``revisit_bytes`` bytes, that of the largest page_id is a ``response`` and
    the others revisit it. Rows that share this page_id are all responses, and
    so are all rows where no page_id is known. Returns the files: file, n_records.
    """
    date = datetime.datetime.now(datetime.UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = filesystem(folder)
        name = f"pages-{TaskContext.get().partitionId():06d}.warc.gz"
        unfinished, count, sink = f"{root}/_{name}.{uuid.uuid4().hex}", 0, None
        for batch in slices(batches, "payload"):
            if sink is None:
                fs.create_dir(root, recursive=True)
                sink = fs.open_output_stream(unfinished, compression=None)
            for r in zip(*(batch.column(c).to_pylist() for c in ("page_id", "url", "digest", "payload", "original"))):
                page_id, url, digest, payload, original = r
                kind = "response" if original is None or original == page_id else "revisit"
                sink.write(_record(kind, page_id, url, date, digest, payload, original))
                count += 1
        if sink:
            sink.close()
            fs.move(unfinished, f"{root}/{name}")
            yield pa.RecordBatch.from_pydict({"file": [name], "n_records": [count]})

    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    rows = pages.select(F.col("page_id").cast("long"), "url", payload.alias("payload")).withColumn("digest", F.sha1("payload"))
    large = rows.where(F.length("payload") >= revisit_bytes)
    originals = large.groupBy("digest").agg(F.max("page_id").alias("original"), F.count("*").alias("_n"))
    originals = persist(originals.where(F.col("_n") > 1).drop("_n"), pages.sparkSession, "repeated-payloads")
    placed = join_small(rows, originals, ["digest"], "left")
    return persist(placed.mapInArrow(write, "file string, n_records long"), pages.sparkSession, "archives")


def members(source, start: int, end: int) -> Iterator[tuple[int, bytes]]:
    """Offset and content of the records that start in [start, end)."""
    data, base, at = b"", start, start

    def load() -> bool:
        nonlocal data, base
        data, base = data[at - base :], at
        source.seek(base + len(data))
        new = source.read(BLOCK_BYTES)
        data += new
        return bool(new)

    while at < end:
        found = data.find(GZIP_MAGIC, at - base)
        if found < 0:
            at = max(at, base + len(data) - len(GZIP_MAGIC) + 1)
            if not load():
                return
            continue
        at = base + found
        if at >= end:
            return
        unpack, out, fed, valid = zlib.decompressobj(GZIP_BITS), [], at, None
        while not unpack.eof and valid is not False:
            step = data[fed - base : fed - base + STEP_BYTES]
            if not step:
                before = fed - at
                if not load():
                    break
                fed = at + before
                continue
            fed += len(step)
            try:
                out.append(unpack.decompress(step))
            except zlib.error:
                valid = False
            if valid is None and (sum(map(len, out)) >= len(VERSION) or unpack.eof):
                valid = b"".join(out[:8]).startswith(VERSION)
        if valid and unpack.eof:
            yield at, b"".join(out)
            at = fed - len(unpack.unused_data)
        else:
            at += 1


def parse(record: bytes) -> tuple[dict[str, str], bytes]:
    """A record's fields, names in lower case, and its block."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = _fields(head)
    return fields, rest[: int(fields.get("content-length", 0))]


def _fields(head: bytes) -> dict[str, str]:
    lines = (x.partition(":") for x in head.decode("utf-8", "replace").split("\r\n")[1:])
    return {k.strip().lower(): v.strip() for k, _, v in lines}


_SCHEMA = (
    "file string, offset long, record_type string, record_id string, target_uri string, refers_to string, "
    "payload_bytes long, payload_digest string, payload binary"
)


def read_archives(spark: SparkSession, folder: str, split_bytes: int = SPLIT_BYTES) -> DataFrame:
    """All response and revisit records of the ``*.warc.gz`` files in ``folder``.

    Columns: file, offset, record_type, record_id, target_uri, refers_to (null
    for responses), payload_bytes, payload_digest (SHA-1, lower-case hex) and
    payload (null for revisits, whose other payload columns tell of the full
    payload). Other record types are passed over; a member that cannot be
    decompressed is skipped. In files of other writers a record that stores a whole
    archive uncompressed can have its inner records read too.
    """
    listed = spark.read.format("binaryFile").option("pathGlobFilter", "*.warc.gz").load(folder).select("path", "length")
    starts = F.explode(F.sequence(F.lit(0).cast("long"), F.col("length") - 1, F.lit(split_bytes).cast("long")))
    ranges = persist(listed.where("length > 0").select("path", starts.alias("start")), spark, "archive-ranges")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start in zip(batch.column("path").to_pylist(), batch.column("start").to_pylist()):
                fs, inner = filesystem(path)
                with fs.open_input_file(inner) as source:
                    yield from _rows(path, members(source, start, start + split_bytes))

    return ranges.repartition(max(1, ranges.count())).mapInArrow(read, _SCHEMA)


def _rows(path: str, found: Iterator[tuple[int, bytes]], limit: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    rows, held = [], 0
    for offset, record in found:
        fields, block = parse(record)
        kind = fields.get("warc-type")
        if kind not in ("response", "revisit"):
            continue
        http, _, payload = block.partition(b"\r\n\r\n")
        full = kind == "response"
        size = len(payload) if full else int(_fields(http).get("content-length", 0))
        digest = base64.b32decode(fields["warc-payload-digest"].removeprefix("sha1:")).hex() if "warc-payload-digest" in fields else None
        ids = [x and x.strip("<>") for x in (fields.get("warc-record-id"), fields.get("warc-refers-to"))]
        rows.append((path, offset, kind, ids[0], fields.get("warc-target-uri"), ids[1], size, digest, payload if full else None))
        held += len(payload)
        if held >= limit:
            yield _batch(rows)
            rows, held = [], 0
    if rows:
        yield _batch(rows)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    text, number = pa.string(), pa.int64()
    kinds = [text, number, text, text, text, text, number, text, pa.binary()]
    names = [c.split()[0] for c in _SCHEMA.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=names)
