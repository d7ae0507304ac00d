"""Token ids in seekable Zstandard files.

A file holds one independent frame per document, in ascending order of document
id: the document's ids as little-endian unsigned 32-bit integers. After them
come two skippable frames, which plain decompressors pass over: the documents'
ids and token counts (an Arrow stream), and the seek table of the public
Zstandard seekable format, with each frame's two sizes and the low 32 bits of
the XXH64 of its content. A reader takes the table from the file's end, then
fetches and decompresses only the documents it wants, and checks their sums.
"""

from __future__ import annotations

import io
import struct
import uuid
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from replaysafe.llm.arrow import slices
from replaysafe.llm.tokens import ID_BYTES, read_spec, worker_encoder
from replaysafe.storage import filesystem, persist

INDEX_MAGIC = 0x184D2A50
SEEK_MAGIC = 0x184D2A5E
FOOTER_MAGIC = 0x8F92EAB1
HAS_CHECKSUMS = 0x80
ENTRY = np.dtype([("packed", "<u4"), ("size", "<u4"), ("sum", "<u4")])
FOOTER = "<IBI"
HEAD = "<II"


def _sum(content: bytes) -> int:
    return xxhash.xxh64_intdigest(content) & 0xFFFFFFFF


class TokenFileWriter:
    """Writes one file, document by document; memory holds 40 bytes for each."""

    def __init__(self, sink, level: int = 3):
        self.sink = sink
        self.pack = zstandard.ZstdCompressor(level=level).compress
        self.entries: list[tuple[int, int, int]] = []
        self.keys: list[int | None] = []

    def add(self, doc_id: int | None, ids: bytes) -> None:
        frame = self.pack(ids)
        self.sink.write(frame)
        self.entries.append((len(frame), len(ids), _sum(ids)))
        self.keys.append(doc_id)

    def finish(self) -> None:
        sizes = [size // ID_BYTES for _, size, _ in self.entries]
        index = pa.RecordBatch.from_pydict({"doc_id": pa.array(self.keys, pa.int64()), "n_tokens": pa.array(sizes, pa.int64())})
        out = io.BytesIO()
        with pa.ipc.new_stream(out, index.schema) as stream:
            stream.write_batch(index)
        body = self.pack(out.getvalue())
        self.sink.write(struct.pack(HEAD, INDEX_MAGIC, len(body)) + body)
        table = np.array([*self.entries, (struct.calcsize(HEAD) + len(body), 0, _sum(b""))], ENTRY).tobytes()
        footer = struct.pack(FOOTER, len(self.entries) + 1, HAS_CHECKSUMS, FOOTER_MAGIC)
        self.sink.write(struct.pack(HEAD, SEEK_MAGIC, len(table) + len(footer)) + table + footer)


class TokenFile:
    """Random access to a file by document number; ``doc_ids`` and ``n_tokens`` list what it holds."""

    def __init__(self, source):
        self.source = source
        size = source.size()
        n, flags, magic = struct.unpack(FOOTER, self._at(size - struct.calcsize(FOOTER), struct.calcsize(FOOTER)))
        if magic != FOOTER_MAGIC or not flags & HAS_CHECKSUMS:
            raise ValueError("not a token file: its seek table is missing")
        self.table = np.frombuffer(self._at(size - struct.calcsize(FOOTER) - n * ENTRY.itemsize, n * ENTRY.itemsize), ENTRY)
        self.at = np.concatenate([[0], np.cumsum(self.table["packed"], dtype=np.int64)])
        self.unpack = zstandard.ZstdDecompressor().decompress
        body = self._at(int(self.at[n - 1]), int(self.table["packed"][n - 1]))[struct.calcsize(HEAD) :]
        index = pa.ipc.open_stream(self.unpack(body)).read_all()
        self.doc_ids = index["doc_id"].to_pylist()
        self.n_tokens = index["n_tokens"].to_numpy()

    def _at(self, start: int, length: int) -> bytes:
        self.source.seek(start)
        return self.source.read(length)

    def read(self, k: int) -> bytes:
        """Document ``k``'s ids; only its frame is read and decompressed."""
        packed, size, want = (int(x) for x in self.table[k])
        ids = self.unpack(self._at(int(self.at[k]), packed), max_output_size=size) if size else b""
        if len(ids) != size or _sum(ids) != want:
            raise ValueError(f"document {self.doc_ids[k]}: its frame fails its checksum")
        return ids


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int | None = None) -> DataFrame:
    """Encode ``doc_id`` and ``text`` of ``docs`` into files under ``folder``.

    Documents are range-partitioned and sorted by ``doc_id``, nulls first; each
    task streams its range into a file of its own. ``end_id`` ends every
    document. A null or empty text has no other ids. Rows with equal ids all
    stay. A file appears under its name once complete, so a repeated task
    replaces it by an equal one. Returns the files: part, file, n_docs,
    n_tokens; none for an empty table.
    """
    spark = docs.sparkSession
    spec = spark.sparkContext.broadcast(read_spec(tokenizer))
    end = b"" if end_id is None else struct.pack("<I", end_id)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = worker_encoder(spec.value)
        part = TaskContext.get().partitionId()
        fs, root = filesystem(folder)
        name = f"part-{part:06d}.tokens.zst"
        first = next(batches, None)
        if first is None or not first.num_rows:
            return
        fs.create_dir(root, recursive=True)
        unfinished = f"{root}/_{name}.{uuid.uuid4().hex}"
        with fs.open_output_stream(unfinished) as sink:
            writer = TokenFileWriter(sink)
            for batch in slices(_chain(first, batches), "text"):
                for doc_id, ids in zip(batch.column("doc_id").to_pylist(), encoder.encode(batch.column("text").to_pylist())):
                    writer.add(doc_id, ids + end)
            writer.finish()
        fs.move(unfinished, f"{root}/{name}")
        tokens = sum(size for _, size, _ in writer.entries) // ID_BYTES
        yield pa.RecordBatch.from_pydict({"part": [part], "file": [name], "n_docs": [len(writer.keys)], "n_tokens": [tokens]})

    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    return persist(ordered.mapInArrow(write, "part long, file string, n_docs long, n_tokens long"), spark, "token-files")


def _chain(first: pa.RecordBatch, rest: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    yield first
    yield from rest


def read_token_files(spark: SparkSession, folder: str, files: DataFrame, doc_ids: list[int] | None = None) -> DataFrame:
    """The documents in ``files``: doc_id, start (tokens of all documents before
    it), n_tokens and ids. With ``doc_ids``, only those are decompressed."""
    wanted = None if doc_ids is None else set(doc_ids)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = filesystem(folder)
        for batch in batches:
            for name, before in zip(batch.column("file").to_pylist(), batch.column("before").to_pylist()):
                with fs.open_input_file(f"{root}/{name}") as source:
                    yield from _documents(TokenFile(source), before, wanted)

    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # a row per file
    placed = files.select("part", "file", F.coalesce(F.sum("n_tokens").over(earlier), F.lit(0)).alias("before"))
    spread = placed.repartition(max(1, files.count()))
    return spread.mapInArrow(read, "doc_id long, start long, n_tokens long, ids binary")


def _documents(file: TokenFile, before: int, wanted: set[int] | None, limit: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    starts = before + np.cumsum(file.n_tokens) - file.n_tokens
    rows: list[tuple] = []
    held = 0
    for k, doc_id in enumerate(file.doc_ids):
        if wanted is None or doc_id in wanted:
            ids = file.read(k)
            rows.append((doc_id, int(starts[k]), int(file.n_tokens[k]), ids))
            held += len(ids)
        if rows and (held >= limit or k == len(file.doc_ids) - 1):
            yield _batch(rows)
            rows, held = [], 0
    if rows:
        yield _batch(rows)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    doc_id, start, n_tokens, ids = zip(*rows)
    return pa.RecordBatch.from_arrays(
        [pa.array(doc_id, pa.int64()), pa.array(start, pa.int64()), pa.array(n_tokens, pa.int64()), pa.array(ids, pa.binary())],
        names=["doc_id", "start", "n_tokens", "ids"],
    )
