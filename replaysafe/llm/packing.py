"""Packing of documents into training sequences with a controlled mixture.

Every source has a queue of its documents. Sources are served round by round:
in each window of tokens a source's deficit counter grows by its share of the
window, and it sends whole documents for as long as the counter covers where
they start. What it sends too much or too little is carried to the next window,
so after any number of windows each source is within one document of its target.
The documents so ordered form one stream, which is cut into full sequences.

A document's window depends only on the tokens queued before it in its source,
so no counter is passed from task to task: running totals over range partitions
give every document its place, and one hot source spreads over many partitions.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from replaysafe.llm.arrow import schema_with, slices
from replaysafe.llm.tokens import ID_BYTES, read_spec, worker_encoder
from replaysafe.operators.joins import join_small
from replaysafe.storage import persist

SEQUENCE = 2048
#: Tokens in which the mixture is met: 64 sequences, about one training batch.
WINDOW = 64 * SEQUENCE


def running_total(df: DataFrame, order: list[str], value: str, out: str) -> DataFrame:
    """Add ``out``: the sum of ``value`` over all rows before this one by
    ``order``, which must tell rows apart. Rows are range-partitioned and summed
    within partitions; the partitions' totals, a row each, are added after."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        part, total = TaskContext.get().partitionId(), 0
        for batch in batches:
            values = batch.column(value).to_numpy(zero_copy_only=False)
            ends = total + np.cumsum(values)
            if len(ends):
                total = int(ends[-1])
            columns = [*batch.columns, pa.array(ends - values, pa.int64()), pa.array(np.full(len(values), part, np.int64))]
            yield pa.RecordBatch.from_arrays(columns, names=[*batch.schema.names, "_within", "_part"])

    placed = df.repartitionByRange(*order).sortWithinPartitions(*order)
    placed = persist(placed.mapInArrow(add, schema_with(df, _within="long", _part="long")), df.sparkSession, "running-total")
    parts = placed.groupBy("_part").agg(F.sum(value).alias("_sum"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)  # a row per partition
    parts = parts.select("_part", F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_before"))
    return join_small(placed, parts, ["_part"]).withColumn(out, F.col("_within") + F.col("_before")).drop("_part", "_within", "_before")


def encode_documents(docs: DataFrame, tokenizer: str, end_id: int | None) -> DataFrame:
    """A stored row per document: row_id, doc_id, source, n_tokens and packed ids."""
    spec = docs.sparkSession.sparkContext.broadcast(read_spec(tokenizer))
    end = b"" if end_id is None else struct.pack("<I", end_id)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, pack = worker_encoder(spec.value), zstandard.ZstdCompressor(level=1).compress
        for batch in slices(batches, "text"):
            ids = [x + end for x in encoder.encode(batch.column("text").to_pylist())]
            sizes = pa.array([len(x) // ID_BYTES for x in ids], pa.int64())
            columns = [batch.column(n) for n in ("row_id", "doc_id", "source")]
            yield pa.RecordBatch.from_arrays(
                [*columns, sizes, pa.array(map(pack, ids), pa.binary())], names=["row_id", "doc_id", "source", "n_tokens", "packed"]
            )

    rows = docs.select(
        F.monotonically_increasing_id().alias("row_id"), F.col("doc_id").cast("long"),
        F.coalesce(F.col("source").cast("string"), F.lit("")).alias("source"), "text",
    )
    schema = "row_id long, doc_id long, source string, n_tokens long, packed binary"
    return persist(rows.mapInArrow(encode, schema), docs.sparkSession, "encoded")


def mixed_order(sizes: DataFrame, shares: dict[str, float] | None = None, window: int = WINDOW) -> DataFrame:
    """Give each row of ``sizes`` (row_id, doc_id, source, n_tokens) its
    ``position`` in the stream of all tokens.

    ``shares`` are target proportions by source; sources not named divide what is
    left of 1 by their tokens, as all sources do without ``shares``. A queue that
    runs empty leaves its room to the others.
    """
    queued = running_total(sizes, ["source", "doc_id", "row_id"], "n_tokens", "_queued")
    sources = persist(
        queued.groupBy("source").agg(F.sum("n_tokens").alias("_tokens"), F.min("_queued").alias("_first")), sizes.sparkSession, "sources"
    )
    shares = shares or {}
    total = sources.where(~F.col("source").isin(list(shares))).agg(F.sum("_tokens")).first()[0] or 1
    share = F.col("_tokens") / F.lit(total) * max(0.0, 1 - sum(shares.values()))
    for name, part in shares.items():
        share = F.when(F.col("source") == name, F.lit(float(part))).otherwise(share)
    quantum = F.greatest(share * F.lit(window), F.lit(1e-9))
    sources = sources.select("source", "_first", quantum.alias("_quantum"))
    served = join_small(queued, sources, ["source"]).select(
        "row_id", "source", "n_tokens", F.floor((F.col("_queued") - F.col("_first")) / F.col("_quantum")).alias("_window")
    )
    return running_total(served, ["_window", "source", "row_id"], "n_tokens", "position").select("row_id", "position")


def pack(
    docs: DataFrame, tokenizer: str, end_id: int | None = None, shares: dict[str, float] | None = None,
    sequence: int = SEQUENCE, window: int = WINDOW,
) -> DataFrame:
    """Pack ``doc_id``, ``text`` and ``source`` of ``docs`` into sequences.

    Returns a row per piece of a document: doc_id, start (the document's tokens
    before the piece), length, doc_tokens, sequence_id, offset (the piece's
    place in its sequence) and ids. Every sequence is full but the last, so that
    is all the padding there is. A null source counts as the empty one; a null
    or empty text holds only ``end_id``, and nothing is packed for a document
    without tokens. Repeated rows are packed each.
    """
    encoded = encode_documents(docs, tokenizer, end_id)
    order = mixed_order(encoded.select("row_id", "doc_id", "source", "n_tokens"), shares, window)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpack = zstandard.ZstdDecompressor().decompress
        names = ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"]
        for batch in slices(batches, "packed", 2 << 20):
            rows = []
            for doc_id, n, packed, position in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "n_tokens", "packed", "position"))):
                ids = unpack(packed, max_output_size=n * ID_BYTES) if n else b""
                start = 0
                while start < n:
                    number, offset = divmod(position + start, sequence)
                    length = min(sequence - offset, n - start)
                    piece = ids[start * ID_BYTES : (start + length) * ID_BYTES]
                    rows.append((doc_id, start, length, n, number, offset, piece))
                    start += length
            if rows:
                columns = list(zip(*rows))
                kinds = [pa.int64()] * 6 + [pa.binary()]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=names)

    # Positions travel to the ids by a merge join at every size of table.
    placed = encoded.select("row_id", "doc_id", "n_tokens", "packed").join(order.hint("merge"), "row_id")
    schema = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"
    return placed.select("doc_id", "n_tokens", "packed", "position").mapInArrow(cut, schema)
