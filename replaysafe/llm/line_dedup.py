"""Dropping lines that occur in many documents, without joining on lines.

Lines are counted by a 64-bit hash, once for each document. The hashes found in
enough documents are split into shards by their high bits. Each shard gets a
minimal perfect hash function, a few bits for each line, that numbers its lines
without gaps, and two arrays in that order: the lines' fingerprints, which tell
strangers apart, and their document counts. Documents then look their lines up in
these arrays. An index that fits a worker's memory is read by every task, and the
texts are not shuffled. A larger one stays in shards: only (text, line, hash)
travel to the shard, and the numbers of lines to drop travel back.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from replaysafe.llm.arrow import slices
from replaysafe.storage import persist

#: Lines in one shard, on average, and bytes of index that a worker may hold.
SHARD_LINES = 1_000_000
INDEX_BYTES = 64 << 20
BLANKS = " \t\n\r\x0b\x0c"
_CAPITAL = re.compile("[A-Z]+")
_MIX = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0xBF58476D1CE4E5B9)


def line_key(line: str) -> str:
    """The line without blanks at its ends, A-Z in lower case."""
    line = line.strip(BLANKS)
    return line.lower() if line.isascii() else _CAPITAL.sub(lambda m: m[0].lower(), line)


def line_hashes(text: str, min_chars: int) -> np.ndarray:
    """A hash for each line of ``text``; 0 for lines with shorter keys."""
    keys = map(line_key, text.split("\n"))
    return np.array([xxhash.xxh3_64_intdigest(k) or 1 if len(k) >= min_chars else 0 for k in keys], np.uint64)


def _mixed(hashes: np.ndarray, seed: int) -> np.ndarray:
    x = (hashes ^ np.uint64(seed * _MIX[0] & (1 << 64) - 1)) * np.uint64(_MIX[1])
    x ^= x >> np.uint64(29)
    x *= np.uint64(_MIX[2])
    return x ^ (x >> np.uint64(32))


class PerfectHash:
    """Numbers n distinct hashes from 0 to n-1.

    On each level a hash has one place in a bit array. Those alone in theirs set
    the bit and are done; the others go on to the next level. A hash's number is
    the count of bits set before its own.
    """

    def __init__(self, levels: list[np.ndarray]):
        self.levels = levels
        counts = [np.cumsum(np.bitwise_count(bits), dtype=np.int64) for bits in levels]
        base = np.cumsum([0, *(int(c[-1]) for c in counts)])
        self.before = [b + c - np.bitwise_count(bits) for b, c, bits in zip(base, counts, levels)]

    @classmethod
    def of(cls, hashes: np.ndarray) -> PerfectHash:
        levels = []
        while len(hashes):
            size = max(64, len(hashes) * 2 + 63 & ~63)
            place = _mixed(hashes, len(levels)) % np.uint64(size)
            alone = np.bincount(place.astype(np.int64), minlength=size) == 1
            levels.append(np.packbits(alone, bitorder="little").view("<u8"))
            hashes = hashes[~alone[place.astype(np.int64)]]
        return cls(levels)

    def number(self, hashes: np.ndarray) -> np.ndarray:
        """Each hash's number; -1, or a wrong one, for a hash it was not built of."""
        out = np.full(len(hashes), -1, np.int64)
        left = np.arange(len(hashes))
        for seed, (bits, before) in enumerate(zip(self.levels, self.before)):
            place = _mixed(hashes[left], seed) % np.uint64(len(bits) * 64)
            word, bit = (place >> np.uint64(6)).astype(np.int64), place & np.uint64(63)
            found = (bits[word] >> bit & np.uint64(1)).astype(bool)
            lower = bits[word] & ((np.uint64(1) << bit) - np.uint64(1))
            out[left[found]] = (before[word] + np.bitwise_count(lower))[found]
            left = left[~found]
        return out


class LineIndex:
    """A shard's perfect hash with the fingerprint and count of each line.

    Fingerprints are the hashes' low 56 bits in seven bytes: the shard already
    fixes some of the high ones.
    """

    def __init__(self, hashes: PerfectHash, prints: np.ndarray, counts: np.ndarray):
        self.hashes, self.prints, self.counts = hashes, prints, counts

    @staticmethod
    def _prints(hashes: np.ndarray) -> np.ndarray:
        return np.ascontiguousarray(hashes.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :7])

    @classmethod
    def of(cls, hashes: np.ndarray, counts: np.ndarray) -> LineIndex:
        made = PerfectHash.of(hashes)
        order = np.argsort(made.number(hashes))
        return cls(made, cls._prints(hashes)[order], np.minimum(counts, 0xFFFFFFFF).astype("<u4")[order])

    def count(self, hashes: np.ndarray) -> np.ndarray:
        """In how many documents each line is; 0 if it is not in the index."""
        number = self.hashes.number(hashes)
        known = number >= 0
        known[known] = (self.prints[number[known]] == self._prints(hashes[known])).all(axis=1)
        out = np.zeros(len(hashes), np.int64)
        out[known] = self.counts[number[known]]
        return out

    def row(self, shard: int) -> dict:
        return {
            "shard": shard, "levels": [x.tobytes() for x in self.hashes.levels],
            "prints": self.prints.tobytes(), "counts": self.counts.tobytes(),
        }

    @classmethod
    def read(cls, row: dict) -> LineIndex:
        levels = [np.frombuffer(x, "<u8") for x in row["levels"]]
        return cls(PerfectHash(levels), np.frombuffer(row["prints"], np.uint8).reshape(-1, 7), np.frombuffer(row["counts"], "<u4"))


_INDEX = "shard long, levels array<binary>, prints binary, counts binary"


def _shard(hashes: np.ndarray, shards: int) -> np.ndarray:
    return (hashes >> np.uint64(40)).astype(np.int64) % shards


def build_index(docs: DataFrame, min_docs: int, min_chars: int, shard_lines: int = SHARD_LINES) -> tuple[DataFrame, int]:
    """The stored shards of all lines that at least ``min_docs`` rows of ``docs``
    hold, and their number. Counts are summed in each task before the shuffle."""

    def hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            each = [np.unique(line_hashes(t, min_chars)) for t in batch.column("text").to_pylist() if t]
            found, counts = np.unique(np.concatenate(each) if each else np.array([], np.uint64), return_counts=True)
            keep = found != 0
            yield pa.RecordBatch.from_arrays([pa.array(found[keep].view(np.int64)), pa.array(counts[keep])], names=["hash", "n"])

    counted = docs.select("text").mapInArrow(hashes, "hash long, n long").groupBy("hash").agg(F.sum("n").alias("n"))
    common = persist(counted.where(F.col("n") >= min_docs), docs.sparkSession, "common-lines")
    shards = max(1, -(-common.count() // shard_lines))

    def build(table: pa.Table) -> pa.Table:
        found = table["hash"].to_numpy().view(np.uint64)
        row = LineIndex.of(found, table["n"].to_numpy()).row(int(_shard(found[:1], shards)[0]))
        kinds = [pa.int64(), pa.list_(pa.binary()), pa.binary(), pa.binary()]
        return pa.table([pa.array([v], k) for v, k in zip(row.values(), kinds)], names=list(row))

    shard = F.shiftrightunsigned("hash", 40) % F.lit(shards)
    built = common.withColumn("shard", shard).groupBy("shard").applyInArrow(build, _INDEX)
    return persist(built, docs.sparkSession, "line-index"), shards


def _cut(text: str | None, drop: np.ndarray) -> tuple[str, int, int]:
    lines = (text or "").split("\n")
    kept = [x for x, gone in zip(lines, drop.tolist()) if not gone] if drop.any() else lines
    return "\n".join(kept), len(lines), len(lines) - len(kept)


def drop_common_lines(
    docs: DataFrame, min_docs: int = 10, min_chars: int = 1, index_bytes: int = INDEX_BYTES, shard_lines: int = SHARD_LINES,
) -> DataFrame:
    """``docs`` with the lines gone from ``text`` that at least ``min_docs`` rows
    hold, compared by ``line_key``; keys of fewer than ``min_chars`` code points
    stay. Adds ``n_lines`` and ``n_dropped``.

    A null or empty text is one empty line and gives an empty text. A document
    counts once for each line, however often it repeats it; repeated rows count
    each. All other columns stay as they are, except ones named like the added.
    """
    index, shards = build_index(docs, min_docs, min_chars, shard_lines)
    size = index.agg(F.sum(F.length("prints") * 2)).first()[0] or 0
    kept = docs.drop("n_lines", "n_dropped")
    if size <= index_bytes:
        return _look_up_here(kept, index, shards, min_chars)
    return _look_up_in_shards(kept, index, shards, min_chars)


def _schema(docs: DataFrame) -> str:
    from pyspark.sql.types import LongType, StructType

    return StructType([*docs.schema.fields]).add("n_lines", LongType()).add("n_dropped", LongType())


def _edited(batch: pa.RecordBatch, drops: list[np.ndarray]) -> pa.RecordBatch:
    cut = [_cut(t, d) for t, d in zip(batch.column("text").to_pylist(), drops)]
    text, n_lines, n_dropped = zip(*cut) if cut else ((), (), ())
    columns = [pa.array(text, pa.string()) if n == "text" else batch.column(n) for n in batch.schema.names]
    return pa.RecordBatch.from_arrays(
        [*columns, pa.array(n_lines, pa.int64()), pa.array(n_dropped, pa.int64())], names=[*batch.schema.names, "n_lines", "n_dropped"]
    )


def _look_up_here(docs: DataFrame, index: DataFrame, shards: int, min_chars: int) -> DataFrame:
    """Every task reads the whole index, whose size was checked."""
    rows = docs.sparkSession.sparkContext.broadcast([r.asDict() for r in index.collect()])

    def edit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrays = {r["shard"]: LineIndex.read(r) for r in rows.value}
        for batch in slices(batches, "text"):
            each = [line_hashes(t or "", min_chars) for t in batch.column("text").to_pylist()]
            hashes = np.concatenate(each)
            drop = np.zeros(len(hashes), bool)
            of = _shard(hashes, shards)
            for shard, lines in arrays.items():
                mine = of == shard
                drop[mine] = lines.count(hashes[mine]) > 0
            yield _edited(batch, np.split(drop & (hashes != 0), np.cumsum([len(x) for x in each])[:-1]))

    return docs.mapInArrow(edit, _schema(docs))


def _look_up_in_shards(docs: DataFrame, index: DataFrame, shards: int, min_chars: int, spread: int = 64) -> DataFrame:
    """The lines' hashes go to the index's shards, each dealt over ``spread`` groups."""
    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            rows = []
            for text, digest in zip(batch.column("text").to_pylist(), batch.column("digest").to_pylist()):
                hashes = line_hashes(text or "", min_chars)
                numbers = np.flatnonzero(hashes)
                of = _shard(hashes[numbers], shards)
                for shard in np.unique(of).tolist():
                    mine = numbers[of == shard].astype("<i8")
                    rows.append((shard, zlib.crc32(digest) % spread, digest, mine.tobytes(), hashes[mine].tobytes()))
            columns = list(zip(*rows)) or [()] * 5
            kinds = [pa.int64(), pa.int64(), pa.binary(), pa.binary(), pa.binary()]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=["shard", "salt", "digest", "numbers", "hashes"])

    def probe(lines: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, arrays = None, None
        for batch in slices(lines, "hashes"):
            rows = []
            for r in batch.to_pylist():
                if r["levels"] is not None:
                    held, arrays = r["shard"], LineIndex.read(r)
                elif held == r["shard"]:
                    drop = arrays.count(np.frombuffer(r["hashes"], np.uint64)) > 0
                    if drop.any():
                        rows.append((r["digest"], np.frombuffer(r["numbers"], "<i8")[drop].tolist()))
            columns = list(zip(*rows)) or [(), ()]
            yield pa.RecordBatch.from_arrays([pa.array(columns[0], pa.binary()), pa.array(columns[1], pa.list_(pa.int64()))], names=["digest", "drop"])

    # Equal texts lose the same lines, so texts are told apart by their digest.
    keyed = docs.withColumn("_digest", F.unhex(F.sha2(F.encode(F.coalesce("text", F.lit("")), "UTF-8"), 256)))
    texts = keyed.select("text", F.col("_digest").alias("digest"))
    asked = texts.mapInArrow(send, "shard long, salt long, digest binary, numbers binary, hashes binary").dropDuplicates(["shard", "digest"])
    salts = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(spread - 1).cast("long")))
    served = index.withColumn("salt", salts).unionByName(asked, allowMissingColumns=True)
    # A shard's arrays come before the lines that ask for them.
    served = served.repartition("shard", "salt").sortWithinPartitions("shard", "salt", F.col("levels").isNull())
    drops = served.mapInArrow(probe, "digest binary, drop array<long>").groupBy("digest").agg(F.flatten(F.collect_list("drop")).alias("_drop"))
    found = keyed.join(drops.withColumnRenamed("digest", "_digest"), "_digest", "left").drop("_digest")

    def edit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            drops = []
            for text, numbers in zip(batch.column("text").to_pylist(), batch.column("_drop").to_pylist()):
                drop = np.zeros((text or "").count("\n") + 1, bool)
                drop[numbers or []] = True
                drops.append(drop)
            yield _edited(batch.drop_columns(["_drop"]), drops)

    return found.mapInArrow(edit, _schema(docs))
