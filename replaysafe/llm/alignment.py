"""How the tokens of two tokenizers correspond, over a whole table of texts.

Both tokenizers cut the same bytes. Tokens whose bytes overlap are linked, and a
pair of ids counts as often as it is linked anywhere. Texts are encoded once and
kept as ids; the first pass aligns them and gathers the pairs of each task. A minimal
perfect hash numbers all distinct pairs, so that counts are plain arrays in that
order; the tasks' arrays are summed as a tree. The second pass aligns the texts again
and looks each pair up, comparing its key. Pairs are split into shards, whose size is
bounded by the two vocabularies, however many texts there are.
"""

from __future__ import annotations

import json
import re
import sys
import types
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from replaysafe.llm.arrow import schema_with, slices, whole_row, with_columns
from replaysafe.llm.line_dedup import PerfectHash
from replaysafe.storage import persist

SHARDS = 128
#: Neighbours summed at once on each level of the tree.
FAN = 16
#: Distinct pairs a task holds before it passes them on, and bytes of counts a worker may hold.
HELD_PAIRS, INDEX_BYTES = 1_000_000, 64 << 20
#: The public split pattern of this family of byte-level vocabularies.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_WORD_START = re.compile("(?<=[^ ]) ")
_SPACE = "▁"


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in byte-level vocabularies: printable
    Latin-1 characters for themselves, then U+0100 and on for the others."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(rest)}


class BytePieces:
    """A byte-level BPE file of ``tokenizers``, on texts with a blank before them."""

    def __init__(self, content: bytes):
        vocabulary, letters = json.loads(content)["model"]["vocab"], byte_letters()
        ranks = {bytes(map(letters.__getitem__, token)): number for token, number in vocabulary.items()}
        self.pieces = [b""] * (max(ranks.values()) + 1)
        for piece, number in ranks.items():
            self.pieces[number] = piece
        self.encoding = tiktoken.Encoding("bytes", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        return [self.encoding.encode_to_numpy(f" {t}", disallowed_special=()) for t in texts]


class SpacedPieces:
    """A ``sentencepiece`` model, which puts a blank before each text itself.

    No piece goes on after a blank that follows another character, so a text's
    tokens are those of its words; each distinct word of a batch is encoded once.
    """

    def __init__(self, content: bytes):
        self.model = sentencepiece.SentencePieceProcessor(model_proto=content)
        names = [self.model.id_to_piece(k) for k in range(self.model.vocab_size())]
        self.pieces = [bytes([int(n[3:5], 16)]) if self.model.is_byte(k) else n.replace(_SPACE, " ").encode() for k, n in enumerate(names)]
        self.by_word = not any(_SPACE in n.lstrip(_SPACE) for n in names)
        self.blank = [self.model.piece_to_id(_SPACE)]

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        if not self.by_word:
            return [np.array(x, np.uint32) for x in self.model.encode(texts, num_threads=1)]
        parts = [_WORD_START.split(t) if "  " in t or t[:1] == " " else t.split(" ") for t in texts]
        words = pa.array([w for p in parts for w in p], pa.large_string()).dictionary_encode()
        distinct = words.dictionary.to_pylist()
        ids = [x or self.blank for x in self.model.encode(distinct, num_threads=1)]
        ids = pa.array([np.array(x, np.uint32).tobytes() for x in ids], pa.large_binary()).take(words.indices)
        ends = np.frombuffer(ids.buffers()[1], np.int64, len(ids) + 1)[np.cumsum([0, *map(len, parts)])] // 4
        return np.split(np.frombuffer(ids.buffers()[2], np.uint32, int(ends[-1])), ends[1:-1])


def _encoder(kind: type, content: bytes):
    """This worker's encoder, made at first use and kept outside this module."""
    kept = sys.modules.setdefault("_replaysafe_pieces", types.ModuleType("_replaysafe_pieces")).__dict__
    if kind.__name__ not in kept or kept[kind.__name__][0] != content:
        kept[kind.__name__] = content, kind(content)
    return kept[kind.__name__][1]


def _kind(vocabulary: int) -> str:
    """How ids are stored: two bytes are enough for most vocabularies."""
    return "<u2" if vocabulary <= 1 << 16 else "<u4"


def _whole(ids: list[np.ndarray], pieces: pa.Array, texts: list[str]) -> list[bool]:
    """Whether each text's tokens, joined, are the text with a blank before it."""
    joined = pieces.take(pa.array(np.concatenate([*ids, np.zeros(0, np.uint32)])))
    ends = np.frombuffer(joined.buffers()[1], np.int64, len(joined) + 1)[np.cumsum([0, *map(len, ids)])]
    raw = memoryview(joined.buffers()[2] or b"")
    return [bytes(raw[a:b]) == f" {t}".encode() for t, a, b in zip(texts, ends, ends[1:])]


def encode_both(docs: DataFrame, byte_file: str, piece_file: str) -> DataFrame:
    """``docs`` with its ``text`` replaced by ``a`` and ``b``, its ids in both
    vocabularies (little-endian, see ``_kind``); none for a null or empty text,
    or where either tokenizer doesn't give the text's bytes back."""
    read = lambda path: open(path, "rb").read()
    files = docs.sparkSession.sparkContext.broadcast((read(byte_file), read(piece_file)))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = [_encoder(kind, content) for kind, content in zip((BytePieces, SpacedPieces), files.value)]
        pieces = [pa.array(x.pieces, pa.large_binary()) for x in both]
        for batch in slices(batches, "text", 1 << 20):
            texts = batch.column("text").to_pylist()
            some = [k for k, t in enumerate(texts) if t]
            given = [texts[k] for k in some]
            ids = [x.encode(given) if given else [] for x in both]
            exact = [all(w) for w in zip(*(_whole(i, p, given) for i, p in zip(ids, pieces)))]
            columns = []
            for found, pieces_of in zip(ids, both):
                kind = _kind(len(pieces_of.pieces))
                column = [b""] * len(texts)
                for k, x, ok in zip(some, found, exact):
                    column[k] = x.astype(kind).tobytes() if ok else b""
                columns.append(pa.array(column, pa.binary()))
            kept = [n for n in batch.schema.names if n != "text"]
            yield pa.RecordBatch.from_arrays([*map(batch.column, kept), *columns], names=[*kept, "a", "b"])

    return docs.mapInArrow(encode, schema_with(docs, ("text",), a="binary", b="binary"))


@dataclass
class Aligned:
    """A batch's tokens in both vocabularies, one text after another. ``at`` says
    for each byte's end whether a token of a, of b, or of both ends there."""

    a: np.ndarray
    b: np.ndarray
    first_a: np.ndarray
    first_b: np.ndarray
    ends_a: np.ndarray
    ends_b: np.ndarray

    @classmethod
    def of(cls, a: pa.Array, b: pa.Array, sizes_a: np.ndarray, sizes_b: np.ndarray) -> Aligned:
        def read(column: pa.Array, kind: np.dtype) -> tuple[np.ndarray, np.ndarray]:
            each = column.to_pylist()
            return np.frombuffer(b"".join(each), kind).astype(np.int64), np.cumsum([0, *(len(x) // kind.itemsize for x in each)])

        (a, first_a), (b, first_b) = (read(x, np.dtype(_kind(len(s)))) for x, s in ((a, sizes_a), (b, sizes_b)))
        return cls(a, b, first_a, first_b, np.cumsum(sizes_a[a]), np.cumsum(sizes_b[b]))

    def __post_init__(self):
        size = int(self.ends_a[-1]) + 1 if len(self.a) else 1
        self.is_a, self.is_b = np.zeros(size, bool), np.zeros(size, bool)
        self.is_a[self.ends_a], self.is_b[self.ends_b] = True, True
        self.n_a, self.n_b = np.cumsum(self.is_a, dtype=np.int32), np.cumsum(self.is_b, dtype=np.int32)
        # Bytes up to each text's end.
        self.texts = np.concatenate([[0], self.ends_a])[self.first_a]

    def links(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """All linked ids of a and b, and the number of each text's first link.
        Between two neighbouring ends lie one token of a and one of b."""
        ends = np.flatnonzero(self.is_a | self.is_b)
        a, b = self.n_a[ends] - self.is_a[ends], self.n_b[ends] - self.is_b[ends]
        return self.a[a], self.b[b], np.searchsorted(ends, self.texts, "right")

    def groups(self, names: pa.Array, size_a: int) -> tuple[np.ndarray, list[str]]:
        """The number of groups of each text, and the groups in text form."""
        both = np.flatnonzero(self.is_a & self.is_b)
        first = np.searchsorted(both, self.texts, "right")
        done_a, done_b = np.append(self.n_a[both], 0), np.append(0, self.n_b[both])
        of_a, of_b = np.searchsorted(both, self.ends_a), np.searchsorted(both, self.ends_b)
        last_a, last_b = self.is_b[self.ends_a], self.is_a[self.ends_b]
        out = np.zeros(len(self.a) + len(self.b), np.int64)
        out[np.arange(len(self.a)) + done_b[of_a]] = 2 * self.a + last_a
        out[np.arange(len(self.b)) + done_a[of_b]] = 2 * (size_a + self.b) + last_b
        text = names.take(pa.array(out))
        ends = np.frombuffer(text.buffers()[1], np.int64, len(text) + 1)[self.first_a + self.first_b]
        raw = memoryview(text.buffers()[2] or b"")
        return np.diff(first), [str(raw[s : max(s, e - 1)], "ascii") for s, e in zip(ends, ends[1:])]


def _summed(pairs: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct pairs in ascending order, each with the sum of its counts."""
    pair, n = np.concatenate([*pairs, np.zeros(0, np.int64)]), np.concatenate([*counts, np.zeros(0, np.int64)])
    order = np.argsort(pair, kind="stable")
    pair, n = pair[order], n[order]
    starts = np.flatnonzero(np.concatenate([[True], pair[1:] != pair[:-1]])[: len(pair)])
    return pair[starts], np.add.reduceat(n, starts) if len(starts) else n


def _shard(pairs: np.ndarray) -> np.ndarray:
    return (pairs.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(32)).astype(np.int64) % SHARDS


def _as_tree(rows: DataFrame, merge: Callable[[pa.Table], bytes]) -> DataFrame:
    """One row (shard, value) for each shard: neighbouring parts of a shard are
    merged, FAN at a time, until one is left."""
    schema = "shard long, part long, value binary"

    def merged(table: pa.Table) -> pa.Table:
        first = table.slice(0, 1)
        return pa.table([first["shard"], first["part"], pa.array([merge(table)], pa.binary())], names=["shard", "part", "value"])

    while True:
        rows = rows.withColumn("part", F.floor(F.col("part") / FAN)).groupBy("shard", "part").applyInArrow(merged, schema)
        rows = persist(rows, rows.sparkSession, "merged-pairs")
        if not (rows.agg(F.max("part")).first()[0] or 0):
            return rows.select("shard", "value")


def count_pairs(tokens: DataFrame, sizes: tuple[np.ndarray, np.ndarray]) -> DataFrame:
    """How often each pair of ids is linked in all of ``tokens`` (a, b): a stored
    row per shard with the levels of its perfect hash and, in its order, ``pairs``
    (a times the second vocabulary's size, plus b) and ``counts``."""
    spark, width = tokens.sparkSession, len(sizes[1])
    shared = spark.sparkContext.broadcast(sizes)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, held = TaskContext.get().partitionId(), ([], [])

        def rows() -> pa.RecordBatch:
            pairs, counts = _summed(*held)
            shard = _shard(pairs)
            order = np.argsort(shard, kind="stable")
            found, starts = np.unique(shard[order], return_index=True)
            cut = lambda x: pa.array([y.tobytes() for y in np.split(x[order], starts[1:])][: len(found)], pa.binary())
            return pa.RecordBatch.from_arrays([pa.array(found), pa.array(np.full(len(found), part)), cut(pairs), cut(counts)], names=["shard", "part", "pairs", "counts"])

        for batch in slices(batches, "a", 1 << 20):
            a, b, _ = Aligned.of(batch.column("a"), batch.column("b"), *shared.value).links()
            pairs, counts = np.unique(a * width + b, return_counts=True)
            held[0].append(pairs)
            held[1].append(counts)
            if sum(map(len, held[0])) > 2 * HELD_PAIRS:
                pairs, counts = _summed(*held)
                held = ([pairs], [counts])
                if len(pairs) > HELD_PAIRS:
                    yield rows()
                    held = ([], [])
        yield rows()

    def distinct(table: pa.Table) -> bytes:
        each = [np.frombuffer(x, np.int64) for x in table["value"].to_pylist()]
        return np.unique(np.concatenate(each)).tobytes()

    def numbered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard, value in zip(*(batch.column(c).to_pylist() for c in ("shard", "value"))):
                pairs = np.frombuffer(value, np.int64)
                made = PerfectHash.of(pairs.view(np.uint64))
                ordered = pairs[np.argsort(made.number(pairs.view(np.uint64)))]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([shard]), pa.array([[x.tobytes() for x in made.levels]], pa.list_(pa.binary())), pa.array([ordered.tobytes()], pa.binary())],
                    names=["shard", "levels", "keys"],
                )

    def dense(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for r in batch.to_pylist():
                vector = np.zeros(len(r["keys"]) // 8, np.int64)
                of = PerfectHash([np.frombuffer(x, "<u8") for x in r["levels"]]).number(np.frombuffer(r["pairs"], np.uint64))
                vector[of] = np.frombuffer(r["counts"], np.int64)
                yield pa.RecordBatch.from_pydict({"shard": [r["shard"]], "part": [r["part"]], "value": [vector.tobytes()]})

    def total(table: pa.Table) -> bytes:
        return sum(np.frombuffer(x, np.int64) for x in table["value"].to_pylist()).tobytes()

    parts = persist(tokens.select("a", "b").mapInArrow(count, "shard long, part long, pairs binary, counts binary"), spark, "pair-counts")
    keys = _as_tree(parts.select("shard", "part", F.col("pairs").alias("value")), distinct)
    hashes = persist(keys.mapInArrow(numbered, "shard long, levels array<binary>, keys binary"), spark, "pair-hashes")
    vectors = parts.join(hashes.hint("merge"), "shard").mapInArrow(dense, "shard long, part long, value binary")
    return hashes.join(_as_tree(vectors, total).withColumnRenamed("value", "counts").hint("merge"), "shard")


class PairCounts:
    """The counts of some shards' pairs; 0 for a pair of another shard."""

    def __init__(self, rows: list[dict]):
        self.shards = {
            r["shard"]: (PerfectHash([np.frombuffer(x, "<u8") for x in r["levels"]]), np.frombuffer(r["keys"], np.int64), np.frombuffer(r["counts"], np.int64))
            for r in rows
        }

    def look_up(self, pairs: np.ndarray) -> np.ndarray:
        out, of = np.zeros(len(pairs), np.int64), _shard(pairs)
        order = np.argsort(of, kind="stable")
        ends = np.searchsorted(of[order], np.arange(SHARDS + 1))
        for shard, (hashes, keys, counts) in self.shards.items():
            mine = order[ends[shard] : ends[shard + 1]]
            number = hashes.number(pairs[mine].view(np.uint64))
            known = (number >= 0) & (keys[number] == pairs[mine])
            out[mine[known]] = counts[number[known]]
        return out


def align(docs: DataFrame, byte_file: str, piece_file: str, index_bytes: int = INDEX_BYTES) -> DataFrame:
    """Align each ``text`` of ``docs`` in a byte-level BPE vocabulary (a
    ``tokenizers`` file) and a ``sentencepiece`` model.

    ``text`` is replaced by ``n_a`` and ``n_b`` (tokens), ``n_groups`` (stretches
    between places where both end a token), ``n_links`` (pairs of tokens that
    overlap), ``n_best`` (links to the id most often linked with that of the second
    vocabulary, ties included), ``count_sum`` (how often the links' pairs are linked
    in all texts) and ``groups``, such as ``17,4|9;5|8,8``. All are 0 or empty for
    null and empty texts and those that either tokenizer changes. Repeated rows
    count each. Other columns stay, except ones named like the added. Counts that a
    worker can't hold at once are looked up block by block.
    """
    spark = docs.sparkSession
    added = ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups")
    pieces = []
    for kind, path in ((BytePieces, byte_file), (SpacedPieces, piece_file)):
        with open(path, "rb") as f:
            pieces.append(kind(f.read()).pieces)
    sizes = tuple(np.array(list(map(len, p)), np.int64) for p in pieces)
    width = len(sizes[1])
    tokens = persist(encode_both(docs.select("text", whole_row(docs, ("text", *added))), byte_file, piece_file), spark, "both-tokens")
    counts = persist(count_pairs(tokens, sizes), spark, "pair-index")

    def highest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = np.zeros(width, np.int64)
        for batch in batches:
            for keys, n in zip(batch.column("keys").to_pylist(), batch.column("counts").to_pylist()):
                np.maximum.at(best, np.frombuffer(keys, np.int64) % width, np.frombuffer(n, np.int64))
        some = np.flatnonzero(best)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(best[some])], names=["b", "n"])

    best = np.zeros(width, np.int64)  # a number for each id of the second vocabulary
    for b, n in counts.mapInArrow(highest, "b long, n long").groupBy("b").agg(F.max("n")).collect():
        best[b] = n

    size = counts.agg(F.sum(2 * F.length("keys"))).first()[0] or 0
    blocks = 1 + size // index_bytes
    out = tokens.select("*", *[F.lit(0).cast("long").alias(c) for c in ("n_best", "count_sum")])
    for k in range(blocks):
        shared = spark.sparkContext.broadcast((counts.where(F.col("shard") % blocks == k).collect(), best, sizes))  # about ``index_bytes``
        if k < blocks - 1:
            out = persist(out.mapInArrow(_look_up(shared, False), out.schema), spark, "looked-up")
    kinds = dict.fromkeys(added, "long") | {"groups": "string"}
    return out.mapInArrow(_look_up(shared, True), schema_with(out.select("_row"), **kinds)).select("_row.*", *added)


def _look_up(shared, last: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Adds the counts of one block of pairs and, at the ``last``, describes the texts."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, best, sizes = shared.value
        index, (size_a, width) = PairCounts(block), map(len, sizes)
        names = pa.array([f"{k}{end}" for ends, size in ((",|", size_a), (",;", width)) for k in range(size) for end in ends], pa.large_string()) if last else None
        for batch in slices(batches, "a", 1 << 20):
            texts = Aligned.of(batch.column("a"), batch.column("b"), *sizes)
            a, b, first = texts.links()
            n = index.look_up(a * width + b)
            per_text = lambda x: np.diff(np.concatenate([[0], np.cumsum(x)])[first])
            n_best = batch.column("n_best").to_numpy() + per_text((n == best[b]) & (n > 0))
            count_sum = batch.column("count_sum").to_numpy() + per_text(n)
            if last:
                n_groups, groups = texts.groups(names, size_a)
                numbers = [np.diff(texts.first_a), np.diff(texts.first_b), n_groups, np.diff(first), n_best, count_sum]
                names_out = ["_row", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups"]
                yield pa.RecordBatch.from_arrays([batch.column("_row"), *map(pa.array, numbers), pa.array(groups, pa.string())], names=names_out)
            else:
                yield with_columns(batch, n_best=pa.array(n_best), count_sum=pa.array(count_sum)).select(batch.schema.names)

    return add
