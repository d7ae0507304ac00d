"""Encoding and decoding of texts of any length, joining halves as a tree.

A long text is cut anywhere, also inside words, and its parts are encoded in
parallel tasks. The parts are then joined in pairs, those pairs again, and so on.
White space ends words, so only the two unsplit runs that meet at a join can
change. Around the join a window of growing size is encoded anew until, on each
side, it holds tokens that the half has at the same place. From there on
outwards both encodings go on alike: byte-pair merges depend on neighbouring
tokens only. A run of millions of letters is thus not encoded again at each join.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from replaysafe.llm.arrow import schema_with, slices
from replaysafe.llm.tokens import SPACE, WordEncoder, read_spec, worker_encoder

#: Code points encoded in one go.
PART = 32_768
#: Code points first encoded anew on each side of a join.
REACH = 64
#: Tokens in a row that must agree; the outermost code points of a window don't count.
AGREE, MARGIN = 2, 24


@dataclass
class Run:
    """A text without white space and its tokens: ids, starts and ends."""

    text: str
    tokens: np.ndarray

    @classmethod
    def of(cls, tokenizer: Tokenizer, text: str) -> Run:
        found = tokenizer.encode(text, add_special_tokens=False)
        spans = np.array(found.offsets, np.int64).reshape(-1, 2)
        return cls(text, np.column_stack([np.array(found.ids, np.int64), spans]))

    @property
    def ids(self) -> bytes:
        return self.tokens[:, 0].astype("<u4").tobytes()


def _same(side: np.ndarray, window: np.ndarray, low: int, high: int) -> list[tuple[int, int]]:
    """Where AGREE tokens in a row between ``low`` and ``high`` are the same in
    both: pairs of their first token's number in ``side`` and in ``window``."""
    at = {int(start): k for k, start in reversed(list(enumerate(side[:, 1]))) if low <= start < high}
    found = []
    for j in range(len(window) - AGREE + 1):
        k = at.get(int(window[j, 1]))
        if k is None or (j and window[j - 1, 2] > window[j, 1]):  # the latter: inside a code point of several tokens
            continue
        if window[j + AGREE - 1, 2] <= high and np.array_equal(side[k : k + AGREE], window[j : j + AGREE]):
            after = j + AGREE
            if after == len(window) or window[after, 1] >= window[after - 1, 2]:
                found.append((k, j))
    return found


def join_runs(tokenizer: Tokenizer, left: Run, right: Run, reach: int = REACH) -> Run:
    """The run of both texts, with the tokens the library gives for it whole."""
    text, cut = left.text + right.text, len(left.text)
    if not left.text or not right.text:
        return left if left.text else right
    moved = right.tokens + np.array([0, cut, cut])
    while True:
        low, high = max(0, cut - reach), min(len(text), cut + reach)
        window = Run.of(tokenizer, text[low:high]).tokens + np.array([0, low, low])
        before = [(0, 0)] if low == 0 else _same(left.tokens, window, low + MARGIN, cut)
        after = [(len(moved), len(window))] if high == len(text) else [
            (k + AGREE, j + AGREE) for k, j in _same(moved, window, cut, high - MARGIN)
        ]
        if before and after and before[0][1] <= after[-1][1]:
            (i, first), (k, last) = before[0], after[-1]
            return Run(text, np.concatenate([left.tokens[:i], window[first:last], moved[k:]]))
        reach *= 2


@dataclass
class Part:
    """An encoded part: the run it starts with, the ids after that, and the run
    it ends with. A part without white space is its head alone."""

    head: Run
    middle: bytes = b""
    tail: Run | None = None

    @classmethod
    def of(cls, encoder: WordEncoder, text: str) -> Part:
        first = SPACE.search(text)
        if not first:
            return cls(Run.of(encoder.tokenizer, text))
        last = max(text.rfind(c) for c in " \n\t\r")
        return cls(
            Run.of(encoder.tokenizer, text[: first.start()]),
            encoder.encode([text[first.start() : last]])[0],
            Run.of(encoder.tokenizer, text[last + 1 :]),
        )

    def join(self, other: Part, tokenizer: Tokenizer) -> Part:
        met = join_runs(tokenizer, self.tail or self.head, other.head)
        if self.tail is None:
            return Part(met, other.middle, other.tail)
        if other.tail is None:
            return Part(self.head, self.middle, met)
        return Part(self.head, self.middle + met.ids + other.middle, other.tail)

    @property
    def ids(self) -> bytes:
        return self.head.ids + self.middle + (self.tail.ids if self.tail else b"")


def join_parts(parts: list[Part], tokenizer: Tokenizer) -> Part:
    """Join neighbours in pairs until one part is left."""
    while len(parts) > 1:
        pairs = [a.join(b, tokenizer) for a, b in zip(parts[::2], parts[1::2])]
        parts = pairs + parts[len(pairs) * 2 :]
    return parts[0]


_RUN = "struct<text: string, tokens: binary>"


def encode(docs: DataFrame, tokenizer: str, part: int = PART) -> DataFrame:
    """``doc_id`` and ``ids`` (little-endian unsigned 32-bit) of every row of
    ``docs``, as the library encodes the whole ``text`` without special tokens,
    truncation or padding. A null or empty text has no ids; repeated rows stay.
    Texts of more than ``part`` code points are cut and joined again."""
    spec = docs.sparkSession.sparkContext.broadcast(read_spec(tokenizer))

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = worker_encoder(spec.value)
        for batch in slices(batches, "text", 4 << 20):
            ids = encoder.encode(batch.column("text").to_pylist())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(ids, pa.binary())], names=["doc_id", "ids"])

    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = worker_encoder(spec.value)
        for batch in slices(batches, "text", 1 << 20):
            rows = []
            for row, doc_id, number, text in zip(*(batch.column(c).to_pylist() for c in ("row", "doc_id", "number", "text"))):
                p = Part.of(encoder, text)
                tail = p.tail and {"text": p.tail.text, "tokens": p.tail.tokens.tobytes()}
                rows.append({
                    "row": row, "doc_id": doc_id, "number": number, "middle": p.middle,
                    "head": {"text": p.head.text, "tokens": p.head.tokens.tobytes()}, "tail": tail,
                })
            run = pa.struct([("text", pa.string()), ("tokens", pa.binary())])
            schema = pa.schema([("row", pa.int64()), ("doc_id", pa.int64()), ("number", pa.int64()), ("head", run), ("middle", pa.binary()), ("tail", run)])
            yield pa.RecordBatch.from_pylist(rows, schema)

    def joined(table: pa.Table) -> pa.Table:
        def run(x: dict | None) -> Run | None:
            return x and Run(x["text"], np.frombuffer(x["tokens"], np.int64).reshape(-1, 3))

        rows = sorted(table.to_pylist(), key=lambda r: r["number"])
        found = join_parts([Part(run(r["head"]), r["middle"], run(r["tail"])) for r in rows], worker_encoder(spec.value).tokenizer)
        return pa.table({"doc_id": pa.array([rows[0]["doc_id"]], pa.int64()), "ids": pa.array([found.ids], pa.binary())})

    rows = docs.select(F.col("doc_id").cast("long"), "text")
    long = F.coalesce(F.length("text") > part, F.lit(False))
    short = rows.where(~long).mapInArrow(whole, "doc_id long, ids binary")
    cut = rows.where(long).withColumn("row", F.monotonically_increasing_id()).select(
        "row", "doc_id", "text",
        F.explode(F.sequence(F.lit(0), F.floor((F.length("text") - 1) / part))).alias("number"),
    ).select("row", "doc_id", "number", F.substring("text", F.col("number").cast("int") * part + 1, F.lit(part)).alias("text"))
    schema = f"row long, doc_id long, number long, head {_RUN}, middle binary, tail {_RUN}"
    # One document's parts meet in one task: together they are no larger than the row they came from.
    long_ids = cut.repartition("row", "number").mapInArrow(parts, schema).groupBy("row").applyInArrow(joined, "doc_id long, ids binary")
    return short.unionByName(long_ids)


def decode(encoded: DataFrame, tokenizer: str) -> DataFrame:
    """Add ``decoded``: each row's ``ids`` as the library decodes them, special
    tokens included. Null ids decode to the empty text."""
    known = Tokenizer.from_file(tokenizer)
    # Without a decoder the library puts spaces between tokens, so tasks need their names only.
    spaced = known.decoder is None
    names = [known.id_to_token(i) or "" for i in range(known.get_vocab_size(with_added_tokens=True))] if spaced else read_spec(tokenizer)
    shared = encoded.sparkSession.sparkContext.broadcast(names)

    def texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        named = shared.value
        decoder = None if spaced else Tokenizer.from_str(named)
        for batch in slices(batches, "ids", 4 << 20):
            ids = [np.frombuffer(x or b"", "<u4").tolist() for x in batch.column("ids").to_pylist()]
            out = [" ".join(map(named.__getitem__, x)) for x in ids] if spaced else decoder.decode_batch(ids, skip_special_tokens=False)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(out, pa.string())], names=[*batch.schema.names, "decoded"])

    return encoded.mapInArrow(texts, schema_with(encoded, decoded="string"))
