"""Removal of passages that an earlier document holds already.

Every run of ``size`` words, a window, gets a Rabin-Karp hash: a polynomial over
its words' hashes, taken from running sums, so its cost doesn't grow with ``size``.
Windows are dealt out by their hash into buckets of bounded size, packed as arrays,
and compared there. What comes back to a document are the hashes of its windows
that a document with a smaller id has too. Windows that overlap or touch merge into
the longest runs of words to remove.

A passage that a third of all documents share does not gather in one task: within
each batch only its first document asks about it. The others of that batch know
already that an earlier document has it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from replaysafe.llm.arrow import schema_with, slices, whole_row
from replaysafe.storage import persist

WORDS = 13
#: Text whose windows share a bucket: about two million of them, 80 MB in a task.
BUCKET_BYTES = 12 << 20
#: Text handled at once in a task.
STEP_BYTES = 3 << 20
#: Stands for a null id, which comes after all others.
LAST = (1 << 63) - 1
_BLANK = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_BASE, _BACK = 0x9E3779B97F4A7C15, pow(0x9E3779B97F4A7C15, -1, 1 << 64)
_MASK = np.array([0xFFFFFFFFFFFFFFFF >> 64 - 8 * n if n else 0 for n in range(9)], np.uint64)


def word_spans(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The bytes of all ``texts`` in a row, where their words begin and end, and
    the number of each text's first word, with the number of words at the end."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    at = np.frombuffer(texts.buffers()[1], np.int64, len(texts) + 1, texts.offset * 8)
    raw = np.zeros(int(at[-1] - at[0]) + 8, np.uint8)  # eight more, so that each word can be read in eights
    if len(raw) > 8:
        raw[:-8] = np.frombuffer(texts.buffers()[2], np.uint8)[at[0] : at[-1]]
    at = at - at[0]
    black = ~_BLANK[raw[:-8]]
    before, after = np.roll(black, 1), np.roll(black, -1)
    inner = at[at < len(black)]
    before[inner], after[inner - 1] = False, False
    starts, ends = np.flatnonzero(black & ~before), np.flatnonzero(black & ~after) + 1
    return raw, starts, ends, np.searchsorted(starts, at)


def word_hashes(raw: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word, eight bytes at a time."""
    eights = np.ndarray(len(raw) - 7, np.uint64, raw, strides=(1,))
    out = (ends - starts).astype(np.uint64)
    which, at, left = slice(None), starts, ends - starts
    while len(at):
        x = (out[which] ^ (eights[at] & _MASK[np.minimum(left, 8)])) * np.uint64(0xC2B2AE3D27D4EB4F)
        x ^= x >> np.uint64(32)
        out[which] = x * np.uint64(0xBF58476D1CE4E5B9)
        more = left > 8
        which = np.flatnonzero(more) if isinstance(which, slice) else which[more]
        at, left = at[more] + 8, left[more] - 8
    return out ^ (out >> np.uint64(29))


def window_hashes(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The Rabin-Karp hashes of each text's windows, in order, and the number of
    each text's first one."""
    raw, starts, ends, first = word_spans(texts)
    words, count = word_hashes(raw, starts, ends), len(starts)
    if count < size:
        return np.zeros(0, np.uint64), np.zeros(len(first), np.int64)
    up = np.cumprod(np.full(count, _BASE, np.uint64))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words * up)])
    rolled = (sums[size:] - sums[:-size]) * np.cumprod(np.full(count - size + 1, _BACK, np.uint64))
    windows = np.maximum(np.diff(first) - size + 1, 0)
    inside = np.zeros(count + 1, np.int8)  # a window that runs into the next text is none
    some = windows > 0
    inside[first[:-1][some]] = 1
    inside[first[:-1][some] + windows[some]] -= 1
    inside = np.cumsum(inside[:-1]).astype(bool)[: len(rolled)]
    return rolled[inside], np.concatenate([[0], np.cumsum(windows)])


def earlier_elsewhere(hashes: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Whether a smaller id has the same hash."""
    order = np.argsort(hashes, kind="stable")
    found, sorted_ids = hashes[order], ids[order]
    starts = np.flatnonzero(np.concatenate([[True], found[1:] != found[:-1]])) if len(found) else np.zeros(0, np.int64)
    least = np.repeat(np.minimum.reduceat(sorted_ids, starts), np.diff([*starts, len(found)])) if len(found) else sorted_ids
    out = np.zeros(len(hashes), bool)
    out[order] = sorted_ids > least
    return out


def short(hashes: np.ndarray) -> np.ndarray:
    """The low seven bytes of each hash. A bucket fixes high bits of the eighth, so
    little is lost by leaving it out."""
    return np.ascontiguousarray(hashes.view(np.uint8).reshape(-1, 8)[:, :7])


def from_short(raw: bytes) -> np.ndarray:
    out = np.zeros((len(raw) // 7, 8), np.uint8)
    out[:, :7] = np.frombuffer(raw, np.uint8).reshape(-1, 7)
    return out.view(np.uint64).ravel()


def _grouped(values: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The rows of ``values`` cut at ``ends`` into binary values."""
    offsets = np.concatenate([[0], ends]).astype(np.int32) * (values.itemsize * values[:1].size if len(values) else 1)
    return pa.BinaryArray.from_buffers(pa.binary(), len(ends), [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(values))])


def _by_text(hashes: np.ndarray, ids: np.ndarray, marks: np.ndarray) -> pa.RecordBatch:
    """A row per text (id, mark) with its distinct hashes."""
    order = np.lexsort((hashes, marks, ids))
    hashes, ids, marks = hashes[order], ids[order], marks[order]
    text = np.concatenate([[True], (ids[1:] != ids[:-1]) | (marks[1:] != marks[:-1])])[: len(ids)]
    new = text | np.concatenate([[True], hashes[1:] != hashes[:-1]])[: len(ids)]
    starts, kept = np.flatnonzero(text), np.cumsum(new)
    ends = kept[np.append(starts[1:], len(ids)) - 1] if len(starts) else starts
    return pa.RecordBatch.from_arrays([pa.array(ids[starts]), pa.array(marks[starts]), _grouped(short(hashes[new]), ends)], names=["id", "mark", "hashes"])


def repeated_windows(docs: DataFrame, size: int, buckets: int) -> DataFrame:
    """For each text of ``docs`` (id, mark, text) the hashes of its windows that a
    text with a smaller id holds: id, mark, hashes.

    A batch of texts sends each bucket one row: the batch's number, its texts, how many
    windows each has there, and their hashes. Back comes the same row with the repeated
    windows only. What a batch knows by itself is sent as such a row too, marked as
    ``known``. So rows grow with batches and not with texts times buckets.
    """
    names = ["bucket", "known", "batch", "id", "mark", "n", "hashes"]

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for batch in slices(batches, "text", STEP_BYTES):
            number += 1
            hashes, first = window_hashes(batch.column("text"), size)
            ids, marks = (batch.column(c).to_numpy() for c in ("id", "mark"))
            text = np.repeat(np.arange(len(ids), dtype=np.int32), np.diff(first))
            known = earlier_elsewhere(hashes, ids[text])
            for own in (True, False):
                mine, of = hashes[known == own], text[known == own]
                if own:
                    to = np.full(len(mine), number % buckets)
                else:
                    to = (mine >> np.uint64(32)).astype(np.int64) * buckets >> 32
                    order = np.argsort(to, kind="stable")
                    to, mine, of = to[order], mine[order], of[order]
                if len(to):
                    yield pa.RecordBatch.from_arrays(_packed(to, of, ids, marks, mine, own, number), names=names)

    def compare(rows: pa.Table) -> pa.Table:
        rows = rows.select(names[2:] + ["known"]).combine_chunks()
        asks, known = rows.filter(pc.invert(rows["known"])), rows.filter(rows["known"])
        read = lambda c, kind: np.frombuffer(b"".join(asks[c].to_pylist()), kind)
        n, hashes = read("n", np.int32), from_short(b"".join(asks["hashes"].to_pylist()))
        ids, marks, text = read("id", np.int64), read("mark", np.int32), np.repeat(np.arange(len(n)), n)
        found = earlier_elsewhere(hashes, ids[text])
        row = np.repeat(np.arange(len(asks)), [len(x) // 4 for x in asks["n"].to_pylist()])[text[found]]
        columns = _packed(row, text[found], ids, marks, hashes[found], False, 0)
        number = asks["batch"].to_numpy()[columns[0].to_numpy()]
        answers = pa.table([pa.array(number), *columns[3:]], names=names[2:])
        return pa.concat_tables([answers, known.select(names[2:])])

    def gather(rows: pa.Table) -> pa.Table:
        read = lambda c, kind: np.frombuffer(b"".join(rows[c].to_pylist()), kind)
        n = read("n", np.int32)
        hashes = from_short(b"".join(rows["hashes"].to_pylist()))
        return pa.Table.from_batches([_by_text(hashes, np.repeat(read("id", np.int64), n), np.repeat(read("mark", np.int32), n))])

    packed = "batch long, id binary, mark binary, n binary, hashes binary"
    answers = docs.mapInArrow(ask, f"bucket long, known boolean, {packed}").groupBy("bucket").applyInArrow(compare, packed)
    return answers.groupBy("batch").applyInArrow(gather, "id long, mark int, hashes binary")


def _packed(to: np.ndarray, text: np.ndarray, ids: np.ndarray, marks: np.ndarray, hashes: np.ndarray, known: bool, number: int) -> list[pa.Array]:
    """A row for each run of equal values in ``to``; within it, texts come in runs."""
    first = np.ones(len(to), bool)
    first[1:] = to[1:] != to[:-1]
    run = first.copy()
    run[1:] |= text[1:] != text[:-1]
    starts, runs = np.flatnonzero(first), np.flatnonzero(run)
    ends = np.append(starts[1:], len(to)) if len(starts) else starts
    run_ends, counts = np.searchsorted(runs, ends), np.diff(np.append(runs, len(to))).astype(np.int32)
    return [
        pa.array(to[starts].astype(np.int64)), pa.array(np.full(len(starts), known)), pa.array(np.full(len(starts), number, np.int64)),
        _grouped(ids[text[runs]], run_ends), _grouped(marks[text[runs]], run_ends), _grouped(counts[: len(runs)], run_ends), _grouped(short(hashes), ends),
    ]


def runs_to_remove(repeated: np.ndarray, size: int) -> list[tuple[int, int]]:
    """The longest runs of words, as (start, end), that ``repeated`` windows cover."""
    at = np.flatnonzero(repeated)
    if not len(at):
        return []
    apart = np.flatnonzero(np.diff(at) > size)
    return list(zip(at[np.concatenate([[0], apart + 1])].tolist(), (at[np.concatenate([apart, [-1]])] + size).tolist()))


def _cut(text: str | None, runs: list[tuple[int, int]]) -> tuple[str, int, int]:
    words, kept, last = (text or "").encode().split(), [], 0
    for start, end in runs:
        kept += words[last:start]
        last = end
    kept += words[last:]
    return b" ".join(kept).decode(), len(words), len(words) - len(kept)


def drop_repeated_passages(docs: DataFrame, size: int = WORDS, bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """``docs`` without the words that lie in a run of ``size`` words which also
    starts in a document with a smaller ``doc_id``. Runs are compared on the texts
    as given. ``text`` becomes the words left, with a blank between them; ``n_words``
    and ``n_removed`` are added. Words are what ASCII white space separates.

    Null, empty and short texts lose nothing; null becomes the empty text. A null id
    comes after all others. Documents with the same id, repeated rows among them,
    take nothing from each other. Other columns stay, except ones named like the
    added. Hashes have 61 to 64 bits: among a trillion words about one window in ten
    million is taken for another.
    """
    rows = docs.select(
        F.coalesce(F.col("doc_id").cast("long"), F.lit(LAST)).alias("id"), F.hash("text").alias("mark"), "text",
        whole_row(docs, ("text", "n_words", "n_removed")),
    )
    total = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    found = repeated_windows(rows.select("id", "mark", "text"), size, 1 + total // bucket_bytes)
    found = persist(found, docs.sparkSession, "repeated-windows").groupBy("id", "mark").agg(F.collect_set("hashes").alias("repeated"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", STEP_BYTES):
            texts, repeated = batch.column("text"), batch.column("repeated").to_pylist()
            some = [k for k, r in enumerate(repeated) if r]
            hashes, first = window_hashes(texts.take(pa.array(some, pa.int64())), size)
            runs: list[list[tuple[int, int]]] = [[] for _ in repeated]
            for k, a, b in zip(some, first, first[1:]):
                runs[k] = runs_to_remove(np.isin(hashes[a:b] << np.uint64(8), from_short(b"".join(repeated[k])) << np.uint64(8)), size)
            text, n_words, n_removed = zip(*map(_cut, texts.to_pylist(), runs))
            yield pa.RecordBatch.from_arrays(
                [batch.column("_row"), pa.array(text, pa.string()), pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64())],
                names=["_row", "text", "n_words", "n_removed"],
            )

    # A merge join at every size: neither side has a bound.
    both = rows.join(found.hint("merge"), ["id", "mark"], "left").select("_row", "text", "repeated")
    done = both.mapInArrow(cut, schema_with(both, ("text", "repeated"), text="string", n_words="long", n_removed="long"))
    return done.select("_row.*", "text", "n_words", "n_removed")
