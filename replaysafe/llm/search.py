"""Ranking of all documents for a set of text items, without a document index.

The terms of all items form one Aho-Corasick automaton, with a blank at both ends
of each, so that only whole terms match. It reads every text once and reports each
occurrence; the numbers it gives lead to the items that hold the term. One scan
gathers the statistics of the whole table, a second one the scores. Each task keeps
the best documents of each item, so few rows leave it. More items than one automaton
may hold are searched block by block.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from replaysafe.llm.arrow import slices
from replaysafe.operators.joins import join_small
from replaysafe.storage import persist

#: Text of the items in one automaton, which takes about fifty times as much memory.
BLOCK_BYTES = 1 << 20
#: Scores held at once: documents times items.
CELLS = 1 << 21
#: Stands for a null id, which comes last among equal scores.
LAST = (1 << 63) - 1
#: Bytes of terms as they are, A-Z in lower case, all others as blanks.
_FOLD = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()


def folded(text: str | None) -> bytes:
    """The terms of ``text`` in UTF-8 with blanks between them: runs of ASCII
    letters, digits and all characters beyond ASCII."""
    return (text or "").encode().translate(_FOLD)


@dataclass
class TermScan:
    """An automaton of the terms of a block of items. ``items`` and ``repeats``
    list, for term t from ``first[t]`` on, the items with it and how often."""

    automaton: ahocorasick.Automaton
    first: np.ndarray
    items: np.ndarray
    repeats: np.ndarray
    n_items: int

    @classmethod
    def of(cls, texts: list[str | None]) -> TermScan:
        numbers: dict[bytes, int] = {}
        pairs = [(numbers.setdefault(t, len(numbers)), k) for k, text in enumerate(texts) for t in folded(text).split()]
        automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for term, number in numbers.items():
            automaton.add_word(f" {term.decode('latin-1')} ", number)
        automaton.make_automaton()
        distinct, repeats = np.unique(np.array(pairs, np.int64).reshape(-1, 2), axis=0, return_counts=True)
        first = np.searchsorted(distinct[:, 0], np.arange(len(numbers) + 1))
        return cls(automaton, first, distinct[:, 1], repeats, len(texts))

    @property
    def n_terms(self) -> int:
        return len(self.first) - 1

    def count(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Each text's number of terms, and how often the items' terms are in it:
        arrays of texts, terms and occurrences."""
        sizes, hits, ends = [], [], []
        for text in texts:
            text = folded(text)
            sizes.append(len(text.split()))
            if self.n_terms:
                hits += [term for _, term in self.automaton.iter(f" {text.decode('latin-1')} ")]
            ends.append(len(hits))
        text = np.repeat(np.arange(len(texts)), np.diff([0, *ends]))
        found, tf = np.unique(text * max(1, self.n_terms) + np.array(hits, np.int64), return_counts=True)
        return np.array(sizes, np.int64), *np.divmod(found, max(1, self.n_terms)), tf


@dataclass
class Weights:
    """The whole table's statistics: documents with terms, all their terms, and
    each item term's weight."""

    docs: int
    terms: int
    weight: np.ndarray

    def scores(self, scan: TermScan, sizes: np.ndarray, text: np.ndarray, term: np.ndarray, tf: np.ndarray) -> np.ndarray:
        """The score of each text (rows) for each item (columns)."""
        length = 75 + 25 * sizes * self.docs // max(1, self.terms)
        part = self.weight[term] * (1_000_000_000 * tf // (1000 * tf + 12 * length[text]))
        n = scan.first[term + 1] - scan.first[term]
        at = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + np.repeat(scan.first[term], n)
        out = np.zeros((len(sizes), scan.n_items), np.int64)
        np.add.at(out, (np.repeat(text, n), scan.items[at]), np.repeat(part, n) * scan.repeats[at])
        return out


class Best:
    """The ``top`` documents of each item so far: by score, then by id."""

    def __init__(self, top: int, n_items: int):
        self.top = top
        self.rows = np.zeros((3, 0), np.int64)  # item, score, id
        self.bar = np.ones(n_items, np.int64)

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        text, item = np.nonzero(scores >= self.bar)
        rows = np.concatenate([self.rows, [item, scores[text, item], ids[text]]], axis=1)
        rows = rows[:, np.lexsort((rows[2], -rows[1], rows[0]))]
        rank = np.arange(rows.shape[1]) - np.searchsorted(rows[0], rows[0])
        self.rows = rows[:, rank < self.top]
        last = rows[:, rank == self.top - 1]
        self.bar[last[0]] = last[1]


def _statistics(docs: DataFrame, scan: TermScan) -> Weights:
    shared = docs.sparkSession.sparkContext.broadcast(scan)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scan, n, terms = shared.value, 0, 0
        held = np.zeros(scan.n_terms, np.int64)
        for batch in slices(batches, "text"):
            sizes, _, term, _ = scan.count(batch.column("text").to_pylist())
            n, terms = n + int((sizes > 0).sum()), terms + int(sizes.sum())
            held += np.bincount(term, minlength=scan.n_terms)
        some = np.flatnonzero(held)
        yield pa.RecordBatch.from_pydict({"term": [-2, -1, *some.tolist()], "n": [n, terms, *held[some].tolist()]})

    found = docs.select("text").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n")).collect()  # a row per term
    of = dict(map(tuple, found))
    n = of.get(-2, 0)
    df = np.array([of.get(t, 0) for t in range(scan.n_terms)], np.float64)
    return Weights(n, of.get(-1, 0), np.floor(1000 * np.log((2 * n + 2) / (2 * df + 1))).astype(np.int64))


def _search(docs: DataFrame, numbers: list[int], texts: list[str | None], top: int) -> DataFrame:
    scan = TermScan.of(texts)
    shared = docs.sparkSession.sparkContext.broadcast((scan, _statistics(docs, scan), np.array(numbers, np.int64)))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scan, weights, numbers = shared.value
        best, step = Best(top, scan.n_items), max(1, CELLS // scan.n_items)
        for batch in slices(batches, "text"):
            for k in range(0, batch.num_rows, step):
                part = batch.slice(k, step)
                best.add(weights.scores(scan, *scan.count(part.column("text").to_pylist())), part.column("doc_id").to_numpy())
        item, found, ids = best.rows
        yield pa.RecordBatch.from_arrays([pa.array(numbers[item]), pa.array(ids), pa.array(found)], names=["item", "doc_id", "score"])

    rows = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(LAST)).alias("doc_id"), "text")
    return rows.mapInArrow(score, "item long, doc_id long, score long")


def _blocks(items: DataFrame, block_bytes: int) -> Iterator[tuple[list[int], list[str | None]]]:
    numbers, texts, held = [], [], 0
    for number, text in items.select("item", "text").toLocalIterator():
        numbers.append(number)
        texts.append(text)
        held += len((text or "").encode()) + 64
        if held >= block_bytes:
            yield numbers, texts
            numbers, texts, held = [], [], 0
    if numbers:
        yield numbers, texts


def rank(docs: DataFrame, items: DataFrame, top: int = 20, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """The ``top`` documents of ``docs`` (doc_id, text) for each row of ``items``
    (item_id, text): item_id, rank from 1, doc_id and score, best first.

    A rare term weighs more, further occurrences add less and less, and long
    documents gain less by each. Scores are whole numbers, the same on every
    machine. Equal scores go by ``doc_id``, null last. Items and documents without
    a common term are not paired; null and empty texts have no terms. Repeated
    items are searched each, repeated documents ranked each.
    """
    spark = docs.sparkSession
    items = persist(items.select(F.monotonically_increasing_id().alias("item"), "item_id", "text"), spark, "items")
    found = spark.createDataFrame([], "item long, doc_id long, score long")
    for numbers, texts in _blocks(items, block_bytes):
        found = found.unionByName(_search(docs, numbers, texts, top))
    order = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")  # ``top`` rows from each task
    best = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    named = join_small(best, items.select("item", "item_id"), ["item"])
    return named.select("item_id", "rank", F.nullif("doc_id", F.lit(LAST)).alias("doc_id"), "score")
