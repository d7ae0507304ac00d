"""Language identification with a convolutional network over bytes.

Filters two to four bytes wide slide over windows of a text, each window keeps
every filter's greatest response, and a softmax layer turns these into languages.
A filter is stored as a table of weights for each of its bytes, so a response is a
few look-ups and sums. The network is trained in numpy on windows of labelled
texts; all windows of a text are then averaged.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from replaysafe.llm.arrow import schema_with, slices
from replaysafe.operators.joins import join_small
from replaysafe.storage import persist

WIDTHS, FILTERS = (2, 3, 4), 16
WINDOW = 256
#: Most labelled texts to learn from in each language, one window of each.
SAMPLE = 2_000
EPOCHS, BATCH, RATE = 12, 64, 0.01
UNKNOWN = "und"


def windows(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """All texts in lower case as rows of WINDOW bytes, blanks at the end, and
    the number of each text's first row."""
    raw = [t.lower().encode() for t in texts]
    counts = [max(1, -(-len(b) // WINDOW)) for b in raw]
    padded = b"".join(b.ljust(n * WINDOW) for b, n in zip(raw, counts))
    return np.frombuffer(padded, np.uint8).reshape(-1, WINDOW), np.cumsum([0, *counts[:-1]])


@dataclass
class ByteNetwork:
    languages: list[str]
    tables: list[np.ndarray]  # for each width: (bytes of the filter, 256, FILTERS)
    dense: np.ndarray
    bias: np.ndarray

    @classmethod
    def new(cls, languages: list[str], rng: np.random.Generator) -> ByteNetwork:
        tables = [rng.normal(0, 0.1, (w, 256, FILTERS)).astype(np.float32) for w in WIDTHS]
        dense = rng.normal(0, 0.1, (len(WIDTHS) * FILTERS, len(languages))).astype(np.float32)
        return cls(languages, tables, dense, np.zeros(len(languages), np.float32))

    def responses(self, rows: np.ndarray) -> list[np.ndarray]:
        """Each width's responses: (rows, places, FILTERS)."""
        out = []
        for table in self.tables:
            places = rows.shape[1] - len(table) + 1
            total = table[0][rows[:, :places]]
            for k in range(1, len(table)):
                total += table[k][rows[:, k : k + places]]
            out.append(total)
        return out

    def probabilities(self, rows: np.ndarray, step: int = 512) -> np.ndarray:
        out = [np.empty((0, len(self.languages)), np.float32)]
        for k in range(0, len(rows), step):
            pooled = np.concatenate([r.max(axis=1) for r in self.responses(rows[k : k + step])], axis=1)
            out.append(_softmax(pooled @ self.dense + self.bias))
        return np.concatenate(out)

    def gradients(self, rows: np.ndarray, wanted: np.ndarray) -> list[np.ndarray]:
        """Of the mean cross-entropy. Only the place of a filter's greatest
        response has a part in it."""
        responses = self.responses(rows)
        best = [r.argmax(axis=1) for r in responses]
        pooled = np.concatenate([np.take_along_axis(r, b[:, None], 1)[:, 0] for r, b in zip(responses, best)], axis=1)
        error = _softmax(pooled @ self.dense + self.bias)
        error[np.arange(len(rows)), wanted] -= 1
        error /= len(rows)
        back = (error @ self.dense.T).reshape(len(rows), len(WIDTHS), FILTERS)
        out = []
        for i, (table, places) in enumerate(zip(self.tables, best)):
            change = np.zeros_like(table)
            for k in range(len(table)):
                seen = np.take_along_axis(rows, places + k, 1)
                np.add.at(change[k], (seen, np.arange(FILTERS)[None]), back[:, i])
            out.append(change)
        return [*out, pooled.T @ error, error.sum(axis=0)]


def _softmax(x: np.ndarray) -> np.ndarray:
    x = np.exp(x - x.max(axis=1, keepdims=True))
    return x / x.sum(axis=1, keepdims=True)


def train(rows: np.ndarray, wanted: np.ndarray, languages: list[str], epochs: int = EPOCHS, seed: int = 1) -> ByteNetwork:
    """Adam on batches of windows; the result depends on the input and seed only."""
    rng = np.random.default_rng(seed)
    net = ByteNetwork.new(languages, rng)
    weights = [*net.tables, net.dense, net.bias]
    first, second = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    step = 0
    for _ in range(epochs):
        order = rng.permutation(len(rows))
        for k in range(0, len(rows), BATCH):
            step += 1
            mine = order[k : k + BATCH]
            for w, m, v, g in zip(weights, first, second, net.gradients(rows[mine], wanted[mine])):
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                w -= RATE * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    return net


def choose(labelled: DataFrame, sample: int = SAMPLE) -> DataFrame:
    """``lang``, ``text`` and ``mixed`` (the whole text's hash): a window from each
    of at most ``sample`` different texts of every language in ``labelled``.

    Texts are chosen by the hash, which also sets the window's place. Each
    language first keeps the range of hashes in which somewhat more than enough
    of its texts are expected, so only few rows are sorted, however common it is.
    """
    usable = labelled.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    hashed = usable.select("lang", "text", F.xxhash64("text").alias("mixed"))
    sizes = hashed.groupBy("lang").agg(F.approx_count_distinct("mixed", 0.02).alias("_texts"))
    # The count is a few hundredths off at most, and the range holds by chance a few roots of ``sample`` less.
    part = F.lit(1.2 * sample + 10 * sample**0.5 + 10) / F.col("_texts")
    sizes = persist(sizes.select("lang", part.alias("_part")), labelled.sparkSession, "language-sizes")
    near = join_small(hashed, sizes, ["lang"]).where(F.col("mixed") / F.lit(2.0**64) + 0.5 <= F.col("_part"))
    start = F.pmod("mixed", F.greatest(F.length("text") - WINDOW, F.lit(1))).cast("int") + 1
    windowed = near.select("lang", "mixed", F.substring("text", start, F.lit(WINDOW)).alias("text")).distinct()
    place = F.row_number().over(Window.partitionBy("lang").orderBy("mixed", "text"))
    return windowed.withColumn("_place", place).where(F.col("_place") <= sample).select("lang", "text", "mixed")


def fit(labelled: DataFrame, sample: int = SAMPLE, epochs: int = EPOCHS) -> ByteNetwork | None:
    """Learn from ``text`` and ``lang`` of ``labelled``, at most ``sample``
    different texts of each language, so that a rare language is learnt beside
    common ones and copies count once. Rows with a null language or without
    letters are left out; None if no row is left."""
    rows = choose(labelled, sample).collect()  # at most ``sample`` short windows a language
    if not rows:
        return None
    rows.sort(key=lambda r: (r.mixed, r.lang))
    languages = sorted({r.lang for r in rows})
    data = np.stack([windows([r.text])[0][0] for r in rows])
    return train(data, np.array([languages.index(r.lang) for r in rows]), languages, epochs)


def identify(docs: DataFrame, network: ByteNetwork | None) -> DataFrame:
    """``docs`` with its ``text`` replaced by ``lang_pred`` and ``score``, the
    chance of that language, averaged over all windows of the text. A null text
    or one without letters is ``und`` with score 0, as is every text without a
    network. Repeated rows get the same answer."""
    shared = docs.sparkSession.sparkContext.broadcast(network)
    docs = docs.drop("lang_pred", "score")

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        net = shared.value
        for batch in slices(batches, "text", 4 << 20):
            texts = batch.column("text").to_pylist()
            known = [k for k, t in enumerate(texts) if net and t and any(map(str.isalpha, t))]
            names, scores = [UNKNOWN] * len(texts), [0.0] * len(texts)
            if known:
                rows, starts = windows([texts[k] for k in known])
                total = np.add.reduceat(net.probabilities(rows), starts, axis=0)
                share = total / total.sum(axis=1, keepdims=True)
                for k, best, p in zip(known, share.argmax(axis=1).tolist(), share.max(axis=1).tolist()):
                    names[k], scores[k] = net.languages[best], min(1.0, p)
            kept = [n for n in batch.schema.names if n != "text"]
            yield pa.RecordBatch.from_arrays(
                [*map(batch.column, kept), pa.array(names, pa.string()), pa.array(scores, pa.float64())], names=[*kept, "lang_pred", "score"]
            )

    return docs.mapInArrow(label, schema_with(docs, ("text",), lang_pred="string", score="double"))
