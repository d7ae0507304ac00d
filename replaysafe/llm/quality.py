"""A quality classifier made of a few weighted rules.

Shallow trees are grown on statistics of labelled texts. Each path from a root to
a node is a rule, such as "symbols over 4 % and under 80 words a line". A
logistic regression with a lasso penalty weighs the rules and drops most of them.
What is left compiles into one Spark column expression over the statistics.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from replaysafe.llm.arrow import schema_with, slices
from replaysafe.llm.statistics import SYMBOLS, repeated_words
from replaysafe.storage import persist

STATISTICS = ("words", "word_length", "symbols", "capitals", "calls", "distinct", "repeats", "line_words")
#: Most labelled documents that trees and weights are fitted on.
SAMPLE = 20_000
TREES, DEPTH, LASSO = 20, 3, 0.002
_CAPITALS = bytes(range(65, 91))


def describe(text: str | None) -> tuple[float, ...]:
    """The values of STATISTICS; all 0 for a text without words."""
    raw = (text or "").encode()
    words = raw.split()
    n = len(words)
    if not n:
        return (0.0,) * len(STATISTICS)
    size = sum(map(len, words))
    return (
        n, size / n, sum(raw.count(c.encode()) for c in SYMBOLS) / size, (len(raw) - len(raw.translate(None, _CAPITALS))) / size,
        raw.count(b"!") / n, len(set(words)) / n, repeated_words(words) / n, n / (1 + raw.strip().count(b"\n")),
    )


def add_statistics(docs: DataFrame) -> DataFrame:
    """``docs`` with ``_stats``, the statistics of ``text``, in its place."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            found = pa.array([describe(t) for t in batch.column("text").to_pylist()], pa.list_(pa.float64()))
            names = [n for n in batch.schema.names if n != "text"]
            yield pa.RecordBatch.from_arrays([*map(batch.column, names), found], names=[*names, "_stats"])

    return docs.mapInArrow(add, schema_with(docs, ("text",), _stats="array<double>"))


#: A condition is a statistic's number, whether it must be above, and the threshold.
Condition = tuple[int, bool, float]


@dataclass(frozen=True)
class RuleEnsemble:
    """Weighted rules; ``intercept`` alone scores a text that meets none."""

    intercept: float
    rules: tuple[tuple[float, tuple[Condition, ...]], ...] = ()

    def score(self, stats: str = "_stats") -> Column:
        """The chance of label 1 as a column expression."""
        weighted = [F.when(holds(rule, stats), w).otherwise(0.0) for w, rule in self.rules]
        total = reduce(lambda a, b: a + b, weighted, F.lit(self.intercept))
        return 1 / (1 + F.exp(-total))

    def __str__(self) -> str:
        say = lambda c: f"{STATISTICS[c[0]]} {'>' if c[1] else '<='} {c[2]:.4g}"
        return "\n".join([f"{self.intercept:+.3f}", *(f"{w:+.3f} if {' and '.join(map(say, r))}" for w, r in self.rules)])


def holds(rule: tuple[Condition, ...], stats: str = "_stats") -> Column:
    tests = [F.col(stats)[i] > t if above else F.col(stats)[i] <= t for i, above, t in rule]
    return reduce(lambda a, b: a & b, tests)


def _paths(node, path: tuple[Condition, ...] = ()) -> Iterator[tuple[Condition, ...]]:
    """The rules of a tree: a simplified path to each node below the root."""
    if path:
        tightest: dict[tuple[int, bool], float] = {}
        for i, above, t in path:
            tightest[i, above] = (max if above else min)(t, tightest.get((i, above), t))
        yield tuple(sorted((i, above, t) for (i, above), t in tightest.items()))
    if node.subtreeDepth():
        i, t = node.split().featureIndex(), node.split().threshold()
        yield from _paths(node.leftChild(), (*path, (i, False, t)))
        yield from _paths(node.rightChild(), (*path, (i, True, t)))


def fit(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> RuleEnsemble:
    """Fit on the texts of ``docs`` that ``labels`` (doc_id, label) marks 0 or 1.

    At most ``sample`` labelled documents are used, chosen by a hash of their
    id. Null labels are left out. With one label only, or none, the score is
    the same for every text: near that label, or a half.
    """
    marked = labels.where(F.col("label").isin(0, 1)).select("doc_id", F.col("label").cast("double").alias("label"))
    chosen = marked.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
    rows = add_statistics(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id"))  # at most ``sample`` rows
    rows = persist(rows, docs.sparkSession, "labelled-statistics")
    ones, n = rows.agg(F.coalesce(F.sum("label"), F.lit(0.0)), F.count("*")).first()
    if ones in (0, n):
        return RuleEnsemble(math.log((ones + 1) / (n - ones + 1)))
    assembled = VectorAssembler(inputCols=list(STATISTICS), outputCol="features").transform(
        rows.select("label", *[F.col("_stats")[i].alias(c) for i, c in enumerate(STATISTICS)], "_stats")
    )
    forest = RandomForestClassifier(numTrees=TREES, maxDepth=DEPTH, seed=1, featureSubsetStrategy="onethird").fit(assembled)
    rules = sorted({rule for tree in forest.trees for rule in _paths(tree._java_obj.rootNode())})
    if not rules:
        return RuleEnsemble(math.log(ones / (n - ones)))
    met = F.array(*[F.when(holds(r), 1.0).otherwise(0.0) for r in rules])
    from pyspark.ml.functions import array_to_vector

    weights = LogisticRegression(elasticNetParam=1.0, regParam=LASSO, maxIter=60).fit(
        rows.select("label", array_to_vector(met).alias("features"))
    )
    used = [(float(w), r) for w, r in zip(np.asarray(weights.coefficients.toArray()), rules) if w]
    return RuleEnsemble(float(weights.intercept), tuple(used))


def score(docs: DataFrame, model: RuleEnsemble) -> DataFrame:
    """``docs`` with its ``text`` replaced by ``score``. Null and empty texts are
    scored as texts without words; repeated rows alike."""
    return add_statistics(docs.drop("score", "_stats")).withColumn("score", model.score()).drop("_stats")
