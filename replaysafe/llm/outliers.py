"""Quality rules with robust multivariate outliers.

Documents that fail the plain rules go first. For the others, each language and
source gets a minimum-covariance-determinant estimate of its statistics: the mean
and covariance of the three quarters of its documents that lie most tightly
together. It is blended with the estimate of the whole language, which weighs less
the more documents the source has. A document whose Mahalanobis distance from the
blend is beyond what the chi-square distribution allows is rejected.

The estimate starts from medians and improves in concentration steps over all
documents: measure distances, keep the nearest three quarters of each group, and
take their mean and covariance. Each step is a few grouped sums, so a group may
hold any part of the corpus. The covariance gets a least spread in each
direction, since most texts have no symbols or repeats at all.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from replaysafe.llm.arrow import whole_row
from replaysafe.llm.statistics import COUNTS, count_texts
from replaysafe.operators.joins import join_small
from replaysafe.storage import persist

#: Least standard deviation of each transformed statistic, small enough for each to
#: reject a text alone within what the plain rules let pass.
SPREAD = {"length": 0.035, "symbols": 0.03, "lines": 0.08, "repeats": 0.07}
CENTRAL = 0.75
STEPS = 4
#: Chance that a document of the estimated distribution is rejected.
TAIL = 1e-6
#: Documents at which a source's own estimate weighs as much as its language's.
EVEN_DOCS = 100


def base_failed() -> Column:
    """Fewer than 10 words, or over a fifth of them in repeated runs of five."""
    return (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))


def transformed() -> dict[str, Column]:
    """Mean word length, symbols, repeated lines and repeated words, on scales
    where they spread evenly. A hundred typical words are added to each text, so
    that short texts do not stand out by chance."""
    words, chars = F.col("n_words") + 100, F.col("word_chars") + 500
    return {
        "length": F.log(chars / words), "symbols": F.sqrt(F.col("n_symbols") / chars),
        "lines": F.sqrt(F.col("n_dup_lines") / words), "repeats": F.sqrt(F.col("n_repeat_words") / words),
    }


def chi_square(x: float, half: int) -> float:
    """The distribution function for ``2 * half`` degrees of freedom."""
    return 1 - math.exp(-x / 2) * sum((x / 2) ** k / math.factorial(k) for k in range(half))


def chi_square_quantile(part: float, half: int) -> float:
    low, high = 0.0, 1000.0
    for _ in range(100):
        middle = (low + high) / 2
        low, high = (middle, high) if chi_square(middle, half) < part else (low, middle)
    return high


def _distance() -> Column:
    """Squared Mahalanobis distance from the row's estimate."""
    names = list(SPREAD)
    off = {n: F.col(n) - F.col("mean")[i] for i, n in enumerate(names)}
    size = len(names)
    return sum(F.col("inverse")[i * size + j] * off[a] * off[b] for i, a in enumerate(names) for j, b in enumerate(names))


def _estimates(moments: DataFrame, scale: float) -> DataFrame:
    """Mean and inverse covariance from a group's sums, a row per group."""
    names, least = list(SPREAD), np.diag([s * s for s in SPREAD.values()])

    def invert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            means, inverses = [], []
            for n, sums, products in zip(*(batch.column(c).to_pylist() for c in ("n", "sums", "products"))):
                mean = np.array(sums) / n
                spread = np.array(products).reshape(len(names), -1) / n - np.outer(mean, mean)
                means.append(mean.tolist())
                inverses.append(np.linalg.inv(spread * scale + least).ravel().tolist())
            kind = pa.list_(pa.float64())
            yield pa.RecordBatch.from_arrays([batch.column("part"), pa.array(means, kind), pa.array(inverses, kind)], names=["part", "mean", "inverse"])

    return persist(moments.mapInArrow(invert, "part string, mean array<double>, inverse array<double>"), moments.sparkSession, "estimates")


def estimate(rows: DataFrame, steps: int = STEPS) -> DataFrame:
    """An estimate per ``part`` of ``rows``, which hold the transformed statistics."""
    names, half = list(SPREAD), len(SPREAD) // 2
    at = chi_square_quantile(CENTRAL, half)
    scale = CENTRAL / chi_square(at, half + 1)  # the central rows spread less than all
    start = np.diag([1 / s**2 for s in SPREAD.values()]).ravel().tolist()
    medians = rows.groupBy("part").agg(*[F.percentile_approx(n, 0.5).alias(n) for n in names])
    found = medians.select("part", F.array(*names).alias("mean"), F.array(*map(F.lit, start)).alias("inverse"))
    found = persist(found, rows.sparkSession, "estimates")
    sums = F.array(*[F.sum(n) for n in names])
    products = F.array(*[F.sum(F.col(a) * F.col(b)) for a in names for b in names])
    for _ in range(steps):
        measured = join_small(rows, found, ["part"]).select("part", *names, _distance().alias("distance"))
        limits = persist(measured.groupBy("part").agg(F.percentile_approx("distance", CENTRAL).alias("limit")), rows.sparkSession, "limits")
        central = join_small(measured, limits, ["part"]).where(F.col("distance") <= F.col("limit"))
        found = _estimates(central.groupBy("part").agg(F.count("*").alias("n"), sums.alias("sums"), products.alias("products")), scale)
    return found


def blend(own: DataFrame, whole: DataFrame, even_docs: int) -> DataFrame:
    """Estimates per ``part`` between those of ``own`` (part, whole, n, mean,
    inverse), which weigh n / (n + even_docs), and of ``whole`` (part, mean,
    inverse). Means and covariances are averaged."""
    size = len(SPREAD)

    def mix(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            means, inverses = [], []
            for r in batch.to_pylist():
                weights = np.array([r["n"], even_docs]) / (r["n"] + even_docs)
                means.append((weights @ np.array([r["mean"], r["whole_mean"]])).tolist())
                spreads = np.linalg.inv(np.array([r["inverse"], r["whole_inverse"]]).reshape(2, size, size))
                inverses.append(np.linalg.inv(np.tensordot(weights, spreads, 1)).ravel().tolist())
            kind = pa.list_(pa.float64())
            yield pa.RecordBatch.from_arrays([batch.column("part"), pa.array(means, kind), pa.array(inverses, kind)], names=["part", "mean", "inverse"])

    both = join_small(own, whole.toDF("whole", "whole_mean", "whole_inverse"), ["whole"])
    return persist(both.mapInArrow(mix, "part string, mean array<double>, inverse array<double>"), own.sparkSession, "estimates")


def judge(docs: DataFrame, tail: float = TAIL, even_docs: int = EVEN_DOCS) -> DataFrame:
    """``docs`` without ``text``, with its counts, ``base_failed``, ``distance``
    (null where the plain rules fail) and ``kept``.

    Null languages and sources are groups of their own. A null or empty text has
    no words and fails. Repeated rows are judged each, alike. Columns named like
    the added ones are replaced.
    """
    spark, added = docs.sparkSession, ["base_failed", "distance", "kept"]
    row = whole_row(docs, ("text", *added, *COUNTS))
    counted = persist(count_texts(docs.select("text", "lang", "source", row)).withColumn("base_failed", base_failed()), spark, "text-counts")
    passed = ~F.col("base_failed")
    placed = counted.withColumn("part", F.to_json(F.struct("lang", "source"))).withColumn("whole", F.to_json(F.struct("lang")))
    vectors = persist(placed.where(passed).select("part", "whole", *[c.alias(n) for n, c in transformed().items()]), spark, "vectors")
    sizes = persist(vectors.groupBy("part", "whole").agg(F.count("*").alias("n")), spark, "source-sizes")
    own = join_small(sizes, estimate(vectors.drop("whole")), ["part"])
    found = blend(own, estimate(vectors.drop("part").withColumnRenamed("whole", "part")), even_docs)
    measured = join_small(placed.select("*", *[c.alias(n) for n, c in transformed().items()]), found, ["part"], "left")
    distance = F.when(passed, _distance())
    limit = chi_square_quantile(1 - tail, len(SPREAD) // 2)
    kept = F.coalesce(distance <= limit, F.lit(False))
    return measured.select("_row.*", *COUNTS, "base_failed", distance.alias("distance"), kept.alias("kept"))
