"""Near-duplicate documents by min-max hashing.

Each hash function gives two values of a document's shingle set, its least and
its greatest, so a signature takes half the hashing. Bands of four values sort
documents into buckets. Documents with equal sets are one class from the start.

A bucket can be very large, so its pairs are never listed. First each member is
compared with one centre of its bucket, and what is linked becomes a component.
Then members are compared with one centre of another component in their bucket.
Texts in buckets that still hold several components are then searched exactly, by
their rarest shingles, for links between components. Every link is confirmed on
the full sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from replaysafe.llm.arrow import slices
from replaysafe.llm.components import components
from replaysafe.llm.shingles import FUNCTIONS, min_max_signature, shingle_set
from replaysafe.operators.joins import join_small
from replaysafe.storage import persist

SIMILARITY = 0.75
BAND = 4
BANDS = 2 * FUNCTIONS // BAND
#: Signature values that must agree for a pair to be compared: four standard
#: deviations below what a pair of just enough similarity has.
LIKELY = int(2 * FUNCTIONS * (SIMILARITY - 4 * (SIMILARITY * (1 - SIMILARITY) / (2 * FUNCTIONS)) ** 0.5))


def describe(docs: DataFrame) -> DataFrame:
    """A stored row per document: doc_id, n_shingles, a digest of its shingle
    set, its bands' hashes and its signature's lowest bytes, eight to a long."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            sizes, digests, bands, sketches = [], [], [], []
            for text in batch.column("text").to_pylist():
                found = shingle_set(text)
                sizes.append(len(found))
                if not len(found):
                    digests.append(None), bands.append(None), sketches.append(None)
                    continue
                signature = min_max_signature(found)
                digests.append(xxhash.xxh3_128_digest(found.tobytes()))
                keys = [xxhash.xxh3_64_intdigest(b.tobytes(), seed=k) for k, b in enumerate(signature.reshape(BANDS, BAND))]
                bands.append(np.array(keys, np.uint64).view(np.int64))
                sketches.append((signature & 0xFF).astype(np.uint8).view("<i8"))
            longs = pa.list_(pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()), pa.array(bands, longs), pa.array(sketches, longs)],
                names=["doc_id", "n_shingles", "digest", "bands", "sketch"],
            )

    schema = "doc_id long, n_shingles long, digest binary, bands array<long>, sketch array<long>"
    return persist(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(add, schema), docs.sparkSession, "signatures")


def agreeing(a: str, b: str) -> Column:
    """How many signature values of two sketches agree in their lowest byte."""
    total = F.lit(2 * FUNCTIONS)
    for i in range(2 * FUNCTIONS // 8):
        x = F.col(a)[i].bitwiseXOR(F.col(b)[i])
        for shift in (4, 2, 1):  # gather each byte's bits in its lowest
            x = x.bitwiseOR(F.shiftrightunsigned(x, shift))
        total = total - F.bit_count(x.bitwiseAND(F.lit(0x0101010101010101)))
    return total


def confirm(pairs: DataFrame, docs: DataFrame, similarity: float) -> DataFrame:
    """The pairs (a, b) whose full shingle sets are similar enough. Sets are
    made anew from the texts of the documents that occur in pairs."""
    spark = docs.sparkSession
    wanted = persist(pairs.select(F.col("a").alias("doc_id")).union(pairs.select("b")).distinct(), spark, "compared")

    def shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", 2 << 20):
            sets = pa.array([shingle_set(t).tobytes() for t in batch.column("text").to_pylist()], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), sets], names=["doc_id", "shingles"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "of_a", 4 << 20):
            keep = []
            for a, b in zip(batch.column("of_a"), batch.column("of_b")):
                a, b = np.frombuffer(a.as_buffer(), np.uint64), np.frombuffer(b.as_buffer(), np.uint64)
                if min(len(a), len(b)) < similarity * max(len(a), len(b)):
                    keep.append(False)
                    continue
                both = np.sort(np.concatenate([a, b]), kind="stable")
                common = int((both[1:] == both[:-1]).sum())
                keep.append(common >= similarity * (len(both) - common))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    texts = join_small(docs.select(F.col("doc_id").cast("long"), "text"), wanted, ["doc_id"])
    sets = persist(texts.mapInArrow(shingles, "doc_id long, shingles binary"), spark, "shingle-sets")
    joined = pairs.join(sets.toDF("a", "of_a"), "a").join(sets.toDF("b", "of_b"), "b")
    return persist(joined.select("a", "b", "of_a", "of_b").mapInArrow(compare, "a long, b long"), spark, "confirmed")


def _likely(pairs: DataFrame, classes: DataFrame) -> DataFrame:
    """Those of few pairs whose signatures agree well enough."""
    sketches = classes.select("node", "sketch")
    both = pairs.join(sketches.toDF("a", "_a"), "a").join(sketches.toDF("b", "_b"), "b")
    return persist(both.where(agreeing("_a", "_b") >= LIKELY).select("a", "b"), pairs.sparkSession, "likely-pairs")


def _mixed_buckets(classes: DataFrame, found: DataFrame) -> DataFrame:
    """The members (node, component, bucket) of buckets with several components."""
    named = join_small(classes.select("node", "bands"), found, ["node"], "left")
    members = named.select("node", F.coalesce("component", "node").alias("component"), F.explode("bands").alias("bucket"))
    members = persist(members, classes.sparkSession, "bucket-members")
    buckets = members.groupBy("bucket").agg(F.min("component").alias("_low"), F.max("component").alias("_high"))
    return persist(members.join(buckets.where("_low != _high").select("bucket"), "bucket"), classes.sparkSession, "mixed-buckets")


def _second_stars(classes: DataFrame, found: DataFrame) -> DataFrame:
    """Pairs of each member of a mixed bucket and one centre of another
    component. Centres are drawn anew for each bucket from its component of
    least name, so a text meets as many different ones as it has buckets."""
    mixed = _mixed_buckets(classes, found)
    drawn = F.struct("component", F.xxhash64("node", "bucket"), "node")
    centres = mixed.groupBy("bucket").agg(F.min(drawn).alias("_c")).select("bucket", F.col("_c.component").alias("_of"), F.col("_c.node").alias("b"))
    pairs = mixed.join(centres, "bucket").where("component != _of").select(F.col("node").alias("a"), "b").distinct()
    return persist(pairs, classes.sparkSession, "second-stars")


def _between_components(classes: DataFrame, found: DataFrame, docs: DataFrame, similarity: float) -> DataFrame:
    """Pairs that share a bucket, have different components and can be linked.

    Each text's shingles are ordered from rare to common. Two similar sets meet
    within their rarest quarter, and from where they first meet on, enough must
    be left of both. A passage that many texts share comes last in that order,
    and near copies that differ too much fail the second test, so neither makes
    pairs. On one side the shingle's most frequent component is left out.
    """
    spark = docs.sparkSession
    open_nodes = persist(_mixed_buckets(classes, found).select("node", "component").distinct(), spark, "open-nodes")

    def shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", 1 << 20):
            sets = [shingle_set(t).view(np.int64) for t in batch.column("text").to_pylist()]
            at = np.repeat(np.arange(len(sets)), [len(x) for x in sets])
            rows = batch.select(["node", "component"]).take(pa.array(at))
            yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(np.concatenate(sets))], names=["node", "component", "shingle"])

    texts = join_small(docs.select(F.col("doc_id").cast("long").alias("node"), "text"), open_nodes, ["node"])
    rows = persist(texts.mapInArrow(shingles, "node long, component long, shingle long"), spark, "open-shingles")
    each = rows.groupBy("shingle", "component").agg(F.count("*").alias("_n"))
    known = each.groupBy("shingle").agg(F.sum("_n").alias("_df"), F.max_by("component", "_n").alias("_top"))
    # A shingle of one text meets nothing, but counts in its order.
    known = persist(known.where("_df > 1"), spark, "shared-shingles")
    placed = rows.join(known, "shingle", "left").select("node", "component", F.struct(F.coalesce("_df", F.lit(1)).alias("df"), "shingle", "_top").alias("s"))
    ordered = placed.groupBy("node", "component").agg(F.sort_array(F.collect_list("s")).alias("s")).withColumn("n", F.size("s"))
    rare = F.slice("s", F.lit(1), (F.col("n") - F.ceil(F.col("n") * similarity) + 1).cast("int"))
    firsts = ordered.select("node", "component", "n", F.posexplode(rare).alias("at", "s")).where("s.df > 1")
    firsts = persist(firsts.select("node", "component", "n", "at", "s.shingle", "s._top"), spark, "rare-shingles")
    a = firsts.where("component != _top").select(F.col("node").alias("a"), F.col("component").alias("_ca"), F.col("n").alias("_na"), F.col("at").alias("_at_a"), "shingle")
    b = firsts.select(F.col("node").alias("b"), F.col("component").alias("_cb"), F.col("n").alias("_nb"), F.col("at").alias("_at_b"), "shingle")
    left = F.least(F.col("_na") - F.col("_at_a"), F.col("_nb") - F.col("_at_b"))
    enough = left * (1 + similarity) >= (F.col("_na") + F.col("_nb")) * similarity
    pairs = a.join(b, "shingle").where((F.col("_ca") != F.col("_cb")) & enough)
    return persist(pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), spark, "likely-pairs")


def group(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """A row per row of ``docs`` (doc_id, text): doc_id, n_shingles,
    component_id and kept.

    Two documents are linked when their sets of five-word shingles share at
    least ``similarity`` of their union, 0.75 or more. component_id is the least
    doc_id that links lead to, and a document with that id is kept. A null or
    empty text, or one without words, is linked with nothing. Rows that share a
    doc_id count as one document; one without id stays alone and is kept.
    """
    if similarity < SIMILARITY:
        raise ValueError(f"bands are made for similarities of {SIMILARITY} and more")
    spark = docs.sparkSession
    described = describe(docs)
    usable = described.where("n_shingles > 0 and doc_id is not null")
    firsts = usable.groupBy("digest").agg(F.min("doc_id").alias("node"))
    firsts = persist(firsts, spark, "classes")
    heads = usable.join(firsts.select(F.col("node").alias("doc_id"), "digest"), ["doc_id", "digest"]).dropDuplicates(["doc_id", "digest"])
    classes = persist(heads.select(F.col("doc_id").alias("node"), "bands", "sketch"), spark, "class-signatures")

    members = classes.select("node", F.explode("bands").alias("bucket"))
    centres = members.groupBy("bucket").agg(F.min_by("node", F.xxhash64("node")).alias("centre"), F.count("*").alias("_n"))
    centres = persist(centres.where("_n > 1").drop("_n"), spark, "centres")
    stars = members.join(centres, "bucket").where("node != centre").select(F.col("node").alias("a"), F.col("centre").alias("b")).distinct()
    links = confirm(_likely(persist(stars, spark, "stars"), classes), docs, similarity)
    links = links.union(confirm(_likely(_second_stars(classes, components(links)), classes), docs, similarity))
    more = confirm(_between_components(classes, components(links), docs, similarity), docs, similarity)
    found = components(links.union(more))

    own = persist(join_small(firsts, found, ["node"], "left").select("digest", F.coalesce("component", "node").alias("component_id")), spark, "class-components")
    named = described.select("doc_id", "n_shingles", "digest").join(own, "digest", "left")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
    return named.select("doc_id", "n_shingles", component.alias("component_id")).withColumn(
        "kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))
    )
