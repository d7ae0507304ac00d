"""Document fingerprints as Spark column expressions.

One-permutation hashing: each five-word shingle is hashed once, the hash's high
bits choose one of 128 bins, and a bin keeps its least hash. An empty bin copies
the first filled bin in a random order of its own, which differs from bin to bin
and is the same for all documents (optimal densification). Of each bin only the
low eight bits are stored. Two fingerprints agree in a bin by likeness or, one
time in 256, by chance; the estimate takes the latter out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SIZE = 5
BIN_BITS = 7
BINS = 1 << BIN_BITS
CODE_BITS = 8
#: Documents in one block of neighbours, and the most blocks there can be.
BLOCK_DOCS, MAX_BLOCKS = 1000, 65_536


def _bin(hashed: Column) -> Column:
    return F.shiftrightunsigned(hashed, 64 - BIN_BITS)


def add_codes(rows: DataFrame, text: str, out: str) -> DataFrame:
    """Add ``out``: the bins' low bits of the column ``text``, less 128 to fit a
    byte each. A text with fewer than five words is one shingle; a null text or
    one without words has an empty array. Case is ignored."""
    words = F.filter(F.split(F.lower(F.col(text)), r"[\x20\x09-\x0D]+"), lambda w: w != "")
    rows = rows.withColumn("_words", F.transform(F.coalesce(words, F.array().cast("array<string>")), lambda w: F.xxhash64(w)))
    count = F.size("_words")
    run = lambda i: F.xxhash64(*[F.get("_words", i + k) for k in range(SIZE)])
    shingles = F.when(count >= SIZE, F.transform(F.sequence(F.lit(0), F.greatest(count - SIZE, F.lit(0))), run))
    shingles = shingles.when(count > 0, F.array(F.xxhash64("_words"))).otherwise(F.array().cast("array<long>"))
    rows = rows.withColumn("_hashes", F.sort_array(shingles)).drop("_words")
    # Sorted hashes lie bin by bin, so a bin's least is the one that follows another bin.
    least = F.filter("_hashes", lambda h, i: (i == 0) | (_bin(h) != _bin(F.get("_hashes", i - 1))))
    rows = rows.withColumn("_least", least).drop("_hashes")
    rows = rows.withColumn("_bins", F.transform("_least", _bin))

    def filled(b: Column) -> Column:
        order = F.transform("_bins", lambda other, i: F.xxhash64(b, other).bitwiseAND(F.lit(-BINS)).bitwiseOR(i.cast("long")))
        at = F.array_position("_bins", b)
        return F.get("_least", F.when(at > 0, at - 1).otherwise(F.array_min(order).bitwiseAND(F.lit(BINS - 1))).cast("int"))

    # The bin's number is mixed in, so that copies of one hash do not all agree by chance at once.
    low = lambda b: (F.xxhash64(filled(b), b).bitwiseAND(F.lit((1 << CODE_BITS) - 1)) - 128).cast("byte")
    codes = F.when(F.size("_least") > 0, F.transform(F.sequence(F.lit(0).cast("long"), F.lit(BINS - 1).cast("long")), low))
    return rows.withColumn(out, F.coalesce(codes, F.array().cast("array<byte>"))).drop("_least", "_bins")


def packed(codes: str) -> Column:
    """The fingerprint as hexadecimal text, two digits a bin; empty without words."""
    return F.lower(F.array_join(F.transform(codes, lambda c: F.lpad(F.hex(c.cast("int") + 128), 2, "0")), ""))


def likeness(a: str, b: str) -> Column:
    """The estimated share of shingles two texts have in common, 0 to 1. Two
    texts without words are alike; one is not like any other text."""
    same = F.aggregate(F.zip_with(a, b, lambda x, y: (x == y).cast("int")), F.lit(0), lambda n, x: n + x)
    chance = 2.0**-CODE_BITS
    corrected = F.greatest(F.lit(0.0), (same / BINS - chance) / (1 - chance))
    return F.when((F.size(a) == 0) | (F.size(b) == 0), (F.size(a) == F.size(b)).cast("double")).otherwise(corrected)


def with_next(docs: DataFrame, columns: list[str]) -> DataFrame:
    """Add ``next_<column>``: the value in the document with the next lower
    doc_id, or the highest after the lowest.

    Ids are cut into blocks of equal width. A block's neighbours are found by a
    window within it; each block also gets a copy of the one document that
    follows its last. Null ids come last. Equal ids follow each other by text.
    """
    low, high, n = docs.agg(F.min("doc_id"), F.max("doc_id"), F.count("*")).first()
    blocks = min(MAX_BLOCKS, -(-n // BLOCK_DOCS)) or 1
    low = low or 0
    width = ((high or 0) - low) // blocks + 1
    placed = docs.withColumn("_block", F.coalesce(F.floor((F.col("doc_id") - F.lit(low)) / width), F.lit(0)))
    heads = placed.groupBy("_block").agg(F.max("doc_id").alias("doc_id"))  # at most MAX_BLOCKS rows
    order = Window.orderBy(F.col("_block").desc())
    follows = heads.select("_block", F.coalesce(F.lead("doc_id").over(order), F.lit(high)).alias("doc_id"))
    copies = docs.join(F.broadcast(follows), "doc_id").withColumn("_copy", F.lit(1))
    rows = placed.withColumn("_copy", F.lit(0)).unionByName(copies)
    within = Window.partitionBy("_block").orderBy("_copy", F.col("doc_id").desc(), "text")
    following = {f"next_{c}": F.lead(c).over(within) for c in columns}
    return rows.withColumns(following).where("_copy = 0").drop("_block", "_copy")


def compare_edited(docs: DataFrame) -> DataFrame:
    """Fingerprint each text of ``docs`` (doc_id, text) and an edited version,
    whose last third is replaced by as many code points from the start of the
    next document. Null texts are empty. Returns doc_id, n_chars, edited,
    fingerprint, edited_fingerprint, near_edited and near_next."""
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    rows = with_next(add_codes(rows, "text", "codes"), ["text", "codes"])
    third = F.floor(F.length("text") / 3).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), F.length("text") - third), F.substring("next_text", F.lit(1), third))
    rows = rows.select("doc_id", F.length("text").cast("long").alias("n_chars"), edited.alias("edited"), "codes", "next_codes")
    rows = add_codes(rows, "edited", "edited_codes")
    return rows.select(
        "doc_id", "n_chars", "edited", packed("codes").alias("fingerprint"), packed("edited_codes").alias("edited_fingerprint"),
        likeness("codes", "edited_codes").alias("near_edited"), likeness("codes", "next_codes").alias("near_next"),
    )
