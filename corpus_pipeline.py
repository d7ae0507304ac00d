"""From raw documents to training sequences, stage by stage.

Each stage takes the documents its predecessor kept and returns those it keeps,
with all their columns; the last one returns packed pieces. A row is a document,
also without a doc_id or with one that other rows have. ``run`` stores every
stage's result in the shared folder and reads it back for the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from replaysafe.llm import jobs, line_dedup, near_duplicates, outliers, packing, quality
from replaysafe.llm.arrow import whole_row
from replaysafe.operators.joins import join_small
from replaysafe.storage import Scratch, persist


def good_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the quality classifier takes for bad."""
    scored = quality.score(_carried(docs, "text"), jobs.quality_rules(spark, tables_dir))
    return scored.where(scored["score"] >= jobs.GOOD_SCORE).select("_row.*")


def within_rules(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules or are outliers by them."""
    return outliers.judge(_carried(docs, "text", "lang", "source")).where("kept").select("_row.*")


def without_common_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut lines that ten or more documents hold out of all texts."""
    cut = line_dedup.drop_common_lines(docs, min_docs=10, min_chars=1).drop("n_lines", "n_dropped")
    return jobs.with_length(cut).select(*docs.columns)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one row of each group of near duplicates, the one of least doc_id.

    Rows are compared under a stored key of their own, so each counts as a
    document, with an id or without, also where several share one. Texts
    without words are like no other; of those only repeats of an id go. The
    tables of the search are removed once the rows to keep are stored.
    """
    keyed = docs.select(whole_row(docs), F.monotonically_increasing_id().alias("_key"))
    keyed = persist(keyed, spark, "keyed-documents")
    with Scratch(spark, nested=True):
        found = near_duplicates.group(keyed.select(F.col("_key").alias("doc_id"), "_row.text")).withColumnRenamed("doc_id", "_key")
        wordless = F.col("n_shingles") == 0
        group = [F.when(~wordless, F.col("component_id")), F.when(wordless, F.col("doc_id")), F.when(wordless & F.col("doc_id").isNull(), F.col("_key"))]
        named = keyed.select("_key", "_row.doc_id").join(found.select("_key", "component_id", "n_shingles"), "_key")
        first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "_key"))
        kept = named.groupBy(*[c.alias(f"_group{i}") for i, c in enumerate(group)]).agg(first.alias("_first")).select("_first._key")
        kept = persist(kept, spark, "kept-documents", made=[])  # read after the search
    return join_small(keyed, kept, ["_key"], "left_semi").select("_row.*")


def packed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pack what is left into sequences of 2048 tokens, mixed by source."""
    return jobs.piece_digests(packing.pack(docs, jobs.word_tokenizer(), end_id=1))


def _carried(docs: DataFrame, *columns: str) -> DataFrame:
    """``columns`` and the whole row, which an operator passes on beside its
    verdict. So the verdict holds for that row, whatever its doc_id."""
    return docs.select(*columns, whole_row(docs))


STAGES = [
    ("quality classifier", good_quality),
    ("quality rules", within_rules),
    ("line dedup", without_common_lines),
    ("near duplicates", without_near_duplicates),
    ("packing", packed),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    docs = jobs.documents(spark, tables_dir)
    for name, stage in STAGES:
        docs = persist(stage(spark, docs, tables_dir), spark, name.replace(" ", "-"))
    return docs
