"""Jobs over a folder of tables, ``(spark, tables_dir) -> DataFrame``.

Each applies one operator of this package to a whole table and reports what it
made per document, page or piece, with digests in place of long texts.
Tokenizer files are looked for in the folder that ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from replaysafe.llm import alignment, bpe, fingerprints, language, line_dedup, near_duplicates, outliers, packing, passages, quality, search, token_files, warc
from replaysafe.llm.statistics import COUNTS
from replaysafe.llm.tokens import ID_BYTES
from replaysafe.storage import new_work_dir


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/documents.parquet")


def word_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def token_file_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every document's token ids to seekable files, read the files back
    and return each document's place, length and checksum."""
    folder = new_work_dir(spark, "tokens")
    files = token_files.write_token_files(documents(spark, tables_dir), folder, word_tokenizer(), end_id=2)
    read = token_files.read_token_files(spark, folder, files)
    return read.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def packed_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack all documents into sequences of 2048 tokens, mixed by source."""
    return piece_digests(packing.pack(documents(spark, tables_dir), word_tokenizer(), end_id=1))


def piece_digests(pieces: DataFrame) -> DataFrame:
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def encoding_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode and decode every document; digests of its ids and decoded text."""
    encoded = bpe.encode(documents(spark, tables_dir), word_tokenizer())
    return bpe.decode(encoded, word_tokenizer()).select(
        "doc_id", F.floor(F.octet_length("ids") / ID_BYTES).alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2(F.encode("decoded", "UTF-8"), 256).alias("decoded_sha256"),
    )


def common_lines_dropped(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drop the lines that ten or more documents hold; a digest of what stays."""
    cut = line_dedup.drop_common_lines(documents(spark, tables_dir).select("doc_id", "text"), min_docs=10, min_chars=1)
    return cut.select("doc_id", "n_lines", "n_dropped", F.sha2(F.encode("text", "UTF-8"), 256).alias("kept_sha256"))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive every page, repeated payloads once, and read the archives back."""
    folder = new_work_dir(spark, "warc")
    warc.write_archives(spark.read.parquet(f"{tables_dir}/pages.parquet"), folder)
    page = lambda c: F.expr(f"try_cast(substr({c}, {len(warc.RECORD_ID) + 1}) as bigint)")
    return warc.read_archives(spark, folder).select(
        page("record_id").alias("page_id"), "payload_bytes",
        F.coalesce(F.sha1("payload"), "payload_digest").alias("payload_digest"), "record_type", page("refers_to").alias("refers_to"),
    )


def documents_judged(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count words, symbols and repeats of every document and judge it by them."""
    found = outliers.judge(documents(spark, tables_dir).select("doc_id", "text", "lang", "source"))
    return found.select("doc_id", *COUNTS, "base_failed", "kept", "distance")


def _bucket(parts: int) -> Column:
    """Deals documents out by their id: the checksum of its text form."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts


def languages_predicted(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict each document's language; bucket 2 of 4 is held out of training."""
    docs = documents(spark, tables_dir)
    held_out = F.coalesce(_bucket(4) == 2, F.lit(False))
    network = language.fit(docs.where(~held_out).select("text", "lang"))
    found = language.identify(docs.select("doc_id", "text"), network)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


#: Documents that score less are taken for bad.
GOOD_SCORE = 0.3


def quality_rules(spark: SparkSession, tables_dir: str) -> quality.RuleEnsemble:
    """Rules learnt from the labelled documents outside bucket 0 of 5."""
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet").where(_bucket(5) != 0)
    return quality.fit(documents(spark, tables_dir), labels.select("doc_id", F.col("quality").alias("label")))


def quality_scored(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score each document's quality; bucket 0 of 5 is held out of training."""
    found = quality.score(documents(spark, tables_dir).select("doc_id", "text"), quality_rules(spark, tables_dir))
    good = F.when(F.col("score") >= GOOD_SCORE, 1).otherwise(0)
    return found.select("doc_id", F.coalesce(_bucket(5) == 0, F.lit(False)).alias("held_out"), "score", good.alias("predicted"))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group documents that share three quarters of their five-word shingles."""
    return near_duplicates.group(documents(spark, tables_dir).select("doc_id", "text"))


def edited_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint every document and an edited version, and compare them."""
    found = fingerprints.compare_edited(documents(spark, tables_dir).select("doc_id", "text"))
    return found.select(
        "doc_id", "n_chars", F.sha2(F.encode("edited", "UTF-8"), 256).alias("edited_sha256"),
        "fingerprint", "edited_fingerprint", "near_edited", "near_next",
    )


def tokens_aligned(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Align every document's tokens in two vocabularies; a digest of the groups."""
    files = (os.path.join(os.environ["TOKENIZER_DIR"], f) for f in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
    found = alignment.align(documents(spark, tables_dir).select("doc_id", "text"), *files)
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2(F.encode("groups", "UTF-8"), 256))
    return found.withColumn("groups_sha256", digest).drop("groups")


def repeated_passages_dropped(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drop runs of 13 words that an earlier document has; a digest of what stays."""
    cut = passages.drop_repeated_passages(documents(spark, tables_dir).select("doc_id", "text"))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2(F.encode("text", "UTF-8"), 256).alias("kept_sha256"))


def items_searched(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 documents that match each benchmark item best."""
    return search.rank(documents(spark, tables_dir), spark.read.parquet(f"{tables_dir}/benchmark.parquet"))


def with_length(docs: DataFrame) -> DataFrame:
    """``docs`` with ``n_chars`` set to the length of ``text``."""
    return docs.withColumn("n_chars", F.length("text").cast("long"))
