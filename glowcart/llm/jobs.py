"""The operators of this package applied to the tables of one folder.

Each job is a function of (spark, folder) over the whole of its table.
"""

from __future__ import annotations

import os
import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from glowcart.llm import (alignment, decontamination, lexical_search, mixing, near_duplicates, pseudonyms, quality,
                          repeated_passages, sharding, token_counts, toxicity, url_rules, vector_search)
from glowcart.sources.tables import table_path

SITE_RULES = [("allow", "org/"), ("block", "example.org/es/"), ("block", "example.org/en/1"), ("allow", "com/fr/"),
              ("block", "com/de/")]


def _read(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def held_out(parts: int = 5, part: int = 0) -> Column:
    """True for the one of ``parts`` parts of the documents whose labels no model sees, false without a ``doc_id``."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts == part, F.lit(False))


def score_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Every document's toxicity, learnt from the labels outside the held-out fifth."""
    docs = _read(spark, root, "documents")
    labels = _read(spark, root, "labels").where(~held_out())
    weights = toxicity.fit_toxicity(toxicity.training_rows(docs, labels))
    return (docs.select("doc_id", held_out().alias("held_out"),
                        toxicity.toxicity_score(F.col("text"), docs, weights).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))


def shard_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents in eight contiguous shards of near-equal bytes."""
    placed = sharding.assign_shards(_read(spark, root, "documents"), 8)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def mix_documents(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document a mix of 150% of all words takes."""
    mixed = mixing.mix_sources(_read(spark, root, "documents").select("doc_id", "text", "source"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def find_benchmark_passages(spark: SparkSession, root: str) -> DataFrame:
    """Documents that hold a passage of a benchmark item, one row per pair."""
    return decontamination.find_overlaps(_read(spark, root, "documents"), _read(spark, root, "benchmark"))


def count_document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Every document's length in tokens, and whether it exceeds a context of 2048."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    counts = token_counts.count_tokens(_read(spark, root, "documents"), vocabulary)
    return counts.withColumn("over_limit", F.col("n_tokens") > 2048)


def group_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """The near-duplicate group of every document, and which document of it stays."""
    return near_duplicates.near_duplicate_groups(_read(spark, root, "documents"))


def remove_repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """What stays of every document without the 50-word passages of earlier ones."""
    kept = repeated_passages.remove_repeated_passages(_read(spark, root, "documents"))
    return kept.select("doc_id", "n_words", "n_removed",
                       F.sha2(F.col("kept_text").cast("binary"), 256).alias("kept_sha256"))


def pseudonymize_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents with format-preserving pseudonyms for personal data.

    The setting ``spark.glowcart.pseudonymKey`` links the pseudonyms of several runs.  Without it each run
    draws a key of its own and keeps it nowhere.
    """
    key = spark.conf.get("spark.glowcart.pseudonymKey", None) or secrets.token_hex(32)
    return pseudonyms.pseudonymize(_read(spark, root, "documents").select("doc_id", "text"), key)


def search_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector."""
    return vector_search.nearest_vectors(_read(spark, root, "embeddings"), F.col("vec_id") % 20 == 0)


def judge_page_addresses(spark: SparkSession, root: str) -> DataFrame:
    """Allow or block every page.  A page is labelled bad if its id is labelled toxic or of low quality."""
    pages = _read(spark, root, "pages").select("page_id", "url")
    labels = _read(spark, root, "labels").select(F.col("doc_id").alias("page_id"),
                                                 ((F.col("toxic") == 1) | (F.col("quality") == 0)).alias("bad"))
    return url_rules.judge_pages(pages, url_rules.mine_rules(pages.join(labels, "page_id")), SITE_RULES)


def rank_for_benchmark(spark: SparkSession, root: str) -> DataFrame:
    """The 20 documents that match each benchmark item best."""
    return lexical_search.rank_documents(_read(spark, root, "documents"), _read(spark, root, "benchmark"))


def align_document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """How a byte-level and a word-piece vocabulary cut every document."""
    folder = os.environ["TOKENIZER_DIR"]
    return alignment.align_tokenizers(_read(spark, root, "documents"), os.path.join(folder, "byte_bpe_50k.json"),
                                      os.path.join(folder, "piece_bpe_32k.model"))


def score_quality(spark: SparkSession, root: str) -> DataFrame:
    """Every document's quality, learnt from the labels outside the held-out quarter."""
    docs = _read(spark, root, "documents")
    unseen = held_out(parts=4, part=2)
    labels = _read(spark, root, "labels").where(~unseen).select("doc_id", F.col("quality").alias("label"))
    model = quality.fit_quality(quality.labelled_sample(docs, labels))
    rows = docs.select("doc_id", unseen.alias("held_out"), quality.text_statistics(F.col("text"), docs).alias("statistics"))
    return (rows.select("doc_id", "held_out", model.score(F.col("statistics")).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.7).cast("int")))
