"""From raw documents to a mixed and sharded training corpus.

``STAGES`` are applied in order; each stage's result is written and read again, so a failed run can
go on from the last written stage.  Every stage takes (spark, docs, folder of the tables).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from glowcart.llm import decontamination, jobs, mixing, near_duplicates, sharding, toxicity
from glowcart.session import fresh_path
from glowcart.sources.store import materialize
from glowcart.sources.tables import table_path


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that the toxicity classifier scores below one half."""
    labels = spark.read.parquet(table_path(root, "labels")).where(~jobs.held_out())
    weights = toxicity.fit_toxicity(toxicity.training_rows(docs, labels))
    return docs.where(toxicity.toxicity_score(F.col("text"), docs, weights) < 0.5)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each near-duplicate group."""
    return near_duplicates.without_near_duplicates(docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that share no passage with the benchmark."""
    return decontamination.without_overlaps(docs, spark.read.parquet(table_path(root, "benchmark")))


def mix_to_weights(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents left out, kept or repeated so that sources have their target words."""
    rows = docs.select("doc_id", "text", "source", F.struct("*").alias("document"))
    return mixing.repeat_copies(mixing.mix_sources(rows), ["document.*"])


def cut_shards(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """All documents with the shard they belong to."""
    return sharding.with_shards(docs, 8)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_passages),
    ("mixing", mix_to_weights),
    ("sharding", cut_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the folder's documents."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        docs = materialize(spark, stage(spark, docs, sf_dir), fresh_path(spark, f"corpus-{name}"))
    return docs
