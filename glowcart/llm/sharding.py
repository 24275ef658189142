"""Contiguous shards of near-equal byte size from global prefix sums.

Rows are dealt to tasks by ranges of their key.  Each task's total, summed over the tasks
before it, gives every row its global byte offset; equal targets on that scale are the cuts.
Only keys, sizes and checksums are moved, never texts, and no Python runs on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from glowcart.session import fresh_path
from glowcart.sources.store import materialize

ORDER = ["doc_id", "text_crc32", "size"]


def row_size(text: str = "text") -> Column:
    """UTF-8 bytes of the text (none for null) plus one for the line end."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 1


def assign_shards(docs: DataFrame, shards: int = 8) -> DataFrame:
    """One row per document: ``doc_id``, ``size``, ``text_crc32``, ``shard`` and ``slot``.

    Documents follow their ``doc_id`` (null first), then checksum and size; shard 0 holds the
    first of them.  A document belongs to the shard in which its middle byte falls, so a shard
    misses its target by at most one document.  ``slot`` counts from 0 in each shard.  Null
    texts have size 1; equal rows keep a place each; an empty table gives no rows.
    """
    rows = docs.select("doc_id", row_size().alias("size"), F.crc32(F.encode(F.coalesce("text", F.lit("")), "UTF-8"))
                       .alias("text_crc32"))
    # The written copy pins the ranges, whose borders are sampled anew in each shuffle.
    placed = materialize(docs.sparkSession, rows.repartitionByRange(*ORDER).sortWithinPartitions(*ORDER)
                         .withColumn("part", F.spark_partition_id())
                         .withColumn("place", F.monotonically_increasing_id()),
                         fresh_path(docs.sparkSession, "shard-rows"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = (placed.groupBy("part").agg(F.sum("size").alias("part_bytes"), F.count(F.lit(1)).alias("part_rows"))
             .select("part",
                     F.coalesce(F.sum("part_bytes").over(before), F.lit(0)).alias("bytes_before"),
                     F.coalesce(F.sum("part_rows").over(before), F.lit(0)).alias("rows_before"),
                     F.sum("part_bytes").over(Window.partitionBy()).alias("all_bytes")))
    inside = Window.partitionBy("part").orderBy("place")
    upto = inside.rowsBetween(Window.unboundedPreceding, 0)
    middle = F.col("bytes_before") + F.sum("size").over(upto) - F.col("size") / 2
    numbered = placed.join(parts, "part").select(
        *ORDER,
        F.least(F.floor(middle * shards / F.col("all_bytes")), F.lit(shards - 1)).cast("int").alias("shard"),
        (F.col("rows_before") + F.row_number().over(inside) - 1).alias("position"))
    firsts = numbered.groupBy("shard").agg(F.min("position").alias("first"))
    return (numbered.join(F.broadcast(firsts), "shard")  # at most one row per shard
            .select("doc_id", "size", "text_crc32", "shard", (F.col("position") - F.col("first")).alias("slot")))


def with_shards(docs: DataFrame, shards: int = 8) -> DataFrame:
    """``docs`` with a ``shard`` column, cut as in ``assign_shards``.

    The first document of each shard is enough to place every row where it lies, so texts are
    not shuffled.  Rows equal in id and text share a shard.  A column named ``shard`` is replaced.
    """
    firsts = (assign_shards(docs, shards).groupBy("shard").agg(F.min(F.struct(*ORDER)).alias("first"))
              .orderBy("shard").collect())  # at most one row per shard
    types = dict(docs.dtypes)
    key = F.struct("doc_id", F.crc32(F.encode(F.coalesce("text", F.lit("")), "UTF-8")).alias("text_crc32"),
                   row_size().alias("size"))
    shard = F.lit(firsts[0]["shard"] if firsts else 0)
    for row in firsts[1:]:
        cut = F.struct(F.lit(row["first"]["doc_id"]).cast(types["doc_id"]).alias("doc_id"),
                       F.lit(row["first"]["text_crc32"]).cast("long").alias("text_crc32"),
                       F.lit(row["first"]["size"]).cast("long").alias("size"))
        shard = F.when(key >= cut, row["shard"]).otherwise(shard)
    return docs.withColumn("shard", shard)
