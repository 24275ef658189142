"""Connected components of a link table by repeated joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from glowcart.session import fresh_path
from glowcart.sources.store import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """``id`` and ``root`` (the smallest id reachable) for every id in ``links`` (``a``, ``b``).

    Each step ties every id's larger neighbours to its smallest one, then every id's smaller
    neighbours to the smallest of them.  Paths shorten until only stars are left, after about as many
    steps as the logarithm of the longest path.  Each step is written, so a lost executor costs one
    step at most.  Links with a null end or equal ends are ignored.
    """
    spark = links.sparkSession

    def keep(frame: DataFrame) -> DataFrame:
        return materialize(spark, frame, fresh_path(spark, "links"))

    def step(pairs: DataFrame, both_ways: bool) -> DataFrame:
        near = pairs.select(F.col("a").alias("id"), F.col("b").alias("other"))
        if both_ways:
            near = near.union(pairs.select(F.col("b").alias("id"), F.col("a").alias("other")))
        lowest = near.groupBy("id").agg(F.min("other").alias("low")).select("id", F.least("id", "low").alias("low"))
        tied = near.join(lowest, "id")
        if both_ways:
            tied = tied.where("other > id").select(F.col("other").alias("a"), F.col("low").alias("b"))
        else:
            tied = (tied.where("other <> low").select(F.col("other").alias("a"), F.col("low").alias("b"))
                    .union(lowest.select(F.col("id").alias("a"), F.col("low").alias("b"))))
        return tied.where("a <> b").distinct()

    def state(pairs: DataFrame) -> tuple:
        return tuple(pairs.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    pairs = keep(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = state(pairs)
    while before[0]:
        pairs = keep(step(step(pairs, True), False))
        now = state(pairs)
        if now == before:
            break
        before = now
    roots = pairs.select(F.col("a").alias("id"), F.col("b").alias("root"))
    return roots.union(pairs.select(F.col("b").alias("id"), F.col("b").alias("root")).distinct())
