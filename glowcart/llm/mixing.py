"""Mix sources to target weights, counted in words.

Every source has a word budget.  Whole passes over the source use most of it; the rest is a
subset-sum problem over the source's document lengths.  Documents are counted by exact length,
each length gives its share, and bounded-knapsack dynamic programming spends what is left.
Within a length, the documents with the smallest seeded hashes are taken.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from glowcart.operators.ordinals import position_within
from glowcart.session import fresh_path, ship_package
from glowcart.sources.store import materialize

WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: str = "text") -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, share: float, most: float, weights: tuple[int, ...]) -> DataFrame:
    """Word targets per source for ``sizes`` (``source``, ``source_size``).

    Sources in code-point order, null last, have the weights in turn and divide ``share`` of
    all words by them.  No target exceeds ``most`` times its source; what that frees is shared
    again by weight.  The common level (words per unit of weight) follows from running sums over
    the sources in the order in which they reach their limits.
    """
    everything = Window.partitionBy()
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (turn % len(weights) + 1).cast("int"))
    filling = Window.orderBy("full_at", F.col("source").asc_nulls_last())
    budget = F.sum("source_size").over(everything) * share
    level = ((F.col("budget") - F.coalesce(F.sum("limit").over(filling.rowsBetween(Window.unboundedPreceding, -1)),
                                           F.lit(0.0)))
             / F.sum("weight").over(filling.rowsBetween(0, Window.unboundedFollowing)))
    return (sizes.withColumn("weight", weight).withColumn("limit", F.col("source_size") * float(most))
            .withColumn("budget", budget).withColumn("full_at", F.col("limit") / F.col("weight"))
            .withColumn("level", level)
            .withColumn("level", F.max(F.when(F.col("level") <= F.col("full_at"), F.col("level"))).over(everything))
            .select("source", "source_size",
                    F.least("limit", F.coalesce(F.col("weight") * F.col("level"), F.col("limit"))).alias("target")))


def fit_budget(lengths: np.ndarray, counts: np.ndarray, budget: int, seed: int = 0, window: int = 1 << 16) -> np.ndarray:
    """How many documents of each length to take so that their words come nearest below ``budget``.

    Each length first gives its proportional share.  Single documents in seeded order bring the
    remainder under ``window``, and dynamic programming over the documents left fills it.
    """
    total = int(lengths @ counts)
    if total <= budget:
        return counts.copy()
    take = (counts * (budget / total)).astype(np.int64)
    left = int(budget - lengths @ take)
    order = np.random.default_rng(seed).permutation(len(lengths))
    for i in order:
        if left <= window:
            break
        more = min(int(counts[i] - take[i]), left // int(lengths[i]), -((window - left) // int(lengths[i]))) if lengths[i] else 0
        take[i] += more
        left -= more * int(lengths[i])
    if left > window:  # every document left is longer than what is left
        return take
    by = np.full(left + 1, -1)
    by[0] = len(lengths)
    number = np.zeros(left + 1, dtype=np.int64)
    for i in order:
        size, spare = int(lengths[i]), int(counts[i] - take[i])
        if by[left] >= 0:
            break
        if not spare or not 0 < size <= left:
            continue
        used = np.where(by >= 0, 0, spare)
        for at in range(size, left + 1, size):
            here = slice(at, min(at + size, left + 1))
            more = used[at - size:here.stop - size] + 1
            new = (by[here] < 0) & (more <= spare)
            used[here][new] = more[new]
            by[here][new] = i
            number[here][new] = more[new]
    at = int(np.flatnonzero(by >= 0)[-1])
    while at:
        i, n = by[at], number[at]
        take[i] += n
        at -= int(n * lengths[i])
    return take


def _choose(group: pd.DataFrame, seed: int) -> pd.DataFrame:
    group = group.sort_values("size")
    size, target = int(group["source_size"].iloc[0]), float(group["target"].iloc[0])
    passes = int(target // size) if size else 0
    extra = fit_budget(group["size"].to_numpy(), group["documents"].to_numpy(), int(round(target)) - passes * size, seed)
    return pd.DataFrame({"source": group["source"], "size": group["size"], "source_size": size, "target": target,
                         "passes": passes, "extra": extra, "documents": group["documents"]})


def mix_sources(docs: DataFrame, share: float = 1.5, most: int = 2, weights: tuple[int, ...] = (3, 1, 2),
                seed: int = 20) -> DataFrame:
    """``docs`` with ``size`` (words), ``source_size``, ``target`` and ``copies`` (0 to ``most``).

    The words of all copies of a source come near its target; reruns choose the same documents.
    Null texts and texts without words have size 0 and no copies.  A null source is a source of
    its own.  Rows that share source, ``doc_id`` and text are taken or left together.  Columns
    with the added names are replaced.
    """
    spark = docs.sparkSession
    ship_package(spark)
    docs = docs.drop("size", "source_size", "target", "copies")
    draw = F.xxhash64(F.lit(seed), F.col("doc_id"), F.col("text"))
    rows = materialize(spark, docs.select("doc_id", "source", word_count().alias("size"), draw.alias("draw")),
                       fresh_path(spark, "mix-rows"))
    lengths = rows.groupBy("source", "size").agg(F.count(F.lit(1)).alias("documents"))
    sizes = lengths.groupBy("source").agg(F.sum(F.col("size") * F.col("documents")).alias("source_size"))
    targets = source_targets(sizes, share, most, weights)
    plan = (lengths.alias("l").join(targets.alias("t"), F.col("l.source").eqNullSafe(F.col("t.source")))
            .select("l.*", "t.source_size", "t.target").groupBy("source")
            .applyInPandas(lambda group: _choose(group, seed), "source string, size long, source_size long, "
                           "target double, passes int, extra long, documents long"))
    plan = materialize(spark, plan, fresh_path(spark, "mix-plan"))

    def same(a: str, b: str) -> Column:
        return F.col(f"{a}.source").eqNullSafe(F.col(f"{b}.source")) & (F.col(f"{a}.size") == F.col(f"{b}.size"))

    # Where a part of a length is taken, the draw of its last document is the cut.
    part = plan.where("extra > 0 and extra < documents")
    ranked = position_within(rows.alias("r").join(part.alias("p"), same("r", "p"), "left_semi"),
                             ["source", "size"], [F.col("draw"), F.col("doc_id")], "rank")
    cuts = (ranked.alias("r").join(part.alias("p"), same("r", "p") & (F.col("r.rank") == F.col("p.extra")))
            .select("r.source", "r.size", F.col("r.draw").alias("cut")))
    top = F.when(F.col("p.extra") == F.col("p.documents"), F.lit((1 << 63) - 1))
    plan = (plan.alias("p").join(cuts.alias("c"), same("p", "c"), "left")
            .select("p.source", "p.size", "p.source_size", "p.target", "p.passes",
                    F.coalesce(top, F.col("c.cut")).alias("cut")))
    plan = materialize(spark, plan, fresh_path(spark, "mix-cuts"))
    copies = F.when(F.col("d.size") > 0, F.col("p.passes") + F.coalesce(draw <= F.col("p.cut"), F.lit(False))
                    .cast("int")).otherwise(0)
    return (docs.withColumn("size", word_count()).alias("d").join(plan.alias("p"), same("d", "p"))
            .select("d.*", "p.source_size", "p.target", copies.alias("copies")))


def repeat_copies(mixed: DataFrame, columns: list[str]) -> DataFrame:
    """One row per copy of ``mix_sources``."""
    return (mixed.where("copies > 0").withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("copies"))))
            .select(*columns))
