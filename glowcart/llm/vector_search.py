"""Nearest vectors by a forest of random-projection trees.

Trees are fitted on a bounded sample.  A query keeps the leaves of all trees in one priority queue,
ordered by the smallest margin on the way to them, and visits the first of them; every vector there is
compared exactly.  How many leaves it takes is measured on the sample, for the wanted recall.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from glowcart.session import fresh_path, ship_package
from glowcart.sources.store import materialize

CLOSE = 1e-12


def usable(vector: str = "embedding") -> Column:
    """True for vectors that have a direction: no null or non-finite component, and one that isn't 0."""
    value = F.col(vector)
    return (value.isNotNull() & F.forall(value, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
            & F.exists(value, lambda x: x != 0))


class Forest:
    """``trees`` balanced trees of ``2 ** depth`` leaves.

    Vectors get one more component that makes all equally long, so that the largest inner product with
    a query is also the nearest point.
    """

    def __init__(self, sample: np.ndarray, longest: float, trees: int, depth: int, seed: int = 5):
        rng = np.random.default_rng(seed)
        self.longest, self.depth, self.trees = longest, depth, trees
        points = self.lifted(sample)
        self.normals = np.zeros((trees, 2 ** depth - 1, points.shape[1]))
        self.cuts = np.zeros((trees, 2 ** depth - 1))
        for t in range(trees):
            node = np.zeros(len(points), dtype=np.int64)
            for n in range(2 ** depth - 1):
                own = np.flatnonzero(node == n)
                if len(own):
                    a, b = points[rng.choice(own, 2)]
                    normal = a - b if (a != b).any() else rng.normal(size=points.shape[1])
                    self.normals[t, n] = normal / np.linalg.norm(normal)
                    side = points[own] @ self.normals[t, n]
                    self.cuts[t, n] = np.median(side)
                    node[own] = 2 * n + 1 + (side > self.cuts[t, n])

    def lifted(self, vectors: np.ndarray) -> np.ndarray:
        rest = np.maximum(self.longest ** 2 - (vectors ** 2).sum(axis=1), 0)
        return np.column_stack([vectors, np.sqrt(rest)])

    def leaves(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf of each vector in each tree, numbered through all trees."""
        points, out = self.lifted(vectors), []
        for t in range(self.trees):
            node = np.zeros(len(points), dtype=np.int64)
            for _ in range(self.depth):
                node = 2 * node + 1 + ((points * self.normals[t, node]).sum(axis=1) > self.cuts[t, node])
            out.append(node - (2 ** self.depth - 1) + t * 2 ** self.depth)
        return np.column_stack(out)

    def order(self, queries: np.ndarray) -> np.ndarray:
        """All leaves in the order in which each query's queue gives them out."""
        points = np.column_stack([queries / np.linalg.norm(queries, axis=1)[:, None] * self.longest, np.zeros(len(queries))])
        found = []
        for t in range(self.trees):
            reach = np.full((len(points), 1), np.inf)
            for level in range(self.depth):
                nodes = slice(2 ** level - 1, 2 ** (level + 1) - 1)
                margin = points @ self.normals[t, nodes].T - self.cuts[t, nodes]
                reach = np.minimum(np.repeat(reach, 2, axis=1), np.stack([-margin, margin], axis=2).reshape(len(points), -1))
            found.append(reach)
        return np.argsort(-np.column_stack(found), axis=1, kind="stable")

    def visits_for(self, sample: np.ndarray, near: int, recall: float) -> int:
        """Leaves to visit so that sampled queries find ``recall`` of their ``near`` best in the sample."""
        queries = sample[:300]
        best = np.argsort(-(queries @ sample.T), axis=1)[:, :near + 1]
        turn = np.argsort(self.order(queries), axis=1)
        leaves = self.leaves(sample)
        needed = [turn[q, leaves[b]].min(axis=1)[b != q] + 1 for q, b in enumerate(best)]
        return int(np.ceil(np.quantile(np.concatenate([np.ones(1), *needed]), recall)))


def _search(sent, count: int):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each query's best ``count`` vectors of this task."""
        forest, ids, queries, visits = sent.value
        visited = np.zeros((len(ids), forest.trees * 2 ** forest.depth), dtype=bool)
        np.put_along_axis(visited, forest.order(queries)[:, :visits], True, axis=1)
        floor = np.full(len(ids), -np.inf)
        best = (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))
        for batch in batches:
            if not len(batch):
                continue
            own = batch.column("vec_id").to_numpy()
            vectors = batch.column("embedding").flatten().to_numpy().astype(np.float64).reshape(len(own), -1)
            leaves, pairs = forest.leaves(vectors), []
            for leaf in np.unique(leaves):
                q, v = np.flatnonzero(visited[:, leaf]), np.flatnonzero((leaves == leaf).any(axis=1))
                for v in np.array_split(v, -(-len(v) // 512)):
                    score = queries[q] @ vectors[v].T
                    score[ids[q][:, None] == own[v][None, :]] = -np.inf
                    low = floor[q]
                    if len(v) > count:
                        low = np.maximum(low, np.partition(score, -count, axis=1)[:, -count])
                    a, b = np.nonzero((score >= low[:, None] - CLOSE) & (score > -np.inf))
                    pairs.append(q[a] * len(own) + v[b])
            pair = np.unique(np.concatenate(pairs))
            q, v = pair // len(own), pair % len(own)
            exact = np.concatenate([np.zeros(0), *((queries[q[i:i + 50_000]] * vectors[v[i:i + 50_000]]).sum(axis=1)
                                                  for i in range(0, len(q), 50_000))])
            q, v, exact = (np.concatenate(x) for x in zip(best, (q, own[v], exact)))
            order = np.lexsort((v, -exact, q))
            q, v, exact = q[order], v[order], exact[order]
            place = np.arange(len(q)) - np.searchsorted(q, q)
            last = place == count - 1
            floor[q[last]] = exact[last]
            best = tuple(x[place < count] for x in (q, v, exact))
        yield pa.RecordBatch.from_arrays([pa.array(ids[best[0]]), pa.array(best[1]), pa.array(best[2])],
                                         ["query_id", "vec_id", "score"])

    return search


def nearest_vectors(vectors: DataFrame, is_query: Column, count: int = 20, recall: float = 0.95, trees: int = 4,
                    depth: int = 6, sample: int = 10_000, block: int = 10_000) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score``: each query's ``count`` largest inner products.

    ``vectors`` has ``vec_id`` and ``embedding``; rows for which ``is_query`` holds are also queries, and a
    query never finds its own id.  Ties go to the smaller id.  The forest is fitted on about ``sample``
    vectors and indexes all; queries are sent to the executors in blocks of about ``block``.  Vectors that
    aren't ``usable``, have no id or another length than most take no part.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    rows = vectors.where(usable() & F.col("vec_id").isNotNull()).select(
        F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"),
        is_query.alias("is_query"))
    length = F.aggregate("embedding", F.lit(0.0), lambda s, x: s + x * x)
    kinds = (rows.groupBy(F.size("embedding").alias("width")).agg(F.count(F.lit(1)).alias("n"), F.max(length).alias("longest"),
             F.sum(F.col("is_query").cast("long")).alias("queries")).orderBy(F.desc("n"), "width").first())
    schema = "query_id long, vec_id long, score double"
    if kinds is None or not kinds["queries"]:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    rows = rows.where(F.size("embedding") == kinds["width"])
    share = int(1_000_000 * min(1.0, sample / kinds["n"]))
    taken = rows.where(F.pmod(F.xxhash64(F.lit(3), "vec_id"), F.lit(1_000_000)) <= share).select("embedding")
    fitted = np.array([r[0] for r in taken.limit(2 * sample).collect()]).reshape(-1, kinds["width"])
    forest = Forest(fitted, float(np.sqrt(kinds["longest"])), trees, depth)
    visits = forest.visits_for(fitted, max(1, round(count * len(fitted) / kinds["n"])), recall)

    def best(queries: DataFrame, number: int, leaves: int) -> DataFrame:
        parts, blocks = [], -(-number // block)
        for b in range(blocks):
            asked = queries.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == b).distinct().collect()
            sent = spark.sparkContext.broadcast((forest, np.array([r["vec_id"] for r in asked], dtype=np.int64),
                                                 np.array([r["embedding"] for r in asked]).reshape(-1, kinds["width"]), leaves))
            parts.append(rows.select("vec_id", "embedding").mapInArrow(_search(sent, count), schema))
        order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        found = (reduce(DataFrame.union, parts).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)
                 .select("query_id", "rank", "vec_id", "score"))
        return materialize(spark, found, fresh_path(spark, "nearest-vectors"))

    queries = rows.where("is_query").select("vec_id", "embedding")
    found = best(queries, kinds["queries"], visits)
    # Queries whose leaves held too few vectors look through all of them.
    full = found.where(F.col("rank") == count).select(F.col("query_id").alias("vec_id"))
    short = queries.join(full, "vec_id", "left_anti")
    number = short.count()
    if not number:
        return found
    again = best(short, number, trees * 2 ** depth)
    return found.join(full.withColumnRenamed("vec_id", "query_id"), "query_id", "left_semi").select(*again.columns).union(again)
