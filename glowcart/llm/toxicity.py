"""Toxic texts by a linear classifier over character n-grams scaled by naive Bayes ratios.

An n-gram's feature is its share of the text's n-grams times the log ratio of its counts in
toxic and other training texts.  N-grams whose ratio could be chance have no feature.  Logistic
regression weighs the features; a text's score then is one pass over its characters.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import Vectors, VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from glowcart.llm.words import mix, slabs, text_bytes
from glowcart.session import fresh_path, ship_package
from glowcart.sources.store import materialize

BITS = 18
ORDERS = (3, 4, 5)
SCALE = 300.0

_fold = np.arange(256, dtype=np.uint64)
_fold[65:91] += 32
_fold[[9, 10, 11, 12, 13]] = 32


def ngram_buckets(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Per n-gram length: buckets of all n-grams of folded bytes, and each text's first one."""
    values = _fold[data] + np.uint64(1)
    for n in ORDERS:
        count = np.maximum(np.diff(offsets) - n + 1, 0)
        first = np.concatenate([[0], np.cumsum(count)])
        code = np.zeros(max(len(values) - n + 1, 0), dtype=np.uint64)
        for i in range(n):
            code = code * np.uint64(257) + values[i:i + len(code)]
        at = np.repeat(offsets[:-1] - first[:-1], count) + np.arange(first[-1])
        yield (mix(code[at] + np.uint64(n << 56)) >> np.uint64(64 - BITS)).astype(np.int64), first


def _sums(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    total = np.concatenate([[0.0], np.cumsum(values)])
    return total[first[1:]] - total[first[:-1]]


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slabs(batches, limit=1 << 18):
        data, offsets = text_bytes(batch.column("text"))
        grams = list(ngram_buckets(data, offsets))
        ids, shares = [], []
        for i in range(len(batch)):
            found, count = np.unique(np.concatenate([g[f[i]:f[i + 1]] for g, f in grams]), return_counts=True)
            ids.append(found.astype(np.int32))
            shares.append((count / max(count.sum(), 1)).astype(np.float32))
        yield pa.RecordBatch.from_arrays([batch.column("toxic").cast(pa.int32()), pa.array(ids, pa.list_(pa.int32())),
                                          pa.array(shares, pa.list_(pa.float32()))], ["toxic", "ids", "shares"])


def fit_toxicity(labelled: DataFrame, min_z: float = 4.0) -> np.ndarray:
    """Weights of the n-gram buckets and, last, the intercept, from ``text`` and ``toxic`` (0 or 1).

    Rows with a null label teach nothing.  If only one label occurs, every score is that label's
    share.
    """
    spark = labelled.sparkSession
    ship_package(spark)
    rows = materialize(spark, labelled.where("toxic is not null").select("text", "toxic").repartition(12)
                       .mapInArrow(_features, "toxic int, ids array<int>, shares array<float>"),
                       fresh_path(spark, "toxicity-features"))
    size = 1 << BITS
    weights = np.zeros(size + 1)
    classes = {r["toxic"]: r["n"] for r in rows.groupBy("toxic").agg(F.count(F.lit(1)).alias("n")).collect()}
    if len(classes) < 2:
        weights[-1] = 20.0 if 1 in classes else -20.0
        return weights
    counts = (rows.select("toxic", F.explode("ids").alias("id")).groupBy("id")
              .agg(F.sum("toxic").alias("toxic"), F.count(F.lit(1)).alias("texts")).toPandas())  # one row a bucket
    toxic = np.zeros(size)
    other = np.zeros(size)
    toxic[counts["id"]] = counts["toxic"]
    other[counts["id"]] = counts["texts"] - counts["toxic"]
    ratio = np.log((toxic + 1) / (classes[1] + 2)) - np.log((other + 1) / (classes[0] + 2))
    ratio[np.abs(ratio) < min_z * np.sqrt(1 / (toxic + 1) + 1 / (other + 1))] = 0
    used = np.flatnonzero(ratio)
    if not len(used):
        weights[-1] = np.log(classes[1] / classes[0])
        return weights
    place = np.full(size, -1)
    place[used] = np.arange(len(used))
    sent = spark.sparkContext.broadcast((place, ratio * SCALE))

    @F.udf(VectorUDT())
    def vector(ids, shares):
        places, ratios = sent.value
        ids = np.array(ids, dtype=np.int64)
        kept = places[ids] >= 0 if len(ids) else np.zeros(0, bool)
        return Vectors.sparse(len(used), places[ids[kept]], (np.array(shares)[kept] * ratios[ids[kept]]))

    vectors = rows.select(F.col("toxic").cast("double").alias("label"), vector("ids", "shares").alias("features"))
    model = LogisticRegression(maxIter=100, regParam=1e-5, standardization=False).fit(vectors.cache())
    vectors.unpersist()
    weights[used] = model.coefficients.toArray() * ratio[used] * SCALE
    weights[-1] = model.intercept
    return weights


def toxicity_score(text: Column, docs: DataFrame, weights: np.ndarray) -> Column:
    """Probability that ``text`` is toxic; null and very short texts get the intercept's."""
    ship_package(docs.sparkSession)
    sent = docs.sparkSession.sparkContext.broadcast(weights)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        out = []
        for batch in slabs([pa.RecordBatch.from_arrays([texts], ["text"])], limit=1 << 18):
            data, offsets = text_bytes(batch.column("text"))
            found = [(_sums(sent.value[g], f), np.diff(f)) for g, f in ngram_buckets(data, offsets)]
            mean = sum(s for s, _ in found) / np.maximum(sum(n for _, n in found), 1)
            out.append(1 / (1 + np.exp(-np.clip(mean + sent.value[-1], -500, 500))))
        return pa.array(np.concatenate(out) if out else np.zeros(0))

    return score(text)


def training_rows(docs: DataFrame, labels: DataFrame, most: int = 20_000, seed: int = 1) -> DataFrame:
    """Texts with their ``toxic`` label: a seeded sample of about ``most`` labelled rows, or all if fewer.

    Labels with a null id match nothing.
    """
    labels = labels.where("toxic is not null and doc_id is not null").select("doc_id", "toxic")
    share = min(1.0, most / max(labels.count(), 1))
    sample = labels.where(F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))
    return docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")  # bounded by ``most``
