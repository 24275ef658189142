"""Ranked search of whole texts for many queries at once, in trees of documents.

A document is the vector of its term frequencies, restricted to the terms of the queries and ordered
by how few documents hold each.  Documents of a slab share the paths of a trie.  Every subtree knows
the highest frequency of each term and the smallest length factor in it, so no document below can
score more than those two give.  The trie is searched depth first; a query leaves a branch that
can't reach its best documents so far.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from glowcart.llm.words import slabs, words_of
from glowcart.session import fresh_path, ship_package
from glowcart.sources.store import materialize

DEPTH = 12
LEAF = 16
SLAB = 4096

# Terms are runs of ASCII letters and digits and of all characters beyond ASCII.
_between = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])


def terms_of(texts: pa.Array):
    return words_of(texts, fold_case=True, between=_between)


class Queries:
    """Queries as term numbers with repeats counted; ``hashes`` are the sorted terms."""

    def __init__(self, texts: list[str]):
        found = terms_of(pa.array(texts, pa.string()))
        self.hashes, number = np.unique(found.hashes, return_inverse=True)
        parts = [np.unique(number[a:b], return_counts=True) for a, b in zip(found.first[:-1], found.first[1:])]
        self.first = np.concatenate([[0], np.cumsum([len(t) for t, _ in parts], dtype=np.int64)])
        self.terms, self.times = (np.concatenate(x) for x in zip((np.zeros(0, np.int64),) * 2, *parts))

    def __len__(self) -> int:
        return len(self.first) - 1

    def sums(self, values: np.ndarray, queries: np.ndarray) -> np.ndarray:
        """For each of ``queries``, which have terms, the sum of its terms' values (last axis)."""
        size = self.first[queries + 1] - self.first[queries]
        start = np.cumsum(size) - size
        at = np.arange(size.sum()) + np.repeat(self.first[queries] - start, size)
        return np.add.reduceat(values[..., self.terms[at]] * self.times[at], start, axis=-1)


def share(weight: np.ndarray, frequency: np.ndarray, factor: np.ndarray | int) -> np.ndarray:
    """What terms add to a score; rises with the frequency and falls with the length factor."""
    return weight * ((1_000_000_000 * frequency) // np.maximum(1000 * frequency + 12 * factor, 1))


@dataclass
class Node:
    """Documents ``low`` to ``high`` of a slab; a node without children is a leaf."""

    low: int
    high: int
    most: np.ndarray
    factor: int
    children: list["Node"] = field(default_factory=list)


class DocumentTree:
    """A slab of documents; document ``i`` holds ``terms[first[i]:first[i + 1]]``, scarcest first."""

    def __init__(self, first: np.ndarray, terms: np.ndarray, frequency: np.ndarray, factor: np.ndarray, n_terms: int):
        size = np.diff(first)
        head = np.full((len(size), DEPTH), -1, dtype=np.int64)
        for level in range(DEPTH):
            has = size > level
            head[has, level] = terms[first[:-1][has] + level]
        self.order = np.lexsort(head.T[::-1])
        self.first, self.terms, self.frequency = first, terms, frequency
        self.factor, self.head, self.n_terms = factor[self.order], head[self.order], n_terms
        self.root = self._grow(0, len(size), 0)

    def rows(self, low: int, high: int) -> tuple[np.ndarray, np.ndarray]:
        """Positions in ``terms`` of documents ``low`` to ``high`` and the document of each."""
        begin, end = self.first[self.order[low:high]], self.first[self.order[low:high] + 1]
        size = end - begin
        return np.arange(size.sum()) + np.repeat(begin - np.cumsum(size) + size, size), np.repeat(np.arange(high - low), size)

    def _grow(self, low: int, high: int, level: int) -> Node:
        cuts = np.zeros(0, np.int64)
        while high - low > LEAF and level < DEPTH and not len(cuts):  # a path that all share is one step
            column = self.head[low:high, level]
            cuts = np.flatnonzero(column[1:] != column[:-1]) + low + 1
            level += 1
        if high - low > LEAF and not len(cuts):  # equal as far as the trie goes
            cuts = np.arange(low + LEAF, high, LEAF)
        if not len(cuts):
            at, _ = self.rows(low, high)
            most = np.zeros(self.n_terms, dtype=np.int64)
            np.maximum.at(most, self.terms[at], self.frequency[at])
            return Node(low, high, most, int(self.factor[low:high].min()))
        children = [self._grow(a, b, level) for a, b in zip([low, *cuts], [*cuts, high])]
        return Node(low, high, reduce(np.maximum, [c.most for c in children]), min(c.factor for c in children), children)


class Best:
    """The ``count`` best documents of every query so far; ``floor`` is what a document must reach."""

    def __init__(self, floor: np.ndarray, count: int):
        self.floor, self.count = floor.copy(), count
        self.query, self.doc, self.score = (np.zeros(0, np.int64),) * 3
        self.new: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        self.waiting = 0

    def add(self, query: np.ndarray, doc: np.ndarray, score: np.ndarray) -> None:
        self.new.append((query, doc, score))
        self.waiting += len(query)
        if self.waiting > 10 * self.count * len(self.floor):
            self.settle()

    def settle(self) -> None:
        query, doc, score = (np.concatenate(x) for x in zip((self.query, self.doc, self.score), *self.new))
        order = np.lexsort((doc, -score, query))
        query, doc, score = query[order], doc[order], score[order]
        place = np.arange(len(query)) - np.searchsorted(query, query)
        full = place == self.count - 1
        self.floor[query[full]] = np.maximum(self.floor[query[full]], score[full])
        kept = place < self.count
        self.query, self.doc, self.score = query[kept], doc[kept], score[kept]
        self.new, self.waiting = [], 0


def search_tree(tree: DocumentTree, ids: np.ndarray, queries: Queries, weight: np.ndarray, best: Best) -> int:
    """Add the tree's documents that are among the best of a query; returns how many were scored."""
    value = share(weight[tree.terms], tree.frequency, np.repeat(tree.factor[np.argsort(tree.order)], np.diff(tree.first)))
    scored = 0
    open_ = [(tree.root, np.flatnonzero(np.diff(queries.first)))]
    while open_:
        node, active = open_.pop()
        if not len(active):
            continue
        active = active[queries.sums(share(weight, node.most, node.factor), active) >= np.maximum(best.floor[active], 1)]
        if not len(active):
            continue
        if node.children:
            open_ += [(child, active) for child in node.children]
            continue
        at, doc = tree.rows(node.low, node.high)
        dense = np.zeros((node.high - node.low, tree.n_terms), dtype=np.int64)
        dense[doc, tree.terms[at]] = value[at]
        score = queries.sums(dense, active)
        scored += score.size
        row, column = np.nonzero(score >= np.maximum(best.floor[active], 1))
        if len(row):
            best.add(active[column], ids[tree.order[node.low + row]], score[row, column])
    return scored


def _vectors(docs: DataFrame, hashes: np.ndarray) -> DataFrame:
    """``doc_id``, its number of ``terms`` with repeats, and the numbers and frequencies of the ``hashes`` in it."""
    sent = docs.sparkSession.sparkContext.broadcast(hashes)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = sent.value
        for batch in slabs(batches):
            found = terms_of(batch.column("text"))
            at = np.minimum(np.searchsorted(known, found.hashes), max(len(known) - 1, 0))
            held = known[at] == found.hashes if len(known) else np.zeros(len(at), bool)
            doc = np.repeat(np.arange(len(batch)), np.diff(found.first))
            pair, times = np.unique(doc[held] * (len(known) + 1) + at[held], return_counts=True)
            first = np.searchsorted(pair, np.arange(len(batch) + 1) * (len(known) + 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.diff(found.first).astype(np.int64)),
                 pa.ListArray.from_arrays(first, pa.array((pair % (len(known) + 1)).astype(np.int32))),
                 pa.ListArray.from_arrays(first, pa.array(times.astype(np.int32)))], ["doc_id", "n", "terms", "times"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        count, "doc_id long, n long, terms array<int>, times array<int>")


def _search(vectors: DataFrame, queries: Queries, held_by: np.ndarray, n_docs: int, n_terms: int, floor: np.ndarray,
            count: int) -> DataFrame:
    """The best documents of every query in each task that reach ``floor``."""
    weight = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * int(d) + 1))) for d in held_by], dtype=np.int64)
    scarcity = np.argsort(np.argsort(held_by, kind="stable"))
    sent = vectors.sparkSession.sparkContext.broadcast((queries, weight, scarcity, floor))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asked, weights, order, least = sent.value
        best = Best(least, count)
        for whole in batches:
            for batch in (whole.slice(at, SLAB) for at in range(0, len(whole), SLAB)):
                lists = batch.column("terms")
                first = lists.offsets.to_numpy().astype(np.int64)
                terms, times = lists.flatten().to_numpy(), batch.column("times").flatten().to_numpy().astype(np.int64)
                sort = np.lexsort((order[terms], np.repeat(np.arange(len(batch)), np.diff(first))))
                factor = 75 + (25 * batch.column("n").to_numpy() * n_docs) // n_terms
                tree = DocumentTree(first - first[0], terms[sort].astype(np.int64), times[sort], factor, len(order))
                search_tree(tree, batch.column("doc_id").to_numpy(), asked, weights, best)
            best.settle()
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (best.query, best.doc, best.score)], ["query", "doc_id", "score"])

    usable = vectors.where((F.size("terms") > 0) & F.col("doc_id").isNotNull())
    found = usable.mapInArrow(search, "query long, doc_id long, score long")
    place = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "doc_id"))
    return found.withColumn("rank", place).where(F.col("rank") <= count)


def rank_documents(docs: DataFrame, items: DataFrame, count: int = 20, most_bytes: int = 1 << 18, sample: int = 20_000) -> DataFrame:
    """The ``count`` best documents of ``docs`` for each row of ``items``: ``item_id``, ``rank``, ``doc_id``, ``score``.

    A term adds more the fewer documents hold it (``floor(1000 ln((2N + 2) / (2df + 1)))`` for N documents
    with terms), and more for each occurrence, at a falling rate that the document's length slows further.
    Only positive scores count; equal ones rank by ``doc_id``.  A-Z match a-z.  Null texts have no terms.
    Documents without an integer ``doc_id`` count in the statistics but aren't returned; a row that
    occurs twice is ranked twice.  Items with equal id and text count once.  Items are sent to the
    executors in blocks of about ``most_bytes``.  About ``sample`` documents are searched first: their
    scores tell all other tasks what a document must reach, which saves work and changes no result.
    """
    spark = docs.sparkSession
    ship_package(spark)
    items = items.where("text is not null").select("item_id", "text").distinct()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    schema = f"item_id {dict(items.dtypes)['item_id']}, rank int, doc_id long, score long"
    parts = []
    for block in range(-(-size // most_bytes)):
        rows = items.where(F.pmod(F.xxhash64("text"), F.lit(-(-size // most_bytes))) == block).orderBy("item_id", "text").collect()
        queries = Queries([r["text"] for r in rows])
        if not len(queries.hashes):
            continue
        vectors = materialize(spark, _vectors(docs, queries.hashes), fresh_path(spark, "term-vectors"))
        n_docs, n_terms = vectors.where("n > 0").agg(F.count(F.lit(1)), F.coalesce(F.sum("n"), F.lit(0))).first()
        held_by = np.zeros(len(queries.hashes), dtype=np.int64)
        for r in vectors.select(F.explode("terms").alias("term")).groupBy("term").count().collect():  # a row per term asked for
            held_by[r["term"]] = r["count"]
        none = np.zeros(len(queries), dtype=np.int64)
        first = vectors.where(F.pmod(F.xxhash64("doc_id"), F.lit(max(1, n_docs // sample))) == 0)
        floor = none.copy()
        for r in _search(first, queries, held_by, n_docs, max(n_terms, 1), none, count).where(F.col("rank") == count).collect():
            floor[r["query"]] = r["score"]
        found = _search(vectors, queries, held_by, n_docs, max(n_terms, 1), floor, count)
        names = spark.createDataFrame([(n, r["item_id"]) for n, r in enumerate(rows)], f"query long, {schema.split(',')[0]}")
        parts.append(found.join(F.broadcast(names), "query").select("item_id", "rank", "doc_id", "score"))
    return reduce(DataFrame.union, parts) if parts else spark.createDataFrame([], schema)
