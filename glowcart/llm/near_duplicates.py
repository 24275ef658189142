"""Groups of near-duplicate documents by MinHash signatures in an inverted index.

Documents with the same set of word shingles form a class, and one document of each class goes on.
It is posted under its first signature coordinates.  In every posting list collisions of whole
signatures are counted; a pair is counted only under the first coordinate it shares, and documents
in a pair with enough collisions are compared on their full shingle sets.  Only the links that keep
a list's similar documents together leave it, so large groups don't turn into all their pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from glowcart.llm.components import connected_components
from glowcart.llm.words import SpanHash, mix, slabs, words_of
from glowcart.session import fresh_path, ship_package
from glowcart.sources.store import materialize

SHINGLE = 5
COORDINATES = 16
MATCHES = 5
# A pair with enough equal coordinates shares at least one of the first so many.
PREFIX = COORDINATES - MATCHES + 1
BLOCK = 1000
# So many postings of candidates are sent to all executors, about 200 MB; beyond it, texts are shuffled.
MOST_SENT = 4_000_000

_odd = mix(np.arange(1, COORDINATES + 1, dtype=np.uint64)) | np.uint64(1)


def shingle_sets(texts: pa.Array) -> list[np.ndarray]:
    """Each text's distinct shingles as sorted hashes; texts of fewer words have one, of all words."""
    words = words_of(texts, fold_case=True)
    number = np.diff(words.first)
    count = np.where(number >= SHINGLE, number - SHINGLE + 1, np.minimum(number, 1))
    first = np.concatenate([[0], np.cumsum(count)])
    starts = np.repeat(words.first[:-1] - first[:-1], count) + np.arange(first[-1])
    hashes = SpanHash(words.hashes)(starts, np.minimum(starts + SHINGLE, np.repeat(words.first[1:], count)))
    return [np.unique(hashes[a:b]) for a, b in zip(first[:-1], first[1:])]


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slabs(batches):
        sets = shingle_sets(batch.column("text"))
        sizes = np.array([len(s) for s in sets])
        full = np.flatnonzero(sizes)
        first = np.cumsum(sizes[full]) - sizes[full]
        every = np.concatenate([np.zeros(0, np.uint64), *sets])
        marks = np.zeros((len(sets), 2), dtype=np.uint64)
        signature = np.zeros((len(sets), COORDINATES), dtype=np.int32)
        if len(full):
            marks[full, 0] = np.add.reduceat(mix(every), first)
            marks[full, 1] = np.add.reduceat(mix(every ^ np.uint64(0x5555555555555555)), first)
            for i, odd in enumerate(_odd):
                signature[full, i] = (mix(np.minimum.reduceat(every * odd, first)) >> np.uint64(32)).astype(np.uint32).view(np.int32)
        lists = pa.ListArray.from_arrays(np.arange(0, signature.size + 1, COORDINATES, dtype=np.int32),
                                         pa.array(signature.ravel()))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(sizes), *(pa.array(marks[:, i].astype(np.int64)) for i in (0, 1)), lists],
            ["doc_id", "n_shingles", "mark_a", "mark_b", "signature"])


def _whole_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Rows sorted by ``list`` in tables that end where a list ends, and where each list begins."""
    def ready(parts: list[pa.RecordBatch]) -> tuple[pa.Table, np.ndarray]:
        table = pa.Table.from_batches(parts).combine_chunks()
        keys = table.column("list").to_numpy()
        return table, np.concatenate([[0], np.flatnonzero(np.diff(keys)) + 1, [len(keys)]])

    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not len(batch):
            continue
        keys = batch.column("list").to_numpy()
        cut = int(np.searchsorted(keys, keys[-1]))
        if cut or held and held[-1].column("list")[0].as_py() != keys[0]:
            yield ready([*held, batch.slice(0, cut)])
            held = []
        held.append(batch.slice(cut))
    if held:
        yield ready(held)


def _collisions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The documents of each posting list that are in a pair with enough equal coordinates."""
    for table, first in _whole_groups(batches):
        signatures = table.column("signature").combine_chunks().flatten().to_numpy().reshape(-1, COORDINATES)
        place = table.column("place").to_numpy()
        keep = np.zeros(len(place), dtype=bool)
        for a, b in zip(first[:-1], first[1:]):
            if b - a < 2:
                continue
            own = signatures[a:b]
            equal = np.zeros((b - a, b - a), dtype=np.int8)
            for i in range(COORDINATES):
                same = own[:, i, None] == own[None, :, i]
                if i < place[a]:
                    equal[same] = -COORDINATES  # counted where they first met
                else:
                    equal += same
            np.fill_diagonal(equal, 0)
            keep[a:b] = (equal >= MATCHES).any(axis=1)
        yield pa.RecordBatch.from_arrays([pa.array(table.column(c).to_numpy()[keep]) for c in ("list", "doc_id")],
                                         ["list", "doc_id"])


def similar(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """Which pairs of sets have 100 * intersection >= percent * union."""
    sizes = np.array([len(s) for s in sets], dtype=np.int64)
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, value, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = count[value] > 1
    owner, value = owner[shared], (np.cumsum(count > 1) - 1)[value[shared]]
    common = np.zeros((len(sets), len(sets)), dtype=np.float64)
    width = max(1, (1 << 22) // len(sets))
    order = np.argsort(value, kind="stable")
    owner, value = owner[order], value[order]
    for low in range(0, int(value[-1]) + 1 if len(value) else 0, width):
        a, b = np.searchsorted(value, [low, low + width])
        member = np.zeros((len(sets), min(width, int(value[-1]) + 1 - low)), dtype=np.float32)
        member[owner[a:b], value[a:b] - low] = 1
        common += member @ member.T
    return (100 + percent) * common >= percent * (sizes[:, None] + sizes[None, :])


def _links(percent: int):
    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """For each group of documents that a list holds together, links to its smallest id."""
        for table, first in _whole_groups(batches):
            ids = table.column("doc_id").to_numpy()
            texts = table.column("text").combine_chunks()
            out: list[tuple[np.ndarray, np.ndarray]] = [(np.zeros(0, np.int64),) * 2]
            for a, b in zip(first[:-1], first[1:]):
                near = similar(shingle_sets(texts.slice(a, b - a)), percent)
                left = np.ones(b - a, dtype=bool)
                while left.any():
                    group = np.zeros(b - a, dtype=bool)
                    new = np.flatnonzero(left)[:1]
                    while len(new):
                        group[new] = True
                        new = np.flatnonzero(near[new].any(axis=0) & ~group)
                    left &= ~group
                    members = ids[a:b][group]
                    out.append((members[members > members.min()], np.full((members > members.min()).sum(), members.min())))
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*out)], ["a", "b"])

    return links


def near_duplicate_groups(docs: DataFrame, percent: int = 75) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row of ``docs``.

    Two documents are linked if their sets of distinct five-word shingles (A-Z as a-z) have 100 *
    intersection >= ``percent`` * union; a component's id is its smallest ``doc_id``, and that document
    is kept.  At 75 percent a link's chance to share too few coordinates is under 0.0001, less above.
    Null texts and texts without words have no shingles and are linked with nothing; rows without a
    ``doc_id`` are components of their own, with a null id, and kept.  ``doc_id`` is an integer.
    """
    spark = docs.sparkSession
    ship_package(spark)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    rows = materialize(spark, docs.mapInArrow(_signatures, "doc_id long, n_shingles long, mark_a long, mark_b long, "
                                              "signature array<int>"), fresh_path(spark, "signatures"))
    marks = ["mark_a", "mark_b"]
    classes = (rows.where("n_shingles > 0 and doc_id is not null").groupBy(*marks)
               .agg(F.min("doc_id").alias("first_id")))
    first = rows.join(classes.withColumnRenamed("first_id", "doc_id"), [*marks, "doc_id"], "left_semi")
    posted = (first.select("doc_id", F.posexplode(F.slice("signature", 1, PREFIX)).alias("place", "value"))
              .select(F.xxhash64("place", "value").alias("posting"), "place", "doc_id"))
    # Long lists are cut into blocks, and each pair of blocks meets in a list of its own.
    lists = (posted.groupBy("posting").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
             .select("posting", F.ceil(F.col("n") / BLOCK).cast("int").alias("blocks")))
    own = F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int")
    # Signatures only travel to lists that hold two documents.
    posted = (posted.join(lists, "posting").join(first.select("doc_id", "signature"), "doc_id").withColumn("own", own)
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
              .select(F.xxhash64("posting", F.least("own", "other"), F.greatest("own", "other")).alias("list"), "place",
                      "doc_id", "signature"))
    found = materialize(spark, _by_list(posted).mapInArrow(_collisions, "list long, doc_id long"),
                        fresh_path(spark, "collisions"))
    sent = F.broadcast(found) if found.count() <= MOST_SENT else found
    links = _by_list(docs.join(sent, "doc_id").select("list", "doc_id", "text")).mapInArrow(_links(percent), "a long, b long")
    roots = connected_components(links)
    joined = (rows.join(classes, marks, "left").alias("r")
              .join(roots.alias("c"), F.col("r.first_id") == F.col("c.id"), "left"))
    linked = F.when(F.col("doc_id").isNull() | (F.col("n_shingles") == 0), F.col("doc_id"))
    return (joined.select("doc_id", "n_shingles", linked.otherwise(F.coalesce("root", "first_id")).alias("component_id"))
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id"))))


def _by_list(rows: DataFrame) -> DataFrame:
    return rows.repartition("list").sortWithinPartitions("list")


def _without_repeated_rows(docs: DataFrame) -> DataFrame:
    """``docs`` with one row for each ``doc_id`` and text; rows without a ``doc_id`` stay."""
    spark = docs.sparkSession
    again = (docs.where("doc_id is not null").groupBy("doc_id", F.xxhash64("text").alias("mark")).agg(F.count(F.lit(1)).alias("n"))
             .where("n > 1").select("doc_id").distinct())
    again = materialize(spark, again, fresh_path(spark, "repeated-rows"))
    # Texts are only shuffled for ids that do repeat.
    if again.isEmpty():
        return docs
    once = docs.join(again, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])
    return docs.join(again, "doc_id", "left_anti").unionByName(once)


def without_near_duplicates(docs: DataFrame, percent: int = 75) -> DataFrame:
    """``docs`` without the documents that ``near_duplicate_groups`` doesn't keep.

    Of rows with the same ``doc_id`` and text, one stays at most.
    """
    gone = near_duplicate_groups(docs, percent).where(~F.col("kept")).select(F.col("doc_id").alias("gone_id"))
    docs = _without_repeated_rows(docs)
    return docs.join(gone, docs["doc_id"] == gone["gone_id"], "left_anti")
