"""Remove passages that an earlier document already has, by parsing documents into factors.

A document is parsed relative to the whole corpus.  Cut points depend on the words alone: each
window of words belongs to the smallest hash of the short runs in it, and consecutive windows with
the same smallest run are one factor.  Equal passages therefore have equal factors wherever they
stand, and the index of factors answers which document has one first.  Only where a passage begins
or ends do factors differ though they share their smallest run; there single windows are compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from glowcart.llm.words import SpanHash, Words, slabs, words_of
from glowcart.session import fresh_path, ship_package
from glowcart.sources.store import materialize

RUN = 10
PLACE_BITS = 28


def smallest_runs(hashes: np.ndarray, window: int) -> np.ndarray:
    """For each window's first word, where the run with the smallest hash begins; the first of equals."""
    place = np.uint64((1 << PLACE_BITS) - 1)
    low = (hashes & ~place) | np.arange(len(hashes), dtype=np.uint64)
    width, reach = window - RUN + 1, 1
    while 2 * reach <= width:
        low = np.minimum(low[:-reach], low[reach:])
        reach *= 2
    if width > reach:
        low = np.minimum(low[:reach - width], low[width - reach:])
    return (low & place).astype(np.int64)


def factors(words: Words, window: int) -> dict[str, np.ndarray]:
    """All factors: text, first word in it, number of windows, smallest run's hash, and their words' hash."""
    count = np.maximum(np.diff(words.first) - window + 1, 0)
    if not count.any():
        return {c: np.zeros(0, np.int64) for c in ("row", "begin", "windows", "run", "factor")}
    span = SpanHash(words.hashes)
    begins = np.arange(len(words.hashes) - RUN + 1)
    runs = span(begins, begins + RUN)
    first = np.concatenate([[0], np.cumsum(count)])
    row = np.repeat(np.arange(len(count)), count)
    at = np.arange(first[-1]) - first[row] + words.first[row]
    best = smallest_runs(runs, window)[at]
    new = np.flatnonzero(np.concatenate([[True], (np.diff(best) != 0) | (np.diff(row) != 0)]))
    number = np.diff(np.append(new, len(at)))
    return {"row": row[new], "begin": at[new] - words.first[row[new]], "windows": number,
            "run": runs[best[new]].view(np.int64), "factor": span(at[new], at[new] + number + window - 1).view(np.int64)}


def _factor_rows(window: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slabs(batches):
            found = factors(words_of(batch.column("text")), window)
            row = pa.array(found["row"])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(row), batch.column("mark").take(row), pa.array(found["begin"], pa.int32()),
                 pa.array(found["windows"], pa.int32()), pa.array(found["run"]), pa.array(found["factor"])],
                ["doc_id", "mark", "begin", "windows", "run", "factor"])

    return rows


def _window_rows(window: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The windows of the listed factors, one row each."""
        for batch in slabs(batches):
            words = words_of(batch.column("text"))
            lists = batch.column("parts")
            parts = lists.flatten()
            row = np.repeat(np.arange(len(batch)), lists.value_lengths().to_numpy())
            begin, number, run = (parts.field(c).to_numpy() for c in ("begin", "windows", "run"))
            each = np.repeat(np.arange(len(row)), number)
            place = begin[each] + np.arange(len(each)) - np.repeat(np.cumsum(number) - number, number)
            at = words.first[row[each]] + place
            taken = pa.array(row[each])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(taken), batch.column("mark").take(taken), pa.array(place, pa.int32()),
                 pa.array(run[each]), pa.array(SpanHash(words.hashes)(at, at + window).view(np.int64))],
                ["doc_id", "mark", "begin", "run", "window"])

    return rows


def _cut(window: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Texts without the words under the listed windows."""
        for batch in slabs(batches):
            words, removed, kept = words_of(batch.column("text")), [], []
            data = words.data.tobytes()
            for i, parts in enumerate(batch.column("parts")):
                a, b = words.first[i], words.first[i + 1]
                edge = np.zeros(b - a + 1, dtype=np.int64)
                if parts.is_valid:
                    begin, number = (parts.values.field(c).to_numpy() for c in ("begin", "windows"))
                    np.add.at(edge, begin, 1)
                    np.add.at(edge, begin + number + window - 1, -1)
                stay = a + np.flatnonzero(np.cumsum(edge)[:-1] == 0)
                removed.append(b - a - len(stay))
                kept.append(b" ".join([data[s:e] for s, e in zip(words.starts[stay].tolist(), words.ends[stay].tolist())]))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.diff(words.first)), pa.array(removed, pa.int64()),
                 pa.array(kept, pa.binary()).cast(pa.string())], ["doc_id", "n_words", "n_removed", "kept_text"])

    return rows


def remove_repeated_passages(docs: DataFrame, window: int = 50) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_removed`` and ``kept_text`` (words joined by a space) of every row.

    A word goes if ``window`` consecutive words around it also stand, unchanged, in a document with a
    smaller ``doc_id``.  Windows are judged on the input, not on what is left.  Null texts have no
    words; rows with a null ``doc_id`` keep all and remove nothing elsewhere; rows that share a
    ``doc_id`` don't count as earlier than each other.
    """
    spark = docs.sparkSession
    ship_package(spark)
    docs = docs.select("doc_id", "text", F.xxhash64("text").alias("mark"))
    kind = dict(docs.dtypes)["doc_id"]
    found = materialize(spark, docs.where("doc_id is not null").mapInArrow(
        _factor_rows(window), f"doc_id {kind}, mark long, begin int, windows int, run long, factor long"),
        fresh_path(spark, "factors"))
    index = found.groupBy("run", "factor").agg(F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id"))
    index = materialize(spark, index, fresh_path(spark, "factor-index"))
    edges = index.groupBy("run").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("run", F.lit(True).alias("edge"))
    known = index.join(edges, "run", "left").where("edge or last_id > first_id").drop("last_id")
    parts = materialize(spark, found.join(known, ["run", "factor"]).where("edge or doc_id > first_id")
                        .select("doc_id", "mark", "begin", "windows", "run", (F.col("doc_id") > F.col("first_id")).alias("whole")),
                        fresh_path(spark, "factor-matches"))

    row = ["doc_id", "mark"]
    lists = parts.where("not whole").groupBy(*row).agg(F.collect_list(F.struct("begin", "windows", "run")).alias("parts"))
    windows = materialize(spark, docs.join(lists, row).select(*row, "text", "parts").mapInArrow(
        _window_rows(window), f"doc_id {kind}, mark long, begin int, run long, window long"), fresh_path(spark, "windows"))
    earlier = (windows.groupBy("run", "window").agg(F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id"))
               .where("last_id > first_id").drop("last_id"))
    single = windows.join(earlier, ["run", "window"]).where("doc_id > first_id").select(*row, "begin", F.lit(1).alias("windows"))
    gone = (parts.where("whole").select(*row, "begin", "windows").union(single).groupBy(*row)
            .agg(F.collect_list(F.struct("begin", "windows")).alias("parts")))
    return (docs.join(gone, row, "left").select("doc_id", "text", "parts")
            .mapInArrow(_cut(window), f"doc_id {kind}, n_words long, n_removed long, kept_text string"))
