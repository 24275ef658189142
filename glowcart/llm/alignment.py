"""How two tokenizers cut the same texts: aligned groups of tokens and how usual their links are.

Equal texts are tokenized and aligned once.  The corpus is shuffled by its full texts, each distinct
text counts as often as it occurs, and the measures go back to all documents that hold it.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterator
from functools import reduce
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from glowcart.llm.words import slabs
from glowcart.session import fresh_path, ship_package
from glowcart.sources.store import materialize

# How byte-level vocabularies split text before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# A single space between two other characters: no token of either kind reaches over its left edge.
CUT = re.compile(r"(?<=\S) (?=\S)")
LONGEST = 1 << 18
# A link is the first id, shifted by so many bits, and the second.
SECOND_BITS = 20
MEASURES = ("n_a", "n_b", "n_groups", "n_links")

_workers: dict[str, "Pair"] = {}


def merge_ranks(tokenizer_json: str) -> dict[bytes, int]:
    """Token bytes and ids of a byte-level BPE in a ``tokenizers`` file whose merges are in id order."""
    model = json.loads(tokenizer_json)["model"]
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte_of = {chr(b): b for b in plain}
    byte_of |= {chr(256 + n): b for n, b in enumerate(b for b in range(256) if b not in plain)}
    merged = [model["vocab"]["".join(m.split(" ") if isinstance(m, str) else m)] for m in model["merges"]]
    if merged != sorted(merged):
        raise ValueError("the merges of this vocabulary are not in the order of its ids")
    return {bytes(byte_of[c] for c in token): i for token, i in model["vocab"].items() if all(c in byte_of for c in token)
            and i <= merged[-1]}


def segments(text: str) -> Iterator[str]:
    """``text``, which begins with a space, in parts of about ``LONGEST`` that can be tokenized alone."""
    at = 0
    while len(text) - at > LONGEST and (cut := CUT.search(text, at + LONGEST)):
        yield text[at:cut.start()]
        at = cut.start()
    yield text[at:]


class Pair:
    """The two tokenizers with their tokens' bytes."""

    def __init__(self, vocabulary: str, pieces: bytes):
        import sentencepiece
        import tiktoken

        ranks = merge_ranks(vocabulary)
        self.a = tiktoken.Encoding("bytes", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.b = sentencepiece.SentencePieceProcessor(model_proto=pieces)
        token = {i: t for t, i in ranks.items()}
        self.bytes_a = pa.array([token.get(i, b"") for i in range(max(token) + 1)], pa.large_binary())
        self.bytes_b = pa.array([bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode()
                                 for i in range(self.b.get_piece_size()) for p in [self.b.id_to_piece(i)]], pa.large_binary())
        count = max(len(self.bytes_a), len(self.bytes_b))
        self.numbers = pa.array([f"{n}{end}" for end in ",|;" for n in range(count)], pa.large_string())

    def encode(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of a text that begins with a space, which the second tokenizer adds itself."""
        parts = list(segments(text))
        return (np.concatenate([self.a.encode_to_numpy(p, disallowed_special=()) for p in parts]).astype(np.int64),
                np.concatenate([np.array(ids, np.int64) for ids in self.b.encode([p[1:] for p in parts], num_threads=1)]))

    def align(self, texts: list[bytes]) -> tuple[np.ndarray, list[str], list[np.ndarray], list[np.ndarray]]:
        """Per text ``MEASURES``, the hash of its groups, its distinct links and how often each occurs.

        A text without tokens has zeros and an empty hash.
        """
        kept, ids = [], []
        for n, raw in enumerate(texts):
            found = self.encode(" " + raw.decode("utf-8", errors="replace")) if raw else None
            if found and all(_joined(table, i) == b" " + raw for table, i in zip((self.bytes_a, self.bytes_b), found)):
                kept.append(n)
                ids.append(found)
        measures = np.zeros((len(texts), len(MEASURES)), dtype=np.int64)
        hashes, pairs, times = [""] * len(texts), [np.zeros(0, np.int64)] * len(texts), [np.zeros(0, np.int64)] * len(texts)
        if not kept:
            return measures, hashes, pairs, times
        a, b = (np.concatenate(x) for x in zip(*ids))
        end_a, end_b = (np.cumsum(_lengths(t)[i]) for t, i in ((self.bytes_a, a), (self.bytes_b, b)))
        text_end = np.cumsum([len(texts[n]) + 1 for n in kept])
        common = end_a[np.isin(end_a, end_b, assume_unique=True)]
        every = np.union1d(end_a, end_b)
        # Each stretch between neighbouring ends lies in one token of either side: one link.
        link = (a[np.searchsorted(end_a, every)] << SECOND_BITS) + b[np.searchsorted(end_b, every)]
        last = [np.searchsorted(ends, text_end, side="right") for ends in (end_a, end_b, common, every)]
        measures[kept] = np.stack([np.diff(x, prepend=0) for x in last], axis=1)
        text = np.repeat(np.arange(len(kept)), measures[kept, 3])
        span = len(self.bytes_a) << SECOND_BITS
        distinct, count = np.unique(text * span + link, return_counts=True)
        first = np.searchsorted(distinct, np.arange(len(kept) + 1) * span)
        group_a, group_b = np.searchsorted(common, end_a), np.searchsorted(common, end_b)
        written = self._written(a, b, group_a, group_b)
        ends = np.frombuffer(written.buffers()[1], np.int64)[last[0] + last[1]]
        data = memoryview(written.buffers()[2])
        for i, n in enumerate(kept):
            pairs[n], times[n] = distinct[first[i]:first[i + 1]] - i * span, count[first[i]:first[i + 1]]
            hashes[n] = hashlib.sha256(data[ends[i - 1] if i else 0:ends[i] - 1]).hexdigest()
        return measures, hashes, pairs, times

    def _written(self, a: np.ndarray, b: np.ndarray, group_a: np.ndarray, group_b: np.ndarray) -> pa.Array:
        """Each group's ids of the first, then of the second tokenizer, each with the mark that follows it."""
        groups = np.arange(group_a[-1] + 2)
        before_a, before_b = np.searchsorted(group_a, groups), np.searchsorted(group_b, groups)
        mark_a, mark_b = (np.append(g[1:] != g[:-1], True) for g in (group_a, group_b))
        table = len(self.numbers) // 3
        order = np.empty(len(a) + len(b), dtype=np.int64)
        order[np.arange(len(a)) + before_b[group_a]] = a + table * mark_a
        order[np.arange(len(b)) + before_a[group_b + 1]] = b + 2 * table * mark_b
        return self.numbers.take(pa.array(order))


def _lengths(table: pa.Array) -> np.ndarray:
    return np.diff(np.frombuffer(table.buffers()[1], np.int64)[:len(table) + 1])


def _joined(table: pa.Array, ids: np.ndarray) -> bytes:
    tokens = table.take(pa.array(ids))
    return tokens.buffers()[2].to_pybytes() if len(ids) else b""


def _digest(text: str) -> F.Column:
    return F.unhex(F.sha2(F.col(text).cast("binary"), 256))


def align_tokenizers(docs: DataFrame, byte_file: str, piece_file: str, most_links: int = 2_000_000) -> DataFrame:
    """``doc_id`` and how two tokenizers' cuts of its text agree, one row per row of ``docs``.

    ``byte_file`` is a byte-level BPE for ``tokenizers``, which gets a space before the text;
    ``piece_file`` a ``sentencepiece`` model, which adds one.  Both are read where this is called.
    Special tokens in a text are plain text.  Columns: ``n_a`` and ``n_b`` tokens; ``n_groups``, cut
    where tokens of both end; ``n_links``, the pairs of tokens whose bytes overlap; ``n_best`` of them
    with the partner that their first id has in most documents, ties included; ``count_sum``, the
    number of documents with each link, summed; and ``groups_sha256`` of ``a1,a2|b1;a3|b2,b3``.  Null
    and empty texts, and texts that a tokenizer changes, have zeros and an empty hash.  Other columns
    of ``docs`` play no part.  Documents per link are sent to the executors in blocks of about ``most_links``.
    """
    spark = docs.sparkSession
    ship_package(spark)
    vocabulary, pieces = Path(byte_file).read_text(encoding="utf-8"), Path(piece_file).read_bytes()
    name = hashlib.sha256(vocabulary.encode() + pieces).hexdigest()
    sent = spark.sparkContext.broadcast((vocabulary, pieces))

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if name not in _workers:
            _workers[name] = Pair(*sent.value)
        for batch in slabs(batches):
            measures, hashes, pairs, times = _workers[name].align(batch.column("text").cast(pa.large_binary()).to_pylist())
            yield pa.RecordBatch.from_arrays(
                [batch.column("digest"), batch.column("copies"), *(pa.array(m) for m in measures.T.copy()), pa.array(hashes),
                 pa.array(pairs, pa.list_(pa.int64())), pa.array(times, pa.list_(pa.int64()))],
                ["digest", "copies", *MEASURES, "groups_sha256", "pairs", "times"])

    docs = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    texts = docs.where(F.length("text") > 0).groupBy("text").agg(F.count(F.lit(1)).alias("copies"))
    aligned = materialize(spark, texts.select(_digest().alias("digest"), "copies", "text").mapInArrow(
        align, "digest binary, copies long, " + ", ".join(f"{m} long" for m in MEASURES)
        + ", groups_sha256 string, pairs array<long>, times array<long>"), fresh_path(spark, "aligned-texts"))
    measured = aligned.drop("pairs", "times").join(_link_sums(aligned, most_links), "digest", "left")
    return _to_documents(docs, materialize(spark, measured, fresh_path(spark, "text-measures")))


def _digest() -> Column:
    return F.unhex(F.sha2(F.col("text").cast("binary"), 256))


def _link_sums(aligned: DataFrame, most_links: int) -> DataFrame:
    """``digest``, ``n_best`` and ``count_sum`` of the texts with links."""
    spark = aligned.sparkSession
    counts = aligned.select("copies", F.explode("pairs").alias("pair")).groupBy("pair").agg(F.sum("copies").alias("n"))
    # A first id has no more partners than the second vocabulary has tokens.
    best = F.max("n").over(Window.partitionBy(F.shiftright("pair", SECOND_BITS)))
    counts = materialize(spark, counts.select("pair", "n", (F.col("n") == best).alias("best")), fresh_path(spark, "link-counts"))
    blocks = max(1, -(-counts.count() // most_links))
    parts = []
    for block in range(blocks):
        known = counts.where(F.pmod(F.xxhash64("pair"), F.lit(blocks)) == block).orderBy("pair").toArrow()
        sent = spark.sparkContext.broadcast(tuple(known.column(c).to_numpy() for c in ("pair", "n", "best")))

        def add_up(batches: Iterator[pa.RecordBatch], sent=sent) -> Iterator[pa.RecordBatch]:
            pair, n, best = sent.value
            for batch in batches:
                own, times = (batch.column(c).flatten().to_numpy() for c in ("pairs", "times"))
                size = np.diff(batch.column("pairs").offsets.to_numpy())
                at = np.minimum(np.searchsorted(pair, own), max(len(pair) - 1, 0))
                times = times * (pair[at] == own) if len(pair) else times * 0
                text = np.repeat(np.arange(len(batch)), size)
                sums = np.zeros((2, len(batch)), dtype=np.int64)
                if len(pair):
                    np.add.at(sums[0], text, times * best[at])
                    np.add.at(sums[1], text, times * n[at])
                yield pa.RecordBatch.from_arrays([batch.column("digest"), *map(pa.array, sums)], ["digest", "n_best", "count_sum"])

        parts.append(aligned.select("digest", "pairs", "times").mapInArrow(add_up, "digest binary, n_best long, count_sum long"))
    return reduce(DataFrame.union, parts).groupBy("digest").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))


def _to_documents(docs: DataFrame, measured: DataFrame) -> DataFrame:
    """The measures of each document's text; texts that many documents share are sent to all of them."""
    columns = [*MEASURES, "n_best", "count_sum", "groups_sha256"]
    total = measured.agg(F.coalesce(F.sum("copies"), F.lit(0))).first()[0]
    # No more than 1000 texts can each make up over a thousandth of all documents.
    common = F.col("copies") * 1000 > total
    value = F.struct(*columns)
    hot = measured.where(common).select("digest", value.alias("hot"))
    rest = measured.where(~common).select(F.col("digest").alias("key"), value.alias("cold"))
    keyed = docs.select("doc_id", _digest().alias("digest")).join(F.broadcast(hot), "digest", "left")
    # Rows that need no partner get keys of their own, so they don't meet in one task.
    alone = F.col("hot").isNotNull() | F.col("digest").isNull()
    keyed = keyed.withColumn("key", F.when(alone, F.unhex(F.hex(F.xxhash64("doc_id")))).otherwise(F.col("digest")))
    found = F.coalesce("hot", "cold")
    return keyed.join(rest, "key", "left").select("doc_id", *[
        F.coalesce(found[c], F.lit("") if c == "groups_sha256" else F.lit(0).cast("long")).alias(c) for c in columns])
