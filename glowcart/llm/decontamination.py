"""Benchmark passages in training documents, found by spaced seeds.

A seed is a fixed mask over consecutive words; masked-out positions may hold any word, so a
passage with replaced words still shares hashes with its source.  The masks are chosen so that every
allowed choice of replaced words leaves at least one of them whole.  Around each shared hash the
document is laid beside the benchmark item, and a stretch in which enough words agree counts.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache, reduce
from itertools import combinations
from math import ceil, comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from glowcart.llm.words import mix, slabs, words_of
from glowcart.session import ship_package

LEAST_WORDS = 8
# So many equal words in a row are a shared passage, whatever surrounds them; no seed reaches further.
UNBROKEN = 13
FILTER_BITS = 22
MOST_HITS = 1 << 20


@lru_cache
def seeds_for(length: int, agreement: float) -> tuple[tuple[int, ...], ...]:
    """Offsets of the words that each seed reads.

    However the words that may differ lie among ``length``, one seed fits between them.
    """
    replaced = length - ceil(agreement * length)
    # Seeds for a shorter passage with as many replaced words serve this one too.
    while length > 1 and length - 1 - ceil(agreement * (length - 1)) == replaced:
        length -= 1
    # One of several equal pieces has no more than its share of the replaced words.
    pieces = next(n for n in range(1, length + 1) if length // n <= 20 and comb(length // n, replaced // n) <= 5000)
    length, replaced = length // pieces, replaced // pieces
    weight = max(1, min(7, 3 * (length - replaced + 1) // 5))
    patterns = np.array([sum(1 << p for p in places) for places in combinations(range(length), replaced)])
    seeds = [(0, *rest) for rest in combinations(range(1, min(UNBROKEN, length)), weight - 1)]
    fits = np.zeros((len(seeds), len(patterns)), dtype=np.float32)
    for n, seed in enumerate(seeds):
        mask = sum(1 << offset for offset in seed)
        for shift in range(length - seed[-1]):
            fits[n, patterns & (mask << shift) == 0] = 1
    chosen, open_ = [], np.ones(len(patterns), dtype=np.float32)
    while open_.any():
        best = int(np.argmax(fits @ open_))
        chosen.append(seeds[best])
        open_ *= 1 - fits[best]
    return tuple(chosen)


def seed_hashes(words: np.ndarray, seed: tuple[int, ...], number: int) -> np.ndarray:
    """The seed's hash at every position from which it fits."""
    length = max(len(words) - seed[-1], 0)
    out = np.full(length, number + 1, dtype=np.uint64)
    for offset in seed:
        out = out * np.uint64(0x9E3779B97F4A7C15) + words[offset:offset + length]
    return mix(out)


class SeedIndex:
    """Benchmark items by their seed hashes."""

    def __init__(self, texts: list[str], window: int, agreement: float):
        found = words_of(pa.array(texts, pa.string()), fold_case=True)
        self.items = [found.hashes[a:b] for a, b in zip(found.first[:-1], found.first[1:])]
        self.window, self.agreement = window, agreement
        own = [seeds_for(min(window, len(words)), agreement) if len(words) >= LEAST_WORDS else () for words in self.items]
        self.seeds = sorted({seed for seeds in own for seed in seeds})
        number = {seed: n for n, seed in enumerate(self.seeds)}
        rows = [(h, np.full(len(h), i, np.int32), np.arange(len(h), dtype=np.int32)) for i, words in enumerate(self.items)
                for seed in own[i] for h in [seed_hashes(words, seed, number[seed])]]
        hashes, items, places = (np.concatenate(x) for x in zip(*rows)) if rows else (np.zeros(0, np.uint64),) * 3
        order = np.argsort(hashes, kind="stable")
        self.hashes, self.item, self.place = hashes[order], items[order], places[order]
        self.filter = np.zeros(1 << FILTER_BITS, dtype=bool)
        self.filter[self.hashes >> np.uint64(64 - FILTER_BITS)] = True

    def overlaps(self, texts: pa.Array) -> dict[tuple[int, int], tuple[int, int, int]]:
        """(text, item) -> first word, words and agreeing words of the best stretch."""
        words = words_of(texts, fold_case=True)
        lined_up, longest = np.zeros(0, np.int64), max(map(len, self.items), default=0)
        span = len(words.hashes) + longest + 1
        for n, seed in enumerate(self.seeds):
            hashes = seed_hashes(words.hashes, seed, n)
            at = np.flatnonzero(self.filter[hashes >> np.uint64(64 - FILTER_BITS)])
            text = np.searchsorted(words.first, at, side="right") - 1
            inside = at + seed[-1] < words.first[text + 1]
            at, text = at[inside], text[inside]
            low, high = (np.searchsorted(self.hashes, hashes[at], side=s) for s in ("left", "right"))
            total = np.cumsum(high - low)
            # A word repeated in text and item fits in many places, so hits are taken in parts and merged.
            for part in np.split(np.arange(len(at)), np.searchsorted(total, np.arange(MOST_HITS, total[-1], MOST_HITS)) if len(at) else []):
                count = (high - low)[part]
                entry = np.arange(count.sum()) + np.repeat(low[part] - np.cumsum(count) + count, count)
                begin = np.repeat(at[part], count) - self.place[entry] + longest
                found = (np.repeat(text[part], count) * len(self.items) + self.item[entry]) * span + begin
                lined_up = np.union1d(lined_up, found) if len(found) else lined_up
        best: dict[tuple[int, int], tuple[int, int, int]] = {}
        for pair, begin in zip((lined_up // span).tolist(), (lined_up % span - longest).tolist()):
            t, i = divmod(pair, len(self.items))
            item, lo, hi = self.items[i], int(words.first[t]), int(words.first[t + 1])
            same = np.zeros(len(item) + 1, dtype=np.int64)
            a, b = max(begin, lo), min(begin + len(item), hi)
            same[1 + a - begin:1 + b - begin] = words.hashes[a:b] == item[a - begin:b - begin]
            total = np.cumsum(same)
            length = min(self.window, len(item))
            agree = total[length:] - total[:-length]
            k = int(np.argmax(agree))
            found = None
            if agree[k] >= self.agreement * length:
                found = (max(begin + k - lo, 0), length, int(agree[k]))
            elif (total[UNBROKEN:] - total[:-UNBROKEN] == UNBROKEN).any():
                breaks = np.flatnonzero(np.concatenate([[0], same[1:], [0]]) == 0)
                run = int(np.argmax(np.diff(breaks)))
                equal = int(breaks[run + 1] - breaks[run]) - 1
                found = (begin + int(breaks[run]) - lo, equal, equal)
            if found:
                if (t, i) not in best or (found[2], -found[0]) > (best[t, i][2], -best[t, i][0]):
                    best[t, i] = found
        return best


def _indexes(benchmark: DataFrame, window: int, agreement: float, most_bytes: int) -> Iterator[tuple[list, SeedIndex]]:
    """Indexes of the benchmark's distinct texts, each made from about ``most_bytes`` of text."""
    items = benchmark.where("text is not null").groupBy("text").agg(F.min("item_id").alias("item_id"))
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-size // most_bytes)
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).orderBy("item_id", "text").collect()
        yield [r["item_id"] for r in rows], SeedIndex([r["text"] for r in rows], window, agreement)


def find_overlaps(docs: DataFrame, benchmark: DataFrame, window: int = 20, agreement: float = 0.8,
                  most_bytes: int = 8 << 20) -> DataFrame:
    """One row per document and benchmark item that share a passage.

    They share one if, without shifting, at least ``agreement`` of ``window`` consecutive words (all
    words of a shorter item) or 13 words in a row are equal, A-Z counting as a-z.  Returned are
    ``doc_id``, ``item_id``, the passage's first word in the document, its words and the equal ones.
    Null and empty texts and items under eight words share nothing; equal items count once, under the
    smallest id.  Large benchmarks are sent to the executors in blocks of ``most_bytes``.
    """
    spark = docs.sparkSession
    ship_package(spark)
    docs = docs.select("doc_id", "text")
    schema = (f"doc_id {dict(docs.dtypes)['doc_id']}, item_id {dict(benchmark.dtypes)['item_id']}, "
              "first_word int, words int, agreeing int")
    parts = []
    for ids, index in _indexes(benchmark, window, agreement, most_bytes):
        sent = spark.sparkContext.broadcast((ids, index))

        def search(batches: Iterator[pa.RecordBatch], sent=sent) -> Iterator[pa.RecordBatch]:
            names, seeds = sent.value
            for batch in slabs(batches):
                found = sorted(seeds.overlaps(batch.column("text")).items())
                if found:
                    numbers = np.array([v for _, v in found], dtype=np.int32)
                    yield pa.RecordBatch.from_arrays(
                        [batch.column("doc_id").take(pa.array([t for (t, _), _ in found])),
                         pa.array([names[i] for (_, i), _ in found]), *map(pa.array, numbers.T.copy())],
                        ["doc_id", "item_id", "first_word", "words", "agreeing"])

        parts.append(docs.mapInArrow(search, schema))
    return reduce(DataFrame.union, parts) if parts else spark.createDataFrame([], schema)


def without_overlaps(docs: DataFrame, benchmark: DataFrame, window: int = 20, agreement: float = 0.8,
                     most_bytes: int = 8 << 20) -> DataFrame:
    """The documents that share no passage with the benchmark, as ``find_overlaps`` has it."""
    ship_package(docs.sparkSession)
    for _, index in _indexes(benchmark, window, agreement, most_bytes):
        docs = docs.where(_clean(docs.sparkSession.sparkContext.broadcast(index))("text"))
    return docs


def _clean(sent):
    @F.arrow_udf("boolean")
    def clean(texts: pa.Array) -> pa.Array:
        out = []
        for batch in slabs([pa.RecordBatch.from_arrays([texts], ["text"])]):
            kept = np.ones(len(batch), dtype=bool)
            kept[[t for t, _ in sent.value.overlaps(batch.column("text"))]] = False
            out.append(kept)
        return pa.array(np.concatenate(out) if out else np.zeros(0, bool))

    return clean
