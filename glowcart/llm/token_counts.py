"""Exact token counts by looking words up in two tiers.

White space ends every token of the vocabularies served here, so a text has as many tokens as its
words have.  The most frequent words' counts are sent to all workers; other words are encoded once
per worker and remembered there.  No word is shuffled for the count itself.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import chain
from pathlib import Path
from typing import TYPE_CHECKING

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from glowcart.llm.words import slabs
from glowcart.session import ship_package

REMEMBERED = 200_000
LONGEST = 64

if TYPE_CHECKING:
    from tokenizers import Tokenizer

_workers: dict[int, tuple["Tokenizer", dict[bytes, int]]] = {}


def _split(batch: pa.RecordBatch) -> list[list[bytes]]:
    return [(t or b"").split() for t in batch.column("text").cast(pa.binary()).to_pylist()]


def frequent_words(docs: DataFrame, most: int = 50_000) -> list[bytes]:
    """About the ``most`` frequent words of all texts.

    Tasks count their own words and report their ``most`` frequent, which are then summed.  A task
    drops its single words whenever it knows too many.  The list only saves time: counts don't
    depend on it.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: Counter = Counter()
        for batch in slabs(batches):
            known.update(w for w in chain.from_iterable(_split(batch)) if len(w) <= LONGEST)
            if len(known) > 4 * REMEMBERED:
                known = Counter({w: n for w, n in known.items() if n > 1}) if min(known.values()) == 1 else Counter()
        top = [(w, n) for w, n in known.most_common(most) if n > 1]
        yield pa.RecordBatch.from_arrays([pa.array([w for w, _ in top], pa.binary()),
                                          pa.array([n for _, n in top], pa.int64())], ["word", "n"])

    return [bytes(r["word"]) for r in docs.select("text").mapInArrow(count, "word binary, n long").groupBy("word")
            .agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "word").limit(most).collect()]


def _lengths(tokenizer: "Tokenizer", words: list[bytes]) -> dict[bytes, int]:
    encoded = tokenizer.encode_batch([w.decode("utf-8") for w in words], add_special_tokens=False)
    return dict(zip(words, map(len, encoded)))


def count_tokens(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` of every text; null counts as empty.

    ``tokenizer_file`` is a ``tokenizers`` file whose pre-tokenizer drops white space, read where
    this is called.  Special strings inside texts are treated as the library does by default.
    """
    from tokenizers import Tokenizer

    spark = docs.sparkSession
    ship_package(spark)
    vocabulary = Path(tokenizer_file).read_text(encoding="utf-8")
    tokenizer = Tokenizer.from_str(vocabulary)
    if len(tokenizer.encode(" \t\n ", add_special_tokens=False)):
        raise ValueError("this vocabulary has tokens for white space")
    sent = spark.sparkContext.broadcast((vocabulary, _lengths(tokenizer, frequent_words(docs))))
    number = hash((vocabulary, id(sent)))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        text, frequent = sent.value
        if number not in _workers:
            _workers.clear()
            _workers[number] = Tokenizer.from_str(text), dict(frequent)
        encoder, lengths = _workers[number]
        for batch in slabs(batches):
            texts = _split(batch)
            if len(lengths) > len(frequent) + REMEMBERED:
                lengths.clear()
                lengths.update(frequent)
            new = list({w for words in texts for w in words if w not in lengths})
            lengths.update(_lengths(encoder, new))
            tokens = [sum(map(lengths.__getitem__, words)) for words in texts]
            for word in new:
                if len(word) > LONGEST:  # not worth remembering, and of any size
                    del lengths[word]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("n_bytes"),
                                              pa.array(tokens, pa.int64())], ["doc_id", "n_bytes", "n_tokens"])

    rows = docs.select("doc_id", "text", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"))
    return rows.mapInArrow(count, f"doc_id {dict(rows.dtypes)['doc_id']}, n_bytes long, n_tokens long")
