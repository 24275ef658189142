"""Ranked search, tokenizer alignment and quality rules on small tables built here.  All texts are made up."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from glowcart.llm import alignment, lexical_search, quality

SCHEMA = "doc_id long, text string, score string, terms string, pairs string, copies string"
ODD = [None, "", " ", " \t\n", "a", "Straße über Zürich, 1998!", "a  b c d", "<|endoftext|> <s> <0x41>", "l▁ow", "x" * 3000,
       "日本語 テキスト 🙂🙂", "\x00 null byte", "it's THE end\r\n\r\n  of it ", "ÀÉ aé AÉ"]


def words(rng: random.Random, n: int) -> list[str]:
    return [rng.choice("bcdfg") + rng.choice(("a", "e", "io")) + rng.choice(("n", "rst", "É", "7")) for _ in range(n)]


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    rng = random.Random(7)
    out = ODD + [" ".join(words(rng, rng.choice((3, 30, 200)))) for _ in range(60)]
    return out + [out[-1]] * 40 + [" ".join(words(rng, 20_000))]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, *[None] * 4) for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, (None, texts[20], *[None] * 4), rows[15]], SCHEMA)


def terms(text: str | None) -> list[str]:
    folded = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", folded)


def ranked(rows: list[tuple], queries: list[tuple], count: int) -> list[tuple]:
    held = [(i, Counter(terms(t))) for i, t in rows]
    n_docs, n_terms = sum(bool(c) for _, c in held), sum(c.total() for _, c in held)
    in_docs = Counter(t for _, c in held for t in c)
    out = []
    for item, text in queries:
        found = []
        for i, c in held:
            m = 75 + (25 * c.total() * n_docs) // n_terms
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * in_docs[t] + 1))) * ((10 ** 9 * c[t]) // (1000 * c[t] + 12 * m))
                        for t in terms(text) if t in c)
            if score > 0 and i is not None:
                found.append((-score, i))
        out += [(item, place + 1, i, -score) for place, (score, i) in enumerate(sorted(found)[:count])]
    return sorted(out)


@pytest.mark.parametrize("sizes", [{}, {"most_bytes": 300, "sample": 10}])
def test_ranked_search_equals_scoring_everything(spark, docs, texts, sizes):
    rng = random.Random(3)
    queries = [(i, " ".join(words(rng, 12))) for i in range(9)] + [(20, "ban ban BAN Straße"), (21, ""), (22, None), (23, "nowhere"), (24, texts[-2])]
    items = spark.createDataFrame(queries + queries[:1], "item_id long, text string")
    rows = [(r.doc_id, r.text) for r in docs.select("doc_id", "text").collect()]
    got = sorted(map(tuple, lexical_search.rank_documents(docs, items, count=7, **sizes).collect()))
    assert got == ranked(rows, queries, 7)


def test_ranked_search_without_documents_or_items(spark, docs):
    items = spark.createDataFrame([(1, "ban")], "item_id long, text string")
    assert lexical_search.rank_documents(docs.limit(0), items).count() == 0
    assert lexical_search.rank_documents(docs, items.limit(0)).columns == ["item_id", "rank", "doc_id", "score"]


def tokenizer_files() -> tuple[str, str]:
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR names no folder with tokenizer files")
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")


def aligned(texts: list[str | None]) -> list[tuple]:
    """Measures of every text by comparing all tokens' byte ranges, with the published tokenizer libraries."""
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    byte_file, piece_file = tokenizer_files()
    first, second = Tokenizer.from_file(byte_file), SentencePieceProcessor(model_file=piece_file)
    first.encode_special_tokens = True
    own = {chr(b): b for b in (*range(33, 127), *range(161, 173), *range(174, 256))}
    own |= {chr(256 + n): b for n, b in enumerate(b for b in range(256) if b not in own.values())}

    def ranges(tokens: list[bytes]) -> list[tuple[int, int]]:
        ends = [0]
        for token in tokens:
            ends.append(ends[-1] + len(token))
        return list(zip(ends, ends[1:]))

    measured, in_docs = [], Counter()
    for text in texts:
        a, b = first.encode(" " + (text or ""), add_special_tokens=False).ids, second.encode(text or "")
        bytes_a = [bytes(own[c] for c in first.id_to_token(i)) for i in a]
        bytes_b = [bytes([int(p[3:5], 16)]) if second.is_byte(i) else p.replace("▁", " ").encode() for i in b for p in [second.id_to_piece(i)]]
        if not text or any(b"".join(x) != b" " + text.encode() for x in (bytes_a, bytes_b)):
            measured.append(None)
            continue
        at_a, at_b = ranges(bytes_a), ranges(bytes_b)
        links, j = [], 0
        for i, (low, high) in enumerate(at_a):
            while at_b[j][1] <= low:
                j += 1
            k = j
            while k < len(b) and at_b[k][0] < high:
                links.append((a[i], b[k]))
                k += 1
        groups, low = [], 0
        for high in sorted({e for _, e in at_a} & {e for _, e in at_b}):
            groups.append("|".join(",".join(str(t) for t, (s, e) in zip(ids, at) if low <= s and e <= high) for ids, at in ((a, at_a), (b, at_b)))
                          if len(a) < 5000 else "")
            low = high
        measured.append((len(a), len(b), len(groups), links, ";".join(groups)))
        in_docs.update(set(links))
    most: dict[int, int] = defaultdict(int)
    for (a, _), n in in_docs.items():
        most[a] = max(most[a], n)
    return [(0, 0, 0, 0, 0, 0, "") if m is None else
            (*m[:3], len(m[3]), sum(in_docs[x] == most[x[0]] for x in m[3]), sum(in_docs[x] for x in m[3]), hashlib.sha256(m[4].encode()).hexdigest())
            for m in measured]


@pytest.mark.parametrize("sizes", [{}, {"most_links": 50}])
def test_alignment_equals_comparing_all_ranges(docs, sizes):
    rows = docs.select("doc_id", "text").collect()
    want = Counter((r.doc_id, *m) for r, m in zip(rows, aligned([r.text for r in rows])) if m[0] < 5000)
    got = alignment.align_tokenizers(docs, *tokenizer_files(), **sizes)
    assert got.columns == ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    assert Counter(tuple(r) for r in got.collect() if r.n_a < 5000) == want
    assert alignment.align_tokenizers(docs.limit(0), *tokenizer_files()).count() == 0


def test_long_texts_are_cut_without_changing_tokens(monkeypatch, texts):
    byte_file, piece_file = tokenizer_files()
    with open(byte_file, encoding="utf-8") as a, open(piece_file, "rb") as b:
        pair = alignment.Pair(a.read(), b.read())
    whole = [pair.encode(" " + t) for t in texts if t]
    monkeypatch.setattr(alignment, "LONGEST", 5)
    assert len(list(alignment.segments(" " + texts[-1]))) > 1000
    for t, (a, b) in zip((t for t in texts if t), whole):
        parts = pair.encode(" " + t)
        assert (parts[0].tolist(), parts[1].tolist()) == (a.tolist(), b.tolist())


def plain_statistics(text: str | None) -> list[float]:
    raw = (text or "").encode()
    found = [w.lower() if w.isascii() else w for w in raw.split()]
    symbols = set(b"!#$%&*+/<=>@[\\]^_`{|}~")
    letters = [any(65 <= c < 91 or 97 <= c < 123 or c > 127 for c in w) for w in found]
    lines = [tuple(line.lower().split()) for line in raw.split(b"\n") if line.split()]
    n, size = max(len(found), 1), max(len(raw), 1)
    return [len(found), sum(map(len, found)) / n, sum(65 <= c < 91 for c in raw) / size, sum(48 <= c < 58 for c in raw) / size,
            sum(c in symbols for c in raw) / size, len(found) / (raw.count(b"\n") + 1), len(set(found)) / n,
            sum(a == b for a, b in zip(found, found[1:])) / n, letters.count(False) / n, sum(w[-1] in symbols for w in found) / n,
            len(set(zip([b"", *found], found))) / n, len(set(lines)) / max(len(lines), 1)]


def test_statistics_equal_plain_counts(docs):
    rows = docs.where("text is null or text not rlike '[^\\\\x00-\\\\x7f]'").select("text", quality.text_statistics(F.col("text"), docs).alias("s"))
    for r in rows.collect():
        assert list(r.s) == pytest.approx(plain_statistics(r.text)), r.text


def test_quality_of_unseen_texts(spark):
    rng = random.Random(5)

    def text(good: bool) -> str:
        found = words(rng, rng.randrange(20, 200))
        return " ".join(found) if good else " ".join(w.upper() + "!!" for w in found) if rng.random() < 0.5 else " ".join(w for w in found[:9] for _ in range(9))

    rows = [(text(i % 3 > 0), int(i % 3 > 0)) for i in range(900)] + [("", None), (None, None)]
    table = spark.createDataFrame(rows, "text string, label int")
    model = quality.fit_quality(table.limit(600))
    assert 0 < len(model.describe()) < 60
    scored = table.select("label", model.score(quality.text_statistics(F.col("text"), table)).alias("score")).collect()
    assert all(0 <= r.score <= 1 for r in scored)
    unseen = scored[600:900]
    assert sum((r.score >= 0.7) == (r.label == 1) for r in unseen) > 0.97 * len(unseen)
    for label in (0, 1):
        one = quality.fit_quality(table.where(F.col("label") == label))
        assert table.select(one.score(quality.text_statistics(F.col("text"), table)).alias("s")).distinct().count() == 1
    assert quality.fit_quality(table.limit(0)).rules == ()


def test_tree_paths_become_rules():
    printed = """DecisionTree: depth=2
  If (feature 0 <= 4.5)
   If (feature 0 <= 1.5)
    Predict: 0.0
   Else (feature 0 > 1.5)
    Predict: 1.0
  Else (feature 0 > 4.5)
   Predict: 1.0
"""
    assert quality.tree_rules(printed) == {((0, True, 4.5),), ((0, True, 1.5),), ((0, False, 1.5), (0, True, 4.5)), ((0, False, 4.5),)}


def test_labelled_sample_is_bounded(spark, docs):
    labels = spark.createDataFrame([(i, i % 2, 1) for i in range(100)] + [(None, 1, 1), (5000, None, 1)], "doc_id long, label int, text int")
    assert quality.labelled_sample(docs, labels).count() == 101  # one document is there twice
    assert quality.labelled_sample(docs, labels, most=10).count() < 40
