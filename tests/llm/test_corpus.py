"""Corpus operators on small tables built here, against brute-force versions.  All texts are made up."""

from __future__ import annotations

import itertools
import math
import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from glowcart.llm import (decontamination, jobs, mixing, near_duplicates, pseudonyms, repeated_passages, sharding,
                          token_counts, toxicity, url_rules, vector_search)

SCHEMA = "doc_id long, text string, source string, size string, shard string"
VOCABULARY = [a + b for a in "bcdfgklmnprst" for b in ("a", "e", "io", "un", "É")]


def words(rng: random.Random, n: int) -> list[str]:
    return [rng.choice(VOCABULARY) + rng.choice(VOCABULARY) for _ in range(n)]


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    rng = random.Random(4)
    base, passage = words(rng, 120), words(rng, 70)
    out: list[str | None] = [None, "", " \t\n", "One", "one", "a b c d", "A b c D", " ".join(words(rng, 9000))]
    for i in range(40):
        copy = list(base)
        for _ in range(i % 12):
            copy[rng.randrange(120)] = "x" + str(rng.random())
        out.append(" ".join(copy))
        out.append(" ".join(words(rng, i) + passage[i % 15:60 + i % 11] + words(rng, 30)))
    return out + [out[8]] * 20


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, ("b", "a", None)[i % 3], "own", None) for i, t in enumerate(texts)], SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def fold(text: str | None) -> list[str]:
    return "".join(c.lower() if c.isascii() else c for c in text or "").split()


def test_near_duplicates_match_all_pairs(docs, texts, empty):
    sets = []
    for t in texts:
        w = fold(t)
        sets.append({tuple(w[i:i + 5]) for i in range(max(len(w) - 4, 1 if w else 0))})
    root = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 75 * len(a | b):
                low, high = sorted((root[i], root[j]))
                root = [low if r == high else r for r in root]
    got = {r.doc_id: r for r in near_duplicates.near_duplicate_groups(docs).collect()}
    assert [(got[i].component_id, got[i].n_shingles, got[i].kept) for i in range(len(sets))] == \
        [(root[i], len(sets[i]), root[i] == i) for i in range(len(sets))]
    left = near_duplicates.without_near_duplicates(docs)
    assert left.columns == docs.columns and {r.doc_id for r in left.collect()} == set(root)
    assert near_duplicates.near_duplicate_groups(empty).count() == 0


def test_one_of_repeated_rows_stays(docs):
    once = sorted(r.doc_id for r in near_duplicates.without_near_duplicates(docs).collect())
    twice = near_duplicates.without_near_duplicates(docs.union(docs.where("doc_id % 3 = 0 or doc_id < 9")))
    assert twice.columns == docs.columns and sorted(r.doc_id for r in twice.collect()) == once


def test_large_posting_lists_are_split_without_losing_links(docs, monkeypatch):
    whole = sorted(near_duplicates.near_duplicate_groups(docs).collect())
    monkeypatch.setattr(near_duplicates, "BLOCK", 5)
    assert sorted(near_duplicates.near_duplicate_groups(docs).collect()) == whole


def test_repeated_passages_match_window_by_window(docs, texts, empty):
    seen: dict[tuple, int] = {}
    want = {}
    for i, t in enumerate(texts):
        w = (t or "").split()
        gone: set[int] = set()
        for k in range(len(w) - 49):
            if seen.setdefault(tuple(w[k:k + 50]), i) < i:
                gone.update(range(k, k + 50))
        want[i] = (len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone))
    got = repeated_passages.remove_repeated_passages(docs).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept_text) for r in got} == want
    assert any(0 < n < m for m, n, _ in want.values())
    assert repeated_passages.remove_repeated_passages(empty).count() == 0


def test_shards_are_contiguous_and_balanced(docs, texts, empty):
    rows = sorted(sharding.assign_shards(docs, 4).collect())
    sizes = [len((t or "").encode()) + 1 for t in texts]
    assert [r.size for r in rows] == sizes and [r.shard for r in rows] == sorted(r.shard for r in rows)
    for s in range(4):
        own = [r for r in rows if r.shard == s]
        assert [r.slot for r in own] == list(range(len(own)))
        assert abs(sum(r.size for r in own) - sum(sizes) / 4) <= max(sizes)
    assert {r.doc_id: r.shard for r in sharding.with_shards(docs, 4).collect()} == {r.doc_id: r.shard for r in rows}
    assert sharding.assign_shards(empty).count() == 0 and sharding.with_shards(empty).count() == 0


def test_mix_reaches_targets_and_repeats(docs, empty):
    rows = mixing.mix_sources(docs).collect()
    assert len(rows) == docs.count() and sorted(mixing.mix_sources(docs).collect()) == sorted(rows)
    for source in ("a", "b", None):
        own = [r for r in rows if r.source == source]
        assert own[0].source_size == sum(r["size"] for r in own)
        longest = max(r["size"] for r in own)
        # One very long text can leave a gap that the short ones can't fill.
        assert abs(sum(r["size"] * r.copies for r in own) - own[0].target) <= (longest if longest > 1000 else 2)
        assert max(r.copies for r in own) <= 2 and own[0].target <= 2 * own[0].source_size + 1e-6
    assert math.isclose(sum({r.source: r.target for r in rows}.values()), 1.5 * sum(r["size"] for r in rows))
    assert mixing.mix_sources(empty).count() == 0


def test_budget_is_met_exactly_when_some_subset_fits():
    rng = np.random.default_rng(0)
    for _ in range(30):
        lengths = np.unique(rng.integers(1, 40, 6))
        counts = rng.integers(1, 4, len(lengths))
        budget = int(rng.integers(0, lengths @ counts + 1))
        take = mixing.fit_budget(lengths, counts, budget)
        assert (0 <= take).all() and (take <= counts).all() and lengths @ take <= budget
        assert budget - lengths @ take < lengths.max()


def test_benchmark_passages_survive_replaced_words(spark, empty):
    rng = random.Random(1)
    items = [words(rng, 30) for _ in range(5)]
    changed = list(items[0])
    changed[3] = changed[14] = changed[22] = "other"
    rows = [" ".join(words(rng, 50) + changed + words(rng, 9)), " ".join(items[1]).upper(), " ".join(items[2][:10] + words(rng, 30)),
            " ".join(words(rng, 500)), None, "", " ".join(items[3][5:28])]
    docs = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    bench = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(items)] + [(9, " ".join(items[1])), (10, None), (11, "a")],
                                  "item_id long, text string")
    got = {(r.doc_id, r.item_id) for r in decontamination.find_overlaps(docs, bench).collect()}
    upper = {(1, 1)} if " ".join(items[1]).isascii() else got & {(1, 1)}
    assert got == {(0, 0), (6, 3)} | upper
    parts = decontamination.find_overlaps(docs, bench, most_bytes=300).collect()
    assert {(r.doc_id, r.item_id) for r in parts} == got
    left = {r.doc_id for r in decontamination.without_overlaps(docs, bench).collect()}
    assert left == set(range(7)) - {d for d, _ in got}
    assert decontamination.find_overlaps(empty, bench).count() == 0
    assert decontamination.find_overlaps(docs, bench.limit(0)).count() == 0


@pytest.mark.parametrize(("length", "replaced"), [(8, 1), (10, 2), (14, 2), (15, 3), (19, 3), (20, 4)])
def test_every_choice_of_replaced_words_is_found(length, replaced):
    item = words(random.Random(length), length)
    index = decontamination.SeedIndex([" ".join(item)], 20, 0.8)
    rows = [" ".join("other" if i in places else w for i, w in enumerate(item))
            for places in itertools.combinations(range(length), replaced)]
    found = index.overlaps(pa.array(rows))
    assert {t for t, _ in found} == set(range(len(rows)))
    assert {v for v in found.values()} == {(0, length, length - replaced)}


def test_thirteen_equal_words_in_a_row_are_a_passage():
    rng = random.Random(6)
    item = words(rng, 40)
    index = decontamination.SeedIndex([" ".join(item)], 20, 0.8)
    rows = [" ".join(["before"] * 5 + item[at:at + n] + ["after"] * 30) for n in (12, 13, 15) for at in range(0, 41 - n)]
    found = index.overlaps(pa.array(rows))
    assert found == {(t, 0): (5, n, n) for t, n in enumerate([12] * 29 + [13] * 28 + [15] * 26) if n > 12}


def test_token_counts_equal_the_library(spark, texts, empty):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    odd = ["<|endoftext|> x<|startoftext|>y", "a\u0085b c d\x1ce", "é ́ ΑΣ ΑΣ.", "it's 123 'll", "\U0001f600" * 40, "z" * 5000]
    rows = texts + odd
    docs = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    want = [len(e) for e in Tokenizer.from_file(path).encode_batch([t or "" for t in rows], add_special_tokens=False)]
    got = sorted(token_counts.count_tokens(docs, path).collect())
    assert [r.n_tokens for r in got] == want and [r.n_bytes for r in got] == [len((t or "").encode()) for t in rows]
    assert token_counts.count_tokens(empty, path).count() == 0


def test_toxicity_learns_words_and_scores_odd_texts(spark, empty):
    rng = random.Random(2)
    rows = []
    for i in range(400):
        text = words(rng, 40)
        if i % 4 == 0:
            text[::10] = ["dreadfool"] * 4
        rows.append((i, " ".join(text), int(i % 4 == 0)))
    data = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    weights = toxicity.fit_toxicity(data.where("doc_id < 300"))
    scored = data.withColumn("score", toxicity.toxicity_score(F.col("text"), data, weights)).where("doc_id >= 300").collect()
    assert np.mean([(r.score >= 0.5) == (r.toxic == 1) for r in scored]) > 0.95
    odd = spark.createDataFrame([(None,), ("",), ("a",), ("é" * 50_000,)], "text string")
    assert all(0 <= r[0] <= 1 for r in odd.select(toxicity.toxicity_score(F.col("text"), odd, weights)).collect())
    one = toxicity.fit_toxicity(data.where("toxic = 0"))
    assert all(r[0] < 0.5 for r in data.select(toxicity.toxicity_score(F.col("text"), data, one)).collect())
    assert toxicity.fit_toxicity(data.limit(0)).shape == weights.shape


def test_pseudonyms_keep_formats_and_links(spark, empty):
    # All personal data here is invented.
    rows = ["card 4111111111111111 and 4111 1111 1111 1111", "4111111111111112", "on 1999-02-28, not 1999-02-31", None, "",
            "call (212) 555-0100 or +1 212-555-0100", "ann.b42@example.org", "10.1.2.3 but 10.1.2.300", "nothing 12 here"]
    docs = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    got = {r.doc_id: r for r in pseudonyms.pseudonymize(docs, "k").collect()}
    card = got[0].text.split()[1]
    assert card != "4111111111111111" and got[0].text.split(" and ")[1].replace(" ", "") == card
    digits = [int(c) for c in reversed(card)]
    assert (sum(digits[::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[1::2])) % 10 == 0
    for i in (1, 3, 4, 8):
        assert got[i].text == rows[i] and got[i].n_replaced == 0
    assert got[2].text.endswith("not 1999-02-31") and "1999-02-28" not in got[2].text
    a, b = ("".join(c for c in part if c.isdigit())[-10:] for part in got[5].text.split(" or "))
    assert a == b != "2125550100"
    assert got[6].text.endswith("@example.org") and got[6].text[3] == "." and got[7].text.endswith("10.1.2.300")
    values = spark.range(1000).select(pseudonyms.permuted(F.col("id"), 25, 40, "k", "x").alias("v")).collect()
    assert sorted(r.v for r in values) == list(range(1000))
    assert pseudonyms.pseudonymize(empty, "k").count() == 0


def test_pseudonyms_of_values_beside_other_numbers(spark):
    # All personal data here is invented.
    card, phone, social, day = "4111 1111 1111 1111", "555-123-4567", "123-45-6789", "1985-03-14"
    rows = [(f"{card} 12/25", [card]), ("4111111111111111 123", ["4111111111111111"]), (f"{social} {day}", [social, day]),
            (f"{social} {phone}", [social, phone]), (f"{day} 1990-07-22", [day, "1990-07-22"]), (f"{card} 123", [card]),
            (f"2024 {card} {card}", [card, card]), (f"7 {card} {phone}", [card, phone]), (f"12 {social} {card} {day}", [social, card, day]),
            ("3782 822463 10005 1234", ["3782 822463 10005"]), ("41111111 11111111", ["41111111 11111111"])]
    docs = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(rows)], "doc_id long, text string")
    alone = spark.createDataFrame([(v, v) for v in {v for _, values in rows for v in values}], "value string, text string")
    new = {r.value: r.text for r in pseudonyms.pseudonymize(alone, "k").collect()}
    assert all(a != b for a, b in new.items())
    for r in pseudonyms.pseudonymize(docs, "k").collect():
        want, values = rows[r.doc_id]
        for v in set(values):
            want = want.replace(v, new[v])
        assert (r.text, r.n_replaced) == (want, len(values))


def test_pseudonyms_of_phones_with_any_area_code(spark):
    # All phone numbers here are invented.
    rows = ["+1 (162) 555-6820", "(162) 555-6820", "+1 012-555-6820", "162-555-6820"]
    docs = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    a, b, c, d = (r.text for r in sorted(pseudonyms.pseudonymize(docs, "k").collect()))
    assert a == "+1 " + b != rows[0] and re.fullmatch(r"\([01]\d\d\) \d{3}-\d{4}", b)
    assert c != rows[2] and re.fullmatch(r"\+1 [01]\d\d-\d{3}-\d{4}", c) and d == rows[3]


def test_vector_search_finds_most_neighbours(spark):
    rng = np.random.default_rng(3)
    data = rng.normal(size=(1500, 16)) * rng.uniform(0.5, 1.5, (1500, 1))
    data[100:160] = data[100]
    rows = [(i, v.tolist()) for i, v in enumerate(data)]
    odd = [(2000, None), (2020, [0.0] * 16), (2040, [float("nan")] * 16), (2060, [None] + [1.0] * 15), (2080, [1.0])]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>").repartition(3)
    found = vector_search.nearest_vectors(vectors, F.col("vec_id") % 20 == 0, count=10, sample=800, block=40).collect()
    got: dict[int, list] = {}
    for r in sorted(found):
        got.setdefault(r.query_id, []).append(r)
    assert sorted(got) == list(range(0, 1500, 20))
    hits = 0
    for q, rows in got.items():
        score = (data[q] * data).sum(axis=1)
        score[q] = -np.inf
        hits += len({r.vec_id for r in rows} & set(np.lexsort((np.arange(1500), -score))[:10].tolist()))
        assert [r.rank for r in rows] == list(range(1, 11)) and all(abs(r.score - score[r.vec_id]) < 1e-12 for r in rows)
        assert [(-r.score, r.vec_id) for r in rows] == sorted((-r.score, r.vec_id) for r in rows)
    assert hits >= 0.9 * 10 * len(got)
    assert vector_search.nearest_vectors(vectors.limit(0), F.lit(True)).count() == 0


def test_mined_rules_block_their_addresses(spark):
    urls = [(i, f"http://{'pills' if i % 5 == 0 else 'shop'}.example.net/{'buy' if i % 3 else 'read'}/{i}", i % 5 == 0 and i % 3 > 0)
            for i in range(300)]
    pages = spark.createDataFrame(urls, "page_id long, url string, bad boolean")
    mined = url_rules.mine_rules(pages.where("page_id < 200"), min_confidence=0.9)
    odd = [(900, None, None), (901, "no address", None), (902, "HTTP://A.Org/x?y", None), (903, "http://b.org", None)]
    got = {r.page_id: r for r in url_rules.judge_pages(pages.union(spark.createDataFrame(odd, pages.schema)), mined,
                                                       jobs.SITE_RULES).collect()}
    assert all((got[i].verdict == "block") == bad for i, _, bad in urls)
    assert (got[900].host, got[900].path, got[901].host, got[901].verdict) == ("", "", "", "allow")
    assert (got[902].host, got[902].path, got[902].rule) == ("a.org", "/x", "org/") and got[903].rule is None
    assert url_rules.mine_rules(pages.limit(0)).count() == 0


def test_host_names_of_any_length(spark):
    text = "write to x@" + "a." * 100_000 + "b or ann@example.org"
    row = pseudonyms.pseudonymize(spark.createDataFrame([(1, text)], "doc_id long, text string"), "test key").first()
    assert row.n_replaced >= 1 and len(row.text) == len(text) and "ann@" not in row.text


def test_repeated_words_match_a_repetitive_item():
    index = decontamination.SeedIndex(["la " * 30, " ".join(VOCABULARY[:20])], 20, 0.8)
    assert index.overlaps(pa.array(["la " * 20_000, "la " * 12, None]))[0, 0][1:] == (20, 20)


def test_very_long_words_are_counted_but_not_kept(spark):
    from tokenizers import Tokenizer

    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = ["ab" * 50_000 + " c", "c c " + "xyz" * 40, "ab" * 50_000]
    rows = token_counts.count_tokens(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), vocabulary).collect()
    tokenizer = Tokenizer.from_file(vocabulary)
    assert {r.doc_id: r.n_tokens for r in rows} == {i: len(tokenizer.encode(t, add_special_tokens=False)) for i, t in enumerate(texts)}


@pytest.mark.parametrize("number", [2, 16, 30])
def test_small_tables_return_every_candidate(spark, number):
    rng = np.random.default_rng(number)
    rows = [(i, rng.normal(size=4).tolist()) for i in range(number)]
    found = vector_search.nearest_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.lit(True))
    each = found.groupBy("query_id").agg(F.count("*").alias("n"), F.countDistinct("vec_id").alias("d"), F.max("rank").alias("r")).collect()
    assert len(each) == number and {(r.n, r.d, r.r) for r in each} == {(min(20, number - 1),) * 3}


def test_documents_without_ids_are_drawn_one_by_one(spark):
    rows = [(None, f"w{i} " + "x " * 9, s) for s in "ab" for i in range(1000)]
    mixed = mixing.mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string"), share=1.5, weights=(1, 1))
    taken = mixed.groupBy("source").agg(F.sum(F.col("size") * F.col("copies")).alias("taken"), F.first("target").alias("target")).collect()
    assert [(r.taken, r.target) for r in taken] == [(15_000, 15_000)] * 2


def test_a_budget_below_very_long_texts_needs_no_long_table():
    take = mixing.fit_budget(np.array([3, 5_000_000_000]), np.array([2, 3]), 7_500_000_000)
    assert take.tolist() in ([2, 1], [1, 1])


def test_rows_without_ids_are_not_held_out(spark):
    rows = spark.createDataFrame([(None,), (1,)], "doc_id long")
    assert rows.where(jobs.held_out().isNull()).count() == 0
