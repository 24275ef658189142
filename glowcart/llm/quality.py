"""Text quality by a sparse ensemble of rules over text statistics.

A forest of shallow trees is grown on labelled texts.  Every path from a root is a rule: a conjunction
of bounds on statistics.  Lasso logistic regression weighs the rules and drops most of them; what is
left is one Spark column over the statistics, readable as text (``describe``).
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import reduce
from operator import add, and_

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from glowcart.llm.words import mix, slabs, text_bytes, words_of
from glowcart.session import fresh_path, ship_package
from glowcart.sources.store import materialize

STATISTICS = ("words", "word_bytes", "capitals", "digits", "symbols", "line_words", "distinct_words", "repeated_words",
              "bare_symbols", "closed_words", "distinct_runs", "distinct_lines")

_letter = np.zeros(256, dtype=bool)
_letter[65:91] = _letter[97:123] = _letter[128:] = True
_capital = np.zeros(256, dtype=bool)
_capital[65:91] = True
_digit = np.zeros(256, dtype=bool)
_digit[48:58] = True
# Marks that ordinary prose doesn't need: all ASCII punctuation but . , ' " - ( ) : ; ?
_symbol = np.zeros(256, dtype=bool)
_symbol[[i for i in range(33, 127) if not chr(i).isalnum() and chr(i) not in ".,'\"-():;?"]] = True

# A bound of a rule: statistic number, whether it is an upper bound (inclusive), and the value.
Bound = tuple[int, bool, float]


def _per_text(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    total = np.concatenate([[0], np.cumsum(values, dtype=np.int64)])
    return (total[first[1:]] - total[first[:-1]]).astype(np.float64)


def _distinct(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """How many different values each text has."""
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))
    order = np.lexsort((values, text))
    values, text = values[order], text[order]
    new = np.ones(len(values), dtype=bool)
    new[1:] = (values[1:] != values[:-1]) | (text[1:] != text[:-1])
    return np.bincount(text[new], minlength=len(first) - 1).astype(np.float64)


def measure(texts: pa.Array) -> np.ndarray:
    """One row of ``STATISTICS`` per text; shares are 0 for texts without words."""
    words = words_of(texts, fold_case=True)
    data, offsets = text_bytes(texts)
    n, size = np.diff(words.first).astype(np.float64), np.diff(offsets).astype(np.float64)
    of_words, of_bytes = np.maximum(n, 1), np.maximum(size, 1)
    inner = np.zeros(len(words.hashes), dtype=bool)  # words with another before them in their text
    inner[1:] = True
    inner[words.first[:-1][n > 0]] = False
    before = np.roll(words.hashes, 1)
    letters = np.concatenate([[0], np.cumsum(_letter[data])])
    breaks = np.concatenate([[0], np.cumsum(data == 10)])
    lines = _per_text(data == 10, offsets) + 1
    # A line is known by the sum of its words, so indents and line ends don't tell lines apart.
    text = np.repeat(np.arange(len(n)), np.diff(words.first))
    line = breaks[words.starts] + text
    head = np.flatnonzero(np.concatenate([[True], line[1:] != line[:-1]])) if len(line) else np.zeros(0, np.int64)
    sums = np.add.reduceat(mix(words.hashes), head) if len(head) else np.zeros(0, np.uint64)
    first_line = np.searchsorted(head, words.first)
    columns = [n, _per_text(words.ends - words.starts, words.first) / of_words, _per_text(_capital[data], offsets) / of_bytes,
               _per_text(_digit[data], offsets) / of_bytes, _per_text(_symbol[data], offsets) / of_bytes, n / lines,
               _distinct(words.hashes, words.first) / of_words,
               _per_text((words.hashes == before) & inner, words.first) / of_words,
               _per_text(letters[words.ends] == letters[words.starts], words.first) / of_words,
               _per_text(_symbol[data[words.ends - 1]], words.first) / of_words,
               _distinct(mix(before * inner) + words.hashes, words.first) / of_words,
               _distinct(sums, first_line) / np.maximum(np.diff(first_line), 1)]
    return np.stack(columns, axis=1)


def text_statistics(text: Column, docs: DataFrame) -> Column:
    """``STATISTICS`` of a text column of ``docs`` as a struct of doubles; null counts as empty."""
    ship_package(docs.sparkSession)

    @F.arrow_udf(", ".join(f"{name} double" for name in STATISTICS))
    def statistics(texts: pa.Array) -> pa.Array:
        found = [measure(batch.column("text")) for batch in slabs([pa.RecordBatch.from_arrays([texts], ["text"])])]
        table = np.concatenate([np.zeros((0, len(STATISTICS))), *found])
        return pa.StructArray.from_arrays([pa.array(column) for column in table.T.copy()], list(STATISTICS))

    return statistics(text)


@dataclass(frozen=True)
class RuleModel:
    """Weighted rules; a text's log odds are ``intercept`` and the weights of the rules it meets."""

    intercept: float
    rules: tuple[tuple[tuple[Bound, ...], float], ...]

    def score(self, statistics: Column) -> Column:
        """Probability of label 1 from a column made by ``text_statistics``."""
        terms = [F.when(_meets(rule, statistics), F.lit(weight)).otherwise(0.0) for rule, weight in self.rules]
        odds = reduce(add, terms, F.lit(self.intercept))
        return F.lit(1.0) / (F.exp(-odds) + 1.0)

    def describe(self) -> list[str]:
        """The rules in words, heaviest first."""
        ordered = sorted(self.rules, key=lambda r: -abs(r[1]))
        return [f"{weight:+.3f} if " + " and ".join(f"{STATISTICS[i]} {'<=' if upper else '>'} {value:g}"
                                                    for i, upper, value in rule) for rule, weight in ordered]


def _meets(rule: tuple[Bound, ...], statistics: Column) -> Column:
    return reduce(and_, [statistics[STATISTICS[i]] <= value if upper else statistics[STATISTICS[i]] > value
                         for i, upper, value in rule])


def tree_rules(description: str) -> set[tuple[Bound, ...]]:
    """All paths from the root in a tree's ``toDebugString``; of several like bounds the tightest stays."""
    rules, path = set(), []
    for indent, feature, sign, value in re.findall(r"^( *)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)", description, re.M):
        path = [step for step in path if step[0] < len(indent)] + [(len(indent), int(feature), sign == "<=", float(value))]
        tightest: dict[tuple[int, bool], float] = {}
        for _, i, upper, bound in path:
            known = tightest.get((i, upper), bound)
            tightest[i, upper] = min(known, bound) if upper else max(known, bound)
        rules.add(tuple(sorted((i, upper, bound) for (i, upper), bound in tightest.items())))
    return rules


def fit_quality(labelled: DataFrame, trees: int = 30, depth: int = 3, penalty: float = 1e-3, seed: int = 1) -> RuleModel:
    """Rules and weights learnt from ``text`` and ``label`` (0 or 1).

    Rows with a null label teach nothing.  If only one label occurs, or no statistic tells the labels
    apart, every text scores the share of label 1, kept off 0 and 1.
    """
    spark = labelled.sparkSession
    labelled = labelled.where("label is not null")
    rows = materialize(spark, labelled.select(F.col("label").cast("double").alias("label"),
                                              text_statistics(F.col("text"), labelled).alias("s")),
                       fresh_path(spark, "quality-statistics"))
    total, positive = rows.agg(F.count(F.lit(1)), F.coalesce(F.sum("label"), F.lit(0.0))).first()
    prior = float(np.log((positive + 0.5) / (total - positive + 0.5)))
    if positive in (0, total):
        return RuleModel(prior, ())
    vectors = rows.select("label", array_to_vector(F.array(*[F.col("s")[name] for name in STATISTICS])).alias("features"))
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, maxBins=64, featureSubsetStrategy="sqrt", seed=seed).fit(vectors)
    rules = sorted(set().union(*(tree_rules(tree.toDebugString) for tree in forest.trees)))
    if not rules:
        return RuleModel(prior, ())
    met = F.array(*[_meets(rule, F.col("s")).cast("double") for rule in rules])
    # Texts that meet the same rules are one weighted row, so each iteration reads few rows.
    patterns = materialize(spark, rows.groupBy("label", met.alias("met")).agg(F.count(F.lit(1)).cast("double").alias("n")).coalesce(1),
                           fresh_path(spark, "quality-rules"))
    model = LogisticRegression(maxIter=200, regParam=penalty, elasticNetParam=1.0, standardization=False, weightCol="n").fit(
        patterns.select("label", array_to_vector("met").alias("features"), "n"))
    weights = model.coefficients.toArray().tolist()
    return RuleModel(float(model.intercept), tuple((rule, w) for rule, w in zip(rules, weights) if w))


def labelled_sample(docs: DataFrame, labels: DataFrame, most: int = 20_000, seed: int = 1) -> DataFrame:
    """``text`` and ``label`` of a seeded sample of about ``most`` rows of ``labels``, or of all if fewer.

    ``labels`` has ``doc_id`` and ``label``; rows with a null in either are left out.
    """
    labels = labels.where("label is not null and doc_id is not null").select("doc_id", "label")
    share = min(1.0, most / max(labels.count(), 1))
    sample = labels.where(F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))
    return docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("text", "label")  # bounded by ``most``
