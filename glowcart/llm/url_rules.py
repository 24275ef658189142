"""Allow or block web pages by their addresses, with given rules and rules mined from labels.

FP-growth finds combinations of address tokens that labelled pages share.  Combinations that mostly
stand for bad pages, often enough, become blocking rules.  Each is posted in an inverted index under
its rarest token, so a page is only compared with rules of which it has that token.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BAD = "label=bad"


def host_of(url: str = "url") -> Column:
    """From the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A-Z lower-cased."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")),
                       "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: str = "url") -> Column:
    """What follows the host, up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def address_tokens(url: str = "url") -> Column:
    """The distinct parts of an address; runs of digits count as ``0``."""
    def named(name: str, parts: Column) -> Column:
        return F.transform(F.filter(parts, lambda p: p != ""), lambda p: F.concat(F.lit(name + "="), F.regexp_replace(p, r"\d+", "0")))
    arguments = F.regexp_extract_all(F.coalesce(url, F.lit("")), F.lit(r"[?&]([^=&#]+)"), F.lit(1))
    return F.array_distinct(F.concat(named("host", F.split(host_of(url), r"\.")), named("path", F.split(path_of(url), "/")),
                                     named("argument", arguments)))


def mine_rules(labelled: DataFrame, min_support: float = 0.002, min_confidence: float = 0.6) -> DataFrame:
    """``tokens``, ``confidence`` and ``anchor`` (the rarest token) of rules for bad addresses.

    ``labelled`` has ``url`` and ``bad`` (null teaches nothing).  ``min_support`` is the share of labelled
    pages that a rule must cover while they are bad, and at least five pages.
    """
    baskets = (labelled.where("bad is not null and url is not null")
               .select(F.when(F.col("bad"), F.array_append(address_tokens(), F.lit(BAD))).otherwise(address_tokens()).alias("items")))
    number = baskets.count()
    none = labelled.sparkSession.createDataFrame([], "tokens array<string>, confidence double, anchor string")
    if not number:
        return none
    model = FPGrowth(itemsCol="items", minSupport=min(1.0, max(min_support, 5 / number)), minConfidence=min_confidence).fit(baskets)
    rules = (model.associationRules.where(F.col("consequent")[0] == BAD)
             .select(F.array_sort("antecedent").alias("tokens"), "confidence"))
    single = model.freqItemsets.where(F.size("items") == 1).select(F.col("items")[0].alias("token"), "freq")
    return (rules.withColumn("token", F.explode("tokens")).join(single, "token").groupBy("tokens", "confidence")
            .agg(F.min(F.struct("freq", "token"))["token"].alias("anchor")))


def given_rule(rules: list[tuple[str, str]], host: str = "host", path: str = "path") -> Column:
    """``rule`` and ``verdict`` of the longest given rule (``verdict``, ``host/path``) that fits, else null."""
    out = F.lit(None).cast("struct<rule:string,verdict:string>")
    for verdict, rule in sorted(rules, key=lambda r: (len(r[1]), r[1])):
        site, slash, rest = rule.partition("/")
        fits = ((F.col(host) == site) | F.col(host).endswith("." + site)) & F.col(path).startswith(slash + rest)
        out = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(out)
    return out


def judge_pages(pages: DataFrame, mined: DataFrame, given: list[tuple[str, str]]) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` (allow or block) of every row of ``pages``.

    A given rule decides first; otherwise a page is blocked if it has all tokens of a mined rule.  Null
    addresses and those without ``://`` have an empty host and path and are allowed unless a mined rule
    fits.  Rows that share a ``page_id`` are judged one by one, those with equal addresses alike.
    """
    rows = pages.select("page_id", "url", host_of().alias("host"), path_of().alias("path"))
    tokens = rows.select("url", address_tokens().alias("own")).withColumn("anchor", F.explode("own"))
    hits = (tokens.join(mined, "anchor").where(F.size(F.array_except("tokens", "own")) == 0)
            .select(F.col("url").alias("hit")).distinct())
    return (rows.join(hits, rows["url"] == hits["hit"], "left").withColumn("given", given_rule(given))
            .select("page_id", "host", "path", "given.rule",
                    F.coalesce("given.verdict", F.when(F.col("hit").isNotNull(), "block").otherwise("allow")).alias("verdict")))
