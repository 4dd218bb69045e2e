"""URL filter: explicit host and path rules, and token combinations mined from the URLs those rules judge.

Spark's FP-growth finds combinations of URL tokens that go with blocked URLs.
A combination becomes a rule if it is frequent and nearly always blocked, and
if no smaller combination already is one.  URLs are matched through an inverted
index: each rule is filed under one of its tokens.
"""

from __future__ import annotations

import string
from collections import Counter
from typing import Sequence

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.sources.tables import read_table

#: verdict and place; a rule holds for its host and all subdomains, for paths that start like its path.
RULES = (("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/"), ("block", "net/es/"),
         ("block", "net/fr/"))
#: Share of the judged URLs that must hold a combination, and share of those that must be blocked.
SUPPORT, CONFIDENCE = 0.01, 0.9
_BLOCKED = " blocked"  # no token holds a space


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path of a URL; both empty for NULL or where ``://`` is missing."""
    url = F.coalesce(url, F.lit(""))
    pattern = "://([^/?#]*)([^?#]*)"
    return (F.translate(F.regexp_extract(url, pattern, 1), string.ascii_uppercase, string.ascii_lowercase),
            F.regexp_extract(url, pattern, 2))


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]] = RULES) -> Column:
    """(verdict, rule) of the longest rule that fits, or NULL."""
    fits = []
    for verdict, rule in sorted(rules, key=lambda r: -len(r[1])):
        rule_host, slash, rule_path = rule.partition("/")
        fit = ((host == rule_host) | host.endswith("." + rule_host)) & path.startswith(slash + rule_path)
        fits.append(F.when(fit, F.struct(F.lit(verdict).alias("verdict"), F.lit(rule).alias("rule"))))
    return F.coalesce(*fits)


def url_tokens(url: Column) -> Column:
    """Distinct lower-case runs of letters and digits."""
    return F.array_distinct(F.regexp_extract_all(F.lower(F.coalesce(url, F.lit(""))), F.lit("[a-z0-9]+"), F.lit(0)))


def mine_rules(judged: DataFrame, support: float = SUPPORT, confidence: float = CONFIDENCE) -> list[list[str]]:
    """Token combinations that mark blocked URLs, from rows of (url, blocked).

    The number of combinations is bounded by the support, not by the number of
    URLs: each holds in at least that share of them.  No rows give no rules.
    """
    baskets = judged.select(F.when(F.col("blocked"), F.array_append(url_tokens(F.col("url")), F.lit(_BLOCKED)))
                            .otherwise(url_tokens(F.col("url"))).alias("items"))
    if baskets.isEmpty():
        return []
    rules = (FPGrowth(minSupport=support, minConfidence=confidence).fit(baskets).associationRules
             .where(F.col("consequent") == F.array(F.lit(_BLOCKED))).select("antecedent").collect())
    kept: list[list[str]] = []
    for tokens in sorted((sorted(r["antecedent"]) for r in rules), key=lambda t: (len(t), t)):
        if not any(set(k) <= set(tokens) for k in kept):
            kept.append(tokens)
    return kept


def matches_any(tokens: Column, rules: Sequence[Sequence[str]]) -> Column:
    """Whether ``tokens`` holds all tokens of some rule."""
    if not rules:
        return F.lit(False)
    uses = Counter(t for rule in rules for t in rule)
    index: dict[str, list[Column]] = {}
    for rule in rules:
        index.setdefault(min(rule, key=lambda t: (uses[t], t)), []).append(F.array(*map(F.lit, rule)))
    filed = F.create_map(*[c for token, found in index.items() for c in (F.lit(token), F.array(*found))])
    return F.transform(F.array(tokens), lambda own: F.exists(own, lambda t: F.coalesce(
        F.exists(filed[t], lambda rule: F.size(F.array_except(rule, own)) == 0), F.lit(False))))[0]


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allow or block every page: by the longest explicit rule that fits, else by the mined combinations."""
    host, path = host_and_path(F.col("url"))
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url", host.alias("host"), path.alias("path"))
    pages = pages.withColumn("_rule", matching_rule(F.col("host"), F.col("path")))
    mined = mine_rules(pages.where("_rule IS NOT NULL").select("url", (F.col("_rule.verdict") == "block")
                                                              .alias("blocked")))
    learned = F.when(matches_any(url_tokens(F.col("url")), mined), "block").otherwise("allow")
    return pages.select("page_id", "host", "path", F.col("_rule.rule").alias("rule"),
                        F.coalesce("_rule.verdict", learned).alias("verdict"))
