"""URL filtering: listed host and path rules, and association rules mined from the URLs these judge."""

from __future__ import annotations

import json
from typing import NamedTuple

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
RULE = "struct<confidence: double, support: double, needs: array<string>, verdict: string>"


class ListedRule(NamedTuple):
    """Holds for ``host``, its subdomains and paths that start with ``path``."""

    verdict: str
    host: str
    path: str


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty for null or without ``://``."""
    rest = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://(.*)$", 1)
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), UPPER, LOWER)
    return host, F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def listed(host: Column, path: Column, rules: list[ListedRule]) -> Column:
    """``struct<rule, verdict>`` of the longest listed rule that fits, else null."""
    found = F.lit(None).cast("struct<rule: string, verdict: string>")
    for rule in sorted(rules, key=lambda r: (len(r.host + r.path), r)):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        judged = F.struct(F.lit(rule.host + rule.path).alias("rule"), F.lit(rule.verdict).alias("verdict"))
        found = F.when(fits, judged).otherwise(found)
    return found


def url_tokens(url: Column, host: Column, path: Column) -> Column:
    """Distinct tokens: domain suffixes, host labels, path segments (digits as ``#``) and query keys."""
    labels = F.split(host, r"\.")
    suffix = F.concat(F.lit("domain="), F.array_join(F.slice(labels, -2, 2), "."))
    top = F.concat(F.lit("top="), F.element_at(labels, -1))

    def named(kind: str, parts: Column) -> Column:
        return F.transform(parts, lambda x: F.concat(F.lit(kind), x))

    segments = F.split(F.regexp_replace(path, r"\d+", "#"), "/")
    keys = F.regexp_extract_all(F.coalesce(url, F.lit("")), F.lit(r"[?&]([^=&#]+)="), 1)
    tokens = F.concat(
        F.array(top, F.when(F.size(labels) > 1, suffix)),
        named("host=", labels),
        named("path=", F.filter(segments, lambda x: x != "")),
        named("query=", keys),
    )
    return F.array_distinct(F.filter(tokens, lambda x: x.isNotNull()))


def frequent_tokens(judged: DataFrame, least: float) -> list[dict]:
    """``token, n, share, urls`` of tokens in at least ``least`` rows: the larger verdict's share, and a digest of their URLs.

    There are no more of them than a URL has tokens on average, times one over the share of rows that makes one frequent.
    """
    verdicts = judged.select(F.explode("tokens").alias("token"), "verdict", F.xxhash64("tokens").alias("url")).groupBy("token", "verdict")
    counts = verdicts.agg(F.count("*").alias("n"), F.sum(F.col("url").cast("decimal(38,0)")).alias("urls"))
    tokens = counts.groupBy("token").agg(
        F.sum("n").alias("n"), F.max_by("verdict", "n").alias("verdict"), (F.max("n") / F.sum("n")).alias("share"), F.sum("urls").alias("urls")
    )
    return [row.asDict() for row in tokens.where(F.col("n") >= least).orderBy("token").collect()]


def mined_rules(judged: DataFrame, min_support: float, min_confidence: float, longest: int) -> list[dict]:
    """Rules ``tokens -> verdict`` from rows of ``tokens, verdict``.

    A rule goes when a more general one is at least as confident. So a token that
    settles the verdict alone is a rule and needs no mining, and of tokens that
    always stand together one is mined for all; long URLs of one make would
    otherwise have every subset of their tokens listed.
    """
    rows = judged.count()
    rules, mined = [], {}
    for token in frequent_tokens(judged, min_support * rows):
        if token["share"] == 1:
            rules.append({"confidence": 1.0, "support": token["n"] / rows, "needs": [token["token"]], "verdict": token["verdict"]})
        else:
            mined.setdefault((token["n"], token["urls"]), token["token"])
    if mined:
        tokens = F.array_intersect("tokens", F.array(*map(F.lit, mined.values())))
        items = judged.select(F.array_append(tokens, F.concat(F.lit("verdict="), "verdict")).alias("items"))
        model = FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=min_confidence).fit(items)
        found = (
            model.associationRules.where(F.element_at("consequent", 1).startswith("verdict="))
            .where(F.size("antecedent") <= longest)
            .select(
                "confidence",
                "support",
                F.array_sort("antecedent").alias("needs"),
                F.substring_index(F.element_at("consequent", 1), "=", -1).alias("verdict"),
            )
        )
        rules += [row.asDict() for row in found.collect()]
    kept: list[dict] = []
    for rule in sorted(rules, key=lambda r: (len(r["needs"]), r["needs"])):
        needs = set(rule["needs"])
        if not any(k["confidence"] >= rule["confidence"] and needs.issuperset(k["needs"]) for k in kept):
            kept.append(rule)
    return kept


def mined_verdict(tokens: Column, rules: list[dict]) -> Column:
    """Verdict of the most confident, then best supported mined rule that fits, else null.

    Each rule is filed under one of its tokens, so a URL meets only the rules filed under its own.
    """
    filed: dict[str, list[dict]] = {}
    for rule in rules:
        filed.setdefault(max(rule["needs"], key=len), []).append(rule)
    index = F.from_json(F.lit(json.dumps(filed)), f"map<string, array<{RULE}>>")
    none = F.array().cast(f"array<{RULE}>")
    near = F.flatten(F.transform(tokens, lambda token: F.coalesce(index[token], none)))
    return F.array_max(F.filter(near, lambda rule: F.size(F.array_except(rule["needs"], tokens)) == 0))["verdict"]


def filter_urls(
    pages: DataFrame,
    rules: list[ListedRule],
    min_support: float = 0.01,
    min_confidence: float = 0.8,
    longest: int = 3,
    default: str = "allow",
) -> DataFrame:
    """``pages`` with ``host, path, rule, verdict`` for every ``url``.

    Where a listed rule fits, the longest decides. The URLs so judged are the
    labels from which FP-growth mines token combinations that tell block from
    allow; those decide the rest, and ``default`` what none of them fits. Null
    and malformed URLs have empty host and path. Repeated rows are judged alike;
    no rows give none. Columns of these four names are replaced.
    """
    host, path = host_and_path(F.col("url"))
    split = pages.withColumns({"host": host, "path": path})
    judged = split.withColumn("_listed", listed(F.col("host"), F.col("path"), rules))
    tokens = url_tokens(F.col("url"), F.col("host"), F.col("path"))
    labels = judged.where("_listed is not null").select(tokens.alias("tokens"), F.col("_listed.verdict"))
    mined = mined_verdict(tokens, mined_rules(labels, min_support, min_confidence, longest))
    return judged.withColumns(
        {"rule": F.col("_listed.rule"), "verdict": F.coalesce("_listed.verdict", mined, F.lit(default))}
    ).drop("_listed")
