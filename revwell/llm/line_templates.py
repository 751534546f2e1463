"""Removal of lines whose template recurs across documents.

Lines are sorted into a log-template tree of fixed depth: by number of tokens,
then by leading tokens. Lines of a leaf that also agree in enough stretches of
what follows share a template with the other stretches left open; a leaf can hold
any number of templates. Short lines are compared whole, and only where they recur
more often than chance explains.
"""

from __future__ import annotations

from itertools import combinations
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revwell.llm.storage import stored

#: Stands for a token with a digit: a number, date, version or identifier.
FIELD = "<*>"
#: Stretches of near-equal length into which the tokens behind the lead are cut.
STRETCHES = 4
#: A short line is boilerplate where it stands in so many times the documents that chance explains.
CLEARLY = 10


def masked(line: Column) -> Column:
    """The line with each token that has a digit as a field."""
    line = F.trim(line)
    return F.when(line.rlike("[0-9]"), F.regexp_replace(line, r"[^ ]*[0-9][^ ]*", FIELD)).otherwise(line)


def tokens_between(line: Column, begin: Column, end: Column) -> Column:
    """Tokens number ``begin`` to ``end - 1``."""
    return F.call_function("substring_index", F.call_function("substring_index", line, F.lit(" "), end), F.lit(" "), begin - end)


def lines_of(docs: DataFrame, leading: int, min_words: int, agreement: float) -> DataFrame:
    """``doc_id, text_hash, at, tokens, opening, templates`` of all lines that aren't blank.

    ``tokens`` is their number and ``opening`` the first ``min_words - 1`` of them in
    lower-case letters. For ``templates`` see ``template_keys``; a shorter line is
    its own template, or has none if it holds only numbers and signs.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = docs.select(
        F.col("doc_id").cast("long"), F.xxhash64(text).alias("text_hash"), F.posexplode(F.split(text, "\n")).alias("at", "_line")
    )
    spaces = F.length("_line") - F.length(F.replace(F.col("_line"), F.lit(" "), F.lit("")))
    counted = lines.withColumn("_line", masked(F.col("_line"))).withColumn("_tokens", spaces + 1)
    behind = F.col("_tokens") - leading
    cuts = [(F.lit(leading) + F.floor(behind * n / STRETCHES)).cast("int") for n in range(STRETCHES + 1)]
    parts = counted.where("_line != ''").select(
        "doc_id",
        "text_hash",
        "at",
        F.col("_tokens").alias("tokens"),
        F.regexp_replace(F.lower(F.substring_index("_line", " ", min_words - 1)), r"[^\p{L}\p{M}<*> ]", "").alias("opening"),
        F.xxhash64("_tokens", "_line").alias("line"),
        behind.alias("behind"),
        F.xxhash64("_tokens", F.substring_index("_line", " ", leading)).alias("leaf"),
        *(F.xxhash64(tokens_between(F.col("_line"), a, b)).alias(f"stretch_{n}") for n, (a, b) in enumerate(zip(cuts, cuts[1:]))),
    )
    stretches = [F.col(f"stretch_{n}") for n in range(STRETCHES)]
    # with fewer tokens behind the lead than stretches, some are empty and say nothing
    keys = F.when(F.col("tokens") < min_words, F.when(F.col("opening").rlike(r"\p{L}"), F.array("line")).otherwise(F.array()))
    keys = keys.when(F.col("behind") < 1, F.array("line"))
    for size in range(1, STRETCHES):
        filled = [s for n, s in enumerate(stretches) if size * n // STRETCHES < size * (n + 1) // STRETCHES]
        keys = keys.when(F.col("behind") == size, template_keys(F.col("leaf"), filled, agreement))
    keys = keys.otherwise(template_keys(F.col("leaf"), stretches, agreement))
    return parts.select("doc_id", "text_hash", "at", "tokens", "opening", keys.alias("templates"))


def template_keys(leaf: Column, stretches: list[Column], agreement: float) -> Column:
    """One key for each way to pick a share ``agreement`` of the stretches; lines that agree in that many have one in common.

    A single stretch can be one common word, so two are picked at least, where there are two.
    """
    picks = combinations(stretches, min(len(stretches), max(2, ceil(agreement * len(stretches)))))
    return F.array(*(F.xxhash64(leaf, F.lit(n), *pick) for n, pick in enumerate(picks)))


def short_boilerplate(lines: DataFrame, min_words: int) -> DataFrame:
    """``template`` of the lines of fewer than ``min_words`` tokens that recur in clearly more documents than chance explains.

    By chance, a line that opens with some words ends there as often as any line
    ends after so many tokens: 'And.' recurs as many lines start with 'and', whereas
    hardly a line goes on after 'All rights reserved'.
    """
    counts = dict(lines.groupBy(F.least("tokens", F.lit(min_words))).count().collect())  # at most min_words rows
    odds = [counts.get(n, 0) / max(1, sum(c for m, c in counts.items() if m > n)) for n in range(1, min_words)]
    short = stored(
        lines.where((F.col("tokens") < min_words) & (F.size("templates") > 0))
        .groupBy(F.col("templates")[0].alias("template"), "tokens", F.xxhash64("tokens", "opening").alias("start"))
        .agg(F.count_distinct("doc_id").alias("documents"))
        .where("documents > 1")
    )
    longer = lines.where("tokens > 1").select(
        "opening", F.explode(F.sequence(F.lit(1), F.least(F.col("tokens") - 1, F.lit(min_words - 1)))).alias("n")
    )
    starts = longer.select(F.xxhash64("n", F.call_function("substring_index", F.col("opening"), F.lit(" "), F.col("n"))).alias("start"))
    going_on = starts.join(short.select("start"), "start", "left_semi").groupBy("start").count()
    # as few lines say little, some more are taken to start alike and go on
    chance = (F.coalesce("count", F.lit(0)) + CLEARLY) * F.array(*map(F.lit, odds))[F.col("tokens") - 1]
    return short.join(going_on, "start", "left").where(F.col("documents") > CLEARLY * chance).select("template")


def drop_recurring_lines(docs: DataFrame, leading: int = 3, min_words: int = 5, agreement: float = 0.5) -> DataFrame:
    """``doc_id, text, dropped``: each document without the lines whose template an earlier one has.

    Lines share a template when number of tokens, lead and at least a share
    ``agreement`` of the non-empty stretches, but at least two of them, are equal;
    a line may have several. Of the documents linked by a template, the one with
    the smallest ``doc_id`` keeps its line, unless another template links that
    line to a still earlier one. So the first of all lines linked in turn always
    stays. ``dropped`` lists the numbers (from 0) of the lines taken out. Lines of
    fewer than ``min_words`` tokens go only if they are equal but for fields and
    recur more often than by chance; see ``short_boilerplate``.

    Only hashes of lines are shuffled by template, and reduced per task first.
    Null texts come out null, empty ones empty. Rows that repeat id and text are
    treated alike; those with a null ``doc_id`` come last and keep what they share
    only with each other. Other columns are ignored; no rows give none.
    """
    lines = stored(lines_of(docs, leading, min_words, agreement))
    keyed = lines.select("doc_id", "text_hash", "at", "tokens", F.explode("templates").alias("template"))
    long = keyed.where(F.col("tokens") >= min_words)
    if min_words > 1:
        short = keyed.where(F.col("tokens") < min_words)
        keyed = keyed.where(F.col("tokens") >= min_words).unionByName(short.join(short_boilerplate(lines, min_words), "template", "left_semi"))
    order = F.coalesce("doc_id", F.lit(2**63 - 1))
    recurring = keyed.groupBy("template").agg(F.min(order).alias("first"), F.max(order).alias("last")).where("first < last")
    dropped = (
        keyed.join(recurring.select("template", "first"), "template")
        .where(order > F.col("first"))
        .groupBy(F.col("doc_id").alias("_id"), "text_hash")
        .agg(F.sort_array(F.collect_set("at")).alias("dropped"))
    )
    text = F.coalesce(F.col("text"), F.lit(""))
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.xxhash64(text) == F.col("text_hash"))
    rest = F.filter(F.split("text", "\n"), lambda line, at: ~F.array_contains("dropped", at))
    return docs.join(dropped, same, "left").select(
        F.col("doc_id").cast("long"),
        F.when(F.col("dropped").isNull(), F.col("text")).otherwise(F.array_join(rest, "\n")).alias("text"),
        F.coalesce("dropped", F.array().cast("array<int>")).alias("dropped"),
    )
