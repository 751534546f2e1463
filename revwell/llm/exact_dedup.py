"""Exact duplicate removal with a separate path for texts that repeat very often."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revwell.llm.storage import stored, unused

#: Digests that a summary of frequent ones counts. One that escapes it is grouped like all others.
COUNTERS = 1000


def text_digest(text: Column) -> Column:
    """SHA-256 (hex) of the text with each run of blanks as one space; null counts as empty."""
    return F.sha2(F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " "), 256)


def misra_gries(counts: pd.Series, counters: int) -> pd.Series:
    """The largest counts, less the first that finds no counter; none of a frequent key's weight is lost but that."""
    counts = counts.sort_values(ascending=False)
    return counts[:counters] - counts.iloc[counters] if len(counts) > counters else counts


def frequent_digests(digests: DataFrame, counters: int = COUNTERS) -> DataFrame:
    """At most ``counters`` values of ``digest``: the most frequent ones, as far as the tasks' summaries tell."""

    def summarize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        summary = pd.Series(dtype="int64")
        for batch in batches:
            summary = misra_gries(summary.add(batch["digest"].value_counts(), fill_value=0).astype("int64"), counters)
            summary = summary[summary > 0]
        yield pd.DataFrame({"digest": summary.index.astype(str), "n": summary.to_numpy("int64")})

    summaries = digests.select("digest").mapInPandas(summarize, "digest string, n long")
    merged = summaries.groupBy("digest").agg(F.sum("n").alias("n"))
    return merged.orderBy(F.desc("n"), "digest").limit(counters).select("digest")


def exact_duplicates(docs: DataFrame, counters: int = COUNTERS) -> DataFrame:
    """For each row, whether it stays: ``doc_id, keep_id, group_size, kept, text_sha256``.

    Texts are equal when they match after each run of blanks becomes one space;
    null counts as empty. The smallest ``doc_id`` of a group stays, null ids last;
    of rows that repeat it, the first one read. Only digests are shuffled. The
    groups of the most frequent ones are settled by a broadcast table of at most
    ``counters`` rows, so no task gathers a huge group. No rows give none.
    """
    rows = stored(
        docs.select(
            F.col("doc_id").cast("long"),
            text_digest(F.col("text")).alias("digest"),
            F.monotonically_increasing_id().alias("row"),
        )
    )
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row"))
    frequent = stored(
        rows.join(F.broadcast(frequent_digests(rows, counters)), "digest")  # at most `counters` rows
        .groupBy("digest")
        .agg(F.count("*").alias("size"), first.alias("first"))
    )
    settled = rows.join(F.broadcast(frequent), "digest")  # at most `counters` rows
    group = Window.partitionBy("digest")
    others = rows.join(F.broadcast(frequent.select("digest")), "digest", "left_anti").select(
        *rows.columns, F.count("*").over(group).alias("size"), first.over(group).alias("first")
    )
    return settled.select(others.columns).unionByName(others).select(
        "doc_id",
        F.col("first.doc_id").alias("keep_id"),
        F.col("size").alias("group_size"),
        (F.col("row") == F.col("first.row")).alias("kept"),
        F.col("digest").alias("text_sha256"),
    )


def drop_exact_duplicates(docs: DataFrame, counters: int = COUNTERS) -> DataFrame:
    """``docs`` with one row of each group of equal texts; see ``exact_duplicates``."""
    own_id, own_digest = unused(docs, "kept_id"), unused(docs, "kept_digest")
    kept = exact_duplicates(docs, counters).where("kept").select(
        F.col("doc_id").alias(own_id), F.col("text_sha256").alias(own_digest)
    )
    digest = text_digest(F.col("text"))
    again = F.col(own_id).eqNullSafe(F.col("doc_id"))
    left = docs.join(kept, (F.col(own_digest) == digest) & again, "left_semi")
    # rows that repeat both id and text are still there; few share an id, so only those are compared
    repeated = stored(docs.groupBy(F.col("doc_id").alias(own_id)).count().where("count > 1").select(own_id))
    single = left.join(repeated, again, "left_anti")
    several = left.join(repeated, again, "left_semi").withColumn(own_digest, digest)
    return single.unionByName(several.dropDuplicates(["doc_id", own_digest]).drop(own_digest))
