"""Shared pieces of the load jobs: rule checks, rejects and key lookups."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

REJECT_COLUMNS = ("source_table", "source_key", "rule")


@dataclass(frozen=True)
class LoadResult:
    """Accepted rows of a load job and the rejected keys with the rule each broke."""

    accepted: DataFrame
    rejects: DataFrame


def first_broken_rule(rules: Sequence[tuple[str, Column]]) -> Column:
    """Name of the first rule whose violation predicate is true, else null.

    A predicate that evaluates to null counts as passing.
    """
    out = None
    for name, broken in rules:
        cond = F.coalesce(broken, F.lit(False))
        out = F.when(cond, F.lit(name)) if out is None else out.when(cond, F.lit(name))
    return out.otherwise(F.lit(None).cast("string"))


def reject_rows(df: DataFrame, source_table: str, key: str, rule_col: str = "_rule") -> DataFrame:
    """One reject row per rejected key."""
    return (
        df.where(F.col(rule_col).isNotNull())
        .groupBy(key)
        .agg(F.min(rule_col).alias("rule"))
        .select(F.lit(source_table).alias("source_table"), F.col(key).cast("long").alias("source_key"), "rule")
    )


def conflicting_keys(distinct_rows: DataFrame, key: Sequence[str] | str) -> DataFrame:
    """Keys that still carry two or more different rows after whole-row duplicates are removed."""
    keys = [key] if isinstance(key, str) else list(key)
    return distinct_rows.groupBy(*keys).count().where(F.col("count") > 1).select(*keys)


def flag_present(df: DataFrame, lookup: DataFrame, on: str, lookup_col: str, flag: str) -> DataFrame:
    """Add boolean ``flag``: whether ``df[on]`` occurs in ``lookup[lookup_col]`` (null key gives null)."""
    keys = lookup.select(F.col(lookup_col).alias("_lk")).where(F.col("_lk").isNotNull()).distinct()
    keys = keys.withColumn(flag, F.lit(True))
    joined = df.join(keys, df[on] == keys["_lk"], "left").drop("_lk")
    return joined.withColumn(flag, F.when(F.col(on).isNull(), F.lit(None)).otherwise(F.coalesce(F.col(flag), F.lit(False))))


def with_rejects(df: DataFrame, rules: Sequence[tuple[str, Column]]) -> DataFrame:
    return df.withColumn("_rule", first_broken_rule(rules))
