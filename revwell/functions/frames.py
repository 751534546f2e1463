"""Combining a frame with one-row aggregates without a join."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_totals(base: DataFrame, *totals: DataFrame) -> DataFrame:
    """Add the columns of one-row aggregate frames to every row of ``base``.

    Each total becomes one scalar subquery (its columns packed in a struct, so
    it is computed once); no join, so no cross product is planned.
    """
    out = base
    for i, total in enumerate(totals):
        packed = f"_total{i}"
        sub = total.select(F.struct(*[F.col(c) for c in total.columns]).alias(packed)).scalar()
        out = out.withColumn(packed, sub).select("*", *[F.col(f"{packed}.{c}").alias(c) for c in total.columns]).drop(packed)
    return out
