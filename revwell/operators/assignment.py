"""Round-robin ownership: give the n-th row the owner ranked ``(n - 1) % owners + 1``.

Numbering rows 1..N in a global order needs no single-partition window: fixed
bounds deal the rows into ranges, each range counts its rows, the counts (one
per range) become offsets, and a row's number is its range's offset plus its
rank inside the range.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revwell.functions.frames import with_totals


def range_of(df: DataFrame, column: str, ranges: int) -> Column:
    """Which of about ``ranges`` ranges of near-equal size ``column`` falls into; nulls come first.

    The bounds are taken once from a bounded sample and then fixed, so every
    evaluation of the plan deals the rows out alike.
    """
    values = df.select(column).where(F.col(column).isNotNull())
    sample = sorted(r[0] for r in values.orderBy(F.xxhash64(column)).limit(100 * ranges).collect())
    bounds = sorted(set(sample[100::100]))
    if not bounds:
        return F.lit(0)
    return F.coalesce(F.size(F.filter(F.array(*map(F.lit, bounds)), lambda b: b <= F.col(column))), F.lit(0))


def global_row_number(df: DataFrame, order: Sequence[str], name: str = "row_number", partitions: int | None = None) -> DataFrame:
    """Number the rows 1..N by ``order`` (which should be unique) without gathering them in one task."""
    n = partitions or df.sparkSession.sparkContext.defaultParallelism
    ranged = df.withColumn("_part", range_of(df, order[0], n))
    # One count per range, so few numbers reach the driver.
    sizes = dict(ranged.groupBy("_part").count().collect())
    starts = accumulate((sizes.get(part, 0) for part in range(max(sizes, default=0))), initial=0)
    offset = F.array(*[F.lit(start).cast("long") for start in starts])[F.col("_part")]
    within = Window.partitionBy("_part").orderBy(*order)
    return ranged.withColumn(name, offset + F.row_number().over(within)).drop("_part")


def assign_round_robin(
    rows: DataFrame,
    owners: DataFrame,
    row_order: Sequence[str],
    owner_order: Sequence[str],
    owner_key: str,
    assigned_as: str | None = None,
) -> DataFrame:
    """Give row n (by ``row_order``) the owner ranked ``(n - 1) % count + 1`` (by ``owner_order``).

    Owners are ranked in one window, so they should be few; rows may be many.
    """
    ranked_owners = owners.select(
        F.col(owner_key).alias(assigned_as or owner_key),
        F.row_number().over(Window.orderBy(*owner_order)).alias("_owner_rank"),
    )
    # The owner count is one row, added to every row as a scalar subquery.
    count = ranked_owners.agg(F.count(F.lit(1)).alias("_owners"))
    numbered = with_totals(global_row_number(rows, row_order, "_n"), count)
    slot = (F.pmod(F.col("_n") - 1, F.col("_owners")) + 1).cast("int")
    return (
        numbered.withColumn("_owner_rank", slot)
        .join(ranked_owners, "_owner_rank")
        .drop("_n", "_owners", "_owner_rank")
    )
