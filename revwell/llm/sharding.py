"""Contiguous shards of near-equal size by global prefix sums."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revwell.llm.storage import stored


def assign_shards(rows: DataFrame, size: str, order: list[str], shards: int) -> DataFrame:
    """``rows`` with ``shard`` (from 0) and ``slot`` (gapless from 0 within the shard).

    Rows are laid end to end in the given order, nulls first, and cut at equal
    targets of the summed ``size``; the row on a cut goes to the side that holds
    its middle, so a shard misses its target by one row at most. Tasks sum their
    own range first; only those sums, one per partition, are added up in one
    place. Keep ``rows`` narrow and join wide columns later.

    ``size`` must be positive. Rows equal in ``order`` are taken in the order they
    are read. Fewer rows than shards leave some shards empty; no rows give none.
    Columns named ``_part``, ``_row``, ``shard`` or ``slot`` are replaced.
    """
    columns = [c for c in rows.columns if c not in ("_part", "_row", "shard", "slot")]
    by = [*order, "_row"]
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranges = rows.select(*columns, F.monotonically_increasing_id().alias("_row")).repartitionByRange(parts, *by)
    # kept as written: a range partitioning that is worked out twice may cut elsewhere
    placed = stored(ranges.withColumn("_part", F.spark_partition_id()))

    sums = placed.groupBy("_part").agg(F.sum(size).alias("_size"), F.count("*").alias("_count"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sums.select(
        "_part",
        F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_size_before"),
        F.coalesce(F.sum("_count").over(before), F.lit(0)).alias("_count_before"),
        F.sum("_size").over(Window.partitionBy()).alias("_total"),
    )
    own = Window.partitionBy("_part").orderBy(*by).rowsBetween(Window.unboundedPreceding, 0)
    middle = 2 * (F.col("_size_before") + F.sum(size).over(own)) - F.col(size)
    numbered = (
        placed.join(F.broadcast(offsets), "_part")  # one row per partition
        .withColumn("_middle", middle)
        .withColumn("_number", F.col("_count_before") + F.row_number().over(own) - 1)
        .withColumn("shard", F.expr(f"cast(({shards} * _middle) div (2 * _total) as int)"))
    )
    first = numbered.groupBy("shard").agg(F.min("_number").alias("_first"))
    return numbered.join(F.broadcast(first), "shard").select(  # one row per shard
        *columns, "shard", (F.col("_number") - F.col("_first")).alias("slot")
    )
