"""Spark settings the jobs are designed for.

The jobs leave join strategy and partition counts to Spark; these settings
make that safe on large data: adaptive execution re-plans from real sizes,
splits skewed join partitions and coalesces small ones, and the broadcast
threshold is an explicit size bound, so only tables proven small at run time
are broadcast.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def recommended_conf(cores: int, broadcast_mb: int = 64, partition_mb: int = 256) -> dict[str, str]:
    """Settings for a cluster (or local run) with ``cores`` task slots in total."""
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": f"{partition_mb}m",
        "spark.sql.shuffle.partitions": str(max(cores * 3, 8)),
        "spark.sql.files.maxPartitionBytes": f"{partition_mb}m",
        "spark.sql.autoBroadcastJoinThreshold": f"{broadcast_mb}m",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": f"{broadcast_mb}m",
        "spark.sql.session.timeZone": "UTC",
    }


def build_session(master: str | None = None, cores: int = 8, app_name: str = "revwell", **extra: str) -> SparkSession:
    """A session with ``recommended_conf``; ``extra`` settings override it."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**recommended_conf(cores), **extra}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()
