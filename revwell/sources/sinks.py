"""Writing star tables and exposing results to SQL users."""

from __future__ import annotations

import os
import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession


#: Partition column of tables that have no column of their own to part them by; readers don't see it.
PART = "_part"


def write_table(df: DataFrame, target_dir: str, name: str, partition_by: Sequence[str] = ()) -> str:
    """Replace a star table's contents with ``df`` (Parquet, overwrite); repeatable.

    Returns the table's path.  Overwriting replaces the whole table, so a second
    run on the same input leaves the same rows.
    """
    path = os.path.join(target_dir, name)
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def read_table(spark: SparkSession, target_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(os.path.join(target_dir, name)).drop(PART)


def publish_views(results: Mapping[str, DataFrame]) -> list[str]:
    """Register each result as a temporary view under its name, for ``spark.sql``."""
    for name, df in results.items():
        df.createOrReplaceTempView(name)
    return list(results)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints (``spark.checkpoint.dir``)."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
    return root


def built_once(df: DataFrame) -> DataFrame:
    """``df`` written under the shared checkpoint folder and read back, for tables that a job reads many times."""
    name = uuid.uuid4().hex
    folder = os.path.join(checkpoint_root(df.sparkSession), "built")
    write_table(df, folder, name)
    return read_table(df.sparkSession, folder, name)
