"""Partitioned Parquet stores that streaming jobs keep up to date batch by batch.

A micro-batch only appends.  It (1) adds the records it has not seen before,
keyed by their id, and (2) recomputes the facts of the keys it touched from all
stored records and adds them as a new version; readers take the latest version
of each key.  Both steps read only the partitions that the batch touches.  A
batch that is replayed after a failure adds the same facts once more, so no
record is lost or counted twice.  ``compact`` drops outdated versions.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

BUCKET = "_bucket"
LIVE = "_live"
VERSION = "_version"


def bucket_of(key: Column | str, buckets: int) -> Column:
    """A stable hash bucket of a key, used as the partition column of keyed stores."""
    return F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int")


def hadoop_path(spark: SparkSession, path: str):
    """``path`` and its file system, whichever kind of store it is in."""
    jpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return jpath, jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


class PartitionedStore:
    """A Parquet table under ``path``, partitioned by the column ``partition``."""

    def __init__(self, spark: SparkSession, path: str, schema, partition: str):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.partition = partition

    def read(self) -> DataFrame:
        jpath, files = hadoop_path(self.spark, self.path)
        if files.exists(jpath):
            return self.spark.read.schema(self.schema).parquet(self.path)
        return self.spark.createDataFrame([], self.schema)

    def read_touched(self, touched: DataFrame) -> DataFrame:
        """The partitions that ``touched`` has rows of; the scan opens no others."""
        values = touched.select(self.partition).distinct().where(F.col(self.partition).isNotNull())
        return self.read().where(F.col(self.partition).isin([row[0] for row in values.collect()]))  # months or buckets

    def append(self, rows: DataFrame) -> None:
        """Add ``rows``, gathered by partition so that a batch leaves few files."""
        gathered = rows.select(*self.schema.fieldNames()).hint("rebalance", F.col(self.partition))
        gathered.write.mode("append").partitionBy(self.partition).parquet(self.path)


def new_records(batch: DataFrame, store: PartitionedStore, id_col: str) -> DataFrame:
    """Records of ``batch`` whose id is not stored yet (one per id); copies share their partition."""
    return batch.dropDuplicates([id_col]).join(store.read_touched(batch).select(id_col), id_col, "left_anti")


class FactStore(PartitionedStore):
    """Facts by ``keys``, of which each change is a new version.

    ``schema`` ends with the columns ``LIVE``, ``VERSION`` and the partition's.
    """

    def __init__(self, spark: SparkSession, path: str, schema, partition: str, keys: Sequence[str]):
        super().__init__(spark, path, schema, partition)
        self.keys = list(keys)

    def replace(self, fresh: DataFrame, touched: DataFrame) -> None:
        """Make ``fresh`` the facts of the keys in ``touched``, which has the keys and the partition column.

        A touched key missing from ``fresh`` (say, a payment a later copy made
        ambiguous) gets a row with ``LIVE`` false, and readers drop it.
        """
        last = self.read_touched(touched).agg(F.max(VERSION)).first()[0] or 0
        names = list(dict.fromkeys([*self.keys, self.partition]))
        rows = touched.select(*names).distinct().join(fresh.withColumn(LIVE, F.lit(True)), names, "left")
        self.append(rows.withColumn(LIVE, F.col(LIVE).isNotNull()).withColumn(VERSION, F.lit(last + 1).cast("long")))

    def latest(self) -> DataFrame:
        """The rows of each key's latest version."""
        versions = Window.partitionBy(*dict.fromkeys([self.partition, *self.keys]))
        newest = self.read().withColumn("_newest", F.max(VERSION).over(versions))
        return newest.where(F.col(VERSION) == F.col("_newest")).drop("_newest")

    def facts(self) -> DataFrame:
        """The current facts, without the store's own columns."""
        own = {LIVE, VERSION} | ({self.partition} if self.partition.startswith("_") else set())
        return self.latest().where(F.col(LIVE)).drop(*own)

    def compact(self) -> None:
        """Rewrite the store with the latest versions only; run it now and then, between batches.

        They are written beside the store first, since a table can't be overwritten while it is read.
        """
        staging = os.path.join(os.path.dirname(self.path.rstrip("/")), "_staging", uuid.uuid4().hex)
        self.latest().write.parquet(staging)
        staged = self.spark.read.schema(self.schema).parquet(staging).hint("rebalance", F.col(self.partition))
        replaced = staged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        replaced.partitionBy(self.partition).parquet(self.path)
        jpath, files = hadoop_path(self.spark, staging)
        files.delete(jpath, True)
