"""Intermediate tables in the folder that all executors and Spark's driver share."""

from __future__ import annotations

import tempfile
import uuid
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

#: Where the tables lie that this process has stored.
_PATHS: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def shared_folder(spark: SparkSession) -> str:
    """A new path under ``spark.checkpoint.dir``; only a purely local session may do without that setting."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master
        if master != "local" and not master.startswith("local["):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        root = tempfile.mkdtemp(prefix="revwell-")
        spark.sparkContext.setCheckpointDir(root)
    return f"{root.rstrip('/')}/tables-{uuid.uuid4().hex}"


def unused(df: DataFrame, name: str) -> str:
    """``name``, or something like it that no column of ``df`` is called."""
    taken = {column.lower() for column in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def stored(df: DataFrame, compression: str = "zstd") -> DataFrame:
    """``df`` written once as Parquet and read back: later steps neither recompute it nor
    depend on the executors that made it. The table lives as long as the checkpoint folder, or until ``discard``."""
    path = shared_folder(df.sparkSession)
    df.write.option("compression", compression).parquet(path)
    table = df.sparkSession.read.schema(df.schema).parquet(path)
    _PATHS[table] = path
    return table


def discard(*tables: DataFrame) -> None:
    """Deletes tables made by ``stored`` that nothing reads any more, and lets Spark drop the shuffle files behind them."""
    for table in tables:
        context = table.sparkSession.sparkContext
        path = context._jvm.org.apache.hadoop.fs.Path(_PATHS.pop(table))
        path.getFileSystem(context._jsc.hadoopConfiguration()).delete(path, True)
        context._jvm.System.gc()  # Spark removes the files of shuffles that its driver has let go of
