"""Applying CRM contract feed batches to a stored version history.

The store keeps every distinct contract version row, append-only and
partitioned by a hash bucket of the contract id.  Applying a batch appends
only rows not stored yet, so older versions are never rewritten and
re-applying a batch changes nothing.  The current contract table and the
validity intervals are derived from the stored versions when read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import IntegerType, StructField, StructType

from revwell.operators.common import LoadResult
from revwell.operators.contracts import contract_history, upsert_contracts
from revwell.sources.schemas import RAW_SCHEMAS
from revwell.streaming.store import BUCKET, PartitionedStore, bucket_of

FEED_COLUMNS = RAW_SCHEMAS["contracts"].fieldNames()


class ContractVersionStore:
    """All contract versions received so far, under ``path``."""

    def __init__(self, spark: SparkSession, path: str, buckets: int = 64):
        schema = StructType(list(RAW_SCHEMAS["contracts"].fields) + [StructField(BUCKET, IntegerType())])
        self.store = PartitionedStore(spark, path, schema, BUCKET)
        self.buckets = buckets

    def apply(self, batch: DataFrame) -> None:
        """Append the batch's version rows that are not stored yet (whole rows compared, nulls equal)."""
        rows = batch.select(*FEED_COLUMNS).distinct().withColumn(BUCKET, bucket_of("contract_id", self.buckets))
        stored = self.store.read_touched(rows)
        same = [rows[c].eqNullSafe(stored[c]) for c in FEED_COLUMNS]
        self.store.append(rows.join(stored, same, "left_anti"))

    def versions(self) -> DataFrame:
        return self.store.read().drop(BUCKET)

    def history(self) -> DataFrame:
        """Every stored version with its validity interval."""
        return contract_history(self.versions())

    def current(self, customers: DataFrame, products: DataFrame, managers: DataFrame) -> LoadResult:
        """The validated current contract per id, and the rejected contracts."""
        return upsert_contracts(self.versions(), customers, products, managers)
