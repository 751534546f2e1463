"""Continuous loads of the usage, payment and support feeds with Structured Streaming.

Each job reads its feed folder as a file stream with the declared schema and
keeps a fact table current with ``foreachBatch`` (see ``store``): new records
are appended once by id, and the facts of the keys a batch touched are
recomputed from all stored records.  Late or out-of-order records therefore
land in their own month or ticket however late they arrive, repeats count
once, and a restart from the stream checkpoint replays an unfinished batch
without loss or double counting.  The final facts equal the batch jobs run
over everything received.

A batch holds all files that have arrived since the last one, so a backlog
costs one pass over the stored records, however many files it came in.  The
tables that facts are matched with are worked out once per job, not per batch.
"""

from __future__ import annotations

import os
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import BooleanType, DecimalType, IntegerType, LongType, StringType, StructField, StructType

from revwell.functions.dates import date_key, month_start
from revwell.operators.billing import PAYMENT_COLUMNS, payment_facts
from revwell.operators.support import TICKET_COLUMNS, finish_tickets, fold_ticket_states
from revwell.operators.telemetry import USAGE_COLUMNS, finish_usage, monthly_usage_groups
from revwell.sources.schemas import RAW_SCHEMAS
from revwell.sources.sinks import built_once
from revwell.streaming.store import BUCKET, LIVE, VERSION, FactStore, PartitionedStore, bucket_of, new_records

MONTH = "_month"


def read_feed(spark: SparkSession, feed_dir: str, table: str, files_per_batch: int | None = None) -> DataFrame:
    """A raw feed folder as a stream, with the table's declared schema (never inferred).

    A batch takes all files that have arrived, or at most ``files_per_batch``.
    """
    reader = spark.readStream.schema(RAW_SCHEMAS[table])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(feed_dir)


def _with(schema: StructType, *fields: StructField) -> StructType:
    return StructType(list(schema.fields) + list(fields))


def _fact_schema(df_schema: StructType, partition: StructField) -> StructType:
    return _with(df_schema, StructField(LIVE, BooleanType()), StructField(VERSION, LongType()), partition)


class _FeedJob:
    """Common wiring: start a stream into ``process`` with a checkpoint."""

    name = "feed"

    def __init__(self, spark: SparkSession, store_dir: str):
        self.spark = spark
        self.store_dir = store_dir

    def start(self, feed: DataFrame, checkpoint_dir: str, available_now: bool = True) -> StreamingQuery:
        writer = feed.writeStream.foreachBatch(self.process).option("checkpointLocation", checkpoint_dir)
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
        return writer.queryName(f"{self.name}_{os.path.basename(self.store_dir.rstrip('/'))}").start()

    def process(self, batch: DataFrame, batch_id: int) -> None:
        raise NotImplementedError


class UsageRollupFeed(_FeedJob):
    """Keeps ``fact_usage`` current from the telemetry feed, per (customer, product, month) group."""

    name = "usage_rollup"

    def __init__(self, spark: SparkSession, store_dir: str, contracts: DataFrame, products: DataFrame):
        super().__init__(spark, store_dir)
        self.contracts = contracts
        self.products = products
        events_schema = _with(RAW_SCHEMAS["usage_events"], StructField(MONTH, IntegerType()))
        self.events = PartitionedStore(spark, os.path.join(store_dir, "usage_events"), events_schema, MONTH)
        usage_schema = StructType(
            [
                StructField("customer_id", RAW_SCHEMAS["usage_events"]["customer_id"].dataType),
                StructField("product_id", RAW_SCHEMAS["usage_events"]["product_id"].dataType),
                StructField("active_users", IntegerType()),
                StructField("login_count", IntegerType()),
                StructField("feature_adoption_rate", DecimalType(5, 2)),
                StructField("utilization_score", DecimalType(5, 2)),
            ]
        )
        self.facts = FactStore(
            spark,
            os.path.join(store_dir, "fact_usage"),
            _fact_schema(usage_schema, StructField("date_id", IntegerType())),
            "date_id",
            ["customer_id", "product_id", "date_id"],
        )

    @cached_property
    def licences(self) -> DataFrame:
        """The contracts that license seats, as they stand at the job's first batch."""
        return built_once(self.contracts)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        b = batch.withColumn(MONTH, date_key(month_start(F.col("event_ts")))).persist()
        try:
            self.events.append(new_records(b, self.events, "event_id"))
            touched = b.select("customer_id", "product_id", F.col(MONTH).alias("date_id")).distinct()
            stored = self.events.read_touched(b).join(
                touched.withColumnRenamed("date_id", MONTH), ["customer_id", "product_id", MONTH], "left_semi"
            )
            fresh = finish_usage(monthly_usage_groups(stored.dropDuplicates(["event_id"])), self.licences, self.products)
            self.facts.replace(fresh, touched)
        finally:
            b.unpersist()

    def result(self) -> DataFrame:
        return self.facts.facts().select(*USAGE_COLUMNS)


class PaymentFactsFeed(_FeedJob):
    """Upserts ``fact_payments`` by payment id from the processor feed and quarantines rejects."""

    name = "payment_facts"

    def __init__(self, spark: SparkSession, store_dir: str, invoices: DataFrame, buckets: int = 64):
        super().__init__(spark, store_dir)
        self.invoices = invoices
        self.buckets = buckets
        raw_schema = _with(RAW_SCHEMAS["payments"], StructField(BUCKET, IntegerType()))
        self.receipts = PartitionedStore(spark, os.path.join(store_dir, "payment_receipts"), raw_schema, BUCKET)
        facts_schema = StructType(
            [
                StructField("payment_id", RAW_SCHEMAS["payments"]["payment_id"].dataType),
                StructField("invoice_id", RAW_SCHEMAS["payments"]["invoice_id"].dataType),
                StructField("customer_id", RAW_SCHEMAS["payments"]["customer_id"].dataType),
                StructField("payment_status", StringType()),
                StructField("payment_date", RAW_SCHEMAS["payments"]["payment_date"].dataType),
                StructField("payment_amount", DecimalType(14, 2)),
                StructField("days_to_pay", IntegerType()),
            ]
        )
        bucket = StructField(BUCKET, IntegerType())
        self.facts = FactStore(
            spark, os.path.join(store_dir, "fact_payments"), _fact_schema(facts_schema, bucket), BUCKET, ["payment_id"]
        )
        quarantine_schema = StructType(
            [StructField("payment_id", RAW_SCHEMAS["payments"]["payment_id"].dataType), StructField("rule", StringType())]
        )
        self.quarantine = FactStore(
            spark, os.path.join(store_dir, "payment_rejects"), _fact_schema(quarantine_schema, bucket), BUCKET, ["payment_id"]
        )

    @cached_property
    def billed(self) -> DataFrame:
        """The invoices that receipts are matched to, as they stand at the job's first batch."""
        return built_once(self.invoices)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        b = batch.distinct().withColumn(BUCKET, bucket_of("payment_id", self.buckets)).persist()
        try:
            cols = RAW_SCHEMAS["payments"].fieldNames()
            stored = self.receipts.read_touched(b)
            same_row = [b[c].eqNullSafe(stored[c]) for c in cols]
            self.receipts.append(b.join(stored, same_row, "left_anti"))
            touched = b.select("payment_id", BUCKET).distinct()
            rows = self.receipts.read_touched(b).join(touched, ["payment_id", BUCKET], "left_semi").drop(BUCKET)
            loaded = payment_facts(rows, self.billed)
            fresh = loaded.accepted.withColumn(BUCKET, bucket_of("payment_id", self.buckets))
            self.facts.replace(fresh, touched)
            rejected = loaded.rejects.select(
                F.col("source_key").alias("payment_id"), "rule", bucket_of("source_key", self.buckets).alias(BUCKET)
            )
            self.quarantine.replace(rejected, touched)
        finally:
            b.unpersist()

    def result(self) -> DataFrame:
        return self.facts.facts().select(*PAYMENT_COLUMNS)

    def rejects(self) -> DataFrame:
        return self.quarantine.facts()


class TicketStateFeed(_FeedJob):
    """Keeps ``fact_tickets`` current from the support-desk event feed, per ticket."""

    name = "ticket_state"

    def __init__(self, spark: SparkSession, store_dir: str, buckets: int = 64):
        super().__init__(spark, store_dir)
        self.buckets = buckets
        events_schema = _with(RAW_SCHEMAS["ticket_events"], StructField(BUCKET, IntegerType()))
        self.events = PartitionedStore(spark, os.path.join(store_dir, "ticket_events"), events_schema, BUCKET)
        facts_schema = StructType(
            [
                StructField("ticket_id", RAW_SCHEMAS["ticket_events"]["ticket_id"].dataType),
                StructField("customer_id", RAW_SCHEMAS["ticket_events"]["customer_id"].dataType),
                StructField("date_id", IntegerType()),
                StructField("ticket_created_date", RAW_SCHEMAS["payments"]["payment_date"].dataType),
                StructField("ticket_closed_date", RAW_SCHEMAS["payments"]["payment_date"].dataType),
                StructField("ticket_priority", StringType()),
                StructField("ticket_status", StringType()),
                StructField("issue_category", StringType()),
                StructField("resolution_time_hours", DecimalType(10, 2)),
                StructField("escalation_flag", BooleanType()),
                StructField("satisfaction_score", DecimalType(4, 2)),
            ]
        )
        self.facts = FactStore(
            spark,
            os.path.join(store_dir, "fact_tickets"),
            _fact_schema(facts_schema, StructField(BUCKET, IntegerType())),
            BUCKET,
            ["ticket_id"],
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        b = batch.withColumn(BUCKET, bucket_of("ticket_id", self.buckets)).persist()
        try:
            self.events.append(new_records(b, self.events, "ticket_event_id"))
            touched = b.select("ticket_id", BUCKET).distinct()
            stored = self.events.read_touched(b).join(touched, ["ticket_id", BUCKET], "left_semi").drop(BUCKET)
            fresh = finish_tickets(fold_ticket_states(stored.dropDuplicates(["ticket_event_id"]))).accepted
            self.facts.replace(fresh.withColumn(BUCKET, bucket_of("ticket_id", self.buckets)), touched)
        finally:
            b.unpersist()

    def result(self) -> DataFrame:
        return self.facts.facts().select(*TICKET_COLUMNS)
