"""Bringing a stored star up to date with newly arrived feed rows, without rebuilding it.

New rows name the keys whose facts may differ: a contract version touches its
contract, the customer's renewals and revenue, the contract's invoices and the
seats behind its usage; a receipt touches its invoice, and so on.  Only these
facts are worked out again, from the stored tables and the raw rows of those keys.
What really differs is written, and of each table only the partitions it lies in.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revwell.functions.dates import AS_OF, date_key, month_start
from revwell.operators import billing, contracts, customers, kpis, revenue, signals, support, telemetry
from revwell.plans.refresh import STAR_TABLES, partition_column, with_contract_status, with_status
from revwell.plans.warehouse import StarWarehouse
from revwell.sources.raw import ARRIVAL
from revwell.sources.sinks import checkpoint_root, read_table
from revwell.streaming.store import hadoop_path

#: What identifies a row of each table that an increment may change.
KEYS = {
    "fact_contracts": ["contract_id"],
    "fact_renewals": ["previous_contract_id"],
    "fact_payments": ["payment_id"],
    "fact_invoices": ["invoice_id"],
    "fact_usage": ["customer_id", "product_id", "date_id"],
    "fact_tickets": ["ticket_id"],
    "fact_revenue_monthly": ["contract_id", "date_id"],
    "dim_customer": ["customer_id"],
}


def distinct_keys(key: str, *parts: DataFrame) -> DataFrame:
    """The distinct non-null values of ``key`` in all ``parts``."""
    return reduce(DataFrame.unionAll, (p.select(key) for p in parts)).where(F.col(key).isNotNull()).distinct()


class StarIncrement:
    """One increment of the star under ``star_dir``: the feed rows that arrived from ``since`` on."""

    def __init__(self, spark: SparkSession, source_dir: str, star_dir: str, since: dt.datetime, as_of: dt.date = AS_OF):
        self.spark, self.star_dir, self.as_of = spark, star_dir, as_of
        self.stored = StarWarehouse(spark, star_dir, source_dir, as_of=as_of)
        self.raw = self.stored.raw
        self.since = F.lit(since).cast("timestamp_ntz")
        self.staging = os.path.join(checkpoint_root(spark), "staging", uuid.uuid4().hex)
        self.changes: dict[str, tuple[int, int, int]] = {}

    def new(self, feed: str) -> DataFrame:
        return self.raw.table(feed).where(F.col(ARRIVAL[feed]) >= self.since)

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.star_dir, name)

    def kept(self, df: DataFrame) -> DataFrame:
        """``df`` written to the staging folder, since the tables it is read from are about to change."""
        path = os.path.join(self.staging, uuid.uuid4().hex)
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def replace(self, name: str, old: DataFrame, fresh: DataFrame) -> None:
        """Makes ``fresh`` of the stored rows ``old``, and rewrites the partitions where they differ."""
        keys, (part, part_of) = KEYS[name], partition_column(name)
        path = os.path.join(self.star_dir, name)
        schema = self.table(name).schema
        row = F.struct(*(F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields))
        before, after = old.select(*keys, row.alias("before")), fresh.select(*keys, row.alias("after"))
        changed = self.kept(before.join(after, keys, "full").where(~F.col("before").eqNullSafe(F.col("after"))))
        inserted, deleted, total = changed.agg(
            F.count_if(F.col("before").isNull()), F.count_if(F.col("after").isNull()), F.count("*")
        ).first()
        self.changes[name] = inserted, total - inserted - deleted, deleted
        if not total:
            return
        present = [changed.where(f"{side} is not null").select(f"{side}.*") for side in ("before", "after")]
        touched = [r[0] for r in reduce(DataFrame.unionAll, present).select(part_of.alias("part")).distinct().collect()]  # months or buckets
        table = self.spark.read.parquet(path).where(F.col(part).isin(touched))
        same = table.join(changed.select(*keys), keys, "left_anti")
        rows = self.kept(same.unionByName(present[1].withColumn(part, part_of)))
        left = {r[0] for r in rows.select(part).distinct().collect()}
        writer = rows.hint("rebalance", F.col(part)).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.partitionBy(part).parquet(path)
        for value in set(touched) - left:  # no row is left there
            if table.where(F.col(part) == value).limit(1).count():
                rows.drop(part).limit(0).write.mode("overwrite").parquet(f"{path}/{part}={value}")

    def run(self) -> DataFrame:
        """One row per star table: its rows, and how many of them were inserted, updated and deleted."""
        try:
            self._contracts_and_billing()
            self._usage_and_tickets()
            self._revenue()
            self._customers()
        finally:
            jpath, files = hadoop_path(self.spark, self.staging)
            files.delete(jpath, True)
        rows = [(name, self.table(name).count(), *self.changes.get(name, (0, 0, 0))) for name in STAR_TABLES]
        return self.spark.createDataFrame(rows, "table_name string, row_count long, inserted_rows long, updated_rows long, deleted_rows long")

    def _contracts_and_billing(self) -> None:
        raw, known = self.raw, self.stored.customers
        self.contract_ids = self.kept(distinct_keys("contract_id", self.new("contracts")))
        feed = raw.contracts.join(self.contract_ids, "contract_id", "left_semi")
        #: everyone who ever held one of these contracts
        self.holders = self.kept(distinct_keys("customer_id", feed))
        fresh = contracts.upsert_contracts(feed, known, raw.products, raw.account_managers).accepted
        old = self.table("fact_contracts").join(self.contract_ids, "contract_id", "left_semi")
        self.replace("fact_contracts", old, with_contract_status(fresh, self.as_of))
        self.contracts = self.table("fact_contracts").select(*contracts.CONTRACT_COLUMNS)

        held = self.contracts.join(self.holders, "customer_id", "left_semi")
        old = self.table("fact_renewals").join(self.holders, "customer_id", "left_semi")
        self.replace("fact_renewals", old, contracts.derive_renewals(held))

        theirs = raw.invoices.join(self.contract_ids, "contract_id", "left_semi")
        self.invoice_ids = self.kept(distinct_keys("invoice_id", self.new("invoices"), theirs, self.new("payments")))
        bills = raw.invoices.join(self.invoice_ids, "invoice_id", "left_semi")
        receipts = raw.payments.join(self.invoice_ids, "invoice_id", "left_semi")
        self.billed_contracts = self.kept(distinct_keys("contract_id", bills))
        self.payers = self.kept(distinct_keys("customer_id", receipts))
        invoices = self.kept(billing.load_invoices(bills, self.contracts, known).accepted)
        payments = self.kept(billing.payment_facts(receipts, invoices).accepted)
        self.replace("fact_payments", self.table("fact_payments").join(self.invoice_ids, "invoice_id", "left_semi"), payments)
        settled = billing.settle_invoices(invoices, payments, self.contracts, self.as_of)
        self.replace("fact_invoices", self.table("fact_invoices").join(self.invoice_ids, "invoice_id", "left_semi"), settled)

    def _usage_and_tickets(self) -> None:
        raw, month = self.raw, date_key(month_start(F.col("event_ts")))
        groups = self.kept(self.new("usage_events").select("customer_id", "product_id", month.alias("date_id")).distinct())
        first = self.new("usage_events").agg(F.date_trunc("month", F.min("event_ts")).cast("timestamp_ntz")).first()[0]
        events = raw.usage_events.where(F.col("event_ts") >= F.lit(first)).withColumn("date_id", month)
        counted = telemetry.monthly_usage_groups(events.join(groups, KEYS["fact_usage"], "left_semi").drop("date_id"))
        fresh = telemetry.finish_usage(counted, self.contracts, raw.products)
        usage = self.table("fact_usage").select(*telemetry.USAGE_COLUMNS)
        reseated = usage.join(self.holders, "customer_id", "left_semi").join(groups, KEYS["fact_usage"], "left_anti")
        old = usage.join(groups, KEYS["fact_usage"], "left_semi").unionByName(reseated)
        self.replace("fact_usage", old, fresh.unionByName(telemetry.with_utilization(reseated, self.contracts)))
        self.users = distinct_keys("customer_id", groups)

        ids = self.kept(distinct_keys("ticket_id", self.new("ticket_events")))
        log = raw.ticket_events.join(ids, "ticket_id", "left_semi")
        self.callers = self.kept(distinct_keys("customer_id", log))
        self.replace("fact_tickets", self.table("fact_tickets").join(ids, "ticket_id", "left_semi"), support.ticket_facts(log).accepted)

    def _revenue(self) -> None:
        held = self.contracts.join(self.holders, "customer_id", "left_semi")
        ids = self.kept(distinct_keys("contract_id", self.contract_ids, held, self.billed_contracts))
        renewals = self.table("fact_renewals").join(ids.select(F.col("contract_id").alias("previous_contract_id")), "previous_contract_id", "left_semi")
        successors = renewals.select(F.col("renewed_contract_id").alias("contract_id"))
        needed = self.contracts.join(distinct_keys("contract_id", ids, successors), "contract_id", "left_semi")
        invoices = self.table("fact_invoices").join(ids, "contract_id", "left_semi")
        schedule = contracts.revenue_schedule(needed, self.stored.calendar)
        fresh = revenue.revenue_movements(schedule, renewals, invoices, needed, self.as_of).join(ids, "contract_id", "left_semi")
        old = self.table("fact_revenue_monthly").join(ids, "contract_id", "left_semi")
        self.earners = self.kept(distinct_keys("customer_id", old, fresh))
        self.replace("fact_revenue_monthly", old, fresh)

    def _customers(self) -> None:
        ids = self.kept(distinct_keys("customer_id", self.holders, self.payers, self.users, self.callers, self.earners))

        def own(df: DataFrame) -> DataFrame:
            return df.join(ids, "customer_id", "left_semi")

        earned, tickets = own(self.table("fact_revenue_monthly")), own(self.table("fact_tickets"))
        measured = signals.revenue_signals(
            earned,
            signals.usage_signal_parts(own(self.table("fact_usage"))),
            signals.payment_signal_parts(own(self.table("fact_payments")), self.table("fact_invoices")),
            signals.support_signals(tickets),
            signals.renewal_signals(earned, own(self.table("fact_renewals"))),
        )
        health = kpis.kpi_customer_health(signals.health_score(measured), self.stored.calendar)
        known = own(self.stored.customers)
        status = customers.customer_status(known, own(self.contracts), signals.risk_flags(measured), health, self.as_of)
        self.replace("dim_customer", own(self.table("dim_customer")), with_status(known, status))


def refresh_increment(spark: SparkSession, source_dir: str, star_dir: str, since: dt.datetime, as_of: dt.date = AS_OF) -> DataFrame:
    """Brings the star under ``star_dir`` up to date with the feed rows that arrived from ``since`` on.

    The star must have been written by ``refresh_star`` with ``as_of``, over all
    that arrived before.  Afterwards each table holds what a full refresh gives.
    Running an increment again, also after a failure, changes only what is still
    missing.  The table of rejected rows stays as the last full refresh left it.
    """
    return StarIncrement(spark, source_dir, star_dir, since, as_of).run()
