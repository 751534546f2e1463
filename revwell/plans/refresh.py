"""Rebuilding the star schema on storage and publishing the KPIs to SQL users."""

from __future__ import annotations

import datetime as dt
import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revwell.functions.dates import AS_OF, date_key
from revwell.operators import billing, support
from revwell.operators import contracts as contract_ops
from revwell.operators import customers as customer_ops
from revwell.operators.common import LoadResult
from revwell.plans.warehouse import Warehouse
from revwell.sources.sinks import PART, checkpoint_root, publish_views, read_table, write_table

STAR_TABLES = (
    "dim_region",
    "dim_account_manager",
    "dim_product",
    "dim_customer",
    "dim_date",
    "fact_contracts",
    "fact_revenue_monthly",
    "fact_invoices",
    "fact_payments",
    "fact_usage",
    "fact_tickets",
    "fact_renewals",
)

#: Dates by whose month a table is partitioned, so that readers prune months and increments rewrite few.
MONTHS = {
    "fact_contracts": "contract_start_date",
    "fact_payments": "payment_date",
    "fact_tickets": "ticket_created_date",
    "fact_renewals": "renewal_date",
}
#: Buckets of customers, whose rows change all over the table.
CUSTOMER_BUCKETS = 64


def partition_column(name: str) -> tuple[str, Column] | None:
    """The partition column of a star table and how it follows from a row; small dimensions have none."""
    if name in ("fact_revenue_monthly", "fact_usage", "fact_invoices"):
        return "date_id", F.col("date_id")
    if name == "dim_customer":
        return PART, F.pmod(F.xxhash64("customer_id"), F.lit(CUSTOMER_BUCKETS)).cast("int")
    if name in MONTHS:
        return PART, F.coalesce(date_key(F.trunc(MONTHS[name], "MM")), F.lit(0))
    return None


def write_star_table(df: DataFrame, target_dir: str, name: str) -> DataFrame:
    """Replaces a star table, partitioned as its readers and increments need it, and reads it back."""
    part = partition_column(name)
    if part:
        df = df.withColumn(*part).hint("rebalance", F.col(part[0]))
    write_table(df, target_dir, name, part[:1] if part else ())
    return read_table(df.sparkSession, target_dir, name)


def star_target(spark: SparkSession) -> str:
    """A fresh folder for a star build under the cluster's shared checkpoint folder."""
    return os.path.join(checkpoint_root(spark), "star", uuid.uuid4().hex)


def with_status(customers: DataFrame, status: DataFrame) -> DataFrame:
    return customers.join(status, "customer_id", "left")


def with_contract_status(contracts: DataFrame, as_of: dt.date) -> DataFrame:
    return contracts.join(contract_ops.contract_status(contracts, as_of), "contract_id", "left")


def build_star(w: Warehouse, target_dir: str) -> None:
    """Writes the twelve tables in the order in which they need each other; each is read back, not built again."""

    def write(name: str, df: DataFrame) -> DataFrame:
        return write_star_table(df, target_dir, name)

    def load(name: str, built: LoadResult, columns: tuple[str, ...], df: DataFrame | None = None) -> LoadResult:
        return LoadResult(write(name, built.accepted if df is None else df).select(*columns), built.rejects)

    for name, dimension in w.reference_loads.items():
        write(name, dimension.accepted)
    w.calendar = write("dim_date", w.calendar)
    w.contracts_load = load("fact_contracts", w.contracts_load, contract_ops.CONTRACT_COLUMNS, with_contract_status(w.contracts, w.as_of))
    w.renewals = write("fact_renewals", w.renewals)
    w.payments_load = load("fact_payments", w.payments_load, billing.PAYMENT_COLUMNS)
    w.settled_invoices = write("fact_invoices", w.settled_invoices)
    w.usage = write("fact_usage", w.usage)
    w.tickets_load = load("fact_tickets", w.tickets_load, support.TICKET_COLUMNS)
    w.revenue = write("fact_revenue_monthly", w.revenue)
    status = customer_ops.customer_status(w.customers, w.contracts, w.risk_flags, w.kpi_customer_health(), w.as_of)
    write("dim_customer", with_status(w.customers, status))


def refresh_star(
    spark: SparkSession,
    source_dir: str,
    target_dir: str,
    as_of: dt.date = AS_OF,
    arrived_before: dt.datetime | None = None,
    conform: bool = False,
) -> DataFrame:
    """Rebuild and overwrite all twelve star tables (and the rejects) from the raw sources.

    Each table is overwritten whole, so a rerun on the same input leaves the
    same rows.  Returns one row per table with the rows written.  With
    ``arrived_before``, feed rows that arrived later are left to ``increment``.
    With ``conform``, extracts may lack columns or carry other types.
    """
    from revwell.plans.jobs import rejects

    w = Warehouse(spark, source_dir, as_of=as_of, arrived_before=arrived_before, conform=conform)
    build_star(w, target_dir)
    write_table(rejects(w), target_dir, "rejects", ("source_table",))
    counts = [(name, read_table(spark, target_dir, name).count()) for name in STAR_TABLES]
    return spark.createDataFrame(counts, "table_name string, row_count long")


def publish_kpis(w: Warehouse) -> DataFrame:
    """Register the eight KPI results under their names; one row per view with its row count."""
    names = publish_views(w.kpi_results())
    spark = w.spark
    parts = [spark.sql(f"SELECT '{n}' AS view_name, COUNT(*) AS row_count FROM {n}") for n in names]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("view_name", F.col("row_count").cast("long"))
