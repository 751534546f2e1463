"""Reading the raw source extracts with their declared schemas."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from revwell.sources.schemas import RAW_SCHEMAS


def table_path(source_dir: str, name: str) -> str:
    """Where a raw table lives under a source folder: ``<dir>/<name>.parquet``."""
    return os.path.join(source_dir, f"{name}.parquet")


def read_raw(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """One raw table read with its declared schema (never inferred)."""
    return spark.read.schema(RAW_SCHEMAS[name]).parquet(table_path(source_dir, name))


#: When a row of each feed arrived; the other extracts are always whole.
ARRIVAL = {
    "contracts": "updated_at",
    "invoices": "issued_at",
    "payments": "received_at",
    "usage_events": "ingested_at",
    "ticket_events": "ingested_at",
}


class RawSources:
    """The nine raw extracts under one folder, each read lazily once per instance.

    With ``arrived_before``, the feeds hold only what had arrived by then. With
    ``conform``, extracts may lack columns or carry other types (see ``conform_table``).
    """

    def __init__(self, spark: SparkSession, source_dir: str, arrived_before: dt.datetime | None = None, conform: bool = False):
        self.spark = spark
        self.source_dir = source_dir
        self.arrived_before = arrived_before
        self.read = read_conformed if conform else read_raw
        self._cache: dict[str, DataFrame] = {}

    def table(self, name: str) -> DataFrame:
        if name not in self._cache:
            df = self.read(self.spark, self.source_dir, name)
            if self.arrived_before and name in ARRIVAL:
                df = df.where(F.col(ARRIVAL[name]) < F.lit(self.arrived_before).cast("timestamp_ntz"))
            self._cache[name] = df
        return self._cache[name]

    @property
    def regions(self) -> DataFrame:
        return self.table("regions")

    @property
    def account_managers(self) -> DataFrame:
        return self.table("account_managers")

    @property
    def products(self) -> DataFrame:
        return self.table("products")

    @property
    def customers(self) -> DataFrame:
        return self.table("customers")

    @property
    def contracts(self) -> DataFrame:
        return self.table("contracts")

    @property
    def invoices(self) -> DataFrame:
        return self.table("invoices")

    @property
    def payments(self) -> DataFrame:
        return self.table("payments")

    @property
    def usage_events(self) -> DataFrame:
        return self.table("usage_events")

    @property
    def ticket_events(self) -> DataFrame:
        return self.table("ticket_events")


# Defaults supplied when a column is absent from an extract or from rows meant for a star table.
COLUMN_DEFAULTS = {
    ("account_managers", "active_flag"): True,
    ("products", "active_flag"): True,
    ("contracts", "discount_percent"): 0,
    ("contracts", "auto_renew_flag"): False,
    ("contracts", "cancelled_flag"): False,
    ("contracts", "created_at"): F.localtimestamp,
    ("invoices", "billed_discount_amount"): 0,
    ("dim_date", "is_month_end"): False,
    ("fact_revenue_monthly", "recognized_revenue"): 0,
    ("fact_revenue_monthly", "expansion_revenue"): 0,
    ("fact_revenue_monthly", "contraction_revenue"): 0,
    ("fact_revenue_monthly", "churned_revenue"): 0,
    ("fact_revenue_monthly", "leakage_amount"): 0,
    ("fact_usage", "active_users"): 0,
    ("fact_usage", "login_count"): 0,
    ("fact_tickets", "escalation_flag"): False,
}


def read_conformed(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """One raw table whose files may lack columns or carry other types, cast to its declared schema.

    Spark merges the schemas of all files first, which takes a pass over their footers.
    """
    return conform_table(spark.read.option("mergeSchema", True).parquet(table_path(source_dir, name)), name)


def conform_table(df: DataFrame, name: str, schema: StructType | None = None) -> DataFrame:
    """Cast rows to a table's schema (by default that of the extract ``name``), in its column order.

    Values that do not fit their type become null (``try_cast``) instead of
    failing the load, so the audits can count them; a column missing from the
    extract takes its declared default, or null.  An explicit null stays null.
    """
    present = set(df.columns)
    cols = []
    for field in schema or RAW_SCHEMAS[name]:
        if field.name in present:
            cols.append(F.col(field.name).try_cast(field.dataType).alias(field.name))
        else:
            default = COLUMN_DEFAULTS.get((name, field.name))
            cols.append((default() if callable(default) else F.lit(default)).cast(field.dataType).alias(field.name))
    return df.select(*cols)
