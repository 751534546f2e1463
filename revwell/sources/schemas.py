"""Declared schemas of the raw source extracts.

Sources are always read with these types, never inferred, so a changed
extract fails loudly instead of silently shifting a column's type.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _schema(*cols: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in cols])


MONEY = DecimalType(14, 2)

RAW_SCHEMAS: dict[str, StructType] = {
    "regions": _schema(
        ("region_id", LongType()),
        ("region_name", StringType()),
        ("country", StringType()),
        ("market_segment", StringType()),
    ),
    "account_managers": _schema(
        ("account_manager_id", LongType()),
        ("manager_name", StringType()),
        ("manager_email", StringType()),
        ("team_name", StringType()),
        ("region_id", LongType()),
        ("hire_date", DateType()),
        ("active_flag", BooleanType()),
    ),
    "products": _schema(
        ("product_id", LongType()),
        ("product_name", StringType()),
        ("product_category", StringType()),
        ("pricing_model", StringType()),
        ("list_price", DecimalType(12, 2)),
        ("feature_count", IntegerType()),
        ("active_flag", BooleanType()),
    ),
    "customers": _schema(
        ("customer_id", LongType()),
        ("customer_name", StringType()),
        ("customer_segment", StringType()),
        ("industry", StringType()),
        ("employee_count", IntegerType()),
        ("annual_revenue_band", StringType()),
        ("region_id", LongType()),
        ("account_manager_id", LongType()),
        ("signup_date", DateType()),
    ),
    "contracts": _schema(
        ("contract_id", LongType()),
        ("version", IntegerType()),
        ("updated_at", TimestampNTZType()),
        ("customer_id", LongType()),
        ("product_id", LongType()),
        ("account_manager_id", LongType()),
        ("contract_start_date", DateType()),
        ("contract_end_date", DateType()),
        ("contract_term_months", IntegerType()),
        ("contract_value", MONEY),
        ("discount_percent", DecimalType(5, 2)),
        ("net_contract_value", MONEY),
        ("price_factor", DecimalType(8, 4)),
        ("billing_frequency", StringType()),
        ("auto_renew_flag", BooleanType()),
        ("cancelled_flag", BooleanType()),
        ("licensed_seats", IntegerType()),
        ("created_at", TimestampNTZType()),
    ),
    "invoices": _schema(
        ("invoice_id", LongType()),
        ("contract_id", LongType()),
        ("customer_id", LongType()),
        ("invoice_number", StringType()),
        ("invoice_date", DateType()),
        ("due_date", DateType()),
        ("invoice_amount", MONEY),
        ("billed_discount_amount", MONEY),
        ("issued_at", TimestampNTZType()),
    ),
    "payments": _schema(
        ("payment_id", LongType()),
        ("invoice_id", LongType()),
        ("customer_id", LongType()),
        ("payment_date", DateType()),
        ("payment_amount", MONEY),
        ("receipt_status", StringType()),
        ("payment_method", StringType()),
        ("received_at", TimestampNTZType()),
    ),
    "usage_events": _schema(
        ("event_id", LongType()),
        ("customer_id", LongType()),
        ("product_id", LongType()),
        ("user_id", LongType()),
        ("event_type", StringType()),
        ("feature", StringType()),
        ("event_ts", TimestampNTZType()),
        ("ingested_at", TimestampNTZType()),
        ("client", StringType()),
    ),
    "ticket_events": _schema(
        ("ticket_event_id", LongType()),
        ("ticket_id", LongType()),
        ("customer_id", LongType()),
        ("event_type", StringType()),
        ("event_ts", TimestampNTZType()),
        ("ticket_status", StringType()),
        ("ticket_priority", StringType()),
        ("issue_category", StringType()),
        ("satisfaction_score", DecimalType(4, 2)),
        ("note", StringType()),
        ("ingested_at", TimestampNTZType()),
    ),
}

RAW_TABLES = tuple(RAW_SCHEMAS)

# The key column of each raw table (its first column).
RAW_KEYS = {name: schema.fields[0].name for name, schema in RAW_SCHEMAS.items()}
