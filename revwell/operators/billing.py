"""Billing jobs: invoice load, payment facts from processor receipts and invoice settlement."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revwell.functions.dates import AS_OF, date_key, lit_date
from revwell.functions.decimals import MONEY, MONEY_SUM
from revwell.functions.text import fold
from revwell.operators.common import LoadResult, conflicting_keys, flag_present, reject_rows, with_rejects

INVOICE_COLUMNS = (
    "invoice_id",
    "contract_id",
    "customer_id",
    "invoice_date",
    "date_id",
    "due_date",
    "invoice_amount",
    "billed_discount_amount",
)

PAYMENT_COLUMNS = (
    "payment_id",
    "invoice_id",
    "customer_id",
    "payment_status",
    "payment_date",
    "payment_amount",
    "days_to_pay",
)


def load_invoices(invoices: DataFrame, contracts: DataFrame, customers: DataFrame) -> LoadResult:
    """Validate billing-system invoices into the invoice fact, before settlement.

    ``contracts`` and ``customers`` are the accepted current contracts and customers.
    An invoice whose customer differs from its contract's is kept as given.
    """
    d = invoices.distinct()
    conflicts = conflicting_keys(d, "invoice_id").withColumn("_conflict", F.lit(True))
    i = d.join(conflicts, "invoice_id", "left")
    i = flag_present(i, contracts, "contract_id", "contract_id", "_contract_ok")
    i = flag_present(i, customers, "customer_id", "customer_id", "_customer_ok")
    i = with_rejects(
        i,
        [
            ("conflicting_rows", F.col("_conflict")),
            ("not_null", F.col("invoice_amount").isNull() | F.col("due_date").isNull()),
            ("negative_amount", F.col("invoice_amount") < 0),
            ("due_before_invoice", F.col("due_date") < F.col("invoice_date")),
            ("unknown_contract", ~F.coalesce(F.col("_contract_ok"), F.lit(False))),
            ("unknown_customer", ~F.coalesce(F.col("_customer_ok"), F.lit(False))),
        ],
    )
    accepted = (
        i.where(F.col("_rule").isNull())
        .withColumn("date_id", date_key(F.col("invoice_date")))
        .select(*INVOICE_COLUMNS)
    )
    return LoadResult(accepted, reject_rows(i, "invoices", "invoice_id"))


def payment_facts(payments: DataFrame, invoices: DataFrame) -> LoadResult:
    """Turn processor receipts into payment facts matched to accepted invoices.

    A settled receipt is Paid when its own amount covers the invoice, else
    Partial, and keeps its date, amount and days to pay.  Pending and failed
    receipts carry amount 0 and no date.
    """
    d = payments.distinct()
    conflicts = conflicting_keys(d, "payment_id").withColumn("_conflict", F.lit(True))
    inv = invoices.select(
        F.col("invoice_id").alias("_inv_id"),
        F.col("invoice_amount").alias("_inv_amount"),
        F.col("invoice_date").alias("_inv_date"),
    )
    p = (
        d.join(conflicts, "payment_id", "left")
        .withColumn("_status", fold(F.col("receipt_status")))
        .join(inv, F.col("invoice_id") == F.col("_inv_id"), "left")
    )
    p = with_rejects(
        p,
        [
            ("conflicting_rows", F.col("_conflict")),
            ("bad_receipt_status", ~F.col("_status").isin("settled", "pending", "failed")),
            ("unknown_invoice", F.col("_inv_id").isNull()),
            ("settled_without_date", (F.col("_status") == "settled") & F.col("payment_date").isNull()),
        ],
    )
    settled = F.col("_status") == "settled"
    status = (
        F.when(settled & (F.col("payment_amount") >= F.col("_inv_amount")), "Paid")
        .when(settled, "Partial")
        .when(F.col("_status") == "pending", "Pending")
        .otherwise("Failed")
    )
    accepted = p.where(F.col("_rule").isNull()).select(
        "payment_id",
        "invoice_id",
        "customer_id",
        status.alias("payment_status"),
        F.when(settled, F.col("payment_date")).alias("payment_date"),
        F.when(settled, F.col("payment_amount")).otherwise(F.lit(0)).cast(MONEY).alias("payment_amount"),
        F.when(settled, F.datediff("payment_date", "_inv_date")).cast("int").alias("days_to_pay"),
    )
    return LoadResult(accepted, reject_rows(p, "payments", "payment_id"))


def collected(payments: DataFrame) -> DataFrame:
    """Paid and Partial receipts: the money actually collected."""
    return payments.where(F.col("payment_status").isin("Paid", "Partial"))


def settle_invoices(invoices: DataFrame, payments: DataFrame, contracts: DataFrame, as_of: dt.date = AS_OF) -> DataFrame:
    """Settle each invoice against its payments.

    Status, first match wins: Cancelled (contract cancelled and nothing paid),
    Paid (paid covers the amount), Overdue (due before ``as_of``), else Open.
    """
    paid = collected(payments).groupBy("invoice_id").agg(F.sum("payment_amount").alias("_paid"))
    cancelled = contracts.select("contract_id", F.col("cancelled_flag").alias("_cancelled"))
    s = (
        invoices.join(paid, "invoice_id", "left")
        .join(cancelled, "contract_id", "left")
        .withColumn("paid_amount", F.coalesce(F.col("_paid"), F.lit(0)).cast(MONEY_SUM))
    )
    outstanding = F.greatest(F.col("invoice_amount") - F.col("paid_amount"), F.lit(0)).cast(MONEY_SUM)
    status = (
        F.when(F.coalesce(F.col("_cancelled"), F.lit(False)) & (F.col("paid_amount") == 0), "Cancelled")
        .when(F.col("paid_amount") >= F.col("invoice_amount"), "Paid")
        .when(F.col("due_date") < lit_date(as_of), "Overdue")
        .otherwise("Open")
    )
    return s.select(
        *INVOICE_COLUMNS,
        "paid_amount",
        outstanding.alias("outstanding_amount"),
        status.alias("invoice_status"),
    )


# Reference SQL (DuckDB, raw tables as views) for the billing jobs.
def _with_contracts() -> str:
    from revwell.operators.contracts import UPSERT_CONTRACTS_SQL
    from revwell.operators.dimensions import LOAD_CUSTOMERS_SQL

    return f"accepted_customers AS ({LOAD_CUSTOMERS_SQL}), accepted_contracts AS ({UPSERT_CONTRACTS_SQL})"


LOAD_INVOICES_SQL = f"""
WITH {_with_contracts()},
d AS (SELECT DISTINCT * FROM invoices),
ok AS (SELECT * FROM d WHERE invoice_id IN (SELECT invoice_id FROM d GROUP BY 1 HAVING COUNT(*) = 1))
SELECT invoice_id, contract_id, customer_id, invoice_date, CAST(strftime(invoice_date, '%Y%m%d') AS INTEGER) AS date_id,
       due_date, invoice_amount, billed_discount_amount
FROM ok
WHERE invoice_amount IS NOT NULL AND due_date IS NOT NULL AND invoice_amount >= 0 AND due_date >= invoice_date
  AND contract_id IN (SELECT contract_id FROM accepted_contracts)
  AND customer_id IN (SELECT customer_id FROM accepted_customers)
"""

PAYMENT_FACTS_SQL = rf"""
WITH accepted_invoices AS ({LOAD_INVOICES_SQL}),
d AS (SELECT DISTINCT * FROM payments),
ok AS (SELECT * FROM d WHERE payment_id IN (SELECT payment_id FROM d GROUP BY 1 HAVING COUNT(*) = 1)),
n AS (
  SELECT ok.*, lower(regexp_replace(receipt_status, '^\s+|\s+$', '', 'g')) AS st,
         i.invoice_amount AS inv_amount, i.invoice_date AS inv_date
  FROM ok JOIN accepted_invoices i ON ok.invoice_id = i.invoice_id)
SELECT payment_id, invoice_id, customer_id,
  CASE WHEN st = 'settled' AND payment_amount >= inv_amount THEN 'Paid' WHEN st = 'settled' THEN 'Partial'
       WHEN st = 'pending' THEN 'Pending' ELSE 'Failed' END AS payment_status,
  CASE WHEN st = 'settled' THEN payment_date END AS payment_date,
  CAST(CASE WHEN st = 'settled' THEN payment_amount ELSE 0 END AS DECIMAL(14,2)) AS payment_amount,
  CAST(CASE WHEN st = 'settled' THEN payment_date - inv_date END AS INTEGER) AS days_to_pay
FROM n
WHERE st IN ('settled', 'pending', 'failed') AND NOT (st = 'settled' AND payment_date IS NULL)
"""

SETTLE_INVOICES_SQL = f"""
WITH {_with_contracts()},
inv AS ({LOAD_INVOICES_SQL}),
pay AS ({PAYMENT_FACTS_SQL}),
paid AS (SELECT invoice_id, SUM(payment_amount) AS paid FROM pay WHERE payment_status IN ('Paid', 'Partial') GROUP BY 1),
s AS (
  SELECT inv.*, CAST(COALESCE(paid.paid, 0) AS DECIMAL(38,2)) AS paid_amount, c.cancelled_flag
  FROM inv LEFT JOIN paid USING (invoice_id) LEFT JOIN accepted_contracts c USING (contract_id))
SELECT invoice_id, contract_id, customer_id, invoice_date, date_id, due_date, invoice_amount, billed_discount_amount,
       paid_amount, CAST(GREATEST(invoice_amount - paid_amount, 0) AS DECIMAL(38,2)) AS outstanding_amount,
       CASE WHEN COALESCE(cancelled_flag, false) AND paid_amount = 0 THEN 'Cancelled'
            WHEN paid_amount >= invoice_amount THEN 'Paid'
            WHEN due_date < DATE '2025-12-31' THEN 'Overdue' ELSE 'Open' END AS invoice_status
FROM s
"""
