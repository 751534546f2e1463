"""Applying customers' overpayments to their unpaid invoices, oldest first."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revwell.functions.decimals import MONEY_SUM
from revwell.operators.billing import SETTLE_INVOICES_SQL

#: Parts into which a customer's applied money is cut, so that no task holds all of its invoices.
PARTS = 64


def _queued(invoices: DataFrame, amount: Column, date: str, name: str) -> DataFrame:
    """Invoices with an ``amount``, and how much stands before each in its customer's queue by date and id.

    The queue adds up days first, then the invoices of a day, so no window runs over a whole customer.
    """
    rows = invoices.where(amount > 0).select("customer_id", F.col(date).alias("day"), F.col("invoice_id").alias(name), amount.alias("amount"))
    days = rows.groupBy("customer_id", "day").agg(F.sum("amount").alias("of_day"))
    by_day = Window.partitionBy("customer_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = days.select("customer_id", "day", F.coalesce(F.sum("of_day").over(by_day), F.lit(0)).alias("earlier"))
    in_day = Window.partitionBy("customer_id", "day").orderBy(name).rowsBetween(Window.unboundedPreceding, -1)
    start = F.col("earlier") + F.coalesce(F.sum("amount").over(in_day), F.lit(0))
    return rows.join(days, ["customer_id", "day"]).select("customer_id", name, start.cast(MONEY_SUM).alias("start"), "amount")


def apply_credits(settled_invoices: DataFrame) -> DataFrame:
    """``customer_id, credit_invoice_id, debt_invoice_id, applied_amount``: which overpayment pays which open invoice.

    Credits (paid beyond the amount) queue by invoice date, debts (outstanding on
    Overdue and Open invoices) by due date.  Both queues are laid along one line of
    money; between two places where either moves on, one credit pays one debt, so
    credits are never paired with all debts.
    """
    credits = _queued(settled_invoices, F.col("paid_amount") - F.col("invoice_amount"), "invoice_date", "credit_invoice_id")
    owed = F.when(F.col("invoice_status").isin("Overdue", "Open"), F.col("outstanding_amount"))
    debts = _queued(settled_invoices, owed, "due_date", "debt_invoice_id")
    applied = credits.groupBy("customer_id").agg(F.sum("amount").alias("credit")).join(
        debts.groupBy("customer_id").agg(F.sum("amount").alias("debt")), "customer_id"
    )
    applied = applied.select("customer_id", F.least("credit", "debt").cast(MONEY_SUM).alias("end"))
    moves = credits.drop("amount").unionByName(debts.drop("amount"), allowMissingColumns=True).groupBy("customer_id", "start")
    moves = moves.agg(F.max("credit_invoice_id").alias("credit"), F.max("debt_invoice_id").alias("debt")).join(applied, "customer_id")
    moves = moves.where("start < end").withColumn("part", F.floor(F.col("start").cast("double") / F.col("end").cast("double") * PARTS))

    # what holds when a part begins, and where the next one does
    parts = moves.groupBy("customer_id", "part").agg(
        *(F.max_by(c, F.when(F.col(c).isNotNull(), F.col("start"))).alias(c) for c in ("credit", "debt")), F.min("start").alias("first")
    )
    order = Window.partitionBy("customer_id").orderBy("part")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select(
        "customer_id",
        "part",
        *(F.last(c, ignorenulls=True).over(before).alias(f"{c}_before") for c in ("credit", "debt")),
        F.lead("first").over(order).alias("next_part"),
    )
    in_part = Window.partitionBy("customer_id", "part").orderBy("start")
    held = moves.join(parts, ["customer_id", "part"]).select(
        "customer_id",
        *(F.coalesce(F.last(c, ignorenulls=True).over(in_part), f"{c}_before").alias(f"{c}_invoice_id") for c in ("credit", "debt")),
        (F.coalesce(F.lead("start").over(in_part), "next_part", "end") - F.col("start")).cast(MONEY_SUM).alias("applied_amount"),
    )
    return held


# Reference SQL (DuckDB, raw tables as views): overlaps of the running totals of credits and debts.
APPLY_CREDITS_SQL = f"""
WITH s AS ({SETTLE_INVOICES_SQL}),
c AS (SELECT customer_id, invoice_id, paid_amount - invoice_amount AS a,
             SUM(paid_amount - invoice_amount) OVER (PARTITION BY customer_id ORDER BY invoice_date, invoice_id) AS e
      FROM s WHERE paid_amount > invoice_amount),
d AS (SELECT customer_id, invoice_id, outstanding_amount AS a,
             SUM(outstanding_amount) OVER (PARTITION BY customer_id ORDER BY due_date, invoice_id) AS e
      FROM s WHERE invoice_status IN ('Overdue', 'Open') AND outstanding_amount > 0)
SELECT c.customer_id, c.invoice_id, d.invoice_id, CAST(LEAST(c.e, d.e) - GREATEST(c.e - c.a, d.e - d.a) AS DECIMAL(38,2))
FROM c JOIN d ON c.customer_id = d.customer_id AND c.e - c.a < d.e AND d.e - d.a < c.e
"""
