"""Forecasts for the year ahead: contract value renewed, and cash collected from open invoices."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revwell.functions.dates import AS_OF, lit_date, month_index
from revwell.functions.decimals import MONEY_SUM, exact_ratio, sql_exact_ratio, sum_money_or_zero
from revwell.operators.billing import PAYMENT_FACTS_SQL, SETTLE_INVOICES_SQL, collected
from revwell.operators.contracts import DERIVE_RENEWALS_SQL, UPSERT_CONTRACTS_SQL
from revwell.operators.dimensions import LOAD_CUSTOMERS_SQL


def renewal_forecast(
    renewals: DataFrame, contracts: DataFrame, customers: DataFrame, as_of: dt.date = AS_OF, months: int = 12
) -> DataFrame:
    """Per month of the ``months`` after ``as_of`` and segment: value that expires, is secured, and is expected to renew.

    A contract with a signed successor counts with the successor's value.  Open ones
    count at the rate at which their segment renewed in the ``months`` up to ``as_of``;
    a segment without expiries in that time has no rate and no expected value.
    Cancelled contracts take no part.
    """
    live = contracts.where(~F.col("cancelled_flag")).select(F.col("contract_id").alias("previous_contract_id"))
    month = month_index(F.col("renewal_date")) - month_index(lit_date(as_of))
    rows = (
        renewals.withColumn("_month", month)
        .where((F.col("_month") > -months) & (F.col("_month") <= months))
        .join(live, "previous_contract_id", "left_semi")
        .join(customers.select("customer_id", "customer_segment"), "customer_id")
    )
    value, signed = F.col("previous_contract_value"), F.col("renewed_contract_id").isNotNull()
    by_month = rows.groupBy("customer_segment", "_month").agg(
        F.count(F.lit(1)).alias("contract_count"),
        sum_money_or_zero(value).alias("expiring_value"),
        sum_money_or_zero(F.col("renewed_contract_value")).alias("secured_value"),
        sum_money_or_zero(F.when(~signed, value)).alias("open_value"),
    )
    segment = Window.partitionBy("customer_segment")  # one row per month
    past = F.col("_month") <= 0
    rated = by_month.withColumn("_renewed", F.sum(F.when(past, F.col("secured_value"))).over(segment).cast(MONEY_SUM))
    rated = rated.withColumn("_expired", F.sum(F.when(past, F.col("expiring_value"))).over(segment).cast(MONEY_SUM))
    expected = F.col("secured_value") * F.col("_expired") + F.col("open_value") * F.col("_renewed")
    index = F.col("_month") + month_index(lit_date(as_of))
    return rated.where(~past).select(
        F.floor(index / 12).cast("int").alias("year_number"),
        (index % 12 + 1).cast("int").alias("month_number"),
        "customer_segment",
        "contract_count",
        "expiring_value",
        "secured_value",
        "open_value",
        exact_ratio(F.col("_renewed"), F.col("_expired"), 4).alias("renewal_rate"),
        exact_ratio(expected, F.col("_expired"), 2, 4, 2, precision=38).alias("expected_value"),
    )


def balances_by_age(settled_invoices: DataFrame, payments: DataFrame, as_of: dt.date = AS_OF) -> DataFrame:
    """``month, age, balance``: what invoices of a month still lacked at the end of each month since, up to ``as_of``.

    ``month`` counts back from ``as_of`` (0 is its month).  Only months in which an
    invoice was paid touch its balance, so invoices aren't repeated for each month of
    their age; months are filled in once invoices have been added up.
    """
    end = month_index(lit_date(as_of))
    invoices = settled_invoices.where((F.col("invoice_date") <= lit_date(as_of)) & (F.col("invoice_status") != "Cancelled"))
    invoices = invoices.select("invoice_id", "invoice_amount", (end - month_index(F.col("invoice_date"))).alias("month"))
    paid = (
        collected(payments)
        .where(F.col("payment_date") <= lit_date(as_of))
        .groupBy("invoice_id", (end - month_index(F.col("payment_date"))).alias("_paid_in"))
        .agg(F.sum("payment_amount").alias("_paid"))
        .join(invoices, "invoice_id")
        .groupBy("invoice_id", "month", "invoice_amount", F.greatest(F.col("month") - F.col("_paid_in"), F.lit(0)).alias("age"))
        .agg(F.sum("_paid").alias("_paid"))
    )
    so_far = Window.partitionBy("invoice_id").orderBy("age")
    covered = paid.withColumn("_covered", F.least("invoice_amount", F.sum("_paid").over(so_far)))
    change = F.coalesce(F.lag("_covered").over(so_far), F.lit(0)) - F.col("_covered")
    changes = covered.select("month", "age", change.alias("change"))
    billed = invoices.groupBy("month").agg(F.sum("invoice_amount").alias("change"))
    ages = billed.select("month", F.explode(F.sequence(F.lit(0), F.col("month"))).alias("age"), F.lit(0).alias("change"))
    moves = changes.groupBy("month", "age").agg(F.sum("change").alias("change"))
    moves = moves.unionByName(billed.withColumn("age", F.lit(0))).unionByName(ages).groupBy("month", "age").agg(F.sum("change").alias("change"))
    since = Window.partitionBy("month").orderBy("age")
    return moves.select("month", "age", F.sum("change").over(since).cast(MONEY_SUM).alias("balance"))


def cash_forecast(settled_invoices: DataFrame, payments: DataFrame, as_of: dt.date = AS_OF, months: int = 12) -> DataFrame:
    """Per month after ``as_of``: open balances at its start, the cash they should bring, and what stays unpaid.

    An invoice that turns k months old pays the share of its remaining balance that
    all invoices so far paid in their k-th month.  Beyond the oldest age seen nothing
    more is expected.  Cancelled invoices take no part; without invoices all is 0.
    """
    balances = balances_by_age(settled_invoices, payments, as_of)
    by_month = Window.partitionBy("month").orderBy("age")
    kept = (
        balances.withColumn("_before", F.lag("balance").over(by_month))
        .where("age > 0")
        .groupBy("age")
        .agg(F.sum("balance").cast("double").alias("left"), F.sum("_before").cast("double").alias("before"))
        .select("age", F.when(F.col("before") != 0, F.col("left") / F.col("before")).otherwise(1.0).alias("kept"))
    )
    # one row per month of the calendar: an invoice month, what is open, and the ages it will reach
    ahead = F.explode(F.sequence(F.lit(1), F.lit(months))).alias("ahead")
    steps = balances.where("age = month").select("month", F.col("balance").cast("double"), ahead).withColumn("age", F.col("month") + F.col("ahead"))
    steps = steps.join(kept, "age", "left").withColumn("kept", F.coalesce("kept", F.lit(1.0)))
    until = F.array_sort(F.collect_list(F.struct("ahead", "kept")).over(Window.partitionBy("month").orderBy("ahead")))
    share = F.aggregate(until, F.lit(1.0), lambda product, step: product * step["kept"])
    closing = steps.withColumn("closing", F.col("balance") * share)
    opening = F.coalesce(F.lag("closing").over(Window.partitionBy("month").orderBy("ahead")), "balance")
    sums = closing.withColumn("opening", opening).groupBy("ahead").agg(F.sum("opening").alias("opening"), F.sum("closing").alias("closing"))
    index = F.col("ahead") + month_index(lit_date(as_of))
    opened, closed = F.coalesce("opening", F.lit(0.0)), F.coalesce("closing", F.lit(0.0))
    calendar = settled_invoices.sparkSession.range(1, months + 1).select(F.col("id").cast("int").alias("ahead"))
    return calendar.join(sums, "ahead", "left").select(
        F.floor(index / 12).cast("int").alias("year_number"),
        (index % 12 + 1).cast("int").alias("month_number"),
        F.round(opened, 2).alias("opening_balance"),
        F.round(opened - closed, 2).alias("expected_cash"),
        F.round(closed, 2).alias("closing_balance"),
    )


# Reference SQL (DuckDB, raw tables as views): renewals expected in 2026 at each segment's rate of 2025.
RENEWAL_FORECAST_SQL = f"""
WITH r AS (
  SELECT r.*, customer_segment, year(renewal_date) AS y, month(renewal_date) AS m
  FROM ({DERIVE_RENEWALS_SQL}) r JOIN ({LOAD_CUSTOMERS_SQL}) USING (customer_id)
  JOIN ({UPSERT_CONTRACTS_SQL}) c ON c.contract_id = previous_contract_id WHERE NOT cancelled_flag),
rate AS (SELECT customer_segment, SUM(COALESCE(renewed_contract_value, 0)) AS n, SUM(previous_contract_value) AS d
         FROM r WHERE y = 2025 GROUP BY 1),
f AS (SELECT y, m, customer_segment, COUNT(*) AS k, SUM(previous_contract_value) AS expiring,
             COALESCE(SUM(renewed_contract_value), 0) AS secured,
             COALESCE(SUM(previous_contract_value) FILTER (WHERE renewed_contract_id IS NULL), 0) AS open
      FROM r WHERE y = 2026 GROUP BY ALL)
SELECT CAST(y AS INTEGER), CAST(m AS INTEGER), customer_segment, k, expiring, secured, open, {sql_exact_ratio("n", "d", 4)},
       {sql_exact_ratio("CAST(secured * 100 AS HUGEINT) * CAST(d * 100 AS HUGEINT) + CAST(open * 100 AS HUGEINT) * CAST(n * 100 AS HUGEINT)", "CAST(d * 10000 AS HUGEINT)", 2, 0, 0, 38)}
FROM f LEFT JOIN rate USING (customer_segment)
"""

# Reference SQL: balances of every invoice at every month's end, then month by month ahead.
CASH_FORECAST_SQL = f"""
WITH RECURSIVE i AS (
  SELECT invoice_id, invoice_amount, 24311 - (year(invoice_date) * 12 + month(invoice_date) - 1) AS months
  FROM ({SETTLE_INVOICES_SQL}) WHERE invoice_date <= DATE '2025-12-31' AND invoice_status <> 'Cancelled'),
p AS (SELECT invoice_id, 24311 - (year(payment_date) * 12 + month(payment_date) - 1) AS paid_in, SUM(payment_amount) AS paid
      FROM ({PAYMENT_FACTS_SQL}) WHERE payment_status IN ('Paid', 'Partial') GROUP BY ALL),
ages AS (SELECT *, UNNEST(range(0, months + 1)) AS age FROM i),
b AS (SELECT a.invoice_id, a.months, a.age, GREATEST(a.invoice_amount - COALESCE(SUM(p.paid), 0), 0) AS balance
      FROM ages a LEFT JOIN p ON p.invoice_id = a.invoice_id AND p.paid_in >= a.months - a.age
      GROUP BY a.invoice_id, a.months, a.age, a.invoice_amount),
rates AS (SELECT b.age, CASE WHEN SUM(e.balance) = 0 THEN 0 ELSE 1 - CAST(SUM(b.balance) AS DOUBLE) / CAST(SUM(e.balance) AS DOUBLE) END AS rate
          FROM b JOIN b e ON e.invoice_id = b.invoice_id AND e.age = b.age - 1 GROUP BY 1),
f AS (SELECT 0 AS ahead, months AS age, CAST(SUM(balance) AS DOUBLE) AS opening, CAST(SUM(balance) AS DOUBLE) AS closing
      FROM b WHERE age = months GROUP BY months
      UNION ALL
      SELECT ahead + 1, f.age + 1, closing, closing * (1 - COALESCE(rate, 0)) FROM f LEFT JOIN rates ON rates.age = f.age + 1 WHERE ahead < 12)
SELECT 2026, ahead, ROUND(SUM(opening), 2), ROUND(SUM(opening - closing), 2), ROUND(SUM(closing), 2) FROM f WHERE ahead > 0 GROUP BY ahead
"""
