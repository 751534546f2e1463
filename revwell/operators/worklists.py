"""Worklists: what account managers should do for which customer, and which invoices billing should correct."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revwell.functions.dates import AS_OF, CALENDAR_END, CALENDAR_START, lit_date
from revwell.functions.decimals import MONEY_SUM, sum_money_or_zero
from revwell.operators.assignment import range_of
from revwell.operators.billing import LOAD_INVOICES_SQL
from revwell.operators.contracts import BILLING_SCHEDULE_SQL, DERIVE_RENEWALS_SQL, UPSERT_CONTRACTS_SQL
from revwell.operators.customers import CUSTOMERS_SQL
from revwell.operators.dimensions import LOAD_CUSTOMERS_SQL
from revwell.operators.reporting import REPORTING_SQL

#: Actions, most urgent first.
ACTIONS = ("intervene", "retain", "upsell")


def customer_actions(
    status: DataFrame,
    customers: DataFrame,
    contracts: DataFrame,
    renewals: DataFrame,
    trajectory: DataFrame,
    as_of: dt.date = AS_OF,
    notice_days: int = 90,
) -> DataFrame:
    """The next action for each customer with a live contract: intervene, retain or upsell.

    Intervene where the customer is at risk; retain where revenue declines or a
    contract without successor ends within ``notice_days``; else upsell.
    """
    kept = contracts.where(~F.col("cancelled_flag")).select(F.col("contract_id").alias("previous_contract_id"))
    due = F.col("renewal_date").between(lit_date(as_of), lit_date(as_of + dt.timedelta(days=notice_days)))
    ending = (
        renewals.where(due & F.col("renewed_contract_id").isNull())
        .join(kept, "previous_contract_id", "left_semi")
        .groupBy("customer_id")
        .agg(F.min("renewal_date").alias("renewal_date"))
    )
    rows = (
        status.where(F.col("status").isin("At Risk", "Active"))
        .join(customers.select("customer_id", "account_manager_id"), "customer_id")
        .join(trajectory.select("customer_id", "recent_revenue", "trajectory"), "customer_id", "left")
        .join(ending, "customer_id", "left")
    )
    action = (
        F.when(F.col("status") == "At Risk", "intervene")
        .when((F.col("trajectory") == "Declining") | F.col("renewal_date").isNotNull(), "retain")
        .otherwise("upsell")
    )
    revenue = F.coalesce("recent_revenue", F.lit(0)).cast(MONEY_SUM).alias("recent_revenue")
    return rows.select("customer_id", "account_manager_id", action.alias("action"), "trajectory", revenue, "renewal_date")


def account_actions(actions: DataFrame, ranges: int | None = None) -> DataFrame:
    """``customer_actions`` with each one's place in the list of its account manager.

    Urgent actions come first, then high revenue, then low ids.  Customers without a
    manager share one list.  A list is numbered in ranges of revenue, so a manager
    with very many customers isn't sorted in one task.  ``actions`` is read more than
    once and should be a stored table.
    """
    n = ranges or actions.sparkSession.sparkContext.defaultParallelism
    keyed = actions.withColumn("_urgency", F.array_position(F.array(*map(F.lit, ACTIONS)), F.col("action")))
    keyed = keyed.withColumn("_cost", -F.col("recent_revenue"))
    keyed = keyed.withColumn("_range", range_of(keyed, "_cost", n))
    key = ["account_manager_id", "_urgency", "_range"]
    earlier = Window.partitionBy("account_manager_id").orderBy("_urgency", "_range").rowsBetween(Window.unboundedPreceding, -1)
    counts = keyed.groupBy(*key).agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(*(F.col(c).alias(f"{c}_of") for c in key), F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset"))
    same = [F.col(c).eqNullSafe(F.col(f"{c}_of")) for c in key]
    within = Window.partitionBy(*key).orderBy("_cost", "customer_id")
    return keyed.withColumn("_rank", F.row_number().over(within)).join(offsets, same).select(
        "customer_id",
        "account_manager_id",
        (F.col("_offset") + F.col("_rank")).cast("int").alias("priority"),
        "action",
        "trajectory",
        "recent_revenue",
        "renewal_date",
    )


def billing_corrections(
    contracts: DataFrame,
    billing_schedule: DataFrame,
    invoices: DataFrame,
    raw_invoices: DataFrame,
    first: dt.date = CALENDAR_START,
    last: dt.date = CALENDAR_END,
) -> DataFrame:
    """Contracts and dates on which the amount billed isn't the amount due, with the correction and its reason.

    ``invoices`` are the accepted ones of ``raw_invoices``.  A negative correction is
    money to credit.  Cancelled contracts take no part.
    """
    key = ["contract_id", "invoice_date"]
    rejected = raw_invoices.join(invoices.select("invoice_id"), "invoice_id", "left_anti").select(*key, F.lit(True).alias("rejected"))
    rows = (
        billing_schedule.select(*key, F.col("invoice_amount").alias("scheduled"))
        .unionByName(invoices.select(*key, F.col("invoice_amount").alias("billed")), allowMissingColumns=True)
        .unionByName(rejected, allowMissingColumns=True)
        .where(F.col("invoice_date").between(lit_date(first), lit_date(last)))
    )
    sums = rows.groupBy(*key).agg(
        sum_money_or_zero(F.col("scheduled")).alias("scheduled_amount"),
        sum_money_or_zero(F.col("billed")).alias("billed_amount"),
        F.count("scheduled").alias("_scheduled"),
        F.count("billed").alias("_billed"),
        F.count("rejected").alias("_rejected"),
    )
    reason = (
        F.when(F.col("_rejected") > 0, "rejected")
        .when(F.col("_billed") == 0, "missing")
        .when(F.col("_scheduled") == 0, "unscheduled")
        .when(F.col("_billed") > 1, "repeated")
        .otherwise("amount")
    )
    live = contracts.where(~F.col("cancelled_flag")).select("contract_id", "customer_id")
    return sums.where("scheduled_amount != billed_amount").join(live, "contract_id").select(
        *key,
        "customer_id",
        "scheduled_amount",
        "billed_amount",
        (F.col("scheduled_amount") - F.col("billed_amount")).cast(MONEY_SUM).alias("correction"),
        reason.alias("reason"),
    )


# Reference SQL (DuckDB, raw tables as views): one window over each manager's customers.
ACCOUNT_ACTIONS_SQL = f"""
WITH due AS (
  SELECT r.customer_id, MIN(contract_end_date) AS renewal_date
  FROM ({UPSERT_CONTRACTS_SQL}) c JOIN ({DERIVE_RENEWALS_SQL}) r ON r.previous_contract_id = c.contract_id
  WHERE NOT cancelled_flag AND renewed_contract_id IS NULL
    AND contract_end_date BETWEEN DATE '2025-12-31' AND DATE '2025-12-31' + 90 GROUP BY 1),
st(customer_id, status, health) AS ({CUSTOMERS_SQL["customer_status"]}),
tr(customer_id, recent_revenue, prior_revenue, trajectory) AS ({REPORTING_SQL["customer_trajectory"]}),
a AS (SELECT customer_id, account_manager_id, trajectory, COALESCE(recent_revenue, 0) AS revenue, renewal_date,
             CASE WHEN status = 'At Risk' THEN 'intervene'
                  WHEN trajectory = 'Declining' OR renewal_date IS NOT NULL THEN 'retain' ELSE 'upsell' END AS action
      FROM st JOIN ({LOAD_CUSTOMERS_SQL}) cu USING (customer_id) LEFT JOIN tr USING (customer_id) LEFT JOIN due USING (customer_id)
      WHERE status IN ('At Risk', 'Active'))
SELECT customer_id, account_manager_id,
       ROW_NUMBER() OVER (PARTITION BY account_manager_id ORDER BY action, revenue DESC, customer_id),
       action, trajectory, revenue, renewal_date FROM a
"""

# Reference SQL: the schedule against accepted and rejected invoices.
BILLING_CORRECTIONS_SQL = f"""
WITH ok AS ({LOAD_INVOICES_SQL}),
s AS (SELECT contract_id, invoice_date, SUM(invoice_amount) AS due FROM ({BILLING_SCHEDULE_SQL}) GROUP BY ALL),
b AS (SELECT contract_id, invoice_date, SUM(invoice_amount) AS billed, COUNT(*) AS n FROM ok GROUP BY ALL),
x AS (SELECT DISTINCT contract_id, invoice_date, true AS rejected FROM invoices WHERE invoice_id NOT IN (SELECT invoice_id FROM ok))
SELECT contract_id, invoice_date, c.customer_id, COALESCE(due, 0), COALESCE(billed, 0), COALESCE(due, 0) - COALESCE(billed, 0),
       CASE WHEN rejected THEN 'rejected' WHEN n IS NULL THEN 'missing' WHEN due IS NULL THEN 'unscheduled'
            WHEN n > 1 THEN 'repeated' ELSE 'amount' END
FROM s FULL JOIN b USING (contract_id, invoice_date) LEFT JOIN x USING (contract_id, invoice_date)
JOIN ({UPSERT_CONTRACTS_SQL}) c USING (contract_id)
WHERE NOT cancelled_flag AND COALESCE(due, 0) <> COALESCE(billed, 0) AND invoice_date BETWEEN DATE '2021-01-01' AND DATE '2025-12-31'
"""
