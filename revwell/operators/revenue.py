"""The monthly revenue fact: recognized, expansion, contraction, churned and leaked revenue."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revwell.functions.dates import AS_OF, date_key, lit_date
from revwell.functions.decimals import MONEY, MONEY_SUM

REVENUE_COLUMNS = (
    "contract_id",
    "date_id",
    "customer_id",
    "product_id",
    "account_manager_id",
    "recognized_revenue",
    "expansion_revenue",
    "contraction_revenue",
    "churned_revenue",
    "leakage_amount",
)


def revenue_movements(
    schedule: DataFrame,
    renewals: DataFrame,
    settled_invoices: DataFrame,
    contracts: DataFrame,
    as_of: dt.date = AS_OF,
) -> DataFrame:
    """One row per revenue-schedule row with its movements.

    Only a contract's last scheduled month carries churn (no successor and ended
    by ``as_of``) or the step to the successor's first-month revenue, split into
    expansion (a rise) and contraction (a fall).  Leakage is what is still
    outstanding on the contract's Overdue invoices dated in that month.
    """
    successor_first = schedule.where(F.col("period") == 0).select(
        F.col("contract_id").alias("renewed_contract_id"), F.col("monthly_revenue").alias("_next_revenue")
    )
    per_contract = (
        renewals.select(F.col("previous_contract_id").alias("contract_id"), "renewed_contract_id", "renewal_status")
        .join(successor_first, "renewed_contract_id", "left")
        .join(contracts.select("contract_id", "contract_end_date"), "contract_id", "left")
    )
    months = Window.partitionBy("contract_id")  # no more than the calendar has
    leakage = (
        settled_invoices.where(F.col("invoice_status") == "Overdue")
        .groupBy("contract_id", date_key(F.trunc("invoice_date", "MM")).alias("date_id"))
        .agg(F.sum("outstanding_amount").alias("_leak"))
    )
    r = schedule.withColumn("_last_period", F.max("period").over(months)).join(per_contract, "contract_id", "left").join(leakage, ["contract_id", "date_id"], "left")
    last = F.col("period") == F.col("_last_period")
    rev = F.col("monthly_revenue")
    has_next = F.col("renewed_contract_id").isNotNull()
    step = F.coalesce(F.col("_next_revenue"), F.lit(0)) - rev
    churned = last & (F.col("renewal_status") == "Churned") & (F.col("contract_end_date") <= lit_date(as_of))
    zero = F.lit(0).cast(MONEY)
    return r.select(
        "contract_id",
        "date_id",
        "customer_id",
        "product_id",
        "account_manager_id",
        rev.cast(MONEY).alias("recognized_revenue"),
        F.when(last & has_next & (step > 0), step).otherwise(zero).cast(MONEY).alias("expansion_revenue"),
        F.when(last & has_next & (step < 0), -step).otherwise(zero).cast(MONEY).alias("contraction_revenue"),
        F.when(F.coalesce(churned, F.lit(False)), rev).otherwise(zero).cast(MONEY).alias("churned_revenue"),
        F.coalesce(F.col("_leak"), F.lit(0)).cast(MONEY_SUM).alias("leakage_amount"),
    )


def _revenue_movements_sql() -> str:
    from revwell.operators.billing import SETTLE_INVOICES_SQL
    from revwell.operators.contracts import DERIVE_RENEWALS_SQL, REVENUE_SCHEDULE_SQL, UPSERT_CONTRACTS_SQL

    return f"""
WITH sched AS ({REVENUE_SCHEDULE_SQL}),
ren AS ({DERIVE_RENEWALS_SQL}),
inv AS ({SETTLE_INVOICES_SQL}),
con AS ({UPSERT_CONTRACTS_SQL}),
last AS (SELECT contract_id, MAX(period) AS last_period FROM sched GROUP BY 1),
first_rev AS (SELECT contract_id, monthly_revenue AS next_rev FROM sched WHERE period = 0),
leak AS (SELECT contract_id, CAST(strftime(date_trunc('month', invoice_date), '%Y%m%d') AS INTEGER) AS date_id,
                SUM(outstanding_amount) AS leak
         FROM inv WHERE invoice_status = 'Overdue' GROUP BY 1, 2),
r AS (
  SELECT s.*, (s.period = l.last_period) AS is_last, ren.renewed_contract_id, ren.renewal_status,
         COALESCE(f.next_rev, 0) - s.monthly_revenue AS step, con.contract_end_date, leak.leak
  FROM sched s JOIN last l USING (contract_id)
  LEFT JOIN ren ON ren.previous_contract_id = s.contract_id
  LEFT JOIN first_rev f ON f.contract_id = ren.renewed_contract_id
  LEFT JOIN con ON con.contract_id = s.contract_id
  LEFT JOIN leak ON leak.contract_id = s.contract_id AND leak.date_id = s.date_id)
SELECT contract_id, date_id, customer_id, product_id, account_manager_id,
  CAST(monthly_revenue AS DECIMAL(14,2)) AS recognized_revenue,
  CAST(CASE WHEN is_last AND renewed_contract_id IS NOT NULL AND step > 0 THEN step ELSE 0 END AS DECIMAL(14,2)) AS expansion_revenue,
  CAST(CASE WHEN is_last AND renewed_contract_id IS NOT NULL AND step < 0 THEN -step ELSE 0 END AS DECIMAL(14,2)) AS contraction_revenue,
  CAST(CASE WHEN is_last AND renewal_status = 'Churned' AND contract_end_date <= DATE '2025-12-31'
            THEN monthly_revenue ELSE 0 END AS DECIMAL(14,2)) AS churned_revenue,
  CAST(COALESCE(leak, 0) AS DECIMAL(38,2)) AS leakage_amount
FROM r
"""


# Reference SQL (DuckDB, raw tables as views): the monthly revenue fact.
REVENUE_MOVEMENTS_SQL = _revenue_movements_sql()
