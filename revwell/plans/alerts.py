"""Monthly alerts on customers at risk: raised once, carried on while the risk lasts, closed when it clears."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revwell.functions.dates import key_to_date
from revwell.functions.decimals import MONEY_SUM
from revwell.operators.signals import signals_base_sql
from revwell.streaming.store import hadoop_path

#: The name under which each risk flag is given as a reason.
REASONS = {"low_usage_flag": "low_usage", "payment_risk_flag": "payment", "support_risk_flag": "support", "upcoming_renewal_flag": "renewal"}

ALERTS = "customer_id long, opened_month date, months_at_risk int, revenue_at_risk decimal(38,2), reasons string"


def customers_at_risk(flags: DataFrame, min_flags: int = 2) -> DataFrame:
    """``customer_id, month, revenue, reasons`` of each customer's months with ``min_flags`` risk flags or more on a row."""
    months = flags.groupBy("customer_id", key_to_date(F.col("date_id")).alias("month")).agg(
        F.sum("recognized_revenue").alias("revenue"),
        F.concat_ws(",", *(F.when(F.max(flag) == 1, F.lit(name)) for flag, name in REASONS.items())).alias("reasons"),
        F.max("risk_flag_count").alias("most"),
    )
    return months.where(F.col("most") >= min_flags).drop("most")


class RiskAlerts:
    """Alerts under ``path``, one folder per month with those active in it."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path

    def _folder(self, month: dt.date) -> str:
        return os.path.join(self.path, f"month={month:%Y-%m-%d}")

    def active(self, month: dt.date) -> DataFrame:
        """The alerts active in a month; none if it hasn't been run."""
        path, files = hadoop_path(self.spark, self._folder(month))
        return self.spark.read.schema(ALERTS).parquet(self._folder(month)) if files.exists(path) else self.spark.createDataFrame([], ALERTS)

    def run(self, month: dt.date, at_risk: DataFrame) -> None:
        """Carries on the alerts of last month whose customers are still at risk, and raises one for each other customer.

        ``at_risk`` is a table of ``customers_at_risk``.  A month follows from it and
        the month before alone, so running one again raises nothing twice.  Months
        are run in order; one that wasn't run ends all alerts.
        """
        before = self.active((month - dt.timedelta(days=1)).replace(day=1)).withColumnRenamed("reasons", "first_reasons")
        alerts = at_risk.where(F.col("month") == month).join(before, "customer_id", "left").select(
            "customer_id",
            F.coalesce("opened_month", "month").alias("opened_month"),
            (F.coalesce("months_at_risk", F.lit(0)) + 1).alias("months_at_risk"),
            (F.coalesce("revenue_at_risk", F.lit(0)) + F.col("revenue")).cast(MONEY_SUM).alias("revenue_at_risk"),
            F.coalesce("first_reasons", "reasons").alias("reasons"),
        )
        alerts.write.mode("overwrite").parquet(self._folder(month))

    def alerts(self, as_of: dt.date) -> DataFrame:
        """One row per alert ever raised, as of the last month in which it was active."""
        stored = self.spark.read.schema(f"{ALERTS}, month date").parquet(self.path)
        latest = F.max(F.struct("month", "months_at_risk", "revenue_at_risk", "reasons")).alias("latest")
        return stored.groupBy("customer_id", "opened_month").agg(latest).select(
            "customer_id",
            "opened_month",
            F.col("latest.month").alias("last_month"),
            "latest.months_at_risk",
            "latest.revenue_at_risk",
            "latest.reasons",
            (F.col("latest.month") == as_of.replace(day=1)).alias("is_open"),
        )


# Reference SQL (DuckDB, raw tables as views): unbroken runs of months at risk.
RISK_ALERTS_SQL = f"""{signals_base_sql()},
g AS (SELECT customer_id, CAST(strptime(CAST(date_id AS VARCHAR), '%Y%m%d') AS DATE) AS m, SUM(recognized_revenue) AS v,
             MAX(low_usage_flag) AS a, MAX(payment_risk_flag) AS b, MAX(support_risk_flag) AS c, MAX(upcoming_renewal_flag) AS d,
             MAX(low_usage_flag + payment_risk_flag + support_risk_flag + upcoming_renewal_flag) AS n
      FROM f GROUP BY 1, 2),
i AS (SELECT *, year(m) * 12 + month(m) - ROW_NUMBER() OVER (PARTITION BY customer_id ORDER BY m) AS run,
             concat_ws(',', CASE WHEN a = 1 THEN 'low_usage' END, CASE WHEN b = 1 THEN 'payment' END, CASE WHEN c = 1 THEN 'support' END,
                       CASE WHEN d = 1 THEN 'renewal' END) AS why
      FROM g WHERE n >= 2)
SELECT customer_id, MIN(m), MAX(m), CAST(COUNT(*) AS INTEGER), CAST(SUM(v) AS DECIMAL(38,2)), ARG_MIN(why, m), MAX(m) = DATE '2025-12-01'
FROM i GROUP BY customer_id, run
"""
