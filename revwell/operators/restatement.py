"""How far each month's contracted revenue has moved since its books closed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revwell.functions.dates import key_month, key_to_date, key_year
from revwell.functions.decimals import sum_money_or_zero
from revwell.operators.contracts import REVENUE_SCHEDULE_SQL, checked_versions, revenue_schedule
from revwell.operators.telemetry import month_close


def revenue_restatement(
    feed: DataFrame, customers: DataFrame, products: DataFrame, managers: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Per month, contracted revenue as it stood when the month closed, and as it stands now.

    A version rules from when it was saved until a higher one is.  So every
    version is validated and expanded into months once, and each of its months
    asks whether the version ruled at that month's close; no month needs the
    contract table rebuilt.
    """
    saved = Window.partitionBy("contract_id", "version", "updated_at")
    higher = Window.partitionBy("contract_id").orderBy("version", "updated_at").rowsBetween(1, Window.unboundedFollowing)
    versions = feed.distinct().withColumns({"_ties": F.count("*").over(saved), "replaced_at": F.min("updated_at").over(higher)})
    valid = checked_versions(versions, customers, products, managers).where("_rule is null")
    # the schedule only passes contract ids on, so a version's times travel with them
    named = valid.withColumn("contract_id", F.struct("contract_id", "updated_at", "replaced_at"))
    months = revenue_schedule(named, calendar).select("contract_id.*", "date_id", "monthly_revenue")
    close = month_close(key_to_date(F.col("date_id")))
    ruled = (F.col("updated_at") < close) & (F.col("replaced_at").isNull() | (F.col("replaced_at") >= close))
    both = months.groupBy("contract_id", "date_id").agg(
        F.sum(F.when(ruled, F.col("monthly_revenue"))).alias("then"),
        F.sum(F.when(F.col("replaced_at").isNull(), F.col("monthly_revenue"))).alias("now"),
    )
    by_month = both.where("then is not null or now is not null").groupBy("date_id").agg(
        sum_money_or_zero(F.col("then")).alias("revenue_at_close"),
        sum_money_or_zero(F.col("now")).alias("revenue_now"),
        F.count_if(~F.col("then").eqNullSafe(F.col("now"))).alias("restated_contracts"),
    )
    return by_month.select(
        key_year(F.col("date_id")).alias("year_number"),
        key_month(F.col("date_id")).alias("month_number"),
        "revenue_at_close",
        "revenue_now",
        (F.col("revenue_now") - F.col("revenue_at_close")).cast("decimal(38,2)").alias("restatement"),
        "restated_contracts",
    )


def restatement_sql(year: int, month: int) -> str:
    """Reference SQL (DuckDB) of one month: the revenue schedule over the whole feed, and over what was saved by the month's close."""
    key, close = f"{year}{month:02}01", f"{year + month // 12}-{month % 12 + 1:02}-03"
    then = REVENUE_SCHEDULE_SQL.replace("FROM contracts)", f"FROM contracts WHERE updated_at < TIMESTAMP '{close}')")
    return f"""
WITH n AS (SELECT contract_id, monthly_revenue AS r FROM ({REVENUE_SCHEDULE_SQL}) WHERE date_id = {key}),
t AS (SELECT contract_id, monthly_revenue AS r FROM ({then}) WHERE date_id = {key})
SELECT {year}, {month}, CAST(COALESCE(SUM(t.r), 0) AS DECIMAL(38,2)), CAST(COALESCE(SUM(n.r), 0) AS DECIMAL(38,2)),
       CAST(COALESCE(SUM(n.r), 0) - COALESCE(SUM(t.r), 0) AS DECIMAL(38,2)), COUNT(*) FILTER (WHERE n.r IS DISTINCT FROM t.r)
FROM n FULL JOIN t ON n.contract_id = t.contract_id
"""
