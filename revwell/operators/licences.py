"""Product usage that contracts don't cover, or that exceeds the licensed seats."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revwell.functions.dates import date_key, month_start
from revwell.operators.contracts import UPSERT_CONTRACTS_SQL
from revwell.operators.telemetry import seats_by_month

GROUP = ["customer_id", "product_id", "date_id"]


def covered_days(contracts: DataFrame) -> DataFrame:
    """Per customer, product and month, the days within a contract as the bits of ``days`` (bit 1 is the 1st).

    Overlapping contracts merge into one mask, so a day is tested by one equal-key
    lookup, however many contracts there are.
    """
    start, end = F.col("contract_start_date"), F.col("contract_end_date")
    months = F.sequence(F.trunc(start, "MM"), F.trunc(end, "MM"), F.expr("INTERVAL 1 MONTH"))
    rows = contracts.where(start <= end).select("customer_id", "product_id", start.alias("from"), end.alias("to"), F.explode(months).alias("month"))
    first, last = F.dayofmonth(F.greatest("from", "month")), F.dayofmonth(F.least("to", F.last_day("month")))
    mask = F.call_function("shiftleft", F.lit(2).cast("long"), last) - F.call_function("shiftleft", F.lit(1).cast("long"), first)
    return rows.groupBy("customer_id", "product_id", date_key(F.col("month")).alias("date_id")).agg(F.bit_or(mask).alias("days"))


def unlicensed_usage(events: DataFrame, contracts: DataFrame) -> DataFrame:
    """Customer, product and month groups with events outside every contract, or more users than seats.

    Contracts of any status cover their start to end date, both included; a
    month's seats are those of all contracts that touch it.  Repeated deliveries
    count once.  Events are counted per day before they meet the contracts.
    """
    day = F.to_date("event_ts")
    daily = events.groupBy("customer_id", "product_id", day.alias("day")).agg(F.count_distinct("event_id").alias("n"))
    daily = daily.withColumn("date_id", date_key(F.trunc("day", "MM"))).join(covered_days(contracts), GROUP, "left")
    covered = F.call_function("getbit", F.coalesce("days", F.lit(0).cast("long")), F.dayofmonth("day")) == 1
    counted = daily.groupBy(*GROUP).agg(F.sum("n").alias("events"), F.sum(F.when(covered, 0).otherwise(F.col("n"))).alias("uncovered_events"))
    users = events.groupBy("customer_id", "product_id", date_key(month_start(F.col("event_ts"))).alias("date_id")).agg(
        F.count_distinct("user_id").alias("active_users")
    )
    excess = F.greatest(F.coalesce(F.col("active_users") - F.col("seats"), F.lit(0)), F.lit(0)).cast("long")
    seats = seats_by_month(contracts).withColumnRenamed("_seats", "seats")
    found = counted.join(users, GROUP).join(seats, GROUP, "left").withColumn("excess_users", excess)
    return found.where("uncovered_events > 0 or excess_users > 0").select(
        *GROUP, "events", "uncovered_events", "active_users", "seats", "excess_users"
    )


# Reference SQL (DuckDB, raw tables as views): each event against all of its customer's contract periods.
UNLICENSED_USAGE_SQL = f"""
WITH c AS ({UPSERT_CONTRACTS_SQL}),
e AS (SELECT DISTINCT event_id, customer_id, product_id, user_id, CAST(event_ts AS DATE) AS d, CAST(date_trunc('month', event_ts) AS DATE) AS m FROM usage_events),
g AS (SELECT customer_id, product_id, m, COUNT(*) AS n, COUNT(DISTINCT user_id) AS users,
             COUNT(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM c WHERE c.customer_id = e.customer_id AND c.product_id = e.product_id
                                                AND e.d BETWEEN contract_start_date AND contract_end_date)) AS bare
      FROM e GROUP BY 1, 2, 3),
s AS (SELECT g.*, (SELECT SUM(licensed_seats) FROM c WHERE c.customer_id = g.customer_id AND c.product_id = g.product_id
                   AND m BETWEEN date_trunc('month', contract_start_date) AND contract_end_date) AS seats FROM g)
SELECT customer_id, product_id, CAST(strftime(m, '%Y%m%d') AS INTEGER), n, bare, users, seats, GREATEST(COALESCE(users - seats, 0), 0)
FROM s WHERE bare > 0 OR users > seats
"""
