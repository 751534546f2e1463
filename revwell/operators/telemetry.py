"""Product telemetry: the monthly usage fact and event-level activity reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from revwell.functions.dates import date_key, month_start
from revwell.functions.decimals import exact_ratio
from revwell.functions.text import fold

USAGE_COLUMNS = (
    "customer_id",
    "product_id",
    "date_id",
    "active_users",
    "login_count",
    "feature_adoption_rate",
    "utilization_score",
)


def capped_percent(num: Column, den: Column) -> Column:
    """100 x num / den, capped at 100, two places half away from zero; null on a zero denominator."""
    ratio = exact_ratio(num * F.lit(100), den, 2, 0, 0, precision=38)
    # least() skips nulls, so keep a missing ratio null explicitly.
    capped = F.least(ratio, F.lit(100).cast(DecimalType(38, 2)))
    return F.when(ratio.isNotNull(), capped).cast(DecimalType(5, 2))


def monthly_usage_groups(events: DataFrame) -> DataFrame:
    """Per customer, product and event month: distinct users, logins and distinct features.

    Logins are counted as distinct login event ids, so repeated deliveries
    count once without a de-duplication shuffle.  Spark splits each distinct
    count by (group, value) first, so a hot customer's month is spread over
    many tasks before the per-group totals are combined.
    """
    login = fold(F.col("event_type")) == "login"
    return events.groupBy(
        "customer_id", "product_id", date_key(month_start(F.col("event_ts"))).alias("date_id")
    ).agg(
        F.count_distinct("user_id").alias("active_users"),
        F.count_distinct(F.when(login, F.col("event_id"))).alias("login_count"),
        F.count_distinct("feature").alias("_features"),
    )


def seats_by_month(contracts: DataFrame) -> DataFrame:
    """Licensed seats per customer, product and month covered by a contract (start month to end month)."""
    months = F.sequence(
        F.trunc("contract_start_date", "MM"), F.trunc("contract_end_date", "MM"), F.expr("INTERVAL 1 MONTH")
    )
    covered = contracts.where(F.col("contract_end_date") >= F.col("contract_start_date")).select(
        "customer_id", "product_id", "licensed_seats", F.explode(months).alias("_month")
    )
    return covered.groupBy("customer_id", "product_id", date_key(F.col("_month")).alias("date_id")).agg(
        F.sum("licensed_seats").alias("_seats")
    )


def finish_usage(groups: DataFrame, contracts: DataFrame, products: DataFrame) -> DataFrame:
    """Add adoption and utilization to monthly usage groups."""
    g = groups.join(seats_by_month(contracts), ["customer_id", "product_id", "date_id"], "left").join(
        products.select("product_id", F.col("feature_count").alias("_feature_count")), "product_id", "left"
    )
    return g.select(
        "customer_id",
        "product_id",
        "date_id",
        F.col("active_users").cast("int"),
        F.col("login_count").cast("int"),
        capped_percent(F.col("_features"), F.col("_feature_count")).alias("feature_adoption_rate"),
        capped_percent(F.col("active_users"), F.col("_seats")).alias("utilization_score"),
    )


def with_utilization(usage: DataFrame, contracts: DataFrame) -> DataFrame:
    """Usage facts with their utilization worked out again from the seats that ``contracts`` license."""
    seats = seats_by_month(contracts)
    score = capped_percent(F.col("active_users"), F.col("_seats")).alias("utilization_score")
    others = [c for c in USAGE_COLUMNS if c != "utilization_score"]
    return usage.drop("utilization_score").join(seats, ["customer_id", "product_id", "date_id"], "left").select(*others, score)


def usage_rollup(events: DataFrame, contracts: DataFrame, products: DataFrame) -> DataFrame:
    """Roll raw telemetry up to monthly usage per customer and product.

    Utilization is active users over the seats licensed by the customer's
    contracts for the product that cover the month; adoption is distinct
    features used over the product's feature count.  Both cap at 100.
    """
    return finish_usage(monthly_usage_groups(events), contracts, products)


def daily_active_users(events: DataFrame) -> DataFrame:
    """Per product and day: distinct users, distinct customers and events."""
    return (
        events.groupBy("product_id", F.to_date("event_ts").alias("activity_date"))
        .agg(
            F.count_distinct("user_id").alias("active_users"),
            F.count_distinct("customer_id").alias("active_customers"),
            F.count_distinct("event_id").alias("events"),
        )
        .select(
            "product_id",
            "activity_date",
            F.col("active_users").cast("long"),
            F.col("active_customers").cast("long"),
            F.col("events").cast("long"),
        )
    )


def feature_adoption(events: DataFrame) -> DataFrame:
    """Per product, feature (exact name) and month: customers, users and uses."""
    return (
        events.where(F.col("feature").isNotNull())
        .groupBy(
            "product_id",
            "feature",
            F.year("event_ts").alias("year_number"),
            F.month("event_ts").alias("month_number"),
        )
        .agg(
            F.count_distinct("customer_id").cast("long").alias("customers_using"),
            F.count_distinct("user_id").cast("long").alias("users"),
            F.count_distinct("event_id").cast("long").alias("uses"),
        )
    )


def approx_active_users(events: DataFrame, lg_registers: int = 14) -> DataFrame:
    """Approximate distinct users per customer, product and month, in one pass.

    Each group keeps one HyperLogLog sketch of ``2 ** lg_registers`` registers,
    merged map-side, so a hot customer costs no more than a small one; sketches
    of few users are exact in practice.  Repeated deliveries cannot change a
    distinct count, so no de-duplication is needed.
    """
    month = date_key(month_start(F.col("event_ts"))).alias("date_id")
    users = F.hll_sketch_estimate(F.hll_sketch_agg("user_id", lg_registers))
    return events.groupBy("customer_id", "product_id", month).agg(users.cast("long").alias("approx_users"))


def month_close(event_ts: Column, close_day: int = 3) -> Column:
    """When an event's month closes: 00:00 on day ``close_day`` of the next month."""
    nxt = F.add_months(month_start(event_ts), 1)
    return F.date_add(nxt, close_day - 1).cast("timestamp_ntz")


def usage_late_arrivals(events: DataFrame, close_day: int = 3) -> DataFrame:
    """Per event month: events, events arriving after the month closed, their share and the longest delay."""
    e = events.withColumn("_late", F.col("ingested_at") >= month_close(F.col("event_ts"), close_day))
    delay_days = F.floor(F.timestamp_diff("SECOND", F.col("event_ts"), F.col("ingested_at")) / 86400)
    g = e.groupBy(F.year("event_ts").alias("year_number"), F.month("event_ts").alias("month_number")).agg(
        F.count_distinct("event_id").alias("events"),
        F.count_distinct(F.when(F.col("_late"), F.col("event_id"))).alias("late_events"),
        F.max(F.when(F.col("_late"), delay_days)).alias("max_delay_days"),
    )
    return g.select(
        "year_number",
        "month_number",
        F.col("events").cast("long"),
        F.col("late_events").cast("long"),
        exact_ratio(F.col("late_events"), F.col("events"), 4, 0, 0).alias("late_share"),
        F.col("max_delay_days").cast("int"),
    )


def _usage_rollup_sql() -> str:
    from revwell.operators.contracts import UPSERT_CONTRACTS_SQL

    def capped(num: str, den: str) -> str:
        q = f"(({num}) * 20000 + ({den})) // (2 * ({den}))"
        return f"CAST(CASE WHEN ({den}) > 0 THEN LEAST(CAST({q} AS DECIMAL(38,0)) * 0.01, 100) END AS DECIMAL(5,2))"

    return rf"""
WITH c AS ({UPSERT_CONTRACTS_SQL}),
ev AS (SELECT DISTINCT * FROM usage_events),
g AS (
  SELECT customer_id, product_id, CAST(date_trunc('month', event_ts) AS DATE) AS m,
         COUNT(DISTINCT user_id) AS au,
         COUNT(*) FILTER (WHERE lower(regexp_replace(event_type, '^\s+|\s+$', '', 'g')) = 'login') AS lc,
         COUNT(DISTINCT feature) AS nf
  FROM ev GROUP BY 1, 2, 3),
seats AS (
  SELECT g.customer_id, g.product_id, g.m, SUM(c.licensed_seats) AS seats
  FROM g JOIN c ON c.customer_id = g.customer_id AND c.product_id = g.product_id
   AND g.m BETWEEN CAST(date_trunc('month', c.contract_start_date) AS DATE) AND CAST(date_trunc('month', c.contract_end_date) AS DATE)
  GROUP BY 1, 2, 3)
SELECT g.customer_id, g.product_id, CAST(strftime(g.m, '%Y%m%d') AS INTEGER) AS date_id,
       CAST(g.au AS INTEGER) AS active_users, CAST(g.lc AS INTEGER) AS login_count,
       {capped('g.nf', 'p.feature_count')} AS feature_adoption_rate,
       {capped('g.au', 's.seats')} AS utilization_score
FROM g LEFT JOIN seats s ON s.customer_id = g.customer_id AND s.product_id = g.product_id AND s.m = g.m
LEFT JOIN products p ON p.product_id = g.product_id
"""


# Reference SQL (DuckDB, raw tables as views) for the telemetry jobs.
USAGE_ROLLUP_SQL = _usage_rollup_sql()

DAILY_ACTIVE_USERS_SQL = """
SELECT product_id, CAST(event_ts AS DATE) AS activity_date, COUNT(DISTINCT user_id) AS active_users,
       COUNT(DISTINCT customer_id) AS active_customers, COUNT(DISTINCT event_id) AS events
FROM usage_events GROUP BY 1, 2
"""

FEATURE_ADOPTION_SQL = """
SELECT product_id, feature, CAST(year(event_ts) AS INTEGER) AS year_number, CAST(month(event_ts) AS INTEGER) AS month_number,
       COUNT(DISTINCT customer_id) AS customers_using, COUNT(DISTINCT user_id) AS users, COUNT(DISTINCT event_id) AS uses
FROM usage_events WHERE feature IS NOT NULL GROUP BY 1, 2, 3, 4
"""

USAGE_LATE_ARRIVALS_SQL = """
WITH e AS (
  SELECT DISTINCT event_id, event_ts, ingested_at,
         ingested_at >= CAST(CAST(date_trunc('month', event_ts) AS DATE) + INTERVAL 1 MONTH + INTERVAL 2 DAY AS TIMESTAMP) AS late
  FROM usage_events)
SELECT CAST(year(event_ts) AS INTEGER) AS year_number, CAST(month(event_ts) AS INTEGER) AS month_number,
       COUNT(*) AS events, COUNT(*) FILTER (WHERE late) AS late_events,
       CAST(CAST((COUNT(*) FILTER (WHERE late)) * 20000 + COUNT(*) AS HUGEINT) // (2 * COUNT(*)) * 0.0001 AS DECIMAL(10,4)) AS late_share,
       CAST(MAX(CASE WHEN late THEN floor((epoch(ingested_at) - epoch(event_ts)) / 86400) END) AS INTEGER) AS max_delay_days
FROM e GROUP BY 1, 2
"""
