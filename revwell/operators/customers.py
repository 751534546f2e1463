"""Customer-level analyses: lifecycle status, profile, event timeline and the
correlation of usage and support with health and churn."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from revwell.functions.dates import AS_OF, date_key, key_to_date, lit_date
from revwell.functions.decimals import MONEY_SUM, exact_ratio
from revwell.operators.billing import collected


def _live_on(as_of: dt.date) -> F.Column:
    a = lit_date(as_of)
    return (
        (F.col("contract_start_date") <= a)
        & (F.col("contract_end_date") >= a)
        & ~F.coalesce(F.col("cancelled_flag"), F.lit(False))
    )


def latest_health(health: DataFrame) -> DataFrame:
    """Per customer, the health score of the latest month that has one."""
    month = F.col("year_number") * 100 + F.col("month_number")
    return health.groupBy("customer_id").agg(F.max_by("customer_health_score", month).alias("health_score"))


def customer_status(
    customers: DataFrame, contracts: DataFrame, flags: DataFrame, health: DataFrame, as_of: dt.date = AS_OF
) -> DataFrame:
    """Lifecycle status as of a date, first match wins, and the latest health score.

    Inactive: no contract started.  Churned: none live.  At Risk: two or more
    risk flags on a revenue row of the as-of month.  Otherwise Active.
    """
    a = lit_date(as_of)
    c = contracts.groupBy("customer_id").agg(
        F.count_if(F.col("contract_start_date") <= a).alias("_started"),
        F.count_if(_live_on(as_of)).alias("_live"),
    )
    month_key = date_key(F.trunc(a, "MM"))
    risky = (
        flags.where((F.col("date_id") == month_key) & (F.col("risk_flag_count") >= 2))
        .select("customer_id")
        .distinct()
        .withColumn("_at_risk", F.lit(True))
    )
    s = customers.select("customer_id").join(c, "customer_id", "left").join(risky, "customer_id", "left")
    status = (
        F.when(F.coalesce(F.col("_started"), F.lit(0)) == 0, "Inactive")
        .when(F.coalesce(F.col("_live"), F.lit(0)) == 0, "Churned")
        .when(F.coalesce(F.col("_at_risk"), F.lit(False)), "At Risk")
        .otherwise("Active")
    )
    return s.join(latest_health(health), "customer_id", "left").select(
        "customer_id", status.alias("status"), F.col("health_score").cast(DecimalType(5, 2))
    )


def customer_profile(
    customers: DataFrame,
    revenue: DataFrame,
    contracts: DataFrame,
    payments: DataFrame,
    usage: DataFrame,
    tickets: DataFrame,
    as_of: dt.date = AS_OF,
) -> DataFrame:
    """One row per customer: lifetime value, contracts, payment speed, usage and support load.

    Each fact is aggregated to one row per customer before the joins.
    """
    ltv = (
        revenue.where(F.col("date_id") <= date_key(lit_date(as_of)))
        .groupBy("customer_id")
        .agg(F.sum("recognized_revenue").alias("_ltv"))
    )
    con = contracts.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("_contracts"), F.count_if(_live_on(as_of)).alias("_live")
    )
    pay = (
        collected(payments)
        .where(F.col("days_to_pay").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.sum(F.col("payment_amount") * F.col("days_to_pay")).alias("_weighted"),
            F.sum("payment_amount").alias("_paid"),
        )
    )
    use = usage.groupBy("customer_id").agg(
        F.sum("utilization_score").alias("_util_sum"), F.count("utilization_score").alias("_util_n")
    )
    tix = tickets.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("_tickets"),
        F.count_if(F.col("ticket_status").isin("Open", "In Progress")).alias("_open"),
    )
    p = (
        customers.select("customer_id")
        .join(ltv, "customer_id", "left")
        .join(con, "customer_id", "left")
        .join(pay, "customer_id", "left")
        .join(use, "customer_id", "left")
        .join(tix, "customer_id", "left")
    )
    zero = F.lit(0)
    return p.select(
        "customer_id",
        F.coalesce(F.col("_ltv"), zero).cast(MONEY_SUM).alias("lifetime_value"),
        F.coalesce(F.col("_contracts"), zero).cast("long").alias("contract_count"),
        F.coalesce(F.col("_live"), zero).cast("long").alias("live_contracts"),
        exact_ratio(F.col("_weighted"), F.col("_paid"), 2, 4, 2, precision=9).alias("weighted_days_to_pay"),
        exact_ratio(F.col("_util_sum"), F.col("_util_n"), 2, 2, 0, precision=9).alias("avg_utilization"),
        F.coalesce(F.col("_tickets"), zero).cast("long").alias("ticket_count"),
        F.coalesce(F.col("_open"), zero).cast("long").alias("open_tickets"),
    )


# Order of event kinds within a day in the customer timeline.
TIMELINE_KINDS = ("revenue", "invoice", "payment", "usage", "ticket", "renewal")


def customer_timeline(
    revenue: DataFrame,
    invoices: DataFrame,
    payments: DataFrame,
    usage: DataFrame,
    tickets: DataFrame,
    renewals: DataFrame,
) -> DataFrame:
    """Every customer's revenue, invoice, payment, usage, ticket and renewal events in date order."""

    def part(df: DataFrame, kind: str, date: F.Column, source: str, amount: F.Column | None) -> DataFrame:
        return df.select(
            "customer_id",
            date.alias("event_date"),
            F.lit(kind).alias("event_type"),
            F.col(source).cast("long").alias("source_id"),
            (amount if amount is not None else F.lit(None)).cast(MONEY_SUM).alias("amount"),
            F.lit(TIMELINE_KINDS.index(kind)).alias("_kind_order"),
        )

    events = (
        part(revenue, "revenue", key_to_date(F.col("date_id")), "contract_id", F.col("recognized_revenue"))
        .unionByName(part(invoices, "invoice", F.col("invoice_date"), "invoice_id", F.col("invoice_amount")))
        .unionByName(part(collected(payments), "payment", F.col("payment_date"), "payment_id", F.col("payment_amount")))
        .unionByName(part(usage, "usage", key_to_date(F.col("date_id")), "product_id", None))
        .unionByName(part(tickets, "ticket", F.col("ticket_created_date"), "ticket_id", None))
        .unionByName(part(renewals, "renewal", F.col("renewal_date"), "previous_contract_id", F.col("renewal_amount")))
    )
    # Number events in two steps so no task holds a whole customer: rank within
    # (customer, day), then add the customer's events on earlier days, from a
    # table of one count per customer-day.
    within_day = Window.partitionBy("customer_id", "event_date").orderBy("_kind_order", "source_id")
    per_day = events.groupBy("customer_id", "event_date").agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy("customer_id").orderBy("event_date").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_day.select(
        "customer_id", "event_date", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset")
    )
    return (
        events.withColumn("_rank", F.row_number().over(within_day))
        .join(offsets, ["customer_id", "event_date"])
        .select(
            "customer_id",
            (F.col("_offset") + F.col("_rank")).cast("long").alias("event_seq"),
            "event_date",
            "event_type",
            "source_id",
            "amount",
        )
    )


def _pearson(x: str, y: str, prefix: str) -> list[F.Column]:
    """Pearson correlation over rows where both are non-null; null when n < 2 or a variance is 0."""
    both = F.col(x).isNotNull() & F.col(y).isNotNull()
    xs = F.when(both, F.col(x))
    ys = F.when(both, F.col(y))
    n = F.count(xs)
    cov = F.covar_samp(xs, ys)
    sx = F.stddev_samp(xs)
    sy = F.stddev_samp(ys)
    corr = F.when((n >= 2) & (sx > 0) & (sy > 0), cov / (sx * sy))
    return [n.cast("long").alias(f"{prefix}_n"), corr.cast("double").alias(f"{prefix}_correlation")]


def signal_correlation(
    customers: DataFrame,
    usage: DataFrame,
    health: DataFrame,
    tickets: DataFrame,
    renewals: DataFrame,
    as_of: dt.date = AS_OF,
) -> DataFrame:
    """Across customers: Pearson correlation of usage with health, and of ticket volume with churn."""
    use = usage.groupBy("customer_id").agg(F.avg(F.col("utilization_score").cast("double")).alias("usage"))
    monthly = health.select("customer_id", "year_number", "month_number", "customer_health_score").distinct()
    hl = monthly.groupBy("customer_id").agg(F.avg(F.col("customer_health_score").cast("double")).alias("health"))
    tix = tickets.groupBy("customer_id").agg(F.count(F.lit(1)).alias("_tickets"))
    churn = (
        renewals.where((F.col("renewal_status") == "Churned") & (F.col("renewal_date") <= lit_date(as_of)))
        .select("customer_id")
        .distinct()
        .withColumn("_churned", F.lit(1))
    )
    per = (
        customers.select("customer_id")
        .join(use, "customer_id", "left")
        .join(hl, "customer_id", "left")
        .join(tix, "customer_id", "left")
        .join(churn, "customer_id", "left")
        .select(
            "customer_id",
            "usage",
            "health",
            F.coalesce(F.col("_tickets"), F.lit(0)).cast("double").alias("tickets"),
            F.coalesce(F.col("_churned"), F.lit(0)).cast("double").alias("churned"),
        )
    )
    a = per.agg(*_pearson("usage", "health", "uh"), *_pearson("tickets", "churned", "tc"))
    pairs = F.array(
        F.struct(F.lit("usage_vs_health").alias("pair"), F.col("uh_n").alias("n"), F.col("uh_correlation").alias("correlation")),
        F.struct(F.lit("tickets_vs_churn").alias("pair"), F.col("tc_n").alias("n"), F.col("tc_correlation").alias("correlation")),
    )
    return a.select(F.explode(pairs).alias("_p")).select("_p.*")


def _customers_sql() -> dict[str, str]:
    from revwell.functions.decimals import sql_exact_ratio as ratio
    from revwell.operators.billing import LOAD_INVOICES_SQL, PAYMENT_FACTS_SQL
    from revwell.operators.contracts import DERIVE_RENEWALS_SQL, UPSERT_CONTRACTS_SQL
    from revwell.operators.dimensions import LOAD_CUSTOMERS_SQL
    from revwell.operators.revenue import REVENUE_MOVEMENTS_SQL
    from revwell.operators.signals import signals_base_sql
    from revwell.operators.support import TICKET_FACTS_SQL
    from revwell.operators.telemetry import USAGE_ROLLUP_SQL

    base = signals_base_sql()
    live = "contract_start_date <= DATE '2025-12-31' AND contract_end_date >= DATE '2025-12-31' AND NOT cancelled_flag"
    return {
        "customer_status": base
        + f""",
cu AS ({LOAD_CUSTOMERS_SQL}), con AS ({UPSERT_CONTRACTS_SQL}),
cs AS (SELECT customer_id, COUNT(*) FILTER (WHERE contract_start_date <= DATE '2025-12-31') AS started,
              COUNT(*) FILTER (WHERE {live}) AS live FROM con GROUP BY 1),
risky AS (SELECT DISTINCT customer_id FROM f
          WHERE date_id = 20251201 AND low_usage_flag + payment_risk_flag + support_risk_flag + upcoming_renewal_flag >= 2),
hl AS (SELECT customer_id, arg_max(CAST(CAST((2 * hn + hd) // (2 * hd) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(5,2)), date_id // 100) AS score
       FROM h GROUP BY 1)
SELECT cu.customer_id,
       CASE WHEN COALESCE(cs.started, 0) = 0 THEN 'Inactive' WHEN COALESCE(cs.live, 0) = 0 THEN 'Churned'
            WHEN risky.customer_id IS NOT NULL THEN 'At Risk' ELSE 'Active' END,
       hl.score
FROM cu LEFT JOIN cs USING (customer_id) LEFT JOIN risky USING (customer_id) LEFT JOIN hl USING (customer_id)""",
        "customer_profile": base
        + f""",
cu AS ({LOAD_CUSTOMERS_SQL}), con AS ({UPSERT_CONTRACTS_SQL}), pay AS ({PAYMENT_FACTS_SQL}),
use AS ({USAGE_ROLLUP_SQL}), tix AS ({TICKET_FACTS_SQL}),
cp_ltv AS (SELECT customer_id, SUM(recognized_revenue) AS ltv FROM rev WHERE date_id <= 20251231 GROUP BY 1),
cp_con AS (SELECT customer_id, COUNT(*) AS n, COUNT(*) FILTER (WHERE {live}) AS live FROM con GROUP BY 1),
cp_pay AS (SELECT customer_id, SUM(payment_amount * days_to_pay) AS w, SUM(payment_amount) AS a FROM pay
      WHERE payment_status IN ('Paid', 'Partial') AND days_to_pay IS NOT NULL GROUP BY 1),
cp_use AS (SELECT customer_id, SUM(utilization_score) AS s, COUNT(utilization_score) AS k FROM use GROUP BY 1),
cp_tix AS (SELECT customer_id, COUNT(*) AS n, COUNT(*) FILTER (WHERE ticket_status IN ('Open', 'In Progress')) AS o FROM tix GROUP BY 1)
SELECT cu.customer_id, CAST(COALESCE(cp_ltv.ltv, 0) AS DECIMAL(38,2)), CAST(COALESCE(cp_con.n, 0) AS BIGINT), CAST(COALESCE(cp_con.live, 0) AS BIGINT),
       {ratio('cp_pay.w', 'cp_pay.a', 2, 4, 2, 9)}, {ratio('cp_use.s', 'cp_use.k', 2, 2, 0, 9)},
       CAST(COALESCE(cp_tix.n, 0) AS BIGINT), CAST(COALESCE(cp_tix.o, 0) AS BIGINT)
FROM cu LEFT JOIN cp_ltv USING (customer_id) LEFT JOIN cp_con USING (customer_id) LEFT JOIN cp_pay USING (customer_id)
LEFT JOIN cp_use USING (customer_id) LEFT JOIN cp_tix USING (customer_id)""",
        "customer_timeline": f"""
WITH rev AS ({REVENUE_MOVEMENTS_SQL}),
inv AS ({LOAD_INVOICES_SQL}), pay AS ({PAYMENT_FACTS_SQL}), use AS ({USAGE_ROLLUP_SQL}), tix AS ({TICKET_FACTS_SQL}),
ren AS ({DERIVE_RENEWALS_SQL}),
e AS (
  SELECT customer_id, CAST(strptime(CAST(date_id AS VARCHAR), '%Y%m%d') AS DATE) AS d, 'revenue' AS t, 0 AS o,
         contract_id AS s, CAST(recognized_revenue AS DECIMAL(38,2)) AS a FROM rev
  UNION ALL SELECT customer_id, invoice_date, 'invoice', 1, invoice_id, CAST(invoice_amount AS DECIMAL(38,2)) FROM inv
  UNION ALL SELECT customer_id, payment_date, 'payment', 2, payment_id, CAST(payment_amount AS DECIMAL(38,2)) FROM pay
    WHERE payment_status IN ('Paid', 'Partial')
  UNION ALL SELECT customer_id, CAST(strptime(CAST(date_id AS VARCHAR), '%Y%m%d') AS DATE), 'usage', 3, product_id, NULL FROM use
  UNION ALL SELECT customer_id, ticket_created_date, 'ticket', 4, ticket_id, NULL FROM tix
  UNION ALL SELECT customer_id, renewal_date, 'renewal', 5, previous_contract_id, CAST(renewal_amount AS DECIMAL(38,2)) FROM ren)
SELECT customer_id, CAST(ROW_NUMBER() OVER (PARTITION BY customer_id ORDER BY d, o, s) AS BIGINT), d, t, CAST(s AS BIGINT), a FROM e""",
    }


# Reference SQL (DuckDB, raw tables as views) of the customer-level reports.
CUSTOMERS_SQL = _customers_sql()
