"""The eight headline KPIs, one row per month.

Each is a calendar join and a single aggregation: partial sums are computed
map-side, so only one small row per month and task crosses the shuffle.
Ratios are exact and rounded once; a zero denominator gives null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from revwell.functions.decimals import MONEY_SUM, exact_ratio, sum_money

MONTH = ["year_number", "month_number"]


def with_calendar_month(df: DataFrame, calendar: DataFrame) -> DataFrame:
    """Inner-join rows to the calendar on ``date_id`` for their year and month (rows outside it drop)."""
    cal = calendar.select("date_id", "year_number", "month_number")
    # The calendar has a bounded number of days, so broadcasting it is safe at any data size.
    return df.join(F.broadcast(cal), "date_id")


def _by_date_month(df: DataFrame, date_col: str) -> DataFrame:
    return df.withColumn("year_number", F.year(date_col)).withColumn("month_number", F.month(date_col))


def revenue_sums(revenue: DataFrame, calendar: DataFrame) -> DataFrame:
    """Monthly sums of the five revenue-fact measures."""
    return (
        with_calendar_month(revenue, calendar)
        .groupBy(*MONTH)
        .agg(
            sum_money(F.col("recognized_revenue")).alias("recognized_revenue"),
            sum_money(F.col("expansion_revenue")).alias("expansion_revenue"),
            sum_money(F.col("contraction_revenue")).alias("contraction_revenue"),
            sum_money(F.col("churned_revenue")).alias("churned_revenue"),
            sum_money(F.col("leakage_amount")).alias("leakage_amount"),
        )
    )


def kpi_revenue_leakage(revenue: DataFrame, calendar: DataFrame) -> DataFrame:
    """Monthly recognized, expansion, contraction, churned and leaked revenue with their totals."""
    s = revenue_sums(revenue, calendar)
    return s.select(
        *MONTH,
        "recognized_revenue",
        "expansion_revenue",
        "contraction_revenue",
        "churned_revenue",
        "leakage_amount",
        (F.col("contraction_revenue") + F.col("churned_revenue") + F.col("leakage_amount"))
        .cast(MONEY_SUM)
        .alias("total_leakage"),
        (F.col("recognized_revenue") + F.col("expansion_revenue")).cast(MONEY_SUM).alias("total_revenue"),
    )


def nrr_ratio(base: F.Column, expansion: F.Column, contraction: F.Column, churned: F.Column) -> F.Column:
    return exact_ratio(base + expansion - contraction - churned, base, 4)


def kpi_nrr(revenue: DataFrame, calendar: DataFrame) -> DataFrame:
    """Monthly net revenue retention against the same month's recognized revenue."""
    s = revenue_sums(revenue, calendar)
    return s.select(
        *MONTH,
        F.col("recognized_revenue").alias("base_revenue"),
        "expansion_revenue",
        "contraction_revenue",
        "churned_revenue",
        nrr_ratio(
            F.col("recognized_revenue"),
            F.col("expansion_revenue"),
            F.col("contraction_revenue"),
            F.col("churned_revenue"),
        ).alias("nrr"),
    )


def kpi_churn_rate(revenue: DataFrame, calendar: DataFrame) -> DataFrame:
    """Monthly revenue churn rate: churned over recognized revenue (money, not customers)."""
    s = revenue_sums(revenue, calendar)
    return s.select(
        *MONTH,
        F.col("recognized_revenue").alias("base_revenue"),
        "churned_revenue",
        exact_ratio(F.col("churned_revenue"), F.col("recognized_revenue"), 4).alias("churn_rate"),
    )


def kpi_gross_renewal_rate(renewals: DataFrame, cap_at_previous: bool = False) -> DataFrame:
    """By renewal month: renewed value over renewable value.

    Upsells count in full by default, so the rate can exceed 1; with
    ``cap_at_previous`` each renewal counts at most its previous value, the
    textbook gross rate that excludes expansion.
    """
    renewed = F.coalesce(F.col("renewed_contract_value"), F.lit(0))
    if cap_at_previous:
        renewed = F.least(renewed, F.col("previous_contract_value"))
    g = (
        _by_date_month(renewals, "renewal_date")
        .groupBy(*MONTH)
        .agg(
            sum_money(F.col("previous_contract_value")).alias("renewable_revenue"),
            sum_money(renewed).alias("renewed_revenue"),
        )
    )
    return g.select(
        *MONTH,
        "renewable_revenue",
        "renewed_revenue",
        exact_ratio(F.col("renewed_revenue"), F.col("renewable_revenue"), 4).alias("gross_renewal_rate"),
    )


def kpi_at_risk_revenue(flags: DataFrame, calendar: DataFrame, min_flags: int = 2) -> DataFrame:
    """Monthly recognized revenue on rows with ``min_flags`` or more risk flags, and its share."""
    rev = F.col("recognized_revenue")
    g = (
        with_calendar_month(flags, calendar)
        .groupBy(*MONTH)
        .agg(
            sum_money(rev).alias("total_revenue"),
            sum_money(F.when(F.col("risk_flag_count") >= min_flags, rev).otherwise(F.lit(0))).alias("at_risk_revenue"),
        )
    )
    return g.select(
        *MONTH,
        "total_revenue",
        "at_risk_revenue",
        exact_ratio(F.col("at_risk_revenue"), F.col("total_revenue"), 4).alias("at_risk_revenue_pct"),
    )


def kpi_discount_rate(contracts: DataFrame) -> DataFrame:
    """By start month: simple and value-weighted mean discount and total contract value."""
    g = (
        _by_date_month(contracts, "contract_start_date")
        .groupBy(*MONTH)
        .agg(
            F.sum("discount_percent").alias("_d_sum"),
            F.count("discount_percent").alias("_d_n"),
            F.sum(F.col("contract_value") * F.col("discount_percent")).alias("_vd_sum"),
            sum_money(F.col("contract_value")).alias("total_contract_value"),
        )
    )
    return g.select(
        *MONTH,
        exact_ratio(F.col("_d_sum"), F.col("_d_n"), 2, 2, 0, precision=7).alias("avg_discount_percent"),
        exact_ratio(F.col("_vd_sum"), F.col("total_contract_value"), 2, 4, 2, precision=7).alias(
            "weighted_discount_percent"
        ),
        "total_contract_value",
    )


def kpi_dso(payments: DataFrame) -> DataFrame:
    """By payment month: collected on fully Paid receipts and their amount-weighted days to pay."""
    paid = payments.where((F.col("payment_status") == "Paid") & F.col("payment_date").isNotNull())
    g = (
        _by_date_month(paid, "payment_date")
        .groupBy(*MONTH)
        .agg(
            sum_money(F.col("payment_amount")).alias("total_collected"),
            F.sum(F.col("payment_amount") * F.col("days_to_pay")).alias("_weighted"),
        )
    )
    return g.select(
        *MONTH,
        "total_collected",
        exact_ratio(F.col("_weighted"), F.col("total_collected"), 2, 2, 2, precision=7).alias("dso_days"),
    )


def kpi_customer_health(scores: DataFrame, calendar: DataFrame) -> DataFrame:
    """Per revenue row: the customer's health score with the row's year and month.

    A customer with two revenue rows in a month gets two identical rows.
    """
    return with_calendar_month(scores, calendar).select(
        *MONTH, "customer_id", F.col("customer_health_score").cast(DecimalType(5, 2))
    )


def _kpi_sql() -> dict[str, str]:
    from revwell.functions.decimals import sql_exact_ratio as ratio
    from revwell.operators.billing import PAYMENT_FACTS_SQL
    from revwell.operators.contracts import DERIVE_RENEWALS_SQL, UPSERT_CONTRACTS_SQL
    from revwell.operators.revenue import REVENUE_MOVEMENTS_SQL

    sums = f"""
WITH r AS ({REVENUE_MOVEMENTS_SQL}),
s AS (
  SELECT CAST(date_id // 10000 AS INTEGER) AS year_number, CAST(date_id // 100 % 100 AS INTEGER) AS month_number,
         CAST(SUM(recognized_revenue) AS DECIMAL(38,2)) AS rec, CAST(SUM(expansion_revenue) AS DECIMAL(38,2)) AS exp,
         CAST(SUM(contraction_revenue) AS DECIMAL(38,2)) AS con, CAST(SUM(churned_revenue) AS DECIMAL(38,2)) AS chu,
         CAST(SUM(leakage_amount) AS DECIMAL(38,2)) AS leak
  FROM r WHERE date_id BETWEEN 20210101 AND 20251231 GROUP BY 1, 2)"""
    return {
        "kpi_revenue_leakage": sums
        + """
SELECT year_number, month_number, rec, exp, con, chu, leak,
       CAST(con + chu + leak AS DECIMAL(38,2)), CAST(rec + exp AS DECIMAL(38,2)) FROM s""",
        "kpi_nrr": sums
        + f"""
SELECT year_number, month_number, rec, exp, con, chu, {ratio('rec + exp - con - chu', 'rec', 4)} FROM s""",
        "kpi_churn_rate": sums
        + f"""
SELECT year_number, month_number, rec, chu, {ratio('chu', 'rec', 4)} FROM s""",
        "kpi_gross_renewal_rate": f"""
WITH r AS ({DERIVE_RENEWALS_SQL}),
s AS (SELECT CAST(year(renewal_date) AS INTEGER) AS y, CAST(month(renewal_date) AS INTEGER) AS m,
             CAST(SUM(previous_contract_value) AS DECIMAL(38,2)) AS renewable,
             CAST(SUM(COALESCE(renewed_contract_value, 0)) AS DECIMAL(38,2)) AS renewed
      FROM r GROUP BY 1, 2)
SELECT y, m, renewable, renewed, {ratio('renewed', 'renewable', 4)} FROM s""",
        "kpi_discount_rate": f"""
WITH c AS ({UPSERT_CONTRACTS_SQL}),
s AS (SELECT CAST(year(contract_start_date) AS INTEGER) AS y, CAST(month(contract_start_date) AS INTEGER) AS m,
             SUM(discount_percent) AS d_sum, COUNT(discount_percent) AS d_n,
             SUM(contract_value * discount_percent) AS vd, CAST(SUM(contract_value) AS DECIMAL(38,2)) AS v
      FROM c GROUP BY 1, 2)
SELECT y, m, {ratio('d_sum', 'd_n', 2, 2, 0, 7)}, {ratio('vd', 'v', 2, 4, 2, 7)}, v FROM s""",
        "kpi_dso": f"""
WITH p AS ({PAYMENT_FACTS_SQL}),
s AS (SELECT CAST(year(payment_date) AS INTEGER) AS y, CAST(month(payment_date) AS INTEGER) AS m,
             CAST(SUM(payment_amount) AS DECIMAL(38,2)) AS total, SUM(payment_amount * days_to_pay) AS w
      FROM p WHERE payment_status = 'Paid' AND payment_date IS NOT NULL GROUP BY 1, 2)
SELECT y, m, total, {ratio('w', 'total', 2, 2, 2, 7)} FROM s""",
    }


# Reference SQL (DuckDB, raw tables as views) of the revenue, renewal, discount and DSO KPIs.
KPI_SQL = _kpi_sql()
