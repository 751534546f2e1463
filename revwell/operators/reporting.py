"""Revenue reporting built on the revenue fact: mart, scorecard, to-date figures,
bridge, drill-down, leakage drivers, cohorts, trajectories and KPI slices."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revwell.functions.dates import AS_OF, date_key, key_to_date, lit_date, month_index, month_key_index
from revwell.functions.decimals import MONEY_SUM, dec, exact_ratio, sum_money, sum_money_or_zero
from revwell.functions.frames import with_totals
from revwell.operators.kpis import MONTH, nrr_ratio, revenue_sums

REVENUE_MEASURES = (
    "recognized_revenue",
    "expansion_revenue",
    "contraction_revenue",
    "churned_revenue",
    "leakage_amount",
)


def revenue_mart(
    revenue: DataFrame,
    customers: DataFrame,
    regions: DataFrame,
    products: DataFrame,
    managers: DataFrame,
    calendar: DataFrame,
) -> DataFrame:
    """Revenue rows with customer, region, product, manager and calendar attributes.

    Every join is to a table unique on its key and is a left join, so no revenue
    row is dropped or repeated.  Region comes from the customer; the manager is
    the row's own account manager.
    """
    cust = customers.select("customer_id", "customer_name", "customer_segment", F.col("region_id").alias("_region_id"))
    reg = regions.select(F.col("region_id").alias("_region_id"), "region_name", "country")
    prod = products.select("product_id", "product_name", "product_category")
    mgr = managers.select("account_manager_id", "manager_name")
    cal = calendar.select("date_id", "year_number", "quarter_number", "month_number")
    return (
        revenue.join(cust, "customer_id", "left")
        .join(reg, "_region_id", "left")
        .join(prod, "product_id", "left")
        .join(mgr, "account_manager_id", "left")
        .join(F.broadcast(cal), "date_id", "left")
        .select(
            "contract_id",
            "date_id",
            "customer_id",
            "product_id",
            "account_manager_id",
            *REVENUE_MEASURES,
            "customer_name",
            "customer_segment",
            "region_name",
            "country",
            "product_name",
            "product_category",
            "manager_name",
            "year_number",
            "quarter_number",
            "month_number",
        )
    )


def month_spine(first_last: DataFrame, first_col: str = "_first", last_col: str = "_last") -> DataFrame:
    """Every month start from ``first`` to ``last`` (a one-row frame of two dates), as rows.

    Built by exploding a sequence, so no join against the calendar is needed.
    """
    months = F.sequence(F.col(first_col), F.col(last_col), F.expr("INTERVAL 1 MONTH"))
    return first_last.where(F.col(first_col).isNotNull()).select(F.explode(months).alias("month_start")).select(
        "month_start",
        F.year("month_start").alias("year_number"),
        F.month("month_start").alias("month_number"),
        month_index(F.col("month_start")).alias("_mi"),
    )


def _revenue_month_range(revenue: DataFrame) -> DataFrame:
    return revenue.agg(
        F.trunc(key_to_date(F.min("date_id")), "MM").alias("_first"),
        F.trunc(key_to_date(F.max("date_id")), "MM").alias("_last"),
    )


def executive_scorecard(revenue: DataFrame, calendar: DataFrame, at_risk: DataFrame, dso: DataFrame) -> DataFrame:
    """One row per month with the headline KPIs and the month-on-month revenue change.

    Months run over every calendar month between the first and last month of
    revenue; a KPI without a row for a month is null.  Leakage, NRR and churn
    come from one monthly aggregate of the revenue fact.
    """
    sums = revenue_sums(revenue, calendar)
    base = F.col("recognized_revenue")
    revenue_kpis = sums.select(
        *MONTH,
        (base + F.col("expansion_revenue")).cast(MONEY_SUM).alias("total_revenue"),
        (F.col("contraction_revenue") + F.col("churned_revenue") + F.col("leakage_amount"))
        .cast(MONEY_SUM)
        .alias("total_leakage"),
        nrr_ratio(base, F.col("expansion_revenue"), F.col("contraction_revenue"), F.col("churned_revenue")).alias("nrr"),
        exact_ratio(F.col("churned_revenue"), base, 4).alias("churn_rate"),
    )
    spine = month_spine(_revenue_month_range(revenue))
    s = (
        spine.join(revenue_kpis, MONTH, "left")
        .join(at_risk.select(*MONTH, "at_risk_revenue"), MONTH, "left")
        .join(dso.select(*MONTH, "dso_days"), MONTH, "left")
    )
    previous = s.select((F.col("_mi") + 1).alias("_mi"), F.col("total_revenue").alias("_prev_revenue"))
    s = s.join(previous, "_mi", "left")
    return s.select(
        *MONTH,
        "total_revenue",
        "total_leakage",
        exact_ratio(F.col("total_leakage"), F.col("total_revenue"), 4).alias("leakage_share"),
        "nrr",
        "churn_rate",
        "at_risk_revenue",
        "dso_days",
        (F.col("total_revenue") - F.col("_prev_revenue")).cast(MONEY_SUM).alias("revenue_change"),
    )


def revenue_to_date(leakage: DataFrame) -> DataFrame:
    """Month-, quarter- and year-to-date revenue (recognized + expansion) per month with revenue."""
    m = leakage.select(*MONTH, "total_revenue").withColumn("_q", F.ceil(F.col("month_number") / 3))
    # Windows per year (at most twelve rows each), so no single task holds all months.
    by_year = Window.partitionBy("year_number").orderBy("month_number").rowsBetween(Window.unboundedPreceding, 0)
    by_quarter = Window.partitionBy("year_number", "_q").orderBy("month_number").rowsBetween(Window.unboundedPreceding, 0)
    return m.select(
        *MONTH,
        F.col("total_revenue").alias("mtd_revenue"),
        F.sum("total_revenue").over(by_quarter).cast(MONEY_SUM).alias("qtd_revenue"),
        F.sum("total_revenue").over(by_year).cast(MONEY_SUM).alias("ytd_revenue"),
    )


def customer_month_revenue(revenue: DataFrame) -> DataFrame:
    """r(c, m): recognized revenue per customer and month index."""
    return revenue.groupBy("customer_id", month_key_index(F.col("date_id")).alias("_mi")).agg(
        F.sum("recognized_revenue").alias("_r")
    )


def revenue_bridge(revenue: DataFrame) -> DataFrame:
    """Opening + new + expansion - contraction - churn = closing, per month.

    Built from each customer's month-on-month change: a full outer join of
    customer-month revenue with itself shifted one month.
    """
    cm = customer_month_revenue(revenue)
    shifted = cm.select("customer_id", (F.col("_mi") + 1).alias("_mi"), F.col("_r").alias("_prev"))
    pairs = cm.join(shifted, ["customer_id", "_mi"], "full")
    cur = F.coalesce(F.col("_r"), F.lit(0))
    prev = F.coalesce(F.col("_prev"), F.lit(0))
    both = (cur > 0) & (prev > 0)
    sums = pairs.groupBy("_mi").agg(
        sum_money(prev).alias("opening_revenue"),
        sum_money(F.when(prev == 0, cur).otherwise(0)).alias("new_revenue"),
        sum_money(F.when(both & (cur > prev), cur - prev).otherwise(0)).alias("expansion_revenue"),
        sum_money(F.when(both & (cur < prev), prev - cur).otherwise(0)).alias("contraction_revenue"),
        sum_money(F.when(cur == 0, prev).otherwise(0)).alias("churned_revenue"),
        sum_money(cur).alias("closing_revenue"),
    )
    rng = cm.agg(F.min("_mi").alias("_lo"), F.max("_mi").alias("_hi"))
    spine = rng.where(F.col("_lo") < F.col("_hi")).select(
        F.explode(F.sequence(F.col("_lo") + 1, F.col("_hi"))).alias("_mi")
    )
    b = spine.join(sums, "_mi", "left")
    zero = F.lit(0).cast(MONEY_SUM)
    cols = ["opening_revenue", "new_revenue", "expansion_revenue", "contraction_revenue", "churned_revenue", "closing_revenue"]
    b = b.select("_mi", *[F.coalesce(F.col(c), zero).alias(c) for c in cols])
    return b.select(
        (F.floor(F.col("_mi") / 12)).cast("int").alias("year_number"),
        (F.col("_mi") % 12 + 1).cast("int").alias("month_number"),
        *cols[:5],
        "closing_revenue",
        nrr_ratio(
            F.col("opening_revenue"),
            F.col("expansion_revenue"),
            F.col("contraction_revenue"),
            F.col("churned_revenue"),
        ).alias("nrr_opening"),
    )


def drill_rollup(mart: DataFrame, customers: DataFrame) -> DataFrame:
    """Revenue and leakage subtotals for company, region, manager and customer (a ``rollup``).

    Region is the customer's region; the manager is the row's own.  ``grouping_id``
    tells a subtotal from a genuinely null manager, which is a group of its own.
    """
    regions = customers.select("customer_id", "region_id")
    g = (
        mart.join(regions, "customer_id", "left")
        .rollup("region_id", "account_manager_id", "customer_id")
        .agg(
            F.grouping_id().alias("_gid"),
            sum_money(F.col("recognized_revenue")).alias("recognized_revenue"),
            sum_money(F.col("leakage_amount")).alias("leakage_amount"),
        )
    )
    level = (
        F.when(F.col("_gid") == 7, "company")
        .when(F.col("_gid") == 3, "region")
        .when(F.col("_gid") == 1, "manager")
        .otherwise("customer")
    )
    return g.select(
        level.alias("level"),
        F.col("region_id").cast("long"),
        F.col("account_manager_id").cast("long"),
        F.col("customer_id").cast("long"),
        "recognized_revenue",
        "leakage_amount",
    )


LEAKAGE_DRIVERS = ("churn", "downgrade", "discount", "late_payment")


def leakage_by_driver(revenue: DataFrame, contracts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Amount, share and rank of the four leakage drivers, overall or within each group of ``by``.

    ``by`` names columns that both tables have, such as those of ``with_customer_group``.
    """
    lost = revenue.groupBy(*by).agg(
        F.sum("churned_revenue").alias("churn"),
        F.sum("contraction_revenue").alias("downgrade"),
        F.sum("leakage_amount").alias("late_payment"),
    )
    given = contracts.groupBy(*by).agg(F.sum(F.col("contract_value") - F.col("net_contract_value")).alias("discount"))
    both = lost.unionByName(given, allowMissingColumns=True).groupBy(*by)
    sums = both.agg(*[sum_money_or_zero(F.col(name)).alias(name) for name in LEAKAGE_DRIVERS])
    drivers = F.array(*[F.struct(F.lit(name).alias("driver"), F.col(name).alias("amount")) for name in LEAKAGE_DRIVERS])
    total = sum(F.col(name) for name in LEAKAGE_DRIVERS).cast(MONEY_SUM)
    rows = sums.select(*by, F.explode(drivers).alias("_d"), total.alias("_total")).select(*by, "_d.*", "_total")
    # A group has four rows, so the window stays small.
    rank_w = Window.partitionBy(*by).orderBy(F.col("amount").desc())
    return rows.select(
        *by,
        "driver",
        "amount",
        exact_ratio(F.col("amount"), F.col("_total"), 4).alias("share"),
        F.rank().over(rank_w).cast("int").alias("driver_rank"),
    )


def with_customer_group(df: DataFrame, customers: DataFrame) -> DataFrame:
    """Rows with their customer's ``region_id`` and ``customer_segment``, to group reports by."""
    return df.join(customers.select("customer_id", "region_id", "customer_segment"), "customer_id", "left")


def cohort_retention(revenue: DataFrame) -> DataFrame:
    """Customers and revenue retained by first-revenue cohort and months since."""
    cm = customer_month_revenue(revenue).where(F.col("_r") > 0)
    cohort = cm.groupBy("customer_id").agg(F.min("_mi").alias("_cohort"))
    sizes = cohort.groupBy("_cohort").agg(F.count(F.lit(1)).alias("cohort_size"))
    g = (
        cm.join(cohort, "customer_id")
        .groupBy("_cohort", (F.col("_mi") - F.col("_cohort")).alias("months_since"))
        .agg(F.count(F.lit(1)).alias("retained_customers"), sum_money(F.col("_r")).alias("retained_revenue"))
        .join(sizes, "_cohort")
    )
    return g.select(
        F.floor(F.col("_cohort") / 12).cast("int").alias("cohort_year"),
        (F.col("_cohort") % 12 + 1).cast("int").alias("cohort_month"),
        F.col("months_since").cast("int"),
        F.col("cohort_size").cast("long"),
        F.col("retained_customers").cast("long"),
        "retained_revenue",
        exact_ratio(F.col("retained_customers"), F.col("cohort_size"), 4, 0, 0).alias("retention_rate"),
    )


def customer_trajectory(revenue: DataFrame, as_of: dt.date = AS_OF, band: str = "0.1") -> DataFrame:
    """Expanding, Stable or Declining: the last three months of revenue against the three before."""
    end = month_index(lit_date(as_of))
    mi = month_key_index(F.col("date_id"))
    recent = (mi > end - 3) & (mi <= end)
    prior = (mi > end - 6) & (mi <= end - 3)
    g = (
        revenue.where(recent | prior)
        .groupBy("customer_id")
        .agg(
            sum_money_or_zero(F.when(recent, F.col("recognized_revenue")).otherwise(0)).alias("recent_revenue"),
            sum_money_or_zero(F.when(prior, F.col("recognized_revenue")).otherwise(0)).alias("prior_revenue"),
        )
    )
    hi = dec(1) + dec(band)
    lo = dec(1) - dec(band)
    trajectory = (
        F.when(F.col("recent_revenue") > F.col("prior_revenue") * hi, "Expanding")
        .when(F.col("recent_revenue") < F.col("prior_revenue") * lo, "Declining")
        .otherwise("Stable")
    )
    return g.select("customer_id", "recent_revenue", "prior_revenue", trajectory.alias("trajectory"))


def region_segment_performance(mart: DataFrame) -> DataFrame:
    """NRR and churn rate by region and segment, by each alone and overall (a ``cube``)."""
    g = mart.cube("region_name", "customer_segment").agg(
        sum_money(F.col("recognized_revenue")).alias("base_revenue"),
        sum_money(F.col("expansion_revenue")).alias("expansion_revenue"),
        sum_money(F.col("contraction_revenue")).alias("contraction_revenue"),
        sum_money(F.col("churned_revenue")).alias("churned_revenue"),
    )
    return g.select(
        "region_name",
        "customer_segment",
        "base_revenue",
        "expansion_revenue",
        "contraction_revenue",
        "churned_revenue",
        nrr_ratio(
            F.col("base_revenue"), F.col("expansion_revenue"), F.col("contraction_revenue"), F.col("churned_revenue")
        ).alias("nrr"),
        exact_ratio(F.col("churned_revenue"), F.col("base_revenue"), 4).alias("churn_rate"),
    )


SLICE_FILTERS = ("date_from", "date_to", "region_name", "product_category", "customer_segment", "product_id")


def kpi_slice(
    mart: DataFrame,
    by: Sequence[str] = ("year_number", "month_number", "region_name", "customer_segment"),
    filters: Mapping[str, object] | None = None,
) -> DataFrame:
    """Revenue KPIs recomputed for chosen dimensions and filters.

    Ratios are recomputed from the sliced sums, never averaged.  Filters:
    ``date_from``/``date_to`` (dates, on the month start), and equality or
    list membership on any mart column such as ``region_name``,
    ``product_category`` or ``customer_segment``.
    """
    m = mart
    for key, value in (filters or {}).items():
        if key == "date_from":
            m = m.where(F.col("date_id") >= date_key(lit_date(value)))
        elif key == "date_to":
            m = m.where(F.col("date_id") <= date_key(lit_date(value)))
        elif isinstance(value, (list, tuple, set)):
            m = m.where(F.col(key).isin(*value))
        else:
            m = m.where(F.col(key) == F.lit(value))
    g = m.groupBy(*by).agg(*[sum_money(F.col(c)).alias(c) for c in REVENUE_MEASURES])
    base = F.col("recognized_revenue")
    total_leak = F.col("contraction_revenue") + F.col("churned_revenue") + F.col("leakage_amount")
    return g.select(
        *by,
        *REVENUE_MEASURES,
        total_leak.cast(MONEY_SUM).alias("total_leakage"),
        (base + F.col("expansion_revenue")).cast(MONEY_SUM).alias("total_revenue"),
        nrr_ratio(base, F.col("expansion_revenue"), F.col("contraction_revenue"), F.col("churned_revenue")).alias("nrr"),
        exact_ratio(F.col("churned_revenue"), base, 4).alias("churn_rate"),
        exact_ratio(total_leak, base + F.col("expansion_revenue"), 4).alias("leakage_share"),
    )


def revenue_forecast(
    contracts: DataFrame,
    revenue: DataFrame,
    forecast_calendar: DataFrame,
    as_of: dt.date = AS_OF,
    trailing_months: int = 12,
) -> DataFrame:
    """Contracted revenue of the coming months and the leakage to expect on it.

    ``contracted_revenue`` is the revenue schedule of live (not cancelled)
    contracts in each month of ``forecast_calendar``.  The leakage rate is
    contraction + late-payment leakage over recognized revenue in the
    ``trailing_months`` months up to ``as_of``; churn is left out, since ended
    contracts are no part of the contracted revenue. Expected leakage applies
    the rate to the contracted revenue, exactly, rounded once.
    """
    from revwell.operators.contracts import revenue_schedule

    live = contracts.where(~F.coalesce(F.col("cancelled_flag"), F.lit(False)))
    months = forecast_calendar.where(F.col("day_of_month") == 1).select("date_id", "year_number", "month_number")
    contracted = (
        revenue_schedule(live, forecast_calendar)
        .groupBy("date_id")
        .agg(sum_money(F.col("monthly_revenue")).alias("contracted_revenue"))
    )
    end = month_index(lit_date(as_of))
    mi = month_key_index(F.col("date_id"))
    trailing = revenue.where((mi > end - trailing_months) & (mi <= end)).agg(
        sum_money_or_zero(F.col("recognized_revenue")).alias("_base"),
        sum_money_or_zero(F.col("contraction_revenue") + F.col("leakage_amount")).alias("_leak"),
    )
    f = with_totals(
        months.join(contracted, "date_id", "left").withColumn(
            "contracted_revenue", F.coalesce(F.col("contracted_revenue"), F.lit(0)).cast(MONEY_SUM)
        ),
        trailing,
    )
    expected = exact_ratio(F.col("contracted_revenue") * F.col("_leak"), F.col("_base"), 2, 4, 2, precision=38)
    return f.select(
        "year_number",
        "month_number",
        "contracted_revenue",
        exact_ratio(F.col("_leak"), F.col("_base"), 4).alias("leakage_rate"),
        expected.cast(MONEY_SUM).alias("expected_leakage"),
        (F.col("contracted_revenue") - F.coalesce(expected, F.lit(0))).cast(MONEY_SUM).alias("forecast_revenue"),
    )


def _reporting_sql() -> dict[str, str]:
    from revwell.functions.decimals import sql_exact_ratio as ratio
    from revwell.operators.contracts import UPSERT_CONTRACTS_SQL
    from revwell.operators.dimensions import LOAD_CUSTOMERS_SQL
    from revwell.operators.revenue import REVENUE_MOVEMENTS_SQL

    cm = f"""
WITH rev AS ({REVENUE_MOVEMENTS_SQL}),
cm AS (SELECT customer_id, CAST(date_id // 10000 AS INTEGER) * 12 + CAST(date_id // 100 % 100 AS INTEGER) - 1 AS mi,
              SUM(recognized_revenue) AS r FROM rev GROUP BY 1, 2)"""
    return {
        "revenue_bridge": cm
        + f""",
span AS (SELECT UNNEST(range(MIN(mi) + 1, MAX(mi) + 1)) AS mi FROM cm),
pairs AS (
  SELECT span.mi, c.customer_id, COALESCE(cur.r, 0) AS cur, COALESCE(prev.r, 0) AS prev
  FROM span JOIN (SELECT DISTINCT customer_id FROM cm) c ON true
  LEFT JOIN cm cur ON cur.customer_id = c.customer_id AND cur.mi = span.mi
  LEFT JOIN cm prev ON prev.customer_id = c.customer_id AND prev.mi = span.mi - 1),
s AS (
  SELECT mi, CAST(SUM(prev) AS DECIMAL(38,2)) AS o, CAST(SUM(CASE WHEN prev = 0 THEN cur ELSE 0 END) AS DECIMAL(38,2)) AS n,
         CAST(SUM(CASE WHEN cur > 0 AND prev > 0 AND cur > prev THEN cur - prev ELSE 0 END) AS DECIMAL(38,2)) AS e,
         CAST(SUM(CASE WHEN cur > 0 AND prev > 0 AND cur < prev THEN prev - cur ELSE 0 END) AS DECIMAL(38,2)) AS c,
         CAST(SUM(CASE WHEN cur = 0 THEN prev ELSE 0 END) AS DECIMAL(38,2)) AS ch,
         CAST(SUM(cur) AS DECIMAL(38,2)) AS cl
  FROM pairs GROUP BY mi)
SELECT CAST(mi // 12 AS INTEGER), CAST(mi % 12 + 1 AS INTEGER), o, n, e, c, ch, cl, {ratio('o + e - c - ch', 'o', 4)} FROM s""",
        "cohort_retention": cm
        + f""",
pos AS (SELECT * FROM cm WHERE r > 0),
coh AS (SELECT customer_id, MIN(mi) AS c FROM pos GROUP BY 1),
size AS (SELECT c, COUNT(*) AS n FROM coh GROUP BY 1),
g AS (SELECT coh.c, pos.mi - coh.c AS since, COUNT(*) AS k, CAST(SUM(pos.r) AS DECIMAL(38,2)) AS rr
      FROM pos JOIN coh USING (customer_id) GROUP BY 1, 2)
SELECT CAST(g.c // 12 AS INTEGER), CAST(g.c % 12 + 1 AS INTEGER), CAST(since AS INTEGER), CAST(size.n AS BIGINT),
       CAST(k AS BIGINT), rr, {ratio('k', 'size.n', 4, 0, 0)}
FROM g JOIN size USING (c)""",
        "customer_trajectory": cm
        + """,
w AS (SELECT customer_id,
             CAST(COALESCE(SUM(CASE WHEN mi BETWEEN 2025 * 12 + 9 AND 2025 * 12 + 11 THEN r END), 0) AS DECIMAL(38,2)) AS recent,
             CAST(COALESCE(SUM(CASE WHEN mi BETWEEN 2025 * 12 + 6 AND 2025 * 12 + 8 THEN r END), 0) AS DECIMAL(38,2)) AS prior
      FROM cm WHERE mi BETWEEN 2025 * 12 + 6 AND 2025 * 12 + 11 GROUP BY 1)
SELECT customer_id, recent, prior,
       CASE WHEN recent > prior * 1.1 THEN 'Expanding' WHEN recent < prior * 0.9 THEN 'Declining' ELSE 'Stable' END
FROM w""",
        "revenue_to_date": f"""
WITH rev AS ({REVENUE_MOVEMENTS_SQL}),
m AS (SELECT CAST(date_id // 10000 AS INTEGER) AS y, CAST(date_id // 100 % 100 AS INTEGER) AS mo,
             CAST(SUM(recognized_revenue + expansion_revenue) AS DECIMAL(38,2)) AS t FROM rev GROUP BY 1, 2)
SELECT y, mo, t,
       CAST(SUM(t) OVER (PARTITION BY y, (mo - 1) // 3 ORDER BY mo) AS DECIMAL(38,2)),
       CAST(SUM(t) OVER (PARTITION BY y ORDER BY mo) AS DECIMAL(38,2))
FROM m""",
        "leakage_by_driver": f"""
WITH rev AS ({REVENUE_MOVEMENTS_SQL}), con AS ({UPSERT_CONTRACTS_SQL}),
d AS (
  SELECT 'churn' AS driver, CAST(COALESCE(SUM(churned_revenue), 0) AS DECIMAL(38,2)) AS amount FROM rev
  UNION ALL SELECT 'downgrade', CAST(COALESCE(SUM(contraction_revenue), 0) AS DECIMAL(38,2)) FROM rev
  UNION ALL SELECT 'discount', CAST(COALESCE(SUM(contract_value - net_contract_value), 0) AS DECIMAL(38,2)) FROM con
  UNION ALL SELECT 'late_payment', CAST(COALESCE(SUM(leakage_amount), 0) AS DECIMAL(38,2)) FROM rev),
t AS (SELECT SUM(amount) AS total FROM d)
SELECT driver, amount, {ratio('amount', 'total', 4)}, CAST(RANK() OVER (ORDER BY amount DESC) AS INTEGER) FROM d, t""",
        "leakage_by_segment": f"""
WITH rev AS ({REVENUE_MOVEMENTS_SQL}), con AS ({UPSERT_CONTRACTS_SQL}), cu AS ({LOAD_CUSTOMERS_SQL}),
d AS (
  SELECT customer_id, 'churn' AS driver, churned_revenue AS v FROM rev
  UNION ALL SELECT customer_id, 'downgrade', contraction_revenue FROM rev
  UNION ALL SELECT customer_id, 'discount', contract_value - net_contract_value FROM con
  UNION ALL SELECT customer_id, 'late_payment', leakage_amount FROM rev),
g AS (SELECT region_id, customer_segment, driver, CAST(SUM(v) AS DECIMAL(38,2)) AS amount FROM d JOIN cu USING (customer_id) GROUP BY ALL),
every AS (
  SELECT p.*, k.driver, COALESCE(g.amount, 0) AS amount
  FROM (SELECT DISTINCT region_id, customer_segment FROM g) p
  CROSS JOIN (VALUES ('churn'), ('downgrade'), ('discount'), ('late_payment')) k(driver)
  LEFT JOIN g ON g.driver = k.driver AND g.region_id IS NOT DISTINCT FROM p.region_id
             AND g.customer_segment IS NOT DISTINCT FROM p.customer_segment),
t AS (SELECT *, SUM(amount) OVER (PARTITION BY region_id, customer_segment) AS total FROM every)
SELECT region_id, customer_segment, driver, amount, {ratio('amount', 'total', 4)},
       CAST(RANK() OVER (PARTITION BY region_id, customer_segment ORDER BY amount DESC) AS INTEGER) FROM t""",
    }


# Reference SQL (DuckDB, raw tables as views) of the revenue reports.
REPORTING_SQL = _reporting_sql()


def _mart_sql() -> dict[str, str]:
    from revwell.functions.decimals import sql_exact_ratio as ratio
    from revwell.operators.dimensions import LOAD_CUSTOMERS_SQL
    from revwell.operators.kpis import KPI_SQL
    from revwell.operators.revenue import REVENUE_MOVEMENTS_SQL
    from revwell.operators.signals import SIGNALS_SQL

    mart = f"""
WITH rev AS ({REVENUE_MOVEMENTS_SQL}), cu AS ({LOAD_CUSTOMERS_SQL}),
mart AS (
  SELECT rev.*, cu.customer_name, cu.customer_segment, rg.region_name, rg.country, p.product_name, p.product_category,
         m.manager_name, CAST(rev.date_id // 10000 AS INTEGER) AS year_number,
         CAST((rev.date_id // 100 % 100 - 1) // 3 + 1 AS INTEGER) AS quarter_number,
         CAST(rev.date_id // 100 % 100 AS INTEGER) AS month_number, cu.region_id
  FROM rev LEFT JOIN cu ON cu.customer_id = rev.customer_id LEFT JOIN regions rg ON rg.region_id = cu.region_id
  LEFT JOIN products p ON p.product_id = rev.product_id
  LEFT JOIN account_managers m ON m.account_manager_id = rev.account_manager_id)"""
    kpi = {name: f"({sql})" for name, sql in KPI_SQL.items()}
    return {
        "revenue_mart": mart
        + """
SELECT contract_id, date_id, customer_id, product_id, account_manager_id, recognized_revenue, expansion_revenue,
       contraction_revenue, churned_revenue, leakage_amount, customer_name, customer_segment, region_name, country,
       product_name, product_category, manager_name, year_number, quarter_number, month_number FROM mart""",
        "drill_rollup": mart
        + """
SELECT CASE GROUPING(region_id, account_manager_id, customer_id) WHEN 7 THEN 'company' WHEN 3 THEN 'region'
            WHEN 1 THEN 'manager' ELSE 'customer' END,
       region_id, account_manager_id, customer_id,
       CAST(SUM(recognized_revenue) AS DECIMAL(38,2)), CAST(SUM(leakage_amount) AS DECIMAL(38,2))
FROM mart GROUP BY ROLLUP (region_id, account_manager_id, customer_id)""",
        "region_segment_performance": mart
        + f""",
g AS (SELECT region_name, customer_segment, CAST(SUM(recognized_revenue) AS DECIMAL(38,2)) AS b,
             CAST(SUM(expansion_revenue) AS DECIMAL(38,2)) AS e, CAST(SUM(contraction_revenue) AS DECIMAL(38,2)) AS c,
             CAST(SUM(churned_revenue) AS DECIMAL(38,2)) AS ch
      FROM mart GROUP BY CUBE (region_name, customer_segment))
SELECT region_name, customer_segment, b, e, c, ch, {ratio('b + e - c - ch', 'b', 4)}, {ratio('ch', 'b', 4)} FROM g""",
        "executive_scorecard": f"""
WITH rev AS ({REVENUE_MOVEMENTS_SQL}),
lk(y, m, rec, exp, con, chu, leak, tl, tr) AS {kpi['kpi_revenue_leakage']},
nr(y, m, b, e, c, ch, nrr) AS {kpi['kpi_nrr']},
cr(y, m, b, ch, churn) AS {kpi['kpi_churn_rate']},
ar(y, m, t, atr, pct) AS ({SIGNALS_SQL['kpi_at_risk_revenue']}),
ds(y, m, tot, dso) AS {kpi['kpi_dso']},
spine AS (SELECT CAST(UNNEST(generate_series(MIN(d), MAX(d), INTERVAL 1 MONTH)) AS DATE) AS d
          FROM (SELECT CAST(strptime(CAST(date_id AS VARCHAR), '%Y%m%d') AS DATE) AS d FROM rev)),
s AS (
  SELECT CAST(year(d) AS INTEGER) AS y, CAST(month(d) AS INTEGER) AS m, lk.tr, lk.tl, nr.nrr, cr.churn, ar.atr, ds.dso,
         year(d) * 12 + month(d) AS mi
  FROM spine LEFT JOIN lk ON lk.y = year(d) AND lk.m = month(d) LEFT JOIN nr ON nr.y = year(d) AND nr.m = month(d)
  LEFT JOIN cr ON cr.y = year(d) AND cr.m = month(d) LEFT JOIN ar ON ar.y = year(d) AND ar.m = month(d)
  LEFT JOIN ds ON ds.y = year(d) AND ds.m = month(d))
SELECT a.y, a.m, a.tr, a.tl, {ratio('a.tl', 'a.tr', 4)}, a.nrr, a.churn, a.atr, a.dso, CAST(a.tr - b.tr AS DECIMAL(38,2))
FROM s a LEFT JOIN s b ON b.mi = a.mi - 1""",
    }


# Reference SQL (DuckDB, raw tables as views) of the mart and the reports built on it.
MART_SQL = _mart_sql()


def filter_rows(df: DataFrame, filters: Mapping[str, object] | None, date_col: str) -> DataFrame:
    """Rows between ``date_from`` and ``date_to`` (on ``date_col``) whose other columns equal, or are among, the given values."""
    for key, value in (filters or {}).items():
        if key == "date_from":
            df = df.where(F.col(date_col) >= lit_date(value))
        elif key == "date_to":
            df = df.where(F.col(date_col) <= lit_date(value))
        elif isinstance(value, (list, tuple, set)):
            df = df.where(F.col(key).isin(*value))
        else:
            df = df.where(F.col(key) == F.lit(value))
    return df


def at_risk_slice(
    flags: DataFrame, mart: DataFrame, by: Sequence[str], filters: Mapping[str, object] | None = None, min_flags: int = 2
) -> DataFrame:
    """At-risk revenue and its share for chosen mart dimensions (flags joined by contract and month)."""
    attrs = mart.drop("customer_id", "recognized_revenue", "expansion_revenue", "contraction_revenue", "churned_revenue", "leakage_amount")
    rows = flags.join(attrs, ["contract_id", "date_id"]).withColumn("_month", key_to_date(F.col("date_id")))
    rev = F.col("recognized_revenue")
    g = filter_rows(rows, filters, "_month").groupBy(*by).agg(
        sum_money(rev).alias("total_revenue"),
        sum_money(F.when(F.col("risk_flag_count") >= min_flags, rev).otherwise(F.lit(0))).alias("at_risk_revenue"),
    )
    return g.select(*by, "total_revenue", "at_risk_revenue", exact_ratio(F.col("at_risk_revenue"), F.col("total_revenue"), 4).alias("at_risk_share"))


def discount_slice(
    contracts: DataFrame, customers: DataFrame, products: DataFrame, by: Sequence[str], filters: Mapping[str, object] | None = None
) -> DataFrame:
    """Simple and value-weighted discount for chosen contract, customer and product attributes."""
    rows = (
        contracts.join(customers.select("customer_id", "customer_segment", F.col("region_id").alias("customer_region_id")), "customer_id", "left")
        .join(products.select("product_id", "product_category"), "product_id", "left")
        .withColumn("year_number", F.year("contract_start_date"))
        .withColumn("month_number", F.month("contract_start_date"))
    )
    g = filter_rows(rows, filters, "contract_start_date").groupBy(*by).agg(
        F.sum("discount_percent").alias("_d_sum"),
        F.count("discount_percent").alias("_d_n"),
        F.sum(F.col("contract_value") * F.col("discount_percent")).alias("_vd"),
        sum_money(F.col("contract_value")).alias("total_contract_value"),
    )
    return g.select(
        *by,
        exact_ratio(F.col("_d_sum"), F.col("_d_n"), 2, 2, 0, precision=7).alias("avg_discount_percent"),
        exact_ratio(F.col("_vd"), F.col("total_contract_value"), 2, 4, 2, precision=7).alias("weighted_discount_percent"),
        "total_contract_value",
    )


def dso_slice(
    payments: DataFrame, customers: DataFrame, by: Sequence[str], filters: Mapping[str, object] | None = None
) -> DataFrame:
    """Amount-weighted days to pay of fully paid receipts for chosen customer attributes and payment months."""
    rows = (
        payments.where((F.col("payment_status") == "Paid") & F.col("payment_date").isNotNull())
        .join(customers.select("customer_id", "customer_segment", F.col("region_id").alias("customer_region_id")), "customer_id", "left")
        .withColumn("year_number", F.year("payment_date"))
        .withColumn("month_number", F.month("payment_date"))
    )
    g = filter_rows(rows, filters, "payment_date").groupBy(*by).agg(
        sum_money(F.col("payment_amount")).alias("total_collected"),
        F.sum(F.col("payment_amount") * F.col("days_to_pay")).alias("_w"),
    )
    return g.select(*by, "total_collected", exact_ratio(F.col("_w"), F.col("total_collected"), 2, 2, 2, precision=7).alias("dso_days"))
