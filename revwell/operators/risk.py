"""Risk analyses: health bands, the most at-risk customers, the at-risk heatmap,
usage decline and the money recoverable per KPI."""

from __future__ import annotations

from collections.abc import Mapping
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from revwell.functions.dates import key_year, key_month, month_key_index
from revwell.functions.decimals import MONEY_SUM, exact_ratio, sum_money
from revwell.functions.frames import with_totals

MONTH = ["year_number", "month_number"]


def _month_of_key(col: str = "date_id") -> list[F.Column]:
    return [key_year(F.col(col)).alias("year_number"), key_month(F.col(col)).alias("month_number")]


def health_band(score: F.Column, critical_below: int = 50, at_risk_below: int = 70) -> F.Column:
    return F.when(score < critical_below, "Critical").when(score < at_risk_below, "At-Risk").otherwise("Healthy")


def risk_segments(health: DataFrame, revenue: DataFrame, cutoffs: tuple[int, int] = (50, 70)) -> DataFrame:
    """Customers and their recognized revenue per month in the Critical, At-Risk and Healthy bands."""
    monthly = health.select(*MONTH, "customer_id", "customer_health_score").distinct()
    rev = revenue.groupBy("customer_id", *_month_of_key()).agg(F.sum("recognized_revenue").alias("_r"))
    j = monthly.join(rev, ["customer_id", *MONTH], "left").withColumn(
        "band", health_band(F.col("customer_health_score"), *cutoffs)
    )
    return j.groupBy(*MONTH, "band").agg(
        F.count(F.lit(1)).cast("long").alias("customer_count"), sum_money(F.coalesce(F.col("_r"), F.lit(0))).alias("recognized_revenue")
    )


# Names of the four risk flags, in reporting order.
FLAG_NAMES = (
    ("low_usage_flag", "low_usage"),
    ("payment_risk_flag", "payment"),
    ("support_risk_flag", "support"),
    ("upcoming_renewal_flag", "renewal"),
)


def high_risk_customers(flags: DataFrame, k: int = 5, min_flags: int = 2) -> DataFrame:
    """Each month's ``k`` customers with the most at-risk revenue, with the flags that fired.

    The rank filter on a per-month window lets Spark keep only the top ``k`` per
    month in each task before the shuffle, so a month's window never holds all
    its customers.
    """
    g = (
        flags.where(F.col("risk_flag_count") >= min_flags)
        .groupBy(*_month_of_key(), "customer_id")
        .agg(
            sum_money(F.col("recognized_revenue")).alias("at_risk_revenue"),
            *[F.max(col).alias(f"_{name}") for col, name in FLAG_NAMES],
        )
    )
    fired = F.concat_ws(",", *[F.when(F.col(f"_{name}") == 1, F.lit(name)) for _, name in FLAG_NAMES])
    w = Window.partitionBy(*MONTH).orderBy(F.col("at_risk_revenue").desc(), F.col("customer_id").asc())
    return (
        g.withColumn("risk_rank", F.row_number().over(w))
        .where(F.col("risk_rank") <= k)
        .select(*MONTH, F.col("risk_rank").cast("int"), "customer_id", "at_risk_revenue", fired.alias("flags_fired"))
    )


def at_risk_heatmap(flags: DataFrame, customers: DataFrame, regions: DataFrame, min_flags: int = 2) -> DataFrame:
    """At-risk revenue over all months by the customer's region and (cleaned) segment."""
    cust = customers.select("customer_id", "customer_segment", F.col("region_id").alias("_region_id"))
    reg = regions.select(F.col("region_id").alias("_region_id"), "region_name")
    rev = F.col("recognized_revenue")
    g = (
        flags.join(cust, "customer_id")
        .join(reg, "_region_id", "left")
        .groupBy("region_name", "customer_segment")
        .agg(
            sum_money(rev).alias("total_revenue"),
            sum_money(F.when(F.col("risk_flag_count") >= min_flags, rev).otherwise(F.lit(0))).alias("at_risk_revenue"),
        )
    )
    return g.select(
        "region_name",
        "customer_segment",
        "total_revenue",
        "at_risk_revenue",
        exact_ratio(F.col("at_risk_revenue"), F.col("total_revenue"), 4).alias("at_risk_share"),
    )


# Utilization means are carried at this many places before the 4-place output,
# so the decline test and the rounding see the unrounded value.
_WIDE = DecimalType(38, 20)


def usage_trend(usage_parts: DataFrame, months: int = 3, decline: str = "0.9") -> DataFrame:
    """Per customer and month: utilization against the mean of the preceding ``months`` months.

    Months without a row are skipped, not taken as 0; the frame is a range over
    a month index, so gaps stay gaps.
    """
    util = F.when(
        F.col("_util_n") > 0,
        F.col("_util_sum").cast(DecimalType(30, 2)) / F.col("_util_n").cast(DecimalType(10, 0)),
    ).cast(_WIDE)
    u = usage_parts.select(
        "customer_id",
        "date_id",
        util.alias("_u"),
        (F.col("_util_sum") * 100).cast(DecimalType(38, 0)).alias("_s"),
        F.col("_util_n").cast(DecimalType(38, 0)).alias("_n"),
        month_key_index(F.col("date_id")).alias("_mi"),
    )
    w = Window.partitionBy("customer_id").orderBy("_mi").rangeBetween(-months, -1)
    prior = F.try_divide(F.sum("_u").over(w), F.count("_u").over(w).cast(DecimalType(10, 0))).cast(_WIDE)
    known = F.when(F.col("_u").isNotNull(), F.struct(F.col("_s").alias("s"), F.col("_n").alias("n")))
    t = u.withColumn("_prior", prior).withColumn("_past", F.collect_list(known).over(w))
    # The decline test compares fractions by cross-multiplication: nothing is rounded.
    share = Decimal(decline).as_integer_ratio()
    past = F.expr(
        "aggregate(_past, named_struct('s', cast(0 as decimal(38,0)), 'n', cast(1 as decimal(38,0))), "
        "(a, x) -> named_struct('s', cast(a.s * x.n + x.s * a.n as decimal(38,0)), 'n', cast(a.n * x.n as decimal(38,0))))"
    )
    t = t.withColumn("_all", past)
    now, before = F.col("_s") * F.size("_past") * F.col("_all.n") * share[1], F.col("_all.s") * F.col("_n") * share[0]
    flag = F.when(F.col("_u").isNotNull() & F.col("_prior").isNotNull(), now < before)
    return t.select(
        "customer_id",
        "date_id",
        F.round(F.col("_u"), 4).cast(DecimalType(9, 4)).alias("utilization"),
        F.round(F.col("_prior"), 4).cast(DecimalType(9, 4)).alias("prior_mean"),
        flag.alias("decline_flag"),
    )


# Targets and save rates of the recovery estimates, one per KPI.
RECOVERY_TARGETS = {
    "churn_reduction": Decimal("0.10"),  # churned revenue cut by 10%
    "contraction_reduction": Decimal("0.10"),  # contraction cut by 10%
    "nrr_target": Decimal("1.00"),  # NRR of 100%
    "gross_renewal_target": Decimal("0.90"),  # gross renewal rate of 90%
    "churn_rate_target": Decimal("0.04"),  # churn rate of 4%
    "at_risk_save_rate": Decimal("0.20"),  # 20% of at-risk revenue protected
    "discount_target": Decimal("13.00"),  # weighted discount of 13%
    "dso_target_days": Decimal("30"),  # DSO of 30 days
    "low_health_save_rate": Decimal("0.25"),  # 25% of low-health revenue protected
}


def recovery_estimates(
    revenue_sums: DataFrame,
    renewal_sums: DataFrame,
    at_risk: DataFrame,
    discount: DataFrame,
    dso: DataFrame,
    low_health_revenue: DataFrame,
    targets: Mapping[str, Decimal] | None = None,
) -> DataFrame:
    """Money recoverable per KPI if it reached its target, over all months.

    Gap KPIs: what the target asks of the base less what there is, so no ratio is rounded on the way.
    Exposure KPIs: exposure x save rate.  DSO: monthly revenue x excess days / 30.
    Inputs are one-row totals (see ``recovery_inputs``); the result is one row per KPI.
    """
    t = dict(RECOVERY_TARGETS)
    t.update(targets or {})
    row = with_totals(revenue_sums, renewal_sums, at_risk, discount, dso, low_health_revenue)
    d = F.lit
    base = F.col("recognized")
    retained = base + F.col("expansion") - F.col("contraction") - F.col("churned")

    def gap(better: Column, worse: Column) -> Column:
        return F.greatest(better - worse, F.lit(0))

    monthly_revenue = F.try_divide(base, F.col("months"))
    est = [
        ("churn", F.col("churned"), F.col("churned") * d(t["churn_reduction"])),
        ("contraction", F.col("contraction"), F.col("contraction") * d(t["contraction_reduction"])),
        ("nrr", base, gap(base * d(t["nrr_target"]), retained)),
        ("gross_renewal_rate", F.col("renewable"), gap(F.col("renewable") * d(t["gross_renewal_target"]), F.col("renewed"))),
        ("churn_rate", base, gap(F.col("churned"), base * d(t["churn_rate_target"]))),
        ("at_risk_revenue", F.col("at_risk"), F.col("at_risk") * d(t["at_risk_save_rate"])),
        ("discount", F.col("contract_value"), gap(F.col("discount_weighted"), F.col("contract_value") * d(t["discount_target"])) / 100),
        ("dso", monthly_revenue, F.try_divide(base * gap(F.col("dso_days"), d(t["dso_target_days"])), F.col("months") * 30)),
        ("customer_health", F.col("low_health"), F.col("low_health") * d(t["low_health_save_rate"])),
    ]
    arr = F.array(
        *[
            F.struct(
                F.lit(name).alias("kpi"),
                basis.cast(MONEY_SUM).alias("basis_amount"),
                F.round(amount, 2).cast(MONEY_SUM).alias("recoverable_amount"),
            )
            for name, basis, amount in est
        ]
    )
    return row.select(F.explode(arr).alias("_e")).select("_e.*")


def _risk_sql() -> dict[str, str]:
    from revwell.functions.decimals import sql_exact_ratio as ratio
    from revwell.operators.dimensions import LOAD_CUSTOMERS_SQL
    from revwell.operators.signals import signals_base_sql

    base = signals_base_sql()
    flagged = """,
fl AS (SELECT *, low_usage_flag + payment_risk_flag + support_risk_flag + upcoming_renewal_flag AS cnt,
              CAST(date_id // 10000 AS INTEGER) AS y, CAST(date_id // 100 % 100 AS INTEGER) AS m FROM f)"""
    return {
        "risk_segments": base
        + flagged
        + """,
hs AS (SELECT DISTINCT y, m, customer_id, CAST(CAST((2 * hn + hd) // (2 * hd) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(5,2)) AS score
       FROM (SELECT *, CAST(date_id // 10000 AS INTEGER) AS y, CAST(date_id // 100 % 100 AS INTEGER) AS m FROM h)),
rv AS (SELECT y, m, customer_id, SUM(recognized_revenue) AS r FROM fl GROUP BY 1, 2, 3)
SELECT hs.y, hs.m, CASE WHEN score < 50 THEN 'Critical' WHEN score < 70 THEN 'At-Risk' ELSE 'Healthy' END AS band,
       CAST(COUNT(*) AS BIGINT), CAST(SUM(COALESCE(rv.r, 0)) AS DECIMAL(38,2))
FROM hs LEFT JOIN rv ON rv.y = hs.y AND rv.m = hs.m AND rv.customer_id = hs.customer_id GROUP BY 1, 2, 3""",
        "high_risk_customers": base
        + flagged
        + """,
g AS (SELECT y, m, customer_id, CAST(SUM(recognized_revenue) AS DECIMAL(38,2)) AS ar,
             MAX(low_usage_flag) AS lu, MAX(payment_risk_flag) AS pf, MAX(support_risk_flag) AS sf, MAX(upcoming_renewal_flag) AS rf
      FROM fl WHERE cnt >= 2 GROUP BY 1, 2, 3),
r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY y, m ORDER BY ar DESC, customer_id) AS rk FROM g)
SELECT y, m, CAST(rk AS INTEGER), customer_id, ar,
       concat_ws(',', CASE WHEN lu = 1 THEN 'low_usage' END, CASE WHEN pf = 1 THEN 'payment' END,
                      CASE WHEN sf = 1 THEN 'support' END, CASE WHEN rf = 1 THEN 'renewal' END)
FROM r WHERE rk <= 5""",
        "at_risk_heatmap": base
        + flagged
        + f""",
cu AS ({LOAD_CUSTOMERS_SQL}),
g AS (SELECT rg.region_name, cu.customer_segment, CAST(SUM(recognized_revenue) AS DECIMAL(38,2)) AS t,
             CAST(SUM(CASE WHEN cnt >= 2 THEN recognized_revenue ELSE 0 END) AS DECIMAL(38,2)) AS a
      FROM fl JOIN cu ON cu.customer_id = fl.customer_id LEFT JOIN regions rg ON rg.region_id = cu.region_id GROUP BY 1, 2)
SELECT region_name, customer_segment, t, a, {ratio('a', 't', 4)} FROM g""",
    }


# Reference SQL (DuckDB, raw tables as views) of the risk reports.
RISK_SQL = _risk_sql()
