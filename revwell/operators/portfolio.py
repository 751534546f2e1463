"""Contract-book, account-manager and support analyses: discount distribution,
renewals due and their outcomes, manager leaderboard and outliers, support volume."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from revwell.functions.dates import AS_OF, lit_date
from revwell.functions.decimals import exact_ratio, sum_money
from revwell.functions.frames import with_totals
from revwell.operators.kpis import MONTH, nrr_ratio

QUARTILES = (0.25, 0.5, 0.75)


def discount_distribution(contracts: DataFrame, by: Sequence[str] = ("product_id",)) -> DataFrame:
    """Per product, or per group of ``by``: minimum, exact interpolated quartiles and maximum discount.

    Spark's exact ``percentile`` keeps a count per distinct value, and a
    discount has at most 10,001 distinct values (0.00 to 100.00), so memory per
    group stays bounded however many contracts a product has.
    """
    d = F.col("discount_percent")
    g = contracts.groupBy(*by).agg(
        F.count(F.lit(1)).cast("long").alias("contract_count"),
        F.min(d).alias("_min"),
        F.percentile(d, list(QUARTILES)).alias("_q"),
        F.max(d).alias("_max"),
    )
    four = DecimalType(9, 4)

    def q(i: int) -> F.Column:
        return F.round(F.col("_q")[i].cast(DecimalType(20, 8)), 4).cast(four)

    return g.select(
        *by,
        "contract_count",
        F.col("_min").cast(four).alias("min_discount"),
        q(0).alias("q1_discount"),
        q(1).alias("median_discount"),
        q(2).alias("q3_discount"),
        F.col("_max").cast(four).alias("max_discount"),
    )


def discount_quantiles_approx(contracts: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per product: approximate discount quartiles (Greenwald-Khanna sketches).

    The rank error is at most ``1/accuracy`` of the product's contracts, and each
    answer is a value that occurs in the data.
    """
    g = contracts.groupBy("product_id").agg(
        F.count(F.lit(1)).cast("long").alias("contract_count"),
        F.percentile_approx("discount_percent", list(QUARTILES), accuracy).alias("_q"),
    )
    two = DecimalType(5, 2)
    return g.select(
        "product_id",
        "contract_count",
        F.col("_q")[0].cast(two).alias("q1_discount"),
        F.col("_q")[1].cast(two).alias("median_discount"),
        F.col("_q")[2].cast(two).alias("q3_discount"),
    )


def renewals_due(contracts: DataFrame, as_of: dt.date = AS_OF, window_days: int = 90) -> DataFrame:
    """Count and value of live contracts ending in the next ``window_days`` days, by end month."""
    a = lit_date(as_of)
    end = F.col("contract_end_date")
    due = contracts.where(~F.coalesce(F.col("cancelled_flag"), F.lit(False)) & (end >= a) & (end <= F.date_add(a, window_days)))
    return due.groupBy(F.year(end).alias("year_number"), F.month(end).alias("month_number")).agg(
        F.count(F.lit(1)).cast("long").alias("contract_count"),
        sum_money(F.col("net_contract_value")).alias("net_value"),
        F.count_if(F.col("auto_renew_flag")).cast("long").alias("auto_renew_count"),
    )


def renewal_outcomes(
    renewals: DataFrame, customers: DataFrame, as_of: dt.date = AS_OF, by: Sequence[str] = ("customer_segment",)
) -> DataFrame:
    """Renewal outcome mix and renewal rate by customer segment, for renewals due by ``as_of``.

    ``by`` may name any columns of the renewals, and the customer's segment and region.
    """
    r = renewals.where(F.col("renewal_date") <= lit_date(as_of)).join(
        customers.select("customer_id", "customer_segment", "region_id"), "customer_id"
    )
    status = F.col("renewal_status")
    g = r.groupBy(*by).agg(
        F.count(F.lit(1)).alias("renewals"),
        F.count_if(status == "Renewed").alias("renewed_count"),
        F.count_if(status == "Upsold").alias("upsold_count"),
        F.count_if(status == "Downgraded").alias("downgraded_count"),
        F.count_if(status == "Churned").alias("churned_count"),
    )
    kept = F.col("renewed_count") + F.col("upsold_count") + F.col("downgraded_count")
    return g.select(
        *by,
        *[F.col(c).cast("long") for c in ("renewals", "renewed_count", "upsold_count", "downgraded_count", "churned_count")],
        exact_ratio(kept, F.col("renewals"), 4, 0, 0).alias("renewal_rate"),
    )


def manager_leaderboard(revenue: DataFrame, contracts: DataFrame) -> DataFrame:
    """Per account manager: revenue, churn, leakage, NRR, mean discount and a dense revenue rank.

    Money is credited to the fact's own manager.  The rank is one window over
    the managers' aggregate rows (one row per manager).
    """
    r = (
        revenue.where(F.col("account_manager_id").isNotNull())
        .groupBy("account_manager_id")
        .agg(
            sum_money(F.col("recognized_revenue")).alias("recognized_revenue"),
            sum_money(F.col("expansion_revenue")).alias("_expansion"),
            sum_money(F.col("contraction_revenue")).alias("_contraction"),
            sum_money(F.col("churned_revenue")).alias("churned_revenue"),
            sum_money(F.col("leakage_amount")).alias("leakage_amount"),
        )
    )
    disc = (
        contracts.where(F.col("account_manager_id").isNotNull())
        .groupBy("account_manager_id")
        .agg(F.sum("discount_percent").alias("_d_sum"), F.count("discount_percent").alias("_d_n"))
    )
    j = r.join(disc, "account_manager_id", "left")
    w = Window.orderBy(F.col("recognized_revenue").desc())
    return j.select(
        "account_manager_id",
        "recognized_revenue",
        "churned_revenue",
        "leakage_amount",
        nrr_ratio(F.col("recognized_revenue"), F.col("_expansion"), F.col("_contraction"), F.col("churned_revenue")).alias("nrr"),
        exact_ratio(F.col("_d_sum"), F.col("_d_n"), 2, 2, 0, precision=7).alias("avg_discount"),
        F.dense_rank().over(w).cast("int").alias("manager_rank"),
    )


def manager_outliers(revenue: DataFrame, contracts: DataFrame, z: float = 2.0, target: str = "20.00") -> DataFrame:
    """Managers far from their peers on discount or churn (|z| above ``z``), or above a discount target.

    Peer mean and sample deviation are one aggregate row, added to every
    manager as a scalar subquery.
    """
    disc = (
        contracts.where(F.col("account_manager_id").isNotNull())
        .groupBy("account_manager_id")
        .agg((F.sum("discount_percent").cast("double") / F.count("discount_percent")).alias("avg_discount"))
    )
    churn = (
        revenue.where(F.col("account_manager_id").isNotNull())
        .groupBy("account_manager_id")
        .agg(F.sum("churned_revenue").alias("_churned"), F.sum("recognized_revenue").alias("_recognized"))
        .select(
            "account_manager_id",
            F.when(
                F.col("_recognized") != 0, F.col("_churned").cast("double") / F.col("_recognized").cast("double")
            ).alias("churn_rate"),
        )
    )
    m = disc.join(churn, "account_manager_id", "full")
    stats = m.agg(
        F.avg("avg_discount").alias("_d_mean"),
        F.stddev_samp("avg_discount").alias("_d_sd"),
        F.avg("churn_rate").alias("_c_mean"),
        F.stddev_samp("churn_rate").alias("_c_sd"),
    )
    j = with_totals(m, stats)

    def zscore(v: str, mean: str, sd: str) -> F.Column:
        ok = F.col(sd).isNotNull() & ~F.isnan(F.col(sd)) & (F.col(sd) != 0)
        return F.when(ok & F.col(v).isNotNull(), (F.col(v) - F.col(mean)) / F.col(sd))

    out = j.select(
        "account_manager_id",
        "avg_discount",
        "churn_rate",
        zscore("avg_discount", "_d_mean", "_d_sd").alias("discount_z"),
        zscore("churn_rate", "_c_mean", "_c_sd").alias("churn_z"),
        F.coalesce(F.col("avg_discount") > float(Decimal(target)), F.lit(False)).alias("above_target"),
    )
    far = (F.abs("discount_z") > z) | (F.abs("churn_z") > z)
    return out.where(F.coalesce(far, F.lit(False)) | F.col("above_target"))


def support_volume(tickets: DataFrame, by: Sequence[str] = MONTH) -> DataFrame:
    """Per creation month, or group of ``by``: tickets, escalation share, mean resolution hours and satisfaction."""
    created = F.col("ticket_created_date")
    g = tickets.withColumns({"year_number": F.year(created), "month_number": F.month(created)}).groupBy(*by).agg(
        F.count(F.lit(1)).alias("tickets"),
        F.count_if("escalation_flag").alias("_escalated"),
        F.sum("resolution_time_hours").alias("_res_sum"),
        F.count("resolution_time_hours").alias("_res_n"),
        F.sum("satisfaction_score").alias("_sat_sum"),
        F.count("satisfaction_score").alias("_sat_n"),
    )
    return g.select(
        *by,
        F.col("tickets").cast("long"),
        exact_ratio(F.col("_escalated"), F.col("tickets"), 4, 0, 0).alias("escalation_share"),
        exact_ratio(F.col("_res_sum"), F.col("_res_n"), 2, 2, 0, precision=9).alias("avg_resolution_hours"),
        exact_ratio(F.col("_sat_sum"), F.col("_sat_n"), 2, 2, 0, precision=9).alias("avg_satisfaction"),
    )


def _portfolio_sql() -> dict[str, str]:
    from revwell.functions.decimals import sql_exact_ratio as ratio
    from revwell.operators.contracts import DERIVE_RENEWALS_SQL, UPSERT_CONTRACTS_SQL
    from revwell.operators.dimensions import LOAD_CUSTOMERS_SQL
    from revwell.operators.revenue import REVENUE_MOVEMENTS_SQL
    from revwell.operators.support import TICKET_FACTS_SQL

    def discounts(by: str) -> str:
        return f"""
WITH c AS ({UPSERT_CONTRACTS_SQL})
SELECT {by}, CAST(COUNT(*) AS BIGINT), CAST(MIN(discount_percent) AS DECIMAL(9,4)),
       CAST(quantile_cont(CAST(discount_percent AS DOUBLE), 0.25) AS DECIMAL(9,4)),
       CAST(quantile_cont(CAST(discount_percent AS DOUBLE), 0.5) AS DECIMAL(9,4)),
       CAST(quantile_cont(CAST(discount_percent AS DOUBLE), 0.75) AS DECIMAL(9,4)), CAST(MAX(discount_percent) AS DECIMAL(9,4))
FROM c GROUP BY {by}"""

    def outcomes(by: str) -> str:
        return f"""
WITH con AS ({UPSERT_CONTRACTS_SQL}), cu AS ({LOAD_CUSTOMERS_SQL}),
r AS (SELECT d.*, con.account_manager_id FROM ({DERIVE_RENEWALS_SQL}) d JOIN con ON con.contract_id = d.previous_contract_id),
g AS (SELECT cu.customer_segment, {"" if by == "customer_segment" else "r." + by + ","} COUNT(*) AS n,
             COUNT(*) FILTER (WHERE renewal_status = 'Renewed') AS re, COUNT(*) FILTER (WHERE renewal_status = 'Upsold') AS up,
             COUNT(*) FILTER (WHERE renewal_status = 'Downgraded') AS dn, COUNT(*) FILTER (WHERE renewal_status = 'Churned') AS ch
      FROM r JOIN cu USING (customer_id) WHERE renewal_date <= DATE '2025-12-31' GROUP BY ALL)
SELECT * EXCLUDE (n, re, up, dn, ch), CAST(n AS BIGINT), CAST(re AS BIGINT), CAST(up AS BIGINT), CAST(dn AS BIGINT), CAST(ch AS BIGINT),
       {ratio('re + up + dn', 'n', 4, 0, 0)} FROM g"""

    return {
        "discount_distribution": discounts("product_id"),
        "discounts_by_manager": discounts("account_manager_id"),
        "renewals_due": f"""
WITH c AS ({UPSERT_CONTRACTS_SQL})
SELECT CAST(year(contract_end_date) AS INTEGER), CAST(month(contract_end_date) AS INTEGER), CAST(COUNT(*) AS BIGINT),
       CAST(SUM(net_contract_value) AS DECIMAL(38,2)), CAST(COUNT(*) FILTER (WHERE auto_renew_flag) AS BIGINT)
FROM c WHERE NOT cancelled_flag AND contract_end_date BETWEEN DATE '2025-12-31' AND DATE '2025-12-31' + INTERVAL 90 DAY
GROUP BY 1, 2""",
        "renewal_outcomes": outcomes("customer_segment"),
        "renewal_performance": outcomes("account_manager_id"),
        "support_volume": f"""
WITH t AS ({TICKET_FACTS_SQL}),
g AS (SELECT CAST(year(ticket_created_date) AS INTEGER) AS y, CAST(month(ticket_created_date) AS INTEGER) AS m,
             COUNT(*) AS n, COUNT(*) FILTER (WHERE escalation_flag) AS e,
             SUM(resolution_time_hours) AS rs, COUNT(resolution_time_hours) AS rn,
             SUM(satisfaction_score) AS ss, COUNT(satisfaction_score) AS sn
      FROM t GROUP BY 1, 2)
SELECT y, m, CAST(n AS BIGINT), {ratio('e', 'n', 4, 0, 0)}, {ratio('rs', 'rn', 2, 2, 0, 9)}, {ratio('ss', 'sn', 2, 2, 0, 9)} FROM g""",
        "manager_leaderboard": f"""
WITH rev AS ({REVENUE_MOVEMENTS_SQL}), c AS ({UPSERT_CONTRACTS_SQL}),
r AS (SELECT account_manager_id, CAST(SUM(recognized_revenue) AS DECIMAL(38,2)) AS rec, CAST(SUM(expansion_revenue) AS DECIMAL(38,2)) AS ex,
             CAST(SUM(contraction_revenue) AS DECIMAL(38,2)) AS co, CAST(SUM(churned_revenue) AS DECIMAL(38,2)) AS ch,
             CAST(SUM(leakage_amount) AS DECIMAL(38,2)) AS lk
      FROM rev WHERE account_manager_id IS NOT NULL GROUP BY 1),
d AS (SELECT account_manager_id, SUM(discount_percent) AS ds, COUNT(discount_percent) AS dn FROM c
      WHERE account_manager_id IS NOT NULL GROUP BY 1)
SELECT r.account_manager_id, rec, ch, lk, {ratio('rec + ex - co - ch', 'rec', 4)}, {ratio('ds', 'dn', 2, 2, 0, 7)},
       CAST(DENSE_RANK() OVER (ORDER BY rec DESC) AS INTEGER)
FROM r LEFT JOIN d USING (account_manager_id)""",
    }


# Reference SQL (DuckDB, raw tables as views) of the contract-book, manager and support analyses.
PORTFOLIO_SQL = _portfolio_sql()
