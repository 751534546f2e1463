"""One additive table over all facts, from which every monthly KPI can be added up for any mix of dimensions."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from revwell.functions.dates import date_key
from revwell.functions.decimals import MONEY_SUM, exact_ratio, sql_exact_ratio
from revwell.operators.billing import PAYMENT_FACTS_SQL, SETTLE_INVOICES_SQL
from revwell.operators.contracts import DERIVE_RENEWALS_SQL, UPSERT_CONTRACTS_SQL
from revwell.operators.dimensions import LOAD_CUSTOMERS_SQL
from revwell.operators.kpis import MONTH, nrr_ratio
from revwell.operators.reporting import filter_rows
from revwell.operators.signals import signals_base_sql

DIMENSIONS = ("year_number", "month_number", "region_id", "customer_segment", "product_id", "account_manager_id")

#: The measures, in the order of the table's columns, with their types.
MEASURES = {
    "recognized_revenue": MONEY_SUM,
    "expansion_revenue": MONEY_SUM,
    "contraction_revenue": MONEY_SUM,
    "churned_revenue": MONEY_SUM,
    "leakage_amount": MONEY_SUM,
    "at_risk_revenue": MONEY_SUM,
    "health_score_sum": MONEY_SUM,
    "revenue_rows": "long",
    "contract_count": "long",
    "contract_value": MONEY_SUM,
    "net_contract_value": MONEY_SUM,
    "discount_percent_sum": MONEY_SUM,
    "weighted_discount_sum": DecimalType(38, 4),
    "renewal_count": "long",
    "churned_count": "long",
    "renewable_revenue": MONEY_SUM,
    "renewed_revenue": MONEY_SUM,
    "total_collected": MONEY_SUM,
    "collected_days": MONEY_SUM,
}


def kpi_cube(
    revenue: DataFrame,
    risk_and_health: DataFrame,
    contracts: DataFrame,
    renewals: DataFrame,
    payments: DataFrame,
    invoices: DataFrame,
    customers: DataFrame,
    min_flags: int = 2,
) -> DataFrame:
    """Sums per month, region, segment, product and account manager, of which every KPI is a sum or a ratio.

    Each source row counts for one contract, whose product, manager and customer
    place it.  Every fact is first summed per contract and month, so what meets the
    contract's attributes is small, and no join multiplies a measure.
    """

    def part(df: DataFrame, contract: str, month: Column, **sums: Column) -> DataFrame:
        grouped = df.groupBy(F.col(contract).alias("contract_id"), F.floor(month / 100).alias("month"))
        return grouped.agg(*(F.sum(value).alias(name) for name, value in sums.items()))

    one = F.lit(1)
    paid = payments.where((F.col("payment_status") == "Paid") & F.col("payment_date").isNotNull()).join(
        invoices.select("invoice_id", "contract_id"), "invoice_id"
    )
    parts = [
        part(revenue, "contract_id", F.col("date_id"), **{c: F.col(c) for c in list(MEASURES)[:5]}),
        part(
            risk_and_health,
            "contract_id",
            F.col("date_id"),
            at_risk_revenue=F.when(F.col("risk_flag_count") >= min_flags, F.col("recognized_revenue")),
            health_score_sum=F.col("customer_health_score"),
            revenue_rows=one,
        ),
        part(
            contracts,
            "contract_id",
            date_key(F.col("contract_start_date")),
            contract_count=one,
            contract_value=F.col("contract_value"),
            net_contract_value=F.col("net_contract_value"),
            discount_percent_sum=F.col("discount_percent"),
            weighted_discount_sum=F.col("contract_value") * F.col("discount_percent"),
        ),
        part(
            renewals,
            "previous_contract_id",
            date_key(F.col("renewal_date")),
            renewal_count=one,
            churned_count=(F.col("renewal_status") == "Churned").cast("int"),
            renewable_revenue=F.col("previous_contract_value"),
            renewed_revenue=F.col("renewed_contract_value"),
        ),
        part(
            paid,
            "contract_id",
            date_key(F.col("payment_date")),
            total_collected=F.col("payment_amount"),
            collected_days=F.col("payment_amount") * F.col("days_to_pay"),
        ),
    ]
    owners = contracts.select("contract_id", "customer_id", "product_id", "account_manager_id").join(
        customers.select("customer_id", "region_id", "customer_segment"), "customer_id", "left"
    )
    rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts).join(owners, "contract_id", "left")
    year, month = F.floor(F.col("month") / 100).cast("int"), (F.col("month") % 100).cast("int")
    return rows.withColumns({"year_number": year, "month_number": month}).groupBy(*DIMENSIONS).agg(
        *(F.coalesce(F.sum(name), F.lit(0)).cast(kind).alias(name) for name, kind in MEASURES.items())
    )


def all_kpis(cube: DataFrame, by: Sequence[str] = MONTH, filters: Mapping[str, object] | None = None) -> DataFrame:
    """All eight KPIs for any of the cube's dimensions; every ratio is formed from the group's own sums.

    ``filters`` are ``date_from`` and ``date_to``, both compared with the month's first
    day, and values (or lists of them) of the cube's dimensions. A ratio without a
    base is null: a group with no renewals has no renewal rate.
    """
    rows = filter_rows(cube.withColumn("_month", F.make_date("year_number", "month_number", F.lit(1))), filters, "_month")
    sums = rows.groupBy(*by).agg(*(F.sum(name).cast(kind).alias(name) for name, kind in MEASURES.items()))
    base, expansion, contraction, churned, leaked = (F.col(name) for name in list(MEASURES)[:5])
    return sums.select(
        *by,
        "recognized_revenue",
        (contraction + churned + leaked).cast(MONEY_SUM).alias("total_leakage"),
        nrr_ratio(base, expansion, contraction, churned).alias("nrr"),
        exact_ratio(F.col("renewed_revenue"), F.col("renewable_revenue"), 4).alias("gross_renewal_rate"),
        exact_ratio(churned, base, 4).alias("churn_rate"),
        "at_risk_revenue",
        exact_ratio(F.col("at_risk_revenue"), base, 4).alias("at_risk_revenue_pct"),
        exact_ratio(F.col("discount_percent_sum"), F.col("contract_count"), 2, 2, 0, precision=7).alias("avg_discount_percent"),
        exact_ratio(F.col("weighted_discount_sum"), F.col("contract_value"), 2, 4, 2, precision=7).alias("weighted_discount_percent"),
        exact_ratio(F.col("collected_days"), F.col("total_collected"), 2, 2, 2, precision=7).alias("dso_days"),
        exact_ratio(F.col("health_score_sum"), F.col("revenue_rows"), 2, 2, 0, precision=5).alias("avg_health_score"),
    )


def _kpi_cube_sql() -> str:
    blocks = {
        "revenue": ("SELECT contract_id, date_id // 100 AS m, " + ", ".join(f"{c} AS {c}" for c in list(MEASURES)[:5]) + " FROM rev"),
        "risk": """SELECT contract_id, date_id // 100 AS m,
                     CASE WHEN low_usage_flag + payment_risk_flag + support_risk_flag + upcoming_renewal_flag >= 2
                          THEN recognized_revenue ELSE 0 END AS at_risk_revenue,
                     CAST(CAST((2 * hn + hd) // (2 * hd) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(5,2)) AS health_score_sum, 1 AS revenue_rows
                   FROM h""",
        "contract": """SELECT contract_id, year(contract_start_date) * 100 + month(contract_start_date) AS m, 1 AS contract_count,
                         contract_value, net_contract_value, discount_percent AS discount_percent_sum,
                         contract_value * discount_percent AS weighted_discount_sum
                       FROM con""",
        "renewal": """SELECT previous_contract_id AS contract_id, year(renewal_date) * 100 + month(renewal_date) AS m, 1 AS renewal_count,
                        CASE WHEN renewal_status = 'Churned' THEN 1 ELSE 0 END AS churned_count,
                        previous_contract_value AS renewable_revenue, COALESCE(renewed_contract_value, 0) AS renewed_revenue
                      FROM ren2""",
        "payment": """SELECT inv.contract_id, year(payment_date) * 100 + month(payment_date) AS m, payment_amount AS total_collected,
                        payment_amount * days_to_pay AS collected_days
                      FROM pay JOIN inv USING (invoice_id) WHERE payment_status = 'Paid' AND payment_date IS NOT NULL""",
    }
    kinds = {"long": "BIGINT"}
    sums = ", ".join(
        f"CAST(COALESCE(SUM(every.{n}), 0) AS {kinds.get(k) or f'DECIMAL({k.precision},{k.scale})'}) AS {n}" for n, k in MEASURES.items()
    )
    return f"""{signals_base_sql()},
con AS ({UPSERT_CONTRACTS_SQL}), ren2 AS ({DERIVE_RENEWALS_SQL}), pay AS ({PAYMENT_FACTS_SQL}), inv AS ({SETTLE_INVOICES_SQL}),
cust AS ({LOAD_CUSTOMERS_SQL}),
every AS ({" UNION ALL BY NAME ".join(f"({sql})" for sql in blocks.values())})
SELECT CAST(m // 100 AS INTEGER), CAST(m % 100 AS INTEGER), region_id, customer_segment, product_id, con.account_manager_id, {sums}
FROM every JOIN con USING (contract_id) JOIN cust ON cust.customer_id = con.customer_id GROUP BY 1, 2, 3, 4, 5, 6
"""


# Reference SQL (DuckDB, raw tables as views): all source rows of the cube in one union.
KPI_CUBE_SQL = _kpi_cube_sql()


def _kpi_overview_sql() -> str:
    sums = ", ".join(f"SUM({name}) AS {name}" for name in MEASURES)
    kept = "recognized_revenue + expansion_revenue - contraction_revenue - churned_revenue"
    return f"""
WITH cube({", ".join([*DIMENSIONS, *MEASURES])}) AS ({KPI_CUBE_SQL}),
s AS (SELECT year_number, region_id, customer_segment, {sums} FROM cube GROUP BY ALL)
SELECT year_number, region_id, customer_segment, recognized_revenue, contraction_revenue + churned_revenue + leakage_amount,
       {sql_exact_ratio(kept, 'recognized_revenue', 4)}, {sql_exact_ratio('renewed_revenue', 'renewable_revenue', 4)},
       {sql_exact_ratio('churned_revenue', 'recognized_revenue', 4)}, at_risk_revenue,
       {sql_exact_ratio('at_risk_revenue', 'recognized_revenue', 4)},
       {sql_exact_ratio('discount_percent_sum', 'contract_count', 2, 2, 0, 7)},
       {sql_exact_ratio('weighted_discount_sum', 'contract_value', 2, 4, 2, 7)},
       {sql_exact_ratio('collected_days', 'total_collected', 2, 2, 2, 7)},
       {sql_exact_ratio('health_score_sum', 'revenue_rows', 2, 2, 0, 5)}
FROM s"""


# Reference SQL (DuckDB, raw tables as views): the eight KPIs per year, region and segment.
KPI_OVERVIEW_SQL = _kpi_overview_sql()
