"""Dimension loads: calendar, regions, account managers, products and customers."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revwell.functions.dates import CALENDAR_END, CALENDAR_START, date_key
from revwell.functions.text import SEGMENTS, canonical, strip_ws
from revwell.operators.common import LoadResult, conflicting_keys, flag_present, reject_rows, with_rejects

# Longest calendar we build: keeps the calendar safe to broadcast to every task.
MAX_CALENDAR_DAYS = 200 * 366


def build_calendar(spark: SparkSession, start: dt.date = CALENDAR_START, end: dt.date = CALENDAR_END) -> DataFrame:
    """One row per day from ``start`` to ``end``, both included (the ``dim_date`` table).

    ISO week numbers with calendar years; month names unpadded.
    """
    days = (end - start).days + 1
    if days < 1 or days > MAX_CALENDAR_DAYS:
        raise ValueError(f"calendar of {days} days is out of range")
    d = F.date_add(F.lit(start), F.col("id").cast("int"))
    return (
        spark.range(0, days, numPartitions=1)
        .select(d.alias("full_date"))
        .select(
            date_key(F.col("full_date")).alias("date_id"),
            "full_date",
            F.dayofmonth("full_date").alias("day_of_month"),
            F.month("full_date").alias("month_number"),
            F.date_format("full_date", "MMMM").alias("month_name"),
            F.quarter("full_date").alias("quarter_number"),
            F.year("full_date").alias("year_number"),
            F.weekofyear("full_date").alias("week_number"),
            (F.last_day("full_date") == F.col("full_date")).alias("is_month_end"),
            F.dayofmonth(F.last_day("full_date")).alias("days_in_month"),
        )
    )


def _repeated(df: DataFrame, key: str) -> DataFrame:
    """Values of ``key`` held by two or more rows."""
    return df.where(F.col(key).isNotNull()).groupBy(key).count().where(F.col("count") > 1).select(key)


def _mark_repeated(df: DataFrame, key: str, flag: str) -> DataFrame:
    rep = _repeated(df, key).withColumn(flag, F.lit(True))
    return df.join(rep, key, "left").withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))


def load_regions(regions: DataFrame) -> LoadResult:
    """Regions with required names, declared widths and a unique region name."""
    r = _mark_repeated(regions, "region_name", "_dup_name")
    r = with_rejects(
        r,
        [
            ("not_null", F.col("region_name").isNull() | F.col("country").isNull()),
            ("too_long", (F.length("region_name") > 50) | (F.length("country") > 50)),
            ("duplicate_region_name", F.col("_dup_name")),
        ],
    )
    accepted = r.where(F.col("_rule").isNull()).select(*regions.columns)
    return LoadResult(accepted, reject_rows(r, "regions", "region_id"))


def load_account_managers(managers: DataFrame, regions: DataFrame) -> LoadResult:
    """Managers with required name and email, declared widths, a known region and a unique email (case-sensitive)."""
    m = _mark_repeated(managers, "manager_email", "_dup_email")
    m = flag_present(m, regions, "region_id", "region_id", "_region_ok")
    m = with_rejects(
        m,
        [
            ("not_null", F.col("manager_name").isNull() | F.col("manager_email").isNull()),
            (
                "too_long",
                (F.length("manager_name") > 100) | (F.length("team_name") > 100) | (F.length("manager_email") > 150),
            ),
            ("unknown_region", ~F.col("_region_ok")),
            ("duplicate_manager_email", F.col("_dup_email")),
        ],
    )
    accepted = m.where(F.col("_rule").isNull()).select(*managers.columns)
    return LoadResult(accepted, reject_rows(m, "account_managers", "account_manager_id"))


def load_products(products: DataFrame) -> LoadResult:
    """Products with required name, category and price, declared widths and a non-negative list price."""
    p = with_rejects(
        products,
        [
            (
                "not_null",
                F.col("product_name").isNull() | F.col("product_category").isNull() | F.col("list_price").isNull(),
            ),
            (
                "too_long",
                (F.length("product_category") > 50)
                | (F.length("pricing_model") > 50)
                | (F.length("product_name") > 100),
            ),
            ("negative_list_price", F.col("list_price") < 0),
        ],
    )
    accepted = p.where(F.col("_rule").isNull()).select(*products.columns)
    return LoadResult(accepted, reject_rows(p, "products", "product_id"))


def load_reference_dimensions(regions: DataFrame, managers: DataFrame, products: DataFrame) -> dict[str, LoadResult]:
    """Load the three fixed dimensions, keyed by their star table name."""
    return {
        "dim_region": load_regions(regions),
        "dim_account_manager": load_account_managers(managers, regions),
        "dim_product": load_products(products),
    }


def reference_load_summary(
    regions: DataFrame, managers: DataFrame, products: DataFrame, loads: dict[str, LoadResult]
) -> DataFrame:
    """Per dimension: loaded and rejected row counts, adding up to the source rows."""
    sources = {"dim_region": regions, "dim_account_manager": managers, "dim_product": products}
    counts = None
    for name, src in sources.items():
        part = (
            src.select(F.lit(name).alias("table_name"), F.lit(0).alias("loaded"))
            .unionByName(loads[name].accepted.select(F.lit(name).alias("table_name"), F.lit(1).alias("loaded")))
        )
        counts = part if counts is None else counts.unionByName(part)
    return counts.groupBy("table_name").agg(
        F.sum("loaded").cast("long").alias("loaded_rows"),
        (F.count_if(F.col("loaded") == 0) - F.sum("loaded")).cast("long").alias("rejected_rows"),
    )


CUSTOMER_COLUMNS = (
    "customer_id",
    "customer_name",
    "customer_segment",
    "industry",
    "employee_count",
    "annual_revenue_band",
    "region_id",
    "account_manager_id",
    "signup_date",
)


def load_customers(customers: DataFrame, regions: DataFrame, managers: DataFrame) -> LoadResult:
    """Clean and validate CRM accounts into ``dim_customer``.

    Whole-row repeats count once; an id still carrying different rows is rejected
    outright.  Names are trimmed (case and Unicode kept); segments are trimmed and
    spelled canonically when they match ignoring case, with space and hyphen alike.
    """
    d = customers.distinct()
    conflicts = conflicting_keys(d, "customer_id").withColumn("_conflict", F.lit(True))
    c = (
        d.join(conflicts, "customer_id", "left")
        .withColumn("customer_name", strip_ws(F.col("customer_name")))
        .withColumn("customer_segment", canonical(F.col("customer_segment"), SEGMENTS, keep_other=True, space_is_hyphen=True))
    )
    c = flag_present(c, regions, "region_id", "region_id", "_region_ok")
    c = flag_present(c, managers, "account_manager_id", "account_manager_id", "_manager_ok")
    c = with_rejects(
        c,
        [
            ("conflicting_rows", F.col("_conflict")),
            ("name_too_long", F.length("customer_name") > 150),
            ("segment_too_long", F.length("customer_segment") > 50),
            ("unknown_region", ~F.coalesce(F.col("_region_ok"), F.lit(False))),
            ("unknown_manager", ~F.col("_manager_ok")),
            ("negative_employee_count", F.col("employee_count") < 0),
        ],
    )
    accepted = c.where(F.col("_rule").isNull()).select(*CUSTOMER_COLUMNS)
    return LoadResult(accepted, reject_rows(c, "customers", "customer_id"))


# Reference SQL (DuckDB, raw tables as views): the accepted customers.
LOAD_CUSTOMERS_SQL = r"""
WITH d AS (SELECT DISTINCT * FROM customers),
conflicts AS (SELECT customer_id FROM d GROUP BY customer_id HAVING COUNT(*) > 1),
cleaned AS (
  SELECT customer_id,
         regexp_replace(customer_name, '^\s+|\s+$', '', 'g') AS customer_name,
         CASE replace(lower(regexp_replace(customer_segment, '^\s+|\s+$', '', 'g')), ' ', '-')
           WHEN 'enterprise' THEN 'Enterprise' WHEN 'mid-market' THEN 'Mid-Market' WHEN 'smb' THEN 'SMB'
           ELSE regexp_replace(customer_segment, '^\s+|\s+$', '', 'g') END AS customer_segment,
         industry, employee_count, annual_revenue_band, region_id, account_manager_id, signup_date
  FROM d WHERE customer_id NOT IN (SELECT customer_id FROM conflicts))
SELECT * FROM cleaned
WHERE length(customer_name) <= 150 AND length(customer_segment) <= 50
  AND region_id IN (SELECT region_id FROM regions)
  AND (account_manager_id IS NULL OR account_manager_id IN (SELECT account_manager_id FROM account_managers))
  AND (employee_count IS NULL OR employee_count >= 0)
"""

# Reference SQL (DuckDB, raw tables as views): loaded and rejected rows of the fixed dimensions.
LOAD_REFERENCE_DIMENSIONS_SQL = """
WITH r AS (
  SELECT *, region_name IS NULL OR country IS NULL OR length(region_name) > 50 OR length(country) > 50
            OR region_name IN (SELECT region_name FROM regions GROUP BY 1 HAVING COUNT(*) > 1) AS bad
  FROM regions),
m AS (
  SELECT *, manager_name IS NULL OR manager_email IS NULL OR length(manager_name) > 100 OR length(team_name) > 100
            OR length(manager_email) > 150
            OR (region_id IS NOT NULL AND region_id NOT IN (SELECT region_id FROM regions WHERE region_id IS NOT NULL))
            OR manager_email IN (SELECT manager_email FROM account_managers GROUP BY 1 HAVING COUNT(*) > 1) AS bad
  FROM account_managers),
p AS (
  SELECT *, product_name IS NULL OR product_category IS NULL OR list_price IS NULL OR length(product_category) > 50
            OR length(pricing_model) > 50 OR length(product_name) > 100 OR list_price < 0 AS bad
  FROM products)
SELECT 'dim_region', CAST(COUNT(*) FILTER (WHERE NOT COALESCE(bad, false)) AS BIGINT), CAST(COUNT(*) FILTER (WHERE COALESCE(bad, false)) AS BIGINT) FROM r
UNION ALL SELECT 'dim_account_manager', CAST(COUNT(*) FILTER (WHERE NOT COALESCE(bad, false)) AS BIGINT), CAST(COUNT(*) FILTER (WHERE COALESCE(bad, false)) AS BIGINT) FROM m
UNION ALL SELECT 'dim_product', CAST(COUNT(*) FILTER (WHERE NOT COALESCE(bad, false)) AS BIGINT), CAST(COUNT(*) FILTER (WHERE COALESCE(bad, false)) AS BIGINT) FROM p
"""
