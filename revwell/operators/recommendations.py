"""Products to offer to a customer, from what customers with the same products have."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from revwell.functions.decimals import exact_ratio, sql_exact_ratio
from revwell.operators.contracts import UPSERT_CONTRACTS_SQL

#: Counts of customers as decimals whose quotients keep 19 places: unequal shares among up to 3 billion customers stay unequal.
COUNT = DecimalType(19, 0)


def product_recommendations(baskets: DataFrame, products: DataFrame, per_customer: int = 3) -> DataFrame:
    """The ``per_customer`` products that each customer lacks and most likely wants, with the held product that says so.

    A candidate scores the highest share, over the products held, of that product's
    customers who also have the candidate; ties go to lower ids.  Only active products
    are offered.  ``baskets`` comes from ``customer_baskets`` and is read more than once.
    Customers with the same products are counted and served as one basket, so work
    beyond that grows with the variety of baskets, not with customers.
    """
    kinds = baskets.groupBy("held").agg(F.count(F.lit(1)).alias("customers"))
    one = kinds.select("held", "customers", F.explode("held").alias("because_of"))
    together = one.select("because_of", "customers", F.explode("held").alias("product_id")).groupBy("because_of", "product_id")
    pairs = together.agg(F.sum("customers").alias("both"))
    holders = pairs.where("because_of = product_id").select("because_of", F.col("both").alias("holders"))
    active = products.where("active_flag").select("product_id")
    offers = pairs.where("because_of != product_id").join(active, "product_id", "left_semi").join(holders, "because_of")
    share = (F.col("both").cast(COUNT) / F.col("holders").cast(COUNT)).alias("share")
    best = F.max(F.struct(share, (-F.col("because_of")).alias("last"), "both", "holders")).alias("best")
    scored = (
        one.select("held", "because_of")
        .join(offers, "because_of")
        .where(~F.array_contains("held", F.col("product_id")))
        .groupBy("held", "product_id")
        .agg(best)
    )
    order = Window.partitionBy("held").orderBy(F.desc("best.share"), "product_id")
    chosen = scored.withColumn("recommendation_rank", F.row_number().over(order)).where(F.col("recommendation_rank") <= per_customer)
    return baskets.join(chosen, "held").select(
        "customer_id",
        "recommendation_rank",
        "product_id",
        exact_ratio(F.col("best.both"), F.col("best.holders"), 4, 0, 0).alias("score"),
        (-F.col("best.last")).alias("because_of_product_id"),
    )


def customer_baskets(contracts: DataFrame) -> DataFrame:
    """``customer_id, held``: the products that each customer has or had a contract for, in order of id."""
    return contracts.groupBy("customer_id").agg(F.array_sort(F.collect_set("product_id")).alias("held"))


# Reference SQL (DuckDB, raw tables as views): all pairs of products per customer.
PRODUCT_RECOMMENDATIONS_SQL = f"""
WITH h AS (SELECT DISTINCT customer_id, product_id FROM ({UPSERT_CONTRACTS_SQL})),
n AS (SELECT product_id AS a, COUNT(*) AS d FROM h GROUP BY 1),
pairs AS (SELECT x.product_id AS a, y.product_id AS b, COUNT(*) AS n FROM h x JOIN h y USING (customer_id) GROUP BY ALL),
s AS (SELECT customer_id, a, b, n, d, CAST(n AS DOUBLE) / d AS share
      FROM h JOIN pairs ON a = product_id JOIN n USING (a) JOIN products p ON p.product_id = b AND active_flag
      WHERE (customer_id, b) NOT IN (SELECT (customer_id, product_id) FROM h)),
best AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY customer_id, b ORDER BY share DESC, a) AS k FROM s),
r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY customer_id ORDER BY share DESC, b) AS rank FROM best WHERE k = 1)
SELECT customer_id, rank, b, {sql_exact_ratio("n", "d", 4, 0, 0)}, a FROM r WHERE rank <= 3
"""
