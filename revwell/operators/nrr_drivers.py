"""What moved net revenue retention from one month to the next."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revwell.functions.dates import month_key_index
from revwell.functions.decimals import MONEY_SUM, exact_ratio, sql_exact_ratio, sum_money
from revwell.operators.dimensions import LOAD_CUSTOMERS_SQL
from revwell.operators.revenue import REVENUE_MOVEMENTS_SQL

#: Movements and the sign with which they enter retention.
MOVEMENTS = {"expansion": 1, "contraction": -1, "churn": -1}


def nrr_drivers(revenue: DataFrame, customers: DataFrame) -> DataFrame:
    """Per month, each region's, segment's and product's part in the change of net revenue retention.

    A contribution is a member's movement as a share of all recognized revenue, less
    that share a month earlier; those of one dimension add up to the change.  Rank 1
    is the heaviest drag.  Only months that have revenue, and had it the month before, appear.
    """
    sums = {
        "expansion": F.col("expansion_revenue"),
        "contraction": F.col("contraction_revenue"),
        "churn": F.col("churned_revenue"),
        "base": F.col("recognized_revenue"),
    }
    per_customer = revenue.groupBy("customer_id", "product_id", month_key_index(F.col("date_id")).alias("month")).agg(
        *(sum_money(c).alias(name) for name, c in sums.items())
    )
    cells = (
        per_customer.join(customers.select("customer_id", "region_id", "customer_segment"), "customer_id", "left")
        .groupBy("month", "region_id", "customer_segment", "product_id")
        .agg(*(sum_money(F.col(name)).alias(name) for name in sums))
    )
    bases = cells.groupBy("month").agg(sum_money(F.col("base")).alias("base")).where("base != 0")
    before = bases.select((F.col("month") + 1).alias("month"), F.col("base").alias("previous_base"))
    members = {"region": "region_id", "segment": "customer_segment", "product": "product_id"}
    parts = [
        F.struct(F.lit(d).alias("dimension"), F.col(c).cast("string").alias("member"), F.lit(m).alias("movement"), F.col(m).alias("value"))
        for d, c in members.items()
        for m in MOVEMENTS
    ]
    # a movement counts for its own month, and as the earlier one for the next
    moves = cells.select("month", F.explode(F.array(*parts)).alias("part")).select("month", "part.*").where("value != 0")
    moves = moves.select("*", F.explode(F.array(F.lit(0), F.lit(1))).alias("later"))
    amounts = moves.groupBy((F.col("month") + F.col("later")).alias("month"), "dimension", "member", "movement").agg(
        *(
            F.sum(F.when(F.col("later") == later, F.col("value")).otherwise(0)).cast(MONEY_SUM).alias(name)
            for later, name in enumerate(("amount", "previous_amount"))
        )
    )
    rows = amounts.where("amount != 0 OR previous_amount != 0").join(bases.join(before, "month"), "month")
    change = F.col("amount") * F.col("previous_base") - F.col("previous_amount") * F.col("base")
    signed = F.when(F.col("movement") == "expansion", change).otherwise(-change)
    rows = rows.withColumn("contribution", exact_ratio(signed, F.col("base") * F.col("previous_base"), 6, 4, 4, precision=38))
    return rows.select(
        F.floor(F.col("month") / 12).cast("int").alias("year_number"),
        (F.col("month") % 12 + 1).cast("int").alias("month_number"),
        "dimension",
        "member",
        "movement",
        "amount",
        "previous_amount",
        "contribution",
        F.rank().over(Window.partitionBy("month", "dimension").orderBy("contribution")).alias("driver_rank"),
    )


# Reference SQL (DuckDB, raw tables as views): each month joined to the one before.
NRR_DRIVERS_SQL = f"""
WITH r AS (SELECT r.*, date_id // 10000 * 12 + date_id // 100 % 100 - 1 AS mi, region_id, customer_segment
           FROM ({REVENUE_MOVEMENTS_SQL}) r LEFT JOIN ({LOAD_CUSTOMERS_SQL}) c USING (customer_id)),
base AS (SELECT mi, SUM(recognized_revenue) AS base FROM r GROUP BY 1 HAVING base <> 0),
d AS (SELECT *, 'region' AS dim, CAST(region_id AS VARCHAR) AS member FROM r
      UNION ALL SELECT *, 'segment', customer_segment FROM r UNION ALL SELECT *, 'product', CAST(product_id AS VARCHAR) FROM r),
v AS (SELECT mi, dim, member, 'expansion' AS movement, 1 AS sign, SUM(expansion_revenue) AS a FROM d GROUP BY ALL
      UNION ALL SELECT mi, dim, member, 'contraction', -1, SUM(contraction_revenue) FROM d GROUP BY ALL
      UNION ALL SELECT mi, dim, member, 'churn', -1, SUM(churned_revenue) FROM d GROUP BY ALL),
p AS (SELECT mi + 1 AS mi, dim, member, movement, sign, a FROM v),
j AS (SELECT mi, dim, member, movement, sign, COALESCE(v.a, 0) AS a, COALESCE(p.a, 0) AS pa
      FROM v FULL JOIN p USING (mi, dim, member, movement, sign) WHERE COALESCE(v.a, 0) <> 0 OR COALESCE(p.a, 0) <> 0),
k AS (SELECT j.*, CAST(a * 100 AS HUGEINT) AS ca, CAST(pa * 100 AS HUGEINT) AS cpa, CAST(b.base * 100 AS HUGEINT) AS b, CAST(q.base * 100 AS HUGEINT) AS pb
      FROM j JOIN base b USING (mi) JOIN base q ON q.mi = j.mi - 1),
c AS (SELECT *, {sql_exact_ratio("sign * (ca * pb - cpa * b)", "b * pb", 6, 0, 0, 38)} AS contribution FROM k)
SELECT mi // 12, mi % 12 + 1, dim, member, movement, a, pa, contribution, RANK() OVER (PARTITION BY mi, dim ORDER BY contribution) FROM c
"""
