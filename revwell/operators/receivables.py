"""Billing and collection analyses: realized against contracted revenue, the
cash waterfall, collection rates, billing errors, receivables-based DSO,
slow payers and receivables aging."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revwell.functions.dates import AS_OF, date_key, lit_date, month_index
from revwell.functions.decimals import MONEY_SUM, exact_ratio, sum_money, sum_money_or_zero
from revwell.functions.frames import with_totals
from revwell.operators.billing import collected
from revwell.operators.kpis import MONTH
from revwell.operators.reporting import month_spine


def _invoiced_and_collected_to(invoices: DataFrame, payments: DataFrame, as_of: dt.date) -> tuple[DataFrame, DataFrame]:
    """Invoices dated by ``as_of`` and the Paid/Partial money on them received by ``as_of``."""
    a = lit_date(as_of)
    inv = invoices.where(F.col("invoice_date") <= a)
    cash = collected(payments).where(F.col("payment_date") <= a).join(inv.select("invoice_id", "contract_id"), "invoice_id")
    return inv, cash


def contracted_vs_realized(
    contracts: DataFrame, schedule: DataFrame, invoices: DataFrame, payments: DataFrame, as_of: dt.date = AS_OF
) -> DataFrame:
    """Per contract: revenue contracted to date against what was billed and collected (strict leakage)."""
    cutoff = date_key(lit_date(as_of))
    contracted = (
        schedule.where(F.col("date_id") <= cutoff)
        .groupBy("contract_id")
        .agg(sum_money(F.col("monthly_revenue")).alias("contracted_to_date"))
    )
    inv, cash = _invoiced_and_collected_to(invoices, payments, as_of)
    invoiced = inv.groupBy("contract_id").agg(sum_money(F.col("invoice_amount")).alias("_invoiced"))
    got = cash.groupBy("contract_id").agg(sum_money(F.col("payment_amount")).alias("_collected"))
    zero = F.lit(0).cast(MONEY_SUM)
    r = (
        contracts.select("contract_id", "customer_id")
        .join(contracted, "contract_id")
        .join(invoiced, "contract_id", "left")
        .join(got, "contract_id", "left")
        .withColumn("invoiced_to_date", F.coalesce(F.col("_invoiced"), zero))
        .withColumn("collected_to_date", F.coalesce(F.col("_collected"), zero))
    )
    return r.select(
        "contract_id",
        "customer_id",
        "contracted_to_date",
        "invoiced_to_date",
        "collected_to_date",
        (F.col("contracted_to_date") - F.col("invoiced_to_date")).cast(MONEY_SUM).alias("unbilled"),
        (F.col("invoiced_to_date") - F.col("collected_to_date")).cast(MONEY_SUM).alias("uncollected"),
        (F.col("contracted_to_date") - F.col("collected_to_date")).cast(MONEY_SUM).alias("leakage"),
    )


def revenue_waterfall(contracts: DataFrame, invoices: DataFrame, payments: DataFrame, as_of: dt.date = AS_OF) -> DataFrame:
    """Gross value, less discount, unbilled and uncollected, down to cash collected."""
    started = contracts.where(F.col("contract_start_date") <= lit_date(as_of))
    values = started.agg(
        sum_money_or_zero(F.col("contract_value")).alias("gross"),
        sum_money_or_zero(F.col("net_contract_value")).alias("net"),
    )
    inv, cash = _invoiced_and_collected_to(invoices.join(started.select("contract_id"), "contract_id", "left_semi"), payments, as_of)
    billed = inv.agg(sum_money_or_zero(F.col("invoice_amount")).alias("billed"))
    got = cash.agg(sum_money_or_zero(F.col("payment_amount")).alias("collected"))
    row = with_totals(values, billed, got)
    g, n, b, c = F.col("gross"), F.col("net"), F.col("billed"), F.col("collected")
    steps = [
        (1, "gross_value", g, g),
        (2, "discount", -(g - n), n),
        (3, "unbilled", -(n - b), b),
        (4, "uncollected", -(b - c), c),
        (5, "cash", c, c),
    ]
    arr = F.array(
        *[
            F.struct(
                F.lit(order).alias("step_order"),
                F.lit(name).alias("step"),
                amount.cast(MONEY_SUM).alias("amount"),
                running.cast(MONEY_SUM).alias("running_total"),
            )
            for order, name, amount, running in steps
        ]
    )
    return row.select(F.explode(arr).alias("_s")).select("_s.*")


def invoice_payment_variance(settled_invoices: DataFrame, by: Sequence[str] = MONTH) -> DataFrame:
    """Per invoice month, or group of ``by``: invoiced, collected and uncollected amounts and the collection rate."""
    g = (
        settled_invoices.withColumns({"year_number": F.year("invoice_date"), "month_number": F.month("invoice_date")})
        .groupBy(*by)
        .agg(
            sum_money(F.col("invoice_amount")).alias("invoiced"),
            sum_money(F.col("paid_amount")).alias("collected"),
            sum_money(F.col("outstanding_amount")).alias("uncollected"),
        )
    )
    return g.select(
        *by, "invoiced", "collected", "uncollected", exact_ratio(F.col("collected"), F.col("invoiced"), 4).alias("collection_rate")
    )


def billing_errors(
    contracts: DataFrame,
    billing_schedule: DataFrame,
    invoices: DataFrame,
    as_of: dt.date = AS_OF,
    tolerance: str = "1.00",
) -> DataFrame:
    """Ended contracts whose scheduled or actual billing departs from what it should be by more than ``tolerance``."""
    ended = contracts.where(F.col("contract_end_date") <= lit_date(as_of)).select(
        "contract_id", "billing_frequency", "net_contract_value"
    )
    scheduled = billing_schedule.groupBy("contract_id").agg(F.sum("invoice_amount").alias("_scheduled"))
    billed = invoices.groupBy("contract_id").agg(F.sum("invoice_amount").alias("_billed"))
    zero = F.lit(0).cast(MONEY_SUM)
    r = (
        ended.join(scheduled, "contract_id", "left")
        .join(billed, "contract_id", "left")
        .withColumn("scheduled_total", F.coalesce(F.col("_scheduled").cast(MONEY_SUM), zero))
        .withColumn("billed_total", F.coalesce(F.col("_billed").cast(MONEY_SUM), zero))
        .withColumn("schedule_gap", (F.col("scheduled_total") - F.col("net_contract_value")).cast(MONEY_SUM))
        .withColumn("billing_gap", (F.col("billed_total") - F.col("scheduled_total")).cast(MONEY_SUM))
    )
    tol = F.lit(Decimal(tolerance))
    return r.where((F.abs("schedule_gap") > tol) | (F.abs("billing_gap") > tol)).select(
        "contract_id", "billing_frequency", "net_contract_value", "scheduled_total", "billed_total", "schedule_gap", "billing_gap"
    )


def dso_receivables(invoices: DataFrame, payments: DataFrame, calendar: DataFrame) -> DataFrame:
    """Textbook DSO: month-end receivables / the month's billings x days in the month.

    A payment reduces receivables from the later of its invoice's month and its
    own month, so receivables are running sums of monthly billed and collected
    amounts; the running sums are windows over a month spine (one row per month).
    """
    inv_month = month_index(F.col("invoice_date"))
    billed = invoices.groupBy(inv_month.alias("_mi")).agg(F.sum("invoice_amount").alias("_billed"))
    cash = collected(payments).where(F.col("payment_date").isNotNull()).join(
        invoices.select("invoice_id", "invoice_date"), "invoice_id"
    )
    paid = cash.groupBy(F.greatest(inv_month, month_index(F.col("payment_date"))).alias("_mi")).agg(
        F.sum("payment_amount").alias("_paid")
    )
    rng = invoices.agg(F.trunc(F.min("invoice_date"), "MM").alias("_first"), F.trunc(F.max("invoice_date"), "MM").alias("_last"))
    spine = month_spine(rng)
    days = calendar.where(F.col("day_of_month") == 1).select(*MONTH, "days_in_month")
    upto = Window.orderBy("_mi").rowsBetween(Window.unboundedPreceding, 0)
    zero = F.lit(0)
    # Payments made in months before the first invoice month cannot exist (they follow their invoice).
    m = (
        spine.join(billed, "_mi", "left")
        .join(paid, "_mi", "left")
        .join(F.broadcast(days), MONTH, "left")
        .withColumn("billings", F.coalesce(F.col("_billed"), zero).cast(MONEY_SUM))
        .withColumn(
            "receivables",
            (F.sum(F.coalesce(F.col("_billed"), zero)).over(upto) - F.sum(F.coalesce(F.col("_paid"), zero)).over(upto)).cast(
                MONEY_SUM
            ),
        )
    )
    days_in = F.coalesce(F.col("days_in_month"), F.dayofmonth(F.last_day("month_start"))).cast("int")
    return m.select(
        *MONTH,
        "receivables",
        "billings",
        days_in.alias("days_in_month"),
        exact_ratio(F.col("receivables") * days_in, F.col("billings"), 2, 2, 2, precision=9).alias("dso_days"),
    )


def slow_payers(payments: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` customers with the highest amount-weighted days to pay (a top-k report)."""
    paid = collected(payments).where(F.col("days_to_pay").isNotNull())
    g = paid.groupBy("customer_id").agg(
        sum_money(F.col("payment_amount")).alias("total_paid"),
        F.sum(F.col("payment_amount") * F.col("days_to_pay")).alias("_weighted"),
    ).where(F.col("total_paid") != 0)
    # Order by the exact quotient, by long division: its whole part and 24 decimals, which
    # tell any two quotients of totals below 10^12 cents apart.
    keyed = g.selectExpr(
        "*",
        "cast(abs(total_paid) * 100 as decimal(26,0)) AS _d",
        "cast(_weighted * 100 * sign(total_paid) as decimal(26,0)) AS _r0",
    )
    for digits in range(2):
        keyed = keyed.selectExpr("*", f"cast((_r{digits} % _d) * 1000000000000 as decimal(38,0)) AS _r{digits + 1}")
    keyed = keyed.selectExpr("*", *(f"_r{i} div _d AS _q{i}" for i in range(3)))
    order = [F.col("_q0").desc(), F.col("_q1").desc(), F.col("_q2").desc(), F.col("customer_id").asc()]
    # At most k rows remain, so ranking them in one window is cheap.
    w = Window.orderBy(*order)
    return keyed.orderBy(*order).limit(k).select(
        F.row_number().over(w).cast("int").alias("payer_rank"),
        "customer_id",
        exact_ratio(F.col("_weighted"), F.col("total_paid"), 2, 4, 2, precision=9).alias("weighted_days"),
        "total_paid",
    )


# Days-past-due buckets of receivables aging: (name, lowest day, highest day); null means open-ended.
AGING_BUCKETS = (("current", None, 0), ("1-30", 1, 30), ("31-60", 31, 60), ("61-90", 61, 90), ("90+", 91, None))


def receivables_aging(settled_invoices: DataFrame, as_of: dt.date = AS_OF) -> DataFrame:
    """Outstanding receivables as of a date in days-past-due buckets."""
    a = lit_date(as_of)
    open_inv = settled_invoices.where(
        (F.col("invoice_date") <= a) & (F.col("outstanding_amount") > 0) & F.col("invoice_status").isin("Open", "Overdue")
    )
    dpd = F.datediff(a, F.col("due_date"))
    bucket = None
    for name, lo, hi in AGING_BUCKETS:
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (dpd >= lo)
        if hi is not None:
            cond = cond & (dpd <= hi)
        bucket = F.when(cond, name) if bucket is None else bucket.when(cond, name)
    return open_inv.groupBy(bucket.alias("bucket")).agg(
        F.count(F.lit(1)).cast("long").alias("invoice_count"),
        sum_money(F.col("outstanding_amount")).alias("outstanding"),
        F.count_distinct("customer_id").cast("long").alias("customer_count"),
    )


def _receivables_sql() -> dict[str, str]:
    from revwell.functions.decimals import sql_exact_ratio as ratio
    from revwell.operators.billing import LOAD_INVOICES_SQL, PAYMENT_FACTS_SQL, SETTLE_INVOICES_SQL
    from revwell.operators.contracts import BILLING_SCHEDULE_SQL, REVENUE_SCHEDULE_SQL, UPSERT_CONTRACTS_SQL

    base = f"""
WITH con AS ({UPSERT_CONTRACTS_SQL}),
inv AS ({LOAD_INVOICES_SQL}),
pay AS ({PAYMENT_FACTS_SQL}),
cash AS (SELECT p.*, i.contract_id, i.invoice_date FROM pay p JOIN inv i USING (invoice_id)
         WHERE p.payment_status IN ('Paid', 'Partial'))"""
    return {
        "contracted_vs_realized": base
        + f""",
sched AS ({REVENUE_SCHEDULE_SQL}),
c AS (SELECT contract_id, SUM(monthly_revenue) AS ct FROM sched WHERE date_id <= 20251231 GROUP BY 1),
i AS (SELECT contract_id, SUM(invoice_amount) AS iv FROM inv WHERE invoice_date <= DATE '2025-12-31' GROUP BY 1),
p AS (SELECT contract_id, SUM(payment_amount) AS cl FROM cash
      WHERE invoice_date <= DATE '2025-12-31' AND payment_date <= DATE '2025-12-31' GROUP BY 1),
r AS (SELECT con.contract_id, con.customer_id, CAST(c.ct AS DECIMAL(38,2)) AS ct,
             CAST(COALESCE(i.iv, 0) AS DECIMAL(38,2)) AS iv, CAST(COALESCE(p.cl, 0) AS DECIMAL(38,2)) AS cl
      FROM con JOIN c USING (contract_id) LEFT JOIN i USING (contract_id) LEFT JOIN p USING (contract_id))
SELECT contract_id, customer_id, ct, iv, cl, CAST(ct - iv AS DECIMAL(38,2)), CAST(iv - cl AS DECIMAL(38,2)),
       CAST(ct - cl AS DECIMAL(38,2)) FROM r""",
        "revenue_waterfall": base
        + """,
started AS (SELECT * FROM con WHERE contract_start_date <= DATE '2025-12-31'),
v AS (SELECT CAST(COALESCE(SUM(contract_value), 0) AS DECIMAL(38,2)) AS g, CAST(COALESCE(SUM(net_contract_value), 0) AS DECIMAL(38,2)) AS n FROM started),
b AS (SELECT CAST(COALESCE(SUM(invoice_amount), 0) AS DECIMAL(38,2)) AS b FROM inv
      WHERE invoice_date <= DATE '2025-12-31' AND contract_id IN (SELECT contract_id FROM started)),
c AS (SELECT CAST(COALESCE(SUM(payment_amount), 0) AS DECIMAL(38,2)) AS c FROM cash
      WHERE invoice_date <= DATE '2025-12-31' AND payment_date <= DATE '2025-12-31' AND contract_id IN (SELECT contract_id FROM started))
SELECT 1, 'gross_value', g, g FROM v
UNION ALL SELECT 2, 'discount', CAST(-(g - n) AS DECIMAL(38,2)), n FROM v
UNION ALL SELECT 3, 'unbilled', CAST(-(n - b) AS DECIMAL(38,2)), b FROM v, b
UNION ALL SELECT 4, 'uncollected', CAST(-(b - c) AS DECIMAL(38,2)), c FROM b, c
UNION ALL SELECT 5, 'cash', c, c FROM c""",
        "invoice_payment_variance": f"""
WITH s AS ({SETTLE_INVOICES_SQL}),
g AS (SELECT CAST(year(invoice_date) AS INTEGER) AS y, CAST(month(invoice_date) AS INTEGER) AS m,
             CAST(SUM(invoice_amount) AS DECIMAL(38,2)) AS inv, CAST(SUM(paid_amount) AS DECIMAL(38,2)) AS col,
             CAST(SUM(outstanding_amount) AS DECIMAL(38,2)) AS unc
      FROM s GROUP BY 1, 2)
SELECT y, m, inv, col, unc, {ratio('col', 'inv', 4)} FROM g""",
        "billing_errors": base
        + f""",
bs AS ({BILLING_SCHEDULE_SQL}),
e AS (
  SELECT con.contract_id, con.billing_frequency, con.net_contract_value,
         CAST(COALESCE((SELECT SUM(invoice_amount) FROM bs WHERE bs.contract_id = con.contract_id), 0) AS DECIMAL(38,2)) AS st,
         CAST(COALESCE((SELECT SUM(invoice_amount) FROM inv WHERE inv.contract_id = con.contract_id), 0) AS DECIMAL(38,2)) AS bt
  FROM con WHERE contract_end_date <= DATE '2025-12-31')
SELECT contract_id, billing_frequency, net_contract_value, st, bt, CAST(st - net_contract_value AS DECIMAL(38,2)),
       CAST(bt - st AS DECIMAL(38,2))
FROM e WHERE abs(st - net_contract_value) > 1.00 OR abs(bt - st) > 1.00""",
        "dso_receivables": base
        + f""",
months AS (SELECT CAST(UNNEST(generate_series(CAST(date_trunc('month', MIN(invoice_date)) AS DATE),
                                              CAST(date_trunc('month', MAX(invoice_date)) AS DATE), INTERVAL 1 MONTH)) AS DATE) AS m
           FROM inv),
r AS (
  SELECT m, CAST(last_day(m) AS DATE) AS e,
    (SELECT COALESCE(SUM(invoice_amount), 0) FROM inv WHERE invoice_date <= last_day(m))
    - (SELECT COALESCE(SUM(payment_amount), 0) FROM cash WHERE invoice_date <= last_day(m) AND payment_date <= last_day(m)) AS rec,
    (SELECT COALESCE(SUM(invoice_amount), 0) FROM inv WHERE date_trunc('month', invoice_date) = m) AS bil
  FROM months)
SELECT CAST(year(m) AS INTEGER), CAST(month(m) AS INTEGER), CAST(rec AS DECIMAL(38,2)), CAST(bil AS DECIMAL(38,2)),
       CAST(day(e) AS INTEGER), {ratio('rec * day(e)', 'bil', 2, 2, 2, 9)}
FROM r""",
        "receivables_aging": f"""
WITH s AS ({SETTLE_INVOICES_SQL}),
o AS (SELECT *, DATE '2025-12-31' - due_date AS dpd FROM s
      WHERE invoice_date <= DATE '2025-12-31' AND outstanding_amount > 0 AND invoice_status IN ('Open', 'Overdue'))
SELECT CASE WHEN dpd <= 0 THEN 'current' WHEN dpd <= 30 THEN '1-30' WHEN dpd <= 60 THEN '31-60'
            WHEN dpd <= 90 THEN '61-90' ELSE '90+' END AS bucket,
       CAST(COUNT(*) AS BIGINT), CAST(SUM(outstanding_amount) AS DECIMAL(38,2)), CAST(COUNT(DISTINCT customer_id) AS BIGINT)
FROM o GROUP BY 1""",
    }


# Reference SQL (DuckDB, raw tables as views) of the billing and collection analyses.
RECEIVABLES_SQL = _receivables_sql()


def _slow_payers_sql() -> str:
    from revwell.functions.decimals import sql_exact_ratio as ratio
    from revwell.operators.billing import PAYMENT_FACTS_SQL

    return f"""
WITH p AS ({PAYMENT_FACTS_SQL}),
g AS (SELECT customer_id, CAST(SUM(payment_amount) AS DECIMAL(38,2)) AS t, SUM(payment_amount * days_to_pay) AS w
      FROM p WHERE payment_status IN ('Paid', 'Partial') AND days_to_pay IS NOT NULL GROUP BY 1 HAVING SUM(payment_amount) <> 0),
r AS (SELECT *, ROW_NUMBER() OVER (ORDER BY CAST(w AS DOUBLE) / CAST(t AS DOUBLE) DESC, customer_id) AS rk FROM g)
SELECT CAST(rk AS INTEGER), customer_id, {ratio('w', 't', 2, 4, 2, 9)}, t FROM r WHERE rk <= 10
"""


# Reference SQL (DuckDB, raw tables as views): the ten slowest payers.
SLOW_PAYERS_SQL = _slow_payers_sql()
