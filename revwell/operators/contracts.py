"""Contract jobs: the current-contract upsert, version history, status, pricing,
revenue and billing schedules, renewal pairing and coverage spells."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from revwell.functions.dates import AS_OF, date_key, lit_date, month_index
from revwell.functions.decimals import MONEY, dec, exact_ratio, round_money
from revwell.functions.text import BILLING_FREQUENCIES, canonical
from revwell.operators.common import LoadResult, flag_present, reject_rows, with_rejects

CONTRACT_COLUMNS = (
    "contract_id",
    "version",
    "customer_id",
    "product_id",
    "account_manager_id",
    "contract_start_date",
    "contract_end_date",
    "contract_term_months",
    "contract_value",
    "discount_percent",
    "net_contract_value",
    "price_factor",
    "billing_frequency",
    "auto_renew_flag",
    "cancelled_flag",
    "licensed_seats",
    "created_at",
)


def current_versions(feed: DataFrame) -> DataFrame:
    """Per contract, the rows at the highest (version, updated_at), with ``_ties`` = how many differ there."""
    d = feed.distinct()
    by_contract = Window.partitionBy("contract_id")
    order_key = F.struct("version", "updated_at")
    top = d.withColumn("_top", F.max(order_key).over(by_contract)).where(order_key == F.col("_top"))
    return top.withColumn("_ties", F.count(F.lit(1)).over(by_contract)).drop("_top")


def upsert_contracts(
    feed: DataFrame, customers: DataFrame, products: DataFrame, managers: DataFrame
) -> LoadResult:
    """Merge the CRM contract change feed into the current contract table.

    The current row of a contract is its highest version, then latest
    ``updated_at``.  Only that row is validated; a failing contract is rejected,
    never replaced by an older version.  ``customers`` are the accepted customers.
    """
    c = checked_versions(current_versions(feed), customers, products, managers)
    accepted = c.where(F.col("_rule").isNull()).select(*CONTRACT_COLUMNS)
    return LoadResult(accepted, reject_rows(c, "contracts", "contract_id"))


def checked_versions(versions: DataFrame, customers: DataFrame, products: DataFrame, managers: DataFrame) -> DataFrame:
    """``versions`` with ``_rule``, the first rule that each breaks, and the billing frequency in its usual spelling.

    ``_ties`` says how many different rows claim to be the same version.
    """
    c = versions.withColumn("_billing", canonical(F.col("billing_frequency"), BILLING_FREQUENCIES))
    c = flag_present(c, customers, "customer_id", "customer_id", "_customer_ok")
    c = flag_present(c, products, "product_id", "product_id", "_product_ok")
    c = flag_present(c, managers, "account_manager_id", "account_manager_id", "_manager_ok")
    c = with_rejects(
        c,
        [
            ("ambiguous_current_version", F.col("_ties") > 1),
            (
                "not_null",
                F.col("discount_percent").isNull()
                | F.col("net_contract_value").isNull()
                | F.col("billing_frequency").isNull()
                | F.col("auto_renew_flag").isNull(),
            ),
            ("unknown_customer", ~F.coalesce(F.col("_customer_ok"), F.lit(False))),
            ("unknown_product", ~F.coalesce(F.col("_product_ok"), F.lit(False))),
            ("unknown_manager", ~F.col("_manager_ok")),
            ("end_not_after_start", F.col("contract_end_date") <= F.col("contract_start_date")),
            ("term_below_1", F.col("contract_term_months") < 1),
            ("negative_value", (F.col("contract_value") < 0) | (F.col("net_contract_value") < 0)),
            ("discount_out_of_range", (F.col("discount_percent") < 0) | (F.col("discount_percent") > 100)),
            ("bad_billing_frequency", F.col("_billing").isNull()),
        ],
    )
    return c.withColumn("billing_frequency", F.col("_billing"))


def contract_history(feed: DataFrame) -> DataFrame:
    """Every version of every contract with its validity interval.

    ``valid_to`` is the next higher version's ``updated_at``; the highest version
    is current.  Versions are immutable rows, so new feed batches only append and
    the intervals are derived when read.
    """
    d = feed.distinct()
    w = Window.partitionBy("contract_id").orderBy("version")
    return d.select(
        "contract_id",
        "version",
        F.col("updated_at").alias("valid_from"),
        F.lead("updated_at").over(w).alias("valid_to"),
        (F.col("version") == F.max("version").over(Window.partitionBy("contract_id"))).alias("is_current"),
        "discount_percent",
        "net_contract_value",
        "licensed_seats",
        "cancelled_flag",
        "contract_end_date",
    )


def contract_status(contracts: DataFrame, as_of: dt.date = AS_OF, window_days: int = 90) -> DataFrame:
    """Lifecycle status as of a date: Cancelled, Expired, Pending Renewal (ends within the window) or Active."""
    a = lit_date(as_of)
    end = F.col("contract_end_date")
    status = (
        F.when(F.col("cancelled_flag"), "Cancelled")
        .when(end < a, "Expired")
        .when(end <= F.date_add(a, window_days), "Pending Renewal")
        .otherwise("Active")
    )
    return contracts.select("contract_id", status.alias("contract_status"))


def term_factor(term: F.Column) -> F.Column:
    """Price multiplier of a term: 2.00 for 24 months, 1.00 for 12, else 0.60."""
    return F.when(term == 24, dec("2.00")).when(term == 12, dec("1.00")).otherwise(dec("0.60"))


def price_contracts(contracts: DataFrame, products: DataFrame) -> DataFrame:
    """Recompute gross and net value and end date from list price, term and negotiated factor.

    All arithmetic is exact decimal, rounded half away from zero; the gaps show
    how far the stated values are from the recomputed ones.
    """
    p = contracts.join(products.select("product_id", "list_price"), "product_id")
    priced_value = round_money(F.col("list_price") * term_factor(F.col("contract_term_months")) * F.col("price_factor"))
    priced_net = round_money(F.col("priced_value") * (dec(100) - F.col("discount_percent")) * dec("0.01"))
    return (
        p.withColumn("priced_value", priced_value)
        .withColumn("priced_net", priced_net)
        .select(
            "contract_id",
            "priced_value",
            "priced_net",
            F.add_months("contract_start_date", F.col("contract_term_months")).alias("priced_end_date"),
            (F.col("contract_value") - F.col("priced_value")).cast(DecimalType(15, 2)).alias("value_gap"),
            (F.col("net_contract_value") - F.col("priced_net")).cast(DecimalType(15, 2)).alias("net_gap"),
        )
    )


def _months_between_starts(contracts: DataFrame) -> F.Column:
    return month_index(F.col("contract_end_date")) - month_index(F.col("contract_start_date"))


def _in_calendar(df: DataFrame, calendar: DataFrame) -> DataFrame:
    # The calendar is built with a bounded number of days, so broadcasting it is safe.
    return df.join(F.broadcast(calendar.select("date_id")), "date_id", "left_semi")


def revenue_schedule(contracts: DataFrame, calendar: DataFrame, exact_term: bool = False) -> DataFrame:
    """One recognized-revenue row per contract month, start and end months included.

    Each row gets ``round(net / (whole months + 1), 2)``; whole months count one
    less when the end's day of month precedes the start's, and the rounding
    remainder is dropped.  So a 12-month contract spreads over 13 months.
    With ``exact_term`` a contract spreads over exactly its term months from the
    start month, and the last month takes the rounding remainder, so the rows
    add up to the net value.  Rows whose month start is outside the calendar
    are dropped.
    """
    span = _months_between_starts(contracts)
    whole_months = span - F.when(F.dayofmonth("contract_end_date") < F.dayofmonth("contract_start_date"), 1).otherwise(0)
    parts = F.col("contract_term_months") if exact_term else whole_months + 1
    last = F.col("contract_term_months") - 1 if exact_term else span
    c = contracts.select(
        "contract_id",
        "customer_id",
        "product_id",
        "account_manager_id",
        "net_contract_value",
        F.trunc("contract_start_date", "MM").alias("_first_month"),
        exact_ratio(F.col("net_contract_value"), parts, 2, 2, 0, precision=14).alias("monthly_revenue"),
        last.alias("_last"),
        F.when(last >= 0, F.sequence(F.lit(0), last)).otherwise(F.array().cast("array<int>")).alias("_periods"),
    )
    rows = c.select("*", F.explode("_periods").alias("period")).withColumn(
        "date_id", date_key(F.add_months("_first_month", F.col("period")))
    )
    if exact_term:
        remainder = F.col("net_contract_value") - F.col("monthly_revenue") * F.col("_last")
        rows = rows.withColumn(
            "monthly_revenue", F.when(F.col("period") == F.col("_last"), remainder).otherwise(F.col("monthly_revenue"))
        )
    return _in_calendar(rows, calendar).select(
        "contract_id",
        F.col("period").cast("int"),
        "date_id",
        "customer_id",
        "product_id",
        "account_manager_id",
        F.col("monthly_revenue").cast(MONEY),
    )


# Months between invoices for each billing frequency.
BILLING_STEP_MONTHS = {"Monthly": 1, "Quarterly": 3, "Annual": 12}


def billing_schedule(contracts: DataFrame, calendar: DataFrame) -> DataFrame:
    """The invoices a contract's billing frequency implies.

    Invoices fall on the 1st of the start month and every 1, 3 or 12 months after
    while not after the end month's 1st, for net/12, net/4 or net whatever the
    term; due 30 days later.  Billed discount is the invoice amount times the
    discount percent.  Dates outside the calendar are dropped.
    """
    freq = F.col("billing_frequency")
    step = F.when(freq == "Monthly", 1).when(freq == "Quarterly", 3).when(freq == "Annual", 12)
    net = F.col("net_contract_value")
    amount = (
        F.when(freq == "Monthly", exact_ratio(net, F.lit(12), 2, 2, 0, precision=14))
        .when(freq == "Quarterly", exact_ratio(net, F.lit(4), 2, 2, 0, precision=14))
        .when(freq == "Annual", net.cast(MONEY))
    )
    span = _months_between_starts(contracts)
    c = contracts.where(step.isNotNull()).select(
        "contract_id",
        "customer_id",
        "discount_percent",
        F.trunc("contract_start_date", "MM").alias("_first_month"),
        step.alias("_step"),
        amount.alias("invoice_amount"),
        F.when(span >= 0, F.sequence(F.lit(0), F.floor(span / step).cast("int"))).otherwise(
            F.array().cast("array<int>")
        ).alias("_periods"),
    )
    rows = (
        c.select("*", F.explode("_periods").alias("period"))
        .withColumn("invoice_date", F.add_months("_first_month", F.col("period") * F.col("_step")))
        .withColumn("date_id", date_key(F.col("invoice_date")))
    )
    return _in_calendar(rows, calendar).select(
        "contract_id",
        F.col("period").cast("int"),
        "customer_id",
        "invoice_date",
        F.date_add("invoice_date", 30).alias("due_date"),
        "date_id",
        F.col("invoice_amount").cast(MONEY),
        round_money(F.col("invoice_amount") * F.col("discount_percent") * dec("0.01")).alias("billed_discount_amount"),
    )


def next_contracts(contracts: DataFrame) -> DataFrame:
    """Each contract with the same customer's next contract by start date, then contract id.

    No window runs over all of a customer's contracts: the successor is the next
    id among contracts starting the same day, else the first contract of the
    customer's next start day, found on a table of one row per (customer, start
    day), whose size per customer is bounded by the days in the data's span.
    """
    key = ["customer_id", "contract_start_date"]
    same_day = Window.partitionBy(*key).orderBy("contract_id")
    nxt = F.struct(
        F.col("contract_id").alias("id"),
        F.col("net_contract_value").alias("net"),
        F.col("contract_term_months").alias("term"),
    )
    c = contracts.withColumn("_same_day_next", F.lead(nxt).over(same_day))
    days = contracts.groupBy(*key).agg(F.min_by(nxt, F.col("contract_id")).alias("_first"))
    by_day = Window.partitionBy("customer_id").orderBy("contract_start_date")
    following = days.select(
        *key, F.lead("_first").over(by_day).alias("_next_day_first")
    )
    return c.join(following, key, "left").withColumn(
        "_next", F.coalesce(F.col("_same_day_next"), F.col("_next_day_first"))
    )


def derive_renewals(contracts: DataFrame) -> DataFrame:
    """Pair each contract with the same customer's next one and classify the outcome.

    Successor = next by start date, then contract id; product and gaps are
    ignored.  Renewed value above 1.1x is Upsold, below 0.9x Downgraded, else
    Renewed (exact comparison); no successor is Churned.
    """
    prev = F.col("net_contract_value")
    nxt = F.col("renewed_contract_value")
    status = (
        F.when(F.col("renewed_contract_id").isNull(), "Churned")
        .when(nxt > prev * dec("1.1"), "Upsold")
        .when(nxt < prev * dec("0.9"), "Downgraded")
        .otherwise("Renewed")
    )
    paired = next_contracts(contracts).select(
        F.col("contract_id").alias("previous_contract_id"),
        F.col("_next.id").alias("renewed_contract_id"),
        "customer_id",
        F.col("contract_end_date").alias("renewal_date"),
        "net_contract_value",
        F.col("_next.net").alias("renewed_contract_value"),
        F.col("_next.term").alias("renewal_term_months"),
    )
    return paired.select(
        "previous_contract_id",
        "renewed_contract_id",
        "customer_id",
        "renewal_date",
        status.alias("renewal_status"),
        F.coalesce(nxt, F.lit(0)).cast(MONEY).alias("renewal_amount"),
        prev.cast(MONEY).alias("previous_contract_value"),
        nxt.cast(MONEY).alias("renewed_contract_value"),
        F.col("renewal_term_months").cast("int"),
    )


def coverage_spells(contracts: DataFrame) -> DataFrame:
    """Unbroken spells of contract coverage per customer (gaps and islands).

    A contract joins the current spell when it starts on or before the day after
    the latest end seen so far; otherwise it opens a new spell.  Contracts that
    start on the same day always share a spell, so the spells are found on one
    row per (customer, start day) -- bounded per customer by the days in the
    data's span -- and never by a window over all of a customer's contracts.
    """
    key = ["customer_id", "contract_start_date"]
    days = contracts.groupBy(*key).agg(
        F.max("contract_end_date").alias("_day_end"),
        F.count(F.lit(1)).alias("_n"),
        F.sum("net_contract_value").alias("_net"),
    )
    w = Window.partitionBy("customer_id").orderBy("contract_start_date")
    seen_end = F.max("_day_end").over(w.rowsBetween(Window.unboundedPreceding, -1))
    starts = days.withColumn(
        "_new",
        F.when(seen_end.isNull() | (F.col("contract_start_date") > F.date_add(seen_end, 1)), 1).otherwise(0),
    ).withColumn("spell_no", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)).cast("int"))
    spells = starts.groupBy("customer_id", "spell_no").agg(
        F.min("contract_start_date").alias("spell_start"),
        F.max("_day_end").alias("spell_end"),
        F.sum("_n").alias("contract_count"),
        F.sum("_net").cast("decimal(38,2)").alias("net_value"),
    )
    ws = Window.partitionBy("customer_id").orderBy("spell_no")
    return spells.select(
        "customer_id",
        "spell_no",
        "spell_start",
        "spell_end",
        F.col("contract_count").cast("long"),
        "net_value",
        F.datediff("spell_start", F.lag("spell_end").over(ws)).cast("int").alias("gap_days_before"),
    )


# Reference SQL (DuckDB, raw tables as views) for the contract jobs.  Each
# builds on the accepted customers and the current, validated contracts.
def _with_customers() -> str:
    from revwell.operators.dimensions import LOAD_CUSTOMERS_SQL

    return f"accepted_customers AS ({LOAD_CUSTOMERS_SQL})"


UPSERT_CONTRACTS_SQL = rf"""
WITH {_with_customers()},
d AS (SELECT DISTINCT * FROM contracts),
top_version AS (SELECT d.* FROM d JOIN (SELECT contract_id, MAX(version) AS v FROM d GROUP BY 1) m
                ON d.contract_id = m.contract_id AND d.version = m.v),
top_row AS (SELECT t.* FROM top_version t JOIN (SELECT contract_id, MAX(updated_at) AS u FROM top_version GROUP BY 1) m
            ON t.contract_id = m.contract_id AND t.updated_at = m.u),
cur AS (SELECT * FROM top_row WHERE contract_id IN (SELECT contract_id FROM top_row GROUP BY 1 HAVING COUNT(*) = 1))
SELECT contract_id, version, customer_id, product_id, account_manager_id, contract_start_date, contract_end_date,
       contract_term_months, contract_value, discount_percent, net_contract_value, price_factor,
       CASE lower(regexp_replace(billing_frequency, '^\s+|\s+$', '', 'g'))
         WHEN 'monthly' THEN 'Monthly' WHEN 'quarterly' THEN 'Quarterly' WHEN 'annual' THEN 'Annual' END AS billing_frequency,
       auto_renew_flag, cancelled_flag, licensed_seats, created_at
FROM cur
WHERE discount_percent IS NOT NULL AND net_contract_value IS NOT NULL AND billing_frequency IS NOT NULL
  AND auto_renew_flag IS NOT NULL
  AND customer_id IN (SELECT customer_id FROM accepted_customers)
  AND product_id IN (SELECT product_id FROM products)
  AND (account_manager_id IS NULL OR account_manager_id IN (SELECT account_manager_id FROM account_managers))
  AND contract_end_date > contract_start_date AND contract_term_months >= 1
  AND contract_value >= 0 AND net_contract_value >= 0 AND discount_percent BETWEEN 0 AND 100
  AND lower(regexp_replace(billing_frequency, '^\s+|\s+$', '', 'g')) IN ('monthly', 'quarterly', 'annual')
"""

CONTRACT_STATUS_SQL = f"""
SELECT contract_id,
  CASE WHEN cancelled_flag THEN 'Cancelled'
       WHEN contract_end_date < DATE '2025-12-31' THEN 'Expired'
       WHEN contract_end_date <= DATE '2025-12-31' + INTERVAL 90 DAY THEN 'Pending Renewal'
       ELSE 'Active' END AS contract_status
FROM ({UPSERT_CONTRACTS_SQL})
"""

DERIVE_RENEWALS_SQL = f"""
WITH c AS ({UPSERT_CONTRACTS_SQL}),
p AS (
  SELECT contract_id AS previous_contract_id,
         LEAD(contract_id) OVER w AS renewed_contract_id,
         customer_id, contract_end_date AS renewal_date, net_contract_value AS prev,
         LEAD(net_contract_value) OVER w AS nxt,
         LEAD(contract_term_months) OVER w AS renewal_term_months
  FROM c WINDOW w AS (PARTITION BY customer_id ORDER BY contract_start_date, contract_id))
SELECT previous_contract_id, renewed_contract_id, customer_id, renewal_date,
  CASE WHEN renewed_contract_id IS NULL THEN 'Churned' WHEN nxt > prev * 1.1 THEN 'Upsold'
       WHEN nxt < prev * 0.9 THEN 'Downgraded' ELSE 'Renewed' END AS renewal_status,
  CAST(COALESCE(nxt, 0) AS DECIMAL(14,2)) AS renewal_amount,
  CAST(prev AS DECIMAL(14,2)) AS previous_contract_value, CAST(nxt AS DECIMAL(14,2)) AS renewed_contract_value,
  CAST(renewal_term_months AS INTEGER) AS renewal_term_months
FROM p
"""

REVENUE_SCHEDULE_SQL = f"""
WITH c AS ({UPSERT_CONTRACTS_SQL}),
x AS (
  SELECT *, (year(contract_end_date) * 12 + month(contract_end_date))
            - (year(contract_start_date) * 12 + month(contract_start_date)) AS span,
         CAST(net_contract_value * 100 AS HUGEINT) AS net_cents
  FROM c),
y AS (SELECT *, span - CASE WHEN day(contract_end_date) < day(contract_start_date) THEN 1 ELSE 0 END + 1 AS parts FROM x),
r AS (
  SELECT y.*, CAST(p.period AS INTEGER) AS period,
         CAST(date_trunc('month', contract_start_date) + to_months(CAST(p.period AS INTEGER)) AS DATE) AS month_first
  FROM y, (SELECT UNNEST(range(0, y.span + 1)) AS period) p)
SELECT contract_id, period, CAST(strftime(month_first, '%Y%m%d') AS INTEGER) AS date_id,
       customer_id, product_id, account_manager_id,
       CAST(CAST((2 * net_cents + parts) // (2 * parts) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(14,2)) AS monthly_revenue
FROM r WHERE month_first BETWEEN DATE '2021-01-01' AND DATE '2025-12-31'
"""

BILLING_SCHEDULE_SQL = f"""
WITH c AS ({UPSERT_CONTRACTS_SQL}),
x AS (
  SELECT *, CASE billing_frequency WHEN 'Monthly' THEN 1 WHEN 'Quarterly' THEN 3 ELSE 12 END AS step,
         (year(contract_end_date) * 12 + month(contract_end_date))
         - (year(contract_start_date) * 12 + month(contract_start_date)) AS span,
         CAST(net_contract_value * 100 AS HUGEINT) AS net_cents
  FROM c),
a AS (
  SELECT *, CASE billing_frequency
              WHEN 'Monthly' THEN CAST(CAST((2 * net_cents + 12) // 24 AS DECIMAL(18,0)) * 0.01 AS DECIMAL(14,2))
              WHEN 'Quarterly' THEN CAST(CAST((2 * net_cents + 4) // 8 AS DECIMAL(18,0)) * 0.01 AS DECIMAL(14,2))
              ELSE CAST(net_contract_value AS DECIMAL(14,2)) END AS invoice_amount
  FROM x),
r AS (
  SELECT a.*, CAST(p.period AS INTEGER) AS period,
         CAST(date_trunc('month', contract_start_date) + to_months(CAST(p.period * step AS INTEGER)) AS DATE) AS invoice_date
  FROM a, (SELECT UNNEST(range(0, a.span // a.step + 1)) AS period) p)
SELECT contract_id, period, customer_id, invoice_date, CAST(invoice_date + INTERVAL 30 DAY AS DATE) AS due_date,
       CAST(strftime(invoice_date, '%Y%m%d') AS INTEGER) AS date_id, invoice_amount,
       CAST(ROUND(invoice_amount * discount_percent * 0.01, 2) AS DECIMAL(14,2)) AS billed_discount_amount
FROM r WHERE invoice_date BETWEEN DATE '2021-01-01' AND DATE '2025-12-31'
"""

PRICE_CONTRACTS_SQL = f"""
WITH c AS ({UPSERT_CONTRACTS_SQL}),
p AS (
  SELECT c.*, CAST(ROUND(pr.list_price * (CASE contract_term_months WHEN 24 THEN 2.00 WHEN 12 THEN 1.00 ELSE 0.60 END)
                         * c.price_factor, 2) AS DECIMAL(14,2)) AS priced_value
  FROM c JOIN products pr USING (product_id))
SELECT contract_id, priced_value,
       CAST(ROUND(priced_value * (100 - discount_percent) * 0.01, 2) AS DECIMAL(14,2)) AS priced_net,
       CAST(contract_start_date + to_months(contract_term_months) AS DATE) AS priced_end_date,
       CAST(contract_value - priced_value AS DECIMAL(15,2)) AS value_gap,
       CAST(net_contract_value - ROUND(priced_value * (100 - discount_percent) * 0.01, 2) AS DECIMAL(15,2)) AS net_gap
FROM p
"""

CONTRACT_HISTORY_SQL = """
WITH d AS (SELECT DISTINCT * FROM contracts)
SELECT contract_id, version, updated_at AS valid_from,
       LEAD(updated_at) OVER (PARTITION BY contract_id ORDER BY version) AS valid_to,
       version = MAX(version) OVER (PARTITION BY contract_id) AS is_current,
       discount_percent, net_contract_value, licensed_seats, cancelled_flag, contract_end_date
FROM d
"""

COVERAGE_SPELLS_SQL = f"""
WITH c AS ({UPSERT_CONTRACTS_SQL}),
o AS (SELECT *, MAX(contract_end_date) OVER (PARTITION BY customer_id ORDER BY contract_start_date, contract_end_date, contract_id
                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen FROM c),
n AS (SELECT *, SUM(CASE WHEN seen IS NULL OR contract_start_date > seen + INTERVAL 1 DAY THEN 1 ELSE 0 END)
                OVER (PARTITION BY customer_id ORDER BY contract_start_date, contract_end_date, contract_id
                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS spell FROM o),
s AS (SELECT customer_id, spell, MIN(contract_start_date) AS st, MAX(contract_end_date) AS en, COUNT(*) AS k,
             CAST(SUM(net_contract_value) AS DECIMAL(38,2)) AS v FROM n GROUP BY 1, 2)
SELECT customer_id, CAST(spell AS INTEGER), st, en, CAST(k AS BIGINT), v,
       CAST(st - LAG(en) OVER (PARTITION BY customer_id ORDER BY spell) AS INTEGER) FROM s
"""
