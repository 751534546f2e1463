"""Customer signals and the risk and health measures built on them.

Every signal is first reduced to one row per (customer_id, date_id); only then
is it joined onto revenue rows, so the joins never multiply revenue.  Means are
carried as exact sums and counts so that thresholds and the health score are
decided on exact values and rounded once at the end.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revwell.functions.dates import date_key
from revwell.functions.decimals import WHOLE, exact_ratio, round_quotient, scaled_back, unscaled, whole

KEY = ["customer_id", "date_id"]

# Health score weights of the usage, support, payment and renewal components (in percent).
HEALTH_WEIGHTS = (35, 20, 25, 20)


def usage_signal_parts(usage: DataFrame) -> DataFrame:
    """Per customer and month: sum of utilization, count of non-null scores and of rows."""
    return usage.groupBy(*KEY).agg(
        F.sum("utilization_score").alias("_util_sum"),
        F.count("utilization_score").alias("_util_n"),
        F.count(F.lit(1)).alias("_usage_rows"),
    )


def usage_signals(usage: DataFrame) -> DataFrame:
    """Mean utilization two ways: skipping missing scores (for risk) and counting them as 0 (for health)."""
    p = usage_signal_parts(usage)
    return p.select(
        *KEY,
        exact_ratio(F.col("_util_sum"), F.col("_util_n"), 4, 2, 0, precision=9).alias("avg_utilization_score"),
        exact_ratio(F.coalesce(F.col("_util_sum"), F.lit(0)), F.col("_usage_rows"), 4, 2, 0, precision=9).alias(
            "avg_utilization_health"
        ),
    )


def payment_signal_parts(payments: DataFrame, settled_invoices: DataFrame) -> DataFrame:
    """Per paying customer and invoice date: issue flag, total days to pay (null as 0) and receipts."""
    inv = settled_invoices.select("invoice_id", "date_id", "invoice_status")
    j = payments.select("invoice_id", "customer_id", "payment_status", "days_to_pay").join(inv, "invoice_id")
    issue = F.col("payment_status").isin("Pending", "Failed") | (F.col("invoice_status") == "Overdue")
    return j.groupBy(*KEY).agg(
        F.max(F.when(issue, 1).otherwise(0)).alias("payment_risk_flag"),
        F.sum(F.coalesce(F.col("days_to_pay"), F.lit(0))).alias("_days_sum"),
        F.count(F.lit(1)).alias("_pay_rows"),
    )


def payment_signals(payments: DataFrame, settled_invoices: DataFrame) -> DataFrame:
    p = payment_signal_parts(payments, settled_invoices)
    return p.select(
        *KEY,
        F.col("payment_risk_flag").cast("int"),
        exact_ratio(F.col("_days_sum"), F.col("_pay_rows"), 4, 0, 0, precision=9).alias("avg_days_to_pay"),
    )


def support_signals(tickets: DataFrame, grain: str = "day") -> DataFrame:
    """Per customer and ticket creation day: tickets, a support-risk flag and an escalation flag.

    ``grain='month'`` keys tickets by their creation month instead, so every
    ticket of the month reaches the monthly revenue rows.
    """
    created = F.col("ticket_created_date")
    key = date_key(F.trunc(created, "MM")) if grain == "month" else date_key(created)
    risky = F.col("ticket_priority").isin("High", "Critical") | F.col("escalation_flag")
    return tickets.groupBy("customer_id", key.alias("date_id")).agg(
        F.count(F.lit(1)).cast("long").alias("ticket_count"),
        F.max(F.when(risky, 1).otherwise(0)).cast("int").alias("support_risk_flag"),
        F.max(F.when(F.col("escalation_flag"), 1).otherwise(0)).cast("int").alias("escalation_flag"),
    )


def renewal_month_keys(renewals: DataFrame, window_days: int = 90) -> DataFrame:
    """For each renewal, the month-start keys ``k`` with ``k <= renewal_date <= k + window_days``.

    Instead of a range join (each renewal against every earlier date), each
    renewal names the few month starts that see it, and the flag becomes an
    equi-join on (customer_id, date_id).
    """
    rd = F.col("renewal_date")
    lo = F.date_sub(rd, window_days)
    first = F.when(F.dayofmonth(lo) == 1, lo).otherwise(F.add_months(F.trunc(lo, "MM"), 1))
    last = F.trunc(rd, "MM")
    months = F.when(first <= last, F.sequence(first, last, F.expr("INTERVAL 1 MONTH"))).otherwise(
        F.array().cast("array<date>")
    )
    return (
        renewals.where(rd.isNotNull())
        .select("customer_id", F.explode(months).alias("_m"))
        .select("customer_id", date_key(F.col("_m")).alias("date_id"))
        .distinct()
    )


def renewal_signals(revenue: DataFrame, renewals: DataFrame, window_days: int = 90) -> DataFrame:
    """Flag each customer-month of revenue with a renewal due within ``window_days`` (whatever its status)."""
    keys = revenue.select(*KEY).distinct()
    flagged = renewal_month_keys(renewals, window_days).withColumn("_flag", F.lit(1))
    return keys.join(flagged, KEY, "left").select(
        *KEY, F.coalesce(F.col("_flag"), F.lit(0)).cast("int").alias("upcoming_renewal_flag")
    )


def revenue_signals(
    revenue: DataFrame,
    usage_parts: DataFrame,
    payment_parts: DataFrame,
    support: DataFrame,
    renewal_flags: DataFrame,
) -> DataFrame:
    """Each revenue row with the four signals of its customer and month (missing signals stay null)."""
    sup = support.select(
        *KEY,
        F.col("ticket_count").alias("_tickets"),
        F.col("support_risk_flag").alias("_support_risk"),
        F.col("escalation_flag").alias("_escalated"),
    )
    return (
        revenue.select("contract_id", "date_id", "customer_id", "recognized_revenue")
        .join(usage_parts, KEY, "left")
        .join(payment_parts, KEY, "left")
        .join(sup, KEY, "left")
        .join(renewal_flags.select(*KEY, F.col("upcoming_renewal_flag").alias("_renewal")), KEY, "left")
    )


def _flags(s: DataFrame) -> DataFrame:
    low_usage = F.when((F.col("_util_n") > 0) & (F.col("_util_sum") < F.col("_util_n") * 50), 1).otherwise(0)
    support = F.when((F.col("_tickets") >= 2) | (F.col("_support_risk") == 1), 1).otherwise(0)
    return (
        s.withColumn("low_usage_flag", low_usage.cast("int"))
        .withColumn("payment_risk_flag", F.coalesce(F.col("payment_risk_flag"), F.lit(0)).cast("int"))
        .withColumn("support_risk_flag", support.cast("int"))
        .withColumn("upcoming_renewal_flag", F.coalesce(F.col("_renewal"), F.lit(0)).cast("int"))
    )


def risk_flags(signals: DataFrame) -> DataFrame:
    """Four 0/1 risk flags per revenue row and their count.

    Low usage: mean utilization (100 when missing) below 50.  Payment issue: a
    Pending or Failed receipt or an Overdue invoice.  Support trouble: two or
    more tickets, or any High, Critical or escalated one.  Upcoming renewal.
    """
    f = _flags(signals)
    return f.select(
        "contract_id",
        "date_id",
        "customer_id",
        "recognized_revenue",
        "low_usage_flag",
        "payment_risk_flag",
        "support_risk_flag",
        "upcoming_renewal_flag",
        (
            F.col("low_usage_flag")
            + F.col("payment_risk_flag")
            + F.col("support_risk_flag")
            + F.col("upcoming_renewal_flag")
        )
        .cast("int")
        .alias("risk_flag_count"),
    )


def _health_parts(s: DataFrame) -> DataFrame:
    """Each component as an exact fraction numerator/denominator in whole numbers."""
    has_usage = F.col("_usage_rows").isNotNull()
    # usage = util_sum / rows; util_sum has two decimal places, so count in hundredths.
    usage_num = F.when(has_usage, unscaled(F.coalesce(F.col("_util_sum"), F.lit(0)), 2)).otherwise(whole(50))
    usage_den = F.when(has_usage, (F.col("_usage_rows") * 100).cast(WHOLE)).otherwise(whole(1))
    has_support = F.col("_tickets").isNotNull()
    support = F.when(
        has_support, F.greatest(F.lit(0), 100 - 5 * F.col("_tickets") - 15 * F.col("_escalated"))
    ).otherwise(F.lit(100))
    has_payment = F.col("_pay_rows").isNotNull()
    pay_num = F.when(
        has_payment,
        F.greatest(
            F.lit(0),
            100 * F.col("_pay_rows") - 2 * F.col("_days_sum") - 20 * F.col("payment_risk_flag") * F.col("_pay_rows"),
        ),
    ).otherwise(F.lit(100))
    pay_den = F.when(has_payment, F.col("_pay_rows")).otherwise(F.lit(1))
    renewal = F.when(F.col("_renewal") == 1, 70).otherwise(100)
    return (
        s.withColumn("_u_num", usage_num.cast(WHOLE))
        .withColumn("_u_den", usage_den.cast(WHOLE))
        .withColumn("_support", support.cast(WHOLE))
        .withColumn("_p_num", pay_num.cast(WHOLE))
        .withColumn("_p_den", pay_den.cast(WHOLE))
        .withColumn("_renewal_score", renewal.cast(WHOLE))
    )


def health_components(signals: DataFrame) -> DataFrame:
    """The four 0-to-100 health components per revenue row, to 4 places."""
    h = _health_parts(signals)

    def frac(num: Column, den: Column) -> Column:
        return exact_ratio(num, den, 4, 0, 0, precision=9)

    one = whole(1)
    return h.select(
        "contract_id",
        "date_id",
        "customer_id",
        frac(F.col("_u_num"), F.col("_u_den")).alias("usage_score"),
        frac(F.col("_support"), one).alias("support_score"),
        frac(F.col("_p_num"), F.col("_p_den")).alias("payment_score"),
        frac(F.col("_renewal_score"), one).alias("renewal_score"),
    )


def risk_and_health(signals: DataFrame) -> DataFrame:
    """Per revenue row the number of risk flags and the health score, from one pass over the signals."""
    flagged = _flags(signals).withColumn(
        "risk_flag_count",
        F.col("low_usage_flag") + F.col("payment_risk_flag") + F.col("support_risk_flag") + F.col("upcoming_renewal_flag"),
    )
    return health_score(flagged, keep=("risk_flag_count",))


def health_score(signals: DataFrame, weights: tuple[int, int, int, int] = HEALTH_WEIGHTS, keep: tuple[str, ...] = ()) -> DataFrame:
    """Per revenue row, the weighted health score computed exactly and rounded once to 2 places; columns in ``keep`` stay.

    score x 100 = wu*u + ws*s + wp*p + wr*r with weights in percent; the fractions
    u and p share the denominator ``u_den * p_den``.
    """
    wu, ws, wp, wr = (whole(w) for w in weights)
    h = _health_parts(signals)
    den = (F.col("_u_den") * F.col("_p_den")).cast(WHOLE)
    num = (
        wu * F.col("_u_num") * F.col("_p_den")
        + wp * F.col("_p_num") * F.col("_u_den")
        + (ws * F.col("_support") + wr * F.col("_renewal_score")) * den
    ).cast(WHOLE)
    return h.select(
        "contract_id",
        "date_id",
        "customer_id",
        "recognized_revenue",
        scaled_back(round_quotient(num, den), 2, 5).alias("customer_health_score"),
        *keep,
    )


def signals_base_sql() -> str:
    """WITH-prefix of the signal SQL: ``f`` holds revenue rows with flags and health parts, ``h`` adds the score."""
    from revwell.operators.billing import PAYMENT_FACTS_SQL, SETTLE_INVOICES_SQL
    from revwell.operators.contracts import DERIVE_RENEWALS_SQL
    from revwell.operators.revenue import REVENUE_MOVEMENTS_SQL
    from revwell.operators.support import TICKET_FACTS_SQL
    from revwell.operators.telemetry import USAGE_ROLLUP_SQL

    base = f"""
WITH rev AS ({REVENUE_MOVEMENTS_SQL}),
u AS (SELECT customer_id, date_id, SUM(utilization_score) AS us, COUNT(utilization_score) AS un, COUNT(*) AS ur
      FROM ({USAGE_ROLLUP_SQL}) GROUP BY 1, 2),
p AS (SELECT pf.customer_id, i.date_id,
             MAX(CASE WHEN pf.payment_status IN ('Pending', 'Failed') OR i.invoice_status = 'Overdue' THEN 1 ELSE 0 END) AS pflag,
             SUM(COALESCE(pf.days_to_pay, 0)) AS pd, COUNT(*) AS pn
      FROM ({PAYMENT_FACTS_SQL}) pf JOIN ({SETTLE_INVOICES_SQL}) i ON pf.invoice_id = i.invoice_id GROUP BY 1, 2),
s AS (SELECT customer_id, date_id, COUNT(*) AS tc,
             MAX(CASE WHEN ticket_priority IN ('High', 'Critical') OR escalation_flag THEN 1 ELSE 0 END) AS srisk,
             MAX(CASE WHEN escalation_flag THEN 1 ELSE 0 END) AS sesc
      FROM ({TICKET_FACTS_SQL}) GROUP BY 1, 2),
ren AS ({DERIVE_RENEWALS_SQL}),
keys AS (SELECT DISTINCT customer_id, date_id, CAST(strptime(CAST(date_id AS VARCHAR), '%Y%m%d') AS DATE) AS d FROM rev),
rf AS (SELECT k.customer_id, k.date_id,
              CASE WHEN EXISTS (SELECT 1 FROM ren r WHERE r.customer_id = k.customer_id
                                AND r.renewal_date BETWEEN k.d AND k.d + INTERVAL 90 DAY) THEN 1 ELSE 0 END AS uf
       FROM keys k),
j AS (
  SELECT rev.contract_id, rev.date_id, rev.customer_id, rev.recognized_revenue,
         u.us, u.un, u.ur, p.pflag, p.pd, p.pn, s.tc, s.srisk, s.sesc, rf.uf
  FROM rev LEFT JOIN u ON u.customer_id = rev.customer_id AND u.date_id = rev.date_id
  LEFT JOIN p ON p.customer_id = rev.customer_id AND p.date_id = rev.date_id
  LEFT JOIN s ON s.customer_id = rev.customer_id AND s.date_id = rev.date_id
  LEFT JOIN rf ON rf.customer_id = rev.customer_id AND rf.date_id = rev.date_id),
f AS (
  SELECT j.*,
    CASE WHEN un > 0 AND us < 50 * un THEN 1 ELSE 0 END AS low_usage_flag,
    COALESCE(pflag, 0) AS payment_risk_flag,
    CASE WHEN tc >= 2 OR srisk = 1 THEN 1 ELSE 0 END AS support_risk_flag,
    COALESCE(uf, 0) AS upcoming_renewal_flag,
    CASE WHEN ur IS NULL THEN 50 ELSE CAST(COALESCE(us, 0) * 100 AS HUGEINT) END AS u_num,
    CASE WHEN ur IS NULL THEN 1 ELSE CAST(ur AS HUGEINT) * 100 END AS u_den,
    CASE WHEN tc IS NULL THEN 100 ELSE GREATEST(0, 100 - 5 * tc - 15 * sesc) END AS s_score,
    CASE WHEN pn IS NULL THEN 100 ELSE GREATEST(0, 100 * pn - 2 * pd - 20 * pflag * pn) END AS p_num,
    CASE WHEN pn IS NULL THEN 1 ELSE pn END AS p_den,
    CASE WHEN uf = 1 THEN 70 ELSE 100 END AS r_score
  FROM j),
h AS (
  SELECT f.*, CAST(35 * u_num * p_den + 25 * p_num * u_den + (20 * s_score + 20 * r_score) * u_den * p_den AS HUGEINT) AS hn,
         CAST(u_den * p_den AS HUGEINT) AS hd
  FROM f)"""
    return base


def _signals_sql() -> dict[str, str]:
    from revwell.functions.decimals import sql_exact_ratio as ratio

    base = signals_base_sql()
    return {
        "risk_flags": base
        + """
SELECT contract_id, date_id, customer_id, recognized_revenue, CAST(low_usage_flag AS INTEGER), CAST(payment_risk_flag AS INTEGER),
       CAST(support_risk_flag AS INTEGER), CAST(upcoming_renewal_flag AS INTEGER),
       CAST(low_usage_flag + payment_risk_flag + support_risk_flag + upcoming_renewal_flag AS INTEGER)
FROM f""",
        "health_components": base
        + f"""
SELECT contract_id, date_id, customer_id, {ratio('u_num', 'u_den', 4, 0, 0, 9)}, {ratio('s_score', '1', 4, 0, 0, 9)},
       {ratio('p_num', 'p_den', 4, 0, 0, 9)}, {ratio('r_score', '1', 4, 0, 0, 9)}
FROM f""",
        "kpi_customer_health": base
        + """
SELECT CAST(date_id // 10000 AS INTEGER), CAST(date_id // 100 % 100 AS INTEGER), customer_id,
       CAST(CAST((2 * hn + hd) // (2 * hd) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(5,2))
FROM h""",
        "kpi_at_risk_revenue": base
        + f""",
m AS (SELECT CAST(date_id // 10000 AS INTEGER) AS y, CAST(date_id // 100 % 100 AS INTEGER) AS mo,
             CAST(SUM(recognized_revenue) AS DECIMAL(38,2)) AS total,
             CAST(SUM(CASE WHEN low_usage_flag + payment_risk_flag + support_risk_flag + upcoming_renewal_flag >= 2
                           THEN recognized_revenue ELSE 0 END) AS DECIMAL(38,2)) AS at_risk
      FROM f GROUP BY 1, 2)
SELECT y, mo, total, at_risk, {ratio('at_risk', 'total', 4)} FROM m""",
        "renewal_signals": base
        + """
SELECT customer_id, date_id, CAST(uf AS INTEGER) FROM rf""",
        "usage_signals": base
        + f"""
SELECT customer_id, date_id, {ratio('us', 'un', 4, 2, 0, 9)}, {ratio('COALESCE(us, 0)', 'ur', 4, 2, 0, 9)} FROM u""",
        "payment_signals": base
        + f"""
SELECT customer_id, date_id, CAST(pflag AS INTEGER), {ratio('pd', 'pn', 4, 0, 0, 9)} FROM p""",
        "support_signals": base
        + """
SELECT customer_id, date_id, tc, CAST(srisk AS INTEGER), CAST(sesc AS INTEGER) FROM s""",
    }


# Reference SQL (DuckDB, raw tables as views) of the signals, risk flags, health and at-risk revenue.
SIGNALS_SQL = _signals_sql()
