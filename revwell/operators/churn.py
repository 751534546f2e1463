"""Training data for churn models: what was known of a customer some time before each renewal."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revwell.functions.dates import AS_OF, date_key, lit_date
from revwell.functions.text import fold
from revwell.operators.billing import LOAD_INVOICES_SQL, PAYMENT_FACTS_SQL, collected
from revwell.operators.contracts import DERIVE_RENEWALS_SQL, UPSERT_CONTRACTS_SQL

POINT = ["customer_id", "cutoff_date"]


def recent_activity(points: DataFrame, activity: DataFrame, days: int, counts: dict[str, tuple[str, Column, int]]) -> DataFrame:
    """Distinct things each customer did in spells of ``days`` before each cutoff, as known by then.

    ``activity`` has one row per thing and day with the first arrival of its
    record.  ``counts`` names per measure the column to count, a condition, and how
    many spells back it looks (0: the latest).  A cutoff lists the months that it
    looks back on, so cutoffs and activity meet on equal customers and months.
    """
    spells = 1 + max(back for _, _, back in counts.values())
    first = F.date_sub("cutoff_date", days * spells)
    months = F.sequence(F.trunc(first, "MM"), F.trunc(F.date_sub("cutoff_date", 1), "MM"), F.expr("INTERVAL 1 MONTH"))
    looked = points.select(*POINT, F.explode(months).alias("month"))
    met = activity.withColumn("month", F.trunc("day", "MM")).join(looked, ["customer_id", "month"])
    back = F.floor(F.datediff(F.date_sub("cutoff_date", 1), F.col("day")) / days)
    known = met.where((F.col("day") < F.col("cutoff_date")) & (F.col("arrived") < F.col("cutoff_date")))
    return known.groupBy(*POINT).agg(
        *(F.count_distinct(F.when(condition & (back == spell), F.col(thing))).alias(name) for name, (thing, condition, spell) in counts.items())
    )


def overdue_changes(invoices: DataFrame, issued: DataFrame, receipts: DataFrame) -> DataFrame:
    """``customer_id, day, change``: by how many the customer's known overdue invoices grow or shrink after ``day``.

    An invoice counts once its due date and its arrival are past, until the
    receipts that have arrived cover it.
    """
    due = invoices.join(issued, "invoice_id").withColumn("known", F.greatest("due_date", "issued"))
    columns = ["invoice_id", "customer_id", "invoice_amount"]
    paid = receipts.select("invoice_id", "received", "payment_amount").join(due.select(*columns, "known"), "invoice_id").select(
        *columns, F.greatest("received", "known").alias("day"), F.col("payment_amount").alias("paid")
    )
    steps = due.select(*columns, F.col("known").alias("day"), F.lit(0).alias("paid")).unionByName(paid)
    steps = steps.groupBy(*columns, "day").agg(F.sum("paid").alias("paid"))
    order = Window.partitionBy("invoice_id").orderBy("day")  # an invoice has few receipts
    overdue = steps.withColumn("overdue", (F.sum("paid").over(order) < F.col("invoice_amount")).cast("int"))
    change = F.col("overdue") - F.coalesce(F.lag("overdue").over(order), F.lit(0))
    return overdue.withColumn("change", change).groupBy("customer_id", "day").agg(F.sum("change").alias("change"))


def churn_features(
    renewals: DataFrame,
    contracts: DataFrame,
    invoices: DataFrame,
    payments: DataFrame,
    feeds: dict[str, DataFrame],
    as_of: dt.date = AS_OF,
    lead_days: int = 90,
) -> DataFrame:
    """One row per renewal: what had arrived ``lead_days`` before it, and whether the customer churned.

    ``feeds`` are the raw extracts, which tell when each record arrived; a record
    that arrived later doesn't count, whatever date it bears.  ``churned`` is null
    for renewals after ``as_of``, which are still to be predicted.
    """

    def arrived(feed: str, key: str, column: str, name: str) -> DataFrame:
        return feeds[feed].groupBy(key).agg(F.to_date(F.min(column)).alias(name))

    rows = renewals.withColumn("cutoff_date", F.date_sub("renewal_date", lead_days))
    points = rows.select(*POINT).distinct()
    day, first_arrival = F.to_date("event_ts").alias("day"), F.to_date(F.min("ingested_at")).alias("arrived")
    used = feeds["usage_events"].where("user_id is not null").groupBy("customer_id", "user_id", day).agg(first_arrival)
    always = F.lit(True)
    users = recent_activity(points, used, lead_days, {"active_users": ("user_id", always, 0), "prior_active_users": ("user_id", always, 1)})
    kind = fold(F.col("event_type")).alias("kind")
    calls = feeds["ticket_events"].groupBy("customer_id", "ticket_id", kind, day).agg(first_arrival)
    counts = {"tickets": ("ticket_id", F.col("kind") == "opened", 0), "escalations": ("ticket_id", F.col("kind") == "escalated", 0)}
    tickets = recent_activity(points, calls.where(F.col("kind").isin("opened", "escalated")), lead_days, counts)

    receipts = collected(payments).join(arrived("payments", "payment_id", "received_at", "received"), "payment_id")
    changes = overdue_changes(invoices, arrived("invoices", "invoice_id", "issued_at", "issued"), receipts)
    timeline = changes.unionByName(points.select("customer_id", F.col("cutoff_date").alias("day"), F.lit(0).alias("change"), F.lit(True).alias("asked")), allowMissingColumns=True)
    timeline = timeline.groupBy("customer_id", "day").agg(F.sum("change").alias("change"), F.max("asked").alias("asked"))
    before = Window.partitionBy("customer_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    overdue = timeline.withColumn("overdue_invoices", F.sum("change").over(before)).where("asked").select(
        "customer_id", F.col("day").alias("cutoff_date"), "overdue_invoices"
    )

    entered = contracts.select("contract_id", "customer_id", "contract_start_date").join(
        arrived("contracts", "contract_id", "updated_at", "entered"), "contract_id"
    )
    own = rows.select(F.col("previous_contract_id").alias("contract_id"), "cutoff_date").join(entered.drop("entered"), "contract_id")
    other = entered.select("customer_id", "entered", F.struct("contract_start_date", "contract_id").alias("place"))
    earlier = (F.col("place") < F.struct("contract_start_date", "contract_id")) & (F.col("entered") < F.col("cutoff_date"))
    past = own.join(other, "customer_id").where(earlier).groupBy("contract_id").agg(F.count("*").alias("earlier_contracts"))
    versions = feeds["contracts"].select("contract_id", "version", "updated_at", "discount_percent").join(own.select("contract_id", "cutoff_date"), "contract_id")
    discounts = versions.where(F.col("updated_at") < F.col("cutoff_date").cast("timestamp_ntz")).groupBy("contract_id").agg(
        F.max(F.struct("version", "updated_at", "discount_percent"))["discount_percent"].alias("discount_percent")
    )
    all_of = (
        rows.withColumnRenamed("previous_contract_id", "contract_id")
        .join(users, POINT, "left")
        .join(tickets, POINT, "left")
        .join(overdue, POINT, "left")
        .join(past, "contract_id", "left")
        .join(discounts, "contract_id", "left")
    )
    counted = ("active_users", "prior_active_users", "tickets", "escalations", "overdue_invoices", "earlier_contracts")
    return all_of.select(
        F.col("contract_id").alias("previous_contract_id"),
        "customer_id",
        "renewal_date",
        "cutoff_date",
        *(F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in counted),
        "discount_percent",
        F.when(F.col("renewal_date") <= lit_date(as_of), (F.col("renewal_status") == "Churned").cast("int")).alias("churned"),
    )


# Reference SQL (DuckDB, raw tables as views): every feature as a correlated count at the cutoff.
CHURN_FEATURES_SQL = rf"""
WITH r AS (SELECT *, CAST(renewal_date - 90 AS DATE) AS cut FROM ({DERIVE_RENEWALS_SQL})),
con AS ({UPSERT_CONTRACTS_SQL}), inv AS ({LOAD_INVOICES_SQL}), pay AS ({PAYMENT_FACTS_SQL}),
issued AS (SELECT invoice_id, MIN(issued_at) AS at FROM invoices GROUP BY 1),
received AS (SELECT payment_id, MIN(received_at) AS at FROM payments GROUP BY 1),
tick AS (SELECT *, lower(regexp_replace(event_type, '^\s+|\s+$', '', 'g')) AS kind FROM ticket_events),
u AS (SELECT previous_contract_id AS k, COUNT(DISTINCT CASE WHEN event_ts >= cut - 90 THEN user_id END) AS a,
             COUNT(DISTINCT CASE WHEN event_ts < cut - 90 THEN user_id END) AS b
      FROM r JOIN usage_events e ON e.customer_id = r.customer_id AND event_ts >= cut - 180 AND event_ts < cut AND ingested_at < cut GROUP BY 1),
t AS (SELECT previous_contract_id AS k, COUNT(DISTINCT CASE WHEN kind = 'opened' THEN ticket_id END) AS a,
             COUNT(DISTINCT CASE WHEN kind = 'escalated' THEN ticket_id END) AS b
      FROM r JOIN tick e ON e.customer_id = r.customer_id AND event_ts >= cut - 90 AND event_ts < cut AND ingested_at < cut GROUP BY 1),
bill AS (SELECT previous_contract_id AS k, inv.invoice_id, ANY_VALUE(invoice_amount) AS amount,
                SUM(CASE WHEN received.at < cut AND payment_status IN ('Paid', 'Partial') THEN payment_amount ELSE 0 END) AS paid
         FROM r JOIN inv ON inv.customer_id = r.customer_id AND due_date < cut JOIN issued ON issued.invoice_id = inv.invoice_id AND issued.at < cut
         LEFT JOIN pay ON pay.invoice_id = inv.invoice_id LEFT JOIN received USING (payment_id) GROUP BY 1, 2),
o AS (SELECT k, COUNT(*) AS n FROM bill WHERE paid < amount GROUP BY 1),
p AS (SELECT previous_contract_id AS k, COUNT(*) AS n
      FROM r JOIN con a ON a.contract_id = previous_contract_id JOIN con b ON b.customer_id = a.customer_id
        AND (b.contract_start_date, b.contract_id) < (a.contract_start_date, a.contract_id)
      WHERE EXISTS (SELECT 1 FROM contracts v WHERE v.contract_id = b.contract_id AND v.updated_at < cut) GROUP BY 1),
v AS (SELECT previous_contract_id AS k, ROW_NUMBER() OVER (PARTITION BY previous_contract_id ORDER BY version DESC, updated_at DESC) AS n, discount_percent
      FROM r JOIN contracts ON contract_id = previous_contract_id AND updated_at < cut)
SELECT previous_contract_id, customer_id, renewal_date, cut, COALESCE(u.a, 0), COALESCE(u.b, 0), COALESCE(t.a, 0), COALESCE(t.b, 0),
       COALESCE(o.n, 0), COALESCE(p.n, 0), v.discount_percent,
       CASE WHEN renewal_date <= DATE '2025-12-31' THEN CASE WHEN renewal_status = 'Churned' THEN 1 ELSE 0 END END
FROM r LEFT JOIN u ON u.k = previous_contract_id LEFT JOIN t ON t.k = previous_contract_id LEFT JOIN o ON o.k = previous_contract_id
LEFT JOIN p ON p.k = previous_contract_id LEFT JOIN v ON v.k = previous_contract_id AND v.n = 1
"""
