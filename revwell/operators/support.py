"""Support desk: folding the ticket event log into one fact row per ticket."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from revwell.functions.dates import date_key
from revwell.functions.decimals import exact_ratio
from revwell.functions.text import TICKET_PRIORITIES, TICKET_STATUSES, canonical, fold
from revwell.operators.common import LoadResult, reject_rows, with_rejects

TICKET_COLUMNS = (
    "ticket_id",
    "customer_id",
    "date_id",
    "ticket_created_date",
    "ticket_closed_date",
    "ticket_priority",
    "ticket_status",
    "issue_category",
    "resolution_time_hours",
    "escalation_flag",
    "satisfaction_score",
)

MICROS_PER_HOUR = 3_600_000_000


def _latest(value: Column, when: Column | None = None) -> Column:
    """The value on the latest event (by event time, then id), optionally among events where ``when`` holds."""
    order = F.struct("event_ts", "ticket_event_id")
    return F.max_by(value, order if when is None else F.when(when, order))


def _earliest(value: Column, when: Column | None = None) -> Column:
    order = F.struct("event_ts", "ticket_event_id")
    return F.min_by(value, order if when is None else F.when(when, order))


def fold_ticket_states(events: DataFrame) -> DataFrame:
    """Per ticket, the state the event log implies (before any rule is applied).

    Every measure is a min or max by (event time, event id) or an "any", so a
    repeated event cannot change it and no de-duplication shuffle is needed.
    It is an algebraic aggregate, so it can be recomputed for any set of tickets.
    """
    kind = fold(F.col("event_type"))
    status = canonical(F.col("ticket_status"), TICKET_STATUSES)
    priority = canonical(F.col("ticket_priority"), TICKET_PRIORITIES)
    origin = F.struct(
        F.col("customer_id").alias("customer_id"),
        F.col("issue_category").alias("issue_category"),
        F.col("event_ts").alias("event_ts"),
    )
    e = events.withColumn("_kind", kind).withColumn("_status", status).withColumn("_priority", priority)
    return e.groupBy("ticket_id").agg(
        F.coalesce(_earliest(origin, F.col("_kind") == "opened"), _earliest(origin)).alias("_origin"),
        _latest(F.col("_status"), F.col("_status").isNotNull()).alias("ticket_status"),
        _latest(F.col("_priority"), F.col("_priority").isNotNull()).alias("ticket_priority"),
        _latest(F.col("event_ts"), F.col("_kind") == "closed").alias("_closed_ts"),
        F.coalesce(F.bool_or(F.col("_kind") == "escalated"), F.lit(False)).alias("escalation_flag"),
        _latest(
            F.col("satisfaction_score"), (F.col("_kind") == "rated") & F.col("satisfaction_score").isNotNull()
        ).alias("satisfaction_score"),
    )


def finish_tickets(states: DataFrame) -> LoadResult:
    """Apply the ticket rules to folded states: closed-before-opened and out-of-range scores are set aside."""
    created_ts = F.col("_origin.event_ts")
    is_closed = F.col("ticket_status") == "Closed"
    micros = F.timestamp_diff("MICROSECOND", created_ts, F.col("_closed_ts"))
    t = states.withColumn("ticket_created_date", F.to_date(created_ts))
    t = with_rejects(
        t,
        [
            ("closed_before_opened", F.col("_closed_ts") < created_ts),
            ("score_above_10", F.col("satisfaction_score") > 10),
        ],
    )
    accepted = t.where(F.col("_rule").isNull()).select(
        "ticket_id",
        F.col("_origin.customer_id").alias("customer_id"),
        date_key(F.col("ticket_created_date")).alias("date_id"),
        "ticket_created_date",
        F.when(is_closed, F.to_date("_closed_ts")).alias("ticket_closed_date"),
        "ticket_priority",
        "ticket_status",
        F.col("_origin.issue_category").alias("issue_category"),
        F.when(is_closed, exact_ratio(micros, F.lit(MICROS_PER_HOUR), 2, 0, 0, precision=10))
        .cast(DecimalType(10, 2))
        .alias("resolution_time_hours"),
        "escalation_flag",
        F.col("satisfaction_score").cast(DecimalType(4, 2)),
    )
    return LoadResult(accepted, reject_rows(t, "ticket_events", "ticket_id"))


def ticket_facts(events: DataFrame) -> LoadResult:
    """Fold the support-desk event log into one fact row per ticket.

    Creation is the earliest opened event (else the earliest event); status and
    priority are the latest ones carried; the closed date and resolution time
    come from the latest closed event when the ticket's status is Closed.
    """
    return finish_tickets(fold_ticket_states(events))


# Reference SQL (DuckDB, raw tables as views): one fact row per ticket.
TICKET_FACTS_SQL = r"""
WITH e AS (SELECT DISTINCT * FROM ticket_events),
n AS (
  SELECT *, lower(regexp_replace(event_type, '^\s+|\s+$', '', 'g')) AS kind,
    CASE lower(regexp_replace(ticket_status, '^\s+|\s+$', '', 'g'))
      WHEN 'open' THEN 'Open' WHEN 'in progress' THEN 'In Progress' WHEN 'resolved' THEN 'Resolved' WHEN 'closed' THEN 'Closed' END AS st,
    CASE lower(regexp_replace(ticket_priority, '^\s+|\s+$', '', 'g'))
      WHEN 'low' THEN 'Low' WHEN 'medium' THEN 'Medium' WHEN 'high' THEN 'High' WHEN 'critical' THEN 'Critical' END AS pr,
    CAST(epoch_us(event_ts) AS HUGEINT) * 1000000000000 + ticket_event_id AS ord
  FROM e),
g AS (
  SELECT ticket_id,
    arg_min({'cust': customer_id, 'cat': issue_category, 'ts': event_ts}, ord) FILTER (WHERE kind = 'opened') AS o,
    arg_min({'cust': customer_id, 'cat': issue_category, 'ts': event_ts}, ord) AS f,
    arg_max(st, ord) FILTER (WHERE st IS NOT NULL) AS status,
    arg_max(pr, ord) FILTER (WHERE pr IS NOT NULL) AS priority,
    arg_max(event_ts, ord) FILTER (WHERE kind = 'closed') AS closed_ts,
    COALESCE(bool_or(kind = 'escalated'), false) AS esc,
    arg_max(satisfaction_score, ord) FILTER (WHERE kind = 'rated' AND satisfaction_score IS NOT NULL) AS sat
  FROM n GROUP BY ticket_id),
t AS (SELECT *, COALESCE(o, f) AS origin FROM g)
SELECT ticket_id, origin.cust AS customer_id, CAST(strftime(CAST(origin.ts AS DATE), '%Y%m%d') AS INTEGER) AS date_id,
  CAST(origin.ts AS DATE) AS ticket_created_date,
  CASE WHEN status = 'Closed' THEN CAST(closed_ts AS DATE) END AS ticket_closed_date,
  priority AS ticket_priority, status AS ticket_status, origin.cat AS issue_category,
  CAST(CASE WHEN status = 'Closed' AND closed_ts IS NOT NULL THEN
    CAST((2 * (epoch_us(closed_ts) - epoch_us(origin.ts)) * 100 + 3600000000) // 7200000000 AS DECIMAL(38,0)) * 0.01
  END AS DECIMAL(10,2)) AS resolution_time_hours,
  esc AS escalation_flag, CAST(sat AS DECIMAL(4,2)) AS satisfaction_score
FROM t
WHERE NOT COALESCE(closed_ts < origin.ts, false) AND NOT COALESCE(sat > 10, false)
"""
