"""Data-quality audits of the raw extracts and the built facts.

Parquet enforces none of the star schema's constraints, so they are checked
as scans.  Each audit returns ``(table_name, rule, violations)`` with zero
counts included; the ``*_rows`` functions return the offending rows.

Counting distinct offending rows does not need a distinct pass over a whole
table: every row is tagged with the rules it breaks (``explode`` of an array
of rule names), and only tagged rows are de-duplicated and shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revwell.functions.text import (
    BILLING_FREQUENCIES,
    RECEIPT_STATUSES,
    SEGMENTS,
    TICKET_EVENT_TYPES,
    TICKET_PRIORITIES,
    TICKET_STATUSES,
    USAGE_EVENT_TYPES,
    fold,
)
from revwell.sources.schemas import RAW_KEYS, RAW_TABLES

AUDIT_COLUMNS = ("table_name", "rule", "violations")


@dataclass(frozen=True)
class Check:
    """A row-level rule: ``broken`` is true on rows that violate it (null passes)."""

    table: str
    rule: str
    broken: Callable[[], Column]


def repeated_key_rows(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """The rows of keys that occur more than once; only these rows are shuffled whole."""
    repeated = df.groupBy(*key).count().where(F.col("count") > 1).select(*key)
    return df.join(repeated, [df[k].eqNullSafe(repeated[k]) for k in key], "left_semi")


def key_stats(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Per key value, its rows (``_rows``) and its distinct whole rows (``_distinct``).

    One pass over the table: a row is told apart by its key and two 64-bit hashes,
    so no wide row is shuffled. Nulls are hashed as flags, since hashing skips them.
    """
    nulls = F.array(*[F.col(c).isNull() for c in df.columns])
    hashes = [F.xxhash64(F.lit(seed), nulls, *df.columns).alias(f"_hash{seed}") for seed in (1, 2)]
    rows = df.groupBy(*key, *hashes).agg(F.count(F.lit(1)).alias("_copies"))
    return rows.groupBy(*key).agg(F.sum("_copies").alias("_rows"), F.count(F.lit(1)).alias("_distinct"))


def row_stats(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """One row: total rows, distinct whole rows, and key values carried by two or more distinct rows."""
    return key_stats(df, key).agg(
        F.coalesce(F.sum("_rows"), F.lit(0)).alias("rows"),
        F.coalesce(F.sum("_distinct"), F.lit(0)).alias("distinct_rows"),
        F.count_if(F.col("_distinct") > 1).alias("ambiguous_keys"),
    )


def _union(parts: Sequence[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _rule_list(spark: SparkSession, pairs: Sequence[tuple[str, str]]) -> DataFrame:
    return spark.createDataFrame(list(pairs), "table_name string, rule string")


def _tagged(df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """Distinct (rule, row) pairs for the rules each distinct row breaks."""
    tags = F.array(*[F.when(F.coalesce(c.broken(), F.lit(False)), F.lit(c.rule)) for c in checks])
    return (
        df.select(F.explode(tags).alias("_rule"), *[F.col(c) for c in df.columns])
        .where(F.col("_rule").isNotNull())
        .distinct()
    )


def count_violations(raw: Mapping[str, DataFrame], checks: Sequence[Check]) -> DataFrame:
    """Distinct offending rows per check, zero counts included."""
    tables = list(dict.fromkeys(c.table for c in checks))
    parts = []
    for t in tables:
        tc = [c for c in checks if c.table == t]
        parts.append(
            _tagged(raw[t], tc).groupBy(F.col("_rule").alias("rule")).count().withColumn("table_name", F.lit(t))
        )
    spark = raw[tables[0]].sparkSession
    found = _union(parts)
    return (
        _rule_list(spark, [(c.table, c.rule) for c in checks])
        .join(found, ["table_name", "rule"], "left")
        .select("table_name", "rule", F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("violations"))
    )


def offending_rows(raw: Mapping[str, DataFrame], checks: Sequence[Check], table: str, rule: str) -> DataFrame:
    """The distinct raw rows of ``table`` breaking ``rule``."""
    chosen = [c for c in checks if c.table == table and c.rule == rule]
    if not chosen:
        raise KeyError(f"no check {table}.{rule}")
    return _tagged(raw[table], chosen).drop("_rule")


# -- not null ---------------------------------------------------------------

# Columns the star schema declares NOT NULL, beyond each table's key.
REQUIRED_COLUMNS = {
    "customers": ("customer_name", "customer_segment", "region_id", "signup_date"),
    "contracts": (
        "customer_id",
        "product_id",
        "contract_start_date",
        "contract_end_date",
        "contract_term_months",
        "contract_value",
        "discount_percent",
        "net_contract_value",
        "billing_frequency",
        "auto_renew_flag",
        "created_at",
    ),
    "invoices": ("contract_id", "customer_id", "invoice_date", "due_date", "invoice_amount", "billed_discount_amount"),
    "payments": ("invoice_id", "customer_id", "payment_amount", "receipt_status"),
    "regions": ("region_name", "country"),
    "account_managers": ("manager_name", "manager_email", "active_flag"),
    "products": ("product_name", "product_category", "list_price", "active_flag"),
}


def not_null_checks() -> list[Check]:
    checks = []
    for t in RAW_TABLES:
        for col in (RAW_KEYS[t], *REQUIRED_COLUMNS.get(t, ())):
            checks.append(Check(t, col, lambda col=col: F.col(col).isNull()))
    return checks


# -- ranges -----------------------------------------------------------------

def _below(col: str, bound: int, inclusive: bool = True) -> Callable[[], Column]:
    return lambda: (F.col(col) < bound) if inclusive else (F.col(col) <= bound)


def _outside(col: str, lo: int, hi: int) -> Callable[[], Column]:
    return lambda: (F.col(col) < lo) | (F.col(col) > hi)


def range_checks() -> list[Check]:
    return [
        Check("customers", "employee_count", _below("employee_count", 0)),
        Check("products", "list_price", _below("list_price", 0)),
        Check("contracts", "contract_term_months", _below("contract_term_months", 0, inclusive=False)),
        Check("contracts", "contract_value", _below("contract_value", 0)),
        Check("contracts", "net_contract_value", _below("net_contract_value", 0)),
        Check("contracts", "discount_percent", _outside("discount_percent", 0, 100)),
        Check("contracts", "licensed_seats", _below("licensed_seats", 0, inclusive=False)),
        Check("invoices", "invoice_amount", _below("invoice_amount", 0)),
        Check("invoices", "billed_discount_amount", _below("billed_discount_amount", 0)),
        Check("payments", "payment_amount", _below("payment_amount", 0)),
        Check("ticket_events", "satisfaction_score", _outside("satisfaction_score", 0, 10)),
    ]


# -- enumerations -------------------------------------------------------------

ENUM_LISTS = (
    ("contracts", "billing_frequency", BILLING_FREQUENCIES),
    ("customers", "customer_segment", SEGMENTS),
    ("payments", "receipt_status", RECEIPT_STATUSES),
    ("usage_events", "event_type", USAGE_EVENT_TYPES),
    ("ticket_events", "event_type", TICKET_EVENT_TYPES),
    ("ticket_events", "ticket_status", TICKET_STATUSES),
    ("ticket_events", "ticket_priority", TICKET_PRIORITIES),
)


def enum_checks() -> list[Check]:
    """Values compared exactly as written: case and white space matter."""
    return [
        Check(t, col, lambda col=col, allowed=allowed: ~F.col(col).isin(*allowed)) for t, col, allowed in ENUM_LISTS
    ]


# -- declared widths -----------------------------------------------------------

# Declared string widths of the star schema, in characters.
COLUMN_WIDTHS = (
    ("regions", "region_name", 50),
    ("regions", "country", 50),
    ("regions", "market_segment", 50),
    ("account_managers", "manager_name", 100),
    ("account_managers", "manager_email", 150),
    ("account_managers", "team_name", 100),
    ("products", "product_name", 100),
    ("products", "product_category", 50),
    ("products", "pricing_model", 50),
    ("customers", "customer_name", 150),
    ("customers", "customer_segment", 50),
    ("customers", "industry", 100),
    ("customers", "annual_revenue_band", 50),
    ("contracts", "billing_frequency", 30),
    ("ticket_events", "ticket_status", 20),
    ("ticket_events", "ticket_priority", 20),
    ("ticket_events", "issue_category", 50),
)


def type_fit_checks() -> list[Check]:
    """Strings longer than their declared width, counted in Unicode characters as given."""
    return [Check(t, col, lambda col=col, n=n: F.length(col) > n) for t, col, n in COLUMN_WIDTHS]


# -- date order -----------------------------------------------------------------

def date_order_checks() -> list[Check]:
    return [
        Check("contracts", "end_after_start", lambda: F.col("contract_end_date") <= F.col("contract_start_date")),
        Check("invoices", "due_not_before_invoice", lambda: F.col("due_date") < F.col("invoice_date")),
    ]


def tickets_closed_before_opened(ticket_events: DataFrame) -> DataFrame:
    """Tickets whose latest closed event is earlier than their earliest opened event."""
    kind = fold(F.col("event_type"))
    return (
        ticket_events.groupBy("ticket_id")
        .agg(
            F.max(F.when(kind == "closed", F.col("event_ts"))).alias("last_closed_ts"),
            F.min(F.when(kind == "opened", F.col("event_ts"))).alias("first_opened_ts"),
        )
        .where(F.col("last_closed_ts") < F.col("first_opened_ts"))
    )


def audit_date_order(raw: Mapping[str, DataFrame]) -> DataFrame:
    """Contracts ending on or before their start, invoices due before issue, tickets closed before opened."""
    rows = count_violations(raw, date_order_checks())
    tickets = tickets_closed_before_opened(raw["ticket_events"]).agg(F.count(F.lit(1)).alias("violations"))
    tickets = tickets.select(
        F.lit("ticket_events").alias("table_name"),
        F.lit("closed_not_before_opened").alias("rule"),
        F.col("violations").cast("long"),
    )
    return rows.unionByName(tickets)


def audit_not_null(raw: Mapping[str, DataFrame]) -> DataFrame:
    return count_violations(raw, not_null_checks())


def audit_ranges(raw: Mapping[str, DataFrame]) -> DataFrame:
    return count_violations(raw, range_checks())


def audit_enums(raw: Mapping[str, DataFrame]) -> DataFrame:
    return count_violations(raw, enum_checks())


def audit_type_fit(raw: Mapping[str, DataFrame]) -> DataFrame:
    return count_violations(raw, type_fit_checks())


# -- uniqueness -------------------------------------------------------------------

# Keys that must identify one row: primary keys plus the declared unique columns.
UNIQUE_KEYS = (
    ("regions", ("region_id",)),
    ("regions", ("region_name",)),
    ("account_managers", ("account_manager_id",)),
    ("account_managers", ("manager_email",)),
    ("products", ("product_id",)),
    ("customers", ("customer_id",)),
    ("contracts", ("contract_id", "version")),
    ("invoices", ("invoice_id",)),
    ("payments", ("payment_id",)),
    ("usage_events", ("event_id",)),
    ("ticket_events", ("ticket_event_id",)),
)


def audit_unique(raw: Mapping[str, DataFrame]) -> DataFrame:
    """Per table and key: key values carried by several distinct rows; plus repeated whole rows."""
    parts = []
    seen = set()
    for t, key in UNIQUE_KEYS:
        stats = row_stats(raw[t], key)
        parts.append(stats.select(F.lit(t).alias("table_name"), F.lit("+".join(key)).alias("rule"), F.col("ambiguous_keys").alias("violations")))
        if t not in seen:
            seen.add(t)
            parts.append(
                stats.select(
                    F.lit(t).alias("table_name"),
                    F.lit("repeated_rows").alias("rule"),
                    (F.col("rows") - F.col("distinct_rows")).alias("violations"),
                )
            )
    return _union(parts).select("table_name", "rule", F.col("violations").cast("long"))


def unique_violation_rows(raw: Mapping[str, DataFrame], table: str, rule: str) -> DataFrame:
    """Distinct rows whose key is carried by several distinct rows; for ``repeated_rows``, those rows and their ``count``."""
    if rule == "repeated_rows":
        return raw[table].groupBy(*raw[table].columns).count().where(F.col("count") > 1)
    key = rule.split("+")
    rows = repeated_key_rows(raw[table], key).distinct()
    ambiguous = rows.groupBy(*key).count().where(F.col("count") > 1).select(*key)
    return rows.join(ambiguous, key, "left_semi")


# -- foreign keys -------------------------------------------------------------------

# (child table, child column, parent table): parents are keyed by their first column.
FOREIGN_KEYS = (
    ("customers", "region_id", "regions"),
    ("customers", "account_manager_id", "account_managers"),
    ("account_managers", "region_id", "regions"),
    ("contracts", "customer_id", "customers"),
    ("contracts", "product_id", "products"),
    ("contracts", "account_manager_id", "account_managers"),
    ("invoices", "contract_id", "contracts"),
    ("invoices", "customer_id", "customers"),
    ("payments", "invoice_id", "invoices"),
    ("payments", "customer_id", "customers"),
    ("usage_events", "customer_id", "customers"),
    ("usage_events", "product_id", "products"),
    ("ticket_events", "customer_id", "customers"),
)


def orphan_rows(raw: Mapping[str, DataFrame], table: str, column: str) -> DataFrame:
    """Distinct child rows whose non-null reference matches no parent key."""
    parent = next(p for t, c, p in FOREIGN_KEYS if t == table and c == column)
    keys = raw[parent].select(F.col(RAW_KEYS[parent]).alias("_pk")).where(F.col("_pk").isNotNull()).distinct()
    child = raw[table].where(F.col(column).isNotNull())
    return child.join(keys, child[column] == keys["_pk"], "left_anti").distinct()


def audit_foreign_keys(raw: Mapping[str, DataFrame]) -> DataFrame:
    parts = []
    for t, c, _ in FOREIGN_KEYS:
        n = orphan_rows(raw, t, c).agg(F.count(F.lit(1)).cast("long").alias("violations"))
        parts.append(n.select(F.lit(t).alias("table_name"), F.lit(c).alias("rule"), "violations"))
    return _union(parts)


# -- grain of built facts -------------------------------------------------------------

def audit_grain(facts: Mapping[str, tuple[DataFrame, Sequence[str]]]) -> DataFrame:
    """Per built fact: grain values held by two or more rows, and rows beyond one per grain value."""
    parts = []
    for name, (df, grain) in facts.items():
        g = df.groupBy(*grain).agg(F.count(F.lit(1)).alias("_n")).agg(
            F.count_if(F.col("_n") > 1).alias("duplicate_groups"),
            F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).alias("excess_rows"),
        )
        parts.append(
            g.select(
                F.lit(name).alias("fact_name"),
                F.lit("+".join(grain)).alias("grain"),
                F.col("duplicate_groups").cast("long"),
                F.col("excess_rows").cast("long"),
            )
        )
    return _union(parts)


# -- profile --------------------------------------------------------------------------

def table_profile(raw: Mapping[str, DataFrame]) -> DataFrame:
    """Per raw table: rows, distinct rows, distinct keys and the key's range."""
    parts = []
    for t in RAW_TABLES:
        key = RAW_KEYS[t]
        parts.append(
            key_stats(raw[t], [key]).agg(
                F.lit(t).alias("table_name"),
                F.coalesce(F.sum("_rows"), F.lit(0)).alias("row_count"),
                F.coalesce(F.sum("_distinct"), F.lit(0)).alias("distinct_rows"),
                F.count(key).alias("distinct_keys"),
                F.min(key).cast("long").alias("key_min"),
                F.max(key).cast("long").alias("key_max"),
            )
        )
    return _union(parts)


def _audit_sql(checks: Sequence[tuple[str, str, str]]) -> str:
    """UNION of distinct offending rows per (table, rule, SQL predicate), zero counts included."""
    parts = [
        f"SELECT '{t}' AS table_name, '{rule}' AS rule, "
        f"CAST(COUNT(*) FILTER (WHERE COALESCE({pred}, false)) AS BIGINT) AS violations FROM (SELECT DISTINCT * FROM {t})"
        for t, rule, pred in checks
    ]
    return "\nUNION ALL\n".join(parts)


def _in_list(col: str, values: Sequence[str]) -> str:
    quoted = ", ".join("'" + v + "'" for v in values)
    return f"{col} NOT IN ({quoted})"


# Reference SQL (DuckDB, raw tables as views) of the audits and the table profile.
AUDIT_NOT_NULL_SQL = _audit_sql(
    [(t, c, f"{c} IS NULL") for t in RAW_TABLES for c in (RAW_KEYS[t], *REQUIRED_COLUMNS.get(t, ()))]
)

AUDIT_RANGES_SQL = _audit_sql(
    [
        ("customers", "employee_count", "employee_count < 0"),
        ("products", "list_price", "list_price < 0"),
        ("contracts", "contract_term_months", "contract_term_months <= 0"),
        ("contracts", "contract_value", "contract_value < 0"),
        ("contracts", "net_contract_value", "net_contract_value < 0"),
        ("contracts", "discount_percent", "discount_percent < 0 OR discount_percent > 100"),
        ("contracts", "licensed_seats", "licensed_seats <= 0"),
        ("invoices", "invoice_amount", "invoice_amount < 0"),
        ("invoices", "billed_discount_amount", "billed_discount_amount < 0"),
        ("payments", "payment_amount", "payment_amount < 0"),
        ("ticket_events", "satisfaction_score", "satisfaction_score < 0 OR satisfaction_score > 10"),
    ]
)

AUDIT_ENUMS_SQL = _audit_sql([(t, c, _in_list(c, values)) for t, c, values in ENUM_LISTS])

AUDIT_TYPE_FIT_SQL = _audit_sql([(t, c, f"length({c}) > {n}") for t, c, n in COLUMN_WIDTHS])

AUDIT_DATE_ORDER_SQL = (
    _audit_sql(
        [
            ("contracts", "end_after_start", "contract_end_date <= contract_start_date"),
            ("invoices", "due_not_before_invoice", "due_date < invoice_date"),
        ]
    )
    + r"""
UNION ALL
SELECT 'ticket_events', 'closed_not_before_opened', CAST(COUNT(*) AS BIGINT) FROM (
  SELECT ticket_id,
         MAX(CASE WHEN lower(regexp_replace(event_type, '^\s+|\s+$', '', 'g')) = 'closed' THEN event_ts END) AS c,
         MIN(CASE WHEN lower(regexp_replace(event_type, '^\s+|\s+$', '', 'g')) = 'opened' THEN event_ts END) AS o
  FROM (SELECT DISTINCT * FROM ticket_events) GROUP BY ticket_id) WHERE c < o
"""
)

AUDIT_UNIQUE_SQL = "\nUNION ALL\n".join(
    [
        f"SELECT '{t}', '{'+'.join(key)}', CAST(COUNT(*) AS BIGINT) FROM "
        f"(SELECT {', '.join(key)} FROM (SELECT DISTINCT * FROM {t}) GROUP BY ALL HAVING COUNT(*) > 1)"
        for t, key in UNIQUE_KEYS
    ]
    + [
        f"SELECT '{t}', 'repeated_rows', CAST((SELECT COUNT(*) FROM {t}) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM {t})) AS BIGINT)"
        for t in RAW_TABLES
    ]
)

AUDIT_FOREIGN_KEYS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}', '{c}', CAST(COUNT(*) AS BIGINT) FROM (SELECT DISTINCT * FROM {t} "
    f"WHERE {c} IS NOT NULL AND {c} NOT IN (SELECT {RAW_KEYS[p]} FROM {p} WHERE {RAW_KEYS[p]} IS NOT NULL))"
    for t, c, p in FOREIGN_KEYS
)

TABLE_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}', CAST(COUNT(*) AS BIGINT), CAST((SELECT COUNT(*) FROM (SELECT DISTINCT * FROM {t})) AS BIGINT), "
    f"CAST(COUNT(DISTINCT {RAW_KEYS[t]}) AS BIGINT), CAST(MIN({RAW_KEYS[t]}) AS BIGINT), CAST(MAX({RAW_KEYS[t]}) AS BIGINT) FROM {t}"
    for t in RAW_TABLES
)


def _audit_grain_sql() -> str:
    from revwell.operators.billing import PAYMENT_FACTS_SQL, SETTLE_INVOICES_SQL
    from revwell.operators.contracts import DERIVE_RENEWALS_SQL, UPSERT_CONTRACTS_SQL
    from revwell.operators.revenue import REVENUE_MOVEMENTS_SQL
    from revwell.operators.support import TICKET_FACTS_SQL
    from revwell.operators.telemetry import USAGE_ROLLUP_SQL

    facts = [
        ("revenue_movements", REVENUE_MOVEMENTS_SQL, ("customer_id", "product_id", "date_id")),
        ("usage_rollup", USAGE_ROLLUP_SQL, ("customer_id", "product_id", "date_id")),
        ("settle_invoices", SETTLE_INVOICES_SQL, ("contract_id", "invoice_date")),
        ("payment_facts", PAYMENT_FACTS_SQL, ("payment_id",)),
        ("ticket_facts", TICKET_FACTS_SQL, ("ticket_id",)),
        ("derive_renewals", DERIVE_RENEWALS_SQL, ("previous_contract_id",)),
        ("upsert_contracts", UPSERT_CONTRACTS_SQL, ("contract_id",)),
    ]
    return "\nUNION ALL\n".join(
        f"SELECT '{name}', '{'+'.join(grain)}', CAST(COUNT(*) FILTER (WHERE n > 1) AS BIGINT), "
        f"CAST(COALESCE(SUM(n - 1), 0) AS BIGINT) FROM (SELECT {', '.join(grain)}, COUNT(*) AS n FROM ({sql}) GROUP BY ALL)"
        for name, sql, grain in facts
    )


# Reference SQL (DuckDB, raw tables as views): duplicates at each built fact's grain.
AUDIT_GRAIN_SQL = _audit_grain_sql()
