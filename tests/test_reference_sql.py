"""Each job against its reference SQL, run by DuckDB over the same raw tables.

The odd tables are a sample with nulls, repeated rows and repeated keys added,
so they exercise the rejection and de-duplication rules as well as the sums.
"""

import math
import os
from collections import Counter
from decimal import Decimal

import duckdb
import pytest

from revwell.operators import (
    billing,
    churn,
    contracts,
    credits,
    cube,
    customers,
    dimensions,
    forecasts,
    kpis,
    licences,
    nrr_drivers,
    portfolio,
    quality,
    receivables,
    recommendations,
    reporting,
    restatement,
    revenue,
    risk,
    signals,
    support,
    telemetry,
    worklists,
)
from revwell.plans import alerts, jobs
from revwell.sources.schemas import RAW_TABLES

CASES = {
    "load_customers": dimensions.LOAD_CUSTOMERS_SQL,
    "upsert_contracts": contracts.UPSERT_CONTRACTS_SQL,
    "contract_status": contracts.CONTRACT_STATUS_SQL,
    "derive_renewals": contracts.DERIVE_RENEWALS_SQL,
    "revenue_schedule": contracts.REVENUE_SCHEDULE_SQL,
    "billing_schedule": contracts.BILLING_SCHEDULE_SQL,
    "price_contracts": contracts.PRICE_CONTRACTS_SQL,
    "load_invoices": billing.LOAD_INVOICES_SQL,
    "payment_facts": billing.PAYMENT_FACTS_SQL,
    "settle_invoices": billing.SETTLE_INVOICES_SQL,
    "revenue_movements": revenue.REVENUE_MOVEMENTS_SQL,
    "usage_rollup": telemetry.USAGE_ROLLUP_SQL,
    "daily_active_users": telemetry.DAILY_ACTIVE_USERS_SQL,
    "feature_adoption": telemetry.FEATURE_ADOPTION_SQL,
    "usage_late_arrivals": telemetry.USAGE_LATE_ARRIVALS_SQL,
    "ticket_facts": support.TICKET_FACTS_SQL,
    **kpis.KPI_SQL,
    **signals.SIGNALS_SQL,
    "audit_not_null": quality.AUDIT_NOT_NULL_SQL,
    "audit_ranges": quality.AUDIT_RANGES_SQL,
    "audit_enums": quality.AUDIT_ENUMS_SQL,
    "audit_type_fit": quality.AUDIT_TYPE_FIT_SQL,
    "audit_date_order": quality.AUDIT_DATE_ORDER_SQL,
    "audit_unique": quality.AUDIT_UNIQUE_SQL,
    "audit_foreign_keys": quality.AUDIT_FOREIGN_KEYS_SQL,
    "table_profile": quality.TABLE_PROFILE_SQL,
    **receivables.RECEIVABLES_SQL,
    **reporting.REPORTING_SQL,
    **portfolio.PORTFOLIO_SQL,
    "contract_history": contracts.CONTRACT_HISTORY_SQL,
    "coverage_spells": contracts.COVERAGE_SPELLS_SQL,
    **risk.RISK_SQL,
    **customers.CUSTOMERS_SQL,
    **reporting.MART_SQL,
    "load_reference_dimensions": dimensions.LOAD_REFERENCE_DIMENSIONS_SQL,
    "slow_payers": receivables.SLOW_PAYERS_SQL,
    "audit_grain": quality.AUDIT_GRAIN_SQL,
    "apply_credits": credits.APPLY_CREDITS_SQL,
    "kpi_cube": cube.KPI_CUBE_SQL,
    "kpi_overview": cube.KPI_OVERVIEW_SQL,
    "churn_features": churn.CHURN_FEATURES_SQL,
    "unlicensed_usage": licences.UNLICENSED_USAGE_SQL,
    "risk_alerts": alerts.RISK_ALERTS_SQL,
    "renewal_forecast": forecasts.RENEWAL_FORECAST_SQL,
    "cash_forecast": forecasts.CASH_FORECAST_SQL,
    "account_actions": worklists.ACCOUNT_ACTIONS_SQL,
    "billing_corrections": worklists.BILLING_CORRECTIONS_SQL,
    "nrr_drivers": nrr_drivers.NRR_DRIVERS_SQL,
    "product_recommendations": recommendations.PRODUCT_RECOMMENDATIONS_SQL,
}


def reference_rows(source_dir, sql):
    con = duckdb.connect()
    for t in RAW_TABLES:
        path = os.path.join(source_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchall()


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, Decimal):
        return v.normalize()
    return v


def as_multiset(rows):
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def assert_same_rows(spark_rows, sql_rows):
    got, want = as_multiset(spark_rows), as_multiset(sql_rows)
    extra, missing = got - want, want - got
    assert not extra and not missing, f"extra={list(extra)[:3]} missing={list(missing)[:3]}"


@pytest.mark.parametrize("folder", ["odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, data_dir, folder, name):
    source = os.path.join(data_dir, folder)
    df = getattr(jobs, name)(spark, source)
    assert_same_rows([tuple(r) for r in df.collect()], reference_rows(source, CASES[name]))


@pytest.mark.parametrize("folder", ["odd"])
def test_restatement_matches_a_rebuild_per_month(spark, data_dir, folder):
    source = os.path.join(data_dir, folder)
    months = {(r.year_number, r.month_number): tuple(r) for r in jobs.revenue_restatement(spark, source).collect()}
    assert len(months) == 60
    for year, month in [(2021, 1), (2022, 6), (2023, 12), (2025, 11), (2025, 12)]:
        assert_same_rows([months[year, month]], reference_rows(source, restatement.restatement_sql(year, month)))
