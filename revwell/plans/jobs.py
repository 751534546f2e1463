"""Runnable jobs: each takes a Spark session and the folder of raw extracts and
returns its result as a lazy DataFrame.

These are the entry points a scheduler or notebook calls.  Every job reads
the raw tables under ``source_dir`` and builds only the part of the warehouse
its result needs.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revwell.functions.dates import AS_OF, lit_date
from revwell.functions.decimals import sum_money_or_zero
from revwell.operators import (
    churn,
    contracts as contract_ops,
    credits,
    cube,
    customers as customer_ops,
    dimensions,
    forecasts,
    licences,
    nrr_drivers as drivers,
    portfolio,
    quality,
    receivables,
    recommendations,
    reporting,
    restatement,
    risk,
    signals,
    telemetry,
    worklists,
)
from revwell.plans.warehouse import Warehouse
from revwell.sources.schemas import RAW_TABLES
from revwell.sources.sinks import built_once, read_table, write_table


def warehouse(spark: SparkSession, source_dir: str, as_of: dt.date = AS_OF) -> Warehouse:
    """The warehouse of one job run (lazy: each job builds only what its result needs)."""
    return Warehouse(spark, source_dir, as_of=as_of)


def _raw(w: Warehouse) -> dict[str, DataFrame]:
    return {t: w.raw.table(t) for t in RAW_TABLES}


# -- loads -----------------------------------------------------------------------

def load_reference_dimensions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Loaded and rejected row counts of the region, manager and product dimensions."""
    w = warehouse(spark, source_dir)
    r = w.raw
    return dimensions.reference_load_summary(r.regions, r.account_managers, r.products, w.reference_loads)


def load_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """The cleaned, validated customer dimension."""
    return warehouse(spark, source_dir).customers


def upsert_contracts(spark: SparkSession, source_dir: str) -> DataFrame:
    """The current contract table merged from the CRM change feed."""
    return warehouse(spark, source_dir).contracts


def contract_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every contract version with its validity interval."""
    return contract_ops.contract_history(warehouse(spark, source_dir).raw.contracts)


def contract_status(spark: SparkSession, source_dir: str) -> DataFrame:
    w = warehouse(spark, source_dir)
    return contract_ops.contract_status(w.contracts, w.as_of)


def price_contracts(spark: SparkSession, source_dir: str) -> DataFrame:
    w = warehouse(spark, source_dir)
    return contract_ops.price_contracts(w.contracts, w.raw.products)


def revenue_schedule(spark: SparkSession, source_dir: str) -> DataFrame:
    return warehouse(spark, source_dir).schedule


def billing_schedule(spark: SparkSession, source_dir: str) -> DataFrame:
    return warehouse(spark, source_dir).billing_schedule


def derive_renewals(spark: SparkSession, source_dir: str) -> DataFrame:
    return warehouse(spark, source_dir).renewals


def coverage_spells(spark: SparkSession, source_dir: str) -> DataFrame:
    return contract_ops.coverage_spells(warehouse(spark, source_dir).contracts)


def load_invoices(spark: SparkSession, source_dir: str) -> DataFrame:
    return warehouse(spark, source_dir).invoices


def payment_facts(spark: SparkSession, source_dir: str) -> DataFrame:
    return warehouse(spark, source_dir).payments


def settle_invoices(spark: SparkSession, source_dir: str) -> DataFrame:
    return warehouse(spark, source_dir).settled_invoices


def revenue_movements(spark: SparkSession, source_dir: str) -> DataFrame:
    return warehouse(spark, source_dir).revenue


def usage_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    return warehouse(spark, source_dir).usage


def ticket_facts(spark: SparkSession, source_dir: str) -> DataFrame:
    return warehouse(spark, source_dir).tickets


def customer_status(spark: SparkSession, source_dir: str) -> DataFrame:
    w = warehouse(spark, source_dir)
    return customer_ops.customer_status(w.customers, w.contracts, w.risk_flags, w.kpi_customer_health(), w.as_of)


def reject_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every rejected source key with the rule it broke."""
    return rejects(warehouse(spark, source_dir))


def rejects(w: Warehouse) -> DataFrame:
    parts = [load.rejects for load in w.reference_loads.values()] + [
        w.customers_load.rejects,
        w.contracts_load.rejects,
        w.invoices_load.rejects,
        w.payments_load.rejects,
        w.tickets_load.rejects,
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# -- signals and KPIs ---------------------------------------------------------------

def usage_signals(spark: SparkSession, source_dir: str) -> DataFrame:
    return warehouse(spark, source_dir).usage_signals


def payment_signals(spark: SparkSession, source_dir: str) -> DataFrame:
    return warehouse(spark, source_dir).payment_signals


def support_signals(spark: SparkSession, source_dir: str) -> DataFrame:
    return warehouse(spark, source_dir).support_signals


def renewal_signals(spark: SparkSession, source_dir: str) -> DataFrame:
    return warehouse(spark, source_dir).renewal_signals


def risk_flags(spark: SparkSession, source_dir: str) -> DataFrame:
    return warehouse(spark, source_dir).risk_flags


def health_components(spark: SparkSession, source_dir: str) -> DataFrame:
    return warehouse(spark, source_dir).health_components


def kpi_revenue_leakage(spark: SparkSession, source_dir: str) -> DataFrame:
    return warehouse(spark, source_dir).kpi_revenue_leakage()


def kpi_nrr(spark: SparkSession, source_dir: str) -> DataFrame:
    return warehouse(spark, source_dir).kpi_nrr()


def kpi_gross_renewal_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    return warehouse(spark, source_dir).kpi_gross_renewal_rate()


def kpi_churn_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    return warehouse(spark, source_dir).kpi_churn_rate()


def kpi_at_risk_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    return warehouse(spark, source_dir).kpi_at_risk_revenue()


def kpi_discount_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    return warehouse(spark, source_dir).kpi_discount_rate()


def kpi_dso(spark: SparkSession, source_dir: str) -> DataFrame:
    return warehouse(spark, source_dir).kpi_dso()


def kpi_customer_health(spark: SparkSession, source_dir: str) -> DataFrame:
    return warehouse(spark, source_dir).kpi_customer_health()


# -- audits ----------------------------------------------------------------------------

def audit_not_null(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.audit_not_null(_raw(warehouse(spark, source_dir)))


def audit_unique(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.audit_unique(_raw(warehouse(spark, source_dir)))


def audit_foreign_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.audit_foreign_keys(_raw(warehouse(spark, source_dir)))


def audit_ranges(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.audit_ranges(_raw(warehouse(spark, source_dir)))


def audit_enums(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.audit_enums(_raw(warehouse(spark, source_dir)))


def audit_date_order(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.audit_date_order(_raw(warehouse(spark, source_dir)))


def audit_type_fit(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.audit_type_fit(_raw(warehouse(spark, source_dir)))


def audit_grain(spark: SparkSession, source_dir: str) -> DataFrame:
    w = warehouse(spark, source_dir)
    facts = {
        "revenue_movements": (w.revenue, ("customer_id", "product_id", "date_id")),
        "usage_rollup": (w.usage, ("customer_id", "product_id", "date_id")),
        "settle_invoices": (w.settled_invoices, ("contract_id", "invoice_date")),
        "payment_facts": (w.payments, ("payment_id",)),
        "ticket_facts": (w.tickets, ("ticket_id",)),
        "derive_renewals": (w.renewals, ("previous_contract_id",)),
        "upsert_contracts": (w.contracts, ("contract_id",)),
    }
    return quality.audit_grain(facts)


def table_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.table_profile(_raw(warehouse(spark, source_dir)))


# -- telemetry ---------------------------------------------------------------------------

def daily_active_users(spark: SparkSession, source_dir: str) -> DataFrame:
    return telemetry.daily_active_users(warehouse(spark, source_dir).raw.usage_events)


def feature_adoption(spark: SparkSession, source_dir: str) -> DataFrame:
    return telemetry.feature_adoption(warehouse(spark, source_dir).raw.usage_events)


def approx_active_users(spark: SparkSession, source_dir: str) -> DataFrame:
    return telemetry.approx_active_users(warehouse(spark, source_dir).raw.usage_events)


def usage_late_arrivals(spark: SparkSession, source_dir: str) -> DataFrame:
    return telemetry.usage_late_arrivals(warehouse(spark, source_dir).raw.usage_events)


# -- analyses -------------------------------------------------------------------------------

def _mart(w: Warehouse) -> DataFrame:
    r = w.raw
    return reporting.revenue_mart(w.revenue, w.customers, r.regions, r.products, r.account_managers, w.calendar)


def revenue_mart(spark: SparkSession, source_dir: str) -> DataFrame:
    return _mart(warehouse(spark, source_dir))


def kpi_slice(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue KPIs per month, region and segment, ratios recomputed from the slice's sums."""
    return reporting.kpi_slice(_mart(warehouse(spark, source_dir)))


def executive_scorecard(spark: SparkSession, source_dir: str) -> DataFrame:
    w = warehouse(spark, source_dir)
    return reporting.executive_scorecard(w.revenue, w.calendar, w.kpi_at_risk_revenue(), w.kpi_dso())


def revenue_to_date(spark: SparkSession, source_dir: str) -> DataFrame:
    return reporting.revenue_to_date(warehouse(spark, source_dir).kpi_revenue_leakage())


def revenue_bridge(spark: SparkSession, source_dir: str) -> DataFrame:
    return reporting.revenue_bridge(warehouse(spark, source_dir).revenue)


def at_risk_heatmap(spark: SparkSession, source_dir: str) -> DataFrame:
    w = warehouse(spark, source_dir)
    return risk.at_risk_heatmap(w.risk_flags, w.customers, w.raw.regions)


def drill_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    w = warehouse(spark, source_dir)
    return reporting.drill_rollup(w.revenue, w.customers)


def leakage_by_driver(spark: SparkSession, source_dir: str) -> DataFrame:
    w = warehouse(spark, source_dir)
    return reporting.leakage_by_driver(w.revenue, w.contracts)


def leakage_by_segment(spark: SparkSession, source_dir: str) -> DataFrame:
    """What loses revenue in each region and customer segment."""
    w = warehouse(spark, source_dir)
    revenue, contracts = (reporting.with_customer_group(df, w.customers) for df in (w.revenue, w.contracts))
    return reporting.leakage_by_driver(revenue, contracts, ("region_id", "customer_segment"))


def contracted_vs_realized(spark: SparkSession, source_dir: str) -> DataFrame:
    w = warehouse(spark, source_dir)
    return receivables.contracted_vs_realized(w.contracts, w.schedule, w.invoices, w.payments, w.as_of)


def revenue_waterfall(spark: SparkSession, source_dir: str) -> DataFrame:
    w = warehouse(spark, source_dir)
    return receivables.revenue_waterfall(w.contracts, w.invoices, w.payments, w.as_of)


def invoice_payment_variance(spark: SparkSession, source_dir: str) -> DataFrame:
    return receivables.invoice_payment_variance(warehouse(spark, source_dir).settled_invoices)


def billing_errors(spark: SparkSession, source_dir: str) -> DataFrame:
    w = warehouse(spark, source_dir)
    return receivables.billing_errors(w.contracts, w.billing_schedule, w.invoices, w.as_of)


def discount_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    return portfolio.discount_distribution(warehouse(spark, source_dir).contracts)


def discounts_by_manager(spark: SparkSession, source_dir: str) -> DataFrame:
    """The spread of the discounts that each account manager grants."""
    return portfolio.discount_distribution(warehouse(spark, source_dir).contracts, ("account_manager_id",))


def discount_quantiles_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    return portfolio.discount_quantiles_approx(warehouse(spark, source_dir).contracts)


def dso_receivables(spark: SparkSession, source_dir: str) -> DataFrame:
    w = warehouse(spark, source_dir)
    return receivables.dso_receivables(w.invoices, w.payments, w.calendar)


def slow_payers(spark: SparkSession, source_dir: str) -> DataFrame:
    return receivables.slow_payers(warehouse(spark, source_dir).payments)


def receivables_aging(spark: SparkSession, source_dir: str) -> DataFrame:
    w = warehouse(spark, source_dir)
    return receivables.receivables_aging(w.settled_invoices, w.as_of)


def risk_segments(spark: SparkSession, source_dir: str) -> DataFrame:
    w = warehouse(spark, source_dir)
    return risk.risk_segments(w.kpi_customer_health(), w.revenue)


def high_risk_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return risk.high_risk_customers(warehouse(spark, source_dir).risk_flags)


def usage_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    from revwell.operators.signals import usage_signal_parts

    return risk.usage_trend(usage_signal_parts(warehouse(spark, source_dir).usage))


def support_volume(spark: SparkSession, source_dir: str) -> DataFrame:
    return portfolio.support_volume(warehouse(spark, source_dir).tickets)


def signal_correlation(spark: SparkSession, source_dir: str) -> DataFrame:
    w = warehouse(spark, source_dir)
    return customer_ops.signal_correlation(w.customers, w.usage, w.kpi_customer_health(), w.tickets, w.renewals, w.as_of)


def cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    return reporting.cohort_retention(warehouse(spark, source_dir).revenue)


def renewals_due(spark: SparkSession, source_dir: str) -> DataFrame:
    w = warehouse(spark, source_dir)
    return portfolio.renewals_due(w.contracts, w.as_of)


def renewal_outcomes(spark: SparkSession, source_dir: str) -> DataFrame:
    w = warehouse(spark, source_dir)
    return portfolio.renewal_outcomes(w.renewals, w.customers, w.as_of)


def renewal_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Renewal outcomes per customer segment and account manager of the contract that ended."""
    w = warehouse(spark, source_dir)
    owners = w.contracts.select(F.col("contract_id").alias("previous_contract_id"), "account_manager_id")
    renewals = w.renewals.join(owners, "previous_contract_id")
    return portfolio.renewal_outcomes(renewals, w.customers, w.as_of, ("customer_segment", "account_manager_id"))


def manager_leaderboard(spark: SparkSession, source_dir: str) -> DataFrame:
    w = warehouse(spark, source_dir)
    return portfolio.manager_leaderboard(w.revenue, w.contracts)


def region_segment_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    return reporting.region_segment_performance(_mart(warehouse(spark, source_dir)))


def manager_outliers(spark: SparkSession, source_dir: str) -> DataFrame:
    w = warehouse(spark, source_dir)
    return portfolio.manager_outliers(w.revenue, w.contracts)


def customer_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    w = warehouse(spark, source_dir)
    return customer_ops.customer_profile(w.customers, w.revenue, w.contracts, w.payments, w.usage, w.tickets, w.as_of)


def customer_timeline(spark: SparkSession, source_dir: str) -> DataFrame:
    w = warehouse(spark, source_dir)
    return customer_ops.customer_timeline(w.revenue, w.invoices, w.payments, w.usage, w.tickets, w.renewals)


def customer_trajectory(spark: SparkSession, source_dir: str) -> DataFrame:
    w = warehouse(spark, source_dir)
    return reporting.customer_trajectory(w.revenue, w.as_of)


def recovery_inputs(w: Warehouse) -> dict[str, DataFrame]:
    """One-row totals over all months that the recovery estimates start from."""
    rev = w.revenue.agg(
        sum_money_or_zero(F.col("recognized_revenue")).alias("recognized"),
        sum_money_or_zero(F.col("expansion_revenue")).alias("expansion"),
        sum_money_or_zero(F.col("contraction_revenue")).alias("contraction"),
        sum_money_or_zero(F.col("churned_revenue")).alias("churned"),
        F.count_distinct("date_id").alias("months"),
    )
    ren = w.renewals.where(F.col("renewal_date") <= lit_date(w.as_of)).agg(
        sum_money_or_zero(F.col("previous_contract_value")).alias("renewable"),
        sum_money_or_zero(F.coalesce(F.col("renewed_contract_value"), F.lit(0))).alias("renewed"),
    )
    at_risk = w.kpi_at_risk_revenue().agg(sum_money_or_zero(F.col("at_risk_revenue")).alias("at_risk"))
    disc = w.contracts.agg(
        sum_money_or_zero(F.col("contract_value")).alias("contract_value"),
        F.coalesce(F.sum(F.col("contract_value") * F.col("discount_percent")), F.lit(0)).alias("discount_weighted"),
    )
    paid = w.payments.where((F.col("payment_status") == "Paid") & F.col("days_to_pay").isNotNull())
    dso = paid.agg(
        F.try_divide(F.sum(F.col("payment_amount") * F.col("days_to_pay")), F.sum("payment_amount")).alias("dso_days")
    )
    low = (
        w.health_scores.where(F.col("customer_health_score") < 50)
        .agg(sum_money_or_zero(F.col("recognized_revenue")).alias("low_health"))
    )
    return {"revenue_sums": rev, "renewal_sums": ren, "at_risk": at_risk, "discount": disc, "dso": dso, "low_health_revenue": low}


def recovery_estimates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Money recoverable per KPI at its target (leakage, NRR, renewal, churn, risk, discount, DSO, health)."""
    return risk.recovery_estimates(**recovery_inputs(warehouse(spark, source_dir)))


# -- publishing -----------------------------------------------------------------------------

def publish_kpi_views(spark: SparkSession, source_dir: str) -> DataFrame:
    """Register the eight KPI results as SQL views; one row per view with its row count."""
    from revwell.plans.refresh import publish_kpis

    return publish_kpis(warehouse(spark, source_dir))


def refresh_star(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rebuild the twelve star tables under the session's shared checkpoint folder."""
    from revwell.plans.refresh import refresh_star as run, star_target

    return run(spark, source_dir, star_target(spark), AS_OF)



def refresh_increment(spark: SparkSession, source_dir: str, since: dt.datetime = dt.datetime(2025, 12, 1)) -> DataFrame:
    """Builds the star from what had arrived before ``since``, then brings it up to date; one row of changes per table."""
    from revwell.plans.increment import refresh_increment as run
    from revwell.plans.refresh import refresh_star as build, star_target

    target = star_target(spark)
    build(spark, source_dir, target, AS_OF, arrived_before=since)
    return run(spark, source_dir, target, since, AS_OF)


def apply_credits(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which of its unpaid invoices each customer's overpayments settle."""
    return credits.apply_credits(built_once(warehouse(spark, source_dir).settled_invoices))


def kpi_cube(spark: SparkSession, source_dir: str) -> DataFrame:
    """The additive KPI table, written once under the shared checkpoint folder for dashboards to read."""
    from revwell.plans.refresh import star_target

    w = warehouse(spark, source_dir)
    w.settled_invoices = built_once(w.settled_invoices)
    w.revenue = built_once(w.revenue)
    measured = signals.risk_and_health(w.revenue_signals)
    table = cube.kpi_cube(w.revenue, measured, w.contracts, w.renewals, w.payments, w.invoices, w.customers)
    target = star_target(spark)
    write_table(table, target, "kpi_cube")
    return read_table(spark, target, "kpi_cube")


def kpi_overview(spark: SparkSession, source_dir: str) -> DataFrame:
    """All eight KPIs per year, region and customer segment."""
    return cube.all_kpis(kpi_cube(spark, source_dir), ("year_number", "region_id", "customer_segment"))


def churn_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per renewal, what was known 90 days before, and whether the customer churned."""
    w = warehouse(spark, source_dir)
    return churn.churn_features(w.renewals, w.contracts, w.invoices, w.payments, _raw(w), w.as_of)


def churn_prediction(spark: SparkSession, source_dir: str, trained_until: dt.date = dt.date(2025, 1, 1)) -> DataFrame:
    """The chance of churn at every renewal, from a model of the renewals before ``trained_until``."""
    from revwell.operators.churn_model import churn_prediction as predict

    return predict(built_once(churn_features(spark, source_dir)), trained_until)


def revenue_restatement(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per month, contracted revenue when its books closed and now."""
    w = warehouse(spark, source_dir)
    r = w.raw
    return restatement.revenue_restatement(r.contracts, w.customers, r.products, r.account_managers, w.calendar)


def risk_alerts(spark: SparkSession, source_dir: str) -> DataFrame:
    """All alerts on customers at risk, raised and carried on month by month up to ``as_of``."""
    from revwell.plans.alerts import RiskAlerts, customers_at_risk
    from revwell.plans.refresh import star_target

    w = warehouse(spark, source_dir)
    at_risk = built_once(customers_at_risk(w.risk_flags))
    alerts = RiskAlerts(spark, star_target(spark))
    month = w.calendar_start
    while month <= w.as_of:
        alerts.run(month, at_risk)
        month = (month + dt.timedelta(days=31)).replace(day=1)
    return alerts.alerts(w.as_of)


def unlicensed_usage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Usage outside contracts or beyond the licensed seats, per customer, product and month."""
    w = warehouse(spark, source_dir)
    return licences.unlicensed_usage(w.raw.usage_events, w.contracts)


def assign_unowned_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Accepted customers without an account manager, each given an active manager round-robin.

    The n-th such customer by id takes the active manager ranked ``(n - 1) % count + 1`` by id.
    """
    from revwell.operators.assignment import assign_round_robin

    w = warehouse(spark, source_dir)
    unowned = w.customers.where(F.col("account_manager_id").isNull()).select("customer_id")
    managers = w.reference_loads["dim_account_manager"].accepted.where(F.col("active_flag"))
    return assign_round_robin(unowned, managers, ["customer_id"], ["account_manager_id"], "account_manager_id")


def revenue_forecast(spark: SparkSession, source_dir: str, horizon_months: int = 12) -> DataFrame:
    """Contracted revenue and expected leakage for each of the months after ``as_of``."""
    from revwell.operators.dimensions import build_calendar

    w = warehouse(spark, source_dir)
    first = (w.as_of.replace(day=1) + dt.timedelta(days=32)).replace(day=1)
    year, month = divmod(first.month - 1 + horizon_months, 12)
    last = dt.date(first.year + year, month + 1, 1) - dt.timedelta(days=1)
    return reporting.revenue_forecast(w.contracts, w.revenue, build_calendar(spark, first, last), w.as_of)


def renewal_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Contract value expected to renew in each of the next twelve months, per segment."""
    w = warehouse(spark, source_dir)
    return forecasts.renewal_forecast(w.renewals, w.contracts, w.customers, w.as_of)


def cash_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cash expected from open invoices in each of the next twelve months."""
    w = warehouse(spark, source_dir)
    return forecasts.cash_forecast(w.settled_invoices, w.payments, w.as_of)


def account_actions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every account manager's customers to intervene with, retain or upsell, most urgent first."""
    w = warehouse(spark, source_dir)
    w.revenue = built_once(w.revenue)
    status = customer_ops.customer_status(w.customers, w.contracts, w.risk_flags, w.kpi_customer_health(), w.as_of)
    trajectory = reporting.customer_trajectory(w.revenue, w.as_of)
    actions = worklists.customer_actions(status, w.customers, w.contracts, w.renewals, trajectory, w.as_of)
    return worklists.account_actions(built_once(actions))


def billing_corrections(spark: SparkSession, source_dir: str) -> DataFrame:
    """Invoices to issue, correct or credit, by contract and date."""
    w = warehouse(spark, source_dir)
    return worklists.billing_corrections(w.contracts, w.billing_schedule, w.invoices, w.raw.invoices, w.calendar_start, w.calendar_end)


def nrr_drivers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Regions, segments and products behind each month's change in net revenue retention."""
    w = warehouse(spark, source_dir)
    return drivers.nrr_drivers(built_once(w.revenue), w.customers)


def product_recommendations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Up to three products to offer to each customer."""
    w = warehouse(spark, source_dir)
    return recommendations.product_recommendations(built_once(recommendations.customer_baskets(w.contracts)), w.raw.products)
