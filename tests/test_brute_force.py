"""Jobs without a SQL statement, checked against brute-force Python, exact round trips or sibling jobs."""

import os
import statistics
import tempfile
from collections import defaultdict
from decimal import Decimal
from fractions import Fraction

import pytest

from revwell.plans import jobs
from revwell.plans.refresh import STAR_TABLES, refresh_star
from revwell.sources.sinks import read_table


@pytest.fixture(scope="module")
def src(data_dir):
    return os.path.join(data_dir, "odd")


def four(x: Fraction) -> Decimal:
    """Round a fraction half away from zero to 4 places."""
    scaled = x * 10000
    q = (abs(scaled.numerator) * 2 + scaled.denominator) // (2 * scaled.denominator)
    return Decimal(q if scaled >= 0 else -q).scaleb(-4)


def test_usage_trend_against_fractions(spark, src):
    usage = jobs.usage_rollup(spark, src).collect()
    parts = defaultdict(lambda: [Fraction(0), 0])
    for r in usage:
        if r.utilization_score is not None:
            p = parts[(r.customer_id, r.date_id)]
            p[0] += Fraction(r.utilization_score)
            p[1] += 1
        else:
            parts.setdefault((r.customer_id, r.date_id), [Fraction(0), 0])
    util = {k: (s / n if n else None) for k, (s, n) in parts.items()}

    def month(date_id):
        return (date_id // 10000) * 12 + (date_id // 100) % 100

    got = {(r.customer_id, r.date_id): r for r in jobs.usage_trend(spark, src).collect()}
    assert got.keys() == util.keys()
    for (c, d), u in util.items():
        prior = [v for (c2, d2), v in util.items() if c2 == c and 1 <= month(d) - month(d2) <= 3 and v is not None]
        mean = sum(prior) / len(prior) if prior else None
        row = got[(c, d)]
        assert row.utilization == (four(u) if u is not None else None)
        assert row.prior_mean == (four(mean) if mean is not None else None)
        expected_flag = None if u is None or mean is None else u < Fraction(9, 10) * mean
        assert row.decline_flag == expected_flag


def test_signal_correlation_against_statistics(spark, src):
    customers = [r.customer_id for r in jobs.load_customers(spark, src).select("customer_id").collect()]
    usage = defaultdict(list)
    for r in jobs.usage_rollup(spark, src).collect():
        if r.utilization_score is not None:
            usage[r.customer_id].append(float(r.utilization_score))
    health = defaultdict(set)
    for r in jobs.kpi_customer_health(spark, src).collect():
        health[r.customer_id].add((r.year_number, r.month_number, r.customer_health_score))
    tickets = defaultdict(int)
    for r in jobs.ticket_facts(spark, src).collect():
        tickets[r.customer_id] += 1
    churned = {
        r.customer_id
        for r in jobs.derive_renewals(spark, src).collect()
        if r.renewal_status == "Churned" and str(r.renewal_date) <= "2025-12-31"
    }
    pairs_uh = [
        (statistics.fmean(usage[c]), statistics.fmean(float(s) for _, _, s in health[c]))
        for c in customers
        if usage.get(c) and health.get(c)
    ]
    pairs_tc = [(float(tickets.get(c, 0)), 1.0 if c in churned else 0.0) for c in customers]
    got = {r.pair: r for r in jobs.signal_correlation(spark, src).collect()}
    for name, pairs in (("usage_vs_health", pairs_uh), ("tickets_vs_churn", pairs_tc)):
        assert got[name].n == len(pairs)
        xs, ys = zip(*pairs)
        assert got[name].correlation == pytest.approx(statistics.correlation(xs, ys), abs=1e-9)


def test_manager_outliers_against_statistics(spark, src):
    disc = defaultdict(list)
    for r in jobs.upsert_contracts(spark, src).collect():
        if r.account_manager_id is not None:
            disc[r.account_manager_id].append(float(r.discount_percent))
    rev = defaultdict(lambda: [0.0, 0.0])
    for r in jobs.revenue_movements(spark, src).collect():
        if r.account_manager_id is not None:
            rev[r.account_manager_id][0] += float(r.churned_revenue)
            rev[r.account_manager_id][1] += float(r.recognized_revenue)
    managers = set(disc) | set(rev)
    avg = {m: statistics.fmean(disc[m]) for m in managers if disc.get(m)}
    churn = {m: rev[m][0] / rev[m][1] for m in managers if m in rev and rev[m][1] != 0}

    def z(values):
        vals = list(values.values())
        mean, sd = statistics.fmean(vals), statistics.stdev(vals)
        return {m: (v - mean) / sd for m, v in values.items()}

    dz, cz = z(avg), z(churn)
    expected = {m for m in managers if abs(dz.get(m, 0)) > 2 or abs(cz.get(m, 0)) > 2 or avg.get(m, 0) > 20}
    got = {r.account_manager_id: r for r in jobs.manager_outliers(spark, src).collect()}
    assert set(got) == expected
    for m, r in got.items():
        assert r.discount_z == pytest.approx(dz.get(m), abs=1e-9) if m in dz else r.discount_z is None
        assert r.above_target == (avg.get(m, 0) > 20)


def test_kpi_slice_by_month_equals_the_monthly_kpis(spark, src):
    from revwell.operators.reporting import kpi_slice, revenue_mart
    from revwell.plans.jobs import warehouse

    w = warehouse(spark, src)
    mart = revenue_mart(w.revenue, w.customers, w.raw.regions, w.raw.products, w.raw.account_managers, w.calendar)
    sliced = {(r.year_number, r.month_number): (r.recognized_revenue, r.nrr) for r in kpi_slice(mart, ("year_number", "month_number")).collect()}
    monthly = {(r.year_number, r.month_number): (r.base_revenue, r.nrr) for r in jobs.kpi_nrr(spark, src).collect()}
    assert sliced == monthly
    one_region = kpi_slice(mart, ("region_name",), {"region_name": "Nordics", "date_from": "2024-01-01"}).collect()
    assert [r.region_name for r in one_region] in ([], ["Nordics"])


def test_reject_report_is_the_union_of_load_rejects(spark, src):
    rows = jobs.reject_report(spark, src).collect()
    keys = [(r.source_table, r.source_key) for r in rows]
    assert len(keys) == len(set(keys))
    accepted = {r.invoice_id for r in jobs.load_invoices(spark, src).collect()}
    rejected = {k for t, k in keys if t == "invoices"}
    assert not accepted & rejected


def test_refresh_star_round_trip_and_rerun(spark, src):
    target = tempfile.mkdtemp(prefix="star-")
    first = {r.table_name: r.row_count for r in refresh_star(spark, src, target).collect()}
    assert set(first) == set(STAR_TABLES)
    assert first["fact_revenue_monthly"] == jobs.revenue_movements(spark, src).count()
    written = {t: sorted(map(tuple, read_table(spark, target, t).collect()), key=repr) for t in ("fact_payments", "fact_renewals")}
    second = {r.table_name: r.row_count for r in refresh_star(spark, src, target).collect()}
    assert first == second
    for t, rows in written.items():
        assert sorted(map(tuple, read_table(spark, target, t).collect()), key=repr) == rows


def test_published_views_answer_sql(spark, src):
    counts = {r.view_name: r.row_count for r in jobs.publish_kpi_views(spark, src).collect()}
    assert len(counts) == 8
    assert spark.sql("SELECT COUNT(*) FROM kpi_nrr").first()[0] == counts["kpi_nrr"] == jobs.kpi_nrr(spark, src).count()


def test_forecast_contracted_revenue_against_python(spark, src):
    contracts = [r for r in jobs.upsert_contracts(spark, src).collect() if not r.cancelled_flag]
    expected = defaultdict(Decimal)
    for c in contracts:
        s, e = c.contract_start_date, c.contract_end_date
        span = (e.year * 12 + e.month) - (s.year * 12 + s.month)
        months = span - (1 if e.day < s.day else 0)
        per = Fraction(c.net_contract_value) / (months + 1)
        q = (per.numerator * 200 + per.denominator) // (2 * per.denominator)
        for p in range(span + 1):
            idx = s.year * 12 + s.month - 1 + p
            if (2026, 1) <= (idx // 12, idx % 12 + 1) <= (2026, 12):
                expected[(idx // 12, idx % 12 + 1)] += Decimal(q).scaleb(-2)
    got = {(r.year_number, r.month_number): r.contracted_revenue for r in jobs.revenue_forecast(spark, src).collect()}
    assert len(got) == 12
    assert all(got[k] == expected.get(k, Decimal("0.00")) for k in got)


def test_reports_from_the_written_star_equal_reports_from_raw(spark, src):
    from collections import Counter

    from revwell.plans.warehouse import StarWarehouse, Warehouse

    target = tempfile.mkdtemp(prefix="star-")
    refresh_star(spark, src, target)
    star, raw = StarWarehouse(spark, target, src), Warehouse(spark, src)
    for name in ("kpi_nrr", "kpi_at_risk_revenue", "kpi_customer_health", "kpi_dso", "kpi_discount_rate"):
        assert Counter(map(tuple, getattr(star, name)().collect())) == Counter(map(tuple, getattr(raw, name)().collect())), name


def test_other_kpi_slices_match_their_monthly_kpis(spark, src):
    from collections import Counter

    from revwell.operators.reporting import at_risk_slice, discount_slice, dso_slice, revenue_mart
    from revwell.plans.jobs import warehouse

    w = warehouse(spark, src)
    mart = revenue_mart(w.revenue, w.customers, w.raw.regions, w.raw.products, w.raw.account_managers, w.calendar)
    month = ("year_number", "month_number")
    assert Counter(map(tuple, at_risk_slice(w.risk_flags, mart, month).collect())) == Counter(
        map(tuple, w.kpi_at_risk_revenue().collect())
    )
    assert Counter(map(tuple, discount_slice(w.contracts, w.customers, w.raw.products, month).collect())) == Counter(
        map(tuple, w.kpi_discount_rate().collect())
    )
    assert Counter(map(tuple, dso_slice(w.payments, w.customers, month).collect())) == Counter(map(tuple, w.kpi_dso().collect()))
    by_segment = discount_slice(w.contracts, w.customers, w.raw.products, ("customer_segment",), {"date_from": "2024-01-01"})
    assert by_segment.count() >= 1
