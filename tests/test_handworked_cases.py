"""Small hand-worked cases that pin the KPI, schedule and renewal semantics."""

import datetime as dt
from decimal import Decimal as D

import pytest

from revwell.operators import contracts, kpis, signals
from revwell.operators.dimensions import build_calendar

REVENUE_SCHEMA = (
    "contract_id long, date_id int, customer_id long, product_id long, account_manager_id long, "
    "recognized_revenue decimal(14,2), expansion_revenue decimal(14,2), contraction_revenue decimal(14,2), "
    "churned_revenue decimal(14,2), leakage_amount decimal(38,2)"
)


def rows_by_month(df, *cols):
    return {(r.year_number, r.month_number): tuple(r[c] for c in cols) for r in df.collect()}


@pytest.fixture(scope="module")
def calendar(spark):
    return build_calendar(spark, dt.date(2021, 1, 1), dt.date(2025, 12, 31))


@pytest.fixture(scope="module")
def case(spark):
    revenue = spark.createDataFrame(
        [
            (1, 20240101, 1, 1, 7, D("1000"), D("100"), D("0"), D("0"), D("20")),
            (2, 20240101, 1, 2, 7, D("500"), D("0"), D("50"), D("0"), D("0")),
            (3, 20240101, 2, 1, 7, D("300"), D("0"), D("0"), D("300"), D("0")),
            (4, 20240101, 3, 1, 7, D("200"), D("0"), D("0"), D("0"), D("0")),
            (4, 20240201, 3, 1, 7, D("0"), D("0"), D("0"), D("0"), D("0")),
        ],
        REVENUE_SCHEMA,
    )
    settled = spark.createDataFrame(
        [(11, 20240101, "Paid"), (12, 20240101, "Overdue"), (13, 20240101, "Paid"), (14, 20240101, "Overdue")],
        "invoice_id long, date_id int, invoice_status string",
    )
    payments = spark.createDataFrame(
        [
            (101, 11, 1, "Paid", dt.date(2024, 1, 11), D("1000"), 10),
            (102, 12, 1, "Partial", dt.date(2024, 2, 10), D("250"), 40),
            (103, 13, 2, "Paid", dt.date(2024, 1, 31), D("300"), 30),
        ],
        "payment_id long, invoice_id long, customer_id long, payment_status string, payment_date date, "
        "payment_amount decimal(14,2), days_to_pay int",
    )
    usage = spark.createDataFrame(
        [(1, 1, 20240101, D("60")), (1, 2, 20240101, None), (2, 1, 20240101, D("40"))],
        "customer_id long, product_id long, date_id int, utilization_score decimal(5,2)",
    )
    tickets = spark.createDataFrame(
        [(2, dt.date(2024, 1, 15), "Critical", True)],
        "customer_id long, ticket_created_date date, ticket_priority string, escalation_flag boolean",
    )
    renewals = spark.createDataFrame(
        [
            (1, 1, dt.date(2024, 3, 31), "Upsold", D("1000"), D("1200")),
            (2, 3, dt.date(2024, 4, 1), "Churned", D("800"), None),
        ],
        "previous_contract_id long, customer_id long, renewal_date date, renewal_status string, "
        "previous_contract_value decimal(14,2), renewed_contract_value decimal(14,2)",
    )
    return dict(revenue=revenue, settled=settled, payments=payments, usage=usage, tickets=tickets, renewals=renewals)


def revenue_signals(case, tickets=None, usage=None, grain="day"):
    c = case
    return signals.revenue_signals(
        c["revenue"],
        signals.usage_signal_parts(usage if usage is not None else c["usage"]),
        signals.payment_signal_parts(c["payments"], c["settled"]),
        signals.support_signals(tickets if tickets is not None else c["tickets"], grain),
        signals.renewal_signals(c["revenue"], c["renewals"]),
    )


def test_revenue_leakage(case, calendar):
    got = rows_by_month(kpis.kpi_revenue_leakage(case["revenue"], calendar), "total_leakage", "total_revenue")
    assert got[(2024, 1)] == (D("370.00"), D("2100.00"))
    assert got[(2024, 2)] == (D("0.00"), D("0.00"))


def test_nrr_and_churn(case, calendar):
    nrr = rows_by_month(kpis.kpi_nrr(case["revenue"], calendar), "nrr")
    assert nrr == {(2024, 1): (D("0.8750"),), (2024, 2): (None,)}
    churn = rows_by_month(kpis.kpi_churn_rate(case["revenue"], calendar), "churn_rate")
    assert churn == {(2024, 1): (D("0.1500"),), (2024, 2): (None,)}


def test_gross_renewal_rate(case):
    got = rows_by_month(kpis.kpi_gross_renewal_rate(case["renewals"]), "gross_renewal_rate")
    assert got == {(2024, 3): (D("1.2000"),), (2024, 4): (D("0.0000"),)}


def test_at_risk_revenue(case, calendar):
    flags = signals.risk_flags(revenue_signals(case))
    got = rows_by_month(kpis.kpi_at_risk_revenue(flags, calendar), "at_risk_revenue", "total_revenue", "at_risk_revenue_pct")
    assert got[(2024, 1)] == (D("1500.00"), D("2000.00"), D("0.7500"))
    assert got[(2024, 2)][2] is None


def test_at_risk_revenue_with_monthly_tickets(case, calendar):
    flags = signals.risk_flags(revenue_signals(case, grain="month"))
    got = rows_by_month(kpis.kpi_at_risk_revenue(flags, calendar), "at_risk_revenue", "at_risk_revenue_pct")
    assert got[(2024, 1)] == (D("1800.00"), D("0.9000"))


def test_discount_rate(spark):
    c = spark.createDataFrame(
        [(dt.date(2024, 1, 5), D("1000"), D("10")), (dt.date(2024, 1, 20), D("3000"), D("20"))],
        "contract_start_date date, contract_value decimal(14,2), discount_percent decimal(5,2)",
    )
    r = kpis.kpi_discount_rate(c).collect()[0]
    assert (r.avg_discount_percent, r.weighted_discount_percent, r.total_contract_value) == (
        D("15.00"),
        D("17.50"),
        D("4000.00"),
    )


def test_dso(case):
    got = rows_by_month(kpis.kpi_dso(case["payments"]), "total_collected", "dso_days")
    assert got == {(2024, 1): (D("1300.00"), D("14.62"))}


def health_by_customer(case, calendar, **kw):
    scores = kpis.kpi_customer_health(signals.health_score(revenue_signals(case, **kw)), calendar)
    out = {}
    for r in scores.collect():
        out.setdefault((r.customer_id, r.month_number), []).append(r.customer_health_score)
    return out


def test_customer_health(case, calendar):
    h = health_by_customer(case, calendar)
    assert h[(1, 1)] == [D("52.00"), D("52.00")]
    assert h[(2, 1)] == [D("64.00")]
    assert h[(3, 1)] == [D("82.50")]
    assert h[(3, 2)] == [D("76.50")]
    assert health_by_customer(case, calendar, grain="month")[(2, 1)] == [D("60.00")]


def test_two_low_tickets_on_the_first(spark, case, calendar):
    extra = spark.createDataFrame(
        [(2, dt.date(2024, 1, 1), "Low", False), (2, dt.date(2024, 1, 1), "Low", False)],
        case["tickets"].schema,
    )
    tickets = case["tickets"].unionByName(extra)
    flags = signals.risk_flags(revenue_signals(case, tickets=tickets))
    got = rows_by_month(kpis.kpi_at_risk_revenue(flags, calendar), "at_risk_revenue_pct")
    assert got[(2024, 1)] == (D("0.9000"),)
    assert health_by_customer(case, calendar, tickets=tickets)[(2, 1)] == [D("62.00")]

    usage = case["usage"].where("customer_id <> 2").unionByName(
        spark.createDataFrame([(2, 1, 20240101, D("50"))], case["usage"].schema)
    )
    flags = signals.risk_flags(revenue_signals(case, tickets=tickets, usage=usage))
    got = rows_by_month(kpis.kpi_at_risk_revenue(flags, calendar), "at_risk_revenue_pct")
    assert got[(2024, 1)] == (D("0.7500"),)
    assert health_by_customer(case, calendar, tickets=tickets, usage=usage)[(2, 1)] == [D("65.50")]


def test_renewal_window_is_inclusive(case):
    flags = {(r.customer_id, r.date_id): r.upcoming_renewal_flag for r in signals.renewal_signals(case["revenue"], case["renewals"]).collect()}
    assert flags[(1, 20240101)] == 1  # 2024-03-31 is day 90
    assert flags[(3, 20240101)] == 0  # 2024-04-01 is day 91
    assert flags[(3, 20240201)] == 1


# -- schedules -------------------------------------------------------------------------

CONTRACT_SCHEMA = (
    "contract_id long, customer_id long, product_id long, account_manager_id long, contract_start_date date, "
    "contract_end_date date, contract_term_months int, contract_value decimal(14,2), discount_percent decimal(5,2), "
    "net_contract_value decimal(14,2), billing_frequency string"
)


@pytest.fixture(scope="module")
def two_contracts(spark):
    rows = []
    for freq_no, freq in enumerate(("Monthly", "Quarterly", "Annual")):
        rows.append((10 + freq_no, 1, 1, None, dt.date(2023, 1, 15), dt.date(2024, 1, 15), 12, D("1200"), D("0"), D("1200"), freq))
        rows.append((20 + freq_no, 2, 1, None, dt.date(2021, 8, 31), dt.date(2022, 2, 28), 6, D("1200"), D("0"), D("1200"), freq))
    return spark.createDataFrame(rows, CONTRACT_SCHEMA)


def amounts(df, key, amount):
    out = {}
    for r in df.collect():
        out.setdefault(r[key], []).append(r[amount])
    return out


def test_revenue_schedule(two_contracts, calendar):
    got = amounts(contracts.revenue_schedule(two_contracts, calendar), "contract_id", "monthly_revenue")
    assert got[10] == [D("92.31")] * 13
    assert got[20] == [D("200.00")] * 7


def test_billing_schedule(two_contracts, calendar):
    sched = contracts.billing_schedule(two_contracts, calendar)
    got = amounts(sched, "contract_id", "invoice_amount")
    assert got[10] == [D("100.00")] * 13
    assert got[11] == [D("300.00")] * 5
    assert got[12] == [D("1200.00")] * 2
    assert got[20] == [D("100.00")] * 7
    assert got[21] == [D("300.00")] * 3
    assert got[22] == [D("1200.00")]
    first = sched.where("contract_id = 10 and period = 0").collect()[0]
    assert (first.invoice_date, first.due_date, first.date_id) == (dt.date(2023, 1, 1), dt.date(2023, 1, 31), 20230101)


@pytest.mark.parametrize(
    "successor, status",
    [(D("1100.01"), "Upsold"), (D("1100.00"), "Renewed"), (D("900.00"), "Renewed"), (D("899.99"), "Downgraded")],
)
def test_renewal_thresholds(spark, successor, status):
    c = spark.createDataFrame(
        [
            (1, 5, 1, None, dt.date(2022, 1, 1), dt.date(2023, 1, 1), 12, D("1000"), D("0"), D("1000"), "Annual"),
            (2, 5, 1, None, dt.date(2023, 1, 1), dt.date(2024, 1, 1), 24, successor, D("0"), successor, "Annual"),
        ],
        CONTRACT_SCHEMA,
    )
    r = {x.previous_contract_id: x for x in contracts.derive_renewals(c).collect()}
    assert r[1].renewal_status == status
    assert r[1].renewal_term_months == 24
    assert r[2].renewal_status == "Churned"
    assert r[2].renewal_amount == D("0.00") and r[2].renewed_contract_value is None


def test_exact_term_schedule_adds_up_to_net(two_contracts, calendar):
    got = amounts(contracts.revenue_schedule(two_contracts, calendar, exact_term=True), "contract_id", "monthly_revenue")
    assert got[10] == [D("100.00")] * 12
    assert got[20] == [D("200.00")] * 6


def test_gross_renewal_rate_capped_at_previous(case):
    got = rows_by_month(kpis.kpi_gross_renewal_rate(case["renewals"], cap_at_previous=True), "gross_renewal_rate")
    assert got == {(2024, 3): (D("1.0000"),), (2024, 4): (D("0.0000"),)}


def test_conform_table_casts_and_fills_defaults(spark):
    from revwell.sources.raw import conform_table

    # made-up extract with a drifted type and a missing column
    raw = spark.createDataFrame([("1", "North", "Norway")], "region_id string, region_name string, country string")
    row = conform_table(raw, "regions").collect()[0]
    assert (row.region_id, row.market_segment) == (1, None)
    products = spark.createDataFrame([("7", "Core", "Platform", "12.5x")], "product_id string, product_name string, product_category string, list_price string")
    p = conform_table(products, "products").collect()[0]
    assert (p.product_id, p.list_price, p.active_flag) == (7, None, True)
