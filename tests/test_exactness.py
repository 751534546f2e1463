"""Cases that sit exactly on a threshold or apart only far behind the decimal point; all figures are made up."""

import datetime as dt
from decimal import Decimal

from revwell.operators.quality import unique_violation_rows
from revwell.operators.receivables import slow_payers
from revwell.operators.risk import recovery_estimates, usage_trend
from revwell.plans.warehouse import Warehouse


def test_usage_at_nine_tenths_of_the_mean_is_no_decline(spark):
    rows = [(1, 20240101, 200, 3), (1, 20240201, 200, 3), (1, 20240301, 200, 3), (1, 20240401, 60, 1)]
    rows += [(2, 20240101, 200, 3), (2, 20240401, Decimal("59.99"), 1), (3, 20240101, None, 0), (3, 20240201, 10, 1)]
    schema = "customer_id long, date_id int, _util_sum decimal(14,2), _util_n long"
    parts = spark.createDataFrame([(c, d, s if s is None else Decimal(s), n) for c, d, s, n in rows], schema)
    flags = {(r.customer_id, r.date_id): r.decline_flag for r in usage_trend(parts).collect()}
    assert flags[1, 20240401] is False
    assert flags[2, 20240401] is True
    assert flags[3, 20240201] is None


def test_slow_payers_rank_by_the_exact_quotient(spark):
    # 10 + 1/30000001 days against 10 + 1/30000000 days
    rows = [(1, "300000.00", 10), (1, "0.01", 11), (2, "299999.99", 10), (2, "0.01", 11)]
    payments = spark.createDataFrame(
        [(c, Decimal(a), d, "Paid", dt.date(2024, 1, 1)) for c, a, d in rows],
        "customer_id long, payment_amount decimal(14,2), days_to_pay int, payment_status string, payment_date date",
    )
    assert [r.customer_id for r in slow_payers(payments).orderBy("payer_rank").collect()] == [2, 1]


def test_recoverable_amounts_by_hand(spark):
    one = {
        "revenue_sums": "3000000000.00 recognized, 100.00 expansion, 400.00 contraction, 900.00 churned, 12L months",
        "renewal_sums": "700.00 renewed, 1000.00 renewable",
        "at_risk": "50.00 at_risk",
        "discount": "15100.00 discount_weighted, 1000.00 contract_value",
        "dso": "33.00 dso_days",
        "low_health_revenue": "80.00 low_health",
    }
    frames = {k: spark.range(1).selectExpr(*(f"{x.split()[0]} AS {x.split()[1]}" for x in v.split(", "))) for k, v in one.items()}
    got = {r.kpi: r.recoverable_amount for r in recovery_estimates(**frames).collect()}
    assert got == {
        "churn": Decimal("90.00"),
        "contraction": Decimal("40.00"),
        "nrr": Decimal("1200.00"),  # 400 + 900 - 100
        "gross_renewal_rate": Decimal("200.00"),
        "churn_rate": Decimal("0.00"),
        "at_risk_revenue": Decimal("10.00"),
        "discount": Decimal("21.00"),  # 2.1 points of 1000
        "dso": Decimal("25000000.00"),  # 250 million a month, 3 of 30 days
        "customer_health": Decimal("20.00"),
    }


def test_repeated_rows_can_be_listed(spark):
    raw = {"regions": spark.createDataFrame([(1, "a"), (1, "a"), (2, "b")], "region_id long, region_name string")}
    assert [tuple(r) for r in unique_violation_rows(raw, "regions", "repeated_rows").collect()] == [(1, "a", 2)]


def test_calendar_covers_the_year_of_as_of(spark):
    last = Warehouse(spark, "unused", as_of=dt.date(2026, 6, 30)).calendar.agg({"full_date": "max"}).first()[0]
    assert last == dt.date(2026, 12, 31)
    assert Warehouse(spark, "unused").calendar.count() == 1826
