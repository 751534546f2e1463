"""Hand-worked cases of credits, licences, restatements, alerts, churn features and increments."""

import datetime as dt
import os
import tempfile
from collections import Counter
from decimal import Decimal as D

from revwell.operators import billing, churn, credits, licences, restatement
from revwell.operators.dimensions import build_calendar
from revwell.plans.alerts import RiskAlerts, customers_at_risk
from revwell.plans.increment import refresh_increment
from revwell.plans.refresh import STAR_TABLES, refresh_star
from revwell.sources.schemas import RAW_SCHEMAS
from revwell.sources.sinks import read_table

DAY = dt.date.fromisoformat


def test_credits_pay_the_oldest_debts_first(spark):
    rows = [
        (1, 1, "2024-01-01", "2024-01-31", "100", "200", "0", "Paid"),
        (2, 1, "2024-02-01", "2024-03-02", "100", "150", "0", "Paid"),
        (3, 1, "2024-03-01", "2024-03-31", "120", "0", "120", "Overdue"),
        (4, 1, "2024-04-01", "2024-05-01", "90", "10", "80", "Open"),
        (5, 1, "2024-01-01", "2024-01-31", "70", "0", "70", "Cancelled"),
        (6, 2, "2024-01-01", "2024-01-31", "70", "0", "70", "Open"),
        (7, 3, "2024-01-01", "2024-01-31", "70", "80", "0", "Paid"),
    ]
    schema = "invoice_id long, customer_id long, invoice_date date, due_date date, invoice_amount decimal(14,2), paid_amount decimal(38,2), outstanding_amount decimal(38,2), invoice_status string"
    settled = spark.createDataFrame([(i, c, DAY(a), DAY(b), D(x), D(y), D(z), s) for i, c, a, b, x, y, z, s in rows], schema)
    assert sorted(map(tuple, credits.apply_credits(settled).collect())) == [(1, 1, 3, D(100)), (1, 2, 3, D(20)), (1, 2, 4, D(30))]


def test_status_of_settled_invoices(spark):
    invoice = "invoice_id long, contract_id long, customer_id long, invoice_date date, date_id int, due_date date, invoice_amount decimal(14,2), billed_discount_amount decimal(14,2)"
    rows = [(i, c, 1, DAY("2025-11-01"), 20251101, DAY(due), D(100), D(0)) for i, c, due in [(1, 1, "2025-12-01"), (2, 1, "2025-12-30"), (3, 1, "2025-12-31"), (4, 2, "2025-12-01"), (5, 2, "2025-12-01")]]
    paid = [(1, "Partial", D(60)), (1, "Partial", D(40)), (2, "Partial", D(99)), (2, "Failed", D(0)), (5, "Partial", D(1))]
    payments = spark.createDataFrame(paid, "invoice_id long, payment_status string, payment_amount decimal(14,2)")
    contracts = spark.createDataFrame([(1, False), (2, True)], "contract_id long, cancelled_flag boolean")
    settled = billing.settle_invoices(spark.createDataFrame(rows, invoice), payments, contracts, DAY("2025-12-31")).collect()
    assert {r.invoice_id: (r.invoice_status, r.outstanding_amount) for r in settled} == {
        1: ("Paid", D(0)), 2: ("Overdue", D(1)), 3: ("Open", D(100)), 4: ("Cancelled", D(100)), 5: ("Overdue", D(99))
    }


def test_usage_outside_contracts_and_beyond_seats(spark):
    contracts = spark.createDataFrame(
        [(1, 1, DAY("2024-03-15"), DAY("2024-05-31"), 2), (1, 1, DAY("2024-05-20"), DAY("2024-06-02"), None)],
        "customer_id long, product_id long, contract_start_date date, contract_end_date date, licensed_seats int",
    )
    events = [(1, 7, "2024-03-14"), (2, 7, "2024-03-15"), (2, 7, "2024-03-15"), (3, 7, "2024-05-31"), (4, 8, "2024-06-02"), (5, 8, "2024-06-03"), (6, None, "2024-06-03")]
    events += [(10 + user, user, "2024-04-30") for user in range(3)]
    feed = spark.createDataFrame([(i, 1, 1, u, dt.datetime.fromisoformat(d)) for i, u, d in events], "event_id long, customer_id long, product_id long, user_id long, event_ts timestamp_ntz")
    got = {r.date_id: tuple(r)[3:] for r in licences.unlicensed_usage(feed, contracts).collect()}
    assert got == {20240301: (2, 1, 1, 2, 0), 20240401: (3, 0, 3, 2, 1), 20240601: (3, 2, 1, None, 0)}


def version(contract, number, saved, net):
    return (contract, number, dt.datetime.fromisoformat(saved), 1, 1, None, DAY("2024-01-01"), DAY("2024-03-01"), 2, D(net), D(0), D(net), D(1), "Monthly", True, False, 5, dt.datetime(2024, 1, 1))


def test_restated_months(spark):
    feed = [version(1, 1, "2024-01-05", "300"), version(1, 2, "2024-03-03", "600"), version(2, 2, "2024-02-01", "30"), version(2, 1, "2024-02-10", "90")]
    one = spark.createDataFrame([(1,)], "customer_id long")
    rows = restatement.revenue_restatement(
        spark.createDataFrame(feed, RAW_SCHEMAS["contracts"]),
        one,
        one.withColumnRenamed("customer_id", "product_id"),
        one.withColumnRenamed("customer_id", "account_manager_id"),
        build_calendar(spark, DAY("2024-01-01"), DAY("2024-12-31")),
    )
    # saved on 3 March at midnight is too late for February; a lower version saved later never rules
    got = {r.month_number: (r.revenue_at_close, r.revenue_now, r.restated_contracts) for r in rows.collect()}
    assert got == {1: (D(110), D(210), 1), 2: (D(110), D(210), 1), 3: (D(210), D(210), 0)}


def test_alerts_are_raised_once(spark):
    flags = "customer_id long, date_id int, recognized_revenue decimal(14,2), low_usage_flag int, payment_risk_flag int, support_risk_flag int, upcoming_renewal_flag int, risk_flag_count int"
    rows = [(1, 20240101, D(10), 1, 0, 0, 1, 2), (1, 20240101, D(5), 1, 0, 0, 1, 2), (1, 20240201, D(10), 0, 1, 1, 0, 2), (1, 20240301, D(9), 0, 0, 1, 0, 1), (1, 20240401, D(10), 1, 1, 1, 1, 4)]
    at_risk = customers_at_risk(spark.createDataFrame(rows, flags))
    alerts = RiskAlerts(spark, tempfile.mkdtemp(prefix="alerts-") + "/alerts")
    for month in (1, 2, 2, 3, 4, 4):  # some months run twice
        alerts.run(dt.date(2024, month, 1), at_risk)
    assert sorted(map(tuple, alerts.alerts(DAY("2024-04-30")).collect())) == [
        (1, DAY("2024-01-01"), DAY("2024-02-01"), 2, D(25), "low_usage,renewal", False),
        (1, DAY("2024-04-01"), DAY("2024-04-01"), 1, D(10), "low_usage,payment,support,renewal", True),
    ]


def test_invoices_are_overdue_while_known_and_unpaid(spark):
    invoices = spark.createDataFrame([(1, 9, DAY("2024-01-31"), D(100)), (2, 9, DAY("2024-02-10"), D(50)), (3, 9, DAY("2024-02-10"), D(0))], "invoice_id long, customer_id long, due_date date, invoice_amount decimal(14,2)")
    issued = spark.createDataFrame([(1, DAY("2024-01-01")), (2, DAY("2024-03-01")), (3, DAY("2024-01-01"))], "invoice_id long, issued date")
    receipts = spark.createDataFrame([(1, DAY("2024-01-05"), D(40)), (1, DAY("2024-02-20"), D(60))], "invoice_id long, received date, payment_amount decimal(14,2)")
    changes = {r.day: r.change for r in churn.overdue_changes(invoices, issued, receipts).collect() if r.change}
    assert changes == {DAY("2024-01-31"): 1, DAY("2024-02-20"): -1, DAY("2024-03-01"): 1}


def test_increment_equals_a_full_refresh(spark, data_dir):
    source, since = os.path.join(data_dir, "sf0.001"), dt.datetime(2025, 10, 1)
    star, full = (tempfile.mkdtemp(prefix="star-") for _ in range(2))
    refresh_star(spark, source, star, arrived_before=since)
    before = {name: read_table(spark, star, name).count() for name in STAR_TABLES}
    old_month = os.path.join(star, "fact_invoices", "date_id=20210601")
    written = {f: os.stat(os.path.join(old_month, f)).st_mtime_ns for f in os.listdir(old_month)}
    changes = refresh_increment(spark, source, star, since).collect()
    refresh_star(spark, source, full)
    for r in changes:
        wanted = read_table(spark, full, r.table_name)
        got = read_table(spark, star, r.table_name).select(wanted.columns)
        assert Counter(map(tuple, got.collect())) == Counter(map(tuple, wanted.collect())), r.table_name
        assert r.row_count == before[r.table_name] + r.inserted_rows - r.deleted_rows == got.count()
    assert sum(r.inserted_rows for r in changes) > 0
    assert written == {f: os.stat(os.path.join(old_month, f)).st_mtime_ns for f in os.listdir(old_month)}
    assert all(not (r.inserted_rows or r.updated_rows or r.deleted_rows) for r in refresh_increment(spark, source, star, since).collect())
