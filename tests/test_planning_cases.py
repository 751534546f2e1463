"""Hand-worked cases of forecasts, worklists, retention drivers and recommendations."""

import datetime as dt
from decimal import Decimal as D

from revwell.operators import forecasts, nrr_drivers, recommendations, worklists

DAY = dt.date.fromisoformat


def test_renewals_count_as_signed_or_at_the_segments_rate(spark):
    rows = [
        (1, None, 1, "2026-03-31", 1000, None),
        (2, 20, 1, "2026-03-01", 500, 600),
        (3, 30, 1, "2025-01-31", 400, 600),
        (4, None, 1, "2025-12-31", 400, None),
        (5, None, 1, "2024-12-31", 900, None),  # too old to count for the rate
        (6, None, 2, "2026-12-31", 50, None),  # a segment without a rate
        (7, None, 1, "2026-03-31", 70, None),  # cancelled
        (8, None, 1, "2027-01-01", 70, None),
    ]
    schema = "previous_contract_id long, renewed_contract_id long, customer_id long, renewal_date date, previous_contract_value decimal(14,2), renewed_contract_value decimal(14,2)"
    renewals = spark.createDataFrame([(a, b, c, DAY(d), D(e), None if f is None else D(f)) for a, b, c, d, e, f in rows], schema)
    contracts = spark.createDataFrame([(i, i == 7) for i in range(1, 9)], "contract_id long, cancelled_flag boolean")
    customers = spark.createDataFrame([(1, "SMB"), (2, "Enterprise")], "customer_id long, customer_segment string")
    assert sorted(map(tuple, forecasts.renewal_forecast(renewals, contracts, customers).collect())) == [
        (2026, 3, "SMB", 2, D(1500), D(600), D(1000), D("0.7500"), D(1350)),
        (2026, 12, "Enterprise", 1, D(50), D(0), D(50), None, None),
    ]


def test_open_invoices_pay_as_earlier_ones_did(spark):
    invoice = "invoice_id long, invoice_date date, invoice_amount decimal(14,2), invoice_status string"
    invoices = [(1, "2025-10-05", 100, "Paid"), (2, "2025-12-01", 100, "Open"), (3, "2025-12-01", 999, "Cancelled"), (4, "2026-01-01", 999, "Open")]
    settled = spark.createDataFrame([(i, DAY(d), D(a), s) for i, d, a, s in invoices], invoice)
    # half is paid after one month, a fifth of the rest after two
    paid = [(1, "Partial", "2025-11-30", 50), (1, "Partial", "2025-12-31", 10), (1, "Partial", "2026-01-01", 40), (1, "Failed", "2025-12-01", 9)]
    payments = spark.createDataFrame([(i, s, DAY(d), D(a)) for i, s, d, a in paid], "invoice_id long, payment_status string, payment_date date, payment_amount decimal(14,2)")
    got = [tuple(r) for r in forecasts.cash_forecast(settled, payments).orderBy("year_number", "month_number").collect()]
    assert got[:3] == [(2026, 1, 140.0, 50.0, 90.0), (2026, 2, 90.0, 10.0, 80.0), (2026, 3, 80.0, 0.0, 80.0)]
    assert len(got) == 12 and got[-1] == (2026, 12, 80.0, 0.0, 80.0)
    nothing = forecasts.cash_forecast(settled.limit(0), payments).collect()
    assert len(nothing) == 12 and {tuple(r)[2:] for r in nothing} == {(0.0, 0.0, 0.0)}


def test_worklists_are_ranked_by_urgency_then_revenue(spark):
    rows = [(i, i % 2 or None, ("upsell", "retain", "intervene")[i % 3], None, D(i // 4), None) for i in range(60)]
    schema = "customer_id long, account_manager_id long, action string, trajectory string, recent_revenue decimal(38,2), renewal_date date"
    got = {r.customer_id: r.priority for r in worklists.account_actions(spark.createDataFrame(rows, schema), ranges=5).collect()}
    want = {}
    for manager in (1, None):
        own = sorted((r for r in rows if r[1] == manager), key=lambda r: (worklists.ACTIONS.index(r[2]), -r[4], r[0]))
        want |= {r[0]: place for place, r in enumerate(own, 1)}
    assert got == want


def test_reasons_of_billing_corrections(spark):
    contracts = spark.createDataFrame([(1, 7, False), (2, 7, True)], "contract_id long, customer_id long, cancelled_flag boolean")
    line = "contract_id long, invoice_date date, invoice_amount decimal(14,2)"
    due = [(1, DAY(f"2024-0{m}-01"), D(100)) for m in range(1, 6)] + [(2, DAY("2024-01-01"), D(100))]
    billed = [(11, 1, "2024-01-01", 100), (12, 1, "2024-02-01", 90), (13, 1, "2024-03-01", 100), (14, 1, "2024-03-01", 100), (15, 1, "2024-07-01", 5)]
    invoices = spark.createDataFrame([(i, c, DAY(d), D(a)) for i, c, d, a in billed], f"invoice_id long, {line}")
    raw = invoices.union(spark.createDataFrame([(16, 1, DAY("2024-04-01"), None), (17, 1, DAY("2024-08-01"), None)], invoices.schema))
    got = worklists.billing_corrections(contracts, spark.createDataFrame(due, line), invoices, raw.union(raw)).collect()
    assert {r.invoice_date.month: (r.correction, r.reason) for r in got} == {
        2: (D(10), "amount"), 3: (D(-100), "repeated"), 4: (D(100), "rejected"), 5: (D(100), "missing"), 7: (D(-5), "unscheduled")
    }


def test_contributions_add_up_to_the_change_in_retention(spark):
    schema = "customer_id long, product_id long, date_id int, recognized_revenue decimal(14,2), expansion_revenue decimal(14,2), contraction_revenue decimal(14,2), churned_revenue decimal(14,2)"
    rows = [(1, 1, 20240101, 100, 10, 0, 0), (2, 2, 20240101, 100, 0, 0, 20), (1, 1, 20240201, 100, 0, 5, 0), (2, 2, 20240401, 50, 1, 0, 0)]
    revenue = spark.createDataFrame([(*r[:3], *map(D, r[3:])) for r in rows], schema)
    customers = spark.createDataFrame([(1, 5, "SMB"), (2, 6, "SMB")], "customer_id long, region_id long, customer_segment string")
    got = nrr_drivers.nrr_drivers(revenue, customers).collect()
    assert {(r.year_number, r.month_number) for r in got} == {(2024, 2)}  # March has no revenue, so April has no month before
    regions = {(r.member, r.movement): (r.amount, r.previous_amount, r.contribution, r.driver_rank) for r in got if r.dimension == "region"}
    assert regions == {
        ("5", "expansion"): (D(0), D(10), D("-0.05"), 1), ("5", "contraction"): (D(5), D(0), D("-0.05"), 1), ("6", "churn"): (D(0), D(20), D("0.1"), 3)
    }
    for dimension in ("region", "segment", "product"):
        assert sum(r.contribution for r in got if r.dimension == dimension) == D(0)  # 0.95 in both months


def test_recommended_products(spark):
    held = [(1, 1), (2, 1), (3, 1), (4, 1), (4, 2), (4, 2), (5, 3), (6, 3), (6, 4)]
    contracts = spark.createDataFrame(held, "customer_id long, product_id long")
    products = spark.createDataFrame([(1, True), (2, True), (3, True), (4, False)], "product_id long, active_flag boolean")
    baskets = recommendations.customer_baskets(contracts)
    got = sorted(map(tuple, recommendations.product_recommendations(baskets, products).collect()))
    assert got == [(c, 1, 2, D("0.2500"), 1) for c in (1, 2, 3)]  # product 4 is no longer sold
