"""Audits and load rejects on small raw tables with planted faults.

All rows here are made up for the test; each fault is planted once so the
expected count of every rule is known, and every other rule must count zero.
"""

import datetime as dt
from decimal import Decimal as D

import pytest

from revwell.operators import quality
from revwell.operators.billing import load_invoices, payment_facts
from revwell.operators.contracts import upsert_contracts
from revwell.operators.dimensions import load_customers, load_reference_dimensions
from revwell.operators.support import ticket_facts
from revwell.sources.schemas import RAW_SCHEMAS

T0 = dt.datetime(2024, 1, 5, 10, 0, 0)
D0 = dt.date(2024, 1, 1)


def contract(cid, customer=1, start=D0, end=dt.date(2025, 1, 1), billing="Monthly", discount="10.00", version=1):
    return (cid, version, T0, customer, 101, 7, start, end, 12, D("1200.00"), D(discount), D("1080.00"), D("1.0000"),
            billing, True, False, 10, T0)


@pytest.fixture(scope="module")
def raw(spark):
    rows = {
        "regions": [
            (1, "North", "Norway", "Enterprise"),
            (2, "South", None, None),  # null country
            (3, "North", "Sweden", None),  # repeats region name 1
            (4, "R" * 51, "Chile", None),  # name too long
        ],
        "account_managers": [
            (7, "Ann", "ann@example.com", "Team A", 1, D0, True),
            (8, "Bob", "ANN@example.com", None, 99, None, True),  # email differs only by case; unknown region
        ],
        "products": [
            (101, "Core", "Platform", None, D("100.00"), 10, True),
            (102, "Old", "Platform", None, D("-1.00"), 5, False),  # negative price
        ],
        "customers": [
            (1, "  Acme  ", "smb ", None, 10, None, 1, 7, D0),  # segment off the list as written
            (1, "  Acme  ", "smb ", None, 10, None, 1, 7, D0),  # whole-row repeat
            (2, "Beta", "Enterprise", None, -5, None, 1, None, D0),  # negative employees
            (3, "Gamma", "SMB", None, 3, None, 99, None, D0),  # unknown region
            (4, "Delta", "SMB", None, 3, None, 1, None, D0),
            (4, "Delta Two", "SMB", None, 3, None, 1, None, D0),  # one id, two different rows
        ],
        "contracts": [
            contract(10),
            contract(11, end=dt.date(2023, 12, 1)),  # ends before it starts
            contract(12, billing="monthly"),  # off the list as written; loads as Monthly
            contract(13, discount="120.00"),  # discount out of range
            contract(14, customer=999),  # unknown customer
        ],
        "invoices": [
            (100, 10, 1, "INV-100", D0, dt.date(2024, 1, 31), D("90.00"), D("0.00"), T0),
            (101, 10, 1, "INV-101", D0, dt.date(2023, 12, 31), D("90.00"), D("0.00"), T0),  # due before issue
            (102, 10, 1, "INV-102", D0, dt.date(2024, 1, 31), D("-5.00"), D("0.00"), T0),  # credit note
            (103, 999, 1, "INV-103", D0, dt.date(2024, 1, 31), D("90.00"), D("0.00"), T0),  # unknown contract
        ],
        "payments": [
            (500, 100, 1, dt.date(2024, 1, 20), D("90.00"), "settled", "card", T0),
            (501, 100, 1, dt.date(2024, 1, 21), D("10.00"), "SETTLED", "card", T0),  # status as written is off the list
            (502, 999, 1, None, D("0.00"), "pending", None, T0),  # unknown invoice
        ],
        "usage_events": [
            (1, 1, 101, 11, "login", None, T0, T0, "web"),
            (1, 1, 101, 11, "login", None, T0, T0, "web"),  # repeated delivery
            (2, 1, 101, 12, "Login", None, T0, T0, "web"),  # case variant
            (3, 999, 101, 13, "feature_use", "export", T0, T0, "web"),  # unknown customer
        ],
        "ticket_events": [
            (1, 70, 1, "opened", T0, "Open", "High", "Billing", None, None, T0),
            (2, 70, 1, "closed", T0 - dt.timedelta(hours=1), "Closed", None, None, None, None, T0),  # closed before opened
            (3, 71, 1, "opened", T0, "open", "Low", "Login", None, None, T0),  # status case variant
            (4, 71, 1, "rated", T0 + dt.timedelta(days=1), None, None, None, D("11.00"), None, T0),  # score above 10
            (5, 72, 1, "opened", T0, "Waiting on customer reply", "Low", "Other", None, None, T0),  # too long
        ],
    }
    return {t: spark.createDataFrame(r, RAW_SCHEMAS[t]) for t, r in rows.items()}


def counts(df):
    return {(r.table_name, r.rule): r.violations for r in df.collect()}


def assert_only(found, expected):
    nonzero = {k: v for k, v in found.items() if v}
    assert nonzero == expected


def test_not_null(raw):
    found = counts(quality.audit_not_null(raw))
    assert_only(found, {("regions", "country"): 1})
    assert ("ticket_events", "ticket_event_id") in found


def test_unique(raw):
    assert_only(
        counts(quality.audit_unique(raw)),
        {
            ("regions", "region_name"): 1,
            ("customers", "customer_id"): 1,
            ("customers", "repeated_rows"): 1,
            ("usage_events", "repeated_rows"): 1,
        },
    )


def test_foreign_keys(raw):
    assert_only(
        counts(quality.audit_foreign_keys(raw)),
        {
            ("account_managers", "region_id"): 1,
            ("customers", "region_id"): 1,
            ("contracts", "customer_id"): 1,
            ("invoices", "contract_id"): 1,
            ("payments", "invoice_id"): 1,
            ("usage_events", "customer_id"): 1,
        },
    )


def test_ranges(raw):
    assert_only(
        counts(quality.audit_ranges(raw)),
        {
            ("products", "list_price"): 1,
            ("customers", "employee_count"): 1,
            ("contracts", "discount_percent"): 1,
            ("invoices", "invoice_amount"): 1,
            ("ticket_events", "satisfaction_score"): 1,
        },
    )


def test_enums_compare_exactly(raw):
    assert_only(
        counts(quality.audit_enums(raw)),
        {
            ("customers", "customer_segment"): 1,
            ("contracts", "billing_frequency"): 1,
            ("payments", "receipt_status"): 1,
            ("usage_events", "event_type"): 1,
            ("ticket_events", "ticket_status"): 2,
        },
    )


def test_type_fit(raw):
    assert_only(counts(quality.audit_type_fit(raw)), {("regions", "region_name"): 1, ("ticket_events", "ticket_status"): 1})


def test_date_order(raw):
    assert counts(quality.audit_date_order(raw)) == {
        ("contracts", "end_after_start"): 1,
        ("invoices", "due_not_before_invoice"): 1,
        ("ticket_events", "closed_not_before_opened"): 1,
    }


def test_offending_rows(raw):
    rows = quality.offending_rows(raw, quality.range_checks(), "contracts", "discount_percent").collect()
    assert [r.contract_id for r in rows] == [13]
    orphans = quality.orphan_rows(raw, "payments", "invoice_id").collect()
    assert [r.payment_id for r in orphans] == [502]
    dup = quality.unique_violation_rows(raw, "customers", "customer_id").collect()
    assert sorted(r.customer_name for r in dup) == ["Delta", "Delta Two"]


def test_table_profile(raw):
    p = {r.table_name: r for r in quality.table_profile(raw).collect()}
    assert (p["customers"].row_count, p["customers"].distinct_rows, p["customers"].distinct_keys) == (6, 5, 4)
    assert (p["usage_events"].key_min, p["usage_events"].key_max) == (1, 3)


def rejects(load):
    return {r.source_key: r.rule for r in load.rejects.collect()}


def test_load_rejects(raw):
    dims = load_reference_dimensions(raw["regions"], raw["account_managers"], raw["products"])
    assert rejects(dims["dim_region"]) == {2: "not_null", 1: "duplicate_region_name", 3: "duplicate_region_name", 4: "too_long"}
    assert rejects(dims["dim_account_manager"]) == {8: "unknown_region"}
    assert rejects(dims["dim_product"]) == {102: "negative_list_price"}

    customers = load_customers(raw["customers"], raw["regions"], raw["account_managers"])
    assert rejects(customers) == {2: "negative_employee_count", 3: "unknown_region", 4: "conflicting_rows"}
    kept = customers.accepted.collect()
    assert [(r.customer_id, r.customer_name, r.customer_segment) for r in kept] == [(1, "Acme", "SMB")]

    contracts = upsert_contracts(raw["contracts"], customers.accepted, raw["products"], raw["account_managers"])
    assert rejects(contracts) == {11: "end_not_after_start", 13: "discount_out_of_range", 14: "unknown_customer"}
    assert sorted((r.contract_id, r.billing_frequency) for r in contracts.accepted.collect()) == [(10, "Monthly"), (12, "Monthly")]

    invoices = load_invoices(raw["invoices"], contracts.accepted, customers.accepted)
    assert rejects(invoices) == {101: "due_before_invoice", 102: "negative_amount", 103: "unknown_contract"}

    payments = payment_facts(raw["payments"], invoices.accepted)
    assert rejects(payments) == {502: "unknown_invoice"}
    status = {r.payment_id: (r.payment_status, r.days_to_pay) for r in payments.accepted.collect()}
    assert status == {500: ("Paid", 19), 501: ("Partial", 20)}

    tickets = ticket_facts(raw["ticket_events"])
    assert rejects(tickets) == {70: "closed_before_opened", 71: "score_above_10"}
    assert [r.ticket_id for r in tickets.accepted.collect()] == [72]
