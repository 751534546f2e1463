"""Feed batches applied to the contract version store: upserts, reruns and history."""

import datetime as dt
import tempfile
from decimal import Decimal as D

from revwell.plans.contract_feed import ContractVersionStore
from revwell.sources.schemas import RAW_SCHEMAS


def version(contract_id, ver, updated, discount, seats, cancelled=False, customer=1):
    return (
        contract_id, ver, updated, customer, 101, None, dt.date(2024, 1, 1), dt.date(2025, 1, 1), 12,
        D("1000.00"), D(discount), D("1000.00") * (100 - D(discount)) / 100, D("1.0000"), "Monthly", True,
        cancelled, seats, dt.datetime(2024, 1, 1),
    )


def feed(spark, rows):
    return spark.createDataFrame(rows, RAW_SCHEMAS["contracts"])


def lookups(spark):
    customers = spark.createDataFrame([(1,), (2,)], "customer_id long")
    products = spark.createDataFrame([(101,)], "product_id long")
    managers = spark.createDataFrame([(7,)], "account_manager_id long")
    return customers, products, managers


def test_later_batch_upserts_and_rerun_changes_nothing(spark):
    store = ContractVersionStore(spark, tempfile.mkdtemp(prefix="contract-store-") + "/versions", buckets=4)
    t1, t2 = dt.datetime(2024, 1, 1, 9), dt.datetime(2024, 3, 1, 9)
    first = feed(spark, [version(1, 1, t1, "10.00", 5), version(2, 1, t1, "0.00", 3, customer=2)])
    second = feed(spark, [version(1, 2, t2, "20.00", 8), version(1, 2, t2, "20.00", 8)])  # a repeated delivery
    store.apply(first)
    store.apply(second)
    store.apply(second)
    assert store.versions().count() == 3

    current = {r.contract_id: r for r in store.current(*lookups(spark)).accepted.collect()}
    assert current[1].version == 2 and current[1].discount_percent == D("20.00") and current[1].licensed_seats == 8
    assert current[2].version == 1

    history = {(r.contract_id, r.version): r for r in store.history().collect()}
    assert history[(1, 1)].valid_to == t2 and not history[(1, 1)].is_current
    assert history[(1, 2)].valid_to is None and history[(1, 2)].is_current


def test_differing_rows_at_the_top_version_reject_the_contract(spark):
    store = ContractVersionStore(spark, tempfile.mkdtemp(prefix="contract-store-") + "/versions", buckets=4)
    t = dt.datetime(2024, 2, 1)
    store.apply(feed(spark, [version(5, 1, t, "10.00", 5), version(5, 1, t, "15.00", 5)]))
    loaded = store.current(*lookups(spark))
    assert loaded.accepted.count() == 0
    assert [(r.source_key, r.rule) for r in loaded.rejects.collect()] == [(5, "ambiguous_current_version")]
