"""Stream jobs over feeds that arrive in many files: batches, and how often the tables beside the feed are worked out."""

import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from revwell.sources.schemas import RAW_SCHEMAS
from revwell.streaming.feeds import PaymentFactsFeed, UsageRollupFeed, read_feed

JANUARY = dt.datetime(2024, 1, 10)


@pytest.fixture
def counted(spark):
    """Makes a table count the rows that are worked out for it."""

    def count(df):
        total = spark.sparkContext.accumulator(0)

        def seen(_):
            total.add(1)
            return True

        return df.where(F.udf(seen, "boolean")(df.columns[0])), total

    return count


def raw_rows(spark, table, *rows):
    """Rows made up for the test; columns not given are null."""
    fields = RAW_SCHEMAS[table].fieldNames()
    return spark.createDataFrame([tuple(row.get(f) for f in fields) for row in rows], RAW_SCHEMAS[table])


def login(event_id, user_id):
    return {
        "event_id": event_id, "customer_id": 1, "product_id": 1, "user_id": user_id,
        "event_type": "login", "event_ts": JANUARY, "ingested_at": JANUARY,
    }


def test_usage_backlog_is_one_batch_and_licences_are_worked_out_once(spark, tmp_path, counted):
    contracts, worked_out = counted(
        spark.createDataFrame(
            [(1, 1, 4, dt.date(2024, 1, 1), dt.date(2024, 12, 31))],
            "customer_id long, product_id long, licensed_seats int, contract_start_date date, contract_end_date date",
        )
    )
    products = spark.createDataFrame([(1, 5)], "product_id long, feature_count int")
    job = UsageRollupFeed(spark, str(tmp_path / "store"), contracts, products)
    feed, checkpoint = str(tmp_path / "feed"), str(tmp_path / "checkpoint")
    for arrived in ([(1, 1), (2, 2), (3, 2)], [(3, 2), (4, 3)]):
        for event_id, user_id in arrived:
            raw_rows(spark, "usage_events", login(event_id, user_id)).coalesce(1).write.mode("append").parquet(feed)
        job.start(read_feed(spark, feed, "usage_events"), checkpoint).awaitTermination()
    assert sorted(f for f in os.listdir(f"{checkpoint}/commits") if f.isdigit()) == ["0", "1"]
    assert [(r.active_users, r.login_count, float(r.utilization_score)) for r in job.result().collect()] == [(3, 4, 75.0)]
    assert worked_out.value == 1


def test_invoices_are_worked_out_once_for_all_receipts(spark, tmp_path, counted):
    invoices, worked_out = counted(
        spark.createDataFrame(
            [(7, Decimal(50), JANUARY.date())], "invoice_id long, invoice_amount decimal(14,2), invoice_date date"
        )
    )
    job = PaymentFactsFeed(spark, str(tmp_path / "store"), invoices, buckets=2)
    receipt = {"invoice_id": 7, "customer_id": 1, "receipt_status": "settled", "payment_date": dt.date(2024, 1, 20), "received_at": JANUARY}
    job.process(raw_rows(spark, "payments", receipt | {"payment_id": 1, "payment_amount": Decimal(50)}), 0)
    job.process(raw_rows(spark, "payments", receipt | {"payment_id": 2, "payment_amount": Decimal(20)}), 1)
    assert sorted((r.payment_id, r.payment_status, r.days_to_pay) for r in job.result().collect()) == [(1, "Paid", 10), (2, "Partial", 10)]
    assert worked_out.value == 1
