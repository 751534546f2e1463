"""Properties of the jobs on the sample tables, brute-force cross-checks and plan checks."""

import math
import os
from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from revwell.plans import jobs


@pytest.fixture(scope="module")
def src(data_dir):
    return os.path.join(data_dir, "sf0.01")


@pytest.fixture(scope="module")
def odd(data_dir):
    return os.path.join(data_dir, "odd")


def test_timeline_numbering_matches_one_window(spark, odd):
    t = jobs.customer_timeline(spark, odd)
    w = Window.partitionBy("customer_id").orderBy(
        "event_date", F.array_position(F.array(*[F.lit(k) for k in ("revenue", "invoice", "payment", "usage", "ticket", "renewal")]), F.col("event_type")), "source_id"
    )
    brute = t.withColumn("_seq", F.row_number().over(w))
    assert brute.where(F.col("_seq") != F.col("event_seq")).count() == 0
    assert t.groupBy("customer_id", "event_seq").count().where("count > 1").count() == 0


def test_bridge_balances(spark, src):
    for r in jobs.revenue_bridge(spark, src).collect():
        assert r.opening_revenue + r.new_revenue + r.expansion_revenue - r.contraction_revenue - r.churned_revenue == r.closing_revenue


def test_at_risk_never_exceeds_total(spark, src):
    rows = jobs.kpi_at_risk_revenue(spark, src).collect()
    assert rows and all(r.at_risk_revenue <= r.total_revenue for r in rows)


def test_health_is_bounded_and_one_row_per_revenue_row(spark, odd):
    health = jobs.kpi_customer_health(spark, odd)
    scores = [r.customer_health_score for r in health.collect()]
    assert all(Decimal(0) <= s <= Decimal(100) for s in scores)
    assert len(scores) == jobs.revenue_movements(spark, odd).count()


def test_results_do_not_depend_on_partitioning(spark, src):
    def run(n):
        spark.conf.set("spark.sql.shuffle.partitions", str(n))
        return Counter(map(tuple, jobs.kpi_nrr(spark, src).collect()))

    try:
        assert run(1) == run(7)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "4")


def test_drill_levels_sum_to_company(spark, src):
    rows = jobs.drill_rollup(spark, src).collect()
    totals = Counter()
    for r in rows:
        totals[r.level] += r.recognized_revenue
    assert len({totals[level] for level in ("company", "region", "manager", "customer")}) == 1


def test_waterfall_ends_at_cash(spark, src):
    steps = {r.step: r for r in jobs.revenue_waterfall(spark, src).collect()}
    assert steps["uncollected"].running_total == steps["cash"].amount == steps["cash"].running_total


def test_approx_users_within_error(spark, src):
    approx = {(r.customer_id, r.product_id, r.date_id): r.approx_users for r in jobs.approx_active_users(spark, src).collect()}
    exact = {(r.customer_id, r.product_id, r.date_id): r.active_users for r in jobs.usage_rollup(spark, src).collect()}
    assert approx.keys() == exact.keys()
    errors = [abs(approx[k] - exact[k]) / max(exact[k], 1) for k in exact]
    assert max(errors) <= 0.15
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


def test_quantiles_within_rank_error(spark, src):
    contracts = jobs.upsert_contracts(spark, src)
    values = {}
    for r in contracts.select("product_id", "discount_percent").collect():
        values.setdefault(r.product_id, []).append(r.discount_percent)
    for r in jobs.discount_quantiles_approx(spark, src).collect():
        v = sorted(values[r.product_id])
        n = len(v)
        for p, got in ((0.25, r.q1_discount), (0.5, r.median_discount), (0.75, r.q3_discount)):
            ranks = [i + 1 for i, x in enumerate(v) if x == got]
            assert any(abs(rank - p * n) <= max(1, 0.01 * n) for rank in ranks)


def test_exact_quartiles_interpolate(spark, src):
    contracts = jobs.upsert_contracts(spark, src)
    values = {}
    for r in contracts.select("product_id", "discount_percent").collect():
        values.setdefault(r.product_id, []).append(r.discount_percent)
    for r in jobs.discount_distribution(spark, src).collect():
        v = sorted(values[r.product_id])
        pos = 0.5 * (len(v) - 1)
        lo, frac = math.floor(pos), Decimal(str(pos - math.floor(pos)))
        hi = min(lo + 1, len(v) - 1)
        assert r.median_discount == (v[lo] + (v[hi] - v[lo]) * frac).quantize(Decimal("0.0001"))


PLANNED = ["kpi_at_risk_revenue", "kpi_customer_health", "renewal_signals", "usage_rollup", "customer_timeline", "audit_unique"]


@pytest.mark.parametrize("name", PLANNED)
def test_plans_have_no_python_or_cartesian_steps(spark, src, name):
    plan = getattr(jobs, name)(spark, src)._jdf.queryExecution().executedPlan().toString()
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, bad


def test_pushdown_and_pruning_reach_the_scan(spark, src):
    plan = jobs.kpi_dso(spark, src)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema" in plan
    assert "payments.parquet" in plan
    assert "client" not in plan  # usage columns never read for a payment KPI
