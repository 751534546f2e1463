"""Hand-worked cases of reports grouped by chosen columns, of row counts and of extracts that lack columns."""

from decimal import Decimal as D

from pyspark.sql import functions as F

from revwell.operators import portfolio, quality, receivables, reporting
from revwell.operators.cube import DIMENSIONS, MEASURES, all_kpis
from revwell.sources.raw import RawSources, conform_table


def cube_of(spark, *rows):
    """A cube with the given cells; measures that a cell leaves out are zero."""
    kinds = {"year_number": "int", "month_number": "int", "customer_segment": "string"} | MEASURES
    cells = spark.createDataFrame([{k: None if v is None else str(v) for k, v in row.items()} for row in rows], ", ".join(f"{c} string" for c in [*DIMENSIONS, *MEASURES]))
    return cells.select(*[(F.coalesce(F.col(c), F.lit("0")) if c in MEASURES else F.col(c)).cast(kinds.get(c, "long")).alias(c) for c in cells.columns])


def test_all_kpis_form_ratios_from_the_sums_of_a_group(spark):
    cube = cube_of(
        spark,
        dict(year_number=2024, month_number=1, customer_segment="SMB", product_id=1, recognized_revenue=100, churned_revenue=10,
             leakage_amount=5, at_risk_revenue=50, health_score_sum=150, revenue_rows=2, total_collected=100, collected_days=1000),
        dict(year_number=2024, month_number=2, customer_segment="SMB", product_id=2, recognized_revenue=300, expansion_revenue=50,
             contraction_revenue=20, health_score_sum=50, revenue_rows=1, contract_count=4, discount_percent_sum=50, contract_value=1000,
             weighted_discount_sum=20000, renewable_revenue=400, renewed_revenue=100, total_collected=300, collected_days=9000),
        dict(year_number=2024, month_number=2, customer_segment=None, product_id=1, churned_revenue=7),
    )
    got = {r.customer_segment: r.asDict() for r in all_kpis(cube, ("customer_segment",)).collect()}
    assert got["SMB"] == dict(
        customer_segment="SMB", recognized_revenue=D(400), total_leakage=D(35), nrr=D("1.05"), gross_renewal_rate=D("0.25"), churn_rate=D("0.025"),
        at_risk_revenue=D(50), at_risk_revenue_pct=D("0.125"), avg_discount_percent=D("12.5"), weighted_discount_percent=D(20), dso_days=D(25),
        avg_health_score=D("66.67"),
    )
    assert got[None]["total_leakage"] == 7 and got[None]["nrr"] is None and got[None]["gross_renewal_rate"] is None
    chosen = all_kpis(cube, ("product_id",), {"date_from": "2024-02-01", "product_id": [2, 3]}).collect()
    assert [(r.product_id, r.recognized_revenue) for r in chosen] == [(2, D(300))]
    assert all_kpis(cube.limit(0)).collect() == []


def test_leakage_drivers_within_groups(spark):
    money = "decimal(14,2)"
    revenue = spark.createDataFrame(
        [("a", D(30), D(0), D(10)), ("a", D(10), D(0), D(0)), (None, D(0), D(5), D(0))],
        f"team string, churned_revenue {money}, contraction_revenue {money}, leakage_amount {money}",
    )
    contracts = spark.createDataFrame(
        [("a", D(100), D(50)), ("b", D(9), D(8)), (None, D(5), D(0))], f"team string, contract_value {money}, net_contract_value {money}"
    )
    rows = reporting.leakage_by_driver(revenue, contracts, ("team",)).collect()
    got = {(r.team, r.driver): (r.amount, r.share, r.driver_rank) for r in rows}
    assert len(got) == 12
    assert got["a", "discount"] == (D(50), D("0.5"), 1) and got["a", "churn"] == (D(40), D("0.4"), 2)
    assert got["b", "discount"] == (D(1), D(1), 1) and got["b", "churn"] == (D(0), D(0), 2)
    assert got[None, "downgrade"] == got[None, "discount"] == (D(5), D("0.5"), 1)
    empty = reporting.leakage_by_driver(revenue.limit(0), contracts.limit(0)).collect()
    assert [(r.amount, r.share) for r in empty] == [(D(0), None)] * 4


def test_monthly_reports_take_other_groups(spark):
    invoices = spark.sql("""SELECT * FROM VALUES (7, DATE'2024-01-01', 100BD, 60BD, 40BD), (7, DATE'2024-02-01', 100BD, 100BD, 0BD)
                            AS t(customer_id, invoice_date, invoice_amount, paid_amount, outstanding_amount)""")
    assert [tuple(r) for r in receivables.invoice_payment_variance(invoices, ("customer_id",)).collect()] == [(7, D(200), D(160), D(40), D("0.8"))]
    tickets = spark.sql("""SELECT * FROM VALUES ('High', DATE'2024-01-01', true, 4BD, 8BD), ('High', DATE'2024-02-01', false, 6BD, null)
                           AS t(ticket_priority, ticket_created_date, escalation_flag, resolution_time_hours, satisfaction_score)""")
    assert [tuple(r) for r in portfolio.support_volume(tickets, ("ticket_priority",)).collect()] == [("High", 2, D("0.5"), D(5), D(8))]


def test_rows_that_differ_only_in_where_a_null_stands_are_distinct(spark):
    rows = [(1, None, "a"), (1, "a", None), (1, "a", None), (2, "b", "c"), (2, "b", "c"), (None, "x", "y"), (None, "x", "z")]
    df = spark.createDataFrame(rows, "id int, first string, second string")
    assert tuple(quality.row_stats(df, ["id"]).first()) == (7, 5, 2)
    assert tuple(quality.row_stats(df.limit(0), ["id"]).first()) == (0, 0, 0)


def test_extracts_may_lack_columns_in_some_files(spark, tmp_path):
    target = str(tmp_path / "products.parquet")
    # made-up products: ids kept as text, and a flag that only the later file has
    spark.sql("SELECT '1' AS product_id, 'Core' AS product_name").write.parquet(target)
    spark.sql("SELECT '2' AS product_id, 'Plus' AS product_name, 12.5BD AS list_price").write.mode("append").parquet(target)
    products = {r.product_id: r for r in RawSources(spark, str(tmp_path), conform=True).products.collect()}
    assert (products[1].list_price, products[1].active_flag) == (None, True)
    assert (products[2].list_price, products[2].active_flag) == (D("12.50"), True)


def test_rows_for_a_star_table_take_its_defaults(spark):
    schema = spark.createDataFrame([], "customer_id long, recognized_revenue decimal(14,2), churned_revenue decimal(14,2)").schema
    row = conform_table(spark.sql("SELECT 3 AS customer_id, 5 AS recognized_revenue"), "fact_revenue_monthly", schema).first()
    assert tuple(row) == (3, D(5), D(0))
    assert conform_table(spark.sql("SELECT 1 AS contract_id"), "contracts").first().created_at is not None
