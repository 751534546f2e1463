"""Round-robin assignment and global numbering against a brute-force count."""

from revwell.operators.assignment import assign_round_robin, global_row_number


def test_global_row_number_is_dense_and_ordered(spark):
    df = spark.range(0, 1000).selectExpr("id * 7 % 1009 AS k")
    got = {r.k: r.row_number for r in global_row_number(df, ["k"], partitions=5).collect()}
    assert [got[k] for k in sorted(got)] == list(range(1, 1001))


def test_round_robin(spark):
    rows = spark.createDataFrame([(i,) for i in (50, 10, 40, 20, 30, 60, 70)], "customer_id long")
    owners = spark.createDataFrame([(3, "c"), (1, "a"), (2, "b")], "account_manager_id long, name string")
    out = assign_round_robin(rows, owners, ["customer_id"], ["account_manager_id"], "account_manager_id")
    got = {r.customer_id: r.account_manager_id for r in out.collect()}
    assert got == {10: 1, 20: 2, 30: 3, 40: 1, 50: 2, 60: 3, 70: 1}


def test_wide_rows_are_numbered_without_gaps(spark):
    df = spark.range(0, 300_000, numPartitions=7).selectExpr("id * 7919 % 300007 AS k", "repeat('x', 20) AS payload")
    got = global_row_number(df, ["k"]).selectExpr("min(row_number)", "max(row_number)", "count(distinct row_number)").first()
    assert tuple(got) == (1, 300_000, 300_000)
