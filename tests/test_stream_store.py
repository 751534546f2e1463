"""Stores that streams append to: which partitions they read, versions of facts, and compaction."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from revwell.streaming.store import FactStore, PartitionedStore, new_records


@pytest.fixture
def facts(spark, tmp_path):
    return FactStore(spark, str(tmp_path / "facts"), StructType.fromDDL("id long, amount long, _live boolean, _version long, _bucket int"), "_bucket", ["id"])


def test_only_touched_partitions_are_read(spark, tmp_path):
    store = PartitionedStore(spark, str(tmp_path / "events"), StructType.fromDDL("id long, month int"), "month")
    store.append(spark.createDataFrame([(1, 202401), (2, 202402), (3, 202403)], "id long, month int"))
    batch = spark.createDataFrame([(2, 202402), (4, 202402), (4, 202402), (5, None)], "id long, month int")
    assert sorted(r.id for r in new_records(batch, store, "id").collect()) == [4, 5]
    read = store.read_touched(batch)
    assert [r.id for r in read.collect()] == [2]
    plan = read._jdf.queryExecution().executedPlan().toString()
    assert "202402" in plan.split("PartitionFilters")[1].split("PushedFilters")[0]


def test_latest_version_counts(spark, facts):
    def rows(*values):
        return spark.createDataFrame(values, "id long, amount long, _bucket int")

    facts.replace(rows((1, 10, 0), (2, 20, 1), (3, 30, 1)), rows((1, 0, 0), (2, 0, 1), (3, 0, 1)))
    before = set(facts.read().inputFiles())
    for _ in range(2):  # the second time as after a failure
        facts.replace(rows((2, 21, 1)), rows((2, 0, 1), (3, 0, 1)))
    assert before < set(facts.read().inputFiles())
    assert sorted(map(tuple, facts.facts().collect())) == [(1, 10), (2, 21)]
    facts.compact()
    assert facts.read().count() == 3
    assert sorted(map(tuple, facts.facts().collect())) == [(1, 10), (2, 21)]
    facts.replace(rows((3, 31, 1)), rows((3, 0, 1)))
    assert sorted(map(tuple, facts.facts().collect())) == [(1, 10), (2, 21), (3, 31)]


def test_new_facts_are_worked_out_once(spark, facts):
    worked_out = spark.sparkContext.accumulator(0)

    def arrived(id_):
        worked_out.add(1)
        return id_ == 1

    touched = spark.createDataFrame([(1, 0), (2, 1)], "id long, _bucket int")
    fresh = touched.where(F.udf(arrived, "boolean")("id")).withColumn("amount", F.col("id") * 10)
    facts.replace(fresh, touched)
    assert [tuple(r) for r in facts.facts().collect()] == [(1, 10)]
    assert worked_out.value == 2  # once per row
