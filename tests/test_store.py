"""Versioned table store: atomic publication and readable old snapshots."""

import pytest

from atelier.session import run_dir
from atelier.sources.store import TableStore


def test_publish_and_read_back(spark):
    store = TableStore(spark, run_dir(spark, "test-store"))
    store.publish({"a": spark.range(3), "b": spark.range(5)}, marks={"epoch": 0})
    assert store.read("a").count() == 3 and store.read("b").count() == 5
    store.publish({"a": spark.range(7)})
    assert store.read("a").count() == 7 and store.read("b").count() == 5
    assert store.marks() == {"epoch": 0}
    assert store.manifest()["sequence"] == 2


def test_unpublished_version_is_invisible(spark):
    store = TableStore(spark, run_dir(spark, "test-store"))
    store.publish({"t": spark.range(2)})
    store.write_version("t", spark.range(100))  # written, then the run stops
    assert store.read("t").count() == 2


def test_version_can_read_its_own_previous_version(spark):
    store = TableStore(spark, run_dir(spark, "test-store"))
    store.publish({"t": spark.range(4)})
    store.publish({"t": store.read("t").union(store.read("t"))})
    assert store.read("t").count() == 8


def test_append_only_parts(spark):
    store = TableStore(spark, run_dir(spark, "test-store"))
    store.publish({"p": store.append_part("p", spark.range(2))})
    store.publish({"p": store.append_part("p", spark.range(3))})
    assert store.read("p").count() == 5


def test_missing_table(spark):
    store = TableStore(spark, run_dir(spark, "test-store"))
    with pytest.raises(KeyError):
        store.read("nothing")


def test_bucketed_replacement_rewrites_only_touched_buckets(spark):
    from pyspark.sql import functions as F

    store = TableStore(spark, run_dir(spark, "test-store"))
    rows = spark.range(200).select(F.col("id").alias("k"), (F.col("id") * 10).alias("v"))
    store.publish({"t": store.write_bucketed("t", rows, "k", 8)})
    before = dict(store.tables()["t"]["folders"])
    keys = spark.createDataFrame([(3,), (500,)], "k bigint")
    new_rows = spark.createDataFrame([(3, -1), (500, -5)], "k bigint, v bigint")
    store.publish({"t": store.replace_keys("t", new_rows, keys, rows.schema)})
    after = store.tables()["t"]["folders"]
    changed = {b for b in after if after[b] != before.get(b)}
    assert 1 <= len(changed) <= 2 and set(before) <= set(after)
    got = {r["k"]: r["v"] for r in store.read("t").collect()}
    assert len(got) == 201 and got[3] == -1 and got[500] == -5 and got[4] == 40


def test_bucketed_parts_read_only_chosen_buckets(spark):
    from pyspark.sql import functions as F

    store = TableStore(spark, run_dir(spark, "test-store"))
    schema = "k bigint, v bigint"
    first = spark.range(100).select(F.col("id").alias("k"), F.lit(1).cast("bigint").alias("v"))
    second = spark.range(50, 150).select(F.col("id").alias("k"), F.lit(2).cast("bigint").alias("v"))
    store.publish({"p": store.append_bucketed_part("p", first, "k", 8)})
    store.publish({"p": store.append_bucketed_part("p", second, "k", 8)})
    entry = store.tables()["p"]
    assert len(entry["parts"]) == 2 and store.read("p", first.schema).count() == 200

    keys = spark.createDataFrame([(7,), (60,), (120,)], "k bigint")
    buckets = store.buckets_of(keys, "k", 8)
    chosen = store.read_bucket_parts(entry, first.schema, only_buckets=buckets)
    # the bucket filter is a partition filter, so other bucket folders are not listed or read
    plan = chosen._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [_bucket" in plan and " IN (" in plan
    got = chosen.join(keys, "k", "left_semi").collect()
    assert sorted((r["k"], r["v"]) for r in got) == [(7, 1), (60, 1), (60, 2), (120, 2)]
    assert chosen.count() < 200

    store.publish({"t": store.write_bucketed("t", first, "k", 8)})
    some = store.read_buckets("t", buckets, spark.createDataFrame([], schema).schema)
    assert sorted(r["k"] for r in some.join(keys, "k", "left_semi").collect()) == [7, 60]
    assert some.count() < 100
