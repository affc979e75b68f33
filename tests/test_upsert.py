"""Versions of changed rows are told apart in one aggregate."""

from pyspark.sql import functions as F

from atelier.operators.upsert import single_version


def test_single_version_groups_the_changes_once(spark):
    rows = [("a", 1, None), ("a", 1, None), ("b", 1, 2), ("b", 1, None), (None, 3, 4), ("c", None, None), ("d", 5, 6), ("d", 5, 7), ("d", 4, 7)]
    changes = spark.createDataFrame(rows, "k string, x int, y int")
    reads = spark.sparkContext.accumulator(0)

    @F.udf("int")
    def seen(x):
        reads.add(1)
        return x

    singles, conflicts = single_version(changes.withColumn("x", seen("x")), ["k"], ["x", "y"])
    assert reads.value <= 2 * len(rows)
    before = reads.value
    assert sorted(map(tuple, singles.collect()), key=str) == sorted([("a", 1, None), (None, 3, 4), ("c", None, None)], key=str)
    assert singles.count() == 3 and reads.value == before  # further readers do not group the changes again
    assert sorted(map(tuple, conflicts.collect()), key=str) == sorted(
        [("b", 1, 2, 2), ("b", 1, None, 2), ("d", 5, 6, 3), ("d", 5, 7, 3), ("d", 4, 7, 3)], key=str)
