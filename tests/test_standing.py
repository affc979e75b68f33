"""A standing warehouse over two loads: the refreshed reports equal rebuilt ones."""

from datetime import datetime
from atelier.jobs import new_store, warehouse_from_store
from atelier.plans import refresh, report
from atelier.plans.warehouse import merge_price_history
from atelier.schemas import SCHEMAS, struct
from test_report import  PRODUCTS, make_warehouse


def staged_row(order, craftsman, product, customer):
    """A staged order built from the rows of its dimensions (all but their load times)."""
    return (*order, *craftsman[:-1], *product[:-1], *customer[:-1])


def same(a, b):
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def assert_current(store):
    wh = warehouse_from_store(store)
    assert same(store.read(refresh.CUSTOMER_MART), report.customer_report(wh))
    assert same(store.read(refresh.CRAFTSMAN_MART), report.craftsman_report(wh))


def test_only_buckets_with_differing_rows_are_rewritten(spark):
    from test_refresh import _second_batch
    from atelier.schemas import LOAD_LOG_SCHEMA
    from atelier.sources.store import BY_REMAINDER
    from test_report import T1

    before, after = make_warehouse(spark), make_warehouse(spark, _second_batch())
    store = new_store(spark, "test-buckets")
    refresh.publish_report(store, refresh.CUSTOMER_MART, report.customer_report(before), buckets=1024,
                           load_log=spark.createDataFrame([(1, T1)], LOAD_LOG_SCHEMA), by=BY_REMAINDER)
    old = store.tables()[refresh.CUSTOMER_MART]["folders"]
    rows = sorted(tuple(r) for r in refresh.refresh_changed_buckets(store, after).collect())
    assert rows == [(1, 1, 0, 2, 2), (3, 0, 1, 0, 1)]
    new = store.tables()[refresh.CUSTOMER_MART]["folders"]
    assert new["2"] == old["2"] and new["1"] != old["1"]
    assert same(store.read(refresh.CUSTOMER_MART), report.customer_report(after))
    assert refresh.refresh_changed_buckets(store, after).isEmpty()


def test_price_history_is_stable_on_a_second_run(spark):
    products = spark.createDataFrame(PRODUCTS, SCHEMAS["d_product"])
    empty = spark.createDataFrame([], SCHEMAS["d_product_price"])
    load = datetime(2024, 2, 1)
    history = merge_price_history(empty, products, load)
    assert [(r["price_id"], r["product_id"], str(r["valid_from"])) for r in history.orderBy("price_id").collect()] == [
        (1, 10, "1900-01-01"), (2, 11, "1900-01-01"), (3, 12, "1900-01-01")]
    assert same(merge_price_history(history, products, datetime(2024, 3, 1)), history)


def test_large_buckets_are_written_by_several_tasks(spark):
    store = new_store(spark, "test-large-buckets")
    previous = spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "64k")
    try:
        entry = store.write_bucketed("numbers", spark.range(0, 400_000, 1, 8), "id", 2)
    finally:
        spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", previous)
    for folder in entry["folders"].values():
        assert len(spark.read.parquet(folder).inputFiles()) > 1
