"""Incremental refresh: equals a full rebuild, and a repeat changes nothing."""

from datetime import date, datetime

from pyspark.sql import functions as F

from atelier.functions.measures import timestamp_literal
from atelier.plans import refresh, report
from atelier.schemas import LOAD_LOG_SCHEMA
from atelier.session import run_dir
from atelier.sources.store import TableStore
from atelier.sources.tables import Warehouse, read_warehouse
from test_report import ORDERS, T1, T2, make_warehouse


def _second_batch():
    orders = [o for o in ORDERS if o[0] != 4]
    orders.append((4, 11, 100, 1, date(2022, 2, 1), date(2022, 2, 6), "done", T2))
    orders.append((8, 10, 101, 3, date(2022, 2, 10), None, "created", T2))
    return orders


def test_refresh_of_hand_case(spark):
    before, after = make_warehouse(spark), make_warehouse(spark, _second_batch())
    mart = report.customer_report(before)
    log = spark.createDataFrame([(1, T1)], LOAD_LOG_SCHEMA)
    result = refresh.incremental_refresh(after, mart, log)
    assert [r[0] for r in result.update_keys.collect()] == [1]
    assert [r[0] for r in result.insert_keys.collect()] == [3]
    assert sorted(tuple(r) for r in result.load_log.collect()) == [(1, T1), (2, T2)]
    rows = {(r["customer_id"], r["report_period"]): r for r in result.mart.collect()}
    assert rows[(1, "2022-02")]["median_days_complete_order"] == 5.0
    assert rows[(1, "2022-02")]["count_order_done"] == 1 and rows[(1, "2022-02")]["count_order_not_done"] == 0
    assert rows[(3, "2022-02")]["top_craftsman_id"] == 101
    assert result.mart.exceptAll(report.customer_report(after)).count() == 0
    assert report.customer_report(after).exceptAll(result.mart).count() == 0


def test_published_refresh_is_repeatable(spark):
    before, after = make_warehouse(spark), make_warehouse(spark, _second_batch())
    store = TableStore(spark, run_dir(spark, "test-refresh"))
    store.publish({
        refresh.CUSTOMER_MART: report.customer_report(before),
        refresh.LOAD_LOG: spark.createDataFrame([(1, T1)], LOAD_LOG_SCHEMA),
    })
    # a run that stops before publishing leaves the previous state current
    refresh.prepare_refresh(store, after)
    assert store.read(refresh.LOAD_LOG).count() == 1
    first = refresh.refresh_published_report(store, after)
    sequence = store.manifest()["sequence"]
    assert first.exceptAll(report.customer_report(after)).count() == 0
    assert store.read(refresh.LOAD_LOG).count() == 2
    # nothing newer was loaded: a second refresh publishes nothing
    refresh.refresh_published_report(store, after)
    assert store.manifest()["sequence"] == sequence


def test_refresh_equals_rebuild_on_tables(spark, sf_small):
    wh = read_warehouse(spark, sf_small)
    cut = timestamp_literal("2026-12-20 12:00:00")
    old = Warehouse(**{k: v.where(F.col("load_dttm") <= cut) for k, v in wh.tables().items()})
    log = spark.createDataFrame([(1, datetime(2026, 12, 20, 12))], LOAD_LOG_SCHEMA)
    result = refresh.incremental_refresh(wh, report.customer_report(old), log)
    full = report.customer_report(wh)
    assert result.mart.exceptAll(full).count() == 0
    assert full.exceptAll(result.mart).count() == 0
    assert result.load_log.count() == 2


def test_craftsman_refresh_equals_rebuild(spark):
    before, after = make_warehouse(spark), make_warehouse(spark, _second_batch())
    log = spark.createDataFrame([(1, T1)], LOAD_LOG_SCHEMA)
    result = refresh.incremental_craftsman_refresh(after, report.craftsman_report(before), log)
    full = report.craftsman_report(after)
    assert result.mart.exceptAll(full).count() == 0 and full.exceptAll(result.mart).count() == 0
    assert sorted(r[0] for r in result.changed.collect()) == [100, 101]


def test_changed_keys_are_found_before_their_orders_are_picked(spark, monkeypatch):
    wh, pick, seen = make_warehouse(spark), refresh.restrict_to_keys, []
    monkeypatch.setattr(refresh, "restrict_to_keys", lambda df, keys, key: seen.append(keys) or pick(df, keys, key))
    changed = wh.f_order.join(wh.d_customer.where("customer_id = 1"), "customer_id").select("customer_id")
    picked = refresh.history_of(wh, changed).f_order
    assert picked.count() == wh.f_order.where("customer_id = 1").count() > 1
    # the task that picks orders reads the keys from files, and does not join and group to find them
    plan = seen[0]._jdf.queryExecution().optimizedPlan().toString()
    assert "Relation" in plan and "Join" not in plan and "Aggregate" not in plan
