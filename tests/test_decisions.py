"""Regression tests for the rules the refresh and the merges follow."""

from datetime import date, datetime
from decimal import Decimal

from atelier.plans import analytics, refresh, report, warehouse
from atelier.schemas import LOAD_LOG_SCHEMA, SCHEMAS, struct
from atelier.session import run_dir
from atelier.sources.store import TableStore
from test_report import ORDERS, PRODUCTS, T1, T2, make_warehouse


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_missing_load_log_is_created_and_everything_counts(spark):
    wh = make_warehouse(spark)
    store = TableStore(spark, run_dir(spark, "test-decisions"))
    mart = refresh.refresh_published_report(store, wh)
    assert _same(mart, report.customer_report(wh))
    assert [tuple(r) for r in store.read(refresh.LOAD_LOG).collect()] == [(1, T1)]


def test_watermark_is_strict_and_keeps_time_of_day(spark):
    wh = make_warehouse(spark)
    log_t1 = spark.createDataFrame([(1, T1)], LOAD_LOG_SCHEMA)
    # every row is stamped exactly at the watermark: nothing is newer
    assert refresh.changed_orders(wh, refresh.watermark_value(log_t1)).count() == 0
    # a watermark earlier on the same day still sees the rows stamped later that day
    log_morning = spark.createDataFrame([(1, datetime(2024, 1, 1, 9, 59))], LOAD_LOG_SCHEMA)
    assert refresh.changed_orders(wh, refresh.watermark_value(log_morning)).count() == len(ORDERS)


def test_empty_delta_keeps_or_stamps_the_log(spark):
    wh = make_warehouse(spark)
    log = spark.createDataFrame([(1, T1)], LOAD_LOG_SCHEMA)
    delta = refresh.warehouse_delta(wh, report.customer_report(wh), refresh.watermark_value(log))
    assert refresh.advance_watermark(log, delta).count() == 1
    now = datetime(2024, 2, 1, 3, 0)
    stamped = refresh.advance_watermark(log, delta, on_empty="now", now=now)
    assert sorted(tuple(r) for r in stamped.collect()) == [(1, T1), (2, now)]


def test_updates_replace_a_customers_rows_as_a_set(spark):
    mart = report.customer_report(make_warehouse(spark))
    # customer 1 now has only a March order: its January and February rows must go
    orders = [o for o in ORDERS if o[3] != 1] + [(9, 10, 100, 1, date(2022, 3, 3), None, "created", T2)]
    rows = report.customer_report(make_warehouse(spark, orders), keys=spark.createDataFrame([(1,)], "customer_id bigint"))
    applied = refresh.apply_updates(mart, rows, spark.createDataFrame([(1,)], "customer_id bigint"))
    periods = {r["report_period"] for r in applied.where("customer_id = 1").collect()}
    assert periods == {"2022-03"}


def test_price_change_alone_recomputes_its_customers(spark):
    products = [p if p[0] != 11 else (11, "bear", "knitted bear", "toys", Decimal("55.00"), T2) for p in PRODUCTS]
    wh = make_warehouse(spark).replace(d_product=spark.createDataFrame(products, SCHEMAS["d_product"]))
    prior = report.customer_report(make_warehouse(spark))
    log = spark.createDataFrame([(1, T1)], LOAD_LOG_SCHEMA)
    result = refresh.incremental_refresh(wh, prior, log)
    assert sorted(r[0] for r in result.update_keys.collect()) == [1, 2]
    assert _same(result.mart, report.customer_report(wh))


def test_repeated_keys_do_not_multiply_measures(spark):
    wh = make_warehouse(spark)
    keys = spark.createDataFrame([(1,), (1,), (1,)], "customer_id bigint")
    assert _same(report.customer_report(wh, keys=keys), report.customer_report(wh).where("customer_id = 1"))


def test_conflicting_order_versions_are_quarantined(spark):
    fact = make_warehouse(spark).f_order
    values = [c for c in SCHEMAS["f_order"].fieldNames() if c != "load_dttm"]
    rows = spark.createDataFrame([
        (3, 10, 100, 1, date(2022, 1, 31), date(2022, 2, 2), "done"),
        (3, 10, 100, 1, date(2022, 1, 31), None, "delivery"),
        (1, 10, 100, 1, date(2022, 1, 5), date(2022, 1, 8), "done"),    # equal: stays, stamp kept
    ], struct(values))
    load = datetime(2027, 1, 10, 3)
    merged = warehouse.merge_order_fact(fact, rows, load)
    new = {r["order_id"]: r for r in merged.fact.collect()}
    assert new[3]["order_status"] == "in progress" and new[3]["load_dttm"] == T1
    assert new[1]["load_dttm"] == T1
    assert merged.quarantine.count() == 2


def test_spend_at_order_time_price_by_brute_force(spark):
    change = date(2022, 1, 20)
    periods = [
        (1, 10, Decimal("80.00"), date(1900, 1, 1), change, T1), (2, 10, Decimal("100.00"), change, None, T1),
        (3, 11, Decimal("45.00"), date(1900, 1, 1), change, T1), (4, 11, None, change, None, T1),
        (5, 12, Decimal("30.00"), date(1900, 1, 1), None, T1),
    ]
    prices = spark.createDataFrame(periods, SCHEMAS["d_product_price"])
    rows = analytics.spend_at_order_time_price(make_warehouse(spark), prices).collect()
    got = {(r["customer_id"], r["report_period"]): r for r in rows}
    now = {p[0]: p[4] for p in PRODUCTS}
    assert set(got) == {(o[3], o[4].strftime("%Y-%m")) for o in ORDERS}
    for key in got:
        orders = [o for o in ORDERS if o[3] == key[0] and o[4].strftime("%Y-%m") == key[1] and o[1] in now]
        then = [p[2] for o in orders for p in periods
                if p[1] == o[1] and p[3] <= o[4] and (p[4] is None or o[4] < p[4]) and p[2] is not None]
        assert got[key]["n_orders"] == len(orders)
        assert got[key]["sum_paid_current_price"] == sum(now[o[1]] for o in orders)
        assert got[key]["sum_paid"] == (sum(then) if then else None)
