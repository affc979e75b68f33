"""The customer report on a small hand-computed warehouse.

Customers 1, 2 and 3; craftsmen 100 and 101 (999 is unknown); products 10
(clothes, 100.00), 11 (toys, 50.00) and 12 (no type, 30.00); 99 is unknown.
"""

from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from atelier.plans import report
from atelier.schemas import SCHEMAS
from atelier.sources.tables import Warehouse

T1 = datetime(2024, 1, 1, 10, 0, 0)
T2 = datetime(2024, 1, 1, 18, 0, 0)

CUSTOMERS = [
    (1, "Anna", "Addr 1", date(1990, 1, 1), "anna@example.com", T1),
    (2, "Boris", "Addr 2", date(1985, 5, 5), "boris@example.com", T1),
    (3, "Vera", "Addr 3", None, None, T1),
]
PRODUCTS = [
    (10, "shirt", "linen shirt", "clothes", Decimal("100.00"), T1),
    (11, "bear", "knitted bear", "toys", Decimal("50.00"), T1),
    (12, "thing", "odd thing", None, Decimal("30.00"), T1),
]
CRAFTSMEN = [
    (100, "Ivan", "Workshop 1", date(1970, 2, 2), "ivan@example.com", T1),
    (101, "Olga", "Workshop 2", date(1975, 3, 3), "olga@example.com", T1),
]
ORDERS = [
    (1, 10, 100, 1, date(2022, 1, 5), date(2022, 1, 8), "done", T1),
    (2, 11, 101, 1, date(2022, 1, 20), date(2022, 1, 24), "done", T1),
    (3, 10, 100, 1, date(2022, 1, 31), None, "in progress", T1),
    (4, 11, 100, 1, date(2022, 2, 1), None, "delivery", T1),
    (5, 12, 101, 2, date(2022, 1, 10), None, None, T1),
    (6, 11, 999, 2, date(2022, 1, 11), None, "created", T1),
    (7, 99, 101, 2, date(2022, 1, 12), date(2022, 1, 13), "done", T1),
]


def make_warehouse(spark, orders=ORDERS) -> Warehouse:
    return Warehouse(
        f_order=spark.createDataFrame(orders, SCHEMAS["f_order"]),
        d_customer=spark.createDataFrame(CUSTOMERS, SCHEMAS["d_customer"]),
        d_product=spark.createDataFrame(PRODUCTS, SCHEMAS["d_product"]),
        d_craftsman=spark.createDataFrame(CRAFTSMEN, SCHEMAS["d_craftsman"]),
    )


@pytest.fixture(scope="module")
def wh(spark):
    return make_warehouse(spark)


def _by_key(df):
    return {(r["customer_id"], r["report_period"]): r for r in df.collect()}


def test_monthly_report_rows(wh):
    rows = _by_key(report.customer_report(wh))
    assert set(rows) == {(1, "2022-01"), (1, "2022-02"), (2, "2022-01")}

    jan = rows[(1, "2022-01")]
    assert jan["sum_paid"] == Decimal("250.00")
    assert jan["sum_got"] == Decimal("25.000")
    assert jan["q_orders"] == 3 and jan["count_order_created"] == 3
    assert jan["av_sum_per_order"] == pytest.approx(250 / 3)
    assert jan["median_days_complete_order"] == 3.5
    assert (jan["count_order_in_progress"], jan["count_order_delivery"], jan["count_order_done"]) == (1, 0, 2)
    assert jan["count_order_not_done"] == 1
    assert jan["top_product_category"] == "clothes" and jan["top_craftsman_id"] == 100

    feb = rows[(1, "2022-02")]
    assert feb["sum_paid"] == Decimal("50.00") and feb["median_days_complete_order"] is None
    assert feb["count_order_delivery"] == 1 and feb["count_order_not_done"] == 1
    assert feb["top_product_category"] == "clothes"

    second = rows[(2, "2022-01")]
    assert second["sum_paid"] == Decimal("80.00") and second["q_orders"] == 2
    assert second["av_sum_per_order"] == 40.0 and second["median_days_complete_order"] is None
    # a NULL status counts as neither done nor not done; 'created' is not done
    assert second["count_order_done"] == 0 and second["count_order_not_done"] == 1
    # the NULL type counts zero, so toys wins; the unknown-product order still counts for the craftsman
    assert second["top_product_category"] == "toys" and second["top_craftsman_id"] == 101


def test_report_columns_and_types(wh):
    df = report.customer_report(wh)
    types = dict(df.dtypes)
    assert df.columns[-1] == "customers_load_dttm"
    assert types["sum_paid"] == "decimal(28,2)" and types["sum_got"] == "decimal(30,3)"
    assert types["customers_load_dttm"] == "timestamp_ntz"


def test_order_grain_and_expansion(wh):
    assert report.order_metrics(wh).count() == 6
    # 4 orders x 2 categories x 2 craftsmen for customer 1, 2 x 2 x 1 for customer 2
    rows = report.customer_report_expanded(wh).collect()
    got = sorted((r["order_id"], r["top_product_category"] or "", r["top_craftsman_id"], r["sum_paid"]) for r in rows)
    price = {1: 100, 2: 50, 3: 100, 4: 50, 5: 30, 6: 50}
    want = [(o, t, c, price[o]) for o in (1, 2, 3, 4) for t in ("clothes", "toys") for c in (100, 101)]
    want += [(o, t, 101, price[o]) for o in (5, 6) for t in ("", "toys")]
    assert got == want and len(rows) == 20


def test_expansion_of_a_large_customer_is_made_by_several_tasks(wh):
    expanded = report.customer_report_expanded(wh, slice_pairs=2)
    tasks = expanded.where("customer_id = 1").groupBy(F.spark_partition_id()).count().collect()
    assert len(tasks) > 1 and sum(r["count"] for r in tasks) == 16
    assert expanded.exceptAll(report.customer_report_expanded(wh)).isEmpty() and expanded.count() == 20


def test_ranks_share_ties(wh):
    ranks = {(r["customer_id"], r["product_type"]): r["top_product"]
             for r in report.rank_customer_categories(wh).collect()}
    assert ranks[(1, "clothes")] == 1 and ranks[(1, "toys")] == 1
    assert ranks[(2, "toys")] == 1 and ranks[(2, None)] == 2


def test_all_ties_keeps_every_favourite(wh):
    rows = report.customer_report(wh, ties="all").where("customer_id = 1").collect()
    assert {(r["report_period"], r["top_product_category"]) for r in rows} == {
        ("2022-01", "clothes"), ("2022-01", "toys"), ("2022-02", "clothes"), ("2022-02", "toys"),
    }


def test_craftsman_report(wh):
    rows = {(r["craftsman_id"], r["report_period"]): r for r in report.craftsman_report(wh).collect()}
    # craftsman 101 sells orders 2 (toys) and 5 (no type); order 7 has an unknown product
    assert rows[(101, "2022-01")]["q_orders"] == 2
    assert rows[(101, "2022-01")]["top_product_category"] == "toys"
    assert rows[(100, "2022-02")]["sum_paid"] == Decimal("50.00")
