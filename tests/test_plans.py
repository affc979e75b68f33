"""Physical plan properties the jobs rely on at scale."""

import re
from datetime import datetime

import pytest

from atelier.plans import analytics, approximate, refresh, report
from atelier.schemas import LOAD_LOG_SCHEMA, SCHEMAS
from atelier.sources.tables import read_warehouse


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def no_broadcast(spark):
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)


@pytest.mark.parametrize("build, scans", [
    (report.customer_report, 3), (report.craftsman_report, 2), (report.customer_monthly_metrics, 1), (report.order_counts, 1),
])
def test_reports_read_the_columns_they_sum_and_write_no_orders(spark, sf_small, no_broadcast, build, scans):
    text = plan_text(build(read_warehouse(spark, sf_small)))
    reads = re.findall(r"FileScan parquet \[([^\]]*)\][^\n]*f_order.parquet", text)
    assert len(reads) == scans and not any("load_dttm" in columns for columns in reads)
    # a scan for favourites reads no dates
    assert sum("order_created_date" in columns for columns in reads) == 1
    # nothing is read back that the report wrote itself
    assert text.count("FileScan") == len(re.findall(r"/(?:f_order|d_\w+)\.parquet", text))


def test_reports_from_stored_counts_equal_those_from_orders(spark, sf_small):
    wh = read_warehouse(spark, sf_small)
    halves = [wh.f_order.where(f"order_id % 2 = {i}") for i in (0, 1)]
    counts = report.merge_counts(report.order_counts(wh.replace(f_order=halves[0])).unionByName(
        report.order_counts(wh.replace(f_order=halves[1]))))
    for build in (report.customer_report, report.customer_monthly_metrics):
        got, want = build(wh, counts=counts), build(wh)
        assert "f_order.parquet" in plan_text(want) and got.schema == want.schema
        assert got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty()


def test_report_stays_in_the_jvm(spark, sf_small):
    text = plan_text(report.customer_report(read_warehouse(spark, sf_small)))
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text
    # the measures, the exact median included, combine on the map side before the shuffle
    assert "partial_percentile" in text and "partial_sum" in text


@pytest.mark.parametrize("build", [
    analytics.monthly_platform_revenue, analytics.customer_lifetime_summary, analytics.top_products_by_orders,
    analytics.new_vs_returning_customers_monthly, approximate.approx_median_completion_days,
])
def test_orders_are_grouped_before_keys_are_checked(spark, sf_small, no_broadcast, build):
    text = plan_text(build(read_warehouse(spark, sf_small)))
    check = text[re.search(r"SortMergeJoin [^\n]*LeftSemi", text).start():]
    assert "Aggregate" in check[:check.index("f_order.parquet")]


def test_refresh_delta_scans_the_fact_once(spark, sf_small):
    wh = read_warehouse(spark, sf_small)
    log = spark.createDataFrame([(1, datetime(2026, 12, 20, 12))], LOAD_LOG_SCHEMA)
    text = plan_text(refresh.changed_orders(wh, refresh.watermark_value(log)))
    assert text.count("f_order.parquet") == 1
    # dimension rows are filtered by load time in the scan, before any join
    assert len(re.findall(r"PushedFilters: \[[^\]]*GreaterThan\(load_dttm", text)) == 3


@pytest.mark.parametrize("key, build", [("customer_id", report.customer_report), ("craftsman_id", report.craftsman_report)])
def test_changed_keys_are_picked_apart_from_the_report(spark, sf_small, no_broadcast, key, build):
    wh = read_warehouse(spark, sf_small)
    keys = wh.f_order.where("order_id % 50 = 0").select(key).distinct()
    if key == "customer_id":
        rows = refresh.recompute_rows(wh, keys)
    else:
        rows = build(refresh.history_of(wh, keys, key))
    # the pick keeps all orders of a key in one task, so the report's sorts and groups must not follow in it
    assert not re.search(r"/f_order\.parquet", plan_text(rows))
    want = build(wh, keys=keys)
    assert not want.isEmpty() and rows.exceptAll(want).isEmpty() and want.exceptAll(rows).isEmpty()


def test_top_k_is_limited_before_the_shuffle(spark, sf_small):
    text = plan_text(analytics.top_craftsmen_monthly(read_warehouse(spark, sf_small)))
    assert "WindowGroupLimit" in text and "Partial" in text


def test_orders_of_a_popular_product_meet_their_prices_in_several_tasks(spark, sf_small, no_broadcast):
    conf = {
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k", "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    }
    previous = {name: spark.conf.get(name, None) for name in conf}
    # invented orders: nine in ten are of product 1
    orders = spark.range(40_000).selectExpr(
        "id order_id", "if(id % 10 = 0, id % 500, 1) product_id", "1L craftsman_id", "id customer_id",
        "date'2025-01-01' order_created_date", "date'2025-01-02' order_completion_date", "'done' order_status",
        "timestamp_ntz'2025-01-03 00:00:00' load_dttm",
    )
    prices = spark.range(500).selectExpr(
        "id price_id", "id product_id", "cast(id as decimal(18,2)) product_price", "date'1900-01-01' valid_from",
        "cast(null as date) valid_to", "timestamp_ntz'2025-01-03 00:00:00' load_dttm",
    )
    assert prices.columns == SCHEMAS["d_product_price"].fieldNames()
    try:
        for name, value in conf.items():
            spark.conf.set(name, value)
        spend = analytics.spend_at_order_time_price(read_warehouse(spark, sf_small).replace(f_order=orders), prices)
        assert len(spend.collect()) == 40_000
        assert "skew=true" in plan_text(spend)
    finally:
        for name, value in previous.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)
