"""Platform analytics over the star schema: revenue, cohorts, rankings, distributions.

All of them start from the orders with a known product, aggregate them with
map-side partial aggregation, and only then check that the customer is known,
so a very large customer's orders never meet in one task. Top-k lists use a rank filter,
which Spark turns into a per-partition limit before the shuffle, or a global
ordered limit that keeps only k rows per task.
"""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from atelier.functions.measures import (
    FEE_RATE,
    STATUS_DONE,
    completion_days,
    count_where,
    format_month,
    median_of,
    month_start,
    platform_fee,
    timestamp_literal,
)
from atelier.plans.report import customer_report, known_only, product_orders
from atelier.schemas import SUM_PRICE
from atelier.session import written
from atelier.sources.tables import Warehouse


def monthly_platform_revenue(wh: Warehouse, fee_rate: Decimal = FEE_RATE) -> DataFrame:
    """Orders, buying customers, spend, fee and completed orders per creation month.

    Two plain aggregates instead of a distinct count: first per (month,
    customer), then per month, where each row is one distinct customer.
    """
    per_customer = product_orders(wh).groupBy("month", "customer_id").agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum("product_price").alias("_paid"),
        count_where(F.col("order_status") == F.lit(STATUS_DONE)).alias("_done"),
    )
    totals = known_only(per_customer, wh.d_customer, "customer_id").groupBy("month").agg(
        F.sum("_n").cast("bigint").alias("n_orders"),
        F.count("customer_id").alias("n_customers"),
        F.sum("_paid").cast(SUM_PRICE).alias("sum_paid"),
        F.sum("_done").alias("n_done"),
    )
    return totals.select(
        format_month("month").alias("report_period"),
        "n_orders", F.col("n_customers").cast("bigint"), "sum_paid",
        platform_fee("sum_paid", fee_rate).alias("sum_got"),
        F.col("n_done").cast("bigint"),
    )


def product_type_monthly_metrics(wh: Warehouse) -> DataFrame:
    """Orders, spend and median completion days per product category and month."""
    orders = known_only(product_orders(wh), wh.d_customer, "customer_id")
    grouped = orders.groupBy("product_type", "month").agg(
        F.count(F.lit(1)).alias("n_orders"),
        F.sum("product_price").cast(SUM_PRICE).alias("sum_paid"),
        median_of("days").alias("median_days"),
    )
    return grouped.select(
        "product_type", format_month("month").alias("report_period"), "n_orders", "sum_paid", "median_days"
    )


def customer_lifetime_summary(wh: Warehouse, fee_rate: Decimal = FEE_RATE) -> DataFrame:
    """All-time spend, fee, orders, median completion days and active span per customer."""
    summary = product_orders(wh).groupBy("customer_id").agg(
        F.sum("product_price").cast(SUM_PRICE).alias("sum_paid"),
        F.count(F.lit(1)).alias("q_orders"),
        median_of("days").alias("median_days_complete_order"),
        F.min("order_created_date").alias("first_order_date"),
        F.max("order_created_date").alias("last_order_date"),
        # a customer's distinct months are few (at most twelve a year), so the set stays small
        F.size(F.collect_set("month")).alias("active_months"),
    )
    return known_only(summary, wh.d_customer, "customer_id").select(
        "customer_id", "sum_paid", platform_fee("sum_paid", fee_rate).alias("sum_got"),
        "q_orders", "median_days_complete_order", "first_order_date", "last_order_date",
        F.col("active_months").cast("bigint"),
    )


def _craftsman_sales(wh: Warehouse) -> DataFrame:
    fact = wh.f_order.select("craftsman_id", "product_id", "order_created_date")
    return (
        fact.join(wh.d_craftsman.select("craftsman_id"), "craftsman_id", "left_semi")
        .join(wh.d_product.select("product_id", "product_price"), "product_id")
    )


def top_craftsmen_monthly(wh: Warehouse, k: int = 10) -> DataFrame:
    """The ``k`` craftsmen with the highest spend per month (ties to the smaller id)."""
    sales = _craftsman_sales(wh).groupBy(month_start("order_created_date").alias("month"), "craftsman_id").agg(
        F.sum("product_price").cast(SUM_PRICE).alias("sum_paid"),
        F.count(F.lit(1)).alias("n_orders"),
    )
    window = Window.partitionBy("month").orderBy(
        F.col("sum_paid").desc_nulls_last(), F.col("craftsman_id").asc()
    )
    ranked = sales.withColumn("rank", F.row_number().over(window)).where(F.col("rank") <= k)
    return ranked.select(
        format_month("month").alias("report_period"), F.col("rank").cast("bigint"),
        "craftsman_id", "sum_paid", "n_orders",
    )


def top_products_by_orders(wh: Warehouse, k: int = 100) -> DataFrame:
    """The ``k`` most ordered products over all time (ties to the smaller id)."""
    products = wh.d_product.select("product_id", "product_name", "product_type")
    counts = wh.f_order.groupBy("product_id").agg(F.count(F.lit(1)).alias("n_orders"))
    top = known_only(counts, products, "product_id").orderBy(F.col("n_orders").desc(), F.col("product_id").asc()).limit(k)
    # the window below sees at most k rows
    ranked = top.withColumn(
        "rank", F.row_number().over(Window.orderBy(F.col("n_orders").desc(), F.col("product_id").asc()))
    )
    return ranked.join(products, "product_id").select(
        F.col("rank").cast("bigint"), "product_id", "product_name", "product_type", "n_orders"
    )


def report_spend_reconciliation(wh: Warehouse, report: DataFrame | None = None) -> DataFrame:
    """Customers whose report spend differs from spend summed directly over the fact."""
    report = report if report is not None else customer_report(wh)
    from_report = report.groupBy("customer_id").agg(
        F.sum("sum_paid").cast(SUM_PRICE).alias("report_sum_paid")
    )
    from_fact = product_orders(wh).groupBy("customer_id").agg(
        F.sum("product_price").cast(SUM_PRICE).alias("fact_sum_paid")
    )
    compared = from_report.join(from_fact, "customer_id", "left")
    return compared.where(~F.col("report_sum_paid").eqNullSafe(F.col("fact_sum_paid"))).select(
        "customer_id", "report_sum_paid", "fact_sum_paid"
    )


def _customer_months(wh: Warehouse) -> DataFrame:
    """One row per customer and month with report orders, with the customer's first month."""
    months = known_only(
        product_orders(wh).select("customer_id", "month").distinct(), wh.d_customer, "customer_id"
    )
    first = months.groupBy("customer_id").agg(F.min("month").alias("first_month"))
    return months.join(first, "customer_id")


def customer_cohort_retention(wh: Warehouse) -> DataFrame:
    """Customers per first-order month, and how many order again in each later month."""
    months = _customer_months(wh).withColumn(
        "months_since",
        F.months_between(F.col("month"), F.col("first_month")).cast("bigint"),
    )
    active = months.groupBy("first_month", "months_since").agg(
        F.count(F.lit(1)).alias("n_customers")
    )
    sizes = months.where(F.col("months_since") == 0).groupBy("first_month").agg(
        F.count(F.lit(1)).alias("cohort_size")
    )
    return active.join(sizes, "first_month").select(
        format_month("first_month").alias("cohort"), "months_since", "n_customers", "cohort_size"
    )


def new_vs_returning_customers_monthly(wh: Warehouse) -> DataFrame:
    """Buying customers per month, split into first-time and returning."""
    months = _customer_months(wh)
    split = months.groupBy("month").agg(
        count_where(F.col("month") == F.col("first_month")).alias("n_new"),
        count_where(F.col("month") > F.col("first_month")).alias("n_returning"),
    )
    return split.select(
        format_month("month").alias("report_period"),
        F.col("n_new").cast("bigint"), F.col("n_returning").cast("bigint"),
    )


def completed_orders(wh: Warehouse) -> DataFrame:
    """Orders with a known product and both dates, with ``days`` from creation to completion."""
    fact = wh.f_order.select("order_id", "product_id", "order_created_date", "order_completion_date") \
        .where(F.col("order_completion_date").isNotNull() & F.col("order_created_date").isNotNull())
    return fact.join(wh.d_product.select("product_id", "product_type"), "product_id").withColumn(
        "days", completion_days()
    )


def completion_time_by_type(wh: Warehouse) -> DataFrame:
    """Count, interpolated median and 90th percentile, and mean of completion days per category."""
    stats = completed_orders(wh).groupBy("product_type").agg(
        F.count(F.lit(1)).alias("n_completed"),
        F.percentile("days", [0.5, 0.9]).alias("_p"),
        F.avg("days").alias("avg_days"),
    )
    return stats.select(
        "product_type", "n_completed",
        F.col("_p")[0].alias("median_days"), F.col("_p")[1].alias("p90_days"), "avg_days",
    )


def restated_periods(f_order: DataFrame, watermark: datetime) -> DataFrame:
    """Creation months with orders loaded after the watermark, which a refresh restates."""
    per_month = f_order.groupBy(month_start("order_created_date").alias("month")).agg(
        count_where(F.col("load_dttm") > timestamp_literal(watermark)).alias("n_loaded_after"),
        F.count(F.lit(1)).alias("n_orders"),
    )
    return per_month.where(F.col("n_loaded_after") > 0).select(
        format_month("month").alias("report_period"),
        F.col("n_loaded_after").cast("bigint"), "n_orders",
    )


def spend_at_order_time_price(wh: Warehouse, prices: DataFrame) -> DataFrame:
    """Spend per customer and month at the price valid when each order was placed.

    ``prices`` holds price periods: one holds from ``valid_from`` up to the day
    before ``valid_to``, or until now. Orders are counted per customer, product
    and day before they meet the periods. The spend at current prices, which
    the monthly reports use, stands beside it. Orders of products without a
    period are left out; customers need not be known.

    Periods get the current price first and are written, so that orders meet
    prices in a single join. Spark splits the orders of a very popular product
    over several tasks only if no other join by product follows.
    """
    days = wh.f_order.groupBy("customer_id", "product_id", "order_created_date").agg(
        F.count(F.lit(1)).alias("n")
    )
    periods = prices.select("product_id", F.col("product_price").alias("_then"), "valid_from", "valid_to")
    current = wh.d_product.select("product_id", F.col("product_price").alias("_now"))
    both = written(periods.join(current, "product_id", "left"), "price-periods")
    day = F.col("order_created_date")
    priced = days.join(both, "product_id").where(
        (day >= F.col("valid_from")) & (F.col("valid_to").isNull() | (day < F.col("valid_to")))
    )
    n = F.col("n").cast("decimal(20,0)")
    grouped = priced.groupBy("customer_id", month_start("order_created_date").alias("month")).agg(
        F.sum("n").cast("bigint").alias("n_orders"),
        F.sum(F.col("_then") * n).cast(SUM_PRICE).alias("sum_paid"),
        F.sum(F.col("_now") * n).cast(SUM_PRICE).alias("sum_paid_current_price"),
    )
    return grouped.select(
        "customer_id", format_month("month").alias("report_period"),
        "n_orders", "sum_paid", "sum_paid_current_price",
    )
