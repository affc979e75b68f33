"""Approximate statistics for very large groups.

These use Spark's mergeable sketches: a quantile summary (Greenwald-Khanna)
for medians and deciles and HyperLogLog++ for distinct counts. Their state has
a fixed size per group, so a group holding a third of all rows costs no more
memory than a small one, and partial states merge across tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from atelier.functions.measures import format_month, month_start
from atelier.plans.analytics import completed_orders
from atelier.plans.report import known_only, product_orders
from atelier.sources.tables import Warehouse

# Rank accuracy of the quantile summaries: the rank error is at most n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10000
# Relative standard deviation of the HyperLogLog++ distinct counts.
DISTINCT_RSD = 0.01
DECILES = [i / 10 for i in range(1, 10)]


def approx_median_completion_days(wh: Warehouse) -> DataFrame:
    """Approximate median completion days per customer and month (groups with a value)."""
    grouped = product_orders(wh).where(F.col("days").isNotNull()).groupBy("customer_id", "month").agg(
        F.percentile_approx("days", 0.5, QUANTILE_ACCURACY).alias("_median")
    )
    return known_only(grouped, wh.d_customer, "customer_id").select(
        "customer_id", format_month("month").alias("report_period"),
        F.col("_median").cast("double").alias("approx_median_days"),
    )


def approx_distinct_customers_monthly(f_order: DataFrame) -> DataFrame:
    """Approximate distinct buying customers per creation month."""
    grouped = f_order.groupBy(month_start("order_created_date").alias("month")).agg(
        F.approx_count_distinct("customer_id", DISTINCT_RSD).alias("approx_customers")
    )
    return grouped.select(
        format_month("month").alias("report_period"), F.col("approx_customers").cast("bigint")
    )


def approx_completion_quantiles_by_type(wh: Warehouse) -> DataFrame:
    """Approximate deciles of completion days per product category."""
    grouped = completed_orders(wh).groupBy("product_type").agg(
        F.percentile_approx("days", DECILES, QUANTILE_ACCURACY).alias("_deciles")
    )
    return grouped.select("product_type", F.col("_deciles").cast("array<double>").alias("deciles"))


def heavy_hitter_craftsmen(
    f_order: DataFrame, share: float = 0.0075
) -> DataFrame:
    """Craftsmen holding more than ``share`` of all orders with a craftsman.

    Craftsman ids are few compared with orders, so per-id counts combined
    map-side before the shuffle are both cheaper and more precise than a
    frequency sketch; the counts reported are exact. The default share sits
    between "clearly heavy" (1%) and "clearly light" (0.5%).
    """
    counts = f_order.where(F.col("craftsman_id").isNotNull()).groupBy("craftsman_id").agg(
        F.count(F.lit(1)).alias("approx_orders")
    )
    total = counts.agg(F.sum("approx_orders").alias("_total"))
    return counts.where(F.col("approx_orders") > total.scalar() * F.lit(share)).select(
        "craftsman_id", "approx_orders"
    )
