"""Predict the days an order takes to complete.

The model is a hierarchy of medians learned from completed orders: the median
days of the order's (product type, craftsman) pair when the pair has enough
training orders, else of its product type, else of all orders. Medians
minimise absolute error, so this is the L1-optimal piecewise-constant model on
those groups. Fitting is one grouped aggregate per level (exact medians merge
map-side); predicting is two equi-joins, so both scale with the data and need
no model on the driver.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from atelier.functions.measures import STATUS_DONE, completion_days, median_of
from atelier.sources.tables import Warehouse

# Training orders a (type, craftsman) pair needs before its own median is used.
MIN_PAIR_SUPPORT = 3


def labelled_orders(wh: Warehouse) -> DataFrame:
    """Done orders with both dates, non-negative days and a known product."""
    fact = wh.f_order.where(F.col("order_status") == F.lit(STATUS_DONE)).select(
        "order_id", "craftsman_id", "customer_id", "product_id",
        "order_created_date", "order_completion_date",
    )
    labelled = fact.join(wh.d_product.select("product_id", "product_type", "product_price"), "product_id")
    return labelled.withColumn("days", completion_days()).where(F.col("days") >= 0).drop(
        "order_completion_date"
    )


@dataclass(frozen=True)
class CompletionModel:
    pair_medians: DataFrame
    type_medians: DataFrame
    overall: DataFrame


def fit(training: DataFrame, min_pair_support: int = MIN_PAIR_SUPPORT) -> CompletionModel:
    pairs = training.groupBy("product_type", "craftsman_id").agg(
        median_of("days").alias("_pair_median"), F.count(F.lit(1)).alias("_n")
    ).where(F.col("_n") >= min_pair_support).drop("_n")
    types = training.groupBy("product_type").agg(median_of("days").alias("_type_median"))
    overall = training.agg(median_of("days").alias("_overall_median"))
    return CompletionModel(pairs, types, overall)


def predict(model: CompletionModel, orders: DataFrame) -> DataFrame:
    """``(order_id, predicted_days)`` for each order."""
    joined = (
        orders.join(model.pair_medians, ["product_type", "craftsman_id"], "left")
        .join(model.type_medians, orders["product_type"].eqNullSafe(model.type_medians["product_type"]), "left")
    )
    overall = model.overall.scalar()
    return joined.select(
        "order_id",
        F.coalesce("_pair_median", "_type_median", overall).cast("double").alias("predicted_days"),
    )


def completion_days_model(wh: Warehouse, holdout_modulus: int = 10) -> DataFrame:
    """Fit on orders with ``order_id % m != 0`` and predict the held-out ones."""
    labelled = labelled_orders(wh)
    is_holdout = (F.col("order_id") % holdout_modulus) == 0
    model = fit(labelled.where(~is_holdout))
    return predict(model, labelled.where(is_holdout))
