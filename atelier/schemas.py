"""Declared schemas of every table the engine reads or writes.

Column groups follow the staged order row: ORDER, CRAFTSMAN, PRODUCT, CUSTOMER.
Reading with these schemas (instead of inferring them) keeps the types stable
across files and lets Parquet prune columns that a plan does not touch.
"""

from __future__ import annotations

from pyspark.sql import types as T

PRICE = T.DecimalType(18, 2)
SUM_PRICE = T.DecimalType(28, 2)
FEE = T.DecimalType(30, 3)

ORDER_COLUMNS = ["order_id", "order_created_date", "order_completion_date", "order_status"]
CRAFTSMAN_COLUMNS = [
    "craftsman_id", "craftsman_name", "craftsman_address", "craftsman_birthday", "craftsman_email",
]
PRODUCT_COLUMNS = [
    "product_id", "product_name", "product_description", "product_type", "product_price",
]
CUSTOMER_COLUMNS = [
    "customer_id", "customer_name", "customer_address", "customer_birthday", "customer_email",
]
STAGED_COLUMNS = ORDER_COLUMNS + CRAFTSMAN_COLUMNS + PRODUCT_COLUMNS + CUSTOMER_COLUMNS

_TYPES = {
    "order_id": T.LongType(),
    "order_created_date": T.DateType(),
    "order_completion_date": T.DateType(),
    "order_status": T.StringType(),
    "craftsman_id": T.LongType(),
    "craftsman_name": T.StringType(),
    "craftsman_address": T.StringType(),
    "craftsman_birthday": T.DateType(),
    "craftsman_email": T.StringType(),
    "product_id": T.LongType(),
    "product_name": T.StringType(),
    "product_description": T.StringType(),
    "product_type": T.StringType(),
    "product_price": PRICE,
    "customer_id": T.LongType(),
    "customer_name": T.StringType(),
    "customer_address": T.StringType(),
    "customer_birthday": T.DateType(),
    "customer_email": T.StringType(),
    "load_dttm": T.TimestampNTZType(),
    "source": T.StringType(),
    "id": T.LongType(),
    "price_id": T.LongType(),
    "valid_from": T.DateType(),
    "valid_to": T.DateType(),
}


def struct(columns: list[str]) -> T.StructType:
    """A nullable StructType for the named columns, with their declared types."""
    return T.StructType([T.StructField(c, _TYPES[c], True) for c in columns])


FACT_COLUMNS = [
    "order_id", "product_id", "craftsman_id", "customer_id",
    "order_created_date", "order_completion_date", "order_status", "load_dttm",
]

TABLE_COLUMNS: dict[str, list[str]] = {
    # source tables: ids are source ids
    "craft_market_wide": STAGED_COLUMNS,
    "craft_market_masters_products": CRAFTSMAN_COLUMNS + PRODUCT_COLUMNS,
    "craft_market_orders_customers": ORDER_COLUMNS + ["craftsman_id", "product_id"] + CUSTOMER_COLUMNS,
    "craft_market_orders": ORDER_COLUMNS + ["craftsman_id"] + PRODUCT_COLUMNS + ["customer_id"],
    "craft_market_craftsmans": CRAFTSMAN_COLUMNS,
    "craft_market_customers": CUSTOMER_COLUMNS,
    "craft_products_orders": ORDER_COLUMNS + CRAFTSMAN_COLUMNS + PRODUCT_COLUMNS + ["customer_id"],
    "external_customers": CUSTOMER_COLUMNS,
    # warehouse tables: ids are warehouse ids
    "d_customer": CUSTOMER_COLUMNS + ["load_dttm"],
    "d_craftsman": CRAFTSMAN_COLUMNS + ["load_dttm"],
    "d_product": PRODUCT_COLUMNS + ["load_dttm"],
    "d_product_price": ["price_id", "product_id", "product_price", "valid_from", "valid_to", "load_dttm"],
    "f_order": FACT_COLUMNS,
    "f_order_source": ["order_id", "source"],
    # control table of the incremental refresh
    "load_dates_external_source": ["id", "load_dttm"],
}

SOURCE_TABLES = [
    "craft_market_wide", "craft_market_masters_products", "craft_market_orders_customers",
    "craft_market_orders", "craft_market_craftsmans", "craft_market_customers",
    "craft_products_orders", "external_customers",
]
WAREHOUSE_TABLES = ["f_order", "d_customer", "d_product", "d_craftsman"]

SCHEMAS: dict[str, T.StructType] = {name: struct(cols) for name, cols in TABLE_COLUMNS.items()}

# Measures shared by every report grain, in output order.
MEASURE_COLUMNS = [
    "sum_paid", "sum_got", "q_orders", "av_sum_per_order", "median_days_complete_order",
    "count_order_created", "count_order_in_progress", "count_order_delivery",
    "count_order_done", "count_order_not_done",
]

MONTHLY_COLUMNS = (
    CUSTOMER_COLUMNS + MEASURE_COLUMNS + ["report_period", "customers_load_dttm"]
)
REPORT_COLUMNS = (
    CUSTOMER_COLUMNS + MEASURE_COLUMNS
    + ["report_period", "top_product_category", "top_craftsman_id", "customers_load_dttm"]
)
ORDER_METRIC_COLUMNS = ["order_id"] + MONTHLY_COLUMNS
EXPANDED_COLUMNS = ["order_id"] + REPORT_COLUMNS
CRAFTSMAN_REPORT_COLUMNS = (
    CRAFTSMAN_COLUMNS + MEASURE_COLUMNS
    + ["report_period", "top_product_category", "craftsman_load_dttm"]
)

_REPORT_TYPES = {
    "sum_paid": SUM_PRICE,
    "sum_got": FEE,
    "q_orders": T.LongType(),
    "av_sum_per_order": T.DoubleType(),
    "median_days_complete_order": T.DoubleType(),
    "count_order_created": T.LongType(),
    "count_order_in_progress": T.LongType(),
    "count_order_delivery": T.LongType(),
    "count_order_done": T.LongType(),
    "count_order_not_done": T.LongType(),
    "report_period": T.StringType(),
    "top_product_category": T.StringType(),
    "top_craftsman_id": T.LongType(),
    "customers_load_dttm": T.TimestampNTZType(),
    "craftsman_load_dttm": T.TimestampNTZType(),
}


def report_struct(columns: list[str]) -> T.StructType:
    """Schema of a report table with the given columns."""
    fields = []
    for c in columns:
        dtype = _REPORT_TYPES.get(c) or _TYPES[c]
        fields.append(T.StructField(c, dtype, True))
    return T.StructType(fields)


REPORT_SCHEMA = report_struct(REPORT_COLUMNS)
CRAFTSMAN_REPORT_SCHEMA = report_struct(CRAFTSMAN_REPORT_COLUMNS)
LOAD_LOG_SCHEMA = T.StructType([
    T.StructField("id", T.LongType(), False),
    T.StructField("load_dttm", T.TimestampNTZType(), False),
])
