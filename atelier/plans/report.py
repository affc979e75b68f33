"""Customer and craftsman reports over the star schema.

Plan shape of the monthly reports:

* each aggregate has its own scan of the fact that reads only its columns:
  measures per (customer, month), and orders per (customer, category) and
  (customer, craftsman). All of them, the exact median included, combine
  partially on the map side, so a customer holding a large share of all orders
  never lands in one task as raw rows, and no order-level rows are written;
* the all-time favourites are reduced to the top value per customer with a
  mergeable ``min`` aggregate;
* customers are joined last, to the small grouped results, which also drops
  unknown ones.

The same reports can be made from stored :func:`order_counts`. These are
additive: the counts of new orders are added to earlier ones, and medians and
favourites stay exact without a look at earlier orders.

Every join is a plain equi-join, so adaptive execution chooses broadcast or
sort-merge from measured sizes.
"""

from __future__ import annotations

from collections.abc import Callable
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from atelier.functions.measures import (
    FEE_RATE,
    ORDER_SUMS,
    completion_days,
    format_month,
    month_start,
    order_sums,
    report_measures,
    single_order_measures,
)
from atelier.operators.ranking import TIES_FIRST, rank_by_count, top_per_group
from atelier.schemas import (
    CRAFTSMAN_COLUMNS,
    CRAFTSMAN_REPORT_COLUMNS,
    CUSTOMER_COLUMNS,
    EXPANDED_COLUMNS,
    MONTHLY_COLUMNS,
    ORDER_METRIC_COLUMNS,
    REPORT_COLUMNS,
    SUM_PRICE,
)
from atelier.sources.tables import Warehouse

_FACT_USED = [
    "order_id", "customer_id", "product_id", "craftsman_id",
    "order_created_date", "order_completion_date", "order_status",
]


def restrict_to_keys(df: DataFrame, keys: DataFrame | None, key: str = "customer_id") -> DataFrame:
    """Keep the rows whose key is in ``keys`` (a semi join, so repeated keys never multiply rows)."""
    if keys is None:
        return df
    return df.join(keys.select(key).where(F.col(key).isNotNull()), key, "left_semi")


def product_orders(wh: Warehouse) -> DataFrame:
    """Orders with a known product; adds ``product_type``, ``product_price``, ``days`` and ``month``.

    The customer is not checked. Group these rows first and check the groups
    with :func:`known_only`: a check by id before grouping would shuffle every
    order of a very large customer into one task.
    """
    products = wh.d_product.select("product_id", "product_type", "product_price")
    return (
        wh.f_order.drop("load_dttm")
        .join(products, "product_id")
        .withColumn("days", completion_days())
        .withColumn("month", month_start("order_created_date"))
    )


def known_only(df: DataFrame, dim: DataFrame, key: str) -> DataFrame:
    """Rows whose key has a dimension row."""
    return df.join(dim.select(key), key, "left_semi")


# What orders are counted by, besides the customer whose report it is.
MONTHS, CATEGORIES, CRAFTSMEN = "month", "category", "craftsman"
COUNTED_BY = {MONTHS: ["month", "days"], CATEGORIES: ["product_type"], CRAFTSMEN: ["craftsman_id"]}


def order_counts(wh: Warehouse) -> DataFrame:
    """Orders summed per customer and month with completion days, category, and craftsman, in one scan of the fact.

    ``part`` names which of the three a row is counted by. Months and
    categories count orders with a known product; craftsmen count all orders,
    but only known craftsmen are listed.
    """
    products = wh.d_product.select("product_id", "product_type", "product_price", F.lit(True).alias("_sold"))
    craftsmen = wh.d_craftsman.select("craftsman_id", F.lit(1).cast("bigint").alias("_made"))
    orders = (
        wh.f_order.select(*_FACT_USED).where(F.col("customer_id").isNotNull())
        .join(products, "product_id", "left").join(craftsmen, "craftsman_id", "left")
        .withColumn("month", month_start("order_created_date")).withColumn("days", completion_days())
    )
    orders = orders.select("*", *order_sums(F.coalesce("_sold", F.lit(False))))
    part = F.coalesce(*[F.when(F.grouping(columns[0]) == 0, F.lit(p)) for p, columns in COUNTED_BY.items()])
    counted = orders.groupingSets(
        [["customer_id", *columns] for columns in COUNTED_BY.values()], "customer_id", *sum(COUNTED_BY.values(), [])
    ).agg(part.alias("part"), *[F.sum(c).alias(c) for c in ORDER_SUMS], F.sum("_made").alias("_made"))
    n = F.when(F.col("part") == CRAFTSMEN, F.col("_made")).otherwise(F.col("n"))
    return counted.withColumn("n", n).where("n > 0").select(
        "part", "customer_id", *sum(COUNTED_BY.values(), []), "n", F.col("price_sum").cast(SUM_PRICE).alias("price_sum"), *ORDER_SUMS[2:]
    )


def merge_counts(counts: DataFrame) -> DataFrame:
    """Counts with one row for each thing counted, from those of several sets of orders."""
    by = [c for c in counts.columns if c not in ORDER_SUMS]
    return counts.groupBy(*by).agg(*[F.sum(c).cast(counts.schema[c].dataType).alias(c) for c in ORDER_SUMS])


def _orders(wh: Warehouse, keys: DataFrame | None, key: str) -> DataFrame:
    """Orders of the given keys."""
    return restrict_to_keys(wh.f_order.drop("load_dttm"), keys, key)


def _monthly(rows: DataFrame, key: str, fee_rate: Decimal) -> DataFrame:
    return rows.groupBy(key, "month").agg(*report_measures(rate=fee_rate)).withColumn("report_period", format_month("month"))


def _monthly_orders(wh: Warehouse, keys: DataFrame | None, key: str) -> DataFrame:
    return product_orders(wh.replace(f_order=_orders(wh, keys, key))).select(key, "month", "days", *order_sums(F.lit(True)))


def _category_counts(wh: Warehouse, keys: DataFrame | None, key: str = "customer_id") -> DataFrame:
    """Orders per (key, product_type)."""
    return product_orders(wh.replace(f_order=_orders(wh, keys, key))).groupBy(key, "product_type").agg(F.count("*").alias("n"))


def _category_votes(counts: DataFrame) -> DataFrame:
    """Category counts in which a NULL type counts zero."""
    n = F.when(F.col("product_type").isNull(), F.lit(0)).otherwise(F.col("n"))
    return counts.withColumn("q_products", n.cast("bigint"))


def _craftsman_counts(wh: Warehouse, keys: DataFrame | None) -> DataFrame:
    """Orders per (customer, known craftsman); the product is not checked."""
    counts = _orders(wh, keys, "customer_id").groupBy("customer_id", "craftsman_id").agg(F.count("*").alias("n"))
    return known_only(counts, wh.d_craftsman, "craftsman_id")


def _customer_attributes(wh: Warehouse) -> DataFrame:
    return wh.d_customer.select(*CUSTOMER_COLUMNS, F.col("load_dttm").alias("customers_load_dttm"))


def customer_monthly_metrics(
    wh: Warehouse, keys: DataFrame | None = None, fee_rate: Decimal = FEE_RATE, counts: DataFrame | None = None
) -> DataFrame:
    """Spend, fee, status counts and median completion days per customer and creation month.

    With ``counts``, stored :func:`order_counts`, the fact is not read.
    """
    rows = _monthly_orders(wh, keys, "customer_id") if counts is None else counts.where(F.col("part") == MONTHS)
    monthly = _monthly(rows, "customer_id", fee_rate)
    return monthly.join(_customer_attributes(wh), "customer_id").select(*MONTHLY_COLUMNS)


def order_metrics(
    wh: Warehouse, keys: DataFrame | None = None, fee_rate: Decimal = FEE_RATE
) -> DataFrame:
    """The report measures per single order, the grain the original report query grouped by."""
    per_order = restrict_to_keys(product_orders(wh), keys).select(
        "order_id",
        "customer_id",
        *single_order_measures(rate=fee_rate),
        format_month("order_created_date").alias("report_period"),
    )
    return per_order.join(_customer_attributes(wh), "customer_id").select(*ORDER_METRIC_COLUMNS)


def rank_customer_categories(wh: Warehouse, keys: DataFrame | None = None) -> DataFrame:
    """Every product category of each customer ranked by all-time order count."""
    counts = _category_votes(_category_counts(wh, keys))
    ranked = rank_by_count(
        known_only(counts, wh.d_customer, "customer_id"), "customer_id", "q_products", "top_product"
    )
    return ranked.select("customer_id", "top_product", "product_type", "q_products")


def rank_customer_craftsmen(wh: Warehouse, keys: DataFrame | None = None) -> DataFrame:
    """Every craftsman of each customer ranked by all-time order count."""
    counts = _craftsman_counts(wh, keys).withColumnRenamed("n", "q_craftsman")
    ranked = rank_by_count(
        known_only(counts, wh.d_customer, "customer_id"), "customer_id", "q_craftsman", "top_craftsman"
    )
    return ranked.select("customer_id", "top_craftsman", "craftsman_id", "q_craftsman")


def customer_report(
    wh: Warehouse,
    keys: DataFrame | None = None,
    fee_rate: Decimal = FEE_RATE,
    ties: str = TIES_FIRST,
    counts: DataFrame | None = None,
) -> DataFrame:
    """The monthly customer report with each customer's all-time favourites.

    A customer with report orders but no order from a known craftsman has no
    rows. ``ties='first'`` breaks ties by the smallest value and is
    deterministic; ``ties='all'`` keeps one row per tied combination. With
    ``counts``, stored :func:`order_counts`, the fact is not read.
    """
    if counts is None:
        categories, craftsmen = _category_counts(wh, keys), _craftsman_counts(wh, keys)
    else:
        categories, craftsmen = (counts.where(F.col("part") == part) for part in (CATEGORIES, CRAFTSMEN))
    category = top_per_group(
        _category_votes(categories), "customer_id", "product_type", "q_products", ties
    ).withColumnRenamed("product_type", "top_product_category")
    craftsman = top_per_group(
        craftsmen, "customer_id", "craftsman_id", "n", ties
    ).withColumnRenamed("craftsman_id", "top_craftsman_id")
    return (
        customer_monthly_metrics(wh, keys, fee_rate, counts).join(category, "customer_id")
        .join(craftsman, "customer_id")
        .select(*REPORT_COLUMNS)
    )


def customer_report_expanded(
    wh: Warehouse, keys: DataFrame | None = None, fee_rate: Decimal = FEE_RATE, slice_pairs: int = 1 << 18, tasks: int = 128
) -> DataFrame:
    """The report exactly as the original query joins it, without picking favourites.

    Every order of a customer is paired with every ranked category and every
    ranked craftsman of that customer. A customer with more than
    ``slice_pairs`` pairs of order and craftsman is cut into slices by order
    id, and its categories and craftsmen are repeated for each slice. Spark
    sizes tasks by their input, of which a few megabytes become billions of
    rows here, so the slices are dealt out over at least ``tasks`` tasks.
    """
    orders = order_metrics(wh, keys, fee_rate)
    categories = rank_customer_categories(wh, keys).select(
        "customer_id", F.col("product_type").alias("top_product_category")
    )
    ranked = rank_customer_craftsmen(wh, keys)
    craftsmen = ranked.select("customer_id", F.col("craftsman_id").alias("top_craftsman_id"))
    n_slices = F.ceil(F.count("*") * F.sum("q_craftsman") / F.lit(slice_pairs)).cast("int")
    large = ranked.groupBy("customer_id").agg(n_slices.alias("_slices")).where("_slices > 1")

    def sliced(df: DataFrame, slice_of: Callable[[Column], Column]) -> DataFrame:
        slices = F.coalesce("_slices", F.lit(1))
        return df.join(large, "customer_id", "left").withColumn("_slice", slice_of(slices)).drop("_slices")

    def every(slices: Column) -> Column:
        return F.explode(F.sequence(F.lit(0), slices - 1))

    by = ["customer_id", "_slice"]
    tasks = max(tasks, int(wh.f_order.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    dealt = sliced(orders, lambda slices: F.pmod(F.xxhash64("order_id"), slices).cast("int")).repartition(tasks, *by)
    return dealt.join(sliced(categories, every), by).join(sliced(craftsmen, every), by).select(*EXPANDED_COLUMNS)


def craftsman_report(
    wh: Warehouse, keys: DataFrame | None = None, fee_rate: Decimal = FEE_RATE
) -> DataFrame:
    """Monthly sales, fee, status counts and median days per craftsman, with its top category.

    Orders need a known craftsman and product; the customer is not checked.
    The plan has the same shape as that of the customer report.
    """
    monthly = _monthly(_monthly_orders(wh, keys, "craftsman_id"), "craftsman_id", fee_rate)
    categories = _category_votes(_category_counts(wh, keys, "craftsman_id"))
    top = top_per_group(categories, "craftsman_id", "product_type", "q_products").withColumnRenamed(
        "product_type", "top_product_category"
    )
    attributes = wh.d_craftsman.select(
        *CRAFTSMAN_COLUMNS, F.col("load_dttm").alias("craftsman_load_dttm")
    )
    return (
        monthly.join(top, "craftsman_id")
        .join(attributes, "craftsman_id")
        .select(*CRAFTSMAN_REPORT_COLUMNS)
    )
