"""Data-quality checks over source and warehouse tables.

Each check is an aggregate or an anti join, so it runs in one or two passes
over the table and returns a small result; nothing is collected per row.
"""

from __future__ import annotations

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from atelier.functions.measures import (
    CANONICAL_STATUSES,
    OPEN_STATUSES,
    STATUS_DONE,
    date_literal,
    days_between,
)
from atelier.functions.text import normalise_email, normalise_name
from atelier.plans.warehouse import DIMENSIONS
from atelier.sources.tables import Warehouse


def key_profile(df: DataFrame, table_name: str, column: str | None = None) -> DataFrame:
    """NULLs and repeated values of one key column (the first column by default).

    ``NOT NULL`` and ``PRIMARY KEY`` are not enforced on Parquet, so they are
    checked as data: null_count, duplicated_values (distinct non-NULL values
    held by more than one row) and rows_in_duplicates.
    """
    column = column or df.columns[0]
    per_value = df.groupBy(column).agg(F.count(F.lit(1)).alias("_n"))
    return per_value.agg(
        F.lit(table_name).alias("table_name"),
        F.lit(column).alias("column_name"),
        F.coalesce(F.sum(F.when(F.col(column).isNull(), F.col("_n"))), F.lit(0)).cast("bigint")
        .alias("null_count"),
        F.count_if(F.col(column).isNotNull() & (F.col("_n") > 1)).cast("bigint").alias("duplicated_values"),
        F.coalesce(F.sum(F.when(F.col(column).isNotNull() & (F.col("_n") > 1), F.col("_n"))), F.lit(0))
        .cast("bigint").alias("rows_in_duplicates"),
    )


def check_constraints(tables: dict[str, DataFrame]) -> DataFrame:
    """One key profile row per table, keyed on each table's first column."""
    return reduce(DataFrame.unionByName, [key_profile(df, name) for name, df in tables.items()])


def completion_anomalies(f_order: DataFrame) -> DataFrame:
    """Orders whose completion date contradicts their status or creation date."""
    status = F.col("order_status")
    created, completed = F.col("order_created_date"), F.col("order_completion_date")
    is_done = F.coalesce(status == F.lit(STATUS_DONE), F.lit(False))
    rules = {
        "done_without_completion": is_done & completed.isNull(),
        "completion_not_done": completed.isNotNull() & ~is_done,
        "completion_before_creation": F.coalesce(completed < created, F.lit(False)),
    }
    flagged = f_order.select(
        "order_id", "order_status",
        days_between(created, completed).alias("days"),
        F.explode(F.array_compact(F.array(*[F.when(c, F.lit(n)) for n, c in rules.items()])))
        .alias("anomaly"),
    )
    return flagged.select("order_id", "anomaly", "order_status", "days")


def stale_open_orders(f_order: DataFrame, as_of: date, min_age_days: int = 60) -> DataFrame:
    """Open orders created at least ``min_age_days`` before ``as_of``."""
    age = F.datediff(date_literal(as_of), F.col("order_created_date")).cast("bigint")
    return f_order.where(F.col("order_status").isin(*OPEN_STATUSES) & (age >= min_age_days)).select(
        "order_id", "customer_id", "order_status", age.alias("age_days")
    )


def status_value_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows per exact status value and table, flagging the canonical values."""
    parts = [
        df.groupBy("order_status").agg(F.count(F.lit(1)).alias("n_rows"))
        .select(F.lit(name).alias("table_name"), "order_status", "n_rows")
        for name, df in tables.items()
    ]
    profile = reduce(DataFrame.unionByName, parts)
    return profile.withColumn(
        "canonical", F.coalesce(F.col("order_status").isin(*CANONICAL_STATUSES), F.lit(False))
    )


def orphan_fact_references(wh: Warehouse) -> DataFrame:
    """Fact rows whose customer, product or craftsman id is NULL or has no dimension row."""
    parts = []
    for reference, key, dim in (
        ("customer", "customer_id", wh.d_customer),
        ("product", "product_id", wh.d_product),
        ("craftsman", "craftsman_id", wh.d_craftsman),
    ):
        per_id = wh.f_order.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
        known = dim.select(key).distinct().withColumn("_known", F.lit(True))
        checked = per_id.join(known, key, "left")
        unknown = F.col(key).isNotNull() & F.col("_known").isNull()
        parts.append(checked.agg(
            F.lit(reference).alias("reference"),
            F.coalesce(F.sum(F.when(F.col(key).isNull(), F.col("_n"))), F.lit(0)).cast("bigint").alias("n_null"),
            F.coalesce(F.sum(F.when(unknown, F.col("_n"))), F.lit(0)).cast("bigint").alias("n_unknown"),
            F.count_if(unknown).cast("bigint").alias("n_unknown_ids"),
        ))
    return reduce(DataFrame.unionByName, parts)


def duplicate_business_keys(wh: Warehouse) -> DataFrame:
    """Business keys held by two or more rows of a dimension, with those rows' ids."""
    parts = []
    for dimension, spec in DIMENSIONS.items():
        dim = getattr(wh, spec.table)
        name_col, detail_col = spec.keys
        grouped = dim.groupBy(name_col, detail_col).agg(
            F.array_sort(F.collect_list(spec.id_col)).alias("ids"),
            F.count(F.lit(1)).alias("n_rows"),
        )
        parts.append(grouped.where(F.col("n_rows") >= 2).select(
            F.lit(dimension).alias("dimension"),
            F.col(name_col).alias("key_name"),
            F.col(detail_col).alias("key_detail"),
            "ids", "n_rows",
        ))
    return reduce(DataFrame.unionByName, parts)


def business_key_variants(d_customer: DataFrame) -> DataFrame:
    """Customers stored more than once under spelling variants of name or email."""
    normalised = d_customer.select(
        "customer_id", "customer_name", "customer_email",
        normalise_name("customer_name").alias("norm_name"),
        normalise_email("customer_email").alias("norm_email"),
    )
    # one row per exact spelling first, so the variants are counted as rows
    spellings = normalised.groupBy("norm_name", "norm_email", "customer_name", "customer_email").agg(
        F.collect_list("customer_id").alias("_ids")
    )
    grouped = spellings.groupBy("norm_name", "norm_email").agg(
        F.count(F.lit(1)).alias("n_variants"),
        F.array_sort(F.flatten(F.collect_list("_ids"))).alias("ids"),
    )
    return grouped.where(F.col("n_variants") >= 2).select(
        "norm_name", "norm_email", F.col("n_variants").cast("bigint"), "ids"
    )
