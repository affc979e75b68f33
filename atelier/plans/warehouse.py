"""Warehouse load: staged orders into the star schema.

Dimensions are type 1 and keyed by business key (name and email for customers
and craftsmen, name and description for products), compared exactly with NULL
equal to NULL. A key that arrives with several different detail sets in one
load is quarantined and changes nothing. Matched rows are overwritten and
restamped only when a value differs; unseen keys get new ids after the current
largest one, in key order. The fact is upserted on ``order_id`` the same way.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from atelier.functions.measures import date_literal, timestamp_literal
from atelier.functions.text import normalise_name
from atelier.operators.surrogate import assign_sequential_ids
from atelier.operators.upsert import single_version, unmatched, update_matched
from atelier.schemas import FACT_COLUMNS
from atelier.session import checkpointed
from atelier.sources.tables import Warehouse


@dataclass(frozen=True)
class DimensionSpec:
    """How one dimension is keyed and which attributes a load may change."""

    table: str
    id_col: str
    keys: list[str]
    values: list[str]


CUSTOMER_DIM = DimensionSpec(
    "d_customer", "customer_id", ["customer_name", "customer_email"],
    ["customer_address", "customer_birthday"],
)
CRAFTSMAN_DIM = DimensionSpec(
    "d_craftsman", "craftsman_id", ["craftsman_name", "craftsman_email"],
    ["craftsman_address", "craftsman_birthday"],
)
PRODUCT_DIM = DimensionSpec(
    "d_product", "product_id", ["product_name", "product_description"],
    ["product_type", "product_price"],
)
DIMENSIONS = {"customer": CUSTOMER_DIM, "craftsman": CRAFTSMAN_DIM, "product": PRODUCT_DIM}
ORDER_VALUES = [c for c in FACT_COLUMNS if c not in ("order_id", "load_dttm")]

# Start of a product's first price period.
FIRST_DAY = date(1900, 1, 1)


@dataclass(frozen=True)
class DimensionMerge:
    dimension: DataFrame
    quarantine: DataFrame


def staged_members(staged: DataFrame, spec: DimensionSpec) -> DataFrame:
    """Distinct (key, values) detail sets of one party in the staged orders."""
    return staged.select(*spec.keys, *spec.values).distinct()


def merge_dimension(
    dim: DataFrame, staged: DataFrame, spec: DimensionSpec, load_ts: datetime
) -> DimensionMerge:
    """Type-1 upsert of the staged detail sets of one party into its dimension."""
    singles, quarantine = single_version(staged_members(staged, spec), spec.keys, spec.values)
    updated = update_matched(dim, singles, spec.keys, spec.values, load_ts)
    new_keys = unmatched(singles, dim, spec.keys)
    largest = dim.agg(F.max(spec.id_col)).first()[0] or 0
    inserted = assign_sequential_ids(
        new_keys, [F.col(k).asc_nulls_first() for k in spec.keys], spec.id_col, largest
    ).withColumn("load_dttm", timestamp_literal(load_ts))
    merged = updated.unionByName(inserted.select(*dim.columns))
    return DimensionMerge(merged, quarantine)


def update_attributes(
    dim: DataFrame, staged: DataFrame, spec: DimensionSpec, load_ts: datetime
) -> DataFrame:
    """Overwrite the attributes of matched rows only; no row is added or removed."""
    singles, _ = single_version(staged_members(staged, spec), spec.keys, spec.values)
    return update_matched(dim, singles, spec.keys, spec.values, load_ts)


def _key_lookup(dim: DataFrame, spec: DimensionSpec, prefix: str) -> DataFrame:
    """One row per business key with its smallest id, columns prefixed for joining."""
    smallest = dim.groupBy(*spec.keys).agg(F.min(spec.id_col).alias(spec.id_col))
    return smallest.select(*[F.col(c).alias(f"{prefix}{c}") for c in smallest.columns])


def resolve_fact_keys(
    staged: DataFrame, d_customer: DataFrame, d_product: DataFrame, d_craftsman: DataFrame
) -> DataFrame:
    """Staged orders with source ids replaced by warehouse ids found by business key.

    Several dimension rows with the same key resolve to the smallest id; no
    match gives NULL. Each lookup holds one row per business key, so the
    left joins never multiply orders. Products come first: once they are
    resolved, their long descriptions are not shuffled again.
    """
    resolved = staged
    for prefix, dim, spec in (
        ("_pr_", d_product, PRODUCT_DIM),
        ("_cu_", d_customer, CUSTOMER_DIM),
        ("_cr_", d_craftsman, CRAFTSMAN_DIM),
    ):
        lookup = _key_lookup(dim, spec, prefix)
        condition = None
        for k in spec.keys:
            part = resolved[k].eqNullSafe(lookup[f"{prefix}{k}"])
            condition = part if condition is None else condition & part
        resolved = resolved.join(lookup, condition, "left")
    return resolved.select(
        "order_id",
        F.col("_pr_product_id").alias("product_id"),
        F.col("_cr_craftsman_id").alias("craftsman_id"),
        F.col("_cu_customer_id").alias("customer_id"),
        "order_created_date", "order_completion_date", "order_status",
    ).distinct()


@dataclass(frozen=True)
class FactMerge:
    fact: DataFrame
    quarantine: DataFrame


def merge_order_fact(fact: DataFrame, fact_rows: DataFrame, load_ts: datetime) -> FactMerge:
    """Upsert resolved orders on ``order_id``; an id with several versions is quarantined."""
    singles, quarantine = single_version(fact_rows, ["order_id"], ORDER_VALUES)
    updated = update_matched(fact, singles, ["order_id"], ORDER_VALUES, load_ts, null_safe=False)
    inserted = unmatched(singles, fact, ["order_id"], null_safe=False).withColumn(
        "load_dttm", timestamp_literal(load_ts)
    )
    return FactMerge(updated.unionByName(inserted.select(*fact.columns)), quarantine)


def classify_staged_orders(fact: DataFrame, fact_rows: DataFrame) -> DataFrame:
    """Each resolved order id as 'new', 'changed', 'unchanged' or 'conflict' against the fact."""
    versions = fact_rows.select("order_id", *ORDER_VALUES).distinct().groupBy("order_id").agg(
        F.count(F.lit(1)).alias("_versions"),
        F.min(F.struct(*ORDER_VALUES)).alias("_v"),
    )
    current = fact.select("order_id", *[F.col(c).alias(f"_old_{c}") for c in ORDER_VALUES]).withColumn(
        "_present", F.lit(True)
    )
    joined = versions.join(current, "order_id", "left")
    differs = None
    for c in ORDER_VALUES:
        part = ~F.col(f"_v.{c}").eqNullSafe(F.col(f"_old_{c}"))
        differs = part if differs is None else differs | part
    kind = (
        F.when(F.col("_versions") > 1, "conflict")
        .when(F.col("_present").isNull(), "new")
        .when(differs, "changed")
        .otherwise("unchanged")
    )
    return joined.select("order_id", kind.alias("change_kind"))


def staged_order_lineage(delivered: DataFrame, fact: DataFrame, fact_rows: DataFrame) -> DataFrame:
    """Staged rows with what the fact merge does with their order.

    ``outcome`` is 'quarantined' for an order id with several resolved
    versions, 'kept' when the fact already holds the same values, and 'taken'
    when the order is inserted or replaced.
    """
    kinds = classify_staged_orders(fact, fact_rows)
    outcome = (
        F.when(F.col("change_kind") == "conflict", "quarantined")
        .when(F.col("change_kind") == "unchanged", "kept")
        .otherwise("taken")
    )
    return delivered.join(kinds, "order_id", "left").select(*delivered.columns, outcome.alias("outcome"))


def merge_price_history(history: DataFrame, products: DataFrame, load_ts: datetime) -> DataFrame:
    """The price history after a load: changed prices close their open period and open a new one.

    A period is open while ``valid_to`` is NULL. A product whose open period
    has the current price (NULL equals NULL) keeps its periods. A product
    without any period gets one that starts in 1900. Running it again changes
    nothing.
    """
    today = date_literal(load_ts.date())
    current = products.select("product_id", F.col("product_price").alias("_price"))
    state = history.join(current, "product_id").groupBy("product_id").agg(
        F.bool_or(F.col("valid_to").isNull() & F.col("product_price").eqNullSafe(F.col("_price"))).alias("_current")
    )
    changed = checkpointed(
        current.join(state, "product_id", "left").where(~F.coalesce("_current", F.lit(False)))
    )
    closing = F.col("_changed").isNotNull() & F.col("valid_to").isNull()
    kept = history.join(
        changed.select("product_id", F.lit(True).alias("_changed")), "product_id", "left"
    ).select(
        "price_id", "product_id", "product_price", "valid_from",
        F.when(closing, today).otherwise(F.col("valid_to")).alias("valid_to"),
        F.when(closing, timestamp_literal(load_ts)).otherwise(F.col("load_dttm")).alias("load_dttm"),
    )
    largest = history.agg(F.max("price_id")).first()[0] or 0
    opened = assign_sequential_ids(changed, [F.col("product_id").asc()], "price_id", largest).select(
        "price_id", "product_id", F.col("_price").alias("product_price"),
        F.when(F.col("_current").isNull(), date_literal(FIRST_DAY)).otherwise(today).alias("valid_from"),
        F.lit(None).cast("date").alias("valid_to"), timestamp_literal(load_ts).alias("load_dttm"),
    )
    return kept.unionByName(opened)


def merge_duplicate_customers(
    fact: DataFrame, customers: DataFrame, load_ts: datetime
) -> tuple[DataFrame, DataFrame]:
    """(fact, customers) with each person's spelling variants merged into the smallest customer id.

    Two customers are the same person when name and e-mail are equal after
    Unicode NFC, trimming and lower-casing; a NULL in either never matches.
    Orders that move to the kept id are restamped, all others stay as they are.
    """
    person = customers.select(
        "customer_id", normalise_name("customer_name").alias("_name"), normalise_name("customer_email").alias("_email")
    ).where(F.col("_name").isNotNull() & F.col("_email").isNotNull())
    kept = person.groupBy("_name", "_email").agg(F.min("customer_id").alias("_kept"))
    moved = checkpointed(
        person.join(kept, ["_name", "_email"]).where(F.col("customer_id") != F.col("_kept"))
        .select("customer_id", "_kept")
    )
    stamp = F.when(F.col("_kept").isNotNull(), timestamp_literal(load_ts)).otherwise(F.col("load_dttm"))
    new_fact = fact.join(moved, "customer_id", "left").withColumn("load_dttm", stamp).withColumn(
        "customer_id", F.coalesce("_kept", "customer_id")
    ).select(*fact.columns)
    return new_fact, customers.join(moved, "customer_id", "left_anti").select(*customers.columns)


@dataclass(frozen=True)
class WarehouseLoad:
    warehouse: Warehouse
    quarantine: dict[str, DataFrame]


def load_warehouse(wh: Warehouse, staged: DataFrame, load_ts: datetime) -> WarehouseLoad:
    """Merge the three dimensions, resolve the fact keys and upsert the fact."""
    customers = merge_dimension(wh.d_customer, staged, CUSTOMER_DIM, load_ts)
    products = merge_dimension(wh.d_product, staged, PRODUCT_DIM, load_ts)
    craftsmen = merge_dimension(wh.d_craftsman, staged, CRAFTSMAN_DIM, load_ts)
    fact_rows = resolve_fact_keys(staged, customers.dimension, products.dimension, craftsmen.dimension)
    fact = merge_order_fact(wh.f_order, fact_rows, load_ts)
    return WarehouseLoad(
        Warehouse(
            f_order=fact.fact,
            d_customer=customers.dimension,
            d_product=products.dimension,
            d_craftsman=craftsmen.dimension,
        ),
        {
            "d_customer_quarantine": customers.quarantine,
            "d_product_quarantine": products.quarantine,
            "d_craftsman_quarantine": craftsmen.quarantine,
            "f_order_quarantine": fact.quarantine,
        },
    )


def price_restatement(staged: DataFrame, d_product: DataFrame, f_order: DataFrame) -> DataFrame:
    """How staged price changes would restate past spend.

    Staged products whose business key carries exactly one distinct price
    (NULL counting as a value) are matched to the dimension by key; for each
    matched product whose price differs, the change times its fact orders.
    """
    keys = PRODUCT_DIM.keys
    prices = staged.select(*keys, "product_price").distinct().groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_prices"), F.min(F.struct("product_price")).alias("_p")
    ).where(F.col("_prices") == 1).select(*keys, F.col("_p.product_price").alias("new_price"))
    d, s = d_product.alias("d"), prices.alias("s")
    matched = d.join(s, F.col("d.product_name").eqNullSafe(F.col("s.product_name"))
                     & F.col("d.product_description").eqNullSafe(F.col("s.product_description")))
    changed = matched.where(~F.col("d.product_price").eqNullSafe(F.col("s.new_price"))).select(
        F.col("d.product_id").alias("product_id"),
        F.col("d.product_price").alias("old_price"),
        F.col("s.new_price").alias("new_price"),
    )
    orders = f_order.groupBy("product_id").agg(F.count(F.lit(1)).alias("n_orders"))
    result = changed.join(orders, "product_id", "left").withColumn(
        "n_orders", F.coalesce(F.col("n_orders"), F.lit(0)).cast("bigint")
    )
    change = (F.col("new_price") - F.col("old_price")) * F.col("n_orders").cast("decimal(20,0)")
    return result.select(
        "product_id", "old_price", "new_price", "n_orders",
        change.cast("decimal(38,2)").alias("spend_change"),
    )
