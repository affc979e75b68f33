"""Incremental refresh of the customer (and craftsman) report from a load watermark.

The load log records the latest warehouse load time a published report
covers. A refresh finds the orders whose fact row or any of its dimension rows
was loaded after that time, recomputes the whole history of every affected
customer (the median is not additive and the favourites span all months), and
replaces those customers' rows in the report.

Finding the delta scans the fact once: the dimension rows loaded after the
watermark are a small set, so they are joined with broadcast hash joins and
the fact is never shuffled. Only the latest of the four load times matters,
and it is always one of the stamps newer than the watermark.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from atelier.functions.measures import latest_of, timestamp_literal
from atelier.operators.upsert import insert_rows
from atelier.plans.report import craftsman_report, customer_report, restrict_to_keys
from atelier.schemas import (
    CRAFTSMAN_REPORT_SCHEMA,
    CUSTOMER_COLUMNS,
    LOAD_LOG_SCHEMA,
    MEASURE_COLUMNS,
    REPORT_SCHEMA,
)
from atelier.session import checkpointed, written
from atelier.sources.store import BY_HASH, bucket_of
from atelier.sources.tables import Warehouse

# Watermark of an empty load log: older than any load.
FLOOR_WATERMARK = datetime(1900, 1, 1)
ON_EMPTY_KEEP = "keep"
ON_EMPTY_NOW = "now"


def read_watermark(load_log: DataFrame) -> DataFrame:
    """One row: the latest recorded load time, or the floor for an empty log."""
    return load_log.agg(
        F.coalesce(F.max("load_dttm"), timestamp_literal(FLOOR_WATERMARK)).alias("watermark")
    )


def watermark_value(load_log: DataFrame) -> Column:
    """The watermark as a scalar subquery, so filters stay lazy."""
    return read_watermark(load_log).scalar()


def changed_orders(wh: Warehouse, watermark: Column) -> DataFrame:
    """Fact rows whose own or any dimension row's load time is later than the watermark.

    Columns: order_id, customer_id, product_id, craftsman_id, load_dttm (the
    latest of the stamps newer than the watermark).
    """
    fact = wh.f_order.select("order_id", "customer_id", "product_id", "craftsman_id", "load_dttm")
    joined = fact
    stamps = ["load_dttm"]
    for dim, key, name in (
        (wh.d_customer, "customer_id", "_customer_ts"),
        (wh.d_product, "product_id", "_product_ts"),
        (wh.d_craftsman, "craftsman_id", "_craftsman_ts"),
    ):
        # ids are unique; a grouping here would keep Spark from splitting the orders of a dominating key
        recent = dim.where(F.col("load_dttm") > watermark).select(key, F.col("load_dttm").alias(name))
        joined = joined.join(recent, key, "left")
        stamps.append(name)
    latest = latest_of(*stamps)
    return joined.where(latest > watermark).select(
        "order_id", "customer_id", "product_id", "craftsman_id", latest.alias("load_dttm")
    )


def _flag_existing(delta: DataFrame, mart: DataFrame, key: str, flag: str) -> DataFrame:
    known = mart.select(key).where(F.col(key).isNotNull()).distinct().withColumn(flag, F.col(key))
    return delta.join(known, key, "left")


def warehouse_delta(wh: Warehouse, mart: DataFrame, watermark: Column, key: str = "customer_id") -> DataFrame:
    """Delta orders with ``exist_<key>`` set when the report already has that key."""
    flag = f"exist_{key}"
    delta = _flag_existing(changed_orders(wh, watermark), mart, key, flag)
    return delta.select("order_id", key, flag, "load_dttm")


def delta_update_keys(delta: DataFrame, key: str = "customer_id") -> DataFrame:
    """Changed keys the report already has."""
    return delta.where(F.col(f"exist_{key}").isNotNull()).select(key).distinct()


def delta_insert_keys(delta: DataFrame, key: str = "customer_id") -> DataFrame:
    """Changed keys the report does not have yet."""
    return (
        delta.where(F.col(f"exist_{key}").isNull() & F.col(key).isNotNull())
        .select(key)
        .distinct()
    )


def history_of(wh: Warehouse, keys: DataFrame, key: str = "customer_id") -> Warehouse:
    """The warehouse with only the orders of the given keys, without their ids, picked once and written.

    A report straight on top of the pick would keep the pick's partitions by
    key: all orders of a very large customer would be picked, sorted and
    grouped in one task, once per aggregate. From files, they are grouped where
    they lie, and Spark can split the pick itself. The keys are written first
    for the same reason: the task that picks a customer's orders would also
    sort and join them once more to find out whether the customer changed.
    """
    keys = written(keys.select(key).distinct(), "changed-keys")
    orders = restrict_to_keys(wh.f_order.drop("order_id", "load_dttm"), keys, key)
    return wh.replace(f_order=written(orders, "changed-orders"))


def recompute_rows(wh: Warehouse, keys: DataFrame) -> DataFrame:
    """Report rows of the given customers from their whole history."""
    return customer_report(history_of(wh, keys))


def apply_inserts(mart: DataFrame, rows: DataFrame) -> DataFrame:
    """``INSERT INTO mart SELECT rows``."""
    return mart.unionByName(rows)


def apply_updates(mart: DataFrame, rows: DataFrame, keys: DataFrame, key: str = "customer_id") -> DataFrame:
    """Replace every report row of the changed keys with their recomputed rows as a set.

    Months a changed customer no longer has disappear.
    """
    return mart.join(keys.select(key), key, "left_anti").unionByName(rows)


def advance_watermark(
    load_log: DataFrame, delta: DataFrame, on_empty: str = ON_EMPTY_KEEP,
    now: datetime | None = None,
) -> DataFrame:
    """The load log plus a row for the delta's latest load time, with the next id.

    With an empty delta the log stays as it is (``on_empty='keep'``), or gains
    the current time (``'now'``). Further columns of the log are NULL in the
    new row.
    """
    latest = delta.agg(F.max("load_dttm").alias("load_dttm"))
    if on_empty == ON_EMPTY_NOW:
        stamp = timestamp_literal(now) if now else F.localtimestamp()
        latest = latest.select(F.coalesce("load_dttm", stamp).alias("load_dttm"))
    elif on_empty != ON_EMPTY_KEEP:
        raise ValueError(f"on_empty must be '{ON_EMPTY_KEEP}' or '{ON_EMPTY_NOW}'")
    next_id = F.coalesce(load_log.agg(F.max("id")).scalar(), F.lit(0)) + F.lit(1)
    new_row = latest.where(F.col("load_dttm").isNotNull()).select(
        next_id.cast("bigint").alias("id"), F.col("load_dttm").cast("timestamp_ntz")
    )
    return insert_rows(load_log, new_row)


@dataclass(frozen=True)
class Refresh:
    mart: DataFrame
    load_log: DataFrame
    delta: DataFrame
    update_keys: DataFrame
    insert_keys: DataFrame
    changed: DataFrame
    rows: DataFrame


def incremental_refresh(
    wh: Warehouse,
    mart: DataFrame,
    load_log: DataFrame,
    extra_keys: DataFrame | None = None,
    on_empty: str = ON_EMPTY_KEEP,
) -> Refresh:
    """Refresh the customer report: recompute changed customers, keep everyone else.

    ``extra_keys`` adds customers a watermark cannot see, e.g. the previous
    owner of an order that moved to another customer. The changed keys are
    checkpointed, because they drive both the recomputation and the
    replacement.
    """
    watermark = watermark_value(load_log)
    delta = checkpointed(warehouse_delta(wh, mart, watermark))
    update_keys = delta_update_keys(delta)
    insert_keys = delta_insert_keys(delta)
    changed = update_keys.unionByName(insert_keys)
    if extra_keys is not None:
        changed = changed.unionByName(extra_keys.select("customer_id").where(F.col("customer_id").isNotNull()))
    changed = checkpointed(changed.distinct())
    rows = recompute_rows(wh, changed)
    new_mart = apply_updates(mart, rows, changed)
    new_log = advance_watermark(load_log, delta, on_empty)
    return Refresh(new_mart, new_log, delta, update_keys, insert_keys, changed, rows)


def mart_customer_delta(
    mart: DataFrame, d_customer: DataFrame, lookup_customers: DataFrame, watermark: Column
) -> DataFrame:
    """The delta as the original script selects it.

    Report rows of customers whose dimension row was loaded after the
    watermark, with ``exist_customer_id`` from a lookup table of customer ids
    (the external source's customers, compared as plain numbers).
    """
    recent = d_customer.where(F.col("load_dttm") > watermark).select(
        *CUSTOMER_COLUMNS, F.col("load_dttm").alias("customers_load_dttm")
    )
    lookup = lookup_customers.select(F.col("customer_id").alias("exist_customer_id"))
    kept = mart.select("customer_id", *MEASURE_COLUMNS).join(recent, "customer_id")
    joined = kept.join(lookup, kept["customer_id"] == lookup["exist_customer_id"], "left")
    return joined.select(*CUSTOMER_COLUMNS, *MEASURE_COLUMNS, "exist_customer_id", "customers_load_dttm")


def incremental_craftsman_refresh(
    wh: Warehouse,
    mart: DataFrame,
    load_log: DataFrame,
    extra_keys: DataFrame | None = None,
    on_empty: str = ON_EMPTY_KEEP,
) -> Refresh:
    """Refresh the craftsman report: recompute craftsmen whose orders or rows changed.

    ``extra_keys`` adds craftsmen who lost an order to another one.
    """
    watermark = watermark_value(load_log)
    delta = checkpointed(warehouse_delta(wh, mart, watermark, key="craftsman_id"))
    changed = delta.select("craftsman_id")
    if extra_keys is not None:
        changed = changed.unionByName(extra_keys.select("craftsman_id"))
    changed = checkpointed(changed.where(F.col("craftsman_id").isNotNull()).distinct())
    rows = craftsman_report(history_of(wh, changed, "craftsman_id"))
    new_mart = apply_updates(mart, rows, changed, key="craftsman_id")
    new_log = advance_watermark(load_log, delta, on_empty)
    return Refresh(
        new_mart, new_log, delta,
        delta_update_keys(delta, "craftsman_id"), delta_insert_keys(delta, "craftsman_id"),
        changed, rows,
    )


# -- publishing a refresh ----------------------------------------------------

CUSTOMER_MART = "customer_report"
CRAFTSMAN_MART = "craftsman_report"
LOAD_LOG = "load_dates_external_source"
# Each report has its own log: one report's refresh must not move another one's watermark.
LOAD_LOGS = {CUSTOMER_MART: LOAD_LOG, CRAFTSMAN_MART: "load_dates_craftsman_report"}
MART_KEYS = {CUSTOMER_MART: "customer_id", CRAFTSMAN_MART: "craftsman_id"}
# Hash buckets of a published report; a refresh rewrites only the buckets of changed keys.
# Size them so one bucket holds roughly 128 MB to 1 GB of report rows.
REPORT_BUCKETS = 16


def publish_report(store, mart_name: str, mart: DataFrame, buckets: int = REPORT_BUCKETS,
                   load_log: DataFrame | None = None, by: str = BY_HASH) -> None:
    """Publish a whole report as a bucketed table (with its load log, if given)."""
    tables = {mart_name: store.write_bucketed(mart_name, mart, MART_KEYS[mart_name], buckets, by)}
    if load_log is not None:
        tables[LOAD_LOGS[mart_name]] = load_log
    store.publish(tables)


def _published_or_empty(store, name: str, schema) -> DataFrame:
    return store.read(name, schema) if store.has(name) else store.spark.createDataFrame([], schema)


def prepare_refresh(store, wh: Warehouse, mart_name: str = CUSTOMER_MART,
                    extra_keys: DataFrame | None = None) -> dict[str, str] | None:
    """Compute a refresh of the published report and write it, unpublished.

    Returns the version folders of the new report and load log, or ``None``
    when nothing was loaded after the watermark. A missing load log is
    created empty (every order counts as new); a missing report starts empty.
    """
    schema = REPORT_SCHEMA if mart_name == CUSTOMER_MART else CRAFTSMAN_REPORT_SCHEMA
    mart = _published_or_empty(store, mart_name, schema)
    log_name = LOAD_LOGS[mart_name]
    log = store.read(log_name) if store.has(log_name) else store.spark.createDataFrame([], LOAD_LOG_SCHEMA)
    if mart_name == CUSTOMER_MART:
        result = incremental_refresh(wh, mart, log, extra_keys)
    else:
        result = incremental_craftsman_refresh(wh, mart, log, extra_keys)
    if result.delta.isEmpty():
        return None
    if isinstance(store.tables().get(mart_name), dict):
        new_mart = store.replace_keys(mart_name, result.rows, result.changed, schema)
    else:
        new_mart = store.write_bucketed(mart_name, result.mart, MART_KEYS[mart_name], REPORT_BUCKETS)
    return {mart_name: new_mart, log_name: store.write_version(log_name, result.load_log)}


def refresh_published_report(store, wh: Warehouse, mart_name: str = CUSTOMER_MART,
                             extra_keys: DataFrame | None = None) -> DataFrame:
    """Refresh the report in ``store`` and publish it together with its load log.

    The report and the log become current in one manifest, so the watermark
    never runs ahead of the report. A run that stops before publishing leaves
    the previous report and log current; running again starts from them.
    """
    folders = prepare_refresh(store, wh, mart_name, extra_keys)
    if folders is not None:
        store.publish(folders)
    return store.read(mart_name)


def refresh_changed_buckets(store, wh: Warehouse) -> DataFrame:
    """Refresh the published customer report, rewriting only buckets whose rows really change.

    A customer with newly loaded data may keep exactly the same report rows.
    So the recomputed rows are first compared with the stored ones, and only
    customers with a difference are replaced. Report and load log are published
    together. Returns one row per rewritten bucket: ``bucket``, ``n_updated``
    (customers in both versions), ``n_inserted`` (customers in the new one
    only), ``n_rows_before`` and ``n_rows_after``.
    """
    mart = store.read(CUSTOMER_MART, REPORT_SCHEMA)
    log_name = LOAD_LOGS[CUSTOMER_MART]
    result = incremental_refresh(wh, mart, store.read(log_name))
    columns = REPORT_SCHEMA.fieldNames()
    recomputed = written(result.rows, "recomputed-rows")
    stored = mart.join(result.changed, "customer_id", "left_semi")
    one = F.lit(1).cast("bigint")
    versions = stored.select(*columns, one.alias("old"), (one - 1).alias("new")).unionByName(
        recomputed.select(*columns, (one - 1).alias("old"), one.alias("new"))
    )
    rows = versions.groupBy(*columns).agg(F.sum("old").alias("old"), F.sum("new").alias("new"))
    customers = rows.groupBy("customer_id").agg(
        F.sum("old").alias("old"), F.sum("new").alias("new"),
        F.bool_or(F.col("old") != F.col("new")).alias("differs"),
    )
    changed = written(customers.where("differs").drop("differs"), "changed-customers")

    entry = store.tables()[CUSTOMER_MART]
    bucket = bucket_of("customer_id", entry["buckets"], entry["by"]).cast("bigint").alias("bucket")
    changes = changed.groupBy(bucket).agg(
        F.count_if((F.col("old") > 0) & (F.col("new") > 0)).alias("n_updated"),
        F.count_if(F.col("old") == 0).alias("n_inserted"),
        F.sum(F.col("new") - F.col("old")).alias("_growth"),
    )
    before = mart.groupBy(bucket).agg(F.count(F.lit(1)).alias("_before"))
    summary = written(changes.join(before, "bucket", "left").select(
        "bucket", "n_updated", "n_inserted",
        F.coalesce("_before", F.lit(0)).cast("bigint").alias("n_rows_before"),
        (F.coalesce("_before", F.lit(0)) + F.col("_growth")).cast("bigint").alias("n_rows_after"),
    ), "changed-buckets")

    new_rows = recomputed.join(changed.select("customer_id"), "customer_id", "left_semi")
    tables = {log_name: store.write_version(log_name, result.load_log)}
    if not changed.isEmpty():
        tables[CUSTOMER_MART] = store.replace_keys(CUSTOMER_MART, new_rows, changed, REPORT_SCHEMA)
    store.publish(tables)
    return summary
