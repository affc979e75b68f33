"""Batch jobs over a folder of tables, one function per report or check.

Every job takes a SparkSession and the folder holding the tables as
``<name>.parquet`` and returns the result as a DataFrame. Jobs whose result is
a published table (the staged orders, the warehouse, the reports) write it as
a new version in a fresh store below the session's shared folder
(``spark.checkpoint.dir``) and return the published version read back, so the
returned DataFrame no longer depends on the plan that produced it.

The batch run's load time and the refresh watermark are parameters with the
defaults of the nightly schedule; a scheduler passes its own.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from atelier.operators.ranking import TIES_ALL
from atelier.plans import (
    analytics,
    approximate,
    baskets,
    consolidation,
    identity,
    lineage,
    model,
    quality,
    refresh,
    report,
    tracing,
    warehouse,
)
from atelier.schemas import SOURCE_TABLES, WAREHOUSE_TABLES
from atelier.session import run_dir, written
from atelier.sources.store import TableStore
from atelier.sources.tables import Warehouse, read_sources, read_table, read_warehouse

# Load time of the nightly batch that follows the source extract.
NIGHTLY_LOAD_TS = datetime(2027, 1, 10, 3, 0, 0)
# Watermark of the last published report refresh.
REPORT_WATERMARK = datetime(2026, 12, 20, 12, 0, 0)
# Date of the last warehouse load, for ageing open orders.
LAST_LOAD_DATE = date(2027, 1, 5)


def new_store(spark: SparkSession, name: str) -> TableStore:
    """A fresh table store for one run of a job, below the shared folder."""
    return TableStore(spark, run_dir(spark, name))


def _publish_one(spark: SparkSession, job: str, tables: dict[str, DataFrame], main: str) -> DataFrame:
    store = new_store(spark, job)
    store.publish(tables)
    return store.read(main)


def _staged(spark: SparkSession, base_dir: str) -> DataFrame:
    return consolidation.consolidate_sources(read_sources(spark, base_dir))


def _written_staged(spark: SparkSession, base_dir: str) -> DataFrame:
    """The staged orders, written once for a job that reads them for several outputs."""
    return written(_staged(spark, base_dir), "staged-orders")


# -- customer report ---------------------------------------------------------

def customer_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly customer report with favourite category and craftsman, published as a new version."""
    store = new_store(spark, "customer_report")
    refresh.publish_report(store, refresh.CUSTOMER_MART, report.customer_report(read_warehouse(spark, base_dir)))
    return store.read(refresh.CUSTOMER_MART)


def customer_monthly_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Spend, fee, status counts and median completion days per customer and month."""
    return report.customer_monthly_metrics(read_warehouse(spark, base_dir))


def order_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """The report measures of every single report order."""
    return report.order_metrics(read_warehouse(spark, base_dir))


def rank_customer_categories(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each customer's product categories ranked by all-time order count (ties share a rank)."""
    return report.rank_customer_categories(read_warehouse(spark, base_dir))


def rank_customer_craftsmen(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each customer's craftsmen ranked by all-time order count (ties share a rank)."""
    return report.rank_customer_craftsmen(read_warehouse(spark, base_dir))


def customer_report_all_ties(spark: SparkSession, base_dir: str) -> DataFrame:
    """The monthly customer report with one row per tied favourite category and craftsman."""
    return report.customer_report(read_warehouse(spark, base_dir), ties=TIES_ALL)


def customer_report_expanded(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every report order paired with every ranked category and craftsman of its customer."""
    return report.customer_report_expanded(read_warehouse(spark, base_dir))


def craftsman_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly craftsman report, published as a new version."""
    store = new_store(spark, "craftsman_report")
    refresh.publish_report(store, refresh.CRAFTSMAN_MART, report.craftsman_report(read_warehouse(spark, base_dir)))
    return store.read(refresh.CRAFTSMAN_MART)


# -- source consolidation ----------------------------------------------------

def consolidate_sources(spark: SparkSession, base_dir: str) -> DataFrame:
    """Staged orders from all four sources; writes them with the join-loss audit."""
    src = read_sources(spark, base_dir)
    tables = {
        "staged_orders": consolidation.consolidate_sources(src),
        "join_loss_audit": consolidation.join_loss_audit(src),
    }
    return _publish_one(spark, "consolidate_sources", tables, "staged_orders")


def conform_wide_source(spark: SparkSession, base_dir: str) -> DataFrame:
    """Source 1 rows in the 19 staged columns."""
    return consolidation.conform_wide_source(read_table(spark, base_dir, "craft_market_wide"))


def conform_two_table_source(spark: SparkSession, base_dir: str) -> DataFrame:
    """Source 2 orders with craftsman and product attached by both ids."""
    src = read_sources(spark, base_dir)
    return consolidation.conform_two_table_source(
        src.craft_market_masters_products, src.craft_market_orders_customers
    )


def conform_three_table_source(spark: SparkSession, base_dir: str) -> DataFrame:
    """Source 3 orders with their craftsman and customer attached."""
    src = read_sources(spark, base_dir)
    return consolidation.conform_three_table_source(
        src.craft_market_orders, src.craft_market_craftsmans, src.craft_market_customers
    )


def conform_external_source(spark: SparkSession, base_dir: str) -> DataFrame:
    """External orders with their customer attached."""
    src = read_sources(spark, base_dir)
    return consolidation.conform_external_source(src.craft_products_orders, src.external_customers)


def join_loss_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Source order rows the consolidation joins drop, per source and missing lookup."""
    return consolidation.join_loss_audit(read_sources(spark, base_dir))


def source_key_conflicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Order ids staged in several differing versions, with the differing columns."""
    return consolidation.source_key_conflicts(_staged(spark, base_dir))


def source_overlap(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct orders per set of sources delivering them."""
    return consolidation.source_overlap(read_sources(spark, base_dir))


def consolidation_reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows read, conformed, lost and kept per source and in total."""
    return consolidation.consolidation_reconciliation(read_sources(spark, base_dir))


def validate_staged_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    """Staged rows failing a rule; writes them to a quarantine table beside the passing rows."""
    quarantine, passed = consolidation.validate_staged_orders(_written_staged(spark, base_dir))
    tables = {"staged_orders_quarantine": quarantine, "staged_orders_valid": passed}
    return _publish_one(spark, "validate_staged_orders", tables, "staged_orders_quarantine")


# -- warehouse load ----------------------------------------------------------

def _merge_dimension_job(spark: SparkSession, base_dir: str, party: str, load_ts: datetime) -> DataFrame:
    spec = warehouse.DIMENSIONS[party]
    merged = warehouse.merge_dimension(
        read_table(spark, base_dir, spec.table), _written_staged(spark, base_dir), spec, load_ts
    )
    tables = {spec.table: merged.dimension, f"{spec.table}_quarantine": merged.quarantine}
    return _publish_one(spark, f"merge_{spec.table}", tables, spec.table)


def merge_customer_dim(spark: SparkSession, base_dir: str, load_ts: datetime = NIGHTLY_LOAD_TS) -> DataFrame:
    """The customer dimension after a type-1 upsert of the staged customers."""
    return _merge_dimension_job(spark, base_dir, "customer", load_ts)


def merge_craftsman_dim(spark: SparkSession, base_dir: str, load_ts: datetime = NIGHTLY_LOAD_TS) -> DataFrame:
    """The craftsman dimension after a type-1 upsert of the staged craftsmen."""
    return _merge_dimension_job(spark, base_dir, "craftsman", load_ts)


def merge_product_dim(spark: SparkSession, base_dir: str, load_ts: datetime = NIGHTLY_LOAD_TS) -> DataFrame:
    """The product dimension after a type-1 upsert of the staged products."""
    return _merge_dimension_job(spark, base_dir, "product", load_ts)


def merge_product_price_history(
    spark: SparkSession, base_dir: str, load_ts: datetime = NIGHTLY_LOAD_TS
) -> DataFrame:
    """The price history after a load, published together with the merged product dimension."""
    store = new_store(spark, "merge_product_price_history")
    merged = warehouse.merge_dimension(
        read_table(spark, base_dir, "d_product"), _written_staged(spark, base_dir), warehouse.PRODUCT_DIM, load_ts
    )
    products = store.write_version("d_product", merged.dimension)
    history = warehouse.merge_price_history(
        read_table(spark, base_dir, "d_product_price"), spark.read.parquet(products), load_ts
    )
    store.publish({"d_product": products, "d_product_quarantine": merged.quarantine, "d_product_price": history})
    return store.read("d_product_price")


def merge_duplicate_customers(
    spark: SparkSession, base_dir: str, load_ts: datetime = NIGHTLY_LOAD_TS
) -> DataFrame:
    """The order fact after customers stored several times are merged; publishes it with the customers."""
    fact, customers = warehouse.merge_duplicate_customers(
        read_table(spark, base_dir, "f_order"), read_table(spark, base_dir, "d_customer"), load_ts
    )
    return _publish_one(spark, "merge_duplicate_customers", {"f_order": fact, "d_customer": customers}, "f_order")


def _resolved(spark: SparkSession, base_dir: str, load_ts: datetime) -> DataFrame:
    store = new_store(spark, "resolve_fact_keys")
    folders = write_resolved_orders(store, read_warehouse(spark, base_dir), _staged(spark, base_dir), load_ts)
    return spark.read.parquet(folders["resolved_orders"])


def resolve_fact_keys(spark: SparkSession, base_dir: str, load_ts: datetime = NIGHTLY_LOAD_TS) -> DataFrame:
    """Staged orders with warehouse ids resolved by business key."""
    return _resolved(spark, base_dir, load_ts)


def merge_order_fact(spark: SparkSession, base_dir: str, load_ts: datetime = NIGHTLY_LOAD_TS) -> DataFrame:
    """The new order fact, with conflicting order ids quarantined, published as a new version."""
    store = new_store(spark, "merge_order_fact")
    folders = write_warehouse_load(store, read_warehouse(spark, base_dir), _staged(spark, base_dir), load_ts)
    store.publish({name: folders[name] for name in ("f_order", "f_order_quarantine")})
    return store.read("f_order")


def classify_staged_orders(spark: SparkSession, base_dir: str, load_ts: datetime = NIGHTLY_LOAD_TS) -> DataFrame:
    """Each resolved staged order as new, changed, unchanged or conflicting."""
    return warehouse.classify_staged_orders(
        read_table(spark, base_dir, "f_order"), _resolved(spark, base_dir, load_ts)
    )


def staged_order_lineage(spark: SparkSession, base_dir: str, load_ts: datetime = NIGHTLY_LOAD_TS) -> DataFrame:
    """Each staged row with the sources that delivered it and what the fact merge does with its order."""
    delivered = written(consolidation.delivered_rows(read_sources(spark, base_dir)), "delivered-rows")
    wh = read_warehouse(spark, base_dir)
    folders = write_resolved_orders(
        new_store(spark, "staged_order_lineage"), wh, delivered.drop("sources"), load_ts
    )
    return warehouse.staged_order_lineage(delivered, wh.f_order, spark.read.parquet(folders["resolved_orders"]))


def report_row_lineage(spark: SparkSession, base_dir: str, load_ts: datetime = NIGHTLY_LOAD_TS) -> DataFrame:
    """After a load, the loads and source systems whose orders each customer report row counts.

    The sources of all orders are brought up to date and published together
    with the four warehouse tables.
    """
    store = new_store(spark, "report_row_lineage")
    folders = write_warehouse_load(store, read_warehouse(spark, base_dir), _staged(spark, base_dir), load_ts)
    sources = lineage.merge_order_sources(
        read_table(spark, base_dir, "f_order_source"), consolidation.order_sources(read_sources(spark, base_dir)),
        spark.read.parquet(folders["f_order"]), load_ts,
    )
    store.publish({**folders, "f_order_source": sources})
    wh = warehouse_from_store(store)
    return lineage.report_row_lineage(wh, store.read("f_order_source"), report.customer_report(wh))


def explain_report_changes(spark: SparkSession, base_dir: str, load_ts: datetime = NIGHTLY_LOAD_TS) -> DataFrame:
    """How a load changes each customer's monthly spend: orders added, removed and repriced."""
    store = new_store(spark, "explain_report_changes")
    before = read_warehouse(spark, base_dir)
    store.publish(write_warehouse_load(store, before, _staged(spark, base_dir), load_ts))
    after = warehouse_from_store(store)
    reports = [
        written(report.customer_report(wh).select("customer_id", "report_period", "sum_paid"), "report-spend") for wh in (before, after)
    ]
    return tracing.explain_report_changes(before, after, *reports, load_ts)


def orders_missing_from_report(spark: SparkSession, base_dir: str, load_ts: datetime = NIGHTLY_LOAD_TS) -> DataFrame:
    """Delivered orders that a load and the customer report after it lose, with the stage that loses them."""
    store = new_store(spark, "orders_missing_from_report")
    store.publish(write_warehouse_load(store, read_warehouse(spark, base_dir), _staged(spark, base_dir), load_ts))
    wh = warehouse_from_store(store)
    return tracing.orders_missing_from_report(
        read_sources(spark, base_dir), store.read("staged_orders"), store.read("f_order_quarantine"), wh, report.customer_report(wh)
    )


def update_customer_attributes(
    spark: SparkSession, base_dir: str, load_ts: datetime = NIGHTLY_LOAD_TS
) -> DataFrame:
    """Customer addresses and birthdays overwritten from staging, without inserts."""
    return warehouse.update_attributes(
        read_table(spark, base_dir, "d_customer"), _staged(spark, base_dir), warehouse.CUSTOMER_DIM, load_ts
    )


def write_resolved_orders(
    store: TableStore, wh: Warehouse, staged: DataFrame, load_ts: datetime
) -> dict[str, str]:
    """Write the staged orders, the three merged dimensions and the resolved fact rows.

    The three dimension merges are independent, so they are submitted as
    concurrent Spark jobs; the scheduler interleaves their stages.
    """
    spark = store.spark
    folders = {"staged_orders": store.write_version("staged_orders", staged)}
    staged = spark.read.parquet(folders["staged_orders"])

    def merge(spec: warehouse.DimensionSpec) -> dict[str, str]:
        merged = warehouse.merge_dimension(getattr(wh, spec.table), staged, spec, load_ts)
        return {
            spec.table: store.write_version(spec.table, merged.dimension),
            f"{spec.table}_quarantine": store.write_version(f"{spec.table}_quarantine", merged.quarantine),
        }

    with ThreadPoolExecutor(max_workers=len(warehouse.DIMENSIONS)) as pool:
        for written in pool.map(merge, warehouse.DIMENSIONS.values()):
            folders.update(written)
    dims = {party: spark.read.parquet(folders[spec.table]) for party, spec in warehouse.DIMENSIONS.items()}
    resolved = warehouse.resolve_fact_keys(staged, dims["customer"], dims["product"], dims["craftsman"])
    folders["resolved_orders"] = store.write_version("resolved_orders", resolved)
    return folders


def write_warehouse_load(
    store: TableStore, wh: Warehouse, staged: DataFrame, load_ts: datetime
) -> dict[str, str]:
    """Write a full warehouse load as unpublished versions and return their folders.

    Every intermediate that more than one later step reads (the staged
    orders, each merged dimension, the resolved fact rows) is written once and
    read back, so nothing upstream is computed twice and the lineage of the
    next step starts at files. Publishing the returned folders together makes
    the new warehouse current in one step.
    """
    folders = write_resolved_orders(store, wh, staged, load_ts)
    resolved = store.spark.read.parquet(folders["resolved_orders"])
    fact = warehouse.merge_order_fact(wh.f_order, resolved, load_ts)
    folders["f_order"] = store.write_version("f_order", fact.fact)
    folders["f_order_quarantine"] = store.write_version("f_order_quarantine", fact.quarantine)
    return folders


def load_warehouse(spark: SparkSession, base_dir: str, load_ts: datetime = NIGHTLY_LOAD_TS) -> DataFrame:
    """Consolidate, merge the dimensions and the fact; publish the new warehouse as one version."""
    store = new_store(spark, "load_warehouse")
    store.publish(write_warehouse_load(store, read_warehouse(spark, base_dir), _staged(spark, base_dir), load_ts))
    return store.read("f_order")


def nightly_load(spark: SparkSession, base_dir: str, load_ts: datetime = NIGHTLY_LOAD_TS) -> DataFrame:
    """End to end: staged table, new warehouse version, then the rebuilt customer report.

    The warehouse is published (all four tables at once) before the report is
    built from it, so a failure leaves the previously published warehouse and
    report readable.
    """
    store = new_store(spark, "nightly_load")
    store.publish(write_warehouse_load(store, read_warehouse(spark, base_dir), _staged(spark, base_dir), load_ts))
    refresh.publish_report(store, refresh.CUSTOMER_MART, report.customer_report(warehouse_from_store(store)))
    return store.read(refresh.CUSTOMER_MART)


def warehouse_from_store(store: TableStore) -> Warehouse:
    """The warehouse tables as last published in ``store``."""
    return Warehouse(**{name: store.read(name) for name in WAREHOUSE_TABLES})


def price_restatement(spark: SparkSession, base_dir: str) -> DataFrame:
    """Staged price changes and the past spend they would restate."""
    return warehouse.price_restatement(
        _staged(spark, base_dir), read_table(spark, base_dir, "d_product"), read_table(spark, base_dir, "f_order")
    )


# -- data quality ------------------------------------------------------------

def check_constraints(spark: SparkSession, base_dir: str) -> DataFrame:
    """NULLs and repeated values of every table's key column."""
    names = SOURCE_TABLES + WAREHOUSE_TABLES
    return quality.check_constraints({n: read_table(spark, base_dir, n) for n in names})


def completion_anomalies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fact orders whose completion date contradicts status or creation date."""
    return quality.completion_anomalies(read_table(spark, base_dir, "f_order"))


def stale_open_orders(spark: SparkSession, base_dir: str, as_of: date = LAST_LOAD_DATE) -> DataFrame:
    """Open orders at least sixty days old at the last load date."""
    return quality.stale_open_orders(read_table(spark, base_dir, "f_order"), as_of)


def status_value_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows per exact status value in each order table."""
    names = ["f_order", "craft_market_wide", "craft_market_orders_customers",
             "craft_market_orders", "craft_products_orders"]
    return quality.status_value_profile({n: read_table(spark, base_dir, n) for n in names})


def orphan_fact_references(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fact references that are NULL or point to no dimension row."""
    return quality.orphan_fact_references(read_warehouse(spark, base_dir))


def duplicate_business_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Business keys held by several dimension rows."""
    return quality.duplicate_business_keys(read_warehouse(spark, base_dir))


def business_key_variants(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customers stored under several spellings of one normalised name and email."""
    return quality.business_key_variants(read_table(spark, base_dir, "d_customer"))


def restated_periods(spark: SparkSession, base_dir: str, watermark: datetime = REPORT_WATERMARK) -> DataFrame:
    """Months whose report rows a refresh from the watermark restates."""
    return analytics.restated_periods(read_table(spark, base_dir, "f_order"), watermark)


# -- analytics ---------------------------------------------------------------

def monthly_platform_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    """Platform orders, buying customers, spend, fee and completed orders per month."""
    return analytics.monthly_platform_revenue(read_warehouse(spark, base_dir))


def product_type_monthly_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders, spend and median completion days per category and month."""
    return analytics.product_type_monthly_metrics(read_warehouse(spark, base_dir))


def customer_lifetime_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """All-time spend, fee, orders, median days and active span per customer."""
    return analytics.customer_lifetime_summary(read_warehouse(spark, base_dir))


def top_craftsmen_monthly(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten craftsmen with the highest spend in each month."""
    return analytics.top_craftsmen_monthly(read_warehouse(spark, base_dir))


def top_products_by_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    """The hundred most ordered products."""
    return analytics.top_products_by_orders(read_warehouse(spark, base_dir))


def products_bought_together(spark: SparkSession, base_dir: str) -> DataFrame:
    """For each product, the ten others whose customers overlap most with its own."""
    return baskets.products_bought_together(read_warehouse(spark, base_dir))


def report_spend_reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customers whose report spend differs from their fact spend (none when correct)."""
    return analytics.report_spend_reconciliation(read_warehouse(spark, base_dir))


def customer_cohort_retention(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customers per first-order month and how many order again later."""
    return analytics.customer_cohort_retention(read_warehouse(spark, base_dir))


def new_vs_returning_customers_monthly(spark: SparkSession, base_dir: str) -> DataFrame:
    """Buying customers per month, first-time and returning."""
    return analytics.new_vs_returning_customers_monthly(read_warehouse(spark, base_dir))


def completion_time_by_type(spark: SparkSession, base_dir: str) -> DataFrame:
    """Completion-day count, median, 90th percentile and mean per category."""
    return analytics.completion_time_by_type(read_warehouse(spark, base_dir))


def spend_at_order_time_price(spark: SparkSession, base_dir: str) -> DataFrame:
    """Spend per customer and month at the price valid when each order was placed."""
    return analytics.spend_at_order_time_price(
        read_warehouse(spark, base_dir), read_table(spark, base_dir, "d_product_price")
    )


def approx_median_completion_days(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate median completion days per customer and month."""
    return approximate.approx_median_completion_days(read_warehouse(spark, base_dir))


def approx_distinct_customers_monthly(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate distinct buying customers per month."""
    return approximate.approx_distinct_customers_monthly(read_table(spark, base_dir, "f_order"))


def approx_top_craftsmen(spark: SparkSession, base_dir: str) -> DataFrame:
    """Craftsmen with a large share of all orders, with their order counts."""
    return approximate.heavy_hitter_craftsmen(read_table(spark, base_dir, "f_order"))


def approx_completion_quantiles_by_type(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate completion-day deciles per category."""
    return approximate.approx_completion_quantiles_by_type(read_warehouse(spark, base_dir))


def link_customer_identities(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customer records of every source and the warehouse grouped into persons."""
    return identity.link_customer_identities({
        "source1": read_table(spark, base_dir, "craft_market_wide"),
        "source2": read_table(spark, base_dir, "craft_market_orders_customers"),
        "source3": read_table(spark, base_dir, "craft_market_customers"),
        "external": read_table(spark, base_dir, "external_customers"),
        "warehouse": read_table(spark, base_dir, "d_customer"),
    })


def completion_days_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predicted completion days for held-out done orders, from a model fit on the rest."""
    return model.completion_days_model(read_warehouse(spark, base_dir))
