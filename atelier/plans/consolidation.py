"""Source consolidation: four differently shaped order systems into one staged table.

Each source is conformed to the 19 staged columns with inner equi-joins to its
lookup tables, the four results are unioned by name, and rows equal in every
column are kept once. Deduplication is a single hash aggregate over all
columns, which removes repeated rows map-side before the one shuffle. The
audits below report what the joins lose and how the sources overlap.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from atelier.functions.measures import CANONICAL_STATUSES, STATUS_DONE
from atelier.schemas import (
    CRAFTSMAN_COLUMNS,
    CUSTOMER_COLUMNS,
    ORDER_COLUMNS,
    PRODUCT_COLUMNS,
    STAGED_COLUMNS,
)
from atelier.sources.tables import Sources

SOURCE1, SOURCE2, SOURCE3, EXTERNAL = "source1", "source2", "source3", "external"
SOURCE_NAMES = [SOURCE1, SOURCE2, SOURCE3, EXTERNAL]


def _take(alias: str, columns: list[str]) -> list[Column]:
    return [F.col(f"{alias}.{c}").alias(c) for c in columns]


def _staged(df: DataFrame) -> DataFrame:
    return df.select(*STAGED_COLUMNS)


def conform_wide_source(wide: DataFrame) -> DataFrame:
    """Source 1 already holds whole order rows: take the 19 columns in staged order."""
    return _staged(wide)


def conform_two_table_source(masters_products: DataFrame, orders_customers: DataFrame) -> DataFrame:
    """Source 2: attach craftsman and product details by product and craftsman together."""
    o, m = orders_customers.alias("o"), masters_products.alias("m")
    joined = o.join(
        m,
        (F.col("o.product_id") == F.col("m.product_id"))
        & (F.col("o.craftsman_id") == F.col("m.craftsman_id")),
    )
    return _staged(joined.select(
        *_take("o", ORDER_COLUMNS), *_take("m", CRAFTSMAN_COLUMNS),
        *_take("m", PRODUCT_COLUMNS), *_take("o", CUSTOMER_COLUMNS),
    ))


def conform_three_table_source(
    orders: DataFrame, craftsmen: DataFrame, customers: DataFrame
) -> DataFrame:
    """Source 3: attach the craftsman and the customer to each order."""
    o, c, u = orders.alias("o"), craftsmen.alias("c"), customers.alias("u")
    joined = o.join(c, F.col("o.craftsman_id") == F.col("c.craftsman_id")).join(
        u, F.col("o.customer_id") == F.col("u.customer_id")
    )
    return _staged(joined.select(
        *_take("o", ORDER_COLUMNS), *_take("c", CRAFTSMAN_COLUMNS),
        *_take("o", PRODUCT_COLUMNS), *_take("u", CUSTOMER_COLUMNS),
    ))


def conform_external_source(products_orders: DataFrame, customers: DataFrame) -> DataFrame:
    """External company: attach the customer to each order; its ids stay as they are."""
    o, u = products_orders.alias("o"), customers.alias("u")
    joined = o.join(u, F.col("o.customer_id") == F.col("u.customer_id"))
    return _staged(joined.select(
        *_take("o", ORDER_COLUMNS), *_take("o", CRAFTSMAN_COLUMNS),
        *_take("o", PRODUCT_COLUMNS), *_take("u", CUSTOMER_COLUMNS),
    ))


def conformed_sources(src: Sources) -> dict[str, DataFrame]:
    """The four conformed sources by name."""
    return {
        SOURCE1: conform_wide_source(src.craft_market_wide),
        SOURCE2: conform_two_table_source(
            src.craft_market_masters_products, src.craft_market_orders_customers
        ),
        SOURCE3: conform_three_table_source(
            src.craft_market_orders, src.craft_market_craftsmans, src.craft_market_customers
        ),
        EXTERNAL: conform_external_source(src.craft_products_orders, src.external_customers),
    }


def union_distinct(frames: list[DataFrame]) -> DataFrame:
    """``q1 UNION q2 ...``: bag union by name, then each distinct row once (NULL equals NULL)."""
    return reduce(DataFrame.unionByName, frames).distinct()


def consolidate_sources(src: Sources) -> DataFrame:
    """The deduplicated union of the four conformed sources."""
    return union_distinct(list(conformed_sources(src).values()))


def delivered_rows(src: Sources) -> DataFrame:
    """The consolidated rows with ``sources``, the names of the sources that hold each, e.g. ``external+source1``."""
    tagged = reduce(DataFrame.unionByName, [
        df.withColumn("_source", F.lit(name)) for name, df in conformed_sources(src).items()
    ])
    names = sorted(SOURCE_NAMES)
    flags = tagged.groupBy(*STAGED_COLUMNS).agg(
        *[F.bool_or(F.col("_source") == name).alias(f"_{name}") for name in names]
    )
    return flags.select(
        *STAGED_COLUMNS,
        F.concat_ws("+", *[F.when(F.col(f"_{name}"), F.lit(name)) for name in names]).alias("sources"),
    )


def order_sources(src: Sources) -> DataFrame:
    """The sources whose conformed rows hold each order: distinct (order_id, source)."""
    return reduce(DataFrame.unionByName, [
        df.select("order_id", F.lit(name).alias("source")) for name, df in conformed_sources(src).items()
    ]).distinct()


def _lost(driving: DataFrame, lookup: DataFrame, keys: list[str], source: str, lost_on: str) -> DataFrame:
    condition = reduce(
        lambda a, b: a & b, [driving[k] == lookup[k] for k in keys]
    )
    return (
        driving.join(lookup.select(*keys), condition, "left_anti")
        .select(F.lit(source).alias("source"), F.lit(lost_on).alias("lost_on"), "order_id")
    )


def lost_rows(src: Sources) -> DataFrame:
    """Every driving order row an inner source join drops, with the lookup it misses."""
    checks = [
        _lost(src.craft_market_orders_customers, src.craft_market_masters_products,
              ["product_id", "craftsman_id"], SOURCE2, "craftsman_product"),
        _lost(src.craft_market_orders, src.craft_market_craftsmans, ["craftsman_id"], SOURCE3, "craftsman"),
        _lost(src.craft_market_orders, src.craft_market_customers, ["customer_id"], SOURCE3, "customer"),
        _lost(src.craft_products_orders, src.external_customers, ["customer_id"], EXTERNAL, "customer"),
    ]
    return reduce(DataFrame.unionByName, checks)


def join_loss_audit(src: Sources) -> DataFrame:
    """Rows lost per source, missing lookup and order id (repeated rows counted)."""
    return lost_rows(src).groupBy("source", "lost_on", "order_id").agg(
        F.count(F.lit(1)).alias("n_rows")
    )


def source_overlap(src: Sources) -> DataFrame:
    """Distinct orders per set of sources that deliver them, e.g. ``source1+source3``."""
    tagged = reduce(DataFrame.unionByName, [
        df.select("order_id", F.lit(name).alias("source")).distinct()
        for name, df in conformed_sources(src).items()
    ])
    per_order = tagged.groupBy("order_id").agg(
        F.concat_ws("+", F.array_sort(F.collect_set("source"))).alias("sources")
    )
    return per_order.groupBy("sources").agg(F.count(F.lit(1)).alias("n_orders"))


def consolidation_reconciliation(src: Sources) -> DataFrame:
    """Rows read, conformed, lost and kept per source, plus an ``all`` row."""
    driving = {
        SOURCE1: src.craft_market_wide,
        SOURCE2: src.craft_market_orders_customers,
        SOURCE3: src.craft_market_orders,
        EXTERNAL: src.craft_products_orders,
    }
    conformed = conformed_sources(src)
    lost = _lost_driving_rows(src)
    zero = F.lit(0).cast("bigint")
    parts = []
    for name in SOURCE_NAMES:
        parts.append(driving[name].select(F.lit(name).alias("source"),
                                          F.lit(1).cast("bigint").alias("rows_read"),
                                          zero.alias("rows_conformed"), zero.alias("rows_lost"),
                                          zero.alias("distinct_conformed")))
        parts.append(conformed[name].select(F.lit(name).alias("source"), zero.alias("rows_read"),
                                            F.lit(1).cast("bigint").alias("rows_conformed"),
                                            zero.alias("rows_lost"), zero.alias("distinct_conformed")))
        parts.append(conformed[name].distinct().select(
            F.lit(name).alias("source"), zero.alias("rows_read"), zero.alias("rows_conformed"),
            zero.alias("rows_lost"), F.lit(1).cast("bigint").alias("distinct_conformed")))
    parts.append(lost.select("source", zero.alias("rows_read"), zero.alias("rows_conformed"),
                             F.lit(1).cast("bigint").alias("rows_lost"), zero.alias("distinct_conformed")))
    counted = reduce(DataFrame.unionByName, parts)
    metrics = ["rows_read", "rows_conformed", "rows_lost", "distinct_conformed"]
    per_source = counted.groupBy("source").agg(*[F.sum(m).cast("bigint").alias(m) for m in metrics])
    # sources without any row still get a row of zeros
    names = counted.sparkSession.createDataFrame([(n,) for n in SOURCE_NAMES], "source string")
    per_source = names.join(per_source, "source", "left").select(
        "source", *[F.coalesce(F.col(m), zero).alias(m) for m in metrics]
    )
    total = per_source.agg(
        F.lit("all").alias("source"),
        *[F.sum(m).cast("bigint").alias(m) for m in metrics[:3]],
    ).join(
        union_distinct(list(conformed.values())).agg(
            F.count(F.lit(1)).alias("distinct_conformed")
        ).withColumn("source", F.lit("all")),
        "source",
    )
    return per_source.unionByName(total.select("source", *metrics))


def _lost_driving_rows(src: Sources) -> DataFrame:
    """Driving rows (not order ids) that miss at least one lookup, each counted once."""
    o = src.craft_market_orders
    source3_lost = o.join(src.craft_market_craftsmans.select("craftsman_id"), "craftsman_id", "left_anti") \
        .unionByName(
            o.join(src.craft_market_craftsmans.select("craftsman_id"), "craftsman_id", "left_semi")
             .join(src.craft_market_customers.select("customer_id"), "customer_id", "left_anti")
        )
    return reduce(DataFrame.unionByName, [
        _lost(src.craft_market_orders_customers, src.craft_market_masters_products,
              ["product_id", "craftsman_id"], SOURCE2, "").select("source"),
        source3_lost.select(F.lit(SOURCE3).alias("source")),
        _lost(src.craft_products_orders, src.external_customers, ["customer_id"], EXTERNAL, "").select("source"),
    ])


def _differs(column: str) -> Column:
    """True when the group's values of ``column`` are not all equal, NULL equal to NULL."""
    present = F.count(F.col(column))
    total = F.count(F.lit(1))
    mixed_null = (present > 0) & (present < total)
    return mixed_null | (F.min(column) != F.max(column))


def source_key_conflicts(staged: DataFrame) -> DataFrame:
    """Order ids that the staged table holds in more than one differing version.

    A cheap hash aggregate first finds the ids with several rows; only their
    rows go through the per-column comparison, whose string minimum and
    maximum need a sort-based aggregate.
    """
    repeated = staged.groupBy("order_id").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
    candidates = staged.join(repeated.select("order_id"), "order_id", "left_semi")
    versions = candidates.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("n_versions"),
        F.array_compact(F.array(*[
            F.when(_differs(c), F.lit(c)) for c in STAGED_COLUMNS if c != "order_id"
        ])).alias("differing_columns"),
    )
    return versions.where(F.col("n_versions") > 1)


VALIDATION_RULES = ["status", "dates", "done_open", "price"]


def validation_failures(staged: DataFrame) -> DataFrame:
    """Staged rows with the names of the rules they fail (empty when valid)."""
    status = F.col("order_status")
    created, completed = F.col("order_created_date"), F.col("order_completion_date")
    price = F.col("product_price")
    rules = {
        "status": ~F.coalesce(status.isin(*CANONICAL_STATUSES), F.lit(False)),
        "dates": F.coalesce(completed < created, F.lit(False)),
        "done_open": F.coalesce((status == F.lit(STATUS_DONE)) & completed.isNull(), F.lit(False)),
        "price": price.isNull() | (price < 0),
    }
    failed = F.array_compact(F.array(*[F.when(rules[r], F.lit(r)) for r in VALIDATION_RULES]))
    return staged.withColumn("failed", failed)


def validate_staged_orders(staged: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(each distinct failing row with its failed rules, the passing rows unchanged).

    Rules are evaluated row by row in one pass; only the failing rows, a small
    share, are deduplicated.
    """
    checked = validation_failures(staged)
    quarantine = checked.where(F.size("failed") > 0).distinct()
    passed = checked.where(F.size("failed") == 0).drop("failed")
    return quarantine, passed
