"""Continuous source consolidation with Structured Streaming.

The four order tables are streams; their lookup tables are static, so every
conform step is a stream-static inner join that keeps no state. The union is
deduplicated over all 19 columns with ``dropDuplicates``, whose state holds
each distinct staged row once, on disk (RocksDB) instead of in the heap, and appended to the staged table by the file
sink, whose log makes each batch's files visible exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from atelier.plans.consolidation import (
    conform_external_source,
    conform_three_table_source,
    conform_two_table_source,
    conform_wide_source,
)
from atelier.schemas import STAGED_COLUMNS
from atelier.sources.tables import Sources

_STATE_STORE = "spark.sql.streaming.stateStore.providerClass"


def staged_order_stream(
    wide: DataFrame,
    orders_customers: DataFrame,
    orders: DataFrame,
    products_orders: DataFrame,
    lookups: Sources,
) -> DataFrame:
    """A stream of distinct staged rows from four order streams and static lookups."""
    conformed = [
        conform_wide_source(wide),
        conform_two_table_source(lookups.craft_market_masters_products, orders_customers),
        conform_three_table_source(orders, lookups.craft_market_craftsmans, lookups.craft_market_customers),
        conform_external_source(products_orders, lookups.external_customers),
    ]
    union = conformed[0]
    for df in conformed[1:]:
        union = union.unionByName(df)
    return union.dropDuplicates(STAGED_COLUMNS)


def append_staged(stream: DataFrame, staged_path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append the distinct staged rows to the Parquet table at ``staged_path``."""
    writer = (
        stream.writeStream.format("parquet")
        .option("path", staged_path)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    # a query keeps the settings that it starts with
    conf = stream.sparkSession.conf
    before = conf.get(_STATE_STORE)
    conf.set(_STATE_STORE, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    try:
        return writer.start()
    finally:
        conf.set(_STATE_STORE, before)
