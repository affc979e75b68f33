"""Table scans with declared schemas, and the warehouse and source bundles."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from atelier.schemas import SCHEMAS, SOURCE_TABLES


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one table stored as ``<base_dir>/<name>.parquet`` with its declared schema.

    A declared schema avoids footer inference on every file and keeps the
    columns' types fixed; Parquet still prunes columns and pushes filters.
    """
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))


@dataclass(frozen=True)
class Warehouse:
    """The star schema: one fact and three type-1 dimensions."""

    f_order: DataFrame
    d_customer: DataFrame
    d_product: DataFrame
    d_craftsman: DataFrame

    def replace(self, **tables: DataFrame) -> "Warehouse":
        return Warehouse(**{**self.__dict__, **tables})

    def tables(self) -> dict[str, DataFrame]:
        return dict(self.__dict__)


@dataclass(frozen=True)
class Sources:
    """The eight raw source tables of the four order systems."""

    craft_market_wide: DataFrame
    craft_market_masters_products: DataFrame
    craft_market_orders_customers: DataFrame
    craft_market_orders: DataFrame
    craft_market_craftsmans: DataFrame
    craft_market_customers: DataFrame
    craft_products_orders: DataFrame
    external_customers: DataFrame


def read_warehouse(spark: SparkSession, base_dir: str) -> Warehouse:
    return Warehouse(
        f_order=read_table(spark, base_dir, "f_order"),
        d_customer=read_table(spark, base_dir, "d_customer"),
        d_product=read_table(spark, base_dir, "d_product"),
        d_craftsman=read_table(spark, base_dir, "d_craftsman"),
    )


def read_sources(spark: SparkSession, base_dir: str) -> Sources:
    return Sources(**{name: read_table(spark, base_dir, name) for name in SOURCE_TABLES})
