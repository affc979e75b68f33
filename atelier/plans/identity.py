"""Link customer records from every source and the warehouse into persons.

Two records belong to one person when they share a normalised e-mail, or a
normalised name together with a birthday, directly or through other records.
Persons are the connected components of that relation.

Every record is linked to the smallest one that has the same key, so a key held
by many records costs one edge per record instead of one per pair.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from atelier.functions.text import nfc, normalise_email, normalise_name
from atelier.operators.components import connected_components


def customer_records(tables: dict[str, DataFrame]) -> DataFrame:
    """Detail rows of every record, as (source, customer_id, name, email, birthday)."""
    return reduce(DataFrame.unionByName, [
        df.select(
            F.lit(source).alias("source"), "customer_id",
            "customer_name", "customer_email", "customer_birthday",
        )
        for source, df in tables.items()
    ])


def match_keys(records: DataFrame) -> DataFrame:
    """Distinct (record, key) edges; a record without usable details has none."""
    rec = F.struct("source", "customer_id").alias("rec")
    email = normalise_email(nfc(F.col("customer_email")))
    name = normalise_name("customer_name")
    by_email = F.when(email.isNotNull(), F.concat(F.lit("e:"), email))
    by_name = F.when(
        name.isNotNull() & F.col("customer_birthday").isNotNull(),
        F.concat(F.lit("n:"), name, F.lit("|"), F.col("customer_birthday").cast("string")),
    )
    keyed = records.select(rec, F.explode(F.array(by_email, by_name)).alias("key"))
    return keyed.where(F.col("key").isNotNull()).distinct()


def link_customer_identities(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per (source, customer_id) record with the smallest record of its person."""
    records = customer_records(tables).where(F.col("customer_id").isNotNull())
    nodes = records.select(F.struct("source", "customer_id").alias("node")).distinct()
    keyed = match_keys(records)
    first = keyed.groupBy("key").agg(F.min("rec").alias("first"))
    labels = connected_components(keyed.join(first, "key").select("rec", "first"))
    person = F.coalesce("label", "node")
    return nodes.join(labels, "node", "left").select(
        F.col("node.source").alias("source"), F.col("node.customer_id").alias("customer_id"),
        person["source"].alias("cluster_source"), person["customer_id"].alias("cluster_customer_id"),
    )
