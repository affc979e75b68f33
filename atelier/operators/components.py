"""Connected components of a graph whose edges are the rows of a table.

Every round hooks each node's larger neighbours to its smallest one, and then
its smaller neighbours likewise, until every component is a star around its
smallest node. The number of rounds grows with the logarithm of the longest
chain, and no step gathers a component, or the neighbours of one node, in one
memory: the smallest neighbour is a grouped minimum with partial aggregation.
The edges of a node with very many neighbours pass through one task of a join,
though, since Spark doesn't split a join whose other side is grouped on its key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from atelier.session import checkpointed


def _hook(edges: DataFrame) -> DataFrame:
    """``edges`` from a larger node ``a`` to a smaller ``b``, hooked to smallest neighbours."""
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
    larger = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
    least = larger.groupBy("a").agg(F.min("b").alias("least"))
    smaller = larger.join(least, "a").where("b != least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return smaller.unionByName(least.withColumnRenamed("least", "b")).distinct()


def _fingerprint(edges: DataFrame) -> Row:
    return edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, label)`` for every node with an edge; the label is the component's smallest node.

    ``edges`` has two columns of one orderable type. Loops and edges with a
    null end are ignored.
    """
    a, b = (F.col(c) for c in edges.columns)
    edges = edges.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"), (a != b).alias("apart"))
    edges = checkpointed(edges.where("apart").drop("apart").distinct())
    before, now = None, _fingerprint(edges)
    while before != now:
        edges = checkpointed(_hook(edges))
        before, now = now, _fingerprint(edges)
    stars = edges.select(F.col("a").alias("node"), F.col("b").alias("label"))
    return stars.unionByName(edges.select(F.col("b").alias("node"), F.col("b").alias("label")).distinct())
