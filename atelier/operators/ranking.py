"""Ranking operators: rank by count within a group, and the top value per group."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

TIES_FIRST = "first"
TIES_ALL = "all"


def rank_by_count(counts: DataFrame, key: str, count_col: str, rank_col: str) -> DataFrame:
    """``RANK() OVER (PARTITION BY key ORDER BY count DESC)``: ties share a rank, gaps follow.

    The input is already aggregated to one row per (key, value), so a window
    partition holds one group's distinct values, never its raw rows.
    """
    window = Window.partitionBy(key).orderBy(F.col(count_col).desc())
    return counts.withColumn(rank_col, F.rank().over(window).cast("bigint"))


def top_per_group(
    counts: DataFrame, key: str, value: str, count_col: str, ties: str = TIES_FIRST
) -> DataFrame:
    """The most frequent value per key, as ``(key, value)``.

    ``ties='first'`` keeps one value per key: the largest count, then the
    smallest value, with a NULL value after every non-NULL one. It is a plain
    aggregate (``min`` over a struct), so it combines partially before the
    shuffle instead of sorting each group. ``ties='all'`` keeps every value
    tied for the largest count.
    """
    if ties == TIES_FIRST:
        best = counts.groupBy(key).agg(
            F.min(
                F.struct(
                    (-F.col(count_col)).alias("neg_count"),
                    F.col(value).isNull().alias("is_null"),
                    F.col(value).alias("value"),
                )
            ).alias("best")
        )
        return best.select(key, F.col("best.value").alias(value))
    if ties == TIES_ALL:
        largest = counts.groupBy(key).agg(F.max(count_col).alias("_largest"))
        return (
            counts.join(largest, key)
            .where(F.col(count_col) == F.col("_largest"))
            .select(key, value)
        )
    raise ValueError(f"ties must be '{TIES_FIRST}' or '{TIES_ALL}', not {ties!r}")
