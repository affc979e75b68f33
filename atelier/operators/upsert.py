"""Type-1 upserts and updates expressed as joins that produce a new snapshot.

``MERGE`` and ``UPDATE`` do not exist for plain Parquet tables, so a merge is a
left join of the target to the changes (matched rows take the new values,
others stay as they are) plus the change rows the target lacks. The left join
lets adaptive execution broadcast a small change set and leave the large
target unshuffled. Rows are restamped only when a value really differs,
compared NULL-safely, so reloading the same data changes nothing.
"""

from __future__ import annotations

from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from atelier.functions.measures import timestamp_literal
from atelier.session import written


def key_match(left: str, right: str, keys: list[str], null_safe: bool = True) -> Column:
    """Equality of ``keys`` between two aliased sides; NULL equals NULL when ``null_safe``."""
    parts = []
    for k in keys:
        a, b = F.col(f"{left}.{k}"), F.col(f"{right}.{k}")
        parts.append(a.eqNullSafe(b) if null_safe else a == b)
    return reduce(lambda x, y: x & y, parts)


def any_differs(values: list[str], new_prefix: str = "_new_") -> Column:
    """True when any value differs NULL-safely from its ``_new_`` counterpart."""
    return reduce(
        lambda a, b: a | b,
        [~F.col(v).eqNullSafe(F.col(f"{new_prefix}{v}")) for v in values],
    )


def single_version(changes: DataFrame, keys: list[str], values: list[str]) -> tuple[DataFrame, DataFrame]:
    """Split change rows into keys with one distinct value set and conflicting keys.

    Returns ``(singles, conflicts)``: ``singles`` has one row per key;
    ``conflicts`` lists every distinct value set of a key that has several.
    Keys compare NULL-safely because grouping treats NULLs as equal.

    A key has one value set when its smallest and largest are the same. That
    takes one aggregate, written once for all readers; only the rows of
    conflicting keys, usually few, are then looked at again.
    """
    version = F.struct(*values)
    keyed = written(
        changes.groupBy(*keys).agg(F.min(version).alias("_v"), F.max(version).alias("_last")).select(
            *keys, "_v", F.col("_v").eqNullSafe(F.col("_last")).alias("_single")
        ),
        "change-versions",
    )
    singles = keyed.where("_single").select(*keys, *[F.col(f"_v.{v}").alias(v) for v in values])
    conflict_keys = written(keyed.where("NOT _single").select(*keys), "conflicting-keys")
    distinct = changes.alias("d").join(
        conflict_keys.alias("k"), key_match("d", "k", keys), "left_semi"
    ).select(*keys, *values).distinct()
    counted = distinct.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_versions"))
    conflicts = distinct.alias("d").join(counted.alias("k"), key_match("d", "k", keys)).select(
        *[F.col(f"d.{c}").alias(c) for c in keys + values], "k.n_versions"
    )
    return singles, conflicts


def update_matched(
    target: DataFrame,
    changes: DataFrame,
    keys: list[str],
    values: list[str],
    load_ts: datetime | None = None,
    stamp_col: str = "load_dttm",
    null_safe: bool = True,
) -> DataFrame:
    """``UPDATE target SET values FROM changes WHERE keys match``.

    ``changes`` must hold at most one row per key. Matched target rows whose
    values differ take the new values (a new NULL overwrites) and, if
    ``load_ts`` is given, the new stamp; every other target row is unchanged
    and unmatched change rows are ignored.
    """
    renamed = changes.select(*keys, *[F.col(v).alias(f"_new_{v}") for v in values]).withColumn(
        "_matched", F.lit(True)
    )
    t, c = target.alias("t"), renamed.alias("c")
    joined = t.join(c, key_match("t", "c", keys, null_safe), "left")
    changed = F.coalesce(F.col("c._matched"), F.lit(False)) & any_differs(values)
    out = []
    for name in target.columns:
        if name in values:
            out.append(F.when(changed, F.col(f"_new_{name}")).otherwise(F.col(f"t.{name}")).alias(name))
        elif name == stamp_col and load_ts is not None:
            out.append(F.when(changed, timestamp_literal(load_ts)).otherwise(F.col(f"t.{name}")).alias(name))
        else:
            out.append(F.col(f"t.{name}").alias(name))
    return joined.select(*out)


def unmatched(changes: DataFrame, target: DataFrame, keys: list[str], null_safe: bool = True) -> DataFrame:
    """Change rows whose key the target does not hold."""
    return changes.alias("c").join(
        target.select(*keys).alias("t"), key_match("c", "t", keys, null_safe), "left_anti"
    )


def upserted(target: DataFrame, changes: DataFrame, key: str, stamp_col: str) -> DataFrame:
    """``target`` after an upsert of all ``changes``, as one lazy join.

    Changes have the target's columns and may repeat. A key with several
    value sets changes nothing. A row takes the stamp of its change only if
    another value differs.
    """
    values = [c for c in target.columns if c not in (key, stamp_col)]
    version = F.struct(*values)
    new = changes.groupBy(F.col(key).alias("_key")).agg(
        F.min(version).alias("_v"), F.max(version).alias("_last"), F.min(stamp_col).alias("_stamp")
    ).where(F.col("_v").eqNullSafe(F.col("_last"))).select(
        "_key", "_stamp", *[F.col(f"_v.{v}").alias(f"_new_{v}") for v in values], F.lit(True).alias("_changed")
    )
    joined = target.withColumn("_stored", F.lit(True)).join(new, F.col(key) == F.col("_key"), "full_outer")
    taken = F.col("_changed").isNotNull() & (F.col("_stored").isNull() | any_differs(values))
    columns = {key: F.coalesce(key, "_key"), stamp_col: F.when(taken, F.col("_stamp")).otherwise(F.col(stamp_col))}
    columns |= {v: F.when(taken, F.col(f"_new_{v}")).otherwise(F.col(v)) for v in values}
    return joined.select(*[columns[c].alias(c) for c in target.columns])


def insert_rows(target: DataFrame, rows: DataFrame) -> DataFrame:
    """``INSERT INTO target (columns of rows)``: columns that ``rows`` does not name become NULL."""
    return target.unionByName(rows, allowMissingColumns=True).select(*target.columns)
