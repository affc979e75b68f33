"""The trie of all conversation prefixes: what conversations share from their first turn on.

A node is a distinct sequence of first turns, known by a digest that grows by
one term for each turn. The nodes are dealt to shards of a bounded size, each
conversation's own nodes together. A shard gives its digests slots by a minimal
perfect hash, keeps their sums in flat arrays and adds every node to its
parent, deepest first. What leaves a shard is grouped by the node that it goes
to and added there in the next step, so steps are as many as there are
branches on the way up, and no subtree has to fit in one task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from atelier.llm.words import mix
from atelier.session import written

#: Nodes of a shard, on average.
SHARD_NODES = 8192
#: A conversation's nodes stay together for so many turns.
SEGMENT = 2048


class Slots:
    """A minimal perfect hash of distinct pairs of 64-bit numbers; every answer is checked against the pair.

    Each level gives a slot to every pair that no other one meets there, and
    leaves the others to the next level.
    """

    def __init__(self, a: np.ndarray, b: np.ndarray):
        self.levels: list[tuple[np.ndarray, np.ndarray]] = []
        left, order = np.arange(len(a)), [np.zeros(0, np.int64)]
        while len(left):
            at = self._hash(a[left], b[left], len(self.levels), 2 * len(left))
            alone = np.bincount(at, minlength=2 * len(left))[at] == 1
            order.append(left[alone][np.argsort(at[alone])])
            held = np.zeros(2 * len(left), bool)
            held[at[alone]] = True
            self.levels.append((held, np.cumsum(held) - 1 + len(a) - len(left)))
            left = left[~alone]
        #: The pair that each slot belongs to.
        self.order = np.concatenate(order)
        self.a, self.b = a[self.order], b[self.order]

    @staticmethod
    def _hash(a: np.ndarray, b: np.ndarray, level: int, size: int) -> np.ndarray:
        return (mix(a.view(np.uint64) ^ mix(b.view(np.uint64) + np.uint64(level))) % np.uint64(size)).astype(np.int64)

    def find(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """The slot of each pair, -1 for one that has none."""
        found, left = np.full(len(a), -1), np.arange(len(a))
        for level, (held, slots) in enumerate(self.levels):
            at = self._hash(a[left], b[left], level, len(held))
            met, slot = left[held[at]], slots[at[held[at]]]
            same = (self.a[slot] == a[met]) & (self.b[slot] == b[met])
            found[met[same]] = slot[same]
            left = left[~held[at]]
        return found


@dataclass(frozen=True)
class Trie:
    """``nodes``, and for each conversation the node where it ``ends``; ``a`` and ``b`` name a node."""

    nodes: DataFrame
    ends: DataFrame


def _prefixes(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """One row per conversation and prefix, from the empty one on."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    hashed = turns.where(F.col("conv_id").isNotNull()).select(
        F.col("conv_id").cast("bigint").alias("conv_id"), "turn", F.length(text).cast("bigint").alias("characters"),
        F.xxhash64(F.lit(1), role, text).alias("x"), F.xxhash64(F.lit(2), role, text).alias("y"),
    )
    turn = Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), "x", "y")
    numbered = hashed.withColumn("depth", F.row_number().over(turn).cast("bigint"))
    terms = numbered.withColumn("p", F.xxhash64(F.lit(1), "depth", "x", "y")).withColumn("q", F.xxhash64(F.lit(2), "depth", "x", "y"))
    so_far = Window.partitionBy("conv_id").orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)
    found = terms.select(
        "conv_id", "depth", "characters", F.bit_xor("p").over(so_far).alias("a"), F.bit_xor("q").over(so_far).alias("b"), "p", "q",
        F.count("*").over(Window.partitionBy("conv_id")).alias("turns"),
    ).select("*", F.col("a").bitwiseXOR(F.col("p")).alias("parent_a"), F.col("b").bitwiseXOR(F.col("q")).alias("parent_b"))
    zero = F.lit(0).cast("bigint")
    empty = [zero.alias(c) for c in ("depth", "characters", "a", "b", "p", "q")]
    none = [F.lit(None).cast("bigint").alias(c) for c in ("parent_a", "parent_b")]
    found = written(found, "prefixes")
    result = found.unionByName(found.where("depth = 1").select("conv_id", "turns", *empty, *none))
    if conversations is not None:
        ids = conversations.select(F.col("conv_id").cast("bigint").alias("conv_id")).where("conv_id is not null").distinct()
        silent = ids.join(found.where("depth = 1"), "conv_id", "left_anti")
        result = result.unionByName(silent.select("conv_id", zero.alias("turns"), *empty, *none))
    return result


def _distinct_nodes(prefixes: DataFrame) -> DataFrame:
    """One row per node; two different prefixes under one digest would be an error."""
    once = lambda c: F.min(c).alias(c)
    nodes = prefixes.groupBy("a", "b").agg(
        once("conv_id"), once("depth"), once("parent_a"), once("parent_b"), once("characters"),
        F.count("*").alias("n_convs"), F.count_if(F.col("depth") == F.col("turns")).alias("n_ends"),
        # the longest conversation through a node; its other nodes go to the same shard
        F.max(F.shiftleft("turns", 32) + F.crc32(F.col("conv_id").cast("string"))).alias("longest"),
        ((F.min("p") != F.max("p")) | (F.min("depth") != F.max("depth"))).alias("mixed"),
    )
    clash = F.raise_error(F.lit("two prefixes share a digest")).cast("bigint")
    return nodes.withColumn("n_convs", F.when(F.col("mixed"), clash).otherwise(F.col("n_convs"))).drop("mixed")


def accumulate(nodes: pa.Table, arrivals: pa.Table) -> pa.Table:
    """Add what arrives at a shard's nodes to them and to all nodes above them in the shard."""
    column = lambda table, name: table[name].to_numpy()
    slots = Slots(column(nodes, "a"), column(nodes, "b"))
    order = slots.order
    up_a, up_b = (pa.compute.fill_null(nodes[c], 0).to_numpy()[order] for c in ("parent_a", "parent_b"))
    depth = column(nodes, "depth")[order]
    parent = np.where(depth > 0, slots.find(up_a, up_b), -1)
    at = slots.find(column(arrivals, "a"), column(arrivals, "b"))
    size = len(order)
    leaves, saved, children, fresh = (np.zeros(size, np.int64) for _ in range(4))
    for total, name in ((leaves, "n_leaves"), (saved, "saved"), (children, "n_children"), (fresh, "fresh")):
        np.add.at(total, at, column(arrivals, name))
    inside = parent >= 0
    np.add.at(children, parent[inside], fresh[inside])
    by_depth = np.argsort(-depth, kind="stable")
    for level in np.split(by_depth, np.flatnonzero(np.diff(depth[by_depth])) + 1):
        level = level[inside[level]]
        np.add.at(leaves, parent[level], leaves[level])
        np.add.at(saved, parent[level], saved[level])
    kept = (leaves != 0) | (saved != 0) | (children != 0) | (fresh != 0)
    leaving = (kept & ~inside & (depth > 0))[kept]
    return pa.table({
        "a": slots.a[kept], "b": slots.b[kept], "n_leaves": leaves[kept], "saved": saved[kept], "n_children": children[kept],
        "fresh": fresh[kept], "up_a": pa.array(up_a[kept], mask=~leaving), "up_b": pa.array(up_b[kept], mask=~leaving),
    })


def _sums(nodes: DataFrame) -> DataFrame:
    """Leaves, saved characters and children of every node, with those of its whole subtree."""
    zero = F.lit(0).cast("bigint")
    leaf = (F.col("n_ends") == F.col("n_convs")).cast("bigint")
    arrivals = nodes.select(
        "shard", "a", "b", leaf.alias("n_leaves"), ((F.col("n_convs") - 1) * F.col("characters")).alias("saved"),
        zero.alias("n_children"), (zero + 1).alias("fresh"),
    )
    table = nodes.select("shard", "a", "b", "parent_a", "parent_b", "depth")
    steps = []
    while True:
        held = table if not steps else table.join(arrivals.select("shard").distinct(), "shard", "left_semi")
        step = held.groupBy("shard").cogroup(arrivals.groupBy("shard")).applyInArrow(
            accumulate, "a long, b long, n_leaves long, saved long, n_children long, fresh long, up_a long, up_b long"
        )
        step = written(step, "subtree-sums")
        steps.append(step)
        leaving = step.where("up_a is not null").groupBy(F.col("up_a").alias("a"), F.col("up_b").alias("b")).agg(
            *[F.sum(c).alias(c) for c in ("n_leaves", "saved")], F.sum("fresh").alias("n_children"), zero.alias("fresh")
        )
        arrivals = written(leaving.join(table.select("shard", "a", "b"), ["a", "b"]), "arrivals")
        if arrivals.isEmpty():
            break
    together = reduce(DataFrame.unionByName, steps)
    return together.groupBy("a", "b").agg(*[F.sum(c).alias(c) for c in ("n_leaves", "saved", "n_children")])


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> Trie:
    """The trie of the conversations in ``turns`` (conv_id, turn, role, text).

    Turns are in the order of ``turn``, null first; those that tie are in the
    order of a checksum of role and text. A null role or text counts as empty,
    and a turn without conv_id belongs to no conversation. ``conversations``
    adds the ids of conversations that have no turns. Every conversation
    starts at the root, of depth 0. Nodes have these columns: ``a`` and ``b``,
    ``conv_id`` (the smallest that starts with the prefix), ``depth``,
    ``parent_conv_id``, ``n_convs``, ``n_children``, ``n_leaves`` (nodes
    without children in the subtree, itself included) and ``saved``: how many
    characters of the subtree need not be processed again, for each node those
    of its last text times all conversations but one. Without conversations
    there are no nodes. Other columns may have any name.
    """
    prefixes = _prefixes(turns, conversations)
    nodes = written(_distinct_nodes(prefixes), "trie-nodes")
    shards = F.lit(nodes.count() // SHARD_NODES + 1)
    together = F.xxhash64("longest", F.floor(F.col("depth") / SEGMENT))
    placed = nodes.withColumn("shard", F.pmod(together, shards))
    above = nodes.select(F.col("a").alias("parent_a"), F.col("b").alias("parent_b"), F.col("conv_id").alias("parent_conv_id"))
    found = nodes.join(_sums(placed), ["a", "b"]).join(above, ["parent_a", "parent_b"], "left")
    columns = ["a", "b", "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved"]
    return Trie(found.select(*columns), prefixes.where("depth = turns").select("a", "b", "conv_id"))


def joined_digests(rows: DataFrame, keys: list[str], value: str) -> DataFrame:
    """Per group the SHA-256, in hex, of its values in ascending order with commas between them.

    ``keys`` and ``value`` are whole numbers. Values are read in order and
    never held together, so a group may have any size.
    """
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, state = None, None
        for batch in batches:
            columns = [batch[k].to_numpy() for k in keys]
            starts = np.flatnonzero(reduce(np.logical_or, [np.diff(c, prepend=c[:1] - 1) != 0 for c in columns])) if len(batch) else []
            values, done = batch[value].to_pylist(), []
            for begin, end in zip(starts, [*starts[1:], len(batch)]):
                here = tuple(int(c[begin]) for c in columns)
                if here != group:
                    done += [(*group, state.hexdigest())] if group else []
                    group, state = here, hashlib.sha256()
                else:
                    state.update(b",")
                state.update(",".join(map(str, values[begin:end])).encode())
            if done:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done)], names=[*keys, "sha256"])
        if group:
            yield pa.RecordBatch.from_arrays([pa.array([v]) for v in (*group, state.hexdigest())], names=[*keys, "sha256"])

    numbers = rows.select(*[F.col(c).cast("bigint").alias(c) for c in (*keys, value)])
    ordered = numbers.repartition(*keys).sortWithinPartitions(*keys, value)
    return ordered.mapInArrow(digest, ", ".join(f"{k} bigint" for k in keys) + ", sha256 string")
