"""Cut a corpus into shards of equal bytes by a histogram sort.

Documents are ordered by a hash of their text, and by one of their id within
equal texts. The boundaries between shards are found by counting, over all
partitions, the exact bytes below candidate keys, and by refining the
candidates only where a boundary is still too far off. Then every document
goes to its place in one exchange. Copies of a text stay in one shard unless
they are too many for equal shards.
"""

from __future__ import annotations

import math
from bisect import bisect_left, bisect_right
from collections import defaultdict

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from atelier.session import run_dir

_KEY_BITS, _TEXT_BITS, _STEP_BITS = 62, 40, 12

#: Bytes that one task orders; a shard is cut into as many parts, but at least ``LEAST_PARTS``.
PART_BYTES = 1 << 30
LEAST_PARTS = 16


def document_size(text: str = "text") -> Column:
    """UTF-8 bytes, and one for a separator; null counts as empty."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("bigint") + 1


def _key(text: str) -> Column:
    of_text = F.shiftleft(F.shiftrightunsigned(F.xxhash64(text), 64 - _TEXT_BITS), _KEY_BITS - _TEXT_BITS)
    return of_text.bitwiseOR(F.shiftrightunsigned(F.xxhash64("doc_id"), 64 - _KEY_BITS + _TEXT_BITS))


def _first_bits(parts: int) -> int:
    return max(_STEP_BITS, math.ceil(math.log2(8 * parts)))


def _boundaries(keyed: DataFrame, parts: int, per_shard: int, tolerance: float) -> list[tuple[int, int]]:
    """Keys that cut the rows into ``parts`` of equal bytes, each with the number of rows below it.

    Only ends of shards must meet ``tolerance``, a share of a shard's bytes.
    Ends of parts within a shard may be off by half a part.
    """
    edges = {(0, 0, 0)}  # candidate keys, each with the exact bytes and rows below it
    shift, inside = _KEY_BITS, {0: (0, 0)}  # ranges to look into (keys without their last bits), with what lies below
    found = [(0, 0)] * (parts - 1)
    while inside:
        finer = max(0, shift - (_first_bits(parts) if shift == _KEY_BITS else _STEP_BITS))
        rows = keyed.where(F.shiftright("key", shift).isin(list(inside)))
        cells = defaultdict(list)
        for cell, size, n in sorted(rows.groupBy(F.shiftright("key", finer)).agg(F.sum("size"), F.count("*")).collect()):
            cells[cell >> (shift - finer)].append((cell, size, n))
        for outer, counted in cells.items():
            size_below, n_below = inside[outer]
            for cell, size, n in counted:
                edges.add((cell << finer, size_below, n_below))
                size_below, n_below = size_below + size, n_below + n
                edges.add(((cell + 1) << finer, size_below, n_below))
        known = sorted(edges)
        sums = [size for _, size, _ in known]
        inside = {}
        for i in range(1, parts if sums[-1] else 1):
            sought = sums[-1] * i / parts
            low, high = known[(at := bisect_left(sums, sought)) - 1], known[at]
            near = low if sought - low[1] < high[1] - sought else high
            found[i - 1] = near[0], near[2]
            allowed = sums[-1] / parts * (tolerance * per_shard if i % per_shard == 0 else 0.5)
            if abs(near[1] - sought) > allowed and finer:
                inside[low[0] >> finer] = low[1:]
        shift = finer
    return found


def _numbers(values: list[int]) -> Column:
    """A constant array, which the optimizer folds into one literal however long it is."""
    return F.split(F.lit(",".join(map(str, values))), ",").cast("array<bigint>")


def _placed(rows: DataFrame, keyed: DataFrame, shards: int, tolerance: float) -> DataFrame:
    """``rows``, which have a ``key`` and a ``doc_id``, with their shard and their slot in it."""
    total = keyed.agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0]
    per_shard = max(LEAST_PARTS, math.ceil(total / shards / PART_BYTES))
    parts = shards * per_shard
    bounds = _boundaries(keyed, parts, per_shard, tolerance)
    keys, before = [key for key, _ in bounds], [0, *(n for _, n in bounds)]
    shift = _KEY_BITS - _first_bits(parts)
    passed = [bisect_right(keys, cell << shift) for cell in range((1 << _first_bits(parts)) + 1)]
    cell = F.shiftright("key", shift).cast("int")
    least, most = F.get(_numbers(passed), cell), F.get(_numbers(passed), cell + 1)
    within = F.slice(_numbers(keys), least.cast("int") + 1, (most - least).cast("int"))
    part = (least + F.size(F.filter(within, lambda k: k <= F.col("key")))).cast("int")
    ordered = Window.partitionBy("part").orderBy("key", "doc_id")
    shard = F.floor(F.col("part") / per_shard).cast("int")
    first = F.get(_numbers(before), F.col("part")) - F.get(_numbers(before), shard * per_shard)
    return rows.withColumn("part", part).withColumns({"shard": shard, "slot": first + F.row_number().over(ordered) - 1})


def _keyed(docs: DataFrame, text: str) -> DataFrame:
    """Key, size and checksum of every document, written once."""
    path = run_dir(docs.sparkSession, "shard-keys")
    checksum = F.crc32(F.coalesce(text, F.lit("")))
    docs.select("doc_id", document_size(text).alias("size"), checksum.alias("text_crc32"), _key(text).alias("key")).write.parquet(path)
    return docs.sparkSession.read.parquet(path)


def shard_plan(docs: DataFrame, shards: int = 16, tolerance: float = 0.01, text: str = "text") -> DataFrame:
    """Where every document goes, without its text.

    Returns doc_id, size (UTF-8 bytes and one), text_crc32, shard (from 0) and
    slot, its place within the shard, without gaps. Shards differ in bytes by
    ``tolerance`` of a shard, or by one document if that is larger. Null texts
    count as empty; repeated rows have slots of their own.
    """
    keyed = _keyed(docs, text)
    return _placed(keyed, keyed, shards, tolerance).select("doc_id", "size", "text_crc32", "shard", "slot")


def shard_documents(docs: DataFrame, shards: int = 16, tolerance: float = 0.01, text: str = "text") -> DataFrame:
    """The documents with all their columns, and ``shard`` and ``slot``, which replace columns of those names."""
    rows = docs.select(F.struct(*docs.columns).alias("row"), "doc_id", _key(text).alias("key"))
    placed = _placed(rows, _keyed(docs, text), shards, tolerance)
    return placed.select(*(f"row.{c}" for c in docs.columns if c not in ("shard", "slot")), "shard", "slot")
