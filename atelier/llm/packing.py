"""Tokenise documents and pack them into sequences of a fixed length, with hardly any space left.

A packing depends only on how many pieces there are of each length. From this
histogram the plan is made: combinations of a few lengths that fill a sequence
exactly are enumerated, non-negative least squares says how often to repeat
each one, these counts are rounded down, and what remains is packed one
combination at a time, the fullest first. Pieces of equal length are
interchangeable, so each finds its place from its rank among them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from atelier.llm.words import text_slices
from atelier.session import written

#: Distinct words that a worker remembers the tokens of. When there are more, it keeps those met again.
VOCABULARY = 700_000
#: Combinations tried for each longest length.
PATTERNS = 24

_MARK = "0"
_encoders: dict[str, Encoder] = {}


class Encoder:
    """Token ids of whole texts. Each distinct word is encoded once if the tokenizer never joins words."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        encode = lambda text: self.tokenizer.encode(text, add_special_tokens=False).ids
        self.mark = encode(_MARK)
        self.by_word = len(self.mark) == 1 and encode(f" a \n{_MARK} b") == encode("a") + self.mark + encode("b")
        self.known: dict[str, int] = {}
        self.ids, self.ends, self.met = np.zeros(0, np.uint32), np.zeros(1, np.int64), np.zeros(0, np.int64)

    def _forget(self) -> None:
        """Keep words met more than once since the last time, if they are less than half."""
        kept = self.met > 1
        kept &= 2 * kept.sum() < VOCABULARY
        sizes = np.diff(self.ends)
        self.ids, self.ends = self.ids[np.repeat(kept, sizes)], np.concatenate([[0], np.cumsum(sizes[kept])])
        words = [w for w, k in zip(self.known, kept.tolist()) if k]
        self.known, self.met = dict(zip(words, range(len(words)))), np.zeros(len(words), np.int64)

    def _encode_all(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, words: list[str]) -> None:
        """Encode new words, many at a time with a mark between them."""
        if len(self.known) + len(words) > VOCABULARY:
            self._forget()
        words = [w for w in words if w not in self.known]
        plain, marked = [w for w in words if _MARK not in w], [w for w in words if _MARK in w]
        groups = [f" {_MARK} ".join([*plain[i: i + 256], ""]) for i in range(0, len(plain), 256)]
        found = np.array([i for ids in self._encode_all(groups) for i in ids], np.uint32)
        marks = found == self.mark[0]
        sizes = np.diff(np.flatnonzero(marks), prepend=-1) - 1
        single = self._encode_all(marked)
        self.ids = np.concatenate([self.ids, found[~marks], np.array([i for ids in single for i in ids], np.uint32)])
        sizes = np.concatenate([sizes, np.array([len(ids) for ids in single], np.int64)])
        self.ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum(sizes)])
        self.known.update(zip(plain + marked, range(len(self.known), len(self.known) + len(words))))
        self.met = np.concatenate([self.met, np.zeros(len(words), np.int64)])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts together, and how many each text has; null counts as empty."""
        texts = pc.fill_null(texts, "")
        if not self.by_word:
            found = self._encode_all(texts.to_pylist())
            return np.array([i for ids in found for i in ids], np.uint32), np.array([len(ids) for ids in found], np.int64)
        words = pc.ascii_split_whitespace(texts)
        coded = words.flatten().dictionary_encode()
        distinct = coded.dictionary.to_pylist()
        self._learn(distinct)
        at = np.array([self.known[w] for w in distinct], np.int64)
        self.met[at] += 1
        at = at[coded.indices.to_numpy()]
        sizes = self.ends[at + 1] - self.ends[at]
        ends = np.concatenate([[0], np.cumsum(sizes)])
        ids = self.ids[np.arange(ends[-1]) + np.repeat(self.ends[at] - ends[:-1], sizes)]
        counts = words.value_lengths().to_numpy()
        return ids, np.diff(ends[np.concatenate([[0], np.cumsum(counts)])])


def _encoder(path: str) -> Encoder:
    """The worker's encoder, which its tasks share."""
    if path not in _encoders:
        _encoders[path] = Encoder(path)
    return _encoders[path]


def token_pieces(docs: DataFrame, keep: list[str], tokenizer: str, room: int = 2048, end: int = 0, text: str = "text") -> DataFrame:
    """Every document as pieces of at most ``room`` tokens; only a longer document is cut.

    ``tokenizer`` is the path of a tokenizer file that every executor can
    read. A document is its token ids and then the id ``end``; a null text is
    empty, so it has that one token. Returns the columns ``keep`` of each
    document, and per piece its number (from 0), the tokens before it, its
    length, and ``ids``: little-endian unsigned 32-bit integers. Columns of
    ``docs`` that aren't kept may have any name. Repeated rows are documents
    of their own.
    """
    rows = docs.select(F.struct(*keep).alias("row"), F.col(text).alias("text"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(tokenizer)
        for batch in batches:
            for begin, stop in text_slices(batch["text"]):
                part = batch.slice(begin, stop - begin)
                ids, counts = encoder.encode(part["text"])
                ids = np.insert(ids, np.cumsum(counts), end).astype("<u4")
                counts = counts + 1
                pieces = -(-counts // room)
                doc = np.repeat(np.arange(len(counts)), pieces)
                piece = np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                length = np.minimum(room, counts[doc] - piece * room)
                offsets = np.concatenate([[0], np.cumsum(length) * 4]).astype(np.int32)
                held = pa.Array.from_buffers(pa.binary(), len(doc), [None, pa.py_buffer(offsets), pa.py_buffer(ids)])
                yield pa.RecordBatch.from_pydict({
                    "row": part["row"].take(pa.array(doc)), "piece": pa.array(piece, pa.int32()),
                    "start": piece * room, "length": length, "ids": held,
                })

    kept = rows.schema["row"].dataType.simpleString()
    return rows.mapInArrow(cut, f"row {kept}, piece int, start bigint, length bigint, ids binary").select("row.*", "piece", "start", "length", "ids")


def full_patterns(counts: np.ndarray, room: int) -> np.ndarray:
    """Combinations of two to four of the lengths counted that fill ``room`` exactly, padded with zeros."""
    present = np.flatnonzero(counts)
    below = np.zeros(room + 1, np.int64)
    below[present] = present
    below = np.maximum.accumulate(below)
    found = [np.zeros((0, 4), np.int64)]
    for longest in present:
        rest = room - longest
        second = present[present <= min(longest, rest)]
        third = below[np.minimum(second, rest - second)]
        fourth = below[np.minimum(third, rest - second - third)]
        full = np.flatnonzero(second + third + fourth == rest)
        full = full[np.linspace(0, len(full) - 1, min(PATTERNS, len(full))).astype(int)]
        found.append(np.stack([np.full(len(full), longest), second[full], third[full], fourth[full]], axis=1))
    return np.concatenate(found)


def fit_repeats(patterns: np.ndarray, counts: np.ndarray, steps: int = 300) -> np.ndarray:
    """Non-negative least squares: how often to repeat each pattern to come near the counts of all lengths.

    Multiplicative updates keep every number of repeats positive and never increase the error.
    """
    counts = np.where(np.arange(len(counts)) > 0, counts, 0).astype(float)
    wanted = counts[patterns].sum(axis=1)
    repeats = np.full(len(patterns), counts.sum() / max(1, patterns.size))
    for _ in range(steps):
        used = np.bincount(patterns.ravel(), np.repeat(repeats, patterns.shape[1]), len(counts))
        used[0] = 0
        repeats *= wanted / np.maximum(used[patterns].sum(axis=1), 1e-12)
    return repeats


def _fullest(left: np.ndarray, room: int) -> list[int]:
    """The longest length left, completed two lengths at a time so that they fill ``room`` as far as possible."""
    left = left.copy()
    taken = [int(np.flatnonzero(left)[-1])]
    left[taken[0]] -= 1
    rest = room - taken[0]
    while len(present := np.flatnonzero(left[: rest + 1])):
        below = np.zeros(rest + 1, np.int64)
        below[present] = present
        partner = np.maximum.accumulate(below)[rest - present]
        partner[(partner == present) & (left[present] < 2)] = 0
        taken.append(int(present[len(present) - 1 - np.argmax((present + partner)[::-1])]))
        left[taken[-1]] -= 1
        rest -= taken[-1]
    return taken


def plan_sequences(counts: np.ndarray, room: int) -> list[tuple[list[int], int]]:
    """Lengths that share a sequence, and how many sequences are filled that way, for ``counts`` of every length."""
    left = counts.copy()
    plan = [([room], int(left[room]))] if left[room] else []
    left[room] = 0

    def use(lengths: list[int], most: int | None = None) -> None:
        distinct, times = np.unique(lengths, return_counts=True)
        repeats = int((left[distinct] // times).min())
        repeats = repeats if most is None else min(repeats, most)
        if repeats:
            left[distinct] -= times * repeats
            plan.append((lengths, repeats))

    patterns = full_patterns(left, room)
    repeats = fit_repeats(patterns, left).astype(np.int64)
    for at in np.argsort(-repeats, kind="stable")[: np.count_nonzero(repeats)]:
        use([int(n) for n in patterns[at] if n], int(repeats[at]))
    while left.any():
        use(_fullest(left, room))
    return plan


def _places(plan: list[tuple[list[int], int]], room: int) -> tuple[np.ndarray, ...]:
    """Ranges of ranks within a length, in order: length, first rank, its sequence, place in the sequence."""
    used, sequence, ranges = np.zeros(room + 1, np.int64), 0, []
    for lengths, repeats in plan:
        offset = 0
        for length in lengths:
            ranges.append((length, used[length], sequence, offset))
            used[length] += repeats
            offset += length
        sequence += repeats
    table = np.array(ranges, np.int64).reshape(-1, 4)
    return tuple(table[np.lexsort((table[:, 1], table[:, 0]))].T)


def pack(pieces: DataFrame, room: int = 2048) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``, their place in sequences of at most ``room`` tokens.

    A ``length`` that isn't between 1 and ``room`` is an error. Every row
    is placed once, repeated rows too, and a sequence has no gaps before its
    end. Only the number of pieces of each length goes to the driver, and the
    plan that comes back has at most a few places for each length and pattern.
    """
    rows = pieces.select(
        F.struct(*pieces.columns).alias("row"), F.col("length").cast("bigint").alias("size"),
        F.spark_partition_id().alias("task"), F.monotonically_increasing_id().alias("id"),
    )
    kept = rows.schema["row"].dataType.simpleString()
    rows = written(rows, "pieces")
    counted = rows.groupBy("size", "task").agg(F.count("*").alias("n"))
    counts = np.zeros(room + 1, np.int64)
    for r in counted.groupBy("size").agg(F.sum("n").alias("n")).limit(room + 1).collect():
        if r["size"] is None or not 1 <= r["size"] <= room:
            raise ValueError(f"lengths must lie between 1 and {room}")
        counts[r["size"]] = r.n
    plan = pieces.sparkSession.sparkContext.broadcast(_places(plan_sequences(counts, room), room))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        length, first, sequence, offset = plan.value
        begins = np.searchsorted(length, np.arange(room + 2))
        for batch in batches:
            size, rank = batch["size"].to_numpy(), batch["rank"].to_numpy()
            at = np.empty(len(size), np.int64)
            for one in np.unique(size):
                mine, begin = size == one, begins[one]
                at[mine] = begin + np.searchsorted(first[begin: begins[one + 1]], rank[mine], "right") - 1
            yield pa.RecordBatch.from_pydict({"row": batch["row"], "sequence_id": sequence[at] + rank - first[at], "offset": offset[at]})

    # a rank has two parts, so that no task gets all pieces of a common length
    before = F.sum("n").over(Window.partitionBy("size").orderBy("task")) - F.col("n")
    within = F.row_number().over(Window.partitionBy("size", "task").orderBy("id")) - 1
    ranked = rows.withColumn("within", within).join(counted.select("size", "task", before.alias("before")), ["size", "task"])
    placed = ranked.select("row", "size", (F.col("before") + F.col("within")).alias("rank"))
    return placed.mapInArrow(place, f"row {kept}, sequence_id bigint, offset bigint").select("row.*", "sequence_id", "offset")


def sequences(packed: DataFrame) -> DataFrame:
    """The token ids of every sequence, in one row each: ``sequence_id``, ``length`` and ``ids``."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    joined = F.aggregate(parts, F.lit(b""), lambda ids, part: F.concat(ids, part["ids"]))
    return packed.groupBy("sequence_id").agg(F.sum("length").alias("length"), joined.alias("ids"))
