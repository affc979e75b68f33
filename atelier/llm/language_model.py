"""A hashed maximum-entropy language model with a class-factored softmax.

The probability of a word after the words before it is that of its class, from
a softmax over all classes, times that of the word within its class. Classes
are hashes of a word's last two bytes, which tell inflections, languages and
punctuation apart. Each class's score is a sum of weights, one for each
feature of the context: the previous word, the previous two, and those one and
two words further back alone. Features share a table of fixed size by hash.

Within its class a word's probability follows from its count in all training
texts. Counts of frequent words, at most ``FREQUENT``, go to every task; those
of all others are joined. Every known word has an outcome of its own, and the
unknown words of a class share one, so probabilities sum to 1.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from atelier.llm.words import find_words, mix, text_slices
from atelier.session import run_dir

CLASSES = 32
ROWS = 1 << 15
FREQUENT = 1 << 17
#: The table of weights travels in blocks, so that many tasks can add it up.
_BLOCK = 1 << 14

_END = np.uint64(0x1F83D9ABFB41BD6B)
#: (hash seed, distances of the words that make up the feature)
_FEATURES = ((1, (1,)), (2, (1, 2)), (3, (2,)), (4, (3,)))
#: Counts that are assumed for each feature, shared out like those of all classes.
_PRIOR = 64.0
#: Several features speak for the same class, so each moves by a part of what it alone would.
_DAMPING = 0.5
#: Training ends when an update moves the weights of observed classes by no more than this on average.
_SETTLED = 0.01
_STEP = 2048
#: Tasks that add up a table of weights, for each core.
_TASKS_PER_CORE = 2


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash and class of every word and of an end after each text, and how many tokens each text has."""
    words = find_words(texts)
    last = words.data[words.ends - 1].astype(np.uint64)
    second = np.where(words.ends - words.starts > 1, words.data[words.ends - 2], 0).astype(np.uint64)
    classes = 1 + (mix(last << np.uint64(8) | second) % np.uint64(CLASSES - 1)).astype(np.int64)
    ends = words.first[1:]
    return np.insert(words.hashes, ends, _END), np.insert(classes, ends, 0), words.counts + 1


def _features(tokens: np.ndarray, counts: np.ndarray) -> list[np.ndarray]:
    """For every token the table rows of its context's features."""
    place = np.arange(len(tokens)) - np.repeat(np.cumsum(counts) - counts, counts)
    before = {}
    for distance in (1, 2, 3):
        moved = np.zeros(len(tokens), np.uint64)
        moved[distance:] = tokens[:-distance]
        before[distance] = np.where(place >= distance, moved, np.uint64(distance))
    rows = []
    for seed, distances in _FEATURES:
        key = np.full(len(tokens), np.uint64(seed))
        for distance in distances:
            key = mix(key * np.uint64(0x9E3779B97F4A7C15) + before[distance])
        rows.append((key % np.uint64(ROWS)).astype(np.int64))
    return rows


def _chances(features: list[np.ndarray], weights: np.ndarray, bias: np.ndarray) -> np.ndarray:
    """For each class its probability after every context, worked out in steps that fit a processor's cache."""
    chances = np.empty((CLASSES, len(features[0])), np.float32)
    scores, held = np.empty((2, _STEP, CLASSES), np.float32)
    for at in range(0, chances.shape[1], _STEP):
        some = scores[: chances.shape[1] - at]
        some[:] = bias
        for rows in features:
            some += np.take(weights, rows[at: at + _STEP], axis=0, out=held[: len(some)], mode="clip")
        np.exp(some, out=some)
        some /= some.sum(1, keepdims=True)
        chances[:, at: at + _STEP] = some.T
    return chances


def _add_up(docs: DataFrame, per_slice: Callable[[pa.Array, np.ndarray], None]) -> np.ndarray:
    """Sum a table of weights' size over all texts: per task, then per block over all tasks.

    Each task writes a whole table, however few texts it has. So many small
    partitions are read by a few tasks for each core, and a task adds up in
    double precision, as it may see a word very often.
    """

    def of_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros((CLASSES, ROWS))
        for batch in batches:
            for begin, end in text_slices(batch["text"]):
                per_slice(batch["text"].slice(begin, end - begin), table)
        blocks = table.astype(np.float32).reshape(-1, _BLOCK)
        yield pa.RecordBatch.from_pydict({"block": np.arange(len(blocks)), "cells": [block.tobytes() for block in blocks]})

    def of_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, cells in zip(batch["block"].to_pylist(), batch["cells"]):
                sums[block] = sums.get(block, 0) + np.frombuffer(cells.as_buffer(), np.float32).astype(float)
        yield pa.RecordBatch.from_pydict({"block": pa.array(list(sums), pa.int64()), "cells": pa.array([s.tobytes() for s in sums.values()], pa.binary())})

    schema = "block bigint, cells binary"
    tasks = _TASKS_PER_CORE * docs.sparkSession.sparkContext.defaultParallelism
    added = docs.select("text").coalesce(tasks).mapInArrow(of_task, schema).repartition("block").mapInArrow(of_blocks, schema)
    table = np.zeros((CLASSES * ROWS // _BLOCK, _BLOCK))
    for row in added.collect():
        table[row.block] = np.frombuffer(row.cells)
    return np.ascontiguousarray(table.reshape(CLASSES, ROWS).T)


def _observe(texts: pa.Array, table: np.ndarray) -> None:
    """Count each class after each feature."""
    tokens, classes, counts = _tokens(texts)
    for rows in _features(tokens, counts):
        np.add.at(table.reshape(-1), classes * ROWS + rows, np.float32(1))


def train_weights(docs: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Weights of all features, and the classes' scores without any.

    The gradient is the difference between how often a class was observed
    after a feature and how often the model expects it there. Each update
    sums both over all texts and moves each weight by the logarithm of their
    ratio, damped. The assumed counts hold weights of rare features near 0.
    Before the first update, expectations follow from the classes' shares
    alone. Training ends when an update hardly moves the weights in use.
    """
    observed = _add_up(docs, _observe)
    totals = observed.sum(0) / len(_FEATURES) + 0.5
    share = totals / totals.sum()
    bias = np.log(share).astype(np.float32)
    expected = observed.sum(1, keepdims=True) * share
    weights = np.zeros((ROWS, CLASSES), np.float32)
    while True:
        assumed = _PRIOR * share
        step = _DAMPING * np.log((observed + assumed) / (expected + assumed * np.exp(weights)))
        weights = weights + step.astype(np.float32)
        if (observed * np.abs(step)).sum() <= _SETTLED * observed.sum():
            return weights, bias
        sent = docs.sparkSession.sparkContext.broadcast(weights)

        def expect(texts: pa.Array, table: np.ndarray, sent=sent) -> None:
            tokens, _, counts = _tokens(texts)
            features = _features(tokens, counts)
            rows = np.concatenate(features)
            for chances, of_class in zip(_chances(features, sent.value, bias), table):
                of_class += np.bincount(rows, np.tile(chances, len(features)), ROWS)

        expected = _add_up(docs, expect)


def count_tokens(docs: DataFrame) -> DataFrame:
    """(token, class, n): how often each token occurs, by its hash; written once."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []

        def merged() -> tuple:
            token, class_, n = (np.concatenate(part) for part in zip(*held))
            order = np.argsort(token)
            begin = np.flatnonzero(np.diff(token[order], prepend=~token[order[:1]]))
            return token[order[begin]], class_[order[begin]], np.add.reduceat(n[order], begin)

        for batch in batches:
            for begin, end in text_slices(batch["text"]):
                tokens, classes, _ = _tokens(batch["text"].slice(begin, end - begin))
                held.append((tokens, classes, np.ones(len(tokens), np.int64)))
                if sum(len(part[0]) for part in held) > 1 << 21:
                    held = [merged()]
                    if len(held[0][0]) > 1 << 20:
                        yield _counted(held.pop())
        if held:
            yield _counted(merged())

    def _counted(part: tuple) -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({"token": part[0].view(np.int64), "class": part[1], "n": part[2]})

    path = run_dir(docs.sparkSession, "token-counts")
    counted = docs.select("text").mapInArrow(count, "token bigint, class bigint, n bigint")
    counted.groupBy("token").agg(F.first("class").alias("class"), F.sum("n").alias("n")).write.parquet(path)
    return docs.sparkSession.read.parquet(path)


def _frequent_from(counts: DataFrame) -> int:
    """The least count that at most ``FREQUENT`` tokens reach."""
    size = F.floor(F.log2("n") * 8).cast("int").alias("size")
    held, least = 0, 62 * 8
    for size_, n in sorted(counts.groupBy(size).count().collect(), reverse=True):
        held += n
        if held > FREQUENT:
            break
        least = size_
    return math.ceil(2 ** (least / 8) - 1e-6)


def language_model_scores(docs: DataFrame, learn_from: Column, text: str = "text") -> DataFrame:
    """Log10 probabilities of every text, under this model and under word counts alone.

    The model learns from the rows that ``learn_from`` selects. Tokens are
    lower-cased (A-Z) words between white space, and an end after each text.
    Returns doc_id, n_tokens, n_known (tokens that occur in training texts),
    train_tokens, base_score and score. ``base_score`` adds up the tokens'
    smoothed relative frequencies, where all unknown words share one outcome.
    A null text counts as empty. Every row is scored by itself.
    """
    spark = docs.sparkSession
    texts = docs.select("doc_id", F.coalesce(text, F.lit("")).alias("text"))
    training = texts.where(learn_from)
    counts = count_tokens(training)
    weights, bias = train_weights(training)
    of_class = {r["class"]: (r.n, r.distinct) for r in counts.groupBy("class").agg(F.sum("n").alias("n"), F.count("*").alias("distinct")).collect()}
    total, distinct = (sum(c[k] for c in of_class.values()) for k in (0, 1))
    mass = np.array([n + 0.5 * (kinds + 1) for n, kinds in (of_class.get(k, (0, 0)) for k in range(CLASSES))])

    least = _frequent_from(counts)
    frequent = counts.where(F.col("n") >= least).select("token", "n").toArrow()
    known, known_n = frequent["token"].to_numpy().view(np.uint64), frequent["n"].to_numpy()
    order = np.argsort(known)
    sent = spark.sparkContext.broadcast((np.append(known[order], ~np.uint64(0)), np.append(known_n[order], 0), weights, bias, mass))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, known_n, weights, bias, mass = sent.value
        row = TaskContext.get().partitionId() << 33
        for batch in batches:
            for begin, end in text_slices(batch["text"]):
                part = batch.slice(begin, end - begin)
                tokens, classes, n = _tokens(part["text"])
                features = _features(tokens, n)
                chosen = _chances(features, weights, bias)[classes, np.arange(len(tokens))].astype(float)
                text_of = np.repeat(np.arange(len(n)), n)
                at = np.searchsorted(known, tokens)
                held = (known[at] == tokens) & (known_n[at] > 0)
                rare = tokens[~held].view(np.int64)
                offsets = np.concatenate([[0], np.cumsum(np.bincount(text_of[~held], minlength=len(n)))]).astype(np.int32)
                yield pa.RecordBatch.from_pydict({
                    "row": row + np.arange(len(n)), "doc_id": part["doc_id"], "n_tokens": pa.array(n, pa.int64()),
                    "n_frequent": np.bincount(text_of[held], minlength=len(n)),
                    "frequent": np.bincount(text_of[held], np.log10(known_n[at[held]] + 0.5), len(n)).astype(float),
                    "classes": np.bincount(text_of, np.log10(np.maximum(chosen, 1e-30)) - np.log10(mass)[classes], len(n)),
                    "rare": pa.ListArray.from_arrays(pa.array(offsets), pa.array(rare)),
                })
                row += len(n)

    path = run_dir(spark, "token-scores")
    schema = f"row bigint, doc_id {texts.schema['doc_id'].dataType.simpleString()}, n_tokens bigint, n_frequent bigint, frequent double, classes double, rare array<bigint>"
    texts.mapInArrow(score, schema).write.parquet(path)
    scored = spark.read.parquet(path)
    rare = scored.select("row", F.explode("rare").alias("token")).join(counts.where(F.col("n") < least).select("token", "n"), "token")
    rare = rare.groupBy("row").agg(F.count("*").alias("n_rare"), F.sum(F.log10(F.col("n") + 0.5)).alias("rare_sum"))
    found = scored.drop("rare").join(rare, "row", "left").fillna(0, ["n_rare", "rare_sum"])
    n_known = F.col("n_frequent") + F.col("n_rare")
    words = F.col("frequent") + F.col("rare_sum") + (F.col("n_tokens") - n_known) * math.log10(0.5)
    return found.select(
        "doc_id", "n_tokens", n_known.alias("n_known"), F.lit(total).cast("bigint").alias("train_tokens"),
        (words - F.col("n_tokens") * math.log10(total + 0.5 * (distinct + 1))).alias("base_score"), (words + F.col("classes")).alias("score"),
    )
