"""A quality classifier: regularised quadratic discriminant analysis.

Every text is described by a few statistics of its characters and words. Each
class (good and poor texts) is a normal distribution of these; its covariance
is shrunk towards that of both classes together and towards a multiple of the
identity. A text's score follows from the difference of the two log densities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from atelier.llm.words import find_words, text_bytes, text_slices
from atelier.session import run_dir

STATISTICS = (
    "log_words", "upper", "digits", "stops", "symbols", "lines", "other_alphabets",
    "word_length", "word_length_spread", "distinct_words", "symbol_words",
)

_LETTERS, _UPPER, _DIGITS, _STOPS, _SYMBOLS, _LINES, _OTHER, _BLANKS = range(8)
_CLASS = np.full(256, _SYMBOLS, np.int64)
_CLASS[[*range(97, 123)]] = _LETTERS
_CLASS[[*range(65, 91)]] = _UPPER
_CLASS[[*range(48, 58)]] = _DIGITS
_CLASS[[ord(c) for c in ".,;:'\"-()?"]] = _STOPS
_CLASS[[10, 13]] = _LINES
_CLASS[[9, 11, 12, 32]] = _BLANKS
_CLASS[128:] = _OTHER


def text_statistics(texts: pa.Array) -> np.ndarray:
    """One row of ``STATISTICS`` per text. Shares are square roots, which evens out their spread."""
    n = len(texts)
    data, offsets = text_bytes(texts)
    kinds = _CLASS[data]
    counts = np.bincount(np.repeat(np.arange(n) * 8, np.diff(offsets)) + kinds, minlength=8 * n).reshape(n, 8)
    words = find_words(texts)
    owner, per_text = words.documents, np.maximum(words.counts, 1)
    length = np.minimum(words.ends - words.starts, 50).astype(float)
    mean = np.bincount(owner, length, n) / per_text
    spread = np.sqrt(np.maximum(np.bincount(owner, length**2, n) / per_text - mean**2, 0))
    keys = np.sort((owner.astype(np.uint64) << np.uint64(40)) | (words.hashes >> np.uint64(24)))
    first = np.ones(len(keys), bool)
    first[1:] = keys[1:] != keys[:-1]
    distinct = np.bincount((keys[first] >> np.uint64(40)).astype(np.int64), minlength=n) / per_text
    symbols = np.concatenate([[0], np.cumsum(kinds == _SYMBOLS)])
    marked = np.bincount(owner, symbols[words.ends] > symbols[words.starts], n) / per_text
    share = counts / np.maximum(counts.sum(1), 1)[:, None]
    return np.column_stack([
        np.log1p(words.counts),
        *(np.sqrt(share[:, k]) for k in (_UPPER, _DIGITS, _STOPS, _SYMBOLS, _LINES, _OTHER)),
        np.log1p(mean), np.log1p(spread), distinct, np.sqrt(marked),
    ])


def describe(docs: DataFrame, keep: list[str], text: str = "text") -> DataFrame:
    """The ``keep`` columns in a struct ``row``, and the statistics ``x`` of each text; null counts as empty."""
    rows = docs.select(F.struct(*keep).alias("row"), F.col(text).alias("text"))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, end in text_slices(batch["text"]):
                part = batch.slice(begin, end - begin)
                x = text_statistics(part["text"])
                lists = pa.ListArray.from_arrays(pa.array(np.arange(len(x) + 1, dtype=np.int32) * x.shape[1]), pa.array(x.ravel()))
                yield pa.RecordBatch.from_pydict({"row": part["row"], "x": lists})

    return rows.mapInArrow(measure, f"row {rows.schema['row'].dataType.simpleString()}, x array<double>")


@dataclass(frozen=True)
class QualityModel:
    """Per class (poor, good): mean, inverse Cholesky factor of the covariance, and a constant."""

    means: np.ndarray
    whiten: np.ndarray
    constants: np.ndarray

    def score(self, x: np.ndarray) -> np.ndarray:
        """The probability that a text with statistics ``x`` is good."""
        poor, good = (
            c - 0.5 * (((x - mean) @ w.T) ** 2).sum(1) for mean, w, c in zip(self.means, self.whiten, self.constants)
        )
        return 1 / (1 + np.exp(np.clip(poor - good, -500, 500)))


def fit(described: DataFrame, label: str, pooled: float = 0.3, identity: float = 0.02) -> QualityModel:
    """Fit the model to rows with statistics ``x`` and a ``label`` of 0 or 1; other labels are left out.

    Spark sums the moments of all rows; only one number per class and pair of
    statistics reaches the driver. ``pooled`` and ``identity`` are the weights
    of the two shrinkage targets. A class without rows takes the moments of
    the other, and without any labels every text scores 0.5.
    """
    d = len(STATISTICS)

    def moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((2, d + 1, d + 1))
        for batch in batches:
            y = batch["label"].to_numpy(zero_copy_only=False)
            x = np.column_stack([np.ones(len(y)), batch["x"].flatten().to_numpy().reshape(-1, d)])
            for k in (0, 1):
                totals[k] += x[y == k].T @ x[y == k]
        yield pa.RecordBatch.from_pydict({"cell": np.arange(totals.size), "total": totals.ravel()})

    labelled = described.select(F.col(label).cast("int").alias("label"), "x").where("label in (0, 1)")
    sums = np.zeros((2, d + 1, d + 1))
    for cell, total in labelled.mapInArrow(moments, "cell bigint, total double").groupBy("cell").sum("total").collect():
        sums.ravel()[cell] = total
    n = sums[:, 0, 0]
    if not n.all():
        sums[:] = sums.sum(0)
    if not n.any():
        sums[:] = np.eye(d + 1)
    weights = sums[:, 0, 0]
    means = sums[:, 0, 1:] / weights[:, None]
    own = sums[:, 1:, 1:] / weights[:, None, None] - means[:, :, None] * means[:, None, :]
    both = np.average(own, axis=0, weights=weights)
    shrunk = (1 - pooled - identity) * own + pooled * both + identity * np.eye(d) * max(np.trace(both) / d, 1e-6)
    factors = np.linalg.cholesky(shrunk)
    constants = np.log(weights / weights.sum()) - np.log(np.diagonal(factors, axis1=1, axis2=2)).sum(1)
    return QualityModel(means, np.linalg.inv(factors), constants)


def _score(described: DataFrame, model: QualityModel) -> Column:
    @F.pandas_udf("double")
    def score(x):
        import pandas as pd

        return pd.Series(model.score(np.stack(x.to_numpy()))) if len(x) else pd.Series([], dtype=float)

    return score("x")


def _train(described: DataFrame, labels: DataFrame, learn_from: Column | None) -> QualityModel:
    known = labels.select("doc_id", "quality").where("doc_id is not null")
    described = described.select(F.col("row.doc_id").alias("doc_id"), "x")
    return fit((described if learn_from is None else described.where(learn_from)).join(known, "doc_id"), "quality")


def quality_scores(docs: DataFrame, labels: DataFrame, learn_from: Column | None = None) -> DataFrame:
    """Score every document from 0 to 1; from 0.5 on it is predicted to be good.

    ``learn_from`` selects the rows, by ``doc_id``, whose labels are used.
    Null texts score like empty ones, and repeated rows alike.
    """
    path = run_dir(docs.sparkSession, "text-statistics")
    describe(docs, ["doc_id"]).write.parquet(path)
    described = docs.sparkSession.read.parquet(path)
    model = _train(described, labels, learn_from)
    scored = described.select("row.doc_id", _score(described, model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def keep_good(docs: DataFrame, labels: DataFrame, threshold: float = 0.5) -> DataFrame:
    """The documents that score at least ``threshold``, with all their columns, whatever their names.

    Texts are measured and judged in one step, so a task needs one Python
    worker. Null texts score like empty ones, and repeated rows alike.
    """
    model = _train(describe(docs, ["doc_id"]), labels, None)
    rows = docs.select(F.struct(*docs.columns).alias("row"), F.col("text").alias("text"))

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, end in text_slices(batch["text"]):
                part = batch.slice(begin, end - begin)
                good = model.score(text_statistics(part["text"])) >= threshold
                yield part.select(["row"]).filter(pa.array(good))

    return rows.mapInArrow(keep, f"row {rows.schema['row'].dataType.simpleString()}").select("row.*")
