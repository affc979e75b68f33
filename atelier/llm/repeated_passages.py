"""Remove passages that occur elsewhere: runs of words, hashed and joined.

Two kinds of runs are spans. From every sentence on, the shortest run of at
least ``sentences`` sentences and ``words`` words is one. The others begin and
end anywhere: of all runs of ``RUN`` words, those whose hash is the least of
``WINDOW`` consecutive ones. Which these are depends on the words of the window
alone, so two places that share ``RUN + WINDOW - 1`` words share a span,
whatever stands around them.

Of the places where a span occurs the first stays, by document id and then by
place; elsewhere its words are removed. Passages longer than a span are
covered by several that overlap. Of a text that repeats itself without a
break, one turn stays.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from atelier.llm.words import Words, find_words, run_hashes, text_bytes, text_slices
from atelier.session import run_dir, written

#: A sentence of more words is also cut after words that their hash picks, one in eight.
LONG_SENTENCE = 24
#: Any 50 words that two places share hold a span. A window is shorter than a run, so the spans of a long passage leave no gap.
RUN, WINDOW = 26, 25

_STOPS = np.zeros(256, bool)
_STOPS[[ord(c) for c in ".!?"]] = True


def find_sentences(words: Words) -> np.ndarray:
    """The first word of each sentence, and at last the number of words.

    Sentences end with a word that ends in ``.``, ``!`` or ``?``, with a line or with the text.
    """
    n = len(words.hashes)
    if not n:
        return np.zeros(1, np.int64)
    lines = np.concatenate([[0], np.cumsum(words.data == 10)])
    last = _STOPS[words.data[words.ends - 1]]
    last[:-1] |= lines[words.starts[1:]] > lines[words.ends[:-1]]
    last[words.first[1:][words.counts > 0] - 1] = True
    begins = np.concatenate([[0], np.flatnonzero(last) + 1])
    length = np.repeat(np.diff(begins), np.diff(begins))
    last |= (length > LONG_SENTENCE) & (words.hashes >> np.uint64(61) == 0)
    return np.concatenate([[0], np.flatnonzero(last) + 1])


def _over_window(choose: np.ufunc, values: np.ndarray) -> np.ndarray:
    """The least or the largest of every ``WINDOW`` consecutive values."""
    size = 1
    while size < WINDOW:
        step = min(size, WINDOW - size)
        values = choose(values[:-step], values[step:])
        size += step
    return values


def find_runs(words: Words) -> np.ndarray:
    """The first word of every run of ``RUN`` words whose hash is the least of a window within its text."""
    n = len(words.hashes) - RUN - WINDOW + 2  # windows, also those that reach into the next text
    if n <= 0:
        return np.zeros(0, np.int64)
    first = np.arange(n + WINDOW - 1)
    hashes = run_hashes(words, first, first + RUN) | np.uint64(1)
    least = _over_window(np.minimum, hashes)
    text_end = np.repeat(words.first[1:], words.counts)[:n]
    least[first[:n] + RUN + WINDOW - 1 > text_end] = 0
    around = np.zeros(n + 2 * (WINDOW - 1), np.uint64)
    around[WINDOW - 1: WINDOW - 1 + n] = least
    return np.flatnonzero(_over_window(np.maximum, around) == hashes)


def _identified(docs: DataFrame, text: str, *columns: Column) -> DataFrame:
    """Texts with the id and hash that tell documents apart; those without an id come last."""
    known = F.coalesce(F.col("doc_id").cast("bigint"), F.lit(2**63 - 1))
    return docs.select(known.alias("id"), F.xxhash64(text).alias("version"), F.col(text).alias("text"), *columns)


def _spans(docs: DataFrame, sentences: int, words: int, text: str) -> DataFrame:
    """(id, version, first, last, span): every span with the places of its words, ``last`` exclusive; written once."""

    def hash_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, end in text_slices(batch["text"]):
                part = batch.slice(begin, end - begin)
                found = find_words(part["text"])
                bounds = find_sentences(found)
                own = np.searchsorted(bounds, found.first)  # the first sentence of each text
                first = np.arange(len(bounds) - 1)
                last = np.maximum(first + sentences, np.searchsorted(bounds, bounds[:-1] + words))
                whole = last <= own[np.searchsorted(own, first, "right")]
                runs = find_runs(found)
                first = np.concatenate([bounds[first[whole]], runs])
                last = np.concatenate([bounds[last[whole]], runs + RUN])
                order = np.argsort(first, kind="stable")
                first, last = first[order], last[order]
                text_of = np.searchsorted(found.first, first, "right") - 1
                yield pa.RecordBatch.from_pydict({
                    "id": part["id"].take(pa.array(text_of)), "version": part["version"].take(pa.array(text_of)),
                    "first": pa.array(first - found.first[text_of], pa.int32()), "last": pa.array(last - found.first[text_of], pa.int32()),
                    "span": run_hashes(found, first, last).view(np.int64),
                })

    path = run_dir(docs.sparkSession, "passage-spans")
    schema = "id bigint, version bigint, first int, last int, span bigint"
    _identified(docs, text).mapInArrow(hash_spans, schema).write.parquet(path)
    return docs.sparkSession.read.parquet(path)


def remove_repeated_passages(docs: DataFrame, sentences: int = 3, words: int = 20, text: str = "text") -> DataFrame:
    """Every document without the words of passages that occurred before.

    Returns the columns of ``docs``, with the shortened text, in a struct
    ``row`` (so names cannot clash), ``n_sentences``, and ``n_removed``, the
    number of sentences that were removed or shortened. Texts without repeated
    passages stay as they are, null included. Rows that repeat an id and a text
    are one document: neither repeats the other.
    """
    spans = _spans(docs, sentences, words, text)
    place = F.struct("id", "version", "first")
    several = spans.groupBy("span").agg(F.count("*").alias("n")).where("n > 1").select("span")
    shared = written(spans.join(several, "span", "left_semi"), "shared-spans")
    firsts = shared.groupBy("span").agg(F.min(place).alias("origin"))
    repeated = shared.join(firsts, "span").where(place != F.col("origin"))
    covered = repeated.groupBy("id", "version").agg(F.collect_set(F.struct("first", "last")).alias("covered"))
    rows = _identified(docs, text, F.struct(*docs.columns).alias("row")).join(covered, ["id", "version"], "left")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, end in text_slices(batch["text"]):
                part = batch.slice(begin, end - begin)
                found = find_words(part["text"])
                bounds = find_sentences(found)
                own = np.searchsorted(bounds, found.first)
                offsets = text_bytes(part["text"])[1]
                texts, removed = part["text"].to_pylist(), np.zeros(len(part), np.int64)
                for i in np.flatnonzero(part["covered"].is_valid()):
                    spans = part["covered"][i].values
                    change = np.zeros(found.counts[i] + 1, np.int64)
                    np.add.at(change, spans.field("first").to_numpy(), 1)
                    np.add.at(change, spans.field("last").to_numpy(), -1)
                    gone = np.cumsum(change)[:-1] > 0
                    data = texts[i].encode()
                    at = np.append(found.starts[found.first[i]: found.first[i + 1]] - offsets[i], len(data))
                    at[0] = 0
                    edges = np.concatenate([[0], np.flatnonzero(np.diff(gone)) + 1, [len(gone)]])
                    texts[i] = b"".join(data[at[a]: at[b]] for a, b in zip(edges, edges[1:]) if not gone[a]).decode()
                    removed[i] = np.logical_or.reduceat(gone, bounds[own[i]: own[i + 1]] - found.first[i]).sum()
                yield pa.RecordBatch.from_pydict({
                    "row": part["row"], "shortened": pa.array(texts, pa.string()),
                    "n_sentences": pa.array(np.diff(own), pa.int64()), "n_removed": pa.array(removed),
                })

    kept = rows.select(F.col("row").dropFields(text).alias("row") if len(docs.columns) > 1 else F.col("row"), "text", "covered")
    schema = f"row {kept.schema['row'].dataType.simpleString()}, shortened string, n_sentences bigint, n_removed bigint"
    shortened = kept.mapInArrow(cut, schema)
    columns = [F.col("shortened" if c == text else f"row.{c}").alias(c) for c in docs.columns]
    return shortened.select(F.struct(*columns).alias("row"), "n_sentences", "n_removed")


def passage_report(docs: DataFrame) -> DataFrame:
    """Per document: its sentences, how many were removed, and the text that is left."""
    found = remove_repeated_passages(docs.select("doc_id", "text"))
    return found.select("row.doc_id", "n_sentences", "n_removed", "row.text")
