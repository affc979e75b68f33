"""Benchmark decontamination with suffix arrays over the training documents.

Each task builds a suffix array over the words of the documents it holds and
narrows, word by word and by binary search, the range of suffixes that begin
with each window of a benchmark item. That yields every verbatim occurrence of
``width`` consecutive benchmark words, where it lies, and the longest match of
each item. Documents are never shuffled: the benchmark goes to them, in blocks
of a bounded size that are searched one after another.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from atelier.llm.words import ALPHANUMERIC, Words, find_words, shingles, text_slices

#: Most benchmark text that is searched at once, in bytes.
BLOCK_BYTES = 32 << 20

#: Cells that mark which windows a slice of texts may hold; a power of two.
CELLS = 1 << 23

MATCH = "struct<item: string, words: bigint, doc_word: bigint, item_word: bigint>"
_SPANS = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
_MATCHES = pa.list_(pa.struct([("item", pa.string()), ("words", pa.int64()), ("doc_word", pa.int64()), ("item_word", pa.int64())]))


@dataclass
class _Places:
    """Every place of every window in the items, by window and then by the window beside it."""

    key: np.ndarray  # of window and neighbour
    item: np.ndarray
    offset: np.ndarray


@dataclass
class _Windows:
    """Distinct windows of a benchmark block, and every place where each occurs."""

    words: np.ndarray  # hashes of all item words, one item after another
    start: np.ndarray  # of one occurrence of each distinct window, in words
    length: np.ndarray
    hashes: np.ndarray
    first: np.ndarray  # first[w]:first[w + 1] are the places of window w
    before: _Places  # ordered by the window one word earlier
    after: _Places  # ordered by the window one word later
    width: int
    ids: list[str | None]


#: Neighbours of a window at the edge of an item, and beside no window in a document; they never match.
_ITEM_EDGE, _NO_WINDOW = -1, -2


def _key(window: np.ndarray, neighbour: np.ndarray, windows: int) -> np.ndarray:
    return window * (windows + 2) + neighbour + 2


def _windows(ids: list, texts: pa.Array, width: int) -> _Windows:
    words = find_words(texts, ALPHANUMERIC)
    hashes, begins = shingles(words, width)
    runs = np.diff(begins)
    item = np.repeat(np.arange(len(runs)), runs)
    offset = np.arange(len(hashes)) - begins[item]
    length = np.minimum(width, words.counts)[item]
    order = np.argsort(hashes, kind="stable")
    new = np.flatnonzero(np.diff(hashes[order], prepend=~hashes[order[:1]]))
    sample = order[new]
    window = np.empty(len(order), np.int64)
    window[order] = np.repeat(np.arange(len(new)), np.diff(np.append(new, len(order))))

    def places(step: int, edge: np.ndarray) -> _Places:
        key = _key(window, np.where(edge, _ITEM_EDGE, np.roll(window, -step)), len(new))
        by = np.argsort(key, kind="stable")
        return _Places(key[by], item[by], offset[by])

    return _Windows(
        words.hashes, words.first[item[sample]] + offset[sample], length[sample], hashes[sample], np.append(new, len(order)),
        places(-1, offset == 0), places(1, offset == runs[item] - 1), width, [None if i is None else str(i) for i in ids],
    )


def suffix_array(keys: np.ndarray, depth: int) -> np.ndarray:
    """Positions of ``keys`` in the order of the suffixes that begin there.

    Prefix doubling: suffixes ordered by their first n keys are ordered by 2n
    from the ranks of their halves. Suffixes that agree in ``depth`` keys may
    stand in any order.
    """
    order = np.argsort(keys)
    changes = np.diff(keys[order], prepend=keys[order[:1]]) != 0
    rank = np.zeros(len(keys) + 1, np.int64)
    rank[order] = np.maximum.accumulate(np.where(changes, np.arange(len(keys)), 0)) + 1
    known = 1
    while known < depth:
        sizes = np.bincount(rank[:-1], minlength=len(keys) + 2)
        tied = np.flatnonzero(sizes[rank[:-1]] > 1)
        if not len(tied):
            break
        pair = (rank[tied] << 32) | rank[np.minimum(tied + known, len(keys))]
        by = np.argsort(pair)
        pair, tied = pair[by], tied[by]
        at = np.arange(len(tied))
        group = np.maximum.accumulate(np.where(np.diff(pair >> 32, prepend=-1) != 0, at, 0))
        same = np.maximum.accumulate(np.where(np.diff(pair, prepend=-1) != 0, at, 0))
        rank[tied] = (pair >> 32) + same - group
        known *= 2
    return np.argsort(rank[:-1], kind="stable")


def _bisect(keys: np.ndarray, low: np.ndarray, high: np.ndarray, sought: np.ndarray, right: bool) -> np.ndarray:
    """For each range ``low:high`` of ``keys(position)``, where ``sought`` belongs."""
    low, high = low.copy(), high.copy()
    while (open_ := np.flatnonzero(low < high)).size:
        middle = (low[open_] + high[open_]) >> 1
        found = keys(middle)
        before = found <= sought[open_] if right else found < sought[open_]
        low[open_[before]] = middle[before] + 1
        high[open_[~before]] = middle[~before]
    return low


def _possible(words: Words, windows: _Windows) -> np.ndarray:
    """Windows worth a search in these texts: all that occur, and the few others that share a marked cell.

    So the search depends on the texts, hardly on the size of the benchmark.
    Windows of short items are always searched.
    """
    marked = np.zeros(CELLS, bool)
    marked[shingles(words, windows.width)[0] & np.uint64(CELLS - 1)] = True
    return np.flatnonzero(marked[windows.hashes & np.uint64(CELLS - 1)] | (windows.length < windows.width))


def _occurrences(words: Words, windows: _Windows) -> tuple[np.ndarray, np.ndarray]:
    """Each (word position, window) at which a window occurs within one document."""
    ends = words.first[1:] + np.arange(len(words.counts))
    keys = np.zeros(len(words.hashes) + len(ends) + 1, np.uint64)  # 0 closes each document
    keys[np.arange(len(words.hashes)) + words.documents] = np.maximum(words.hashes, np.uint64(1))
    longest = int(windows.length.max(initial=0))
    suffixes = suffix_array(keys, longest)
    alive = _possible(words, windows)
    low, high = np.zeros(len(windows.start), np.int64), np.full(len(windows.start), len(suffixes))
    for depth in range(longest):
        going = alive[windows.length[alive] > depth]
        sought = np.maximum(windows.words[windows.start[going] + depth], np.uint64(1))

        def key(at: np.ndarray, depth: int = depth) -> np.ndarray:
            return keys[np.minimum(suffixes[at] + depth, len(keys) - 1)]

        low[going], high[going] = (
            _bisect(key, low[going], high[going], sought, right=False),
            _bisect(key, low[going], high[going], sought, right=True),
        )
        alive = alive[low[alive] < high[alive]]
        if not len(alive):
            break
    n = high[alive] - low[alive]
    window = np.repeat(alive, n)
    at = suffixes[np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + np.repeat(low[alive], n)]
    return at - np.searchsorted(ends, at), window


def _edges(words: Words, at: np.ndarray, window: np.ndarray, windows: _Windows, step: int) -> tuple[np.ndarray, ...]:
    """Where verbatim matches begin (``step`` -1) or end (1), as document, item, place in the text and in the item.

    Inside a match the windows beside each other agree too. Only places whose
    neighbour differs are listed, so repetitive texts and items don't pair all
    their places.
    """
    places = windows.before if step < 0 else windows.after
    document = np.searchsorted(words.first, at, "right") - 1
    whole = windows.length[window] == windows.width
    begins = np.full(len(words.hashes) + 2, _NO_WINDOW)
    begins[at[whole] + 1] = window[whole]
    beside = at + step
    inside = whole & (beside >= words.first[document]) & (beside < words.first[document + 1])
    key = _key(window, np.where(inside, begins[beside + 1], _NO_WINDOW), len(windows.start))
    first, last = windows.first[window], windows.first[window + 1]
    low, high = np.searchsorted(places.key, key), np.searchsorted(places.key, key, "right")
    low = np.maximum(low, first)
    high = np.maximum(high, low)
    n = low - first + last - high
    row = np.repeat(np.arange(len(at)), n)
    place = np.arange(n.sum()) - (np.cumsum(n) - n)[row] + first[row]
    place += np.where(place >= low[row], (high - low)[row], 0)
    at, item, offset, document = at[row], places.item[place], places.offset[place], document[row]
    order = np.lexsort((at, at - offset, item, document))
    return document[order], item[order], at[order], offset[order], row[order]


def _longest(words: Words, at: np.ndarray, window: np.ndarray, windows: _Windows) -> tuple[np.ndarray, ...]:
    """The longest verbatim match of each document and item.

    Matches with the same shift between text and item don't overlap, so the
    n-th beginning belongs to the n-th end.
    """
    _, _, last, _, row = _edges(words, at, window, windows, 1)
    document, item, at, offset, _ = _edges(words, at, window, windows, -1)
    words_matched = last - at + windows.length[window[row]]
    best = np.lexsort((at, -words_matched, item, document))
    new = np.ones(len(best), bool)
    new[1:] = (np.diff(document[best]) != 0) | (np.diff(item[best]) != 0)
    best = best[new]
    return document[best], item[best], words_matched[best], at[best] - words.first[document[best]], offset[best]


def _lists(counts: np.ndarray, fields: list[pa.Array], kind: pa.ListType) -> pa.Array:
    offsets = np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.StructArray.from_arrays(fields, fields=list(kind.value_type)), type=kind)


def _search(texts: pa.Array, spans: pa.Array | None, windows: _Windows) -> tuple[pa.Array, pa.Array, pa.Array]:
    words = find_words(texts, ALPHANUMERIC)
    at, window = _occurrences(words, windows)
    cover = np.zeros(len(words.hashes) + 1, np.int64)
    np.add.at(cover, at, 1)
    np.add.at(cover, at + windows.length[window], -1)
    if spans is not None:  # found with earlier blocks
        held = spans.flatten()
        base = np.repeat(words.first[:-1], spans.value_lengths().to_numpy())
        np.add.at(cover, base + held.field("start").to_numpy(), 1)
        np.add.at(cover, base + held.field("end").to_numpy(), -1)
    hit = np.cumsum(cover)[:-1] > 0
    document = words.documents
    edge = np.ones(len(hit), bool)
    edge[1:] = (hit[1:] != hit[:-1]) | (document[1:] != document[:-1])
    begin = np.flatnonzero(edge)
    end = np.append(begin[1:], len(hit)) if len(begin) else begin
    begin, end = begin[hit[begin]], end[hit[begin]]
    owner = document[begin]
    found = _lists(
        np.bincount(owner, minlength=len(texts)),
        [pa.array(begin - words.first[owner]), pa.array(end - words.first[owner])], _SPANS,
    )
    owner, item, length, doc_word, item_word = _longest(words, at, window, windows)
    matches = _lists(
        np.bincount(owner, minlength=len(texts)),
        [pa.array([windows.ids[i] for i in item], pa.string()), *map(pa.array, (length, doc_word, item_word))], _MATCHES,
    )
    return pa.array(words.counts), found, matches


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, keep: list[str], width: int = 10,
    text: str = "text", item_id: str = "item_id", item_text: str = "text",
) -> DataFrame:
    """Verbatim occurrences of benchmark windows in every document.

    Texts are compared by their words: runs of letters and digits, A-Z
    lower-cased. A window is ``width`` consecutive words of an item; a shorter
    item is one window. Returns one row per document with the ``keep`` columns
    in a struct ``row`` (so their names cannot clash), ``n_words``, ``spans``
    (covered word ranges, end exclusive, disjoint and in order) and
    ``matches`` (per item its longest verbatim match and where it begins).

    A null or empty text has no words and no spans; an item without words
    matches nothing; an item without an id is reported with a null id. With an
    empty benchmark every document is clean. Repeated rows are all returned.
    """
    items = benchmark.select(F.col(item_id).cast("string").alias("id"), F.col(item_text).alias("words")).where("words is not null")
    total = items.agg(F.coalesce(F.sum(F.octet_length("words")), F.lit(0))).first()[0]
    blocks = max(1, math.ceil(total / BLOCK_BYTES))
    spark = docs.sparkSession
    found = docs.select(F.struct(*keep).alias("row"), F.col(text).alias("words"))
    kept = found.schema["row"].dataType.simpleString()
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("id", "words"), F.lit(blocks)) == block).toArrow()
        windows = spark.sparkContext.broadcast(
            _windows(part["id"].to_pylist(), pa.concat_arrays([pa.array([], pa.string()), *part["words"].cast(pa.string()).chunks]), width)
        )
        last = block == blocks - 1

        def search(batches: Iterator[pa.RecordBatch], windows=windows, first=block == 0, last=last) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for begin, end in text_slices(batch["words"]):
                    rows = batch.slice(begin, end - begin)
                    counts, spans, matches = _search(rows["words"], None if first else rows["spans"], windows.value)
                    if not first:
                        matches = pa.array([a + b for a, b in zip(rows["matches"].to_pylist(), matches.to_pylist())], _MATCHES)
                    columns = {"row": rows["row"], "n_words": counts, "spans": spans, "matches": matches}
                    yield pa.RecordBatch.from_pydict(columns if last else columns | {"words": rows["words"]})

        found = found.mapInArrow(
            search,
            f"row {kept}, n_words bigint, spans array<struct<start: bigint, end: bigint>>, matches array<{MATCH}>"
            + ("" if last else ", words string"),
        )
    return found


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, width: int = 10, text: str = "text") -> DataFrame:
    """The documents in which no benchmark window occurs, with all their columns."""
    found = find_contamination(docs, benchmark, docs.columns, width, text)
    return found.where(F.size("spans") == 0).select("row.*")


def contamination_report(docs: DataFrame, benchmark: DataFrame, width: int = 10) -> DataFrame:
    """Per document: its words, those that benchmark windows cover, and which items occur."""
    found = find_contamination(docs, benchmark, ["doc_id"], width)
    items = F.array_sort(F.array_distinct(F.filter(F.col("matches.item"), lambda i: i.isNotNull())))
    n_hit = F.aggregate("spans", F.lit(0).cast("bigint"), lambda n, s: n + s["end"] - s["start"])
    return found.select(
        "row.doc_id", "n_words", n_hit.alias("n_hit"), F.size(items).cast("bigint").alias("n_items"),
        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"), (F.size("spans") > 0).alias("contaminated"),
        F.array_max("matches.words").alias("longest_match"),
    )
