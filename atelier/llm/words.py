"""Vectorised words, word hashes and shingles of Arrow text batches.

A batch is cut into slices of about a megabyte of text (a longer document is a
slice of its own), so memory does not depend on how many documents a batch
holds. Words are found on the UTF-8 bytes: every delimiter is an ASCII
character, and no byte of a longer character can be mistaken for one.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20

_BASE = np.uint64(0x9E3779B97F4A7C13)
_BASE_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_STEP = np.uint64(0xD6E8FEB86659FD95)

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32

#: Bytes of words that any white space separates.
SPACED = np.ones(256, dtype=bool)
SPACED[[0x20, *range(0x09, 0x0E)]] = False

#: Bytes of words of letters and digits, after lower-casing; other alphabets count as letters.
ALPHANUMERIC = np.zeros(256, dtype=bool)
ALPHANUMERIC[[*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True

_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def _power(kind: str, size: int) -> np.ndarray:
    if len(_powers[kind]) < size:
        steps = np.full(max(size, SLICE_BYTES + 1), _BASE if kind == "up" else _BASE_INVERSE)
        steps[0] = 1
        _powers[kind] = np.cumprod(steps, dtype=np.uint64)
    return _powers[kind][:size]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every bit depends on all of them."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


@dataclass
class Words:
    """Words of several documents, in order; ``first[d]:first[d + 1]`` are those of document d."""

    hashes: np.ndarray
    first: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    data: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    @property
    def documents(self) -> np.ndarray:
        """The document of each word."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)


def text_slices(texts: pa.Array) -> Iterator[tuple[int, int]]:
    """Ranges of rows that hold about ``SLICE_BYTES`` of text each."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    begin = 0
    while begin < len(texts):
        base = ends[begin - 1] if begin else 0
        end = max(begin + 1, int(np.searchsorted(ends, base + SLICE_BYTES, "right")))
        yield begin, end
        begin = end


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts together, and where each text begins; null counts as empty."""
    texts = pa.concat_arrays([pc.fill_null(texts.cast(pa.large_string()), "")])
    offsets = np.frombuffer(texts.buffers()[1], np.int64, len(texts) + 1, texts.offset * 8)
    held = texts.buffers()[2]
    data = np.frombuffer(held, np.uint8)[offsets[0]: offsets[-1]] if held else np.zeros(0, np.uint8)
    return data, offsets - offsets[0]


def find_words(texts: pa.Array, letters: np.ndarray = SPACED) -> Words:
    """Words of lower-cased (A-Z) texts, as 64-bit hashes with their byte positions."""
    data, offsets = text_bytes(texts)
    data = _LOWER[data]
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = letters[data]
    edges = inside[1:] != inside[:-1]
    cuts = offsets[1:-1]
    cuts = cuts[inside[cuts] & inside[cuts + 1]]
    begins = edges & inside[1:]
    stops = edges & inside[:-1]
    begins[cuts] = stops[cuts] = True
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _power("up", len(data)), out=sums[1:])
    hashes = mix((sums[ends] - sums[starts]) * _power("down", len(data) + 1)[starts])
    return Words(hashes, np.searchsorted(starts, offsets), starts, ends, data)


def shingles(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``width`` words, and where each document's begin.

    A document of fewer words has one run, of all its words; one without words has none.
    """
    counts, first = words.counts, words.first
    runs = np.where(counts >= width, counts - width + 1, np.minimum(counts, 1))
    begins = np.concatenate([[0], np.cumsum(runs)])
    at = np.arange(begins[-1]) + np.repeat(first[:-1] - begins[:-1], runs)
    held = np.concatenate([words.hashes, np.zeros(width, np.uint64)])
    left = np.repeat(first[1:], runs) - at
    out = np.zeros(len(at), np.uint64)
    for k in range(width):
        out = out * _STEP + np.where(left > k, held[at + k], np.uint64(k + 1))
    return mix(out), begins


def count_words(texts: pa.Array, letters: np.ndarray = SPACED) -> np.ndarray:
    """How many words each text has; null counts as empty."""
    data, offsets = text_bytes(texts)
    inside = letters[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    cuts = offsets[:-1][offsets[:-1] < len(data)]
    begins[cuts] = inside[cuts]
    return np.diff(np.concatenate([[0], np.cumsum(begins)])[offsets])


def run_hashes(words: Words, begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of runs of consecutive words, whose lengths may differ; ``ends`` are exclusive."""
    size = len(words.hashes)
    sums = np.zeros(size + 1, np.uint64)
    np.cumsum(words.hashes * _power("up", size), out=sums[1:])
    return mix((sums[ends] - sums[begins]) * _power("down", size + 1)[begins] + (ends - begins).astype(np.uint64))
