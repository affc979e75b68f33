"""SuperMinHash signatures of sets of word shingles."""

from __future__ import annotations

import numpy as np

from atelier.llm.words import mix

SLOTS = 512
_RANDOM_BITS = np.uint64(23)  # besides the 9 of a rank


def super_minhash(elements: np.ndarray, first: np.ndarray) -> np.ndarray:
    """One signature of ``SLOTS`` values per set; ``first[s]:first[s + 1]`` are the elements of set s.

    Every element ranks the slots by a permutation of its own and offers each
    slot its rank and a random fraction; the least offer stays. The ranks of
    one element all differ, so signatures vary less than with independent
    hashes. All elements offer their first rank, then their second, and so on.
    A set whose slots are all taken by lower ranks needs no more offers, which
    long texts reach after the first few. An element's permutation steps
    through the slots from a random one by a random odd width.
    """
    sets = len(first) - 1
    values = np.full(sets * SLOTS, np.uint32(0xFFFFFFFF))
    base = np.repeat(np.arange(sets) * SLOTS, np.diff(first))
    start = (elements & np.uint64(SLOTS - 1)).astype(np.int64)
    width = ((elements >> np.uint64(20)) & np.uint64(SLOTS - 1)).astype(np.int64) | 1
    for rank in range(SLOTS):
        if not len(elements):
            break
        fraction = mix(elements + np.uint64(rank * 0x9E3779B97F4A7C15 % 2**64)) >> (np.uint64(64) - _RANDOM_BITS)
        slot = base + ((start + rank * width) & (SLOTS - 1))
        np.minimum.at(values, slot, (np.uint64(rank) << _RANDOM_BITS | fraction).astype(np.uint32))
        full = values.reshape(sets, SLOTS).max(1) < (rank + 1) << int(_RANDOM_BITS)
        going = ~full[base // SLOTS]
        elements, base, start, width = elements[going], base[going], start[going], width[going]
    return values.reshape(sets, SLOTS)
