"""Simple-8b: whole numbers packed into 64-bit words, as many to a word as their size allows.

The top four bits of a word select how many numbers share its other 60 bits.
Numbers are coded in blocks of fixed length and the first word of every block
is kept, so blocks code and decode side by side in array operations.  A number
that needs more than 60 bits goes to a list of escapes; its word holds its
place there.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

BLOCK = 1024
#: How many numbers a word holds by selector, and the bits of each; the last selector marks an escape.
COUNTS = np.array([60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1, 1, 1])
BITS = 60 // COUNTS
ESCAPE = 15
#: Selectors for up to ten numbers come first, since few blocks hold runs of very small numbers.
NEAR = 10


@dataclass
class Packed:
    words: np.ndarray
    #: Index of each block's first word.
    offsets: np.ndarray
    escapes: np.ndarray


def pack(numbers: np.ndarray) -> Packed:
    """Code unsigned numbers; an empty array gives no blocks."""
    numbers = numbers.astype(np.uint64)
    large = np.flatnonzero(numbers >> np.uint64(60))
    escapes, numbers[large] = numbers[large], np.arange(len(large), dtype=np.uint64)
    blocks = -(-len(numbers) // BLOCK)
    need = np.zeros(len(numbers) + 60, np.uint8)
    need[: len(numbers)] = np.frexp(numbers.astype(np.float64))[1].clip(1)
    escaped = np.zeros(len(numbers), bool)
    escaped[large] = True
    need[large] = 60
    at = np.arange(blocks) * BLOCK
    ends = np.minimum(at + BLOCK, len(numbers))
    open_, rounds = np.arange(blocks), []
    while len(open_):
        here, left = at[open_], ends[open_] - at[open_]
        widest = np.maximum.accumulate(need[here[:, None] + np.arange(NEAR)], axis=1)
        selector = np.full(len(here), 13)
        for s in range(12, 4, -1):
            n = COUNTS[s]
            selector[(widest[:, n - 1] <= BITS[s]) & (n <= left)] = s
        small = np.flatnonzero((selector == 5) & (widest[:, NEAR - 1] <= BITS[4]))
        if len(small):
            widest = np.maximum.accumulate(need[here[small][:, None] + np.arange(60)], axis=1)
            for s in range(4, -1, -1):
                fits = (widest[:, COUNTS[s] - 1] <= BITS[s]) & (COUNTS[s] <= left[small])
                selector[small[fits]] = s
        rounds.append((open_, here, selector))
        at[open_] = here + COUNTS[selector]
        open_ = open_[at[open_] < ends[open_]]
    if not rounds:
        return Packed(np.empty(0, np.uint64), np.empty(0, np.int64), escapes)
    block, here, selector = (np.concatenate(x) for x in zip(*rounds, strict=True))
    order = np.argsort(here, kind="stable")
    block, here, selector = block[order], here[order], selector[order]
    counts = COUNTS[selector]
    place = np.arange(len(numbers)) - np.repeat(here, counts)
    shifted = numbers << (place * np.repeat(BITS[selector], counts)).astype(np.uint64)
    selector[escaped[here] & (counts == 1)] = ESCAPE
    words = np.bitwise_or.reduceat(shifted, here) | selector.astype(np.uint64) << np.uint64(60)
    return Packed(words, np.searchsorted(block, np.arange(blocks)), escapes)


def unpack(packed: Packed, first: int = 0, last: int | None = None) -> np.ndarray:
    """Numbers of the blocks from ``first`` to before ``last``, by default of all."""
    bounds = np.append(packed.offsets, len(packed.words))
    words = packed.words[bounds[first] : bounds[len(packed.offsets) if last is None else last]]
    selector = (words >> np.uint64(60)).astype(np.int64)
    counts = COUNTS[selector]
    ends = np.cumsum(counts)
    place = np.arange(ends[-1] if len(ends) else 0) - np.repeat(ends - counts, counts)
    bits = np.repeat(BITS[selector], counts).astype(np.uint64)
    numbers = np.repeat(words, counts) >> place.astype(np.uint64) * bits & (np.uint64(1) << bits) - np.uint64(1)
    escaped = np.repeat(selector == ESCAPE, counts)
    numbers[escaped] = packed.escapes[numbers[escaped].astype(np.int64)]
    return numbers
