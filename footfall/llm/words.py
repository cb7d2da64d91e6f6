"""Words of whole texts as arrays of 64-bit hashes, and hashes of windows over them."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

from footfall.llm.tokens import as_binary

BLANK = np.zeros(256, bool)
BLANK[[0x20, *range(0x09, 0x0E)]] = True
#: Turns A-Z into lower case and keeps every other byte.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over the whole value."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def join_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Hash of a sequence from those of its two parts."""
    return mix(left * np.uint64(0x9E3779B97F4A7C15) + right)


def window_hashes(items: np.ndarray, length: int) -> np.ndarray:
    """Hash of ``length`` consecutive items from every place where so many follow."""
    if len(items) < length:
        return items[:0]
    power, size, out, done = items, 1, None, 0
    while True:
        if length & size:
            n = len(items) - done - size + 1
            out = power if out is None else join_hashes(out[:n], power[done : done + n])
            done += size
        if done == length:
            return out[: len(items) - length + 1]
        power = join_hashes(power[:-size], power[size:])
        size *= 2


def slices(texts: pa.Array, most: int = 8_000_000) -> Iterator[tuple[int, int]]:
    """Runs of consecutive texts with about ``most`` bytes together, at least one text each."""
    offsets, _ = as_binary(texts)
    start = 0
    while start < len(texts):
        stop = max(start + 1, int(np.searchsorted(offsets, offsets[start] + most, "right")) - 1)
        yield start, stop
        start = stop


def word_hashes(texts: pa.Array, lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of the texts, and the index of each text's first word with the total at the end.

    Words are runs of bytes other than ASCII white space.  ``lower`` treats A-Z as a-z.
    """
    offsets, data = as_binary(texts)
    begin, end = int(offsets[0]), int(offsets[-1])
    data, offsets = data[begin:end], offsets - begin
    if lower:
        data = LOWER[data]
    inside = np.append(~BLANK[data], False)
    change = inside.copy()
    change[1:] ^= inside[:-1]
    # Words also end where a text does.
    edges = offsets[1:-1]
    edges = np.unique(edges[(edges > 0) & (edges < len(data))])
    split = edges[inside[edges] & inside[edges - 1]]
    bounds = np.sort(np.concatenate([np.flatnonzero(change), split, split]))
    starts, ends = bounds[::2], bounds[1::2]
    first = np.searchsorted(starts, offsets)
    if not len(starts):
        return np.empty(0, np.uint64), first
    # White space between words gets entries of its own, so that offsets may follow each other.
    both = np.append(np.stack([starts, ends], axis=1).ravel(), ends[-1])
    found = pa.Array.from_buffers(pa.large_binary(), len(both) - 1, [None, pa.py_buffer(both), pa.py_buffer(np.ascontiguousarray(data))])
    found = found.take(pa.array(np.arange(0, len(both) - 1, 2))).dictionary_encode()
    distinct = np.fromiter(map(xxh3_64_intdigest, found.dictionary.to_pylist()), np.uint64, len(found.dictionary))
    return distinct[found.indices.to_numpy()], first
