"""Token ids of whole texts by a public byte-level BPE file, each distinct piece of text encoded once."""

from __future__ import annotations

import functools
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

SPACE, LINE = 0x20, 0x0A
#: First bytes of characters that are certainly not white space: printable ASCII and Latin letters.
STARTS = np.zeros(257, bool)
STARTS[0x21:0x7F] = STARTS[0xC3:0xC9] = True
#: Bytes that white space can begin with or consist of.
BLANK = np.zeros(256, bool)
BLANK[:0x21] = BLANK[[0x7F, 0xC2, 0xE1, 0xE2, 0xE3]] = True


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def as_binary(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Offsets and UTF-8 bytes of a column of texts; a null text is empty."""
    texts = pa.concat_arrays([texts.cast(pa.large_string()).fill_null("")])
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    return at, np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)


def ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The integers of all ranges [start, start + count), one range after the other."""
    ends = np.cumsum(counts)
    return np.repeat(starts - ends + counts, counts) + np.arange(ends[-1] if len(ends) else 0)


class Encoded:
    """Ids of a batch of texts, put together only for the texts asked for."""

    def __init__(self, ids: np.ndarray, starts: np.ndarray, counts: np.ndarray, pieces: np.ndarray, first: np.ndarray) -> None:
        self._ids, self._starts, self._counts, self._pieces, self._first = ids, starts, counts, pieces, first
        ends = np.append(0, np.cumsum(counts[pieces], dtype=np.int64))
        #: Number of ids of each text.
        self.lengths = ends[first[1:]] - ends[first[:-1]]

    def ids(self, start: int, stop: int) -> np.ndarray:
        """Ids of the texts from ``start`` to before ``stop``, one text after the other."""
        pieces = self._pieces[self._first[start] : self._first[stop]]
        return self._ids[ranges(self._starts[pieces], self._counts[pieces])]

    def slices(self, most: int = 2_000_000) -> Iterator[tuple[int, int]]:
        """Runs of consecutive texts with about ``most`` ids together, at least one text each."""
        start = total = 0
        for i, n in enumerate(self.lengths.tolist()):
            if i > start and total + n > most:
                yield start, i
                start, total = i, 0
            total += n
        if start < len(self.lengths):
            yield start, len(self.lengths)


class ByteBpe:
    """Encodes texts as the tokenizers library does on each whole text, without special tokens added.

    The texts are cut where the tokenizer begins a new piece in any case:
    before a space that a word follows, and around a single line break between
    words.  Each distinct piece of a batch goes to the library once.
    """

    def __init__(self, path: str) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.line = self.tokenizer.encode("\n", add_special_tokens=False).ids[0]

    def encode(self, texts: pa.Array) -> Encoded:
        """Ids of a column of texts; a null text counts as empty."""
        offsets, data = as_binary(texts)
        begin, end = int(offsets[0]), int(offsets[-1])
        data = data[begin:end]
        offsets = offsets - begin
        word = STARTS[np.append(data, 0)[1:]] if len(data) else np.zeros(0, bool)
        cut = np.zeros(len(data) + 1, bool)
        cut[:-1] = (data == SPACE) & word
        solid = np.append(False, ~BLANK[data[:-1]] & (data[:-1] < 0x80)) if len(data) else word
        lone = np.flatnonzero((data == LINE) & word & solid)
        cut[lone] = cut[lone + 1] = True
        cut[offsets] = True
        cut[-1] = False
        at = np.flatnonzero(cut)
        first = np.searchsorted(at, offsets)
        if not len(at):
            return Encoded(np.empty(0, np.uint32), np.empty(0, np.int64), np.empty(0, np.int64), at, first)
        pieces = pa.Array.from_buffers(pa.large_binary(), len(at), [None, pa.py_buffer(np.append(at, len(data))), pa.py_buffer(data)])
        found = pieces.dictionary_encode()
        ids, counts = self._distinct(found.dictionary)
        return Encoded(ids, np.cumsum(counts) - counts, counts, found.indices.to_numpy(), first)

    def _distinct(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all distinct pieces after one another, and how many each has.

        Pieces without inner white space go to the library many at a time with
        a line break between them, which always is a token of its own there.
        """
        offsets, data = as_binary(pieces.cast(pa.large_string()))
        blank = np.append(0, np.cumsum(BLANK[data]))
        plain = blank[offsets[1:]] == blank[offsets[:-1] + 1]
        plain &= (data[offsets[:-1]] == SPACE) & (np.diff(offsets) > 1) | ~BLANK[data[offsets[:-1]]]
        texts = pieces.cast(pa.large_string())
        counts, parts, order = np.zeros(len(texts), np.int64), [], []
        easy, hard = np.flatnonzero(plain), np.flatnonzero(~plain)
        for some in np.array_split(easy, len(easy) // 20_000 + 1):
            groups = pa.array(np.append(np.arange(0, len(some), 200), len(some)), pa.int32())
            joined = [x + "\n" for x in pc.binary_join(pa.ListArray.from_arrays(groups, texts.take(pa.array(some)).cast(pa.string())), "\n").to_pylist()]
            got = [np.array(x.ids, np.uint32) for x in self.tokenizer.encode_batch_fast(joined, add_special_tokens=False)]
            if not got:
                continue
            ids = np.concatenate(got)
            ends = np.flatnonzero(ids == self.line)
            counts[some] = np.diff(ends, prepend=-1) - 1
            parts.append(np.delete(ids, ends))
            order.append(some)
        for some in np.array_split(hard, len(hard) // 20_000 + 1):
            for i, x in zip(some, self.tokenizer.encode_batch_fast(texts.take(pa.array(some)).to_pylist(), add_special_tokens=False), strict=True):
                counts[i] = len(x.ids)
                parts.append(np.array(x.ids, np.uint32))
        order = np.concatenate([*order, hard])
        ids = np.concatenate(parts) if parts else np.empty(0, np.uint32)
        starts = np.empty(len(texts), np.int64)
        starts[order] = np.cumsum(counts[order]) - counts[order]
        return ids[ranges(starts, counts)], counts


@functools.cache
def byte_bpe(path: str) -> ByteBpe:
    """The encoder of a tokenizer file, loaded once in each Python process."""
    return ByteBpe(path)
