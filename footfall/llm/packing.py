"""Pack tokenized documents into training sequences of fixed length.

Documents are dealt at random into groups of a bounded number, and every group
is packed by itself.  What a document has beyond whole sequences is placed
first-fit decreasing; a tournament tree over the bins' free room finds the
first bin with enough of it.  Room that is still free is then filled by
cutting up the emptiest bins.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.llm.token_files import with_end
from footfall.llm.tokens import byte_bpe

#: (document, start in the document, length)
Piece = tuple[int, int, int]


class FreeRoom:
    """Tournament tree: each node holds the largest free room of the bins below it."""

    def __init__(self, bins: int, capacity: int) -> None:
        self.size = 1 << max(0, bins - 1).bit_length()
        self.most = [capacity] * (2 * self.size)

    def take(self, length: int) -> int:
        """The first bin with room for ``length``, which it takes."""
        most, node = self.most, 1
        while node < self.size:
            node *= 2
            if most[node] < length:
                node += 1
        found = node - self.size
        most[node] -= length
        while node > 1:
            node //= 2
            most[node] = max(most[2 * node], most[2 * node + 1])
        return found


def first_fit_decreasing(pieces: list[Piece], capacity: int) -> list[list[Piece]]:
    """Bins of pieces, each of at most ``capacity``; no piece is longer."""
    room, bins = FreeRoom(len(pieces), capacity), []
    for piece in sorted(pieces, key=lambda p: (-p[2], p[0])):
        at = room.take(piece[2])
        if at == len(bins):
            bins.append([])
        bins[at].append(piece)
    return bins


def fill_up(bins: list[list[Piece]], capacity: int) -> list[list[Piece]]:
    """Move pieces from the emptiest bins into the room left in the fullest, cut where needed.

    At most one bin stays partly filled; it is split into sequences whose
    lengths are powers of two, which need no padding.
    """
    used = [sum(p[2] for p in b) for b in bins]
    order = sorted(range(len(bins)), key=lambda i: (-used[i], i))
    full, last = 0, len(order) - 1
    while full < last:
        target, source = order[full], order[last]
        if used[target] == capacity:
            full += 1
        elif not bins[source]:
            last -= 1
        else:
            doc, start, length = bins[source].pop()
            moved = min(length, capacity - used[target])
            bins[target].append((doc, start, moved))
            used[target] += moved
            used[source] -= moved
            if moved < length:
                bins[source].append((doc, start + moved, length - moved))
    out = [bins[i] for i in order if bins[i] and used[i] == capacity]
    for rest in [bins[i] for i in order if bins[i] and used[i] < capacity]:
        total = sum(p[2] for p in rest)
        while rest:
            length = 1 << (total.bit_length() - 1)
            total -= length
            out.append([])
            while length:
                doc, start, n = rest.pop()
                out[-1].append((doc, start, min(n, length)))
                if n > length:
                    rest.append((doc, start + length, n - length))
                length -= min(n, length)
    return out


def pack_group(lengths: list[int], capacity: int) -> list[list[Piece]]:
    """Sequences of pieces that hold all tokens of documents with these lengths once."""
    whole = [[(i, at, capacity)] for i, n in enumerate(lengths) for at in range(0, n - capacity + 1, capacity)]
    rest = [(i, n - n % capacity, n % capacity) for i, n in enumerate(lengths) if n % capacity]
    return whole + fill_up(first_fit_decreasing(rest, capacity), capacity)


PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"


def _packer(tokenizer: str, end_id: int, capacity: int) -> Callable[[pa.Table], pa.Table]:
    def pack(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        found = byte_bpe(tokenizer).encode(pa.concat_arrays(table["text"].chunks))
        lengths = (found.lengths + 1).tolist()
        ids = table["doc_id"].to_pylist()
        base = table["bin_group"][0].as_py() << 32
        rows, by_doc = [], [[] for _ in lengths]
        for k, sequence in enumerate(pack_group(lengths, capacity)):
            offset = 0
            for doc, start, length in sequence:
                by_doc[doc].append((start, length, base + k, offset))
                offset += length
        for first, last in found.slices():
            data = memoryview(with_end(found.ids(first, last), found.lengths[first:last], end_id).astype("<u4").tobytes())
            at = 0
            for doc in range(first, last):
                for start, length, sequence, offset in by_doc[doc]:
                    crc = zlib.crc32(data[4 * (at + start) : 4 * (at + start + length)])
                    rows.append((ids[doc], start, length, crc, lengths[doc], sequence, offset))
                at += lengths[doc]
        names = [c.split()[0] for c in PIECES.split(", ")]
        return pa.Table.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows, strict=True)], names=names)

    return pack


def pack_documents(
    docs: DataFrame,
    tokenizer: str,
    end_id: int,
    capacity: int = 1024,
    group_docs: int = 2000,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Cut all documents into pieces and place these in sequences of ``capacity`` tokens.

    One row per piece: doc_id, start (tokens of its document before it),
    length, ids_crc32, doc_tokens, sequence_id and its offset there.  Every
    document ends with ``end_id``, so a null or empty text is a piece of one
    token.  Rows with a null or repeated id are packed like any other.  A
    group holds about ``group_docs`` documents at any size of the corpus.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    groups = docs.count() // group_docs + 1
    dealt = docs.withColumn("bin_group", F.pmod(F.xxhash64("doc_id", F.substring("text", 1, 64)), F.lit(groups)))
    return dealt.groupBy("bin_group").applyInArrow(_packer(tokenizer, end_id, capacity), PIECES)
