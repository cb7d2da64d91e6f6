"""Remove passages that occur more than once in the corpus, by merging the sorted suffixes of shards.

Text is read in symbols of 40 bytes that start at every byte; a passage of 200
bytes is five symbols.  Each shard of texts is sorted once, as for its
Burrows-Wheeler transform.  Shards are merged by refining how their suffixes
interleave: the place of a suffix among all shards by one symbol more follows
from its first symbol and the place so far of the suffix after it.  In a shard's own
order these pairs ascend, so a round merges sorted lists and never sorts
suffixes again.  Suffixes with the same place have that many symbols in common;
those alone in their place hold no repeated passage and leave the merge.

Only text that can hold a repeated passage is merged.  Each passage belongs to
the smallest symbol hash within it; passages next to each other mostly share
theirs, and such a stretch of text goes to the bucket of that hash if another
stretch has the same one.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.llm.repeats import ANSWER, Found, by_document, document_id, document_key, repeated_places
from footfall.llm.scratch import stage
from footfall.llm.tokens import as_binary, ranges
from footfall.llm.words import mix, slices

SYMBOL = 40
ROUNDS = 5
LENGTH = SYMBOL * ROUNDS
#: Suffixes that are sorted together before shards are merged.
SHARD = 250_000
ODD = [np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93, 0xFF51AFD7ED558CCD)]

STRETCHES = "bucket int, batch long, sure boolean, data binary, sizes binary, docs binary, places binary"
STRETCHES_ARROW = pa.schema(
    [("bucket", pa.int32()), ("batch", pa.int64()), ("sure", pa.bool_()), *((c, pa.binary()) for c in ("data", "sizes", "docs", "places"))]
)
RESULT = "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept_text string"


def symbols(data: np.ndarray) -> np.ndarray:
    """Hash of the 40 bytes from every place where so many follow."""
    if len(data) < SYMBOL:
        return np.empty(0, np.uint64)
    eights = mix(np.ndarray((len(data) - 7,), "<u8", np.ascontiguousarray(data), strides=(1,)).astype(np.uint64))
    n = len(data) - SYMBOL + 1
    out = eights[:n] * ODD[0]
    for k in range(1, 5):
        out += eights[8 * k : 8 * k + n] * ODD[k]
    return mix(out)


def smallest_within(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of ``width`` consecutive values from each place."""
    n, size = len(values) - width + 1, 1
    if n <= 0:
        return values[:0]
    while 2 * size <= width:
        values = np.minimum(values[:-size], values[size:])
        size *= 2
    return np.minimum(values[:n], values[width - size : width - size + n])


def stretches(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Slices of texts as runs of passages with one smallest symbol: key, text, place, number of passages; and the bytes of each run's first."""
    for a, b in slices(texts, 3_000_000):
        offsets, data = as_binary(texts[a:b])
        data, offsets = data[offsets[0] : offsets[-1]], offsets - offsets[0]
        each = symbols(data)
        least = smallest_within(each, LENGTH - SYMBOL + 1)
        counts = np.maximum(np.diff(offsets) - LENGTH + 1, 0)
        inside = np.zeros(len(data) + 1, np.int8)
        some = counts > 0
        inside[offsets[:-1][some]] = 1
        inside[offsets[:-1][some] + counts[some]] -= 1
        inside = np.cumsum(inside[: len(least)], dtype=np.int8) > 0
        # A passage that starts with its smallest symbol is the last one with this occurrence of it.
        begins = np.ones(len(least), bool)
        begins[1:] = (least[1:] != least[:-1]) | (each[: len(least) - 1] == least[:-1])
        begins[offsets[:-1][some]] = True
        starts = np.flatnonzero(begins & inside)
        text = np.searchsorted(offsets, starts, "right") - 1
        ends = np.minimum(np.append(starts[1:], len(data)), offsets[text] + counts[text])
        yield least[starts], a + text, starts - offsets[text], ends - starts, (data, starts)


def _keys(batch: pa.RecordBatch) -> Found:
    ids = batch.column(0).to_numpy()
    parts = [(keys, ids[text], places) for keys, text, places, _, _ in stretches(batch.column(1))]
    keys, docs, places = (np.concatenate(x) for x in zip(*parts, strict=True)) if parts else (np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0))
    return keys, docs, places.astype(np.uint64)


def _sender(buckets: int, later_only: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Send the stretches whose key is repeated to its bucket; of equal ones in a batch, the first (with ``later_only``) or first two."""

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get().partitionId()
        for number, batch in enumerate(batches):
            name, ids, marks = task << 24 | number, batch.column(0).to_numpy(), batch.column(2).to_pylist()
            found: dict[bytes, tuple[int, list[tuple[int, int]]]] = {}
            for keys, text, places, counts, (data, starts) in stretches(batch.column(1)):
                wanted = np.zeros(len(keys), bool)
                bounds = np.searchsorted(text, np.arange(len(marks) + 1))
                for mark, a, b in zip(marks, bounds[:-1], bounds[1:], strict=True):
                    if b > a:
                        wanted[a + np.searchsorted(places[a:b], np.frombuffer(mark, "<u8").astype(np.int64)).clip(0, b - a - 1)] = True
                raw = data.tobytes()
                for i in np.flatnonzero(wanted).tolist():
                    some = raw[starts[i] : starts[i] + counts[i] + LENGTH - 1]
                    found.setdefault(some, (int(keys[i]) % buckets, []))[1].append((int(ids[text[i]]), int(places[i])))
            sent: dict[int, list[tuple[bytes, int, int]]] = {}
            sure = []
            for some, (bucket, where) in found.items():
                # Repeated rows are one document where only later occurrences count.
                where = sorted(set(where) if later_only else where)
                asked = 1 if later_only else 2
                sent.setdefault(bucket, []).extend((some, *x) for x in where[:asked])
                sure += [(doc, place << 32 | place + len(some) - LENGTH + 1) for doc, place in where[asked:]]
            rows = [(k, name, False, *_columns(v)) for k, v in sent.items()]
            if sure:
                docs, places = zip(*sure, strict=True)
                rows.append((name % buckets, name, True, b"", b"", np.array(docs, "<i8").tobytes(), np.array(places, "<u8").tobytes()))
            for at in range(0, len(rows), 200):
                columns = zip(*rows[at : at + 200], strict=True)
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, STRETCHES_ARROW.types, strict=True)], schema=STRETCHES_ARROW)

    return send


def _columns(found: list[tuple[bytes, int, int]]) -> tuple[bytes, bytes, bytes, bytes]:
    data, docs, places = zip(*found, strict=True)
    return b"".join(data), np.array([len(x) for x in data], "<u8").tobytes(), np.array(docs, "<i8").tobytes(), np.array(places, "<u8").tobytes()


def sort_shard(symbol: np.ndarray, left: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Suffixes that start ``at`` these places, in the order of their first five symbols."""
    order = at[np.argsort(symbol[at])]
    same = symbol[order[1:]] == symbol[order[:-1]]
    tied = np.flatnonzero(np.append(same, False) | np.append(False, same))
    some = order[tied]
    columns = [symbol[some]]
    for k in range(1, ROUNDS):
        inside = left[some] >= (k + 1) * SYMBOL
        columns.append(np.where(inside, symbol[np.where(inside, some + k * SYMBOL, 0)], np.uint64(0)))
    order[tied] = some[np.lexsort(columns[::-1])]
    return order


def repeated_starts(texts: list[bytes], weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge shards of texts that occur ``weights`` times each.

    Returns, for every byte of the joined texts, a number that the 200 bytes
    starting there share with their other occurrences, or -1 if they have none;
    and the offsets of the texts.
    """
    offsets = np.cumsum([0, *map(len, texts)])
    data = np.frombuffer(b"".join(texts), np.uint8)
    owner = np.repeat(np.arange(len(texts)), np.diff(offsets))
    left = offsets[owner + 1] - np.arange(len(data))
    at, symbol = np.flatnonzero(left >= SYMBOL), symbols(data)
    order = np.concatenate([sort_shard(symbol, left, part) for part in np.split(at, range(SHARD, len(at), SHARD))])
    first, place, n_places = None, np.full(len(data), -1), 0
    for k in range(ROUNDS):
        if first is None:
            keys = symbol[order]
        else:
            order = order[left[order] >= (k + 1) * SYMBOL]
            order = order[place[order + SYMBOL] >= 0]
            keys = first[order] * n_places + place[order + SYMBOL]
        new = np.ones(len(keys), bool)
        new[1:] = keys[1:] != keys[:-1]
        # The keys of each shard ascend, and a stable sort merges ascending lists.
        merged = np.sort(keys[new], kind="stable")
        merged = merged[np.append(True, merged[1:] != merged[:-1])[: len(merged)]]
        number = np.searchsorted(merged, keys[new])[np.cumsum(new) - 1]
        again = np.bincount(number, weights[owner[order]], len(merged))[number] > 1
        order, place = order[again], np.full(len(data), -1)
        place[order] = number[again]
        n_places = len(merged)
        first = place if first is None else first
    return place, offsets


def _later(number: np.ndarray, docs: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Which of the numbered starts, at these documents and places, have the same number as an earlier one."""
    some = np.flatnonzero(number >= 0)
    some = some[np.lexsort((places[some], docs[some], number[some]))]
    later = np.zeros(len(number), bool)
    later[some[1:]] = number[some[1:]] == number[some[:-1]]
    return later


def _merger(later_only: bool) -> Callable[[pa.Table], pa.Table]:
    """Which passages of the stretches in one bucket are repeated, as (first, end) of their starts."""

    def merge(table: pa.Table) -> pa.Table:
        sent = table.to_pylist()
        answers = [(r["batch"], r["docs"], r["places"]) for r in sent if r["sure"]]
        asked, texts, which = [r for r in sent if not r["sure"]], {}, []
        for row in asked:
            bounds = np.cumsum([0, *np.frombuffer(row["sizes"], "<u8").tolist()]).tolist()
            which.append(np.array([texts.setdefault(row["data"][a:b], len(texts)) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]))
        if texts:
            every = np.concatenate(which)
            number, offsets = repeated_starts(list(texts), np.bincount(every))
            repeated, sizes = number >= 0, np.diff(offsets)
            docs, places = (np.concatenate([np.frombuffer(r[c], "<i8") for r in asked]) for c in ("docs", "places"))
            if later_only:
                order = np.lexsort((places, docs, every))
                first = order[np.append(True, every[order][1:] != every[order][:-1])]
                repeated = _later(number, np.repeat(docs[first], sizes), np.repeat(places[first] - offsets[:-1], sizes) + np.arange(len(number)))
                # Whatever has an equal stretch before it goes as a whole.
                whole = (docs != docs[first][every]) | (places != places[first][every])
            else:
                whole = np.zeros(len(every), bool)
            edges = np.diff(np.concatenate([[0], repeated.astype(np.int8), [0]]))
            firsts, ends = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
            bounds, batches = np.searchsorted(firsts, offsets), np.repeat(np.arange(len(asked)), list(map(len, which)))
            counts = np.where(whole, 0, bounds[every + 1] - bounds[every])
            at, base = ranges(bounds[every], counts), np.repeat(places - offsets[every], counts)
            spans = np.concatenate([firsts[at] + base << 32 | ends[at] + base, places[whole] << 32 | places[whole] + sizes[every[whole]] - LENGTH + 1])
            docs, batches = (np.concatenate([np.repeat(x, counts), x[whole]]) for x in (docs, batches))
            order = np.argsort(batches, kind="stable")
            cuts = np.searchsorted(batches[order], np.arange(len(asked) + 1))
            answers += [(row["batch"], docs[order[a:b]].tobytes(), spans[order[a:b]].tobytes()) for row, a, b in zip(asked, cuts[:-1], cuts[1:], strict=True) if b > a]
        columns = zip(*answers, strict=True) if answers else [[], [], []]
        return pa.Table.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.binary(), pa.binary()), strict=True)], names=["batch", "docs", "places"])

    return merge


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for text, places in zip(batch.column(1), batch.column(2), strict=True):
            data = (text.as_py() or "").encode()
            spans, n = 0, len(data)
            if places.is_valid:
                both = np.frombuffer(places.as_py(), "<u8")
                first, end = (both >> np.uint64(32)).astype(np.int64), (both & np.uint64(0xFFFFFFFF)).astype(np.int64) + LENGTH - 1
                first, end = first[end <= n], end[end <= n]
                covered = np.cumsum(np.bincount(first, minlength=n + 1) - np.bincount(end, minlength=n + 1))[:n] > 0
                spans = int(covered[:1].sum() + (covered[1:] & ~covered[:-1]).sum())
                data = np.frombuffer(data, np.uint8)[~covered].tobytes()
            rows.append((n, n - len(data), spans, hashlib.sha256(data).hexdigest(), data.decode(errors="ignore")))
        columns = zip(*rows, strict=True) if rows else [[]] * 5
        types = (pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.string())
        arrays = [batch.column(0), *(pa.array(c, t) for c, t in zip(columns, types, strict=True))]
        yield pa.RecordBatch.from_arrays(arrays, names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept_text"])


def _without_repeats(docs: DataFrame, id_col: str, text_col: str, later_only: bool) -> DataFrame:
    docs = docs.select(document_key(F.col(id_col), F.col(text_col).cast("string")).alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    shared = stage(repeated_places(docs, _keys, later_only=False), "shared-symbols")
    near = docs.join(shared.hint("shuffle_hash"), "doc_id")
    buckets = 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    merged = near.mapInArrow(_sender(buckets, later_only), STRETCHES).groupBy("bucket").applyInArrow(_merger(later_only), ANSWER)
    repeats = stage(by_document(merged), "repeated-bytes")
    kept = docs.join(repeats.hint("shuffle_hash"), "doc_id", "left").mapInArrow(_remove, RESULT)
    return kept.withColumn("doc_id", document_id(F.col("doc_id")))


def remove_all_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Remove every byte covered by 200 bytes that also start anywhere else in the corpus.

    All occurrences go, the first one too; matches never cross documents, and
    are judged on the texts as given.  One row per input row: doc_id, n_bytes,
    n_removed, n_spans (maximal removed runs), kept_sha256 (of the remaining
    bytes) and kept_text (these as text, without characters cut in half).  A
    null text is empty.  Repeated rows are documents of their own, so all of
    their text is repeated; but rows with the same id must have equal texts,
    since what is removed from one is removed from all.
    Other columns are ignored.
    """
    return _without_repeats(docs, id_col, text_col, later_only=False)


def remove_later_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Remove every byte covered by 200 bytes that also start earlier in the corpus.

    Earlier means in a document with a smaller id, or before in the same one; so
    the first occurrence of each passage stays.  Rows with the same id, and rows
    without one that have the same text, count as copies of one document and
    must have equal texts.  Rows without an id come before all others.  All else,
    and the result's columns, are as in ``remove_all_repeats``.
    """
    return _without_repeats(docs, id_col, text_col, later_only=True)
