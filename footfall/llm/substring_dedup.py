"""Remove passages that occur earlier in the corpus, found through anchors on a difference cover.

Every number modulo 13 is a difference of two of the residues 0, 1, 3 and 9.  So
wherever two long passages agree, they also agree in a short window that
starts at a place with one of these residues in both documents.  Only those
windows are hashed and compared over the corpus at first.  Where one occurs
again, the passage is extended: the full windows around it are compared.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.llm.repeats import Found, document_id, document_key, repeated_places
from footfall.llm.scratch import stage
from footfall.llm.tokens import ranges
from footfall.llm.words import slices, window_hashes, word_hashes

PERIOD = 13
COVER = np.isin(np.arange(PERIOD), (0, 1, 3, 9))

RESULT = "doc_id long, n_words long, n_removed long, kept_sha256 string, kept_text string"


def _windows(texts: pa.Array, ids: np.ndarray, length: int) -> Iterator[tuple[Found, np.ndarray, int]]:
    """Hash, document and place of every window within one text, by slices; with each text's number of windows and the slice's first text."""
    for a, b in slices(texts):
        words, first = word_hashes(texts[a:b])
        counts = np.maximum(np.diff(first) - length + 1, 0)
        at = ranges(first[:-1], counts)
        yield (window_hashes(words, length)[at], np.repeat(ids[a:b], counts), at - np.repeat(first[:-1], counts)), counts, a


def _together(parts: list[Found]) -> Found:
    if not parts:
        return np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.uint64)
    keys, docs, places = (np.concatenate(x) for x in zip(*parts, strict=True))
    return keys, docs, places.astype(np.uint64)


def _anchors(length: int) -> Callable[[pa.RecordBatch], Found]:
    def find(batch: pa.RecordBatch) -> Found:
        parts = []
        for (keys, docs, places), _, _ in _windows(batch.column(1), batch.column(0).to_numpy(), length):
            chosen = COVER[places % PERIOD]
            parts.append((keys[chosen], docs[chosen], places[chosen]))
        return _together(parts)

    return find


def _extended(length: int) -> Callable[[pa.RecordBatch], Found]:
    """Full windows that hold a repeated anchor within their first ``PERIOD`` places."""

    def find(batch: pa.RecordBatch) -> Found:
        parts, marks = [], batch.column(2).to_pylist()
        for (keys, docs, places), counts, start in _windows(batch.column(1), batch.column(0).to_numpy(), length):
            near = np.zeros(len(keys), bool)
            for mark, end, count in zip(marks[start:], np.cumsum(counts), counts, strict=False):
                anchors = np.frombuffer(mark, "<u8").astype(np.int64)
                starts = (anchors[:, None] - np.arange(PERIOD)).ravel()
                near[end - count + starts[(starts >= 0) & (starts < count)]] = True
            chosen = near
            parts.append((keys[chosen], docs[chosen], places[chosen]))
        return _together(parts)

    return find


def _remover(length: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, places in zip(batch.column(1), batch.column(2), strict=True):
                words = (text.as_py() or "").encode().split()
                n = len(words)
                if places.is_valid:
                    starts = np.frombuffer(places.as_py(), "<u8").astype(np.int64)
                    starts = starts[starts + length <= n]
                    depth = np.bincount(starts, minlength=n + 1) - np.bincount(starts + length, minlength=n + 1)
                    words = [words[i] for i in np.flatnonzero(np.cumsum(depth)[:n] == 0).tolist()]
                kept = b" ".join(words)
                rows.append((n, n - len(words), hashlib.sha256(kept).hexdigest(), kept.decode()))
            columns = zip(*rows, strict=True) if rows else [[]] * 4
            types = (pa.int64(), pa.int64(), pa.string(), pa.string())
            arrays = [batch.column(0), *(pa.array(c, t) for c, t in zip(columns, types, strict=True))]
            yield pa.RecordBatch.from_arrays(arrays, names=["doc_id", "n_words", "n_removed", "kept_sha256", "kept_text"])

    return remove


def remove_repeated_passages(docs: DataFrame, length: int = 20, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Remove every word covered by ``length`` words that also start earlier in the corpus.

    Earlier means in a document with a smaller id, or before in the same
    document; passages are judged on the texts as given.  One row per input
    row: doc_id, n_words, n_removed, kept_sha256 and kept_text (the kept words
    with a space between).  A null text has no words.  Rows with the same id,
    and rows without one that have the same text, count as copies of one document:
    they never make each other's words repeated, and what is removed from one is
    removed from all.  Rows without an id come before all others.  Other columns are ignored.  ``length`` must be at least 14.
    """
    docs = docs.select(document_key(F.col(id_col), F.col(text_col).cast("string")).alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    anchors = stage(repeated_places(docs, _anchors(length - PERIOD + 1), later_only=False), "anchors")
    near = docs.join(anchors.hint("shuffle_hash"), "doc_id")
    later = stage(repeated_places(near, _extended(length), later_only=True), "repeated-passages")
    kept = docs.join(later.hint("shuffle_hash"), "doc_id", "left").mapInArrow(_remover(length), RESULT)
    return kept.withColumn("doc_id", document_id(F.col("doc_id")))
