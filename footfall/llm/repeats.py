"""Find keys that occur more than once in a corpus, and tell each document where its own lie.

Tasks send their keys in packed arrays to the bucket that a key belongs to,
and get back which of them count as repeated.  A key that a task holds many
times is sent twice only, since the other occurrences are repeated in any case;
so a key that a third of all documents share stays a small share of its bucket.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Rows without an id are told apart by their text, with keys below every id: from -2^63 on, 2^61 of them.
NO_ID, KEYS = -(2**63), 2**61

#: Keys with the document and the place in it where each occurs.
Found = tuple[np.ndarray, np.ndarray, np.ndarray]

SENT = "bucket int, batch long, sure boolean, keys binary, docs binary, places binary"
SENT_ARROW = pa.schema(
    [("bucket", pa.int32()), ("batch", pa.int64()), ("sure", pa.bool_()), ("keys", pa.binary()), ("docs", pa.binary()), ("places", pa.binary())]
)
ANSWER = "batch long, docs binary, places binary"
MARKS = "doc_id long, places binary"


def document_key(id_: Column, text: Column) -> Column:
    """Id of a row, or a key of its text if it has none."""
    return F.coalesce(id_.cast("long"), F.lit(NO_ID) + F.pmod(F.xxhash64(text), F.lit(KEYS)))


def document_id(key: Column) -> Column:
    """The id behind a key, or null."""
    return F.when(key >= NO_ID + KEYS, key)


def _sender(find: Callable[[pa.RecordBatch], Found], buckets: int, later_only: bool) -> Callable:
    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get().partitionId()
        for number, batch in enumerate(batches):
            keys, docs, places = find(batch)
            order = np.lexsort((places, docs, keys))
            keys, docs, places = keys[order], docs[order], places[order]
            if later_only and len(keys):
                # Repeated rows are one document, whose places count once.
                new = np.append(True, (keys[1:] != keys[:-1]) | (docs[1:] != docs[:-1]) | (places[1:] != places[:-1]))
                keys, docs, places = keys[new], docs[new], places[new]
            again, sure = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
            again[1:] = keys[1:] == keys[:-1]
            sure[1:] = again[1:] & again[:-1]
            name = task << 24 | number
            rows = []
            if sure.any():
                rows.append((name % buckets, name, True, b"", docs[sure].tobytes(), places[sure].tobytes()))
            keys, docs, places = keys[~sure], docs[~sure], places[~sure]
            # Sorted keys fall into consecutive buckets.
            bounds = np.searchsorted(keys, np.array([(i << 64) // buckets for i in range(1, buckets)], np.uint64))
            for bucket, (a, b) in enumerate(zip([0, *bounds], [*bounds, len(keys)], strict=True)):
                if b > a:
                    rows.append((bucket, name, False, keys[a:b].tobytes(), docs[a:b].tobytes(), places[a:b].tobytes()))
            for at in range(0, len(rows), 500):
                columns = zip(*rows[at : at + 500], strict=True)
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, SENT_ARROW.types, strict=True)], schema=SENT_ARROW)

    return send


def _compare(later_only: bool) -> Callable[[pa.Table], pa.Table]:
    def compare(table: pa.Table) -> pa.Table:
        sent = table.to_pylist()
        asked = [row for row in sent if not row["sure"]]
        answers = [(row["batch"], row["docs"], row["places"]) for row in sent if row["sure"]]
        if asked:
            keys, docs, places = (np.concatenate([np.frombuffer(r[c], t) for r in asked]) for c, t in (("keys", "u8"), ("docs", "i8"), ("places", "u8")))
            owner = np.repeat(np.arange(len(asked)), [len(r["keys"]) // 8 for r in asked])
            order = np.lexsort((places, docs, keys))
            keys, docs, places, owner = keys[order], docs[order], places[order], owner[order]
            same = np.append(False, keys[1:] == keys[:-1])
            if later_only:
                first = np.maximum.accumulate(np.where(same, 0, np.arange(len(keys))))
                repeated = (docs != docs[first]) | (places != places[first])
            else:
                repeated = same | np.append(same[1:], False)
            docs, places, owner = docs[repeated], places[repeated], owner[repeated]
            order = np.argsort(owner, kind="stable")
            bounds = np.searchsorted(owner[order], np.arange(len(asked) + 1))
            for row, a, b in zip(asked, bounds[:-1], bounds[1:], strict=True):
                if b > a:
                    answers.append((row["batch"], docs[order[a:b]].tobytes(), places[order[a:b]].tobytes()))
        columns = zip(*answers, strict=True) if answers else [[], [], []]
        return pa.Table.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.binary(), pa.binary()), strict=True)], names=["batch", "docs", "places"])

    return compare


def _by_document(table: pa.Table) -> pa.Table:
    """The answers for one batch as one row of ascending places for each document."""
    docs, places = (np.concatenate([np.frombuffer(x, t) for x in table[c].to_pylist()]) for c, t in (("docs", "i8"), ("places", "u8")))
    order = np.lexsort((places, docs))
    docs, places = docs[order], places[order]
    starts = np.flatnonzero(np.append(True, docs[1:] != docs[:-1]))
    parts = [places[a:b].tobytes() for a, b in zip(starts, [*starts[1:], len(docs)], strict=True)]
    return pa.Table.from_arrays([pa.array(docs[starts]), pa.array(parts, pa.binary())], names=["doc_id", "places"])


def repeated_places(docs: DataFrame, find: Callable[[pa.RecordBatch], Found], later_only: bool) -> DataFrame:
    """Places of repeated keys by document: doc_id, and places as little-endian unsigned 64-bit integers.

    ``find`` gives the keys of a batch of ``docs``.  With ``later_only`` the
    first occurrence of a key, by document and place, does not count.
    """
    buckets = 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sent = docs.mapInArrow(_sender(find, buckets, later_only), SENT)
    return by_document(sent.groupBy("bucket").applyInArrow(_compare(later_only), ANSWER))


def by_document(answers: DataFrame) -> DataFrame:
    """The places in answers to many batches as one row per document."""
    marks = answers.groupBy("batch").applyInArrow(_by_document, MARKS)
    # Rows that repeat a document may lie in several batches.
    return marks.groupBy("doc_id").agg(F.array_join(F.collect_list(F.hex("places")), "").alias("places")).select("doc_id", F.unhex("places").alias("places"))
