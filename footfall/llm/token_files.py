"""Write a corpus as files of packed token ids, and read them back.

The files are Parquet: each row holds consecutive documents with their ids in
Simple-8b words (see ``word_packing``), so any executor can read any row by
itself.  Documents lie in ascending order of their id column; ``part`` and
``start_in_part`` give each row its place.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from footfall.llm.tokens import byte_bpe
from footfall.llm.word_packing import Packed, pack, unpack

FILE_SCHEMA = (
    "part int, start_in_part long, doc_ids array<bigint>, lengths array<bigint>, "
    "words binary, block_offsets binary, escapes binary"
)
FILE_ARROW = pa.schema(
    [
        ("part", pa.int32()),
        ("start_in_part", pa.int64()),
        ("doc_ids", pa.list_(pa.int64())),
        ("lengths", pa.list_(pa.int64())),
        ("words", pa.binary()),
        ("block_offsets", pa.binary()),
        ("escapes", pa.binary()),
    ]
)


def with_end(ids: np.ndarray, lengths: np.ndarray, end_id: int) -> np.ndarray:
    """The ids of consecutive documents with ``end_id`` after each."""
    return np.insert(ids, np.cumsum(lengths), end_id)


def write_token_files(
    docs: DataFrame, path: str, tokenizer: str, end_id: int, id_col: str = "doc_id", text_col: str = "text"
) -> None:
    """Tokenize whole texts and write their ids to ``path`` in ascending order of ``id_col``.

    Every document ends with ``end_id``.  A null or empty text has that id
    alone; a null document id sorts first; rows that repeat an id are all
    written, in the order of their texts.  Other columns are ignored.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe, part, start = byte_bpe(tokenizer), TaskContext.get().partitionId(), 0
        for batch in batches:
            found = bpe.encode(batch.column(1))
            for first, last in found.slices():
                lengths = found.lengths[first:last]
                ids = with_end(found.ids(first, last), lengths, end_id)
                packed = pack(ids)
                columns = [
                    [part],
                    [start],
                    [batch.column(0)[first:last].to_pylist()],
                    [lengths + 1],
                    [packed.words.astype("<u8").tobytes()],
                    [packed.offsets.astype("<u4").tobytes()],
                    [packed.escapes.astype("<u8").tobytes()],
                ]
                start += len(ids)
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, FILE_ARROW.types, strict=True)], schema=FILE_ARROW)

    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    ordered = docs.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(encode, FILE_SCHEMA).write.parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per document of the files: doc_id, start, n_tokens, ids_crc32.

    ``start`` counts the ids of all documents before it; ``ids_crc32`` is over
    the ids as little-endian unsigned 32-bit integers.
    """

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                packed = Packed(
                    np.frombuffer(row["words"], "<u8"),
                    np.frombuffer(row["block_offsets"], "<u4"),
                    np.frombuffer(row["escapes"], "<u8"),
                )
                data = memoryview(unpack(packed).astype("<u4").tobytes())
                ends = np.cumsum(row["lengths"])
                starts = ends - row["lengths"]
                sums = [zlib.crc32(data[4 * a : 4 * b]) for a, b in zip(starts.tolist(), ends.tolist(), strict=True)]
                yield pa.RecordBatch.from_pydict(
                    {
                        "part": pa.array([row["part"]] * len(sums), pa.int32()),
                        "doc_id": pa.array(row["doc_ids"], pa.int64()),
                        "start": pa.array(starts + row["start_in_part"], pa.int64()),
                        "n_tokens": pa.array(row["lengths"], pa.int64()),
                        "ids_crc32": pa.array(sums, pa.int64()),
                    }
                )

    files = spark.read.schema(FILE_SCHEMA).parquet(path)
    sizes = files.groupBy("part").agg(F.max(F.col("start_in_part") + F.aggregate("lengths", F.lit(0).cast("long"), lambda a, b: a + b)).alias("size"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    # One row per written partition, however much text each holds.
    bases = sizes.select("part", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("base"))
    found = files.mapInArrow(decode, "part int, doc_id long, start long, n_tokens long, ids_crc32 long")
    return found.join(F.broadcast(bases), "part").select("doc_id", (F.col("start") + F.col("base")).alias("start"), "n_tokens", "ids_crc32")
