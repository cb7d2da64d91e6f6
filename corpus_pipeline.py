"""Prepare a text corpus for training: judge, deduplicate and pack it.

Each stage takes the documents that the one before it left, and writes what it
keeps as Parquet.  All stages but the last return the columns of the documents
table.  Rows are told apart by id and text, so rows without an id are handled
like others, and rows repeated in both count as one document.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.llm.jaccard_join import near_duplicate_groups
from footfall.llm.packing import pack_documents
from footfall.llm.quality_votes import judge_documents
from footfall.llm.scratch import stage
from footfall.llm.suffix_merge import remove_later_repeats
from footfall.llm.tokens import tokenizer_path

ROW = "_row_key"


def keyed(docs: DataFrame) -> DataFrame:
    """Add a key of id and text that is never null or negative, so that operators take it for an id."""
    return docs.withColumn(ROW, F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 1))


def keep_good_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject, among them all without text."""
    docs = keyed(docs)
    kept = judge_documents(docs, id_col=ROW).where("kept").select(F.col("doc_id").alias(ROW)).distinct()
    return docs.join(kept, ROW, "left_semi").drop(ROW)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of documents that share 80 % of their runs of five words, keep the one with the smallest id."""
    docs = keyed(docs)
    groups = near_duplicate_groups(docs, length=5, share=80, id_col=ROW).select(F.col("doc_id").alias(ROW), "component_id").distinct()
    ids = docs.select(ROW, "doc_id").distinct()
    first = groups.join(ids, ROW).groupBy("component_id").agg(F.min_by(ROW, F.struct(F.col("doc_id").isNull(), "doc_id", ROW)).alias(ROW))
    return docs.join(first.select(ROW), ROW, "left_semi").dropDuplicates([ROW]).drop(ROW)


def cut_repeated_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that occur before, so that each stays in one place; documents with nothing else go.

    Documents without text stay as they are, and repeated rows become one.
    """
    docs = keyed(docs).dropDuplicates([ROW])
    cut = remove_later_repeats(docs, id_col=ROW).select(F.col("doc_id").alias(ROW), "kept_text", "n_removed")
    left = docs.join(cut, ROW).where("n_removed = 0 or kept_text != ''")
    changed = F.col("n_removed") > 0
    return left.withColumns(
        {
            "text": F.when(changed, F.col("kept_text")).otherwise(F.col("text")),
            "n_chars": F.when(changed, F.length("kept_text").cast("long")).otherwise(F.col("n_chars")),
        }
    ).select(*[c for c in docs.columns if c != ROW])


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents into sequences of 1024 tokens."""
    return pack_documents(docs, tokenizer_path("byte_bpe_50k.json"), end_id=0)


STAGES = [
    ("quality rules", keep_good_text),
    ("near duplicates", keep_one_of_each),
    ("repeated text", cut_repeated_text),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table below ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, step in STAGES:
        docs = stage(step(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
