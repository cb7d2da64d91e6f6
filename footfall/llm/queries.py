"""Corpus jobs: each applies one operator to its whole table below ``sf_dir``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.llm.chat_format import format_conversations
from footfall.llm.hard_negatives import mine_hard_negatives
from footfall.llm.jaccard_join import near_duplicate_groups
from footfall.llm.language_id import identify_languages
from footfall.llm.language_model import score_documents
from footfall.llm.packing import pack_documents
from footfall.llm.quality_votes import judge_documents
from footfall.llm.scratch import new_folder
from footfall.llm.substring_dedup import remove_repeated_passages
from footfall.llm.suffix_merge import remove_all_repeats
from footfall.llm.token_files import read_token_files, write_token_files
from footfall.llm.tokens import tokenizer_path
from footfall.llm.top_k_search import top_k
from footfall.llm.whitening import whiten
from footfall.llm.word_bpe import encode_and_decode


def table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def token_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all documents as packed token files; list where each lies in them and a checksum of its ids."""
    path = new_folder(spark, "token-files")
    write_token_files(table(spark, sf_dir, "documents"), path, tokenizer_path("byte_bpe_50k.json"), end_id=2)
    return read_token_files(spark, path)


def quality_votes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Judge all documents by rules weighted with their estimated accuracies."""
    return judge_documents(table(spark, sf_dir, "documents"))


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack all documents into sequences of 1024 tokens."""
    return pack_documents(table(spark, sf_dir, "documents"), tokenizer_path("byte_bpe_50k.json"), end_id=0)


def word_bpe_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode and decode all documents with the word-level BPE file."""
    return encode_and_decode(table(spark, sf_dir, "documents"), tokenizer_path("word_bpe_49k.json"))


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The five best other vectors for every fiftieth one."""
    return top_k(table(spark, sf_dir, "embeddings"), F.col("vec_id") % 50 == 0)


def formatted_chats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Render all conversations that no longer one begins with."""
    return format_conversations(table(spark, sf_dir, "conversations"))


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove passages of 20 words from all documents that occur earlier among them."""
    return remove_repeated_passages(table(spark, sf_dir, "documents")).drop("kept_text")


def repeated_bytes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove all passages of 200 bytes from all documents that occur more than once among them."""
    return remove_all_repeats(table(spark, sf_dir, "documents")).drop("kept_text")


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group all documents whose word shingles are nearly the same."""
    return near_duplicate_groups(table(spark, sf_dir, "documents"), length=3, share=90)


def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score all documents with a recurrent network; a seventh of them, by a checksum of the id, is held out."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    return score_documents(table(spark, sf_dir, "documents"), held_out)


def hard_negatives(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Hard negatives for every hundredth vector; a seventh of the labels are wrong on purpose."""
    wrong = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return mine_hard_negatives(table(spark, sf_dir, "embeddings").withColumn("label", wrong), F.col("vec_id") % 100 == 0)


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Tell the language of all documents; a quarter of them, by a checksum of the id, is held out."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    return identify_languages(table(spark, sf_dir, "documents"), held_out)


def whitened_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All vectors on the eight leading components of their covariance."""
    return whiten(table(spark, sf_dir, "embeddings")).withColumn("deviation", F.col("deviation").try_cast("long"))
