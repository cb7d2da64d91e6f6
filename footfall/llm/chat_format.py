"""Collapse logged conversations to their longest versions and render them as training text.

A chat that is logged after every reply appears many times, each time a little
longer.  A rolling hash over the turns identifies what a conversation begins
with; a conversation that another one begins with is dropped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Turns that are hashed and rendered together, which bounds every window and every rendered text.
CHUNK = 1000


def turns_of(conversations: DataFrame, conv_col: str, turn_col: str, role_col: str, text_col: str) -> DataFrame:
    """Distinct turns with a hash of each and the chunk it lies in."""
    turns = conversations.select(
        F.col(conv_col).alias("conv_id"),
        F.coalesce(F.col(turn_col).cast("long"), F.lit(-1)).alias("turn"),
        F.coalesce(F.col(role_col).cast("string"), F.lit("unknown")).alias("role"),
        F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"),
    ).where("conv_id is not null")
    chunk = F.floor(F.col("turn") / CHUNK)
    return turns.distinct().select("*", chunk.alias("chunk"), F.xxhash64("turn", "role", "text").alias("hash"))


def versions(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Whole conversations (conv_id, hash, n) and all that they begin with (hash, n), short of the whole."""
    chunks = turns.groupBy("conv_id", "chunk").agg(F.bit_xor("hash").alias("hash"), F.count("*").alias("n"))
    before = Window.partitionBy("conv_id").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    bases = chunks.select(
        "conv_id",
        "chunk",
        F.coalesce(F.bit_xor("hash").over(before), F.lit(0)).alias("base_hash"),
        F.coalesce(F.sum("n").over(before), F.lit(0)).alias("base_n"),
    )
    whole = chunks.groupBy("conv_id").agg(F.bit_xor("hash").alias("hash"), F.sum("n").alias("n"))
    to_here = Window.partitionBy("conv_id", "chunk").orderBy("turn").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    rolling = turns.select("conv_id", "chunk", F.bit_xor("hash").over(to_here).alias("own_hash"), F.count("*").over(to_here).alias("own_n"))
    starts = (
        rolling.join(bases, ["conv_id", "chunk"])
        .join(whole.select("conv_id", F.col("n").alias("all_n")), "conv_id")
        .select(F.col("own_hash").bitwiseXOR(F.col("base_hash")).alias("hash"), (F.col("own_n") + F.col("base_n")).alias("n"), "all_n")
        .where("n < all_n")
        .select("hash", "n")
        .distinct()
    )
    return whole, starts


def rendered(role: Column, text: Column) -> Column:
    """A turn between its marks; marks inside the text are taken apart."""
    safe = F.replace(text, F.lit("<|"), F.lit("< |"))
    return F.concat(F.lit("<|"), F.replace(role, F.lit("|>"), F.lit("| >")), F.lit("|>\n"), safe, F.lit("<|end|>\n"))


def format_conversations(
    conversations: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text"
) -> DataFrame:
    """Render every conversation that is not the beginning of another one.

    One row per conversation and part: conv_id, part (from 0; a part holds
    the turns of one thousand turn numbers), n_turns and text.  Of equal
    conversations the one with the smallest id stays.  Turns are compared by
    number, role and text; repeated rows of a turn count once, and different
    rows with one turn number are rendered in the order of role and text.  A
    null turn number counts as -1, a null role as ``unknown`` and a null text
    as empty.  Rows without a conversation id belong to no conversation and
    are left out.  Other columns are ignored.
    """
    turns = turns_of(conversations, conv_col, turn_col, role_col, text_col)
    whole, starts = versions(turns)
    longest = whole.join(starts, ["hash", "n"], "left_anti").groupBy("hash", "n").agg(F.min("conv_id").alias("conv_id"))
    line = F.struct("turn", "role", "text")
    parts = (
        turns.join(longest.select("conv_id"), "conv_id", "left_semi")
        .groupBy("conv_id", "chunk")
        .agg(F.sort_array(F.collect_list(line)).alias("lines"))
    )
    place = F.row_number().over(Window.partitionBy("conv_id").orderBy("chunk")) - 1
    return parts.select(
        "conv_id",
        place.alias("part"),
        F.size("lines").alias("n_turns"),
        F.array_join(F.transform("lines", lambda x: rendered(x["role"], x["text"])), "").alias("text"),
    )
