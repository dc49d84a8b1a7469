"""Chat formatting after collapsing cumulative snapshots.

A chat service often logs a conversation again after every turn, so a log
holds many conversations that are prefixes of longer ones.  A rolling hash of
the first turns, kept for every turn, shows this: a conversation is redundant
when the hash of all its turns is the hash of another one's first turns.
Anti-joins keep the maximal conversations, and only those are rendered.

Turns are ordered by number; exact repeats of a turn count once, and turns that
share a number are ordered by role and text.  A null role or text reads as an
empty one.  Of equal conversations the smallest id is kept, with the number of
copies.  Rows with a null conv_id belong to no conversation and are left out.
Only the four named columns are read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerloom.session import materialise, new_work_folder

# How a turn is written; the markers are those of the common ChatML layout.
TURN_START, TURN_END = "<|im_start|>", "<|im_end|>"


def maximal_conversations(turns: DataFrame) -> DataFrame:
    """(conv_id, copies) of conversations that no longer one begins with."""
    at = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    # Each turn is hashed with its place, so the exclusive or of the first
    # hashes stands for the turns in their order.
    place = F.row_number().over(at)
    hashed = turns.withColumn("place", place).select(
        "conv_id",
        "place",
        *(F.xxhash64(F.lit(seed), "place", "role", "text").alias(f"hash{seed}") for seed in (1, 2)),
    )
    so_far = Window.partitionBy("conv_id").orderBy("place")
    prefixes = hashed.select(
        "conv_id",
        "place",
        *(F.expr(f"bit_xor(hash{seed})").over(so_far).alias(f"prefix{seed}") for seed in (1, 2)),
        F.lead("place").over(so_far).isNull().alias("whole"),
    )
    prefixes = materialise(prefixes, new_work_folder(turns.sparkSession, "chats"))
    key = ["place", "prefix1", "prefix2"]
    whole = prefixes.where("whole").groupBy(*key).agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("copies"))
    longer = prefixes.where("not whole").select(*key).distinct()
    return whole.join(longer, key, "left_anti").select("conv_id", "copies")


def render_conversations(conversations: DataFrame) -> DataFrame:
    """(conv_id, copies, n_turns, text) of each maximal conversation."""
    turns = conversations.where("conv_id is not null").select(
        "conv_id", "turn", *(F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text"))
    )
    turns = turns.distinct()
    kept = turns.join(maximal_conversations(turns), "conv_id")
    ordered = F.array_sort(F.collect_list(F.struct("turn", "role", "text")))
    written = F.transform(
        "turns",
        lambda t: F.concat(F.lit(TURN_START), t["role"], F.lit("\n"), t["text"], F.lit(TURN_END), F.lit("\n")),
    )
    return (
        kept.groupBy("conv_id", "copies")
        .agg(ordered.alias("turns"))
        .select("conv_id", "copies", F.size("turns").alias("n_turns"), F.array_join(written, "").alias("text"))
    )


def formatted_chats(spark: SparkSession, folder: str) -> DataFrame:
    """Every maximal conversation of the log as one training text."""
    return render_conversations(spark.read.parquet(f"{folder}/conversations.parquet"))
