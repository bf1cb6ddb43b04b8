"""Logged conversations reduced to the longest snapshots and rendered as chats.

A chat log often stores a conversation again after every turn.  Each turn
gets a fingerprint of all turns up to it (the running exclusive or of
positioned turn hashes, which no length overflows); a conversation whose last fingerprint is an earlier fingerprint of a
longer one is a snapshot of it and goes.  Of equal conversations the one with
the smallest id stays.  All turns are sorted into parts of similar size, and
what a part begins with is carried over from the parts before it, so a long
conversation spreads over several tasks.  All steps are Spark's own expressions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tagtally.plans.jobs import save
from tagtally.sources.tables import read_table

OPEN, CLOSE = "<|im_start|>", "<|im_end|>"


def running(turns: DataFrame, fold: Callable[[Column], Column], add: Callable[[Column, Column], Column], *values: str) -> DataFrame:
    """``turns`` (conv_id, part, place, ...) with each of ``values`` folded over its conversation up to the row.

    ``add`` joins two results of ``fold``, whose result for no rows is 0.  Only the
    first conversation of a part can have begun before it, so at most one row a part is broadcast."""
    earlier = Window.partitionBy("conv_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    inside = Window.partitionBy("conv_id", "part").orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    carried = (
        turns.groupBy("conv_id", "part").agg(*(fold(F.col(v)).alias(v) for v in values))
        .select(F.col("conv_id").alias("of"), F.col("part").alias("to"), *(fold(F.col(v)).over(earlier).alias(f"{v}_before") for v in values),
                F.count(F.lit(1)).over(earlier).alias("parts_before")).where("parts_before > 0")
    )
    within = turns.withColumns({v: fold(F.col(v)).over(inside) for v in values})
    same = (F.col("part") == F.col("to")) & F.col("conv_id").eqNullSafe(F.col("of"))
    return within.join(F.broadcast(carried), same, "left").select(
        *(add(F.col(c), F.coalesce(f"{c}_before", F.lit(0))).alias(c) if c in values else c for c in turns.columns))


def prefix_fingerprints(turns: DataFrame) -> DataFrame:
    """(conv_id, n, high, low): a fingerprint of the first n turns, for every n.

    Exactly repeated rows count once.  Turns are ordered by number, then
    role and text, nulls first; null roles and texts differ from empty ones."""
    half = lambda seed, *of: F.xxhash64(F.lit(seed), *of)
    content = (F.col("role").isNull(), "role", F.col("text").isNull(), "text")
    ordered = save(
        turns.select("conv_id", "turn", "role", "text").distinct().orderBy("conv_id", "turn", "role", "text")
        .withColumn("place", F.monotonically_increasing_id())
        .select("conv_id", "place", half(1, *content).alias("high"), half(2, *content).alias("low")), "turns")
    parts = ordered.withColumns({"part": F.shiftright("place", 33), "n": F.lit(1).cast("long")})
    numbered = running(parts, F.sum, lambda a, b: a + b, "n")
    placed = numbered.withColumns({"high": half(3, "n", "high", "low"), "low": half(4, "n", "high", "low")})
    return save(running(placed, F.bit_xor, lambda a, b: a.bitwiseXOR(b), "high", "low").select("conv_id", "n", "high", "low"), "prefixes")


def maximal_conversations(turns: DataFrame) -> DataFrame:
    """(conv_id, n_turns, copies) of the conversations that no other one continues."""
    prints = prefix_fingerprints(turns)
    last = prints.groupBy("conv_id").agg(F.max(F.struct("n", "high", "low")).alias("last")).select("conv_id", "last.*")
    whole = last.groupBy("n", "high", "low").agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("copies"))
    continued = prints.join(last.select("conv_id", F.col("n").alias("of")), "conv_id").where("n < of")
    return whole.join(continued.select("n", "high", "low").distinct(), ["n", "high", "low"], "left_anti").select(
        "conv_id", F.col("n").cast("long").alias("n_turns"), "copies")


def render_chats(turns: DataFrame) -> DataFrame:
    """(conv_id, n_turns, copies, chat) for every maximal conversation.

    A null role renders as ``user`` and a null text as an empty one; chat
    markers inside a role or text lose their bars, so they cannot open or close
    a turn.  Turns without a ``conv_id`` belong to no conversation and are left
    out.  An empty table gives no rows."""
    turns = turns.where("conv_id is not null")
    kept = maximal_conversations(turns)
    harmless = lambda column, missing: F.regexp_replace(F.coalesce(column, F.lit(missing)), r"<\|(im_start|im_end)\|>", "<$1>")
    role, text = harmless("role", "user"), harmless("text", "")
    turn = F.struct("turn", "role", "text", F.concat(F.lit(OPEN), role, F.lit("\n"), text, F.lit(CLOSE)).alias("line"))
    chats = (
        turns.select("conv_id", "turn", "role", "text").distinct().join(kept.select("conv_id"), "conv_id", "left_semi")
        .groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("lines"))
        .select("conv_id", F.concat_ws("\n", F.col("lines.line")).alias("chat"))
    )
    return kept.join(chats, "conv_id").select("conv_id", "n_turns", "copies", "chat")


def chat_transcripts(spark: SparkSession, folder: str) -> DataFrame:
    """Every maximal logged conversation as one rendered chat."""
    return render_chats(read_table(spark, folder, "conversations"))
