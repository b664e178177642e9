"""Collapse logged chats to their longest version and render them.

Chat services log a conversation again after every turn, so most logged
conversations are the beginning of a longer one. A running hash over the turns
names every beginning; a conversation whose whole hash is the beginning of a
longer one goes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

TURN_TEMPLATE = "<|im_start|>%s\n%s<|im_end|>\n"


def turn_prefixes(turns: DataFrame) -> DataFrame:
    """For every turn, the length and hash of the conversation up to it: conv_id, length, h1, h2, last.

    The hash of a beginning is the exclusive or of hashes of place, role and
    text, so it runs along with a window and keeps nothing but its last value.
    """
    by_turn = W.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_last(), "r1", "r2")
    so_far = by_turn.rowsBetween(W.unboundedPreceding, W.currentRow)
    this = F.struct("turn", "r1", "r2")
    return (
        turns.select("conv_id", "turn", F.xxhash64("role", "text").alias("r1"), F.xxhash64("text", "role").alias("r2"))
        .withColumn("again", this.eqNullSafe(F.lag(this).over(by_turn)))
        .where("not again")
        .withColumn("length", F.row_number().over(by_turn))
        .withColumn("h1", F.bit_xor(F.xxhash64("length", "r1", "r2")).over(so_far))
        .withColumn("h2", F.bit_xor(F.xxhash64("r2", "length", "r1")).over(so_far))
        .select("conv_id", "length", "h1", "h2", F.lead("length").over(by_turn).isNull().alias("last"))
    )


def maximal_conversations(turns: DataFrame) -> DataFrame:
    """The conversations that begin no longer one: conv_id, n_turns, n_logged.

    Of equal conversations the one with the smallest conv_id stays; ``n_logged``
    counts them.
    """
    prefixes = turn_prefixes(turns)
    whole = prefixes.where("last").groupBy("length", "h1", "h2").agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_logged"))
    begun = prefixes.where("not last").select("length", "h1", "h2").distinct()
    return whole.join(begun, ["length", "h1", "h2"], "left_anti").select("conv_id", F.col("length").alias("n_turns"), "n_logged")


def format_chats(turns: DataFrame, template: str = TURN_TEMPLATE) -> DataFrame:
    """One training text per conversation that is no beginning of a longer one.

    ``turns`` has conv_id, turn, role and text; other columns are not read. The
    result has conv_id, n_turns, n_logged and ``text``, each turn put into
    ``template`` in order of turn. Rows equal in all four columns are one turn;
    different rows with the same turn number stand in a fixed order; a null turn
    number comes last; null roles and texts are empty. Rows without conv_id
    belong to no conversation and are left out.
    """
    turns = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    turns = turns.where("conv_id is not null")
    kept = maximal_conversations(turns)
    turn = F.struct(F.col("turn").isNull().alias("late"), "turn", F.xxhash64("role", "text").alias("r1"), "role", "text")
    whole = turns.join(kept, "conv_id").groupBy("conv_id", "n_turns", "n_logged").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    once = F.filter("turns", lambda t, i: (i == 0) | (t != F.get("turns", i - 1)))
    text = F.array_join(F.transform(once, lambda t: F.format_string(template, t["role"], t["text"])), "")
    return whole.select("conv_id", "n_turns", "n_logged", text.alias("text"))
