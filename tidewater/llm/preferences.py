"""Format preference pairs for training.

A pair is two conversations, the chosen and the rejected one, that begin
alike.  Their longest common prefix of turns is rendered once, as the
prompt; what differs becomes two completions.  Each completion carries a
mask of the character ranges that the model is to learn: what the assistant
says, and the end mark after it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END = "<|start|>", "<|end|>\n"


def _completion(turns: Column) -> Column:
    """Text of rendered turns and the (start, end) ranges to learn."""
    first = F.expr("named_struct('text', '', 'mask', CAST(array() AS array<struct<start: int, end: int>>))")

    def add(done: Column, turn: Column) -> Column:
        begin = F.length(done["text"]) + F.length(turn["head"])
        learn = F.array(F.struct(begin.alias("start"), (begin + F.length(turn["body"])).alias("end")))
        return F.struct(F.concat(done["text"], turn["head"], turn["body"]).alias("text"), F.when(
            turn["role"] == "assistant", F.concat(done["mask"], learn)).otherwise(done["mask"]).alias("mask"))

    return F.aggregate(turns, first, add)


def format_preferences(turns: DataFrame, start: str = START, end: str = END) -> DataFrame:
    """One row per pair from its turns.

    turns: ``pair_id``, ``side`` ('chosen' or 'rejected'), ``turn`` (order),
    ``role`` and ``text``; other columns are ignored.  Returns ``pair_id``,
    ``prompt``, ``prompt_turns``, ``chosen``, ``chosen_mask``, ``rejected``
    and ``rejected_mask``.  Prompt + completion is the whole conversation.

    Defined cases: a null role is user, a null text empty.  A repeated row
    counts once; of different rows for one turn, the first by role and text
    counts.  Turns are compared by their place in the conversation, however
    they are numbered.  Equal conversations are all prompt.  A side without
    turns has an empty completion.  A mark that stands in a role or text is
    broken up by a zero-width space, so no text can pose as a turn.  Rows without a pair_id, turn or known side belong
    to no conversation and are left out.

    Only the rows of one pair meet, and they become one training example.
    Repeated rows are dropped before that.
    """
    def safe(text: Column) -> Column:
        for mark in (start.strip(), end.strip()):
            text = F.replace(text, F.lit(mark), F.lit(f"{mark[0]}\u200B{mark[1:]}"))
        return text

    cleaned = turns.where("pair_id IS NOT NULL AND turn IS NOT NULL AND side IN ('chosen', 'rejected')").select(
        "pair_id", "side", F.col("turn").cast("long"),
        F.struct(safe(F.coalesce("role", F.lit("user"))).alias("role"), safe(F.coalesce("text", F.lit(""))).alias("text")).alias("said"))
    said = cleaned.groupBy("pair_id", "side", "turn").agg(F.min("said").alias("said"))
    # Nulls, the other side's turns, are not collected.
    in_order = lambda side: F.sort_array(F.collect_list(F.when(F.col("side") == side, F.struct("turn", "said"))))
    sides = said.groupBy("pair_id").agg(*(F.transform(in_order(side), lambda t: t["said"]).alias(side) for side in ("chosen", "rejected")))
    differs = F.array_position(F.zip_with("chosen", "rejected", lambda a, b: a.eqNullSafe(b)), False)
    split = sides.withColumn("common", F.when(differs > 0, differs - 1).otherwise(F.size("chosen")).cast("int"))

    def rendered(side: str, common: bool) -> Column:
        here = lambda turn, place: place < F.col("common") if common else place >= F.col("common")
        return F.transform(F.filter(side, here), lambda said: F.struct(
            said["role"].alias("role"), F.concat(F.lit(start), said["role"], F.lit("\n")).alias("head"),
            F.concat(said["text"], F.lit(end)).alias("body")))

    prompt = rendered("chosen", True)
    return split.select(
        "pair_id", F.array_join(F.transform(prompt, lambda t: F.concat(t["head"], t["body"])), "").alias("prompt"),
        F.size(prompt).alias("prompt_turns"), _completion(rendered("chosen", False)).alias("_chosen"),
        _completion(rendered("rejected", False)).alias("_rejected"),
    ).select("pair_id", "prompt", "prompt_turns", F.col("_chosen.text").alias("chosen"), F.col("_chosen.mask").alias("chosen_mask"),
             F.col("_rejected.text").alias("rejected"), F.col("_rejected.mask").alias("rejected_mask"))
