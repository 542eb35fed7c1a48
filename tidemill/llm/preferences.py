"""Preference pairs rendered for training: a shared prompt and two masked completions.

The chosen and the rejected conversation of a pair mostly begin alike.  The turns
before their first difference are rendered once, as the prompt; what follows on
each side is that side's completion, in which only assistant turns are trained on.

``format_preferences`` gives one training example per pair.  ``rendered_turns`` gives
the same as a row per turn, for pairs too long to be held in one row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SIDES = ("chosen", "rejected")
# ChatML: a turn opens with its role and closes with an end mark
OPEN, CLOSE = "<|im_start|>", "<|im_end|>\n"


def rendered_turns(turns: DataFrame, pair_col: str = "pair_id") -> DataFrame:
    """Render pairs given as turns: the pair's id, ``side``, ``turn``, ``role``, ``text``.

    Returns one row per rendered turn: the pair's id, ``part`` ('prompt', 'chosen' or
    'rejected'), ``turn``, ``role``, ``text`` and ``trained_from``, the characters of
    ``text`` before its trained rest (null where nothing is trained on).  Joining the
    texts of a part in order of turn, role and text gives the full prompt or completion.

    * Turns count as shared while both sides hold the same roles and texts.
    * Two equal conversations give a prompt only; if one continues the other, the
      shorter side has no completion rows.
    * A null text reads as empty, a null role as 'user', and a turn without a number
      stands after all others.  A row repeated within a side counts once.
    * Rows of another ``side`` and all other columns are not read.
    """
    last = F.lit((1 << 31) - 1)
    held = (turns.where(F.col("side").isin(*SIDES))
            .select(F.col(pair_col), "side", F.coalesce(F.col("turn").cast("int"), last).alias("turn"),
                    F.coalesce("role", F.lit("user")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
            .groupBy(pair_col, "turn", "role", "text")
            .agg(*[F.max(F.col("side") == side).alias(side) for side in SIDES]))
    differs = ~(F.col("chosen") & F.col("rejected"))
    splits = (held.groupBy(F.col(pair_col).alias("pair"))
              .agg(F.min(F.when(differs, F.col("turn"))).alias("split")))
    head = F.concat(F.lit(OPEN), "role", F.lit("\n"))
    shared = F.col("split").isNull() | (F.col("turn") < F.col("split"))
    parts = F.when(shared, F.array(F.lit("prompt"))).otherwise(
        F.array_compact(F.array(*[F.when(F.col(side), F.lit(side)) for side in SIDES])))
    return (held.join(splits, F.col(pair_col).eqNullSafe(F.col("pair")))
            .select(pair_col, F.explode(parts).alias("part"), "turn", "role",
                    F.concat(head, "text", F.lit(CLOSE)).alias("text"), F.length(head).alias("head"))
            .withColumn("trained_from", F.when((F.col("part") != "prompt") & (F.col("role") == "assistant"), F.col("head")))
            .drop("head"))


def format_preferences(turns: DataFrame, pair_col: str = "pair_id") -> DataFrame:
    """One row per pair: its id, ``prompt``, ``chosen`` and ``rejected``, and what is trained on.

    ``chosen_trained`` and ``rejected_trained`` list the spans of a completion that the loss
    counts, as ``start`` and ``end`` in characters, the end excluded: the assistant's turns
    without their openings.  A side that adds nothing to the prompt is an empty text without
    spans.  See ``rendered_turns`` for the input and for what becomes of odd rows.
    """
    turn = F.struct("turn", "role", "text", "trained_from")
    parts = ("prompt", *SIDES)
    pairs = rendered_turns(turns, pair_col).groupBy(pair_col).agg(*[
        F.sort_array(F.collect_list(F.when(F.col("part") == part, turn))).alias(f"{part}_turns") for part in parts])

    def trained(part: str) -> Column:
        span = "struct<start:int,end:int>"
        start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{span}>").alias("spans"))

        def add(done: Column, turn: Column) -> Column:
            end = done["at"] + F.length(turn["text"])
            new = F.array(F.struct((done["at"] + turn["trained_from"]).alias("start"), end.alias("end")).cast(span))
            return F.struct(end.alias("at"), F.when(turn["trained_from"].isNull(), done["spans"]).otherwise(
                F.concat(done["spans"], new)).alias("spans"))

        return F.aggregate(f"{part}_turns", start, add, lambda done: done["spans"]).alias(f"{part}_trained")

    texts = [F.array_join(F.transform(f"{part}_turns", lambda t: t["text"]), "").alias(part) for part in parts]
    return pairs.select(pair_col, *texts, *map(trained, SIDES))
