"""Preference pairs for training: one shared prompt, two completions with loss masks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _rendered(turn: Column) -> Column:
    """One turn between its markers. A marker inside a text is broken up, so that no text can end its turn."""
    text = F.replace(F.coalesce(turn["text"], F.lit("")), F.lit("<|"), F.lit("< |"))
    role = F.replace(F.coalesce(turn["role"], F.lit("unknown")), F.lit("<|"), F.lit("< |"))
    return F.concat(F.lit("<|"), role, F.lit("|>\n"), text, F.lit("<|end|>\n"))


def _trained_spans(turns: Column, trained_role: str) -> Column:
    """Where the trained role's words and end markers lie in the rendered turns."""
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("spans"))

    def add(done: Column, turn: Column) -> Column:
        end = (done["at"] + F.length(_rendered(turn))).cast("int")
        head = F.length(F.replace(F.coalesce(turn["role"], F.lit("unknown")), F.lit("<|"), F.lit("< |"))) + 5
        span = F.array(F.struct((done["at"] + head).cast("int").alias("start"), (end - 1).alias("end")))
        spans = F.when(turn["role"] == trained_role, F.concat(done["spans"], span)).otherwise(done["spans"])
        return F.struct(end.alias("at"), spans.alias("spans"))

    return F.aggregate(turns, start, add, lambda done: done["spans"])


def preference_pairs(turns: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """Format chosen and rejected conversations as prompt and completions.

    ``turns`` has ``pair_id``, ``side`` (``chosen`` or ``rejected``),
    ``turn``, ``role`` and ``text``. The longest common prefix of turns (same
    role and text) is rendered once as ``prompt``; what follows on each side
    is ``chosen`` and ``rejected``. ``chosen_mask`` and ``rejected_mask``
    hold the character spans of each completion that count for the loss: the
    trained role's text with its end marker.

    Equal sides give two empty completions, a missing side an empty one.
    Repeated rows count once; different rows with one turn number follow each
    other by role and text. A null text is an empty turn, a null role is
    called ``unknown``, a turn without a number comes first. Rows without a
    pair id or a known side belong to no pair. Other columns are ignored. A
    conversation becomes one value, so it has to fit a row.
    """
    sides = {
        side: F.sort_array(F.collect_set(F.when(F.col("side") == side, F.struct("turn", "role", "text"))))
        for side in ("chosen", "rejected")
    }
    pairs = turns.where(F.col("pair_id").isNotNull() & F.col("side").isin("chosen", "rejected")).groupBy("pair_id").agg(
        *(turns_of.alias(side) for side, turns_of in sides.items())
    )
    same = F.zip_with("chosen", "rejected", lambda a, b: a["role"].eqNullSafe(b["role"]) & a["text"].eqNullSafe(b["text"])
                      & a.isNotNull() & b.isNotNull())
    first_other = F.array_position(same, F.lit(False)).cast("int")
    common = F.when(first_other > 0, first_other - 1).otherwise(F.size("chosen"))
    rest = lambda side: F.slice(side, F.col("common") + 1, F.greatest(F.size(side) - F.col("common"), F.lit(0)))
    cut = pairs.withColumn("common", common).select(
        "pair_id", "common", F.slice("chosen", F.lit(1), F.col("common")).alias("shared"),
        rest("chosen").alias("chosen"), rest("rejected").alias("rejected"),
    )
    text = lambda turns_of: F.array_join(F.transform(turns_of, _rendered), "")
    return cut.select(
        "pair_id", F.col("common").alias("prompt_turns"), text("shared").alias("prompt"),
        text("chosen").alias("chosen"), text("rejected").alias("rejected"),
        _trained_spans(F.col("chosen"), trained_role).alias("chosen_mask"),
        _trained_spans(F.col("rejected"), trained_role).alias("rejected_mask"),
    )
