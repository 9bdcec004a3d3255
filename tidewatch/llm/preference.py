"""Preference pairs: one prompt and two masked completions from a chosen and a rejected conversation.

Both conversations are read as one set of turns that know on which side they
occur. The first turn that is not on both sides ends the shared prompt, so no
two conversations are ever joined and long ones stay spread over many rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LEARNED_ROLE = "assistant"
# Conversations continue in a further row after this many turns.
TURNS_PER_ROW = 512


def render_turn(role: Column, text: Column) -> Column:
    return F.concat(F.lit("<|"), F.coalesce(role, F.lit("")), F.lit("|>\n"), F.coalesce(text, F.lit("")), F.lit("<|end|>\n"))


def _rendered(turns: Column, part: str) -> tuple[Column, Column]:
    """Text of the turns of a part and the character ranges (from 0, end left out) that a model is to learn in it."""
    own = F.filter(turns, lambda t: t[part])
    text = F.array_join(F.transform(own, lambda t: t["rendered"]), "")
    done = F.aggregate(
        own, F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("spans")),
        lambda a, t: F.struct(
            (a["at"] + F.length(t["rendered"])).alias("at"),
            F.when(t["learned"], F.concat(a["spans"], F.array(F.struct(
                (a["at"] + t["opens"]).alias("start"), (a["at"] + F.length(t["rendered"])).alias("end")))))
            .otherwise(a["spans"]).alias("spans")),
        lambda a: a["spans"])
    return text, done


def format_preferences(chosen: DataFrame, rejected: DataFrame, id_col: str = "conv_id", turn_col: str = "turn",
                       role_col: str = "role", text_col: str = "text") -> DataFrame:
    """Prompt and paired completions of the conversations with one ID in `chosen` and `rejected`.

    Columns: `id_col`, part, prompt_turns, prompt, chosen, rejected, chosen_spans
    and rejected_spans. The prompt is the longest common beginning. The spans are
    the character ranges of a completion that count for the loss: the texts of
    LEARNED_ROLE with their end marks. Texts of an ID join in order of part; only
    conversations of over TURNS_PER_ROW turns have more than part 0.

    Repeated turns count once, turns of one number are ordered by role and text,
    and null turns come first. Null roles and texts are rendered as empty. Equal
    conversations are all prompt; one without a counterpart has an empty prompt
    and an empty other completion.
    """
    names = [id_col, turn_col, role_col, text_col]
    sides = chosen.select(*names, F.lit(True).alias("_c"), F.lit(False).alias("_r")).unionByName(
        rejected.select(*names, F.lit(False).alias("_c"), F.lit(True).alias("_r")))
    turns = sides.toDF("id", "turn", "role", "text", "_c", "_r").withColumn("turn", F.coalesce("turn", F.lit(-1))).groupBy(
        "id", "turn", "role", "text").agg(F.max("_c").alias("in_chosen"), F.max("_r").alias("in_rejected"))
    forks = turns.groupBy("id").agg(F.min(F.when(~(F.col("in_chosen") & F.col("in_rejected")), F.col("turn"))).alias("fork"))
    forks = forks.select(F.col("id").alias("_id"), "fork")
    shared = F.col("fork").isNull() | (F.col("turn") < F.col("fork"))
    rows = turns.join(forks, F.col("id").eqNullSafe(F.col("_id"))).select(
        "id", F.floor(F.greatest("turn", F.lit(0)) / TURNS_PER_ROW).alias("part"),
        F.struct(
            "turn", "role", "text", shared.alias("prompt"), (~shared & F.col("in_chosen")).alias("chosen"),
            (~shared & F.col("in_rejected")).alias("rejected"), render_turn(F.col("role"), F.col("text")).alias("rendered"),
            F.length(render_turn(F.col("role"), F.lit(""))).alias("_empty"),
            F.coalesce(F.col("role") == LEARNED_ROLE, F.lit(False)).alias("learned")).alias("row"))
    end_mark = len("<|end|>\n")
    grouped = rows.groupBy("id", "part").agg(F.sort_array(F.collect_list("row")).alias("rows"))
    listed = F.transform("rows", lambda t: t.withField("opens", t["_empty"] - end_mark))
    grouped = grouped.select("id", "part", listed.alias("rows"))
    chosen_text, chosen_spans = _rendered(F.col("rows"), "chosen")
    rejected_text, rejected_spans = _rendered(F.col("rows"), "rejected")
    return grouped.select(
        F.col("id").alias(id_col), "part", F.size(F.filter("rows", lambda t: t["prompt"])).alias("prompt_turns"),
        _rendered(F.col("rows"), "prompt")[0].alias("prompt"), chosen_text.alias("chosen"), rejected_text.alias("rejected"),
        chosen_spans.alias("chosen_spans"), rejected_spans.alias("rejected_spans"))
