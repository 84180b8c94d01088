"""Format preference data: a shared prompt, and the chosen and the rejected way to go on.

The turns that both conversations open with are rendered once as the prompt.
What follows is rendered per side, with the spans that count for the loss: the
assistant's words and the mark that ends them. All work is in SQL expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OPEN, CLOSE = "<|im_start|>", "<|im_end|>"
ROLE_WITH_LOSS = "assistant"


def _shared_turns(a: Column, b: Column) -> Column:
    """How many turns from the start are equal in role and text."""
    both = F.least(F.size(a), F.size(b))
    same = lambda i: F.get(a, i)["role"].eqNullSafe(F.get(b, i)["role"]) & F.get(a, i)["text"].eqNullSafe(F.get(b, i)["text"])
    differ = F.filter(F.sequence(F.lit(0), both), lambda i: (i >= both) | ~same(i))
    return F.array_min(differ)


def _head(turn: Column) -> Column:
    return F.concat(F.lit(OPEN), turn["role"], F.lit("\n"))


def _render(turns: Column) -> Column:
    return F.array_join(F.transform(turns, lambda t: F.concat(_head(t), t["text"], F.lit(f"{CLOSE}\n"))), "")


def _loss_spans(turns: Column) -> Column:
    """Code-point spans (end exclusive) of the assistant's texts with their closing marks."""
    spans = "array<struct<start:int,end:int>>"

    def step(acc: Column, t: Column) -> Column:
        start = acc["at"] + F.char_length(_head(t))
        end = start + F.char_length(t["text"]) + len(CLOSE)
        return F.struct((end + 1).alias("at"), F.when(
            t["role"] == ROLE_WITH_LOSS, F.concat(acc["spans"], F.array(F.struct(start.alias("start"), end.alias("end")))))
            .otherwise(acc["spans"]).alias("spans"))

    return F.aggregate(turns, F.struct(F.lit(0).alias("at"), F.array().cast(spans).alias("spans")), step,
                       lambda acc: acc["spans"])


def format_preferences(turns: DataFrame) -> DataFrame:
    """One row per pair of conversations that has both sides.

    `turns` has pair_id, side ("chosen" or "rejected"), turn, role and text.
    Returns pair_id, `prompt_turns`, `prompt`, and per side the completion
    (`chosen`, `rejected`) and its loss spans (`chosen_loss`, `rejected_loss`).

    Turns are ordered by number, those without one first; turns that share a
    number are ordered by role and text, and exact repeats of a row count once.
    A null role counts as "user", a null text as empty. Marks inside a text are
    broken up, so that no text can open or close a turn. If the sides are
    equal, both completions are empty. Rows without pair_id are left out.
    """
    marks = F.regexp_replace(F.coalesce("text", F.lit("")), r"<\|(?=im_(start|end)\|>)", "< |")
    turn = F.struct("turn", F.coalesce("role", F.lit("user")).alias("role"), marks.alias("text"))
    side = lambda name: F.array_sort(F.array_distinct(F.collect_list(F.when(F.col("side") == name, turn)))).alias(name)
    pairs = (turns.where("pair_id is not null").groupBy("pair_id").agg(side("chosen"), side("rejected"))
             .where((F.size("chosen") > 0) & (F.size("rejected") > 0))
             .withColumn("prompt_turns", _shared_turns(F.col("chosen"), F.col("rejected"))))
    rest = lambda name: F.slice(name, F.col("prompt_turns") + 1, F.size(name))
    return pairs.select(
        "pair_id", "prompt_turns", _render(F.slice("chosen", F.lit(1), F.col("prompt_turns"))).alias("prompt"),
        *[_render(rest(name)).alias(name) for name in ("chosen", "rejected")],
        *[_loss_spans(rest(name)).alias(f"{name}_loss") for name in ("chosen", "rejected")])
