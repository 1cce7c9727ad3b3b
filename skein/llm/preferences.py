"""Format preference pairs: one shared prompt and two masked completions.

The turns that the chosen and the rejected conversation begin with alike are
rendered once as the prompt.  What follows on either side is its completion,
with the parts that a model should learn from, the assistant's words, given as
character spans.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURNS_PER_PART = 512
LEARNED_ROLE = "assistant"


def render(role: Column, text: Column) -> Column:
    """One turn as text, between markers."""
    return F.concat(F.lit("<|"), F.coalesce(role, F.lit("unknown")), F.lit("|>\n"),
                    F.coalesce(text, F.lit("")), F.lit("<|end|>\n"))


def _joined(pieces: Column) -> Column:
    return F.array_join(F.transform(pieces, lambda p: p["piece"]), "")


def _learned(pieces: Column) -> Column:
    """Character spans of the assistant's words (and the end marker) in the joined pieces."""
    empty = F.struct(F.lit(0).alias("at"),
                     F.array().cast("array<struct<start:int,end:int>>").alias("spans"))

    def add(state: Column, p: Column) -> Column:
        end = state["at"] + F.length(p["piece"])
        span = F.struct((state["at"] + p["head"]).alias("start"), (end - 1).alias("end"))
        return F.struct(end.alias("at"),
                        F.when(p["learned"], F.concat(state["spans"], F.array(span)))
                        .otherwise(state["spans"]).alias("spans"))

    return F.aggregate(pieces, empty, add)["spans"]


def format_preferences(turns: DataFrame, turns_per_part: int = TURNS_PER_PART) -> DataFrame:
    """Render ``turns(pair_id, side, turn, role, text)``, side ``chosen`` or ``rejected``.

    Returns ``(pair_id, part, shared_turns, prompt, chosen, rejected,
    chosen_spans, rejected_spans)``.  Turns are in order of ``turn``, null
    last; repeated rows count once, and several rows with one turn number are
    one turn, ordered by role and text.  A missing role reads ``unknown``, a
    missing text is empty.  Rows of another side are left out, null pair ids
    form one pair, an empty table gives no rows, further columns are ignored.

    A pair of up to ``turns_per_part`` turn numbers is one row.  A longer one
    continues in further rows, in order of ``part``; joining their columns
    gives the whole, spans being relative to the row.  So no task holds more
    than a part, however long a conversation is.
    """
    own = turns.filter(F.col("side").isin("chosen", "rejected")).select(
        "pair_id", "side", F.coalesce(F.col("turn").cast("long"), F.lit(2**63 - 1)).alias("turn"),
        "role", "text")
    rows = own.distinct().withColumn("print", F.xxhash64("role", "text", F.col("role").isNull(),
                                                         F.col("text").isNull()).cast("decimal(38,0)"))
    chosen = F.col("side") == "chosen"
    steps = rows.groupBy("pair_id", "turn").agg(
        (F.coalesce(F.sum(F.when(chosen, F.col("print"))), F.lit(0))
         != F.coalesce(F.sum(F.when(~chosen, F.col("print"))), F.lit(0))).alias("differs"))
    first = F.min(F.when(F.col("differs"), F.col("turn")))
    pairs = (steps.groupBy("pair_id").agg(first.alias("split"), F.min("turn").alias("start"))
             .withColumnRenamed("pair_id", "pair"))
    shared = F.col("split").isNull() | (F.col("turn") < F.col("split"))
    placed = (rows.join(pairs, F.col("pair_id").eqNullSafe(F.col("pair")))
              .withColumn("shared", shared)
              .filter(~F.col("shared") | (F.col("side") == "chosen"))
              .withColumn("part", F.when(F.col("turn") == 2**63 - 1, F.lit(2**53)).otherwise(
                  F.floor((F.col("turn") - F.col("start")) / turns_per_part))))
    place = F.when(F.col("shared"), "prompt").otherwise(F.col("side"))
    head = F.length(F.concat(F.lit("<|"), F.coalesce("role", F.lit("unknown")), F.lit("|>\n")))
    piece = F.struct("turn", "role", "text", render(F.col("role"), F.col("text")).alias("piece"),
                     head.alias("head"), (F.coalesce("role", F.lit("")) == LEARNED_ROLE).alias("learned"))
    gathered = lambda name: F.sort_array(F.collect_list(F.when(place == name, piece))).alias(name)
    return (placed.groupBy("pair_id", "part")
            .agg(*map(gathered, ("prompt", "chosen", "rejected")),
                 F.count_distinct(F.when(F.col("shared"), F.col("turn"))).alias("shared_turns"))
            .select("pair_id", "part", "shared_turns", *[_joined(F.col(c)).alias(c)
                                                         for c in ("prompt", "chosen", "rejected")],
                    _learned(F.col("chosen")).alias("chosen_spans"),
                    _learned(F.col("rejected")).alias("rejected_spans")))
