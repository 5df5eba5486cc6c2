"""Renders logged conversations once each, although logs hold every state of a growing conversation.

A log that stores the whole conversation after each reply has many conversations that are the
beginning of longer ones. A running hash over the turns names every beginning; a conversation whose
own hash names the beginning of a longer one is left out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vigia.sources.tables import stored

#: How a turn is written; {role} and then {text} stand for the turn's own.
TEMPLATE = "<|{role}|>\n{text}\n"


def _turn(role: Column, text: Column, template: str) -> Column:
    """One turn as text; a null role or text counts as empty."""
    head, _, rest = template.partition("{role}")
    middle, _, tail = rest.partition("{text}")
    return F.concat(F.lit(head), F.coalesce(role, F.lit("")), F.lit(middle), F.coalesce(text, F.lit("")), F.lit(tail))


def maximal_conversations(turns: DataFrame, template: str = TEMPLATE) -> DataFrame:
    """The conversations that aren't the beginning of a longer one, rendered.

    ``turns`` has conv_id, turn, role and text. Turns are ordered by number, and where numbers are
    equal or null (nulls first) by role and text; repeated rows count once. Returns ``conv_id``,
    ``n_turns``, ``n_snapshots`` (conversations with just these turns, itself included) and
    ``rendered``. Of equal conversations the least id stays. Rows without an id are left out.
    """
    rows = turns.select("conv_id", "turn", "role", "text").where("conv_id is not null").distinct()
    order = Window.partitionBy("conv_id").orderBy(*(F.asc_nulls_first(c) for c in ("turn", "role", "text")))
    numbered = rows.withColumn("place", F.row_number().over(order))
    running = order.rowsBetween(Window.unboundedPreceding, 0)
    said = [F.coalesce(c, F.lit("")) for c in ("role", "text")]
    for k in (0, 1):  # two hashes of 64 bits make one of 128
        numbered = numbered.withColumn(f"h{k}", F.bit_xor(F.xxhash64(F.lit(k), "place", *said)).over(running))
    beginnings = stored(numbered.withColumn("last", F.lead("place").over(order).isNull()).select("conv_id", "place", "h0", "h1", "last"))
    whole = beginnings.where("last").groupBy("place", "h0", "h1").agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_snapshots"))
    continued = beginnings.where("not last").select("place", "h0", "h1").distinct()
    kept = whole.join(continued, ["place", "h0", "h1"], "left_anti").select("conv_id", F.col("place").alias("n_turns"), "n_snapshots")
    one = F.struct("turn", "role", "text")
    texts = rows.join(kept, "conv_id").groupBy("conv_id", "n_turns", "n_snapshots").agg(F.sort_array(F.collect_list(one)).alias("said"))
    return texts.select("conv_id", F.col("n_turns").cast("long"), "n_snapshots", F.array_join(F.transform("said", lambda t: _turn(t.role, t.text, template)), "").alias("rendered"))
