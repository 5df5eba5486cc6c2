"""Connected components of a graph given by its edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigia.sources.tables import stored


def _to_least(edges: DataFrame, keep: F.Column) -> DataFrame:
    """Links the neighbours of each node that ``keep`` selects to the least node around it."""
    least = edges.groupBy("u").agg(F.least("u", F.min("v")).alias("least"))
    return edges.join(least, "u").where(keep).select(F.col("v").alias("u"), F.col("least").alias("v"))


def components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (u, v); a component is named by its least node.

    Stars are joined by turns around larger and smaller neighbours until each component is one
    star. The number of rounds grows with the logarithm of the longest chain, and no step holds
    the edges of a node together.
    """
    now = stored(edges.where("u <> v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct())
    before = None
    while True:
        state = now.agg(F.count("*"), F.coalesce(F.bit_xor(F.xxhash64("u", "v")), F.lit(0))).first()
        if state == before or not state[0]:
            break
        before = state
        both = now.unionByName(now.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = _to_least(both, F.col("v") > F.col("u")).where("u <> v").distinct()
        own = large.groupBy("u").agg(F.min("v").alias("least"))
        small = large.join(own, "u").select(F.explode(F.array(F.struct("u", F.col("least").alias("v")), F.struct(F.col("v").alias("u"), F.col("least").alias("v")))).alias("e")).select("e.*")
        now = stored(small.where("u <> v").distinct())
    return now.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(now.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct())
