"""Numbers the rows of each group in order, however many rows a group has."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vigia.sources.tables import stored


def numbered(rows: DataFrame, group: str, order: list[str]) -> DataFrame:
    """``rows`` plus ``group_no``, ``place`` and ``group_size``, all long.

    ``group_no`` numbers the values of ``group`` from 0 in ascending order, ``place`` the rows of one
    group from 0 in ascending ``order``; nulls come first. Rows that are equal in ``order`` get
    different places. The rows are sorted over all tasks and counted in each of them, so a group may
    be spread over many; only counts by task and group are brought together.
    """
    keys = [F.asc_nulls_first(c) for c in (group, *order)]
    in_order = stored(rows.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumn("_at", F.monotonically_increasing_id()))
    part = F.shiftright("_at", 33)
    runs = in_order.groupBy(F.col(group).alias("_group"), part.alias("_part")).agg(F.min("_at").alias("_first"), F.count("*").alias("_n"))
    own = Window.partitionBy("_group")
    runs = runs.select(
        "_group", "_part", "_first",
        F.coalesce(F.sum("_n").over(own.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_before"),
        F.sum("_n").over(own).alias("group_size"),
        (F.dense_rank().over(Window.orderBy(F.asc_nulls_first("_group"))) - 1).cast("long").alias("group_no"),
    )
    joined = in_order.join(runs, F.col(group).eqNullSafe(F.col("_group")) & (part == F.col("_part")))
    return joined.withColumn("place", F.col("_at") - F.col("_first") + F.col("_before")).drop("_at", "_group", "_part", "_first", "_before")
