"""Running shares and the Pareto cut: the largest items that together reach a share of a total."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def pareto_cut(
    df: DataFrame, partition: list[str], value: str, ties: list[str], share: float = 0.5
) -> DataFrame:
    """Rows of each partition, largest ``value`` first (then ``ties`` ascending), up to and
    including the first whose running share of the partition total reaches ``share``.

    Adds ``running`` (cumulative value including the row), ``total`` and ``percent``
    (``running / total``). Values must be positive.
    """
    order = [F.desc(value)] + [F.asc(t) for t in ties]
    w = Window.partitionBy(*partition).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    out = (
        df.withColumn("running", F.sum(value).over(w))
        .withColumn("total", F.sum(value).over(Window.partitionBy(*partition)))
        .withColumn("percent", F.col("running") / F.col("total"))
    )
    # A row is kept when the rows before it had not yet reached the share.
    before = (F.col("running") - F.col(value)) / F.col("total")
    return out.where(before < F.lit(float(share)))
