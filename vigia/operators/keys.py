"""Surrogate keys and key checks.

``with_sequential_id`` numbers rows 1..n in a fixed order without moving all rows to one task:
rows are bucketed by a hash of the order columns, numbered within their bucket, and shifted by the
sizes of the earlier buckets (a table with one row per bucket). The numbering is a pure function
of the rows, so recomputing a plan gives the same keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Tasks that can number rows at once.
DEFAULT_BUCKETS = 4096


def with_sequential_id(
    df: DataFrame, name: str, order_cols: list[str], buckets: int = DEFAULT_BUCKETS, dtype: str = "int"
) -> DataFrame:
    """``df`` plus column ``name``: 1..n, unique per row when the order columns identify rows."""
    b = F.pmod(F.xxhash64(*order_cols), F.lit(buckets)).alias("_bucket")
    tagged = df.withColumn("_bucket", b)
    rn = F.row_number().over(Window.partitionBy("_bucket").orderBy(*[F.asc_nulls_first(c) for c in order_cols]))
    tagged = tagged.withColumn("_rn", rn)
    sizes = tagged.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.withColumn(
        "_off",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ),
    ).select("_bucket", "_off")
    return (
        tagged.join(F.broadcast(offsets), "_bucket")
        .withColumn(name, (F.col("_off") + F.col("_rn")).cast(dtype))
        .drop("_bucket", "_rn", "_off")
    )


def key_violations(df: DataFrame, table: str, cols: list[str], primary: bool) -> DataFrame:
    """Duplicate key values, and for a primary key the rows with a NULL in it.

    Output: table_name, key_columns, violation, key_value, row_count. Key values are the columns
    as text joined by '|'; unique keys ignore rows with a NULL in the key.
    """
    from vigia.functions.text import number_text

    def as_text(c: str) -> F.Column:
        dtype = df.schema[c].dataType.typeName()
        return number_text(c) if dtype in ("double", "float", "decimal") else F.col(c).cast("string")

    any_null = F.lit(False)
    for c in cols:
        any_null = any_null | F.col(c).isNull()
    key_text = F.concat_ws("|", *[as_text(c) for c in cols])
    dup = (
        df.where(~any_null)
        .groupBy(*cols)
        .agg(F.count(F.lit(1)).alias("row_count"))
        .where(F.col("row_count") > 1)
        .select(F.lit("duplicate").alias("violation"), key_text.alias("key_value"), "row_count")
    )
    out = dup
    if primary:
        nulls = df.where(any_null).agg(F.count(F.lit(1)).alias("row_count")).where(F.col("row_count") > 0).select(
            F.lit("null").alias("violation"), F.lit(None).cast("string").alias("key_value"), "row_count"
        )
        out = out.unionByName(nulls)
    return out.select(
        F.lit(table).alias("table_name"), F.lit(",".join(cols)).alias("key_columns"), "violation", "key_value",
        F.col("row_count").cast("long"),
    )


def orphans(child: DataFrame, child_table: str, child_col: str, parent: DataFrame, parent_col: str) -> DataFrame:
    """Non-NULL child values that match no parent value, with how many child rows hold each."""
    from vigia.functions.text import number_text

    values = child.where(F.col(child_col).isNotNull()).groupBy(child_col).agg(F.count(F.lit(1)).alias("row_count"))
    keys = parent.select(F.col(parent_col).alias(child_col)).where(F.col(child_col).isNotNull()).distinct()
    missing = values.join(keys, child_col, "left_anti")
    dtype = child.schema[child_col].dataType.typeName()
    text = number_text(child_col) if dtype in ("double", "float", "decimal") else F.col(child_col).cast("string")
    return missing.select(
        F.lit(child_table).alias("child_table"), F.lit(child_col).alias("child_column"), text.alias("value"),
        F.col("row_count").cast("long"),
    )
