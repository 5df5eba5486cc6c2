"""Loads the delimited files of the feeds into the raw tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vigia.sources.schemas import RAW_SCHEMAS
from vigia.sources.tables import read_delimited, read_table, write_table

#: Zone files hold polygon texts with commas, so another character separates their fields.
SEPARATORS = {"commune_shapes": ";", "neighborhood_shapes": ";"}


def import_feeds(spark: SparkSession, files: dict[str, str | list[str]], location: str,
                 file_columns: dict[str, list[str]] | None = None) -> DataFrame:
    """Writes the raw table of each feed in ``files``, which names its file, folder or list of them.

    All files of a feed end up in one table, which replaces an earlier one. Fields are bound by
    position; ``file_columns`` gives the order in the file where it isn't the table's. A value that
    can't be read as its type stops the load, and leaves no table of that feed for later jobs to
    read. Returns the row count, NULLs and characters of each column (``table_profile``).
    """
    for name, paths in files.items():
        schema = RAW_SCHEMAS[name]
        order = (file_columns or {}).get(name, schema.names)
        rows = read_delimited(spark, paths, T.StructType([schema[c] for c in order]), SEPARATORS.get(name, ","))
        write_table(rows.select(*schema.names), f"{location.rstrip('/')}/{name}")
    return reduce(DataFrame.unionByName, [table_profile(read_table(spark, location, name), name) for name in files])


def table_profile(table: DataFrame, name: str) -> DataFrame:
    """Rows, NULLs and characters of each column; characters are NULL for columns that aren't text."""
    def profile(field: T.StructField):
        text = isinstance(field.dataType, T.StringType)
        characters = F.coalesce(F.sum(F.char_length(field.name)), F.lit(0)) if text else F.lit(None).cast("long")
        return F.struct(F.lit(field.name).alias("column_name"), F.count(F.lit(1)).alias("row_count"),
                        F.count_if(F.col(field.name).isNull()).alias("null_count"), characters.alias("characters"))

    columns = table.agg(F.array(*[profile(f) for f in table.schema]).alias("columns"))
    return columns.select(F.lit(name).alias("table_name"), F.inline("columns"))
