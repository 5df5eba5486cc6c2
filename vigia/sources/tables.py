"""Readers for the raw inputs and the warehouse, and the table sink.

Raw inputs are Parquet tables named after their feed, one folder (or file) per table under a
base location. Readers return lazy DataFrames, so Catalyst prunes columns and pushes filters into
each scan. The original feeds are delimited text; ``read_delimited`` loads them with their
declared schema so the rest of the build is independent of the storage format.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vigia.sources.records import quoted_records
from vigia.session import exists, scratch_location
from vigia.sources.schemas import RAW_SCHEMAS


#: Files of different partitions that a task has open at once; only with more of them must it sort its rows.
OPEN_FILES = 32
#: What the reader puts in place of an unquoted empty field; no text holds it.
NO_VALUE = "\x00null\x00"


def table_path(spark: SparkSession, base: str, name: str) -> str:
    """Location of table ``name`` under ``base``: ``name.parquet`` if present, else ``name``."""
    with_ext = f"{base.rstrip('/')}/{name}.parquet"
    return with_ext if exists(spark, with_ext) else f"{base.rstrip('/')}/{name}"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """A stored Parquet table under ``base``."""
    return spark.read.parquet(table_path(spark, base, name))


class RawTables:
    """Lazy access to the seven raw feeds stored under one location."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.base, name)

    def __getattr__(self, name: str) -> DataFrame:
        if name in RAW_SCHEMAS:
            return self.table(name)
        raise AttributeError(name)


def read_delimited(
    spark: SparkSession,
    paths: str | list[str],
    schema: T.StructType,
    sep: str = ",",
    date_format: str = "yyyy-MM-dd",
) -> DataFrame:
    """Delimited text with a header row, bound to ``schema`` by position.

    Quoted fields keep their delimiters, line breaks and doubled quotes; an empty field is NULL and a
    quoted empty one is empty text; a value that does not fit its declared type fails the read. Files
    are split among tasks, also where fields hold line breaks, which an odd number of quotes in a line shows.
    """
    options = {
        "sep": sep, "quote": '"', "escape": '"', "nullValue": NO_VALUE, "emptyValue": "", "dateFormat": date_format, "mode": "FAILFAST",
    }
    quotes = F.char_length("value") - F.char_length(F.replace("value", F.lit('"'), F.lit("")))
    if spark.read.text(paths).where(quotes % 2 == 1).isEmpty():
        return spark.read.schema(schema).options(header=True, enforceSchema=True, **options).csv(paths)
    fields = F.from_csv("record", ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema), {**options, "multiLine": "true"})
    return quoted_records(spark, paths).select(fields.alias("fields")).select("fields.*")


def write_table(
    df: DataFrame,
    path: str,
    mode: str = "overwrite",
    partition_by: list[str] | None = None,
    dynamic: bool = False,
) -> None:
    """Write ``df`` as Parquet at ``path``.

    ``overwrite`` replaces the table; with ``dynamic`` only the partitions present in ``df`` are
    replaced. ``append`` adds rows. Each task writes the files of its partitions side by side, as sorting
    its rows by partition would hold them all in memory.
    """
    writer = df.write.mode(mode)
    if dynamic:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    conf, name = df.sparkSession.conf, "spark.sql.maxConcurrentOutputFileWriters"
    before = conf.get(name, None)
    conf.set(name, OPEN_FILES)
    try:
        writer.parquet(path)
    finally:
        conf.unset(name) if before is None else conf.set(name, before)


def stored(df: DataFrame) -> DataFrame:
    """``df`` written once as Parquet in the cluster's checkpoint folder, and read from there.

    It cuts the lineage: a lost executor repeats no work before this table, and rows and row
    numbers stay the same however often later steps read them.
    """
    path = scratch_location(df.sparkSession, f"step-{uuid.uuid4().hex}")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
