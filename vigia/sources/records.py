"""Records of delimited files whose quoted fields hold line breaks, read by many tasks at once.

Whether a line starts inside a quoted field depends on all quotes before it. The quotes of each block
of a file are counted first, and the counts are added up in the order of the blocks. That tells each
block how it begins, so all blocks can be cut into records in parallel. Only a record that crosses
the end of a block has to be put together from its parts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: What a piece of text is: a whole record, the rest of one that began before, or one that goes on after it.
WHOLE, REST, BEGUN = 0, 1, 2


def _cut(lines: pa.Array, inside: bool) -> tuple[list[str], list[int], bool]:
    """The pieces of neighbouring lines, their kinds, and whether the last line ends inside a quoted field."""
    open_after = (np.cumsum(pc.count_substring(lines, '"').to_numpy()) + inside) % 2 == 1
    ends, texts = (np.flatnonzero(~open_after) + 1).tolist(), lines.to_pylist()
    starts = [0, *ends]
    pieces = [texts[a] if b == a + 1 else "\n".join(texts[a:b]) for a, b in zip(starts, ends)]
    kinds = [WHOLE] * len(pieces)
    if starts[-1] < len(texts):
        pieces.append("\n".join(texts[starts[-1] :]))
        kinds.append(BEGUN)
    if inside:
        kinds[0] = REST
    return pieces, kinds, bool(open_after[-1])


def quoted_records(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """One row for each record after the first of every file (its header): ``record``, with its line breaks.

    Any field with a quote in it must be quoted, and the quotes of its text doubled. Empty lines between
    records are left out. Lines end with a line feed; a carriage return before the end of a record is cut off.
    """
    lines = spark.read.text(paths, lineSep="\n").select("value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"))
    quotes = F.char_length("value") - F.char_length(F.replace("value", F.lit('"'), F.lit("")))
    before = F.sum("n").over(Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1))
    blocks = lines.groupBy("file", "block").agg(F.sum(quotes).alias("n")).select("file", "block", (F.coalesce(before, F.lit(0)) % 2 == 1).alias("inside"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, number, inside = None, 0, False
        for batch in batches:
            files, starts = batch.column("file"), batch.column("block")
            new = pc.or_(pc.not_equal(files[1:], files[:-1]), pc.not_equal(starts[1:], starts[:-1])).to_numpy(zero_copy_only=False)
            edges = [0, *(np.flatnonzero(new) + 1).tolist(), batch.num_rows]
            for a, b in zip(edges, edges[1:]):
                block = (files[a].as_py(), starts[a].as_py())
                if block != now:
                    now, number, inside = block, 0, batch.column("inside")[a].as_py()
                pieces, kinds, inside = _cut(batch.column("value")[a:b], inside)
                header = np.zeros(len(pieces), bool)
                header[0] = block[1] == number == 0
                yield pa.RecordBatch.from_arrays(
                    [pa.array([block[0]] * len(pieces)), pa.array([block[1]] * len(pieces)), pa.array([number] * len(pieces)), pa.array(kinds), pa.array(header), pa.array(pieces)],
                    ["file", "block", "number", "kind", "header", "record"])
                number += 1

    # A task reads the lines of a block in order, and the join with the few blocks keeps that order.
    pieces = lines.join(F.broadcast(blocks), ["file", "block"]).select("file", "block", "value", "inside").mapInArrow(
        cut, "file string, block long, number long, kind long, header boolean, record string")
    order = ["block", "number", "kind"]
    begun = F.count_if(F.col("kind") == BEGUN).over(Window.partitionBy("file").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0))
    parts = pieces.where(F.col("kind") != WHOLE).withColumn("begun", begun).groupBy("file", "begun").agg(
        F.sort_array(F.collect_list(F.struct(*order, "record"))).alias("parts"), F.max("header").alias("header"))
    joined = parts.select("header", F.array_join(F.col("parts.record"), "\n").alias("record"))
    whole = pieces.where(F.col("kind") == WHOLE).select("header", "record").unionByName(joined)
    return whole.where(~F.col("header")).select(F.rtrim("record", F.lit("\r")).alias("record")).where("record <> ''")
