"""Turns raw documents into segmented training text, in stages that are each stored.

Every stage takes (spark, docs, location of the tables) and returns the documents that it keeps; the
last one returns their segmentations. Columns that ``documents`` has are kept throughout.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigia.llm.contamination import find_passages
from vigia.llm.jobs import contamination, tokenizer_file
from vigia.llm.near_duplicates import near_duplicates
from vigia.llm.repeated_passages import without_copies
from vigia.llm.resampling import resample
from vigia.llm.sampled_pieces import sample_segmentations
from vigia.sources.tables import read_table, stored


#: Names the rows of a stage, as ids can be null or repeated.
ROW = "_row"


def numbered(docs: DataFrame) -> DataFrame:
    """``docs``, a stored table, with the place of each row in it."""
    return docs.withColumn(ROW, F.monotonically_increasing_id())


def choose_good(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Drops documents that don't read like those labelled as good, and those without words."""
    rows = numbered(docs)
    good = read_table(spark, base, "labels").where("quality = 1").select("doc_id").distinct()
    chosen = resample(rows, rows.select("doc_id", ROW).join(good, "doc_id"), doc_id=ROW)
    return rows.join(chosen.select(F.col("doc_id").alias(ROW)), ROW, "left_semi").select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Keeps the first row of each class of near-duplicates, exact copies and repeated rows included.

    Texts without words are like none and stay.
    """
    rows = numbered(docs)
    copies = near_duplicates(rows, doc_id=ROW).where("doc_id <> class_id")
    return rows.join(copies.select(F.col("doc_id").alias(ROW)), ROW, "left_anti").select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Cuts long passages that an earlier row has too; ``n_chars`` follows the text.

    A row of which no word remains goes. Null and empty texts stay as they are.
    """
    cut = without_copies(numbered(docs), doc_id=ROW).select(docs.columns)
    return cut.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else cut


def drop_contaminated(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Drops rows of which a twentieth or more is text of benchmark items. Null and empty texts stay."""
    rows = numbered(docs)
    found = contamination(find_passages(rows, read_table(spark, base, "benchmark"), doc_id=ROW)).where("contaminated")
    return rows.join(found.select(F.col("doc_id").alias(ROW)), ROW, "left_anti").select(docs.columns)


def segment(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Two sampled segmentations of each document."""
    return sample_segmentations(docs, tokenizer_file("piece_bpe_32k.model"))


STAGES = [
    ("quality classifier", choose_good),
    ("near-duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("benchmark decontamination", drop_contaminated),
    ("segmentation", segment),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """Applies all stages to ``documents``; what a stage returns is stored before the next one reads it."""
    docs = read_table(spark, base, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, base))
    return docs
