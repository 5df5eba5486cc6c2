"""Jobs over the text tables: each takes (spark, location of the tables) and returns a DataFrame.

The tables are ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality,
toxic), ``pages`` (page_id, url, html), ``benchmark`` (item_id, text), ``conversations`` (conv_id,
turn, role, text) and ``embeddings`` (vec_id, embedding).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigia.llm.contamination import find_passages
from vigia.llm.conversations import maximal_conversations
from vigia.llm.manifest import prove_rows, row_digest
from vigia.llm.near_duplicates import near_duplicates
from vigia.llm.quality_outliers import judge_quality
from vigia.llm.repeated_passages import repeated_passages
from vigia.llm.resampling import resample
from vigia.llm.sampled_pieces import sample_segmentations
from vigia.llm.sharding import shard_documents
from vigia.llm.token_counts import section_tokens
from vigia.llm.toxicity import score_toxicity
from vigia.llm.url_rules import PATTERNS, judge_urls, site_rule
from vigia.llm.whitening import whiten
from vigia.sources.tables import read_table

#: Score from which a document counts as toxic.
TOXIC = 0.7
#: Files that training reads at once.
SHARDS = 40
#: Sites whose verdict is set by hand; the longest that fits a URL decides.
SITES = [
    ("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/"), ("block", "net/es/"), ("block", "net/fr/"),
]


def tokenizer_file(name: str, folder: str | None = None) -> bytes:
    """A vocabulary file of the folder given, or else of the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


def toxic_documents(spark: SparkSession, base: str) -> DataFrame:
    """The toxicity of every document. A third of the labels, chosen by id, is held out from training."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    scored = score_toxicity(read_table(spark, base, "documents"), read_table(spark, base, "labels").where(~held_out))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= TOXIC).cast("int").alias("predicted"))


def whole_conversations(spark: SparkSession, base: str) -> DataFrame:
    """Every logged conversation that no longer one continues, rendered for training."""
    return maximal_conversations(read_table(spark, base, "conversations"))


def document_quality(spark: SparkSession, base: str) -> DataFrame:
    """Statistics of every document, and whether it is kept as one of its language and source."""
    judged = judge_quality(read_table(spark, base, "documents"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "distance")


def document_tokens(spark: SparkSession, base: str) -> DataFrame:
    """Tokens of each line of every document, counted in the document as a whole."""
    return section_tokens(read_table(spark, base, "documents"), tokenizer_file("byte_bpe_50k.tiktoken"))


def url_verdicts(spark: SparkSession, base: str) -> DataFrame:
    """Whether each page may be used, by its URL."""
    pages = read_table(spark, base, "pages").select("page_id", "url")
    return judge_urls(pages, [*(site_rule(*s) for s in SITES), *PATTERNS]).select("page_id", "host", "path", "rule", "verdict")


def shared_passages(spark: SparkSession, base: str) -> DataFrame:
    """Documents with passages of 50 words or more that other documents have too."""
    return repeated_passages(read_table(spark, base, "documents"))


def document_segmentations(spark: SparkSession, base: str) -> DataFrame:
    """Two different segmentations of every document into pieces, for training that varies them."""
    return sample_segmentations(read_table(spark, base, "documents"), tokenizer_file("piece_bpe_32k.model"))


def quality_sample(spark: SparkSession, base: str) -> DataFrame:
    """The documents that read like those labelled as good."""
    return resample(read_table(spark, base, "documents"), read_table(spark, base, "labels").where("quality = 1"))


def contaminated_documents(spark: SparkSession, base: str) -> DataFrame:
    """How much of every document is text of benchmark items. A twentieth of its words makes it contaminated."""
    found = find_passages(read_table(spark, base, "documents"), read_table(spark, base, "benchmark"))
    return contamination(found).select("doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated")


def contamination(found: DataFrame) -> DataFrame:
    """Sums up the hits of each document: words in any hit, items, and whether that is a twentieth of its words."""
    spans = F.sort_array(F.transform("hits", lambda h: F.struct(h["start"].alias("start"), h["end"].alias("end"))))
    start = F.struct(F.lit(0).cast("long").alias("end"), F.lit(0).cast("long").alias("n"))
    covered = F.aggregate(spans, start, lambda a, s: F.struct(F.greatest(a["end"], s["end"]).alias("end"), (a["n"] + F.greatest(s["end"] - F.greatest(s["start"], a["end"]), F.lit(0))).alias("n")), lambda a: a["n"])
    items = F.sort_array(F.array_distinct(F.transform("hits", lambda h: h["item"].cast("string"))))
    counted = found.withColumn("n_hit", covered).withColumn("_items", items)
    return counted.withColumns({
        "n_items": F.size("_items").cast("long"), "items_sha256": F.sha2(F.array_join("_items", ","), 256),
        "contaminated": (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words")),
    }).drop("_items")


def document_classes(spark: SparkSession, base: str) -> DataFrame:
    """The class of near-duplicates that every document is in, and how many others it is like."""
    return near_duplicates(read_table(spark, base, "documents"))


def document_shards(spark: SparkSession, base: str) -> DataFrame:
    """The shard of each document and its place in it; shards have nearly equal bytes, tokens and rows."""
    dealt = shard_documents(read_table(spark, base, "documents"), SHARDS)
    return dealt.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"), "tokens")


def whitened_embeddings(spark: SparkSession, base: str) -> DataFrame:
    """Every usable embedding along the eight leading components, with unit variance and no correlation."""
    return whiten(read_table(spark, base, "embeddings"))


def document_manifest(spark: SparkSession, base: str) -> DataFrame:
    """The digest of each document in the Merkle tree of all, by language, and a drill of its check.

    For the drill, one seventh of the documents, chosen by id, claims one character more than it has.
    ``verified`` is false for these alone, save where the number of characters is null.
    """
    docs = read_table(spark, base, "documents")
    chosen = (F.crc32(F.col("doc_id").cast("string")) % 7) == 0
    digest = lambda n_chars: row_digest(F.col("doc_id"), F.col("source"), F.col("lang"), n_chars, F.col("text"))
    leaf = digest(F.col("n_chars"))
    leaves = docs.select("doc_id", "lang", leaf.alias("leaf"), F.when(chosen, digest(F.col("n_chars") + 1)).otherwise(leaf).alias("claimed"))
    proved = prove_rows(leaves, "lang", ["doc_id", "leaf"])
    return proved.select("doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))
