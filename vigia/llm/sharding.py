"""Deals documents into shards of equal bytes, tokens and rows, with equal texts in one shard.

Each group of equal texts is a vector (bytes, tokens, rows), measured in shares of a shard. Vectors
are placed from large to small, each into the shard where its dot product with what the shard still
has room for is highest: a group with many rows goes where rows are lacking, a long text where bytes are.

The number of vectors doesn't grow with the data. Groups that are small against a shard are first put
together into parcels of texts of similar length by a hash, a fixed number for each shard and length. Only
so many groups can be larger than a parcel, and these are placed by themselves. A group larger than a whole shard is cut
into as few parts as there must be.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigia.llm.places import numbered
from vigia.sources.tables import stored

#: Parcels for each shard and length of text (in powers of two). More of them balance better.
PARCELS = 32
#: What counts as a token if no column says how many there are: a word, a number or another character.
TOKEN = r"\p{L}++|\p{N}++|[^\s\p{L}\p{N}]"
MEASURES = ("size", "tokens", "rows")


def pack(vectors: np.ndarray, shards: int, rounds: int = 20) -> np.ndarray:
    """The shard of each vector. All vectors together have the size ``shards`` in each dimension.

    Then each one is taken out and placed again by the same rule, until none moves or for so many
    rounds. Each move brings the shards closer to equal, as it lowers the sum of squares of their room.
    """
    room, chosen = np.ones((shards, vectors.shape[1])), np.full(len(vectors), -1)
    order = np.argsort(-vectors.max(axis=1), kind="stable")
    for _ in range(rounds):
        before = chosen.copy()
        for i in order:
            if before[i] >= 0:
                room[before[i]] += vectors[i]
            chosen[i] = np.argmax(room @ vectors[i])
            room[chosen[i]] -= vectors[i]
        if (before == chosen).all():
            break
    return chosen


def shard_documents(documents: DataFrame, shards: int, overhead: int = 16, doc_id: str = "doc_id", text: str = "text", tokens: str | None = None) -> DataFrame:
    """One row for each document: ``doc_id``, ``size``, ``text_crc32``, ``tokens``, ``shard`` and ``slot``.

    ``size`` is the length of the text in UTF-8 bytes plus ``overhead``, ``text_crc32`` its checksum.
    ``tokens`` names a column with the number of tokens; without one, words, numbers and signs are
    counted. ``slot`` numbers the documents of a shard from 0, in the order of ``doc_id``. A null is
    an empty text. Repeated rows are separate documents with equal texts. An empty table gives an empty one.

    A single text larger than a shard can't be balanced. The time to place vectors grows with the square of
    ``shards``: a few seconds for hundreds, a minute for 10,000.
    """
    content = F.coalesce(text, F.lit(""))
    counted = F.coalesce(F.col(tokens), F.lit(0)) if tokens else F.regexp_count(content, F.lit(TOKEN))
    rows = stored(documents.select(
        F.col(doc_id).alias("doc_id"), (F.octet_length(content) + F.lit(overhead).cast("long")).alias("size"), F.crc32(content).alias("text_crc32"),
        counted.cast("long").alias("tokens"), F.xxhash64(content).alias("same"), F.monotonically_increasing_id().alias("row"),
    ))
    sums = [F.sum("size").alias("size"), F.sum("tokens").alias("tokens"), F.sum("rows").alias("rows")]
    groups = stored(rows.withColumn("rows", F.lit(1)).groupBy("same").agg(*sums))
    total = [max(x or 0, 1) for x in groups.agg(*sums).first()]
    share = F.greatest(*(F.col(m) * (shards / t) for m, t in zip(MEASURES, total)))

    # At most 4 * PARCELS groups for each shard and measure are as large as this.
    large = groups.where(share > 1 / (4 * PARCELS)).select("same", F.when(share > 1, F.ceil(share * 1.02)).otherwise(1).cast("long").alias("parts"))
    tagged = rows.join(F.broadcast(large), "same", "left").withColumns({
        "item": F.when(F.col("parts").isNull(), F.pmod(F.xxhash64("same"), F.lit(PARCELS * shards))).otherwise(F.col("same")),
        "part": F.when(F.col("parts").isNull(), -F.ceil(F.log2("size")) - 1).otherwise(F.pmod(F.xxhash64("row"), "parts")),
    })
    items = tagged.withColumn("rows", F.lit(1)).groupBy("item", "part").agg(*sums).orderBy("item", "part").toPandas()
    items["shard"] = pack(items[list(MEASURES)].to_numpy(float) * shards / np.array(total), shards).astype(np.int32)
    placed = documents.sparkSession.createDataFrame(items[["item", "part", "shard"]], "item long, part long, shard int")
    dealt = tagged.join(F.broadcast(placed), ["item", "part"]).select("doc_id", "size", "text_crc32", "tokens", "shard", "row")
    return numbered(dealt, "shard", ["doc_id", "row"]).select("doc_id", "size", "text_crc32", "tokens", "shard", F.col("place").alias("slot"))
