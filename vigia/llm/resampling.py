"""Chooses training text that reads like a target collection, by importance resampling.

Two generative models of hashed words and word pairs are counted, one from the target texts and
one from all texts. A document's weight is the ratio of the probabilities that they give it, and a
sample without replacement, in proportion to the weights, takes the documents with the largest log
weight plus Gumbel noise.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from vigia.llm.hashing import WHITE_SPACE, grams_of, slices, words_of
from vigia.sources.tables import stored

#: Hashed features; two tables of this size are all that the models hold.
BUCKETS = 1 << 17
#: Target texts that the target model is counted from, at most.
TARGET_TEXTS = 20_000


def _features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bucket of every word and word pair, and the text that it is in."""
    words = words_of(texts, WHITE_SPACE, fold_case=False)
    pairs, first = grams_of(words, 2)
    of = np.concatenate([words.text_of(), np.repeat(np.arange(len(first) - 1), np.diff(first))])
    return (np.concatenate([words.hashes, pairs]) % np.uint64(BUCKETS)).astype(np.int64), of


def log_ratios(documents: DataFrame, target: DataFrame, doc_id: str = "doc_id", text: str = "text") -> np.ndarray:
    """For each bucket, how much likelier the target texts are to hold it than all texts, as a log.

    ``target`` has ids of target texts in ``doc_id``; the TARGET_TEXTS first of them by hash are
    used. The counts of all texts cover every document.
    """
    spark = documents.sparkSession
    chosen = target.select(doc_id).where(F.col(doc_id).isNotNull()).distinct().orderBy(F.xxhash64(doc_id), doc_id).limit(TARGET_TEXTS)
    ids = spark.sparkContext.broadcast(pa.array([r[0] for r in chosen.collect()], to_arrow_type(documents.schema[doc_id].dataType)))

    def count(batches):
        total = np.zeros((2, BUCKETS))
        for batch in slices(batches, text):
            bucket, of = _features(batch.column(text))
            wanted = pc.is_in(batch.column(doc_id), value_set=ids.value).to_numpy(zero_copy_only=False)
            total += [np.bincount(bucket, minlength=BUCKETS), np.bincount(bucket[wanted[of]], minlength=BUCKETS)]
        some = np.flatnonzero(total[0])
        yield pa.RecordBatch.from_arrays([pa.array(some), *(pa.array(x[some]) for x in total)], ["bucket", "n_all", "n_target"])

    counts = np.ones((2, BUCKETS)) * 0.5
    parts = documents.select(doc_id, text).mapInArrow(count, "bucket long, n_all double, n_target double")
    got = parts.groupBy("bucket").agg(F.sum("n_all"), F.sum("n_target")).toArrow()  # a row for each bucket at most
    for k in (0, 1):
        counts[k, got.column(0).to_numpy()] += got.column(k + 1).to_numpy()
    shares = counts / counts.sum(axis=1, keepdims=True)
    # A target model from few texts hardly knows rare words: it falls back on the model of all texts.
    prior = 20.0
    known = (counts[1] - 0.5 + prior * shares[0] / shares[0].mean()) / (counts[1].sum() - 0.5 * BUCKETS + prior * BUCKETS)
    return np.log(known / shares[0]).astype(np.float32)


#: Word n-grams that a document's weight rests on, at most; without a bound the longest would always win or lose.
EVIDENCE = 100
#: A log weight from which a document counts as one that the target model explains.
FLOOR = -3.0


def _largest(rows: DataFrame, key: str, tie: str, size: int) -> DataFrame:
    """The ``size`` rows with the largest ``key``, without sorting or moving all rows."""
    low, high, n = rows.agg(F.min(key), F.max(key), F.count("*")).first()
    if n <= size:
        return rows
    above = F.lit(False)
    while n > 10_000 and high > low:  # narrows down where the last chosen row lies
        width = (high - low) / 1000
        bins = F.least(F.floor((F.col(key) - low) / width), F.lit(999))
        counts = dict(rows.where(F.col(key).between(low, high) & ~above).groupBy(bins.alias("bin")).count().collect())
        for b in sorted(counts, reverse=True):
            if counts[b] >= size:
                break
            size -= counts[b]
        inside = F.col(key).between(low, high) & ~above
        above = above | (inside & (bins > b))
        edge = rows.where(inside & (bins == b)).agg(F.min(key), F.max(key)).first()
        if counts[b] == n:
            break
        low, high, n = *edge, counts[b]
    rest = rows.where(F.col(key).between(low, high) & ~above).orderBy(F.desc(key), tie).limit(size)
    return rows.where(above).unionByName(rest)


def resample(documents: DataFrame, target: DataFrame, size: int | None = None, doc_id: str = "doc_id", text: str = "text", seed: int = 0) -> DataFrame:
    """A sample of ``size`` documents without replacement that reads like the target texts.

    By default it takes as many as have a log weight of FLOOR or more. Returns ``doc_id``,
    ``log_weight`` and ``perturbed``, the log weight with the noise that the choice went by. The
    noise depends on the id and the seed alone. Documents without words or without an id can't be chosen.
    """
    ratios = documents.sparkSession.sparkContext.broadcast(log_ratios(documents, target, doc_id, text))

    def weigh(batches):
        for batch in slices(batches, text):
            bucket, of = _features(batch.column(text))
            n = np.bincount(of, minlength=batch.num_rows)
            weight = np.bincount(of, ratios.value[bucket], batch.num_rows) * np.minimum(1, EVIDENCE / np.maximum(n, 1))
            yield pa.RecordBatch.from_arrays([batch.column(doc_id), pa.array(weight, mask=n == 0)], ["doc_id", "log_weight"])

    uniform = (F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(1 << 52)) + 0.5) / F.lit(float(1 << 52))
    weighed = documents.select(doc_id, text).where(F.col(doc_id).isNotNull()).mapInArrow(weigh, f"doc_id {documents.schema[doc_id].dataType.simpleString()}, log_weight double").where("log_weight is not null")
    weighed = stored(weighed.withColumn("perturbed", F.col("log_weight") - F.log(-F.log(uniform))))
    if size is None:
        size = weighed.where(F.col("log_weight") >= FLOOR).count()
    return _largest(weighed, "perturbed", "doc_id", size)
