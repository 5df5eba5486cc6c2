"""Finds benchmark passages in documents through a positional inverted index.

The documents are split into segments of a bounded size. Each segment stores, for every word that
the test items hold, the sorted places where it occurs. A phrase is found by taking the places of
its rarest word and keeping those that fit the places of the other words, from rare to frequent,
each moved by its offset in the phrase. Frequent words are spread over all segments, so no task
holds all places of a word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from vigia.llm.hashing import NOT_ALPHANUMERIC, lists, merged_spans, slices, words_of
from vigia.sources.tables import stored

#: Words of test items that are searched for at once. More items make more passes over the documents.
BLOCK_WORDS = 500_000


def _item_blocks(items: DataFrame, item_id: str, text: str) -> Iterator[tuple[list, list[np.ndarray]]]:
    """Ids and word hashes of the items, in blocks of a bounded number of words."""

    def split(batches):
        for batch in slices(batches, text):
            words = words_of(batch.column(text), NOT_ALPHANUMERIC, fold_case=True)
            yield pa.RecordBatch.from_arrays([batch.column(item_id), lists(words.hashes.view(np.int64), words.first)], ["item", "words"])

    ids, hashes, total, any_block = [], [], 0, False
    schema = T.StructType([T.StructField("item", items.schema[item_id].dataType), T.StructField("words", T.ArrayType(T.LongType()))])
    for row in items.select(item_id, text).mapInArrow(split, schema).toLocalIterator():
        if row.words:
            ids.append(row.item)
            hashes.append(np.array(row.words, np.int64))
            total += len(row.words)
        if total >= BLOCK_WORDS:
            yield ids, hashes
            ids, hashes, total, any_block = [], [], 0, True
    if ids or not any_block:
        yield ids, hashes


def build_index(documents: DataFrame, doc_id: str, text: str, terms: np.ndarray) -> DataFrame:
    """One row for each segment: its documents and, for each of ``terms`` in it, all places.

    ``first`` has the place where each document starts, and in the end the number of words.
    """
    known = documents.sparkSession.sparkContext.broadcast(np.sort(terms))

    def index(batches):
        for batch in slices(batches, text):
            words = words_of(batch.column(text), NOT_ALPHANUMERIC, fold_case=True)
            h = words.hashes.view(np.int64)
            at = np.searchsorted(known.value, h)
            place = np.flatnonzero(known.value[np.minimum(at, len(known.value) - 1)] == h)
            order = np.argsort(at[place], kind="stable")
            found, size = np.unique(at[place], return_counts=True)
            yield pa.RecordBatch.from_arrays(
                [lists(x, np.array([0, len(x)])) for x in (batch.column(doc_id), words.first, known.value[found], size, place[order].astype(np.int32))],
                ["docs", "first", "terms", "sizes", "places"],
            )

    longs = T.ArrayType(T.LongType())
    schema = T.StructType([
        T.StructField("docs", T.ArrayType(documents.schema[doc_id].dataType)), T.StructField("first", longs),
        T.StructField("terms", longs), T.StructField("sizes", longs), T.StructField("places", T.ArrayType(T.IntegerType())),
    ])
    return documents.select(doc_id, text).mapInArrow(index, schema)


def _windows(hashes: list[np.ndarray], size: int) -> Iterator[tuple[int, np.ndarray]]:
    """(number of the item, words) of every window; a shorter item is one window."""
    for i, words in enumerate(hashes):
        for at in range(max(1, len(words) - size + 1)):
            yield i, words[at : at + size]


def _search(row: dict, queries: list[tuple], slack: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(item, start, end) of all places in one segment where a window occurs."""
    terms, places, first = (np.asarray(row[k]) for k in ("terms", "places", "first"))
    bounds = np.concatenate([[0], np.cumsum(row["sizes"])]).astype(np.int64)
    keys = (np.repeat(np.arange(len(terms)), np.diff(bounds)) << 32) + places
    found = [(np.zeros(0, np.int64),) * 3]
    for owner, words, offsets in queries:  # one group for each length of window; the rarest word comes first
        rank = np.searchsorted(terms, words)
        rank[rank == len(terms)] = 0
        there = (terms[rank] == words).all(axis=1) if len(terms) else np.zeros(len(words), bool)
        owner, rank, offsets = owner[there], rank[there], offsets[there]
        n = bounds[rank[:, 0] + 1] - bounds[rank[:, 0]]
        window = np.repeat(np.arange(len(n)), n)
        place = places[np.arange(n.sum()) - np.repeat(np.cumsum(n) - n - bounds[rank[:, 0]], n)].astype(np.int64)
        low, high = place.copy(), place.copy()
        for k in range(1, rank.shape[1]):
            wanted = (rank[window, k] << 32) + place + offsets[window, k] - offsets[window, 0]
            at = np.minimum(np.searchsorted(keys, wanted - slack), len(keys) - 1)
            fits = np.abs(keys[at] - wanted) <= slack
            got = keys[at[fits]] & 0xFFFFFFFF
            window, place, low, high = window[fits], place[fits], np.minimum(low[fits], got), np.maximum(high[fits], got)
        same = np.searchsorted(first, low, "right") == np.searchsorted(first, high, "right")
        found.append((owner[window[same]], low[same], high[same] + 1))
    return tuple(np.concatenate(x) for x in zip(*found, strict=True))


def find_passages(documents: DataFrame, items: DataFrame, doc_id: str = "doc_id", text: str = "text", item_id: str = "item_id", window: int = 13, slack: int = 0) -> DataFrame:
    """Where windows of the items' words occur in the documents.

    Words are runs of letters and digits, and of anything beyond ASCII; the case of A-Z doesn't
    count. Every run of ``window`` words of an item is searched for, and an item of fewer words as
    a whole. With ``slack`` 0 the words must stand as in the item; else each may be up to so many
    words from its place after the rarest one (a proximity match).

    Returns one row for each document, in which ``doc_id`` names it: ``n_words`` and ``hits``, an
    array of (item, start, end) in words, merged where windows of an item overlap. Documents
    that are null or empty have no words and no hits; items without words are never found. Rows that
    repeat an id, or have none, are separate documents; ``documents`` must be a stored table then, as
    its rows are told apart by their place in it.
    """
    row = F.struct(F.monotonically_increasing_id().alias("row"), F.col(doc_id).alias("id"))
    documents, doc_id, parts = documents.select(row.alias("_row"), F.col(text).alias("_text")), "_row", []
    for ids, hashes in _item_blocks(items, item_id, text):
        index = stored(build_index(documents, doc_id, "_text", np.unique(np.concatenate([np.zeros(1, np.int64), *hashes]))))
        # At most one row for each word of the block.
        counts = dict(index.select(F.explode(F.arrays_zip("terms", "sizes")).alias("x")).groupBy("x.terms").agg(F.sum("x.sizes")).collect())
        groups: dict[int, list] = {}
        for owner, words in _windows(hashes, window):
            offsets = np.array(sorted(range(len(words)), key=lambda i: (counts.get(int(words[i]), 0), i)))
            groups.setdefault(len(words), []).append((owner, words[offsets], offsets))
        queries = [tuple(np.array(x) for x in zip(*g, strict=True)) for g in groups.values()]
        parts.append(_hits(index, documents.sparkSession.sparkContext.broadcast((ids, queries)), slack, documents.schema[doc_id].dataType, items.schema[item_id].dataType))
    out = parts[0]
    for more in parts[1:]:
        out = out.unionByName(more)
    if len(parts) > 1:
        out = out.groupBy("doc_id", "n_words").agg(F.flatten(F.collect_list("hits")).alias("hits"))
    return out.withColumn("doc_id", F.col("doc_id.id"))


def _hits_type(item_type: T.DataType) -> T.ArrayType:
    return T.ArrayType(T.StructType([T.StructField("item", item_type), T.StructField("start", T.LongType()), T.StructField("end", T.LongType())]))


def _hits(index: DataFrame, known, slack: int, doc_type: T.DataType, item_type: T.DataType) -> DataFrame:
    schema = T.StructType([T.StructField("doc_id", doc_type), T.StructField("n_words", T.LongType()), T.StructField("hits", _hits_type(item_type))])

    def search(batches):
        ids, queries = known.value
        names = pa.array(ids, to_arrow_type(item_type))
        for batch in batches:
            for i in range(batch.num_rows):
                row = {k: batch.column(k)[i].values.to_numpy(zero_copy_only=False) for k in ("first", "terms", "sizes", "places")}
                item, start, end = _search(row, queries, slack)
                first = row["first"]
                (doc, item), start, end = merged_spans((np.searchsorted(first, start, "right") - 1, item), start, end)
                spans = pa.StructArray.from_arrays([names.take(pa.array(item)), pa.array(start - first[doc]), pa.array(end - first[doc])], ["item", "start", "end"])
                yield pa.RecordBatch.from_arrays([batch.column("docs")[i].values, pa.array(np.diff(first)), lists(spans, np.searchsorted(doc, np.arange(len(first))))], ["doc_id", "n_words", "hits"])

    return index.mapInArrow(search, schema)
