"""Joins texts whose sets of word 5-grams are alike, through a forest of MinHash prefix trees.

Each tree orders the texts by a path of MinHash values; texts under a common prefix are candidates.
Prefixes start long and get shorter until the links found show that enough of all links are found.
Candidates are then compared by their whole sets. Equal sets are compared once. A large group is
cut into blocks, and each pair of blocks is a piece of work of its own; pairs are counted there and
never written out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigia.llm.components import components
from vigia.llm.hashing import NOT_ALPHANUMERIC, grams_of, lists, mix, slices, words_of
from vigia.sources.tables import stored

WORDS = 5
TREES, DEPTH = 16, 5
#: n-grams of the texts in a block, about.
BLOCK_GRAMS = 200_000
#: Lower ends of the similarity classes that recall is reckoned in, as shares of the way from the threshold to 1.
CLASSES = np.arange(8) / 8


def _sets(batch: pa.RecordBatch, text: str) -> tuple[np.ndarray, np.ndarray]:
    """The distinct n-gram hashes of each text, sorted, and where each text's hashes start."""
    grams, first = grams_of(words_of(batch.column(text), NOT_ALPHANUMERIC, fold_case=True), WORDS)
    found = [np.unique(grams[a:b]) for a, b in zip(first[:-1], first[1:], strict=True)]
    return np.concatenate([np.zeros(0, np.uint64), *found]), np.concatenate([[0], np.cumsum([len(x) for x in found])]).astype(np.int64)


def _signatures(documents: DataFrame, doc_id: str, text: str) -> DataFrame:
    """For each text with words: a 128-bit name of its set, the set's size and its MinHash values."""
    factors = np.random.default_rng(7).integers(1, 2**63, TREES * DEPTH, np.uint64) * np.uint64(2) + np.uint64(1)

    def sign(batches):
        for batch in slices(batches, text):
            grams, first = _sets(batch, text)
            full = np.flatnonzero(np.diff(first))
            if not len(full):
                continue
            at = first[full]
            values = np.stack([np.minimum.reduceat(grams * f, at) >> np.uint64(32) for f in factors], axis=1).astype(np.uint32)
            names = (np.add.reduceat(grams, at), np.bitwise_xor.reduceat(mix(grams), at))
            yield pa.RecordBatch.from_arrays(
                [batch.column(doc_id).take(pa.array(full)), *(pa.array(x.view(np.int64)) for x in names), pa.array(np.diff(first)[full]), lists(values.view(np.int32).ravel(), np.arange(len(full) + 1) * len(factors))],
                ["id", "a", "b", "n", "values"],
            )

    kind = documents.schema[doc_id].dataType.simpleString()
    return documents.select(doc_id, text).where(F.col(doc_id).isNotNull()).mapInArrow(sign, f"id {kind}, a long, b long, n long, values array<int>")


def _groups(classes: DataFrame, depth: int) -> DataFrame:
    """(id, seen, tree, bucket, i, j): each class in each group of candidates, for each pair of blocks that it is in.

    Groups of the same classes are kept once. ``seen`` has the group of the class in every tree.
    """
    paths = F.transform(F.sequence(F.lit(0), F.lit(TREES - 1)), lambda t: F.struct(t.alias("tree"), F.xxhash64(t, F.slice("values", t * DEPTH + 1, depth)).alias("bucket")))
    rows = classes.select("id", "n", F.explode(paths).alias("p")).select("id", "n", "p.*")
    groups = rows.groupBy("tree", "bucket").agg(F.count("*").alias("size"), F.sum("n").alias("grams"), F.bit_xor(F.xxhash64("id")).alias("who"), F.bit_xor(F.xxhash64(F.lit(1), "id")).alias("who2")).where("size > 1")
    kept = groups.groupBy("who", "who2", "size").agg(F.min(F.struct("tree", "bucket", "grams")).alias("g")).select("g.*", F.ceil(F.col("g.grams") / BLOCK_GRAMS).cast("int").alias("blocks"))
    members = stored(rows.select("id", "tree", "bucket").join(kept, ["tree", "bucket"]))
    seen = members.groupBy("id").agg(F.map_from_entries(F.collect_list(F.struct("tree", "bucket"))).alias("m")).select("id", F.transform(F.sequence(F.lit(0), F.lit(TREES - 1)), lambda t: F.coalesce(F.col("m")[t], F.lit(0))).alias("seen"))
    block = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    pairs = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda k: F.struct(F.least(k, "block").alias("i"), F.greatest(k, "block").alias("j")))
    return members.withColumn("block", block).select("id", "tree", "bucket", "block", F.explode(pairs).alias("p")).select("id", "tree", "bucket", "block", "p.*").join(seen, "id")


def _shared(grams: np.ndarray, owner: np.ndarray, n: int) -> np.ndarray:
    """How many n-grams each two of n sets share."""
    order = np.argsort(grams, kind="stable")
    grams, owner = grams[order], owner[order]
    new = np.concatenate([[True], grams[1:] != grams[:-1]])
    size = np.diff(np.append(np.flatnonzero(new), len(grams)))
    column, common = np.cumsum(new) - 1, np.repeat(size > 1, size)
    column, owner = (np.cumsum(size > 1) - 1)[column[common]], owner[common]
    total = np.zeros((n, n), np.float32)
    for low in range(0, int(column[-1]) + 1 if len(column) else 0, 4096):
        a, b = np.searchsorted(column, [low, low + 4096])
        held = np.zeros((n, min(4096, column[-1] + 1 - low)), np.float32)
        held[owner[a:b], column[a:b] - low] = 1
        total += held @ held.T
    return total


def _links(group: dict[str, np.ndarray], threshold: float) -> tuple[np.ndarray, ...] | None:
    """For each member with a link: its index, the least member that it is linked with by any way, links and links by class."""
    n = len(group["n"])
    shared = _shared(group["grams"], np.repeat(np.arange(n), group["n"]), n)
    alike = shared / (group["n"][:, None] + group["n"] - shared)
    linked = alike >= threshold
    np.fill_diagonal(linked, False)
    tree, i, j = (int(group[k][0]) for k in ("tree", "i", "j"))
    if i != j:  # pairs within a block are counted where it is alone
        linked &= group["block"][:, None] != group["block"]
    for t in range(tree):  # and each pair in the first tree that has both together
        own = group["seen"][:, t]
        linked &= (own[:, None] != own) | (own == 0)
    some = np.flatnonzero(linked.any(axis=1))
    if not len(some):
        return None
    root = np.arange(n)
    while True:
        least = np.minimum(root, np.where(linked, root, n).min(axis=1))
        least = least[least]
        if (least == root).all():
            break
        root = least
    kind = np.searchsorted(threshold + (1 - threshold) * CLASSES, alike, "right") - 1
    return some, root[some], (linked @ group["copies"])[some], np.stack([(linked & (kind == k)).sum(axis=1)[some] for k in range(len(CLASSES))], axis=1)


def _whole_groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """Rows that are sorted by ``keys``, one table for each group."""
    rest = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        table = pa.concat_tables([rest, table]).combine_chunks() if rest is not None else table
        columns = [table.column(k).to_numpy() for k in keys]
        bounds = np.flatnonzero(np.any([x[1:] != x[:-1] for x in columns], axis=0)) + 1
        for a, b in zip([0, *bounds[:-1]], bounds, strict=False) if len(bounds) else ():
            yield table.slice(a, b - a)
        rest = table.slice(bounds[-1] if len(bounds) else 0)
    if rest is not None and rest.num_rows:
        yield rest


def _verified(groups: DataFrame, sets: DataFrame, threshold: float) -> DataFrame:
    """(id, root, links, classes) for each class and piece of work in which it has links."""
    keys = ["tree", "bucket", "i", "j"]
    flat = lambda column: column.combine_chunks().flatten().to_numpy() if isinstance(column, pa.ChunkedArray) else column.flatten().to_numpy()

    def verify(batches):
        for table in _whole_groups(batches, keys):
            group = {k: table.column(k).to_numpy() for k in (*keys, "block", "n", "copies")}
            group |= {"grams": flat(table.column("grams")), "seen": flat(table.column("seen")).reshape(-1, TREES)}
            if (found := _links(group, threshold)) is not None:
                some, root, links, classes = found
                ids = table.column("id").combine_chunks()
                yield pa.RecordBatch.from_arrays([ids.take(pa.array(some)), ids.take(pa.array(root)), pa.array(links.astype(np.int64)), lists(classes.ravel(), np.arange(len(some) + 1) * len(CLASSES))], ["id", "root", "links", "classes"])

    kind = sets.schema["id"].dataType.simpleString()
    work = groups.join(sets, "id").repartition(*keys).sortWithinPartitions(*keys, "id")
    return stored(work.mapInArrow(verify, f"id {kind}, root {kind}, links long, classes array<long>"))


def _recall(links: DataFrame, threshold: float, depth: int) -> float:
    """The share of all links that is found, from how likely links like those found are to be found."""
    row = links.agg(*(F.coalesce(F.sum(F.col("classes")[k]), F.lit(0)) for k in range(len(CLASSES)))).first()
    found = np.array(row, float)
    chance = 1 - (1 - (threshold + (1 - threshold) * CLASSES) ** depth) ** TREES
    return found.sum() / (found / chance).sum() if found.sum() else 1.0


def near_duplicates(documents: DataFrame, threshold: float = 0.8, target_recall: float = 0.999, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row for each document: ``doc_id``, ``class_id`` and ``n_links``.

    Two documents are linked if their sets of five-word runs have a Jaccard similarity of
    ``threshold`` or more. Words are runs of letters and digits, whatever their case; a text of
    fewer than five words has one run. ``class_id`` is the least id that links lead to, and
    ``n_links`` counts linked documents, copies included. Null texts and texts without words are
    linked with none. Rows without an id are left out; rows that repeat an id give one row, with the least class and the most links.
    """
    signed = stored(_signatures(documents, doc_id, text))
    classes = stored(signed.groupBy("a", "b", "n").agg(F.min("id").alias("id"), F.count("*").alias("copies"), F.first("values").alias("values")))
    depth = DEPTH
    while True:
        groups = stored(_groups(classes, depth))
        wanted = classes.join(groups.select("id").distinct(), "id", "left_semi").select("id", "copies")
        links = _verified(groups, _gram_sets(documents, wanted, doc_id, text), threshold)
        if depth == 1 or _recall(links, threshold, depth) >= target_recall:
            break
        depth -= 1
    together = components(links.select(F.col("id").alias("u"), F.col("root").alias("v")))
    counted = classes.select("a", "b", "n", "id", "copies").join(links.groupBy("id").agg(F.sum("links").alias("links")), "id", "left").join(together.withColumnRenamed("node", "id"), "id", "left")
    named = signed.select(F.col("id").alias("doc_id"), "a", "b", "n").join(counted, ["a", "b", "n"])
    found = named.groupBy("doc_id").agg(F.min(F.coalesce("component", "id")).alias("class_id"), F.max(F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    rest = documents.select(F.col(doc_id).alias("doc_id")).where(F.col("doc_id").isNotNull()).distinct()
    return rest.join(found, "doc_id", "left").select("doc_id", F.coalesce("class_id", "doc_id").alias("class_id"), F.coalesce("n_links", F.lit(0)).alias("n_links"))


def _gram_sets(documents: DataFrame, wanted: DataFrame, doc_id: str, text: str) -> DataFrame:
    def collect(batches):
        for batch in slices(batches, "text"):
            grams, first = _sets(batch, "text")
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("copies"), pa.array(np.diff(first)), lists(grams.view(np.int64), first)], ["id", "copies", "n", "grams"])

    kind = documents.schema[doc_id].dataType.simpleString()
    rows = documents.select(F.col(doc_id).alias("id"), F.col(text).alias("text")).join(wanted, "id").select("id", "copies", "text")
    return rows.mapInArrow(collect, f"id {kind}, copies long, n long, grams array<long>")
