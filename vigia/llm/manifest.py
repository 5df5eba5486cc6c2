"""A Merkle tree over the rows of a dataset, and the check of single rows against its root.

A parent's digest is the SHA-256 of its children's digests, one after the other. While a parent is
hashed, a copy of the hash state is kept before each child. To see what the root becomes with another
child, the state kept before it is resumed with the new digest and the siblings to its right; nothing
to its left is hashed again.

Trees are cut into blocks of neighbouring nodes. Each block is one small group of rows, first on the
way up, to get the root, and again on the way down, to give each block the siblings that lie on its
path to the root. Hash states can't leave a process, so a task makes those of the path above a block
once and copies them for each of the block's rows.
"""

from __future__ import annotations

from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vigia.llm.places import numbered
from vigia.sources.tables import stored

#: Levels of a tree that one task builds at once; a block has ``arity`` to this power of nodes.
BLOCK_LEVELS = 8
#: What the check adds to each row.
PROOF = ("subroot", "root", "proof_sha256", "folded_root")


def row_digest(*values: Column) -> Column:
    """SHA-256 of the values of a row: ``-`` for a null, else the length in UTF-8 bytes, ``:`` and the value."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


class Subtree:
    """Neighbouring nodes of a tree and the levels above them, with the hash states before each child."""

    def __init__(self, digests: list[bytes], arity: int, levels: int | None):
        """Builds ``levels`` levels, or, if None, as many as lead to a single node."""
        self.arity, self.rows, self.states = arity, [digests], []
        while len(self.states) < levels if levels is not None else len(self.rows[-1]) > 1:
            states, parents = [], []
            for run in self._runs(self.rows[-1]):
                state = sha256()
                for child in run:
                    states.append(state.copy())
                    state.update(child)
                parents.append(state.hexdigest().encode())
            self.states.append(states)
            self.rows.append(parents)

    def _runs(self, row: list[bytes]) -> list[list[bytes]]:
        return [row[i : i + self.arity] for i in range(0, len(row), self.arity)]

    def siblings(self, i: int) -> list[tuple[bytes, bytes]]:
        """What stands left and right of node ``i`` and of each of its ancestors among their siblings."""
        found = []
        for row in self.rows[:-1]:
            first = i - i % self.arity
            found.append((b"".join(row[first:i]), b"".join(row[i + 1 : first + self.arity])))
            i //= self.arity
        return found

    def fold(self, i: int, digest: bytes) -> bytes:
        """The digest of the subtree's root if node ``i`` had this digest."""
        for row, states in zip(self.rows, self.states):
            digest = resume(states[i], digest, b"".join(row[i + 1 : i - i % self.arity + self.arity]))
            i //= self.arity
        return digest


def resume(state, digest: bytes, right: bytes) -> bytes:
    """The digest of a parent from the state kept before a child, that child and its right siblings."""
    state = state.copy()
    state.update(digest + right)
    return state.hexdigest().encode()


def _subtree(nodes: pa.Table, arity: int) -> tuple[pa.Table, Subtree]:
    nodes = nodes.sort_by("place")
    levels = BLOCK_LEVELS if nodes.column("size")[0].as_py() > arity**BLOCK_LEVELS else None
    return nodes, Subtree([x.encode() for x in nodes.column("digest").to_pylist()], arity, levels)


def _blocks(nodes: DataFrame, arity: int):
    return nodes.groupBy("tree", F.floor(F.col("place") / arity**BLOCK_LEVELS).alias("block"))


def _levels(nodes: DataFrame, arity: int) -> list[DataFrame]:
    """The nodes (tree, place, size, digest), the roots of their blocks, and so on up to one root for each tree."""
    block = arity**BLOCK_LEVELS

    def root(nodes: pa.Table) -> pa.Table:
        nodes, built = _subtree(nodes, arity)
        tree, place, size = (nodes.column(c)[0].as_py() for c in ("tree", "place", "size"))
        return pa.table({"tree": [tree], "place": [place // block], "size": [-(-size // block)], "digest": [built.rows[-1][0].decode()]})

    levels, size = [nodes.select("tree", "place", "size", "digest")], nodes.agg(F.max("size")).first()[0] or 0
    while size > 1:
        levels.append(stored(_blocks(levels[-1], arity).applyInArrow(root, "tree long, place long, size long, digest string")))
        size = -(-size // block)
    return levels


def _paths(levels: list[DataFrame], above: DataFrame, arity: int) -> DataFrame:
    """``above`` has the path from the root of each tree on; returns that of every node of the lowest level."""

    def path(nodes: pa.Table, above: pa.Table) -> pa.Table:
        nodes, built = _subtree(nodes, arity)
        upper = above.to_pylist()[0]
        return pa.Table.from_pylist([
            {**upper, "tree": tree, "place": place, "digest": digest, "path": [{"left": a.decode(), "right": b.decode()} for a, b in built.siblings(i)] + upper["path"]}
            for i, (tree, place, digest) in enumerate(zip(*(nodes.column(c).to_pylist() for c in ("tree", "place", "digest"))))
        ], above.schema)

    for level in reversed(levels):
        above = stored(_blocks(level, arity).cogroup(above.groupBy("tree", "place")).applyInArrow(path, above.schema))
    return above


def prove_rows(rows: DataFrame, group: str, order: list[str], leaf: str = "leaf", claimed: str = "claimed", arity: int = 2) -> DataFrame:
    """Builds the tree of a dataset and checks a claimed digest of each row against its root.

    The rows of each value of ``group`` (null is one too) make a tree, in ascending ``order``; the
    roots of these trees, in ascending order of the group, make the tree of the dataset. While a level
    has several nodes, each ``arity`` consecutive ones get a parent; the last parent may have fewer,
    even one. A single node is its tree's root as it is.

    Returns the columns of ``rows`` (but those named like a new one) and ``subroot`` (of the row's group), ``root``, ``proof_sha256`` (the SHA-256 of
    all siblings on the way from the row to the root) and ``folded_root``: what the root is if the row's
    digest is ``claimed``. It equals ``root`` if and only if ``claimed`` equals ``leaf``. Rows that are equal in ``order``
    stand in any order among themselves. Neither digest may be null; an empty table gives an empty one.
    """
    kept = [c for c in rows.columns if c.lower() not in PROOF]
    packed = stored(rows.select(F.struct(*kept).alias("row"), F.col(group).alias("group"), *(F.col(c).alias(f"order_{i}") for i, c in enumerate(order)), F.col(leaf).alias("digest"), F.col(claimed).alias("claimed")))
    leaves = numbered(packed, "group", [f"order_{i}" for i in range(len(order))])
    leaves = stored(leaves.select(F.col("group_no").alias("tree"), "place", F.col("group_size").alias("size"), "digest", "claimed", "row"))
    levels = _levels(leaves, arity)
    tops = levels[-1].select(F.lit(0).cast("long").alias("tree"), F.col("tree").alias("place"), "digest")
    joining = _levels(tops.withColumn("size", F.lit(tops.count()).cast("long")), arity)
    none = F.array().cast("array<struct<left: string, right: string>>")
    root = joining[-1].select("tree", "place", "digest", none.alias("path"), F.lit(None).cast("string").alias("subroot"), F.col("digest").alias("root"))
    subroots = _paths(joining[:-1], root, arity).select(F.col("place").alias("tree"), F.lit(0).cast("long").alias("place"), "digest", "path", F.col("digest").alias("subroot"), "root")
    above = _paths(levels[1:-1], subroots, arity)

    def check(rows: pa.Table, above: pa.Table) -> pa.Table:
        rows, built = _subtree(rows, arity)
        upper = above.to_pylist()[0]
        beside = "".join(x["left"] + x["right"] for x in upper["path"]).encode()
        states = [(sha256(x["left"].encode()), x["right"].encode()) for x in upper["path"]]
        proofs, folded = [], []
        for i, digest in enumerate(rows.column("claimed").to_pylist()):
            proofs.append(sha256(b"".join(a + b for a, b in built.siblings(i)) + beside).hexdigest())
            digest = built.fold(i, digest.encode())
            for state, right in states:
                digest = resume(state, digest, right)
            folded.append(digest.decode())
        same = ([upper[c]] * len(proofs) for c in PROOF[:2])
        return pa.table([rows.column("row"), *(pa.array(x, pa.string()) for x in (*same, proofs, folded))], ["row", *PROOF])

    schema = T.StructType([leaves.schema["row"], *(T.StructField(c, T.StringType()) for c in PROOF)])
    return _blocks(leaves, arity).cogroup(above.groupBy("tree", "place")).applyInArrow(check, schema).select("row.*", *PROOF)
