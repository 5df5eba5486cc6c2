"""Shards, whitened embeddings and the Merkle manifest against plain Python and NumPy."""

import zlib
from collections import defaultdict
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from vigia.llm import jobs
from vigia.llm.manifest import prove_rows, row_digest
from vigia.llm.places import numbered
from vigia.llm.sharding import shard_documents
from vigia.llm.whitening import above, leading_components, tridiagonal, whiten


def digest(*texts):
    return sha256("".join(texts).encode()).hexdigest()


def plain_proof(row, i, claimed, arity):
    """(root, siblings up to it, root with the claimed digest) of node ``i`` of a row of nodes."""
    beside = []
    while len(row) > 1:
        first = i - i % arity
        run = row[first : first + arity]
        beside += run[: i - first] + run[i - first + 1 :]
        claimed = digest(*run[: i - first], claimed, *run[i - first + 1 :])
        row, i = [digest(*row[k : k + arity]) for k in range(0, len(row), arity)], i // arity
    return row[0], beside, claimed


@pytest.mark.parametrize(("n", "langs", "arity"), [(700, ["en", None, "de"], 2), (600, ["en"], 2), (300, [None, ""], 2), (90, ["é", "z", "Z"], 3), (1, ["en"], 2), (5, list("abcde"), 2)])
def test_manifest(spark, n, langs, arity):
    # One group holds most rows; every fifth digest is claimed wrongly. ``tree`` and ``root`` clash with names in use.
    rows = [(i * 7 % 1009, langs[i % len(langs) if i % 6 == 0 or n < 10 else 0], digest(str(i)), digest("x" if i % 5 == 0 else str(i)), i, "mine") for i in range(n)]
    got = {r.doc_id: r for r in prove_rows(spark.createDataFrame(rows, "doc_id long, lang string, leaf string, claimed string, tree int, root string"), "lang", ["doc_id"], arity=arity).collect()}
    groups = defaultdict(list)
    for r in sorted(rows, key=lambda r: r[0]):
        groups[r[1]].append(r)
    order = sorted(groups, key=lambda x: (x is not None, (x or "").encode()))
    subroots = [plain_proof([r[2] for r in groups[g]], 0, "", arity)[0] for g in order]
    assert len(got) == n
    for place, g in enumerate(order):
        leaves = [r[2] for r in groups[g]]
        for i, (doc_id, _, leaf, claimed, tree, _) in enumerate(groups[g]):
            subroot, below, folded = plain_proof(leaves, i, claimed, arity)
            root, upper, folded = plain_proof(subroots, place, folded, arity)
            r = got[doc_id]
            assert (r.subroot, r.root, r.proof_sha256, r.folded_root, r.tree) == (subroot, root, digest(*below, *upper), folded, tree)
            assert (r.folded_root == root) == (claimed == leaf)


def test_row_digests(spark):
    r = spark.createDataFrame([(1, None, "é", "")], "a long, b string, c string, d string").select(row_digest(*map(F.col, "abcd")).alias("x")).first()
    assert r.x == digest("1:1", "-", "2:é", "0:")


def test_manifest_of_odd_tables(spark, data_dir, tmp_path):
    docs = spark.read.parquet(f"{data_dir}/odd/documents.parquet")
    docs.unionByName(docs.limit(50)).write.parquet(str(tmp_path / "documents.parquet"))
    rows = jobs.document_manifest(spark, str(tmp_path)).join(docs.select("doc_id", "n_chars").distinct(), "doc_id").collect()
    assert len(rows) >= docs.count() + 50 and len({r.root for r in rows}) == 1
    assert all(r.verified == (r.n_chars is None or zlib.crc32(str(r.doc_id).encode()) % 7 != 0) for r in rows)
    assert prove_rows(spark.createDataFrame([], "lang string, leaf string, claimed string"), "lang", ["leaf"]).count() == 0


def test_numbers_of_one_large_group(spark):
    rows = spark.range(5000).select(F.when(F.col("id") % 3 > 0, "a").alias("g"), (F.col("id") % 1000).alias("x"), "id")
    got = numbered(rows, "g", ["x"]).collect()
    assert sorted((r.group_no, r.place) for r in got) == [(0, i) for i in range(1667)] + [(1, i) for i in range(3333)]
    assert all(r.group_size == (1667 if r.g is None else 3333) for r in got)
    assert [r.x for r in sorted(got, key=lambda r: (r.group_no, r.place))] == sorted(r.x for r in got if r.g is None) + sorted(r.x for r in got if r.g)


def test_shards(spark, data_dir):
    documents = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    copies = spark.range(700).select(F.lit(None).cast("long").alias("doc_id"), F.lit("copied text").alias("text"))
    rows = documents.select("doc_id", "text").unionByName(copies).withColumn("shard", F.lit("mine"))
    got = shard_documents(rows, 10).toPandas()
    texts = rows.select("doc_id", "text").toPandas()
    expected = sorted((len((t or "").encode()) + 16, zlib.crc32((t or "").encode())) for t in texts.text)
    assert sorted(zip(got["size"], got.text_crc32)) == expected
    for _, own in got.groupby("shard"):
        assert sorted(own.slot) == list(range(len(own)))
        assert own.sort_values("slot").doc_id.dropna().is_monotonic_increasing
    loads = got.assign(rows=1).groupby("shard")[["size", "tokens", "rows"]].sum()
    assert len(loads) == 10 and (loads.max() < 1.07 * loads.mean()).all() and (loads.min() > 0.93 * loads.mean()).all()
    # The copies are as many rows as four shards have; each other text is in one.
    shards_of = got.groupby(["size", "text_crc32"]).shard.nunique().sort_values()
    assert 5 <= shards_of.iloc[-1] <= 6 and shards_of.iloc[-2] == 1


def test_shards_of_few_or_no_documents(spark):
    few = spark.createDataFrame([(1, None, 5), (1, None, None), (2, "a b!", 7)], "doc_id long, text string, n long")
    assert sorted((r.doc_id, r.size, r.tokens) for r in shard_documents(few, 40).collect()) == [(1, 16, 0), (1, 16, 0), (2, 20, 3)]
    assert sorted(r.tokens for r in shard_documents(few, 40, tokens="n").collect()) == [0, 5, 7]
    assert shard_documents(few.limit(0), 40).count() == 0


@pytest.mark.parametrize("kind", ["spread", "equal", "few", "close"])
def test_leading_components(kind):
    random = np.random.default_rng(0)
    turn, values = np.linalg.qr(random.standard_normal((40, 40)))[0], np.sort(random.random(40))[::-1] * 1e4
    values = {"spread": values, "equal": np.full(40, 3.0), "few": np.where(np.arange(40) < 3, values, 0), "close": np.where(np.arange(40) < 4, values[0] * (1 - 1e-12 * np.arange(40)), values)}[kind]
    matrix = turn * values @ turn.T
    matrix = (matrix + matrix.T) / 2
    found, vectors = leading_components(matrix, 8)
    assert len(found) == (3 if kind == "few" else 8)
    assert found == pytest.approx(values[: len(found)], rel=1e-12)
    assert np.abs(vectors @ vectors.T - np.eye(len(found))).max() < 1e-14
    assert np.abs(vectors @ matrix - found[:, None] * vectors).max() < 1e-13 * found[0]
    assert above(tridiagonal(matrix), values[0] * 0.7) == (values > values[0] * 0.7).sum()


def test_whitened(spark, data_dir):
    vectors = spark.read.parquet(f"{data_dir}/odd/embeddings.parquet").select("vec_id", F.col("embedding").cast("array<double>"), F.lit(1).alias("n"))
    # Made up for the test: rows that can't be used.
    odd = [(-1, []), (-2, [None] * 64), (-3, [float("nan")] * 64), (-4, [float("inf")] * 64), (-5, [1.0])]
    got = whiten(vectors.unionByName(spark.createDataFrame(odd, "vec_id long, embedding array<double>"), allowMissingColumns=True)).toPandas()
    usable = {r.vec_id: np.array(r.embedding) for r in vectors.where("embedding is not null").collect()}
    x = np.floor(1024 * np.array(list(usable.values()))).astype(np.int64) + 100000
    values, turn = np.linalg.eigh(np.cov(x.T, bias=True))
    expected = (x - x.mean(axis=0)) @ turn[:, :-9:-1] / np.sqrt(values[:-9:-1])
    assert len(got) == 8 * len(usable) and set(got.n) == {len(usable)} and got.identity_error.max() < 1e-10
    table = got.pivot(index="vec_id", columns="component", values="whitened").loc[list(usable)].to_numpy()
    assert np.abs(table * np.sign((table * expected).sum(axis=0)) - expected).max() < 1e-9
    deviation = ((len(x) * x - x.sum(axis=0)) ** 2).sum(axis=1)
    assert dict(zip(got.vec_id, got.deviation)) == dict(zip(usable, deviation))
    assert got[got.component == 1].explained.iloc[0] == pytest.approx(values[-1] / values.sum(), rel=1e-10)


def test_vectors_that_do_not_vary(spark):
    same = spark.createDataFrame([(1, [1.0, 2.0]), (None, [1.0, 2.0]), (2, None)], "vec_id int, embedding array<float>")
    assert whiten(same).count() == whiten(same.limit(0)).count() == whiten(same.where("vec_id = 2")).count() == 0
