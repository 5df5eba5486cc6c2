"""The stages one after the other, on rows that share ids or have none. All texts are made up for the test."""

import random

import pytest

import corpus_pipeline as pipeline
from vigia.llm import contamination as index
from vigia.llm.contamination import find_passages
from vigia.llm.resampling import resample

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def prose(seed, n):
    rnd = random.Random(seed)
    return " ".join(f"w{rnd.randrange(3000)}" for _ in range(n))


@pytest.fixture
def tables(spark, tmp_path):
    shared, item = prose("shared", 80), prose("item", 30)
    texts = [(1, prose(1, 60)), (1, prose(2, 60)), (1, prose(1, 60)), (None, prose(3, 60)), (None, prose(3, 60))]
    texts += [(2, f"{prose(4, 40)} {shared}"), (2, f"{prose(5, 90)} {shared} {prose(6, 50)}"), (2, f"{shared} {prose(7, 70)}")]
    texts += [(3, f"{prose(8, 20)} {item} {prose(9, 20)}"), (3, prose(10, 60)), (None, item), (4, None), (4, ""), (5, " \n ")]
    rows = [(i, t, "en", None, None if t is None else len(t)) for i, t in texts]
    spark.createDataFrame(rows, SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, 1, 0), (2, 1, 0), (3, 1, 0), (None, 1, 0)], "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    spark.createDataFrame([("q", item), ("empty", None)], "item_id string, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    return str(tmp_path)


def test_stages(spark, tables, tmp_path):
    docs, left = spark.read.parquet(f"{tables}/documents.parquet"), {}
    for name, stage in pipeline.STAGES[:-1]:
        kept = stage(spark, docs, tables)
        assert kept.columns == docs.columns
        kept.write.parquet(f"{tmp_path}/{stage.__name__}")
        docs = spark.read.parquet(f"{tmp_path}/{stage.__name__}")
        left[name] = sorted((r.doc_id or 0, len((r.text or "").split())) for r in docs.collect())
    assert left["quality classifier"] == sorted([(1, 60)] * 3 + [(0, 60)] * 2 + [(2, 120), (2, 220), (2, 150), (3, 70), (3, 60), (0, 30)])
    assert left["near-duplicates"] == sorted([(1, 60)] * 2 + [(0, 60), (2, 120), (2, 220), (2, 150), (3, 70), (3, 60), (0, 30)])
    cut = left["repeated passages"]
    assert [n for i, n in cut if i == 1] == [60, 60]
    assert sum(n for i, n in cut if i == 2) == 120 + 220 + 150 - 2 * 80  # one of three keeps the passage
    assert left["benchmark decontamination"] == [x for x in cut if x not in [(3, 70), (0, 30)]]


def test_run(spark, tables):
    assert pipeline.run(spark, tables).count() > 0


def test_blocks_of_items_keep_all_rows(spark, tables, monkeypatch):
    docs, items = spark.read.parquet(f"{tables}/documents.parquet"), spark.createDataFrame([(i, prose(i, 60)) for i in range(1, 5)], "item_id int, text string")
    found = lambda: sorted((r.doc_id or 0, r.n_words, sorted(map(tuple, r.hits))) for r in find_passages(docs, items).collect())
    whole = found()
    monkeypatch.setattr(index, "BLOCK_WORDS", 50)
    assert found() == whole and len(whole) == docs.count() and sum(bool(h) for *_, h in whole) == 6


def test_texts_without_words_are_never_chosen(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    assert {r.doc_id for r in resample(docs, docs.where("doc_id = 1")).collect()} <= {1, 2, 3}
