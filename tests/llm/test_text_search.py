"""Passages, near-duplicates and benchmark hits against brute force over whole texts."""

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from corpus_pipeline import drop_near_duplicates
from plain_words import split
from vigia.llm.components import components
from vigia.llm.contamination import find_passages
from vigia.llm.jobs import contamination
from vigia.llm.near_duplicates import near_duplicates
from vigia.llm.repeated_passages import LEAST, repeated_passages, without_copies


@pytest.fixture(scope="module")
def words(documents):
    return {r.doc_id: split(r.text) for r in documents.select("doc_id", "text").collect()}


def covered(spans):
    return {i for s in spans for i in range(s["start"], s["end"])}


def test_benchmark_hits(spark, data_dir, documents, words):
    items = spark.read.parquet(f"{data_dir}/sf0.001/benchmark.parquet")
    items = items.unionByName(spark.createDataFrame([(7001, "ONE"), (7002, None), (7003, "?!")], items.schema))  # made up for the test
    windows = defaultdict(set)
    for r in items.collect():
        w = split(r.text)
        for i in range(max(1, len(w) - 12) if w else 0):
            windows[tuple(w[i : i + 13])].add(r.item_id)
    found = {r.doc_id: r for r in contamination(find_passages(documents, items)).collect()}
    assert found.keys() == words.keys()
    for i, w in words.items():
        hit, ids = set(), set()
        for size in {len(x) for x in windows}:
            for a in range(len(w) - size + 1):
                if own := windows.get(tuple(w[a : a + size])):
                    hit |= set(range(a, a + size))
                    ids |= own
        r = found[i]
        assert (r.n_words, r.n_hit, r.n_items, r.contaminated) == (len(w), len(hit), len(ids), bool(hit) and 20 * len(hit) >= len(w))


def test_proximity_and_no_items(spark):
    docs = spark.createDataFrame([(1, "the red old fox ran"), (2, "the red fox ran"), (3, "fox the red")], "doc_id int, text string")
    items = spark.createDataFrame([("a", "red fox")], "item_id string, text string")
    near = lambda slack: {r.doc_id for r in find_passages(docs, items, slack=slack).where("size(hits) > 0").collect()}
    assert near(0) == {2} and near(1) == {1, 2} and near(3) == {1, 2, 3}
    assert find_passages(docs, items.limit(0)).where("size(hits) = 0").count() == 3


def test_repeated_passages(documents, words):
    holders = defaultdict(set)
    for i, w in words.items():
        for a in range(len(w) - LEAST + 1):
            holders[tuple(w[a : a + LEAST])].add(i)
    found = {r.doc_id: r for r in repeated_passages(documents).collect()}
    for i, w in words.items():
        own = [(a, holders[tuple(w[a : a + LEAST])]) for a in range(len(w) - LEAST + 1)]
        for column, fits in (("passages", lambda x: len(x) > 1), ("copies", lambda x, i=i: min(x) < i)):
            expected = {j for a, x in own if fits(x) for j in range(a, a + LEAST)}
            got = covered(found[i][column]) if i in found else set()
            assert got == expected


def test_passages_that_begin_with_a_line_repeated_unequally_often(spark):
    # Made up for the test.
    rows = []
    for k in range(30):
        line, rest = " ".join(f"line{k}x{i}" for i in range(10)), " ".join(f"rest{k}x{i}" for i in range(20))
        rows += [(2 * k, f"{line} {line} {line} {line} {rest}"), (2 * k + 1, f"{line} {line} {line} {rest}")]
    found = {r.doc_id: [tuple(s) for s in r.passages] for r in repeated_passages(spark.createDataFrame(rows, "doc_id int, text string")).collect()}
    assert found == {i: [(0, 50)] if i % 2 else [(10, 60)] for i in range(60)}


def test_passages_around_words_that_many_documents_have(spark):
    # Made up for the test.
    say = lambda name, n: " ".join(f"{name}x{i}" for i in range(n))
    rows = []
    for k in range(20):
        # A common end; then common words in the middle, which others have with the words before or after.
        pair = [f"{say(f'start{k}', 20)} {say('licence', 30)}", f"{say(f'before{k}', 10)} {say('middle', 30)} {say(f'after{k}', 10)}"]
        rows += [f"{text} {say(f'own{k}{j}{side}', 40)}" for j, text in enumerate(pair) for side in "ab"]
    n = len(rows)
    rows += [f"{say(f'other{i}', 20)} {say('licence', 30)} {say(f'more{i}', 20)}" for i in range(300)]
    for i in range(300):
        rows += [f"{say(f'head{i}', 20)} {say('middle', 30)} {say(f'after{i % 20}', 10)} {say(f'tail{i}', 20)}", f"{say(f'top{i}', 20)} {say(f'before{i % 20}', 10)} {say('middle', 30)} {say(f'end{i}', 20)}"]
    found = {r.doc_id: r for r in repeated_passages(spark.createDataFrame(list(enumerate(rows)), "doc_id int, text string")).collect()}
    assert all(i in found and set(range(50)) <= covered(found[i].passages) for i in range(n))


def test_cut_texts_keep_one_copy_of_all(documents, words):
    left = {r.doc_id: r for r in without_copies(documents).collect()}
    assert 900004 in left and 900005 not in left and left[900002].text == "" and left[900001].text is None
    grams = lambda w: {tuple(w[i : i + 5]) for i in range(len(w) - 4)}
    assert len(set().union(*(grams(split(r.text)) for r in left.values()))) >= 0.99 * len(set().union(*map(grams, words.values())))
    assert repeated_passages(without_copies(documents)).count() == 0


def test_near_duplicates(documents, words):
    sets = {i: {tuple(w[a : a + 5]) for a in range(max(1, len(w) - 4))} for i, w in words.items() if w}
    holders = defaultdict(list)
    for i, s in sets.items():
        for g in s:
            holders[g].append(i)
    links, root = Counter(), {i: i for i in words}

    def top(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, s in sets.items():
        for j, n in Counter(j for g in s for j in holders[g] if j != i).items():
            if n / (len(s) + len(sets[j]) - n) >= 0.8:
                links[i] += 1
                a, b = sorted((top(i), top(j)))
                root[b] = a
    assert {r.doc_id: (r.class_id, r.n_links) for r in near_duplicates(documents).collect()} == {i: (top(i), links[i]) for i in words}


def test_one_row_stays_of_those_with_the_same_id_and_text(spark):
    # Made up for the test.
    one, other = (" ".join(f"{name}{i}" for i in range(30)) for name in ("one", "other"))
    docs = spark.createDataFrame([(1, one), (1, one), (1, other), (2, one), (3, "short"), (3, "short"), (4, None)], "doc_id int, text string")
    left = drop_near_duplicates(spark, docs, "").collect()
    assert sorted(left, key=str) == sorted([(1, one), (1, other), (3, "short"), (4, None)], key=str)


def test_large_group_of_near_copies_is_cut_into_blocks(spark, monkeypatch):
    from vigia.llm import near_duplicates as module

    monkeypatch.setattr(module, "BLOCK_GRAMS", 2000)
    base = [f"w{i}" for i in range(100)]
    docs = spark.createDataFrame([(k, " ".join([*base[: k % 90], f"new{k}", *base[k % 90 + 1 :]])) for k in range(150)], "doc_id int, text string")
    sets = [{tuple(w[a : a + 5]) for a in range(96)} for w in (r.text.split() for r in docs.orderBy("doc_id").collect())]
    expected = [sum(len(a & b) / len(a | b) >= 0.8 for b in sets) - 1 for a in sets]
    got = near_duplicates(docs).orderBy("doc_id").collect()
    assert {r.class_id for r in got} == {0}
    assert all(r.n_links <= n for r, n in zip(got, expected, strict=True)) and sum(r.n_links for r in got) >= 0.999 * sum(expected)


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(60)] + [(100, i) for i in range(101, 140)] + [(200, 200), (7, 3)]
    got = dict(components(spark.createDataFrame(edges, "u int, v int")).collect())
    assert got == {i: 0 for i in range(61)} | {i: 100 for i in range(100, 140)}


def test_empty_table(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    for f in (near_duplicates, repeated_passages, without_copies):
        assert f(none).count() == 0
    assert find_passages(none, none.withColumnRenamed("doc_id", "item_id")).select(F.count("*")).first()[0] == 0
