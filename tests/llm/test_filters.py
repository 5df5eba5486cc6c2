"""Statistics, URL rules, conversations and toxicity against plain Python over whole texts."""

import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from vigia.llm import toxicity
from vigia.llm.conversations import maximal_conversations
from vigia.llm.jobs import SITES
from vigia.llm.quality_outliers import VECTOR, judge_quality, robust_estimates
from vigia.llm.resampling import resample
from vigia.llm.url_rules import PATTERNS, judge_urls, site_rule


def plain_statistics(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    runs = Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))
    repeated = {j for i in range(len(words) - 4) if runs[tuple(words[i : i + 5])] > 1 for j in range(i, i + 5)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated)


def test_statistics_and_verdicts(documents):
    texts = dict(documents.select("doc_id", "text").collect())
    got = {r.doc_id: r for r in judge_quality(documents).collect()}
    assert got.keys() == texts.keys()
    for i, text in texts.items():
        r, expected = got[i], plain_statistics(text)
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == expected
        assert r.base_failed == (expected[0] < 10 or 100 * expected[4] > 20 * expected[0])
        assert not (r.base_failed and r.kept)


def test_lines_keep_their_outer_white_space(spark):
    # Made up for the test.
    texts = ["same line\r\nother\r\nsame line\r\n", "  same\nother\nsame", "same\nother\nsame  ", " same\nother\n same"]
    got = judge_quality(spark.createDataFrame([(i, x, "en", "web") for i, x in enumerate(texts)], "doc_id int, text string, lang string, source string"))
    assert {r.doc_id: r.n_dup_lines for r in got.collect()} == {0: 1, 1: 0, 2: 0, 3: 1}


def test_outliers_are_rejected_and_their_group_is_kept(spark):
    random = np.random.default_rng(0)
    text = lambda end: " ".join("x" * random.integers(2, 9) + str(i) + end for i in range(100))
    rows = [(i, text("#%" if i % 4 == 0 else ""), "en", "web") for i in range(400)] + [(1000, text(""), None, None)]
    got = dict(judge_quality(spark.createDataFrame(rows, "doc_id int, text string, lang string, source string")).select("doc_id", "kept").collect())
    assert got == {i: i % 4 != 0 for i in range(400)} | {1000: True}


def test_estimates_equal_a_plain_search(spark):
    random = np.random.default_rng(5)
    table = random.normal(0, 1, (400, 4)) @ np.diag([0.1, 0.3, 0.2, 0.4]) @ (np.eye(4) + 0.3 * np.tri(4))
    table[:80] += [1, 3, 0, 2]  # made up for the test: a fifth is junk
    found = robust_estimates(spark.createDataFrame([("a", *map(float, x)) for x in table], ["_group", *VECTOR])).first()
    centre, scatter = np.median(table, axis=0), np.eye(4)
    for _ in range(30):
        off = table - centre
        core = table[np.argsort((off @ np.linalg.inv(scatter) * off).sum(axis=1))[:300]]
        centre, scatter = core.mean(axis=0), 1.485 * np.cov(core.T, bias=True)
    to_units = np.array([[found[f"w_{i}_{j}"] if j <= i else 0 for j in range(4)] for i in range(4)])
    distances = lambda centre, inverse: np.sqrt(((table - centre) @ inverse * (table - centre)).sum(axis=1))
    got = distances(np.array([found[f"m_{i}"] for i in range(4)]), to_units.T @ to_units)
    assert np.allclose(got, distances(centre, np.linalg.inv(scatter)), rtol=0.05)
    assert 1.5 < np.median(got[80:]) < 2.2 and got[:80].min() > 5


def plain_verdict(url):
    found = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    host, path = (found[1], found[2]) if found else ("", "")
    host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
    fits = [(len(s), s, v) for v, s in SITES if f".{host}".endswith("." + s.partition("/")[0]) and path.startswith("/" + s.partition("/")[2])]
    return host, path, *(max(fits)[1:] if fits else (None, None))


def test_site_rules(spark, data_dir):
    pages = spark.read.parquet(f"{data_dir}/sf0.001/pages.parquet").select("page_id", "url")
    odd = [None, "", "://", "no scheme", "http://a.com", "http://A.COM/", "http://xcom/", "http://example.com/en/1", "http://EXAMPLE.com/EN/1", "http://m.www.example.com/en/?q", "x://y://b.net/es/", "http://b.net?/es/", "http://b.net/fr/#z", "http://ads-track.example.org/", "http://é.net/es/\n", "http://a.com/x://q.net/fr/"]  # made up for the test
    pages = pages.unionByName(spark.createDataFrame([(10**6 + i, u) for i, u in enumerate(odd)], pages.schema)).withColumn("rule", F.lit(0))
    judged = judge_urls(pages, [*(site_rule(*s) for s in SITES), *PATTERNS]).collect()
    assert len(judged) == pages.count()
    for r in judged:
        host, path, rule, verdict = plain_verdict(r.url)
        assert (r.host, r.path, r.rule) == (host, path, rule)
        assert verdict in (None, r.verdict)
        if verdict is None:
            assert r.verdict == ("block" if "ads-track." in host else "allow")


def test_conversations_that_go_on_are_left_out(spark):
    # Made up for the test: (conversation, turn, role, text).
    said = [("user", "hi"), ("assistant", "hello"), ("user", None), (None, "bye")]
    rows = [(c, t, *said[t]) for c, n in ((1, 4), (2, 2), (3, 4), (4, 3)) for t in range(n)] + [(5, 0, "user", "hi"), (5, 1, "assistant", "no"), (5, 1, "assistant", "no"), (None, 0, "user", "hi"), (6, None, "user", "x")]
    got = {r.conv_id: (r.n_turns, r.n_snapshots, r.rendered) for r in maximal_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()}
    assert got == {1: (4, 2, "<|user|>\nhi\n<|assistant|>\nhello\n<|user|>\n\n<|>\nbye\n".replace("<|>", "<||>")), 5: (2, 1, "<|user|>\nhi\n<|assistant|>\nno\n"), 6: (1, 1, "<|user|>\nx\n")}


def test_conversations_of_the_sample_tables(spark, data_dir):
    turns = spark.read.parquet(f"{data_dir}/sf0.01/conversations.parquet")
    whole = {}
    for r in turns.distinct().collect():
        whole.setdefault(r.conv_id, []).append((r.turn, r.role, r.text))
    whole = {c: tuple(x[1:] for x in sorted(v, key=lambda x: (x[0], x[1] or "", x[2] or ""))) for c, v in whole.items()}
    begun = {v[:n] for v in whole.values() for n in range(1, len(v))}
    expected = {min(c for c, w in whole.items() if w == v) for v in set(whole.values()) - begun}
    assert {r.conv_id for r in maximal_conversations(turns).collect()} == expected


def test_gradients():
    random = np.random.default_rng(0)
    network = toxicity.Network()
    inputs = random.standard_normal((50, toxicity.INPUTS)).astype(np.float32)
    inputs[-1] = 0
    windows, labels = random.integers(0, 50, (5, toxicity.WINDOW)), np.array([0, 1, 1, 0, 1])
    _, gradients = network.gradients(inputs, windows, labels)
    for k, value in network.p.items():
        at = tuple(random.integers(0, n) for n in value.shape)
        old, losses = value[at], []
        for step in (0.01, -0.01):
            value[at] = old + step
            losses.append(network.gradients(inputs, windows, labels)[0])
        value[at] = old
        assert (losses[0] - losses[1]) / 0.02 == pytest.approx(gradients[k][at], abs=2e-3)


def labelled(spark, n=1200):
    """Texts made up for the test; the marked ones hold a word of a made-up stem with ever new ends."""
    random = np.random.default_rng(1)
    rows = []
    for i in range(n):
        words = [f"w{k}" for k in random.integers(0, 300, random.integers(5, 200))]
        for _ in range(3 * (i % 3 == 0)):
            words.insert(random.integers(0, len(words)), f"zorgl{random.integers(0, 10**6)}")
        rows.append((i, " ".join(words), int(i % 3 == 0)))
    return spark.createDataFrame(rows, "doc_id long, text string, toxic int")


def test_held_out_toxicity(spark):
    rows = labelled(spark)
    scored = toxicity.score_toxicity(rows.select("doc_id", "text"), rows.where("doc_id % 5 <> 1").select("doc_id", "toxic")).join(rows, "doc_id").where("doc_id % 5 = 1").collect()
    right = [(r.score >= 0.7) == bool(r.toxic) for r in scored]
    assert len(right) == 240 and np.mean(right) > 0.95


def test_toxicity_without_labels_or_texts(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (None, "a b")], "doc_id long, text string")
    none = spark.createDataFrame([], "doc_id long, toxic int")
    assert all(0 <= r.score <= 1 for r in toxicity.score_toxicity(docs, none).collect())
    assert toxicity.score_toxicity(docs.limit(0), none).count() == 0


def test_sample_reads_like_the_target(spark):
    random = np.random.default_rng(1)  # a third of the texts has other words
    rows = spark.createDataFrame([(i, " ".join(f"{'x' if i % 3 == 0 else 'w'}{k}" for k in random.integers(0, 300, random.integers(50, 200))), int(i % 3 == 0)) for i in range(1200)], "doc_id long, text string, toxic int")
    target = rows.where("toxic = 0 and doc_id % 2 = 0")
    chosen = {r.doc_id for r in resample(rows, target, size=700).collect()}
    assert len(chosen) == 700 and sum(i % 3 == 0 for i in chosen) < 0.05 * 700
    assert chosen == {r.doc_id for r in resample(rows.repartition(7), target, size=700).collect()}
    assert resample(rows.limit(0), target).count() == 0
