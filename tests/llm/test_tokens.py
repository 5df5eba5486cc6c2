"""Token counts and sampled segmentations: exact round trips, sums and chances."""

import math
import os
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from vigia.llm import sampled_pieces
from vigia.llm.jobs import tokenizer_file
from vigia.llm.token_counts import assign, load_encoding, section_tokens

pytestmark = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs vocabulary files")


def test_sections_add_up_to_the_whole(documents):
    ranks = tokenizer_file("byte_bpe_50k.tiktoken")
    encoding, _ = load_encoding(ranks)
    got = section_tokens(documents, ranks).groupBy("doc_id").agg(F.count("*").alias("sections"), F.sum("n_tokens").alias("n")).collect()
    texts = dict(documents.select("doc_id", "text").collect())
    assert {r.doc_id: r.n for r in got} == {i: len(encoding.encode_ordinary(t or "")) for i, t in texts.items()}
    for r in got:
        t = texts[r.doc_id] or ""
        assert r.sections == max(1, t.count("\n") + (not t.endswith("\n")))


def test_rules_for_tokens_that_cross_a_border():
    ends, sections = np.array([2, 7, 9]), np.array([3, 9])
    assert {rule: assign(ends, sections, rule)[0].tolist() for rule in ("first", "last", "most")} == {"first": [0, 0, 1], "last": [0, 1, 1], "most": [0, 1, 1]}
    assert assign(ends, sections)[1].tolist() == [False, True, False]
    assert assign(np.array([4]), np.array([2, 4]))[0].tolist() == [0]


def test_segmentations_differ_and_stand_for_the_text(spark, documents):
    model = tokenizer_file("piece_bpe_32k.model")
    found = sampled_pieces.sample_segmentations(documents, model, size=3)
    rows = sampled_pieces.decode(found, model).collect()
    texts = dict(documents.select("doc_id", "text").collect())
    by = Counter(r.doc_id for r in rows)
    assert by.keys() == texts.keys() and all(by[i] == 3 for i, t in texts.items() if t and len(t) > 20)
    assert all(r.text == (texts[r.doc_id] or "").replace("▁", " ") and 0 <= r.inclusion <= 1 for r in rows)
    assert len({(r.doc_id, tuple(r.pieces)) for r in rows}) == len(rows)
    again = sampled_pieces.sample_segmentations(documents.repartition(5), model, size=3).collect()
    assert {(r.doc_id, r["sample"], tuple(r.pieces)) for r in again} == {(r.doc_id, r["sample"], tuple(r.pieces)) for r in rows}


def test_draws_follow_the_chances_without_replacement():
    known = sampled_pieces.KnownWords(sampled_pieces.load_pieces(tokenizer_file("piece_bpe_32k.model")))
    n = 6000
    found = sampled_pieces._sample(pa.array([" été  x"] * n), np.random.default_rng(0).integers(0, 2**63, n, np.uint64), known, 2)
    chance = {tuple(p): math.exp(log) for x in found for p, log, _ in x}
    pairs = Counter((tuple(a[0]), tuple(b[0])) for a, b in found)
    for (a, b), count in pairs.most_common(4):
        assert count / n == pytest.approx(chance[a] * chance[b] / (1 - chance[a]), abs=0.03)
