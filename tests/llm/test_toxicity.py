"""Marginals against all paths, and held-out accuracy on made-up insults."""

from __future__ import annotations

import itertools
import random

import numpy as np
import pyarrow as pa

from trackrecord.llm import toxicity


def test_marginals_equal_a_sum_over_all_paths():
    rng = np.random.default_rng(3)
    offsets = np.array([0, 0, 1, 7, 7, 12])
    weight, first, stay = rng.uniform(0.1, 5, 12), 0.4, np.array([[2.0, 0.3], [0.5, 1.7]])
    got = toxicity.marginals(weight, offsets, first, stay)
    for a, b in itertools.pairwise(offsets):
        total = np.zeros(b - a)
        everything = 0.0
        for path in itertools.product((0, 1), repeat=b - a):
            p = np.prod([weight[a + k] if s else 1.0 for k, s in enumerate(path)]) * (first if path and path[0] else 1.0)
            p *= np.prod([stay[x, y] for x, y in itertools.pairwise(path)])
            everything += p
            total += p * np.array(path)
        np.testing.assert_allclose(got[a:b], total / everything, rtol=1e-9)


def test_held_out_documents(spark):
    rng = random.Random(1)
    insults, words = ["blarg", "snorkface", "vuzzle"], [f"{a}{b}" for a in "kmnprst" for b in ("at", "elo", "inu", "ora")]
    rows = []
    for k in range(900):
        text = [rng.choice(words) for _ in range(rng.randrange(5, 90))]
        if bad := rng.random() < 0.3:
            text[rng.randrange(len(text))] = rng.choice(insults)
        rows.append((k, " ".join(text), int(bad)))
    rows += [(900, None, 0), (901, "", None), (902, "ora " * 30_000, 0)]
    docs = spark.createDataFrame([(k, t, "x") for k, t, _ in rows], "doc_id long, text string, toxic string")
    labels = spark.createDataFrame([(k, y) for k, _, y in rows], "doc_id long, toxic int")
    got = toxicity.toxicity(docs, labels).collect()
    assert len(got) == len(rows)
    truth = {k: y or 0 for k, _, y in rows}
    wrong = [r.doc_id for r in got if r.held_out and r.predicted != truth[r.doc_id]]
    assert len(wrong) <= 3
    for r in got:
        for span in r.spans if r.predicted else ():
            assert rows[r.doc_id][1][span.start : span.end] in insults
    kept = toxicity.without_toxic(docs, labels)
    assert kept.columns == docs.columns and kept.count() == sum(not r.predicted for r in got)
    assert toxicity.toxicity(docs, labels.limit(0)).where("predicted = 1").count() == 0
    assert toxicity.toxicity(docs.limit(0), labels).count() == 0


def test_toxic_words_of_short_documents_are_learned():
    rng = random.Random(5)
    words = [f"{a}{b}" for a in "kmnprst" for b in ("at", "elo", "inu", "ora")]
    some = lambda least, most: [rng.choice(words) for _ in range(rng.randrange(least, most))]
    texts = [" ".join(some(60, 120)) for _ in range(150)]
    texts += [" ".join([*some(0, 20), "blarg", *some(0, 20)]) for _ in range(60)]  # a made-up insult
    model = toxicity.fit_model(pa.array([*texts, ""]), np.array([False] * 150 + [True] * 60 + [False]))
    found = model.tag(pa.array(["ora kat blarg melo", "ora kat melo", " ".join(some(90, 91))])).to_pylist()
    assert [row["score"] >= toxicity.REJECT_AT for row in found] == [True, False, False]
    assert [[(s["start"], s["end"]) for s in row["spans"]] for row in found] == [[(8, 13)], [], []]


def test_padding_does_not_change_the_chain():
    rng = np.random.default_rng(2)
    features, labels = rng.integers(0, 4, (30, 9, 2)), rng.random((30, 9)) < 0.3
    lengths = np.full(30, 9)
    want = toxicity.fit_chain(features, labels, lengths, np.ones(30), 3)
    got = toxicity.fit_chain(np.pad(features, ((0, 0), (0, 5), (0, 0)), constant_values=3), np.pad(labels, ((0, 0), (0, 5))), lengths, np.ones(30), 3)
    for a, b in zip(got, want, strict=True):
        np.testing.assert_allclose(a, b, rtol=1e-6)


def test_a_capped_class_does_not_raise_the_scores(spark, monkeypatch):
    monkeypatch.setattr(toxicity, "CLEAN_SAMPLE", 400)
    rng = random.Random(7)
    words = [f"{a}{b}" for a in "kmnprst" for b in ("at", "elo", "inu", "ora")]
    rows = []
    for k in range(3300):  # half of the documents with the made-up insult are toxic
        text = rng.choices(words, k=30)
        if k < 600:
            text[rng.randrange(30)] = "blarg"
        rows.append((k, " ".join(text), int(k < 300)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.train(docs.select("doc_id", "text"), docs.select("doc_id", "toxic"))
    scores = model.tag(pa.array([rows[k][1] for k in range(600)])).field("score").to_numpy()
    assert 0.3 < scores.mean() < toxicity.REJECT_AT
