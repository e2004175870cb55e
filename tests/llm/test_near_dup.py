"""Near-duplicate classes and link counts against all pairs."""

from __future__ import annotations

import random
import re

import pytest

from trackrecord.llm import near_dup
from trackrecord.llm.shared import stage

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def shingles(text):
    words = WORD.findall((text or "").lower())
    size = min(5, len(words))
    return frozenset(tuple(words[k : k + size]) for k in range(len(words) - size + 1)) if size else frozenset()


def brute(texts):
    sets = [shingles(t) for t in texts]
    distinct = {s: min(k for k, x in enumerate(sets) if x == s) for s in sets}
    close = {s: [t for t in distinct if t != s and len(s & t) >= 0.8 * len(s | t)] for s in distinct}
    root = {s: k for s, k in distinct.items()}
    for _ in distinct:
        root = {s: min([k, *(root[t] for t in close[s])]) for s, k in root.items()}
    return {k: (root[s], sets.count(s), len(close[s])) for k, s in enumerate(sets)}


@pytest.mark.parametrize("block", [512, 7])
def test_equals_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(near_dup, "BLOCK", block)
    rng = random.Random(8)
    texts = [None, "", "...", "one two", "One, two!", "one two three", "x " * 30_000]
    for size, copies in ((120, 25), (60, 6), (300, 4), (40, 1), (9, 3)):
        base = [f"w{rng.randrange(10_000)}" for _ in range(size)]
        for _ in range(copies):
            changed = list(base)
            for _ in range(rng.randrange(1 + size // 40)):
                changed[rng.randrange(size)] = f"n{rng.randrange(10_000)}"
            texts.append(" ".join(changed))
    rng.shuffle(texts)
    docs = spark.createDataFrame([(k, t, 0) for k, t in enumerate(texts)], "doc_id long, text string, node int")
    got = {r.doc_id: (r.class_id, r.copies, r.links) for r in near_dup.near_duplicates(docs).collect()}
    assert got == brute(texts)
    kept = near_dup.first_of_class(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {k for k, (root, _, _) in got.items() if k == root}


@pytest.mark.parametrize("shuffled", [False, True])
def test_long_chains_take_few_rounds(spark, monkeypatch, shuffled):
    rounds = []
    monkeypatch.setattr(near_dup, "stage", lambda df, name: rounds.append(name) or stage(df, name))
    order = list(range(1001))
    if shuffled:
        random.Random(5).shuffle(order)
    star = [(5000, k) for k in range(4000, 4050)]
    links = spark.createDataFrame([*zip(order, order[1:]), *star, (7, 7), (9000, 8999), (8999, 9000)], "a long, b long")
    got = {r.node: r.root for r in near_dup.components(links).collect()}
    assert got == {**dict.fromkeys(range(1001), 0), **dict.fromkeys([*range(4000, 4050), 5000], 4000), 8999: 8999, 9000: 8999}
    assert rounds.count("labels") <= 10 and rounds.count("onward") <= 20


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert near_dup.near_duplicates(docs).count() == 0


def test_pruning_keeps_pairs_at_the_threshold():
    assert all(near_dup.least_matches(n) < 0.8 * n for n in (32, 64, 96, 128, 160))
    assert near_dup.least_matches(160) > 80
