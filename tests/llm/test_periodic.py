"""Runs against a search that tries every period, on random texts over few words."""

from __future__ import annotations

import hashlib
import random

import numpy as np

from trackrecord.llm.periodic import WaveletTree, periodic, run_digests


def runs_of(words: list) -> list[tuple[int, int, int]]:
    """Every maximal stretch of each period, the smallest period of equal stretches."""
    found: dict[tuple[int, int], int] = {}
    for p in range(1, len(words) // 3 + 1):
        start = 0
        for k in range(len(words) - p + 1):
            if k == len(words) - p or words[k] != words[k + p]:
                if k + p - start >= max(24, 3 * p):
                    found.setdefault((start, k + p), p)
                start = k + 1
    return sorted(((a, b, p) for (a, b), p in found.items()), key=lambda r: (r[0], r[2]))


def texts(seed: int) -> list[list[bytes]]:
    """Random words with planted periods, also periods that are themselves periodic in part."""
    rnd = random.Random(seed)
    out = []
    for _ in range(60):
        words: list[bytes] = []
        while len(words) < rnd.choice((0, 5, 30, 200, 900)):
            kind, few = rnd.random(), [b"%d" % k for k in range(rnd.choice((1, 2, 3, 50)))]
            if kind < 0.4:
                words += rnd.choices(few, k=rnd.randrange(1, 60))
            else:
                inner = rnd.choices(few, k=rnd.randrange(1, 9)) * rnd.randrange(1, 9)
                period = inner + (rnd.choices(few, k=rnd.randrange(1, 20)) if kind < 0.8 else [])
                words += (period * 7)[: rnd.randrange(2 * len(period), 7 * len(period))]
        out.append(words)
    return out


def test_runs_equal_a_search_of_every_period():
    total = 0
    for seed in range(25):
        documents = texts(seed)
        for words, found in zip(documents, periodic(documents), strict=True):
            want = runs_of(words)
            assert [tuple(r) for r in found.tolist()] == want, (seed, words)
            total += len(want)
    assert total > 1000


def test_wavelet_tree_finds_the_next_value():
    rng = np.random.default_rng(3)
    values = rng.permutation(1000)
    tree = WaveletTree(values, 10)
    first, last, least = rng.integers(0, 1000, 500), rng.integers(0, 1001, 500), rng.integers(0, 1001, 500)
    first, last = np.minimum(first, last), np.maximum(first, last)
    want = [min((v for v in values[a:b].tolist() if v >= x), default=-1) for a, b, x in zip(first, last, least, strict=True)]
    assert tree.successor(first, last, least, -1).tolist() == want


def test_rows_of_the_table(spark):
    long = "a b c " * 300_000
    rows = [(1, "x " * 30), (2, None), (3, ""), (None, "one\ttwo\x0bone two" + " one two" * 20), (4, long), (4, long), (5, "no run here")]
    docs = spark.createDataFrame([(k, t, "clash", 0) for k, t in rows], "doc_id long, text string, runs string, n_words int")
    got = run_digests(docs).collect()
    assert [r.doc_id for r in got] == [k for k, _ in rows]
    for r, (_, text) in zip(got, rows, strict=True):
        words = (text or "").split()
        runs = [] if len(words) < 24 else [(0, len(words), {"x": 1, "one": 2, "a": 3}[words[0]])]
        assert (r.n_words, r.n_runs) == (len(words), len(runs))
        assert r.runs_sha256 == hashlib.sha256("".join(f"{a},{n},{p}\n" for a, n, p in runs).encode()).hexdigest()
        left = words[: runs[0][2]] if runs else words
        assert r.collapsed_sha256 == hashlib.sha256(" ".join(left).encode()).hexdigest()
        assert (r.start, r.length, r.period, r.exponent_milli) == ((*runs[0], 1000 * runs[0][1] // runs[0][2]) if runs else (None,) * 4)
    assert run_digests(docs.limit(0)).count() == 0
