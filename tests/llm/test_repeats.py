"""Removed passages against a dictionary of all 100-byte strings."""

from __future__ import annotations

import hashlib
import random

import numpy as np

from trackrecord.llm import repeats


def brute(texts):
    seen, out = set(), {}
    for k, text in enumerate(texts):
        raw = (text or "").encode()
        gone = np.zeros(len(raw), bool)
        for i in range(len(raw) - 99):
            part = raw[i : i + 100]
            if part in seen:
                gone[i : i + 100] = True
            seen.add(part)
        runs = int((np.diff(np.concatenate([[0], gone.astype(int)])) == 1).sum())
        kept = bytes(b for b, g in zip(raw, gone, strict=True) if not g)
        out[k] = (len(raw), int(gone.sum()), runs, hashlib.sha256(kept).hexdigest())
    return out


def make_texts():
    rng = random.Random(6)
    some = lambda n: "".join(rng.choice("abcdé \0") for _ in range(n))
    passages = [some(n) for n in (80, 99, 100, 101, 130, 177, 500, 2500)]
    texts = [None, "", "z" * 99, "z" * 100, "z" * 700, "ab" * 300, "ab" * 300, passages[-1]]
    for _ in range(60):
        parts = [some(rng.randrange(150)) for _ in range(4)] + rng.choices(passages, k=3)
        rng.shuffle(parts)
        text = "".join(parts)
        if rng.random() < 0.3:
            at = rng.randrange(len(text))
            text = text[:at] + "#" + text[at:]
        texts += [text] * rng.choice([1, 1, 1, 3])
    return texts


def test_equals_brute_force(spark):
    texts = make_texts()
    docs = spark.createDataFrame([(k, t, b"x") for k, t in enumerate(texts)], "doc_id long, text string, kept binary").repartition(5)
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in repeats.without_repeats(docs).collect()}
    want = brute(texts)
    wrong = [k for k in want if got.get(k) != want[k]]
    assert not wrong, [(k, got.get(k), want[k]) for k in wrong[:5]]
    assert repeats.without_repeats(docs.limit(0)).count() == 0


def test_maximal_repeats_have_all_occurrences():
    rng = random.Random(1)
    shared = bytes(rng.randrange(256) for _ in range(150))
    texts = [b"a" + shared + b"b", b"c" + shared + b"d", shared[20:] + b"e"]
    rows = np.cumsum([0, *map(len, texts)])
    symbols, starts, common = repeats.suffix_array(np.frombuffer(b"".join(texts), np.uint8), rows)
    found = {(size, last - first + 1) for first, last, size in repeats.maximal_repeats(symbols, starts, common)}
    assert found == {(150, 2), (130, 3)}
