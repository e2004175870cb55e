"""Phrases and scores against counts of every phrase in plain Python."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

from trackrecord.llm.collocations import PhraseCounts, collocations, composed, paths, phrase_scores, united


def best_phrases(rows: list[tuple[str | None, str | None]]) -> list[tuple]:
    counts: dict[str, Counter] = defaultdict(Counter)
    for lang, text in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            counts[lang or "und"].update(tuple(words[i : i + k]) for k in range(1, 6) for i in range(len(words) - k + 1))
    out = []
    for lang, f in counts.items():
        n = sum(c for p, c in f.items() if len(p) == 1)
        often = {p: c for p, c in f.items() if c >= 100 and len(p) > 1}
        inside = {p[i : i + k] for p in often for k in range(2, len(p)) for i in range(len(p) - k + 1) if f[p[i : i + k]] == f[p]}
        scored = []
        for p, a in often.items():
            if p not in inside:
                score, k = min((1000 * a * n // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out += [(lang, rank, p.decode(), -a, l, r, n, -score) for rank, (score, a, p, l, r) in enumerate(sorted(scored)[:2000], 1)]
    return sorted(out)


def texts() -> list[tuple[str | None, str | None]]:
    rnd = random.Random(4)
    words = ["The", "of", "Éa", "éa", "x-1", " ", "data", "rare"] + [f"w{k}" for k in range(40)]
    fixed = ["the end of data", "éa x-1 \t the x-1 w1", "THE END OF DATA, w2 w3", "data data data data data data"]
    rows = []
    for k in range(2500):
        parts = [rnd.choice(fixed) if rnd.random() < 0.4 else " ".join(rnd.choices(words, [30] * 8 + [1] * 40, k=rnd.randrange(9))) for _ in range(rnd.randrange(12))]
        rows.append((("en", "en", "de", None, "und")[k % 5], rnd.choice([". ", "\n", ",", " ", "\x0b"]).join(parts)))
    return [*rows, ("en", None), ("en", ""), ("fr", "once only"), ("en", "very long " * 50_000), *[("de", "same row twice")] * 120]


def test_phrases_equal_brute_force(spark):
    rows = texts()
    docs = spark.createDataFrame([(*row, "clash", 1) for row in rows], "lang string, text string, phrase string, count int").repartition(7)
    want = best_phrases(rows)
    assert len(want) > 50
    assert sorted(tuple(r) for r in collocations(docs).collect()) == want
    assert collocations(docs.limit(0)).count() == 0


def test_scores_are_exact_beyond_64_bits(spark):
    a, l, r, n = 9_007_199_254_741, 9_007_199_254_993, 123_456_789_012_347, 987_654_321_012_345_678
    phrases = spark.createDataFrame([("en", "p q", 2, a)], "lang string, phrase string, size int, count long")
    counts = spark.createDataFrame([("en", "p", l), ("en", "q", r)], "lang string, part string, count long")
    got = phrase_scores(phrases, counts, spark.createDataFrame([("en", n)], "lang string, n long")).first()
    assert got.score == 1000 * a * n // (l * r)


def test_automata_add_up_and_answer_parts():
    rnd = random.Random(1)
    shards = [Counter(tuple(rnd.choices([b"a", b"b", b"c", b"d"], k=rnd.randrange(1, 6))) for _ in range(400)) for _ in range(5)]
    built = []
    for shard in shards:
        automaton = PhraseCounts()
        for phrase, count in sorted(shard.items()):
            automaton.add(phrase, count)
        built.append(automaton.finish())
        assert list(paths(built[-1])) == sorted(shard.items())
    whole, total = united(built), sum(shards, Counter())
    assert list(paths(whole)) == sorted(total.items())
    query = PhraseCounts()
    asked = sorted({tuple(rnd.choices([b"a", b"b", b"x"], k=3)) for _ in range(40)})
    for phrase in asked:
        query.add(phrase, 1)
    assert dict(composed(query.finish(), whole)) == {p: total[p] for p in asked if p in total}
