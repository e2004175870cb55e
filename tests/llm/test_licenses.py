"""License places against a plain scan of the words."""

from __future__ import annotations

import random
import re
from pathlib import Path

from trackrecord.llm import licenses
from trackrecord.llm.licenses import NAMES, PHRASES, license_labels, text_spans

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
BASE = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}


def brute(text):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    found = [(k, label) for phrase, label in BASE.items() for k in range(len(words)) if words[k : k + len(phrase.split())] == phrase.split()]
    starts = [k for k, _ in found]
    return len(words), len(found), min(starts, default=None), max(starts, default=None), ",".join(sorted({label for _, label in found}))


def test_base_places_equal_brute_force(spark):
    rng = random.Random(3)
    pool = ["GNU", "general", "public", "license", "Apache", "cc", "by", "MIT", "é", "x1"]
    texts = [None, "", "--", "cc", "MIT License", "cc-by cc-by, cc by", "the Apache\nLicense; gnu general public license"]
    texts += [" ".join(rng.choices(pool, k=rng.randrange(200))) for _ in range(60)] + ["mit license " * 20_000]
    docs = spark.createDataFrame([(k, t, 1, 2) for k, t in enumerate(texts)], "doc_id long, text string, phrase int, n_words int")
    got = {r.doc_id: r for r in license_labels(docs.unionByName(docs.limit(5))).collect()}
    assert len(got) == len(texts)
    for k, text in enumerate(texts):
        r = got[k]
        assert (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) == brute(text)
        assert set(filter(None, r.base_labels.split(","))) <= set(r.labels.split(",")) and 0 <= r.score <= 1
    assert license_labels(docs.limit(0)).count() == 0


def test_longer_phrases_with_a_word_put_in_or_left_out(spark):
    texts = ["redistributions of the source code must retain", "permission is hereby granted free charge", "source code must not", "licensed under the apache license version"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert [r.labels for r in license_labels(docs).orderBy("doc_id").collect()] == ["bsd", "mit", "", "apache"]


def test_any_one_word_put_in_or_left_out(spark):
    cases = []
    for phrase, (label, literal_only) in PHRASES.items():
        words = phrase.split()
        if literal_only:
            continue
        cases += [(" ".join([*words[:k], "x", *words[k:]]), label, 1.0) for k in range(1, len(words))]
        if len(words) > 3:
            cases += [(" ".join(words[:k] + words[k + 1 :]), label, 1 - 1 / len(words)) for k in range(len(words)) if words[k] not in NAMES]
    docs = spark.createDataFrame([(k, f"see {text} here") for k, (text, *_) in enumerate(cases)], "doc_id long, text string")
    got = {r.doc_id: r for r in license_labels(docs).collect()}
    for k, (text, label, score) in enumerate(cases):
        assert label in got[k].labels.split(","), text
        assert got[k].score == 1 or abs(got[k].score - score) < 1e-9, text


def test_a_license_is_not_taken_for_another(spark):
    texts = ["GNU General Public License", "licensed under the license version 2", "the general public license", "a public license", "GNU Lesser Public License"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert [r.labels for r in license_labels(docs).orderBy("doc_id").collect()] == ["gpl", "", "", "", "lgpl"]


def test_whole_license_texts_with_changed_words(spark):
    rng = random.Random(6)
    texts = {f.stem: WORD.findall(f.read_text().lower()) for f in (Path(licenses.__file__).parent / "license_texts").glob("*.txt")}
    cases = []
    for label, words in texts.items():
        changed = list(words)
        for k in range(10, len(words) - licenses.GRAM, 25):
            changed[k] = "other"
        gap = len(words) // 2
        longer = [*words[:gap], *(f"n{k}" for k in range(12)), *words[gap:]]
        shuffled = rng.sample(words, len(words))
        cases += [(label, words, 1.0), (label, changed, 0.95), (label, longer, 1.0), (None, words[: len(words) // 2], 0), (None, shuffled, 0)]
    docs = spark.createDataFrame([(k, " ".join(["intro"] * k + words + ["end"]), "x") for k, (_, words, _) in enumerate(cases)], "doc_id long, text string, label string")
    got = {(r.doc_id, r.label): r for r in text_spans(docs).collect()}
    assert set(got) == {(k, label) for k, (label, *_) in enumerate(cases) if label}
    for (k, _), r in got.items():
        assert (r.first_word, r.last_word) == (k, k + len(cases[k][1]) - 1) and r.share >= cases[k][2] - 0.2 * (cases[k][2] < 1)
    labels = {r.doc_id: r.labels.split(",") for r in license_labels(docs).collect()}
    assert len(labels) == len(cases) and all(label in labels[k] for k, label in got)
    twice = spark.createDataFrame([(1, " ".join(texts["isc"] * 2)), (2, None), (3, "")], "doc_id long, text string")
    assert sorted((r.doc_id, r.label, r.first_word) for r in text_spans(twice).collect()) == [(1, "isc", 0), (1, "isc", len(texts["isc"]))]
