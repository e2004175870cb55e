"""Contamination against a plain search for word windows."""

from __future__ import annotations

import gc
import hashlib
import random
import re
import weakref

from pyspark.sql import functions as F

from trackrecord.llm import decontaminate

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute(text, items):
    doc, hit, found = words(text), set(), set()
    for name, item in items:
        item = words(item)
        size = min(13, len(item))
        windows = {tuple(item[k : k + size]) for k in range(len(item) - size + 1)} if size else set()
        for k in range(len(doc) - size + 1):
            if tuple(doc[k : k + size]) in windows:
                hit.update(range(k, k + size))
                found.add(str(name))
    return len(doc), len(hit), len(found), hashlib.sha256(",".join(sorted(found)).encode()).hexdigest(), 20 * len(hit) >= len(doc) and bool(hit)


def make_rows():
    rng = random.Random(4)
    some = lambda n: " ".join(rng.choice(["Ab", "cd", "é", "the", "42", "Über"]) for _ in range(n))
    items = [(k, some(rng.choice([3, 9, 13, 20, 40]))) for k in range(12)] + [(90, None), (91, "..."), (92, items0 := some(30)), (93, items0)]
    texts = [None, "", "..", some(5), some(4000)] + [f"{some(20)}; {text or ''}\n{some(rng.randrange(600))}" for _, text in items] * 2
    return items, texts


def check(spark):
    items, texts = make_rows()
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(2)
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    got = decontaminate.contamination(docs, benchmark).collect()
    assert len(got) == len(texts)
    for row in got:
        assert tuple(row[1:6]) == brute(texts[row.doc_id], items)
        assert sum(s.end - s.start for s in row.spans) == row.n_hit


def test_equals_brute_force(spark):
    check(spark)


def test_large_benchmark_in_several_sets(spark, monkeypatch):
    monkeypatch.setattr(decontaminate, "BENCHMARK_BYTES", 1000)
    check(spark)


def test_one_set_at_a_time(spark, monkeypatch):
    build, made = decontaminate.window_set, []

    def watched(items):
        gc.collect()
        assert not any(windows() for windows in made)
        windows = build(items)
        made.append(weakref.ref(windows))
        return windows

    monkeypatch.setattr(decontaminate, "BENCHMARK_BYTES", 1000)
    monkeypatch.setattr(decontaminate, "window_set", watched)
    docs = spark.createDataFrame([(1, "ab cd")], "doc_id long, text string")
    assert decontaminate.contamination(docs, spark.createDataFrame(make_rows()[0][:4], "item_id long, text string").withColumn("text", F.repeat("text", 20))).count() == 1
    assert len(made) > 1


def test_removal_keeps_clean_rows_and_their_columns(spark):
    passage = " ".join(f"w{k}" for k in range(13))
    docs = spark.createDataFrame([(1, passage, "x"), (2, "clean", "y"), (3, None, "z")], "doc_id long, text string, _found0 string")
    benchmark = spark.createDataFrame([(1, passage)], "item_id long, text string")
    left = decontaminate.remove_contaminated(docs, benchmark)
    assert left.columns == docs.columns
    assert sorted(r.doc_id for r in left.collect()) == [2, 3]
    assert decontaminate.remove_contaminated(docs, benchmark.limit(0)).count() == 3
