"""The mix against its targets, computed by water-filling in plain Python, and the texts it is made of."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from trackrecord.llm.mixing import BLOCK, mixed_texts, mixture, permuted

SCHEMA = "doc_id long, text string, source string, size string, key int"


def targets(sizes: dict[str | None, int]) -> dict[str | None, float]:
    """Share 150% of all words by weight; whatever passes twice a source's size is shared again."""
    order = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: (5, 2, 1)[k % 3] for k, s in enumerate(order)}
    full: set[str | None] = set()
    while True:
        rest = 1.5 * sum(sizes.values()) - sum(2 * sizes[s] for s in full)
        left = sum(weight[s] for s in sizes if s not in full)
        out = {s: 2.0 * sizes[s] if s in full else rest * weight[s] / left for s in sizes}
        above = {s for s in sizes if s not in full and out[s] > 2 * sizes[s]}
        if not above:
            return out
        full |= above


def rows() -> list[tuple]:
    out = [(k, " ".join(f"w{k}_{i}" for i in range(k * 7 % 90)), f"s{k % 7}" if k % 3 else "s0", "clash", k) for k in range(600)]
    out += [(1000, "\t one\x0btwo\r\n", None, None, None), (1001, None, "s1", None, None), (1002, " \n", "zero", None, None), (None, "no id", "s2", None, None)]
    out += [(1003, "long " * 20_000, "s3", None, None), (1004, "only one here", "single", None, None), (1005, "twice told", "s2", None, None), (1005, "twice told", "s2", None, None)]
    return out


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(rows(), SCHEMA)


def test_each_source_meets_its_target(docs):
    got = mixture(docs).collect()
    assert sorted((r.doc_id or -1, r.size) for r in got) == sorted((r[0] or -1, len(words(r[1]))) for r in rows())
    sizes, taken = Counter(), Counter()
    for r in got:
        sizes[r.source] += r.size
        taken[r.source] += r.taken
        assert 0 <= r.taken <= 2 * r.size
    want = targets(dict(sizes))
    assert {r.source: r.source_size for r in got} == dict(sizes)
    assert {r.source: r.target for r in got} == pytest.approx(want)
    assert all(abs(taken[s] - want[s]) <= 0.5 for s in sizes)
    again = mixture(docs.repartition(5)).collect()
    assert sorted(map(str, again)) == sorted(map(str, got))


def test_texts_are_the_words_that_are_counted(docs):
    taken = defaultdict(int)
    for r in mixture(docs).collect():
        taken[r.source] += r.taken
    mixed, seen = mixed_texts(docs).collect(), defaultdict(Counter)
    for r in mixed:
        assert 0 < len(r.text.split(" ")) <= BLOCK
        seen[r.source].update(r.text.split(" "))
    assert {s: c.total() for s, c in seen.items()} == {s: n for s, n in taken.items() if n}
    there = defaultdict(Counter)
    for _, text, source, *_ in rows():
        there[source].update(words(text))
    assert all(n <= 2 * there[s][w] for s, c in seen.items() for w, n in c.items())


def test_permutation_has_an_inverse(spark):
    n = F.lit(1237)
    got = spark.range(1237).select(permuted(F.col("id"), n, F.lit(5)).alias("to")).select("to", permuted(F.col("to"), n, F.lit(5), inverse=True).alias("back"))
    places = [tuple(r) for r in got.collect()]
    assert sorted(to for to, _ in places) == list(range(1237))
    assert sorted(back for _, back in places) == list(range(1237))
    assert sum(abs(to - back) < 10 for to, back in places) < 60


def test_empty_tables(spark, docs):
    assert mixture(docs.limit(0)).count() == 0
    assert [r.taken for r in mixture(docs.where("doc_id = 1001")).collect()] == [0]
