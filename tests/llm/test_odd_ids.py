"""No text is lost when ids repeat or are missing, and odd labels reject nothing."""

from __future__ import annotations

from collections import Counter

from trackrecord.llm import exact_dedup, near_dup, personal_data, repeats, toxicity, warc

SCHEMA = "doc_id long, text string, _other int"


def passage(name: str, n: int = 60) -> str:
    return " ".join(f"{name}{k}" for k in range(n))


ROWS = [(1, passage("a")), (1, passage("b")), (2, passage("a") + " end"), (3, passage("c")), (3, passage("c")), (None, passage("d")), (None, passage("e")), (None, passage("b"))]


def table(spark):
    return spark.createDataFrame([(k, t, 0) for k, t in ROWS], SCHEMA)


def test_near_copies(spark):
    docs = table(spark)
    kept = [(r.doc_id, r.text) for r in near_dup.first_of_class(docs).collect()]
    assert Counter(kept) == Counter([ROWS[0], ROWS[3], ROWS[5], ROWS[6], ROWS[7]])
    classes = near_dup.near_duplicates(docs).collect()
    assert Counter((r.doc_id, r.class_id) for r in classes) == Counter([(1, 1), (1, None), (2, 1), (3, 3), (3, 3), (None, None), (None, None), (None, None)])


def test_exact_copies(spark):
    groups = Counter((r.doc_id, r.keep_id, r.kept) for r in exact_dedup.exact_groups(table(spark)).collect())
    assert groups == Counter([(1, 1, True), (1, 1, True), (2, 2, True), (3, 3, True), (3, 3, True), (None, None, True), (None, None, True), (None, 1, False)])


def test_repeated_passages(spark):
    found = Counter((r.doc_id, bytes(r.kept).decode()) for r in repeats.without_repeats(table(spark)).collect())
    whole = {t for _, t in found}
    assert {passage(name) for name in "abcde"} <= whole
    assert found[3, passage("c")] == 1 and found[3, ""] == 1 and found[None, passage("b")] == 1 and found[1, ""] == 1


def test_archives(spark):
    pages = spark.createDataFrame([(k, "http://made.up/", t) for k, t in ROWS], "page_id long, url string, html string")
    got = warc.round_trip(spark, pages).collect()
    assert Counter((r.page_id, r.payload_bytes) for r in got) == Counter((k, len(t)) for k, t in ROWS)
    assert {r.record_type for r in got} == {"response"}


def test_one_class_of_labels_rejects_nothing(spark):
    docs = table(spark)
    for toxic in (0, 1):
        labels = spark.createDataFrame([(k, toxic) for k in range(9)], "doc_id long, toxic int")
        assert toxicity.without_toxic(docs, labels).count() == len(ROWS)


def test_long_zeros_in_an_address():
    assert [s[0] for s in personal_data.rule_spans("at 1.2.3." + "0" * 6000 + " now")] == [1]
