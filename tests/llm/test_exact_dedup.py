"""Exact groups against a dictionary, and the cuckoo index under overflow and deletion."""

from __future__ import annotations

import hashlib
import string

from trackrecord.llm.exact_dedup import CuckooIndex, exact_groups, last_of_each, text_digests, update_index

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def digest(k: int) -> str:
    return hashlib.sha256(str(k).encode()).hexdigest()


def test_index_survives_overflow_and_deletion():
    index = CuckooIndex(buckets=2)
    for k in range(3000):
        assert index.find(digest(k)) is None
        index.insert(digest(k), k, 1)
    assert len(index.filter) > 2
    assert all(index.find(digest(k))[1] == k for k in range(3000))
    assert all(index.delete(digest(k)) for k in range(0, 3000, 2))
    assert not index.delete(digest(0))
    assert [k for k in range(3000) if index.find(digest(k))] == list(range(1, 3000, 2))


def test_groups_equal_brute_force(spark):
    texts = ["Same Text", "same text", None, "", "ÄB", "äb", "x" * 200_000, "X" * 200_000, "one"] + ["copy"] * 50
    rows = [(k, text, "clash") for k, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, digest string")
    groups: dict[str, list[int]] = {}
    for k, text in enumerate(texts):
        groups.setdefault((text or "").translate(LOWER), []).append(k)
    want = {k: (max(ids), len(ids), k == max(ids), hashlib.sha256(text.encode()).hexdigest()) for text, ids in groups.items() for k in ids}
    got = {r.doc_id: (r.keep_id, r.group_size, r.kept, r.text_sha256) for r in exact_groups(docs).collect()}
    assert got == want
    assert exact_groups(docs.limit(0)).count() == 0


def test_deleted_text_is_no_longer_live(spark):
    docs = spark.createDataFrame([(1, "a"), (2, "b"), (3, "A")], "doc_id long, text string")
    index = update_index(text_digests(docs), 2)
    later = text_digests(spark.createDataFrame([(9, "b")], "doc_id long, text string"))
    gone = text_digests(docs.where("doc_id = 1")).select("digest")
    left = update_index(later, 2, index, gone).collect()
    assert [(r.keep_id, r.group_size) for r in left] == [(9, 2)]


def test_repeated_ids_lose_no_text_and_leave_no_copy(spark):
    rows = [(1, "a"), (1, "b"), (2, "A"), (3, "twice"), (3, "twice"), (None, "no id"), (None, "no id"), (None, "b")]
    left = last_of_each(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(((r.doc_id or 0), r.text) for r in left) == [(0, "no id"), (1, "b"), (2, "A"), (3, "twice")]
