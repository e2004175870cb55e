"""Token ids, length counts and packing against the tokenizer itself."""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from trackrecord.llm import packing, token_counts
from trackrecord.llm.encode import encoder, tokenizer_file

TEXTS = [
    None, "", " \n\t ", "It's the DOG's. it'S... isn't,'s", "a.'s b!'re (c)—d «é.» É.É ÿ! x×y÷z", "<|endoftext|> x", "a<|EndOfText|>b. c", "x." * 3000, "Straße é. İI ΣΣ. ẞ a",
    "word " * 9000, "12.5 a1b2 $$$% \U0001f600. ؀​\x1c.a\x85b", "a'b 'tis o'clock'", "Kelvin ≯ a≯", "copy", "copy",
]


@pytest.fixture(scope="module")
def want():
    tokenizer = Tokenizer.from_file(tokenizer_file())
    return [tokenizer.encode(text or "", add_special_tokens=False).ids for text in TEXTS]


def test_ids_equal_the_tokenizer(want):
    got = [coded.ids[a:b].tolist() for coded in encoder(tokenizer_file()).encode(pa.array(TEXTS)) for a, b in zip(coded.offsets, coded.offsets[1:])]
    assert got == want


def test_counts_for_every_limit(spark, want):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    lengths = np.array([len(ids) for ids in want])
    rows = token_counts.context_limits(token_counts.length_histogram(docs)).collect()
    assert sorted(r.length for r in rows) == sorted(set(lengths.tolist()))
    for r in rows:
        assert r.documents == (lengths == r.length).sum() and r.longer == (lengths > r.length).sum()
        assert r.kept_tokens == np.minimum(lengths, r.length).sum() and r.total_tokens == lengths.sum()
        assert r.fitting_tokens == lengths[lengths <= r.length].sum() and r["quantile"] == pytest.approx((lengths <= r.length).mean())
    assert token_counts.context_limits(token_counts.length_histogram(docs.limit(0))).count() == 0


def test_packing_is_a_round_trip(spark, want):
    docs = spark.createDataFrame([(k, text, 7) for k, text in enumerate(TEXTS)], "doc_id long, text string, part int")
    packed = packing.pack(packing.token_pieces(docs))
    ids = {k: [*x, 1] for k, x in enumerate(want)}
    filled: dict[int, list] = {}
    for r in packed.collect():
        piece = ids[r.doc_id][r.start : r.start + r.length]
        assert r.start == 4096 * r.piece and zlib.crc32(np.array(piece, "<u4").tobytes()) == r.ids_crc32
        filled.setdefault(r.sequence_id, []).append((r.offset, r.length, piece))
    assert sum(len(p) for s in filled.values() for _, _, p in s) == sum(map(len, ids.values()))
    for parts in filled.values():
        parts.sort()
        assert [at for at, _, _ in parts] == np.cumsum([0, *(n for _, n, _ in parts)])[:-1].tolist()
    assert len(filled) == -(-sum(map(len, ids.values())) // 4096)
    for row in packing.sequences(docs, packed).collect():
        assert row.ids == [i for _, _, piece in filled[row.sequence_id] for i in piece]
    assert packing.pack(packing.token_pieces(docs.limit(0))).count() == 0


def test_the_pipeline_ends_with_token_ids(spark, want):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    rows = corpus_pipeline.pack_sequences(spark, docs, "").collect()
    found = {k: b"".join(r.ids for r in sorted(rows, key=lambda r: r.piece) if r.doc_id == k) for k in range(len(TEXTS))}
    assert found == {k: np.array([*ids, 1], "<u4").tobytes() for k, ids in enumerate(want)}


@pytest.mark.parametrize("by", ["norm", "dot"])
def test_every_capacity_holds(by):
    lengths = np.random.default_rng(1).integers(1, 900, 3000)
    bins, places = packing.best_fit(lengths, 1000, most_documents=3, most_cost=600_000.0, by=by)
    for b in range(bins.max() + 1):
        inside = np.flatnonzero(bins == b)
        inside = inside[np.argsort(places[inside])]
        assert 1 <= len(inside) <= 3 and lengths[inside].sum() <= 1000
        assert len(inside) == 1 or (lengths[inside] ** 2).sum() <= 600_000
        assert places[inside].tolist() == np.cumsum([0, *lengths[inside]])[:-1].tolist()
