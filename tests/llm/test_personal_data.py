"""Rules against plain searches of whole texts, and the network on spans it never saw."""

from __future__ import annotations

import hashlib
import random
import re

from trackrecord.llm import personal_data as private

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def brute(text):
    found = []
    for kind, pattern in PATTERNS.items():
        for m in re.finditer(pattern, text):
            digits = [int(c) for c in m[0] if c in "0123456789"]
            total = sum(d if k % 2 == 0 else sum(divmod(2 * d, 10)) for k, d in enumerate(reversed(digits)))
            good = {"email": True, "ip": kind == "ip" and all(int(p) <= 255 for p in m[0].split(".")), "card": 13 <= len(digits) <= 19 and total % 10 == 0, "phone": 9 <= len(digits) <= 15}
            if good[kind]:
                found.append(f"{kind}:{m.start()}:{m.end()}")
    return found


def with_check_digit(digits):
    return next(digits + str(d) for d in range(10) if private.luhn(digits + str(d)))


def made_up(rng):
    """Invented personal data for the test."""
    number = lambda n: "".join(rng.choice("0123456789") for _ in range(n))
    return rng.choice([
        f"ann{number(2)}@mail{number(1)}.example.com", f"{rng.randrange(300)}.{rng.randrange(260)}.{rng.randrange(256)}.{rng.randrange(256)}",
        with_check_digit(number(15)), f"+{number(1)} ({number(3)}) {number(3)}-{number(4)}",
    ])


def test_rules_equal_plain_searches():
    rng = random.Random(5)
    pieces = ["@", "a", "é", ".", "-", " ", "+", "(", ")", "1", "22", "4111 1111 1111 1111", "x@y.zz", "10.0.0.1", "+49 30 123456", "\n", "_%"]
    for _ in range(20_000):
        text = "".join(rng.choices(pieces, k=rng.randrange(14)))
        assert [f"{private.KINDS[k]}:{a}:{b}" for k, a, b in private.rule_spans(text)] == brute(text), text


def test_documents(spark):
    rng = random.Random(2)
    words = lambda n: " ".join(rng.choice(["the", "Straße", "é", "x.", "of,"]) for _ in range(n))
    texts = [None, "", "@", "1" * 5000, words(30_000)] + [f"{words(rng.randrange(40))} {made_up(rng)} {words(9)} {made_up(rng)} {words(3)}" for _ in range(300)]
    unseen = len(texts)
    texts += [f"{words(12)} (555) 0{k}3-45{k}7 {words(12)}" for k in range(10)]
    docs = spark.createDataFrame([(k, t, "") for k, t in enumerate(texts)], "doc_id long, text string, spans string")
    got = {r.doc_id: r for r in private.personal_data(docs).collect()}
    assert len(got) == len(texts)
    for k, text in enumerate(texts):
        base = brute(text or "")
        assert got[k].base_sha256 == hashlib.sha256(",".join(base).encode()).hexdigest()
        assert set(base) <= set(filter(None, got[k].spans.split(",")))
        assert [got[k][f"n_{kind}"] for kind in PATTERNS] == [sum(b.startswith(kind) for b in base) for kind in PATTERNS]
    assert sum("phone" in got[k].spans for k in range(unseen, len(texts))) >= 7
    assert private.personal_data(docs.limit(0)).count() == 0


def test_left_out_windows_change_nothing():
    rng = random.Random(9)
    tagger = private.Tagger()
    rows = private._labelled(private.pa.record_batch([private.pa.array([f"see {made_up(rng)} or not" + " of the" * 9 for _ in range(300)])], ["text"])).to_pylist()
    np = private.np
    tagger.fit(np.stack([private.symbols(r["window"]) for r in rows]), np.stack([np.frombuffer(r["tags"], np.uint8) for r in rows]), 80)
    for _ in range(50):
        text = "".join(" of" * rng.randrange(90) + " " + made_up(rng) for _ in range(4))
        assert private.all_spans(text, tagger) == private.all_spans(text, tagger, every=True)
