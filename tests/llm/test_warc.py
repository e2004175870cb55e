"""Archives read back in ranges of any size give what was written."""

from __future__ import annotations

import gzip
import hashlib
from pathlib import Path

from trackrecord.llm import warc


def test_round_trip_in_small_ranges(spark, tmp_path):
    html = [None, "", "é" * 49, "é" * 50, "é" * 50, "a" * 99, "a" * 99, "<p>" * 500_000, "<p>" * 500_000] + [f"page {k % 5} " * 30 for k in range(40)]
    rows = [(k, f"http://x.example/{k} a\r\nb" if k % 3 else None, text, "clash") for k, text in enumerate(html)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, refers_to string").repartition(3)
    archives = warc.write_archives(pages, f"file://{tmp_path}/archive")
    first = {}
    for k, text in enumerate(html):
        first.setdefault(text or "", k)
    for size in (37, 5000, 1 << 24):
        got = {r.page_id: r for r in warc.read_archives(archives, size).collect()}
        assert len(got) == len(html)
        for k, text in enumerate(html):
            raw = (text or "").encode()
            again = len(raw) >= 100 and first[text] != k
            r = got[k]
            assert (r.payload_bytes, r.payload_digest) == (len(raw), hashlib.sha256(raw).hexdigest())
            assert (r.record_type, r.refers_to) == (("revisit", first[text]) if again else ("response", None))
            assert r.payload == (None if again else raw) or (not again and bytes(r.payload) == raw)
    whole = b"".join(gzip.decompress(p.read_bytes()) for p in Path(tmp_path, "archive").glob("*.gz"))
    assert whole.count(b"WARC-Record-ID") == len(html)
    assert warc.round_trip(spark, pages.limit(0)).count() == 0


def test_false_magic_is_passed_over(tmp_path):
    path = tmp_path / "a.warc.gz"
    noise = b"\x1f\x8b\x08" * 5 + gzip.compress(b"not a record") + b"\x1f\x8b"
    path.write_bytes(noise + warc.record(1, None, "x", None, "d") + noise + warc.record(2, None, "y", None, "d") + b"\x1f")
    archive = warc.Archive(str(path))
    for size in (1, 7, 100, 10_000):
        found = [warc.parse(raw, True)[0] for start in range(0, archive.size, size) for raw in archive.records(start, start + size)]
        assert found == [1, 2]
