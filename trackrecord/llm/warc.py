"""Web archives (WARC): one gzip member per record, written and read by parallel tasks."""

from __future__ import annotations

import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from itertools import chain

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackrecord.llm.shared import join_groups, shared_folder, stage

#: Equal payloads of at least this many bytes are stored once.
LEAST_REVISIT = 100
#: Bytes of an archive that one task reads, and of each read.
RANGE_BYTES = 16 << 20
READ_BYTES = 1 << 20

MAGIC = b"\x1f\x8b\x08"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORDS = "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long, payload binary"


def first_copies(pages: DataFrame) -> DataFrame:
    """``page_id, digest, refers_to`` of each page whose payload an earlier page id has too."""
    facts = pages.select("page_id", F.sha2(F.coalesce("html", F.lit("")).cast("binary"), 256).alias("digest"), F.octet_length("html").alias("size"))
    facts = stage(facts.where((F.col("size") >= LEAST_REVISIT) & F.col("page_id").isNotNull()).select("page_id", "digest"), "payload-digests")
    groups = stage(facts.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.count("*").alias("copies")).where("copies > 1"), "payload-groups")
    return join_groups(facts, groups, "digest", "copies", facts.count()).where("page_id > refers_to").select("page_id", "digest", "refers_to").distinct()


def record(page_id: int, url: str | None, html: str | None, refers_to: int | None, date: str) -> bytes:
    """One record as a gzip member: a response, or a revisit that has the HTTP header alone."""
    payload = (html or "").encode()
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: <urn:page:{page_id}>", f"WARC-Date: {date}"]
    if url is not None:
        head.append("WARC-Target-URI: " + re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url))
    if refers_to is None:
        block += payload
    else:
        head += [f"WARC-Refers-To: <urn:page:{refers_to}>", f"WARC-Profile: {PROFILE}"]
    head += [f"WARC-Payload-Digest: sha256:{hashlib.sha256(payload).hexdigest()}", "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    packer = zlib.compressobj(wbits=31)
    return packer.compress("\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n") + packer.flush()


def write_archives(pages: DataFrame, folder: str, date: str = "2024-01-01T00:00:00Z") -> DataFrame:
    """Write ``pages`` (``page_id, url, html``) to archives in ``folder``; returns ``path, bytes, records``.

    Each task writes one file under a name of its own. The returned table names only files
    of tasks that ended, so what a lost executor leaves behind is never read. A null page is
    an empty payload. Every row becomes a record: repeated rows, other pages under the same id, and pages without
    an id, which no other record refers to.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count, first = 0, next((b for b in batches if b.num_rows), None)
        if first is None:
            return
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        name = f"pages-{uuid.uuid4().hex}.warc.gz"
        with store.open_output_stream(f"{root}/{name}", compression=None) as out:
            for batch in chain([first], batches):
                for row in zip(*(batch.column(c) for c in ("page_id", "url", "html", "refers_to")), strict=True):
                    out.write(record(*(value.as_py() for value in row), date))
                count += batch.num_rows
            size = out.tell()
        yield pa.record_batch([pa.array([f"{folder}/{name}"]), pa.array([size]), pa.array([count])], ["path", "bytes", "records"])

    digest = F.sha2(F.coalesce("html", F.lit("")).cast("binary"), 256)
    rows = pages.select("page_id", "url", "html", digest.alias("digest")).join(first_copies(pages), ["page_id", "digest"], "left")
    return stage(rows.mapInArrow(write, "path string, bytes long, records long"), "archive-list")


class Archive:
    """Sequential reads from any place of a file."""

    def __init__(self, path: str):
        store, name = fs.FileSystem.from_uri(path)
        self.file = store.open_input_file(name)
        self.size = self.file.size()

    def records(self, start: int, end: int) -> Iterator[bytes]:
        """The records whose gzip member starts in ``[start, end)``, decoded whole.

        The range is searched for the gzip magic. A candidate counts if what it decodes to begins
        like a record; other places that happen to have the same bytes are passed over.
        """
        at, seen = start, b""
        while at < min(end, self.size):
            if len(seen) < 3 and at + len(seen) < self.size:
                seen += self.file.read_at(READ_BYTES, at + len(seen))
            k = seen.find(MAGIC)
            if k < 0:
                at += max(1, len(seen) - 2)
                seen = seen[len(seen) - 2 :] if len(seen) > 2 else b""
                continue
            at, seen = at + k, seen[k:]
            if at >= end:
                return
            member = self._decode(at, seen)
            if member is None:
                at, seen = at + 1, seen[1:]
                continue
            body, used = member
            yield body
            at, seen = at + used, seen[used:]

    def _decode(self, at: int, seen: bytes) -> tuple[bytes, int] | None:
        unpacker, out, fed = zlib.decompressobj(wbits=31), [], 0
        try:
            while not unpacker.eof:
                part = seen[fed:] if fed < len(seen) else self.file.read_at(READ_BYTES, at + fed)
                if not part:
                    return None
                fed += len(part)
                out.append(unpacker.decompress(part))
                if len(out) == 1 and len(out[0]) >= 5 and not out[0].startswith(b"WARC/"):
                    return None
        except zlib.error:
            return None
        body = b"".join(out)
        return (body, fed - len(unpacker.unused_data)) if body.startswith(b"WARC/") else None


def parse(raw: bytes, with_payload: bool) -> tuple:
    """The columns of ``RECORDS`` from a decoded record."""
    head, _, rest = raw.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    size = int(re.search(rb"(?i)\r\ncontent-length: (\d+)", http)[1])
    refers = fields.get("WARC-Refers-To")
    number = lambda name: None if name == "<urn:page:None>" else int(name.strip("<>").rpartition(":")[2])
    digest = fields["WARC-Payload-Digest"].partition(":")[2]
    if refers is None and (len(payload) != size or hashlib.sha256(payload).hexdigest() != digest):
        raise ValueError(f"damaged record {fields['WARC-Record-ID']}")
    kept = payload if with_payload and refers is None else None
    return number(fields["WARC-Record-ID"]), fields.get("WARC-Target-URI"), size, digest, fields["WARC-Type"], refers and number(refers), kept


def read_archives(archives: DataFrame, range_bytes: int = RANGE_BYTES, with_payload: bool = True) -> DataFrame:
    """All records of the archives in ``path, bytes``, a byte range per task; see ``RECORDS``.

    Payloads are checked against their digests; a damaged record stops the job.
    """
    start = F.explode(F.sequence(F.lit(0).cast("long"), F.col("bytes") - 1, F.lit(range_bytes).cast("long")))
    ranges = archives.where("bytes > 0").select("path", start.alias("start"))
    ranges = ranges.repartition(max(1, ranges.count()), "path", "start")
    kinds = (pa.int64(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.binary())
    names = [part.split()[0] for part in RECORDS.split(", ")]

    def batch(rows: list[tuple]) -> pa.RecordBatch:
        return pa.record_batch([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)], names)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path, begin in (tuple(row.values()) for b in batches for row in b.to_pylist()):
            rows, held = [], 0
            for raw in Archive(path).records(begin, begin + range_bytes):
                rows.append(parse(raw, with_payload))
                held += len(raw) if with_payload else 500
                if held > 8 << 20:
                    yield batch(rows)
                    rows, held = [], 0
            if rows:
                yield batch(rows)

    return ranges.mapInArrow(read, RECORDS)


def round_trip(spark: SparkSession, pages: DataFrame) -> DataFrame:
    """Write ``pages`` as archives in the shared folder and list the records read back."""
    archives = write_archives(pages, shared_folder(spark, "warc"))
    return read_archives(archives, with_payload=False).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url")
