"""Exact deduplication with a sharded cuckoo-filter index of live text digests."""

from __future__ import annotations

import string
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackrecord.llm.shared import join_groups, map_batches, stage, task_count

#: Fingerprints in a bucket, and moves before an insertion counts as an overflow.
SLOTS = 4
MOVES = 200
#: Digests whose index one task holds.
DIGESTS_PER_SHARD = 500_000

ENTRIES = "digest string, keep_id long, group_size long"


class CuckooIndex:
    """A set of live digests: a cuckoo filter in front of bucketed entries.

    The filter keeps 16-bit fingerprints, each in one of two buckets, and answers most
    lookups of unknown digests. A hit is verified against the entries stored under
    the digest's home bucket. An insertion that overflows doubles the filter and fills it
    again from the stored digests, so no digest is ever lost.
    """

    def __init__(self, buckets: int = 64):
        self.count = 0
        self._clear(buckets)

    def _clear(self, buckets: int) -> None:
        self.mask = buckets - 1
        self.filter: list[list[int]] = [[] for _ in range(buckets)]
        self.entries: list[list[list]] = [[] for _ in range(buckets)]

    def _place(self, digest: str) -> tuple[int, int]:
        bits = int(digest[16:32], 16)
        return (bits >> 16) & self.mask, bits & 0xFFFF

    def _other(self, bucket: int, mark: int) -> int:
        return bucket ^ ((mark * 0x5BD1E995 + 1) & self.mask)

    def find(self, digest: str) -> list | None:
        """The live entry of ``digest``, or None."""
        home, mark = self._place(digest)
        if mark in self.filter[home] or mark in self.filter[self._other(home, mark)]:
            for entry in self.entries[home]:
                if entry[0] == digest:
                    return entry
        return None

    def insert(self, digest: str, *values) -> None:
        """Add a digest that is not live."""
        home, mark = self._place(digest)
        self.entries[home].append([digest, *values])
        self.count += 1
        if not self._mark(home, mark):
            self._grow()

    def _mark(self, bucket: int, mark: int) -> bool:
        for place in (bucket, self._other(bucket, mark)):
            if len(self.filter[place]) < SLOTS:
                self.filter[place].append(mark)
                return True
        for move in range(MOVES):
            slots = self.filter[bucket]
            slots[move % SLOTS], mark = mark, slots[move % SLOTS]
            bucket = self._other(bucket, mark)
            if len(self.filter[bucket]) < SLOTS:
                self.filter[bucket].append(mark)
                return True
        return False

    def _grow(self) -> None:
        stored, buckets = list(self), 2 * len(self.filter)
        while True:
            self._clear(buckets)
            full = False
            for entry in stored:
                home, mark = self._place(entry[0])
                self.entries[home].append(entry)
                full = full or not self._mark(home, mark)
            if not full:
                return
            buckets *= 2

    def delete(self, digest: str) -> bool:
        """Remove a live digest; False if it was not live."""
        entry = self.find(digest)
        if entry is None:
            return False
        home, mark = self._place(digest)
        self.entries[home].remove(entry)
        place = home if mark in self.filter[home] else self._other(home, mark)
        self.filter[place].remove(mark)
        self.count -= 1
        return True

    def __iter__(self) -> Iterator[list]:
        return (entry for bucket in self.entries for entry in bucket)


def text_digest(text_column: str) -> Column:
    """Hexadecimal SHA-256 of the text with A-Z lower-cased; null is empty."""
    text = F.translate(F.coalesce(F.col(text_column), F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    return F.sha2(text.cast("binary"), 256)


def text_digests(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``id`` and ``digest`` of each text."""
    return docs.select(F.col(id_column).alias("id"), text_digest(text_column).alias("digest"))


def _combine(batch: pa.RecordBatch) -> pa.RecordBatch:
    """One row per digest and kind of change in a batch, so that a common text is sent once per batch."""
    table = pa.Table.from_batches([batch]).group_by(["digest", "live"]).aggregate([("keep_id", "max"), ("group_size", "sum")])
    table = table.select(["digest", "keep_id_max", "group_size_sum", "live"]).rename_columns(["digest", "keep_id", "group_size", "live"])
    return table.combine_chunks().to_batches()[0]


def _run_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    index, deleted = CuckooIndex(), []
    for batch in batches:
        for digest, keep_id, size, live in zip(*(column.to_pylist() for column in batch.columns), strict=True):
            if not live:
                deleted.append(digest)
            elif (entry := index.find(digest)) is None:
                index.insert(digest, keep_id, size)
            else:
                entry[1] = max(entry[1], keep_id)
                entry[2] += size
    for digest in deleted:
        index.delete(digest)
    rows = list(index)
    for k in range(0, len(rows), 50_000):
        part = list(zip(*rows[k : k + 50_000], strict=True))
        yield pa.record_batch([pa.array(part[0]), pa.array(part[1], pa.int64()), pa.array(part[2], pa.int64())], ["digest", "keep_id", "group_size"])


def update_index(digests: DataFrame, shards: int, index: DataFrame | None = None, deleted: DataFrame | None = None) -> DataFrame:
    """The live entries after adding ``digests`` (``id``, ``digest``) to ``index``.

    ``deleted`` (``digest``) names texts that are no longer live afterwards, whether
    they were in ``index`` or are in ``digests``. Each entry has the largest id and
    the number of rows that had its text. Rows without an id count too.
    """
    changes = digests.select("digest", F.coalesce("id", F.lit(-(2**63))).alias("keep_id"), F.lit(1).cast("long").alias("group_size"), F.lit(True).alias("live"))
    if index is not None:
        changes = changes.unionByName(index.withColumn("live", F.lit(True)))
    if deleted is not None:
        changes = changes.unionByName(deleted.select("digest", F.lit(0).cast("long").alias("keep_id"), F.lit(0).cast("long").alias("group_size"), F.lit(False).alias("live")))
    return map_batches(changes, _combine, ENTRIES + ", live boolean").repartition(shards, "digest").mapInArrow(_run_shard, ENTRIES)


def exact_groups(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: ``doc_id, keep_id, group_size, kept, text_sha256``.

    Texts are equal when identical after lower-casing A-Z; null equals empty. The row
    with the largest id of each group stays; a null id is smaller than any other. Repeated
    ids are separate rows that stay or go together. An empty table gives no rows.
    """
    digests = stage(text_digests(docs, id_column, text_column), "digests")
    total = digests.count()
    kept_id = F.nullif("keep_id", F.lit(-(2**63)))
    index = stage(update_index(digests, task_count(docs.sparkSession, total, DIGESTS_PER_SHARD)), "digest-index")
    return join_groups(digests, index, "digest", "group_size", total).select(
        F.col("id").alias("doc_id"), kept_id.alias("keep_id"), "group_size", F.col("id").eqNullSafe(kept_id).alias("kept"), F.col("digest").alias("text_sha256")
    )


def last_of_each(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each group of equal texts, one with the largest id.

    Different texts that share an id are separate documents.
    """
    number = lambda name: F.coalesce(F.col(name), F.lit(-(2**63)))
    others = exact_groups(docs).where(~F.col("kept")).select(number("doc_id").alias("_dedup_id"), F.col("text_sha256").alias("_dedup_digest"))
    keyed = docs.withColumns({"_dedup_id": number("doc_id"), "_dedup_digest": text_digest("text")}).dropDuplicates(["_dedup_id", "_dedup_digest"])
    return keyed.join(others, ["_dedup_id", "_dedup_digest"], "left_anti").drop("_dedup_id", "_dedup_digest")
