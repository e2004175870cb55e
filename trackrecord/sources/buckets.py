"""Stages that are updated in place, bucket by bucket.

A bucketed stage deals its rows over a fixed number of buckets by a hash of some columns. Each bucket has its own
current version in the manifest, so a merge reads and rewrites only buckets in which a row changes. Their new versions
come into force together. A merge that changes nothing, such as a batch delivered again, writes nothing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackrecord.sources.stages import StageStore, new_version

BUCKET = "_bucket"


class BucketedStage:
    """The stage ``name`` in ``store``, dealt by ``bucket_by``. All its writers must name the same number of buckets."""

    def __init__(self, store: StageStore, name: str, bucket_by: Sequence[str], tag: str = "", buckets: int = 16):
        self.store, self.name, self.bucket_by, self.tag, self.buckets = store, name, list(bucket_by), tag, buckets

    def bucket(self) -> Column:
        return F.pmod(F.xxhash64(*self.bucket_by), F.lit(self.buckets)).cast("int")

    def current(self) -> dict[int, str]:
        """The folder of each bucket that has rows."""
        newest = self.store.newest_parts(self.name, self.tag)
        return {int(part): f"{self.store.path(self.name, version)}/{BUCKET}={part}" for part, (version, n_rows) in newest.items() if n_rows}

    def read(self, keys: DataFrame | None = None) -> DataFrame | None:
        """All rows, or those of the buckets that ``keys`` (with the columns of ``bucket_by``) fall into; None without any."""
        paths = self.current()
        if keys is not None:
            wanted = {row[0] for row in keys.select(self.bucket()).distinct().collect()}
            paths = {k: path for k, path in paths.items() if k in wanted}
        return self.store.spark.read.parquet(*paths.values()) if paths else None

    def merge(self, rows: DataFrame, keys: Sequence[str], replaced: DataFrame | None = None) -> list[int]:
        """Put ``rows`` in place of all rows that share their ``keys``; returns the buckets that were rewritten.

        ``replaced`` has further keys whose rows go. ``keys`` must include ``bucket_by``. ``rows`` is used more than once,
        so it should be a stored table.
        """
        keys = list(keys)
        gone = rows.select(*keys) if replaced is None else rows.select(*keys).unionByName(replaced.select(*keys))
        gone = gone.distinct()
        before = self.read(gone)
        if before is None:
            before = rows.limit(0)
        before = before.select(*rows.columns)
        same = [F.col(f"_old.{k}").eqNullSafe(F.col(f"_gone.{k}")) for k in keys]
        matches = before.alias("_old").join(gone.alias("_gone"), same, "left_semi")
        # A bucket changes if its replaced and its new rows differ in number or in the sum of their hashes.
        content = F.xxhash64(*rows.columns).cast("decimal(38, 0)")
        signed = rows.select(self.bucket().alias(BUCKET), F.lit(1).alias("n"), content.alias("hash")).unionByName(
            matches.select(self.bucket().alias(BUCKET), F.lit(-1).alias("n"), (-content).alias("hash")))
        sums = signed.groupBy(BUCKET).agg(F.sum("n").alias("n"), F.sum("hash").alias("hash"))
        touched = sorted(row[0] for row in sums.where("n <> 0 or hash <> 0").collect())
        if not touched:
            return []
        kept = before.alias("_old").join(gone.alias("_gone"), same, "left_anti")
        merged = kept.unionByName(rows).withColumn(BUCKET, self.bucket()).where(F.col(BUCKET).isin(touched))
        version = new_version()
        path = self.store.path(self.name, version)
        merged.repartition(BUCKET).write.partitionBy(BUCKET).parquet(path)
        written = self.store.spark.read.schema(merged.schema).parquet(path).groupBy(BUCKET).count()
        counts = {row[0]: row[1] for row in written.collect()}
        self.store.record([(f"{self.name}/{k}", version, counts.get(k, 0), self.tag) for k in touched])
        return touched
