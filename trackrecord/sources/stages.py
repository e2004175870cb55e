"""Versioned stage tables.

A stage is a Parquet table under ``<root>/<name>/version=<v>``.  Writing a
stage never deletes anything: each write adds a new version and, once the
data is committed, one row to the append-only manifest ``<root>/_manifest``.
Readers take the newest version listed in the manifest, so a run stopped
mid-write leaves the previous version in force, and a rerun replaces a stage
as a whole without duplicating rows.  Old versions stay until an operator
prunes them.

The manifest is a log in epochs.  Once an epoch has ``EPOCH_FILES`` files, the
newest entry of each stage and tag is written as the first file of the next
epoch.  A lookup reads the last two epochs only, so it does not slow down as
writes add up, and an entry that a slow writer still adds to the previous
epoch counts.
"""

from __future__ import annotations

import re
import time
import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_MANIFEST_SCHEMA = T.StructType([
    T.StructField("stage", T.StringType()),
    T.StructField("version", T.StringType()),
    T.StructField("n_rows", T.LongType()),
    T.StructField("tag", T.StringType()),
])


EPOCH_FILES = 50


def new_version() -> str:
    """Sortable, unique version text: milliseconds then a random suffix."""
    return f"{int(time.time() * 1000):013d}-{uuid.uuid4().hex[:8]}"


class StageStore:
    """Append-only, versioned stage tables below one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.rows_written: dict[str, int] = {}

    @property
    def manifest_path(self) -> str:
        return f"{self.root}/_manifest"

    def path(self, name: str, version: str) -> str:
        return f"{self.root}/{name}/version={version}"

    def write(self, name: str, df: DataFrame, partition_by: list[str] | None = None,
              tag: str = "") -> DataFrame:
        """Writes ``df`` as a new version of stage ``name`` and returns it read back."""
        version = new_version()
        path = self.path(name, version)
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        out = self.spark.read.parquet(path)
        n_rows = out.count()
        self._record(name, version, n_rows, tag)
        self.rows_written[name] = n_rows
        return out

    def publish(self, name: str, version: str, n_rows: int, tag: str = "") -> None:
        """Makes files already complete under ``path(name, version)`` the stage's newest version."""
        self._record(name, version, n_rows, tag)

    def _record(self, name: str, version: str, n_rows: int, tag: str) -> None:
        self.record([(name, version, n_rows, tag)])

    def record(self, entries: Sequence[tuple[str, str, int, str]]) -> None:
        """Puts ``(stage, version, rows, tag)`` entries in force, all at once."""
        epoch, files = self._log()
        if sum(e == epoch for e, _ in files) >= EPOCH_FILES:
            epoch += 1
            newest = self._manifest().groupBy("stage", "tag").agg(F.max(F.struct("version", "n_rows")).alias("v"))
            self._append(newest.select("stage", "v.version", "v.n_rows", "tag"), epoch)
        self._append(self.spark.createDataFrame(entries, _MANIFEST_SCHEMA), epoch)

    def _append(self, entries: DataFrame, epoch: int) -> None:
        path = f"{self.manifest_path}/epoch={epoch}" if epoch else self.manifest_path
        entries.coalesce(1).write.mode("append").parquet(path)

    def _log(self) -> tuple[int, list[tuple[int, str]]]:
        """The current epoch, and the epoch and path of every manifest file; files are listed, not read."""
        try:
            files = self.spark.read.format("binaryFile").option("recursiveFileLookup", True).load(self.manifest_path).inputFiles()
        except AnalysisException as error:
            if error.getCondition() == "PATH_NOT_FOUND":  # no stage written yet
                return 0, []
            raise
        epochs = [(int(m[1]) if (m := re.search(r"/epoch=(\d+)/[^/]*$", f)) else 0, f) for f in files]
        return max((e for e, _ in epochs), default=0), epochs

    def _manifest(self) -> DataFrame | None:
        epoch, files = self._log()
        recent = [f for e, f in files if e >= epoch - 1]
        return self.spark.read.schema(_MANIFEST_SCHEMA).parquet(*recent) if recent else None

    def latest(self, name: str, tag: str | None = None) -> tuple[str, int] | None:
        """(version, n_rows) of the newest committed version, optionally with a tag."""
        m = self._manifest()
        if m is None:
            return None
        m = m.filter(F.col("stage") == name)
        if tag is not None:
            m = m.filter(F.col("tag") == tag)
        rows = m.orderBy(F.col("version").desc()).limit(1).collect()
        if not rows:
            return None
        return rows[0]["version"], rows[0]["n_rows"]

    def newest_parts(self, name: str, tag: str) -> dict[str, tuple[str, int]]:
        """(version, n_rows) of the newest entry of each ``name/part``."""
        m = self._manifest()
        if m is None:
            return {}
        parts = m.filter(F.col("stage").startswith(f"{name}/") & (F.col("tag") == tag))
        newest = parts.groupBy("stage").agg(F.max(F.struct("version", "n_rows")).alias("v"))
        return {r.stage[len(name) + 1:]: (r.v.version, r.v.n_rows) for r in newest.collect()}

    def latest_before(self, name: str, tag: str) -> str | None:
        """Newest committed version of ``name`` whose tag sorts before ``tag``.

        Streams tag each version with their micro-batch id; a replayed batch
        then starts again from the state as it was before that batch.
        """
        m = self._manifest()
        if m is None:
            return None
        rows = (m.filter((F.col("stage") == name) & (F.col("tag") < tag))
                .orderBy(F.col("tag").desc(), F.col("version").desc()).limit(1).collect())
        return rows[0]["version"] if rows else None

    def read_version(self, name: str, version: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name, version))

    def exists(self, name: str, tag: str | None = None) -> bool:
        return self.latest(name, tag) is not None

    def read(self, name: str, tag: str | None = None) -> DataFrame:
        found = self.latest(name, tag)
        if found is None:
            raise FileNotFoundError(f"stage {name!r} has no committed version in {self.root}")
        return self.spark.read.parquet(self.path(name, found[0]))
