"""Where a job keeps its stages and checkpoints.

Everything durable goes below the shared folder the cluster names in
``spark.checkpoint.dir``; the library never invents a machine-local folder.
Stages of different source folders are kept apart by a digest of the
source path, so two datasets never overwrite each other's stages.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

STAGE_ROOT_CONF = "spark.trackrecord.stageDir"


def checkpoint_base(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session.

    Reads ``spark.checkpoint.dir`` first, then a folder set with
    ``SparkContext.setCheckpointDir``.  A single-machine ``local`` session
    with neither gets a fresh folder of its own; on a cluster the setting
    is required, because a machine-local folder would lose work when an
    executor is lost.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if base:
        return base.rstrip("/")
    ctx = spark.sparkContext
    ctx_dir = ctx.getCheckpointDir()
    if ctx_dir:
        return ctx_dir.rstrip("/")
    if ctx.master.startswith("local"):
        ctx.setCheckpointDir(tempfile.mkdtemp(prefix="trackrecord-"))
        return ctx.getCheckpointDir().rstrip("/")
    raise RuntimeError(
        "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
    )


def write_once(df: DataFrame, name: str) -> DataFrame:
    """``df`` written below the shared checkpoint folder and read back.

    Whatever reads the result sees the same rows, however often it is used,
    and a lost executor cannot make a part of it come out differently.
    """
    path = f"{checkpoint_base(df.sparkSession)}/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def source_digest(base_dir: str) -> str:
    """Short stable digest naming one source folder."""
    return hashlib.sha1(base_dir.rstrip("/").encode("utf-8")).hexdigest()[:12]


def stage_root(spark: SparkSession, base_dir: str) -> str:
    """Folder holding the stages built from the raw tables in ``base_dir``."""
    root = spark.conf.get(STAGE_ROOT_CONF, None)
    if not root:
        root = f"{checkpoint_base(spark)}/trackrecord-stages"
    return f"{root.rstrip('/')}/{source_digest(base_dir)}"


def scratch_root(spark: SparkSession, base_dir: str) -> str:
    """Folder for stream progress and other run-time state of one source folder."""
    return f"{checkpoint_base(spark)}/trackrecord-state/{source_digest(base_dir)}"


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
