"""Tables, stages and joins that the corpus operators share."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackrecord.runtime import checkpoint_base


def read_table(spark: SparkSession, folder: str, name: str, *columns: str) -> DataFrame:
    """The named columns of a Parquet table in ``folder``."""
    return spark.read.parquet(f"{folder}/{name}.parquet").select(*columns)


def shared_folder(spark: SparkSession, name: str) -> str:
    """A new path below the checkpoint folder that all executors share."""
    return f"{checkpoint_base(spark)}/corpus/{name}-{uuid.uuid4().hex}"


def stage(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back.

    This cuts the lineage: a lost executor costs the running stage only, and a
    table that is used twice is computed once.
    """
    spark = df.sparkSession
    path = shared_folder(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def map_batches(df: DataFrame, function: Callable[[pa.RecordBatch], pa.RecordBatch | None], schema: str) -> DataFrame:
    """Apply ``function`` to each Arrow batch of ``df``; None adds no rows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows and (out := function(batch)) is not None and out.num_rows:
                yield out

    return df.mapInArrow(run, schema)


def join_groups(rows: DataFrame, groups: DataFrame, key: str, size: str, total: int) -> DataFrame:
    """Give each row the columns of its group; ``groups`` has one row per ``key``.

    ``size`` is the group's number of rows and ``total`` the number of rows in all.
    Groups with more than a thousandth of the rows number under a thousand, so they
    are broadcast, and no task has to hold the rows of a large group. The others
    are joined by a shuffle. Both inputs are read twice, so pass stored tables.
    """
    large = F.col(size) > total / 1000
    hot = groups.where(large)
    return rows.join(F.broadcast(hot), key).unionByName(
        rows.join(F.broadcast(hot.select(key)), key, "left_anti").join(groups.where(~large), key)
    )


def task_count(spark: SparkSession, rows: int, rows_per_task: int) -> int:
    """Enough tasks for ``rows``, and at least the session's number of shuffle partitions."""
    return max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-rows // rows_per_task))
