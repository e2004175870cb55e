"""Positions within very large ordered groups, and size-checked broadcasts.

``Window.partitionBy(g).orderBy(k)`` puts a whole group in one task, and
adaptive execution cannot split a window partition.  When one genre or
company holds a large share of all titles, that task becomes the job.
``position_within`` gets the same row number with a range-partitioned sort
instead: the sampled range bounds split a hot group over many tasks, each
task numbers its rows locally, and a small table of per-chunk counts turns
local numbers into group positions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trackrecord.runtime import shuffle_partitions, write_once

# Rows below which a data-derived table may be broadcast.
BROADCAST_MAX_ROWS = 2_000_000

_ROW_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits


def broadcast_if_small(df: DataFrame, n_rows: int | None, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Marks ``df`` for broadcast when its counted size is within ``max_rows``.

    ``n_rows`` must come from a count of the same data (for instance a stage
    manifest).  Without a count, or above the limit, the join stays a
    shuffle join and adaptive execution decides at run time.
    """
    if n_rows is not None and n_rows <= max_rows:
        return F.broadcast(df)
    return df


def position_within(df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str],
                    name: str = "position", n_chunks: int | None = None,
                    stats_rows_bound: int | None = None) -> DataFrame:
    """Adds the 1-based position of each row within its group in ``order_cols`` order.

    ``group_cols + order_cols`` must identify a row.  The result equals
    ``row_number()`` over ``Window.partitionBy(group_cols).orderBy(order_cols)``,
    but no task ever holds more than one range chunk.  Range bounds come from a
    sample, so the numbered rows are written once and both the chunk counts and
    the result are read from there.

    ``stats_rows_bound`` bounds the number of (group, chunk) pairs (groups
    plus chunks); when it is known and small, the per-chunk table is
    broadcast and the rows are not shuffled a second time.
    """
    group_cols, order_cols = list(group_cols), list(order_cols)
    n = n_chunks or shuffle_partitions(df.sparkSession)
    keys = group_cols + order_cols
    ranged = write_once(
        df.repartitionByRange(n, *keys)
        .sortWithinPartitions(*keys)
        .withColumn("_row", F.monotonically_increasing_id())
        .withColumn("_chunk", F.shiftright(F.col("_row"), _ROW_BITS)),
        "positions",
    )
    before = Window.partitionBy(*group_cols).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    stats = (
        ranged.groupBy(*group_cols, "_chunk")
        .agg(F.min("_row").alias("_first"), F.count(F.lit(1)).alias("_n"))
        .withColumn("_before", F.coalesce(F.sum("_n").over(before), F.lit(0)))
        .drop("_n")
    )
    bound = None if stats_rows_bound is None else stats_rows_bound + n
    stats = broadcast_if_small(stats, bound)
    out = ranged.join(stats, [*group_cols, "_chunk"])
    pos = (F.col("_before") + F.col("_row") - F.col("_first") + F.lit(1)).cast("int")
    return out.withColumn(name, pos).drop("_row", "_chunk", "_first", "_before")


def running_totals(df: DataFrame, group_cols: Sequence[str], order_col: str, sum_cols: Sequence[str]) -> DataFrame:
    """Adds ``<column>_to`` for each of ``sum_cols``: its total over the group up to and including the row.

    ``group_cols`` and ``order_col`` must identify a row.  As in ``position_within``, rows are sorted by
    range, and totals of whole range chunks carry each chunk on from the one before.
    """
    group_cols, keys = list(group_cols), [*group_cols, order_col]
    ranged = write_once(df.repartitionByRange(shuffle_partitions(df.sparkSession), *keys).withColumn("_chunk", F.spark_partition_id()), "totals")
    before = Window.partitionBy(*group_cols).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    chunks = ranged.groupBy(*group_cols, "_chunk").agg(*(F.sum(c).alias(c) for c in sum_cols))
    chunks = chunks.select(*group_cols, "_chunk", *(F.coalesce(F.sum(c).over(before), F.lit(0)).alias(f"_{c}_before") for c in sum_cols))
    inside = Window.partitionBy(*group_cols, "_chunk").orderBy(order_col).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    totals = ranged.withColumns({f"_{c}_inside": F.sum(c).over(inside) for c in sum_cols}).join(chunks, [*group_cols, "_chunk"])
    return totals.select(*df.columns, *((F.col(f"_{c}_before") + F.col(f"_{c}_inside")).alias(f"{c}_to") for c in sum_cols))
