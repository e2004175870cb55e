"""One CSV file read by many tasks, although its quoted fields hold line breaks.

Spark's own multi-line reader gives each file to a single task, because a
task that begins in the middle of a file cannot tell whether its first line
is inside a quoted field.  Here the file is read as plain lines, which Spark
splits freely.  A line with an odd number of quotes opens or closes a field,
so the quotes counted in each split say in which state the next one begins.
Inside a split they are counted while it is read, in file order.  Only the
lines of records with several lines are shuffled, to put them together.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trackrecord.runtime import write_once

_PLACE = ["file", "split"]


def _count_quotes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds to the lines of a task, which come in file order, what the odd lines before them in their split say.

    ``toggles`` is the number of these, ``last_odd`` the ``n`` of the last one, and ``first`` marks the split's first line.
    """
    at, toggles, last = None, 0, -1
    for batch in batches:
        if not len(batch):
            continue
        n, odd = batch.column("n").to_numpy(), batch.column("odd").to_numpy(zero_copy_only=False)
        places = list(zip(batch.column("file").to_pylist(), batch.column("split").to_pylist(), strict=True))
        first = np.array([here != before for here, before in zip(places, [at, *places[:-1]], strict=True)])
        before, latest = np.empty(len(n), np.int64), np.empty(len(n), np.int64)
        begins = np.flatnonzero(first)
        for lo, hi in zip([0, *begins], [*begins, len(n)], strict=True):
            if lo == hi:
                continue
            if first[lo]:
                toggles, last = 0, -1
            upto = toggles + np.cumsum(odd[lo:hi])
            seen = np.maximum.accumulate(np.concatenate([[last], np.where(odd[lo:hi], n[lo:hi], -1)]))
            before[lo:hi], latest[lo:hi] = upto - odd[lo:hi], seen[:-1]
            toggles, last = int(upto[-1]), int(seen[-1])
        at = places[-1]
        columns = [*batch.columns, pa.array(before), pa.array(latest, mask=latest < 0), pa.array(first)]
        yield pa.record_batch(columns, [*batch.schema.names, "toggles", "last_odd", "first"])


def _lines(spark: SparkSession, path: str) -> DataFrame:
    """``file, split, n, line, odd``: each line, in file order by ``split, n``, with the columns of ``_count_quotes``.

    Stored once, because a second scan might cut the files at other places.
    """
    lines = spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("n"),
        F.col("value").alias("line"),
    )
    quotes = F.length("line") - F.length(F.replace("line", F.lit('"'), F.lit("")))
    counted = lines.withColumn("odd", quotes % 2 == 1).mapInArrow(
        _count_quotes, "file string, split long, n long, line string, odd boolean, toggles long, last_odd long, first boolean")
    return write_once(counted, "csv-lines")


def records(spark: SparkSession, path: str) -> DataFrame:
    """``record, header``: the text of each CSV record, and whether it is the first of its file."""
    lines = _lines(spark, path)
    odd_line = F.when(F.col("odd"), F.col("n"))
    earlier_splits = Window.partitionBy("file").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    splits = (
        lines.groupBy(*_PLACE)
        .agg(F.count(odd_line).alias("in_split"), F.max(odd_line).alias("last_in_split"))
        .select(
            *_PLACE,
            F.coalesce(F.sum("in_split").over(earlier_splits), F.lit(0)).alias("toggles_before"),
            F.last("last_in_split", ignorenulls=True).over(earlier_splits).alias("odd_before"),
            (F.row_number().over(Window.partitionBy("file").orderBy("split")) == 1).alias("first_split"),
        )
    )
    # A field that is still open was opened by the last odd line, which is where its record begins.
    opened_at = F.coalesce("last_odd", "odd_before")
    placed = lines.join(F.broadcast(splits), _PLACE).select(  # a row per split
        "split", "n", "line", "odd",
        F.when((F.col("toggles_before") + F.col("toggles")) % 2 == 1, opened_at).alias("opened_at"),
        (F.col("first_split") & F.col("first")).alias("header"),
    )
    alone = F.col("opened_at").isNull() & ~F.col("odd")
    several = (
        placed.filter(~alone)
        .groupBy(F.coalesce("opened_at", "n").alias("begin"))
        .agg(F.array_sort(F.collect_list(F.struct("split", "n", "line"))).alias("lines"), F.max("header").alias("header"))
        .select(F.array_join(F.col("lines.line"), "\n").alias("record"), "header")
    )
    return placed.filter(alone).select(F.col("line").alias("record"), "header").unionByName(several)


def _without_line_end(record: Column) -> Column:
    return F.when(record.endswith("\r"), F.expr("left(record, length(record) - 1)")).otherwise(record)


def read_split_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Header CSV bound to ``schema`` by position; rows come in no particular order.

    Fields with a quote, comma or line break must be double-quoted with inner
    quotes doubled; a lone quote in an unquoted field is not supported.  Lines
    end in LF or CRLF.  Empty fields are NULL, blank lines are skipped, a
    short record is padded with NULL, and surplus fields are ignored.  An
    unclosed quote takes the rest of its file into one record.
    """
    options = {"quote": '"', "escape": '"', "multiLine": "true", "mode": "PERMISSIVE"}
    body = records(spark, path).filter(~F.col("header")).select(_without_line_end(F.col("record")).alias("record"))
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    parsed = F.from_csv("record", columns, options)
    return body.filter(F.trim("record") != "").select(parsed.alias("row")).select("row.*")
