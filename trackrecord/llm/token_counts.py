"""Exact histogram of encoded document lengths, and what any context limit keeps."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trackrecord.llm.encode import encoder, tokenizer_file
from trackrecord.llm.shared import stage

#: Lengths that one task sums; totals of whole blocks carry over to the next.
LENGTHS_PER_BLOCK = 4096


def token_count(text: Column | str, path: str | None = None) -> Column:
    """Number of tokens of a text, 0 for null."""
    path = path or tokenizer_file()

    @F.arrow_udf("long")
    def count(column: pa.Array) -> pa.Array:
        return pa.array(encoder(path).lengths_of(column), pa.int64())

    return count(text)


def length_histogram(docs: DataFrame, text_column: str = "text", path: str | None = None) -> DataFrame:
    """``length, documents``: how many documents have each number of tokens; null counts as empty."""
    return docs.select(token_count(text_column, path).alias("length")).groupBy("length").agg(F.count("*").alias("documents"))


def context_limits(histogram: DataFrame) -> DataFrame:
    """What each context limit keeps, one row per distinct length taken as the limit.

    ``documents`` have exactly ``length`` tokens, ``longer`` have more. ``kept_tokens`` is the total
    when every document is cut to ``length`` tokens, ``fitting_tokens`` that of the documents
    that fit whole, ``total_tokens`` that of all. ``quantile`` is the share of documents of at most
    this length. Limits between two lengths follow by adding ``longer`` tokens for each step.
    """
    block = F.floor(F.col("length") / LENGTHS_PER_BLOCK).alias("block")
    rows = stage(histogram.select("length", "documents", (F.col("length") * F.col("documents")).alias("tokens"), block), "length-histogram")
    after = Window.orderBy("block").rowsBetween(1, Window.unboundedFollowing)
    every = Window.orderBy("block").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    totals = rows.groupBy("block").agg(F.sum("documents").alias("d"), F.sum("tokens").alias("t")).select(
        "block", *(F.coalesce(F.sum(c).over(after), F.lit(0)).alias(f"{c}_after") for c in "dt"), *(F.sum(c).over(every).alias(f"{c}_all") for c in "dt")
    )
    later = Window.partitionBy("block").orderBy("length").rowsBetween(1, Window.unboundedFollowing)
    suffix = rows.join(totals, "block").select(
        "*", *((F.coalesce(F.sum(c).over(later), F.lit(0)) + F.col(f"{c[0]}_after")).alias(f"{c}_beyond") for c in ("documents", "tokens"))
    )
    fitting = F.col("t_all") - F.col("tokens_beyond")
    return suffix.select(
        "length", "documents", F.col("documents_beyond").alias("longer"), (fitting + F.col("length") * F.col("documents_beyond")).alias("kept_tokens"),
        fitting.alias("fitting_tokens"), F.col("t_all").alias("total_tokens"), (1 - F.col("documents_beyond") / F.col("d_all")).alias("quantile"),
    )
