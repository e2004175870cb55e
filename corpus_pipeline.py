"""From raw documents to packed training sequences, one stored table after another."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trackrecord.llm import decontaminate, exact_dedup, near_dup, packing, toxicity
from trackrecord.llm.shared import read_table, stage


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that a model fitted on the labelled ones finds toxic."""
    return toxicity.without_toxic(docs, read_table(spark, folder, "labels", "doc_id", "toxic"))


def drop_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one of each group of equal texts."""
    return exact_dedup.last_of_each(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one of each class of near duplicates."""
    return near_dup.first_of_class(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that quote the benchmark."""
    return decontaminate.remove_contaminated(docs, read_table(spark, folder, "benchmark", "item_id", "text"))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Place the tokens of what is left in training sequences; each piece comes with its token ids."""
    return packing.pack(packing.token_pieces(docs, with_ids=True))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_copies),
    ("near_dedup", drop_near_copies),
    ("decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of ``folder``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, function in STAGES:
        docs = stage(function(spark, docs, folder), name)
    return docs
