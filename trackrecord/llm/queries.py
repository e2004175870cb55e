"""The corpus operators over the tables of a folder, each with its production parameters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trackrecord.llm import collocations, decontaminate, exact_dedup, licenses, mixing, near_dup, packing, repeats, toxicity, warc
from trackrecord.llm import personal_data as private
from trackrecord.llm import token_counts as counts
from trackrecord.llm.shared import read_table


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "documents", "doc_id", "text")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without passages that stand earlier."""
    return repeats.without_repeats(documents(spark, folder)).drop("kept")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity and offending words of each document."""
    return toxicity.toxicity(documents(spark, folder), read_table(spark, folder, "labels", "doc_id", "toxic"))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in each document."""
    return private.personal_data(documents(spark, folder))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Classes of near-duplicate documents."""
    return near_dup.near_duplicates(documents(spark, folder))


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """License phrases quoted in each document."""
    return licenses.license_labels(documents(spark, folder))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Token pieces of all documents and their places in sequences of 4096 tokens."""
    return packing.pack(packing.token_pieces(documents(spark, folder)))


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Documents, tokens and quantile for every context limit."""
    return counts.context_limits(counts.length_histogram(documents(spark, folder)))


def warc_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Records of all pages, written to web archives and read back."""
    return warc.round_trip(spark, read_table(spark, folder, "pages", "page_id", "url", "html"))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark passages found in each document."""
    return decontaminate.contamination(documents(spark, folder), read_table(spark, folder, "benchmark", "item_id", "text"))


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of equal texts and the document that stays of each."""
    return exact_dedup.exact_groups(documents(spark, folder))


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """How many words a mix of all sources at their target weights takes from each document."""
    return mixing.mixture(read_table(spark, folder, "documents", "doc_id", "text", "source"))


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The phrases of each language whose words belong together most."""
    return collocations.collocations(read_table(spark, folder, "documents", "lang", "text"))
