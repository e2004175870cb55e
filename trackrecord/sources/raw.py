"""Readers for the raw film sources.

Parquet and CSV sources are both read with the declared schemas from
``schemas``; nothing is inferred.  Parquet reads keep column pruning and
filter pushdown, because the schema only names columns, it adds no work.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from trackrecord.sources.schemas import RAW_SCHEMAS
from trackrecord.sources.split_csv import read_split_csv


def table_path(base_dir: str, name: str, fmt: str = "parquet") -> str:
    return f"{base_dir.rstrip('/')}/{name}.{fmt}"


def read_raw(spark: SparkSession, base_dir: str, name: str, fmt: str = "parquet") -> DataFrame:
    """One raw source with its declared schema."""
    schema = RAW_SCHEMAS[name]
    path = table_path(base_dir, name, fmt)
    if fmt == "parquet":
        return spark.read.schema(schema).parquet(path)
    if fmt == "csv":
        return read_split_csv(spark, path, schema)
    raise ValueError(f"unsupported source format {fmt!r}")


@dataclass(frozen=True)
class FilmTables:
    """The raw film tables of one source folder."""

    movies: DataFrame
    title_principals: DataFrame
    names: DataFrame
    ratings: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, base_dir: str, fmt: str = "parquet") -> "FilmTables":
        return cls(**{n: read_raw(spark, base_dir, n, fmt) for n in RAW_SCHEMAS})
