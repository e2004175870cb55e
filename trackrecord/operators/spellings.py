"""Spellings of one name: the same letters but for case, accents and outer spaces."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def base_letters(text: str) -> str:
    """``text`` case-folded, without accents: ``Éclair`` and ``ECLAIR`` both give ``eclair``."""
    folded = unicodedata.normalize("NFD", unicodedata.normalize("NFD", text).casefold())
    return "".join(c for c in folded if not unicodedata.category(c).startswith("M"))


@F.pandas_udf(T.StringType())
def _base_letters(texts: pd.Series) -> pd.Series:
    return texts.map(base_letters)


def comparable(name: str) -> Column:
    """The text by which names are compared: without outer spaces, case and accents."""
    return _base_letters(F.trim(F.col(name)))


def company_spellings(movies: DataFrame) -> DataFrame:
    """Each production company text with the most used spelling of the same company.

    Equal counts go to the spelling that comes first in code point order.  Missing and blank names
    give no row.  Titles are counted per text first, so Python sees each spelling once.
    """
    name = F.col("production_company")
    texts = (
        movies.filter(F.trim(name) != "").groupBy("production_company").agg(F.count(F.lit(1)).alias("n_titles"))
        .withColumn("_key", comparable("production_company"))
    )
    companies = texts.groupBy("_key").agg(
        F.min(F.struct(-F.col("n_titles"), name)).getField("production_company").alias("company"),
        F.count(F.lit(1)).alias("n_spellings"),
    )
    return texts.join(companies, "_key").select("production_company", "company", "n_titles", "n_spellings")
