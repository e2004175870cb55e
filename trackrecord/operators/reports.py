"""Return reports per person and role, reconciliations and drill-down lookups.

The return reports are side branches of the feature build.  They
pre-aggregate before every join on a person: a person's credits collapse
to one row per (person, role) or (person, year) first, so a person with a
large share of all credits never meets a large join partner.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trackrecord.functions import roi_pct
from trackrecord.operators.careers import expanding_baseline

PERSON, TITLE, ROLE = "imdb_name_id", "imdb_title_id", "category"


def artist_profitability(credits: DataFrame, clean_base: DataFrame, names: DataFrame) -> DataFrame:
    """Lifetime gross, budget and return of the sums, per person and role (``artists``)."""
    titles = clean_base.select(TITLE, "worldwide_gross_income", "budget")
    sums = (
        credits.select(TITLE, PERSON, ROLE).join(titles, TITLE)
        .groupBy(PERSON, ROLE)
        .agg(F.sum("worldwide_gross_income").alias("worldwide_gross_income"),
             F.sum("budget").alias("budget"))
    )
    people = names.select(PERSON, "name", "birth_name").dropDuplicates([PERSON])
    return sums.join(people, PERSON).select(
        PERSON, "name", "birth_name", ROLE,
        F.col("worldwide_gross_income").cast("bigint").alias("worldwide_gross_income"),
        F.col("budget").cast("bigint").alias("budget"),
        roi_pct("worldwide_gross_income", "budget").alias("pct_profitable"),
    )


def role_year_roi(credits: DataFrame, clean_base: DataFrame, artists: DataFrame) -> DataFrame:
    """Mean and population deviation of lifetime artist return per title year and artist role.

    Each credit on a clean title pairs with every artist row of the same
    person, whatever its role.  Credits are first counted per (person,
    year); each pair then carries that count as its multiplicity, and the
    deviation is taken in a second pass around the group mean, which is
    numerically stable.  There is one mean per year and role, a few thousand
    at most, so the means are broadcast.
    """
    per_year = (
        credits.select(TITLE, PERSON).join(clean_base.select(TITLE, "year"), TITLE)
        .groupBy(PERSON, "year").agg(F.count(F.lit(1)).alias("_mult"))
    )
    pairs = per_year.join(artists.select(PERSON, ROLE, "pct_profitable"), PERSON)
    means = pairs.groupBy("year", ROLE).agg(
        F.sum("_mult").alias("n_pairs"),
        (F.sum(F.col("_mult") * F.col("pct_profitable")) / F.sum("_mult")).alias("pct_profitable"),
    )
    dev = (
        pairs.join(F.broadcast(means.select("year", ROLE, F.col("pct_profitable").alias("_mean"))), ["year", ROLE])
        .groupBy("year", ROLE)
        .agg(F.sum(F.col("_mult") * F.pow(F.col("pct_profitable") - F.col("_mean"), 2)).alias("_ss"))
    )
    return means.join(dev, ["year", ROLE]).select(
        "year", ROLE, "pct_profitable",
        F.sqrt(F.col("_ss") / F.col("n_pairs")).alias("std_profitable"),
        F.col("n_pairs").cast("bigint").alias("n_pairs"),
    )


def genre_year_roi(clean_base: DataFrame) -> DataFrame:
    """Mean, population deviation and exact quartiles of title return per year and whole genre list.

    A quartile is always a return that occurs.  Equal returns are counted before the
    shuffle, so a large genre sends one row per distinct value and task.
    """
    quartile = lambda q: F.expr(f"percentile_disc({q}) WITHIN GROUP (ORDER BY pct_profitable)")
    return clean_base.groupBy("year", "genre").agg(
        F.count(F.lit(1)).alias("num_movies"), F.avg("pct_profitable").alias("avg_pct_profitable"),
        F.stddev_pop("pct_profitable").alias("std_profitable"),
        quartile(0.25).alias("q25"), quartile(0.5).alias("q50"), quartile(0.75).alias("q75"),
    )


def role_roi_baseline(role_year: DataFrame) -> DataFrame:
    """Year-to-date means of the yearly return statistics per role (``pct_profitable_year``)."""
    return expanding_baseline(
        role_year, ROLE, "year",
        [("pct_profitable", "avg_pct_profitable"), ("std_profitable", "avg_std_profitable")],
        by=(),
    ).select("year", ROLE, "pct_profitable", "std_profitable",
             "avg_pct_profitable", "avg_std_profitable")


def reconcile(grouped: DataFrame, clean: DataFrame, grouping: str) -> DataFrame:
    """One row comparing the summed group counts with the number of clean titles."""
    g = grouped.agg(F.coalesce(F.sum("num_movies"), F.lit(0)).cast("bigint").alias("grouped"))
    t = clean.agg(F.count(F.lit(1)).alias("total"))
    g = g.withColumn("grouping", F.lit(grouping))
    t = t.withColumn("grouping", F.lit(grouping))
    return g.join(t, "grouping").select(
        "grouping", "grouped", "total", (F.col("grouped") == F.col("total")).alias("ok"))


@F.pandas_udf(T.StringType())
def _casefold(texts: pd.Series) -> pd.Series:
    return texts.str.casefold()


def case_fold(c: Column | str) -> Column:
    """Text with full Unicode case folding (``ß`` folds to ``ss``).

    Spark's ``lower`` and ``upper`` map one character at a time, so no
    built-in folds ``Straße`` and ``STRASSE`` together; this Arrow-batched
    helper applies Python's ``str.casefold``.  Accents, spaces and
    punctuation are untouched.
    """
    c = F.col(c) if isinstance(c, str) else c
    return _casefold(c)


def equal_ignoring_case(c: Column | str, text: str) -> Column:
    """Equality ignoring letter case only."""
    return case_fold(c) == F.lit(text.casefold())


def starts_with_ignoring_case(c: Column | str, prefix: str) -> Column:
    """Prefix test ignoring letter case; spaces and accents must match."""
    return F.startswith(case_fold(c), F.lit(prefix.casefold()))


def lookup_equal(df: DataFrame, col: str, text: str) -> DataFrame:
    """Rows whose ``col`` equals ``text`` ignoring case (applied after all history is built)."""
    return df.filter(equal_ignoring_case(col, text))


def lookup_prefix(df: DataFrame, col: str, prefix: str) -> DataFrame:
    return df.filter(starts_with_ignoring_case(col, prefix))


def preview(df: DataFrame, order: str = TITLE, n: int = 5) -> DataFrame:
    """The first ``n`` rows in ``order`` (a top-k, not a full sort)."""
    return df.orderBy(order).limit(n)
