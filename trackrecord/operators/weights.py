"""Title weight tables and the feature table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackrecord.config import SETTINGS
from trackrecord.operators.cleaning import CLEAN_COLUMNS, label
from trackrecord.sources.schemas import WEIGHT_COLUMNS

TITLE, ROLE = "imdb_title_id", "category"
ROLE_WEIGHT_COLUMNS = [f"{r}_weight" for r in SETTINGS.pivot_roles]


def role_weight(weights: DataFrame) -> DataFrame:
    """Mean credit weight and credit count per (threshold, title, role), every role present."""
    return weights.groupBy("roi_threshold", TITLE, ROLE).agg(
        F.avg("success_weight").alias("weight"),
        F.count(F.lit(1)).alias("n_credits"),
    )


def pivot_role_weights(weights: DataFrame, roles: Sequence[str] = SETTINGS.pivot_roles) -> DataFrame:
    """One row per (threshold, title) with a credit weight, the mean weight of each role as a column.

    A single aggregation with one conditional mean per role: the role list
    is given, so there is no discovery pass, and a title whose credits are
    all in other roles keeps a row of NULLs.
    """
    return weights.groupBy("roi_threshold", TITLE).agg(*[
        F.avg(F.when(F.col(ROLE) == F.lit(r), F.col("success_weight"))).alias(f"{r}_weight")
        for r in roles
    ])


def fill_missing(target: DataFrame, source: DataFrame, keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Fills ``columns`` of ``target`` from ``source`` only where the target value is NULL.

    A left join: target rows without a source row survive unchanged, and
    source rows without a target add nothing.  Filling twice changes nothing.
    """
    src = source.select(*keys, *[F.col(c).alias(f"_src_{c}") for c in columns])
    joined = target.join(src, list(keys), "left")
    return joined.select(*[
        F.coalesce(F.col(c), F.col(f"_src_{c}")).alias(c) if c in columns else F.col(c)
        for c in target.columns
    ])


def widen(pivot: DataFrame, names: Sequence[str] = ("genre_weight", "production_co_weight")) -> DataFrame:
    """Adds empty (NULL) double weight columns to the title weight table."""
    for n in names:
        pivot = pivot.withColumn(n, F.lit(None).cast("double"))
    return pivot


def title_weights(pivot: DataFrame, genre_w: DataFrame, company_w: DataFrame) -> DataFrame:
    """The seven weights per (threshold, title): role means, then genre and company merged in."""
    keys = ["roi_threshold", TITLE]
    merged = fill_missing(widen(pivot), genre_w.select(*keys, "genre_weight"), keys, ["genre_weight"])
    merged = fill_missing(merged, company_w.select(*keys, "production_co_weight"), keys, ["production_co_weight"])
    return merged.select(*keys, *WEIGHT_COLUMNS)


def feature_table(clean_base: DataFrame, weights7: DataFrame) -> DataFrame:
    """Clean titles, labelled at each threshold, with their seven weights; titles without a credit weight drop out.

    ``clean_base`` has each title once, so its long texts are shuffled once for all thresholds.
    """
    return label(clean_base.join(weights7, TITLE), F.col("roi_threshold")).select(
        "roi_threshold", *CLEAN_COLUMNS, *WEIGHT_COLUMNS,
    )
