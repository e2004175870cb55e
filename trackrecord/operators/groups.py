"""Genre and production-company track records.

One implementation serves both keys.  Group rates are plain aggregates on
clean titles.  The exported (title-grain) weight is the mean of the group's
yearly rate over the group's earlier titles in (year, title id) order.  A
window over the group would put a dominant genre in one task, so the weight
is computed in closed form instead: with S successes and N titles in the
group's earlier years and this year's rate r, the year's k-th title gets
``(S + (k - 1) * r) / (N + k - 1)``, or 0 when that denominator is 0.  S, N
and r come from a window over the small (group, year) table; k comes from
``position_within``, which splits hot groups over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trackrecord.functions import blank_as_empty
from trackrecord.operators.ordering import broadcast_if_small, position_within

TITLE = "imdb_title_id"

# key column -> (output name of the rate, key expression on clean titles)
GENRE = ("genre", "genre_success_rate")
COMPANY = ("production_company", "prod_co_success_rate")


def group_key(key: str) -> Column:
    """The grouping text: exact genre list, or company with NULL and '' as one group."""
    if key == "production_company":
        return blank_as_empty(F.col(key)).alias(key)
    return F.col(key).alias(key)


def group_year_rate(labelled: DataFrame, key: str, rate_name: str) -> DataFrame:
    """Successes, titles and success fraction per (threshold, year, group)."""
    return (
        labelled.select("roi_threshold", "year", group_key(key), "success_flag")
        .groupBy("roi_threshold", "year", key)
        .agg(F.sum("success_flag").cast("bigint").alias("num_success"),
             F.count(F.lit(1)).alias("num_movies"))
        .withColumn(rate_name, F.col("num_success") / F.col("num_movies"))
    )


def add_year_rates(parts: DataFrame, key: str, rate_name: str) -> DataFrame:
    """One rate per (threshold, year, group) from ``parts``, rates that cover different titles of a group."""
    return (
        parts.groupBy("roi_threshold", "year", key)
        .agg(F.sum("num_success").alias("num_success"), F.sum("num_movies").alias("num_movies"))
        .withColumn(rate_name, F.col("num_success") / F.col("num_movies"))
    )


def group_prior_by_year(rates: DataFrame, key: str, rate_name: str) -> DataFrame:
    """Each group's yearly rate with the plain mean of its earlier years' rates (NULL first)."""
    earlier = Window.partitionBy("roi_threshold", key).orderBy("year").rowsBetween(Window.unboundedPreceding, -1)
    return rates.select(
        "roi_threshold", key, "year", rate_name, F.avg(rate_name).over(earlier).alias("prior_rate"),
    )


def group_title_weight(clean_base: DataFrame, rates: DataFrame, key: str, rate_name: str,
                       weight_name: str, rates_rows: int | None = None) -> DataFrame:
    """Title-grain weight of every clean title, per threshold.

    ``clean_base`` is threshold-free; the title's position inside its
    (group, year) is computed once and reused for every threshold.
    ``rates_rows`` is the counted size of ``rates`` when known; it bounds
    the helper tables, which are then broadcast.
    """
    titles = clean_base.select(TITLE, "year", group_key(key))
    ranked = position_within(titles, [key, "year"], [TITLE], name="_pos", stats_rows_bound=rates_rows)
    earlier = Window.partitionBy("roi_threshold", key).orderBy("year").rowsBetween(Window.unboundedPreceding, -1)
    history = rates.select(
        "roi_threshold", key, "year", F.col(rate_name).alias("_rate"),
        F.coalesce(F.sum("num_success").over(earlier), F.lit(0)).alias("_succ_before"),
        F.coalesce(F.sum("num_movies").over(earlier), F.lit(0)).alias("_titles_before"),
    )
    history = broadcast_if_small(history, rates_rows)
    joined = ranked.join(history, [key, "year"])
    k1 = (F.col("_pos") - F.lit(1)).cast("double")
    den = F.col("_titles_before").cast("double") + k1
    weight = F.when(den > 0, (F.col("_succ_before").cast("double") + k1 * F.col("_rate")) / den).otherwise(F.lit(0.0))
    return joined.select("roi_threshold", TITLE, "year", key, weight.alias(weight_name))


def group_year_weight(clean_base: DataFrame, prior: DataFrame, key: str, weight_name: str,
                      prior_rows: int | None = None) -> DataFrame:
    """Leak-free weight: mean of the group's rates over strictly earlier years, 0 when none."""
    titles = clean_base.select(TITLE, "year", group_key(key))
    p = broadcast_if_small(prior.select("roi_threshold", key, "year", "prior_rate"), prior_rows)
    return titles.join(p, [key, "year"]).select(
        "roi_threshold", TITLE, "year", key,
        F.coalesce(F.col("prior_rate"), F.lit(0.0)).alias(weight_name),
    )
