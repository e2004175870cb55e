"""Report, profile and drill-down jobs over a folder of raw film tables.

Each job takes ``(spark, base_dir)`` like those in ``plans.jobs``.  Drill-down
lookups filter only after the full history is built, so a title's weights
always come from every title, never from the matches alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackrecord.config import SETTINGS
from trackrecord.operators import groups, profiling, reports, spellings, teams
from trackrecord.operators.modelling import model_frame as _model_frame
from trackrecord.plans.build import Build
from trackrecord.plans.jobs import _one
from trackrecord.sources.raw import FilmTables

T_DEFAULT = SETTINGS.default_threshold


# --------------------------------------------------------------------- returns
def artist_profitability(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lifetime gross, budget and return per person and role (the ``artists`` stage)."""
    b = Build(spark, base_dir)
    df = reports.artist_profitability(b.credits_clean(), b.clean_base(), b.tables.names)
    return b.store.write("artists", df)


def role_year_roi(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean and population deviation of lifetime artist return per year and artist role."""
    b = Build(spark, base_dir)
    artists = reports.artist_profitability(b.credits_clean(), b.clean_base(), b.tables.names)
    return reports.role_year_roi(b.credits_clean(), b.clean_base(), artists)


def genre_year_roi(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean, spread and quartiles of title return per year and genre list."""
    return reports.genre_year_roi(Build(spark, base_dir).clean_base())


def role_roi_baseline(spark: SparkSession, base_dir: str) -> DataFrame:
    """Year-to-date return baseline per role (the ``pct_profitable_year`` stage)."""
    b = Build(spark, base_dir)
    artists = b.store.write("artists", reports.artist_profitability(
        b.credits_clean(), b.clean_base(), b.tables.names))
    yearly = reports.role_year_roi(b.credits_clean(), b.clean_base(), artists)
    out = b.store.write("pct_profitable_year", reports.role_roi_baseline(yearly))
    return out.orderBy("category", "year")


def reconcile_counts(spark: SparkSession, base_dir: str, threshold: int = T_DEFAULT) -> DataFrame:
    """Genre and company group counts checked against the number of clean titles."""
    b = Build(spark, base_dir, [threshold])
    clean = b.movies_clean()
    return reports.reconcile(b.genre_success_rate(), clean, "genre").unionByName(
        reports.reconcile(b.production_co_success_rate(), clean, "production_company"))


# ----------------------------------------------------------------------- teams
def audience_record(spark: SparkSession, base_dir: str, threshold: int = T_DEFAULT) -> DataFrame:
    """Each feature-table title's ratings, and how audiences rated its team's earlier films."""
    b = Build(spark, base_dir, [threshold])
    return teams.audience_record(b.features(), b.artist_movie_success_rate(), b.tables.ratings)


def repeat_collaborations(spark: SparkSession, base_dir: str, threshold: int = T_DEFAULT) -> DataFrame:
    """Pairs of people who made several clean titles together, with their joint record."""
    b = Build(spark, base_dir, [threshold])
    return teams.repeat_collaborations(b.artist_movie_success_rate(), b.movies_clean(), b.tables.names)


def company_spellings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which production company names are spellings of one company, over all raw titles."""
    return spellings.company_spellings(FilmTables.load(spark, base_dir).movies)


# --------------------------------------------------------------------- lookups
def title_lookup(spark: SparkSession, base_dir: str, title: str | None = None,
                 threshold: int = T_DEFAULT) -> DataFrame:
    """Feature rows whose original title equals ``title`` ignoring letter case.

    Without a title, looks up the upper-cased original title of the first
    feature row by id, which shows the case-insensitive match.
    """
    features = _one(Build(spark, base_dir, [threshold]).features())
    if title is None:
        first = features.orderBy("imdb_title_id").select("original_title").limit(1).collect()
        title = first[0][0].upper() if first and first[0][0] is not None else ""
    return reports.lookup_equal(features, "original_title", title)


def title_credit_weights(spark: SparkSession, base_dir: str, title_id: str | None = None,
                         threshold: int = T_DEFAULT) -> DataFrame:
    """The per-credit weights behind one title, computed on the whole input.

    Without an id, takes the weighted title with the smallest id.
    """
    weights = _one(Build(spark, base_dir, [threshold]).artist_movie_success_weight())
    if title_id is None:
        first = weights.agg(F.min("imdb_title_id")).collect()[0][0]
        title_id = first or ""
    return weights.filter(F.col("imdb_title_id") == F.lit(title_id))


def company_prefix_lookup(spark: SparkSession, base_dir: str, prefix: str | None = None,
                          threshold: int = T_DEFAULT) -> DataFrame:
    """Yearly history of the companies whose names start with ``prefix``, ignoring case.

    Without a prefix, uses the lower-cased first word of the first named
    company in text order.
    """
    rates = Build(spark, base_dir, [threshold]).production_co_success_rate()
    prior = _one(groups.group_prior_by_year(rates, *groups.COMPANY))
    if prefix is None:
        first = prior.filter(F.col("production_company") != "").agg(F.min("production_company")).collect()[0][0]
        prefix = (first or "").split(" ")[0].lower()
    return reports.lookup_prefix(prior, "production_company", prefix)


def genre_history_lookup(spark: SparkSession, base_dir: str, genre: str | None = None,
                         threshold: int = T_DEFAULT) -> DataFrame:
    """One whole genre list's yearly rate and earlier-year mean, matched ignoring case.

    Without a genre, uses the lower-cased genre list of the first clean title.
    """
    b = Build(spark, base_dir, [threshold])
    prior = _one(groups.group_prior_by_year(b.genre_success_rate(), *groups.GENRE))
    if genre is None:
        first = b.clean_base().orderBy("imdb_title_id").select("genre").limit(1).collect()
        genre = (first[0][0] or "").lower() if first else ""
    return reports.lookup_equal(prior, "genre", genre)


def preview_titles(spark: SparkSession, base_dir: str, threshold: int = T_DEFAULT) -> DataFrame:
    """The five feature rows with the smallest title ids, in that order."""
    return reports.preview(_one(Build(spark, base_dir, [threshold]).features()))


# -------------------------------------------------------------------- profiles
def table_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Shape and column types of the raw tables and of the feature table at 100 percent."""
    tables = FilmTables.load(spark, base_dir)
    features = _one(Build(spark, base_dir, [100]).features())
    return profiling.table_profile(spark, {
        "movies": tables.movies, "title_principals": tables.title_principals,
        "names": tables.names, "ratings": tables.ratings, "features": features,
    })


def class_balance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Titles per label at each threshold: clean, with weights, and complete cases."""
    b = Build(spark, base_dir, SETTINGS.thresholds)
    features = b.feature_labels()
    return profiling.class_balance(spark, {
        "clean": b.labelled_titles(), "features": features, "complete": _model_frame(features),
    }, b.thresholds)


def null_profile(spark: SparkSession, base_dir: str, threshold: int = T_DEFAULT) -> DataFrame:
    """Missing values per feature-table column (NULL, or NaN in doubles)."""
    return profiling.null_profile(_one(Build(spark, base_dir, [threshold]).features()))


def pairwise_density(spark: SparkSession, base_dir: str) -> DataFrame:
    """Scatter-matrix data: per-label binned counts for every pair of predictors."""
    features = Build(spark, base_dir, SETTINGS.thresholds).feature_labels()
    return profiling.pairwise_density(_model_frame(features), SETTINGS.predictors)


def approx_distinct_people(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact credits and estimated distinct people per year and role on clean titles."""
    b = Build(spark, base_dir)
    return profiling.approx_distinct_people(b.credits_clean(), b.clean_base())


def approx_roi_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact count and approximate return quartiles and 90th percentile per year."""
    return profiling.approx_roi_quantiles(Build(spark, base_dir).clean_base())
