"""Films not yet released: their track-record weights, and their chance to reach the return threshold.

Everything is built from titles dated before a cut-off, so nothing that happened later, such as the
gross of a film released since, can reach a weight, a model or a score.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackrecord.config import SETTINGS
from trackrecord.functions import blank_as_empty, is_missing, zscore
from trackrecord.operators import groups, weights
from trackrecord.operators import modelling as M
from trackrecord.operators.spellings import comparable
from trackrecord.plans.build import Build
from trackrecord.runtime import stage_root, write_once
from trackrecord.sources.raw import FilmTables
from trackrecord.sources.stages import StageStore

TITLE, PERSON, ROLE = "imdb_title_id", "imdb_name_id", "category"
CUT_OFF = "2019"


def known_titles(spark: SparkSession, base_dir: str, cut_off: str, thresholds: Sequence[int]) -> tuple[Build, DataFrame]:
    """A build from the titles dated before ``cut_off``, and the unreleased films from then on."""
    tables = FilmTables.load(spark, base_dir)
    dated = F.col("date_published")
    store = StageStore(spark, f"{stage_root(spark, base_dir)}/before-{cut_off}")
    build = Build(spark, base_dir, thresholds, year_grain=True, store=store,
                  tables=replace(tables, movies=tables.movies.filter(dated < cut_off)))
    films = tables.movies.filter(
        (dated >= cut_off) & F.lower("country").contains(SETTINGS.country_text)
        & is_missing("usa_gross_income") & is_missing("worlwide_gross_income"))
    return build, films


def raw_credits(build: Build, films: DataFrame) -> DataFrame:
    """The normalised credits of ``films`` in the raw tables, without a pass of all other credits through a shuffle."""
    titles = write_once(films.select(TITLE), "film-ids")
    return build.credits_of(titles, titles.count())


def film_credits(build: Build, films: DataFrame, credits: DataFrame | None = None) -> DataFrame:
    """``success_weight`` of each credit of ``films`` per threshold, from the histories in ``build``.

    A credit weighs the person's mean success rate, standardised by the role's mean and deviation
    over all years. ``credits`` (title, person and role) defaults to those of the raw tables.
    """
    thresholds = F.explode(F.array(*(F.lit(t) for t in build.thresholds))).alias("roi_threshold")
    credits = raw_credits(build, films) if credits is None else credits
    career = build.career_rows().groupBy("roi_threshold", PERSON).agg(F.avg("success_rate").alias("_rate"))
    role = build.role_year_success().groupBy("roi_threshold", ROLE).agg(F.avg("avg_success").alias("_mean"), F.avg("std_success").alias("_sd"))
    people = build.tables.names.select(PERSON).distinct()
    return (
        credits.select(TITLE, PERSON, ROLE).join(films.select(TITLE, thresholds), TITLE).join(people, PERSON)
        .join(career, ["roi_threshold", PERSON], "left").join(F.broadcast(role), ["roi_threshold", ROLE], "left")  # a row per role
        .withColumn("success_weight", zscore("_rate", "_mean", "_sd", SETTINGS.zero_sd))
        .select("roi_threshold", TITLE, PERSON, ROLE, "success_weight")
    )


def film_weights(build: Build, films: DataFrame, credits: DataFrame | None = None) -> DataFrame:
    """The seven weights of ``films`` per threshold.

    Roles weigh the mean of their ``film_credits``; a film's genre and company weigh their mean yearly rate.
    """
    thresholds = F.explode(F.array(*(F.lit(t) for t in build.thresholds))).alias("roi_threshold")
    roles = weights.pivot_role_weights(film_credits(build, films, credits))
    out = films.select(TITLE, "title", "date_published", "genre", blank_as_empty("production_company").alias("production_company"), thresholds)
    out = out.join(roles, ["roi_threshold", TITLE], "left")
    for (key, rate), stage, name in ((groups.GENRE, build.genre_success_rate(), "genre_weight"),
                                     (groups.COMPANY, build.production_co_success_rate(), "production_co_weight")):
        mean = stage.groupBy("roi_threshold", key).agg(F.avg(rate).alias(name))
        out = out.join(mean, ["roi_threshold", key], "left").withColumn(name, F.coalesce(name, F.lit(0.0)))
    return out.select("roi_threshold", TITLE, "title", "date_published", *weights.WEIGHT_COLUMNS)


def unreleased_features(spark: SparkSession, base_dir: str, threshold: int = SETTINGS.default_threshold, cut_off: str = CUT_OFF) -> DataFrame:
    """Track-record weights of unreleased films, as known at the cut-off."""
    return film_weights(*known_titles(spark, base_dir, cut_off, [threshold])).drop("roi_threshold")


def fitted_models(build: Build) -> dict[int, M.LinearModel]:
    """The model of each threshold, fitted on the known titles; thresholds that all or no titles reach have none."""
    frame = build.store.write("model_frame", M.model_frame(build.feature_rows(), SETTINGS.predictors), partition_by=["roi_threshold"])
    sets = {str(t): F.col("roi_threshold") == t for t in build.thresholds}
    fits = M.fit_logistics(frame, sets, [M.Problem(name, SETTINGS.predictors) for name in sets])
    return {t: fit for t, fit in zip(build.thresholds, fits) if fit is not None and math.isfinite(fit.intercept)}


def scored(weighted: DataFrame, models: dict[int, M.LinearModel]) -> DataFrame:
    """``roi_threshold, imdb_title_id, title, probability, prediction`` of films with their weights."""
    chance = F.lit(None).cast("double")
    for t, model in models.items():
        chance = F.when(F.col("roi_threshold") == t, model.probability()).otherwise(chance)
    return weighted.withColumn("probability", chance).select(
        "roi_threshold", TITLE, "title", "probability",
        F.when(F.col("probability").isNotNull(), (F.col("probability") > 0.5).cast("int")).alias("prediction"))


def score_unreleased(spark: SparkSession, base_dir: str, cut_off: str = CUT_OFF) -> DataFrame:
    """The chance of each unreleased film to reach each return threshold.

    The model is fitted on known titles whose genre and company weights use earlier years only. A
    film without one of the six predictors has no score.
    """
    build, films = known_titles(spark, base_dir, cut_off, SETTINGS.thresholds)
    return scored(film_weights(build, films), fitted_models(build))


def score_breakdown(spark: SparkSession, base_dir: str, cut_off: str = CUT_OFF) -> DataFrame:
    """What each person, the genre and the company add to the log-odds of each unreleased film.

    The contributions of a film sum to the log-odds of its probability. The parts that no person stands for
    have an empty id and name.
    """
    build, films = known_titles(spark, base_dir, cut_off, SETTINGS.thresholds)
    models = fitted_models(build)
    terms = [(t, name.removesuffix("_weight"), float(c)) for t, model in models.items() for name, c in model.terms()]
    terms = F.broadcast(spark.createDataFrame(terms, "roi_threshold int, part string, _coef double"))  # seven per threshold
    known = write_once(raw_credits(build, films), "raw-credits")
    weighted = write_once(film_weights(build, films, known).na.drop(subset=list(SETTINGS.predictors)), "film-weights")
    whole = F.explode(F.array(
        F.struct(F.lit("genre").alias("part"), F.col("genre_weight").alias("weight")),
        F.struct(F.lit("production_co").alias("part"), F.col("production_co_weight").alias("weight")),
        F.struct(F.lit("intercept").alias("part"), F.lit(1.0).alias("weight")))).alias("_p")
    rest = weighted.select("roi_threshold", TITLE, whole).select(
        "roi_threshold", TITLE, "_p.part", F.lit("").alias(PERSON), F.lit("").alias("name"), "_p.weight", F.lit(1).alias("_n"))
    credits = write_once(film_credits(build, films, known), "film-credits")
    count = credits.groupBy("roi_threshold", TITLE, ROLE).agg(F.count(F.lit(1)).alias("_n"))
    names = build.tables.names.select(PERSON, "name").dropDuplicates([PERSON])
    people = credits.join(weighted.select("roi_threshold", TITLE), ["roi_threshold", TITLE]).join(count, ["roi_threshold", TITLE, ROLE]).join(names, PERSON)
    people = people.select("roi_threshold", TITLE, F.col(ROLE).alias("part"), PERSON, "name", F.col("success_weight").alias("weight"), "_n")
    return people.unionByName(rest).join(terms, ["roi_threshold", "part"]).select(
        "roi_threshold", TITLE, "part", PERSON, "name", "weight", (F.col("_coef") * F.col("weight") / F.col("_n")).alias("contribution"))


def people_of_names(build: Build, proposed: DataFrame) -> DataFrame:
    """Credits of ``proposed`` films (``imdb_title_id, category, name``) with the people that the names stand for.

    Names match without regard to case, accents and outer spaces. Of several people with a name, the one
    with most credits on known titles is meant, then the one with the smallest id. A name that nobody has gives no
    credit, and a person counts once per role.
    """
    history = build.career_rows().filter(F.col("roi_threshold") == build.thresholds[0])
    credits = history.groupBy(PERSON).agg(F.count(F.lit(1)).alias("_credits"))
    wanted = write_once(proposed.select(TITLE, ROLE, comparable("name").alias("_name")), "proposed-people")
    people = build.tables.names.select(PERSON, comparable("name").alias("_name")).join(wanted.select("_name").distinct(), "_name", "left_semi")
    meant = people.join(credits, PERSON, "left").groupBy("_name").agg(
        F.min(F.struct(-F.coalesce("_credits", F.lit(0)), PERSON)).getField(PERSON).alias(PERSON))
    return wanted.join(meant, "_name").select(TITLE, PERSON, ROLE).distinct()


def score_proposals(spark: SparkSession, base_dir: str, films: DataFrame, people: DataFrame, cut_off: str = CUT_OFF) -> DataFrame:
    """The chance of proposed films to reach each return threshold, from names alone.

    ``films`` has ``imdb_title_id`` (any label), ``title, genre, production_company`` and ``people`` a row per name:
    ``imdb_title_id, category, name``. Films are scored like unreleased ones, from titles dated before ``cut_off``.
    """
    build, _ = known_titles(spark, base_dir, cut_off, SETTINGS.thresholds)
    films = films.withColumn("date_published", F.lit(None).cast("string"))
    return scored(film_weights(build, films, people_of_names(build, people)), fitted_models(build))
