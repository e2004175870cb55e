"""What the people behind a film did before, together and in the eyes of the audience."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trackrecord.config import SETTINGS
from trackrecord.functions import roi_pct

PERSON, TITLE, ROLE, DATE = "imdb_name_id", "imdb_title_id", "category", "date_published"
OWN_RATINGS = ("weighted_average_vote", "us_voters_rating", "non_us_voters_rating")


def audience_record(features: DataFrame, career: DataFrame, ratings: DataFrame,
                    roles: Sequence[str] = SETTINGS.pivot_roles) -> DataFrame:
    """Each title's own ratings, and per role the mean rating of its people's earlier titles.

    A person's record is the mean vote of the rated titles dated before this one, each counted
    once; people without such a title are left out of the role's mean.  ``career`` and
    ``features`` hold one threshold.  Votes are summed per (person, date) before the window, so a
    person takes one row per calendar day there, however many credits they have.
    """
    votes = ratings.select(TITLE, F.col("weighted_average_vote").alias("_vote"))
    earlier = Window.partitionBy(PERSON).orderBy(DATE).rowsBetween(Window.unboundedPreceding, -1)
    records = (
        career.select(PERSON, DATE, TITLE).distinct().join(votes, TITLE, "left")
        .groupBy(PERSON, DATE).agg(F.sum("_vote").alias("_sum"), F.count("_vote").alias("_rated"))
        .select(PERSON, DATE, F.try_divide(F.sum("_sum").over(earlier), F.sum("_rated").over(earlier)).alias("_record"))
    )
    team = career.select(TITLE, PERSON, ROLE, DATE).join(records, [PERSON, DATE]).groupBy(TITLE).agg(*[
        F.avg(F.when(F.col(ROLE) == role, F.col("_record"))).alias(f"{role}_rating") for role in roles
    ])
    return (
        features.select(TITLE, "year", "success_flag")
        .join(ratings.select(TITLE, *OWN_RATINGS), TITLE, "left").join(team, TITLE, "left")
        .select(TITLE, "year", "success_flag", *OWN_RATINGS, *[f"{role}_rating" for role in roles])
    )


def repeat_collaborations(career: DataFrame, labelled: DataFrame, names: DataFrame, at_least: int = 2) -> DataFrame:
    """Pairs of people with ``at_least`` titles in common, and the joint record of those titles.

    Pairs form within a title's credit list, never across a person's career, so someone with very
    many credits is spread over as many titles.  Names join only the pairs that are kept.
    """
    cast = career.select(TITLE, PERSON).distinct()
    titles = labelled.select(TITLE, "success_flag", "worldwide_gross_income", "budget")
    first = cast.join(titles, TITLE).withColumnRenamed(PERSON, "person_a")
    pairs = (
        first.join(cast.withColumnRenamed(PERSON, "person_b"), TITLE).filter(F.col("person_a") < F.col("person_b"))
        .groupBy("person_a", "person_b")
        .agg(F.count(F.lit(1)).alias("n_titles"), F.sum("success_flag").alias("num_success"),
             F.sum("worldwide_gross_income").alias("worldwide_gross_income"), F.sum("budget").alias("budget"))
        .filter(F.col("n_titles") >= at_least)
    )
    people = names.select(PERSON, "name").dropDuplicates([PERSON])
    for side in ("a", "b"):
        pairs = pairs.join(people.select(F.col(PERSON).alias(f"person_{side}"), F.col("name").alias(f"name_{side}")), f"person_{side}")
    return pairs.select("person_a", "person_b", "name_a", "name_b", "n_titles", "num_success", "worldwide_gross_income",
                        "budget", roi_pct("worldwide_gross_income", "budget").alias("pct_profitable"))
