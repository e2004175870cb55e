"""Declared schemas of the raw film sources.

Text-sourced columns stay text: parsing and cleaning belong to the jobs, so
a raw stage can always be compared row for row with its source, with NULL
and empty text kept distinct.
"""

from __future__ import annotations

from pyspark.sql import types as T

_S = T.StringType()


def _text(*names: str) -> list[T.StructField]:
    return [T.StructField(n, _S, True) for n in names]


MOVIES = T.StructType(_text(
    "imdb_title_id", "title", "original_title", "year", "date_published", "genre",
    "duration", "country", "language", "director", "writer", "production_company",
    "actors", "description", "avg_vote", "votes", "budget", "usa_gross_income",
    "worlwide_gross_income", "metascore", "reviews_from_users", "reviews_from_critics",
))

TITLE_PRINCIPALS = T.StructType(_text(
    "imdb_title_id", "ordering", "imdb_name_id", "category", "job", "characters",
))

NAMES = T.StructType(_text(
    "imdb_name_id", "name", "birth_name", "height", "bio", "date_of_birth", "place_of_birth",
))

RATINGS = T.StructType([
    T.StructField("imdb_title_id", _S, True),
    T.StructField("weighted_average_vote", T.DoubleType(), True),
    T.StructField("total_votes", T.LongType(), True),
    T.StructField("mean_vote", T.DoubleType(), True),
    T.StructField("median_vote", T.DoubleType(), True),
    T.StructField("us_voters_rating", T.DoubleType(), True),
    T.StructField("us_voters_votes", T.LongType(), True),
    T.StructField("non_us_voters_rating", T.DoubleType(), True),
    T.StructField("non_us_voters_votes", T.LongType(), True),
])

RAW_SCHEMAS: dict[str, T.StructType] = {
    "movies": MOVIES,
    "title_principals": TITLE_PRINCIPALS,
    "names": NAMES,
    "ratings": RATINGS,
}

# Columns of the cleaned, labelled title table, in output order.
CLEAN_TITLES = T.StructType([
    T.StructField("imdb_title_id", _S), T.StructField("title", _S),
    T.StructField("original_title", _S), T.StructField("year", T.IntegerType()),
    T.StructField("date_published", _S), T.StructField("genre", _S),
    T.StructField("duration", T.IntegerType()), T.StructField("country", _S),
    T.StructField("language", _S), T.StructField("director", _S),
    T.StructField("writer", _S), T.StructField("production_company", _S),
    T.StructField("actors", _S), T.StructField("avg_vote", T.DoubleType()),
    T.StructField("votes", T.IntegerType()), T.StructField("budget", T.LongType()),
    T.StructField("usa_gross_income", T.LongType()),
    T.StructField("worldwide_gross_income", T.LongType()),
    T.StructField("pct_profitable", T.DoubleType()), T.StructField("metascore", T.DoubleType()),
    T.StructField("reviews_from_users", T.DoubleType()),
    T.StructField("reviews_from_critics", T.DoubleType()),
    T.StructField("success_flag", T.IntegerType()),
])

WEIGHT_COLUMNS = (
    "actor_weight", "director_weight", "writer_weight", "composer_weight",
    "producer_weight", "genre_weight", "production_co_weight",
)

FEATURES = T.StructType(
    list(CLEAN_TITLES.fields) + [T.StructField(c, T.DoubleType()) for c in WEIGHT_COLUMNS]
)
