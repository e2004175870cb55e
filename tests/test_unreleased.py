"""Weights and scores of unreleased films depend on earlier titles alone."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from trackrecord.plans import unreleased
from trackrecord.sources.schemas import RAW_SCHEMAS


@pytest.fixture(scope="module")
def changed_dir(spark, mid_dir, tmp_path_factory):
    """The same tables, but every later film that has a gross earned a made-up fortune."""
    folder = str(tmp_path_factory.mktemp("changed"))
    for name in RAW_SCHEMAS:
        table = spark.read.parquet(f"{mid_dir}/{name}.parquet")
        if name == "movies":
            gross = F.col("worlwide_gross_income")
            later = (F.col("date_published") >= unreleased.CUT_OFF) & (F.length(gross) > 0)
            table = table.withColumn("worlwide_gross_income", F.when(later, F.lit("$ 9999999999")).otherwise(gross))
        table.write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_later_films_change_no_score(spark, mid_dir, changed_dir):
    rows = [{(r.roi_threshold, r.imdb_title_id): r.probability for r in unreleased.score_unreleased(spark, d).collect()} for d in (mid_dir, changed_dir)]
    assert rows[0] and set(rows[0]) == set(rows[1])
    assert any(p is not None for p in rows[0].values())
    for key, p in rows[0].items():
        assert rows[1][key] == (None if p is None else pytest.approx(p, abs=1e-6))


def test_weights_equal_a_plain_computation(spark, mid_dir):
    build, films = unreleased.known_titles(spark, mid_dir, unreleased.CUT_OFF, [100])
    got = {r.imdb_title_id: r for r in unreleased.film_weights(build, films).collect()}
    assert len(got) == films.count()
    career = build.artist_movie_success_rate().toPandas()
    assert (career.date_published < unreleased.CUT_OFF).all()
    rate = career.groupby("imdb_name_id").success_rate.mean()
    roles = build.role_year_success().toPandas().groupby("category")[["avg_success", "std_success"]].mean()
    people = set(build.tables.names.toPandas().imdb_name_id)
    genres = build.genre_success_rate().toPandas().groupby("genre").genre_success_rate.mean()
    credits = build.credits_clean().toPandas()
    credits = credits[credits.imdb_title_id.isin(got) & credits.imdb_name_id.isin(people) & (credits.category == "actor")]
    mean, sd = roles.loc["actor"]
    weight = ((credits.imdb_name_id.map(rate) - mean) / sd).fillna(0).groupby(credits.imdb_title_id).mean()
    for film in films.collect():
        row = got[film.imdb_title_id]
        want = weight.get(film.imdb_title_id)
        assert row.actor_weight == (None if want is None else pytest.approx(want))
        assert row.genre_weight == pytest.approx(genres.get(film.genre, 0.0))


def test_only_credits_of_the_films_are_normalised(spark, small_dir):
    build, films = unreleased.known_titles(spark, small_dir, unreleased.CUT_OFF, [100])
    ids = {r.imdb_title_id for r in films.collect()}
    got = [tuple(r) for r in unreleased.film_credits(build, films).select("imdb_title_id", "imdb_name_id", "category").collect()]
    assert "credits_clean" not in build.store.rows_written
    people = {r.imdb_name_id for r in build.tables.names.collect()}
    want = {tuple(r) for r in build.credits_clean().collect() if r.imdb_title_id in ids and r.imdb_name_id in people}
    assert want and len(got) == len(want) and set(got) == want
