"""Streams over tables that land in many files."""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import functions as F

from tests.frames import assert_same_rows
from trackrecord.operators import cleaning
from trackrecord.plans import jobs
from trackrecord.sources.raw import read_raw
from trackrecord.sources.schemas import RAW_SCHEMAS
from trackrecord.streaming import jobs as streams


def _land(spark, small_dir, folder, name, files=6):
    """The table ``name`` in ``files`` files, landed in two deliveries; returns (land one, the folder's pattern)."""
    halves = read_raw(spark, small_dir, name).randomSplit([0.5, 0.5], seed=1)
    return lambda k: halves[k].repartition(files).write.parquet(f"{folder}/{name}/{k}"), f"{folder}/{name}/*"


def _batches(state, query):
    return len([p for p in Path(state, "_progress", query, "commits").iterdir() if p.name.isdigit()])


def test_feature_stream_takes_each_delivery_as_one_batch(spark, small_dir, tmp_path):
    (movies, movie_files), (credits, credit_files) = (_land(spark, small_dir, tmp_path, n) for n in ("movies", "title_principals"))
    names, ratings = (read_raw(spark, small_dir, n) for n in ("names", "ratings"))
    for k in range(2):
        movies(k), credits(k)
        got = streams.stream_feature_table(spark, movie_files, credit_files, names, ratings, str(tmp_path / "state"))
    assert_same_rows(got.toPandas(), jobs.feature_table(spark, small_dir).toPandas())
    assert [_batches(tmp_path / "state", f"landed_{n}") for n in ("movies", "title_principals")] == [2, 2]


def test_career_stream_takes_each_delivery_as_one_batch(spark, small_dir, tmp_path):
    land, files = _land(spark, small_dir, tmp_path, "title_principals")
    clean, names = streams.static_inputs(spark, small_dir)
    for k in range(2):
        land(k)
        got = streams.stream_career_history(spark, files, str(tmp_path / "state"), clean, names)
    assert_same_rows(got.toPandas(), jobs.career_history(spark, small_dir).toPandas())
    assert _batches(tmp_path / "state", "artist_movie_success_rate") == 2


def _check_rates(spark, small_dir, tmp_path, stream, job, stage):
    land, files = _land(spark, small_dir, tmp_path, "movies")
    for k in range(2):
        land(k)
        got = stream(spark, files, str(tmp_path / "state"))
    assert_same_rows(got.toPandas(), job(spark, small_dir).toPandas())
    assert _batches(tmp_path / "state", stage) == 2


def test_company_stream_takes_each_delivery_as_one_batch(spark, small_dir, tmp_path):
    _check_rates(spark, small_dir, tmp_path, streams.stream_company_year_rate, jobs.company_year_rate, "production_co_success_rate")


def test_genre_stream_takes_each_delivery_as_one_batch(spark, small_dir, tmp_path):
    _check_rates(spark, small_dir, tmp_path, streams.stream_genre_year_rate, jobs.genre_year_rate, "genre_success_rate")


def test_credit_stream_takes_each_delivery_as_one_batch(spark, small_dir, tmp_path):
    land, files = _land(spark, small_dir, tmp_path, "title_principals")
    for k in range(2):
        land(k)
        got = streams.stream_normalize_credits(spark, files, str(tmp_path / "state"))
    assert_same_rows(got.toPandas(), jobs.normalize_credits(spark, small_dir).toPandas())
    assert _batches(tmp_path / "state", "credits_clean") == 2


def test_rates_of_titles_without_a_genre_add_up_over_deliveries(spark, small_dir, tmp_path):
    movies = read_raw(spark, small_dir, "movies").withColumn("genre", F.lit(None).cast("string"))
    for k, half in enumerate(movies.randomSplit([0.5, 0.5], seed=1)):
        half.write.parquet(f"{tmp_path}/movies/{k}")
        got = streams.stream_genre_year_rate(spark, f"{tmp_path}/movies/*", str(tmp_path / "state"))
    want = cleaning.clean_titles(movies).groupBy("year").count()
    assert sorted(got.select("year", "num_movies").collect()) == sorted(want.collect())
    assert not Path(tmp_path, "state", "_progress", "genre_success_rate", "state").exists()  # the stage holds the counts


def test_credits_delivered_again_after_a_restart_are_known_from_the_stage(spark, tmp_path):
    def land(k, *lines):
        rows = [(title, "1", person, role, None, None) for title, person, role in lines]
        spark.createDataFrame(rows, RAW_SCHEMAS["title_principals"]).coalesce(1).write.parquet(f"{tmp_path}/credits/{k}")
        got = streams.stream_normalize_credits(spark, f"{tmp_path}/credits/*", str(tmp_path / "state"))
        return sorted(map(tuple, got.collect()), key=str)

    first = [("t1", "p1", "actor"), ("t1", None, "writer")]
    assert land(0, ("t1", "p1", "actress\r"), ("t1", "p1", "actor"), ("t1", None, "writer")) == sorted(first, key=str)
    assert land(1, ("t1", None, "writer"), ("t1", "p1", "actress")) == sorted(first, key=str)
    assert land(2, ("t1", "p1", "actor"), ("t2", "p1", "actor")) == sorted([*first, ("t2", "p1", "actor")], key=str)
    assert not Path(tmp_path, "state", "_progress", "credits_clean", "state").exists()  # nothing is kept in memory between batches
