"""Relations that must hold between the jobs' results."""

from __future__ import annotations

from pyspark.sql import functions as F

from tests.frames import assert_same_rows
from trackrecord.plans import jobs, model_jobs, report_jobs
from trackrecord.sources.raw import read_raw

WEIGHTS = ["actor_weight", "director_weight", "writer_weight", "composer_weight",
           "producer_weight", "genre_weight", "production_co_weight"]


def test_rejects_and_clean_titles_add_up(spark, odd_dir):
    rejects = jobs.clean_titles_rejects(spark, odd_dir).agg(F.sum("n")).collect()[0][0]
    clean = jobs.clean_titles(spark, odd_dir).count()
    assert rejects + clean == read_raw(spark, odd_dir, "movies").count()


def test_group_counts_reconcile(spark, odd_dir):
    rows = report_jobs.reconcile_counts(spark, odd_dir).collect()
    assert {r.grouping for r in rows} == {"genre", "production_company"}
    assert all(r.ok for r in rows)


def test_filled_weights_equal_feature_weights(spark, small_dir):
    filled = jobs.fill_missing_weights(spark, small_dir).select("imdb_title_id", *WEIGHTS).toPandas()
    feats = jobs.feature_table(spark, small_dir).select("imdb_title_id", *WEIGHTS).toPandas()
    assert_same_rows(filled, feats)


def test_sweep_at_100_is_the_feature_table(spark, small_dir):
    sweep = jobs.threshold_sweep(spark, small_dir)
    assert {r[0] for r in sweep.select("roi_threshold").distinct().collect()} == {0, 55, 100}
    at_100 = sweep.filter(F.col("roi_threshold") == 100).drop("roi_threshold").toPandas()
    assert_same_rows(at_100, jobs.feature_table(spark, small_dir).toPandas())


def test_year_grain_weights_use_earlier_years_only(spark, small_dir):
    feats = jobs.feature_table_year_grain(spark, small_dir).select("imdb_title_id", "genre", "year", "genre_weight")
    prior = jobs.genre_prior_by_year(spark, small_dir)
    j = feats.join(prior, ["genre", "year"]).select(
        "genre_weight", F.coalesce("prior_rate", F.lit(0.0)).alias("want")).toPandas()
    assert len(j) == feats.count()
    assert ((j.genre_weight - j.want).abs() < 1e-12).all()


def test_feature_checks_pass(spark, small_dir):
    rows = model_jobs.feature_checks(spark, small_dir, fail=False).collect()
    assert rows and all(r["ok"] for r in rows)


def test_rebuild_is_repeatable(spark, small_dir):
    first = {r.stage: r.n_rows for r in jobs.rebuild_stages(spark, small_dir).collect()}
    second = {r.stage: r.n_rows for r in jobs.rebuild_stages(spark, small_dir).collect()}
    assert first == second
    assert first["features"] == jobs.feature_table(spark, small_dir).count()


def test_rebuild_reports_each_result_stage(spark, small_dir):
    rows = jobs.rebuild_stages(spark, small_dir).collect()
    assert [r.stage for r in rows] == [
        "movies_clean", "credits_clean", "artist_movie_success_rate", "artist_movie_success_weight",
        "movie_success_weights", "genre_success_rate", "production_co_success_rate", "features"]
    counts = {r.stage: r.n_rows for r in rows}
    assert counts["movies_clean"] == jobs.clean_titles(spark, small_dir).count()
    assert counts["credits_clean"] == jobs.normalize_credits(spark, small_dir).count()
    assert counts["artist_movie_success_weight"] == jobs.artist_weights(spark, small_dir).count()
    assert counts["movie_success_weights"] == jobs.pivot_role_weights(spark, small_dir).count()
    assert counts["production_co_success_rate"] == jobs.company_year_rate(spark, small_dir).count()
