"""What a build writes on the way to the features."""

from __future__ import annotations

import pytest

from trackrecord.config import SETTINGS
from trackrecord.operators import cleaning
from trackrecord.operators.modelling import model_frame
from trackrecord.plans import jobs
from trackrecord.plans.build import Build
from trackrecord.plans.models import ModelLab
from trackrecord.runtime import stage_root
from trackrecord.sources.raw import FilmTables
from trackrecord.sources.stages import StageStore


def test_features_leave_credits_and_their_weights_unwritten(spark, small_dir):
    build = Build(spark, small_dir, SETTINGS.thresholds)
    assert build.features().count() == build.store.rows_written["features"] > 0
    assert not {"credits_clean", "artist_movie_success_weight"} & build.store.rows_written.keys()


def test_model_frame_stores_no_texts_and_each_title_and_credit_once(spark, small_dir):
    build = Build(spark, small_dir, SETTINGS.thresholds)
    frame = ModelLab(spark, small_dir, build=build).frame()
    written = build.store.rows_written
    assert not {"features", "movies_clean", "artist_movie_success_rate"} & written.keys()
    assert written["clean_titles"] == build.labelled_titles().count() / len(SETTINGS.thresholds)
    assert written["career_totals"] == build.career_rows().count() / len(SETTINGS.thresholds)
    assert frame.count() == model_frame(build.features()).count() > 0


def test_export_writes_the_features_as_csv_alone(spark, small_dir, tmp_path):
    _, counts = jobs.export_features_to(spark, str(tmp_path), FilmTables.load(spark, small_dir))
    assert {r.roi_threshold for r in counts.collect() if r.n_rows > 0} == set(SETTINGS.thresholds)
    assert not StageStore(spark, stage_root(spark, str(tmp_path))).exists("features")


@pytest.mark.parametrize("broadcast", [True, False])
def test_only_credits_on_clean_titles_reach_the_careers(spark, small_dir, monkeypatch, broadcast):
    if not broadcast:
        monkeypatch.setattr("trackrecord.plans.build.BROADCAST_MAX_ROWS", 0)
    build = Build(spark, small_dir)
    clean = {r[0] for r in build.clean_base().select("imdb_title_id").collect()}
    want = {tuple(r) for r in cleaning.normalize_credits(build.tables.title_principals).collect() if r.imdb_title_id in clean}
    got = [tuple(r) for r in build._credits_by_title().collect()]
    assert len(got) == len(want) and set(got) == want


def test_features_store_careers_without_names_and_dates(spark, small_dir):
    build = Build(spark, small_dir)
    build.feature_rows()
    assert "artist_movie_success_rate" not in build.store.rows_written
    assert not {"name", "date_published", "budget"} & set(build.store.read("career_totals").columns)
    assert {"name", "date_published"} <= set(build.artist_movie_success_weight().columns)
