"""Scores of proposed films, their parts, joined company histories and feature changes."""

from __future__ import annotations

import math
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from trackrecord.operators.spellings import base_letters
from trackrecord.operators.weights import WEIGHT_COLUMNS
from trackrecord.plans import jobs, unreleased


def test_changes_bring_an_old_copy_up_to_date(spark):
    schema = "imdb_title_id string, title string, " + ", ".join(f"{c} double" for c in WEIGHT_COLUMNS)
    row = lambda k, *w: (k, "made up", *w, *[0.5] * (len(WEIGHT_COLUMNS) - len(w)))
    before = [row("same", 1.0), row("noise", 1.0), row("moved", 1.0), row("lost", 1.0), row("none", None)]
    after = [row("same", 1.0), row("noise", 1.0 + 1e-12), row("moved", 1.1), row("lost", None), row("none", None), row("late", 2.0)]
    changes = jobs.feature_changes(spark.createDataFrame(before, schema), spark.createDataFrame(after, schema)).collect()
    assert {r.imdb_title_id: r.change for r in changes} == {"moved": "changed", "lost": "changed", "late": "new"}


def test_spellings_share_one_history(spark, small_dir):
    got = {r.imdb_title_id: r for r in jobs.joined_company_weight(spark, small_dir).collect()}
    titles = jobs.clean_titles(spark, small_dir).toPandas()
    years, groups = defaultdict(list), defaultdict(list)
    for t in titles.sort_values(["year", "imdb_title_id"]).itertuples():
        company = base_letters((t.production_company or "").strip(" "))
        years[company, t.year].append(t.success_flag)
        groups[company].append(t)
    assert len(got) == len(titles)
    for company, members in groups.items():
        rates = [sum(years[company, t.year]) / len(years[company, t.year]) for t in members]
        for k, t in enumerate(members):
            row = got[t.imdb_title_id]
            assert row.production_co_weight == pytest.approx(sum(rates[:k]) / k if k else 0.0)
            assert base_letters(row.company.strip(" ")) == company and (row.production_company or "") == (t.production_company or "")


def test_names_score_like_the_people_they_stand_for(spark, small_dir):
    scores = {(r.roi_threshold, r.imdb_title_id): r.probability for r in unreleased.score_unreleased(spark, small_dir).collect()}
    parts = defaultdict(float)
    for r in unreleased.score_breakdown(spark, small_dir).collect():
        parts[r.roi_threshold, r.imdb_title_id] += r.contribution
    assert {k for k, p in scores.items() if p is not None} == set(parts) and parts
    assert all(total == pytest.approx(math.log(scores[k] / (1 - scores[k])), abs=1e-9) for k, total in parts.items())
    build, films = unreleased.known_titles(spark, small_dir, unreleased.CUT_OFF, [100])
    names = build.tables.names.select("imdb_name_id", "name")
    shared = names.groupBy(F.lower("name").alias("_n")).count().where("count > 1")
    people = build.credits_clean().join(films.select("imdb_title_id"), "imdb_title_id").join(names, "imdb_name_id")
    doubtful = {r[0] for r in people.join(shared, F.lower("name") == F.col("_n")).select("imdb_title_id").collect()}
    people = people.select("imdb_title_id", "category", F.concat(F.lit(" "), F.upper("name")).alias("name"))
    proposed = unreleased.score_proposals(spark, small_dir, films.select("imdb_title_id", "title", "genre", "production_company"), people).collect()
    assert len(proposed) == len(scores)
    for r in proposed:
        if r.imdb_title_id not in doubtful:
            want = scores[r.roi_threshold, r.imdb_title_id]
            assert r.probability == (None if want is None else pytest.approx(want, abs=1e-9))
