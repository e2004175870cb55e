"""Report, profile and drill-down jobs against pandas computations on collected data."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.frames import assert_same_rows
from trackrecord.config import SETTINGS
from trackrecord.plans import jobs, model_jobs, report_jobs

PRED = list(SETTINGS.predictors)
ROLES = {"actor", "director", "writer", "producer", "composer", "cinematographer", "editor",
         "production_designer", "self", "archive_footage"}


@pytest.fixture(scope="module")
def raw(mid_dir):
    return {n: pd.read_parquet(f"{mid_dir}/{n}.parquet") for n in ("movies", "title_principals", "names", "ratings")}


@pytest.fixture(scope="module")
def features(spark, mid_dir):
    return jobs.feature_table(spark, mid_dir).toPandas()


def test_credit_quality_report(spark, mid_dir, raw):
    tp = raw["title_principals"]
    cat = tp.category.fillna("")
    norm = cat.str.replace("\r", "", regex=False).replace("actress", "actor")
    want = {
        "carriage_return": int(cat.str.contains("\r", regex=False).sum()),
        "repeated_line": int(tp.duplicated(keep="first").sum()),
        "unknown_title": int((~tp.imdb_title_id.isin(raw["movies"].imdb_title_id)).sum()),
        "unknown_person": int((~tp.imdb_name_id.isin(raw["names"].imdb_name_id)).sum()),
        "unknown_role": int((~norm.isin(ROLES)).sum()),
    }
    got = {r.problem: r.n for r in jobs.credit_quality_report(spark, mid_dir).collect()}
    assert got == want


def test_career_rate_over_100(spark, mid_dir):
    career = jobs.career_history(spark, mid_dir)
    got = jobs.career_rate_over_100(spark, mid_dir)
    assert got.columns == ["imdb_name_id", "imdb_title_id", "category", "date_published",
                           "movie_num", "num_success", "success_rate"]
    want = career.filter(F.col("success_rate") > 100).select(*got.columns)
    assert_same_rows(got.toPandas(), want.toPandas())


def test_ingest_counts_every_line(spark, mid_dir, raw):
    got = {r.table_name: r.n_rows for r in jobs.ingest_raw_tables(spark, mid_dir).collect()}
    assert got == {n: len(df) for n, df in raw.items()}


def test_table_profile(spark, mid_dir, raw, features):
    got = report_jobs.table_profile(spark, mid_dir).toPandas()
    for name, df in list(raw.items()) + [("features", features)]:
        rows = got[got.table_name == name].sort_values("position")
        assert list(rows.column_name) == list(df.columns)
        assert (rows.n_rows == len(df)).all() and (rows.n_cols == df.shape[1]).all()
    feats = got[got.table_name == "features"].set_index("column_name")
    assert feats.loc["year", "dtype"] == "int" and feats.loc["budget", "dtype"] == "bigint"
    assert feats.loc["genre_weight", "dtype"] == "double" and feats.loc["title", "dtype"] == "string"


def test_class_balance(spark, mid_dir):
    got = report_jobs.class_balance(spark, mid_dir).toPandas()
    assert len(got) == 18
    sweep = jobs.threshold_sweep(spark, mid_dir).groupBy("roi_threshold", "success_flag").count().toPandas()
    frame = model_jobs.model_frame(spark, mid_dir).groupBy("roi_threshold", "success_flag").count().toPandas()
    clean = {t: jobs.clean_titles(spark, mid_dir, t).groupBy("success_flag").count().toPandas() for t in (0, 55, 100)}
    for r in got.itertuples():
        if r.stage == "clean":
            c = clean[r.roi_threshold]
        else:
            src = sweep if r.stage == "features" else frame
            c = src[src.roi_threshold == r.roi_threshold]
        want = int(c[c.success_flag == r.success_flag]["count"].sum())
        assert r.n == want, r
    succ = got[(got.stage == "clean") & (got.success_flag == 1)].sort_values("roi_threshold").n.tolist()
    assert succ == sorted(succ, reverse=True)


def test_null_profile(spark, mid_dir, features):
    got = report_jobs.null_profile(spark, mid_dir).toPandas().set_index("column_name")
    assert list(got.index) == list(features.columns)
    for col in features.columns:
        assert got.loc[col, "n_missing"] == int(features[col].isna().sum()), col
        assert bool(got.loc[col, "has_missing"]) == (got.loc[col, "n_missing"] > 0)


def test_pairwise_density(spark, mid_dir):
    got = report_jobs.pairwise_density(spark, mid_dir).toPandas()
    frame = model_jobs.model_frame(spark, mid_dir).toPandas()
    rows = []
    for t, f in frame.groupby("roi_threshold"):
        bins = {}
        for p in PRED:
            lo, hi = f[p].min(), f[p].max()
            b = np.ones(len(f), dtype=int) if hi == lo else np.minimum(
                10, 1 + np.floor(10 * (f[p].to_numpy() - lo) / (hi - lo)).astype(int))
            bins[p] = b
        for x in PRED:
            for y in PRED:
                d = pd.DataFrame({"x_bin": bins[x], "y_bin": bins[y], "success_flag": f.success_flag.to_numpy()})
                for (xb, yb, s), n in d.value_counts().items():
                    rows.append((t, x, y, xb, yb, s, n))
    want = pd.DataFrame(rows, columns=["roi_threshold", "x", "y", "x_bin", "y_bin", "success_flag", "n"])
    assert_same_rows(got[want.columns.tolist()], want)


def test_role_roi_baseline(spark, mid_dir):
    got = report_jobs.role_roi_baseline(spark, mid_dir).toPandas()
    yearly = report_jobs.role_year_roi(spark, mid_dir).toPandas().sort_values(["category", "year"])
    yearly["avg_pct_profitable"] = yearly.groupby("category").pct_profitable.transform(lambda s: s.expanding().mean())
    yearly["avg_std_profitable"] = yearly.groupby("category").std_profitable.transform(lambda s: s.expanding().mean())
    assert_same_rows(got, yearly[got.columns.tolist()])
    assert list(zip(got.category, got.year)) == sorted(zip(got.category, got.year))


def test_preview_titles(spark, mid_dir, features):
    got = report_jobs.preview_titles(spark, mid_dir).toPandas()
    assert list(got.imdb_title_id) == sorted(features.imdb_title_id)[:5]


def test_title_lookup_folds_case(spark, mid_dir, features):
    title = features.original_title.iloc[0]
    got = report_jobs.title_lookup(spark, mid_dir, title.upper()).toPandas()
    want = features[features.original_title.str.casefold() == title.upper().casefold()]
    assert sorted(got.imdb_title_id) == sorted(want.imdb_title_id)
    assert report_jobs.title_lookup(spark, mid_dir, " " + title).count() == 0


def test_title_credit_weights(spark, mid_dir):
    weights = jobs.artist_weights(spark, mid_dir)
    title = weights.agg(F.max("imdb_title_id")).collect()[0][0]
    got = report_jobs.title_credit_weights(spark, mid_dir, title).toPandas()
    want = weights.filter(F.col("imdb_title_id") == title).toPandas()
    assert_same_rows(got, want[got.columns.tolist()])
    assert report_jobs.title_credit_weights(spark, mid_dir, "tt0000000").count() == 0


def test_company_prefix_and_genre_lookups(spark, mid_dir):
    prior = jobs.company_prior_by_year(spark, mid_dir).toPandas()
    name = prior[prior.production_company != ""].production_company.iloc[0]
    prefix = name[:3].swapcase()
    got = report_jobs.company_prefix_lookup(spark, mid_dir, prefix).toPandas()
    want = prior[prior.production_company.str.casefold().str.startswith(prefix.casefold())]
    assert_same_rows(got, want[got.columns.tolist()])

    gprior = jobs.genre_prior_by_year(spark, mid_dir).toPandas()
    genre = gprior.genre.iloc[0]
    got = report_jobs.genre_history_lookup(spark, mid_dir, genre.lower()).toPandas()
    want = gprior[gprior.genre.str.casefold() == genre.casefold()]
    assert_same_rows(got, want[got.columns.tolist()])


def test_genre_year_roi_equals_a_plain_computation(spark, mid_dir):
    clean = jobs.clean_titles(spark, mid_dir).select("year", "genre", "pct_profitable").toPandas()
    want = {key: sorted(rows.pct_profitable) for key, rows in clean.groupby(["year", "genre"])}
    got = report_jobs.genre_year_roi(spark, mid_dir).collect()
    assert len(got) == len(want)
    for r in got:
        values = want[r.year, r.genre]
        n = len(values)
        assert r.num_movies == n and abs(r.avg_pct_profitable - sum(values) / n) < 1e-6
        assert [r.q25, r.q50, r.q75] == [values[-(-k * n // 4) - 1] for k in (1, 2, 3)]
        assert abs(r.std_profitable - (sum((v - r.avg_pct_profitable) ** 2 for v in values) / n) ** 0.5) < 1e-5
