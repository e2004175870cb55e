"""Drift, score bands, the rolling backtest and name spellings against plain computations."""

from __future__ import annotations

import numpy as np
import pytest

from tests.test_model_evals import fit_logistic, score
from trackrecord.config import SETTINGS
from trackrecord.operators.spellings import company_spellings
from trackrecord.plans import jobs, model_jobs

PRED = list(SETTINGS.predictors)


def test_holdout_drift_counts_every_title_once(spark, mid_dir):
    frame = model_jobs.model_frame(spark, mid_dir).toPandas()
    frame["split"] = np.where(frame.year > SETTINGS.holdout_after_year, "holdout", "development")
    got = model_jobs.holdout_drift(spark, mid_dir).toPandas()
    assert len(got) == 3 * len(PRED) * 2 * 10
    for (t, name, split), bins in got.groupby(["roi_threshold", "predictor", "split"]):
        both = frame[frame.roi_threshold == t]
        values = both[both.split == split][name]
        low, high = both[name].min(), both[name].max()
        place = np.minimum(np.floor(10 * (values - low) / (high - low) + 1e-9), 9).astype(int)
        assert bins.sort_values("bin").n.tolist() == np.bincount(place, minlength=10).tolist()
        assert (bins.split_n == len(values)).all()
        assert bins.split_mean.iloc[0] == pytest.approx(values.mean(), abs=1e-6)


def test_score_bands_pool_the_scored_titles(spark, mid_dir):
    scores = model_jobs.predict_scores(spark, mid_dir).toPandas()
    got = model_jobs.score_bands(spark, mid_dir).toPandas().set_index(["roi_threshold", "band"])
    assert len(got) == 30
    for t in SETTINGS.thresholds:
        rows = scores[scores.roi_threshold == t].merge(jobs.clean_titles(spark, mid_dir, t).toPandas(), on="imdb_title_id")
        assert got.loc[t].n.sum() == len(rows) > 0
        bands = np.minimum(np.floor(10 * rows.probability), 9)
        for band in range(10):
            want, row = rows[bands == band], got.loc[(t, band)]
            assert (row.n, row.num_success) == (len(want), want.success_flag.sum())
            if len(want):
                budget = want.budget.sum()
                assert row.avg_probability == pytest.approx(want.probability.mean())
                assert row.pct_profitable == pytest.approx(100 * (want.worldwide_gross_income.sum() - budget) / budget)
            else:
                assert np.isnan(row.avg_probability) and np.isnan(row.pct_profitable)


def test_rolling_backtest_learns_from_earlier_years_alone(spark, mid_dir):
    frame = jobs.feature_table_year_grain(spark, mid_dir).toPandas().dropna(subset=PRED)
    got = model_jobs.rolling_backtest(spark, mid_dir).toPandas().set_index("year")
    want = [y for y in sorted(frame.year.unique()) if frame[frame.year < y].success_flag.nunique() == 2]
    assert sorted(got.index) == want
    for year in want:
        past, now, row = frame[frame.year < year], frame[frame.year == year], got.loc[year]
        assert (row.n_train, row.n) == (len(past), len(now))
        chance = score(now, PRED, fit_logistic(past, PRED))
        close = int((abs(chance - 0.5) < 1e-4).sum())  # titles that may fall on either side
        assert abs(row.tp + row.fp - (chance > 0.5).sum()) <= close
        assert abs(row.tp - ((chance > 0.5) & (now.success_flag == 1)).sum()) <= close
        assert row.accuracy == pytest.approx(100 * (row.tn + row.tp) / row.n)


def test_spellings_differ_in_case_accents_and_outer_spaces_only(spark):
    # Made-up company names.
    texts = ["Éclair Films", "Éclair Films", "eclair films ", "ECLAIR FILMS", "Éclair Films", "Eclair  Films",
             "Eclair-Films", "Groß", "GROSS", "", "  ", None]
    rows = company_spellings(spark.createDataFrame([(t,) for t in texts], "production_company string")).collect()
    got = {r.production_company: (r.company, r.n_titles, r.n_spellings) for r in rows}
    assert got == {
        "Éclair Films": ("Éclair Films", 2, 4), "eclair films ": ("Éclair Films", 1, 4),
        "ECLAIR FILMS": ("Éclair Films", 1, 4), "Éclair Films": ("Éclair Films", 1, 4),
        "Eclair  Films": ("Eclair  Films", 1, 1), "Eclair-Films": ("Eclair-Films", 1, 1),
        "Groß": ("GROSS", 1, 2), "GROSS": ("GROSS", 1, 2),
    }
