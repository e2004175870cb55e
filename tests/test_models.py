"""Model queries against brute-force fits and exact statistics on collected small data."""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pytest

from trackrecord.config import SETTINGS
from trackrecord.plans import jobs, model_jobs, report_jobs

PRED = list(SETTINGS.predictors)


@pytest.fixture(scope="module")
def frame(spark, mid_dir):
    return model_jobs.model_frame(spark, mid_dir).toPandas()


def is_test(title_id: str) -> bool:
    return hashlib.md5(f"123:{title_id}".encode("utf-8")).hexdigest() < "547ae147"


def train_rows(frame, t):
    f = frame[(frame.roi_threshold == t) & (frame.year <= 2018)]
    return f[~f.imdb_title_id.map(is_test)]


def newton_logit(x, y, penalty, iters=100):
    """Minimises log-loss + 0.5 * sum(penalty * w**2) by Newton steps."""
    w = np.zeros(x.shape[1])
    for _ in range(iters):
        p = 1.0 / (1.0 + np.exp(-(x @ w)))
        grad = x.T @ (p - y) + penalty * w
        hess = (x * (p * (1 - p))[:, None]).T @ x + np.diag(penalty)
        step = np.linalg.solve(hess, grad)
        w -= step
        if np.max(np.abs(step)) < 1e-12:
            break
    return w, hess


def test_model_frame_is_complete_cases(frame):
    assert not frame[PRED + ["success_flag", "year"]].isna().any().any()
    assert set(frame.roi_threshold) == {0, 55, 100}
    assert not frame.duplicated(["roi_threshold", "imdb_title_id"]).any()


def test_split_follows_md5(spark, mid_dir):
    split = model_jobs.train_test_split(spark, mid_dir).toPandas()
    assert (split.part == split.imdb_title_id.map(lambda i: "test" if is_test(i) else "train")).all()
    share = (split.part == "test").mean()
    assert 0.2 < share < 0.45


def test_penalised_logistic_matches_newton(spark, mid_dir, frame):
    got = model_jobs.logistic_fit(spark, mid_dir).toPandas()
    for t in (0, 55, 100):
        tr = train_rows(frame, t)
        x = np.column_stack([np.ones(len(tr)), tr[PRED].to_numpy(float)])
        w, _ = newton_logit(x, tr.success_flag.to_numpy(float), np.array([0.0] + [1.0] * len(PRED)))
        want = dict(zip(["intercept"] + PRED, w))
        rows = got[got.roi_threshold == t]
        assert set(rows.term) == set(want)
        for term, coef in zip(rows.term, rows.coef):
            assert math.isclose(coef, want[term], rel_tol=1e-4, abs_tol=1e-6), (t, term, coef, want[term])


def test_unpenalised_logit_matches_newton(spark, mid_dir, frame):
    got = model_jobs.logit_coefficients(spark, mid_dir).toPandas()
    for t in (0, 55, 100):
        tr = train_rows(frame, t)
        x = tr[PRED].to_numpy(float)
        w, hess = newton_logit(x, tr.success_flag.to_numpy(float), np.zeros(len(PRED)))
        se = np.sqrt(np.diag(np.linalg.inv(hess)))
        rows = got[got.roi_threshold == t].set_index("feature")
        if rows.coef.isna().all():
            continue  # separated data: no finite maximum
        for i, name in enumerate(PRED):
            assert math.isclose(rows.loc[name, "coef"], w[i], rel_tol=1e-4, abs_tol=1e-6)
            assert math.isclose(rows.loc[name, "se"], se[i], rel_tol=1e-3, abs_tol=1e-6)
            z = w[i] / se[i]
            assert math.isclose(rows.loc[name, "z"], z, rel_tol=1e-3, abs_tol=1e-5)
            assert math.isclose(rows.loc[name, "p"], math.erfc(abs(z) / math.sqrt(2)), rel_tol=1e-3, abs_tol=1e-6)


def test_significant_predictors_follow_p_values(spark, mid_dir):
    coefs = model_jobs.logit_coefficients(spark, mid_dir).toPandas()
    sig = model_jobs.significant_predictors(spark, mid_dir).toPandas()
    want = coefs[coefs.p < 0.05]
    assert list(sig.columns) == ["roi_threshold", "feature", "coef", "p"]
    assert set(zip(sig.roi_threshold, sig.feature)) == set(zip(want.roi_threshold, want.feature))


def test_accuracy_agrees_with_confusion(spark, mid_dir):
    acc = model_jobs.accuracy(spark, mid_dir).toPandas()
    conf = model_jobs.confusion_matrix(spark, mid_dir).toPandas()
    assert len(acc) == 6
    for r in acc.itertuples():
        cells = conf[(conf.roi_threshold == r.roi_threshold) & (conf.split == r.split)]
        assert cells.n.sum() == r.n
        right = cells[cells.actual == cells.predicted].n.sum()
        assert math.isclose(r.accuracy, 100.0 * right / r.n, rel_tol=1e-9)


def test_roi_quantiles_within_rank_bound(spark, mid_dir):
    got = report_jobs.approx_roi_quantiles(spark, mid_dir).toPandas().set_index("year")
    clean = jobs.clean_titles(spark, mid_dir).select("year", "pct_profitable").toPandas()
    for year, grp in clean.groupby("year"):
        vals = np.sort(grp.pct_profitable.to_numpy())
        n = len(vals)
        assert got.loc[year, "n"] == n
        bound = max(1.0, 0.01 * n)
        for q, col in ((0.25, "q25"), (0.5, "q50"), (0.75, "q75"), (0.9, "q90")):
            target = math.ceil(q * n)
            ranks = np.nonzero(vals == got.loc[year, col])[0] + 1
            assert len(ranks) and np.min(np.abs(ranks - target)) <= bound, (year, col)


def test_distinct_people_estimate(spark, mid_dir):
    got = report_jobs.approx_distinct_people(spark, mid_dir).toPandas()
    credits = jobs.normalize_credits(spark, mid_dir).toPandas()
    clean = jobs.clean_titles(spark, mid_dir).select("imdb_title_id", "year").toPandas()
    pairs = credits.merge(clean, on="imdb_title_id")
    exact = pairs.groupby(["year", "category"]).agg(n_credits=("imdb_name_id", "size"),
                                                      people=("imdb_name_id", "nunique")).reset_index()
    m = got.merge(exact, on=["year", "category"], suffixes=("", "_x"))
    assert len(m) == len(exact) == len(got)
    assert (m.n_credits == m.n_credits_x).all()
    assert (m.n_people <= m.n_credits).all()
    close = (np.abs(m.n_people - m.people) <= 0.05 * m.people)
    assert close.mean() >= 0.95
