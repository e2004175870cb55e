"""Splits, trees, refits, scores and evaluation tables against brute-force computations."""

from __future__ import annotations

import math

import numpy as np
import pytest

from tests.test_models import PRED, is_test, newton_logit
from trackrecord.config import SETTINGS
from trackrecord.plans import model_jobs

DEPTH = {0: 2, 55: 4, 100: 4}


@pytest.fixture(scope="module")
def frame(spark, mid_dir):
    f = model_jobs.model_frame(spark, mid_dir).toPandas()
    f["split"] = np.where(f.year > 2018, "holdout", "development")
    f["part"] = np.where(f.split == "holdout", None,
                         np.where(f.imdb_title_id.map(is_test), "test", "train"))
    return f


def rows(frame, t, which):
    f = frame[frame.roi_threshold == t]
    return f[f.part == which] if which in ("train", "test") else f[f.split == which]


def fit_logistic(df, predictors):
    x = np.column_stack([np.ones(len(df)), df[predictors].to_numpy(float)])
    w, _ = newton_logit(x, df.success_flag.to_numpy(float), np.array([0.0] + [1.0] * len(predictors)))
    return w


def score(df, predictors, w):
    x = np.column_stack([np.ones(len(df)), df[predictors].to_numpy(float)])
    return 1.0 / (1.0 + np.exp(-(x @ w)))


def test_temporal_holdout(spark, mid_dir, frame):
    got = model_jobs.temporal_holdout(spark, mid_dir).toPandas()
    m = got.merge(frame[["roi_threshold", "imdb_title_id", "split"]], on=["roi_threshold", "imdb_title_id"])
    assert len(m) == len(got) == len(frame)
    assert (m.split_x == m.split_y).all()


def holds(df, rule):
    mask = np.ones(len(df), dtype=bool)
    if rule:
        for test in rule.split(" and "):
            feat, op, value = test.split(" ")
            v = df[feat].to_numpy(float)
            mask &= (v <= float(value)) if op == "<=" else (v > float(value))
    return mask


def test_tree_segments_measure_their_rules(spark, mid_dir, frame):
    got = model_jobs.tree_segments(spark, mid_dir).toPandas()
    for t, nodes in got.groupby("roi_threshold"):
        train = rows(frame, t, "train")
        by_node = nodes.set_index("node")
        assert by_node.loc["root", "n"] == len(train)
        assert nodes.depth.max() <= DEPTH[t]
        for r in nodes.itertuples():
            m = holds(train, r.rule)
            assert r.n == m.sum() and r.n_pos == int(train.success_flag.to_numpy()[m].sum()), (t, r.node)
            p = r.n_pos / r.n
            assert math.isclose(r.gini, 1 - p * p - (1 - p) ** 2, abs_tol=1e-12)
            kids = [k for k in (f"{r.node}.L", f"{r.node}.R") if k in by_node.index]
            if kids:
                assert sum(by_node.loc[k, "n"] for k in kids) == r.n


def test_reduced_model_matches_newton(spark, mid_dir, frame):
    got = model_jobs.reduced_model(spark, mid_dir).toPandas()
    for t in (0, 55, 100):
        preds = list(SETTINGS.reduced_predictors[t])
        for fit, which in (("train", "train"), ("development", "development")):
            w = dict(zip(["intercept"] + preds, fit_logistic(rows(frame, t, which), preds)))
            sub = got[(got.roi_threshold == t) & (got.fit == fit)]
            assert set(sub.term) == set(w)
            for term, coef in zip(sub.term, sub.coef):
                assert math.isclose(coef, w[term], rel_tol=1e-4, abs_tol=1e-6), (t, fit, term)


def test_logit_fit_stats(spark, mid_dir, frame):
    got = model_jobs.logit_fit_stats(spark, mid_dir).toPandas().set_index("roi_threshold")
    for t in (0, 55, 100):
        train = rows(frame, t, "train")
        x, y = train[PRED].to_numpy(float), train.success_flag.to_numpy(float)
        w, _ = newton_logit(x, y, np.zeros(len(PRED)))
        p = 1 / (1 + np.exp(-(x @ w)))
        ll = float(np.sum(y * np.log(p) + (1 - y) * np.log(1 - p)))
        m = y.mean()
        ll0 = float(y.sum() * math.log(m) + (len(y) - y.sum()) * math.log(1 - m))
        r = got.loc[t]
        assert r.n_obs == len(train)
        assert math.isclose(r.log_likelihood, ll, rel_tol=1e-6)
        assert math.isclose(r.ll_null, ll0, rel_tol=1e-9)
        assert math.isclose(r.pseudo_r2, 1 - ll / ll0, rel_tol=1e-5, abs_tol=1e-8)
        assert math.isclose(r.aic, -2 * ll + 12, rel_tol=1e-6)
        assert math.isclose(r.bic, -2 * ll + 6 * math.log(len(train)), rel_tol=1e-6)
        assert math.isclose(r.llr, 2 * (ll - ll0), rel_tol=1e-5, abs_tol=1e-6)
        assert 0 <= r.llr_p <= 1


def test_predict_scores_and_holdout(spark, mid_dir, frame):
    scores = model_jobs.predict_scores(spark, mid_dir).toPandas()
    hold = model_jobs.logistic_holdout(spark, mid_dir).toPandas().set_index(["roi_threshold", "predictors"])
    for t in (0, 55, 100):
        dev, ho = rows(frame, t, "development"), rows(frame, t, "holdout")
        for name, preds in (("full", PRED), ("reduced", list(SETTINGS.reduced_predictors[t]))):
            prob = score(ho, preds, fit_logistic(dev, preds))
            pred = (prob > 0.5).astype(int)
            y = ho.success_flag.to_numpy()
            if name == "full":
                got = scores[scores.roi_threshold == t].set_index("imdb_title_id").loc[ho.imdb_title_id]
                assert np.allclose(got.probability.to_numpy(), prob, rtol=1e-5, atol=1e-7)
                assert (got.prediction.to_numpy() == pred).all()
            r = hold.loc[(t, name)]
            assert r.n == len(ho)
            assert (r.tn, r.fp, r.fn, r.tp) == (int(((y == 0) & (pred == 0)).sum()), int(((y == 0) & (pred == 1)).sum()),
                                                int(((y == 1) & (pred == 0)).sum()), int(((y == 1) & (pred == 1)).sum()))
            assert math.isclose(r.accuracy, 100.0 * (r.tn + r.tp) / r.n)


def test_classification_report(spark, mid_dir):
    conf = model_jobs.confusion_matrix(spark, mid_dir).toPandas()
    rep = model_jobs.classification_report(spark, mid_dir).toPandas()
    for (t, split), cells in conf.groupby(["roi_threshold", "split"]):
        c = {(a, p): n for a, p, n in zip(cells.actual, cells.predicted, cells.n)}
        total = sum(c.values())
        r = rep[(rep.roi_threshold == t) & (rep.split == split)].set_index("label")
        vals = {}
        for k in (0, 1):
            tp, fp, fn = c.get((k, k), 0), c.get((1 - k, k), 0), c.get((k, 1 - k), 0)
            prec = tp / (tp + fp) if tp + fp else 0.0
            rec = tp / (tp + fn) if tp + fn else 0.0
            f1 = 2 * prec * rec / (prec + rec) if prec + rec else 0.0
            vals[k] = (prec, rec, f1, tp + fn)
            row = r.loc[str(k)]
            assert np.allclose([row.precision, row.recall, row.f1], [prec, rec, f1])
            assert row.support == tp + fn
        macro, weighted = r.loc["macro avg"], r.loc["weighted avg"]
        for i, col in enumerate(("precision", "recall", "f1")):
            assert math.isclose(macro[col], (vals[0][i] + vals[1][i]) / 2, abs_tol=1e-12)
            assert math.isclose(weighted[col], (vals[0][i] * vals[0][3] + vals[1][i] * vals[1][3]) / total, abs_tol=1e-12)
        assert (r.accuracy == (c.get((0, 0), 0) + c.get((1, 1), 0)) / total).all()


def test_tree_evaluations_follow_laws(spark, mid_dir, frame):
    for job, which in ((model_jobs.tree_test_eval, "test"), (model_jobs.tree_holdout, "holdout")):
        got = job(spark, mid_dir).toPandas().set_index("roi_threshold")
        for t in (0, 55, 100):
            f = rows(frame, t, which)
            r = got.loc[t]
            assert r.n == len(f) == r.tn + r.fp + r.fn + r.tp
            assert r.tn + r.fp == int((f.success_flag == 0).sum())
            assert math.isclose(r.accuracy, 100.0 * (r.tn + r.tp) / r.n)


def test_tree_test_predictions_are_leaf_majorities(spark, mid_dir, frame):
    segs = model_jobs.tree_segments(spark, mid_dir).toPandas()
    got = model_jobs.tree_test_eval(spark, mid_dir).toPandas().set_index("roi_threshold")
    for t, nodes in segs.groupby("roi_threshold"):
        leaves = nodes[~nodes.node.isin([n[:-2] for n in nodes.node if n != "root"])]
        test = rows(frame, t, "test")
        pred = np.full(len(test), -1)
        for leaf in leaves.itertuples():
            pred[holds(test, leaf.rule)] = 1 if leaf.n_pos * 2 > leaf.n else 0
        assert (pred >= 0).all()
        y = test.success_flag.to_numpy()
        assert got.loc[t].tp == int(((y == 1) & (pred == 1)).sum())
        assert got.loc[t].tn == int(((y == 0) & (pred == 0)).sum())


def test_model_comparison_lines_up(spark, mid_dir):
    comp = model_jobs.model_comparison(spark, mid_dir).toPandas()
    assert len(comp) == 18
    acc = model_jobs.accuracy(spark, mid_dir).toPandas().set_index(["roi_threshold", "split"])
    hold = model_jobs.logistic_holdout(spark, mid_dir).toPandas().set_index(["roi_threshold", "predictors"])
    for r in comp[comp.model == "logistic"].itertuples():
        if r.predictors == "full":
            assert math.isclose(r.accuracy, acc.loc[(r.roi_threshold, r.split), "accuracy"])
        if r.split == "holdout":
            assert math.isclose(r.accuracy, hold.loc[(r.roi_threshold, r.predictors), "accuracy"])
