"""Fits that share their passes, against fits one by one, and the test for a unique finite maximum."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.test_models import newton_logit
from trackrecord.operators import newton
from trackrecord.operators.modelling import Problem, fit_logistics, fit_logit_table


def frame_of(spark, x, y, parts=3):
    names = [f"x{k}" for k in range(x.shape[1])]
    rows = [(int(v), k % 4, *map(float, row)) for k, (v, row) in enumerate(zip(y, x))]
    return spark.createDataFrame(rows, "success_flag int, part int, " + ", ".join(f"{n} double" for n in names)).repartition(parts), names


@pytest.fixture(scope="module")
def data():
    rng = np.random.default_rng(8)
    x = rng.normal(size=(600, 4)) * [1, 0.01, 30, 1] + [0, 0, 5, 1]
    return x, (rng.random(600) < 1 / (1 + np.exp(-x @ [1, 50, 0.05, -0.4]))).astype(int)


def test_models_fitted_together_equal_models_fitted_alone(spark, data, monkeypatch):
    frame, names = frame_of(spark, *data)
    passes = []
    sums = newton.Rows.sums
    monkeypatch.setattr(newton.Rows, "sums", lambda self, weights: passes.append(len(weights)) or sums(self, weights))
    sets = {str(k): F.col("part") <= k for k in range(-1, 4)}
    problems = [Problem(name, tuple(names[k] for k in range(4) if chosen >> k & 1)) for name in sets for chosen in range(1, 16)]
    models = fit_logistics(frame, sets, problems)
    assert len(passes) < 20 and passes[0] == len(problems) == 75
    x, y = data
    for problem, model in zip(problems, models):
        inside = np.arange(len(y)) % 4 <= int(problem.rows)
        if not inside.any():
            assert model is None
            continue
        own = np.column_stack([np.ones(inside.sum()), *(x[inside, names.index(p)] for p in problem.predictors)])
        want, _ = newton_logit(own, y[inside], np.array([0.0] + [1.0] * len(problem.predictors)))
        assert [model.intercept, *model.coefficients] == pytest.approx(want.tolist(), rel=1e-7, abs=1e-9)


def test_one_label_alone_gives_a_certain_model(spark, data):
    frame, names = frame_of(spark, data[0], np.ones(600))
    (model,) = fit_logistics(frame, {"all": F.lit(True)}, [Problem("all", tuple(names))])
    assert model.intercept == np.inf and set(model.coefficients) == {0.0}
    assert frame.select(model.probability().alias("p")).distinct().collect()[0].p == 1.0


def test_nearly_dependent_predictors_keep_their_far_maximum(spark):
    rng = np.random.default_rng(5)
    a = rng.normal(size=500)
    x = np.column_stack([a, a + 1e-3 * rng.normal(size=500)])
    y = (rng.random(500) < 1 / (1 + np.exp(-x @ [600, -600]))).astype(int)
    want, hessian = newton_logit(x, y, np.zeros(2))
    assert abs(want[0]) > 300
    frame, names = frame_of(spark, x, y)
    got = fit_logit_table(frame, names)
    assert got.coef == pytest.approx(want.tolist(), rel=1e-6)
    assert got.se == pytest.approx(np.sqrt(np.diag(np.linalg.inv(hessian))).tolist(), rel=1e-6)


def test_equal_labels_have_a_maximum_where_predictors_change_sign(spark, data):
    x = data[0] - data[0].mean(0)
    frame, names = frame_of(spark, x, np.ones(600))
    want, _ = newton_logit(x, np.ones(600), np.zeros(4))
    assert fit_logit_table(frame, names).coef == pytest.approx(want.tolist(), rel=1e-5, abs=1e-8)
    assert set(fit_logit_table(frame.withColumn("x2", F.abs("x2")), names).coef) == {None}


def test_one_row_decides(spark, data):
    """Labels that a plane separates have no maximum, until a single row lies on the other side."""
    x = data[0]
    plane = x @ [1, 40, 0.2, -1]
    frame, names = frame_of(spark, x, plane > 0)
    assert set(fit_logit_table(frame, names).coef) == {None}
    touching = x.copy()
    touching[7] = 0  # says nothing
    assert set(fit_logit_table(frame_of(spark, touching, plane > 0)[0], names).coef) == {None}
    y = plane > 0
    y[np.argmax(np.abs(plane))] ^= True
    assert None not in fit_logit_table(frame_of(spark, x, y)[0], names).coef


def test_dependent_missing_and_absent_rows_have_no_fit(spark, data):
    frame, names = frame_of(spark, *data)
    for odd in (frame.withColumn("x1", F.col("x0") - 2 * F.col("x2")), frame.withColumn("x1", F.lit(0.0)), frame.where("part > 9")):
        table = fit_logit_table(odd, names)
        assert set(table.coef) == {None} and table.n_obs == odd.count()
