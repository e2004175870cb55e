"""Model frames, splits, fits and evaluation metrics.

Logistic models are fitted together, in passes over the rows that all of
them share (``operators.newton``); trees are MLlib jobs.  Only sums,
coefficients and tree nodes come back to the driver.  Scoring then runs as
plain Column expressions built from those numbers, so it stays in
whole-stage code generation and needs no vector columns.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackrecord.config import SETTINGS, Settings
from trackrecord.functions import normal_two_sided_p, roi_pct
from trackrecord.operators import newton
from trackrecord.operators.newton import Problem

LABEL = SETTINGS.label
Z95 = 1.959964


# ------------------------------------------------------------------ frames and splits
def model_frame(features: DataFrame, predictors: Sequence[str] = SETTINGS.predictors,
                label: str = LABEL) -> DataFrame:
    """Label, year and predictors per (threshold, title), complete cases only (no NULL, no NaN)."""
    cols = [label, "year", *predictors]
    return features.select("roi_threshold", "imdb_title_id", *cols).na.drop(how="any", subset=cols)


def temporal_split(frame: DataFrame, after_year: int = SETTINGS.holdout_after_year) -> DataFrame:
    """Adds ``split``: 'holdout' for years after ``after_year``, else 'development'."""
    return frame.withColumn(
        "split", F.when(F.col("year") > F.lit(after_year), F.lit("holdout")).otherwise(F.lit("development")))


def test_member(id_col: Column | str, seed: int = SETTINGS.split_seed,
                below: str = SETTINGS.test_md5_below) -> Column:
    """True when md5('<seed>:<id>') sorts below ``below``: a seeded, order-free test draw."""
    c = F.col(id_col) if isinstance(id_col, str) else id_col
    return F.md5(F.concat(F.lit(f"{seed}:"), c)) < F.lit(below)


def random_split(development: DataFrame, s: Settings = SETTINGS) -> DataFrame:
    """Adds ``part``: 'test' for about a third of the titles, else 'train'."""
    return development.withColumn(
        "part", F.when(test_member("imdb_title_id", s.split_seed, s.test_md5_below), F.lit("test"))
        .otherwise(F.lit("train")))


def _assembled(df: DataFrame, predictors: Sequence[str], label: str = LABEL) -> DataFrame:
    va = VectorAssembler(inputCols=list(predictors), outputCol="_features", handleInvalid="error")
    return va.transform(df.withColumn("_label", F.col(label).cast("double")))


# ------------------------------------------------------------------ logistic models
@dataclass(frozen=True)
class LinearModel:
    """Intercept and slopes of a fitted logistic model."""

    predictors: tuple[str, ...]
    intercept: float
    coefficients: tuple[float, ...]

    def logit(self) -> Column:
        z = F.lit(float(self.intercept))
        for name, w in zip(self.predictors, self.coefficients):
            z = z + F.lit(float(w)) * F.col(name)
        return z

    def probability(self) -> Column:
        return F.lit(1.0) / (F.lit(1.0) + F.exp(-self.logit()))

    def prediction(self) -> Column:
        return F.when(self.probability() > F.lit(0.5), F.lit(1)).otherwise(F.lit(0))

    def terms(self) -> list[tuple[str, float]]:
        return [("intercept", self.intercept), *zip(self.predictors, self.coefficients)]


def fit_logistics(frame: DataFrame, row_sets: Mapping[str, Column], problems: Sequence[Problem], C: float = 1.0,
                  label: str = LABEL) -> list[LinearModel | None]:
    """L2-penalised logistic regressions with unpenalised intercepts, all fitted in shared passes over ``frame``.

    Each minimises sum(log-loss) + ||w||^2 / (2C) on its raw predictors and its own row set.
    A problem without rows gives None.
    """
    found = newton.fit(newton.Rows(frame, row_sets, problems, label, intercept=True), 1.0 / C)
    return [None if found[k] is None else LinearModel(p.predictors, float(found[k].weights[0]), tuple(map(float, found[k].weights[1:])))
            for k, p in enumerate(problems)]


def fit_logistic(train: DataFrame, predictors: Sequence[str], C: float = 1.0,
                 label: str = LABEL) -> LinearModel | None:
    """The one model of ``fit_logistics`` that uses all rows of ``train``."""
    return fit_logistics(train, {"all": F.lit(True)}, [Problem("all", tuple(predictors))], C, label)[0]


@dataclass(frozen=True)
class LogitTable:
    """Unpenalised no-intercept logit: coefficients with their inference, and fit totals."""

    predictors: tuple[str, ...]
    coef: tuple[float | None, ...]
    se: tuple[float | None, ...]
    z: tuple[float | None, ...]
    p: tuple[float | None, ...]
    n_obs: int
    n_pos: int
    log_likelihood: float | None

    def rows(self) -> list[tuple]:
        out = []
        for i, name in enumerate(self.predictors):
            c, s = self.coef[i], self.se[i]
            lo = None if c is None else c - Z95 * s
            hi = None if c is None else c + Z95 * s
            out.append((name, c, s, self.z[i], self.p[i], lo, hi))
        return out


def fit_logit_tables(frame: DataFrame, row_sets: Mapping[str, Column], problems: Sequence[Problem],
                     label: str = LABEL) -> list[LogitTable]:
    """Maximum-likelihood logits without intercept, with Wald inference, fitted in shared passes over ``frame``.

    Standard errors are the square roots of the inverse Fisher information
    at the optimum.  Every value is NULL exactly when the likelihood has no
    finite maximum (the labels are separated) or more than one (predictors
    depend on each other); ``newton.has_maximum`` decides that from the rows.
    """
    rows = newton.Rows(frame, row_sets, problems, label, intercept=False)
    exists = newton.has_maximum(rows)
    found = newton.fit(rows, which=[k for k, yes in exists.items() if yes])
    totals = rows.sums({k: np.zeros(len(p.predictors)) for k, p in enumerate(problems) if not exists[k]})
    out = []
    for k, problem in enumerate(problems):
        if not exists[k]:
            none = (None,) * len(problem.predictors)
            out.append(LogitTable(problem.predictors, none, none, none, none, int(totals[k][0]), int(totals[k][1]), None))
            continue
        best = found[k]
        coef = tuple(map(float, best.weights))
        se = tuple(float(newton.solve(best.hessian, unit) @ unit) ** 0.5 for unit in np.eye(len(coef)))
        z = tuple(c / s for c, s in zip(coef, se))
        out.append(LogitTable(problem.predictors, coef, se, z, tuple(map(normal_two_sided_p, z)), best.n, best.n_pos, -best.loss))
    return out


def fit_logit_table(train: DataFrame, predictors: Sequence[str], label: str = LABEL) -> LogitTable:
    """The one logit of ``fit_logit_tables`` that uses all rows of ``train``."""
    return fit_logit_tables(train, {"all": F.lit(True)}, [Problem("all", tuple(predictors))], label)[0]


# ------------------------------------------------------------------ decision trees
@dataclass(frozen=True)
class TreeNode:
    node: str
    depth: int
    rule: str
    predicate: Column
    feature: str | None
    threshold: float | None
    prediction: int
    is_leaf: bool


def fit_tree(train: DataFrame, predictors: Sequence[str], depth: int, model_path: str,
             s: Settings = SETTINGS, label: str = LABEL) -> list[TreeNode]:
    """Fits a Gini decision tree with MLlib and returns its nodes, root first.

    The fitted model is saved under ``model_path`` (a shared folder) and its
    node table read back with Spark, the public form of a saved tree.
    """
    spark = train.sparkSession
    dt = DecisionTreeClassifier(
        featuresCol="_features", labelCol="_label", impurity="gini", maxDepth=depth,
        maxBins=s.tree_max_bins, seed=s.split_seed,
    )
    model = dt.fit(_assembled(train, predictors, label))
    model.write().save(model_path)
    nodes = spark.read.parquet(f"{model_path}/data").collect()
    return tree_nodes(nodes, predictors)


def tree_nodes(rows, predictors: Sequence[str]) -> list[TreeNode]:
    """Node paths, rules and Column predicates from a saved tree's node rows."""
    by_id = {r["id"]: r for r in rows}
    children = {c for r in rows for c in (r["leftChild"], r["rightChild"]) if c is not None and c >= 0}
    root = next(i for i in by_id if i not in children)
    out: list[TreeNode] = []

    def walk(node_id: int, path: str, depth: int, tests: list[tuple[str, Column]]):
        r = by_id[node_id]
        leaf = r["leftChild"] is None or r["leftChild"] < 0
        feature = threshold = None
        if not leaf:
            feature = predictors[r["split"]["featureIndex"]]
            threshold = float(r["split"]["leftCategoriesOrThreshold"][0])
        predicate = F.lit(True)
        for _, c in tests:
            predicate = predicate & c
        out.append(TreeNode(path, depth, " and ".join(t for t, _ in tests), predicate,
                            feature, threshold, int(r["prediction"]), leaf))
        if not leaf:
            left = (f"{feature} <= {threshold!r}", F.col(feature) <= F.lit(threshold))
            right = (f"{feature} > {threshold!r}", F.col(feature) > F.lit(threshold))
            walk(r["leftChild"], f"{path}.L", depth + 1, tests + [left])
            walk(r["rightChild"], f"{path}.R", depth + 1, tests + [right])

    walk(root, "root", 0, [])
    return out


def tree_prediction(nodes: Sequence[TreeNode]) -> Column:
    """The tree's prediction as one CASE expression over its leaves."""
    expr = None
    for n in nodes:
        if n.is_leaf:
            expr = F.when(n.predicate, F.lit(n.prediction)) if expr is None else expr.when(
                n.predicate, F.lit(n.prediction))
    return expr.otherwise(F.lit(0)) if expr is not None else F.lit(0)


def tree_segments(nodes: Sequence[TreeNode], df: DataFrame, label: str = LABEL) -> list[tuple]:
    """(node, depth, rule, n, n_pos, gini) per node, measured over ``df`` in one pass."""
    aggs = []
    for i, n in enumerate(nodes):
        aggs.append(F.sum(F.when(n.predicate, 1).otherwise(0)).alias(f"n{i}"))
        aggs.append(F.sum(F.when(n.predicate & (F.col(label) == 1), 1).otherwise(0)).alias(f"p{i}"))
    r = df.agg(*aggs).collect()[0]
    out = []
    for i, n in enumerate(nodes):
        total, pos = int(r[f"n{i}"] or 0), int(r[f"p{i}"] or 0)
        gini = None
        if total > 0:
            p = pos / total
            gini = 1.0 - p * p - (1.0 - p) * (1.0 - p)
        out.append((n.node, n.depth, n.rule, total, pos, gini))
    return out


# ------------------------------------------------------------------ metrics
def confusion(scored: DataFrame, key_rows: DataFrame, label: str = LABEL,
              prediction: str = "prediction") -> DataFrame:
    """Counts of (actual, predicted) for every row of ``key_rows``, all four cells present.

    ``key_rows`` lists the expected key combinations (for instance
    threshold and split), so an empty scored set still reports four zeros.
    """
    keys = key_rows.columns
    cells = F.explode(F.array(*[
        F.struct(F.lit(a).alias("actual"), F.lit(p).alias("predicted")) for a in (0, 1) for p in (0, 1)
    ])).alias("_c")
    grid = key_rows.select(*keys, cells).select(*keys, "_c.actual", "_c.predicted")
    counts = scored.groupBy(*keys, F.col(label).cast("int").alias("actual"),
                            F.col(prediction).cast("int").alias("predicted")).agg(F.count(F.lit(1)).alias("n"))
    return F.broadcast(grid).join(counts, [*keys, "actual", "predicted"], "left").select(
        *keys, "actual", "predicted", F.coalesce("n", F.lit(0)).cast("bigint").alias("n"))


def cells_wide(confusion_long: DataFrame, keys: Sequence[str]) -> DataFrame:
    """tn, fp, fn, tp and accuracy (percent) per key from a long confusion table."""
    def cell(a, p):
        return F.sum(F.when((F.col("actual") == a) & (F.col("predicted") == p), F.col("n")).otherwise(0))
    wide = confusion_long.groupBy(*keys).agg(
        F.sum("n").cast("bigint").alias("n"),
        cell(0, 0).cast("bigint").alias("tn"), cell(0, 1).cast("bigint").alias("fp"),
        cell(1, 0).cast("bigint").alias("fn"), cell(1, 1).cast("bigint").alias("tp"),
    )
    acc = F.when(F.col("n") > 0, F.lit(100.0) * (F.col("tn") + F.col("tp")) / F.col("n"))
    return wide.withColumn("accuracy", acc)


def classification_report(confusion_long: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Precision, recall, F1 and support per class, with macro and weighted averages."""
    w = cells_wide(confusion_long, keys)

    def ratio(a, b):
        return F.coalesce(F.try_divide(a.cast("double"), b.cast("double")), F.lit(0.0))

    tn, fp, fn, tp, n = (F.col(c) for c in ("tn", "fp", "fn", "tp", "n"))
    p1, r1 = ratio(tp, tp + fp), ratio(tp, tp + fn)
    p0, r0 = ratio(tn, tn + fn), ratio(tn, tn + fp)
    w = w.select(
        *keys, "n",
        p0.alias("p0"), r0.alias("r0"), p1.alias("p1"), r1.alias("r1"),
        (tn + fp).alias("s0"), (fn + tp).alias("s1"),
        ratio(tn + tp, n).alias("acc"),
    )

    def f1(p, r):
        return F.coalesce(F.try_divide(F.lit(2.0) * p * r, p + r), F.lit(0.0))

    w = w.withColumn("f0", f1(F.col("p0"), F.col("r0"))).withColumn("f1", f1(F.col("p1"), F.col("r1")))

    def wavg(a, b):
        return ratio(F.col(a) * F.col("s0") + F.col(b) * F.col("s1"), F.col("n"))

    rows = F.explode(F.array(
        F.struct(F.lit("0").alias("label"), F.col("p0").alias("precision"), F.col("r0").alias("recall"),
                 F.col("f0").alias("f1"), F.col("s0").alias("support")),
        F.struct(F.lit("1").alias("label"), F.col("p1").alias("precision"), F.col("r1").alias("recall"),
                 F.col("f1").alias("f1"), F.col("s1").alias("support")),
        F.struct(F.lit("macro avg").alias("label"), ((F.col("p0") + F.col("p1")) / 2).alias("precision"),
                 ((F.col("r0") + F.col("r1")) / 2).alias("recall"),
                 ((F.col("f0") + F.col("f1")) / 2).alias("f1"), F.col("n").alias("support")),
        F.struct(F.lit("weighted avg").alias("label"), wavg("p0", "p1").alias("precision"),
                 wavg("r0", "r1").alias("recall"), wavg("f0", "f1").alias("f1"),
                 F.col("n").alias("support")),
    )).alias("_r")
    return w.select(*keys, rows, "acc").select(
        *keys, "_r.label", "_r.precision", "_r.recall", "_r.f1",
        F.col("_r.support").cast("bigint").alias("support"), F.col("acc").alias("accuracy"))


def score_bands(scored: DataFrame, thresholds: Sequence[int], bands: int = 10, label: str = LABEL) -> DataFrame:
    """Titles, successes, mean probability and return of the sums per threshold and probability band.

    Every band has a row; an empty one has no mean and no return.
    """
    band = F.least(F.floor(F.col("probability") * bands), F.lit(bands - 1)).cast("int")
    counts = scored.groupBy("roi_threshold", band.alias("band")).agg(
        F.count(F.lit(1)).alias("n"), F.sum(label).alias("num_success"), F.avg("probability").alias("avg_probability"),
        roi_pct(F.sum("worldwide_gross_income"), F.sum("budget")).alias("pct_profitable"))
    grid = scored.sparkSession.createDataFrame(
        [(int(t), b) for t in thresholds for b in range(bands)], "roi_threshold int, band int")
    return grid.join(F.broadcast(counts), ["roi_threshold", "band"], "left").select(
        "roi_threshold", "band", *(F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("n", "num_success")),
        "avg_probability", "pct_profitable")


def subset_scores(test: DataFrame, models: DataFrame, predictors: Sequence[str], label: str = LABEL) -> DataFrame:
    """Mean log-loss and accuracy on ``test`` of each of ``models``: ``roi_threshold, predictors, n, log_loss, accuracy``.

    ``models`` has ``_weights``, the intercept and a slope for each of ``predictors``, or NULL for a model that
    could not be fitted. It is a small table and is broadcast.
    """
    logit = F.col("_weights")[0]
    for k, name in enumerate(predictors, 1):
        logit = logit + F.col("_weights")[k] * F.col(name)
    away = F.when(F.col(label) == 1, -logit).otherwise(logit)  # how far the score leans to the wrong side
    loss = F.greatest(away, F.lit(0.0)) + F.log1p(F.exp(-F.abs(away)))
    right = ((logit > 0).cast("int") == F.col(label)).cast("int")
    scored = test.join(F.broadcast(models), "roi_threshold").groupBy("roi_threshold", "predictors").agg(
        F.count(F.lit(1)).alias("n"), F.avg(loss).alias("log_loss"), (100.0 * F.avg(right)).alias("accuracy"))
    return models.join(F.broadcast(scored), ["roi_threshold", "predictors"], "left").select(
        "roi_threshold", "predictors", F.coalesce("n", F.lit(0)).cast("bigint").alias("n"), "log_loss", "accuracy")


def rolling_backtest(frame: DataFrame, predictors: Sequence[str], label: str = LABEL) -> DataFrame:
    """Confusion counts of each year under the model fitted on all years before it.

    There is one model per calendar year; all are fitted in the same passes over the frame.
    """
    years = frame.groupBy("year").agg(F.count(F.lit(1)).alias("n"), F.sum(label).alias("pos")).orderBy("year").collect()
    past, n, pos = [], 0, 0
    for row in years:
        if 0 < pos < n:
            past.append((row["year"], n))
        n, pos = n + row["n"], pos + row["pos"]
    before = {str(year): F.col("year") < year for year, _ in past}
    fits = fit_logistics(frame, before, [Problem(name, tuple(predictors)) for name in before], label=label) if past else []
    models = frame.sparkSession.createDataFrame(
        [(year, n_train, fit.intercept, list(fit.coefficients)) for (year, n_train), fit in zip(past, fits)],
        "year int, n_train bigint, _intercept double, _slopes array<double>")
    logit = F.col("_intercept")
    for i, name in enumerate(predictors):
        logit = logit + F.col("_slopes")[i] * F.col(name)
    scored = frame.join(F.broadcast(models), "year").withColumn("prediction", (logit > 0).cast("int"))
    cells = cells_wide(confusion(scored, models.select("year", "n_train"), label), ["year", "n_train"])
    return cells.select("year", "n_train", "n", "tn", "fp", "fn", "tp", "accuracy")
