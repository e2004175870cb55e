"""Modelling jobs over a folder of raw film tables.

Each job takes ``(spark, base_dir)``, builds the threshold sweep and its
model frame once (``ModelLab``), and reports one view of the fits.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trackrecord.config import SETTINGS
from trackrecord.functions import chi2_upper_tail
from trackrecord.operators import modelling as M
from trackrecord.operators import trees
from trackrecord.operators.profiling import CHECK_SCHEMA, predictor_drift
from trackrecord.plans.build import Build
from trackrecord.plans.models import FRAME_COLUMNS, ModelLab


class FeatureCheckError(RuntimeError):
    """Raised when a validation check over the staged results finds offending rows."""


def model_frame(spark: SparkSession, base_dir: str) -> DataFrame:
    """Label, year and six predictors per title and threshold, complete cases only."""
    return ModelLab(spark, base_dir).frame().select(*FRAME_COLUMNS)


def temporal_holdout(spark: SparkSession, base_dir: str) -> DataFrame:
    """'holdout' for years after 2018, 'development' otherwise, per threshold and title."""
    return ModelLab(spark, base_dir).frame().select("roi_threshold", "imdb_title_id", "split")


def train_test_split(spark: SparkSession, base_dir: str) -> DataFrame:
    """Seeded md5 split of development titles, about a third to 'test'."""
    return ModelLab(spark, base_dir).rows("development").select("roi_threshold", "imdb_title_id", "part")


def _tree_rows(lab: ModelLab, fit_on: str, measure_on: str):
    out = []
    for t in lab.thresholds:
        nodes = lab.tree(t, fit_on)
        for seg, n in zip(M.tree_segments(nodes, lab.rows(measure_on, t)), nodes):
            out.append((t, *seg, n.feature, n.threshold, n.prediction, n.is_leaf))
    return out


def tree_fit(spark: SparkSession, base_dir: str) -> DataFrame:
    """The fitted Gini tree per threshold: each node's split, prediction and training counts."""
    lab = ModelLab(spark, base_dir)
    rows = [(r[0], r[1], r[2], r[7], r[8], r[9], r[10], r[4], r[5]) for r in _tree_rows(lab, "train", "train")]
    return spark.createDataFrame(rows, "roi_threshold int, node string, depth int, feature string, "
                                       "split_value double, prediction int, is_leaf boolean, n bigint, n_pos bigint")


def exact_tree(spark: SparkSession, base_dir: str) -> DataFrame:
    """The Gini tree of each threshold with every possible split considered, a row per node."""
    lab = ModelLab(spark, base_dir)
    nodes = trees.grow(lab.rows("train"), SETTINGS.predictors, SETTINGS.tree_depth)
    return spark.createDataFrame([v.row() for v in nodes], "roi_threshold int, node int, predictor string, cut double, n bigint, "
                                                           "n_pos bigint, gini double, prediction int")


def tree_segments(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each tree node as a rule, with the training titles it covers, positives and Gini."""
    lab = ModelLab(spark, base_dir)
    rows = [r[:7] for r in _tree_rows(lab, "train", "train")]
    return spark.createDataFrame(
        rows, "roi_threshold int, node string, depth int, rule string, n bigint, n_pos bigint, gini double")


def _linear_terms(lab: ModelLab, predictors: str, fit_on: str):
    models = lab.logistics([(t, predictors, fit_on) for t in lab.thresholds])
    return [(t, term, float(c)) for t, m in zip(lab.thresholds, models) if m is not None for term, c in m.terms()]


def logistic_fit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Penalised logistic coefficients (L2, C = 1, intercept) fitted on train rows."""
    lab = ModelLab(spark, base_dir)
    return spark.createDataFrame(_linear_terms(lab, "full", "train"), "roi_threshold int, term string, coef double")


def reduced_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Penalised logistic coefficients on each threshold's reduced predictors, train and development fits."""
    lab = ModelLab(spark, base_dir)
    rows = [(t, fit, term, c) for fit in ("train", "development")
            for t, term, c in _linear_terms(lab, "reduced", fit)]
    return spark.createDataFrame(rows, "roi_threshold int, fit string, term string, coef double")


_LOGIT_SCHEMA = ("roi_threshold int, feature string, coef double, se double, z double, p double, "
                 "lo95 double, hi95 double")


def _logit_rows(lab: ModelLab, fit_on: str = "train"):
    return [(t, *r) for t, fit in zip(lab.thresholds, lab.logits(fit_on)) for r in fit.rows()]


def development_significance(spark: SparkSession, base_dir: str) -> DataFrame:
    """The same logit on all development titles, on which the final predictors are chosen."""
    return spark.createDataFrame(_logit_rows(ModelLab(spark, base_dir), "development"), _LOGIT_SCHEMA)


def logit_coefficients(spark: SparkSession, base_dir: str) -> DataFrame:
    """Unpenalised no-intercept logit on train rows with standard errors and p-values."""
    return spark.createDataFrame(_logit_rows(ModelLab(spark, base_dir)), _LOGIT_SCHEMA)


def significant_predictors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predictors whose no-intercept logit p-value is below 0.05."""
    rows = [(r[0], r[1], r[2], r[5]) for r in _logit_rows(ModelLab(spark, base_dir))
            if r[5] is not None and r[5] < SETTINGS.significance_alpha]
    return spark.createDataFrame(rows, "roi_threshold int, feature string, coef double, p double")


def logit_fit_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Likelihoods, pseudo R-squared, information criteria and ratio test of the logit fit."""
    lab = ModelLab(spark, base_dir)
    k = len(SETTINGS.predictors)
    rows = []
    for t, fit in zip(lab.thresholds, lab.logits()):
        n, n1 = fit.n_obs, fit.n_pos
        ll = fit.log_likelihood
        ll_null = None
        if 0 < n1 < n:
            m = n1 / n
            ll_null = n1 * math.log(m) + (n - n1) * math.log(1 - m)
        elif n > 0:
            ll_null = 0.0
        if ll is None:
            rows.append((t, n, None, ll_null, None, None, None, None, None))
            continue
        pseudo = 1 - ll / ll_null if ll_null else None
        llr = 2 * (ll - ll_null) if ll_null is not None else None
        llr_p = chi2_upper_tail(llr, k) if llr is not None else None
        rows.append((t, n, ll, ll_null, pseudo, -2 * ll + 2 * k, -2 * ll + k * math.log(n), llr, llr_p))
    return spark.createDataFrame(rows, "roi_threshold int, n_obs bigint, log_likelihood double, ll_null double, "
                                       "pseudo_r2 double, aic double, bic double, llr double, llr_p double")


def predict_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hold-out titles scored by the full logistic model refitted on all development titles."""
    lab = ModelLab(spark, base_dir)
    return lab.scored_logistic("holdout", "full", "development").select(
        "roi_threshold", "imdb_title_id", "probability", F.col("prediction").cast("int").alias("prediction"))


def _logistic_confusion(lab: ModelLab, predictors: str = "full") -> DataFrame:
    return M.confusion(lab.logistic_sets(predictors), lab.key_rows())


def confusion_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Actual against predicted labels of the full logistic model on test and hold-out titles."""
    c = _logistic_confusion(ModelLab(spark, base_dir))
    return c.select("roi_threshold", F.col("eval_split").alias("split"), "actual", "predicted", "n")


def accuracy(spark: SparkSession, base_dir: str) -> DataFrame:
    """Percentage correct of the full logistic model on test and hold-out titles."""
    w = M.cells_wide(_logistic_confusion(ModelLab(spark, base_dir)), ["roi_threshold", "eval_split"])
    return w.select("roi_threshold", F.col("eval_split").alias("split"), "n", "accuracy")


def classification_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Precision, recall, F1 and support per class, with averages, for the full logistic model."""
    r = M.classification_report(_logistic_confusion(ModelLab(spark, base_dir)), ["roi_threshold", "eval_split"])
    return r.select("roi_threshold", F.col("eval_split").alias("split"), "label", "precision", "recall",
                    "f1", "support", "accuracy")


def tree_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Precision, recall, F1 and support per class, with averages, for the Gini tree.

    Test titles are scored by the tree fitted on train rows, hold-out titles by the one refitted
    on all development titles.
    """
    lab = ModelLab(spark, base_dir)
    scored = [lab.scored_tree(rows, fit_on).withColumn("eval_split", F.lit(rows))
              for rows, fit_on in (("test", "train"), ("holdout", "development"))]
    cells = M.confusion(scored[0].unionByName(scored[1]), lab.key_rows())
    r = M.classification_report(cells, ["roi_threshold", "eval_split"])
    accuracy = F.when(F.max("support").over(Window.partitionBy("roi_threshold", "eval_split")) > 0, F.col("accuracy"))
    return r.select("roi_threshold", F.col("eval_split").alias("split"), "label", "precision", "recall",
                    "f1", "support", accuracy.alias("accuracy"))


def logistic_holdout(spark: SparkSession, base_dir: str) -> DataFrame:
    """Full and reduced logistic models refitted on development titles, scored on the hold-out."""
    lab = ModelLab(spark, base_dir)
    lab.logistics([(t, preds, "development") for t in lab.thresholds for preds in ("full", "reduced")])
    parts = []
    for preds in ("full", "reduced"):
        scored = lab.scored_logistic("holdout", preds, "development").withColumn("predictors", F.lit(preds))
        keys = lab.key_rows(("holdout",), {"predictors": preds})
        parts.append(M.cells_wide(M.confusion(scored.withColumn("eval_split", F.lit("holdout")), keys),
                                  ["roi_threshold", "predictors"]))
    out = parts[0].unionByName(parts[1])
    return out.select("roi_threshold", "predictors", "n", "tn", "fp", "fn", "tp", "accuracy")


def _tree_eval(lab: ModelLab, rows: str, fit_on: str) -> DataFrame:
    scored = lab.scored_tree(rows, fit_on).withColumn("eval_split", F.lit(rows))
    w = M.cells_wide(M.confusion(scored, lab.key_rows((rows,))), ["roi_threshold"])
    return w.select("roi_threshold", "n", "tn", "fp", "fn", "tp", "accuracy")


def tree_holdout(spark: SparkSession, base_dir: str) -> DataFrame:
    """The tree refitted on development titles, scored on the hold-out years."""
    return _tree_eval(ModelLab(spark, base_dir), "holdout", "development")


def tree_test_eval(spark: SparkSession, base_dir: str) -> DataFrame:
    """The training-set tree scored on test titles."""
    return _tree_eval(ModelLab(spark, base_dir), "test", "train")


def model_comparison(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accuracy by threshold, model, predictor set and evaluation split (18 rows)."""
    lab = ModelLab(spark, base_dir)
    lab.logistics([(t, preds, rows) for t in lab.thresholds for preds in ("full", "reduced") for rows in ("train", "development")])
    parts = []
    for model, preds, split in (
        ("tree", "full", "test"), ("tree", "full", "holdout"),
        ("logistic", "full", "test"), ("logistic", "full", "holdout"),
        ("logistic", "reduced", "test"), ("logistic", "reduced", "holdout"),
    ):
        fit_on = "train" if split == "test" else "development"
        if model == "tree":
            scored = lab.scored_tree(split, fit_on)
        else:
            scored = lab.scored_logistic(split, preds, fit_on)
        scored = scored.withColumn("eval_split", F.lit(split))
        w = M.cells_wide(M.confusion(scored, lab.key_rows((split,))), ["roi_threshold", "eval_split"])
        parts.append(w.select("roi_threshold", F.lit(model).alias("model"), F.lit(preds).alias("predictors"),
                              F.col("eval_split").alias("split"), "n", "accuracy"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def predictor_subsets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Log-loss and accuracy on test titles of the model on every combination of predictors, per threshold.

    All models are fitted in the same passes over the train rows, and scored in one pass over the test rows.
    """
    lab = ModelLab(spark, base_dir)
    names = SETTINGS.predictors
    subsets = [tuple(p for k, p in enumerate(names) if chosen >> k & 1) for chosen in range(1, 1 << len(names))]
    keys = [(t, subset) for t in lab.thresholds for subset in subsets]
    models = lab.logistics([(t, subset, "train") for t, subset in keys])
    weights = [(t, ", ".join(subset), None if m is None or not math.isfinite(m.intercept) else [m.intercept, *(dict(m.terms()).get(p, 0.0) for p in names)])
               for (t, subset), m in zip(keys, models)]
    grid = spark.createDataFrame(weights, "roi_threshold int, predictors string, _weights array<double>")
    return M.subset_scores(lab.rows("test"), grid, names)


def holdout_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    """How far hold-out titles have moved from development titles, predictor by predictor."""
    lab = ModelLab(spark, base_dir)
    return predictor_drift(lab.frame(), SETTINGS.predictors, lab.thresholds)


def score_bands(spark: SparkSession, base_dir: str) -> DataFrame:
    """Success and pooled return of hold-out titles in ten bands of predicted probability."""
    lab = ModelLab(spark, base_dir)
    money = lab.build.labelled_titles().select("roi_threshold", "imdb_title_id", "worldwide_gross_income", "budget")
    scored = lab.scored_logistic("holdout", "full", "development").join(money, ["roi_threshold", "imdb_title_id"])
    return M.score_bands(scored, lab.thresholds)


def rolling_backtest(spark: SparkSession, base_dir: str, threshold: int = SETTINGS.default_threshold) -> DataFrame:
    """Each year's titles scored by a logistic model fitted on all earlier years.

    Genre and company weights use earlier years only.  Years whose past holds one label alone
    have no row.
    """
    build = Build(spark, base_dir, [threshold], year_grain=True)
    frame = build.store.write("backtest_frame", M.model_frame(build.feature_rows()), tag=build.tag)
    return M.rolling_backtest(frame, SETTINGS.predictors)


def feature_checks(spark: SparkSession, base_dir: str, fail: bool = True) -> DataFrame:
    """Validation over the staged sweep; raises ``FeatureCheckError`` when a check fails."""
    lab = ModelLab(spark, base_dir)
    b = lab.build
    feats, clean = b.feature_labels(), b.labelled_titles()
    keys = ["roi_threshold", "imdb_title_id"]
    dup = feats.groupBy(*keys).agg(F.count(F.lit(1)).alias("_c"))
    joined = feats.join(clean.select(*keys, F.col("success_flag").alias("_clean_flag")), keys, "left") \
        .join(dup, keys)
    weights = [c for c in feats.columns if c.endswith("_weight")]
    bad_weight = F.lit(False)
    for c in weights:
        bad_weight = bad_weight | F.isnan(F.col(c)) | (F.abs(F.col(c)) == F.lit(float("inf")))
    per_feature = joined.groupBy("roi_threshold").agg(
        F.sum(F.when(F.col("_clean_flag").isNull() | (F.col("_c") > 1), 1).otherwise(0)).alias("features_subset"),
        F.sum(F.when(F.col("_clean_flag").isNotNull() & (F.col("_clean_flag") != F.col("success_flag")), 1)
              .otherwise(0)).alias("labels_match"),
        F.sum(F.when(F.coalesce(bad_weight, F.lit(False)), 1).otherwise(0)).alias("weights_finite"),
    )
    frame = lab.frame()
    model_cols = ["success_flag", "year", *SETTINGS.predictors]
    missing = F.lit(False)
    for c in model_cols:
        missing = missing | F.col(c).isNull()
        if c.endswith("_weight"):
            missing = missing | F.isnan(F.col(c))
    placed = (F.when(F.col("split") == "holdout", 1).otherwise(0)
              + F.when((F.col("split") == "development") & F.col("part").isin("train", "test"), 1).otherwise(0))
    per_frame = frame.groupBy("roi_threshold").agg(
        F.sum(F.when(missing, 1).otherwise(0)).alias("complete_no_missing"),
        F.sum(F.when(placed != 1, 1).otherwise(0)).alias("split_partition"),
    )
    grid = spark.createDataFrame([(int(t),) for t in lab.thresholds], "roi_threshold int")
    wide = grid.join(per_feature, "roi_threshold", "left").join(per_frame, "roi_threshold", "left")
    checks = ["features_subset", "labels_match", "complete_no_missing", "split_partition", "weights_finite"]
    stacked = ", ".join(f"'{c}', cast(coalesce({c}, 0) as bigint)" for c in checks)
    out = wide.selectExpr("roi_threshold", f"stack({len(checks)}, {stacked}) as (check, n)") \
        .withColumn("ok", F.col("n") == 0)
    rows = out.collect()
    if fail and any(not r["ok"] for r in rows):
        failed = sorted({(r["roi_threshold"], r["check"]) for r in rows if not r["ok"]})
        raise FeatureCheckError(f"feature checks failed: {failed}")
    return spark.createDataFrame([tuple(r) for r in rows], CHECK_SCHEMA)
