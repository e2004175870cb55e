"""Model experiments over the threshold sweep.

``ModelLab`` writes the model frame once as a stage (complete cases with
their time split and random part), and every fit reads that stage, so the
feature history is never recomputed per fit.  Fits are cached per
(threshold, model, predictors, rows).  Scored sets are built as one pass
over the frame with a per-threshold CASE expression of the fitted numbers.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trackrecord.config import SETTINGS, Settings
from trackrecord.operators import modelling as M
from trackrecord.plans.build import Build
from trackrecord.runtime import scratch_root
from trackrecord.sources.stages import new_version

T = TypeVar("T")

FRAME_COLUMNS = ["roi_threshold", "imdb_title_id", "success_flag", "year", *SETTINGS.predictors]


class ModelLab:
    """Fits and scores of the film-return models at every threshold of a sweep."""

    def __init__(self, spark: SparkSession, base_dir: str, s: Settings = SETTINGS, build: Build | None = None):
        self.spark = spark
        self.base_dir = base_dir
        self.s = s
        self.build = build or Build(spark, base_dir, s.thresholds, s)
        self.thresholds = self.build.thresholds
        self._frame: DataFrame | None = None
        self._fits: dict[tuple, object] = {}
        self._model_dir = f"{scratch_root(spark, base_dir)}/models/{new_version()}"

    # ------------------------------------------------------------------ rows
    def frame(self) -> DataFrame:
        """Complete cases of the sweep with ``split`` and ``part`` (NULL on hold-out rows)."""
        if self._frame is None:
            mf = M.temporal_split(M.model_frame(self.build.feature_rows(), self.s.predictors), self.s.holdout_after_year)
            part = F.when(F.col("split") == "development", F.when(
                M.test_member("imdb_title_id", self.s.split_seed, self.s.test_md5_below), F.lit("test"))
                .otherwise(F.lit("train")))
            mf = mf.withColumn("part", part)
            self._frame = self.build.store.write("model_frame", mf, partition_by=["roi_threshold"],
                                                 tag=self.build.tag)
        return self._frame

    def rows(self, which: str, threshold: int | None = None) -> DataFrame:
        """'train', 'test', 'development', 'holdout' or 'all' rows, optionally of one threshold."""
        f = self.frame()
        if which in ("train", "test"):
            f = f.filter(F.col("part") == which)
        elif which in ("development", "holdout"):
            f = f.filter(F.col("split") == which)
        elif which != "all":
            raise ValueError(which)
        if threshold is not None:
            f = f.filter(F.col("roi_threshold") == int(threshold))
        return f

    def predictor_set(self, name: str, threshold: int) -> tuple[str, ...]:
        if name == "full":
            return tuple(self.s.predictors)
        if name == "reduced":
            return tuple(self.s.reduced_predictors[int(threshold)])
        raise ValueError(name)

    # ------------------------------------------------------------------ fits
    def _fit_together(self, keys: Sequence[tuple], fit: Callable) -> list:
        """The models of ``keys``; those not fitted yet share their passes over the frame.

        A key is ``(kind, threshold, predictors, rows)``.
        """
        new = [k for k in dict.fromkeys(keys) if k not in self._fits]
        if new:
            column = {"train": "part", "test": "part"}
            sets = {f"{t}:{rows}": (F.col("roi_threshold") == t) & (F.col(column.get(rows, "split")) == rows) for _, t, _, rows in new}
            problems = [M.Problem(f"{t}:{rows}", predictors) for _, t, predictors, rows in new]
            self._fits.update(zip(new, fit(self.frame(), sets, problems)))
        return [self._fits[k] for k in keys]

    def logistics(self, wanted: Sequence[tuple[int, str | tuple[str, ...], str]]) -> list[M.LinearModel | None]:
        """Logistic models by threshold, predictors (``full``, ``reduced`` or their names) and the rows they are fitted on."""
        names = lambda t, p: self.predictor_set(p, t) if isinstance(p, str) else p
        return self._fit_together([("logistic", t, names(t, p), rows) for t, p, rows in wanted], M.fit_logistics)

    def logits(self, fit_on: str = "train") -> list[M.LogitTable]:
        """The unpenalised logit of every threshold."""
        return self._fit_together([("logit", t, tuple(self.s.predictors), fit_on) for t in self.thresholds], M.fit_logit_tables)

    def tree(self, threshold: int, fit_on: str = "train") -> list[M.TreeNode]:
        key = ("tree", threshold, fit_on)
        if key not in self._fits:
            rows = self.rows(fit_on, threshold)
            depth = self.s.tree_depth[int(threshold)]
            path = f"{self._model_dir}/tree-t{threshold}-{fit_on}"
            self._fits[key] = M.fit_tree(rows, self.s.predictors, depth, path, self.s) if rows.limit(1).count() else []
        return self._fits[key]

    # ------------------------------------------------------------------ scoring
    def _for_each(self, fit: Callable[[int], T]) -> dict[int, T]:
        """``fit`` of every threshold; the fits are independent jobs and run side by side."""
        self.frame()
        with ThreadPoolExecutor(len(self.thresholds)) as pool:
            return dict(zip(self.thresholds, pool.map(fit, self.thresholds)))

    def _by_threshold(self, exprs: dict[int, Column | None], default: Column) -> Column:
        out = None
        for t, e in exprs.items():
            e = default if e is None else e
            out = F.when(F.col("roi_threshold") == t, e) if out is None else out.when(F.col("roi_threshold") == t, e)
        return out.otherwise(default)

    def scored_logistic(self, rows: str, predictors: str = "full", fit_on: str = "train") -> DataFrame:
        """``rows`` of every threshold with ``probability`` and ``prediction`` from the chosen fit."""
        models = dict(zip(self.thresholds, self.logistics([(t, predictors, fit_on) for t in self.thresholds])))
        prob = self._by_threshold({t: (m.probability() if m else None) for t, m in models.items()},
                                  F.lit(None).cast("double"))
        df = self.rows(rows).withColumn("probability", prob)
        return df.withColumn("prediction", F.when(F.col("probability") > 0.5, 1).otherwise(0))

    def scored_tree(self, rows: str, fit_on: str = "train") -> DataFrame:
        trees = self._for_each(lambda t: self.tree(t, fit_on))
        preds = {t: (M.tree_prediction(tree) if tree else None) for t, tree in trees.items()}
        return self.rows(rows).withColumn("prediction", self._by_threshold(preds, F.lit(0)))

    def logistic_sets(self, predictors: str = "full") -> DataFrame:
        """'test' rows scored by the train fit and 'holdout' rows by the development fit."""
        self.logistics([(t, predictors, rows) for t in self.thresholds for rows in ("train", "development")])
        test = self.scored_logistic("test", predictors, "train").withColumn("eval_split", F.lit("test"))
        hold = self.scored_logistic("holdout", predictors, "development").withColumn("eval_split", F.lit("holdout"))
        return test.unionByName(hold)

    def key_rows(self, splits: Sequence[str] = ("test", "holdout"), extra: dict | None = None) -> DataFrame:
        """Expected (threshold, split[, ...]) combinations, so empty sets still report."""
        extra = extra or {}
        cols = ["roi_threshold", "eval_split", *extra.keys()]
        rows = [(int(t), sp, *extra.values()) for t in self.thresholds for sp in splits]
        schema = ", ".join([f"roi_threshold int", "eval_split string"] + [f"{k} string" for k in extra])
        return self.spark.createDataFrame(rows, schema).select(*cols)
