"""Profiles of tables and features: shapes, classes, missing values, densities, sketches."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trackrecord.config import SETTINGS


def table_profile(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    """One row per (table, column): position, type, row count and column count.

    Schemas are read from the plans; only the row counts run on the data,
    one aggregate per table joined back on the table name.
    """
    schema_rows = [
        (name, field, i + 1, dtype, len(df.columns))
        for name, df in tables.items()
        for i, (field, dtype) in enumerate(df.dtypes)
    ]
    cols = spark.createDataFrame(
        schema_rows, "table_name string, column_name string, position int, dtype string, n_cols int")
    counts = None
    for name, df in tables.items():
        c = df.agg(F.count(F.lit(1)).alias("n_rows")).withColumn("table_name", F.lit(name))
        counts = c if counts is None else counts.unionByName(c)
    return cols.join(F.broadcast(counts), "table_name").select(
        "table_name", "column_name", "position", "dtype",
        F.col("n_rows").cast("bigint").alias("n_rows"), "n_cols")


def class_counts(df: DataFrame, stage: str, label: str = SETTINGS.label) -> DataFrame:
    """Titles per (threshold, label) for one stage."""
    return df.groupBy("roi_threshold", label).agg(F.count(F.lit(1)).alias("n")).withColumn("stage", F.lit(stage))


def class_balance(spark: SparkSession, stages: dict[str, DataFrame], thresholds: Sequence[int],
                  label: str = SETTINGS.label) -> DataFrame:
    """Titles per label for each threshold and stage, every cell present (0 when empty)."""
    grid = spark.createDataFrame(
        [(int(t), st, f) for t in thresholds for st in stages for f in (0, 1)],
        f"roi_threshold int, stage string, {label} int")
    counts = None
    for st, df in stages.items():
        c = class_counts(df, st, label)
        counts = c if counts is None else counts.unionByName(c)
    return grid.join(counts, ["roi_threshold", "stage", label], "left").select(
        "roi_threshold", "stage", label, F.coalesce("n", F.lit(0)).cast("bigint").alias("n"))


def null_profile(df: DataFrame) -> DataFrame:
    """Missing values per column: NULL, or NaN for double columns.  Empty text is a value."""
    exprs = []
    for name, dtype in df.dtypes:
        missing = F.col(name).isNull()
        if dtype in ("double", "float"):
            missing = missing | F.isnan(F.col(name))
        exprs.append(F.sum(F.when(missing, 1).otherwise(0)).cast("bigint").alias(name))
    wide = df.agg(*exprs)
    stacked = wide.unpivot([], list(df.columns), "column_name", "n_missing")
    return stacked.select("column_name", (F.col("n_missing") > 0).alias("has_missing"), "n_missing")


def pairwise_density(frame: DataFrame, predictors: Sequence[str], bins: int = SETTINGS.density_bins,
                     label: str = SETTINGS.label) -> DataFrame:
    """Per-label binned counts for every ordered predictor pair, per threshold.

    Bins are equal-width between each predictor's minimum and maximum at the
    threshold.  Rows are first counted per full combination of bins, so the
    pair expansion runs on that summary, not on the titles.
    """
    predictors = list(predictors)
    ranges = frame.groupBy("roi_threshold").agg(*[
        x for p in predictors for x in (F.min(p).alias(f"_lo_{p}"), F.max(p).alias(f"_hi_{p}"))
    ])
    binned = frame.join(F.broadcast(ranges), "roi_threshold")
    bin_cols = []
    for p in predictors:
        lo, hi = F.col(f"_lo_{p}"), F.col(f"_hi_{p}")
        raw = F.lit(1) + F.floor(F.lit(float(bins)) * (F.col(p) - lo) / (hi - lo))
        b = F.when(hi == lo, F.lit(1)).otherwise(F.least(raw.cast("int"), F.lit(bins)))
        bin_cols.append(b.cast("int").alias(f"_bin_{p}"))
    cells = binned.select("roi_threshold", label, *bin_cols).groupBy(
        "roi_threshold", label, *[f"_bin_{p}" for p in predictors]).agg(F.count(F.lit(1)).alias("_n"))
    pairs = F.explode(F.array(*[
        F.struct(F.lit(x).alias("x"), F.lit(y).alias("y"),
                 F.col(f"_bin_{x}").alias("x_bin"), F.col(f"_bin_{y}").alias("y_bin"))
        for x in predictors for y in predictors
    ])).alias("_p")
    return (
        cells.select("roi_threshold", label, "_n", pairs)
        .groupBy("roi_threshold", "_p.x", "_p.y", "_p.x_bin", "_p.y_bin", label)
        .agg(F.sum("_n").cast("bigint").alias("n"))
        .select("roi_threshold", "x", "y", "x_bin", "y_bin", label, "n")
    )


def predictor_drift(frame: DataFrame, predictors: Sequence[str], thresholds: Sequence[int],
                    bins: int = SETTINGS.density_bins) -> DataFrame:
    """Each predictor's histogram and mean on development and hold-out titles, per threshold.

    Both splits share equal-width bins between the predictor's minimum and maximum; a constant
    predictor has all titles in bin 1.  Every bin has a row.
    """
    of = ["roi_threshold", "predictor"]
    values = frame.unpivot(["roi_threshold", "split"], list(predictors), "predictor", "_value")
    ranges = values.groupBy(*of).agg(F.min("_value").alias("_lo"), F.max("_value").alias("_hi"))
    width = F.col("_hi") - F.col("_lo")
    # The addend lifts a value that misses an edge only by rounding.
    raw = F.floor(F.lit(float(bins)) * (F.col("_value") - F.col("_lo")) / width + F.lit(1e-9)) + F.lit(1)
    place = F.when(width < F.lit(1e-9), F.lit(1)).otherwise(F.least(raw, F.lit(bins))).cast("int")
    cells = (
        values.join(F.broadcast(ranges), of)  # a row per threshold and predictor
        .groupBy(*of, "split", place.alias("bin")).agg(F.count(F.lit(1)).alias("_n"), F.sum("_value").alias("_sum"))
    )
    grid = frame.sparkSession.createDataFrame(
        [(int(t), p, split, b) for t in thresholds for p in predictors
         for split in ("development", "holdout") for b in range(1, bins + 1)],
        "roi_threshold int, predictor string, split string, bin int")
    whole = Window.partitionBy(*of, "split")
    split_n = F.coalesce(F.sum("_n").over(whole), F.lit(0))
    return grid.join(F.broadcast(cells), [*of, "split", "bin"], "left").select(
        *of, "split", "bin", F.coalesce("_n", F.lit(0)).cast("bigint").alias("n"), split_n.cast("bigint").alias("split_n"),
        F.try_divide(F.sum("_sum").over(whole), split_n).alias("split_mean"))


def approx_distinct_people(credits: DataFrame, clean_base: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact credits and estimated distinct people per (year, role) on clean titles.

    HyperLogLog++ sketches merge map-side, so a prolific person costs no
    more than anyone else; the estimate is capped at the exact credit count.
    """
    rows = credits.select("imdb_title_id", "imdb_name_id", "category").join(
        clean_base.select("imdb_title_id", "year"), "imdb_title_id")
    agg = rows.groupBy("year", "category").agg(
        F.count(F.lit(1)).alias("n_credits"),
        F.approx_count_distinct("imdb_name_id", rsd).alias("_est"),
    )
    return agg.select("year", "category", "n_credits",
                      F.least(F.col("_est"), F.col("n_credits")).cast("bigint").alias("n_people"))


def approx_roi_quantiles(clean_base: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Exact count and approximate quartiles and 90th percentile of return per year."""
    q = F.percentile_approx("pct_profitable", [0.25, 0.5, 0.75, 0.9], accuracy)
    agg = clean_base.groupBy("year").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return agg.select("year", F.col("n").cast("bigint").alias("n"),
                      *[F.col("_q")[i].alias(n) for i, n in enumerate(["q25", "q50", "q75", "q90"])])


CHECK_SCHEMA = T.StructType([
    T.StructField("roi_threshold", T.IntegerType()),
    T.StructField("check", T.StringType()),
    T.StructField("n", T.LongType()),
    T.StructField("ok", T.BooleanType()),
])
