"""Cases where a small fault would lose rows or results without an error."""

from __future__ import annotations

import random

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Window
from pyspark.sql import functions as F

from trackrecord.functions import money_value, year_number
from trackrecord.operators.modelling import fit_logit_table
from trackrecord.operators.ordering import position_within
from trackrecord.plans import jobs, model_jobs
from trackrecord.plans.incremental import upsert
from trackrecord.runtime import stage_root
from trackrecord.sources.schemas import RAW_SCHEMAS
from trackrecord.sources.stages import StageStore


def test_positions_do_not_depend_on_shuffle_reuse(spark):
    rows = spark.range(0, 200_000, numPartitions=7).select(
        (F.xxhash64("id") % 3).alias("g"), F.xxhash64("id", F.lit(1)).alias("k"), F.sha2(F.col("id").cast("string"), 256).alias("extra"))
    want = rows.withColumn("position", F.row_number().over(Window.partitionBy("g").orderBy("k")))
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        got = position_within(rows, ["g"], ["k"])
        assert got.count() == 200_000
        assert got.select(*want.columns).exceptAll(want).count() == 0
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")


def test_odd_numbers(spark):
    texts = ["$ 25000000", "$ 25000000\n", "$ " + "9" * 20, "$ ", None]
    got = spark.createDataFrame([(k, t) for k, t in enumerate(texts)], "k int, t string").orderBy("k").select(money_value("t")).collect()
    assert [r[0] for r in got] == [25_000_000, 0, 0, 0, 0]
    years = spark.createDataFrame([(0, "1999"), (1, "19990000000"), (2, "1999\n"), (3, None)], "k int, t string").orderBy("k").select(year_number("t")).collect()
    assert [r[0] for r in years] == [1999, 0, 0, 0]


def test_unreadable_manifest_stops_a_merge(spark, tmp_path):
    store = StageStore(spark, str(tmp_path / "stages"))
    upsert(store, "s", "t", spark.createDataFrame([(1, "a")], "k int, v string"), ["k"])
    manifest = tmp_path / "stages" / "_manifest"
    (manifest / "part-damaged.parquet").write_text("not a Parquet file, made up for the test")
    with pytest.raises((PySparkException, Py4JJavaError)):
        upsert(store, "s", "t", spark.createDataFrame([(2, "b")], "k int, v string"), ["k"])
    assert len(list((tmp_path / "stages" / "s").iterdir())) == 1


def labelled(spark, rule, scale=1.0):
    rng = random.Random(2)
    rows = []
    for _ in range(400):
        a, b = rng.gauss(0, 1), rng.gauss(0, 1)
        rows.append((int(rule(a, b, rng)), a, b * scale))
    return spark.createDataFrame(rows, "success_flag int, a double, b double")


def test_logit_does_not_depend_on_scale(spark):
    rule = lambda a, b, rng: rng.random() < 1 / (1 + 2.7 ** (-a - b))
    one = fit_logit_table(labelled(spark, rule), ["a", "b"])
    small = fit_logit_table(labelled(spark, rule, 1e-5), ["a", "b"])
    assert small.coef[1] == pytest.approx(one.coef[1] * 1e5, rel=1e-6) and small.se[1] == pytest.approx(one.se[1] * 1e5, rel=1e-6)
    assert small.z == pytest.approx(one.z, rel=1e-6) and small.p == pytest.approx(one.p, rel=1e-5)


@pytest.mark.parametrize("rule", [lambda a, b, rng: a > 0, lambda a, b, rng: a - 2 * b > 0])
def test_separated_labels_have_no_fit(spark, rule):
    assert set(fit_logit_table(labelled(spark, rule), ["a", "b"]).coef) == {None}
    twice = labelled(spark, lambda a, b, rng: rng.random() < 0.5).withColumn("b", F.col("a") * 2)
    assert set(fit_logit_table(twice, ["a", "b"]).coef) == {None}


def test_raw_stages_keep_their_names_and_rows(spark, small_dir):
    counts = {r.table_name: r.n_rows for r in jobs.ingest_raw_tables(spark, small_dir).collect()}
    store = StageStore(spark, stage_root(spark, small_dir))
    assert {name: store.read(name).count() for name in RAW_SCHEMAS} == counts


def test_a_second_export_replaces_the_first(spark, small_dir):
    counts = [{r.roi_threshold: r.n_rows for r in jobs.export_features(spark, small_dir).collect()} for _ in range(2)]
    current = {r["roi_threshold"]: r["count"] for r in jobs.read_export(spark, small_dir).groupBy("roi_threshold").count().collect()}
    assert counts[0] == counts[1] == current


def test_tree_report_follows_from_the_evaluations(spark, small_dir):
    report = {(r.roi_threshold, r.split, r.label): r for r in model_jobs.tree_report(spark, small_dir).collect()}
    for split, job in (("test", model_jobs.tree_test_eval), ("holdout", model_jobs.tree_holdout)):
        for cells in job(spark, small_dir).collect():
            row = report[cells.roi_threshold, split, "1"]
            assert row.support == cells.fn + cells.tp
            assert row.precision == pytest.approx(cells.tp / (cells.tp + cells.fp) if cells.tp + cells.fp else 0)
            assert row.recall == pytest.approx(cells.tp / row.support if row.support else 0)


def test_genre_titles_keep_their_weights(spark, small_dir):
    features = jobs.feature_table(spark, small_dir)
    got = jobs.genre_titles(spark, small_dir, genre="DRAMA")
    assert got.columns == features.columns and got.count() > 0
    assert got.exceptAll(features.where("genre = 'Drama'")).count() == 0
