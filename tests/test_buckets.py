"""Merges into bucketed stages, and the length of the manifest."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from trackrecord.operators.cleaning import clean_titles
from trackrecord.plans.incremental import append_clean_titles
from trackrecord.sources import stages
from trackrecord.sources.buckets import BucketedStage
from trackrecord.sources.raw import read_raw
from trackrecord.sources.stages import StageStore

SCHEMA = "person string, film int, role string"


def test_merges_equal_a_dictionary(spark, tmp_path):
    stage, want, rnd = BucketedStage(StageStore(spark, str(tmp_path)), "credits", ["person"], buckets=8), {}, random.Random(2)
    assert stage.read() is None
    for _ in range(3):
        rows = {(rnd.choice(["a", "b", "c", "d", None]), rnd.randrange(4)): rnd.choice(["x", "y", None]) for _ in range(rnd.randrange(1, 5))}
        want |= rows
        batch = spark.createDataFrame([(p, f, r) for (p, f), r in rows.items()], SCHEMA)
        stage.merge(batch, ["person", "film"])
        assert stage.merge(batch, ["person", "film"]) == []
        assert sorted(map(str, stage.read().collect())) == sorted(str(r) for r in spark.createDataFrame([(p, f, r) for (p, f), r in want.items()], SCHEMA).collect())
    gone = spark.createDataFrame([("a",), (None,)], "person string")
    stage.merge(spark.createDataFrame([("a", 9, "z")], SCHEMA), ["person"], replaced=gone)
    left = {(r.person, r.film) for r in stage.read().collect()}
    assert left == {k for k in want if k[0] not in ("a", None)} | {("a", 9)}


def test_one_title_rewrites_one_bucket(spark, small_dir, tmp_path):
    store = StageStore(spark, str(tmp_path))
    raw = read_raw(spark, small_dir, "movies")
    whole = append_clean_titles(store, raw, "100")
    stage = BucketedStage(store, "movies_clean", ["imdb_title_id"], "100")
    before = stage.current()
    title = clean_titles(raw, 100).limit(1).collect()[0].imdb_title_id
    late = raw.where(raw.imdb_title_id == title)
    append_clean_titles(store, late, "100")
    assert stage.current() == before
    n = whole.count()
    changed = append_clean_titles(store, late.withColumn("title", F.concat("title", F.lit("!"))), "100")
    assert sum(path != before[k] for k, path in stage.current().items()) == 1
    assert changed.count() == n and changed.where(changed.title.endswith("!") & (changed.imdb_title_id == title)).count() == 1


def test_lookups_read_few_files_after_many_writes(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(stages, "EPOCH_FILES", 5)
    store = StageStore(spark, str(tmp_path))
    for k in range(17):
        store.publish(f"s{k % 3}", f"{k:03d}", k, tag=f"t{k % 2}")
        assert len(store._manifest().inputFiles()) <= 2 * 5 + 1
    assert [store.latest(f"s{k}") for k in range(3)] == [("015", 15), ("016", 16), ("014", 14)]
    assert store.latest("s0", "t0") == ("012", 12) and store.latest("s1", "t1") == ("013", 13)
    assert store.latest_before("s2", "t1") == "014"
