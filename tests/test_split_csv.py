"""CSV files cut at any place, also inside quoted fields, against Python's own CSV reader."""

from __future__ import annotations

import csv
import random
import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trackrecord.sources.split_csv import read_split_csv, records

SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in ("id", "a b", "c")])


@pytest.fixture
def small_splits(spark):
    sizes = {"spark.sql.files.maxPartitionBytes": "150", "spark.sql.files.openCostInBytes": "1"}
    before = {k: spark.conf.get(k) for k in sizes}
    for k, v in sizes.items():
        spark.conf.set(k, v)
    yield
    for k, v in before.items():
        spark.conf.set(k, v)


def write(path, rows, line_end):
    with open(path, "w", newline="", encoding="utf-8") as out:
        csv.writer(out, lineterminator=line_end).writerows([["id", "a\nb", "c"], *rows])


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_equals_a_sequential_reader(spark, small_splits, tmp_path, line_end):
    rng = random.Random(4)
    parts = ["x", '"', ",", "\n", "\r\n", "é", " ", "word", '","', '"\n"', "\n\n"]
    want = []
    for k in range(3):
        rows = [[f"{k}-{i}", *("".join(rng.choices(parts, k=rng.choice([0, 1, 3, 12]))) for _ in range(2))] for i in range(150)]
        rows[70][1] = "line\n" * 200  # one field longer than many splits
        write(tmp_path / f"{k}.csv", rows, line_end)
        want += rows
    got = read_split_csv(spark, str(tmp_path), SCHEMA)
    assert got.columns == SCHEMA.names
    assert sorted([v or "" for v in r] for r in got.collect()) == sorted(want)
    lines = spark.read.option("lineSep", "\n").text(str(tmp_path))
    assert lines.select("_metadata.file_path", "_metadata.file_block_start").distinct().count() > 30
    assert records(spark, str(tmp_path)).filter("header").count() == 3


def test_ragged_blank_and_typed_records(spark, tmp_path):
    (tmp_path / "t.csv").write_text('n,t\n1,"a"\n\n2\n3,b,surplus\nx,""\n4,"no end\n5,c\n')
    schema = T.StructType([T.StructField("n", T.IntegerType()), T.StructField("t", T.StringType())])
    got = read_split_csv(spark, str(tmp_path), schema).orderBy(F.col("n").asc_nulls_last()).collect()
    assert [(r.n, r.t) for r in got[:3]] == [(1, "a"), (2, None), (3, "b")]
    assert got[3].n == 4 and got[3].t.startswith("no end\n5,c") and got[4].n is None and len(got) == 5


def test_files_without_rows(spark, tmp_path):
    (tmp_path / "empty.csv").write_text("")
    (tmp_path / "header.csv").write_text("id,b,c\n")
    assert read_split_csv(spark, str(tmp_path), SCHEMA).count() == 0


def test_lines_are_not_shuffled_to_count_the_quotes_before_them(spark, small_splits, tmp_path):
    write(tmp_path / "t.csv", [[str(k), "a\nb" if k % 9 == 0 else "a", "c"] for k in range(100)], "\n")
    plan = records(spark, str(tmp_path))._jdf.queryExecution().optimizedPlan().toString()
    assert "file#" in plan
    assert not re.search(r"Window .*, \[file#\d+, split#\d+L?\]", plan)  # such a window brings the lines of a split together
