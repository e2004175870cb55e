"""Credit lines with problems."""

from __future__ import annotations

from trackrecord.operators import cleaning
from trackrecord.sources.schemas import RAW_SCHEMAS


def test_only_suspect_lines_are_grouped_as_a_whole(spark):
    lines = [  # made up for this test
        ("t1", "1", "n1", "actor", None, "[\"A\"]"), ("t1", "2", "n1", "actor", None, None), ("t1", "2", "n1", "actor", None, None),
        (None, "1", "n1", "actress\r", None, None), ("t9", "1", "n9", "juggler", None, None), ("t1", "3", None, "writer", "x", None),
    ]
    credits = spark.createDataFrame(lines, RAW_SCHEMAS["title_principals"])
    movies, names = spark.createDataFrame([("t1",)], "imdb_title_id string"), spark.createDataFrame([("n1",)], "imdb_name_id string")
    bad = cleaning.credit_problems(credits, movies, names)
    assert {(r.imdb_title_id, r.ordering): (r.n_lines, r.problems) for r in bad.collect()} == {
        ("t1", "2"): (2, ["repeated_line"]), (None, "1"): (1, ["carriage_return", "unknown_title"]),
        ("t9", "1"): (1, ["unknown_title", "unknown_person", "unknown_role"]), ("t1", "3"): (1, ["unknown_person"]),
    }
    plan = bad._jdf.queryExecution().optimizedPlan().toString()
    assert "isnotnull(_repeated" in plan[plan.index("Aggregate [imdb_title_id"):]  # below the grouping of whole lines
