"""Cleaning, credit and career rules on small hand-built rows, odd cases included.

All titles, people and money values below are made up for the tests.
"""

from __future__ import annotations

import pytest

from trackrecord.operators import careers, cleaning
from trackrecord.sources.schemas import MOVIES, NAMES, TITLE_PRINCIPALS

BASE = {
    "imdb_title_id": "tt9000001", "title": "A", "original_title": "A", "year": "2005",
    "date_published": "2005-03-01", "genre": "Drama", "duration": "100", "country": "USA",
    "language": "English", "avg_vote": "6.1", "votes": "1000", "budget": "$ 10000000",
    "usa_gross_income": "$ 5000000", "worlwide_gross_income": "$ 20000000",
}


def movies(spark, *overrides):
    rows = []
    for i, o in enumerate(overrides):
        r = dict(BASE, imdb_title_id=f"tt{9000001 + i:07d}", **o)
        rows.append(tuple(r.get(f.name) for f in MOVIES.fields))
    return spark.createDataFrame(rows, MOVIES)


def kept_ids(df):
    return sorted(r.imdb_title_id for r in df.select("imdb_title_id").collect())


def test_money_and_country_rules(spark):
    raw = movies(
        spark,
        {},                                          # kept
        {"country": "UK, usa"},                      # kept: 'us' in any case
        {"country": "Austria"},                      # kept: contains 'us'
        {"country": "France"},                       # not_us
        {"country": ""},                             # not_us: empty is missing
        {"usa_gross_income": None},                  # no_us_gross
        {"usa_gross_income": ""},                    # no_us_gross
        {"budget": "EUR 5000000"},                   # not_dollar
        {"budget": "$ 0"},                           # zero_budget
        {"budget": "$ 12,500,000"},                  # junk digits read as 0
        {"year": "TV Movie 2019"},                   # year value 0
        {"year": "1978"},                            # before 1979
        {"budget": "$ 1999999"},                     # small budget
        {"budget": "$ 2000000"},                     # kept: exactly the floor
    )
    ids = kept_ids(cleaning.clean_titles(raw, 100))
    assert ids == ["tt9000001", "tt9000002", "tt9000003", "tt9000014"]
    reasons = {r.reason: r.n for r in cleaning.count_by_reason(cleaning.clean_title_rejects(raw)).collect()}
    assert reasons == {"not_us": 2, "no_us_gross": 2, "no_budget": 0, "not_dollar": 1,
                       "zero_budget": 2, "before_1979": 2, "small_budget": 1}


@pytest.mark.parametrize("gross,t,flag", [
    ("$ 20000000", 100, 1),   # exactly double: success at 100 percent
    ("$ 19999999", 100, 0),
    ("$ 15500000", 55, 1),    # exactly 1.55 times
    ("$ 15499999", 55, 0),
    ("$ 10000000", 0, 1),     # break-even counts at 0 percent
    ("", 0, 0),               # missing worldwide gross is 0
])
def test_boundary_returns(spark, gross, t, flag):
    out = cleaning.clean_titles(movies(spark, {"worlwide_gross_income": gross}), t).collect()
    assert out[0].success_flag == flag


def test_typed_columns(spark):
    out = cleaning.clean_titles(movies(spark, {"duration": "12a", "votes": None, "avg_vote": "x"}), 100).collect()[0]
    assert out.duration is None and out.votes is None and out.avg_vote is None
    assert out.pct_profitable == pytest.approx(100.0)


def test_normalize_credits(spark):
    lines = spark.createDataFrame([
        ("tt1", "1", "nm1", "actress\r", None, None),
        ("tt1", "1", "nm1", "actress\r", None, None),     # re-delivered copy
        ("tt1", "2", "nm1", "actor", None, None),          # same person, same role again
        ("tt1", "3", "nm1", "producer", None, None),       # second role kept
        ("tt1", "4", "nm2", "Actress", None, None),        # case-sensitive: kept as is
        ("tt9", "1", "nm3", "self\r", None, None),         # unknown title still kept
    ], TITLE_PRINCIPALS)
    got = sorted(tuple(r) for r in cleaning.normalize_credits(lines).collect())
    assert got == [("tt1", "nm1", "actor"), ("tt1", "nm1", "producer"), ("tt1", "nm2", "Actress"),
                   ("tt9", "nm3", "self")]


def test_career_same_date_credits_share_total(spark):
    raw = movies(
        spark,
        {"date_published": "2001-01-01", "worlwide_gross_income": "$ 5000000"},   # flop
        {"date_published": "2002-05-05", "worlwide_gross_income": "$ 30000000"},  # hit
        {"date_published": "2002-05-05", "worlwide_gross_income": "$ 30000000"},  # hit, same day
        {"date_published": "2003", "worlwide_gross_income": "$ 1000000"},          # year-only date
    )
    base = cleaning.clean_title_base(raw)
    credits = spark.createDataFrame([
        ("tt9000001", "nm1", "actor"), ("tt9000002", "nm1", "actor"),
        ("tt9000002", "nm1", "producer"), ("tt9000003", "nm1", "actor"), ("tt9000004", "nm1", "actor"),
        ("tt9000002", "nm404", "actor"),                                          # person not in names
    ], "imdb_title_id string, imdb_name_id string, category string")
    names = spark.createDataFrame([("nm1", "Made Up Person", None, None, None, None, None)], NAMES)
    rows = careers.career_history(credits, base, names, [100]).orderBy("movie_num").collect()
    assert [r.movie_num for r in rows] == [1, 2, 3, 4, 5]
    assert [(r.imdb_title_id, r.category) for r in rows] == [
        ("tt9000001", "actor"), ("tt9000002", "actor"), ("tt9000002", "producer"),
        ("tt9000003", "actor"), ("tt9000004", "actor")]
    assert [r.num_success for r in rows] == [0, 3, 3, 3, 3]
    rates = [r.success_rate for r in rows]
    assert rates == pytest.approx([0.0, 150.0, 100.0, 75.0, 60.0])
    assert rows[0].prior_success_rate is None
    for i in range(1, 5):
        assert rows[i].prior_success_rate == pytest.approx(sum(rates[:i]) / i)
