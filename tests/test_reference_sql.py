"""Each job against its plain SQL statement run on DuckDB over the same raw tables."""

from __future__ import annotations

import duckdb
import pytest

from tests.frames import assert_same_rows
from trackrecord.plans import jobs, report_jobs
from trackrecord.plans import reference_sql

JOBS = {
    "clean_titles": jobs.clean_titles,
    "clean_titles_rejects": jobs.clean_titles_rejects,
    "normalize_credits": jobs.normalize_credits,
    "career_history": jobs.career_history,
    "role_year_success": jobs.role_year_success,
    "role_success_baseline": jobs.role_success_baseline,
    "artist_weights": jobs.artist_weights,
    "role_weight": jobs.role_weight,
    "pivot_role_weights": jobs.pivot_role_weights,
    "genre_year_rate": jobs.genre_year_rate,
    "company_year_rate": jobs.company_year_rate,
    "genre_prior_by_year": jobs.genre_prior_by_year,
    "company_prior_by_year": jobs.company_prior_by_year,
    "genre_weight": jobs.genre_weight,
    "company_weight": jobs.company_weight,
    "feature_table": jobs.feature_table,
    "artist_profitability": report_jobs.artist_profitability,
    "role_year_roi": report_jobs.role_year_roi,
    "audience_record": report_jobs.audience_record,
    "repeat_collaborations": report_jobs.repeat_collaborations,
    "company_spellings": report_jobs.company_spellings,
}


def duck(base_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in ("movies", "title_principals", "names", "ratings"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{base_dir}/{name}.parquet')")
    return con


def test_every_statement_has_a_job():
    assert set(reference_sql.BUILDS_ON) == set(JOBS)


@pytest.mark.parametrize("name", sorted(JOBS))
@pytest.mark.parametrize("folder", ["mid_dir", "odd_dir"])
def test_job_matches_sql(spark, request, folder, name):
    base = request.getfixturevalue(folder)
    got = JOBS[name](spark, base).toPandas()
    want = duck(base).execute(reference_sql.statement(name)).df()
    assert_same_rows(got, want)
