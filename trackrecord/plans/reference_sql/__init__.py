"""Plain SQL statements of what some jobs compute, used to test the Spark plans.

Each ``<query>.sql`` is one SELECT over the raw tables (``movies``,
``title_principals``, ``names``, ``ratings``) and over the results of the
queries it builds on, which it names like tables.  ``statement`` puts the
earlier queries in front as common table expressions, so the full text
runs as is on DuckDB with the raw tables registered under their names.
The statements use the default threshold of 100 percent.

They are written for clarity, not speed: windows run over whole people and
groups, exactly as the definitions read, which makes them an independent
check of the Spark jobs' range-split and closed-form plans.
"""

from __future__ import annotations

from importlib import resources

# The queries each statement reads, besides the raw tables.
BUILDS_ON: dict[str, tuple[str, ...]] = {
    "clean_titles": (),
    "clean_titles_rejects": (),
    "normalize_credits": (),
    "career_history": ("clean_titles", "normalize_credits"),
    "role_year_success": ("career_history",),
    "role_success_baseline": ("role_year_success",),
    "artist_weights": ("career_history", "role_success_baseline"),
    "role_weight": ("artist_weights",),
    "pivot_role_weights": ("role_weight",),
    "genre_year_rate": ("clean_titles",),
    "company_year_rate": ("clean_titles",),
    "genre_prior_by_year": ("genre_year_rate",),
    "company_prior_by_year": ("company_year_rate",),
    "genre_weight": ("clean_titles", "genre_year_rate"),
    "company_weight": ("clean_titles", "company_year_rate"),
    "feature_table": ("clean_titles", "pivot_role_weights", "genre_weight", "company_weight"),
    "artist_profitability": ("normalize_credits", "clean_titles"),
    "role_year_roi": ("normalize_credits", "clean_titles", "artist_profitability"),
    "audience_record": ("career_history", "feature_table"),
    "repeat_collaborations": ("career_history", "clean_titles"),
    "company_spellings": (),
}


def text(name: str) -> str:
    """The SELECT of one query, without the queries it builds on."""
    body = resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    lines = [ln for ln in body.splitlines() if not ln.lstrip().startswith("--")]
    return "\n".join(lines).strip().rstrip(";")


def _in_order(name: str, seen: list[str]) -> list[str]:
    for dep in BUILDS_ON[name]:
        _in_order(dep, seen)
    if name not in seen:
        seen.append(name)
    return seen


def statement(name: str) -> str:
    """The full statement of ``name``, earlier queries included as CTEs."""
    order = _in_order(name, [])
    earlier = order[:-1]
    if not earlier:
        return text(name)
    ctes = ",\n".join(f"{n} AS (\n{text(n)}\n)" for n in earlier)
    return f"WITH {ctes}\n{text(name)}"


def statements() -> dict[str, str]:
    return {name: statement(name) for name in BUILDS_ON}
