"""Cleaning and labelling of raw titles and credit lines.

``clean_title_base`` is one narrow filter-and-project over the raw titles:
no shuffle, and the NULL and prefix tests reach the Parquet scan as pushed
filters.  The label is added separately so that several return thresholds
can share one cleaning pass.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackrecord.config import SETTINGS, Settings
from trackrecord.functions import (
    double_or_null,
    int_or_null,
    is_missing,
    money_value,
    normalise_role,
    roi_pct,
    success_flag,
    year_number,
)
from trackrecord.operators.ordering import broadcast_if_small
from trackrecord.runtime import write_once
from trackrecord.sources.schemas import CLEAN_TITLES

CLEAN_COLUMNS = [f.name for f in CLEAN_TITLES.fields]
BASE_COLUMNS = [c for c in CLEAN_COLUMNS if c != "success_flag"]

REJECT_REASONS = (
    "not_us", "no_us_gross", "no_budget", "not_dollar",
    "zero_budget", "before_1979", "small_budget",
)


def _rule_failures(s: Settings) -> list[tuple[str, Column]]:
    """(reason, failed) pairs in the order the rules are applied."""
    budget_value = money_value("budget")
    return [
        ("not_us", ~F.coalesce(F.lower(F.col("country")).contains(s.country_text.lower()), F.lit(False))),
        ("no_us_gross", is_missing("usa_gross_income")),
        ("no_budget", is_missing("budget")),
        ("not_dollar", ~F.coalesce(F.col("budget").startswith(s.currency_prefix), F.lit(False))),
        ("zero_budget", budget_value == F.lit(0)),
        ("before_1979", year_number("year") < F.lit(s.min_year)),
        ("small_budget", budget_value < F.lit(s.min_budget)),
    ]


def keep_condition(s: Settings = SETTINGS) -> Column:
    """True for raw titles that pass every cleaning rule."""
    cond = F.lit(True)
    for _, failed in _rule_failures(s):
        cond = cond & ~failed
    return cond


def clean_title_base(movies: DataFrame, s: Settings = SETTINGS) -> DataFrame:
    """Kept titles with typed columns, money parsed and the return computed; no label yet."""
    budget = money_value("budget")
    world = money_value("worlwide_gross_income")
    kept = movies.filter(
        F.col("country").isNotNull()
        & F.col("usa_gross_income").isNotNull()
        & F.col("budget").startswith(s.currency_prefix)
        & keep_condition(s)
    )
    return kept.select(
        F.col("imdb_title_id"),
        F.col("title"),
        F.col("original_title"),
        year_number("year").alias("year"),
        F.col("date_published"),
        F.col("genre"),
        int_or_null("duration").alias("duration"),
        F.col("country"),
        F.col("language"),
        F.col("director"),
        F.col("writer"),
        F.col("production_company"),
        F.col("actors"),
        double_or_null("avg_vote").alias("avg_vote"),
        int_or_null("votes").alias("votes"),
        budget.alias("budget"),
        money_value("usa_gross_income").alias("usa_gross_income"),
        world.alias("worldwide_gross_income"),
        roi_pct(world, budget).alias("pct_profitable"),
        double_or_null("metascore").alias("metascore"),
        double_or_null("reviews_from_users").alias("reviews_from_users"),
        double_or_null("reviews_from_critics").alias("reviews_from_critics"),
    )


def label(base: DataFrame, threshold: int | Column) -> DataFrame:
    """Adds ``success_flag`` at the return threshold, keeping the clean column order."""
    flag = success_flag("worldwide_gross_income", "budget", threshold)
    return base.withColumn("success_flag", flag).select(*CLEAN_COLUMNS, *[
        c for c in base.columns if c not in CLEAN_COLUMNS
    ])


def clean_titles(movies: DataFrame, threshold: int = SETTINGS.default_threshold,
                 s: Settings = SETTINGS) -> DataFrame:
    """Raw titles to cleaned, labelled titles (the ``movies_clean`` stage)."""
    return label(clean_title_base(movies, s), threshold)


def with_thresholds(base: DataFrame, thresholds: Sequence[int]) -> DataFrame:
    """One labelled copy of each clean title per threshold, keyed by ``roi_threshold``."""
    ts = F.explode(F.array(*[F.lit(int(t)) for t in thresholds])).alias("roi_threshold")
    exploded = base.select(ts, *base.columns)
    return exploded.withColumn(
        "success_flag", success_flag("worldwide_gross_income", "budget", F.col("roi_threshold"))
    )


def reject_reason(s: Settings = SETTINGS) -> Column:
    """The first cleaning rule a raw title fails, or NULL when it is kept."""
    expr = None
    for reason, failed in _rule_failures(s):
        expr = F.when(failed, F.lit(reason)) if expr is None else expr.when(failed, F.lit(reason))
    return expr


def clean_title_rejects(movies: DataFrame, s: Settings = SETTINGS) -> DataFrame:
    """Raw titles the cleaning drops, each with the first rule it fails."""
    return movies.withColumn("reason", reject_reason(s)).filter(F.col("reason").isNotNull())


def count_by_reason(rejects: DataFrame, reasons: Sequence[str] = REJECT_REASONS) -> DataFrame:
    """One row per rule, all rules present, with the number of titles it dropped."""
    spark = rejects.sparkSession
    all_reasons = spark.createDataFrame([(r, i) for i, r in enumerate(reasons)], "reason string, ord int")
    counts = rejects.groupBy("reason").agg(F.count(F.lit(1)).alias("n"))
    return (
        F.broadcast(all_reasons).join(counts, "reason", "left")
        .select("reason", F.coalesce("n", F.lit(0)).cast("bigint").alias("n"), "ord")
        .orderBy("ord").drop("ord")
    )


def normalize_credits(title_principals: DataFrame) -> DataFrame:
    """Distinct (title, person, role) credits with roles normalised.

    Carriage returns are stripped and ``actress`` folded into ``actor``;
    repeated lines and a person listed twice in one role on one title
    collapse to one row.  The de-duplication shuffles on all three columns,
    so a prolific person is spread over many tasks, and Spark removes
    duplicates map-side before the shuffle.
    """
    return (
        title_principals
        .select("imdb_title_id", "imdb_name_id", normalise_role("category").alias("category"))
        .dropDuplicates(["imdb_title_id", "imdb_name_id", "category"])
    )


CREDIT_PROBLEMS = ("carriage_return", "repeated_line", "unknown_title", "unknown_person", "unknown_role")


def _stored_keys(keys: DataFrame, flag: str) -> DataFrame:
    """``keys``, each with a true ``flag``, stored and counted so that a join can broadcast them."""
    stored = write_once(keys.withColumn(flag, F.lit(True)), flag.strip("_"))
    return broadcast_if_small(stored, stored.count())


def credit_problems(title_principals: DataFrame, movies: DataFrame, names: DataFrame,
                    s: Settings = SETTINGS) -> DataFrame:
    """Distinct raw credit lines that have at least one problem.

    One row per distinct line with ``n_lines`` (its occurrences), the
    problem flags, and ``problems``, the list of problem names.  A repeated
    line counts ``n_lines - 1`` times under ``repeated_line``: the first copy
    is not a problem.

    Most lines are good, so the whole lines are not shuffled to find the bad
    ones.  Unknown titles, unknown people and the hashes of repeated lines are
    found from narrow columns, and only lines that these or the other checks
    pick out are grouped as a whole, which also parts lines that share a hash.
    """
    cols = title_principals.columns
    titles = _stored_keys(title_principals.select("imdb_title_id").distinct().join(movies, "imdb_title_id", "left_anti"), "_title_unknown")
    people = _stored_keys(title_principals.select("imdb_name_id").distinct().join(names, "imdb_name_id", "left_anti"), "_person_unknown")
    hashed = title_principals.withColumn("_hash", F.xxhash64(*cols))
    repeated = _stored_keys(hashed.groupBy("_hash").count().filter("count > 1").select("_hash"), "_repeated")
    role = normalise_role("category")
    suspects = (
        hashed.join(titles, "imdb_title_id", "left").join(people, "imdb_name_id", "left").join(repeated, "_hash", "left")
        .withColumns({
            "carriage_return": F.coalesce(F.col("category").contains("\r"), F.lit(False)),
            "unknown_title": F.col("imdb_title_id").isNull() | F.col("_title_unknown").isNotNull(),
            "unknown_person": F.col("imdb_name_id").isNull() | F.col("_person_unknown").isNotNull(),
            "unknown_role": ~F.coalesce(role.isin(*s.known_roles), F.lit(False)),
        })
        .filter("carriage_return or unknown_title or unknown_person or unknown_role or _repeated is not null")
    )
    flags = ["carriage_return", "unknown_title", "unknown_person", "unknown_role"]
    checked = suspects.groupBy(*cols, *flags).agg(F.count(F.lit(1)).alias("n_lines")).select(
        *cols, "n_lines", "carriage_return", (F.col("n_lines") - 1).alias("repeated_copies"),
        "unknown_title", "unknown_person", "unknown_role",
    )
    problems = F.filter(
        F.array(
            F.when(F.col("carriage_return"), F.lit("carriage_return")),
            F.when(F.col("repeated_copies") > 0, F.lit("repeated_line")),
            F.when(F.col("unknown_title"), F.lit("unknown_title")),
            F.when(F.col("unknown_person"), F.lit("unknown_person")),
            F.when(F.col("unknown_role"), F.lit("unknown_role")),
        ),
        lambda x: x.isNotNull(),
    )
    return checked.withColumn("problems", problems).filter(F.size("problems") > 0)


def count_credit_problems(problem_lines: DataFrame) -> DataFrame:
    """Lines per problem, all five problems present."""
    n = F.col("n_lines")
    agg = problem_lines.agg(
        F.sum(F.when(F.col("carriage_return"), n).otherwise(0)).alias("carriage_return"),
        F.sum("repeated_copies").alias("repeated_line"),
        F.sum(F.when(F.col("unknown_title"), n).otherwise(0)).alias("unknown_title"),
        F.sum(F.when(F.col("unknown_person"), n).otherwise(0)).alias("unknown_person"),
        F.sum(F.when(F.col("unknown_role"), n).otherwise(0)).alias("unknown_role"),
    )
    stacked = ", ".join(f"'{p}', cast(coalesce({p}, 0) as bigint)" for p in CREDIT_PROBLEMS)
    return agg.selectExpr(f"stack({len(CREDIT_PROBLEMS)}, {stacked}) as (problem, n)")
