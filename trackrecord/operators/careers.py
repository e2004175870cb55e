"""Career track records, role baselines and standardised credit weights.

A person's career orders all their credits on clean titles, every role
together, by ``date_published`` (text), then title id, then role:

* ``movie_num``      position in that order;
* ``num_success``    successes on credits dated on or before this one (all
                     same-date credits count, so the rate can pass 100);
* ``success_rate``   100 * num_success / movie_num;
* ``prior_success_rate`` mean of success_rate over the earlier credits.

Scale.  A direct window over each person puts a person in one task, and
one archive person can hold a large share of all credits.  Here the credits
are first summarised per (person, date): a person has at most one row per
calendar day, so the per-person window runs on a table bounded by the
calendar, never by the data.  Within a date, a credit's rate is
``100 * S / position`` with S fixed, so the sum of the rates of any run of
positions is ``100 * S * (H(b) - H(a))`` with H the harmonic numbers.  The
prior mean therefore needs only the per-date summary and the credit's
position within its (person, date) group.  Labels at several thresholds
share every sort and join: their totals stand side by side in one row, and
only the result has a row for each threshold.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trackrecord.config import SETTINGS, Settings
from trackrecord.functions import harmonic_diff, success_flag, zscore

PERSON, TITLE, ROLE, DATE = "imdb_name_id", "imdb_title_id", "category", "date_published"

CAREER_COLUMNS = [
    "imdb_name_id", "imdb_title_id", "category", "name", "year", "date_published",
    "success_flag", "movie_num", "num_success", "success_rate", "prior_success_rate",
]
WEIGHT_COLUMNS = [
    "imdb_name_id", "imdb_title_id", "category", "name", "year", "date_published",
    "success_flag", "movie_num", "num_success", "prior_success_rate",
    "avg_pct_success", "avg_std_success", "success_weight",
]


def career_history(credits: DataFrame, clean_base: DataFrame, names: DataFrame,
                   thresholds: Sequence[int]) -> DataFrame:
    """Career rows for every credit on a clean title by a known person, per threshold.

    ``credits`` is the normalised credit table, ``clean_base`` the clean
    titles without a label (``clean_title_base``), ``names`` the people.
    Returns ``roi_threshold`` followed by the career columns.
    """
    return career_rows(career_totals(credits, clean_base, names, thresholds))


def career_totals(credits: DataFrame, clean_base: DataFrame, names: DataFrame,
                  thresholds: Sequence[int]) -> DataFrame:
    """The rows of ``career_history`` before they are repeated for each threshold.

    A credit has one row, whose ``_totals`` hold the title's label and the person's successes at every threshold.
    Titles are labelled first, so that small labels and not sums of money go through the shuffles.
    """
    flags = [f"_flag{i}" for i in range(len(thresholds))]
    titles = clean_base.select(TITLE, "year", DATE, *[
        success_flag("worldwide_gross_income", "budget", int(t)).alias(f) for t, f in zip(thresholds, flags)])
    rows = credits.select(TITLE, PERSON, ROLE).join(titles, TITLE)

    # Position within the (person, date) group; the group is the unit of work.
    in_date = Window.partitionBy(PERSON, DATE).orderBy(TITLE, ROLE)
    rows = rows.withColumn("_pos", F.row_number().over(in_date))

    sums = [f"_succ{i}" for i in range(len(thresholds))]
    per_date = rows.groupBy(PERSON, DATE).agg(
        F.count(F.lit(1)).alias("_count"),
        *[F.sum(f).alias(s) for f, s in zip(flags, sums)],
    )
    # Names join the per-date table (one row per person and day), not the
    # credits, so a prolific person never meets a large join partner.
    people = names.select(PERSON, "name").dropDuplicates([PERSON])
    per_date = per_date.join(people, PERSON)
    by_date = Window.partitionBy(PERSON).orderBy(DATE)
    earlier = by_date.rowsBetween(Window.unboundedPreceding, -1)
    upto = by_date.rowsBetween(Window.unboundedPreceding, 0)
    per_date = per_date.select(
        PERSON, DATE, "name", "_count",
        F.coalesce(F.sum("_count").over(earlier), F.lit(0)).alias("_before"),
        *[F.sum(s).over(upto).alias(s) for s in sums],
    )
    # Sum of the rates of all credits on this date, in closed form.
    harmonic = harmonic_diff(F.col("_before") + F.col("_count"), F.col("_before"))
    per_date = per_date.select("*", *[(F.lit(100.0) * F.col(s) * harmonic).alias(f"{s}_rates") for s in sums])
    per_date = per_date.select(
        PERSON, DATE, "name", "_before", *sums,
        *[F.coalesce(F.sum(f"{s}_rates").over(earlier), F.lit(0.0)).alias(f"{s}_rates_before") for s in sums],
    )

    at_thresholds = F.array(*[
        F.struct(F.lit(int(t)).alias("roi_threshold"), F.col(f).alias("success_flag"), F.col(s).alias("_succ_upto"),
                 F.col(f"{s}_rates_before").alias("_rates_before"))
        for t, f, s in zip(thresholds, flags, sums)
    ]).alias("_totals")
    return rows.join(per_date, [PERSON, DATE]).select(PERSON, TITLE, ROLE, "name", "year", DATE, "_pos", "_before", at_thresholds)


def career_rows(totals: DataFrame) -> DataFrame:
    """``career_totals`` as career rows, one for each credit and threshold; without name and date if ``totals`` has none."""
    joined = totals.withColumn("_t", F.explode("_totals")).select("*", "_t.*")
    movie_num = (F.col("_before") + F.col("_pos")).cast("int")
    prior_sum = F.col("_rates_before") + F.lit(100.0) * F.col("_succ_upto") * harmonic_diff(
        F.col("_before") + F.col("_pos") - F.lit(1), F.col("_before"))
    return joined.select(
        "roi_threshold",
        *[c for c in CAREER_COLUMNS[:6] if c in totals.columns], "success_flag",
        movie_num.alias("movie_num"),
        F.col("_succ_upto").cast("bigint").alias("num_success"),
        (F.lit(100.0) * F.col("_succ_upto") / movie_num).alias("success_rate"),
        F.when(movie_num > F.lit(1), prior_sum / (movie_num - F.lit(1))).alias("prior_success_rate"),
    )


def role_year_success(career: DataFrame, s: Settings = SETTINGS) -> DataFrame:
    """Mean and population deviation of running success rates per (threshold, role, year).

    Self and archive appearances are left out.  Spark aggregates map-side
    first, so only one partial row per task and group is shuffled.
    """
    return (
        career.filter(~F.col(ROLE).isin(*s.excluded_roles))
        .groupBy("roi_threshold", ROLE, "year")
        .agg(
            F.avg("success_rate").alias("avg_success"),
            F.stddev_pop("success_rate").alias("std_success"),
            F.count(F.lit(1)).alias("n_credits"),
        )
    )


def expanding_baseline(stats: DataFrame, key: str, time: str, values: Sequence[tuple[str, str]],
                       by: Sequence[str] = ("roi_threshold",)) -> DataFrame:
    """Plain means of yearly statistics over each key's years up to and including this one.

    ``values`` pairs an input column with its output name.  Years are not
    weighted and variances are not pooled.  The input has one row per
    (key, year), a table bounded by keys times years.
    """
    w = Window.partitionBy(*by, key).orderBy(time).rowsBetween(Window.unboundedPreceding, 0)
    return stats.select("*", *[F.avg(src).over(w).alias(dst) for src, dst in values])


def role_success_baseline(role_year: DataFrame) -> DataFrame:
    """The year-to-date success baseline per role (``pct_success_year``)."""
    return expanding_baseline(
        role_year, ROLE, "year",
        [("avg_success", "avg_pct_success"), ("std_success", "avg_std_success")],
    ).select("roi_threshold", "year", ROLE, "avg_success", "std_success",
             "avg_pct_success", "avg_std_success")


def artist_weights(career: DataFrame, baseline: DataFrame, s: Settings = SETTINGS) -> DataFrame:
    """Credit weights against the role's baseline of exactly the previous year.

    Credits in a role's first year, after a gap year, or in an excluded role
    have no baseline and are dropped.  The weight is 0 on a debut and when
    the baseline deviation is (near) zero.  ``baseline`` is small (roles by
    years); the caller broadcasts it once its size is known.  Name and date
    are left out if ``career`` has none.
    """
    base = baseline.select(
        "roi_threshold", ROLE, (F.col("year") + F.lit(1)).alias("year"),
        "avg_pct_success", "avg_std_success",
    )
    rows = career.filter(~F.col(ROLE).isin(*s.excluded_roles)).join(base, ["roi_threshold", ROLE, "year"])
    weight = zscore("prior_success_rate", "avg_pct_success", "avg_std_success", s.zero_sd)
    return rows.select("roi_threshold", *[c for c in WEIGHT_COLUMNS if c in rows.columns], weight.alias("success_weight"))
