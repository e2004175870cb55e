"""Jobs over a folder of raw film tables.

Every job takes ``(spark, base_dir)``, where ``base_dir`` holds the raw
tables as ``movies.parquet``, ``title_principals.parquet``,
``names.parquet`` and ``ratings.parquet``, and returns a DataFrame.  Jobs
that the film pipeline defines as stages also write those stages (see
``plans.build``).  Parameters after ``base_dir`` have the defaults of the
pipeline: threshold 100 percent unless stated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackrecord.config import SETTINGS
from trackrecord.operators import cleaning, groups, reports, weights
from trackrecord.plans.build import Build
from trackrecord.runtime import stage_root
from trackrecord.sources.raw import FilmTables
from trackrecord.sources.schemas import RAW_SCHEMAS
from trackrecord.sources.csv_files import export_csv, read_csv_typed
from trackrecord.sources.schemas import FEATURES
from trackrecord.sources.stages import StageStore, new_version

T_DEFAULT = SETTINGS.default_threshold
SWEEP = SETTINGS.thresholds
# Weights that differ by no more are equal.
SAME_WEIGHT = 1e-9


def _one(df: DataFrame) -> DataFrame:
    return df.drop("roi_threshold")


# --------------------------------------------------------------------- sources
def ingest_raw_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    """Loads the four raw sources with declared schemas into stage tables.

    Returns one row per source with the number of rows read; repeated lines
    count every time.  Each stage equals its source row for row.
    """
    tables = FilmTables.load(spark, base_dir)
    store = StageStore(spark, stage_root(spark, base_dir))
    rows = []
    for name in RAW_SCHEMAS:
        store.write(name, getattr(tables, name), tag="raw")
        rows.append((name, store.rows_written[name]))
    return spark.createDataFrame(rows, "table_name string, n_rows bigint")


# -------------------------------------------------------------------- cleaning
def clean_titles(spark: SparkSession, base_dir: str, threshold: int = T_DEFAULT) -> DataFrame:
    """Cleaned, labelled US titles (the ``movies_clean`` stage)."""
    return _one(Build(spark, base_dir, [threshold]).movies_clean())


def clean_titles_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw titles the cleaning drops, counted by the first rule they fail.

    The dropped rows themselves, with their reason, go to the
    ``movies_rejected`` quarantine stage.
    """
    tables = FilmTables.load(spark, base_dir)
    store = StageStore(spark, stage_root(spark, base_dir))
    quarantined = store.write("movies_rejected", cleaning.clean_title_rejects(tables.movies))
    return cleaning.count_by_reason(quarantined)


def normalize_credits(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct normalised credits (the ``credits_clean`` stage)."""
    return Build(spark, base_dir).credits_clean()


def credit_quality_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw credit lines checked against titles and people, counted by problem.

    Lines with any problem go to the ``credits_quarantine`` stage.
    """
    tables = FilmTables.load(spark, base_dir)
    store = StageStore(spark, stage_root(spark, base_dir))
    bad = store.write("credits_quarantine", cleaning.credit_problems(
        tables.title_principals, tables.movies, tables.names))
    return cleaning.count_credit_problems(bad)


# --------------------------------------------------------------------- careers
def career_history(spark: SparkSession, base_dir: str, threshold: int = T_DEFAULT) -> DataFrame:
    """Track record at every credit (the ``artist_movie_success_rate`` stage)."""
    return _one(Build(spark, base_dir, [threshold]).artist_movie_success_rate())


def career_rate_over_100(spark: SparkSession, base_dir: str, threshold: int = T_DEFAULT) -> DataFrame:
    """Credits whose running success rate exceeds 100 because same-date credits share a total."""
    career = _one(Build(spark, base_dir, [threshold]).artist_movie_success_rate())
    return career.filter(F.col("success_rate") > 100).select(
        "imdb_name_id", "imdb_title_id", "category", "date_published",
        "movie_num", "num_success", "success_rate",
    )


def role_year_success(spark: SparkSession, base_dir: str, threshold: int = T_DEFAULT) -> DataFrame:
    """Mean and population deviation of running success rates per role and year."""
    return _one(Build(spark, base_dir, [threshold]).role_year_success()).select(
        "category", "year", "avg_success", "std_success", "n_credits")


def role_success_baseline(spark: SparkSession, base_dir: str, threshold: int = T_DEFAULT) -> DataFrame:
    """Year-to-date success baseline per role (``pct_success_year``), by role then year."""
    return _one(Build(spark, base_dir, [threshold]).pct_success_year()).orderBy("category", "year")


def artist_weights(spark: SparkSession, base_dir: str, threshold: int = T_DEFAULT) -> DataFrame:
    """Standardised credit weights (the ``artist_movie_success_weight`` stage)."""
    return _one(Build(spark, base_dir, [threshold]).artist_movie_success_weight())


# ---------------------------------------------------------------------- groups
def genre_year_rate(spark: SparkSession, base_dir: str, threshold: int = T_DEFAULT) -> DataFrame:
    """Successes, titles and success fraction per year and genre list."""
    return _one(Build(spark, base_dir, [threshold]).genre_success_rate())


def company_year_rate(spark: SparkSession, base_dir: str, threshold: int = T_DEFAULT) -> DataFrame:
    """Successes, titles and success fraction per year and production company."""
    return _one(Build(spark, base_dir, [threshold]).production_co_success_rate())


def genre_prior_by_year(spark: SparkSession, base_dir: str, threshold: int = T_DEFAULT) -> DataFrame:
    """Each genre's yearly rate with the mean of its earlier years."""
    rates = Build(spark, base_dir, [threshold]).genre_success_rate()
    return _one(groups.group_prior_by_year(rates, *groups.GENRE))


def company_prior_by_year(spark: SparkSession, base_dir: str, threshold: int = T_DEFAULT) -> DataFrame:
    """Each company's yearly rate with the mean of its earlier years."""
    rates = Build(spark, base_dir, [threshold]).production_co_success_rate()
    return _one(groups.group_prior_by_year(rates, *groups.COMPANY))


def genre_weight(spark: SparkSession, base_dir: str, threshold: int = T_DEFAULT) -> DataFrame:
    """Title-grain genre weight of every clean title."""
    return _one(Build(spark, base_dir, [threshold]).genre_weight())


def company_weight(spark: SparkSession, base_dir: str, threshold: int = T_DEFAULT) -> DataFrame:
    """Title-grain company weight of every clean title."""
    return _one(Build(spark, base_dir, [threshold]).company_weight())


def joined_company_weight(spark: SparkSession, base_dir: str, threshold: int = T_DEFAULT) -> DataFrame:
    """Title-grain company weight where all spellings of a company share one history.

    ``company`` is the most used spelling; titles that name no company form the group ``''``.
    """
    build = Build(spark, base_dir, [threshold], join_spellings=True)
    weight = build.company_weight().select("imdb_title_id", F.col("production_company").alias("company"), "production_co_weight")
    titles = build.clean_base().select("imdb_title_id", "year", "production_company")
    return titles.join(weight, "imdb_title_id").select("imdb_title_id", "year", "production_company", "company", "production_co_weight")


# --------------------------------------------------------------------- weights
def role_weight(spark: SparkSession, base_dir: str, threshold: int = T_DEFAULT) -> DataFrame:
    """Mean credit weight per title and role, every role."""
    return _one(weights.role_weight(Build(spark, base_dir, [threshold]).artist_movie_success_weight()))


def pivot_role_weights(spark: SparkSession, base_dir: str, threshold: int = T_DEFAULT) -> DataFrame:
    """The five role-weight columns per title (the ``movie_success_weights`` stage)."""
    return _one(Build(spark, base_dir, [threshold]).movie_success_weights())


def fill_missing_weights(spark: SparkSession, base_dir: str, threshold: int = T_DEFAULT) -> DataFrame:
    """The weight stage with genre and company weights merged in where still NULL."""
    return _one(Build(spark, base_dir, [threshold]).title_weights())


def feature_table(spark: SparkSession, base_dir: str, threshold: int = T_DEFAULT, fmt: str = "parquet") -> DataFrame:
    """Flagship: each clean title with its label and seven track-record weights.

    ``fmt`` is ``parquet`` or ``csv``, the format of the raw tables.
    """
    return _one(Build(spark, base_dir, [threshold], fmt=fmt).features())


def genre_titles(spark: SparkSession, base_dir: str, genre: str = "Comedy, Drama", threshold: int = T_DEFAULT) -> DataFrame:
    """The feature rows of one whole genre list, matched ignoring case.

    Their weights come from all titles, so the filter follows the build.
    """
    return reports.lookup_equal(feature_table(spark, base_dir, threshold), "genre", genre)


def feature_table_year_grain(spark: SparkSession, base_dir: str, threshold: int = T_DEFAULT) -> DataFrame:
    """The feature table with leak-free genre and company weights (earlier years only)."""
    return _one(Build(spark, base_dir, [threshold], year_grain=True).features())


def threshold_sweep(spark: SparkSession, base_dir: str) -> DataFrame:
    """Labels and all weights rebuilt at 0, 55 and 100 percent in one run."""
    features = Build(spark, base_dir, SWEEP).features()
    return features.select("roi_threshold", *[c for c in features.columns if c != "roi_threshold"])


def rebuild_stages(spark: SparkSession, base_dir: str, threshold: int = T_DEFAULT) -> DataFrame:
    """Rebuilds every stage from the raw tables in dependency order.

    Each stage is written as a new version and only then recorded, so a run
    stopped at any point and started again gives the same stages, and no
    stage ever holds duplicated rows.
    """
    b = Build(spark, base_dir, [threshold])
    rows = b.rebuild()
    return spark.createDataFrame(rows, "stage string, n_rows bigint")


def feature_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Rows of the feature table ``after`` that ``before`` lacks or has with other weights, with their ``change``.

    ``change`` is ``new`` or ``changed``. Weights that differ by rounding alone are equal. Putting these rows into
    ``before``, in place of rows with the same title id, gives ``after``.
    """
    known = before.select(F.col("imdb_title_id").alias("_id"), *(F.col(c).alias(f"_{c}") for c in weights.WEIGHT_COLUMNS))
    moved = F.lit(False)
    for c in weights.WEIGHT_COLUMNS:
        now, then = F.col(c), F.col(f"_{c}")
        moved = moved | (now.isNull() != then.isNull()) | F.coalesce(F.abs(now - then) > SAME_WEIGHT, F.lit(False))
    change = F.when(F.col("_id").isNull(), "new").when(moved, "changed")
    joined = after.join(known, after.imdb_title_id == F.col("_id"), "left").withColumn("change", change)
    return joined.where("change is not null").select("change", *after.columns)


def export_features_to(spark: SparkSession, base_dir: str, tables: FilmTables | None = None) -> tuple[str, DataFrame]:
    """Writes the threshold sweep as header CSV, one folder per threshold.

    Returns the export folder and the data lines written per threshold.  Each
    run writes a new folder and, once it is complete, makes it the current
    export, so readers that go through ``read_export`` never see old files.
    """
    b = Build(spark, base_dir, SWEEP, tables=tables)
    version = new_version()
    path = b.store.path("features_csv", version)
    export_csv(b.feature_rows(), path)
    back = read_csv_typed(spark, path, FEATURES)
    counts = back.groupBy("roi_threshold").agg(F.count(F.lit(1)).alias("n_rows"))
    counts = counts.select(F.col("roi_threshold").cast("int").alias("roi_threshold"),
                           F.col("n_rows").cast("bigint").alias("n_rows"))
    b.store.publish("features_csv", version, back.count())
    return path, counts


def read_export(spark: SparkSession, base_dir: str) -> DataFrame:
    """The rows of the current CSV export."""
    store = StageStore(spark, stage_root(spark, base_dir))
    found = store.latest("features_csv")
    if found is None:
        raise FileNotFoundError(f"no feature export of {base_dir}")
    return read_csv_typed(spark, store.path("features_csv", found[0]), FEATURES)


def export_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exports the threshold sweep as header CSV per threshold; rows written per threshold."""
    return export_features_to(spark, base_dir)[1]
