"""The staged build: raw film tables to the feature table, one stage at a time.

Each stage is computed from the stages before it, written as a new version
(``sources.stages``) and read back.  Writing cuts the lineage, so a lost
executor costs at most the current stage, and the stage's counted size
decides whether a later join may broadcast it.  Stages are built lazily and
at most once per ``Build``.  Tables with one use on the way to a result (the
credits, their weights, the role weights of titles) are written only when
asked for, and so is the feature table: ``feature_rows`` computes just the
columns that its reader needs.

All stages carry ``roi_threshold``.  A build for several thresholds stores
each title once and labels it when read, and sorts careers and titles only
once.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackrecord.config import SETTINGS, Settings
from trackrecord.operators import careers, cleaning, groups, weights
from trackrecord.operators.ordering import BROADCAST_MAX_ROWS, broadcast_if_small
from trackrecord.operators.spellings import company_spellings
from trackrecord.runtime import stage_root
from trackrecord.sources.raw import FilmTables
from trackrecord.sources.stages import StageStore

# Stages in dependency order, as the rebuild writes them.
STAGE_ORDER = (
    "movies_clean", "credits_clean", "artist_movie_success_rate", "pct_success_year",
    "artist_movie_success_weight", "movie_success_weights", "genre_success_rate",
    "production_co_success_rate", "features",
)
# Stages a rebuild reports, each holding one job's result; the role
# baseline is an intermediate of the credit weights.
REPORTED_STAGES = tuple(s for s in STAGE_ORDER if s != "pct_success_year")


class Build:
    """Stages of one source folder at one set of return thresholds."""

    def __init__(self, spark: SparkSession, base_dir: str, thresholds: Sequence[int] = (SETTINGS.default_threshold,),
                 settings: Settings = SETTINGS, fmt: str = "parquet", year_grain: bool = False,
                 tables: FilmTables | None = None, store: StageStore | None = None, join_spellings: bool = False):
        self.spark = spark
        self.base_dir = base_dir
        self.thresholds = [int(t) for t in thresholds]
        self.s = settings
        self.year_grain = year_grain
        self.join_spellings = join_spellings
        self.tables = tables or FilmTables.load(spark, base_dir, fmt)
        self.store = store or StageStore(spark, stage_root(spark, base_dir))
        self.tag = ",".join(str(t) for t in self.thresholds) + (":year" if year_grain else "") + (":spellings" if join_spellings else "")
        self._done: dict[str, tuple[DataFrame, int]] = {}

    # ------------------------------------------------------------------ helpers
    def _stage(self, name: str, build: Callable[[], DataFrame],
               partition_by: list[str] | None = None, stage_name: str | None = None) -> tuple[DataFrame, int]:
        """Builds, writes and caches one stage; ``stage_name`` stores it under another name."""
        if name not in self._done:
            target = stage_name or name
            out = self.store.write(target, build(), partition_by=partition_by, tag=self.tag)
            self._done[name] = (out, self.store.rows_written[target])
        return self._done[name]

    def stage(self, name: str) -> DataFrame:
        return getattr(self, name)()

    def rows(self, name: str) -> int:
        self.stage(name)
        return self._done[name][1]

    # ------------------------------------------------------------------ stages
    def movies_clean(self) -> DataFrame:
        """Clean titles labelled at every threshold of the build."""
        def build():
            base = cleaning.clean_title_base(self.tables.movies, self.s)
            return cleaning.with_thresholds(base, self.thresholds).select(
                "roi_threshold", *cleaning.CLEAN_COLUMNS)
        partition = ["roi_threshold"] if len(self.thresholds) > 1 else None  # a single threshold's rows are read alone
        return self._stage("movies_clean", build, partition_by=partition)[0]

    def _labels_stored(self) -> bool:
        return len(self.thresholds) == 1 or "movies_clean" in self._done

    def labelled_titles(self) -> DataFrame:
        """The rows of ``movies_clean``; for several thresholds they are labelled here, not stored once for each."""
        if self._labels_stored():
            return self.movies_clean()
        return cleaning.with_thresholds(self.clean_base(), self.thresholds).select("roi_threshold", *cleaning.CLEAN_COLUMNS)

    def clean_base(self) -> DataFrame:
        """Clean titles without a label, one row per title."""
        if not self._labels_stored():
            return self._stage("clean_titles", lambda: cleaning.clean_title_base(self.tables.movies, self.s))[0]
        first = self.thresholds[0]
        return self.movies_clean().filter(F.col("roi_threshold") == first).select(*cleaning.BASE_COLUMNS)

    def credits_clean(self) -> DataFrame:
        return self._stage("credits_clean", lambda: cleaning.normalize_credits(self.tables.title_principals))[0]

    def _credits_by_title(self) -> DataFrame:
        """The normalised credits of clean titles."""
        titles = self.clean_base().select("imdb_title_id")
        return self.credits_of(titles, self._done["movies_clean" if self._labels_stored() else "clean_titles"][1])

    def credits_of(self, titles: DataFrame, count: int) -> DataFrame:
        """The normalised credits of ``titles`` (``count`` ids): from the stage if it is built, else computed where they are used.

        Most credits are on other titles. They are left out before anything is shuffled or sorted, or, with too many
        titles for a broadcast, in the one shuffle by title that also serves the de-duplication and the join.
        """
        titles = F.broadcast(titles) if count <= BROADCAST_MAX_ROWS else titles.hint("shuffle_hash")
        if "credits_clean" in self._done:
            return self.credits_clean().join(titles, "imdb_title_id", "left_semi")
        lines = self.tables.title_principals.select("imdb_title_id", "imdb_name_id", "category")
        return cleaning.normalize_credits(lines.join(titles, "imdb_title_id", "left_semi").repartition("imdb_title_id"))

    def artist_movie_success_rate(self) -> DataFrame:
        return self._stage("artist_movie_success_rate", lambda: careers.career_history(
            self._credits_by_title(), self.clean_base(), self.tables.names, self.thresholds))[0]

    def career_rows(self, by_title: bool = False) -> DataFrame:
        """The rows of ``artist_movie_success_rate`` if that stage is built, else the same without names and dates.

        Each credit is then stored once for all thresholds.
        ``by_title`` brings the credits of a title together before they are repeated for each threshold.
        """
        if "artist_movie_success_rate" in self._done:
            rows = self.artist_movie_success_rate()
            return rows.repartition("imdb_title_id") if by_title else rows
        totals = self._stage("career_totals", lambda: careers.career_totals(
            self._credits_by_title(), self.clean_base(), self.tables.names, self.thresholds).drop("name", "date_published"))[0]
        return careers.career_rows(totals.repartition("imdb_title_id") if by_title else totals)

    def role_year_success(self) -> DataFrame:
        return careers.role_year_success(self.career_rows(), self.s)

    def pct_success_year(self) -> DataFrame:
        return self._stage("pct_success_year", lambda: careers.role_success_baseline(self.role_year_success()))[0]

    def _credit_weights(self, by_title: bool = False) -> DataFrame:
        """The credit weights: the stage if it is built, else computed from the careers where they are used."""
        if "artist_movie_success_weight" in self._done:
            return self.artist_movie_success_weight()
        base = broadcast_if_small(self.pct_success_year(), self.rows("pct_success_year"))
        return careers.artist_weights(self.career_rows(by_title), base, self.s)

    def artist_movie_success_weight(self) -> DataFrame:
        self.artist_movie_success_rate()  # its rows have the names and dates
        return self._stage("artist_movie_success_weight", self._credit_weights)[0]

    def movie_success_weights(self) -> DataFrame:
        """The five role-weight columns per title (before genre and company are merged in)."""
        return self._stage("movie_success_weights", self._role_weights)[0]

    def _role_weights(self) -> DataFrame:
        """The role weights: the stage if it is built, else computed where they are used."""
        if "movie_success_weights" in self._done:
            return self.movie_success_weights()
        return weights.pivot_role_weights(self._credit_weights(by_title=True), self.s.pivot_roles)

    def genre_success_rate(self) -> DataFrame:
        return self._stage("genre_success_rate", lambda: groups.group_year_rate(
            self.labelled_titles(), *groups.GENRE))[0]

    def by_company(self, titles: DataFrame) -> DataFrame:
        """``titles`` under the names that their companies' histories go by.

        With ``join_spellings`` that is the company's most used spelling, so that all spellings share one history.
        """
        if not self.join_spellings:
            return titles
        names, count = self._stage("company_spellings", lambda: company_spellings(self.tables.movies))
        names = broadcast_if_small(names.select("production_company", "company"), count)
        return titles.join(names, "production_company", "left").withColumn("production_company", F.coalesce("company", F.lit(""))).drop("company")

    def production_co_success_rate(self) -> DataFrame:
        return self._stage("production_co_success_rate", lambda: groups.group_year_rate(
            self.by_company(self.labelled_titles()), *groups.COMPANY))[0]

    def genre_weight(self) -> DataFrame:
        key, rate = groups.GENRE
        rates = self.genre_success_rate()
        if self.year_grain:
            prior = groups.group_prior_by_year(rates, key, rate)
            return groups.group_year_weight(self.clean_base(), prior, key, "genre_weight",
                                            self.rows("genre_success_rate"))
        return groups.group_title_weight(self.clean_base(), rates, key, rate, "genre_weight",
                                         self.rows("genre_success_rate"))

    def company_weight(self) -> DataFrame:
        key, rate = groups.COMPANY
        rates = self.production_co_success_rate()
        if self.year_grain:
            prior = groups.group_prior_by_year(rates, key, rate)
            return groups.group_year_weight(self.by_company(self.clean_base()), prior, key, "production_co_weight",
                                            self.rows("production_co_success_rate"))
        return groups.group_title_weight(self.by_company(self.clean_base()), rates, key, rate, "production_co_weight",
                                         self.rows("production_co_success_rate"))

    def title_weights(self) -> DataFrame:
        """The weight stage updated with genre and company weights (filled where still NULL)."""
        return self._stage("title_weights", lambda: weights.title_weights(
            self._role_weights(), self.genre_weight(), self.company_weight()),
            stage_name="movie_success_weights")[0]

    def features(self) -> DataFrame:
        partition = ["roi_threshold"] if len(self.thresholds) > 1 else None
        return self._stage("features", self.feature_rows, partition_by=partition)[0]

    def feature_rows(self) -> DataFrame:
        """The rows of ``features``: the stage if it is built, else computed where they are used.

        A reader of a few columns then neither shuffles nor stores the titles' long texts.
        """
        if "features" in self._done:
            return self.features()
        return weights.feature_table(self.clean_base(), self.title_weights())

    def feature_labels(self) -> DataFrame:
        """Label, year and weights of each row of ``features``, stored without the titles' texts."""
        return self._stage("feature_labels", lambda: self.feature_rows().select(
            "roi_threshold", "imdb_title_id", "year", "success_flag", *weights.WEIGHT_COLUMNS))[0]

    def rebuild(self) -> list[tuple[str, int]]:
        """Builds every stage in dependency order; returns (stage, rows) per reported stage."""
        for name in STAGE_ORDER:
            self.stage(name)
        return [(name, self._done[name][1]) for name in REPORTED_STAGES]
