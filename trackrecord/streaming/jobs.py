"""Structured Streaming versions of the cleaning, credit, group-rate, career and feature jobs.

Raw rows arrive as Parquet files in a landing folder (one folder per raw
table; a glob such as ``landing/movies/*`` is allowed).  Each job reads the
folder with ``readStream`` and the declared raw schema, and keeps its
result below ``state_dir``:

* ``<state_dir>/_progress/<query>``  Spark's saved progress (offsets and
  commits); a job started again after a stop resumes from it;
* ``<state_dir>/<table>``            the result, written so that a replayed
  micro-batch never adds a row twice.

No job sets a watermark: late rows are never dropped, they update the old
years, careers and histories they belong to.  ``run`` processes everything
that has arrived (``availableNow``) as one micro-batch and returns; a
long-running deployment starts the same writers with a processing-time
trigger instead.  A micro-batch opens every state partition or writes a whole
stage, so one for each landed file would cost far more than the rows in it.

Exactly-once results come from two patterns:

* row-wise jobs (cleaning) use Spark's file sink, whose commit log lists only
  the files of committed batches;
* jobs that look back at earlier rows (credit normalisation, group rates,
  careers, features) run in ``foreachBatch`` and write a new version of their
  stage, or a part of it, tagged with the micro-batch id.  Each batch starts
  from what was tagged before it, so a batch replayed after a stop recomputes
  the same version.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from trackrecord.config import SETTINGS
from trackrecord.functions import normalise_role
from trackrecord.operators import careers, cleaning, groups
from trackrecord.plans.build import Build
from trackrecord.sources.raw import FilmTables, read_raw
from trackrecord.sources.schemas import RAW_SCHEMAS
from trackrecord.sources.stages import StageStore

T_DEFAULT = SETTINGS.default_threshold
CREDIT_KEY = ["imdb_title_id", "imdb_name_id", "category"]


def raw_stream(spark: SparkSession, landing: str, name: str) -> DataFrame:
    """Raw rows of table ``name`` as they land in ``landing``; a micro-batch takes all files that have arrived."""
    return spark.readStream.schema(RAW_SCHEMAS[name]).parquet(landing)


def run(writer: DataStreamWriter, state_dir: str, query: str) -> None:
    """Runs ``writer`` over everything that has arrived, then stops.

    Progress is saved under ``state_dir``; a second call picks up only the
    files that landed since.
    """
    handle = (
        writer.option("checkpointLocation", f"{state_dir.rstrip('/')}/_progress/{query}")
        .trigger(availableNow=True)
        .start()
    )
    handle.awaitTermination()
    if handle.exception() is not None:
        raise RuntimeError(f"stream {query} failed: {handle.exception()}")


def _batch_tag(batch_id: int) -> str:
    return f"b{batch_id:012d}"


def _versioned(store: StageStore, name: str,
               step: Callable[[DataFrame, DataFrame | None], DataFrame]):
    """``foreachBatch`` function writing ``step(batch, previous)`` as a new version of ``name``.

    ``previous`` is the version written by the last batch before this one,
    or None before the first batch.
    """
    def on_batch(batch: DataFrame, batch_id: int) -> None:
        tag = _batch_tag(batch_id)
        before = store.latest_before(name, tag)
        previous = store.read_version(name, before) if before else None
        store.write(name, step(batch, previous), tag=tag)
    return on_batch


def read_latest(spark: SparkSession, state_dir: str, name: str) -> DataFrame:
    """The newest version of a stream's stage table."""
    return StageStore(spark, state_dir).read(name)


# --------------------------------------------------------------- clean titles
def stream_clean_titles(spark: SparkSession, landing: str, state_dir: str,
                        threshold: int = T_DEFAULT) -> DataFrame:
    """Cleans and labels titles as raw title rows land; returns ``movies_clean`` so far.

    Cleaning is row-wise, so each row is cleaned once as it arrives and
    appended by the file sink; a title id occurs once in the raw table, so
    appends alone give one row per title.
    """
    out = f"{state_dir.rstrip('/')}/movies_clean"
    clean = cleaning.clean_titles(raw_stream(spark, landing, "movies"), threshold)
    run(clean.writeStream.format("parquet").option("path", out).outputMode("append"),
        state_dir, "movies_clean")
    return spark.read.parquet(out)


# ------------------------------------------------------------ credit lines
def stream_normalize_credits(spark: SparkSession, landing: str, state_dir: str) -> DataFrame:
    """Normalises credit lines as they land, keeping the first of repeated credits.

    Each micro-batch adds a part to the stage: its credits that no earlier
    part has.  So the stage itself tells which credits were seen, however
    long ago, and no state has to stay in memory or be opened for every
    shuffle partition.  A replayed batch replaces its own part.
    """
    store = StageStore(spark, state_dir)
    lines = raw_stream(spark, landing, "title_principals")
    norm = lines.select("imdb_title_id", "imdb_name_id", normalise_role("category").alias("category"))

    def seen(before: str | None = None) -> DataFrame:
        parts = store.newest_parts("credits_clean", "").items()
        paths = [store.path(f"credits_clean/{part}", version) for part, (version, _) in parts if before is None or part < before]
        return spark.read.schema(norm.schema).parquet(*paths) if paths else spark.createDataFrame([], norm.schema)

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        tag = _batch_tag(batch_id)
        known = seen(before=tag).withColumn("_seen", F.lit(True)).unionByName(batch.withColumn("_seen", F.lit(False)))
        new = known.groupBy(*CREDIT_KEY).agg(F.max("_seen").alias("_seen")).filter(~F.col("_seen")).drop("_seen")
        store.write(f"credits_clean/{tag}", new)

    run(norm.writeStream.foreachBatch(on_batch), state_dir, "credits_clean")
    return seen()


# ------------------------------------------------------------- group rates
def _stream_group_year_rate(spark: SparkSession, landing: str, state_dir: str, threshold: int,
                            group: tuple[str, str], stage: str) -> DataFrame:
    """Keeps per-(year, group) success counts current as titles land.

    The stage itself holds the running counts: each batch is counted alone
    and added to the version before it, so no state has to stay in memory
    or be opened for every shuffle partition.  No group is ever closed, so
    a title of an old year still updates that year.
    """
    store = StageStore(spark, state_dir)
    labelled = cleaning.clean_titles(raw_stream(spark, landing, "movies"), threshold)
    titles = labelled.select(F.lit(int(threshold)).alias("roi_threshold"), "year", group[0], "success_flag")

    def add(batch: DataFrame, previous: DataFrame | None) -> DataFrame:
        rates = groups.group_year_rate(batch, *group)
        return rates if previous is None else groups.add_year_rates(previous.unionByName(rates), *group)

    run(titles.writeStream.foreachBatch(_versioned(store, stage, add)), state_dir, stage)
    return store.read(stage).drop("roi_threshold")


def stream_genre_year_rate(spark: SparkSession, landing: str, state_dir: str,
                           threshold: int = T_DEFAULT) -> DataFrame:
    """Per-(year, genre list) successes, titles and success fraction, kept current as titles land."""
    return _stream_group_year_rate(spark, landing, state_dir, threshold, groups.GENRE, "genre_success_rate")


def stream_company_year_rate(spark: SparkSession, landing: str, state_dir: str,
                             threshold: int = T_DEFAULT) -> DataFrame:
    """Per-(year, production company) successes, titles and success fraction, kept current as titles land.

    Company text is compared exactly; NULL and empty text are one group, ``''``.
    """
    return _stream_group_year_rate(spark, landing, state_dir, threshold, groups.COMPANY,
                                   "production_co_success_rate")


# ----------------------------------------------------------------- careers
def stream_career_history(spark: SparkSession, landing: str, state_dir: str, clean_base: DataFrame,
                          names: DataFrame, threshold: int = T_DEFAULT) -> DataFrame:
    """Maintains career track records as credit lines land.

    ``clean_base`` (clean titles, ``cleaning.clean_title_base``) and
    ``names`` are tables.  Each micro-batch adds its new credits to the
    credit stage and recomputes the careers of the people it touched, from
    all of their credits: a credit on an older title takes its place in the
    person's order and renumbers the later credits.  Careers of people the
    batch did not touch are carried over unchanged.
    """
    store = StageStore(spark, state_dir)
    lines = raw_stream(spark, landing, "title_principals")
    norm = lines.select("imdb_title_id", "imdb_name_id", normalise_role("category").alias("category"))

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        tag = _batch_tag(batch_id)
        seen_v = store.latest_before("credits_clean", tag)
        seen = store.read_version("credits_clean", seen_v) if seen_v else None
        lines = batch if seen is None else seen.unionByName(batch)
        affected = store.write("credits_clean", lines.dropDuplicates(CREDIT_KEY), tag=tag)

        career_v = store.latest_before("artist_movie_success_rate", tag)
        if career_v:
            touched = batch.select("imdb_name_id").distinct()
            affected = affected.join(touched, "imdb_name_id", "left_semi")
        recomputed = careers.career_history(affected, clean_base, names, [threshold]).drop("roi_threshold")
        if career_v:
            kept = store.read_version("artist_movie_success_rate", career_v).join(
                touched, "imdb_name_id", "left_anti")
            recomputed = kept.unionByName(recomputed)
        store.write("artist_movie_success_rate", recomputed, tag=tag)

    run(norm.writeStream.foreachBatch(on_batch), state_dir, "artist_movie_success_rate")
    return store.read("artist_movie_success_rate")


# ----------------------------------------------------------- feature table
def stream_feature_table(spark: SparkSession, movies_landing: str, credits_landing: str,
                         names: DataFrame, ratings: DataFrame, state_dir: str,
                         threshold: int = T_DEFAULT) -> DataFrame:
    """Keeps the feature table current while titles and credit lines land.

    A late title or credit can move career positions, the role baselines of
    every later year and the genre and company histories, so the weights of
    titles already output change.  Both streams append their raw rows
    exactly once (file sink); after each run the feature stages are rebuilt
    from everything that has landed and the feature table is replaced by a
    new version, which readers pick up as a whole.
    """
    root = state_dir.rstrip("/")
    for name, landing in (("movies", movies_landing), ("title_principals", credits_landing)):
        run(raw_stream(spark, landing, name).writeStream.format("parquet")
            .option("path", f"{root}/landed_{name}").outputMode("append"), root, f"landed_{name}")
    tables = FilmTables(
        movies=spark.read.parquet(f"{root}/landed_movies"),
        title_principals=spark.read.parquet(f"{root}/landed_title_principals"),
        names=names, ratings=ratings,
    )
    build = Build(spark, root, [threshold], tables=tables, store=StageStore(spark, f"{root}/stages"))
    return build.features().drop("roi_threshold")


def static_inputs(spark: SparkSession, base_dir: str):
    """Clean titles and names of ``base_dir`` as tables, for the career stream."""
    movies = read_raw(spark, base_dir, "movies")
    return cleaning.clean_title_base(movies), read_raw(spark, base_dir, "names")
