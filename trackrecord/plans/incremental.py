"""Incremental updates of stage tables: replace-by-key merges.

A merge rewrites only the buckets in which a row changes, so its cost follows
the batch and not the stage.  Delivering a batch twice (for instance a replay
after a stop) leaves the stage unchanged.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from trackrecord.config import SETTINGS
from trackrecord.operators import cleaning
from trackrecord.runtime import write_once
from trackrecord.sources.buckets import BucketedStage
from trackrecord.sources.stages import StageStore


def upsert(store: StageStore, name: str, tag: str, batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Replaces the rows of ``batch``'s keys in the bucketed stage ``name`` and adds new keys."""
    stage = BucketedStage(store, name, keys, tag)
    rows = write_once(batch, f"{name}-batch")
    stage.merge(rows, keys)
    merged = stage.read()
    return rows if merged is None else merged


def append_clean_titles(store: StageStore, raw_batch: DataFrame, tag: str,
                        threshold: int = SETTINGS.default_threshold) -> DataFrame:
    """Cleans a batch of raw titles and merges it into the bucketed stage ``movies_clean`` by title id."""
    clean = cleaning.clean_titles(raw_batch, threshold)
    return upsert(store, "movies_clean", tag, clean, ["imdb_title_id"])
