"""Jobs that replay a stored table through a streaming query and return the final result.

When rerun with the same `output_dir`, a job resumes from its checkpoint and processes only new
files. `batches=0` streams the files in place instead of copying them into evenly sized batches. To
monitor a landing directory continuously, call the functions in `reelfolio.streaming.tables` with a
`Run` that has a trigger interval.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from reelfolio import schemas
from reelfolio.defaults import (
    CURRENT_YEAR,
    EXCLUDED_TAGS,
    MIN_RELEVANCE,
    RELIABILITY_THRESHOLD,
)
from reelfolio.sources import files
from reelfolio.sources.scratch import output_folder
from reelfolio.sources.store import Store
from reelfolio.streaming import tables
from reelfolio.streaming.arrivals import replay_table
from reelfolio.streaming.running import Run

BATCHES = 3

_SCHEMAS = {
    "rating_lines": schemas.LINES,
    "ratings": schemas.RATINGS,
    "user_tags": schemas.USER_TAGS,
}


def _replay(
    store: Store, table: str, output_dir: str | None, name: str, batches: int
) -> tuple[DataFrame, Run]:
    """Replay `table` as a stream with its own directory, since streams cannot share checkpoints."""
    config = Run(
        files.join_path(output_folder(store.spark, output_dir), f"stream_{name}")
    )
    stream = replay_table(
        store.spark,
        store.path(table),
        _SCHEMAS[table],
        config.path("replayed"),
        batches,
    )
    return stream, config


def stream_ingest_ratings(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    batches: int = BATCHES,
) -> DataFrame:
    """Clean rating lines as they arrive and append them to a typed table."""
    store = Store(spark, data_dir)
    lines, config = _replay(
        store, "rating_lines", output_dir, "ingest_ratings", batches
    )
    return tables.ingest_ratings(lines, config).finish()


def stream_latest_ratings(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    batches: int = BATCHES,
) -> DataFrame:
    """Maintain the latest rating per user and movie, handling duplicates, updates and late data."""
    store = Store(spark, data_dir)
    ratings, config = _replay(store, "ratings", output_dir, "latest_ratings", batches)
    return tables.latest_ratings(ratings, config).finish()


def stream_movie_stats(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    batches: int = BATCHES,
    current_year: int = CURRENT_YEAR,
) -> DataFrame:
    """Update each movie's time-decayed mean, count and standard deviation as ratings arrive."""
    store = Store(spark, data_dir)
    ratings, config = _replay(store, "ratings", output_dir, "movie_stats", batches)
    return tables.movie_stats(ratings, store.movies, config, current_year).finish()


def stream_tag_allocation(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    batches: int = BATCHES,
    current_year: int = CURRENT_YEAR,
    min_relevance: float = MIN_RELEVANCE,
    threshold: float = RELIABILITY_THRESHOLD,
    exclude_tags: Sequence[int] = EXCLUDED_TAGS,
) -> DataFrame:
    """Republish the tag investment allocations whenever new ratings arrive."""
    store = Store(spark, data_dir)
    movies, genome = store.movies, store.genome
    ratings, config = _replay(store, "ratings", output_dir, "tag_allocation", batches)
    return tables.tag_allocation(
        ratings,
        movies,
        genome,
        config,
        current_year,
        min_relevance,
        threshold,
        exclude_tags,
    ).finish()


def stream_weekly_genre_ratings(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    batches: int = BATCHES,
) -> DataFrame:
    """Track rating count and mean per genre and week, updating past weeks for late data."""
    store = Store(spark, data_dir)
    ratings, config = _replay(
        store, "ratings", output_dir, "weekly_genre_ratings", batches
    )
    return tables.weekly_genre_ratings(ratings, store.movies, config).finish()


def stream_yearly_tag_counts(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    batches: int = BATCHES,
) -> DataFrame:
    """Count deduplicated user tags per year."""
    store = Store(spark, data_dir)
    user_tags, config = _replay(
        store, "user_tags", output_dir, "yearly_tag_counts", batches
    )
    return tables.yearly_tag_counts(user_tags, config).finish()
