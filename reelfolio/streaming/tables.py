"""Tables maintained incrementally from a stream.

Each function takes a streaming DataFrame and a `Run`. Called again with the same folder,
it resumes without losing or duplicating rows. There are no watermarks: late data is always
processed, and results do not depend on arrival order.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DoubleType, IntegerType, LongType, StringType

from reelfolio.defaults import (
    CURRENT_YEAR,
    EXCLUDED_TAGS,
    GENRES,
    MIN_RELEVANCE,
    RELIABILITY_THRESHOLD,
)
from reelfolio.functions.dates import utc_year, week_start
from reelfolio.operators.allocation import allocate_to_reliable
from reelfolio.operators.cleaning import clean_ratings
from reelfolio.operators.genres import genre_movies
from reelfolio.operators.joins import partitions_for, prefilter
from reelfolio.operators.merging import RATING_KEY
from reelfolio.operators.movies import dated_ratings, decayed_rating, rating_summary
from reelfolio.operators.tags import filter_relevant, join_tag_movies, tag_scores
from reelfolio.schemas import columns
from reelfolio.sources.keyed_table import NEW_KEY, KeyedTable
from reelfolio.sources.scratch import materialize, scratch_scope
from reelfolio.sources.store import get_table_path
from reelfolio.streaming.running import LiveTable, Run, create_idempotent_writer

MOVIE_STATS = columns(
    movie_id=LongType(),
    title=StringType(),
    avg_rating=DoubleType(),
    rating_count=LongType(),
    std_dev=DoubleType(),
)
TAG_ALLOCATIONS = columns(
    tag_id=LongType(), standardised=DoubleType(), allocation=DoubleType()
)
WEEKLY_GENRE_STATS = columns(
    genre=StringType(),
    week_start=DateType(),
    rating_count=LongType(),
    rating_total=DoubleType(),
)
YEARLY_TAG_COUNTS = columns(tag_year=IntegerType(), tag_count=LongType())

# Ratio of history rows to batch rows above which the history is considered large.
_LARGE_HISTORY_THRESHOLD = 10
# Files up to this size may be mostly metadata, so their size is a poor estimate of row count.
_SMALL_INPUT_BYTES = 1 << 20


def ingest_ratings(lines: DataFrame, run: Run) -> LiveTable:
    """Parse rating lines and append the valid ones, with their line numbers, to a Parquet table."""
    spark = lines.sparkSession
    path = get_table_path(run.folder, "ratings")
    ratings = clean_ratings(lines, keep=["line_no"])
    writer = ratings.writeStream.format("parquet").option("path", path)
    query = run.start(spark, writer)
    return LiveTable(query, lambda: spark.read.schema(ratings.schema).parquet(path))


def _estimate_row_count(df: DataFrame) -> int:
    """Estimate the row count for planning from the input file size, avoiding a full scan.

    Assuming one byte per value errs towards more and smaller tasks. Falls back to an exact count
    if the input is small, or if Spark's estimate is too large for the partition count to be a real
    file size, as it is for a message queue or a join.
    """
    query_execution = df._jdf.queryExecution()
    size_bytes = int(query_execution.optimizedPlan().stats().sizeInBytes())
    max_partition_bytes = df.sparkSession._jconf.filesMaxPartitionBytes()
    if (
        _SMALL_INPUT_BYTES
        < size_bytes
        <= 2 * max_partition_bytes * query_execution.toRdd().getNumPartitions()
    ):
        return size_bytes // len(df.columns)
    return df.count()


def _compute_pair_updates(batch_df: DataFrame, history_df: DataFrame) -> DataFrame:
    """Compute the updated row for each (user, movie) key in the batch, shuffling both inputs once.

    A key's count and latest (rated_at, rating) never decrease, so the maxima in its history are the
    current values. Broadcasting the batch keys only pays off when the history is much larger.
    """
    batch_count = _estimate_row_count(batch_df)
    history_count = _estimate_row_count(history_df)
    if batch_count * _LARGE_HISTORY_THRESHOLD < history_count:
        history_df = prefilter(
            history_df, materialize(batch_df.select(*RATING_KEY).distinct())
        )
    combined_df = batch_df.withColumnRenamed("row_count", "sent").unionByName(
        history_df, True
    )
    previous_count = F.max("row_count")
    return (
        combined_df.repartition(
            partitions_for(batch_df.sparkSession, batch_count + history_count),
            *RATING_KEY,
        )
        .groupBy(*RATING_KEY)
        .agg(
            F.max(F.struct("rated_at", "rating")).alias("latest"),
            (F.sum("sent") + F.zeroifnull(previous_count)).alias("row_count"),
            previous_count.isNull().alias(NEW_KEY),
        )
        .filter(F.col("row_count").isNotNull())
        .select(*RATING_KEY, "latest.*", "row_count", NEW_KEY)
    )


def latest_ratings(ratings: DataFrame, run: Run) -> LiveTable:
    """Maintain the latest rating and the number of ratings (`row_count`) per user and movie.

    The table is the only state: each batch is merged with the existing rows for its keys.
    """
    spark = ratings.sparkSession
    rating_events = dated_ratings(ratings).select(
        *RATING_KEY, "rating", "rated_at", F.lit(1).cast("long").alias("row_count")
    )
    table = KeyedTable(
        spark, run.path("latest_ratings"), rating_events.schema, RATING_KEY
    )

    def upsert_batch(batch_df: DataFrame, label: str) -> None:
        table.upsert(_compute_pair_updates(batch_df, table.history()), label)

    return LiveTable(
        run.start(spark, create_idempotent_writer(rating_events, table, upsert_batch)),
        table.read,
    )


def _open_movie_stats_table(
    spark: SparkSession, run: Run, current_year: int
) -> KeyedTable:
    run.fix(spark, current_year=current_year)
    return KeyedTable(spark, run.path("movie_stats"), MOVIE_STATS, ["movie_id"])


def movie_stats(
    ratings: DataFrame,
    movies: DataFrame,
    run: Run,
    current_year: int = CURRENT_YEAR,
    after_batch: Callable[[DataFrame, str], None] | None = None,
) -> LiveTable:
    """Maintain the mean, count and standard deviation of time-decayed ratings per movie.

    Each batch upserts only the affected movies. `after_batch` is called with the full table and
    the batch label, at least once per batch.
    """
    spark = ratings.sparkSession
    table = _open_movie_stats_table(spark, run, current_year)

    def upsert_batch(batch_df: DataFrame, label: str) -> None:
        table.upsert(
            batch_df.join(movies.select("movie_id", "title"), "movie_id"), label
        )

    summaries = rating_summary(ratings, decayed_rating(current_year))
    writer = create_idempotent_writer(summaries, table, upsert_batch, after_batch)
    return LiveTable(run.start(spark, writer), table.read)


def tag_allocation(
    ratings: DataFrame,
    movies: DataFrame,
    genome: DataFrame,
    run: Run,
    current_year: int = CURRENT_YEAR,
    min_relevance: float = MIN_RELEVANCE,
    threshold: float = RELIABILITY_THRESHOLD,
    exclude_tags: Sequence[int] = EXCLUDED_TAGS,
) -> LiveTable:
    """Recompute tag allocations from the movie statistics and overwrite them after each batch.

    The statistics do not depend on the thresholds or exclusions, so a rerun may change those. It
    then republishes immediately, without waiting for a batch.
    """
    spark = ratings.sparkSession
    report = KeyedTable(spark, run.path("tag_allocation"), TAG_ALLOCATIONS, ["tag_id"])
    relevant_tags = materialize(filter_relevant(genome, min_relevance))
    params_hash = sha256(
        json.dumps([min_relevance, threshold, sorted(exclude_tags)]).encode()
    )
    version = params_hash.hexdigest()[:16]

    def publish(stats: DataFrame, label: str) -> None:
        scores = tag_scores(join_tag_movies(relevant_tags, stats, min_relevance))
        report.replace(
            allocate_to_reliable(scores, threshold, exclude_tags), f"{label}-{version}"
        )

    if report.labels and not report.labels[-1].endswith(version):
        with scratch_scope():
            publish(
                _open_movie_stats_table(spark, run, current_year).read(),
                f"rerun-{len(report.labels)}",
            )
    live_stats = movie_stats(ratings, movies, run, current_year, publish)
    return LiveTable(live_stats.query, report.read)


def _apply_increments(table: KeyedTable, increments: DataFrame, label: str) -> None:
    """Add `increments` to the totals by rewriting the table, whose date-based keys are bounded."""
    sums = [
        F.sum(name).alias(name) for name in increments.columns if name not in table.key
    ]
    table.replace(
        table.read().unionByName(increments).groupBy(*table.key).agg(*sums), label
    )


def weekly_genre_ratings(
    ratings: DataFrame,
    movies: DataFrame,
    run: Run,
    genres: Sequence[str] = GENRES,
) -> LiveTable:
    """Maintain the rating count and mean per genre and week; late data updates its event-time week.

    The totals in the table are the only state. Each batch is pre-aggregated by movie and week
    before the join with the catalogue.
    """
    spark = ratings.sparkSession
    table = KeyedTable(
        spark, run.path("weeks"), WEEKLY_GENRE_STATS, ["genre", "week_start"]
    )

    def merge_batch(batch_df: DataFrame, label: str) -> None:
        week = week_start(F.col("rated_at")).alias("week_start")
        movie_totals = batch_df.groupBy("movie_id", week).agg(
            F.count("*").alias("rating_count"), F.sum("rating").alias("rating_total")
        )
        _apply_increments(
            table, genre_movies(movie_totals, movies, genres).drop("movie_id"), label
        )

    def read_weekly_stats() -> DataFrame:
        avg_rating = F.col("rating_total") / F.col("rating_count")
        return table.read().withColumn("avg_rating", avg_rating).drop("rating_total")

    rating_events = dated_ratings(ratings).select("movie_id", "rating", "rated_at")
    writer = create_idempotent_writer(rating_events, table, merge_batch)
    run.fix(spark, genres=sorted(genres))
    return LiveTable(run.start(spark, writer), read_weekly_stats)


def yearly_tag_counts(user_tags: DataFrame, run: Run) -> LiveTable:
    """Maintain the number of tag events per year, counting exact duplicates once.

    `dropDuplicates` would shuffle every duplicate of a row to one task. An aggregation deduplicates
    map-side instead, and an event is new if its first batch is also its latest.
    """
    spark = user_tags.sparkSession
    table = KeyedTable(spark, run.path("years"), YEARLY_TAG_COUNTS, ["tag_year"])
    new_tag_events = (
        user_tags.dropna(subset=["tag_name", "tagged_at"])
        .withColumn("batch_time", F.current_timestamp())
        .groupBy("tag_name", "user_id", "movie_id", "tagged_at")
        .agg((F.min("batch_time") == F.max("batch_time")).alias("is_new"))
        .filter("is_new")
        .select(
            utc_year(F.col("tagged_at")).alias("tag_year"), F.lit(1).alias("tag_count")
        )
    )
    writer = create_idempotent_writer(
        new_tag_events,
        table,
        lambda batch_df, label: _apply_increments(table, batch_df, label),
    )
    return LiveTable(run.start(spark, writer), table.read)
