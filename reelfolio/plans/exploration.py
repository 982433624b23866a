"""Exploratory analysis jobs: date coverage, data volume, rater profiles and trending items."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from functools import partial, reduce
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelfolio.defaults import AS_OF, ENGAGEMENT_WEIGHTS, DECAY_RATE, MIN_RELEVANCE
from reelfolio.functions import scoring
from reelfolio.functions.dates import age_in_weeks, elapsed_weeks
from reelfolio.operators import profiling, timeline
from reelfolio.operators.movies import attach_titles, rating_summary
from reelfolio.operators.tags import join_tag_movies, tag_scores
from reelfolio.parallel import run_concurrently
from reelfolio.sources.scratch import materialize
from reelfolio.sources.sheets import save_report
from reelfolio.sources.store import Store

_COUNTERS = ("played_count", "download_count", "like_count", "fav_count")


def exploration_report(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    k: int = 20,
    min_relevance: float = MIN_RELEVANCE,
) -> DataFrame:
    """Union the earliest rating time, yearly user tag counts and top `k` tags into one report.

    The yearly counts are also exported as `tags_per_year`.
    """
    store = Store(spark, data_dir)
    summary = rating_summary(
        store.ratings, F.col("rating"), F.min("rated_at").alias("rated_at")
    )
    counts = timeline.yearly_counts(store.user_tags, "tagged_at", "tag_name")
    per_movie, yearly = run_concurrently(
        spark,
        lambda: materialize(summary.drop("std_dev")),
        lambda: save_report(counts, output_dir, "tags_per_year", ["year"]),
    )
    stats = attach_titles(per_movie, store.movies)
    tag_movies = join_tag_movies(store.genome, stats, min_relevance)
    order_by = [scoring.round_score(F.col("score")).desc(), "tag_name"]
    top_tags = tag_scores(tag_movies, ["tag_name"]).orderBy(*order_by).limit(k)
    earliest = timeline.earliest_rating(per_movie)
    sections = {
        "earliest_rating": earliest.select(F.lit("all").alias("label"), "earliest"),
        "tags_per_year": yearly.select(
            F.col("year").cast("string").alias("label"),
            F.col("count").alias("tag_count"),
        ),
        "top_tags": top_tags.select(F.col("tag_name").alias("label"), "score"),
    }
    labelled = [
        df.select(F.lit(name).alias("section"), "*") for name, df in sections.items()
    ]
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), labelled)


def yearly_rating_stats(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Compute the rating count and mean rating per year and export them as `ratings_per_year`."""
    yearly = timeline.yearly_rating_stats(Store(spark, data_dir).ratings)
    return save_report(yearly, output_dir, "ratings_per_year", ["rating_year"])


def movie_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank every movie ID in the ratings table by row count."""
    return profiling.key_frequencies(Store(spark, data_dir).ratings, "movie_id")


def title_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count occurrences of each word in the lowercased movie titles."""
    return profiling.word_counts(Store(spark, data_dir).movies, "title")


def rater_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's rating statistics alongside the overall mean for the same movies."""
    return profiling.rater_profiles(Store(spark, data_dir).ratings)


def rating_hotness(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = AS_OF,
    recent: Literal["null", "undecayed"] = "null",
    fade_rate: float = DECAY_RATE,
) -> DataFrame:
    """Compute a time-decayed hotness score for every rating more than a week old.

    With `recent="undecayed"`, newer ratings get an undecayed score instead of null.
    """
    rating = F.col("rating")
    rated_at = F.col("rated_at")
    return Store(spark, data_dir).ratings.withColumns(
        {
            "weeks": age_in_weeks(rated_at, as_of),
            "hotness": scoring.rating_hotness(
                rating, rated_at, as_of, recent, fade_rate
            ),
            "log_hotness": scoring.log_rating_hotness(
                rating, rated_at, as_of, recent, fade_rate
            ),
        }
    )


def trending_movies(
    spark: SparkSession, data_dir: str, *, as_of: datetime = AS_OF, k: int = 100
) -> DataFrame:
    """Return the top `k` movies by total hotness score of their ratings up to `as_of`."""
    store = Store(spark, data_dir)
    return timeline.trending_movies(store.movies, store.ratings, as_of, k)


def engagement_hotness(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = AS_OF,
    weights: Sequence[float] = ENGAGEMENT_WEIGHTS,
    fade_rate: float = DECAY_RATE,
) -> DataFrame:
    """Score tracks by weighted plays, downloads, likes and favourites, with time decay."""
    counts = [F.col(name) for name in _COUNTERS]
    uploaded_at = F.col("uploaded_at")
    return Store(spark, data_dir).tracks.select(
        "track_id",
        scoring.engagement(counts, weights).alias("engagement"),
        elapsed_weeks(uploaded_at, as_of).alias("weeks"),
        scoring.engagement_hotness(
            counts, uploaded_at, as_of, weights, fade_rate
        ).alias("hotness"),
    )
