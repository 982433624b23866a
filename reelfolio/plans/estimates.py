"""Single-pass approximate aggregation jobs using fixed-size sketches with known error bounds."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from reelfolio.defaults import MIN_RELEVANCE
from reelfolio.operators import sketches
from reelfolio.operators.movies import rated_movies
from reelfolio.sources.store import Store


def approx_movie_quantiles(
    spark: SparkSession,
    data_dir: str,
    *,
    percents: Sequence[int] = (1, 5, 25, 50, 75, 95, 99),
) -> DataFrame:
    """Estimate mean-rating and rating-count percentiles for choosing thresholds and bin edges."""
    store = Store(spark, data_dir)
    stats = rated_movies(store.movies, store.ratings)
    estimates = sketches.approx_quantiles(
        stats, ["rating_count", "avg_rating"], percents
    )
    return estimates.withColumnRenamed("row_count", "movie_count")


def approx_tag_audience(
    spark: SparkSession, data_dir: str, *, min_relevance: float = MIN_RELEVANCE
) -> DataFrame:
    """Estimate the number of distinct users who rated each tag's movies."""
    store = Store(spark, data_dir)
    return sketches.approx_tag_audience(
        store.movies, store.ratings, store.genome, min_relevance
    )


def approx_frequent_user_tags(
    spark: SparkSession,
    data_dir: str,
    *,
    min_share: float = 0.005,
    max_error: float = 0.001,
) -> DataFrame:
    """Return the most frequent free-text user tags with approximate counts."""
    user_tags = Store(spark, data_dir).user_tags
    frequent = sketches.approx_frequent(user_tags, "tag_name", min_share, max_error)
    return frequent.withColumnRenamed("count", "use_count")


def approx_active_raters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly, trailing 12-month and cumulative distinct rater counts."""
    return sketches.approx_active_raters(Store(spark, data_dir).ratings)
