"""Time-series aggregations of ratings and tags, and point-in-time trending movies."""

from __future__ import annotations

import math
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelfolio.defaults import AS_OF
from reelfolio.functions.dates import (
    age_in_weeks,
    timestamp_literal,
    month_index,
    month_start,
    utc_year,
)
from reelfolio.functions.scoring import round_score, rating_hotness
from reelfolio.operators.movies import attach_titles, dated_ratings
from reelfolio.operators.ranking import top_k
from reelfolio.sources.scratch import materialize


def earliest_rating(ratings: DataFrame) -> DataFrame:
    """Return a single row with the `earliest` rating timestamp."""
    return ratings.agg(F.min("rated_at").alias("earliest"))


def yearly_counts(df: DataFrame, ts_col: str, column: str) -> DataFrame:
    """Return the `count` of non-null values per `year`, excluding rows with a null timestamp."""
    dated = df.filter(F.col(ts_col).isNotNull())
    return dated.groupBy(utc_year(F.col(ts_col)).alias("year")).agg(
        F.count(column).alias("count")
    )


def yearly_rating_stats(ratings: DataFrame) -> DataFrame:
    """Compute the rating count, mean rating and earliest timestamp per year."""
    return (
        ratings.filter(F.col("rated_at").isNotNull())
        .groupBy(utc_year(F.col("rated_at")).alias("rating_year"))
        .agg(
            F.count("rating").alias("rating_count"),
            F.avg("rating").alias("avg_rating"),
            F.min("rated_at").alias("first_rated_at"),
        )
    )


def ratings_by_month(ratings: DataFrame) -> DataFrame:
    """Compute the rating count, mean, minimum and maximum for each month with ratings."""
    return (
        dated_ratings(ratings)
        .groupBy(month_start(F.col("rated_at")).alias("month_start"))
        .agg(
            F.count("*").alias("rating_count"),
            F.avg("rating").alias("avg_rating"),
            F.min("rating").alias("min_rating"),
            F.max("rating").alias("max_rating"),
        )
    )


def ratings_by_period(ratings: DataFrame, max_bins: int = 8) -> DataFrame:
    """Roll up `ratings_by_month` into at most `max_bins` equal-width periods of whole months.

    The period width depends on the data's date range. The range and the statistics both come
    from the monthly aggregate, so ratings are scanned only once.
    """
    if max_bins < 1:
        raise ValueError(f"max_bins must be at least 1, not {max_bins}")
    monthly = materialize(ratings_by_month(ratings))
    month = month_index(F.col("month_start"))
    first_day, months = monthly.agg(
        F.min("month_start"), F.max(month) - F.min(month) + 1
    ).first()
    bin_width = math.ceil((months or 1) / max_bins)
    origin = F.lit(first_day).cast("date")
    bin_number = F.col("bin")
    count = F.col("rating_count")
    period = F.floor((month - month_index(origin)) / bin_width) + 1
    period_stats = monthly.groupBy(period.alias("bin")).agg(
        F.sum(count).alias("rating_count"),
        (F.sum(count * F.col("avg_rating")) / F.sum(count)).alias("avg_rating"),
        F.min("min_rating").alias("min_rating"),
        F.max("max_rating").alias("max_rating"),
    )
    periods = (
        ratings.sparkSession.range(0, months or 0, bin_width, numPartitions=1)
        .select((F.col("id") / bin_width + 1).cast("int").alias("bin"))
        .withColumn("period_start", F.add_months(origin, (bin_number - 1) * bin_width))
        .withColumn("period_end", F.add_months(origin, bin_number * bin_width))
    )
    return periods.join(F.broadcast(period_stats), "bin", "left").fillna(
        {"rating_count": 0}
    )


def rating_time_points(ratings: DataFrame, n: int = 100) -> DataFrame:
    """Return the `n` earliest ratings, with timestamps in epoch milliseconds."""
    earliest = top_k(
        dated_ratings(ratings), ["rated_at", "user_id", "movie_id", "rating"], n
    )
    return earliest.select(
        "place",
        "user_id",
        "movie_id",
        "rating",
        F.unix_millis("rated_at").alias("epoch_ms"),
    )


def trending_movies(
    movies: DataFrame, ratings: DataFrame, as_of: datetime = AS_OF, k: int = 100
) -> DataFrame:
    """Return the top `k` movies by total hotness score of their ratings up to `as_of`."""
    rating = F.col("rating")
    rated_at = F.col("rated_at")
    hotness_scores = (
        ratings.filter((rating > 0) & (rated_at <= timestamp_literal(as_of)))
        .groupBy("movie_id")
        .agg(
            F.sum(rating_hotness(rating, rated_at, as_of, recent="undecayed")).alias(
                "hotness"
            ),
            F.count_if(age_in_weeks(rated_at, as_of) <= 1).alias("recent_count"),
        )
    )
    order_by = [round_score(F.col("hotness"), 6).desc(), "movie_id"]
    return top_k(attach_titles(hotness_scores, movies), order_by, k)
