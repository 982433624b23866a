"""Per-movie rating statistics.

Ratings are aggregated to one row per movie before being joined to the catalogue. Map-side
aggregation therefore handles the skew from popular movies, and the join is one-to-one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelfolio.defaults import CURRENT_YEAR, RATING_COUNT_THRESHOLD
from reelfolio.functions.aggregates import std_dev
from reelfolio.functions.scoring import popularity_weight, year_decay
from reelfolio.operators.joins import lookup_join


def decayed_rating(current_year: int = CURRENT_YEAR) -> Column:
    """Return the `rating` column with time decay applied."""
    return year_decay(F.col("rating"), F.col("rated_at"), current_year)


def dated_ratings(ratings: DataFrame) -> DataFrame:
    """Keep the rows where both the rating and its timestamp are non-null."""
    return ratings.filter(F.col("rating").isNotNull() & F.col("rated_at").isNotNull())


def join_movie_ratings(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Add the movie title to each rating, dropping ratings with no matching movie."""
    return lookup_join(ratings, movies.select("movie_id", "title"), "movie_id")


def attach_titles(stats: DataFrame, movies: DataFrame) -> DataFrame:
    """Inner join a per-movie table to the catalogue, adding `title` after `movie_id`."""
    return movies.select("movie_id", "title").join(stats, "movie_id")


def rating_summary(ratings: DataFrame, value: Column, *extra_aggs: Column) -> DataFrame:
    """Compute the mean, count and standard deviation of non-null `value` per movie id.

    Supports batch and streaming DataFrames. Any `extra_aggs` are computed in the same pass.
    """
    return (
        ratings.withColumn("value", value)
        .groupBy("movie_id")
        .agg(
            F.avg("value").alias("avg_rating"),
            F.count("value").alias("rating_count"),
            std_dev(F.col("value")).alias("std_dev"),
            *extra_aggs,
        )
    )


def decayed_means(ratings: DataFrame, current_year: int = CURRENT_YEAR) -> DataFrame:
    """Compute the mean and count of decayed ratings per movie id, including uncatalogued ids."""
    return rating_summary(ratings, decayed_rating(current_year)).drop("std_dev")


def movie_stats(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Return the title, mean rating and rating count of each catalogued movie in `ratings`."""
    return attach_titles(rating_summary(ratings, F.col("rating")), movies).drop(
        "std_dev"
    )


def movie_avg_rating(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Return the title and mean rating of each movie."""
    return movie_stats(movies, ratings).drop("rating_count")


def movie_rating_count(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Return the title and non-null rating count of each movie."""
    return movie_stats(movies, ratings).drop("avg_rating")


def movie_dispersion(
    movies: DataFrame, ratings: DataFrame, current_year: int = CURRENT_YEAR
) -> DataFrame:
    """Compute the mean, count, standard deviation and `cv` of each movie's decayed ratings.

    `cv` is the coefficient of variation. The mean is a simple average of the decayed values, so a
    movie with old ratings scores low.
    """
    stats = attach_titles(rating_summary(ratings, decayed_rating(current_year)), movies)
    return stats.withColumn("cv", F.try_divide("std_dev", "avg_rating"))


def movie_stats_decayed(
    movies: DataFrame, ratings: DataFrame, current_year: int = CURRENT_YEAR
) -> DataFrame:
    """Compute `movie_stats` over the decayed ratings."""
    return movie_dispersion(movies, ratings, current_year).drop("std_dev", "cv")


def filter_by_rating_count(
    stats: DataFrame,
    lower_bound: int = RATING_COUNT_THRESHOLD,
    upper_bound: int | None = None,
) -> DataFrame:
    """Keep the movies whose rating count is strictly between the bounds."""
    filtered = stats.filter(F.col("rating_count") > lower_bound)
    return (
        filtered
        if upper_bound is None
        else filtered.filter(F.col("rating_count") < upper_bound)
    )


def rated_movies(
    movies: DataFrame, ratings: DataFrame, count_threshold: int = 0
) -> DataFrame:
    """Return `movie_stats` for the movies with more than `count_threshold` non-null ratings."""
    return filter_by_rating_count(movie_stats(movies, ratings), count_threshold)


def with_weight(stats: DataFrame) -> DataFrame:
    """Add `weighted_avg`, the popularity-weighted mean, which is null for unrated movies."""
    weighted_avg = popularity_weight(F.col("avg_rating"), F.col("rating_count"))
    return stats.withColumn("weighted_avg", weighted_avg)


def movie_weights(
    movies: DataFrame, ratings: DataFrame, **rating_exprs: Column
) -> DataFrame:
    """Compute each movie's popularity-weighted mean of every named expression in a single pass."""
    scored = ratings.select(
        "movie_id", *(expr.alias(name) for name, expr in rating_exprs.items())
    )
    weighted_avgs = [
        popularity_weight(F.avg(name), F.count(name)).alias(name)
        for name in rating_exprs
    ]
    return (
        scored.groupBy("movie_id")
        .agg(*weighted_avgs)
        .join(movies.select("movie_id"), "movie_id")
    )
