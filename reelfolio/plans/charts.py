"""Jobs that build chart data. Bins defined by edges are right-closed: `lo < value <= hi`."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelfolio.defaults import (
    COUNT_EDGES,
    CURRENT_YEAR,
    RATING_COUNT_THRESHOLD,
    MIN_RELEVANCE,
    RATING_EDGES,
    WEIGHT_EDGES,
)
from reelfolio.operators import distributions, timeline
from reelfolio.operators.distributions import histogram
from reelfolio.operators.movies import (
    filter_by_rating_count,
    movie_stats_decayed,
    rated_movies,
)
from reelfolio.operators.profiling import capped_sample
from reelfolio.operators.tags import join_tag_movies
from reelfolio.plans.movies import movie_stats_export
from reelfolio.sources.store import Store


def _rated_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    store = Store(spark, data_dir)
    return rated_movies(store.movies, store.ratings).drop("title")


def hist_ratings(
    spark: SparkSession, data_dir: str, *, edges: Sequence[float] = RATING_EDGES
) -> DataFrame:
    """Count individual ratings per score bin across all movies."""
    return histogram(Store(spark, data_dir).ratings, "rating", edges, "rating_count")


def hist_rating_count(
    spark: SparkSession, data_dir: str, *, edges: Sequence[int] = COUNT_EDGES
) -> DataFrame:
    """Count movies per rating-count bin."""
    return histogram(
        _rated_movies(spark, data_dir), "rating_count", edges, "movie_count"
    )


def hist_avg_rating(
    spark: SparkSession, data_dir: str, *, edges: Sequence[float] = RATING_EDGES
) -> DataFrame:
    """Count rated movies per mean-rating bin, with no rating-count threshold."""
    return histogram(_rated_movies(spark, data_dir), "avg_rating", edges, "movie_count")


def avg_rating_chart(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    above: int = RATING_COUNT_THRESHOLD,
    edges: Sequence[float] = RATING_EDGES,
) -> DataFrame:
    """Export movie statistics, then count movies with over `above` ratings per mean-rating bin."""
    stats = movie_stats_export(
        spark, data_dir, output_dir=output_dir, header=True, one_file=False
    )
    return histogram(
        filter_by_rating_count(stats, above), "avg_rating", edges, "movie_count"
    )


def hist_weighted_avg(
    spark: SparkSession,
    data_dir: str,
    *,
    edges: Sequence[float] = WEIGHT_EDGES,
    current_year: int = CURRENT_YEAR,
    min_relevance: float = MIN_RELEVANCE,
) -> DataFrame:
    """Count relevant tag-movie pairs, binned by the movie's time-decayed `weighted_avg`."""
    store = Store(spark, data_dir)
    stats = movie_stats_decayed(store.movies, store.ratings, current_year)
    pairs = join_tag_movies(store.genome, stats, min_relevance)
    return histogram(pairs, "weighted_avg", edges, "row_count")


def avg_rating_by_count_bin(
    spark: SparkSession, data_dir: str, *, edges: Sequence[int] = COUNT_EDGES
) -> DataFrame:
    """Average the per-movie mean ratings in each rating-count bin."""
    mean = F.avg("avg_rating").alias("mean_of_means")
    return histogram(
        _rated_movies(spark, data_dir), "rating_count", edges, "movie_count", mean
    )


def movie_count_bins(
    spark: SparkSession, data_dir: str, *, edges: Sequence[int] = COUNT_EDGES
) -> DataFrame:
    """Return each movie's mean rating, labelled with its rating-count bin."""
    return distributions.with_bin(_rated_movies(spark, data_dir), "rating_count", edges)


def hist_equal_width(
    spark: SparkSession,
    data_dir: str,
    *,
    coarse_bins: int = 5,
    fine_bins: int = 10_000,
    rare_bins: int = 20,
    rare_below: int = 50,
) -> DataFrame:
    """Build equal-width rating-count histograms: coarse, fine and rarely rated movies only."""
    count = F.col("rating_count")
    return distributions.hist_equal_width(
        _rated_movies(spark, data_dir),
        series={
            "coarse": count,
            "fine": count,
            "rare": F.when(count < rare_below, count),
        },
        bins={"coarse": coarse_bins, "fine": fine_bins, "rare": rare_bins},
    ).withColumnRenamed("row_count", "movie_count")


def kernel_densities(
    spark: SparkSession, data_dir: str, *, points: int = 100, few_below: int = 20
) -> DataFrame:
    """Estimate kernel densities for mean rating, log rating count and the rarely-rated flag."""
    count = F.col("rating_count")
    series = {
        "mean": F.col("avg_rating"),
        "log_count": F.log(count),
        "few": count < few_below,
    }
    return distributions.kernel_density(_rated_movies(spark, data_dir), series, points)


def rating_count_box(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact quartiles, whiskers and outlier count for a box plot of ratings per movie."""
    box_stats = distributions.box_summary(
        _rated_movies(spark, data_dir), "rating_count"
    )
    return box_stats.withColumnRenamed("row_count", "movie_count")


def ratings_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate ratings by calendar month."""
    return timeline.ratings_by_month(Store(spark, data_dir).ratings)


def ratings_by_period(
    spark: SparkSession, data_dir: str, *, max_bins: int = 8
) -> DataFrame:
    """Aggregate ratings into at most `max_bins` equal-width periods of whole months."""
    return timeline.ratings_by_period(Store(spark, data_dir).ratings, max_bins)


def first_ratings(spark: SparkSession, data_dir: str, *, n: int = 100) -> DataFrame:
    """Return the `n` earliest ratings as chart points, with timestamps in epoch milliseconds."""
    return timeline.rating_time_points(Store(spark, data_dir).ratings, n)


def sample_ratings(
    spark: SparkSession,
    data_dir: str,
    *,
    fraction: float = 0.5,
    cap: int = 10_000,
    seed: int = 0,
) -> DataFrame:
    """Sample up to `cap` ratings for plotting. Deterministic for the same files and seed."""
    id_cols = ["_metadata.file_name", "_metadata.row_index"]
    return capped_sample(Store(spark, data_dir).ratings, id_cols, fraction, cap, seed)
