"""Statistics, rankings and exports with one row per movie or per rating."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelfolio.defaults import CURRENT_YEAR, RATING_COUNT_THRESHOLD, FAN_RATING
from reelfolio.functions.dates import utc_year
from reelfolio.functions.scoring import round_score
from reelfolio.operators import fans, movies
from reelfolio.operators.ranking import top_k, with_row_number
from reelfolio.schemas import MOVIE_SHEET
from reelfolio.sources.sheets import (
    read_movie_stats_csv,
    get_export_path,
    sink_csv,
    write_single_csv,
)
from reelfolio.sources.store import Store, save_table


def decayed_ratings(
    spark: SparkSession, data_dir: str, *, current_year: int = CURRENT_YEAR
) -> DataFrame:
    """Return each rating of a catalogued movie with its title and time-decayed value."""
    store = Store(spark, data_dir)
    return movies.join_movie_ratings(store.movies, store.ratings).select(
        "user_id",
        "movie_id",
        "title",
        "rating",
        utc_year(F.col("rated_at")).alias("rating_year"),
        movies.decayed_rating(current_year).alias("decayed"),
    )


def movie_avg_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unweighted mean rating of each catalogued movie in the ratings table."""
    store = Store(spark, data_dir)
    return movies.movie_avg_rating(store.movies, store.ratings)


def movie_rating_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the non-null ratings of each catalogued movie in the ratings table."""
    store = Store(spark, data_dir)
    return movies.movie_rating_count(store.movies, store.ratings)


def movie_dispersion(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    current_year: int = CURRENT_YEAR,
) -> DataFrame:
    """Save each movie's time-decayed rating statistics as `movie_stats`.

    Includes the mean, count, standard deviation and coefficient of variation.
    """
    store = Store(spark, data_dir)
    stats = movies.movie_dispersion(store.movies, store.ratings, current_year)
    return save_table(stats, output_dir, "movie_stats")


def movie_stats_export(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    header: bool = False,
    one_file: bool = True,
) -> DataFrame:
    """Export each movie's unweighted mean and count to the `movie_sheet` CSV and read it back.

    The single-file export fails if the output already exists. With `one_file=False`, each task
    writes its own file and existing output is overwritten.
    """
    store = Store(spark, data_dir)
    path = get_export_path(spark, output_dir, "movie_sheet")
    stats = movies.movie_stats(store.movies, store.ratings).select(*MOVIE_SHEET.names)
    if one_file:
        write_single_csv(stats, path, ["movie_id"], header)
    else:
        sink_csv(stats, path, header)
    return read_movie_stats_csv(spark, path, header)


def established_movies(
    spark: SparkSession,
    data_dir: str,
    *,
    above: int = RATING_COUNT_THRESHOLD,
    below: int | None = None,
) -> DataFrame:
    """Return movies with enough ratings for a reliable mean; both count bounds are exclusive."""
    store = Store(spark, data_dir)
    stats = movies.rated_movies(store.movies, store.ratings)
    return movies.filter_by_rating_count(stats, above, below)


def top_movies(spark: SparkSession, data_dir: str, *, k: int = 20) -> DataFrame:
    """Return the top `k` movies by popularity-weighted mean rating."""
    store = Store(spark, data_dir)
    weighted_stats = movies.with_weight(
        movies.rated_movies(store.movies, store.ratings)
    )
    return top_k(
        weighted_stats, [round_score(F.col("weighted_avg")).desc(), "movie_id"], k
    )


def rating_count_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all rated movies by ascending mean rating, for plotting count against mean."""
    store = Store(spark, data_dir)
    stats = movies.rated_movies(store.movies, store.ratings).drop("title")
    return with_row_number(
        stats, [round_score(F.col("avg_rating")), "rating_count", "movie_id"]
    )


def similar_movies(
    spark: SparkSession,
    data_dir: str,
    *,
    k: int = 10,
    fan_rating: float = FAN_RATING,
    fans_above: int = RATING_COUNT_THRESHOLD,
) -> DataFrame:
    """Return each movie's `k` most similar movies, by cosine similarity of their fan sets."""
    store = Store(spark, data_dir)
    return fans.similar_movies(store.movies, store.ratings, k, fan_rating, fans_above)
