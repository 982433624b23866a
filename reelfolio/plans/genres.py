"""Per-genre catalogue and rating jobs. Genre matching is exact, including case and whitespace."""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession

from reelfolio.defaults import (
    HIGH_RATING_THRESHOLD,
    CURRENT_YEAR,
    RATING_COUNT_THRESHOLD,
    GENRES,
)
from reelfolio.operators import genres as genre_operators
from reelfolio.operators.distributions import compare_to_population
from reelfolio.operators.movies import decayed_means, movie_stats_decayed, rated_movies
from reelfolio.sources.parquet import sink_by_genre
from reelfolio.sources.scratch import materialize, output_folder
from reelfolio.sources.store import Store, save_table, get_table_path


def _decayed_genre_movies(
    store: Store, current_year: int, genres: Sequence[str]
) -> DataFrame:
    means = decayed_means(store.ratings, current_year)
    return genre_operators.genre_movies(means, store.movies, genres, carry=["title"])


def genre_catalogue(
    spark: SparkSession,
    data_dir: str,
    *,
    genre: str = "Action",
    output_dir: str | None = None,
) -> DataFrame:
    """Write one genre's movies to a separate table, such as `action_movies`."""
    movies = genre_operators.movies_in_genre(Store(spark, data_dir).movies, genre)
    return save_table(
        movies, output_dir, re.sub(r"\W+", "_", f"{genre.lower()}_movies")
    )


def genre_movie_stats(
    spark: SparkSession,
    data_dir: str,
    *,
    genre: str = "Western",
    current_year: int = CURRENT_YEAR,
) -> DataFrame:
    """Compute time-decayed statistics for the rated movies in one genre."""
    store = Store(spark, data_dir)
    stats = movie_stats_decayed(store.movies, store.ratings, current_year)
    genre_movies = genre_operators.semi_join_genre(stats, store.movies, genre)
    return genre_movies.select(
        "movie_id", "genre", "title", "avg_rating", "rating_count"
    )


def genre_datasets(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    current_year: int = CURRENT_YEAR,
    genres: Sequence[str] = GENRES,
) -> DataFrame:
    """Write time-decayed movie statistics to `genre_movies`, partitioned by genre."""
    stats = _decayed_genre_movies(Store(spark, data_dir), current_year, genres)
    return sink_by_genre(
        stats, get_table_path(output_folder(spark, output_dir), "genre_movies")
    )


def combine_genre_datasets(
    spark: SparkSession,
    data_dir: str,
    *,
    genres: Sequence[str] = ("Action", "Western"),
    datasets_dir: str | None = None,
) -> DataFrame:
    """Union the stored datasets for the given genres, reading only their partitions.

    `datasets_dir` is the output directory of `genre_datasets`. If omitted, that job runs first.
    """
    if datasets_dir:
        dataset = spark.read.parquet(get_table_path(datasets_dir, "genre_movies"))
    else:
        dataset = genre_datasets(spark, data_dir)
    genre_dfs = [genre_operators.genre_slice(dataset, genre) for genre in genres]
    return genre_operators.union_genres(genre_dfs).select(
        "genre", *dataset.drop("genre").columns
    )


def genre_movie_index(
    spark: SparkSession, data_dir: str, *, genres: Sequence[str] = GENRES
) -> DataFrame:
    """Return one row per genre with the list of its movie IDs."""
    return genre_operators.genre_movie_index(Store(spark, data_dir).movies, genres)


def genre_movie_pages(
    spark: SparkSession,
    data_dir: str,
    *,
    page_size: int = 1000,
    genres: Sequence[str] = GENRES,
) -> DataFrame:
    """Paginate each genre's movie IDs to support catalogues of any size."""
    return genre_operators.genre_movie_pages(
        Store(spark, data_dir).movies, page_size, genres
    )


def genre_movie_count(
    spark: SparkSession, data_dir: str, *, genres: Sequence[str] = GENRES
) -> DataFrame:
    """Count the catalogue's movies per genre."""
    return genre_operators.genre_movie_count(Store(spark, data_dir).movies, genres)


def genre_totals(
    spark: SparkSession,
    data_dir: str,
    *,
    current_year: int = CURRENT_YEAR,
    genres: Sequence[str] = GENRES,
) -> DataFrame:
    """Compute control totals per genre: rated movie count, rating count and sum of movie IDs."""
    genre_movies = _decayed_genre_movies(Store(spark, data_dir), current_year, genres)
    return genre_operators.genre_totals(genre_movies)


def movies_with_unlisted_genre(
    spark: SparkSession,
    data_dir: str,
    *,
    condition: Callable[[Column], Column] = lambda label: ~label.isin(*GENRES),
) -> DataFrame:
    """Return movies with a genre label matching `condition` (by default, not in `GENRES`)."""
    movies = genre_operators.movies_with_label(Store(spark, data_dir).movies, condition)
    return movies.select("movie_id", "title", "genres")


def genre_vs_overall(
    spark: SparkSession, data_dir: str, *, genres: Sequence[str] = GENRES
) -> DataFrame:
    """Compare each genre's mean rating with the overall distribution of per-movie means."""
    store = Store(spark, data_dir)
    means = materialize(
        rated_movies(store.movies, store.ratings).select("movie_id", "avg_rating")
    )
    genre_movies = genre_operators.genre_movies(means, store.movies, genres)
    comparison = compare_to_population(means, genre_movies, "genre", "avg_rating")
    return comparison.withColumnsRenamed(
        {"row_count": "movie_count", "mean": "genre_mean"}
    )


def acclaimed_genre_shares(
    spark: SparkSession,
    data_dir: str,
    *,
    established_above: int = RATING_COUNT_THRESHOLD,
    acclaimed_above: float = HIGH_RATING_THRESHOLD,
    genres: Sequence[str] = GENRES,
) -> DataFrame:
    """Compute investment weights from each genre's share of highly and frequently rated movies."""
    store = Store(spark, data_dir)
    stats = rated_movies(store.movies, store.ratings, established_above)
    genre_movies = genre_operators.genre_movies(stats, store.movies, genres)
    return genre_operators.acclaimed_shares(genre_movies, acclaimed_above, genres)


def top_movies_per_genre(
    spark: SparkSession,
    data_dir: str,
    *,
    k: int = 10,
    current_year: int = CURRENT_YEAR,
    genres: Sequence[str] = GENRES,
) -> DataFrame:
    """Return the top `k` movies per genre by time-decayed, popularity-weighted mean rating."""
    genre_movies = _decayed_genre_movies(Store(spark, data_dir), current_year, genres)
    return genre_operators.top_movies_per_genre(genre_movies, k)


def genre_year_trend(
    spark: SparkSession, data_dir: str, *, genres: Sequence[str] = GENRES
) -> DataFrame:
    """Compute each genre's mean rating and share of ratings per year."""
    store = Store(spark, data_dir)
    return genre_operators.genre_year_trend(store.movies, store.ratings, genres)
