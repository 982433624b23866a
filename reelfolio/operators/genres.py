"""Movie lists, statistics and investment allocations by genre."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelfolio.defaults import HIGH_RATING_THRESHOLD, GENRE_DIVISOR, GENRES
from reelfolio.functions.arrays import array_any, label_array, matching_genres
from reelfolio.functions.dates import utc_year
from reelfolio.functions.scoring import round_score
from reelfolio.operators.movies import dated_ratings, with_weight
from reelfolio.operators.ranking import top_k_per_group, with_row_number

INDEX_PAGE_SIZE = 100_000


def movies_in_genre(movies: DataFrame, genre: str) -> DataFrame:
    """Return the movies whose `genres` array contains an exact match for `genre`."""
    return movies.filter(F.array_contains("genres", genre))


def movies_with_label(
    movies: DataFrame, condition: Callable[[Column], Column]
) -> DataFrame:
    """Return the movies with at least one non-null genre label that satisfies `condition`."""
    return movies.filter(array_any(F.col("genres"), condition))


def semi_join_genre(stats: DataFrame, movies: DataFrame, genre: str) -> DataFrame:
    """Filter a per-movie table to one genre and prepend a `genre` column."""
    genre_stats = stats.join(movies_in_genre(movies, genre), "movie_id", "left_semi")
    return genre_stats.select(F.lit(genre).alias("genre"), "*")


def _explode_genres(genres: Sequence[str]) -> Column:
    return F.explode(matching_genres(F.col("genres"), genres)).alias("genre")


def genre_movies(
    stats: DataFrame,
    movies: DataFrame,
    genres: Sequence[str] = GENRES,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Explode a per-movie table into one row per movie and matching genre in `genres`.

    `carry` lists additional columns of `movies` to include in the same join.
    """
    joined = movies.select("movie_id", "genres", *carry).join(stats, "movie_id")
    return joined.select(_explode_genres(genres), *joined.drop("genres").columns)


def genre_slice(genre_df: DataFrame, genre: str) -> DataFrame:
    """Filter to one genre. On a table partitioned by genre, this reads only one partition."""
    return genre_df.filter(F.col("genre") == genre)


def union_genres(genre_dfs: Iterable[DataFrame]) -> DataFrame:
    """Union per-genre DataFrames by column name, keeping duplicates."""
    return reduce(DataFrame.unionByName, genre_dfs)


def _fill_missing_genres(genre_stats: DataFrame, genres: Sequence[str]) -> DataFrame:
    """Return a row for each of `genres`, with nulls for those missing from `genre_stats`."""
    single_row = genre_stats.sparkSession.range(0, 1, numPartitions=1)
    all_genres = single_row.select(F.explode(label_array(genres)).alias("genre"))
    return all_genres.join(genre_stats, "genre", "left")


def _percent_of_total(column: str) -> Column:
    """Return `column` as a percentage of its total.

    The unpartitioned window runs in a single task, which is safe with one row per genre.
    """
    return F.try_divide(100 * F.col(column), F.sum(column).over(Window.partitionBy()))


def genre_movie_count(movies: DataFrame, genres: Sequence[str] = GENRES) -> DataFrame:
    """Count the catalogued movies in each of `genres`."""
    movie_genres = movies.select(_explode_genres(genres))
    counts = movie_genres.groupBy("genre").agg(F.count("*").alias("movie_count"))
    return _fill_missing_genres(counts, genres).fillna(0)


def genre_movie_pages(
    movies: DataFrame, page_size: int, genres: Sequence[str] = GENRES
) -> DataFrame:
    """Split each genre's movie ids, sorted ascending, into pages of `page_size` numbered from 1.

    This form of the genre index scales to any catalogue size: each task holds only its own pages,
    and the broadcast table has one row per genre.
    """
    if page_size < 1:
        raise ValueError(f"page_size must be positive, not {page_size}")
    movie_genres = movies.select(_explode_genres(genres), "movie_id")
    numbered = with_row_number(movie_genres, ["genre", "movie_id"])
    offsets = numbered.groupBy("genre").agg(F.min("place").alias("start"))
    page = F.floor((F.col("place") - F.col("start")) / page_size) + 1
    return (
        numbered.join(F.broadcast(offsets), "genre")
        .groupBy("genre", page.alias("page"))
        .agg(F.sort_array(F.collect_list("movie_id")).alias("movie_ids"))
    )


def genre_movie_index(
    movies: DataFrame, genres: Sequence[str] = GENRES, page_size: int = INDEX_PAGE_SIZE
) -> DataFrame:
    """Return each of `genres` with an array of its movie ids in ascending order.

    The ids are sorted and paginated in parallel, so the final aggregation only concatenates
    pages. If a genre is too large for a single row, use `genre_movie_pages` instead.
    """
    sorted_pages = F.sort_array(F.collect_list(F.struct("page", "movie_ids")))
    pages = genre_movie_pages(movies, page_size, genres)
    id_lists = pages.groupBy("genre").agg(
        F.flatten(sorted_pages["movie_ids"]).alias("movie_ids")
    )
    empty_array = F.array().cast("array<bigint>")
    index = _fill_missing_genres(id_lists.hint("merge"), genres)
    return index.withColumn("movie_ids", F.coalesce("movie_ids", empty_array))


def genre_avg_rating(genre_df: DataFrame) -> DataFrame:
    """Compute the unweighted mean of movie means per genre, excluding movies with a null mean."""
    rated = genre_df.filter(F.col("avg_rating").isNotNull())
    return rated.groupBy("genre").agg(F.avg("avg_rating").alias("avg_rating"))


def genre_allocation(genre_df: DataFrame, divisor: float = GENRE_DIVISOR) -> DataFrame:
    """Compute each genre's investment allocation from its mean rating.

    `allocation` is the genre's mean as a percentage of `divisor` and need not sum to 100.
    `normalised` is its mean as a percentage of the sum of all genre means and sums to 100.
    """
    return genre_avg_rating(genre_df).withColumns(
        {
            "allocation": F.try_divide("avg_rating", F.lit(divisor)) * 100,
            "normalised": _percent_of_total("avg_rating"),
        }
    )


def genre_totals(genre_df: DataFrame) -> DataFrame:
    """Compute each genre's movie count, rating count and exact sum of movie ids as a checksum."""
    return genre_df.groupBy("genre").agg(
        F.count("*").alias("movie_count"),
        F.sum(F.col("movie_id").cast("decimal(38,0)")).alias("movie_id_sum"),
        F.sum("rating_count").alias("rating_total"),
    )


def acclaimed_shares(
    genre_df: DataFrame,
    rating_threshold: float = HIGH_RATING_THRESHOLD,
    genres: Sequence[str] = GENRES,
) -> DataFrame:
    """Allocate 100% across `genres` by their counts of movies rated above `rating_threshold`."""
    counts = genre_df.groupBy("genre").agg(
        F.count("*").alias("movie_count"),
        F.count_if(F.col("avg_rating") > rating_threshold).alias("acclaimed_count"),
    )
    filled_counts = _fill_missing_genres(counts, genres).fillna(0)
    return filled_counts.withColumn("allocation", _percent_of_total("acclaimed_count"))


def top_movies_per_genre(genre_df: DataFrame, k: int = 10) -> DataFrame:
    """Return each genre's top `k` movies by popularity-weighted mean rating."""
    weighted_avg = F.col("weighted_avg")
    scored = with_weight(genre_df).filter(weighted_avg.isNotNull())
    top_movies = top_k_per_group(
        scored, ["genre"], [round_score(weighted_avg).desc(), "movie_id"], k
    )
    return top_movies.select("genre", "place", "movie_id", "title", "weighted_avg")


def genre_year_trend(
    movies: DataFrame, ratings: DataFrame, genres: Sequence[str] = GENRES
) -> DataFrame:
    """Compute rating count, mean, share of the yearly total and prior-year mean per genre and year.

    Every movie is also counted under a null genre, so the same aggregation produces the yearly
    total. The window functions process only one row per genre and year.
    """
    movie_year_stats = (
        dated_ratings(ratings)
        .groupBy("movie_id", utc_year(F.col("rated_at")).alias("rating_year"))
        .agg(F.count("*").alias("n"), F.sum("rating").alias("total"))
    )
    labels = F.array_append(
        matching_genres(F.col("genres"), genres), F.lit(None).cast("string")
    )
    genre_year_stats = (
        movie_year_stats.join(
            movies.select("movie_id", labels.alias("labels")), "movie_id"
        )
        .withColumn("genre", F.explode_outer("labels"))
        .groupBy("genre", "rating_year")
        .agg(
            F.sum("n").alias("rating_count"),
            (F.sum("total") / F.sum("n")).alias("avg_rating"),
        )
    )
    year_total = F.max("rating_count").over(Window.partitionBy("rating_year"))
    prior_year_window = (
        Window.partitionBy("genre").orderBy("rating_year").rangeBetween(-1, -1)
    )
    return (
        genre_year_stats.withColumn("year_share", F.col("rating_count") / year_total)
        .filter(F.col("genre").isNotNull())
        .withColumn("previous_avg", F.max("avg_rating").over(prior_year_window))
    )
