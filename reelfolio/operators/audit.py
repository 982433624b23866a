"""Data quality checks that count stored rows the analyses would silently drop or miscount."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelfolio.defaults import AS_OF, MAX_RATING, MIN_RATING, MISSING_YEAR
from reelfolio.functions.dates import timestamp_literal


def _count_failures_per_movie(
    df: DataFrame, movies: DataFrame, checks: Mapping[str, Column]
) -> DataFrame:
    """Return the row count, failure counts and catalogue entry per movie id in either table."""
    failure_counts = [count.alias(name) for name, count in checks.items()]
    per_movie = df.groupBy("movie_id").agg(F.count("*").alias("rows"), *failure_counts)
    catalogue = movies.select("movie_id", "release_year", F.lit(1).alias("catalogued"))
    orphan_count = F.when(F.col("catalogued").isNull(), F.col("rows"))
    return per_movie.join(catalogue, "movie_id", "full").withColumn(
        "orphan", orphan_count
    )


def _build_check_aggregates(
    table_name: str, row_count_col: str, checks: Sequence[str]
) -> list[Column]:
    return [
        F.struct(
            F.lit(table_name).alias("table_name"),
            F.lit(check).alias("check_name"),
            F.zeroifnull(F.sum(check)).alias("failing_rows"),
            F.zeroifnull(F.sum(row_count_col)).alias("table_rows"),
        )
        for check in checks
    ]


def _build_audit_report(
    per_movie: DataFrame, aggregates: Sequence[Column]
) -> DataFrame:
    return per_movie.agg(F.array(*aggregates).alias("findings")).select(
        F.inline("findings")
    )


def _audit_table(
    table_name: str, df: DataFrame, movies: DataFrame, **checks: Column
) -> DataFrame:
    per_movie = _count_failures_per_movie(df, movies, checks)
    return _build_audit_report(
        per_movie, _build_check_aggregates(table_name, "rows", [*checks, "orphan"])
    )


def _audit_ratings_and_movies(
    ratings: DataFrame, movies: DataFrame, as_of: datetime
) -> DataFrame:
    rating = F.col("rating")
    rated_at = F.col("rated_at")
    is_valid_rating = rating.between(MIN_RATING, MAX_RATING) & (
        F.rint(2 * rating) == 2 * rating
    )
    checks = {
        "missing_value": F.count_if(rating.isNull() | rated_at.isNull()),
        "off_scale": F.count_if(~is_valid_rating),
        "future": F.count_if(rated_at > timestamp_literal(as_of)),
        "repeated": F.count("*") - F.count_distinct("user_id"),
    }
    movie_checks = {
        "no_year": F.when(F.col("release_year") == MISSING_YEAR, 1),
        "unrated": F.when(F.col("rows").isNull(), 1),
    }
    per_movie = _count_failures_per_movie(ratings, movies, checks).withColumns(
        movie_checks
    )
    aggregates = _build_check_aggregates("ratings", "rows", [*checks, "orphan"])
    return _build_audit_report(
        per_movie,
        aggregates
        + _build_check_aggregates("movies", "catalogued", list(movie_checks)),
    )


def audit_tables(
    ratings: DataFrame,
    movies: DataFrame,
    user_tags: DataFrame,
    genome: DataFrame,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Return one row per table and check, with its `failing_rows` and `table_rows` counts.

    Each large table is scanned once and aggregated by movie before being joined to the catalogue.
    """
    relevance = F.col("relevance")
    reports = [
        _audit_ratings_and_movies(ratings, movies, as_of),
        _audit_table(
            "genome",
            genome,
            movies,
            missing_value=F.count_if(relevance.isNull()),
            off_scale=F.count_if(~relevance.between(0, 1)),
            repeated=F.count("*") - F.count_distinct("tag_id"),
        ),
        _audit_table(
            "user_tags",
            user_tags,
            movies,
            missing_value=F.count_if(F.isnull("tag_name") | F.isnull("tagged_at")),
        ),
    ]
    return reduce(DataFrame.unionByName, reports)
