"""Jobs that score genome tags by movie ratings and measure similarity between tags."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from reelfolio.defaults import (
    HIGH_RATING_THRESHOLD,
    CURRENT_YEAR,
    RATING_COUNT_THRESHOLD,
    MIN_RELEVANCE,
)
from reelfolio.operators import overlap, tags
from reelfolio.operators.distributions import compare_to_population
from reelfolio.operators.movies import movie_stats, movie_stats_decayed, rated_movies
from reelfolio.sources.scratch import materialize
from reelfolio.sources.sheets import get_export_path, sink_csv
from reelfolio.sources.store import Store


def tag_movie_weights(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    min_relevance: float = MIN_RELEVANCE,
) -> DataFrame:
    """Return relevant tag-movie pairs with movie weights and export them as `tag_movie_weights`."""
    store = Store(spark, data_dir)
    stats = movie_stats(store.movies, store.ratings)
    pairs = materialize(tags.join_tag_movies(store.genome, stats, min_relevance))
    sink_csv(
        pairs, get_export_path(spark, output_dir, "tag_movie_weights"), header=True
    )
    return pairs


def tag_leaderboard(
    spark: SparkSession,
    data_dir: str,
    *,
    min_relevance: float = MIN_RELEVANCE,
    decay: bool = False,
    current_year: int = CURRENT_YEAR,
) -> DataFrame:
    """Rank all tag names by the popularity-weighted mean rating of their movies.

    If `decay` is set, time decay is applied to the ratings first.
    """
    store = Store(spark, data_dir)
    if decay:
        stats = movie_stats_decayed(store.movies, store.ratings, current_year)
    else:
        stats = movie_stats(store.movies, store.ratings)
    return tags.tag_leaderboard(
        tags.join_tag_movies(store.genome, stats, min_relevance)
    )


def tag_decay_comparison(
    spark: SparkSession,
    data_dir: str,
    *,
    current_year: int = CURRENT_YEAR,
    min_relevance: float = MIN_RELEVANCE,
) -> DataFrame:
    """Compare the tag leaderboards with and without time decay."""
    store = Store(spark, data_dir)
    return tags.compare_decay(
        store.movies, store.ratings, store.genome, current_year, min_relevance
    )


def relevance_threshold_sweep(
    spark: SparkSession,
    data_dir: str,
    *,
    percents: Sequence[int] = (30, 40, 50, 60, 70, 80, 90),
    base_percent: int = 50,
    current_year: int = CURRENT_YEAR,
) -> DataFrame:
    """Compare tag scores at each relevance threshold with those at the baseline threshold."""
    store = Store(spark, data_dir)
    stats = movie_stats_decayed(store.movies, store.ratings, current_year)
    return tags.sweep_relevance(store.genome, stats, percents, base_percent)


def tag_vs_overall(
    spark: SparkSession, data_dir: str, *, min_relevance: float = MIN_RELEVANCE
) -> DataFrame:
    """Compare each tag's mean rating with the distribution of all movie means."""
    store = Store(spark, data_dir)
    movie_means = materialize(
        rated_movies(store.movies, store.ratings).select("movie_id", "avg_rating")
    )
    tag_movies = tags.relevant_tag_movie_pairs(store.genome, min_relevance).join(
        movie_means, "movie_id"
    )
    comparison = compare_to_population(movie_means, tag_movies, "tag_id", "avg_rating")
    return comparison.withColumnsRenamed(
        {"row_count": "movie_count", "mean": "tag_mean"}
    )


def acclaimed_tag_lift(
    spark: SparkSession,
    data_dir: str,
    *,
    established_above: int = RATING_COUNT_THRESHOLD,
    acclaimed_above: float = HIGH_RATING_THRESHOLD,
    min_relevance: float = MIN_RELEVANCE,
) -> DataFrame:
    """Compute each tag's lift for highly rated movies, among movies with enough ratings."""
    store = Store(spark, data_dir)
    stats = rated_movies(store.movies, store.ratings, established_above)
    return tags.acclaim_lift(store.genome, stats, acclaimed_above, min_relevance)


def user_tag_agreement(
    spark: SparkSession, data_dir: str, *, min_relevance: float = MIN_RELEVANCE
) -> DataFrame:
    """Measure how often genome relevance scores agree with user-assigned tags."""
    store = Store(spark, data_dir)
    return tags.user_tag_agreement(store.user_tags, store.genome, min_relevance)


def tag_overlap(
    spark: SparkSession, data_dir: str, *, min_relevance: float = MIN_RELEVANCE
) -> DataFrame:
    """Compute pairwise Jaccard similarity of the tags' movie sets to find redundant investments."""
    counts = overlap.shared_movie_counts(Store(spark, data_dir).genome, min_relevance)
    return overlap.tag_overlap(counts)


def tag_families(
    spark: SparkSession,
    data_dir: str,
    *,
    min_relevance: float = MIN_RELEVANCE,
    min_jaccard: float = overlap.FAMILY_JACCARD,
) -> DataFrame:
    """Cluster near-synonymous tags into families to avoid funding a theme more than once."""
    counts = overlap.shared_movie_counts(Store(spark, data_dir).genome, min_relevance)
    return overlap.tag_families(counts, min_jaccard)
