"""Jobs that train a model and return its estimates or predictions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from reelfolio.defaults import RATING_COUNT_THRESHOLD, GENRES, MIN_RELEVANCE
from reelfolio.models import features, regression, tastes
from reelfolio.models.debiasing import debiased_ratings
from reelfolio.models.recommending import recommend
from reelfolio.models.segments import segment_movies
from reelfolio.operators.movies import rated_movies
from reelfolio.operators.tags import filter_movies_in_genome
from reelfolio.sources.store import Store

# L2 regularisation strength, relative to the squared errors, for all ridge models.
REG_PARAM = 10.0
# Matrix factorization: latent factors per user and movie, and number of ALS iterations.
RANK = 6
NUM_ITERATIONS = 5


def _established_means(store: Store, above: int) -> DataFrame:
    return rated_movies(store.movies, store.ratings, above).select(
        "movie_id", "avg_rating"
    )


def debiased_movie_ratings(
    spark: SparkSession, data_dir: str, *, penalty: float = REG_PARAM
) -> DataFrame:
    """Estimate each movie's rating, adjusted for user bias."""
    return debiased_ratings(Store(spark, data_dir).ratings, penalty)


def tag_effects_model(
    spark: SparkSession,
    data_dir: str,
    *,
    penalty: float = REG_PARAM,
    established_above: int = RATING_COUNT_THRESHOLD,
    min_relevance: float = MIN_RELEVANCE,
) -> DataFrame:
    """Estimate each tag's effect on a movie's mean rating, controlling for all other tags."""
    store = Store(spark, data_dir)
    genome = store.genome
    mean_ratings = filter_movies_in_genome(
        _established_means(store, established_above), genome
    )
    flags = features.tag_flags(genome, min_relevance)
    train_df = features.assemble_features(mean_ratings, flags, genome.select("tag_id"))
    return regression.feature_effects(train_df, "tag_id", penalty)


def genre_effects_model(
    spark: SparkSession,
    data_dir: str,
    *,
    penalty: float = REG_PARAM,
    established_above: int = RATING_COUNT_THRESHOLD,
    genres: Sequence[str] = GENRES,
) -> DataFrame:
    """Estimate each genre's effect on a movie's mean rating, controlling for other genres."""
    store = Store(spark, data_dir)
    flags = features.genre_flags(store.movies, genres)
    mean_ratings = _established_means(store, established_above)
    train_df = features.assemble_features(mean_ratings, flags, flags.select("feature"))
    return regression.feature_effects(train_df, "genre", penalty)


def new_release_forecast(
    spark: SparkSession,
    data_dir: str,
    *,
    first_new_year: int = 2015,
    penalty: float = REG_PARAM,
    established_above: int = RATING_COUNT_THRESHOLD,
) -> DataFrame:
    """Forecast ratings of new releases from their tags and genres, training on older movies."""
    store = Store(spark, data_dir)
    mean_ratings = _established_means(store, established_above)
    return regression.forecast_new_releases(
        mean_ratings, store.movies, store.genome, first_new_year, penalty
    )


def movie_segments(
    spark: SparkSession, data_dir: str, *, k: int = 8, restarts: int = 3, seed: int = 0
) -> DataFrame:
    """Cluster movies by tag profile to identify investment themes beyond genres."""
    return segment_movies(Store(spark, data_dir).genome, k, restarts, seed)


def rating_predictions(
    spark: SparkSession,
    data_dir: str,
    *,
    rank: int = RANK,
    sweeps: int = NUM_ITERATIONS,
    seed: int = 0,
) -> DataFrame:
    """Predict each active user's latest rating, which is held out from training.

    Uses the same model as `movie_recommendations`. With rank 0 it has only the bias terms.
    """
    train_df, test_df = tastes.hold_out_latest(Store(spark, data_dir).ratings)
    predictions = tastes.fit_matrix_factorization(train_df, rank, sweeps, seed).predict(
        test_df
    )
    return predictions.withColumnRenamed("rating", "actual_rating")


def movie_recommendations(
    spark: SparkSession,
    data_dir: str,
    *,
    k: int = 10,
    rank: int = RANK,
    sweeps: int = NUM_ITERATIONS,
    seed: int = 0,
) -> DataFrame:
    """Fit matrix factorization on all ratings and recommend each user's top `k` unrated movies."""
    store = Store(spark, data_dir)
    train_df = tastes.select_trainable_ratings(store.ratings)
    model = tastes.fit_matrix_factorization(
        train_df, rank, sweeps, seed, store.ratings.count()
    )
    return recommend(model, store.movies, store.ratings, k)
