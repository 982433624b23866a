"""Matrix factorization model that predicts movie ratings from biases and latent factors.

The model is `mean + user bias + movie bias + dot(user factors, movie factors)`, fitted by
alternating least squares (ALS) over `RatingBlocks`. Users are solved locally within each block, so
only movie parameters and normal equations are shuffled. The equations are additive, which avoids
collecting all ratings of a popular movie in one task. 64-bit ids are supported without reindexing.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelfolio.defaults import MAX_RATING, MIN_RATING
from reelfolio.functions.draws import uniform
from reelfolio.functions.scoring import clip_to_scale
from reelfolio.models.blocks import (
    Batches,
    RatingChunk,
    RatingBlocks,
    partition_by_user,
)
from reelfolio.operators.joins import lookup_join, partitions_for
from reelfolio.operators.merging import RATING_KEY, get_latest_ratings
from reelfolio.operators.movies import dated_ratings
from reelfolio.parallel import register_pickle_by_value
from reelfolio.sources.scratch import materialize, materialize_and_release

register_pickle_by_value(__name__)

# L2 regularization for biases and factors. The factor penalty grows with the rating count.
_BIAS_REG_PARAM = 3.0
_FACTOR_REG_PARAM = 2.0
_FACTOR_REG_PARAM_PER_RATING = 0.1

_BATCH_ROWS = 50_000


@dataclass(frozen=True)
class MatrixFactorizationModel:
    """Materialized user and movie tables, each with a bias (`offset`) and the `factors` columns."""

    mean: float
    users: DataFrame
    movies: DataFrame
    factors: tuple[str, ...]

    def predict(self, pairs: DataFrame) -> DataFrame:
        """Add `predicted_rating` to user-movie pairs. Unseen ids get zero bias and factors."""
        terms = ["offset", *self.factors]
        users = self.users.withColumnsRenamed({name: f"user_{name}" for name in terms})
        joined = lookup_join(pairs, self.movies, "movie_id", "left").join(
            users, "user_id", "left"
        )
        interactions = [F.col(name) * F.col(f"user_{name}") for name in self.factors]
        addends = map(
            F.zeroifnull, [F.col("offset"), F.col("user_offset"), *interactions]
        )
        predicted = clip_to_scale(sum(addends, F.lit(self.mean)))
        return joined.select(*pairs.columns, predicted.alias("predicted_rating"))


def select_trainable_ratings(ratings: DataFrame) -> DataFrame:
    """Return the latest timestamped, in-range rating for each user and movie."""
    valid_ratings = dated_ratings(ratings).filter(
        F.col("rating").between(MIN_RATING, MAX_RATING)
    )
    return get_latest_ratings(partition_by_user(valid_ratings, ratings.count()))


def hold_out_latest(
    ratings: DataFrame, min_ratings: int = 5
) -> tuple[DataFrame, DataFrame]:
    """Split trainable ratings into train and test sets, holding out each active user's latest.

    Both have `user_id`, `movie_id` and `rating`. The split reuses the deduplication shuffle.
    """
    user_window = Window.partitionBy("user_id")
    sort_key = F.struct("rated_at", "movie_id")
    is_latest = (F.count("*").over(user_window) >= min_ratings) & (
        sort_key == F.max(sort_key).over(user_window)
    )
    flagged = select_trainable_ratings(ratings).select(
        *RATING_KEY, "rating", is_latest.alias("held_out")
    )
    flagged = materialize(flagged)
    held_out = F.col("held_out")
    return flagged.filter(~held_out).drop("held_out"), flagged.filter(held_out).drop(
        "held_out"
    )


def _normal_equation_terms(values: Sequence) -> Iterator:
    """Yield per-rating terms of the upper triangle of X^T X and of X^T y, as arrays or columns.

    `values` holds the fixed side's factors, then the target. X starts with a 1 for the bias.
    """
    *factors, target = values
    yield target * 0.0 + 1.0
    yield from factors
    yield from (a * b for a, b in combinations_with_replacement(factors, 2))
    yield target
    yield from (factor * target for factor in factors)


def _count_normal_equation_terms(num_params: int) -> int:
    return num_params * (num_params + 3) // 2


def _solve_normal_equations(sums: np.ndarray, num_params: int) -> np.ndarray:
    """Solve for the parameters from summed `_normal_equation_terms`, one column per user or movie."""
    (i, j), factor_idx = np.triu_indices(num_params), np.arange(1, num_params)
    upper_triangle = sums[:-num_params].T
    rhs = sums[-num_params:].T
    rating_counts = sums[:1].T
    gram = np.empty((len(upper_triangle), num_params, num_params))
    gram[:, i, j] = gram[:, j, i] = upper_triangle
    gram[:, 0, 0] += _BIAS_REG_PARAM
    gram[:, factor_idx, factor_idx] += (
        _FACTOR_REG_PARAM + _FACTOR_REG_PARAM_PER_RATING * rating_counts
    )
    return np.linalg.solve(gram, rhs[..., None])[..., 0].T.copy()


def _gather_factors_and_residuals(
    terms: Sequence[np.ndarray], indices: np.ndarray, centred: np.ndarray
) -> list:
    """Return the fixed side's factors at `indices`, then the centred ratings minus its biases."""
    biases, *factors = terms
    return [*(factor[indices] for factor in factors), centred - biases[indices]]


def _fit_users(
    movies: pa.Table, piece: RatingChunk, mean: float, terms: list[str]
) -> np.ndarray:
    movie_params = [movies[name].to_numpy() for name in terms]
    values = _gather_factors_and_residuals(
        movie_params, piece.movie, piece.rows["rating"].to_numpy() - mean
    )
    sums = [
        np.bincount(piece.user, product) for product in _normal_equation_terms(values)
    ]
    return _solve_normal_equations(np.array(sums), len(terms))


def _generate_user_factor_batches(
    mean: float, terms: list[str], movies: pa.Table, pieces: Iterator[RatingChunk]
) -> Batches:
    for piece in pieces:
        user_params = _fit_users(movies, piece, mean, terms)
        yield pa.record_batch([piece.user_ids, *user_params], ["user_id", *terms])


def _to_list_batches(movie_ids: np.ndarray, values: np.ndarray) -> Batches:
    for start in range(0, len(movie_ids), _BATCH_ROWS):
        chunk = values[:, start : start + _BATCH_ROWS]
        lists = pa.ListArray.from_arrays(
            np.arange(0, chunk.size + 1, len(chunk)), chunk.T.ravel()
        )
        yield pa.record_batch(
            {"movie_id": movie_ids[start : start + _BATCH_ROWS], "values": lists}
        )


def _compute_movie_contributions(
    mean: float, terms: list[str], movies: pa.Table, pieces: Iterator[RatingChunk]
) -> Batches:
    """Fit a block's users and yield their contributions to each movie's normal equations.

    Each movie gets pre-aggregated `_normal_equation_terms`, or per-rating values if that is smaller.
    """
    movie_ids = movies["movie_id"].to_numpy()
    num_sums = _count_normal_equation_terms(len(terms))
    preaggregate = movies["rows"].to_numpy() * len(terms) >= num_sums
    slots = preaggregate.cumsum() - 1
    sums = np.zeros((num_sums, preaggregate.sum()))
    for piece in pieces:
        user_params = _fit_users(movies, piece, mean, terms)
        centred = piece.rows["rating"].to_numpy() - mean
        agg_mask = preaggregate[piece.movie]
        unique_slots, inverse = np.unique(
            slots[piece.movie[agg_mask]], return_inverse=True
        )
        products = _normal_equation_terms(
            _gather_factors_and_residuals(
                user_params, piece.user[agg_mask], centred[agg_mask]
            )
        )
        for total, product in zip(sums, products):
            total[unique_slots] += np.bincount(inverse, product)
        per_rating = _gather_factors_and_residuals(
            user_params, piece.user[~agg_mask], centred[~agg_mask]
        )
        yield from _to_list_batches(
            movie_ids[piece.movie[~agg_mask]], np.array(per_rating)
        )
    yield from _to_list_batches(movie_ids[preaggregate], sums)


def _solve_movies(terms: list[str], batches: Batches) -> Batches:
    for batch in batches:
        solution = _solve_normal_equations(np.vstack(batch.columns[1:]), len(terms))
        yield pa.record_batch([batch.column(0), *solution], ["movie_id", *terms])


def _schema(key: str, terms: list[str]) -> str:
    return ", ".join([f"{key} long", *(f"{name} double" for name in terms)])


def _fit_movies(
    contributions: DataFrame, terms: list[str], num_partitions: int
) -> DataFrame:
    """Fit each movie's bias and factors. Per-rating values are expanded only after the shuffle."""
    values = F.col("values")
    is_aggregated = F.size(values) > len(terms)
    products: Iterator[Column] = _normal_equation_terms(
        [F.get(values, i) for i in range(len(terms))]
    )
    addends = [
        F.when(is_aggregated, F.get(values, i)).otherwise(product)
        for i, product in enumerate(products)
    ]
    sums = [F.sum(value).alias(f"sum_{i}") for i, value in enumerate(addends)]
    equations = (
        contributions.repartition(num_partitions, "movie_id")
        .groupBy("movie_id")
        .agg(*sums)
    )
    return equations.mapInArrow(
        partial(_solve_movies, terms), _schema("movie_id", terms)
    )


def _get_count_and_rating_arrays(
    movies: pa.Table, piece: RatingChunk
) -> list[np.ndarray]:
    return [np.ones(len(piece.rows)), piece.rows["rating"].to_numpy()]


def _initialize_movie_factors(
    blocks: RatingBlocks, factors: Sequence[str], seed: int
) -> tuple[float, DataFrame]:
    """Return the global mean and materialized movies with regularized biases and random factors."""
    movies = blocks.movies()
    n = F.col("n")
    total = F.col("total")
    sums = blocks.sum_per_movie(movies, _get_count_and_rating_arrays, ["n", "total"])
    sums = materialize(sums.join(movies, "movie_id"))
    midpoint = F.lit((MIN_RATING + MAX_RATING) / 2)
    mean = sums.agg(F.coalesce(F.sum(total) / F.sum(n), midpoint)).first()[0]
    bias = ((total - n * mean) / (n + _BIAS_REG_PARAM)).alias("offset")
    initial_factors = [
        (uniform(seed, "movie_id", F.lit(name)) - 0.5).alias(name) for name in factors
    ]
    return mean, materialize_and_release(
        sums, sums.select("movie_id", bias, *initial_factors, "blocks")
    )


def fit_matrix_factorization(
    training: DataFrame,
    rank: int,
    sweeps: int,
    seed: int = 0,
    row_count: int | None = None,
) -> MatrixFactorizationModel:
    """Fit `rank` factors per user and movie in `sweeps` ALS iterations; rank 0 fits only biases.

    Pass an approximate `row_count` to skip counting the rows. For the output of
    `select_trainable_ratings`, pass the row count of the unfiltered ratings.
    """
    if rank < 0 or sweeps < 1:
        raise ValueError(
            "the rank must not be negative, and there must be at least one sweep"
        )
    ratings = training.select("user_id", "movie_id", "rating")
    row_count = ratings.count() if row_count is None else row_count
    factors = tuple(f"factor_{i}" for i in range(rank))
    terms = ["offset", *factors]
    num_partitions = partitions_for(ratings.sparkSession, row_count // len(terms))
    with RatingBlocks(ratings, row_count) as blocks:
        mean, movies = _initialize_movie_factors(blocks, factors, seed)
        for _ in range(sweeps - 1):
            compute_contributions = partial(_compute_movie_contributions, mean, terms)
            contributions = blocks.apply(
                movies, compute_contributions, "movie_id long, values array<double>"
            )
            fitted = _fit_movies(contributions, terms, num_partitions)
            movies = materialize_and_release(
                movies, fitted.join(movies.drop(*terms), "movie_id")
            )
        users = blocks.apply(
            movies,
            partial(_generate_user_factor_batches, mean, terms),
            _schema("user_id", terms),
        )
        users = materialize(users)
    return MatrixFactorizationModel(mean, users, movies.drop("blocks"), factors)
