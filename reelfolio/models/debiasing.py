"""Adjust movie ratings for user bias.

The model is `rating = mean + user offset + movie offset`, with a ridge penalty on every offset.
Given the movie offsets, each user's optimal offset is a regularised mean. Substituting it leaves
one linear equation per movie, solved by preconditioned conjugate gradients. All vectors are
DataFrames, and each iteration is one pass over `RatingBlocks`, shuffling only per-movie values.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelfolio.models.blocks import RatingChunk, RatingBlocks
from reelfolio.parallel import register_pickle_by_value
from reelfolio.sources.scratch import materialize, release

register_pickle_by_value(__name__)

# Absolute tolerance, used when an adjusted rating is close to zero.
_MIN_TOLERANCE = 1e-10


def _coefficients(
    mean: float, penalty: float, movies: pa.Table, piece: RatingChunk
) -> list[np.ndarray]:
    """Return each row's contribution to its movie's count, total, residual, diagonal and row sum."""
    n = piece.rows["n"].to_numpy()
    total = piece.rows["total"].to_numpy()
    smoothed_n = np.bincount(piece.user, n)[piece.user] + penalty
    user_offset = np.bincount(piece.user, total - n * mean)[piece.user] / smoothed_n
    residual = total - n * (mean + user_offset)
    return [
        n,
        total,
        residual,
        n * (smoothed_n - n) / smoothed_n,
        n * penalty / smoothed_n,
    ]


def _build_equations(blocks: RatingBlocks, mean: float, penalty: float) -> DataFrame:
    """Compute each movie's `residual` at offset 0 and its coefficient `diagonal` and `row_sum`."""
    movies = blocks.movies()
    names = ["n", "total", "residual", "diagonal", "row_sum"]
    sums = blocks.sum_per_movie(movies, partial(_coefficients, mean, penalty), names)
    return sums.join(movies, "movie_id").select(
        "movie_id",
        "blocks",
        F.col("n").cast("long").alias("rating_count"),
        (F.col("total") / F.col("n")).alias("avg_rating"),
        "residual",
        (F.col("diagonal") + penalty).alias("diagonal"),
        (F.col("row_sum") + penalty).alias("row_sum"),
    )


def _user_shift_terms(
    penalty: float, movies: pa.Table, piece: RatingChunk
) -> list[np.ndarray]:
    """Return, per user-movie pair, how much of a step along `direction` the user offset absorbs."""
    n = piece.rows["n"].to_numpy()
    direction = movies["direction"].to_numpy()[piece.movie]
    shift = np.bincount(piece.user, n * direction) / (
        np.bincount(piece.user, n) + penalty
    )
    return [n * shift[piece.user]]


def _with_effect(blocks: RatingBlocks, penalty: float, state: DataFrame) -> DataFrame:
    """Add `effect`, the product of the system matrix and `direction`, and materialize the state."""
    directions = state.select("movie_id", "blocks", "direction")
    absorbed = blocks.sum_per_movie(
        directions, partial(_user_shift_terms, penalty), ["absorbed"]
    )
    effect = (F.col("rating_count") + penalty) * F.col("direction") - F.col("absorbed")
    updated = (
        state.join(absorbed, "movie_id").withColumn("effect", effect).drop("absorbed")
    )
    return materialize(updated)


def _solve(
    state: DataFrame,
    with_effect: Callable[[DataFrame], DataFrame],
    mean: float,
    tolerance: float,
    max_steps: int,
) -> DataFrame:
    """Solve the linear system and add the solution as `offset`.

    User offsets almost cancel a uniform shift of all movie offsets, so that component would
    converge slowly. It is solved for up front and deflated from every search direction.
    """
    offset = F.col("offset")
    residual = F.col("residual")
    direction = F.col("direction")
    row_sum = F.col("row_sum")
    effect = F.col("effect")
    preconditioned = residual / F.col("diagonal")
    baseline = state.agg(F.sum(residual) / F.sum(row_sum)).first()[0] or 0.0
    state = state.withColumns(
        {
            "offset": F.lit(baseline),
            "residual": residual - baseline * row_sum,
            "direction": F.lit(0.0),
        }
    )
    metrics = [
        F.sum(residual * preconditioned),
        F.sum(row_sum * preconditioned) / F.sum(row_sum),
        F.max(F.abs(residual) / row_sum),
        F.min(F.abs(offset + mean)),
    ]
    prev_rho, materialized = float("inf"), state
    for _ in range(max_steps + 1):
        rho, uniform_shift, error_bound, min_abs_rating = state.agg(*metrics).first()
        if not rho or error_bound <= max(tolerance * min_abs_rating, _MIN_TOLERANCE):
            return state
        next_direction = preconditioned - uniform_shift + rho / prev_rho * direction
        state = with_effect(state.withColumn("direction", next_direction))
        release(materialized)
        alpha = rho / state.agg(F.sum(direction * effect)).first()[0]
        updates = {
            "offset": offset + alpha * direction,
            "residual": residual - alpha * effect,
        }
        state, prev_rho, materialized = state.withColumns(updates), rho, state
    raise RuntimeError(f"the offsets did not converge in {max_steps} steps")


def debiased_ratings(
    ratings: DataFrame,
    penalty: float = 10.0,
    tolerance: float = 5e-4,
    max_steps: int = 200,
) -> DataFrame:
    """Return each movie's rating count, raw mean and `adjusted_rating` (global mean plus offset).

    Every adjusted rating is within the relative `tolerance` of the exact solution. The system is
    diagonally dominant with non-positive off-diagonal terms, so the largest ratio of a residual to
    its row sum bounds the error of every offset. The solver uses that bound to test convergence.
    """
    if penalty <= 0:
        raise ValueError(f"the penalty must be positive, not {penalty}")
    valid_ratings = ratings.filter(F.col("rating").isNotNull())
    count, mean = valid_ratings.agg(F.count("*"), F.zeroifnull(F.avg("rating"))).first()
    by_pair = valid_ratings.groupBy("user_id", "movie_id")
    pair_totals = by_pair.agg(F.count("*").alias("n"), F.sum("rating").alias("total"))
    with RatingBlocks(pair_totals, count) as blocks:
        state = materialize(_build_equations(blocks, mean, float(penalty)))
        state = _solve(
            state, partial(_with_effect, blocks, penalty), mean, tolerance, max_steps
        )
    adjusted = (F.col("offset") + mean).alias("adjusted_rating")
    return state.select("movie_id", "rating_count", "avg_rating", adjusted)
