"""Tests for shuffle volume and block-size invariance in the matrix factorization recommender."""

from functools import partial

import numpy as np
import pytest

from reelfolio import schemas
from reelfolio.models import blocks, tastes
from reelfolio.models.recommending import recommend
from tests.support import assert_rows_equal, at, create_df, count_rows_shuffled

USERS, EACH = 1000, 5


@pytest.fixture(scope="module")
def ratings(spark):
    """Return skewed ratings from many users for a few movies, some of which are rarely rated."""
    rng = np.random.default_rng(0)
    weights = 1 / np.arange(1, 41) ** 2
    rows = [
        (user_id, int(movie_id), rng.integers(1, 11) / 2, at(2010 + int(movie_id) % 8))
        for user_id in range(USERS)
        for movie_id in rng.choice(40, EACH, replace=False, p=weights / weights.sum())
    ]
    return create_df(spark, rows, schemas.RATINGS)


def test_training_iterations_do_not_shuffle_ratings_or_user_factors(spark, ratings):
    def fit():
        return tastes.fit_matrix_factorization(
            tastes.select_trainable_ratings(ratings), 2, 3, 0, USERS * EACH
        ).users

    assert USERS * EACH <= count_rows_shuffled(spark, fit) < USERS * EACH + USERS


def test_factors_are_independent_of_block_size(ratings, monkeypatch):
    baseline_model = tastes.fit_matrix_factorization(ratings, rank=2, sweeps=2)
    monkeypatch.setattr(blocks, "_LARGEST_BLOCK", 2000)
    small_block_model = tastes.fit_matrix_factorization(ratings, rank=2, sweeps=2)
    assert_rows_equal(small_block_model.users, baseline_model.users)
    assert_rows_equal(small_block_model.movies, baseline_model.movies)


def test_recommendations_from_first_candidate_block_are_not_shuffled(spark, ratings):
    model = tastes.fit_matrix_factorization(ratings, rank=2, sweeps=1)
    get_recommendations = partial(recommend, model, model.movies, ratings)
    assert count_rows_shuffled(spark, get_recommendations) < USERS * EACH + 2 * USERS


def test_holdout_split_shuffles_ratings_once(spark, ratings):
    assert (
        count_rows_shuffled(spark, lambda: tastes.hold_out_latest(ratings)[0])
        < 1.1 * USERS * EACH
    )
