"""Check that movie similarity is exact on every code path and does not shuffle movie pairs."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelfolio.operators import fans
from reelfolio.operators.joins import BROADCAST_SETTING
from reelfolio.plans import movies, movies_sql
from reelfolio.sources.store import Store
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    at,
    count_bytes_shuffled,
    count_rows_shuffled,
    settings,
    write_store,
)


def write_store_from_likes(store_dir, like_matrix):
    return write_store(
        store_dir,
        movies=[(movie, "A", 2000, []) for movie in range(like_matrix.shape[1])],
        ratings=[
            (user, movie, 5.0, at(2018))
            for user, movie in np.argwhere(like_matrix).tolist()
        ],
    )


def test_movie_pairs_are_not_shuffled(spark, tmp_path):
    store = write_store_from_likes(
        tmp_path, np.random.default_rng(0).random((60, 400)) < 0.3
    )
    assert (
        count_rows_shuffled(spark, lambda: movies.similar_movies(spark, store))
        < 400 * 400 / 3
    )


@pytest.mark.parametrize("options", [{}, {BROADCAST_SETTING: "0"}])
def test_counts_are_exact_when_skewed_users_and_movies_are_split(
    spark, tmp_path, monkeypatch, options
):
    like_matrix = np.random.default_rng(1).random((700, 150)) < 0.025
    like_matrix[0], like_matrix[:, 0], like_matrix[::5, 1] = True, True, True
    monkeypatch.setattr(fans, "_LIST_LENGTH", 20)
    monkeypatch.setattr(fans, "_PAIRS_PER_PART", 110)
    store = write_store_from_likes(tmp_path, like_matrix)
    with settings(spark, options):
        assert_matches_sql(
            movies.similar_movies(spark, store), movies_sql.SIMILAR_MOVIES, store
        )


def test_job_shuffles_fewer_bytes_than_replicating_list_per_like(spark, tmp_path):
    store = write_store_from_likes(
        tmp_path, np.random.default_rng(2).random((40, 900)) < 0.8
    )
    likes_df = (
        Store(spark, store).ratings.groupBy("user_id").agg(F.collect_list("movie_id"))
    )
    exploded_df = likes_df.toDF("user_id", "liked").select(
        F.explode("liked").alias("movie_id"), "liked"
    )
    baseline_bytes = count_bytes_shuffled(
        spark, lambda: exploded_df.repartition(20, "movie_id")
    )
    assert (
        count_bytes_shuffled(spark, lambda: movies.similar_movies(spark, store))
        < baseline_bytes
    )


@pytest.mark.parametrize("list_length", [1, 4, 1000])
def test_ties_and_list_boundaries_do_not_drop_pairs(
    spark, tmp_path, monkeypatch, list_length
):
    like_matrix = np.random.default_rng(3).random((40, 40)) < 0.4
    like_matrix[:, 20:34] = like_matrix[:, [20]]
    monkeypatch.setattr(fans, "_LIST_LENGTH", list_length)
    store = write_store_from_likes(tmp_path, like_matrix)
    assert_matches_sql(
        movies.similar_movies(spark, store), movies_sql.SIMILAR_MOVIES, store
    )


def test_null_user_id_counts_in_fan_totals_but_not_cooccurrences(spark, tmp_path):
    users = (1, 1, 2, None, None)
    likes = [(user, movie, 4.0, None) for user in users for movie in (1, 2, 9, None)]
    store = write_store(
        tmp_path,
        movies=[(movie, "A", 2000, []) for movie in (1, 2, 2, None)],
        ratings=[*likes, (3, 1, None, None), (3, 2, 5.0, None)],
    )
    original_conf = dict(spark.conf.getAll)
    cosine = 2 / (3 * 4) ** 0.5
    similar_df = movies.similar_movies(spark, store, fans_above=0)
    assert_rows_equal(similar_df, [(1, 1, 2, 2, cosine), (2, 1, 1, 2, cosine)])
    assert dict(spark.conf.getAll) == original_conf
