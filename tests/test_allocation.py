"""Tests for the scoring model, using a catalogue small enough to verify by hand."""

import pytest
from pyspark.sql import functions as F

from reelfolio.operators import allocation, genres, movies, tags
from reelfolio.plans import investment
from reelfolio.sources.store import Store
from tests.support import assert_rows_equal, at, create_df, collect_rows, write_store

RATINGS = {
    1: [(4, 2018), (5, 2017), (3, 2016)],
    2: [(3, 2018), (4, 2017)],
    3: [(5, 2015)],
    4: [(2, 2018), (2, 2017)],
    99: [(5, 2018)],
}
RELEVANCE = {
    10: {1: 0.9, 2: 0.6, 3: 0.5},
    20: {2: 0.7, 4: 0.8, 99: 0.9},
    30: {1: 0.8, 3: 0.9},
    40: {1: 0.99},
    1099: {1: 0.9, 2: 0.9},
}
GENRES = {
    1: ["Action", "Comedy"],
    2: ["Action"],
    3: ["Drama", "Wide"],
    4: ["Drama"],
    5: ["Comedy"],
}


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return write_store(
        tmp_path_factory.mktemp("by_hand"),
        movies=[
            (movie_id, f"Movie {movie_id}", 2000, labels)
            for movie_id, labels in GENRES.items()
        ],
        ratings=[
            (user_id, movie_id, float(rating), at(year))
            for movie_id, movie_ratings in RATINGS.items()
            for user_id, (rating, year) in enumerate(movie_ratings)
        ],
        genome=[
            (tag_id, movie_id, f"tag {tag_id}", relevance)
            for tag_id, relevance_by_movie in RELEVANCE.items()
            for movie_id, relevance in relevance_by_movie.items()
        ],
    )


@pytest.fixture
def store(spark, folder):
    return Store(spark, folder)


def test_undecayed_movie_stats(store):
    means = [
        (1, "Movie 1", 4.0),
        (2, "Movie 2", 3.5),
        (3, "Movie 3", 5.0),
        (4, "Movie 4", 2.0),
    ]
    assert_rows_equal(movies.movie_avg_rating(store.movies, store.ratings), means)
    counts_df = movies.movie_rating_count(store.movies, store.ratings).drop("title")
    assert_rows_equal(counts_df, [(1, 3), (2, 2), (3, 1), (4, 2)])


def test_decayed_movie_stats(store):
    stats_df = movies.with_weight(movies.movie_dispersion(store.movies, store.ratings))
    expected = [
        (1, 2.5, 3, 1.224745, 0.489898, 2.746531),
        (2, 2.5, 2, 0.5, 0.2, 1.732868),
        (3, 1.25, 1, 0.0, 0.0, 0.0),
        (4, 1.5, 2, 0.5, 0.333333, 1.039721),
    ]
    assert_rows_equal(stats_df.drop("title"), expected, 1e-5)


def test_tag_allocations_are_sorted_descending(spark, folder):
    allocations = collect_rows(investment.tag_allocation(spark, folder).drop("score"))
    expected = [
        (10, "tag 10", 4.419023, 76.760903, 56.127812),
        (20, "tag 20", 4.0, 60.0, 43.872188),
    ]
    assert [row[0] for row in allocations] == [10, 20]
    assert_rows_equal(allocations, expected, 1e-6)


@pytest.mark.parametrize(
    ("parameters", "funded"),
    [
        ({"exclude_tags": ()}, [10, 1099, 20]),
        ({"exclude_tags": (10, 1099)}, [20]),
        ({"threshold": 0.9}, [10, 20, 30]),
        ({"threshold": 5}, []),
        ({"min_relevance": 0.65}, [20]),
        ({"current_year": 2030}, [20, 10]),
    ],
)
def test_parameters_control_which_tags_are_funded(spark, folder, parameters, funded):
    allocations = investment.tag_allocation(spark, folder, **parameters).collect()
    assert [row.tag_id for row in allocations] == funded
    assert sum(row.allocation for row in allocations) == pytest.approx(
        100 if funded else 0
    )


def test_genre_allocations(spark, folder):
    allocations_df = investment.genre_allocation(spark, folder).drop("avg_rating")
    expected = [
        ("Action", 13.888889, 39.215686),
        ("Comedy", 13.888889, 39.215686),
        ("Drama", 7.638889, 21.568627),
    ]
    assert_rows_equal(allocations_df, expected, 1e-6)


@pytest.mark.parametrize(
    ("scores", "shares"),
    [([2.5, 3.0, 4.0], [0.0, 25.0, 75.0]), ([2.5, 2.5], [None, None])],
)
def test_tag_at_threshold_is_retained_with_no_allocation(spark, scores, shares):
    scores_df = create_df(
        spark, list(enumerate(scores)), "tag_id long, standardised double"
    )
    result_df = allocation.allocate_to_reliable(scores_df).select(
        "tag_id", "allocation"
    )
    assert_rows_equal(result_df, list(enumerate(shares)))


def test_tag_allocations_match_reference_values(spark):
    # Two reference scores, plus a third chosen so the decision scores sum to the reference total.
    scores = [5.319425002823082, 3.438570352512136]
    scores.append(957.1510397829 * 2.5 / 100 + 3 * 2.5 - sum(scores))
    scores_df = create_df(
        spark, list(enumerate(scores)), "tag_id long, standardised double"
    )
    result_df = (
        allocation.allocate_to_reliable(scores_df)
        .filter("tag_id < 2")
        .select("allocation")
    )
    assert_rows_equal(result_df, [(11.782570924073088,), (3.922350030461318,)])


def test_genre_allocations_match_reference_values(spark):
    means = [("Animation", 1.6132988326262307), ("Musical", 0.8017342259033022)]
    result_df = genres.genre_allocation(
        create_df(spark, means, "genre string, avg_rating double")
    )
    assert_rows_equal(
        result_df.select("allocation"), [(8.962771292367949,), (4.454079032796124,)]
    )


def test_threshold_must_be_positive(spark, folder):
    with pytest.raises(ValueError, match="positive"):
        investment.tag_allocation(spark, folder, threshold=0)


def test_weights_differing_only_by_summation_order_are_treated_as_equal(spark):
    weights = [(1, "a", 0.1 + 0.2 + 0.3), (1, "b", 0.3 + 0.2 + 0.1)]
    weights_df = create_df(
        spark, weights, "tag_id long, tag_name string, weighted_avg double"
    )
    assert_rows_equal(allocation.tag_allocation(weights_df), [])


def test_attach_tag_names_does_not_duplicate_rows(spark, awkward_store):
    tags_df = create_df(
        spark, [(10, 1.0), (20, 2.0), (77, 3.0)], "tag_id long, allocation double"
    )
    result_df = tags.attach_tag_names(tags_df, Store(spark, awkward_store).genome)
    expected = [
        (10, "A name on a movie without weight", 1.0),
        (20, "heist", 2.0),
        (77, None, 3.0),
    ]
    assert_rows_equal(result_df, expected)


def test_genre_table_equals_union_of_per_genre_tables(store):
    stats_df = movies.movie_stats(store.movies, store.ratings)
    all_genres_df = genres.genre_movies(stats_df, store.movies)
    genre_dfs = [
        genres.semi_join_genre(stats_df, store.movies, g)
        for g in ("Action", "Comedy", "Drama")
    ]
    assert_rows_equal(genres.union_genres(genre_dfs), all_genres_df)
    assert_rows_equal(genres.genre_slice(all_genres_df, "Drama"), genre_dfs[2])
    assert (
        genres.union_genres([all_genres_df, all_genres_df]).count()
        == 2 * all_genres_df.count()
    )


def test_genre_index_sorts_millions_of_movie_ids(spark):
    movies_df = spark.range(4_000_001, 0, -1).select(
        F.col("id").alias("movie_id"), F.lit(["Drama"]).alias("genres")
    )
    index_df = genres.genre_movie_index(movies_df)
    is_sorted = F.col("movie_ids") == F.sequence(
        F.lit(1).cast("long"), F.size("movie_ids")
    )
    actual = collect_rows(index_df.select("genre", F.size("movie_ids"), is_sorted))
    assert len(actual) == 18
    assert [row for row in actual if row[1]] == [("Drama", 4_000_001, True)]


def test_genre_movies_are_paginated(store):
    pages_df = genres.genre_movie_pages(store.movies, page_size=1).filter(
        F.col("genre") != "Drama"
    )
    expected = [
        ("Action", 1, [1]),
        ("Action", 2, [2]),
        ("Comedy", 1, [1]),
        ("Comedy", 2, [5]),
    ]
    assert_rows_equal(pages_df, expected)
