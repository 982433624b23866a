"""Test jobs against hand-computed results on small inputs with nulls, duplicates and boundary values."""

import math

from reelfolio.defaults import AS_OF
from reelfolio.plans import genres, investment, maintenance, movies, tags
from tests.support import assert_rows_equal, at, number_lines, write_store


def make_movie_rows(*movie_ids):
    return [(movie_id, "Title", 2000, []) for movie_id in movie_ids]


def make_rating_rows(movie_id, *ratings, year=2018):
    return [
        (user_id, movie_id, rating, at(year)) for user_id, rating in enumerate(ratings)
    ]


def test_upsert_movies_replaces_entire_matching_rows(spark, tmp_path):
    store = write_store(
        tmp_path,
        movies=[
            (1, None, 9999, None),
            (2, "Old", 1990, ["War"]),
            (3, "Same", 2001, ["War"]),
        ],
        movie_lines=number_lines(
            "head",
            "1,(1999),War",
            "2,A (1991),War",
            "2,B,Drama",
            "3,Same (2001),War",
            "4,N,A|B",
        ),
    )
    expected = [
        (1, None, 9999, None, "kept"),
        (2, "B", 9999, ["Drama"], "replaced"),
        (3, "Same", 2001, ["War"], "replaced"),
        (4, "N", 9999, ["A", "B"], "inserted"),
    ]
    assert_rows_equal(maintenance.upsert_movies(spark, store), expected)


def test_tag_mean_is_compared_with_distribution_of_movie_means(spark, tmp_path):
    store = write_store(
        tmp_path,
        movies=make_movie_rows(1, 2, 3, 4),
        ratings=make_rating_rows(1, 1.0, None)
        + make_rating_rows(2, 3.0) * 2
        + make_rating_rows(3, 5.0)
        + make_rating_rows(4, None),
        genome=[(7, 2, "a", 0.9), (7, 3, "a", 0.9), (7, 3, "a", 0.8), (7, 1, "a", 0.5)]
        + [(8, 2, "b", 0.6), (8, 4, "b", 0.9), (9, 1, "c", None)],
    )
    expected = [(7, 2, 4.0, 1 / math.sqrt(8 / 3), 2 / 3), (8, 1, 3.0, 0.0, 1 / 3)]
    assert_rows_equal(tags.tag_vs_overall(spark, store), expected)


def test_lift_counts_movies_with_enough_ratings_and_mean_above_four(spark, tmp_path):
    five_star_ratings = [5.0] * 11
    store = write_store(
        tmp_path,
        movies=make_movie_rows(1, 2, 3, 4, 5),
        ratings=make_rating_rows(1, *five_star_ratings)
        + make_rating_rows(2, 4.0) * 11
        + make_rating_rows(3, *five_star_ratings[1:], None)
        + make_rating_rows(4, 1.0) * 11
        + make_rating_rows(5, *five_star_ratings),
        genome=[(7, 1, "a", 0.9), (7, 1, "a", 0.9), (7, 2, "a", 0.6), (7, 3, "a", 0.9)]
        + [(8, 2, "b", 0.9), (8, 1, "b", 0.5), (8, 4, "b", None)],
    )
    assert_rows_equal(
        tags.acclaimed_tag_lift(spark, store), [(7, 2, 1, 1.5), (8, 1, 0, 0.0)]
    )


def test_user_tag_agreement_uses_max_relevance(spark, tmp_path):
    tag_movie_pairs = [
        ("Dark", 1),
        ("Dark", 1),
        ("dark", 2),
        ("dark", 3),
        (None, 1),
        ("dark ", 1),
    ]
    store = write_store(
        tmp_path,
        user_tags=[
            (tag_name, 1, movie_id, None) for tag_name, movie_id in tag_movie_pairs
        ],
        genome=[(7, 1, "DARK", 0.8), (8, 1, "dark", 0.2)]
        + [(7, 2, "dark", 0.5), (7, 3, "dark", None)],
    )
    assert_rows_equal(tags.user_tag_agreement(spark, store), [("dark", 3, 2, 2, 0.7)])


def test_genre_trend_compares_with_previous_calendar_year(spark, tmp_path):
    store = write_store(
        tmp_path,
        movies=[(1, "A", 2000, ["War", "War", None]), (2, "B", 2000, None)],
        ratings=[(1, 1, 2.0, at(2014, 12, 31, 23, 59, 59)), (1, 1, 4.0, at(2015, 1, 1))]
        * 2
        + make_rating_rows(1, 5.0, None, year=2017)
        + make_rating_rows(2, 1.0, year=2015)
        + make_rating_rows(3, 1.0, year=2015)
        + [(1, 1, 3.0, None)],
    )
    expected = [
        ("War", 2014, 2, 2.0, 1.0, None),
        ("War", 2015, 2, 4.0, 2 / 3, 2.0),
        ("War", 2017, 1, 5.0, 1.0, None),
    ]
    assert_rows_equal(genres.genre_year_trend(spark, store), expected)


def test_audit_counts_failures_per_data_quality_check(spark, tmp_path):
    store = write_store(
        tmp_path,
        movies=[(1, "A", 9999, []), (2, "B", 2000, [])],
        ratings=[(1, 1, 0.5, AS_OF)] * 2
        + [
            (1, 1, 3.25, at(2018, 9, 26, 7, 59, 10)),
            (2, 9, None, None),
            (3, 1, 5.0, None),
        ],
        genome=[
            (7, 1, "a", 0.0),
            (7, 1, "a", 1.0),
            (7, 9, "a", 1.1),
            (8, 9, "b", None),
        ],
        user_tags=[
            (None, 1, 1, at(2018)),
            ("a", 1, 9, at(2018)),
            ("a", 1, 9, at(2018)),
        ],
    )
    expected_failures = {
        ("ratings", 5): dict(
            missing_value=2, off_scale=1, future=1, repeated=2, orphan=1
        ),
        ("genome", 4): dict(missing_value=1, off_scale=1, repeated=1, orphan=2),
        ("user_tags", 3): dict(missing_value=1, orphan=2),
        ("movies", 2): dict(no_year=1, unrated=1),
    }
    expected = [
        (table, check, failure_count, row_count)
        for (table, row_count), checks in expected_failures.items()
        for check, failure_count in checks.items()
    ]
    assert_rows_equal(maintenance.audit_stored_tables(spark, store), expected)


def test_family_allocation_groups_synonymous_tags(spark, tmp_path):
    tag_movie_pairs = [(7, 1), (7, 2), (7, 2), (8, 1), (8, 2), (9, 3), (9, 4)]
    store = write_store(
        tmp_path,
        movies=make_movie_rows(1, 2, 3, 4),
        ratings=(
            make_rating_rows(1, 4.0, None)
            + make_rating_rows(2, 5.0)
            + make_rating_rows(3, 2.0)
            + make_rating_rows(4, 3.0)
        )
        * 2,
        genome=[(tag_id, movie_id, "a", 0.9) for tag_id, movie_id in tag_movie_pairs]
        + [(9, 1, "a", 0.5)],
    )
    expected = [
        (7, 2, 2, 4.5 * math.log(2), 9.0, 100 * 6.5 / 9),
        (9, 1, 2, 2.5 * math.log(2), 5.0, 100 * 2.5 / 9),
    ]
    assert_rows_equal(investment.family_allocation(spark, store), expected)


def test_genre_divisor_is_independent_of_requested_genres(spark, tmp_path):
    store = write_store(
        tmp_path, movies=[(1, "A", 2000, ["War"])], ratings=make_rating_rows(1, 4.5)
    )
    allocation_df = investment.genre_allocation(spark, store, genres=["War", "Drama"])
    assert_rows_equal(allocation_df, [("War", 4.5, 25.0, 100.0)])
    plan_df = investment.investment_plan(spark, store, genres=["War"], divisor=9)
    assert_rows_equal(plan_df, [("genre", "War", 4.5, 50.0)])


def test_allocation_outcomes_include_only_previously_rated_movies(spark, tmp_path):
    tag_movie_pairs = [(7, 1), (7, 1), (7, 2), (7, 3), (8, 1), (1099, 1)]
    store = write_store(
        tmp_path,
        movies=make_movie_rows(1, 2, 3),
        ratings=(
            make_rating_rows(1, 4.0, year=2017) + make_rating_rows(2, 5.0, year=2017)
        )
        * 2
        + make_rating_rows(3, None, year=2017)
        + make_rating_rows(1, 1.0, 3.0, None)
        + make_rating_rows(2, 4.0)
        + make_rating_rows(3, 5.0),
        genome=[(tag_id, movie_id, "a", 0.9) for tag_id, movie_id in tag_movie_pairs]
        + [(8, 2, "a", 0.5)],
    )
    expected = [
        (2017, True, 1, 3.0, math.log(2), 3.0),
        (2017, False, 1, 2.0, math.log(4), None),
    ]
    assert_rows_equal(investment.allocation_outcomes(spark, store), expected)


def test_similar_movies_require_likes_from_at_least_two_common_users(spark, tmp_path):
    users_by_movie = {
        1: range(11),
        2: range(9, 25),
        3: [0, *range(30, 40)],
        4: range(10),
        5: range(11),
    }
    likes = [
        (user_id, movie_id, 4.0, None)
        for movie_id, user_ids in users_by_movie.items()
        for user_id in user_ids
    ]
    ignored_ratings = [(9, 1, 5.0, None), (1, 3, 3.5, None), (2, 3, None, None)]
    store = write_store(
        tmp_path, movies=make_movie_rows(1, 2, 3, 4), ratings=likes + ignored_ratings
    )
    cosine = 2 / math.sqrt(11 * 16)
    assert_rows_equal(
        movies.similar_movies(spark, store),
        [(1, 1, 2, 2, cosine), (2, 1, 1, 2, cosine)],
    )
