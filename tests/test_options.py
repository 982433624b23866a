"""Tests that jobs run with non-default options match reference SQL using the same values."""

import pytest

from reelfolio.plans import (
    charts,
    exploration,
    genres,
    investment,
    maintenance,
    movies,
    tags,
)
from tests.support import assert_matches_sql, assert_rows_equal, at
from tests.test_against_sql import REFERENCE_QUERIES

LATER_DATE_REPLACEMENTS = {
    "2018-09-26 07:59:09": "2018-10-20 00:00:00",
    "2018-09-26": "2018-10-20",
}
SCORING_OPTIONS = {
    "current_year": 2021,
    "min_relevance": 0.7,
    "threshold": 1.5,
    "exclude_tags": [223],
}
SCORING_SQL_REPLACEMENTS = {
    "2019": "2022",
    "relevance > 0.5": "relevance > 0.7",
    "2.5": "1.5",
    "1099": "223",
}

# Maps each job to its option overrides and the matching replacements in its reference query.
OPTION_VARIANTS = {
    investment.tag_allocation: (SCORING_OPTIONS, SCORING_SQL_REPLACEMENTS),
    investment.tag_reliability: (SCORING_OPTIONS, SCORING_SQL_REPLACEMENTS),
    investment.family_allocation: (SCORING_OPTIONS, SCORING_SQL_REPLACEMENTS),
    investment.movie_allocation: (SCORING_OPTIONS, SCORING_SQL_REPLACEMENTS),
    investment.investment_plan: (SCORING_OPTIONS, SCORING_SQL_REPLACEMENTS),
    investment.delivery_to_tag_allocation: (SCORING_OPTIONS, SCORING_SQL_REPLACEMENTS),
    investment.tag_allocation_by_mean: ({"threshold": 3}, {"7": "3"}),
    movies.movie_dispersion: ({"current_year": 2010}, {"2019": "2011"}),
    movies.established_movies: (
        {"above": 3, "below": 40},
        {"> 10": "BETWEEN 4 AND 39"},
    ),
    genres.genre_catalogue: ({"genre": "Drama"}, {"Action": "Drama"}),
    genres.genre_movie_stats: ({"genre": "Drama"}, {"= 'Western'": "= 'Drama'"}),
    charts.ratings_by_period: ({"max_bins": 30}, {"/ 8": "/ 30"}),
    exploration.rating_hotness: (
        {"as_of": at(2018, 10, 20), "fade_rate": 0.01},
        LATER_DATE_REPLACEMENTS | {"8 * pow": "0.01 * pow"},
    ),
    exploration.trending_movies: (
        {"as_of": at(2018, 10, 20), "k": 7},
        LATER_DATE_REPLACEMENTS | {"<= 100": "<= 7"},
    ),
    exploration.engagement_hotness: (
        {"as_of": at(2018, 10, 20), "weights": (1, 2, 3, 9), "fade_rate": 0.01},
        LATER_DATE_REPLACEMENTS
        | {"4 * coalesce": "9 * coalesce", "8 * pow": "0.01 * pow"},
    ),
    maintenance.refresh_movie_stats: ({"current_year": 2021}, {"2019": "2022"}),
}


@pytest.mark.parametrize("job", OPTION_VARIANTS, ids=lambda job: job.__name__)
def test_job_matches_sql_with_custom_options(spark, small_store, job):
    (options, replacements), query = OPTION_VARIANTS[job], REFERENCE_QUERIES[job]
    for old, new in replacements.items():
        query = query.replace(old, new)
    assert query != REFERENCE_QUERIES[job]
    result = job(spark, small_store, **options)
    assert not result.isEmpty()
    assert_matches_sql(result, query, small_store)


def test_decayed_leaderboard_matches_decayed_columns_of_comparison(
    spark, awkward_store
):
    comparison_df = tags.tag_decay_comparison(spark, awkward_store).dropna()
    leaderboard_df = tags.tag_leaderboard(spark, awkward_store, decay=True).drop(
        "row_count"
    )
    assert_rows_equal(
        leaderboard_df,
        comparison_df.select("tag_name", "decayed_score", "decayed_place"),
    )
