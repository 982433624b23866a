"""Check each job with an exact result against its reference SQL: rows, column names and types."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from reelfolio.plans import (
    charts,
    charts_sql,
    exploration,
    exploration_sql,
    genres,
    genres_sql,
    ingest,
    ingest_sql,
    investment,
    investment_sql,
    maintenance,
    maintenance_sql,
    movies,
    movies_sql,
    streams,
    streams_sql,
    tags,
    tags_sql,
)
from tests.support import assert_matches_sql

REFERENCE_QUERIES = {
    ingest.ingest_delivery: ingest_sql.LINE_COUNT_RECONCILIATION,
    ingest.ingest_ratings: ingest_sql.CLEAN_RATINGS,
    ingest.ingest_user_tags: ingest_sql.ONE_WORD_USER_TAGS,
    ingest.ingest_user_tags_lenient: ingest_sql.NORMALISED_USER_TAGS,
    ingest.ingest_movies: ingest_sql.CLEAN_MOVIES,
    ingest.ingest_movies_unquoted: ingest_sql.UNQUOTED_MOVIES,
    ingest.ingest_genome: ingest_sql.CLEAN_GENOME,
    ingest.load_tag_dictionary: ingest_sql.TAG_DICTIONARY,
    ingest.quarantine_rating_lines: ingest_sql.REJECTED_RATING_LINES,
    investment.tag_allocation: investment_sql.TAG_ALLOCATION,
    investment.tag_allocation_by_mean: investment_sql.TAG_ALLOCATION_BY_MEAN,
    investment.tag_reliability: investment_sql.TAG_RELIABILITY,
    investment.allocation_threshold_sweep: investment_sql.ALLOCATION_BY_THRESHOLD,
    investment.tag_allocation_by_year: investment_sql.ALLOCATION_BY_YEAR,
    investment.allocation_outcomes: investment_sql.ALLOCATION_OUTCOMES,
    investment.delivery_rebalance: investment_sql.REBALANCED_SHARES,
    investment.family_allocation: investment_sql.FAMILY_ALLOCATION,
    investment.movie_allocation: investment_sql.MOVIE_ALLOCATION,
    investment.genre_allocation: investment_sql.GENRE_ALLOCATION,
    investment.investment_plan: investment_sql.INVESTMENT_PLAN,
    investment.delivery_to_tag_allocation: investment_sql.DELIVERED_TAG_ALLOCATION,
    movies.decayed_ratings: movies_sql.DECAYED_RATINGS,
    movies.movie_avg_rating: movies_sql.MOVIE_MEANS,
    movies.movie_rating_count: movies_sql.MOVIE_COUNTS,
    movies.movie_dispersion: movies_sql.MOVIE_DISPERSION,
    movies.movie_stats_export: movies_sql.MOVIE_SHEET,
    movies.established_movies: movies_sql.ESTABLISHED_MOVIES,
    movies.similar_movies: movies_sql.SIMILAR_MOVIES,
    movies.top_movies: movies_sql.TOP_MOVIES,
    movies.rating_count_series: movies_sql.RATING_COUNT_SERIES,
    tags.tag_movie_weights: tags_sql.TAG_MOVIE_WEIGHTS,
    tags.tag_leaderboard: tags_sql.TAG_LEADERBOARD,
    tags.tag_decay_comparison: tags_sql.TAG_DECAY_COMPARISON,
    tags.relevance_threshold_sweep: tags_sql.SCORES_BY_RELEVANCE,
    tags.tag_vs_overall: tags_sql.TAG_VS_OVERALL,
    tags.acclaimed_tag_lift: tags_sql.ACCLAIMED_TAG_LIFT,
    tags.user_tag_agreement: tags_sql.USER_TAG_AGREEMENT,
    tags.tag_overlap: tags_sql.TAG_OVERLAP,
    tags.tag_families: tags_sql.TAG_FAMILIES,
    genres.genre_catalogue: genres_sql.ACTION_MOVIES,
    genres.genre_movie_stats: genres_sql.WESTERN_MOVIE_STATS,
    genres.genre_datasets: genres_sql.GENRE_MOVIE_STATS,
    genres.combine_genre_datasets: genres_sql.ACTION_AND_WESTERN_STATS,
    genres.genre_movie_index: genres_sql.GENRE_MOVIE_INDEX,
    genres.genre_movie_pages: genres_sql.GENRE_MOVIE_PAGES,
    genres.genre_movie_count: genres_sql.GENRE_MOVIE_COUNT,
    genres.genre_totals: genres_sql.GENRE_TOTALS,
    genres.movies_with_unlisted_genre: genres_sql.MOVIES_WITH_UNLISTED_GENRE,
    genres.genre_vs_overall: genres_sql.GENRE_VS_OVERALL,
    genres.acclaimed_genre_shares: genres_sql.ACCLAIMED_GENRE_SHARES,
    genres.top_movies_per_genre: genres_sql.TOP_MOVIES_PER_GENRE,
    genres.genre_year_trend: genres_sql.GENRE_YEAR_TREND,
    charts.hist_ratings: charts_sql.RATINGS_PER_SCORE_BIN,
    charts.hist_rating_count: charts_sql.MOVIES_PER_COUNT_BIN,
    charts.hist_avg_rating: charts_sql.MOVIES_PER_MEAN_BIN,
    charts.avg_rating_chart: charts_sql.ESTABLISHED_MOVIES_PER_MEAN_BIN,
    charts.hist_weighted_avg: charts_sql.TAG_ROWS_PER_WEIGHT_BIN,
    charts.avg_rating_by_count_bin: charts_sql.MEAN_PER_COUNT_BIN,
    charts.movie_count_bins: charts_sql.MOVIES_WITH_COUNT_BIN,
    charts.hist_equal_width: charts_sql.EQUAL_WIDTH_HISTOGRAMS,
    charts.kernel_densities: charts_sql.KERNEL_DENSITIES,
    charts.rating_count_box: charts_sql.RATING_COUNT_BOX,
    charts.ratings_by_month: charts_sql.RATINGS_BY_MONTH,
    charts.ratings_by_period: charts_sql.RATINGS_BY_PERIOD,
    charts.first_ratings: charts_sql.FIRST_RATINGS,
    exploration.exploration_report: exploration_sql.EXPLORATION_REPORT,
    exploration.yearly_rating_stats: exploration_sql.YEARLY_RATING_STATS,
    exploration.movie_frequencies: exploration_sql.MOVIE_FREQUENCIES,
    exploration.title_word_counts: exploration_sql.TITLE_WORD_COUNTS,
    exploration.rater_profiles: exploration_sql.RATER_PROFILES,
    exploration.rating_hotness: exploration_sql.RATING_HOTNESS,
    exploration.trending_movies: exploration_sql.TRENDING_MOVIES,
    exploration.engagement_hotness: exploration_sql.ENGAGEMENT_HOTNESS,
    maintenance.audit_stored_tables: maintenance_sql.AUDIT_FINDINGS,
    maintenance.upsert_ratings: maintenance_sql.MERGED_RATINGS,
    maintenance.upsert_movies: maintenance_sql.MERGED_MOVIES,
    maintenance.refresh_movie_stats: maintenance_sql.REFRESHED_MOVIE_STATS,
    streams.stream_ingest_ratings: ingest_sql.VALID_RATING_LINES,
    streams.stream_latest_ratings: streams_sql.LATEST_RATINGS,
    streams.stream_movie_stats: streams_sql.MOVIE_STATS,
    streams.stream_tag_allocation: streams_sql.TAG_SHARES,
    streams.stream_weekly_genre_ratings: streams_sql.WEEKLY_GENRE_RATINGS,
    streams.stream_yearly_tag_counts: streams_sql.YEARLY_TAGGINGS,
}


@pytest.fixture(scope="module", params=["sample_store", "awkward_store", "empty_store"])
def comparisons(spark, request):
    """Run the selected jobs on a store concurrently, since a single job leaves cores idle."""
    store_dir = request.getfixturevalue(request.param)
    selected_tests = [
        item for item in request.session.items if item.module is request.module
    ]
    jobs = dict.fromkeys(item.callspec.params["job"] for item in selected_tests)

    def compare(job):
        assert_matches_sql(job(spark, store_dir), REFERENCE_QUERIES[job], store_dir)

    with ThreadPoolExecutor(4) as pool:
        yield {job: pool.submit(compare, job) for job in jobs}


@pytest.mark.parametrize("job", REFERENCE_QUERIES, ids=lambda job: job.__name__)
def test_job_matches_reference_sql(comparisons, job):
    comparisons[job].result()
