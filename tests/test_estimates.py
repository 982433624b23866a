"""Check that sketches and sampling stay within their stated error bounds of the exact results."""

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from reelfolio.operators.sketches import approx_frequent, approx_quantiles
from reelfolio.plans import charts, estimates
from reelfolio.plans.shared_sql import (
    RELEVANT_TAG_MOVIE_PAIRS,
    PLAIN_STATS,
    UTC_RATINGS,
)
from tests.support import (
    assert_rows_equal,
    at,
    connect_duckdb,
    collect_rows,
    settings,
    write_store,
)

parametrize_stores = pytest.mark.parametrize(
    "store", ["sample_store", "awkward_store", "empty_store"]
)


def query_exact_rows(store_dir, query):
    with connect_duckdb(store_dir) as connection:
        return sorted(connection.sql(query).fetchall(), key=repr)


def assert_close_counts(df, expected):
    """Assert the first two columns match exactly and the user counts are within 3% or 2 users."""
    actual = sorted(collect_rows(df))
    assert [row[:2] for row in actual] == [row[:2] for row in sorted(expected)]
    for actual_row, expected_row in zip(actual, sorted(expected)):
        assert actual_row[2:] == pytest.approx(expected_row[2:], rel=0.03, abs=2)


@parametrize_stores
def test_approx_active_raters(spark, request, store):
    store_dir = request.getfixturevalue(store)
    query = f"""
        WITH {UTC_RATINGS},
        used AS (
            SELECT user_id, date_trunc('month', rated_at)::DATE AS day FROM utc_ratings
            WHERE rating IS NOT NULL AND rated_at IS NOT NULL
        )
        SELECT month, count(*) FILTER (day = month), count(DISTINCT user_id) FILTER (day = month),
               count(DISTINCT user_id) FILTER (day > month - INTERVAL 1 YEAR),
               count(DISTINCT user_id)
        FROM (SELECT DISTINCT day AS month FROM used) JOIN used ON day <= month GROUP BY month"""
    assert_close_counts(
        estimates.approx_active_raters(spark, store_dir),
        query_exact_rows(store_dir, query),
    )


@parametrize_stores
def test_approx_tag_audience(spark, request, store):
    store_dir = request.getfixturevalue(store)
    query = f"""
        WITH {RELEVANT_TAG_MOVIE_PAIRS}
        SELECT tag_id, count(DISTINCT movie_id), count(DISTINCT user_id)
        FROM applying JOIN ratings USING (movie_id) JOIN movies USING (movie_id)
        WHERE rating IS NOT NULL GROUP BY tag_id"""
    assert_close_counts(
        estimates.approx_tag_audience(spark, store_dir),
        query_exact_rows(store_dir, query),
    )


def assert_frequent_item_estimates(approx_counts, exact_counts):
    total = exact_counts.total()
    assert {
        name for name in exact_counts if exact_counts[name] >= 0.005 * total
    } <= set(approx_counts)
    for name, estimate in approx_counts.items():
        assert exact_counts[name] >= 0.004 * total
        assert abs(estimate - exact_counts[name]) <= 0.001 * total


@parametrize_stores
def test_approx_frequent_user_tags(spark, request, store):
    store_dir = request.getfixturevalue(store)
    names = query_exact_rows(
        store_dir, "SELECT tag_name FROM user_tags WHERE tag_name IS NOT NULL"
    )
    approx_counts = dict(
        collect_rows(estimates.approx_frequent_user_tags(spark, store_dir))
    )
    assert_frequent_item_estimates(approx_counts, Counter(name for (name,) in names))


def test_finds_frequent_items_when_long_tail_exceeds_sketch_capacity(spark):
    bucket = F.col("id") % 1000
    name_col = (
        F.when(bucket < 333, "hot")
        .when(bucket < 338, "on the line")
        .when(bucket < 341, "too rare")
        .otherwise(F.col("id").cast("string"))
    )
    df = spark.range(400_000, numPartitions=5).select(name_col.alias("name"))
    approx_counts = dict(collect_rows(approx_frequent(df, "name", 0.005, 0.001)))
    assert set(approx_counts) == {"hot", "on the line"}
    assert_frequent_item_estimates(
        approx_counts, Counter(name for (name,) in collect_rows(df))
    )


@parametrize_stores
def test_approx_movie_quantiles(spark, request, store):
    store_dir = request.getfixturevalue(store)
    stats = query_exact_rows(
        store_dir, f"WITH {PLAIN_STATS} SELECT rating_count, avg_rating FROM rated"
    )
    quantiles = collect_rows(estimates.approx_movie_quantiles(spark, store_dir))
    assert len({row[:2] for row in quantiles}) == len(quantiles) == (14 if stats else 0)
    for metric, pct, estimate, movie_count in quantiles:
        values = [round(row[metric == "avg_rating"], 9) for row in stats]
        rounded_estimate = round(estimate, 9)
        assert movie_count == len(values) and rounded_estimate in values
        assert (
            100 * sum(value < rounded_estimate for value in values) / len(values)
            <= pct + 0.2
        )
        assert (
            100 * sum(value <= rounded_estimate for value in values) / len(values)
            >= pct - 0.2
        )


def test_approx_quantiles_when_input_exceeds_sketch_capacity(spark):
    df = spark.range(500_000, numPartitions=7).select(
        (F.col("id") * 7919 % 500_000).alias("v")
    )
    for _, pct, estimate, _ in collect_rows(approx_quantiles(df, ["v"], [1, 50, 99])):
        assert estimate == pytest.approx(5000 * pct, abs=0.0005 * 500_000 + 1)


@parametrize_stores
def test_sample_is_representative_subset_of_ratings(spark, request, store):
    store_dir = request.getfixturevalue(store)
    population = query_exact_rows(store_dir, f"WITH {UTC_RATINGS} FROM utc_ratings")
    sample = collect_rows(charts.sample_ratings(spark, store_dir))
    margin = 2.5 * math.sqrt(len(population))
    assert min(10_000, len(population) / 2 - margin) <= len(sample)
    assert len(sample) <= min(10_000, len(population) / 2 + margin)
    assert Counter(sample) <= Counter(population)
    for key_func in (lambda row: row[2], lambda row: row[3] and row[3].year):
        sample_counts = Counter(map(key_func, sample))
        for value, count in Counter(map(key_func, population)).items():
            proportion_diff = sample_counts[value] / len(sample) - count / len(
                population
            )
            assert abs(proportion_diff) <= 2.5 / math.sqrt(len(sample))


def test_sample_depends_on_seed_but_not_partitioning(spark, sample_store):
    baseline = collect_rows(charts.sample_ratings(spark, sample_store, cap=500))
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "50000"}):
        assert_rows_equal(charts.sample_ratings(spark, sample_store, cap=500), baseline)
    reseeded = collect_rows(charts.sample_ratings(spark, sample_store, cap=500, seed=1))
    assert (
        len(baseline) == len(reseeded) == 500
        and len(set(baseline) & set(reseeded)) < 50
    )


def test_duplicate_rows_are_sampled_independently(spark, tmp_path):
    store_dir = write_store(tmp_path, ratings=[(1, 1, 4.0, at(2018))] * 4000)
    sample_df = charts.sample_ratings(spark, store_dir, fraction=0.25)
    assert sample_df.count() == pytest.approx(1000, abs=120)
