"""Tests comparing the operators for large and skewed tables with brute-force results."""

import random
from collections import Counter
from itertools import accumulate, combinations_with_replacement, pairwise

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelfolio import schemas
from reelfolio.operators import distributions, joins, moments, overlap, ranking
from reelfolio.operators.components import connected_components
from reelfolio.parallel import run_concurrently
from tests.support import assert_rows_equal, create_df, collect_rows, settings

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame in which a third of the rows are duplicates with key 0."""
    is_hot_key = F.col("id") % 3 == 0
    return spark.range(3000, numPartitions=4).select(
        F.when(is_hot_key, 0).otherwise(F.col("id") % 500 + 1).alias("key"),
        F.when(is_hot_key, 0).otherwise(F.col("id")).alias("payload"),
    )


def test_running_count_accumulates_across_range_partitions(spark):
    shuffled_keys = random.Random(0).sample(range(500), 500)
    df = create_df(
        spark, [(key, key % 7) for key in shuffled_keys], "key long, n long"
    ).repartition(5)
    with settings(spark, NO_COALESCE_CONF):
        result = ranking.with_running_count(df, [F.desc("key")], F.col("n"), "total")
    assert len(result.inputFiles()) == 8
    keys = range(499, -1, -1)
    assert_rows_equal(
        result.drop("n"), list(zip(keys, accumulate(key % 7 for key in keys)))
    )


@pytest.mark.parametrize(("k", "length"), [(2, 2), (10, 4), (None, 4)])
def test_top_k_returns_rows_in_rank_order(spark, k, length):
    df = create_df(spark, [(None,), (3,), (1,), (2,)], "v int")
    expected = [(1, 3), (2, 2), (3, 1), (4, None)]
    assert collect_rows(ranking.top_k(df, [F.desc("v")], k)) == expected[:length]


def test_find_hot_keys_returns_only_skewed_key(skewed):
    assert collect_rows(joins.find_hot_keys(skewed, "key")) == [(0,)]


@pytest.mark.parametrize("limit", ["0", "1000000"])
@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
@pytest.mark.parametrize("first_key", [0, 1])
def test_lookup_join_matches_standard_join(spark, skewed, limit, how, first_key):
    lookup_df = spark.range(first_key, 400).select(
        F.col("id").alias("key"), (-F.col("id")).alias("v")
    )
    with settings(spark, {joins.BROADCAST_SETTING: limit}):
        assert_rows_equal(
            joins.lookup_join(skewed, lookup_df, "key", how),
            skewed.join(lookup_df, "key", how),
        )


def test_lookup_join_spreads_hot_key_across_partitions_without_broadcast(spark, skewed):
    lookup_df = spark.range(501).select(F.col("id").alias("key"))
    no_broadcast_conf = {
        joins.BROADCAST_SETTING: "0",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with settings(spark, no_broadcast_conf | NO_COALESCE_CONF):
        partition_ids_df = joins.lookup_join(skewed, lookup_df, "key").select(
            F.spark_partition_id()
        )
        assert max(Counter(collect_rows(partition_ids_df)).values()) < 400


def test_measure_bytes_includes_long_strings(spark):
    df = create_df(spark, [(1, "é" * 5000), (2, None)], "key long, text string")
    assert joins.measure_bytes(df) > 10_000


def test_merged_moments_are_numerically_stable_with_large_mean(spark):
    samples = 1e9 + np.random.default_rng(0).normal(size=90)
    rows = [(1, i % 3, value) for i, value in enumerate(samples.tolist())]
    df = create_df(
        spark, [*rows, (1, 9, None), (2, 0, None)], "k int, part int, v double"
    )
    partial_moments_df = moments.summarise(df, ["k", "part"], F.col("v"))
    merged_df = moments.merge(partial_moments_df, ["k"]).select(
        "k", "n", "mean", moments.population_stddev()
    )
    assert_rows_equal(
        merged_df, [(1, 90, samples.mean(), samples.std()), (2, 0, None, None)], 1e-6
    )


def test_connected_components_handles_long_path_star_and_isolated_node(spark):
    edges = [
        *pairwise(range(150)),
        (5, 4),
        (7, 7),
        *((leaf, 500) for leaf in range(200, 300)),
    ]
    expected = [(node, 0, 150) for node in range(150)] + [(999, 999, 1)]
    expected += [(node, 200, 101) for node in (*range(200, 300), 500)]
    nodes = create_df(spark, [row[:1] for row in expected], "node long")
    assert_rows_equal(
        connected_components(nodes, create_df(spark, edges, "a long, b long")), expected
    )


@pytest.mark.parametrize("tags_per_band", [4, 1000])
def test_shared_movie_counts_match_brute_force(spark, tags_per_band):
    rng = random.Random(0)
    vocabulary = [rng.randrange(-(2**63), 2**63) for _ in range(30)]
    tags_by_movie = {
        movie: rng.sample(vocabulary, rng.choice([1, 3, 8, 30])) for movie in range(80)
    }
    rows = [
        (tag, movie, "name", 0.9)
        for movie, tags in tags_by_movie.items()
        for tag in tags * 2
    ]
    expected = Counter(
        pair
        for tags in tags_by_movie.values()
        for pair in combinations_with_replacement(sorted(tags), 2)
    )
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        genome = create_df(spark, rows, schemas.GENOME)
        counts = overlap.shared_movie_counts(genome, tags_per_band=tags_per_band)
    assert_rows_equal(counts, [(*pair, count) for pair, count in expected.items()])


def values(spark, numbers, data_type="double"):
    return create_df(spark, [(number,) for number in numbers], f"v {data_type}")


def test_histogram_uses_right_closed_bins_and_keeps_empty_bins(spark):
    df = values(spark, [0, 1, 10, 11, 1000, 1001, None], "long")
    result = distributions.histogram(df, "v", [0, 10, 100, 500, 1000], "n", F.avg("v"))
    expected = [
        (1, 0, 10, 2, 5.5),
        (2, 10, 100, 1, 11.0),
        (3, 100, 500, 0, None),
        (4, 500, 1000, 1, 1000.0),
    ]
    assert collect_rows(result) == expected


@pytest.mark.parametrize("edges", [[1], [1, 1], [2, 1]])
def test_with_bin_rejects_too_few_or_non_increasing_edges(spark, edges):
    with pytest.raises(ValueError, match="edges"):
        distributions.with_bin(values(spark, [1.0]), "v", edges)


@pytest.mark.parametrize(
    "numbers", [[0.0, 1.0, 2.0, 2.5, 4.0], [7.0, 7.0], [-3.5, 0.25, 9.0]]
)
def test_equal_width_histogram_matches_numpy(spark, numbers):
    counts, edges = np.histogram(numbers, 4)
    densities, _ = np.histogram(numbers, 4, density=True)
    result = distributions.hist_equal_width(
        values(spark, numbers), {"v": F.col("v")}, {"v": 4}
    )
    expected = zip(range(1, 5), edges[:-1], edges[1:], counts.tolist(), densities)
    assert_rows_equal(result.drop("series"), list(expected))


@pytest.mark.parametrize("bandwidth", [None, 0.5])
def test_kernel_density_integrates_to_one_and_skips_constant_series(spark, bandwidth):
    series = {"varied": F.col("v"), "constant": F.lit(0.1)}
    df = values(spark, [1.0, 2.0, 2.0, 6.0, None])
    curve = (
        distributions.kernel_density(df, series, 200, bandwidth)
        .toPandas()
        .sort_values("x")
    )
    assert set(curve.series) == {"varied"}
    assert (curve.density * curve.x.diff()).sum() == pytest.approx(1, abs=0.002)


@pytest.mark.parametrize("size", [1, 2, 7, 400])
def test_box_summary_matches_numpy(spark, size):
    samples = np.random.default_rng(size).standard_cauchy(size).round(1)
    q1, q2, q3 = np.percentile(samples, [25, 50, 75])
    inliers = samples[
        (samples >= q1 - 1.5 * (q3 - q1)) & (samples <= q3 + 1.5 * (q3 - q1))
    ]
    with settings(spark, NO_COALESCE_CONF):
        summary_df = distributions.box_summary(values(spark, samples.tolist()), "v")
    assert_rows_equal(
        summary_df,
        [(size, q1, q2, q3, inliers.min(), inliers.max(), size - len(inliers))],
    )


def test_run_concurrently_preserves_result_order_and_job_group(spark):
    sc = spark.sparkContext
    sc.setLocalProperty("spark.jobGroup.id", "nightly")
    try:
        results = run_concurrently(
            spark, lambda: 1, lambda: sc.getLocalProperty("spark.jobGroup.id")
        )
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert results == [1, "nightly"]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda: 1, lambda: 1 / 0)
