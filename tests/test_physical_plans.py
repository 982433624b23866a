"""Tests for the physical plan properties that the jobs rely on at scale."""

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from reelfolio.operators import cleaning, joins, movies, tags
from reelfolio.operators.joins import BROADCAST_SETTING, adaptive_join, salted_join
from reelfolio.plans import (
    exploration,
    exploration_sql,
    genres,
    ingest,
    investment,
    investment_sql,
    maintenance,
    maintenance_sql,
    movies_sql,
    tags_sql,
)
from reelfolio.plans.movies import decayed_ratings
from reelfolio.plans.tags import tag_families, tag_vs_overall, user_tag_agreement
from reelfolio.sources.delivery import Delivery
from reelfolio.sources.store import Store
from tests.support import (
    assert_matches_sql,
    get_physical_plan,
    collect_rows,
    count_table_rows_read,
    settings,
)

NO_BROADCAST_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    BROADCAST_SETTING: "0",
}


def test_tag_scores_scan_each_table_once_with_column_pruning_and_pushdown(
    spark, small_store
):
    store = Store(spark, small_store)
    with settings(spark, NO_BROADCAST_CONF):
        stats = movies.movie_stats_decayed(store.movies, store.ratings)
        plan = get_physical_plan(
            tags.named_tag_scores(tags.join_tag_movies(store.genome, stats))
        )
    assert sorted(re.findall(r"ReadSchema: struct<(.*)>", plan)) == [
        "movie_id:bigint",
        "movie_id:bigint,rating:double,rated_at:timestamp",
        "tag_id:bigint,movie_id:bigint,tag_name:string,relevance:double",
    ]
    assert "GreaterThan(relevance,0.5)" in plan
    assert re.search(
        r"Exchange hashpartitioning\(movie_id.*\n.*HashAggregate.*partial_avg", plan
    )


def test_tag_agreement_aggregates_genome_in_fixed_size_partitions(spark, monkeypatch):
    monkeypatch.setattr(joins, "_ROWS_PER_TASK", 100, raising=False)
    df = spark.range(10_000).selectExpr("id AS movie_id", "string(id % 7) AS tag_name")
    with settings(spark, NO_BROADCAST_CONF):
        plan = get_physical_plan(
            tags.user_tag_agreement(df, df.withColumn("relevance", F.lit(0.9)))
        )
    assert plan.index("partial_max") < plan.index("ShuffledHashJoin")
    assert re.findall(r"Exchange hashpartitioning\(movie_id.*, (\d+)\)", plan) == [
        "200",
        "200",
    ]


def test_cleaning_splits_each_line_once_without_shuffle(spark, small_store):
    plan = get_physical_plan(
        cleaning.clean_ratings(Delivery(spark, small_store).read("rating_lines").body)
    )
    assert plan.count("split(") == 1
    assert "Exchange" not in plan


def test_top_movies_per_genre_applies_group_limit_before_shuffle(spark, small_store):
    plan = get_physical_plan(genres.top_movies_per_genre(spark, small_store))
    assert re.search(
        r"Exchange hashpartitioning\(genre.*\n.*WindowGroupLimit.*Partial", plan
    )


def test_adaptive_and_salted_joins_split_hot_key_joined_to_aggregate(spark):
    join_key = (
        F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") % 1000).alias("key")
    )
    skewed_df = spark.range(60_000, numPartitions=12).select(
        join_key, F.xxhash64("id").alias("payload")
    )
    # AQE's skew threshold is 5x the median partition size, which needs over eight partitions here.
    skew_join_conf = {
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "50kb",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "50kb",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }

    def get_max_partition_size(joined_df):
        partition_sizes = Counter(
            row[0]
            for row in collect_rows(joined_df.select(F.spark_partition_id(), "*"))
        )
        assert partition_sizes.total() == 60_000
        return max(partition_sizes.values())

    key_counts_df = skewed_df.groupBy("key").count()
    with settings(spark, NO_BROADCAST_CONF | skew_join_conf):
        assert get_max_partition_size(skewed_df.join(key_counts_df, "key")) > 20_000
        assert (
            get_max_partition_size(adaptive_join(skewed_df, key_counts_df, "key"))
            < 10_000
        )
    with settings(
        spark,
        NO_BROADCAST_CONF | skew_join_conf | {"spark.sql.adaptive.enabled": "false"},
    ):
        assert (
            get_max_partition_size(salted_join(skewed_df, key_counts_df, "key"))
            < 10_000
        )
        assert (
            get_max_partition_size(
                salted_join(skewed_df, key_counts_df, "key", count="count")
            )
            < 10_000
        )


@pytest.mark.parametrize(
    ("job", "table", "passes"),
    [
        (ingest.ingest_delivery, "rating_lines", 2),
        (ingest.ingest_delivery, "genome_lines", 2),
        (exploration.exploration_report, "ratings", 1),
        (exploration.rater_profiles, "ratings", 3),
        (investment.allocation_outcomes, "ratings", 1),
        (investment.genre_allocation, "movies", 1),
        (maintenance.upsert_ratings, "rating_lines", 2),
    ],
)
def test_table_scan_count_is_unchanged_without_broadcast(
    spark, small_store, job, table, passes
):
    row_count = spark.read.parquet(f"{small_store}/{table}.parquet").count()
    for conf in ({}, NO_BROADCAST_CONF):
        with settings(spark, conf):
            assert (
                count_table_rows_read(spark, lambda: job(spark, small_store), table)
                == passes * row_count
            )


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        pytest.param(job, statement, id=job.__name__)
        for job, statement in [
            (investment.movie_allocation, investment_sql.MOVIE_ALLOCATION),
            (decayed_ratings, movies_sql.DECAYED_RATINGS),
            (exploration.rater_profiles, exploration_sql.RATER_PROFILES),
            (maintenance.upsert_ratings, maintenance_sql.MERGED_RATINGS),
            (user_tag_agreement, tags_sql.USER_TAG_AGREEMENT),
            (tag_vs_overall, tags_sql.TAG_VS_OVERALL),
            (tag_families, tags_sql.TAG_FAMILIES),
        ]
    ],
)
def test_job_matches_sql_without_broadcast(spark, awkward_store, job, statement):
    no_coalesce_conf = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    with settings(spark, NO_BROADCAST_CONF | no_coalesce_conf):
        assert_matches_sql(job(spark, awkward_store), statement, awkward_store)
