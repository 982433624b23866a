"""Estimate the sampling uncertainty of the tag allocation.

Uses a Poisson bootstrap over users. In each replicate, a user gets a random resample count that
applies to all their ratings. The count is derived from a hash of user and replicate, so no sample
is ever stored and all replicates are computed in one pass over the ratings.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelfolio.defaults import CURRENT_YEAR, MIN_RELEVANCE
from reelfolio.functions.draws import poisson_count, uniform
from reelfolio.functions.scoring import popularity_weight
from reelfolio.operators.joins import lookup_join, shuffle_partitions
from reelfolio.operators.movies import decayed_rating
from reelfolio.operators.tags import (
    filter_relevant,
    filter_movies_in_genome,
    tag_scores,
)
from reelfolio.sources.scratch import materialize

# Replicate id of the original data, in which every user counts exactly once.
OBSERVED_REPLICATE = 0


def resample_count(user_id: Column, replicate: Column, seed: int) -> Column:
    """Return the number of times a user is sampled in a replicate."""
    sampled_count = poisson_count(uniform(seed, user_id, replicate))
    return F.when(replicate == OBSERVED_REPLICATE, 1).otherwise(sampled_count)


def _resampled_weights(values: DataFrame, replicates: int, seed: int) -> DataFrame:
    """Return one row per movie, with the parallel arrays `replicate` and `weighted_avg`.

    Range partitioning by movie and user co-locates a movie's rows, so the exploded rows are
    aggregated within the same task, while a popular movie can still span as many tasks as needed.
    """
    pair_totals = values.groupBy("movie_id", "user_id").agg(
        F.count("*").alias("n"), F.sum("value").alias("total")
    )
    count = F.sum(F.col("times") * F.col("n"))
    total = F.sum(F.col("times") * F.col("total"))
    return (
        pair_totals.repartitionByRange(
            shuffle_partitions(values.sparkSession), "movie_id", "user_id"
        )
        .sortWithinPartitions("movie_id")
        .withColumn(
            "replicate",
            F.explode(F.sequence(F.lit(OBSERVED_REPLICATE), F.lit(replicates))),
        )
        .withColumn("times", resample_count(F.col("user_id"), F.col("replicate"), seed))
        .groupBy("movie_id", "replicate")
        .agg(popularity_weight(F.try_divide(total, count), count).alias("weighted_avg"))
        .groupBy("movie_id")
        .agg(F.collect_list(F.struct("replicate", "weighted_avg")).alias("draws"))
        .select("movie_id", "draws.replicate", "draws.weighted_avg")
    )


def resampled_tag_scores(
    movies: DataFrame,
    ratings: DataFrame,
    genome: DataFrame,
    replicates: int,
    seed: int = 0,
    current_year: int = CURRENT_YEAR,
    min_relevance: float = MIN_RELEVANCE,
) -> DataFrame:
    """Compute tag scores for the observed data and for each `replicate`, numbered from 1."""
    relevant_tags = filter_relevant(genome, min_relevance)
    tagged_movies = materialize(
        filter_movies_in_genome(movies.select("movie_id"), relevant_tags)
    )
    values = ratings.select(
        "movie_id", "user_id", decayed_rating(current_year).alias("value")
    )
    tagged_values = lookup_join(values.dropna(), tagged_movies, "movie_id", "left_semi")
    weights = materialize(_resampled_weights(tagged_values, replicates, seed))
    exploded_weights = F.inline(F.arrays_zip("replicate", "weighted_avg"))
    tag_weights = lookup_join(relevant_tags, weights, "movie_id").select(
        "tag_id", exploded_weights
    )
    return tag_scores(tag_weights, ["replicate", "tag_id"])


def centre_on_observed(scores: DataFrame) -> DataFrame:
    """Shift each tag's resampled `standardised` scores so their median equals the observed score.

    Resampling adds noise to every movie's weight, which inflates the variance and so lowers every
    tag's score. Uncorrected, this bias would shift the intervals away from the observed shares.
    """
    score = F.col("standardised")
    is_observed = F.col("replicate") == OBSERVED_REPLICATE
    tag_window = Window.partitionBy("tag_id")
    resampled_median = F.median(F.when(~is_observed, score)).over(tag_window)
    bias = F.zeroifnull(
        resampled_median - F.max(F.when(is_observed, score)).over(tag_window)
    )
    return scores.withColumn(
        "standardised", F.when(is_observed, score).otherwise(score - bias)
    )


def share_intervals(
    allocations: DataFrame, replicates: int, confidence: float
) -> DataFrame:
    """Summarise allocations across replicates for each tag selected at least once.

    `lower` and `upper` bound the percentile interval of its share. A replicate that does not select
    the tag counts as a share of 0; `selection_rate` is the fraction of replicates that select it.
    """
    if replicates < 2 or not 0 < confidence < 1:
        raise ValueError(
            "need at least two replicates and a confidence between 0 and 1"
        )
    share = F.zeroifnull("allocation")
    is_observed = F.col("replicate") == OBSERVED_REPLICATE
    per_tag = allocations.groupBy("tag_id").agg(
        F.sum(F.when(is_observed, share).otherwise(0.0)).alias("allocation"),
        F.collect_list(F.when(~is_observed, share)).alias("shares"),
    )
    zeros = F.array_repeat(F.lit(0.0), replicates - F.size("shares"))
    return (
        per_tag.withColumn("selection_rate", F.size("shares") / replicates)
        .withColumn("share", F.explode(F.concat("shares", zeros)))
        .groupBy("tag_id", "allocation", "selection_rate")
        .agg(
            F.percentile("share", (1 - confidence) / 2).alias("lower"),
            F.percentile("share", (1 + confidence) / 2).alias("upper"),
            F.stddev_samp("share").alias("std_error"),
        )
    )
