"""Data profiling: key frequencies, word counts, sampling and per-user rating statistics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelfolio.functions.aggregates import std_dev
from reelfolio.functions.draws import uniform
from reelfolio.functions.text import words
from reelfolio.operators.joins import lookup_join
from reelfolio.operators.ranking import with_row_number
from reelfolio.sources.scratch import materialize


def key_frequencies(df: DataFrame, key: str) -> DataFrame:
    """Count the rows per key and rank the keys by descending frequency."""
    counts = df.groupBy(key).agg(F.count("*").alias("frequency"))
    return with_row_number(counts, [F.desc("frequency"), key])


def word_counts(df: DataFrame, text_col: str) -> DataFrame:
    """Count the occurrences of each lowercased word in a text column."""
    tokens = df.select(F.explode(words(F.col(text_col))).alias("word"))
    return tokens.groupBy("word").agg(F.count("*").alias("occurrences"))


def capped_sample(
    df: DataFrame, id_cols: Sequence[Column | str], fraction: float, cap: int, seed: int
) -> DataFrame:
    """Sample each row with probability `fraction`, then keep at most `cap` of them at random.

    A row's sampling key (`lot`) is a hash of the seed, its values and `id_cols`, which distinguish
    duplicate rows. The sample is therefore independent of partitioning and task retries.
    """
    if not 0 <= fraction <= 1:
        raise ValueError(f"fraction must be from 0 to 1, not {fraction}")
    # Only the lowest sampling keys are kept, so filter early to avoid merging `cap` rows from every
    # task. The probability that this filter leaves fewer than `cap` rows is below 1e-20.
    threshold = min(fraction, (2 * cap + 100) / max(df.count(), 1))
    keyed = df.withColumn("lot", uniform(seed, *id_cols, *df.columns))
    return keyed.filter(F.col("lot") < threshold).orderBy("lot").limit(cap).drop("lot")


def rater_profiles(ratings: DataFrame) -> DataFrame:
    """Compute each user's rating count, mean, standard deviation and first and last rating times.

    `crowd_avg` averages the overall mean ratings of the movies the user rated. Distinct movies
    are counted in a separate aggregation; otherwise every other metric would also be carried
    through the shuffle of user-movie pairs.
    """
    rating = F.col("rating")
    valid_ratings = ratings.filter(rating.isNotNull())
    movie_avgs = valid_ratings.groupBy("movie_id").agg(
        F.avg(rating).alias("movie_avg"), F.count("*").alias("n")
    )
    user_counts = valid_ratings.groupBy("user_id").agg(
        F.count("*").alias("rating_count"),
        F.count_distinct("movie_id").alias("movie_count"),
    )
    user_stats = (
        lookup_join(valid_ratings, materialize(movie_avgs), "movie_id", count="n")
        .groupBy("user_id")
        .agg(
            F.avg(rating).alias("avg_rating"),
            std_dev(rating).alias("std_dev"),
            F.avg("movie_avg").alias("crowd_avg"),
            F.min("rated_at").alias("first_rated_at"),
            F.max("rated_at").alias("last_rated_at"),
        )
    )
    return user_counts.join(user_stats.hint("merge"), "user_id")
