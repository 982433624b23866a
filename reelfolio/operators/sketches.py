"""Approximate aggregations that use mergeable sketches to avoid shuffling every row."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelfolio.defaults import MIN_RELEVANCE
from reelfolio.functions.dates import month_index, month_start
from reelfolio.operators.joins import adaptive_join
from reelfolio.operators.movies import dated_ratings
from reelfolio.operators.tags import relevant_tag_movie_pairs

# A HyperLogLog sketch with 2**14 registers has a standard error of 0.8%.
_REGISTER_BITS = 14
# Number of intermediate groups used to combine per-partition sketches before the final merge.
_MERGE_GROUPS = 256


def approx_quantiles(
    df: DataFrame,
    metrics: Sequence[str],
    percents: Sequence[int],
    rank_error: float = 0.0005,
) -> DataFrame:
    """Estimate percentiles per column. Each `estimate` is an input value within `rank_error`."""
    fractions = [percent / 100 for percent in percents]
    summaries = [
        F.struct(
            F.lit(metric).alias("metric"),
            F.percentile_approx(
                F.col(metric).cast("double"), fractions, math.ceil(1 / rank_error)
            ),
            F.count(metric).alias("row_count"),
        )
        for metric in metrics
    ]
    return (
        df.agg(F.array(*summaries).alias("summaries"))
        .select(F.inline("summaries").alias("metric", "estimates", "row_count"))
        .select(
            "metric",
            F.posexplode("estimates").alias("position", "estimate"),
            "row_count",
        )
        .withColumn("pct", F.get(F.lit(list(percents)), "position"))
        .select("metric", "pct", "estimate", "row_count")
    )


def approx_frequent(
    df: DataFrame, column: str, min_share: float, max_error: float
) -> DataFrame:
    """Return values found in at least `min_share` of non-null rows, with an estimated `count`.

    The count error is at most `max_error` times the non-null row count, and values with a share
    below `min_share - max_error` are never returned. Each task emits one fixed-size sketch,
    regardless of the column's cardinality.
    """
    if not 0 < max_error < min_share:
        raise ValueError("max_error must be positive and below min_share")
    # A frequent-items sketch tracking k values has a count error below 3.5 / k of the row count.
    max_items = math.ceil(3.5 / (max_error / 2))
    partial_sketches = (
        df.select(F.col(column).alias("value"), F.spark_partition_id().alias("task"))
        .dropna()
        .groupBy(F.col("task") % _MERGE_GROUPS)
        .agg(
            F.expr(f"approx_top_k_accumulate(value, {max_items})").alias("sketch"),
            F.count("*").alias("rows"),
        )
    )
    # Group by a constant so empty input yields no rows; Spark cannot combine zero sketches.
    merged = partial_sketches.groupBy(F.lit("all")).agg(
        F.expr(f"approx_top_k_combine(sketch, {max_items})").alias("sketch"),
        F.sum("rows").alias("rows"),
    )
    return (
        merged.select(
            "rows", F.inline(F.expr(f"approx_top_k_estimate(sketch, {max_items})"))
        )
        .filter(F.col("count") >= (min_share - max_error / 2) * F.col("rows"))
        .select(F.col("item").alias(column), "count")
    )


def approx_active_raters(ratings: DataFrame) -> DataFrame:
    """Estimate monthly, trailing 12-month and cumulative distinct rater counts.

    Ratings are aggregated into monthly sketches in a single scan. The windows merge those
    sketches, so they process one row per calendar month regardless of the number of ratings.
    """
    monthly = (
        dated_ratings(ratings)
        .groupBy(month_start(F.col("rated_at")).alias("month_start"))
        .agg(
            F.count("*").alias("rating_count"),
            F.hll_sketch_agg("user_id", _REGISTER_BITS).alias("raters"),
        )
    )
    window = Window.orderBy(month_index(F.col("month_start")))
    trailing_year = F.hll_union_agg("raters").over(window.rangeBetween(-11, 0))
    cumulative = F.hll_union_agg("raters").over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    )
    return monthly.select(
        "month_start",
        "rating_count",
        F.hll_sketch_estimate("raters").alias("month_raters"),
        F.hll_sketch_estimate(trailing_year).alias("year_raters"),
        F.hll_sketch_estimate(cumulative).alias("total_raters"),
    )


def approx_tag_audience(
    movies: DataFrame,
    ratings: DataFrame,
    genome: DataFrame,
    min_relevance: float = MIN_RELEVANCE,
) -> DataFrame:
    """Estimate, per tag, the number of distinct users who rated at least one of its movies.

    Per-movie sketches are unioned for each tag, which avoids joining ratings to tags.
    """
    rater_sketches = (
        ratings.filter(F.col("rating").isNotNull())
        .groupBy("movie_id")
        .agg(F.hll_sketch_agg("user_id", _REGISTER_BITS).alias("raters"))
        .join(movies.select("movie_id"), "movie_id")
    )
    return (
        adaptive_join(
            relevant_tag_movie_pairs(genome, min_relevance), rater_sketches, "movie_id"
        )
        .groupBy("tag_id")
        .agg(
            F.count("*").alias("movie_count"),
            F.hll_sketch_estimate(F.hll_union_agg("raters")).alias("audience"),
        )
    )
