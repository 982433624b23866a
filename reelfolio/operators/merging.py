"""Merge an incoming batch into a target table, returning the rows to upsert or the merged table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelfolio.defaults import CURRENT_YEAR
from reelfolio.operators import moments
from reelfolio.operators.joins import prefilter
from reelfolio.operators.movies import decayed_rating
from reelfolio.operators.ranking import first_per_group
from reelfolio.sources.keyed_table import NEW_KEY
from reelfolio.sources.scratch import materialize

RATING_KEY = ("user_id", "movie_id")


def get_latest_ratings(ratings: DataFrame) -> DataFrame:
    """Return the latest rating per user and movie, breaking ties by highest rating."""
    order_by = [F.desc_nulls_last("rated_at"), F.desc_nulls_last("rating")]
    return first_per_group(ratings, RATING_KEY, order_by)


def rating_changes(
    target: DataFrame, source: DataFrame, row_count: int | None = None
) -> DataFrame:
    """Return the source ratings to insert into or update in `target`, with `NEW_KEY` on inserts.

    Conflicts are resolved by latest timestamp, then source over target, then highest rating. Nulls
    sort lowest, as in Spark's struct comparison. `source` is read more than once, so it should be
    materialized. Passing its `row_count` saves a scan.
    """
    precedence = F.struct(
        "rated_at", (F.col("origin") == "delivered").alias("delivered"), "rating"
    )
    latest = get_latest_ratings(source).withColumn("origin", F.lit("delivered"))
    filtered_target = prefilter(
        target, source.select(*RATING_KEY).distinct(), row_count
    )
    existing = filtered_target.select(*RATING_KEY, precedence.alias("to_beat"))
    return (
        latest.join(existing, list(RATING_KEY), "left")
        .withColumn(NEW_KEY, F.isnull("to_beat"))
        .filter(F.col(NEW_KEY) | (precedence > F.col("to_beat")))
        .drop("to_beat")
    )


def merged_ratings(target: DataFrame, source: DataFrame) -> DataFrame:
    """Union both tables and deduplicate by user and movie, with `rating_changes` precedence."""
    combined = target.withColumn("new", F.lit(0)).unionByName(
        source.withColumn("new", F.lit(1))
    )
    order_by = [F.desc_nulls_last(name) for name in ("rated_at", "new", "rating")]
    return first_per_group(combined, RATING_KEY, order_by).drop("new")


def upsert(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return all source rows plus the target rows whose key is not in `source`."""
    source = materialize(source)
    unchanged = target.join(source.select(*keys).distinct(), list(keys), "left_anti")
    return source.unionByName(unchanged)


def movie_changes(target: DataFrame, source: DataFrame) -> DataFrame:
    """Add an `outcome` of 'inserted' or 'replaced' to `source`, which has one row per movie id."""
    existing = target.select("movie_id", F.lit("replaced").alias("outcome"))
    return source.join(existing, "movie_id", "left").fillna({"outcome": "inserted"})


def rating_moments(ratings: DataFrame, current_year: int = CURRENT_YEAR) -> DataFrame:
    """Compute a mergeable summary of each movie's decayed ratings, with `added` set to 0."""
    summary = moments.summarise(ratings, ["movie_id"], decayed_rating(current_year))
    return summary.withColumn("added", F.lit(0).cast("long"))


def moment_changes(
    target: DataFrame, source: DataFrame, current_year: int = CURRENT_YEAR
) -> DataFrame:
    """Return the updated `rating_moments` of the movies that have ratings in `source`."""
    batch_moments = rating_moments(source, current_year).withColumn("added", F.col("n"))
    combined = batch_moments.withColumn("touched", F.lit(True)).unionByName(
        target, allowMissingColumns=True
    )
    merged = moments.merge(
        combined,
        ["movie_id"],
        F.sum("added").alias("added"),
        F.bool_or("touched").alias("touched"),
    )
    return merged.filter("touched").drop("touched")
