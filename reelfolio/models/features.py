"""Build MLlib feature vectors for movies, with one slot per tag or genre."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelfolio.defaults import GENRES, MIN_RELEVANCE
from reelfolio.functions.arrays import matching_genres
from reelfolio.operators.joins import lookup_join
from reelfolio.operators.ranking import with_row_number
from reelfolio.operators.tags import relevant_tag_movie_pairs
from reelfolio.sources.scratch import materialize


def tag_flags(genome: DataFrame, min_relevance: float = MIN_RELEVANCE) -> DataFrame:
    """Return `(movie_id, feature, value)` rows with value 1 for each relevant tag id of a movie."""
    return relevant_tag_movie_pairs(genome, min_relevance).select(
        "movie_id", F.col("tag_id").alias("feature"), F.lit(1.0).alias("value")
    )


def tag_relevance(genome: DataFrame) -> DataFrame:
    """Return feature rows with the maximum relevance per movie and tag id, omitting zeros."""
    by_movie_tag = genome.groupBy("movie_id", F.col("tag_id").alias("feature"))
    return by_movie_tag.agg(F.max("relevance").alias("value")).filter(
        F.col("value") != 0
    )


def genre_flags(movies: DataFrame, genres: Sequence[str] = GENRES) -> DataFrame:
    """Return feature rows with value 1 for each of the given genres that a movie has."""
    feature = F.explode(matching_genres(F.col("genres"), genres)).alias("feature")
    return movies.select("movie_id", feature, F.lit(1.0).alias("value"))


@dataclass(frozen=True)
class FeatureTable:
    """Materialized per-movie `rows` with a `features` vector; `slots` maps `feature` to `slot`."""

    rows: DataFrame
    slots: DataFrame


def _to_dense_array(entries: Column, size: int) -> Column:
    """Expand sorted `(slot, value)` entries into a zero-filled array of length `size`."""

    def zeros_between(left: Column, right: Column) -> Column:
        return F.array_repeat(F.lit(0.0), (right - F.zeroifnull(left) - 1).cast("int"))

    def pad_entry(entry: Column, idx: Column) -> Column:
        return F.array_append(
            zeros_between(F.get(entries, idx - 1).slot, entry.slot), entry.value
        )

    trailing_zeros = zeros_between(
        F.try_element_at(entries, F.lit(-1)).slot, F.lit(size + 1)
    )
    return F.concat(
        F.coalesce(F.flatten(F.transform(entries, pad_entry)), F.array()),
        trailing_zeros,
    )


def assemble_features(
    movies: DataFrame, feature_rows: DataFrame, vocabulary: DataFrame
) -> FeatureTable:
    """Add a `features` vector, built from `feature_rows`, to a table with one row per movie.

    `feature_rows` must be unique by movie and feature. `vocabulary` has a single column that lists
    every feature. Slots are numbered from 1.
    """
    slots = materialize(
        with_row_number(vocabulary.toDF("feature").distinct(), ["feature"], "slot")
    )
    entries = (
        lookup_join(feature_rows, slots, "feature")
        .groupBy("movie_id")
        .agg(F.sort_array(F.collect_list(F.struct("slot", "value"))).alias("entries"))
    )
    vector = array_to_vector(_to_dense_array(F.col("entries"), max(slots.count(), 1)))
    rows = movies.join(entries, "movie_id", "left").withColumn("features", vector)
    return FeatureTable(materialize(rows.drop("entries")), slots)
