"""Tag co-occurrence, Jaccard similarity and clustering of near-synonyms into families.

The co-occurrence counts are the entries of X^T X, where X is the movie-tag incidence matrix. Each
task multiplies the matrices for its batches of movies and Spark sums the products, so a movie's
tags are never exploded into pairs. A large tag vocabulary is hashed into bands, which bounds the
size of every list and matrix.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelfolio.defaults import MIN_RELEVANCE
from reelfolio.operators.components import connected_components
from reelfolio.operators.tags import filter_relevant
from reelfolio.parallel import register_pickle_by_value
from reelfolio.sources.scratch import materialize

register_pickle_by_value(__name__)

TAGS_PER_BAND = 2048
# Minimum Jaccard similarity for two tags to count as near-synonyms.
FAMILY_JACCARD = 0.5


def _build_incidence_matrix(tag_lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct tags and a binary matrix with one row per list and one column per tag."""
    tags, col_indices = np.unique(tag_lists.flatten().to_numpy(), return_inverse=True)
    matrix = np.zeros((len(tag_lists), len(tags)), np.float32)
    matrix[
        np.repeat(np.arange(len(tag_lists)), tag_lists.value_lengths()), col_indices
    ] = 1
    return tags, matrix


def _count_shared(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Count the movies in `batch` shared by each pair of tags from the `left` and `right` bands."""
    left_tags, left_matrix = _build_incidence_matrix(batch["left"])
    right_tags, right_matrix = _build_incidence_matrix(batch["right"])
    cooccurrence = left_matrix.T @ right_matrix
    if np.array_equal(left_tags, right_tags):
        cooccurrence = np.triu(cooccurrence)
    i, j = np.nonzero(cooccurrence)
    a, b = left_tags[i], right_tags[j]
    columns = [np.minimum(a, b), np.maximum(a, b), cooccurrence[i, j].astype(np.int64)]
    return pa.record_batch(columns, names=["tag_a", "tag_b", "shared_movies"])


def _multiply_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield partial co-occurrence counts from batches sorted by `tile`, the id of a band pair."""
    for batch in batches:
        _, offsets, lengths = np.unique(
            batch["tile"], return_index=True, return_counts=True
        )
        for offset, length in zip(offsets, lengths):
            yield _count_shared(batch.slice(offset, length))


def shared_movie_counts(
    genome: DataFrame,
    min_relevance: float = MIN_RELEVANCE,
    tags_per_band: int = TAGS_PER_BAND,
) -> DataFrame:
    """Count the movies shared by each pair `tag_a <= tag_b` and materialize the result.

    Rows where `tag_a == tag_b` hold that tag's total movie count.
    """
    tag_id = F.col("tag_id").cast("long")
    movie_tags = filter_relevant(genome, min_relevance).select("movie_id", tag_id)
    num_bands = (
        movie_tags.agg(F.approx_count_distinct("tag_id")).first()[0] // tags_per_band
        + 1
    )
    tag_lists = movie_tags.groupBy(
        "movie_id", F.pmod(F.xxhash64("tag_id"), F.lit(num_bands))
    ).agg(F.collect_set("tag_id"))
    left = tag_lists.toDF("movie_id", "left_band", "left")
    if num_bands == 1:
        tiles = left.select(
            F.lit(0).alias("tile"), "left", F.col("left").alias("right")
        )
    else:
        tile_id = F.col("left_band") * num_bands + F.col("right_band")
        tiles = (
            left.join(tag_lists.toDF("movie_id", "right_band", "right"), "movie_id")
            .filter(F.col("left_band") <= F.col("right_band"))
            .select(tile_id.alias("tile"), "left", "right")
        )
    return materialize(
        tiles.sortWithinPartitions("tile")
        .mapInArrow(_multiply_tiles, "tag_a bigint, tag_b bigint, shared_movies bigint")
        .groupBy("tag_a", "tag_b")
        .agg(F.sum("shared_movies").alias("shared_movies"))
    )


def _tag_movie_counts(counts: DataFrame) -> DataFrame:
    return counts.filter(F.col("tag_a") == F.col("tag_b")).select(
        "tag_a", "shared_movies"
    )


def tag_overlap(counts: DataFrame) -> DataFrame:
    """Compute the Jaccard similarity of each pair of different tags in `shared_movie_counts`."""
    tag_totals = _tag_movie_counts(counts)
    shared_movies = F.col("shared_movies")
    jaccard = shared_movies / (F.col("size_a") + F.col("size_b") - shared_movies)
    return (
        counts.filter(F.col("tag_a") < F.col("tag_b"))
        .join(tag_totals.toDF("tag_a", "size_a"), "tag_a")
        .join(tag_totals.toDF("tag_b", "size_b"), "tag_b")
        .select("tag_a", "tag_b", shared_movies, jaccard.alias("jaccard"))
    )


def tag_families(counts: DataFrame, min_jaccard: float = FAMILY_JACCARD) -> DataFrame:
    """Assign each tag in `shared_movie_counts` a family, a connected component of similar tags."""
    edges = tag_overlap(counts).filter(F.col("jaccard") >= min_jaccard)
    components = connected_components(
        _tag_movie_counts(counts).select(F.col("tag_a").alias("node")),
        edges.select(F.col("tag_a").alias("a"), F.col("tag_b").alias("b")),
    )
    return components.withColumnsRenamed(
        {"node": "tag_id", "component": "family_id", "size": "family_size"}
    )
