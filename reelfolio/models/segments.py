"""Cluster movies into segments with similar tag profiles."""

from __future__ import annotations

from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelfolio.functions.arrays import numeric_array
from reelfolio.models.features import assemble_features, tag_relevance
from reelfolio.parallel import run_concurrently
from reelfolio.sources.scratch import materialize

# Distances to a centroid up to this value are treated as floating-point noise.
_EPSILON = 1e-12


def _distance_to(centroid: Vector) -> Column:
    profile = vector_to_array(F.col("features"))
    point = numeric_array(centroid.toArray(), "double")
    squared_diffs = F.zip_with(profile, point, lambda a, b: (a - b) * (a - b))
    return F.sqrt(F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x))


def _rank_segments_and_add_distance(assignments: DataFrame) -> DataFrame:
    """Renumber segments from 1 by descending size, and add each movie's `distance` to its centroid.

    The centroids are collected to the driver. There is one per segment, as in the k-means model.
    """
    centroids = assignments.groupBy("segment").agg(
        Summarizer.mean(F.col("features")).alias("mean"),
        F.count("*").alias("size"),
        F.min("movie_id").alias("first_movie"),
    )
    segment_id = F.lit(None).cast("int")
    distance = F.lit(None).cast("double")
    largest_first = sorted(
        centroids.collect(), key=lambda row: (-row.size, row.first_movie)
    )
    for rank, centroid in enumerate(largest_first, start=1):
        is_member = F.col("segment") == centroid.segment
        segment_id = F.when(is_member, rank).otherwise(segment_id)
        distance = F.when(is_member, _distance_to(centroid.mean)).otherwise(distance)
    return materialize(
        assignments.withColumns({"segment": segment_id, "distance": distance})
    )


def fill_empty_segments(assignments: DataFrame, k: int) -> DataFrame:
    """Split segments until there are `k` or each has only identical profiles, and add `distance`.

    K-means may leave segments empty. Each is reseeded with the movie furthest from its centroid,
    and movies closer to that movie than to their own centroid are reassigned to it.
    """
    while True:
        with_distance = _rank_segments_and_add_distance(assignments)
        num_segments, max_distance = with_distance.agg(
            F.max("segment"), F.max("distance")
        ).first()
        if not num_segments or num_segments >= k or max_distance <= _EPSILON:
            return with_distance
        seed_movie = with_distance.orderBy(F.desc("distance"), "movie_id").first()
        should_reassign = (
            _distance_to(seed_movie.features) < F.col("distance") - _EPSILON / 2
        )
        segment = F.when(should_reassign, num_segments + 1).otherwise(F.col("segment"))
        assignments = with_distance.withColumn("segment", segment)


def _fit_kmeans(profiles: DataFrame, k: int, seed: int) -> KMeansModel:
    # MLlib picks the block solver for sparse vectors, which fails with fewer than k distinct ones.
    return KMeans(
        k=k, seed=seed, solver="row", maxIter=100, predictionCol="segment"
    ).fit(profiles)


def segment_movies(
    genome: DataFrame, k: int = 8, restarts: int = 3, seed: int = 0
) -> DataFrame:
    """Return each movie's `segment` and centroid `distance` from the lowest-cost k-means run."""
    movies = genome.select("movie_id").distinct()
    profiles = assemble_features(
        movies, tag_relevance(genome), genome.select("tag_id")
    ).rows
    if profiles.isEmpty():
        assignments = profiles.withColumn("segment", F.lit(0))
    else:
        runs = [
            partial(_fit_kmeans, profiles, k, run_seed)
            for run_seed in range(seed, seed + restarts)
        ]
        models = run_concurrently(genome.sparkSession, *runs)
        assignments = min(
            models, key=lambda model: model.summary.trainingCost
        ).transform(profiles)
    return fill_empty_segments(assignments, k).drop("features")
