"""Exact top-k unseen movies per user from a matrix factorisation model, without scoring every pair.

A score is the inner product of a user's `query` vector and a movie's `point` vector. The catalogue
is split into fixed-size shards (the `shelf` column), with likely high scorers first. Every task
searches the first shard, which sets a score threshold for each user. The remaining shards are each
summarised by a few bounding boxes, and a user is routed only to shards that could exceed their
threshold. This takes two passes at any scale, and `box_search` scores a few dozen movies per user
and shard searched.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelfolio.functions.scoring import clip_to_scale
from reelfolio.models.box_search import (
    score_upper_bounds,
    top_k_points,
    split_at_median,
    candidate_leaves,
)
from reelfolio.models.tastes import MatrixFactorizationModel
from reelfolio.operators.joins import lookup_join, partitions_for
from reelfolio.operators.ranking import top_k_per_group, with_row_number
from reelfolio.parallel import register_pickle_by_value
from reelfolio.sources.scratch import materialize

register_pickle_by_value(__name__)

SHARD_SIZE = 20_000

_USERS_PER_TASK = 20_000
_USERS_PER_SEARCH = 50_000
_BOXES_PER_SHARD = 256
_PROJECTED_BOXES_PER_SHARD = 32
# The boxes are sent to every task, so cap the total: more shards means fewer boxes per shard.
_MAX_TOTAL_BOXES = 1 << 16
# A movie's priority (`promise`) is its mean score across users plus this many standard deviations.
_SPREAD_MULTIPLIER = 2.0

_RECOMMENDATIONS_SCHEMA = (
    "user_id long, offset double, movie_id array<long>, score array<double>"
)
_SEARCH_STATE_SCHEMA = (
    "floor double, shelves array<long>, query array<double>, seen array<long>"
)

Projection = Callable[[np.ndarray], np.ndarray]


def _to_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return np.array(pc.list_flatten(lists)).reshape(len(lists), -1)


def _vector_matrix_product(values: list[Column], matrix: np.ndarray) -> list[Column]:
    return [
        sum(value * weight for value, weight in zip(values, row))
        for row in matrix.T.tolist()
    ]


def _build_search_space(
    model: MatrixFactorizationModel, movies: DataFrame
) -> tuple[Column, DataFrame, np.ndarray]:
    """Return the user `query` column, each movie's `point` and `promise`, and the mean query.

    The basis whitens the queries, so a box's width reflects its contribution to scores. Ids unknown
    to the model are treated as average.
    """
    factors = list(map(F.col, model.factors))
    user_terms = [F.lit(1.0), *factors]
    movie_terms = [F.col("offset"), *factors]
    means = model.users.agg(
        *(F.zeroifnull(F.avg(a * b)) for a in user_terms for b in user_terms)
    ).first()
    moments = np.reshape(means, (len(user_terms), -1))
    eigenvalues, axes = np.linalg.eigh(moments)
    scale = np.sqrt(np.maximum(eigenvalues, 1e-6))
    point, (mean,) = _vector_matrix_product(
        movie_terms, axes * scale
    ), _vector_matrix_product(movie_terms, moments[:, :1])
    variance = F.greatest(
        sum(value * value for value in point) - mean * mean, F.lit(0.0)
    )
    query = F.array(*_vector_matrix_product(user_terms, axes / scale)).alias("query")
    priority = (mean + _SPREAD_MULTIPLIER * F.sqrt(variance)).alias("promise")
    movies = movies.join(model.movies, "movie_id", "left").fillna(
        0.0, ["offset", *model.factors]
    )
    catalogue = movies.select("movie_id", F.array(*point).alias("point"), priority)
    return query, catalogue, moments[0] @ (axes / scale)


def _axial_projection(axis: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Return each vector's component along `axis` and its distance from that axis.

    The projection never lowers an inner product, and bounding boxes are tighter in two dimensions.
    """
    unit = axis / (np.linalg.norm(axis) or 1.0)
    axial = vectors @ unit
    return np.column_stack(
        [axial, np.linalg.norm(vectors - np.outer(axial, unit), axis=1)]
    )


def _to_list_array(
    values: np.ndarray, parent_indices: np.ndarray, num_rows: int
) -> pa.Array:
    """Group `values` into `num_rows` lists by `parent_indices`, which must be sorted."""
    return pa.ListArray.from_arrays(
        parent_indices.searchsorted(np.arange(num_rows + 1)), values
    )


def _seen_pairs(users: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    lists = users["seen"].combine_chunks()
    return lists.value_parent_indices().to_numpy(), lists.flatten().to_numpy()


def _search_shard(
    users: pa.Table, shelf: pa.Table, thresholds: np.ndarray, k: int
) -> tuple[pa.Table, np.ndarray]:
    """Return users' top unseen movies above their thresholds, best first, and updated thresholds."""
    shelf, (user_idx, position) = shelf.sort_by("position"), _seen_pairs(users)
    excluded = (user_idx * len(shelf) + position)[position < len(shelf)]
    points = _to_matrix(shelf["point"])
    queries = _to_matrix(users["query"])
    top_idx, scores, _ = top_k_points(points, queries, thresholds, excluded, k)
    movie_ids = shelf["movie_id"].to_numpy()[top_idx]
    order = np.lexsort([movie_ids, -scores])
    user_idx, rank = np.nonzero(np.take_along_axis(top_idx, order, axis=1) >= 0)
    recs = users.select(["user_id", "offset"])
    for name, values in (("movie_id", movie_ids), ("score", scores)):
        ranked = values[user_idx, order[user_idx, rank]]
        recs = recs.append_column(name, _to_list_array(ranked, user_idx, len(users)))
    return recs, scores[:, 0]


def _search_remaining_shards(
    pending_users: DataFrame, shards: DataFrame, shelf_size: int, k: int
) -> DataFrame:
    """Search each user's candidate shards (`shelves`) for scores above their threshold (`floor`).

    `pending_users` should already be materialized.
    """

    def search(users: pa.Table, shelf: pa.Table) -> pa.Table:
        if not len(users):
            return pa.table({})
        return _search_shard(users, shelf, users["floor"].to_numpy(), k)[0]

    user_shards = pending_users.withColumn("shelf", F.explode("shelves"))
    positions = F.transform(
        "seen", lambda global_pos: global_pos - F.col("shelf") * shelf_size
    )
    seen = F.filter(positions, lambda position: position.between(0, shelf_size - 1))
    user_shards = user_shards.select(
        "user_id", "offset", "query", "floor", "shelf", seen.alias("seen")
    )
    task_counts = user_shards.groupBy("shelf").agg(
        F.ceil(F.count("*") / _USERS_PER_TASK).alias("tasks")
    )
    task_counts = materialize(task_counts)
    with_task_counts = lookup_join(user_shards, task_counts, "shelf")
    salted_users = with_task_counts.withColumn(
        "task", F.pmod(F.xxhash64("user_id"), "tasks")
    )
    task_ids = F.explode(F.sequence(F.lit(0), F.col("tasks") - 1)).alias("task")
    replicas = shards.join(task_counts.select("shelf", task_ids), "shelf")
    replicas = replicas.select([F.col(name).alias(name) for name in replicas.columns])
    cogrouped = salted_users.groupBy("shelf", "task").cogroup(
        replicas.groupBy("shelf", "task")
    )
    return cogrouped.applyInArrow(search, _RECOMMENDATIONS_SCHEMA)


def _bounding_boxes(
    shards: DataFrame, projection: Projection, max_boxes: int
) -> pa.Table:
    """Return at most `max_boxes` boxes per shard that together cover its projected movie points."""

    def compute_boxes(shelf: pa.Table) -> pa.Table:
        points, parts = projection(_to_matrix(shelf["point"])), [np.arange(len(shelf))]
        while 2 * len(parts) <= min(max_boxes, len(shelf)):
            parts = [half for part in parts for half in split_at_median(points, part)]
        low, high = (
            [agg(points[part], axis=0) for part in parts] for agg in (np.min, np.max)
        )
        return pa.table(
            {"shelf": shelf["shelf"][: len(parts)], "low": low, "high": high}
        )

    schema = "shelf long, low array<double>, high array<double>"
    return shards.groupBy("shelf").applyInArrow(compute_boxes, schema).toArrow()


def _candidate_shard_pairs(
    boxes: pa.Table, queries: np.ndarray, thresholds: np.ndarray
) -> np.ndarray:
    """Return `shard * len(queries) + query` wherever a shard's box could exceed the threshold."""
    low = _to_matrix(boxes["low"])
    high = _to_matrix(boxes["high"])
    shard_ids = boxes["shelf"].to_numpy()
    pairs = [np.zeros(0, np.int64)]
    for box_idx, query_idx in candidate_leaves(
        low, high, np.arange(len(low)), queries, thresholds
    ):
        bounds = score_upper_bounds(queries[query_idx], low[box_idx], high[box_idx])
        rows, columns = np.nonzero(bounds > thresholds[query_idx, None])
        pairs.append(shard_ids[box_idx[columns]] * len(queries) + query_idx[rows])
    return np.unique(np.concatenate(pairs))


def _route_to_shards(
    outlines: list[tuple[Projection, pa.Table]],
    queries: np.ndarray,
    thresholds: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the user indices and shard ids left to search, sorted by user.

    A pair is kept only if the shard's bound exceeds the user's threshold in every projection.
    """
    pairs = np.zeros(0, np.int64)
    num_users = len(queries)
    for i, (projection, boxes) in enumerate(outlines):
        candidates = _candidate_shard_pairs(boxes, projection(queries), thresholds)
        pairs = (
            np.intersect1d(pairs, candidates, assume_unique=True) if i else candidates
        )
        thresholds = np.where(
            np.bincount(pairs % num_users, minlength=num_users), thresholds, np.inf
        )
    shard_ids, user_idx = np.divmod(
        pairs[np.argsort(pairs % num_users, kind="stable")], num_users
    )
    return user_idx, shard_ids


def _coalesce_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Combine user batches into larger tables to amortise the fixed cost of a search."""
    buffered = []
    for batch in batches:
        buffered.append(batch)
        if sum(map(len, buffered)) >= _USERS_PER_SEARCH:
            yield pa.Table.from_batches(buffered).combine_chunks()
            buffered = []
    if buffered:
        yield pa.Table.from_batches(buffered).combine_chunks()


def _search_first_shard(
    shelf: pa.Table,
    outlines: list[tuple[Projection, pa.Table]],
    k: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Search the first shard for all users, keeping search state for those with shards left."""
    for users in _coalesce_batches(batches):
        num_users, queries, (seen_user_idx, seen) = (
            len(users),
            _to_matrix(users["query"]),
            _seen_pairs(users),
        )
        recs, thresholds = _search_shard(users, shelf, np.full(num_users, -np.inf), k)
        user_idx, shard_ids = _route_to_shards(outlines, queries, thresholds)
        is_pending = np.bincount(user_idx, minlength=num_users) > 0
        seen_mask = is_pending[seen_user_idx] & (seen >= len(shelf))
        query_user_idx = np.flatnonzero(is_pending).repeat(queries.shape[1])
        state = {
            "floor": pa.array(thresholds, mask=~is_pending),
            "shelves": _to_list_array(shard_ids, user_idx, num_users),
            "query": _to_list_array(
                queries[is_pending].ravel(), query_user_idx, num_users
            ),
            "seen": _to_list_array(
                seen[seen_mask], seen_user_idx[seen_mask], num_users
            ),
        }
        yield from pa.table(
            dict(zip(recs.column_names, recs.columns)) | state
        ).to_batches()


def _seen_movies_by_user(ratings: DataFrame, shards: DataFrame) -> DataFrame:
    """Return every user with the catalogue positions of the movies they have `seen`."""
    positions = shards.select("movie_id", "position")
    rated = lookup_join(
        ratings.select("user_id", "movie_id"), positions, "movie_id", "left"
    )
    num_partitions = partitions_for(ratings.sparkSession, ratings.count())
    by_user = rated.repartition(num_partitions, "user_id").groupBy("user_id")
    return by_user.agg(F.collect_set("position").alias("seen"))


def _explode_with_rank(recs: DataFrame) -> DataFrame:
    """Explode to one row per recommendation, with its 1-based rank for the user as `place`."""
    exploded = recs.select(
        "user_id", "offset", F.posexplode(F.arrays_zip("movie_id", "score"))
    )
    return exploded.select(
        "user_id", "offset", (F.col("pos") + 1).cast("long").alias("place"), "col.*"
    )


def recommend(
    model: MatrixFactorizationModel,
    movies: DataFrame,
    ratings: DataFrame,
    k: int = 10,
    shelf_size: int = SHARD_SIZE,
) -> DataFrame:
    """Return the top `k` catalogue movies per user in `ratings`, excluding pairs already in it."""
    query, catalogue, axis = _build_search_space(model, movies.select("movie_id"))
    ranked_movies = with_row_number(catalogue, [F.desc("promise"), "movie_id"])
    shard_id = F.expr(f"(place - 1) div {shelf_size}").alias("shelf")
    position = (F.col("place") - 1).alias("position")
    shards = materialize(ranked_movies.select("movie_id", "point", shard_id, position))
    max_shard_id = shards.agg(F.max("shelf")).first()[0]
    shard_bounds = []
    if max_shard_id:
        remaining_shards = shards.filter(F.col("shelf") > 0)
        box_limits = {
            partial(_axial_projection, axis): _PROJECTED_BOXES_PER_SHARD,
            np.asarray: _BOXES_PER_SHARD,
        }
        for projection, max_boxes in box_limits.items():
            shard_bounds.append(
                (
                    projection,
                    _bounding_boxes(
                        remaining_shards,
                        projection,
                        min(_MAX_TOTAL_BOXES // max_shard_id, max_boxes),
                    ),
                )
            )
    users = _seen_movies_by_user(ratings, shards).join(model.users, "user_id", "left")
    users = users.fillna(0.0, ["offset", *model.factors]).select(
        "user_id", "offset", query, "seen"
    )
    search = partial(
        _search_first_shard,
        shards.filter(F.col("shelf") == 0).toArrow(),
        shard_bounds,
        k,
    )
    has_movies = F.lit(max_shard_id is not None)
    first_pass = materialize(
        users.filter(has_movies).mapInArrow(
            search, f"{_RECOMMENDATIONS_SCHEMA}, {_SEARCH_STATE_SCHEMA}"
        )
    )
    recs = _explode_with_rank(first_pass.filter(F.isnull("floor")))
    if max_shard_id:
        pending_users = first_pass.filter(F.isnotnull("floor"))
        candidates = (
            _explode_with_rank(pending_users)
            .union(
                _explode_with_rank(
                    _search_remaining_shards(pending_users, shards, shelf_size, k)
                )
            )
            .drop("place")
        )
        order = [F.desc("score"), "movie_id"]
        recs = recs.unionByName(top_k_per_group(candidates, ["user_id"], order, k))
    predicted = clip_to_scale(model.mean + F.col("offset") + F.col("score"))
    return recs.select(
        "user_id", "place", "movie_id", predicted.alias("predicted_rating")
    )
