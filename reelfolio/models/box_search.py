"""Exact maximum inner product search within a single task, using branch and bound.

Points are split recursively at the median of their widest axis. A bounding box's best corner gives
an upper bound on the scores inside it, so a query prunes every box whose bound does not exceed its
current score threshold.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np

from reelfolio.parallel import register_pickle_by_value

register_pickle_by_value(__name__)

_LEAF_SIZE = 12
# The first points are scored for every query to set a threshold that prunes most boxes.
_NUM_INITIAL_CANDIDATES = 32


def split_at_median(points: np.ndarray, indices: np.ndarray) -> list[np.ndarray]:
    """Split `indices` in two at the median of those points' widest axis."""
    widest_axis = np.ptp(points[indices], axis=0).argmax()
    return np.array_split(
        indices[np.argsort(points[indices, widest_axis], kind="stable")], 2
    )


def score_upper_bounds(
    queries: np.ndarray, low: np.ndarray, high: np.ndarray
) -> np.ndarray:
    """Return each query's maximum possible score in one bounding box, or in each of several."""
    return np.maximum(queries, 0) @ high.T + np.minimum(queries, 0) @ low.T


def candidate_leaves(
    low: np.ndarray,
    high: np.ndarray,
    box_idx: np.ndarray,
    queries: np.ndarray,
    thresholds: np.ndarray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield leaf-sized subsets of `box_idx`, each with the queries whose threshold it may exceed.

    The caller may raise `thresholds` in place between yields. At each split, the half that scores
    higher for the average query is visited first.
    """
    stack = [(box_idx, np.arange(len(queries)))] if len(box_idx) else []
    signed_parts = np.hstack([np.minimum(queries, 0), np.maximum(queries, 0)])
    while stack:
        box_idx, query_idx = stack.pop()
        bounds = np.append(low[box_idx].min(axis=0), high[box_idx].max(axis=0))
        active_queries = signed_parts.take(query_idx, axis=0)
        can_improve = active_queries @ bounds > thresholds[query_idx]
        query_idx = query_idx[can_improve]
        if len(query_idx) and len(box_idx) <= _LEAF_SIZE:
            yield box_idx, query_idx
        elif len(query_idx):
            query_sum = (
                (can_improve.astype(float) @ active_queries).reshape(2, -1).sum(axis=0)
            )
            halves = sorted(
                split_at_median(high, box_idx),
                key=lambda half: (high[half] @ query_sum).max(),
            )
            stack += [(half, query_idx) for half in halves]


def top_k_points(
    points: np.ndarray,
    queries: np.ndarray,
    thresholds: np.ndarray,
    excluded: np.ndarray,
    k: int,
) -> tuple[np.ndarray, np.ndarray, int]:
    """Find each query's top `k` points that score above its threshold.

    Returns the point indices, their scores in ascending order, and the number of pairs scored.
    `excluded` lists the pairs to skip, encoded as `query * len(points) + point`. An unfilled slot
    has index -1 and the threshold as its score.
    """
    scores = np.repeat(thresholds[:, None], k, axis=1)
    top_idx = np.full((len(queries), k), -1)
    excluded = np.append(np.sort(excluded), np.iinfo(np.int64).max)
    num_scored = 0
    initial_idx, remaining_idx = np.split(
        np.arange(len(points)), [_NUM_INITIAL_CANDIDATES]
    )
    leaves = candidate_leaves(points, points, remaining_idx, queries, scores[:, 0])
    for point_idx, query_idx in chain([(initial_idx, np.arange(len(queries)))], leaves):
        leaf_scores = queries.take(query_idx, axis=0) @ points[point_idx].T
        num_scored += leaf_scores.size
        rows, columns = np.nonzero(leaf_scores > scores[query_idx, :1])
        pairs = query_idx[rows] * len(points) + point_idx[columns]
        is_excluded = excluded[excluded.searchsorted(pairs)] == pairs
        leaf_scores[rows[is_excluded], columns[is_excluded]] = -np.inf
        improved_rows = np.flatnonzero(np.bincount(rows[~is_excluded]))
        query_idx = query_idx[improved_rows]
        leaf_scores = leaf_scores[improved_rows]
        merged_scores = np.hstack([leaf_scores, scores[query_idx]])
        merged_idx = np.hstack(
            [np.broadcast_to(point_idx, leaf_scores.shape), top_idx[query_idx]]
        )
        top_columns = np.argsort(merged_scores, axis=1, kind="stable")[:, -k:]
        scores[query_idx] = np.take_along_axis(merged_scores, top_columns, axis=1)
        top_idx[query_idx] = np.take_along_axis(merged_idx, top_columns, axis=1)
    return top_idx, scores, num_scored
