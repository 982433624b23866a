"""Shared classifier utilities: bounded sampling of labelled documents and gradient descent."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelfolio.operators.profiling import capped_sample
from reelfolio.operators.ranking import first_per_group


def labelled_sample(
    docs: DataFrame, labels: DataFrame, label_col: str, max_rows: int
) -> DataFrame:
    """Return a hash-based sample of at most `max_rows` documents, joined with their `label`.

    Null ids and null or negative labels are dropped. Duplicate ids resolve to the highest label
    and to the document with the lowest row hash.
    """
    typed_labels = labels.select("doc_id", F.col(label_col).cast("int").alias("label"))
    valid_labels = typed_labels.filter(F.isnotnull("doc_id") & (F.col("label") >= 0))
    deduped_labels = valid_labels.groupBy("doc_id").agg(F.max("label").alias("label"))
    sampled_labels = capped_sample(deduped_labels, [], fraction=1, cap=max_rows, seed=0)
    joined = docs.join(F.broadcast(sampled_labels), "doc_id")
    return first_per_group(joined, ["doc_id"], [F.xxhash64(*docs.columns)])


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def minimise(
    gradient_fn: Callable[[np.ndarray], np.ndarray],
    initial: np.ndarray,
    steps: int,
    rate: float,
    project: Callable[[np.ndarray], np.ndarray] = np.asarray,
) -> np.ndarray:
    """Run Adam with a learning rate decaying to zero. `project` enforces constraints each step."""
    params = initial
    first_moment = np.zeros_like(initial)
    second_moment = np.zeros_like(initial)
    for step in range(1, steps + 1):
        grad = gradient_fn(params)
        first_moment += 0.1 * (grad - first_moment)
        second_moment += 0.01 * (grad**2 - second_moment)
        update = (
            first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-8)
        )
        params = project(params - rate * (1 - step / steps) * update)
    return params
