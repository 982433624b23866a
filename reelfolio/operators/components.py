"""Connected components for graphs of any size or diameter with integer node ids."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import count, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelfolio.operators.joins import adaptive_join
from reelfolio.parallel import register_pickle_by_value
from reelfolio.sources.scratch import materialize, release

register_pickle_by_value(__name__)

# A task contracts this many Arrow batches of edges at a time.
_BATCHES_PER_CHUNK = 64


def union_components(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Union the sets of `a[i]` and `b[i]`. `roots` maps each index to the smallest in its set."""
    roots = roots.copy()
    while (unmerged := roots[a] != roots[b]).any():
        a, b = roots[a[unmerged]], roots[b[unmerged]]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(roots, compressed := roots[roots]):
            roots = compressed
    return roots


def _contract_edges(
    batches: Iterator[pa.RecordBatch], step: int
) -> Iterator[pa.RecordBatch]:
    """Map each node to the randomly chosen leader of its component within each chunk of edges."""
    while chunk := list(islice(batches, _BATCHES_PER_CHUNK)):
        endpoints = np.concatenate(
            [batch[col_name].to_numpy() for col_name in ("a", "b") for batch in chunk]
        )
        nodes, node_indices = np.unique(endpoints, return_inverse=True)
        priorities = np.random.default_rng(step).permutation(len(nodes))
        roots = union_components(
            np.arange(len(nodes)), *np.split(priorities[node_indices], 2)
        )
        yield pa.record_batch(
            {"node": nodes, "leader": nodes[np.argsort(priorities)][roots[priorities]]}
        )


def component_labels(edges: DataFrame) -> DataFrame:
    """Label the endpoints of edges `(a, b)` by component, as a materialized `(node, label)` table.

    A label is one of the component's nodes. Tasks contract bounded chunks of edges, and the
    leaders assigned to a node in different chunks are linked in the next, smaller graph. Leaders
    are chosen at random, so even a long chain converges in a logarithmic number of steps. Edges
    are sorted within partitions so that a retried task chooses the same leaders.
    """
    step_labels = []
    for step in count():
        sorted_edges = (
            edges.select("a", "b").hint("rebalance", "a").sortWithinPartitions("a", "b")
        )
        contracted = sorted_edges.mapInArrow(
            partial(_contract_edges, step=step), "node long, leader long"
        )
        leaders = contracted.groupBy("node").agg(
            F.collect_set("leader").alias("leaders")
        )
        step_labels.append(
            materialize(leaders.withColumn("label", F.array_min("leaders")))
        )
        leader_edges = step_labels[-1].select(
            F.col("label").alias("a"), F.explode("leaders").alias("b")
        )
        edges = leader_edges.filter(F.col("a") != F.col("b"))
        if edges.isEmpty():
            break
    labels = step_labels[-1].select("node", "label")
    if len(step_labels) > 1:
        for previous_labels in reversed(step_labels[:-1]):
            labels = relabel(previous_labels.select("node", "label"), labels)
        labels = materialize(labels)
        release(*step_labels)
    return labels


def relabel(df: DataFrame, labels: DataFrame) -> DataFrame:
    """Replace each `label` that is a node in `labels` with that node's label."""
    label_mapping = labels.select(
        F.col("node").alias("label"), F.col("label").alias("new_label")
    )
    joined = df.join(label_mapping, "label", "left")
    return joined.withColumn("label", F.coalesce("new_label", "label")).drop(
        "new_label"
    )


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add each node's `component`, identified by its smallest node id, and the component `size`."""
    labelled = relabel(
        nodes.withColumn("label", F.col("node")), component_labels(edges)
    )
    labelled = materialize(labelled)
    components = labelled.groupBy("label").agg(
        F.min("node").alias("component"), F.count("*").alias("size")
    )
    return adaptive_join(labelled, components, "label").drop("label")
