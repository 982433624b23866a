"""Exact near-duplicate detection for embeddings, using tiled comparisons in the PCA basis.

Unit vectors are rotated so that their leading dimensions carry the most variance. Dot products are
accumulated over those first. The remaining dimensions contribute at most the product of the two
suffix norms, so a pair is pruned as soon as its upper bound falls below the threshold. Vectors
are also sorted into tiles along the leading axes, so distant tiles are never compared.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelfolio.llm.batches import with_computed_columns, map_slices
from reelfolio.llm.ragged import as_lists
from reelfolio.operators.components import component_labels, union_components, relabel
from reelfolio.operators.joins import (
    adaptive_join,
    salted_join,
    shuffle_partitions,
    unique_column_name,
)
from reelfolio.operators.ranking import with_row_number
from reelfolio.settings import shuffle_cleanup
from reelfolio.sources.scratch import materialize, materialize_with_cleanup

COSINE_THRESHOLD = 0.98
TILE_VECTORS = 4096

_SORTING_AXES = 3
_ROWS_PER_CHUNK = 256
# The upper bound is checked after each of these fractions of the dimensions.
_STAGE_FRACTIONS = (0.125, 0.25, 0.5, 1.0)
# Well above the rotation's rounding error, and well below any meaningful cosine similarity.
_TOLERANCE = 1e-9
_MOMENT_BYTES = 32 << 20


def _to_scaled_matrix(vectors: pa.Array) -> np.ndarray:
    """Stack equal-length vectors as rows, scaled by exact powers of two so no square overflows."""
    matrix = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _l2_normalise(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _rotate(matrix: np.ndarray, axes: np.ndarray) -> np.ndarray:
    """L2-normalise the rows and, if the dimensions match, project them onto the principal axes."""
    return (
        _l2_normalise(matrix) @ axes
        if matrix.shape[1] == len(axes)
        else _l2_normalise(matrix)
    )


def principal_axes(vectors: DataFrame) -> np.ndarray:
    """Return the principal axes as columns, in descending order of variance.

    Only `vector` values of the most common length are used.
    """
    length_counts = vectors.groupBy(F.size("vector").alias("length")).count()
    most_common = length_counts.orderBy(F.desc("count"), "length").first()
    if most_common is None:
        return np.eye(0)

    def compute_moments(batch: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        matrix = np.column_stack(
            [np.ones(len(batch)), _l2_normalise(_to_scaled_matrix(batch))]
        )
        return np.arange(matrix.shape[1] ** 2), (matrix.T @ matrix).ravel()

    same_length = vectors.filter(F.size("vector") == most_common.length)
    partial_sums = map_slices(
        same_length,
        compute_moments,
        "cell int, sum double",
        F.col("vector"),
        limit=_MOMENT_BYTES,
    )
    totals = (
        partial_sums.groupBy("cell")
        .agg(F.sum("sum").alias("sum"))
        .toArrow()
        .sort_by("cell")
    )
    means = (
        totals["sum"].to_numpy().reshape(most_common.length + 1, -1)
        / most_common["count"]
    )
    return np.linalg.eigh(means[1:, 1:] - np.outer(means[0, 1:], means[0, 1:]))[1][
        :, ::-1
    ].copy()


@dataclass(frozen=True)
class Tile:
    """Original and rotated vectors, with the rotated vectors' suffix norms after each stage."""

    given: np.ndarray
    rotated: np.ndarray
    suffix_norms: np.ndarray
    cuts: list[int]

    @classmethod
    def of(cls, matrix: np.ndarray, axes: np.ndarray) -> Tile:
        """Build a tile by rotating the rows of `matrix` and precomputing their suffix norms."""
        rotated = _rotate(matrix, axes)
        cuts = sorted(
            {math.ceil(fraction * matrix.shape[1]) for fraction in _STAGE_FRACTIONS}
        )
        norms = np.column_stack(
            [np.linalg.norm(rotated[:, cut:], axis=1) for cut in cuts]
        )
        return cls(matrix, rotated, norms, cuts)

    def links(
        self, a: np.ndarray, b: np.ndarray, threshold: float
    ) -> tuple[np.ndarray, ...]:
        """Return the row index pairs with `a < b` whose cosine similarity meets the threshold."""
        is_candidate, dot_products = a[:, None] < b, np.zeros((len(a), len(b)))
        for stage, (start, end) in enumerate(zip([0, *self.cuts], self.cuts)):
            dot_products += self.rotated[a, start:end] @ self.rotated[b, start:end].T
            suffix_bound = np.outer(
                self.suffix_norms[a, stage], self.suffix_norms[b, stage]
            )
            is_candidate &= dot_products + suffix_bound >= threshold - _TOLERANCE
            rows, columns = (
                np.flatnonzero(is_candidate.any(axis=axis)) for axis in (1, 0)
            )
            a = a[rows]
            b = b[columns]
            remaining = np.ix_(rows, columns)
            is_candidate, dot_products = (
                is_candidate[remaining],
                dot_products[remaining],
            )
            if not len(a):
                break
        rows, columns = np.nonzero(is_candidate)
        a = a[rows]
        b = b[columns]
        is_match = dot_products[is_candidate] > threshold + _TOLERANCE
        borderline = np.flatnonzero(~is_match)
        for start in range(0, len(borderline), TILE_VECTORS):
            batch = borderline[start : start + TILE_VECTORS]
            is_match[batch] = (
                _cosine_similarities(self.given[a[batch]], self.given[b[batch]])
                >= threshold
            )
        return a[is_match], b[is_match]


def _cosine_similarities(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return (a * b).sum(axis=1) / np.sqrt((a * a).sum(axis=1) * (b * b).sum(axis=1))


def _assign_tiles(
    distinct_vectors: DataFrame, axes: np.ndarray, cell_width: float, tile_size: int
) -> DataFrame:
    """Number the vectors in grid cell order along the leading axes, and split them into tiles."""

    def project(vectors: pa.Array) -> tuple[pa.Array]:
        lengths = vectors.value_lengths().to_numpy()
        points = np.zeros((len(vectors), _SORTING_AXES))
        for length in np.unique(lengths):
            rotated = _rotate(
                _to_scaled_matrix(vectors.filter(lengths == length)), axes
            )
            points[lengths == length, :length] = rotated[:, :_SORTING_AXES]
        return (as_lists(points.ravel(), np.arange(len(vectors) + 1) * _SORTING_AXES),)

    projected = with_computed_columns(
        distinct_vectors, project, "point array<double>", F.col("vector")
    )
    cells = [
        F.floor(F.col("point")[axis] / cell_width) for axis in range(_SORTING_AXES)
    ]
    numbered = with_row_number(projected, ["scope", *cells, "digest"], "node")
    return numbered.withColumn("tile", F.expr(f"(node - 1) div {tile_size}"))


def _candidate_tile_pairs(
    nodes: DataFrame, threshold: float, cell_width: float
) -> DataFrame:
    """Pair same-scope tiles with nearby bounding boxes, returning a row per pair and `tile`."""
    coordinates = [F.col("point")[axis] for axis in range(_SORTING_AXES)]
    boxes = nodes.groupBy("scope", "tile").agg(
        F.array(*map(F.min, coordinates)).alias("low"),
        F.array(*map(F.max, coordinates)).alias("high"),
    )
    first_slab = F.floor(F.col("low")[0] / cell_width)
    last_slab = F.floor(F.col("high")[0] / cell_width)
    box = F.struct("tile", "low", "high")
    probe_slabs = F.explode(F.sequence(first_slab, last_slab + 1)).alias("slab")
    left = boxes.select("scope", probe_slabs, box.alias("a"))
    right = boxes.select("scope", first_slab.alias("slab"), box.alias("b"))
    a, b = F.col("a"), F.col("b")
    gaps = (
        F.greatest(a.low[axis] - b.high[axis], b.low[axis] - a.high[axis], F.lit(0.0))
        for axis in range(_SORTING_AXES)
    )
    is_near = sum(gap * gap for gap in gaps) <= 2 * (1 - threshold + _TOLERANCE)
    pairs = left.join(right, ["scope", "slab"]).filter((a.tile <= b.tile) & is_near)
    tile = F.explode(F.array_distinct(F.array(a.tile, b.tile))).alias("tile")
    return pairs.select("scope", a.tile.alias("tile_a"), b.tile.alias("tile_b"), tile)


def _compare_tile_pairs(
    nodes: DataFrame, tile_pairs: DataFrame, axes: np.ndarray, threshold: float
) -> DataFrame:
    """Return each matched node's match count and local component representative, per tile pair."""

    def compare_tiles(pair_table: pa.Table) -> pa.Table:
        pair_table = pair_table.sort_by("node")
        ids, tiles, copies = (
            pair_table[name].to_numpy() for name in ("node", "tile", "copies")
        )
        combined = Tile.of(
            _to_scaled_matrix(pair_table["vector"].combine_chunks()), axes
        )
        left = np.flatnonzero(tiles == tiles[0])
        right = np.flatnonzero(tiles == tiles[-1])
        n_links = np.zeros(len(ids), np.int64)
        labels = np.arange(len(ids))
        for start in range(0, len(left), _ROWS_PER_CHUNK):
            a, b = combined.links(
                left[start : start + _ROWS_PER_CHUNK], right[right > start], threshold
            )
            np.add.at(n_links, a, copies[b])
            np.add.at(n_links, b, copies[a])
            labels = union_components(labels, a, b)
        return pa.table({"a": ids[labels], "b": ids, "n_links": n_links}).filter(
            n_links > 0
        )

    keys = ["scope", "tile_a", "tile_b"]
    replicated = nodes.join(tile_pairs, ["scope", "tile"]).select(
        *keys, "tile", "node", "copies", "vector"
    )
    # Tile pairs are compute-heavy for their size, so AQE must not coalesce these partitions.
    repartitioned = replicated.repartition(
        shuffle_partitions(nodes.sparkSession), *keys
    )
    return repartitioned.groupBy(*keys).applyInArrow(
        compare_tiles, "a long, b long, n_links long"
    )


def _cluster_vectors(
    vectors: DataFrame, threshold: float, tile_vectors: int
) -> DataFrame:
    """Return each distinct vector's `digest` and a `(copies, n_links, component_id)` struct."""
    grouped = vectors.groupBy("digest", "scope", "vector")
    distinct_vectors = materialize(
        grouped.agg(F.count("*").alias("copies"), F.min("vec_id").alias("first"))
    )
    axes = principal_axes(distinct_vectors)
    # Matching vectors are at most this far apart, so they fall in the same or adjacent cells.
    cell_width = math.sqrt(2 * max(1 - threshold + _TOLERANCE, 1e-4))
    nodes = materialize(_assign_tiles(distinct_vectors, axes, cell_width, tile_vectors))
    edges = materialize(
        _compare_tile_pairs(
            nodes, _candidate_tile_pairs(nodes, threshold, cell_width), axes, threshold
        )
    )
    link_counts = edges.groupBy(F.col("b").alias("node")).agg(
        F.sum("n_links").alias("n_links")
    )
    node_stats = nodes.select("digest", "node", "copies", "first").join(
        link_counts, "node", "left"
    )
    labelled = relabel(
        node_stats.withColumn("label", F.col("node")), component_labels(edges)
    )
    component_ids = labelled.groupBy("label").agg(F.min("first").alias("component_id"))
    n_links = (F.zeroifnull("n_links") + F.col("copies") - 1).alias("n_links")
    cluster_info = F.struct("copies", n_links, "component_id").alias("about")
    return adaptive_join(labelled, component_ids, "label").select(
        "digest", cluster_info
    )


def embedding_duplicates(
    embeddings: DataFrame,
    threshold: float = COSINE_THRESHOLD,
    within: str | None = "label",
    tile_vectors: int = TILE_VECTORS,
) -> DataFrame:
    """Match `(vec_id, embedding)` rows whose cosine similarity is at or above `threshold`.

    Adds `n_links` (the number of other rows matched directly), `component_id` (the minimum `vec_id`
    in the connected component) and `kept` (whether that is the row's own id). Rows are compared
    only if their vectors have the same length and, unless `within` is None, that column is equal
    and not null. A vector that is null, empty or zero, or has a null or non-finite element, matches
    nothing. Duplicate rows match each other and get the same result. A row with a null id matches
    like any other, and is kept only if every id in its component is null.

    Identical vectors are compared once. A task holds two tiles at a time and emits counts and
    components instead of pairs, so no single task has to hold a large label or cluster.
    """
    if not -1 <= threshold <= 1:
        raise ValueError(f"a cosine lies from -1 to 1, not at {threshold}")
    key_col = unique_column_name(embeddings, "digest")
    cluster_col = unique_column_name(embeddings, "found")
    vector = F.col("embedding")
    label = F.col(within) if within else F.lit(0)
    is_finite = F.forall(
        vector, lambda value: F.coalesce(F.abs(value) < math.inf, F.lit(False))
    )
    is_valid = (
        label.isNotNull() & is_finite & F.exists(vector, lambda value: value != 0)
    )
    hashes = [
        F.xxhash64(F.lit(salt), label, vector).alias(salt) for salt in ("high", "low")
    ]
    digest = F.struct(F.coalesce(is_valid, F.lit(False)).alias("usable"), *hashes)
    keyed = embeddings.withColumn(key_col, digest)
    scope = F.struct(label.alias("label"), F.size(vector).alias("length")).alias(
        "scope"
    )
    valid_rows = keyed.filter(F.col(key_col).usable)
    vectors = valid_rows.select(
        F.col(key_col).alias("digest"), scope, vector.alias("vector"), "vec_id"
    )
    with shuffle_cleanup(embeddings.sparkSession):
        clusters = materialize_with_cleanup(
            lambda: _cluster_vectors(vectors, threshold, tile_vectors)
        )
    joined = salted_join(
        valid_rows,
        clusters.toDF(key_col, cluster_col),
        key_col,
        count=f"{cluster_col}.copies",
    )
    all_rows = joined.unionByName(
        keyed.filter(~F.col(key_col).usable), allowMissingColumns=True
    )
    component_id = F.when(
        F.col(key_col).usable, F.col(cluster_col).component_id
    ).otherwise(F.col("vec_id"))
    output_columns = {
        "n_links": F.zeroifnull(F.col(cluster_col).n_links),
        "component_id": component_id.cast("long"),
        "kept": component_id.eqNullSafe(F.col("vec_id")),
    }
    return all_rows.withColumns(output_columns).drop(key_col, cluster_col)
