"""Tests for embedding deduplication against brute-force pairwise cosine similarity."""

import math

import numpy as np
import pytest

from reelfolio.llm.embedding_dedup import embedding_duplicates, principal_axes
from tests.llm.brute_force import find_vector_duplicates
from tests.llm.support import (
    MANY_PARTITIONS_CONF,
    collect_and_check_columns,
    add_conflicting_columns,
)
from tests.support import assert_rows_equal, create_df, collect_rows, settings

SCHEMA = "vec_id long, embedding array<double>, label int"
RESULT_COLUMNS = ["vec_id", "n_links", "component_id", "kept"]


@pytest.mark.parametrize(("width", "threshold"), [(24, 0.98), (3, 0.995)])
def test_duplicates_match_brute_force(spark, width, threshold):
    rng = np.random.default_rng(width)
    centroids = rng.normal(size=(40, width)) * np.linspace(0.2, 2, width)
    cluster_ids = np.where(rng.random(700) < 1 / 3, 0, rng.integers(40, size=700))
    vectors = centroids[cluster_ids] + rng.normal(size=(700, width)) * rng.choice(
        [0, 0.1, 0.2], (700, 1)
    )
    rows = [(n, vector.tolist(), int(n % 5 == 0)) for n, vector in enumerate(vectors)]
    with settings(spark, MANY_PARTITIONS_CONF if width == 24 else {}):
        result_df = embedding_duplicates(
            create_df(spark, rows, SCHEMA), threshold, tile_vectors=50
        )
    assert_rows_equal(
        result_df.select(RESULT_COLUMNS), find_vector_duplicates(rows, threshold)
    )


def test_handles_invalid_vectors_edge_cases_and_empty_input(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    rows = [(n, vector, 1) for n, vector in enumerate(invalid_vectors * 2)]
    rows += [(20, [1.0, 1.0], None), (21, [1.0, 1.0], None), (22, [1.0, 1.0], 2)]
    rows += [(30, [1.0, 1.0], 1)] * 2 + [(None, [2.0, 2.1], 1), (None, [-1.0, 1.0], 1)]
    rows += [
        (40, [1.0], 1),
        (41, [3.0], 1),
        (42, [1.0] * 3000, 1),
        (43, [1.1] * 3000, 1),
    ]
    df = add_conflicting_columns(
        create_df(spark, rows, SCHEMA), "KEPT", "vector", "scope"
    )
    actual = [
        tuple(row[name] for name in RESULT_COLUMNS)
        for row in collect_and_check_columns(embedding_duplicates(df))
    ]
    assert_rows_equal(actual, find_vector_duplicates(rows))
    assert collect_rows(embedding_duplicates(df.limit(0))) == []


def test_threshold_is_inclusive_at_any_magnitude_and_labels_can_be_ignored(spark):
    huge, tiny = 2.0**900, 2.0**-900
    rows = [
        (1, [huge, 0.0], 1),
        (2, [3 * tiny, 4 * tiny], None),
        (3, [2.999999, -4.0], 1),
    ]
    result_df = embedding_duplicates(create_df(spark, rows, SCHEMA), 0.6, within=None)
    assert_rows_equal(
        result_df.select(RESULT_COLUMNS),
        [(1, 1, 1, True), (2, 1, 1, False), (3, 0, 3, True)],
    )


def test_principal_axes_are_orthonormal_and_sorted_by_descending_variance(spark):
    vectors = np.random.default_rng(0).normal(size=(500, 4)) * [1, 5, 0.2, 2]
    axes = principal_axes(
        create_df(spark, zip(vectors.tolist()), "vector array<double>")
    )
    assert axes.T @ axes == pytest.approx(np.eye(4))
    assert np.abs(axes).argmax(axis=0).tolist() == [1, 3, 0, 2]
