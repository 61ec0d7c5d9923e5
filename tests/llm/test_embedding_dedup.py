import math

import numpy as np
import pyarrow as pa
import pytest

from rollbook.llm import jobs
from rollbook.llm.cover_tree import (
    DISTANCE_TOLERANCE,
    CoverTree,
    Level,
    find_similar_spans,
    normalize_vectors,
)
from rollbook.llm.embedding_dedup import find_embedding_duplicates
from tests.llm.brute_force import cluster_by_cosine
from tests.llm.samples import columns, with_doc_ids, with_clashing_columns
from tests.support import assert_rows_equal


def embeddings(spark, rows):
    schema = pa.schema({"vec_id": pa.int64(), "embedding": pa.list_(pa.float64())})
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return with_clashing_columns(spark.createDataFrame(table).coalesce(2))


def generate_clustered_vectors(seed, count, dimensions):
    """Generate vectors around a few centroids: exact duplicates, near and distant neighbours, and outliers."""
    rng = np.random.default_rng(seed)
    centroids = rng.normal(size=(8, dimensions))[rng.integers(8, size=count)]
    return centroids + rng.normal(size=(count, dimensions)) * rng.choice(
        [0, 1e-9, 0.05, 0.3, 3], size=(count, 1)
    )


@pytest.mark.parametrize("dimensions", [2, 5, 64])
@pytest.mark.parametrize("threshold", [0.0, 0.9, 0.999])
def test_traversal_emits_only_similar_pairs_exactly_once(dimensions, threshold):
    parts = np.split(generate_clustered_vectors(1, 700, dimensions), [400])
    left, right = (CoverTree.build(np.arange(len(part)), part) for part in parts)
    pair_counts = np.zeros((400, 300), int)
    for left_spans, right_spans in find_similar_spans(left, right, threshold):
        for left_span, right_span in zip(left_spans.T, right_spans.T):
            pair_counts[slice(*left_span), slice(*right_span)] += 1
    assert (
        pair_counts
        == (
            normalize_vectors(left.vectors) @ normalize_vectors(right.vectors).T
            >= threshold
        )
    ).all()


def test_levels_are_nested_and_radii_halve():
    tree = CoverTree.build(np.arange(500), generate_clustered_vectors(2, 500, 4))
    levels = tree.levels(tree.first_level.max() + 1)
    assert len(levels[0].radii) == 1 and len(levels[-1].radii) == 500
    for depth, (level, child_level) in enumerate(zip(levels, levels[1:])):
        assert level.radii.max() <= 2 / 2**depth + DISTANCE_TOLERANCE
        assert set(level.bounds) <= set(child_level.bounds)


def test_traversal_prunes_fully_matching_and_non_matching_subtrees(monkeypatch):
    visited_counts = []
    original_centres = Level.centres
    monkeypatch.setattr(
        Level,
        "centres",
        lambda self, nodes: visited_counts.append(len(nodes))
        or original_centres(self, nodes),
    )
    vectors = np.eye(10)[np.arange(2_000) % 10] + np.random.default_rng(3).normal(
        0, 0.01, (2_000, 10)
    )
    tree = CoverTree.build(np.arange(2_000), vectors)
    assert sum(spans.shape[1] for spans, _ in find_similar_spans(tree, tree, 0.9)) == 10
    assert max(visited_counts) == 10


def test_job_matches_brute_force(spark, supplied, table):
    expected = cluster_by_cosine(columns(table("embeddings"), "vec_id", "embedding"))
    assert_rows_equal(jobs.near_duplicate_embeddings(spark, supplied.path), expected)


def test_handles_many_cells_with_skew_and_mixed_dimensions(spark):
    rows = with_doc_ids(
        [
            *generate_clustered_vectors(4, 500, 3).tolist(),
            *generate_clustered_vectors(5, 200, 32).tolist(),
            *[[1.0, 2.0, 3.0]] * 300,
        ]
    )
    assert_rows_equal(
        find_embedding_duplicates(embeddings(spark, rows), 0.97, cell_vectors=50),
        cluster_by_cosine(rows, 0.97),
    )


def test_handles_edge_case_vectors_and_threshold_boundary(spark):
    invalid_vectors = [
        None,
        [],
        [0.0] * 4,
        [1.0, None, 0.0, 0.0],
        [math.nan, 1.0, 0.0, 0.0],
        [-math.inf, 0.0, 0.0, 0.0],
    ]
    valid_vectors = [
        [1.0, 0.0, 0.0, 0.0],
        [9.0, 3.0, 3.0, 1.0],
        [1.0, 0.0],
        [0.0, 0.0, 0.0, 5.0],
    ]
    rows = list(enumerate(valid_vectors + invalid_vectors * 2))
    rows += [rows[3], (None, [3.0, 0.0]), (None, None), (50, [0.5] * 5_000)]
    expected = cluster_by_cosine(rows)
    assert expected[1] == (1, 1, 0, False)
    extreme_rows = [(60, [1e300, 1e300, 0.0]), (61, [1e-300, 1e-300, 0.0])]
    result = find_embedding_duplicates(embeddings(spark, rows + extreme_rows))
    assert_rows_equal(result, [*expected, (60, 1, 60, True), (61, 1, 60, False)])


def test_empty_input(spark):
    assert_rows_equal(find_embedding_duplicates(embeddings(spark, [])), [])
