"""Embedding near-duplicate detection: a cosine similarity self-join using dual cover tree traversal.

The top level of the tree is an epsilon-net over a bounded sample, and each vector is assigned to the
*region* of its nearest centre. Regions are split into cells of bounded size, with one cover tree per
cell. Region pairs that cannot match given their actual radii are pruned; the remaining trees are
traversed pairwise, two per task. The sample only affects partitioning, so the result is exact.

Pruning effectiveness depends on the data. For uniformly distributed high-dimensional vectors, few
node pairs can be pruned, and the join degrades to blocked matrix products with quadratic cost.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.llm.corpus import (
    sample_by_hash,
    checkpoint_and_cleanup,
    checkpoint_with_metric,
)
from rollbook.llm.cover_tree import (
    DISTANCE_TOLERANCE,
    CoverTree,
    find_similar_spans,
    cosine_to_euclidean,
    build_epsilon_net,
    normalize_vectors,
)
from rollbook.llm.link_classes import LINK_SUMMARY_SCHEMA, assign_components

VECTORS_PER_CELL = 8_192
SAMPLE_SIZE = 4_096
MAX_REGIONS = 1_024

Centres = dict[int, np.ndarray]
"""Region centres, keyed by vector dimension."""


def find_embedding_duplicates(
    embeddings: DataFrame, threshold: float = 0.9, cell_vectors: int = VECTORS_PER_CELL
) -> DataFrame:
    """Link rows (``vec_id``, ``embedding``) whose double-precision cosine similarity is at least ``threshold``.

    Returns one row per input row with ``vec_id``, ``n_links`` (the number of other rows linked directly),
    ``component_id`` (the minimum id in its connected component) and ``kept`` (true if the two ids are equal).

    Vectors that are null, empty or zero, or contain a null or non-finite value, have no links.
    Vectors of different dimensions never match. The threshold is inclusive, and duplicate rows link to
    each other. Rows with a null id are linked normally, but never supply a component id and are not kept.
    Extra columns are ignored, and empty input produces empty output.
    """
    if not -1 < threshold <= 1:
        raise ValueError("The threshold must be above -1 and at most 1.")
    is_float32 = embeddings.select("embedding").dtypes[0][1] == "array<float>"
    vector = F.col("embedding").cast("array<float>" if is_float32 else "array<double>")
    is_valid = F.forall(vector, lambda value: F.abs(value) < math.inf) & F.exists(
        vector, lambda value: value != 0
    )
    indexed_df = embeddings.select(
        F.monotonically_increasing_id().alias("node"),
        F.col("vec_id").cast("bigint"),
        F.when(is_valid, vector).alias("vector"),
    )
    nodes_df, valid_count = checkpoint_with_metric(indexed_df, F.count("vector"))
    vectors_df = nodes_df.filter("vector IS NOT NULL").drop("vec_id")

    centres = _choose_centres(
        vectors_df, min(math.ceil(valid_count / cell_vectors), MAX_REGIONS)
    )
    assigned_df = vectors_df.mapInArrow(
        partial(_assign_regions, centres),
        f"{vectors_df.schema.toDDL()}, region bigint, offset double",
    )
    summaries = _build_cell_pairs(
        checkpoint_and_cleanup(assigned_df), centres, threshold, cell_vectors
    ).groupBy("low", "high")
    summaries = summaries.applyInArrow(
        lambda cells: _summarize_cell_links(threshold, cells), LINK_SUMMARY_SCHEMA
    )
    return assign_components(nodes_df.drop("vector"), summaries, "vec_id").selectExpr(
        "vec_id", "n_links", "component_id", "(vec_id = component_id) IS TRUE AS kept"
    )


def _group_by_dimension(vectors: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield a row mask and the matrix of matching vectors for each distinct dimension."""
    dims = pc.list_value_length(vectors).to_numpy()
    for dim in np.unique(dims):
        yield dims == dim, pc.list_flatten(
            vectors.filter(dims == dim)
        ).to_numpy().reshape(-1, dim)


def _choose_centres(vectors_df: DataFrame, max_centres: int) -> Centres:
    """Choose centres from a sample, halving the epsilon-net radius while it yields at most ``max_centres``."""
    centres = {}
    for _, sample in _group_by_dimension(
        sample_by_hash(vectors_df, "node", SAMPLE_SIZE).toArrow()["vector"]
    ):
        points = normalize_vectors(sample)
        centre_indices = [0]
        radius = 1.0
        while (
            radius > DISTANCE_TOLERANCE
            and len(candidates := np.unique(build_epsilon_net(points, radius)))
            <= max_centres
        ):
            centre_indices, radius = candidates, radius / 2
        centres[points.shape[1]] = points[centre_indices]
    return centres


def _assign_regions(
    centres: Centres, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Add each vector's region and distance to its centre. A dimension missing from the sample gets one region."""
    for batch in batches:
        regions = np.zeros(len(batch), np.int64)
        distances = np.zeros(len(batch))
        for mask, vectors in _group_by_dimension(batch["vector"]):
            dim = vectors.shape[1]
            cosines = normalize_vectors(vectors) @ centres.get(dim, np.eye(1, dim)).T
            regions[mask], distances[mask] = dim * MAX_REGIONS + cosines.argmax(
                1
            ), cosine_to_euclidean(cosines.max(1))
        yield batch.append_column("region", pa.array(regions)).append_column(
            "offset", pa.array(distances)
        )


def _build_cell_pairs(
    assigned_df: DataFrame, centres: Centres, threshold: float, cell_vectors: int
) -> DataFrame:
    """Build each cell's ``tree`` and replicate it to each of its candidate cell pairs (``low``, ``high``)."""
    region_stats = sorted(
        assigned_df.groupBy("region")
        .agg(F.max("offset"), F.ceil(F.count("*") / cell_vectors))
        .collect()
    )
    cells_by_region, next_cell = {}, 0
    for region, _, num_cells in region_stats:
        cells_by_region[region], next_cell = (
            range(next_cell, next_cell + num_cells),
            next_cell + num_cells,
        )
    centre_distances = {
        dim: cosine_to_euclidean(points @ points.T) for dim, points in centres.items()
    }
    max_distance = cosine_to_euclidean(threshold) + DISTANCE_TOLERANCE

    def is_candidate_pair(region: int, other: int, radius_sum: float) -> bool:
        (dim, centre), (other_dim, other_centre) = divmod(region, MAX_REGIONS), divmod(
            other, MAX_REGIONS
        )
        return (
            region == other
            or dim == other_dim
            and centre_distances[dim][centre, other_centre] <= max_distance + radius_sum
        )

    def build_cell_tree(key: tuple[pa.Scalar, ...], members: pa.Table) -> pa.Table:
        region, cell = (scalar.as_py() for scalar in key)
        radius = next(radius for other, radius, _ in region_stats if other == region)
        candidate_regions = [
            other
            for other, other_radius, _ in region_stats
            if is_candidate_pair(region, other, radius + other_radius)
        ]
        candidate_cells = [
            candidate
            for other in candidate_regions
            for candidate in cells_by_region[other]
        ]
        members = members.sort_by("node")
        ((_, vectors),) = _group_by_dimension(members["vector"])
        tree = CoverTree.build(members["node"].to_numpy(), vectors)
        return pa.table(
            {"cell": [cell], "partners": [candidate_cells], "tree": [tree.to_bytes()]}
        )

    layout = [
        {"region": region, "first": cells.start, "cells": len(cells)}
        for region, cells in cells_by_region.items()
    ]
    layout = pa.Table.from_pylist(
        layout, pa.schema(dict.fromkeys(("region", "first", "cells"), pa.int64()))
    )
    trees_df = (
        assigned_df.join(
            F.broadcast(assigned_df.sparkSession.createDataFrame(layout)), "region"
        )
        .selectExpr(
            "region", "first + pmod(xxhash64(node), cells) AS cell", "node", "vector"
        )
        .groupBy("region", "cell")
        .applyInArrow(
            build_cell_tree, "cell bigint, partners array<bigint>, tree binary"
        )
    )
    replicated_df = trees_df.select(
        "cell", "tree", F.explode("partners").alias("partner")
    )
    return replicated_df.selectExpr(
        "least(cell, partner) AS low", "greatest(cell, partner) AS high", "cell", "tree"
    )


def _summarize_cell_links(threshold: float, cells: pa.Table) -> pa.Table:
    """Aggregate the links between two cells, or within one, without materializing the pairs."""
    trees = [
        CoverTree.from_bytes(tree) for tree in cells.sort_by("cell")["tree"].to_pylist()
    ]
    nodes = np.concatenate([tree.ids for tree in trees])
    link_deltas = np.zeros(len(nodes) + 1, np.int64)
    roots = np.arange(len(nodes))
    span_stops = roots + 1
    for spans, matched_spans in find_similar_spans(trees[0], trees[-1], threshold):
        matched_spans = matched_spans + len(nodes) - len(trees[-1].ids)
        # Within one cell, each pair is reported in both directions.
        for (starts, stops), other in ((spans, matched_spans), (matched_spans, spans))[
            : len(trees)
        ]:
            np.add.at(link_deltas, starts, other[1] - other[0])
            np.subtract.at(link_deltas, stops, other[1] - other[0])
            np.maximum.at(span_stops, starts, stops)
        roots = _union_roots(roots, spans[0], matched_spans[0])
    # All vectors in a span are transitively connected through the span it matched.
    connected_to_next = np.flatnonzero(
        np.maximum.accumulate(span_stops) > np.arange(len(nodes)) + 1
    )
    roots = _union_roots(roots, connected_to_next, connected_to_next + 1)
    link_counts = np.cumsum(link_deltas[:-1]) - (len(trees) == 1)
    has_links = link_counts > 0
    return pa.table(
        {
            "node": nodes[has_links],
            "root": nodes[roots[has_links]],
            "n_links": link_counts[has_links],
        }
    )


def _union_roots(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge each pair's components with a vectorized union-find, keeping the lower root."""
    while (unmerged := roots[left] != roots[right]).any():
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots
