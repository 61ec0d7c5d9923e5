"""Connected components for graphs of any size and diameter."""

from __future__ import annotations

import itertools
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.operators.spread import DataDistribution, remainder_rows
from rollbook.session import materialize, materialize_counting, rewrite_counting


def group_linked_rows(
    df: DataFrame, key: str, link_columns: Sequence[str]
) -> DataFrame:
    """Group rows that are transitively connected by equal values in any of ``link_columns``. Nulls never match.

    Returns each row's unique bigint ``key``, the minimum key in its ``group``, and the ``group_size``.
    To avoid a pairwise self-join, each value is represented by the lowest-keyed row that has it, and
    each row only adds edges between the representatives of its values.
    """
    distribution = DataDistribution.of(df, keys=link_columns)
    linked_df = df.select(key, *link_columns)
    for column in link_columns:
        representatives_df = df.groupBy(column).agg(
            F.min(key).alias(f"_first_{column}")
        )
        linked_df = distribution.lookup(linked_df, representatives_df, column).drop(
            column
        )
    representative_columns = [f"_first_{column}" for column in link_columns]
    linked_df, row_count = materialize_counting(
        linked_df.withColumn("group", F.least(key, *representative_columns))
    )

    labels_df = connected_components(
        linked_df.select(
            F.col("group").alias("a"),
            F.explode(F.array(*representative_columns)).alias("b"),
        )
    )
    members_df = linked_df.select(key, "group")
    members_df = materialize(
        _relabel(
            members_df,
            "group",
            labels_df,
            DataDistribution.of(members_df, keys=["group"], row_count=row_count),
        )
    )
    groups_df = members_df.groupBy("group").agg(
        F.min(key).alias("lowest"), F.count("*").alias("group_size")
    )
    joined_df = DataDistribution.of(
        members_df, keys=["group"], row_count=row_count
    ).lookup(members_df, groups_df, "group", "inner")
    return joined_df.select(key, F.col("lowest").alias("group"), "group_size")


def connected_components(
    edges_df: DataFrame, remainder: float | None = None
) -> DataFrame:
    """Return (``node``, ``component``) labels for the undirected graph ``edges_df`` (bigint ``a``, ``b``).

    Each component is labelled with one of its nodes. Isolated nodes are omitted.

    The graph is contracted until at most ``remainder`` edges are left: each node merges into the
    node with the lowest hash among itself and its neighbours. Each iteration removes a constant fraction
    of the nodes, even on a long path, so the iteration count is logarithmic (Bögeholz, Brand and
    Todor, "In-database connected component analysis", ICDE 2020).
    """
    contractions = []
    remainder = remainder_rows() if remainder is None else remainder
    for seed in itertools.count():
        materialize_fn = rewrite_counting if contractions else materialize_counting
        edges_df, edge_count = materialize_fn(
            edges_df.filter("a <> b")
            .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
            .distinct()
        )
        if edge_count <= remainder:
            break
        min_hash_endpoint = f"if(xxhash64({seed}, a) < xxhash64({seed}, b), a, b)"
        contraction_df = materialize(
            edges_df.selectExpr(
                "explode(array(a, b)) AS node", f"{min_hash_endpoint} AS choice"
            )
            .groupBy("node")
            .agg(F.expr(f"min_by(choice, xxhash64({seed}, choice)) AS component"))
        )
        contractions.append(contraction_df)
        distribution = DataDistribution.of(
            edges_df, keys=["a", "b"], row_count=edge_count
        )
        edges_df = _relabel(
            _relabel(edges_df, "a", contraction_df, distribution),
            "b",
            contraction_df,
            distribution,
        )

    labels_df = materialize(_label_small_graph(edges_df))
    for contraction_df in reversed(contractions):
        labels_df = materialize(
            _relabel(
                contraction_df,
                "component",
                labels_df,
                DataDistribution.of(contraction_df, keys=["component"]),
            )
        )
    return labels_df


def _relabel(
    df: DataFrame, column: str, labels_df: DataFrame, distribution: DataDistribution
) -> DataFrame:
    """Replace the nodes in ``column`` with their component labels. Unlabelled nodes are unchanged."""
    labelled_df = distribution.lookup(df, labels_df.toDF(column, "_label"), column)
    return labelled_df.withColumn(column, F.coalesce("_label", column)).select(
        *df.columns
    )


def _label_small_graph(edges_df: DataFrame) -> DataFrame:
    """Label a small graph in one task using union-find, linking each edge's higher root to its lower root."""

    def label_components(graph: pa.Table) -> pa.Table:
        nodes, endpoints = np.unique(
            [graph["a"].to_numpy(), graph["b"].to_numpy()], return_inverse=True
        )
        a, b = endpoints.reshape(2, -1)
        root = np.arange(len(nodes))
        while (root[a] != root[b]).any():
            np.minimum.at(
                root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b])
            )
            while (root[root] != root).any():
                root = root[root]
        return pa.table({"node": nodes, "component": nodes[root]})

    return (
        edges_df.withColumn("all", F.lit(0))
        .groupBy("all")
        .applyInArrow(label_components, "node bigint, component bigint")
    )
