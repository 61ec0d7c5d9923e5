"""Merge per-task link summaries and assign each row to a connected component."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.llm.corpus import lookup, checkpoint_and_cleanup
from rollbook.operators.components import connected_components

LINK_SUMMARY_SCHEMA = "node bigint, root bigint, n_links bigint"
"""Per-node summary that tasks emit instead of pairs: a node in the same component, and the link count."""


def assign_components(
    members_df: DataFrame, summaries_df: DataFrame, id_column: str
) -> DataFrame:
    """Replace each member's ``node`` with ``n_links`` and ``component_id``, the minimum id in its component."""
    summaries_df = checkpoint_and_cleanup(summaries_df)
    components_df = connected_components(
        summaries_df.selectExpr("node AS a", "root AS b")
    )
    node_stats_df = (
        summaries_df.groupBy("node")
        .agg(F.sum("n_links").alias("n_links"))
        .join(components_df, "node", "left")
    )
    labelled_df = lookup(members_df, node_stats_df, "node").withColumn(
        "component", F.coalesce("component", "node")
    )
    labelled_df = checkpoint_and_cleanup(
        labelled_df.fillna(0, ["n_links"]).drop("node")
    )
    component_ids_df = labelled_df.groupBy("component").agg(
        F.min(id_column).alias("component_id")
    )
    return lookup(labelled_df, component_ids_df, "component", "inner").drop("component")
