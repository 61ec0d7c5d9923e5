"""Exact column profiles."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.functions.literals import array_literal, quoted


def profile_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per column with its null, empty, distinct and duplicate counts, min/max length and mode.

    All columns are cast to string and profiled in one pass. Ties for the mode resolve to the lowest value.
    """
    string_casts = ", ".join(f"string({quoted(column)})" for column in columns)
    value_counts_df = (
        df.selectExpr(f"posexplode(array({string_casts})) AS (index, value)")
        .groupBy("index", "value")
        .count()
    )
    # Add a zero-count null per column so that every column gets a row even if the input is empty.
    placeholders_df = df.sparkSession.range(
        0, len(columns), numPartitions=1
    ).selectExpr("int(id)", "NULL", "0")
    return (
        value_counts_df.union(placeholders_df)
        .groupBy("index")
        .agg(
            F.expr("sum(count) AS rows"),
            F.expr("sum(if(value IS NULL, count, 0)) AS nulls"),
            F.expr("sum(if(value = '', count, 0)) AS empties"),
            F.expr("count(value) AS distinct_values"),
            F.expr("count_if(value IS NOT NULL AND count > 1) AS repeated_values"),
            F.expr("min(length(value)) AS min_length"),
            F.expr("max(length(value)) AS max_length"),
            F.expr(
                "min(if(value IS NULL, NULL, struct(-count AS rarity, value))) AS top"
            ),
        )
        .select(
            F.get(array_literal(columns, "string"), "index").alias("column_name"),
            "*",
            F.expr("top.value AS top_value"),
            F.expr("coalesce(-top.rarity, 0) AS top_count"),
        )
        .drop("index", "top")
    )
