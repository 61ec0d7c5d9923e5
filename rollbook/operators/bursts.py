"""Merge overlapping or nearby time spans per key."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rollbook.functions.times import SECONDS_PER_DAY, MICROS_PER_SECOND

_MICROS_PER_DAY = SECONDS_PER_DAY * MICROS_PER_SECOND


def explode_span_days(margin: int = 0) -> Column:
    """Explode a span, padded by ``margin``, into the start of each UTC day it overlaps, in epoch microseconds."""
    start = f"(first - {margin}L)"
    return F.expr(
        f"explode(sequence({start} - pmod({start}, {_MICROS_PER_DAY}L), last + {margin}L, {_MICROS_PER_DAY}L))"
    )


def merge_spans(spans_df: DataFrame, key: str, max_gap: int) -> DataFrame:
    """Merge each key's spans that overlap or are at most ``max_gap`` apart, summing their ``runs``.

    A span is (``key``, ``first``, ``last``, ``runs``), with times and ``max_gap`` in microseconds.

    To limit skew, a task's input for a key is bounded by its time range rather than its row count.
    Spans are pre-aggregated into buckets of length ``max_gap`` and merged within each day. Only those
    near midnight are then merged across days.
    """
    daily_spans_df = spans_df.withColumn("day", explode_span_days()).withColumns(
        {
            "first": F.expr("greatest(first, day)"),
            "last": F.expr(f"least(last, day + {_MICROS_PER_DAY}L)"),
            "runs": F.expr("if(first >= day, runs, 0)"),
        }
    )
    buckets_df = daily_spans_df.groupBy(
        key, "day", F.expr(f"(first - day) div {max(max_gap, 1)}L AS cell")
    ).agg(*_span_aggregates())
    daily_sessions_df = _sessionize_spans(buckets_df, key, "day", max_gap)
    near_midnight = (
        f"first - day <= {max_gap}L OR day + {_MICROS_PER_DAY}L - last <= {max_gap}L"
    )
    tagged_df = daily_sessions_df.withColumn(
        "lane", F.expr(f"if({near_midnight}, NULL, day)")
    )
    return _sessionize_spans(tagged_df, key, "lane", max_gap).select(
        key, "first", "last", "runs"
    )


def _span_aggregates() -> list[Column]:
    return [
        F.expr("min(first) AS first"),
        F.expr("max(last) AS last"),
        F.expr("sum(runs) AS runs"),
    ]


def _sessionize_spans(
    spans_df: DataFrame, key: str, partition_column: str, max_gap: int
) -> DataFrame:
    window = Window.partitionBy(key, partition_column).orderBy("first")
    session_cutoff = (
        F.max("last").over(window.rowsBetween(Window.unboundedPreceding, -1)) + max_gap
    )
    return (
        spans_df.withColumn("opens", F.col("first") > session_cutoff)
        .withColumn("burst", F.count_if("opens").over(window))
        .groupBy(key, partition_column, "burst")
        .agg(*_span_aggregates())
    )
