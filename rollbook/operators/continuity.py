"""Detect id gaps and timestamps that are out of order relative to their ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.operators.ordering import with_preceding_max
from rollbook.specs import ID


def _select_ids_and_micros(df: DataFrame, time_column: str) -> DataFrame:
    return df.select(ID, F.unix_micros(time_column).alias("micros"))


def find_id_gaps(df: DataFrame, time_column: str) -> DataFrame:
    """Return each range of missing ids between two existing rows, with the timestamps of those rows."""
    return (
        with_preceding_max(
            _select_ids_and_micros(df, time_column), ID, [ID, "micros"], "previous"
        )
        .filter("previous.id + 1 < id")
        .selectExpr(
            "previous.id + 1 AS first_missing",
            "id - 1 AS last_missing",
            "id - 1 - previous.id AS missing_ids",
            "timestamp_micros(previous.micros) AS time_before",
            "timestamp_micros(micros) AS time_after",
        )
    )


def find_out_of_order_rows(df: DataFrame, time_column: str) -> DataFrame:
    """Return rows whose timestamp is earlier than the maximum over all lower ids, along with that maximum."""
    return (
        with_preceding_max(
            _select_ids_and_micros(df, time_column), ID, ["micros"], "newest"
        )
        .filter("micros < newest.micros")
        .select(
            ID,
            F.timestamp_micros("micros").alias(time_column),
            F.timestamp_micros("newest.micros").alias("newest_before"),
            F.expr("newest.micros - micros AS behind_micros"),
        )
    )
