"""Validate incoming rows and number them for id assignment.

Validation runs before numbering, and numbering before conflict resolution. A rejected row
therefore consumes no id, while a row that is later skipped on conflict does.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.operators.constraints import (
    conform_to_schema,
    is_invalid,
    require_valid,
    filter_valid_rows,
)
from rollbook.operators.ordering import NumberedRows, number_arrivals, number_feed
from rollbook.operators.spread import DataDistribution
from rollbook.specs import ORD, TableSpec

log = logging.getLogger(__name__)

BATCH = "batch_id"
RECEIVED_AT = "received_at"


def prepare_valid_rows(
    df: DataFrame,
    spec: TableSpec,
    distribution: DataDistribution | None = None,
    *,
    may_repeat: bool = True,
) -> NumberedRows:
    """Return the valid rows, conformed to the schema and numbered by ``ord``. Each action on them rereads ``df``.

    If ``ord`` is unique, set ``may_repeat=False`` to avoid a shuffle.
    """
    return number_feed(
        conform_to_schema(filter_valid_rows(df, spec), spec),
        distribution or DataDistribution.of(df, [ORD]),
        may_repeat=may_repeat,
    )


def prepare_rows_strict(df: DataFrame, spec: TableSpec) -> NumberedRows:
    """Like :func:`prepare_valid_rows`, but all-or-nothing: raise on any invalid row or undeclared column."""
    if unknown_columns := set(df.columns) - {
        ORD,
        *(field.name for field in spec.fields),
    }:
        raise ValueError(
            f"Table {spec.name} takes no columns {sorted(unknown_columns)}."
        )
    return prepare_valid_rows(
        df, spec, DataDistribution.of(df, [ORD], row_count=require_valid(df, spec))
    )


def profile_batch_distribution(
    df: DataFrame, spec: TableSpec | None = None
) -> DataDistribution:
    """Profile a batched feed's distribution by ``ord``, batch id and, if given, the unique key columns of ``spec``."""
    if spec is None:
        return DataDistribution.of(df, [ORD], [BATCH])
    return DataDistribution.of(
        conform_to_schema(df, spec),
        [ORD],
        [BATCH, *(column for key in spec.unique for column in key)],
    )


def prepare_valid_batches(
    df: DataFrame, spec: TableSpec, distribution: DataDistribution | None = None
) -> NumberedRows:
    """Return the rows of fully valid batches, conformed to the schema and numbered by ``ord``.

    A batch is one client transaction, so all its rows use its earliest ``received_at`` as their load time.
    """
    distribution = distribution or profile_batch_distribution(df)
    valid_batches_df = (
        df.groupBy(BATCH)
        .agg(
            F.min(RECEIVED_AT).alias(RECEIVED_AT),
            F.bool_or(is_invalid(df, spec)).alias("rejected"),
        )
        .filter("NOT rejected")
        .drop("rejected")
    )
    accepted = number_arrivals(
        conform_to_schema(
            apply_batch_timestamps(df, valid_batches_df, spec, distribution), spec
        ),
        distribution,
    )
    log.info(
        "%s: %d rows admitted from a feed of %d deliveries.",
        spec.name,
        accepted.count,
        distribution.row_count,
    )
    return accepted


def apply_batch_timestamps(
    df: DataFrame,
    batches_df: DataFrame,
    spec: TableSpec,
    distribution: DataDistribution,
) -> DataFrame:
    """Keep rows whose batch is in ``batches_df`` and fill missing load-time columns with its ``received_at``."""
    input_columns = df.columns
    missing_columns = [
        field.name
        for field in spec.fields
        if field.defaults_to_load_time and field.name not in input_columns
    ]
    joined_df = distribution.lookup(df.drop(RECEIVED_AT), batches_df, BATCH, "inner")
    return joined_df.withColumns(
        {name: F.col(RECEIVED_AT) for name in missing_columns}
    ).drop(RECEIVED_AT)


def find_rejected_batches(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Return the ids of batches that contain at least one invalid row."""
    return df.filter(is_invalid(df, spec)).select(BATCH).distinct()


def select_valid_batch_rows(
    df: DataFrame,
    spec: TableSpec,
    distribution: DataDistribution,
    columns: Sequence[str],
) -> DataFrame:
    """Select ``ord``, the batch id and the conformed ``columns`` from fully valid batches, without deduplicating."""
    valid_df = distribution.lookup(
        df.select(ORD, BATCH, *columns),
        find_rejected_batches(df, spec),
        BATCH,
        "left_anti",
    )
    return conform_to_schema(valid_df, spec)


def summarize_batches(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Return ``offers``, ``invalid_offers``, ``first_invalid_ord`` and ``load_time`` per deduplicated batch."""
    return (
        df.select(ORD, BATCH, RECEIVED_AT, is_invalid(df, spec).alias("invalid"))
        .distinct()
        .groupBy(BATCH)
        .agg(
            F.expr("count(*) AS offers"),
            F.expr("count_if(invalid) AS invalid_offers"),
            F.expr(f"min(if(invalid, {ORD}, NULL)) AS first_invalid_ord"),
            F.expr(f"min({RECEIVED_AT}) AS load_time"),
        )
    )
