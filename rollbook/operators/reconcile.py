"""Reconcile a table against exact copies, backups and replicas in other databases."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from rollbook.functions.digests import content_digest
from rollbook.operators.spread import DataDistribution
from rollbook.session import run_concurrently
from rollbook.specs import ID


def checksum(df: DataFrame) -> Row:
    """Compute an order-independent checksum of the rows, including duplicates."""
    return df.agg(content_digest(df.columns)).first()[0]


def find_backup_mismatches(
    table_df: DataFrame, backup_df: DataFrame, diff_cols: Mapping[str, str]
) -> DataFrame:
    """Return one row per id that differs between a table and its backup, with ``problem`` and ``backup_rows``.

    The backup may contain duplicate ids. ``diff_cols`` maps each compared column to an output column,
    which counts the id's backup rows whose value differs from the table's.
    """
    expected_df = table_df.select(ID, F.struct(*diff_cols).alias("_true"))
    mismatch_flags = [
        (
            F.col("_true").isNotNull()
            & ~F.col(column).eqNullSafe(F.col("_true")[column])
        ).alias(name)
        for column, name in diff_cols.items()
    ]
    joined_df = DataDistribution.of(backup_df, keys=[ID]).lookup(
        backup_df, expected_df, ID
    )
    problem_sql = f"""
        CASE WHEN backup_rows = 0 THEN 'not_in_backup'
             WHEN backup_rows = all_rows THEN 'not_in_log'
             WHEN {" + ".join(diff_cols.values())} > 0 THEN 'differs'
             WHEN backup_rows > 1 THEN 'repeated' END AS problem"""
    return (
        joined_df.select(ID, F.lit(True).alias("from_backup"), *mismatch_flags)
        .unionByName(table_df.select(ID), allowMissingColumns=True)
        .groupBy(ID)
        .agg(
            F.count("*").alias("all_rows"),
            F.count("from_backup").alias("backup_rows"),
            *(F.count_if(name).alias(name) for name in diff_cols.values()),
        )
        .selectExpr(ID, problem_sql, "backup_rows", *diff_cols.values())
        .filter("problem IS NOT NULL")
    )


def summarize_drift(
    table_df: DataFrame, replicas_df: DataFrame, source: str, key: str
) -> DataFrame:
    """Summarize drift from the table for each ``source`` in ``replicas_df``, matching on ``id`` and the natural ``key``.

    Each of a source's ``rows`` falls into one category. Existing keys are ``identical``, ``changed``
    or, if the id differs, ``renumbered``; new keys are ``new_id_taken`` or ``new_id_free``.
    ``missing`` counts the table rows whose key is absent from the source.
    """
    non_key_struct = F.struct(
        *(column for column in table_df.columns if column not in (ID, key))
    )
    spread, table_count = run_concurrently(
        table_df.sparkSession,
        lambda: DataDistribution.of(replicas_df, keys=[ID, key]),
        table_df.count,
    )
    joined_by_id_df = spread.lookup(
        replicas_df,
        table_df.select(ID, F.col(key).alias("_key"), non_key_struct.alias("_rest")),
        ID,
    ).select(
        source,
        key,
        (F.col(key) == F.col("_key")).alias("same_key"),
        (non_key_struct == F.col("_rest")).alias("same_rest"),
    )
    # same_key is null when the id does not exist in the table.
    categories = {
        "identical": "same_key AND same_rest",
        "changed": "same_key AND NOT same_rest",
        "renumbered": "holders > 0 AND same_key IS NOT true",
        "new_id_taken": "holders IS NULL AND same_key IS NOT NULL",
        "new_id_free": "holders IS NULL AND same_key IS NULL",
    }
    return (
        spread.lookup(
            joined_by_id_df,
            table_df.groupBy(key).agg(
                F.min(ID).alias("first_id"), F.count("*").alias("holders")
            ),
            key,
        )
        .groupBy(source, "first_id", "holders")
        .agg(
            F.count("*").alias("rows"),
            *(
                F.count_if(F.expr(condition)).alias(name)
                for name, condition in categories.items()
            ),
        )
        .groupBy(source)
        .agg(
            *(F.sum(name).alias(name) for name in ("rows", *categories)),
            F.expr(f"{table_count} - coalesce(sum(holders), 0) AS missing"),
        )
    )
