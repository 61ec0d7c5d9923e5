"""Simulate a batched load that skips conflicts, without writing to the table."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.operators.admission import (
    BATCH,
    profile_batch_distribution,
    find_rejected_batches,
)
from rollbook.operators.constraints import conform_to_schema, is_invalid
from rollbook.operators.loading import assign_ids
from rollbook.operators.ordering import number_accepted
from rollbook.operators.spread import DataDistribution
from rollbook.session import run_concurrently
from rollbook.specs import ID, ORD, TableSpec


@dataclass(frozen=True)
class DryRun:
    """A validated, numbered feed. ``drawn`` holds rows assigned an ``id``; ``refused`` holds rejected rows."""

    drawn: DataFrame
    refused: DataFrame
    stored: DataFrame
    key: str
    spread: DataDistribution

    @classmethod
    def of(
        cls,
        df: DataFrame,
        existing_df: DataFrame,
        spec: TableSpec,
        last_id: int | None = None,
    ) -> DryRun:
        """Simulate loading ``df`` into ``existing_df``. Ids start after ``last_id`` (default: the max existing id)."""
        key = spec.natural_key()

        def resolve_last_id() -> int:
            return (
                (existing_df.agg(F.max(ID)).first()[0] or 0)
                if last_id is None
                else last_id
            )

        distribution, id_offset = run_concurrently(
            df.sparkSession,
            lambda: profile_batch_distribution(df, spec),
            resolve_last_id,
        )
        validated_df = conform_to_schema(
            df.select(ORD, BATCH, key, is_invalid(df, spec).alias("invalid")), spec
        )
        flagged_df = distribution.lookup(
            validated_df,
            find_rejected_batches(df, spec).withColumn("rejected", F.lit(True)),
            BATCH,
        )
        accepted, rejected_df = number_accepted(
            flagged_df, distribution, F.isnull("rejected")
        )
        return cls(
            assign_ids(accepted.rows, id_offset).select(ORD, BATCH, key, ID),
            rejected_df,
            existing_df,
            key,
            distribution,
        )

    def row_outcomes(self) -> DataFrame:
        """Return each row's ``outcome``, assigned ``drawn_id``, and the ``holder_id`` owning its key after the load.

        Rejected rows are 'invalid' or 'rejected_with_batch' and have null ids. All other rows are
        'already_stored', 'repeat' (same key as an earlier row) or 'inserted'.
        """
        key_owners_df = (
            self.stored.select(self.key, ID, F.lit(True).alias("stored"))
            .union(self.drawn.select(self.key, ID, F.lit(False)))
            .groupBy(self.key)
            .agg(F.min(ID).alias("holder_id"), F.bool_or("stored").alias("stored"))
        )
        outcome = f"CASE WHEN stored THEN 'already_stored' WHEN holder_id < {ID} THEN 'repeat' ELSE 'inserted' END"
        accepted_df = self.spread.lookup(
            self.drawn, key_owners_df, self.key
        ).selectExpr(
            ORD, BATCH, f"{outcome} AS outcome", f"{ID} AS drawn_id", "holder_id"
        )
        rejected_df = self.refused.selectExpr(
            ORD, BATCH, "if(invalid, 'invalid', 'rejected_with_batch') AS outcome"
        )
        return accepted_df.unionByName(rejected_df, allowMissingColumns=True)

    def batch_outcomes(self) -> DataFrame:
        """Return each batch's ``verdict``, validation failures, inserted and skipped row counts, and id range."""
        inserted_df = (
            self.drawn.groupBy(self.key)
            .agg(F.min_by(BATCH, ID).alias(BATCH))
            .join(self.stored.select(self.key).distinct(), self.key, "left_anti")
            .select(BATCH, F.lit(True).alias("is_insert"))
        )
        return (
            self.drawn.select(ORD, BATCH, ID)
            .unionByName(
                self.refused.select(ORD, BATCH, "invalid"), allowMissingColumns=True
            )
            .unionByName(inserted_df, allowMissingColumns=True)
            .groupBy(BATCH)
            .agg(
                F.expr("if(bool_or(invalid), 'rejected', 'committed') AS verdict"),
                F.expr(f"count({ORD}) AS offers"),
                F.expr("count_if(invalid) AS invalid_offers"),
                F.expr(f"min(if(invalid, {ORD}, NULL)) AS first_invalid_ord"),
                F.expr("count(is_insert) AS inserted"),
                F.expr(f"count({ID}) - count(is_insert) AS skipped"),
                F.expr(f"min({ID}) AS first_id"),
                F.expr(f"max({ID}) AS last_id"),
            )
        )
