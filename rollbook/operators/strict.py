"""Atomic batch inserts, where any unique-key violation rolls back the whole batch."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.operators.admission import (
    BATCH,
    RECEIVED_AT,
    profile_batch_distribution,
    apply_batch_timestamps,
)
from rollbook.operators.constraints import apply_defaults, conform_to_schema, is_invalid
from rollbook.operators.loading import assign_ids
from rollbook.operators.ordering import number_arrivals
from rollbook.operators.spread import DataDistribution
from rollbook.operators.turns import KEY, TURN, find_rejected_turns
from rollbook.session import materialize, materialize_counting
from rollbook.sources.tables import Table
from rollbook.specs import ORD

# Batch status based only on the batch itself and the stored rows, ignoring conflicts between batches.
_BATCH_VERDICT_SQL = """
    CASE WHEN bool_or(invalid) THEN 'invalid'
         WHEN max(offers) > 1 THEN 'repeat_in_batch'
         WHEN bool_or(stored) THEN 'already_stored'
         ELSE 'committed' END AS verdict"""


def insert_batches_strictly(
    table: Table, df: DataFrame, distribution: DataDistribution | None = None
) -> DataFrame:
    """Process batches in order of their first row, append those that commit, and return each batch's status.

    A batch is rejected if it is 'invalid', contains a duplicate key ('repeat_in_batch'), or contains a key
    that is 'already_stored' or 'taken' by an earlier committed batch. In the last case, ``blocked_by``
    identifies the first such batch. A rejected batch reserves no keys, which may let a later one commit.
    """
    spec, key = table.spec, table.spec.natural_key()
    distribution = distribution or profile_batch_distribution(df, spec)
    df = conform_to_schema(df.withColumn("invalid", is_invalid(df, spec)), spec)

    claims, batches = _validate_batches_independently(
        df, table.read(key).distinct(), key, distribution
    )
    candidates = batches.filter("verdict = 'committed'")
    claims, claim_count = materialize_counting(
        distribution.lookup(claims, candidates.select(BATCH, TURN), BATCH, "inner")
    )
    rejected = find_rejected_turns(claims.withColumnRenamed(key, KEY), claim_count)
    committed = candidates.join(rejected, TURN, "left_anti").select(BATCH, RECEIVED_AT)

    accepted = number_arrivals(
        apply_batch_timestamps(df.drop("invalid"), committed, spec, distribution),
        distribution,
    )
    staged_part = table.stage(
        assign_ids(apply_defaults(accepted.rows, spec), table.last_id)
    )
    table.commit([staged_part], ids_drawn=accepted.count)

    return batches.join(
        _find_first_blocking_batches(claims, committed, key, distribution),
        BATCH,
        "left",
    ).selectExpr(
        BATCH,
        "if(blocked_by IS NULL, verdict, 'taken') AS verdict",
        "offers",
        "blocked_by",
    )


def _validate_batches_independently(
    df: DataFrame, stored_keys: DataFrame, key: str, distribution: DataDistribution
) -> tuple[DataFrame, DataFrame]:
    """Return the (batch, key) pairs, and each batch's processing order and status when validated in isolation."""
    min_aggs = [F.min(TURN).alias(TURN), F.min(RECEIVED_AT).alias(RECEIVED_AT)]
    claims = (
        df.select(F.col(ORD).alias(TURN), BATCH, key, "invalid", RECEIVED_AT)
        .distinct()
        .groupBy(BATCH, key)
        .agg(
            F.count("*").alias("offers"),
            F.bool_or("invalid").alias("invalid"),
            *min_aggs,
        )
    )
    claims = materialize(
        distribution.lookup(claims, stored_keys.withColumn("stored", F.lit(True)), key)
    )
    batches = claims.groupBy(BATCH).agg(
        F.expr(_BATCH_VERDICT_SQL), F.sum("offers").alias("offers"), *min_aggs
    )
    return claims.select(BATCH, key), materialize(batches)


def _find_first_blocking_batches(
    claims: DataFrame, committed: DataFrame, key: str, distribution: DataDistribution
) -> DataFrame:
    """For each batch that conflicts with earlier committed batches, return the first of them as ``blocked_by``."""
    committed_claims = distribution.lookup(
        claims, committed.select(BATCH), BATCH, "left_semi"
    )
    key_owners = committed_claims.select(
        key, F.col(TURN).alias("held_at"), F.col(BATCH).alias("holder")
    )
    return (
        distribution.lookup(claims, key_owners, key, "inner")
        .filter(f"held_at < {TURN}")
        .groupBy(BATCH)
        .agg(F.min_by("holder", "held_at").alias("blocked_by"))
    )
