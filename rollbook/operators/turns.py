"""First-writer-wins conflict resolution for ordered transactions (turns) that acquire all of their keys or none.

A turn's outcome can depend on a chain of earlier turns, so conflicts are resolved iteratively. Each
pass accepts the turns that are earliest for all of their keys, rejects those that conflict with them,
and removes both. Real feeds shrink about tenfold this way. Long dependency chains do not, so after a
pass with little progress the rest is replayed in order: connected components run in parallel, and
those too large for one task run one range at a time.
"""

from __future__ import annotations

import math
from collections import Counter
from functools import reduce
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rollbook.functions.literals import array_literal
from rollbook.operators.components import connected_components
from rollbook.operators.spread import (
    ROWS_PER_TASK,
    DataDistribution,
    remainder_rows,
    with_bucket_index,
)
from rollbook.session import (
    materialize,
    materialize_counting,
    new_folder,
    rewrite_counting,
)
from rollbook.sources.files import Folder

TURN = "turn"
KEY = "key"

_SLOW_PASS_REMAINING_RATIO = 0.75


def find_rejected_turns(
    claims: DataFrame, claim_count: int, claims_per_task: int = ROWS_PER_TASK
) -> DataFrame:
    """Return the turns that are rejected because an earlier accepted turn holds one of their keys.

    ``claims`` has one (``turn``, ``key``) row for each key that a turn requests, and is read several
    times. Turns are processed in ascending order.
    """
    claims = claims.select(TURN, KEY)
    rejected_dfs = []
    previous_count = math.inf
    while True:
        spread = DataDistribution.of(claims, keys=[TURN, KEY], row_count=claim_count)
        conflicts, count = materialize_counting(
            _find_conflicting_claims(claims, spread)
        )
        if count <= remainder_rows(claims_per_task):
            return reduce(
                DataFrame.union,
                [
                    *rejected_dfs,
                    materialize(
                        _resolve_group_conflicts(_with_single_group(conflicts))
                    ),
                ],
            )
        if count > _SLOW_PASS_REMAINING_RATIO * previous_count:
            return reduce(
                DataFrame.union,
                [
                    *rejected_dfs,
                    _resolve_connected_components(
                        conflicts, count, spread, claims_per_task
                    ),
                ],
            )

        winners = (
            conflicts.groupBy(TURN)
            .agg(F.expr(f"bool_and({TURN} = first) AS won"))
            .filter("won")
            .select(TURN)
        )
        resolved = materialize(_with_rivals(winners, conflicts, spread))
        rejected_dfs.append(resolved.filter("NOT won").select(TURN))
        claims, claim_count = rewrite_counting(
            spread.lookup(conflicts.drop("first"), resolved, TURN, "left_anti")
        )
        previous_count = count


def _find_conflicting_claims(claims: DataFrame, spread: DataDistribution) -> DataFrame:
    """Return the claims on keys requested by multiple turns, with each key's earliest turn as ``first``."""
    turn_bounds = claims.groupBy(KEY).agg(
        F.min(TURN).alias("first"), F.max(TURN).alias("last")
    )
    return spread.lookup(
        claims, turn_bounds.filter("first < last").drop("last"), KEY, "inner"
    )


def _with_rivals(
    winners: DataFrame, claims: DataFrame, spread: DataDistribution
) -> DataFrame:
    """Return (``turn``, ``won``) for ``winners`` and for every turn that conflicts with one of them."""
    key_owners = (
        spread.lookup(claims, winners, TURN, "left_semi")
        .groupBy(KEY)
        .agg(F.min(TURN).alias("holder"))
    )
    return (
        spread.lookup(claims, key_owners, KEY, "inner")
        .selectExpr(TURN, f"{TURN} = holder AS won")
        .distinct()
    )


def _with_single_group(claims: DataFrame) -> DataFrame:
    return claims.withColumn("group", F.lit(0))


def _resolve_connected_components(
    conflicts: DataFrame, count: int, spread: DataDistribution, claims_per_task: int
) -> DataFrame:
    """Return the rejected turns in each connected component (``group``) of turns linked by shared keys."""
    components = connected_components(
        conflicts.selectExpr(f"{TURN} AS a", "first AS b")
    ).toDF(TURN, "group")
    grouped = materialize(
        spread.lookup(conflicts.drop("first"), components, TURN, "inner")
    )
    group_distribution = DataDistribution.of(grouped, keys=["group"], row_count=count)
    large_groups = materialize(
        grouped.groupBy("group").count().filter(F.col("count") > claims_per_task)
    )
    rejected = materialize(
        _resolve_group_conflicts(
            group_distribution.lookup(grouped, large_groups, "group", "left_anti")
        )
    )
    if remaining_count := large_groups.agg(F.sum("count")).first()[0]:
        remaining_claims = group_distribution.lookup(
            grouped, large_groups, "group", "left_semi"
        ).select(TURN, KEY)
        rejected = rejected.union(
            _resolve_ranges_sequentially(
                remaining_claims, math.ceil(remaining_count / claims_per_task), spread
            )
        )
    return rejected


def _resolve_ranges_sequentially(
    claims: DataFrame, num_ranges: int, spread: DataDistribution
) -> DataFrame:
    """Return the rejected turns in long, inherently sequential dependency chains, at a cost linear in their length.

    Claims are written once, partitioned by turn range. Each step reads its range and the acquired keys
    forwarded by earlier steps, then forwards each acquired key to the next range that requests it.
    """
    spark = claims.sparkSession
    folder = Folder(spark, new_folder(spark, "claims"))
    starts = _compute_range_starts(claims, num_ranges)
    bucketed = with_bucket_index(
        claims, TURN, array_literal(starts, "bigint"), len(starts), "step"
    )
    next_step = F.lead("step").over(Window.partitionBy(KEY).orderBy("step"))
    bucketed = bucketed.join(
        bucketed.select(KEY, "step").distinct().withColumn("next", next_step),
        [KEY, "step"],
    )
    bucketed.hint("rebalance", "step").write.parquet(
        f"{folder.path}/claims", partitionBy="step"
    )

    def read_or_empty(name: str, *columns: str) -> DataFrame:
        empty = bucketed.select(*columns).limit(0)
        return (
            spark.read.schema(empty.schema).parquet(f"{folder.path}/{name}")
            if folder.exists(name)
            else empty
        )

    for step in range(len(starts) + 1):
        step_claims = read_or_empty(f"claims/step={step}", TURN, KEY, "next")
        blocked_claims = step_claims.join(
            read_or_empty(f"taken/next={step}", KEY), KEY, "left_semi"
        )
        blocked_turns = blocked_claims.select(TURN).distinct()
        conflicts = _find_conflicting_claims(
            spread.lookup(step_claims, blocked_turns, TURN, "left_anti"), spread
        )
        blocked_turns.union(
            _resolve_group_conflicts(_with_single_group(conflicts))
        ).write.parquet(f"{folder.path}/lost/step={step}")

        accepted_claims = spread.lookup(
            step_claims, read_or_empty(f"lost/step={step}", TURN), TURN, "left_anti"
        )
        acquired_keys = (
            accepted_claims.unionByName(blocked_claims)
            .select(KEY, "next")
            .dropna()
            .distinct()
        )
        acquired_keys.write.parquet(
            f"{folder.path}/taken", mode="append", partitionBy="next"
        )
    return read_or_empty("lost", TURN).select(TURN)


def _compute_range_starts(claims: DataFrame, num_ranges: int) -> list[int]:
    """Return range boundaries. A turn larger than a range gets its own, where it has no conflicts to replay."""
    quantiles = array_literal(
        [index / num_ranges for index in range(1, num_ranges)], "double"
    )
    bound_counts = Counter(
        claims.agg(F.percentile_approx(TURN, quantiles, 100 * num_ranges)).first()[0]
    )
    return sorted(
        {
            *bound_counts,
            *(turn + 1 for turn, count in bound_counts.items() if count > 1),
        }
    )


def _resolve_group_conflicts(claims: DataFrame) -> DataFrame:
    """Process each ``group`` of claims in turn order and return the rejected turns. Group size must be bounded."""

    def resolve_group(group: pa.Table) -> pa.Table:
        sorted_claims = sorted(
            zip(group[TURN].to_pylist(), group[KEY].to_pylist()), key=itemgetter(0)
        )
        acquired_keys, rejected_turns = set(), []
        for turn, turn_claims in groupby(sorted_claims, key=itemgetter(0)):
            requested_keys = {key for _, key in turn_claims}
            if acquired_keys.isdisjoint(requested_keys):
                acquired_keys |= requested_keys
            else:
                rejected_turns.append(turn)
        return pa.table({TURN: pa.array(rejected_turns, pa.int64())})

    # A repartition is not sufficient: after a join on the same key, adaptive execution may optimize it away.
    return (
        claims.select("group", TURN, KEY)
        .groupBy("group")
        .applyInArrow(resolve_group, f"{TURN} bigint")
    )
