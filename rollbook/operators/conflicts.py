"""Resolve unique key conflicts. Existing rows take precedence, followed by the earliest incoming row."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from rollbook.functions.literals import quoted
from rollbook.operators.ordering import POSITION, first_per_key
from rollbook.operators.spread import DataDistribution
from rollbook.operators.turns import KEY, TURN, find_rejected_turns
from rollbook.session import materialize, materialize_counting
from rollbook.specs import TableSpec


def drop_conflicts(
    df: DataFrame,
    existing_df: DataFrame,
    spec: TableSpec,
    keys: Sequence[tuple[str, ...]],
) -> DataFrame:
    """Return the rows that sequential inserts in ``position`` order would add, skipping conflicts on ``keys``."""
    if not keys:
        return df
    if len(keys) > 1:
        return _drop_multi_key_conflicts(df, existing_df, keys)
    key = list(keys[0])
    deduplicated_df = first_per_key(df.dropna(subset=key), key, [POSITION])
    inserts_df = deduplicated_df.join(
        existing_df.select(*key).distinct(), key, "left_anti"
    )
    return (
        inserts_df.unionByName(df.filter(_null_key_predicate(key)))
        if spec.is_nullable(keys[0])
        else inserts_df
    )


def _null_key_predicate(key: Sequence[str]) -> str:
    return " OR ".join(f"{quoted(column)} IS NULL" for column in key)


def _explode_key_values(
    df: DataFrame, keys: Sequence[tuple[str, ...]], *select_exprs: str
) -> DataFrame:
    """Return one row per input row and non-null key, encoded as a string that cannot collide with other keys."""
    dtypes = dict(df.dtypes)

    def to_lossless_string(column: str) -> str:
        value = (
            f"unix_micros({quoted(column)})"
            if dtypes[column] == "timestamp"
            else quoted(column)
        )
        return f"string({value})"

    key_exprs = []
    for index, key in enumerate(keys):
        encoded_key = (
            to_lossless_string(key[0])
            if len(key) == 1
            else f"to_json(array({', '.join(map(to_lossless_string, key))}))"
        )
        key_exprs.append(
            f"if({_null_key_predicate(key)}, NULL, '{index}:' || {encoded_key})"
        )
    return df.selectExpr(
        *select_exprs, f"explode(array({', '.join(key_exprs)})) AS {KEY}"
    ).filter(f"{KEY} IS NOT NULL")


def _drop_multi_key_conflicts(
    df: DataFrame, existing_df: DataFrame, keys: Sequence[tuple[str, ...]]
) -> DataFrame:
    incoming_keys_df = _explode_key_values(df, keys, f"{POSITION} AS {TURN}")
    existing_keys_df = _explode_key_values(existing_df, keys).distinct()
    conflicts_df = materialize(
        DataDistribution.of(incoming_keys_df, keys=[KEY])
        .lookup(incoming_keys_df, existing_keys_df, KEY, "left_semi")
        .select(TURN)
    )
    candidate_keys_df, candidate_count = materialize_counting(
        incoming_keys_df.join(conflicts_df, TURN, "left_anti")
    )
    skipped_df = conflicts_df.union(
        find_rejected_turns(candidate_keys_df, candidate_count)
    )
    return df.join(skipped_df.withColumnRenamed(TURN, POSITION), POSITION, "left_anti")
