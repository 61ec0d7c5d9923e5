"""Validate incoming rows against the constraints in a table spec.

Constraints follow relational database semantics. Required columns reject nulls but allow empty strings.
A string may exceed its maximum length only by trailing spaces, which are truncated. Defaults apply to
missing columns, never to explicit nulls. Keys are compared exactly, and keys containing a null never conflict.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.functions.literals import quoted
from rollbook.functions.times import resolve_load_time
from rollbook.operators.spread import DataDistribution
from rollbook.specs import ID, ORD, TableSpec

REQUIRED = "required"
TOO_LONG = "too_long"
OUT_OF_RANGE = "out_of_range"
WRONG_TYPE = "wrong_type"
UNIQUE = "unique"

_INTEGER_TYPES = ("tinyint", "smallint", "int", "bigint")


class ConstraintViolation(ValueError):
    """Raised when a load is rejected. ``counts`` maps each violated ``(column, rule)`` to its violation count."""

    def __init__(self, table: str, counts: dict[tuple[str, str], int]):
        summary = ", ".join(
            f"{column} {rule}: {count}"
            for (column, rule), count in sorted(counts.items())
        )
        super().__init__(f"Nothing was loaded into {table} ({summary}).")
        self.counts = counts


class _Check(NamedTuple):
    column: str
    rule: str
    broken: str
    measured: str = "NULL"


def _build_checks(df: DataFrame, spec: TableSpec) -> list[_Check]:
    """Build SQL checks for the row-level constraints in ``spec`` that apply to the schema of ``df``."""
    input_types = dict(df.dtypes)
    checks = []
    for field in spec.all_fields if ID in input_types else spec.fields:
        name, value = field.name, quoted(field.name)
        if name not in input_types:
            if field.required and not field.defaults_to_load_time:
                checks.append(_Check(name, REQUIRED, "true"))
            continue
        if field.required:
            checks.append(_Check(name, REQUIRED, f"{value} IS NULL"))
        if field.max_length is not None:
            # Check the byte length first: it needs no string scan and short-circuits for nearly every value.
            is_too_long = f"octet_length({value}) > {field.max_length} AND length(rtrim({value})) > {field.max_length}"
            checks.append(
                _Check(
                    name,
                    TOO_LONG,
                    f"{value} IS NOT NULL AND {is_too_long}",
                    f"length({value})",
                )
            )
        if input_types[name] != field.type:
            cast_fails = (
                f"{value} IS NOT NULL AND try_cast({value} AS {field.type}) IS NULL"
            )
            is_integer = input_types[name] in _INTEGER_TYPES
            checks.append(
                _Check(name, OUT_OF_RANGE, cast_fails, value)
                if is_integer
                else _Check(name, WRONG_TYPE, cast_fails)
            )
    return checks


def _any_check_failed(checks: Sequence[_Check]) -> Column:
    return F.expr(" OR ".join(f"({check.broken})" for check in checks) or "false")


def _build_violations_array(checks: Sequence[_Check]) -> Column:
    def build_violation(check: _Check) -> Column:
        measured = F.expr(f"bigint({check.measured})")
        return F.when(
            F.expr(check.broken),
            F.struct(F.lit(check.column), F.lit(check.rule), measured),
        )

    violations = F.array(*map(build_violation, checks)).cast(
        "array<struct<column_name:string,rule:string,measured:bigint>>"
    )
    return F.array_compact(violations)


def is_invalid(df: DataFrame, spec: TableSpec) -> Column:
    """Return a non-null boolean column that is true for rows violating a required, length or type constraint."""
    return _any_check_failed(_build_checks(df, spec))


def filter_valid_rows(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Return the rows that satisfy all required, length and type constraints."""
    return df.filter(~is_invalid(df, spec))


def filter_invalid_rows(
    df: DataFrame, spec: TableSpec, rules: Collection[str] | None = None
) -> DataFrame:
    """Return the invalid rows unchanged, plus ``broken_rules``: an array of (column_name, rule, measured).

    ``measured`` is the length of an overlong string or the value of an out-of-range integer.
    ``rules`` restricts validation to the given rule types.
    """
    checks = [
        check
        for check in _build_checks(df, spec)
        if rules is None or check.rule in rules
    ]
    return df.filter(_any_check_failed(checks)).withColumn(
        "broken_rules", _build_violations_array(checks)
    )


def find_violations(
    df: DataFrame,
    spec: TableSpec,
    rules: Collection[str] | None = None,
    keep: Sequence[str] = (ORD,),
) -> DataFrame:
    """Return one row per input row and violated rule, with the ``keep`` columns, column_name, rule and measured."""
    return filter_invalid_rows(df, spec, rules).select(*keep, F.inline("broken_rules"))


def require_valid(df: DataFrame, spec: TableSpec) -> int:
    """Return the row count, raising :class:`ConstraintViolation` if a required, length or type check fails."""
    checks = _build_checks(df, spec)
    row_count, *violation_counts = df.selectExpr(
        "count(*)", *(f"count_if({check.broken})" for check in checks)
    ).first()
    if violations := {
        (check.column, check.rule): count
        for check, count in zip(checks, violation_counts)
        if count
    }:
        raise ConstraintViolation(spec.name, violations)
    return row_count


def require_unique(df: DataFrame, existing_df: DataFrame, spec: TableSpec) -> None:
    """Raise :class:`ConstraintViolation` if a unique key in ``df`` is duplicated or already in ``existing_df``."""
    for key in spec.unique:
        combined_df = (
            df.select(*key, F.lit(True).alias("_new"))
            .union(existing_df.select(*key, F.lit(False)))
            .dropna()
        )
        has_conflict = F.expr("count(*) > 1 AND bool_or(_new) AS _collides")
        if (
            conflict_count := combined_df.groupBy(*key)
            .agg(has_conflict)
            .filter("_collides")
            .count()
        ):
            raise ConstraintViolation(
                spec.name, {(", ".join(key), UNIQUE): conflict_count}
            )


def find_key_collisions(
    df: DataFrame, existing_df: DataFrame, key: str, distribution: DataDistribution
) -> DataFrame:
    """Return one row per input row and type of uniqueness violation on the ``key`` column.

    Rule ``repeats_earlier`` includes the key's ``first_ord``, and ``already_stored`` includes the
    existing row's ``stored_id``. Duplicate deliveries of the same ``ord`` are not collisions.
    """
    df = df.select(ORD, key).dropna(subset=[key])
    conflicting_keys_df = (
        df.unionByName(existing_df.select(ID, key), allowMissingColumns=True)
        .groupBy(key)
        .agg(
            F.min(ORD).alias("first_ord"),
            F.max(ORD).alias("last_ord"),
            F.min(ID).alias("stored_id"),
        )
        .filter(
            "first_ord < last_ord OR (first_ord IS NOT NULL AND stored_id IS NOT NULL)"
        )
    )
    rules_sql = f"if({ORD} > first_ord, 'repeats_earlier', NULL), if(stored_id IS NULL, NULL, 'already_stored')"
    return (
        distribution.lookup(df.distinct(), conflicting_keys_df, key, "inner")
        .selectExpr("*", f"explode(array({rules_sql})) AS rule")
        .filter("rule IS NOT NULL")
        .selectExpr(
            ORD,
            "rule",
            quoted(key),
            "if(rule = 'repeats_earlier', first_ord, NULL) AS first_ord",
            "if(rule = 'already_stored', stored_id, NULL) AS stored_id",
        )
    )


def conform_to_schema(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Cast input columns to their declared types and truncate strings to their maximum length. Validate first."""
    input_columns = df.columns
    conformed_columns = {}
    for field in spec.all_fields:
        if field.name in input_columns:
            value = f"try_cast({quoted(field.name)} AS {field.type})"
            if field.max_length is not None:
                value = f"if(octet_length({value}) > {field.max_length}, left({value}, {field.max_length}), {value})"
            conformed_columns[field.name] = F.expr(value)
    return df.withColumns(conformed_columns)


def apply_defaults(
    df: DataFrame, spec: TableSpec, now: datetime | None = None
) -> DataFrame:
    """Add the columns missing from ``df``, using one shared load time where declared and null otherwise."""
    input_columns = df.columns
    missing_fields = [field for field in spec.fields if field.name not in input_columns]
    if not missing_fields:
        return df
    load_time = resolve_load_time(now)
    return df.withColumns(
        {
            field.name: (
                load_time
                if field.defaults_to_load_time
                else F.lit(None).cast(field.type)
            )
            for field in missing_fields
        }
    )
