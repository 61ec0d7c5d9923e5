"""Load rows into a table while enforcing its constraints: insert, skip conflicts, restore and upsert."""

from __future__ import annotations

import itertools
import logging
import random
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime
from time import sleep
from typing import Any

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from rollbook.functions.literals import quoted
from rollbook.operators.admission import prepare_rows_strict
from rollbook.operators.conflicts import drop_conflicts
from rollbook.operators.constraints import apply_defaults, require_unique
from rollbook.operators.ordering import POSITION, NumberedRows, first_per_key
from rollbook.sources.tables import CommitConflict, Part, Table
from rollbook.specs import ID, ORD

log = logging.getLogger(__name__)

# A load is small if it has at most SMALL_LOAD_ROWS rows, so its 8-byte key hashes can be broadcast,
# and is at least SMALL_LOAD_RATIO times smaller than the target table.
SMALL_LOAD_ROWS = 2_000_000
SMALL_LOAD_RATIO = 20
LOOKUP_ROWS = 512
"""Maximum load size, in rows, for which keys are pushed down to the table scan as a filter."""

COMMIT_ATTEMPTS = 50
BACKOFF_SECONDS = 0.05

_LOOKUP_TYPES = ("string", "int", "bigint")
_MAX_IN_LIST_SIZE = 10


@dataclass(frozen=True)
class Load:
    """Result of a committed load."""

    table: Table
    part: Part
    ids_drawn: int

    @property
    def count(self) -> int:
        return self.part.rows

    @property
    def rows(self) -> DataFrame:
        """The written rows, read back with their generated values and their ``ord``."""
        return self.table.read_parts([self.part])


def insert(
    table: Table,
    rows: DataFrame,
    *,
    skip_conflicts: bool = False,
    now: datetime | None = None,
) -> Load:
    """Insert ``rows`` in a single transaction, like ``INSERT [ON CONFLICT DO NOTHING] RETURNING``.

    ``rows`` contains ``ord`` and any table columns except ``id``, in any order. Rows with the same
    ``ord`` are treated as duplicate deliveries. Any invalid row raises
    :class:`~rollbook.operators.constraints.ConstraintViolation` and nothing is written, even if
    that row would have been skipped. Key conflicts fail the same way unless ``skip_conflicts`` is set.

    ``rows`` is evaluated more than once; checkpoint it first if it is expensive or non-deterministic.
    """
    return append_validated(
        table,
        prepare_rows_strict(rows, table.spec),
        skip_conflicts=skip_conflicts,
        now=now,
    )


def upsert(
    table: Table, rows: DataFrame, update: Sequence[str], *, now: datetime | None = None
) -> Load:
    """Like :func:`insert`, but overwrite the ``update`` columns when the key already exists. See :func:`merge`."""
    return merge(table, prepare_rows_strict(rows, table.spec), update, now)


def assign_ids(rows: DataFrame, last_id: int) -> DataFrame:
    """Assign each numbered row an id equal to ``last_id`` plus its position."""
    return rows.withColumn(ID, F.expr(f"{POSITION} + {last_id}L"))


def append_validated(
    table: Table,
    validated: NumberedRows,
    *,
    skip_conflicts: bool = False,
    now: datetime | None = None,
    progress: Mapping[str, Any] | None = None,
) -> Load:
    """Append rows that are already validated and numbered; ``progress`` is committed with them.

    Uses optimistic concurrency: the first writer to commit a key wins. After a commit conflict, a writer
    reserves an id range and reassigns its ids once. Later retries check only concurrently committed keys
    and rewrite only on a key conflict, so frequent small loads do not starve a large one.
    Raises ``CommitConflict`` after ``COMMIT_ATTEMPTS`` failed attempts.
    """
    spec = table.spec
    incoming_df = apply_defaults(validated.rows, table.spec, now)

    def enforce_unique_keys(
        candidates_df: DataFrame, existing_df: DataFrame
    ) -> DataFrame:
        if skip_conflicts:
            return drop_conflicts(candidates_df, existing_df, spec, spec.unique)
        require_unique(candidates_df, existing_df, spec)
        return candidates_df

    checked_version = table.state.version
    last_id = table.last_id
    ids_to_reserve = validated.count
    part = table.stage(
        assign_ids(
            enforce_unique_keys(
                incoming_df, find_conflict_candidates(table, validated)
            ),
            last_id,
        )
    )
    for attempt in itertools.count(1):
        try:
            table.commit([part], ids_drawn=ids_to_reserve, progress=progress)
            log.info(
                "%s: %d rows inserted, %d skipped.",
                spec.name,
                part.rows,
                validated.count - part.rows,
            )
            return Load(table, part, validated.count)
        except CommitConflict as conflict:
            _back_off_and_refresh(table, attempt, conflict)
        staged_df = table.read_parts([part]).withColumn(POSITION, F.col(ID) - last_id)
        needs_ids = ids_to_reserve or _has_id_overlap(
            table, part, table.parts_since(checked_version)
        )
        new_last_id = reserve_ids(table, validated.count) if needs_ids else last_id
        concurrent_parts = table.parts_since(checked_version)
        if _has_key_conflict(table, part, concurrent_parts):
            # A row that now conflicts on one key releases its other keys, so skipped rows must be rechecked.
            candidates_df, existing_df = (
                (incoming_df, table.read())
                if len(spec.unique) > 1
                else (staged_df, table.read_parts(concurrent_parts))
            )
            part = table.stage(
                assign_ids(enforce_unique_keys(candidates_df, existing_df), new_last_id)
            )
        elif new_last_id != last_id:
            part = table.stage(assign_ids(staged_df, new_last_id))
        checked_version = table.state.version
        last_id = new_last_id
        ids_to_reserve = 0


def reserve_ids(table: Table, count: int) -> int:
    """Reserve ``count`` ids in a separate commit and return the id preceding the reserved range."""
    for attempt in itertools.count(1):
        try:
            table.commit(ids_drawn=count)
            return table.last_id - count
        except CommitConflict as conflict:
            _back_off_and_refresh(table, attempt, conflict)


def _back_off_and_refresh(table: Table, attempt: int, conflict: CommitConflict) -> None:
    """Back off with jitter so concurrent writers do not retry in lockstep, then refresh the table state."""
    if attempt >= COMMIT_ATTEMPTS:
        raise conflict
    sleep(random.uniform(0, BACKOFF_SECONDS * attempt))
    table.refresh()


def _has_id_overlap(table: Table, part: Part, other_parts: Sequence[Part]) -> bool:
    """Return whether rows with explicit ids in ``other_parts`` fall within the id range of ``part``."""
    overlapping_parts = [
        p
        for p in other_parts
        if part.rows
        and p.lowest_id <= part.highest_id
        and p.highest_id >= part.lowest_id
    ]
    return (
        bool(overlapping_parts)
        and not table.read_parts(overlapping_parts)
        .filter(F.col(ID).between(part.lowest_id, part.highest_id))
        .isEmpty()
    )


def _has_key_conflict(table: Table, part: Part, other_parts: Sequence[Part]) -> bool:
    other_df = table.read_parts(other_parts)
    other_count = sum(other.rows for other in other_parts)
    return other_count > 0 and any(
        not _prefilter_by_key(
            table.read_parts([part]), part.rows, key, other_df, other_count
        )
        .join(other_df, list(key), "semi")
        .isEmpty()
        for key in table.spec.unique
    )


def find_conflict_candidates(table: Table, validated: NumberedRows) -> DataFrame:
    """Return existing rows that may share a key with the incoming rows. Small loads avoid shuffling the table."""
    if len(table.spec.unique) != 1:
        return table.read()
    return _prefilter_by_key(
        table.read(),
        table.row_count,
        table.spec.unique[0],
        validated.rows,
        validated.count,
    )


def _prefilter_by_key(
    large_df: DataFrame,
    large_count: int,
    key: Sequence[str],
    small_df: DataFrame,
    small_count: int,
) -> DataFrame:
    """Filter ``large_df`` to a superset of the rows that match ``small_df`` on ``key``."""
    if (
        small_count <= LOOKUP_ROWS
        and small_count < large_count
        and dict(small_df.dtypes).get(key[0]) in _LOOKUP_TYPES
    ):
        lookup_values = sorted(
            {value for (value,) in small_df.select(quoted(key[0])).dropna().collect()}
        )
        return large_df.filter(
            _build_in_predicate(F.col(quoted(key[0])), lookup_values)
        )
    if small_count > min(SMALL_LOAD_ROWS, large_count // SMALL_LOAD_RATIO):
        return large_df
    key_hash = F.xxhash64(*map(quoted, key))
    return large_df.join(
        F.broadcast(small_df.select(key_hash.alias("_offered"))),
        key_hash == F.col("_offered"),
        "left_semi",
    )


def _build_in_predicate(column: Column, values: Sequence[Any]) -> Column:
    """Build an OR of short IN lists, since Parquet pushdown checks only the min and max of a long list against its statistics."""
    if len(values) <= _MAX_IN_LIST_SIZE:
        return column.isin(values)
    return _build_in_predicate(
        column, values[: len(values) // 2]
    ) | _build_in_predicate(column, values[len(values) // 2 :])


def restore(table: Table, rows: DataFrame, order: Sequence[str] = (POSITION,)) -> Load:
    """Append valid rows with explicit ids, skipping any that conflict on the id or a unique key.

    Among conflicting rows, the first in ``order`` wins. Tables with unique keys require numbered
    rows and the default ``order``. Later loads allocate ids above the highest restored id.
    """
    spec, existing_df = table.spec, table.read()
    if not spec.unique:
        insert_df = first_per_key(rows, [ID], order).join(
            existing_df.select(ID), ID, "left_anti"
        )
    elif tuple(order) == (POSITION,):
        insert_df = drop_conflicts(rows, existing_df, spec, [(ID,), *spec.unique])
    else:
        raise ValueError(
            f"Table {spec.name} has several keys; number the rows to restore."
        )
    part = table.stage(insert_df)
    table.commit([part])
    log.info("%s: %d rows restored.", spec.name, part.rows)
    return Load(table, part, ids_drawn=0)


def merge(
    table: Table,
    validated: NumberedRows,
    update: Sequence[str],
    now: datetime | None = None,
) -> Load:
    """Insert new keys and overwrite the ``update`` columns of existing ones, like ``ON CONFLICT DO UPDATE``.

    The last row for each key supplies the ``update`` columns; other columns keep their originally
    inserted values. The returned load contains the inserted rows and the rows whose values changed.
    Only table parts that contain a changed row are rewritten.
    """
    spec = table.spec
    if (
        len(spec.unique) != 1
        or spec.is_nullable(spec.unique[0])
        or set(update) & {ID, *spec.unique[0]}
    ):
        raise ValueError(
            "An upsert needs exactly one unique key, of required columns, and cannot update a key."
        )
    key = list(spec.unique[0])
    insert_only_struct = F.struct(
        *(column for column in (*spec.columns, ORD) if column not in (*key, *update))
    )
    update_struct = F.struct(*update)

    incoming_df = assign_ids(apply_defaults(validated.rows, spec, now), table.last_id)
    source_df = incoming_df.groupBy(*key).agg(
        F.min(insert_only_struct).alias("first"),
        F.max_by(update_struct, ID).alias("last"),
    )
    target_df = table.read(*spec.columns, ORD).select(
        *key,
        insert_only_struct.alias("kept"),
        update_struct.alias("old"),
        table.part_folder().alias("folder"),
    )
    observation = Observation()
    changes_part = table.stage(
        source_df.join(target_df, key, "left")
        .filter("NOT last <=> old")
        .observe(observation, F.collect_set("folder").alias("folders"))
        .withColumn("kept", F.coalesce("kept", "first"))
        .select(*key, "kept.*", "last.*")
    )
    stale_parts = [
        part
        for part in table.state.parts
        if changes_part.rows and part.folder in observation.get["folders"]
    ]
    unchanged_df = table.read_parts(stale_parts).join(
        table.read_parts([changes_part]).select(ID), ID, "left_anti"
    )
    table.commit(
        [table.stage(unchanged_df), changes_part] if stale_parts else [changes_part],
        drop=stale_parts,
        ids_drawn=validated.count,
    )
    log.info("%s: %d rows inserted or updated.", spec.name, changes_part.rows)
    return Load(table, changes_part, validated.count)
