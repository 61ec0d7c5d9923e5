"""A merge-on-read table whose upsert cost scales with the number of changes rather than the table size."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import replace
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rollbook.sources.tables import MAX_PARTS, Location, Table
from rollbook.specs import TableSpec

TOMBSTONE = "_removed"

_VERSION = "_version"


class KeyedTable:
    """Holds the latest row per key. Changes are appended, then compacted once there are ``MAX_PARTS`` parts."""

    def __init__(self, table: Table):
        self.table = table
        self._key = [column for column in table.spec.unique[0] if column != _VERSION]
        self._columns = [
            column
            for column in table.spec.columns
            if column not in (_VERSION, TOMBSTONE)
        ]

    @classmethod
    def create(
        cls, location: Location, name: str, schema: str, key: Sequence[str]
    ) -> KeyedTable:
        """Create the table if it does not exist."""
        changelog_spec = TableSpec.plain(
            name,
            StructType.fromDDL(f"{schema}, {_VERSION} bigint, {TOMBSTONE} boolean"),
        )
        return cls(location.create(replace(changelog_spec, unique=((*key, _VERSION),))))

    def upsert(
        self, changes: DataFrame, progress: Mapping[str, Any] | None = None
    ) -> None:
        """Commit ``changes``, which must have one row per key. A tombstone (``_removed`` is true) deletes its key."""
        if len(self.table.state.parts) >= MAX_PARTS:
            self.table.replace(self._stamped(self.read()))
        self.table.append(self._stamped(changes), progress)

    def read(
        self, prefilter: Callable[[DataFrame], DataFrame] | None = None
    ) -> DataFrame:
        """Return the latest row for each key, excluding deleted keys.

        ``prefilter`` is applied to the stored changes before the shuffle. If it keeps a change, it
        must also keep all later changes for the same key.
        """
        changes = prefilter(self.table.read()) if prefilter else self.table.read()
        if prefilter or len(self.table.state.parts) > 1:
            payload = F.struct(
                TOMBSTONE,
                *(column for column in self._columns if column not in self._key),
            )
            latest = changes.groupBy(*self._key).agg(
                F.max_by(payload, _VERSION).alias("_latest")
            )
            changes = latest.select(*self._key, "_latest.*")
        return changes.filter(f"NOT {TOMBSTONE}").select(*self._columns)

    def _stamped(self, changes: DataFrame) -> DataFrame:
        versioned = changes.withColumn(_VERSION, F.lit(self.table.state.version + 1))
        return (
            versioned
            if TOMBSTONE in changes.columns
            else versioned.withColumn(TOMBSTONE, F.lit(False))
        )
