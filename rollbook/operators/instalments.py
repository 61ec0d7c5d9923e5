"""Resumable bulk load that commits in instalments and recovers after a crash."""

from __future__ import annotations

import logging
import uuid
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.operators.admission import BATCH, prepare_valid_batches
from rollbook.operators.conflicts import drop_conflicts
from rollbook.operators.constraints import apply_defaults
from rollbook.operators.loading import assign_ids
from rollbook.sources.tables import CommitConflict, Part, Table

log = logging.getLogger(__name__)

_INSTALMENT = "instalment_no"


@dataclass(frozen=True)
class LoadProgress:
    """Load checkpoint, committed to the table atomically with each instalment."""

    plan: str
    """Staging directory for the rows to insert, relative to the table path."""
    based_on: int
    """Table version against which the staged rows were checked for key conflicts."""
    instalments: int
    committed: list[str] = field(default_factory=list)
    """Directories of the instalments committed so far."""

    @property
    def finished(self) -> bool:
        return len(self.committed) == self.instalments


class ResumableLoad:
    """Batch load that skips conflicts and is checkpointed under ``name`` so a new process can resume it.

    The rows to insert and their ids are computed once for the whole input and persisted with the
    table, so the result matches a single load regardless of where it is interrupted.
    Concurrent writers may commit between instalments; the first writer to commit a key wins.
    """

    def __init__(self, table: Table, name: str):
        self.table = table
        self._name = f"instalments:{name}"

    @property
    def progress(self) -> LoadProgress | None:
        """The saved checkpoint, or ``None`` if the load has not started."""
        checkpoint = self.table.state.progress.get(self._name)
        return LoadProgress(**checkpoint) if checkpoint else None

    def run(self, df: DataFrame, instalments: int) -> None:
        """Start or resume the load and run it to completion. ``df`` is not read when resuming."""
        while not (self.progress and self.progress.finished):
            try:
                self.begin(df, instalments)
                self.commit(self.write_next())
            except CommitConflict:
                self.table.refresh()

    def begin(self, df: DataFrame, instalments: int) -> None:
        """Stage the rows to insert and reserve their ids, unless already started. Batches are never split."""
        if self.progress:
            return
        table, spec = self.table, self.table.spec
        validated = prepare_valid_batches(df, spec)
        insert_df = drop_conflicts(
            apply_defaults(validated.rows, spec), table.read(), spec, spec.unique
        )
        progress = LoadProgress(
            f"pending/{uuid.uuid4().hex}", table.state.version, instalments
        )
        (
            assign_ids(insert_df, table.last_id)
            .select(
                *table.read_parts([]).columns,
                F.pmod(F.hash(BATCH), instalments).alias(_INSTALMENT),
            )
            .write.parquet(f"{table.path}/{progress.plan}", partitionBy=_INSTALMENT)
        )
        table.commit(ids_drawn=validated.count, progress={self._name: asdict(progress)})

    def write_next(self) -> Part:
        """Write the next instalment. It is not visible to readers until committed."""
        table, progress = self.table, self.progress
        schema = table.read_parts([]).schema.add(_INSTALMENT, "integer")
        staged_df = table.spark.read.schema(schema).parquet(
            f"{table.path}/{progress.plan}"
        )
        instalment_df = staged_df.filter(F.col(_INSTALMENT) == len(progress.committed))
        if concurrent_parts := [
            part
            for part in table.parts_since(progress.based_on)
            if part.folder not in progress.committed
        ]:
            for key in map(list, table.spec.unique):
                instalment_df = instalment_df.join(
                    table.read_parts(concurrent_parts).select(*key), key, "left_anti"
                )
        return table.stage(instalment_df)

    def commit(self, part: Part) -> None:
        """Commit the instalment written by :meth:`write_next` together with the updated checkpoint."""
        progress = replace(
            self.progress, committed=[*self.progress.committed, part.folder]
        )
        self.table.commit([part], progress={self._name: asdict(progress)})
        log.info(
            "Instalment %d of %d: %d rows committed.",
            len(progress.committed),
            progress.instalments,
            part.rows,
        )
