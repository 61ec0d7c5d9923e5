"""Parquet tables that store their spec, id sequence and load progress alongside the data.

A load first stages its rows in a new folder, called a *part*, that is not yet visible to readers.
It then commits by writing a small state file that lists the table's parts::

    users/data/<random name>/part-*.parquet
    users/commit-0000000002/state.json

Loads are therefore atomic, and if two writers start from the same version only one can commit.
Spark reads and writes all data as plain Parquet. Files are never deleted or modified in place.
"""

from __future__ import annotations

import json
import logging
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from rollbook.functions.literals import quoted
from rollbook.session import new_folder
from rollbook.sources.files import Folder
from rollbook.specs import ID, ORD, TableSpec

log = logging.getLogger(__name__)

MAX_PARTS = 32
"""The part count above which compaction is worth the cost of a rewrite."""

_STATE_FILE = "state.json"


class TableNotFound(LookupError):
    """Raised when no table exists at the given path."""


class TableExists(RuntimeError):
    """Raised when a table already exists and ``exist_ok`` is false."""


class CommitConflict(RuntimeError):
    """Raised when another writer has committed since the table's state was last read."""


@dataclass(frozen=True)
class Part:
    """Metadata for the output of one write. The id bounds are ``None`` if it is empty or has no serial key."""

    folder: str
    rows: int
    lowest_id: int | None = None
    highest_id: int | None = None


@dataclass(frozen=True)
class TableState:
    """A snapshot of a table's metadata as of one commit."""

    version: int = -1
    parts: tuple[Part, ...] = ()
    last_id: int | None = None
    edits: int = 0
    """The number of commits that changed data other than by appending rows above the maximum id."""
    progress: Mapping[str, Any] = field(default_factory=dict)
    """Arbitrary metadata that writers use to resume."""


def _commit_folder(version: int) -> str:
    return f"commit-{version:010d}"


def _find_latest_version(folder: Folder, known: int) -> int:
    """Find the latest version by exponential search. Versions are contiguous, so no directory listing is needed."""
    step = 1
    while folder.exists(_commit_folder(known + step)):
        known, step = known + step, 2 * step
    while step := step // 2:
        if folder.exists(_commit_folder(known + step)):
            known += step
    return known


def _read_commit(folder: Folder, version: int) -> tuple[TableSpec, TableState]:
    metadata = json.loads(folder.read_text(f"{_commit_folder(version)}/{_STATE_FILE}"))
    spec = TableSpec.from_dict(metadata.pop("spec"))
    parts = tuple(Part(**part) for part in metadata.pop("parts"))
    return spec, TableState(parts=parts, **metadata)


class Table:
    """A stored table, pinned to the version at which it was last opened, refreshed or committed."""

    def __init__(
        self, spark: SparkSession, folder: Folder, spec: TableSpec, state: TableState
    ):
        self.spark = spark
        self.spec = spec
        self.state = state
        self._folder = folder

    @classmethod
    def create(
        cls,
        spark: SparkSession,
        path: str,
        spec: TableSpec,
        initial: DataFrame | None = None,
        exist_ok: bool = True,
    ) -> Table:
        """Create the table if it does not exist. An existing table keeps its data and spec.

        The ``initial`` rows supply their own ids and are not validated. They are included in the
        first commit, so they are loaded exactly once even if the caller is rerun.
        """
        folder = Folder(spark, path)
        if not folder.exists(_commit_folder(0)):
            table = cls(spark, folder, spec, TableState())
            try:
                table.commit([] if initial is None else [table.stage(initial)])
                return table
            except CommitConflict:
                log.info("Another writer created %s first.", path)
        if not exist_ok:
            raise TableExists(f"There is already a table at {path}.")
        return cls.open(spark, path)

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> Table:
        """Open the latest version of the table at ``path``."""
        folder = Folder(spark, path)
        version = _find_latest_version(folder, known=-1)
        if version < 0:
            raise TableNotFound(f"There is no table at {path}.")
        return cls(spark, folder, *_read_commit(folder, version))

    @property
    def path(self) -> str:
        return self._folder.path

    @property
    def row_count(self) -> int:
        """The number of rows, from statistics collected at write time."""
        return sum(part.rows for part in self.state.parts)

    @property
    def last_id(self) -> int:
        """The last allocated id. Skipped rows also consume ids, so it may exceed the maximum stored id."""
        return self.state.last_id or 0

    def refresh(self) -> None:
        """Reload the table state to pick up commits from other writers."""
        version = _find_latest_version(self._folder, known=self.state.version)
        if version > self.state.version:
            _, self.state = _read_commit(self._folder, version)

    def parts_since(self, version: int) -> list[Part]:
        """Return the active parts added after ``version``. They include all rows added since then."""
        _, previous_state = _read_commit(self._folder, version)
        previous_parts = set(previous_state.parts)
        return [part for part in self.state.parts if part not in previous_parts]

    def read(self, *columns: str) -> DataFrame:
        """Read all committed rows in no guaranteed order. ``columns`` defaults to the spec's columns.

        Tables with a serial key also expose ``ord``, the arrival position of the source row.
        It is null for rows that were loaded without one.
        """
        return self.read_parts(self.state.parts).selectExpr(
            *map(quoted, columns or self.spec.columns)
        )

    def read_from(self, min_id: int) -> DataFrame:
        """Read all stored columns for rows with ``id >= min_id``, pruning parts entirely below that id."""
        parts = [part for part in self.state.parts if part.highest_id >= min_id]
        return self.read_parts(parts).filter(F.col(ID) >= min_id)

    def read_tail(self, num_rows: int) -> DataFrame:
        """Read a superset of the top ``num_rows`` rows by id, using part statistics to avoid a full scan."""
        cumulative_rows = 0
        for part in sorted(
            self.state.parts, key=lambda part: part.lowest_id, reverse=True
        ):
            cumulative_rows += part.rows
            if cumulative_rows >= num_rows:
                # Ids are unique, so raising the lower bound by n excludes at most n of the counted rows.
                return self.read_from(part.lowest_id + cumulative_rows - num_rows)
        return self.read_parts(self.state.parts)

    def read_parts(self, parts: Sequence[Part]) -> DataFrame:
        """Read all stored columns from the given parts."""
        schema = ", ".join(
            f"{quoted(name)} {type_name}"
            for name, type_name in self._stored_types().items()
        )
        paths = [f"{self.path}/{part.folder}" for part in parts if part.rows]
        if not paths:
            return self.spark.sql(
                f"SELECT {', '.join(self._casts(available=()))} WHERE false"
            )
        return self.spark.read.schema(schema).parquet(*paths)

    @staticmethod
    def part_folder() -> Column:
        """Return a column with each row's :attr:`Part.folder`. Must be applied directly to a table scan."""
        return F.regexp_extract(F.input_file_name(), "(data/[^/]+)/[^/]+$", 1)

    def stage(self, rows: DataFrame) -> Part:
        """Write rows without committing them. Columns are matched by name, never by position."""
        input_columns = rows.columns
        if missing_columns := [
            column for column in self.spec.columns if column not in input_columns
        ]:
            raise ValueError(
                f"Rows for table {self.spec.name} lack the columns {missing_columns}."
            )
        metric_exprs = ["count(*) AS rows"]
        if self.spec.serial:
            metric_exprs += [f"min({ID}) AS lowest_id", f"max({ID}) AS highest_id"]
        folder = f"data/{uuid.uuid4().hex}"
        observation = Observation()
        typed_df = rows.selectExpr(self._casts(input_columns))
        typed_df.observe(observation, *map(F.expr, metric_exprs)).write.parquet(
            f"{self.path}/{folder}"
        )
        return Part(folder, **observation.get)

    def commit(
        self,
        add: Sequence[Part] = (),
        *,
        drop: Sequence[Part] = (),
        ids_drawn: int = 0,
        progress: Mapping[str, Any] | None = None,
    ) -> None:
        """Atomically add staged parts, drop existing ones, and update the id sequence and progress.

        The sequence advances by ``ids_drawn``, or to the maximum id in the new parts if that is higher.
        """
        previous_state = self.state
        add = [part for part in add if part.rows]
        ids = [
            self.last_id + ids_drawn if ids_drawn else previous_state.last_id,
            *(part.highest_id for part in add),
        ]
        self._advance(
            parts=(*(part for part in previous_state.parts if part not in drop), *add),
            last_id=max(
                (candidate_id for candidate_id in ids if candidate_id is not None),
                default=None,
            ),
            edits=(
                previous_state.edits + 1
                if drop or self._reaches_back(add)
                else previous_state.edits
            ),
            progress={**previous_state.progress, **(progress or {})},
        )

    def append(
        self, rows: DataFrame, progress: Mapping[str, Any] | None = None
    ) -> DataFrame:
        """Append rows without validating constraints, and return them as stored."""
        part = self.stage(rows)
        self.commit([part], progress=progress)
        return self.read_parts([part])

    def replace(
        self, rows: DataFrame, progress: Mapping[str, Any] | None = None
    ) -> None:
        """Overwrite the table with ``rows``, which may be derived from the table itself."""
        self.commit([self.stage(rows)], drop=self.state.parts, progress=progress)

    def compact(self, max_parts: int = MAX_PARTS) -> None:
        """Merge the smaller parts into one if the table has more than ``max_parts`` parts."""
        parts = sorted(self.state.parts, key=lambda part: part.rows, reverse=True)
        if len(parts) <= max_parts:
            return
        large_parts = parts[: max_parts // 2]
        small_parts = parts[max_parts // 2 :]
        try:
            self._advance(
                parts=(*large_parts, self.stage(self.read_parts(small_parts)))
            )
        except CommitConflict:
            log.info(
                "Another writer committed to %s first; it is left for the next compaction.",
                self.path,
            )
            self.refresh()

    def unused_folders(self) -> list[str]:
        """List the paths of dropped and uncommitted parts. They can be deleted once no job is using the table."""
        active_folders = {part.folder for part in self.state.parts}
        return [
            f"{self.path}/{name}"
            for name in self._folder.find("data/*")
            if name not in active_folders
        ]

    def _advance(self, **changes: Any) -> None:
        state = replace(self.state, version=self.state.version + 1, **changes)
        state_json = json.dumps({"spec": asdict(self.spec), **asdict(state)})
        if not self._folder.claim(
            _commit_folder(state.version), _STATE_FILE, state_json
        ):
            raise CommitConflict(
                f"Another writer made version {state.version} of {self.path}."
            )
        self.state = state

    def _reaches_back(self, parts: Sequence[Part]) -> bool:
        """Return whether any of ``parts`` contains an id below the maximum stored id."""
        return self.spec.serial and any(
            new.lowest_id < old.highest_id for new in parts for old in self.state.parts
        )

    def _stored_types(self) -> dict[str, str]:
        column_types = {column.name: column.type for column in self.spec.all_fields}
        return {**column_types, ORD: "bigint"} if self.spec.serial else column_types

    def _casts(self, available: Sequence[str]) -> list[str]:
        return [
            f"CAST({quoted(name) if name in available else 'NULL'} AS {type_name}) AS {quoted(name)}"
            for name, type_name in self._stored_types().items()
        ]


class Location:
    """A folder of tables that can be reopened from its path alone.

    If no path is given, a new folder under the cluster's shared folder is used.
    """

    def __init__(self, spark: SparkSession, path: str | None = None):
        self.spark = spark
        self.path = str(path).rstrip("/") if path else new_folder(spark, "location")

    def child(self, name: str) -> str:
        """Return the path of a table or other output under this location."""
        return f"{self.path}/{name}"

    def create(
        self, spec: TableSpec, initial: DataFrame | None = None, exist_ok: bool = True
    ) -> Table:
        """See :meth:`Table.create`."""
        return Table.create(self.spark, self.child(spec.name), spec, initial, exist_ok)

    def open(self, name: str) -> Table:
        """Open an existing table, or raise :class:`TableNotFound` if it is missing."""
        return Table.open(self.spark, self.child(name))

    def next_version(self, name: str) -> str:
        """Return the path for the next version of a non-table output: ``<name>/version-<n>``, starting at 1."""
        versions = [
            entry.removeprefix("version-")
            for entry in Folder(self.spark, self.child(name)).find("version-*")
        ]
        return self.child(
            f"{name}/version-{max((int(n) for n in versions if n.isdecimal()), default=0) + 1}"
        )

    def record(self, name: str, rows: DataFrame) -> DataFrame:
        """Create or overwrite an unconstrained table with ``rows``, and return them as stored."""
        table = self.create(TableSpec.plain(name, rows.schema))
        table.replace(rows)
        return table.read()

    def quarantine(self, name: str, rows: DataFrame) -> None:
        """Append rejected rows to an unconstrained quarantine table, deduplicating within and across loads."""
        table = self.create(TableSpec.plain(name, rows.schema))
        table.append(rows.distinct().subtract(table.read()))
        log.info("%s holds %d rows.", name, table.row_count)

    def table_names(self) -> list[str]:
        """List the tables at this location. The list is empty if the location has never been used."""
        return [
            match.split("/")[0]
            for match in Folder(self.spark, self.path).find(f"*/{_commit_folder(0)}")
        ]
