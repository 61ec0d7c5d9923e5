"""Spark data source for web archives: ``spark.read.format("warc")`` and ``df.write.format("warc")``.

Predicates on the record type and other WARC header fields are pushed down. They are evaluated right
after the header is parsed, so the content block of a filtered-out record is never decoded. No blocks
are decoded if the schema only selects header fields.

Small files are packed into shared partitions. The writer stores a sidecar index of record offsets for each
file, which lets large files be split across tasks and limits decompression of a filtered-out record to its
first buffer. A file without an index is read by a single task; use :mod:`warc_index` to create one.

Files are accessed through PyArrow, so they must be on a file system that it supports.
"""

from __future__ import annotations

import gzip
import io
import math
import operator
import uuid
import zlib
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from datetime import datetime, timezone
from itertools import pairwise
from typing import Any, NamedTuple

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession, datasource
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rollbook.llm.warc_format import (
    FIELDS,
    MalformedArchive,
    Record,
    encode_record,
    records,
)
from rollbook.sources.files import Folder

COLUMNS = {
    **dict.fromkeys(FIELDS, "string"),
    "date": "timestamp",
    "content_length": "bigint",
    "headers": "map<string, string>",
    "http_head": "string",
    "payload": "binary",
}
"""``headers`` holds all remaining WARC fields, keyed by lowercase name. Missing fields are null."""

PARTITION_BYTES = 128 << 20
OFFSETS_SUFFIX = ".offsets"
FORMAT_ERRORS = (MalformedArchive, EOFError, gzip.BadGzipFile, zlib.error)

_MIN_PARTITION_BYTES = 4 << 20
_BATCH_BYTES = 8 << 20
_BATCH_ROWS = 4_096
_BUFFER_BYTES = 1 << 20

_COMPARISONS: dict[type, Callable[[Any, Any], bool]] = {
    datasource.EqualTo: operator.eq,
    datasource.GreaterThan: operator.gt,
    datasource.GreaterThanOrEqual: operator.ge,
    datasource.LessThan: operator.lt,
    datasource.LessThanOrEqual: operator.le,
    datasource.StringStartsWith: str.startswith,
    datasource.StringEndsWith: str.endswith,
    datasource.StringContains: operator.contains,
}


def register_warc(spark: SparkSession) -> None:
    """Register the ``warc`` format with the session and enable filter pushdown for Python data sources."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcSource)


def read_warc(
    spark: SparkSession,
    path: str,
    columns: Sequence[str] = tuple(COLUMNS),
    where: Column | str = "true",
) -> DataFrame:
    """Read records matching ``where`` from a ``.warc`` or ``.warc.gz`` file, or recursively from a directory.

    Spark does not prune columns for Python data sources, so pass only the ``columns`` you need. A directory
    with no archives returns no rows, unparseable dates become null, and malformed files raise an error.

    Prefer this to ``spark.read``. Spark 4.1 reuses the filters last pushed into a Python data source for all
    queries on the same ``load()``, which can silently drop rows. This function pushes down only ``where``,
    so the result is safe to reuse across queries.
    """
    register_warc(spark)
    options = {
        "partitionBytes": spark._jsparkSession.sessionState()
        .conf()
        .filesMaxPartitionBytes(),
        "minPartitions": spark.sparkContext.defaultParallelism,
    }
    schema = ", ".join(f"{name} {COLUMNS[name]}" for name in columns)
    df = spark.read.load(Folder(spark, path).arrow_uri, "warc", schema, **options)
    # The nondeterministic filter prevents Spark from pushing down any later filters.
    return df.where(where).where(F.spark_partition_id() >= 0)


def write_warc(df: DataFrame, path: str, compress: bool = True) -> None:
    """Append one archive per partition of ``df`` to a directory. Files become visible once all tasks succeed.

    Every row is written as a record, including duplicates; columns not in ``COLUMNS`` are ignored. Missing or
    null values default to an empty payload, type ``resource``, a generated id and the current time.
    """
    register_warc(df.sparkSession)
    records_df = df.select(
        *(
            df[name].cast(data_type)
            for name, data_type in COLUMNS.items()
            if name in df.columns
        )
    )
    folder = Folder(df.sparkSession, path)
    records_df.write.save(
        folder.arrow_uri,
        "warc",
        mode="append",
        compression="gzip" if compress else "none",
    )


class WarcSource(datasource.DataSource):
    """WARC data source with read options ``partitionBytes`` and ``minPartitions``, and write option ``compression``.

    The target partition size is ``partitionBytes``, reduced to as little as 4 MB if needed to reach
    ``minPartitions``. ``compression`` is either ``gzip`` or ``none``.
    """

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return ", ".join(f"{name} {data_type}" for name, data_type in COLUMNS.items())

    def reader(self, schema: StructType) -> WarcReader:
        partition_bytes = int(self.options.get("partitionBytes", PARTITION_BYTES))
        return WarcReader(
            self.options["path"],
            schema,
            partition_bytes,
            int(self.options.get("minPartitions", 1)),
        )

    def writer(self, schema: StructType, overwrite: bool) -> WarcWriter:
        if overwrite:
            raise ValueError(
                "Archives are never overwritten. Append, or write to a new folder."
            )
        return WarcWriter(
            self.options["path"], self.options.get("compression", "gzip") == "gzip"
        )


class FileRange(NamedTuple):
    """A byte range of a file, covering the records that start within it."""

    path: str
    start: int
    stop: int
    has_offsets: bool

    def split(self, max_bytes: int) -> list[FileRange]:
        """Split into ranges of at most ``max_bytes``. Files without an offset index are not split."""
        starts = (
            range(self.start, self.stop, max_bytes)
            if self.has_offsets
            else [self.start]
        )
        return [
            self._replace(start=start, stop=stop)
            for start, stop in pairwise([*starts, self.stop])
        ]


def list_archives(path: str) -> list[FileRange]:
    """Return one whole-file range for each archive at or under ``path``, skipping empty files."""
    file_system, root = resolve_file_system(path)
    is_file = file_system.get_file_info(root).is_file
    entries = file_system.get_file_info(
        [root, root + OFFSETS_SUFFIX]
        if is_file
        else fs.FileSelector(root, recursive=True)
    )
    sizes = {
        entry.path: entry.size for entry in entries if entry.is_file and entry.size
    }
    names = sorted(name for name in sizes if name.endswith((".warc", ".warc.gz")))
    return [
        FileRange(name, 0, sizes[name], name + OFFSETS_SUFFIX in sizes)
        for name in names
    ]


@dataclass
class WarcPartition(datasource.InputPartition):
    ranges: list[FileRange]


class WarcReader(datasource.DataSourceReader):
    def __init__(
        self,
        path: str,
        schema: StructType,
        partition_bytes: int,
        min_partitions: int = 1,
    ):
        if unknown_columns := set(schema.names) - set(COLUMNS):
            raise ValueError(f"Archives have no columns {sorted(unknown_columns)}.")
        if min(partition_bytes, min_partitions) < 1:
            raise ValueError("partitionBytes and minPartitions must be at least 1.")
        self.path, self.schema = path, schema
        self.partition_bytes = partition_bytes
        self.min_partitions = min_partitions
        self.filters: list[datasource.Filter] = []

    def pushFilters(
        self, filters: list[datasource.Filter]
    ) -> Iterable[datasource.Filter]:
        self.filters = [
            condition for condition in filters if _is_header_field_filter(condition)
        ]
        return [
            condition for condition in filters if not _is_header_field_filter(condition)
        ]

    def partitions(self) -> list[WarcPartition]:
        archives = list_archives(self.path)
        bytes_per_partition = math.ceil(
            sum(archive.stop for archive in archives) / self.min_partitions
        )
        target_bytes = min(
            self.partition_bytes, max(bytes_per_partition, _MIN_PARTITION_BYTES)
        )
        partitions = [WarcPartition([])]
        remaining_bytes = target_bytes
        for file_range in (
            file_range
            for archive in archives
            for file_range in archive.split(target_bytes)
        ):
            if (
                file_range.stop - file_range.start > remaining_bytes
                and partitions[-1].ranges
            ):
                partitions.append(WarcPartition([]))
                remaining_bytes = target_bytes
            partitions[-1].ranges.append(file_range)
            remaining_bytes -= file_range.stop - file_range.start
        return partitions

    def read(self, partition: WarcPartition) -> Iterator[pa.RecordBatch]:
        schema = to_arrow_schema(self.schema)
        rows = []
        payload_bytes = 0
        for row in (
            row
            for file_range in partition.ranges
            for row in self._wanted_rows(file_range)
        ):
            rows.append(row)
            payload_bytes += len(row.get("payload", b""))
            if payload_bytes >= _BATCH_BYTES or len(rows) >= _BATCH_ROWS:
                yield pa.RecordBatch.from_pylist(rows, schema)
                rows, payload_bytes = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, schema)

    def _wanted_rows(self, file_range: FileRange) -> Iterator[dict[str, Any]]:
        needs_block = not {"http_head", "payload"}.isdisjoint(self.schema.names)
        try:
            for record in _read_range_records(
                resolve_file_system(self.path)[0], file_range
            ):
                if all(
                    _evaluate_filter(condition, record.columns)
                    for condition in self.filters
                ):
                    if needs_block:
                        record.read_block()
                    yield record.columns
        except FORMAT_ERRORS as error:
            raise MalformedArchive(f"{file_range.path}: {error}") from error


def _read_range_records(
    file_system: fs.FileSystem, file_range: FileRange
) -> Iterator[Record]:
    def maybe_decompress(stream):
        return (
            gzip.GzipFile(fileobj=stream, mode="rb")
            if file_range.path.endswith(".gz")
            else stream
        )

    with open_archive(file_system, file_range.path) as file:
        if not file_range.has_offsets:
            yield from records(maybe_decompress(file))
            return
        with file_system.open_input_stream(
            file_range.path + OFFSETS_SUFFIX
        ) as index_file:
            offsets = map(int, index_file.read().split())
        for start, stop in pairwise(offsets):
            if file_range.start <= start < file_range.stop:
                file.seek(start)
                record_bytes = file.read(stop - start)
                if len(record_bytes) < stop - start:
                    raise MalformedArchive(
                        "The file is shorter than its list of offsets says."
                    )
                yield next(records(maybe_decompress(io.BytesIO(record_bytes))))


def _is_header_field_filter(condition: datasource.Filter) -> bool:
    if isinstance(condition, datasource.Not):
        return _is_header_field_filter(condition.child)
    is_supported = type(condition) in (
        *_COMPARISONS,
        datasource.In,
        datasource.IsNull,
        datasource.IsNotNull,
    )
    return (
        is_supported
        and len(condition.attribute) == 1
        and condition.attribute[0] in FIELDS
    )


def _evaluate_filter(
    condition: datasource.Filter, columns: dict[str, Any]
) -> bool | None:
    """Evaluate a filter using SQL three-valued logic, returning ``None`` when the result is unknown."""
    if isinstance(condition, datasource.Not):
        child_result = _evaluate_filter(condition.child, columns)
        return None if child_result is None else not child_result
    value = columns[condition.attribute[0]]
    if isinstance(condition, (datasource.IsNull, datasource.IsNotNull)):
        return (value is None) == isinstance(condition, datasource.IsNull)
    if value is None or condition.value is None:
        return None
    if isinstance(condition, datasource.In):
        return value in condition.value or (None if None in condition.value else False)
    return _COMPARISONS[type(condition)](value, condition.value)


@dataclass
class StagedFiles(datasource.WriterCommitMessage):
    """Commit message listing the final paths of the files a task has staged under temporary names."""

    paths: list[str]


class WarcWriter(datasource.DataSourceArrowWriter):
    _DRAFT = ".draft"

    def __init__(self, path: str, compress: bool):
        self.path = path
        self.compress = compress
        self.now = datetime.now(timezone.utc)

    def write(self, iterator: Iterator[pa.RecordBatch]) -> StagedFiles:
        file_system, root = resolve_file_system(self.path)
        file_system.create_dir(root)
        path = f"{root}/{uuid.uuid4().hex}.warc{'.gz' if self.compress else ''}"
        offsets = [0]
        with file_system.open_output_stream(
            path + self._DRAFT, buffer_size=_BUFFER_BYTES
        ) as file:
            for batch in iterator:
                for start in range(0, len(batch), 256):
                    for row in batch[start : start + 256].to_pylist():
                        offsets.append(offsets[-1] + file.write(self._encode(row)))
        write_offsets(file_system, path + OFFSETS_SUFFIX + self._DRAFT, offsets)
        return StagedFiles([path + OFFSETS_SUFFIX, path])

    def _encode(self, row: dict[str, Any]) -> bytes:
        row["record_type"] = row.get("record_type") or "resource"
        row["record_id"] = row.get("record_id") or f"<{uuid.uuid4().urn}>"
        row["date"] = row.get("date") or self.now
        return (
            gzip.compress(encode_record(row), 3, mtime=0)
            if self.compress
            else encode_record(row)
        )

    def commit(self, messages: list[StagedFiles]) -> None:
        file_system, root = resolve_file_system(self.path)
        file_system.create_dir(root)
        for path in (path for message in messages for path in message.paths):
            file_system.move(path + self._DRAFT, path)

    def abort(self, messages: list[StagedFiles | None]) -> None:
        file_system, _ = resolve_file_system(self.path)
        for path in (path for message in messages if message for path in message.paths):
            file_system.delete_file(path + self._DRAFT)


def open_archive(file_system: fs.FileSystem, path: str) -> io.BufferedReader:
    return io.BufferedReader(file_system.open_input_file(path), _BUFFER_BYTES)


def write_offsets(
    file_system: fs.FileSystem, path: str, offsets: Iterable[int]
) -> None:
    """Write an index with one byte offset per line. Each pair of consecutive offsets delimits one record."""
    with file_system.open_output_stream(path) as index_file:
        index_file.write("".join(f"{offset}\n" for offset in offsets).encode())


def resolve_file_system(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a URI or local path to its file system and the path within it."""
    file_system, root = (
        fs.FileSystem.from_uri(path) if ":/" in path else (fs.LocalFileSystem(), path)
    )
    return file_system, root.rstrip("/")
