"""Index record offsets to make externally written WARC archives splittable.

A reader cannot reliably find a record boundary from the middle of a file, because a payload may itself
contain an archive. Each file is therefore scanned once from the start, and later reads use its sidecar index.
"""

from __future__ import annotations

import io
import uuid
import zlib
from collections.abc import Iterator
from functools import partial
from itertools import islice

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from rollbook.llm.corpus import checkpoint_and_cleanup
from rollbook.llm.warc import (
    FORMAT_ERRORS,
    OFFSETS_SUFFIX,
    resolve_file_system,
    list_archives,
    open_archive,
    write_offsets,
)
from rollbook.llm.warc_format import MalformedArchive, records
from rollbook.operators.spread import MAX_TASKS
from rollbook.sources.files import Folder

_GZIP_WINDOW = zlib.MAX_WBITS | 16


def index_archives(spark: SparkSession, path: str) -> DataFrame:
    """Write a sidecar offset index for each unindexed archive at or under ``path``. Archives are not modified.

    Returns the ``path`` and number of ``records`` of each archive processed. Archives that are malformed,
    or not compressed per record, are left unindexed with the reason in ``problem``. A rerun processes
    only those. The result is empty if the directory has no archives.
    """
    root = Folder(spark, path).arrow_uri
    paths = pa.array(
        [archive.path for archive in list_archives(root) if not archive.has_offsets],
        pa.string(),
    )
    pending_df = spark.createDataFrame(pa.table({"path": paths})).repartition(
        min(max(len(paths), 1), MAX_TASKS)
    )
    return checkpoint_and_cleanup(
        pending_df.mapInArrow(
            partial(_index, root), "path string, records bigint, problem string"
        )
    )


def _index(root: str, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    file_system, _ = resolve_file_system(root)
    schema = pa.schema(
        {"path": pa.string(), "records": pa.int64(), "problem": pa.string()}
    )
    for batch in batches:
        yield pa.RecordBatch.from_pylist(
            [_index_file(file_system, path) for path in batch["path"].to_pylist()],
            schema,
        )


def _index_file(file_system: fs.FileSystem, path: str) -> dict[str, str | int]:
    try:
        with open_archive(file_system, path) as file:
            offsets = [
                0,
                *(
                    _iter_member_end_offsets(file)
                    if path.endswith(".gz")
                    else _iter_block_end_offsets(file)
                ),
            ]
    except FORMAT_ERRORS as error:
        return {"path": path, "problem": str(error)}
    # Write to a temporary file and rename it so the index appears atomically, even if the task fails or runs twice.
    temp_path = f"{path}.{uuid.uuid4().hex}.draft"
    write_offsets(file_system, temp_path, offsets)
    file_system.move(temp_path, path + OFFSETS_SUFFIX)
    return {"path": path, "records": len(offsets) - 1}


def _iter_block_end_offsets(file: io.BufferedReader) -> Iterator[int]:
    for record in records(file):
        record.skip_block()
        yield file.tell()


def _iter_member_end_offsets(file: io.BufferedReader) -> Iterator[int]:
    while file.peek(1):
        if (
            len(list(islice(records(io.BufferedReader(_GzipMemberReader(file))), 2)))
            != 1
        ):
            raise MalformedArchive("The records are not compressed one by one.")
        yield file.tell()


class _GzipMemberReader(io.RawIOBase):
    """Decompresses the next gzip member of a file. Once exhausted, the file is positioned just after the member."""

    def __init__(self, file: io.BufferedReader):
        self.file = file
        self.inflater = zlib.decompressobj(_GZIP_WINDOW)

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        data = b""
        while not data and not self.inflater.eof:
            compressed = self.inflater.unconsumed_tail or self.file.read1(
                io.DEFAULT_BUFFER_SIZE
            )
            data = self.inflater.decompress(compressed, len(buffer))
            if self.inflater.eof:
                self.file.seek(-len(self.inflater.unused_data), io.SEEK_CUR)
            elif not compressed and not data:
                raise MalformedArchive("The last record is cut short.")
        buffer[: len(data)] = data
        return len(data)
