"""Publish a table as a static site of HTML pages ordered by id.

Each task writes its pages directly to their final paths using Arrow file systems, so the file list
is never collected in a single process. Writes are idempotent across task retries. An index table
next to the pages stores per-page metadata, so later editions write only the pages that changed.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Mapping
from typing import Any

import pyarrow as pa
from pyarrow import fs as arrow_fs
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from rollbook.operators.ordering import chunk_rows
from rollbook.operators.pages import END_OF_ROWS, PageLayout, render_html_pages
from rollbook.operators.spread import compute_task_count
from rollbook.sources.files import Folder
from rollbook.sources.keyed import KeyedTable
from rollbook.sources.tables import Location, Table
from rollbook.specs import ID

PAGES_PER_FOLDER = 10_000

_PAGES_PER_BATCH = 256

_INDEX_SCHEMA = "page_no bigint, row_count bigint, first_id bigint, last_id bigint, digest string, action string, edition bigint"


class Site:
    """A static site at ``path``, with pages stored as ``pages/<folder>/page-<number>.html`` and numbered from 1."""

    def __init__(self, spark: SparkSession, path: str, layout: PageLayout):
        self.spark = spark
        self.layout = layout
        folder = Folder(spark, path)
        self.path = folder.path
        self._uri = folder.arrow_uri
        self._index = KeyedTable.create(
            Location(spark, path), "index", _INDEX_SCHEMA, ["page_no"]
        )

    @property
    def _published(self) -> Mapping[str, Any]:
        """Metadata for the latest edition: its number, page count, row count and source table."""
        return self._index.table.state.progress or {
            "edition": 0,
            "pages": 0,
            "rows": 0,
            "source": None,
        }

    @property
    def page_count(self) -> int:
        return self._published["pages"]

    def publish(self, df: DataFrame) -> None:
        """Publish ``df``, which must have a unique ``id``. Empty input produces a single empty page."""
        self._publish(df)

    def follow(self, table: Table) -> None:
        """Publish a new edition that is in sync with ``table``.

        If the table has only had higher ids appended since the last publish, just the last page and
        the new rows are read and rendered. Otherwise all pages are rendered and compared by digest.
        """
        source = {
            "table": table.path,
            "edits": table.state.edits,
            "layout": self.layout.fingerprint,
        }
        is_append_only = self._published["source"] == source
        if is_append_only and self._published["rows"] == table.row_count:
            self._index.table.commit(
                progress={"edition": self._published["edition"] + 1}
            )
            return
        last_page = (
            self.index().filter(F.col("page_no") == self.page_count).first()
            if is_append_only
            else None
        )
        page_offset = self.page_count - 1 if is_append_only else 0
        df = table.read_from(last_page["first_id"]) if page_offset else table.read()
        self._publish(
            df,
            table.row_count - page_offset * self.layout.rows_per_page,
            last_page,
            source,
        )

    def index(self) -> DataFrame:
        """Return one row per page, with its ``action`` in the latest edition: 'new', 'rewritten' or 'kept'."""
        action = F.expr(f"if(edition = {self._published['edition']}, action, 'kept')")
        return (
            self._index.read()
            .filter(f"page_no <= {self.page_count}")
            .withColumn("action", action)
        )

    def read(self) -> DataFrame:
        """Return the index with a ``body`` column containing the HTML table rows from each published file."""
        index_df = self.index().repartition(
            compute_task_count(self.spark, self._published["rows"]), "page_no"
        )
        return _read_bodies(
            index_df.withColumn("file", _page_file_name()),
            self._uri,
            len(self.layout.head.encode()),
        )

    def _publish(
        self,
        df: DataFrame,
        row_count: int | None = None,
        last_page: Row | None = None,
        source: Mapping | None = None,
    ) -> None:
        """Publish ``df`` as a new edition, starting at the previous ``last_page`` if given, or at page 1 otherwise."""
        layout = self.layout
        edition = self._published["edition"] + 1
        page_offset = last_page["page_no"] - 1 if last_page else 0
        chunks = chunk_rows(df, ID, layout.rows_per_page, row_count)
        pages_df = render_html_pages(chunks, layout).withColumns(
            {
                "page_no": F.col("page_no") + page_offset,
                "digest": F.md5(F.concat(F.lit(layout.fingerprint), "body")),
            }
        )
        changed_df = self._with_old_digest(pages_df, last_page).filter(
            "NOT digest <=> old_digest"
        )
        documents_df = changed_df.select(
            "page_no",
            "row_count",
            "first_id",
            "last_id",
            "digest",
            F.expr("if(old_digest IS NULL, 'new', 'rewritten') AS action"),
            F.expr(f"{edition}L AS edition"),
            _page_file_name().alias("file"),
            F.concat(F.lit(layout.head), "body", F.lit(layout.foot)).alias("document"),
        )
        total_rows = page_offset * layout.rows_per_page + chunks.count
        progress = {
            "edition": edition,
            "pages": layout.page_count(total_rows),
            "rows": total_rows,
            "source": source,
        }
        self._index.upsert(_write_documents(documents_df, self._uri), progress)

    def _with_old_digest(self, df: DataFrame, last_page: Row | None) -> DataFrame:
        """Add ``old_digest``. If at most one existing page is re-rendered, use a literal to avoid shuffling bodies."""
        if last_page:
            return df.withColumn(
                "old_digest",
                F.when(F.col("page_no") == last_page["page_no"], last_page["digest"]),
            )
        if not self.page_count:
            return df.withColumn("old_digest", F.lit(None).cast("string"))
        return df.join(
            self.index().selectExpr("page_no", "digest AS old_digest"),
            "page_no",
            "left",
        )


def _page_file_name() -> Column:
    return F.expr(
        f"format_string('pages/%04d/page-%08d.html', page_no div {PAGES_PER_FOLDER}, page_no)"
    )


def _write_documents(pages_df: DataFrame, uri: str) -> DataFrame:
    """Return the index rows. Evaluating them writes each page's ``document`` to its ``file`` as a side effect."""

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = arrow_fs.FileSystem.from_uri(uri)
        # Object stores overwrite atomically; a local file system needs a temporary file and a rename.
        temp_suffix = f".{uuid.uuid4().hex}.draft" if fs.type_name == "local" else ""
        for batch in batches:
            file_names = batch["file"].to_pylist()
            for folder in {file_name.rpartition("/")[0] for file_name in file_names}:
                fs.create_dir(f"{root}/{folder}")
            for file_name, document in zip(file_names, batch["document"]):
                with fs.open_output_stream(
                    f"{root}/{file_name}{temp_suffix}"
                ) as stream:
                    stream.write(document.as_buffer())
                if temp_suffix:
                    fs.move(f"{root}/{file_name}{temp_suffix}", f"{root}/{file_name}")
            yield batch.drop_columns(["file", "document"])

    return pages_df.mapInArrow(write_partition, _INDEX_SCHEMA)


def _read_bodies(index_df: DataFrame, uri: str, header_size: int) -> DataFrame:
    """Return the index rows with each page's ``body`` read from its ``file``."""

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = arrow_fs.FileSystem.from_uri(uri)

        def read_body(file_name: str) -> bytes:
            with fs.open_input_stream(f"{root}/{file_name}") as stream:
                document = stream.read()
            return document[header_size : document.rindex(END_OF_ROWS.encode())]

        for batch in batches:
            for offset in range(0, len(batch), _PAGES_PER_BATCH):
                pages = batch.slice(offset, _PAGES_PER_BATCH)
                bodies = pa.array(
                    [read_body(file_name) for file_name in pages["file"].to_pylist()],
                    pa.string(),
                )
                yield pages.drop_columns("file").append_column("body", bodies)

    return index_df.mapInArrow(read_partition, f"{_INDEX_SCHEMA}, body string")
