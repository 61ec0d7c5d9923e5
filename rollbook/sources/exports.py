"""File exports for downstream consumers: ordered text, sorted Parquet and a date-partitioned archive."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rollbook.functions.digests import content_digest
from rollbook.functions.times import to_utc_date
from rollbook.operators.ordering import POSITION, NumberedRows, number_rows
from rollbook.operators.spread import MAX_TASKS, DataDistribution
from rollbook.session import materialize
from rollbook.sources.feeds import values
from rollbook.sources.files import Folder
from rollbook.specs import ID, ORD


def write_lines(
    lines: DataFrame, path: str, order: str = "line_no", text: str = "line"
) -> DataFrame:
    """Write UTF-8 text to a new directory, sorted by ``order`` when the files are read in name order.

    ``lines`` must already be range-partitioned by ``order``, as numbered rows are, so no shuffle is
    needed. Values with embedded line breaks do not round-trip through text files, so the lines are
    checkpointed once and the checkpointed DataFrame is returned.
    """
    lines = materialize(lines.sortWithinPartitions(order))
    _file_per_partition_writer(lines.select(text)).text(path)
    return lines


def write_sorted(
    rows: DataFrame, path: str, order: Sequence[str], row_count: int | None = None
) -> None:
    """Write Parquet to a new directory, sorted by ``order`` when the files are read in name order."""
    partitioned = DataDistribution.of(rows, order, row_count=row_count).arrange(rows)
    _file_per_partition_writer(
        partitioned.sortWithinPartitions(*order).select(*rows.columns)
    ).parquet(path)


def _file_per_partition_writer(rows: DataFrame) -> DataFrameWriter:
    """Disable file splitting: range partitioning bounds file size, and split files' names would not sort in order."""
    return rows.write.option("maxRecordsPerFile", 0)


def read_in_file_order(
    spark: SparkSession, path: str, schema: StructType
) -> NumberedRows:
    """Read a Parquet directory, assigning each row a ``position`` by file name and row index.

    Rows are not shuffled unless there are more files than :func:`write_sorted` can produce.
    """
    rows = spark.read.schema(schema).parquet(path)
    with_metadata = rows.selectExpr(
        "*", "_metadata.file_name AS _file", "_metadata.row_index AS _index"
    )
    file_row_counts = (
        with_metadata.groupBy("_file").count().orderBy("_file").take(MAX_TASKS + 1)
    )
    if len(file_row_counts) > MAX_TASKS:
        numbered = number_rows(with_metadata, ["_file", "_index"])
    else:
        offsets = zip(
            (name for name, _ in file_row_counts),
            accumulate((count for _, count in file_row_counts), initial=1),
        )
        joined = with_metadata.join(
            F.broadcast(
                values(spark, offsets, "_file string, _start bigint").drop(ORD)
            ),
            "_file",
        )
        numbered = NumberedRows(
            joined.withColumn(POSITION, F.expr("_start + _index")),
            sum(count for _, count in file_row_counts),
        )
    return NumberedRows(numbered.rows.select(POSITION, *schema.names), numbered.count)


def archive_by_day(
    rows: DataFrame, path: str, timestamp_col: str, date_col: str
) -> None:
    """Append rows whose id is not yet in the archive.

    The archive is plain Parquet, partitioned as ``<date_col>=<date>`` by the UTC date of ``timestamp_col``.
    Nothing is overwritten, so it is safe to rerun after a failure or once the table has grown. Reruns
    shuffle only incomplete partitions. Large partitions are written by several tasks, small ones by one.
    """
    spark = rows.sparkSession
    source = missing = rows.withColumn(date_col, to_utc_date(timestamp_col))
    if Folder(spark, path).exists():
        archived = spark.read.schema(source.schema).parquet(path)
        source_digests, archived_digests = (
            df.groupBy(date_col).agg(content_digest([ID])) for df in (source, archived)
        )
        incomplete_dates = [
            row[date_col]
            for row in source_digests.subtract(archived_digests)
            .select(date_col)
            .collect()
        ]
        if not incomplete_dates:
            return
        source = source.filter(F.col(date_col).isin(incomplete_dates))
        missing = source.join(
            archived.filter(F.col(date_col).isin(incomplete_dates)).select(ID),
            ID,
            "left_anti",
        )
    partitioned = (
        DataDistribution.of(source, [timestamp_col, ID])
        .arrange(missing)
        .select(*source.columns)
    )
    partitioned.sortWithinPartitions(date_col, ID).write.parquet(
        path, mode="append", partitionBy=date_col
    )
