"""Input feed schemas and readers, plus a helper to build DataFrames from literal rows."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rollbook.specs import ORD

SCHEMAS = {
    "stored_users": "id bigint, full_name string, email string, age int, created_at timestamp",
    "stored_visits": "id bigint, message string, created_at timestamp",
    "user_offers": "ord bigint, batch_id bigint, full_name string, email string, age bigint, received_at timestamp",
    "load_batches": "batch_id bigint, host string, app_version string, started_at timestamp, declared_rows int",
    "visit_runs": "ord bigint, host string, app_version string, started_at timestamp, received_at timestamp",
    "visit_backup": "id bigint, message string, created_at timestamp",
    "user_dumps": "id bigint, origin string, full_name string, email string, age int, created_at timestamp",
    "contact_entries": "ord bigint, name string, email string",
    "note_entries": "ord bigint, text string",
    "user_csv_lines": "ord bigint, file_name string, line string",
    "visit_json_lines": "ord bigint, line string, received_at timestamp",
    "account_reviews": "review_id bigint, left_id bigint, right_id bigint, same_person boolean",
    "signup_offers": "ord bigint, batch_id bigint, full_name string, email string, age bigint, received_at timestamp",
}

AT_LEAST_ONCE_FEEDS = ("user_offers", "visit_runs", "visit_json_lines")
"""Continuous feeds in which rows with the same ``ord`` are duplicates."""


def read_feed(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the file or directory ``<data_dir>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def deduplicate_feed(feed: DataFrame) -> DataFrame:
    """Deduplicate an at-least-once batch or streaming feed to one row per ``ord``."""
    # Rows with the same ord are exact duplicates. In batch mode, grouping by all columns allows a hash aggregation;
    # in streaming mode, keying by ord alone keeps the state small.
    return feed.dropDuplicates([ORD]) if feed.isStreaming else feed.distinct()


def values(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: str
) -> DataFrame:
    """Build a DataFrame from literal rows, with their 1-based position as ``ord``. Values are never parsed as SQL."""
    struct_type = StructType.fromDDL(f"{ORD} bigint, {schema}")
    records = [
        dict(zip(struct_type.names, (position, *row), strict=True))
        for position, row in enumerate(rows, 1)
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
