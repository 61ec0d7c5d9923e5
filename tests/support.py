"""Test helpers for building input tables and comparing results."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable
from datetime import datetime, timezone
from pathlib import Path
from types import SimpleNamespace

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from rollbook.sources.feeds import SCHEMAS

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def utc(*parts: int) -> datetime:
    return datetime(*parts, tzinfo=timezone.utc)


def arrow_table(rows: Iterable[tuple], schema: str) -> pa.Table:
    arrow_schema = pa.schema(
        [
            (name, _ARROW_TYPES[type_name])
            for name, type_name in map(str.split, schema.split(","))
        ]
    )
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def make_df(spark, rows: Iterable[tuple], schema: str) -> DataFrame:
    return spark.createDataFrame(arrow_table(rows, schema))


class Dataset:
    """A directory of Parquet input tables."""

    def __init__(self, data_dir: Path):
        self.path = str(data_dir)

    def rows(self, table: str) -> list[SimpleNamespace]:
        return [
            SimpleNamespace(**row)
            for row in pq.read_table(f"{self.path}/{table}.parquet").to_pylist()
        ]

    def arrivals(self, table: str) -> list[SimpleNamespace]:
        """Return a feed's rows, deduplicated and sorted by ``ord``."""
        return sorted(
            {row.ord: row for row in self.rows(table)}.values(), key=lambda row: row.ord
        )

    def sql(self, query: str) -> pa.Table:
        with duckdb.connect() as connection:
            for table in SCHEMAS:
                if table in query:
                    connection.read_parquet(f"{self.path}/{table}.parquet").create_view(
                        table
                    )
            return connection.sql(query).to_arrow_table()


def write_tables(data_dir: Path, **tables: Iterable[tuple]) -> Dataset:
    """Write all input tables as Parquet, leaving unspecified tables empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name, schema in SCHEMAS.items():
        pq.write_table(
            arrow_table(tables.get(name, ()), schema), data_dir / f"{name}.parquet"
        )
    return Dataset(data_dir)


def collect_tuples(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as hashable tuples, with timestamps as timezone-aware datetimes."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    columns = [column.to_pylist() for column in table.columns]
    return [
        tuple(tuple(value) if isinstance(value, list) else value for value in row)
        for row in zip(*columns)
    ]


def assert_rows_equal(
    df: DataFrame, expected: Iterable[tuple], label: str = ""
) -> None:
    """Assert that the DataFrame has exactly the expected rows, including duplicates, in any order."""
    actual_counts = Counter(collect_tuples(df))
    expected_counts = Counter(expected)
    assert (
        actual_counts == expected_counts
    ), f"{label}\nunexpected: {list(actual_counts - expected_counts)[:5]}\nmissing: {list(expected_counts - actual_counts)[:5]}"


def assert_matches_sql(df: DataFrame, data: Dataset, query: str) -> None:
    expected = data.sql(query)
    assert (
        df.columns == expected.column_names
    ), f"{df.columns} != {expected.column_names}"
    assert_rows_equal(df, collect_tuples(expected), data.path)


def read_part_files(directory: str | Path) -> str:
    """Return the concatenated text of a directory's part files, ordered by file name."""
    return "".join(
        file.read_bytes().decode() for file in sorted(Path(directory).glob("part-*"))
    )


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
