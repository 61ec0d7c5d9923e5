"""Expose the tables at a location as DataFrames and Spark SQL views."""

from __future__ import annotations

from pyspark.sql import DataFrame

from rollbook.functions.literals import quoted
from rollbook.sources.keyed import TOMBSTONE, KeyedTable
from rollbook.sources.tables import Location


def read_all(location: Location) -> dict[str, DataFrame]:
    """Return a mapping of table name to current rows. Superseded rows in keyed tables are excluded."""
    tables = {name: location.open(name) for name in location.table_names()}
    return {
        name: (
            KeyedTable(table).read()
            if TOMBSTONE in table.spec.columns
            else table.read()
        )
        for name, table in tables.items()
    }


def register_views(location: Location) -> None:
    """Register each table as a temporary view of the same name, as of its latest commit."""
    for name, df in read_all(location).items():
        df.createOrReplaceTempView(quoted(name))
