import duckdb
import pyarrow.parquet as pq
import pytest


@pytest.fixture(scope="session")
def table(supplied):
    """Return a function that reads a supplied corpus table by name."""
    return lambda name: pq.read_table(f"{supplied.path}/{name}.parquet")


@pytest.fixture(scope="session")
def corpus_sql(table):
    """Yield a function that runs DuckDB SQL over the supplied documents and pages."""
    with duckdb.connect() as connection:
        for name in ("documents", "pages"):
            connection.register(name, table(name))
        yield lambda query: connection.sql(query).to_arrow_table()
