from __future__ import annotations

import os
from pathlib import Path

import pytest
from hypothesis import HealthCheck, Phase, settings

from rollbook import Location, get_session
from tests import awkward_tables
from tests.support import Dataset, write_tables

settings.register_profile(
    "spark",
    max_examples=6,
    deadline=None,
    derandomize=True,
    database=None,
    phases=[Phase.explicit, Phase.generate],
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a SparkSession in a time zone with DST, since results must not depend on the session time zone."""
    session = get_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "4",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.driver.memory": "4g",
            "spark.sql.codegen.cache.maxEntries": "2000",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def home(spark, tmp_path) -> Location:
    return Location(spark, tmp_path / "home")


@pytest.fixture
def small_tasks(monkeypatch):
    """Lower ``ROWS_PER_TASK`` so that even a few hundred rows span many range partitions."""
    monkeypatch.setattr("rollbook.operators.spread.ROWS_PER_TASK", 10)


def get_supplied_dataset(scale_factor: str) -> Dataset:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("Set TEST_DATA_DIR to the folder that holds sf0.01 and sf0.1.")
    return Dataset(Path(os.environ["TEST_DATA_DIR"]) / scale_factor)


@pytest.fixture(scope="session")
def large() -> Dataset:
    return get_supplied_dataset("sf0.1")


@pytest.fixture(scope="session")
def supplied() -> Dataset:
    return get_supplied_dataset("sf0.01")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> Dataset:
    return write_tables(tmp_path_factory.mktemp("awkward"), **awkward_tables.build())


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> Dataset:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["supplied", "awkward", "empty"])
def data(request) -> Dataset:
    """Parametrize a test over the supplied, edge-case and empty datasets."""
    return request.getfixturevalue(request.param)
