"""Shared pytest fixtures for the Spark session and test data directories."""

import pytest
from pyspark.sql import DataFrameWriter

from speclake.session import build_session
from tests.awkward import write_edge_case_tables
from tests.support import data_folder, settings


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[*]", {"spark.sql.shuffle.partitions": "8", "spark.driver.memory": "6g"}
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def small() -> str:
    return data_folder("sf0.001")


@pytest.fixture(scope="session")
def medium() -> str:
    return data_folder("sf0.01")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory, small) -> str:
    data_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(data_dir, schemas_from=small)
    return str(data_dir)


@pytest.fixture
def no_broadcast(spark):
    """Disable automatic broadcast joins to exercise the code paths used for large tables."""
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        yield


@pytest.fixture
def written(monkeypatch) -> list[str]:
    """Capture the physical plan of every DataFrame that is written."""
    plans = []

    def with_plan_capture(write_method):
        def wrapper(writer, *args, **kwargs):
            plans.append(writer._df._jdf.queryExecution().executedPlan().toString())
            write_method(writer, *args, **kwargs)

        return wrapper

    for name in ("save", "csv", "parquet"):
        monkeypatch.setattr(
            DataFrameWriter, name, with_plan_capture(getattr(DataFrameWriter, name))
        )
    return plans


@pytest.fixture(params=["supplied", "awkward"])
def folder(request) -> str:
    """Parametrize a test over the supplied dataset and the edge-case dataset, the latter with broadcast joins off."""
    if request.param == "supplied":
        return request.getfixturevalue("small")
    request.getfixturevalue("no_broadcast")
    return request.getfixturevalue("awkward")
