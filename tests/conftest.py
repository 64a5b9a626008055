import os
from pathlib import Path

import pytest

import caseload
from caseload.session import get_session
from caseload.storage.warehouse import Warehouse
from tests import made_up


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a Spark session in an unrelated time zone to expose any dependence on it."""
    repo_root = str(Path(caseload.__file__).parent.parent)
    session = get_session(
        "local[*]",
        {
            "spark.executorEnv.PYTHONPATH": repo_root,
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/Los_Angeles",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def setting(spark):
    """Yield a function that overrides Spark config values for the duration of one test."""
    original_conf = {}

    def set_conf(name: str, value: str) -> None:
        original_conf.setdefault(name, spark.conf.get(name))
        spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        spark.conf.set(name, value)


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, tmp_path / "warehouse")


@pytest.fixture(scope="session")
def typical_tables():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def large_tables():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.1")


@pytest.fixture(scope="session")
def awkward_tables(tmp_path_factory):
    return made_up.write_edge_case_tables(tmp_path_factory.mktemp("awkward"), seed=1)


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory):
    """Write empty tables plus one run log entry, without which the checks raise an error."""
    return made_up.write_tables(
        tmp_path_factory.mktemp("empty"), extract_runs=[made_up.run()]
    )


@pytest.fixture(params=["typical", "awkward", "empty"])
def tables(request):
    return request.getfixturevalue(f"{request.param}_tables")
