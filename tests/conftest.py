from __future__ import annotations

import os
from functools import cache

import pytest

from sensorlens.session import build_session
from tests.support.awkward import write_edge_case_tables
from tests.support.plain import ReferenceResults

EDGE_CASE_DATASET = "awkward"


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        action="append",
        help=f"a folder in TEST_DATA_DIR to check the queries on, or '{EDGE_CASE_DATASET}' (default: that and sf0.001)",
    )


def pytest_generate_tests(metafunc):
    if "data_dir" in metafunc.fixturenames:
        datasets = metafunc.config.getoption("--tables", None) or [
            "sf0.001",
            EDGE_CASE_DATASET,
        ]
        metafunc.parametrize("data_dir", datasets, indirect=True)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create the shared SparkSession. Its time zone is deliberately far from UTC, since no result may depend on it."""
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.driver.memory": "4g",
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "Asia/Kathmandu",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def supplied():
    """Return a function that maps a dataset name, such as ``sf0.001``, to its directory in ``TEST_DATA_DIR``."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytest.ExitCode.USAGE_ERROR,
        )
    return lambda dataset: os.path.join(os.environ["TEST_DATA_DIR"], dataset)


@pytest.fixture(scope="session")
def model_path(supplied):
    return f"{supplied('sf0.001')}/model_weights.parquet"


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory, model_path):
    dataset_dir = tmp_path_factory.mktemp(EDGE_CASE_DATASET)
    write_edge_case_tables(dataset_dir, model_path)
    return str(dataset_dir)


@pytest.fixture
def data_dir(request, supplied):
    return (
        request.getfixturevalue("awkward_dir")
        if request.param == EDGE_CASE_DATASET
        else supplied(request.param)
    )


@pytest.fixture(scope="session")
def plain_results():
    return cache(ReferenceResults)


@pytest.fixture
def plain(plain_results, data_dir):
    """Return the reference results for the tables in ``data_dir``, computed without Spark."""
    return plain_results(data_dir)
