"""Shared fixtures for the Spark session and the test datasets."""

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests import awkward_tables
from tests.support import Tables, tiny_limits
from weighbridge.operators.uplift.classifier import PRESETS
from weighbridge.session import build_session

EDGE_CASE_DATASET = "awkward"


def pytest_addoption(parser: pytest.Parser) -> None:
    parser.addoption(
        "--tables",
        action="append",
        help=f"a folder under TEST_DATA_DIR, or '{EDGE_CASE_DATASET}'; may be repeated",
    )


def pytest_generate_tests(metafunc: pytest.Metafunc) -> None:
    if "tables" in metafunc.fixturenames:
        dataset_names = metafunc.config.getoption("--tables") or [EDGE_CASE_DATASET]
        metafunc.parametrize("tables", dataset_names, indirect=True)


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    spark_conf = {
        "spark.master": os.environ.get("TEST_MASTER", "local[*]"),
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        # Fail any test that triggers an implicit cross join.
        "spark.sql.crossJoin.enabled": "false",
    }
    with build_session("weighbridge tests", spark_conf) as session:
        session.sparkContext.setLogLevel("ERROR")
        yield session


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory, data_root: Path) -> Path:
    folder = tmp_path_factory.mktemp(EDGE_CASE_DATASET)
    awkward_tables.write_all_tables(folder, like=data_root / "sf0.001")
    return folder


@pytest.fixture
def sample(data_root: Path) -> Tables:
    """Return the mid-sized (sf0.01) sample tables."""
    return Tables(data_root / "sf0.01")


@pytest.fixture
def as_if_large(spark: SparkSession) -> Iterator[None]:
    """Lower the size thresholds so that small inputs exercise the large-input code paths."""
    with tiny_limits(spark):
        yield


@pytest.fixture
def awkward(awkward_dir: Path, as_if_large: None) -> Tables:
    """Return the small, skewed edge-case tables, with the large-input code paths enabled."""
    return Tables(awkward_dir)


@pytest.fixture
def tables(request: pytest.FixtureRequest, data_root: Path) -> Tables:
    """Return each dataset selected with ``--tables``, defaulting to the edge-case dataset."""
    if request.param == EDGE_CASE_DATASET:
        return request.getfixturevalue(EDGE_CASE_DATASET)
    return Tables(data_root / request.param)


@pytest.fixture
def short_training(monkeypatch: pytest.MonkeyPatch) -> None:
    """Reduce ``maxIter`` for tests of job wiring. Accuracy tests use the full presets."""
    for model_type, max_iter in {"GBT": 3, "MLP": 20, "LinearSVC": 10}.items():
        monkeypatch.setitem(PRESETS[model_type][1], "maxIter", max_iter)
