import os
from pathlib import Path

import pytest

from holdfast.session import build_session
from holdfast.storage import Folder
from tests import awkward


@pytest.fixture(scope="session")
def spark():
    config = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        # AQE would otherwise coalesce these small inputs into one partition and hide partition-boundary bugs.
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    session = build_session("local[*]", config)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def spark_settings(spark):
    """Yield a function that overrides the session config for the duration of the test."""
    original_conf = {}

    def set_conf(settings: dict[str, str]) -> None:
        for key, value in settings.items():
            original_conf.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield set_conf
    set_conf(original_conf)


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds the sample tables sf0.001, sf0.01 and sf0.1",
            4,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_data(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def medium_data(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward_data(small_data, tmp_path_factory) -> str:
    return awkward.write_edge_case_tables(
        small_data, tmp_path_factory.mktemp("awkward")
    )


@pytest.fixture(scope="session")
def empty_data(small_data, tmp_path_factory) -> str:
    return awkward.write_empty_tables(small_data, tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["medium_data", "awkward_data"])
def data_dir(request) -> str:
    """Parametrize a test over the regular and edge-case datasets."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def out(spark, tmp_path) -> Folder:
    return Folder(spark, str(tmp_path / "out [1]"))
