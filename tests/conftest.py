import os
from contextlib import chdir, contextmanager
from pathlib import Path

import pytest

from tests import collections_built
from trackframe import storage
from trackframe.session import build_session


@pytest.fixture(scope="session")
def shared_folder(tmp_path_factory) -> Path:
    return tmp_path_factory.mktemp("shared")


@pytest.fixture(scope="session")
def spark(shared_folder, tmp_path_factory):
    local_conf = {"spark.sql.shuffle.partitions": "8", "spark.driver.memory": "4g"}
    # Start outside the repo so Python workers cannot import the package, as on a cluster where it isn't installed.
    with chdir(tmp_path_factory.mktemp("elsewhere")):
        session = build_session(
            "local[*]", {**local_conf, "spark.checkpoint.dir": str(shared_folder)}
        )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the sample collections",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return collections_built.write_edge_case_collection(
        tmp_path_factory.mktemp("awkward")
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return collections_built.write_collection(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def bare_dir(tmp_path_factory) -> str:
    return collections_built.write_sparse_collection(tmp_path_factory.mktemp("bare"))


@pytest.fixture
def settings(spark):
    """Override Spark session settings for one test and restore them afterwards."""
    original_conf = {}

    def set_conf(overrides: dict[str, object]) -> None:
        for name, value in overrides.items():
            original_conf.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, str(value))

    yield set_conf
    for name, value in original_conf.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def many_partitions(settings):
    """Disable partition coalescing and automatic broadcast joins so small inputs behave like large ones."""
    settings(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": -1,
        }
    )


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def stop_before_publishing(monkeypatch):
    """Return a context manager that interrupts a job after it writes all its tables but before it publishes them."""

    def raise_interrupted(*_):
        raise InterruptedError("stopped by the test")

    @contextmanager
    def interrupt_publish():
        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="stopped by the test"
        ):
            patch.setattr(storage, "create_text", raise_interrupted)
            yield

    return interrupt_publish
