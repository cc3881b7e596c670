import os
from pathlib import Path

import pytest

from ledgerflow.operators.joins import BROADCAST_LIMIT_CONF_KEY
from ledgerflow.session import build_session
from ledgerflow.sources.snapshots import Store
from tests import awkward
from tests.builders import write_data_folder


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    conf = {
        "spark.master": "local[*]",
        "spark.sql.shuffle.partitions": "8",
        # A time zone with daylight saving time exposes accidental conversion of transaction times.
        "spark.sql.session.timeZone": "America/Los_Angeles",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
        # The suite runs thousands of tiny jobs, so enlarge the codegen cache and limit UI history.
        "spark.driver.memory": "4g",
        "spark.sql.codegen.cache.maxEntries": "5000",
        "spark.sql.ui.explainMode": "simple",
        "spark.sql.ui.retainedExecutions": "10",
        "spark.ui.retainedJobs": "50",
        "spark.ui.retainedStages": "50",
    }
    session = build_session("ledgerflow-tests", conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


def _sample_data_path(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"set TEST_DATA_DIR to the folder that holds the sample {name}",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return _sample_data_path("sf0.01")


@pytest.fixture(scope="session")
def large_sample_dir() -> str:
    return _sample_data_path("sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_data_folder(tmp_path_factory.mktemp("awkward"), awkward.tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_data_folder(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def store(spark, tmp_path) -> Store:
    return Store(spark, str(tmp_path / "store"))


@pytest.fixture
def configure(spark):
    """Override the Spark session config for one test and restore it afterwards."""
    original_conf = {}

    def set_conf(overrides: dict[str, str]) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def without_broadcasts(configure):
    """Disable broadcast joins so that small tables exercise the same code paths as large ones."""
    configure(
        {BROADCAST_LIMIT_CONF_KEY: "0", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    )
