import os

import pytest

from manyfit.session import build_session
from tests import awkward_tables, learnable_tables
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark():
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
        # Limit AQE partition coalescing so that groups of a few hundred rows still span several slices and tasks.
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "4k",
    }
    session = build_session("local[*]", conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("awkward"), awkward_tables.build_tables()
    )


@pytest.fixture(scope="session")
def learnable_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("learnable"), learnable_tables.build())


@pytest.fixture(scope="session")
def data_dirs(awkward_dir, tmp_path_factory) -> dict[str, str]:
    """Return input directories keyed by test data type. Sample tables are included only if TEST_DATA_DIR is set."""
    return {
        "awkward": awkward_dir,
        "empty": write_tables(tmp_path_factory.mktemp("empty"), {}),
    } | (
        {"sample": os.path.join(sample_dir, "sf0.01")}
        if (sample_dir := os.environ.get("TEST_DATA_DIR"))
        else {}
    )


@pytest.fixture
def settings(spark):
    """Override Spark session settings for the duration of one test."""
    original_conf = {}

    def set_conf(overrides: dict) -> None:
        for name, value in overrides.items():
            original_conf.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, str(value))

    yield set_conf
    for name, value in original_conf.items():
        spark.conf.unset(name) if value is None else spark.conf.set(name, value)
