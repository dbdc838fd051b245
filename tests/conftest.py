"""Shared fixtures for the Spark session and test data directories."""

import os

import pytest

from hazecast.session import build_session
from tests.odd_tables import write_edge_case_tables
from tests.plan_checks import LARGE_TABLE_CONF


@pytest.fixture(scope="session")
def spark():
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        # The suite runs hundreds of tiny jobs, so limit UI history and skip checksum files.
        "spark.driver.memory": "2g",
        "spark.sql.ui.explainMode": "simple",
        "spark.sql.ui.retainedExecutions": "10",
        "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
        # Use a zone with daylight saving time to expose time-zone-dependent behaviour.
        "spark.sql.session.timeZone": "Europe/Paris",
    }
    session = build_session("local[*]", conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def tiny_dir(data_root):
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("odd tables")
    write_edge_case_tables(data_dir)
    return str(data_dir)


@pytest.fixture
def configure(spark):
    """Yield a function that overrides Spark configuration for the duration of a test."""
    original_conf = {}

    def set_conf(key, value):
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def as_if_large(configure):
    """Force the large-table code paths on small data for the duration of a test."""
    for key, value in LARGE_TABLE_CONF.items():
        configure(key, value)


@pytest.fixture(params=["small", "large"])
def either_size(request):
    """Run a test on both the default and the large-table code paths."""
    if request.param == "large":
        request.getfixturevalue("as_if_large")
