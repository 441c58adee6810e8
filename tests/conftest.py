"""Shared pytest fixtures."""

import os
from pathlib import Path

import pytest

from feedwright.session import build_session
from feedwright.storage.lake import Lake
from tests import built_tables

pytest.register_assert_rewrite("tests.support")


def sample_data_dir(scale_factor):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"], scale_factor)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    scratch_dir = tmp_path_factory.mktemp("spark")
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": f"-Dderby.stream.error.file={scratch_dir / 'derby.log'}",
        "spark.sql.warehouse.dir": str(scratch_dir / "warehouse"),
        "spark.stage.maxConsecutiveAttempts": "50",
        # Use a time zone with daylight saving to verify that results do not depend on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_session("local[*,2]", conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def lake(spark, tmp_path):
    return Lake(spark, str(tmp_path / "lake"))


@pytest.fixture(scope="session", params=["sample", "built"])
def data_dir(request, spark, tmp_path_factory):
    """Return the directory of either the sample tables or small generated tables with dirty data."""
    sample_path = sample_data_dir("sf0.01")
    if request.param == "sample":
        return str(sample_path)
    output_dir = tmp_path_factory.mktemp("tables")
    built_tables.build_tables(output_dir, sample_path / "dataset_defs.parquet")
    return str(output_dir)


@pytest.fixture
def small_data_dir():
    return str(sample_data_dir("sf0.001"))


@pytest.fixture
def sample_dir():
    return str(sample_data_dir("sf0.01"))


@pytest.fixture
def large_data_dir():
    return str(sample_data_dir("sf0.1"))


@pytest.fixture
def configure(spark):
    """Yield a function that overrides Spark session config for one test, restoring it on teardown."""
    original_conf = {}

    def set_conf(overrides):
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture
def as_if_large(configure):
    """Disable automatic broadcast joins and AQE partition coalescing so small inputs are planned like large ones."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
