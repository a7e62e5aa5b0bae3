"""Shared pytest fixtures."""

import os
import uuid

import pytest

from tests.support import settings
from visitlake.operators.skew import MIN_HOT_ROWS_SETTING
from visitlake.session import build_session
from visitlake.sources.lake import Lake
from visitlake.sources.warehouse import Warehouse


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Shared local SparkSession. The session and JVM use DST zones to expose time zone bugs."""
    session = build_session(
        "local[*]",
        {
            "spark.driver.extraJavaOptions": "-Duser.timezone=America/Chicago",
            "spark.driver.memory": "4g",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root():
    """Directory containing the sf0.001, sf0.01 and sf0.1 sample datasets."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the samples", pytrace=False
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture
def as_if_large(spark):
    """Force large-table code paths: disable auto-broadcast and coalescing, and split hot keys."""
    conf_overrides = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        MIN_HOT_ROWS_SETTING: "1",
    }
    with settings(spark, conf_overrides):
        yield


@pytest.fixture
def lake(spark, tmp_path):
    return Lake(spark, str(tmp_path / "lake"))


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"), f"test_{uuid.uuid4().hex}")
