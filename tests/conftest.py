import os

import pytest

from meterlake.operators.joins import BROADCAST_BYTES_CONF
from meterlake.plans.refresh import LakePaths
from meterlake.runtime import build_session
from tests.support import data_root


@pytest.fixture(scope="session")
def spark():
    config = {
        "spark.sql.shuffle.partitions": "4",
        # Use a time zone with daylight saving time to expose unintended wall-clock time shifts.
        "spark.sql.session.timeZone": "America/New_York",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", config)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture
def lake(spark, tmp_path):
    return LakePaths(spark, str(tmp_path / "lake"))


@pytest.fixture
def many_partitions(spark):
    """Disable AQE partition coalescing so that groups span multiple partitions."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


@pytest.fixture
def no_broadcast(spark):
    """Treat every lookup table as too large to broadcast, as it may be on a cluster."""
    spark.conf.set(BROADCAST_BYTES_CONF, 0)
    yield
    spark.conf.unset(BROADCAST_BYTES_CONF)
