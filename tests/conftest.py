from __future__ import annotations

import pytest

from tallyhouse import build_session
from tests.busy_shop import generate_large_tables
from tests.messy_data import generate_messy_tables
from tests.small_shop import SMALL_SHOP
from tests.support import measure_io_bytes, folder_bytes, sample_dir, write_data

# Thousands of small jobs generate enough code to exhaust the JVM's default code cache.
_FAST_JVM_OPTIONS = "-XX:ReservedCodeCacheSize=768m -XX:+UseParallelGC -Xms2g"


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("spark")
    return build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "2",
            "spark.checkpoint.dir": str(base_dir / "shared"),
            "spark.sql.warehouse.dir": str(base_dir / "catalog"),
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": _FAST_JVM_OPTIONS,
            "spark.log.level": "ERROR",
        },
    )


@pytest.fixture
def session_with(spark):
    """Return a factory for Spark sessions with configuration overrides."""

    def create_session(overrides):
        session = spark.newSession()
        for key, value in overrides.items():
            session.conf.set(key, value)
        return session

    return create_session


@pytest.fixture
def scattered(session_with):
    """Return a session that spreads small inputs over many partitions to simulate a cluster."""
    return session_with(
        {
            "spark.sql.shuffle.partitions": "11",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )


@pytest.fixture(scope="session")
def messy(tmp_path_factory):
    return write_data(tmp_path_factory.mktemp("messy"), **generate_messy_tables())


@pytest.fixture(scope="session")
def empty(tmp_path_factory):
    return write_data(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def shop(tmp_path_factory):
    return write_data(tmp_path_factory.mktemp("shop"), **SMALL_SHOP)


@pytest.fixture(scope="session")
def traffic(spark, tmp_path_factory):
    """Return a function that measures a job's shuffle, spill and output bytes per input byte."""
    data_dir = write_data(tmp_path_factory.mktemp("busy"), **generate_large_tables())

    def measure_io_amplification(job, *args):
        io_bytes = measure_io_bytes(
            spark, lambda: job(spark, data_dir, *args).collect()
        )
        assert io_bytes > 0
        return io_bytes / folder_bytes(data_dir)

    return measure_io_amplification


@pytest.fixture(scope="session")
def sample():
    return sample_dir("sf0.01")
