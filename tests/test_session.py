"""Tests for SparkSession defaults and shuffle partition scaling."""

import pytest

from tallyhouse import build_session
from tallyhouse.session import FILE_BYTES_PER_PARTITION, scale_shuffle_partitions

SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
INITIAL_PARTITIONS_KEY = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"


def test_defaults_apply_without_overriding_explicit_config(spark):
    skew_factor_key = "spark.sql.adaptive.skewJoin.skewedPartitionFactor"
    spark.conf.set(skew_factor_key, "7")
    assert build_session().conf.get(skew_factor_key) == "7"
    spark.conf.unset(skew_factor_key)
    assert build_session().conf.get(skew_factor_key) == "2"


@pytest.mark.parametrize(
    "settings, wanted",
    [
        ({SHUFFLE_PARTITIONS_KEY: "2"}, "30"),
        ({SHUFFLE_PARTITIONS_KEY: "40"}, None),
        ({SHUFFLE_PARTITIONS_KEY: "40", INITIAL_PARTITIONS_KEY: "5"}, "30"),
        ({SHUFFLE_PARTITIONS_KEY: "2", INITIAL_PARTITIONS_KEY: "50"}, "50"),
    ],
)
def test_scaling_only_increases_partitions_and_restores_config_on_exit(
    session_with, settings, wanted
):
    session = session_with(settings)
    with scale_shuffle_partitions(session, 30 * FILE_BYTES_PER_PARTITION):
        assert session.conf.get(INITIAL_PARTITIONS_KEY, None) == wanted
    assert session.conf.get(INITIAL_PARTITIONS_KEY, None) == settings.get(
        INITIAL_PARTITIONS_KEY
    )
