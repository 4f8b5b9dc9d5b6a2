"""SparkSession setup and tuned default configuration.

Results do not depend on these settings, so jobs can also run on an externally created session.
"""

from __future__ import annotations

import math
import re
import tempfile
from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager
from functools import cache
from pathlib import Path

from pyspark.sql import SparkSession

_START_UP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Jobs share most of their generated code, and the default codegen cache is too small for it.
    "spark.sql.codegen.cache.maxEntries": "4000",
    # Recording a Python call site for every column expression slows plan building.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# AQE splits skewed join partitions at runtime. A hot key compresses well, so its partition looks
# smaller than it is, and Spark's default factor of 5 would miss the skew.
SKEW_SETTINGS = {
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
}

_SQL_DEFAULTS = {
    **SKEW_SETTINGS,
    "spark.sql.session.timeZone": "UTC",
    # Use a shuffled hash join instead of a sort-merge join when partitions are small enough.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
}

# Input files are compressed; their rows take many times more memory during joins and sorts.
FILE_BYTES_PER_PARTITION = 8 << 20
_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
_INITIAL_PARTITIONS_KEY = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. Leave `master` unset when running under spark-submit."""
    settings = {**_START_UP_SETTINGS, **(settings or {})}
    builder = SparkSession.builder.appName("tallyhouse").config(map=settings)
    spark = (builder.master(master) if master else builder).getOrCreate()
    apply_defaults(spark, _SQL_DEFAULTS)
    return spark


def apply_defaults(spark: SparkSession, settings: Mapping[str, str]) -> None:
    """Apply each setting unless the cluster or the caller has already set it."""
    for key, value in settings.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


@contextmanager
def overridden(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            elif value != settings[key]:
                spark.conf.set(key, value)


def scale_shuffle_partitions(
    spark: SparkSession, file_bytes: int
) -> AbstractContextManager[None]:
    """Return a context manager that scales shuffle partitions to the input size to avoid spills.

    AQE coalesces small partitions but does not split uniformly large ones.
    The session's configured partition count is kept if it is higher.
    """
    configured_partitions = int(
        spark.conf.get(_INITIAL_PARTITIONS_KEY, None)
        or spark.conf.get(_SHUFFLE_PARTITIONS_KEY)
    )
    required_partitions = math.ceil(file_bytes / FILE_BYTES_PER_PARTITION)
    return overridden(
        spark,
        (
            {_INITIAL_PARTITIONS_KEY: str(required_partitions)}
            if required_partitions > configured_partitions
            else {}
        ),
    )


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether tasks run in the driver process, sharing its disk and memory."""
    return bool(re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master))


@cache
def _get_temp_dir() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="tallyhouse-", ignore_cleanup_errors=True)


def get_local_scratch_dir() -> str:
    """Return the URI of the local-mode scratch directory, which is deleted on process exit."""
    return Path(_get_temp_dir().name).as_uri()
