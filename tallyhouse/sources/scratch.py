"""Scratch storage in the cluster's shared checkpoint directory, which survives executor loss."""

from __future__ import annotations

import threading
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.session import is_local_mode, get_local_scratch_dir
from tallyhouse.sources.files import COMPACT_CODEC, resolve_hadoop_path

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_checkpoint_dir_lock = threading.Lock()
_block_folder: ContextVar[str | None] = ContextVar("scratch_block_folder", default=None)
_codec: ContextVar[str | None] = ContextVar("scratch_codec", default=COMPACT_CODEC)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory.

    It must be configured except in local mode, which falls back to a temporary directory.
    """
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not is_local_mode(spark):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
        )
    with _checkpoint_dir_lock:
        return get_local_scratch_dir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def _write_and_reload(
    block: str | None, rows: DataFrame, partition_by: str | None = None
) -> DataFrame:
    spark = rows.sparkSession
    path = (
        f"{block}/{uuid.uuid4().hex}" if block else new_scratch_path(spark, "scratch")
    )
    rows.write.parquet(path, partitionBy=partition_by, compression=_codec.get())
    if not block:
        fs, hadoop_path = resolve_hadoop_path(spark, path)
        fs.deleteOnExit(hadoop_path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Write `rows` as Parquet under the checkpoint directory and read it back for reuse.

    Downstream reads benefit from column pruning, the optimizer gets accurate size statistics, and
    executor loss causes no recomputation. The table is deleted when the enclosing `scratch_block`
    exits or, if there is none, when the application ends.
    """
    return _write_and_reload(_block_folder.get(), rows, partition_by)


@contextmanager
def scratch_block(
    spark: SparkSession, codec: str | None = COMPACT_CODEC
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Store the tables materialized in this block in a new directory that is deleted on exit.

    Yields a function that materializes a result in the enclosing scope, so it outlives the block.
    All tables are compressed with `codec`, or with the session default if it is None.
    """
    block_dir = new_scratch_path(spark, "scratch")
    enclosing_dir = _block_folder.get()
    dir_token = _block_folder.set(block_dir)
    codec_token = _codec.set(codec)
    try:
        yield partial(_write_and_reload, enclosing_dir)
    finally:
        _block_folder.reset(dir_token)
        _codec.reset(codec_token)
        fs, hadoop_path = resolve_hadoop_path(spark, block_dir)
        fs.delete(hadoop_path, True)
