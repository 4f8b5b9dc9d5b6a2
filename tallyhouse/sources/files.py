"""File utilities for any Hadoop-compatible file system available to the session."""

from __future__ import annotations

from contextlib import closing

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

# Snappy, Spark's default Parquet codec, only compresses repeats, so IDs stay at full size.
COMPACT_CODEC = "zstd"

_SUCCESS_MARKER = "_SUCCESS"


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop FileSystem and Path objects for `path`."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Fully qualify `path` so that the catalog does not resolve it against its own directory."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def require_path(spark: SparkSession, path: str) -> str:
    """Return `path`, or raise FileNotFoundError if it does not exist."""
    if not exists(spark, path):
        raise FileNotFoundError(f"input not found: {path}")
    return path


def overwrite_writer(df: DataFrame) -> DataFrameWriter:
    """Return an overwrite-mode writer that adds a `_SUCCESS` marker once all tasks commit."""
    marker_option = "mapreduce.fileoutputcommitter.marksuccessfuljobs"
    return df.write.mode("overwrite").option(marker_option, "true")


def is_complete(spark: SparkSession, directory: str) -> bool:
    """Return whether the directory has the `_SUCCESS` marker written by `overwrite_writer`."""
    return exists(spark, f"{directory}/{_SUCCESS_MARKER}")


def list_child_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it does not exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, directory)
    if not fs.exists(hadoop_path):
        return []
    return sorted(child.getPath().getName() for child in fs.listStatus(hadoop_path))


def fingerprint(spark: SparkSession, path: str) -> str:
    """Return a digest of the names, sizes and modification times of files at or under `path`."""
    files_df = spark.read.format("binaryFile").load(path, recursiveFileLookup=True)
    metadata_hash = F.xxhash64("path", "length", "modificationTime")
    return "{}-{}".format(*files_df.agg(F.count("*"), F.bit_xor(metadata_hash)).first())


def total_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of the files at or under `path`."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file, overwriting any existing content."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    with closing(fs.create(hadoop_path, True)) as stream:
        stream.write(bytearray(text.encode()))


def read_text(spark: SparkSession, path: str) -> str | None:
    """Read a small text file, or return None if it does not exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()
