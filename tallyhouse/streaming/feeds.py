"""Streaming file sources for the views."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallyhouse.sources import files


def read_landing_stream(
    spark: SparkSession, folder: str, schema: StructType, files_per_batch: int
) -> DataFrame:
    """Stream Parquet files from a folder. The file limit also bounds a hot key's rows per batch."""
    reader = spark.readStream.schema(schema).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(folder)


def backfill_landing_folder(source_df: DataFrame, folder: str, min_files: int) -> int:
    """Copy a static table to a landing folder without a shuffle, and return the file count.

    An already populated folder is left unchanged, so that its readers' checkpoints stay valid.
    """
    spark = source_df.sparkSession
    if not files.is_complete(spark, folder):
        rows_per_file = math.ceil(source_df.count() / min_files)
        files.overwrite_writer(source_df).option(
            "maxRecordsPerFile", rows_per_file
        ).parquet(folder)
    return sum(
        name.endswith(".parquet") for name in files.list_child_names(spark, folder)
    )
