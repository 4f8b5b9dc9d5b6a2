"""Warehouse storage: nine typed Parquet tables under one folder."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.concurrency import map_concurrently
from tallyhouse.model import ORDERS, PURCHASED_AT, TABLES, Table, TableSet
from tallyhouse.sources import files

_BUCKET_COLUMN = "order_id"


@dataclass(frozen=True)
class Warehouse:
    """Reads and writes tables using their declared schemas, resolving columns by name."""

    spark: SparkSession
    folder: str

    def path(self, table: Table) -> str:
        return f"{self.folder}/{table.name}"

    def exists(self) -> bool:
        return files.exists(self.spark, self.path(ORDERS))

    def read(self, table: Table) -> DataFrame:
        """Read a table. Raise if its write is incomplete, rather than return partial data."""
        if not files.is_complete(self.spark, self.path(table)):
            raise FileNotFoundError(
                f"warehouse table is not loaded: {self.path(table)}"
            )
        if num_buckets := self._buckets(table):
            return self.spark.table(self._declare(table, num_buckets))
        return self.spark.read.schema(table.schema).parquet(self.path(table))

    def tables(self) -> TableSet:
        """Return all nine tables. Raise if a load is in progress or was interrupted."""
        if files.read_text(self.spark, f"{self.folder}/_state") == "loading":
            raise RuntimeError(
                f"the load of {self.folder} has not finished; run it again"
            )
        return TableSet(self.read, bucketed=bool(self._buckets(ORDERS)))

    @contextmanager
    def loading(self) -> Iterator[None]:
        """Mark the warehouse as loading, so that `tables` raises until the block succeeds."""
        files.write_text(self.spark, f"{self.folder}/_state", "loading")
        yield
        files.write_text(self.spark, f"{self.folder}/_state", "loaded")

    def create_tables(self) -> None:
        """Drop all nine tables and recreate them empty."""

        def create_empty_table(table: Table) -> None:
            empty_df = self.spark.range(0).select(
                *(F.lit(None).alias(c) for c in table.columns)
            )
            self.recreate(table, empty_df)

        with self.loading():
            map_concurrently(self.spark, create_empty_table, TABLES)

    def recreate(
        self, table: Table, df: DataFrame, num_buckets: int | None = None
    ) -> None:
        """Drop the table and recreate it from `df`.

        If `num_buckets` is set, tables with an `order_id` are bucketed by it, so orders join to
        their item, review and payment totals without a shuffle. All rows of an order are then
        processed by one task, so leave it unset if a single order is large enough to skew a bucket.
        """
        df = _cast_to_schema(table, df)
        if num_buckets and _BUCKET_COLUMN in table.columns:
            bucketed_df = df.repartition(num_buckets, _BUCKET_COLUMN)
            files.overwrite_writer(bucketed_df).insertInto(
                self._declare(table, num_buckets)
            )
            files.write_text(
                self.spark, f"{self.path(table)}/_buckets", str(num_buckets)
            )
            return
        if table is ORDERS:
            # Sorting lets date range filters skip pages using Parquet's min/max statistics.
            df = df.sortWithinPartitions(PURCHASED_AT)
        files.overwrite_writer(df).parquet(
            self.path(table), compression=files.COMPACT_CODEC
        )

    def append(self, table: Table, df: DataFrame) -> None:
        """Append rows to the table. The caller is responsible for validating their keys."""
        writer = _cast_to_schema(table, df).write.mode("append")
        if num_buckets := self._buckets(table):
            writer.insertInto(self._declare(table, num_buckets))
        else:
            writer.parquet(self.path(table))

    def register(self, database: str) -> None:
        """Register the tables under `database` in the session catalog, for SQL clients."""
        self.spark.sql(
            "CREATE DATABASE IF NOT EXISTS IDENTIFIER(:name)", {"name": database}
        )
        for table in TABLES:
            name = f"{database}.{table.name}"
            if self.spark.catalog.tableExists(name):
                self.spark.catalog.refreshTable(name)
            else:
                path = files.qualify_path(self.spark, self.path(table))
                self.spark.catalog.createTable(name, path, "parquet", table.schema)

    def _buckets(self, table: Table) -> int:
        return int(files.read_text(self.spark, f"{self.path(table)}/_buckets") or 0)

    def _declare(self, table: Table, num_buckets: int) -> str:
        """Register the bucketed table and return its name. Bucketing requires a catalog entry."""
        name = f"{table.name}_{hashlib.sha256(self.folder.encode()).hexdigest()[:12]}_{num_buckets}"
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {name} ({table.schema.toDDL()}) USING parquet"
            f" CLUSTERED BY ({_BUCKET_COLUMN}) INTO {num_buckets} BUCKETS LOCATION :path",
            {"path": files.qualify_path(self.spark, self.path(table))},
        )
        self.spark.catalog.refreshTable(name)
        return name


def _cast_to_schema(table: Table, df: DataFrame) -> DataFrame:
    return df.select(
        *(F.col(name).cast(data_type) for name, data_type in table.types.items())
    )
