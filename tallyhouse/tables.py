"""Load analysis-ready tables from a data folder."""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.cleaning.rules import clean
from tallyhouse.concurrency import map_concurrently
from tallyhouse.model import CUSTOMERS, ITEMS, ORDERS, REVIEWS, Table, TableSet
from tallyhouse.sources import files
from tallyhouse.sources.raw import RawFolder, open_raw
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.warehouse import Warehouse


def open_tables(
    spark: SparkSession,
    folder: str,
    reused_columns: Mapping[Table, Sequence[str]] | None = None,
    in_place: Collection[Table] = (),
) -> TableSet:
    """Return the warehouse tables in `folder` if present, or else raw tables cleaned on read.

    `reused_columns` maps tables that a job reads repeatedly to the columns it needs. If raw, they
    are cleaned once, eagerly, and materialized with only those columns. Tables in `in_place` are
    also cleaned eagerly, shuffling only the rows with duplicate keys.

    Deduplication must see every row for a key before any filter applies. For large datasets, load
    the warehouse once and query that, as status and period filters are pushed down to its scans.
    """
    warehouse = Warehouse(spark, folder)
    if warehouse.exists():
        return warehouse.tables()
    reused_columns = reused_columns or {}

    def prepare_table(table: Table, raw_df: DataFrame) -> DataFrame:
        cleaned_df = clean(table, raw_df, table in in_place)
        return (
            materialize(cleaned_df.select(*reused_columns[table]))
            if table in reused_columns
            else cleaned_df
        )

    tables = open_raw(spark, folder).map(prepare_table)
    map_concurrently(spark, tables.__getitem__, {*reused_columns, *in_place})
    return tables


def sales_input_bytes(spark: SparkSession, folder: str) -> int:
    """Return the total file size in bytes of the orders, items, customers and reviews tables."""
    warehouse = Warehouse(spark, folder)
    source = warehouse if warehouse.exists() else RawFolder(spark, folder)
    paths = map(source.path, (ORDERS, ITEMS, CUSTOMERS, REVIEWS))
    return sum(
        files.total_bytes(spark, path) for path in paths if files.exists(spark, path)
    )
