"""Change feed jobs. Tables are written to `output_dir`, or to a new shared scratch directory.

Existing tables in `output_dir` are reused, so an interrupted job can be rerun.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.changes.feed import split_by_arrival_time, build_status_history
from tallyhouse.changes.merging import MonthlyMart, OrderStore, append_orders
from tallyhouse.functions.numbers import cast_decimals_to_double
from tallyhouse.model import CUSTOMERS, ORDERS
from tallyhouse.operators.reports import build_constant_rows
from tallyhouse.scope import REPORTING_PERIOD, Scope
from tallyhouse.sources.csv_files import write_csv
from tallyhouse.sources.files import is_complete
from tallyhouse.sources.raw import read_updates
from tallyhouse.sources.scratch import new_scratch_path, scratch_block
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.tables import open_tables


def append_new_orders(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append new orders from the change feed, rejecting existing ids and unknown customers."""
    tables = open_tables(spark, data_dir)
    target = Warehouse(spark, output_dir or new_scratch_path(spark, "appended"))
    if not is_complete(spark, target.path(ORDERS)):
        target.recreate(ORDERS, tables[ORDERS])
    return append_orders(target, tables[CUSTOMERS], read_updates(spark, data_dir))


def upsert_orders(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, batches: int = 3
) -> DataFrame:
    """Upsert the change feed into the orders table in batches, and report counts per batch."""
    base_dir = output_dir or new_scratch_path(spark, "merged")
    store = OrderStore(spark, f"{base_dir}/current_orders")
    store.start(open_tables(spark, data_dir)[ORDERS])
    report = [
        {"batch_no": batch_no, **store.merge(batch)._asdict()}
        for batch_no, batch in enumerate(
            split_by_arrival_time(read_updates(spark, data_dir), batches), 1
        )
    ]
    if report:
        write_csv(build_constant_rows(spark, report), f"{base_dir}/merge_report")
    return store.read()


def refresh_monthly_revenue(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    scope: Scope = REPORTING_PERIOD,
) -> DataFrame:
    """Initialise the orders table and monthly mart, then refresh months affected by the feed."""
    base_dir = output_dir or new_scratch_path(spark, "mart")
    store = OrderStore(spark, f"{base_dir}/current_orders")
    mart = MonthlyMart(spark, f"{base_dir}/monthly_mart", scope)
    with scratch_block(spark):
        tables = open_tables(spark, data_dir)
        store.start(tables[ORDERS])
        mart.start(tables, store)
        store.merge(read_updates(spark, data_dir))
        mart.catch_up(tables, store)
    return cast_decimals_to_double(mart.read())


def order_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the time each order spent in each status from the change feed."""
    return build_status_history(read_updates(spark, data_dir))
