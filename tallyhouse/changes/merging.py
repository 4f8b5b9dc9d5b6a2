"""Apply the change feed to the orders table and the monthly revenue mart."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse import model
from tallyhouse.changes.feed import latest_updates
from tallyhouse.functions.orders import order_month
from tallyhouse.functions.times import month_start
from tallyhouse.model import (
    BIGINT,
    ITEMS,
    ORDERS,
    PURCHASED_AT,
    TIMESTAMP,
    TableSet,
    build_schema,
)
from tallyhouse.operators.joins import skew_aware_join
from tallyhouse.operators.reports import union_all
from tallyhouse.sales.marts import monthly_revenue
from tallyhouse.scope import REPORTING_PERIOD, Scope
from tallyhouse.sources.files import exists
from tallyhouse.sources.keyed_table import KeyedTable
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.warehouse import Warehouse

_APPEND_LOG_DIRS = "appended_updates", "quarantine/new_orders"


def _filter_unprocessed_updates(updates: DataFrame, log_dir: str) -> DataFrame:
    """Return updates whose `update_id` is not already recorded in `log_dir`."""
    spark = updates.sparkSession
    if not exists(spark, log_dir):
        return updates
    return updates.join(
        spark.read.schema("update_id long").parquet(log_dir), "update_id", "anti"
    )


def append_orders(
    warehouse: Warehouse, customers: DataFrame, updates: DataFrame
) -> DataFrame:
    """Append the feed's new orders to the warehouse, and return each incoming order's `outcome`.

    Orders that already exist or reference an unknown customer are written to
    `quarantine/new_orders`, unless the same update was previously quarantined or accepted.
    Existing rows are never modified, so replaying the same updates writes no new rows.
    """
    existing_ids = warehouse.read(ORDERS).select(
        "order_id", F.lit(True).alias("is_stored")
    )
    customer_ids = customers.select("customer_id", F.lit(True).alias("has_customer"))
    outcome = (
        F.when(F.col("is_stored"), "duplicate_key")
        .when(F.isnotnull("customer_id") & F.isnull("has_customer"), "unknown_customer")
        .otherwise("appended")
    )
    incoming = latest_updates(updates).join(existing_ids, "order_id", "left")
    # Materialize the outcomes before appending to the table they are computed from.
    validated = materialize(
        skew_aware_join(incoming, customer_ids, "customer_id", "left").select(
            *ORDERS.columns, "update_id", outcome.alias("outcome")
        )
    )
    is_new = F.col("outcome") == "appended"
    log_dir, quarantine_dir = (
        f"{warehouse.folder}/{name}" for name in _APPEND_LOG_DIRS
    )
    rejected = _filter_unprocessed_updates(
        _filter_unprocessed_updates(validated.filter(~is_new), log_dir), quarantine_dir
    )
    rejected.select(validated.columns).write.parquet(quarantine_dir, mode="append")
    _filter_unprocessed_updates(validated.filter(is_new), log_dir).select(
        "update_id"
    ).write.parquet(log_dir, mode="append")
    warehouse.append(ORDERS, validated.filter(is_new))
    return validated.select("order_id", "update_id", "outcome")


class MergeCounts(NamedTuple):
    inserted: int
    updated: int


class OrderStore:
    """A persistent orders table with idempotent upserts that tolerate out-of-order updates."""

    _VERSION = {"changed_at": "last_changed_at", "update_id": "last_update_id"}
    _ORIGIN = {
        "last_changed_at": TIMESTAMP,
        "last_update_id": BIGINT,
        "was_new": model.BOOLEAN,
        "purchased_before": TIMESTAMP,
    }

    def __init__(self, spark: SparkSession, path: str):
        schema = build_schema({**ORDERS.types, **self._ORIGIN})
        self.table = KeyedTable(spark, path, schema, ORDERS.key)

    def start(self, orders: DataFrame) -> None:
        """Write the initial snapshot, unless the table is already initialised."""
        self.table.replace(
            0, orders.withColumns(dict.fromkeys(self._ORIGIN, F.lit(None)))
        )

    def merge(self, updates: DataFrame) -> MergeCounts:
        """Upsert each order's latest update, unless the existing row is at least as recent."""
        incoming = latest_updates(updates).withColumnsRenamed(self._VERSION)
        # Initial snapshot rows have version (null, null), which sorts before any update's version.
        row_version = F.struct(*self._VERSION.values())
        existing = self.table.lookup(updates).select(
            "order_id",
            row_version.alias("stored"),
            F.col(PURCHASED_AT).alias("purchased_before"),
        )
        is_new = F.isnull("stored")
        upserts = incoming.join(existing, "order_id", "left").filter(
            is_new | (row_version > F.col("stored"))
        )

        table_version = self.table.next_version()
        self.table.upsert(table_version, upserts.withColumn("was_new", is_new))
        counts = F.count_if("was_new"), F.count_if(~F.col("was_new"))
        return MergeCounts(*self.table.changes(table_version).agg(*counts).first())

    def read(self) -> DataFrame:
        """Return the current orders, each with the id of its last applied update, if any."""
        return self.table.read().select(*ORDERS.columns, "last_update_id")


class MonthlyMart:
    """A persistent monthly revenue mart over an `OrderStore`, refreshed incrementally by month.

    Each mart version corresponds to the order store version with the same number.
    """

    def __init__(self, spark: SparkSession, path: str, scope: Scope = REPORTING_PERIOD):
        schema = build_schema(
            {
                "order_month": TIMESTAMP,
                "total_orders": BIGINT,
                "total_customers": BIGINT,
                "total_revenue": model.MONEY_TOTAL,
                "avg_item_value": model.MONEY_TOTAL,
                "refreshed": model.BOOLEAN,
            }
        )
        self.table = KeyedTable(spark, path, schema, ["order_month"])
        self.scope = scope

    def start(self, tables: TableSet, store: OrderStore) -> None:
        """Build the mart from the store's initial snapshot, unless already initialised."""
        mart = monthly_revenue(
            tables.replace(ORDERS, store.table.read(before=1)), self.scope
        )
        self.table.replace(0, mart.withColumn("refreshed", F.lit(False)))

    def figures(
        self, tables: TableSet, orders: DataFrame, months: DataFrame
    ) -> DataFrame:
        """Compute mart rows for the given months, aggregating only those months' order items."""
        scoped_orders = orders.filter(self.scope.covers()).withColumn(
            "order_month", order_month()
        )
        affected = materialize(
            skew_aware_join(
                scoped_orders, months, "order_month", "semi", match_nulls=True
            ).select("order_id", "customer_id", "order_status", PURCHASED_AT)
        )
        items = tables[ITEMS].join(affected, "order_id", "semi")
        return monthly_revenue(
            tables.replace(ORDERS, affected).replace(ITEMS, items), self.scope
        )

    def catch_up(self, tables: TableSet, store: OrderStore) -> None:
        """Recompute months changed since the last refresh, and delete those left with no orders.

        An update that changes an order's purchase time affects both its old and new month.
        """
        pending_versions = range(self.table.next_version(), store.table.next_version())
        if not pending_versions:
            return
        month_pair = F.array(order_month(), month_start("purchased_before"))
        changes = union_all(map(store.table.changes, pending_versions))
        changed_months = materialize(
            changes.select(F.explode(month_pair).alias("order_month")).distinct()
        )
        metrics = self.figures(tables, store.read(), changed_months)
        upserts = skew_aware_join(
            changed_months, metrics, "order_month", "left", match_nulls=True
        )
        self.table.upsert(
            pending_versions[-1],
            upserts.withColumn("refreshed", F.lit(True)),
            remove_if=F.isnull("total_orders"),
        )

    def read(self) -> DataFrame:
        return self.table.read().orderBy("order_month")
