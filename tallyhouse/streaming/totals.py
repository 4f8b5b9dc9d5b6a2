"""Running totals over raw streams in which duplicates of a key may arrive out of order.

A late record with a lower line number replaces one that was already counted, which a streaming
aggregation cannot retract. A state table therefore stores each key's contribution, and the totals
are updated incrementally from its changes.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from tallyhouse import model
from tallyhouse.cleaning.rules import standardise_and_deduplicate, rejection_reason
from tallyhouse.customers import rfm
from tallyhouse.enrichment import item_totals
from tallyhouse.functions.orders import order_month
from tallyhouse.model import (
    BIGINT,
    LINE_NO,
    MONEY_TOTAL,
    CUSTOMER_UNIQUE_ID,
    PURCHASED_AT,
    TEXT,
    TIMESTAMP,
)
from tallyhouse.operators.joins import skew_aware_join
from tallyhouse.scope import REPORTING_PERIOD, Scope
from tallyhouse.sources.keyed_table import KeyedTable, StoredIndex
from tallyhouse.streaming.view import KeyedView


class ContributionState:
    """Tracks the lowest line number seen for each key of a raw table, and that record's `entry`.

    `entry` is a struct of the record's contribution to the totals, or null if it has none.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        source: model.Table,
        entry_types: Mapping[str, DataType],
    ):
        column_types = {name: source.types[name] for name in source.key} | {
            LINE_NO: BIGINT
        }
        column_types |= dict.fromkeys(
            ["entry", "replaced"], model.build_schema(entry_types)
        )
        self.table = KeyedTable(
            spark, f"{folder}/ledger", model.build_schema(column_types), source.key
        )

    def post(
        self, batch_id: int, batch_df: DataFrame, entries_df: DataFrame
    ) -> DataFrame:
        """Upsert entries with a new key or a lower line number than the stored one.

        Return the changed rows, with the previous entry in the `replaced` column.
        """
        key_cols = list(self.table.key)
        stored_df = self.table.lookup(batch_df, before=batch_id).select(
            *key_cols,
            F.col(LINE_NO).alias("stored_line"),
            F.col("entry").alias("replaced"),
        )
        should_upsert = F.isnull("stored_line") | (
            F.col(LINE_NO) < F.col("stored_line")
        )
        self.table.upsert(
            batch_id, entries_df.join(stored_df, key_cols, "left").filter(should_upsert)
        )
        return self.table.changes(batch_id)


class SellerRevenue(KeyedView):
    """Item count and revenue per seller and month, from streamed raw items and static orders."""

    key = {"seller_id": TEXT, "order_month": TIMESTAMP}
    values = {"item_count": BIGINT, "priced_items": BIGINT, "revenue": MONEY_TOTAL}

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        tables: model.TableSet,
        scope: Scope = REPORTING_PERIOD,
    ):
        super().__init__(spark, folder)
        self.tables, self.scope = tables, scope
        self.ledger = ContributionState(
            spark, folder, model.ITEMS, {**self.key, "price": model.DECIMAL}
        )

    @cached_property
    def orders(self) -> StoredIndex:
        """Lookup index of in-scope orders, built once and reused across batches."""
        month = order_month().alias("order_month")
        in_scope = F.lit(True).alias("in_scope")
        orders_df = self.scope.orders(self.tables).select("order_id", month, in_scope)
        return StoredIndex(orders_df, "order_id")

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        orders_df = self.orders.lookup(batch_df)
        items_df = skew_aware_join(
            standardise_and_deduplicate(model.ITEMS, batch_df),
            orders_df,
            "order_id",
            "left",
        )
        is_eligible = (
            F.col("in_scope")
            & rejection_reason(model.ITEMS).isNull()
            & F.isnotnull("seller_id")
        )
        entries_df = items_df.withColumn(
            "entry", F.when(is_eligible, F.struct(*self.key, "price"))
        )

        signed_entries = F.explode(
            F.create_map(F.lit(1), "entry", F.lit(-1), "replaced")
        )
        sign, price = F.col("sign"), F.col("item.price")
        deltas_df = (
            self.ledger.post(batch_id, batch_df, entries_df)
            .select(signed_entries.alias("sign", "item"))
            .dropna(subset="item")
            .groupBy("item.seller_id", "item.order_month")
            .agg(
                F.sum(sign).alias("item_count"),
                F.sum(F.when(price.isNotNull(), sign)).alias("priced_items"),
                F.sum(sign * price).alias("revenue"),
            )
        )
        self.table.accumulate(batch_id, deltas_df, remove_if=F.col("item_count") == 0)

    def read(self) -> DataFrame:
        revenue = F.when(F.col("priced_items") > 0, F.col("revenue"))
        return self.table.read().select(
            *self.key, "item_count", revenue.alias("seller_revenue")
        )


class CustomerMetrics(KeyedView):
    """Recency, frequency and monetary value (RFM), from streamed raw orders and static tables.

    Recency depends on the latest purchase across all customers, so it is computed on read.
    """

    key = {CUSTOMER_UNIQUE_ID: TEXT}
    values = {
        "last_purchase_date": TIMESTAMP,
        "frequency": BIGINT,
        "monetary": MONEY_TOTAL,
    }
    _ENTRY = {
        CUSTOMER_UNIQUE_ID: TEXT,
        PURCHASED_AT: TIMESTAMP,
        "order_value": MONEY_TOTAL,
    }

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        tables: model.TableSet,
        scope: Scope = REPORTING_PERIOD,
    ):
        super().__init__(spark, folder)
        self.tables, self.scope = tables, scope
        self.ledger = ContributionState(spark, folder, model.ORDERS, self._ENTRY)
        # Secondary index of the state table's entries, for lookups by unique customer ID.
        self.purchases = KeyedTable(
            spark,
            f"{folder}/purchases",
            model.build_schema({"order_id": TEXT, **self._ENTRY}),
            [CUSTOMER_UNIQUE_ID, "order_id"],
            found_by=[CUSTOMER_UNIQUE_ID],
        )

    @cached_property
    def customers(self) -> StoredIndex:
        """Lookup index from customer ID to unique customer ID, built once for all batches."""
        is_known = F.lit(True).alias("is_known")
        customers_df = self.tables[model.CUSTOMERS].select(
            "customer_id", CUSTOMER_UNIQUE_ID, is_known
        )
        return StoredIndex(customers_df, "customer_id")

    @cached_property
    def item_totals(self) -> StoredIndex:
        """Lookup index of item totals per order, built once and reused across batches."""
        return StoredIndex(item_totals(self.tables[model.ITEMS]), "order_id")

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        item_totals_df = self.item_totals.lookup(batch_df)
        customers_df = self.customers.lookup(batch_df)
        orders_df = standardise_and_deduplicate(model.ORDERS, batch_df).join(
            item_totals_df, "order_id", "left"
        )
        is_sale = (
            F.col("is_known") & F.isnotnull("item_count") & F.isnotnull(PURCHASED_AT)
        )
        entries_df = skew_aware_join(
            orders_df, customers_df, "customer_id", "left"
        ).withColumn(
            "entry", F.when(is_sale & self.scope.covers(), F.struct(*self._ENTRY))
        )
        changes_df = self.ledger.post(batch_id, batch_df, entries_df)
        self._file_by_person(changes_df, batch_id)
        totals_df = self._add(
            changes_df.dropna(subset="entry").select("entry.*"), batch_id
        )

        stale_keys_df = (
            changes_df.dropna(subset="replaced")
            .select(f"replaced.{CUSTOMER_UNIQUE_ID}")
            .distinct()
        )
        if not stale_keys_df.isEmpty():
            unaffected_df = skew_aware_join(
                totals_df,
                stale_keys_df,
                CUSTOMER_UNIQUE_ID,
                "left_anti",
                match_nulls=True,
            )
            totals_df = unaffected_df.unionByName(self._recount(stale_keys_df))
        self.table.upsert(batch_id, totals_df, remove_if=F.col("frequency") == 0)

    def _file_by_person(self, changes_df: DataFrame, batch_id: int) -> None:
        def extract_purchases(df: DataFrame, struct_col: str) -> DataFrame:
            is_deleted = F.lit(struct_col == "replaced").alias("is_lost")
            return df.dropna(subset=struct_col).select(
                "order_id", f"{struct_col}.*", is_deleted
            )

        is_same_customer = F.isnotnull("entry") & F.equal_null(
            f"entry.{CUSTOMER_UNIQUE_ID}", f"replaced.{CUSTOMER_UNIQUE_ID}"
        )
        updates_df = extract_purchases(changes_df, "entry").union(
            extract_purchases(changes_df.filter(~is_same_customer), "replaced")
        )
        self.purchases.upsert(batch_id, updates_df, remove_if=F.col("is_lost"))

    def _add(self, orders_df: DataFrame, batch_id: int) -> DataFrame:
        """Return the stored totals of these orders' customers, with the orders merged in."""
        return (
            self.table.lookup(orders_df, before=batch_id)
            .unionByName(
                orders_df.groupBy(CUSTOMER_UNIQUE_ID).agg(*rfm.person_totals())
            )
            .groupBy(CUSTOMER_UNIQUE_ID)
            .agg(
                F.max("last_purchase_date").alias("last_purchase_date"),
                F.sum("frequency").alias("frequency"),
                F.sum("monetary").alias("monetary"),
            )
        )

    def _recount(self, customers_df: DataFrame) -> DataFrame:
        """Recompute totals for customers with a retracted order.

        The last purchase date is a maximum, so it cannot be retracted incrementally.
        """
        # A placeholder row per customer yields a frequency of zero if no orders remain.
        return (
            self.purchases.lookup(customers_df)
            .unionByName(customers_df, allowMissingColumns=True)
            .groupBy(CUSTOMER_UNIQUE_ID)
            .agg(*rfm.person_totals(F.isnotnull(PURCHASED_AT)))
        )

    def read(self) -> DataFrame:
        totals_df = self.table.read()
        return rfm.with_recency(totals_df, rfm.latest_purchase(totals_df))
