"""Enrichment joins and aggregations shared across analyses.

Items and reviews are pre-aggregated to one row per order before being joined to orders. This
shrinks the shuffle, makes the join one-to-one regardless of order size, and turns distinct counts
of orders into plain counts.

A join is skipped when the input already has its columns, so a job that runs many analyses can call
`prejoin_orders` or `prejoin_items` first without any change to the analyses.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.orders import item_value
from tallyhouse.model import (
    APPROVED_AT,
    CUSTOMERS,
    SHIPPED_AT,
    ITEMS,
    ORDERS,
    CUSTOMER_UNIQUE_ID,
    PRODUCTS,
    PURCHASED_AT,
    REVIEWS,
    SELLERS,
    TRANSLATION,
    UNKNOWN_CATEGORY,
    Table,
    TableSet,
)
from tallyhouse.operators.joins import broadcast_if_small, skew_aware_join
from tallyhouse.scope import Scope
from tallyhouse.sources.scratch import materialize

CATEGORY = "category_name_english"
SALE_COLUMNS = (*ITEMS.key, "product_id", "seller_id", "price", "freight_value")
# Maximum number of items nested in a single order row.
MAX_BASKET_SIZE = 256


def item_totals(items: DataFrame) -> DataFrame:
    """Aggregate per order: `item_count`, `valued_items` (non-null values) and `order_value`."""
    return items.groupBy("order_id").agg(
        F.count("*").alias("item_count"),
        F.count(item_value()).alias("valued_items"),
        F.sum(item_value()).alias("order_value"),
    )


def review_totals(reviews: DataFrame) -> DataFrame:
    """Aggregate per order: `review_count`, `score_sum` and `lowest_score`."""
    return reviews.groupBy("order_id").agg(
        F.count("*").alias("review_count"),
        F.sum("review_score").alias("score_sum"),
        F.min("review_score").alias("lowest_score"),
    )


def _apply_join_type(orders: DataFrame, match_column: str, how: str) -> DataFrame:
    """Apply the join type to prejoined orders, where a null `match_column` means no match."""
    return orders.dropna(subset=match_column) if how == "inner" else orders


def with_items(orders: DataFrame, tables: TableSet, how: str = "left") -> DataFrame:
    """Join `item_totals` to orders, keeping one row per order."""
    if "item_count" in orders.columns:
        return _apply_join_type(orders, "item_count", how)
    return orders.join(item_totals(tables[ITEMS]), "order_id", how)


def with_reviews(orders: DataFrame, tables: TableSet, how: str = "left") -> DataFrame:
    """Join `review_totals` to orders, keeping one row per order."""
    if "review_count" in orders.columns:
        return _apply_join_type(orders, "review_count", how)
    return orders.join(review_totals(tables[REVIEWS]), "order_id", how)


def with_customer(orders: DataFrame, tables: TableSet, how: str = "inner") -> DataFrame:
    """Join customer columns to orders and add `has_customer`, which is null for unmatched rows."""
    if "has_customer" in orders.columns:
        return _apply_join_type(orders, "has_customer", how)
    customers = tables[CUSTOMERS].withColumn("has_customer", F.lit(True))
    return skew_aware_join(orders, customers, "customer_id", how)


def prejoin_orders(tables: TableSet, scope: Scope) -> TableSet:
    """Return the tables with in-scope orders prejoined to their totals and customers.

    The joined orders are materialized on first access.
    """

    def open_table(table: Table) -> DataFrame:
        if table is not ORDERS:
            return tables[table]
        orders = with_reviews(with_items(scope.orders(tables), tables), tables)
        return materialize(with_customer(orders, tables, "left"))

    return TableSet(open_table, tables.bucketed)


def _fits_basket() -> Column:
    """Match at most `MAX_BASKET_SIZE` items per order, relying on its item IDs being unique."""
    return F.isnotnull("order_item_id") & F.col("order_item_id").between(
        0, MAX_BASKET_SIZE - 1
    )


def _build_baskets(enriched_items: DataFrame, items: DataFrame) -> DataFrame:
    """Compute each order's `item_totals` and a `basket` array of its non-overflow enriched items."""
    overflow_totals = item_totals(items.filter(~_fits_basket()))
    item_struct = F.when(
        _fits_basket(), F.struct(*enriched_items.drop("order_id").columns)
    )
    return (
        enriched_items.filter(_fits_basket())
        .unionByName(overflow_totals, allowMissingColumns=True)
        # Repartition first, or Spark would sort and collect items both before and after the shuffle.
        .repartition("order_id")
        .groupBy("order_id")
        .agg(
            (F.count("order_item_id") + F.zeroifnull(F.sum("item_count"))).alias(
                "item_count"
            ),
            (F.count(item_value()) + F.zeroifnull(F.sum("valued_items"))).alias(
                "valued_items"
            ),
            F.sum(F.coalesce("order_value", item_value())).alias("order_value"),
            F.collect_list(item_struct).alias("basket"),
        )
    )


def prejoin_items(tables: TableSet, scope: Scope) -> TableSet:
    """Extend `prejoin_orders` by also joining in-scope items to their category, seller and order.

    Items are joined to products and sellers while the rows are narrow, then to orders once. The
    result is materialized on first access as one row per order, with a `basket` array of items and
    only the sale-related columns. Overflow items are joined separately, so that a very large order
    is distributed across tasks.

    Bucketed items are left unchanged, since they join to orders without a shuffle.
    """

    def enrich_table(table: Table) -> DataFrame:
        if table is SELLERS:
            return broadcast_if_small(
                materialize(tables[SELLERS].drop("seller_zip_code_prefix"))
            )
        if table is ITEMS and not tables.bucketed:
            items = tables[ITEMS].select(*SALE_COLUMNS)
            return with_seller(with_category(items, tables), enriched_tables)
        if table is ORDERS and not tables.bucketed:
            orders = with_customer(scope.orders(tables), tables, "left")
            orders = orders.drop(APPROVED_AT, SHIPPED_AT, "customer_zip_code_prefix")
            return orders.join(
                _build_baskets(enriched_tables[ITEMS], tables[ITEMS]),
                "order_id",
                "left",
            )
        return tables[table]

    def flatten_table(table: Table) -> DataFrame:
        if table is not ITEMS:
            return prejoined_tables[table].drop("basket")
        basket_items = (
            prejoined_tables[ORDERS].select("*", F.inline("basket")).drop("basket")
        )
        overflow_orders = prejoined_tables[ORDERS].filter(
            F.col("item_count") > F.size("basket.order_item_id")
        )
        if overflow_orders.isEmpty():
            return basket_items
        overflow_items = enriched_tables[ITEMS].filter(~_fits_basket())
        joined_overflow = join_orders(
            overflow_items, overflow_orders.drop("basket"), tables
        )
        return basket_items.unionByName(materialize(joined_overflow))

    enriched_tables = TableSet(enrich_table, tables.bucketed)
    prejoined_tables = prejoin_orders(enriched_tables, scope)
    return prejoined_tables if tables.bucketed else TableSet(flatten_table)


def orders_with_items(tables: TableSet, scope: Scope) -> DataFrame:
    """Return the in-scope orders that have items, with their `item_totals`."""
    return with_items(scope.orders(tables), tables, "inner")


def join_orders(df: DataFrame, orders: DataFrame, tables: TableSet) -> DataFrame:
    """Join `df` to orders, without a shuffle if tables are bucketed, else with a skew-aware join."""
    if tables.bucketed:
        return df.join(orders, "order_id")
    return skew_aware_join(df, orders, "order_id")


def with_order(
    items: DataFrame,
    tables: TableSet,
    scope: Scope,
    transform_orders: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Return the items of in-scope orders, with the order columns produced by `transform_orders`."""
    if PURCHASED_AT in items.columns:
        return transform_orders(items.filter(scope.covers()))
    return join_orders(items, transform_orders(scope.orders(tables)), tables)


def items_in_scope(tables: TableSet, scope: Scope) -> DataFrame:
    """Return the items of in-scope orders."""
    return join_orders(tables[ITEMS], scope.orders(tables).select("order_id"), tables)


def with_person(orders: DataFrame, tables: TableSet) -> DataFrame:
    """Join customer columns to orders, keeping only rows with a non-null unique customer ID."""
    return with_customer(orders, tables).filter(F.col(CUSTOMER_UNIQUE_ID).isNotNull())


def with_category(items: DataFrame, tables: TableSet, how: str = "left") -> DataFrame:
    """Add the English category name to items, falling back to the native name, then 'unknown'."""
    if CATEGORY in items.columns and how == "left":
        return items
    translated = skew_aware_join(
        tables[PRODUCTS], tables[TRANSLATION], "product_category_name", "left"
    )
    category_name = F.coalesce(
        "product_category_name_english", "product_category_name"
    ).alias(CATEGORY)
    products = translated.select("product_id", category_name)
    enriched_items = skew_aware_join(items.drop(CATEGORY), products, "product_id", how)
    return enriched_items.fillna({CATEGORY: UNKNOWN_CATEGORY})


def with_seller(items: DataFrame, tables: TableSet) -> DataFrame:
    """Join seller columns to items, leaving them null for unmatched rows."""
    if "seller_state" in items.columns:
        return items
    return skew_aware_join(items, tables[SELLERS], "seller_id", "left")
