"""Reconciliation reports that explain revenue and payment discrepancies."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.enrichment import (
    orders_with_items,
    with_customer,
    with_items,
    with_reviews,
)
from tallyhouse.functions import measures
from tallyhouse.functions.numbers import ratio
from tallyhouse.functions.orders import order_month
from tallyhouse.model import ORDERS, PAYMENTS, TableSet
from tallyhouse.scope import REPORTING_PERIOD, Scope


def revenue_reconciliation(
    tables: TableSet, scope: Scope = REPORTING_PERIOD
) -> DataFrame:
    """Compute the fact table's monthly revenue overcount caused by fan-out in the review join."""
    order_value = F.col("order_value")
    review_count = F.col("review_count")
    revenue = F.sum(order_value)
    fact_revenue = F.sum(order_value * F.coalesce(review_count, F.lit(1)))
    return (
        with_customer(with_reviews(orders_with_items(tables, scope), tables), tables)
        .groupBy(order_month().alias("order_month"))
        .agg(
            measures.total_orders(),
            F.count_if(review_count > 1).alias("multi_review_orders"),
            revenue.alias("revenue"),
            fact_revenue.alias("fact_revenue"),
            (fact_revenue - revenue).alias("overcount"),
            F.avg(ratio(F.col("score_sum"), review_count)).alias("avg_order_score"),
        )
    )


def payment_reconciliation(tables: TableSet) -> DataFrame:
    """Reconcile each order's item total against its payment total."""
    payment_totals_df = (
        tables[PAYMENTS]
        .groupBy("order_id")
        .agg(
            F.sum("payment_value").alias("paid_total"),
            F.count("*").alias("payment_count"),
        )
    )
    difference = F.col("paid_total") - F.col("order_value")
    outcome = (
        F.when(F.isnull("order_value"), "no_items")
        .when(F.isnull("paid_total"), "unpaid")
        .when(difference == 0, "matched")
        .when(difference > 0, "overpaid")
        .otherwise("underpaid")
    )
    return (
        with_items(tables[ORDERS], tables)
        .join(payment_totals_df, "order_id", "left")
        .select(
            "order_id",
            F.col("order_value").alias("items_total"),
            "paid_total",
            F.zeroifnull("payment_count").alias("payment_count"),
            difference.alias("difference"),
            outcome.alias("outcome"),
        )
    )
