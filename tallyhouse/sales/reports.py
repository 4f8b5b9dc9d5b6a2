"""Standard sales reports. Unlike the marts, they cover all history by default."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.enrichment import (
    CATEGORY,
    items_in_scope,
    orders_with_items,
    with_category,
    with_customer,
    with_reviews,
)
from tallyhouse.functions import measures
from tallyhouse.functions.numbers import rounded_mean, rounded_percent
from tallyhouse.functions.orders import delivery_status, is_late, order_month
from tallyhouse.model import ITEMS, CUSTOMER_UNIQUE_ID, REVIEWS, SELLERS, TableSet
from tallyhouse.operators.reports import sort_by_measure, ranking_order, union_all
from tallyhouse.sales.sellers import seller_orders
from tallyhouse.scope import ALL_HISTORY, Scope


def total_revenue(tables: TableSet, scope: Scope = ALL_HISTORY) -> DataFrame:
    """Return one row with the order count, revenue including freight, and average item value."""
    return orders_with_items(tables, scope).agg(
        measures.total_orders(), measures.total_revenue(), measures.avg_item_value()
    )


def revenue_trend(tables: TableSet, scope: Scope = ALL_HISTORY) -> DataFrame:
    """Return order count and revenue by purchase month, with the null month sorted last."""
    return (
        orders_with_items(tables, scope)
        .groupBy(order_month().alias("month"))
        .agg(measures.total_orders(), measures.total_revenue())
        .orderBy(F.asc_nulls_last("month"))
    )


def revenue_growth(tables: TableSet, scope: Scope = ALL_HISTORY) -> DataFrame:
    """Return month-over-month revenue growth, relative to the previous month that had sales."""
    revenue = F.col("total_revenue")
    # An unpartitioned window is safe here: there is only one row per month.
    previous_revenue = F.lag(revenue).over(Window.orderBy(F.asc_nulls_last("month")))
    return (
        revenue_trend(tables, scope)
        .select(
            "month",
            revenue.alias("revenue"),
            previous_revenue.alias("previous_month_revenue"),
            rounded_percent(revenue - previous_revenue, previous_revenue).alias(
                "mom_growth_pct"
            ),
        )
        .orderBy(F.asc_nulls_last("month"))
    )


def state_revenue(tables: TableSet, scope: Scope = ALL_HISTORY) -> DataFrame:
    """Return orders, revenue and average item value by customer state, highest revenue first."""
    state_totals_df = (
        with_customer(orders_with_items(tables, scope), tables)
        .groupBy("customer_state")
        .agg(
            measures.total_orders(), measures.total_revenue(), measures.avg_item_value()
        )
    )
    return sort_by_measure(state_totals_df, "total_revenue", "customer_state")


def top_categories(
    tables: TableSet, scope: Scope = ALL_HISTORY, top: int = 20
) -> DataFrame:
    """Return the top categories by revenue excluding freight, for catalogued products only."""
    category_totals_df = (
        with_category(items_in_scope(tables, scope), tables, "inner")
        .groupBy(F.col(CATEGORY).alias("category"))
        .agg(
            F.count_distinct("order_id").alias("total_orders"),
            F.sum("price").alias("product_revenue"),
            rounded_mean("price").alias("avg_item_price"),
        )
    )
    return sort_by_measure(category_totals_df, "product_revenue", "category").limit(top)


def top_customers(
    tables: TableSet, scope: Scope = ALL_HISTORY, top: int = 10
) -> DataFrame:
    """Return the top customers by lifetime revenue. Null customer IDs count as one customer."""
    customer_totals_df = (
        with_customer(orders_with_items(tables, scope), tables)
        .groupBy(CUSTOMER_UNIQUE_ID)
        .agg(measures.total_orders(), F.sum("order_value").alias("lifetime_revenue"))
    )
    return sort_by_measure(
        customer_totals_df, "lifetime_revenue", CUSTOMER_UNIQUE_ID
    ).limit(top)


def top_sellers(
    tables: TableSet, scope: Scope = ALL_HISTORY, top: int = 20
) -> DataFrame:
    """Return the top sellers by revenue excluding freight. Unknown sellers are dropped."""
    seller_totals_df = (
        seller_orders(tables, scope.orders(tables))
        .groupBy("seller_id")
        .agg(measures.total_orders(), F.sum("price").alias("seller_revenue"))
        .join(tables[SELLERS], "seller_id")
        .select("seller_id", "seller_state", "total_orders", "seller_revenue")
    )
    return sort_by_measure(seller_totals_df, "seller_revenue", "seller_id").limit(top)


def review_distribution(tables: TableSet) -> DataFrame:
    """Return the count and percentage of reviews by score, regardless of order status."""
    review_count = F.col("review_count")
    # An unpartitioned window is safe here: there is only one row per score.
    total_reviews = F.sum(review_count).over(Window.partitionBy())
    return (
        tables[REVIEWS]
        .groupBy("review_score")
        .agg(F.count("*").alias("review_count"))
        .withColumn("pct_of_reviews", rounded_percent(review_count, total_reviews))
        .orderBy("review_score")
    )


def review_by_delivery(tables: TableSet, scope: Scope = ALL_HISTORY) -> DataFrame:
    """Return the review count and average score for late and on-time deliveries."""
    review_stats_df = (
        with_reviews(
            scope.orders(tables).filter(is_late().isNotNull()), tables, "inner"
        )
        .groupBy(delivery_status().alias("delivery_status"))
        .agg(measures.review_count(), measures.avg_review_score())
    )
    return sort_by_measure(review_stats_df, "avg_review_score", "delivery_status")


def repeat_purchase_rate(tables: TableSet, scope: Scope = ALL_HISTORY) -> DataFrame:
    """Return one row with the share of repeat customers. Null IDs count as one customer."""
    order_counts_df = (
        with_customer(scope.orders(tables), tables).groupBy(CUSTOMER_UNIQUE_ID).count()
    )
    total_customers = F.count("*")
    repeat_customers = F.sum((F.col("count") > 1).cast("int"))
    return order_counts_df.agg(
        total_customers.alias("total_customers"),
        repeat_customers.alias("repeat_customers"),
        rounded_percent(repeat_customers, total_customers).alias(
            "repeat_purchase_rate_pct"
        ),
    )


def revenue_series(tables: TableSet, scope: Scope = ALL_HISTORY) -> DataFrame:
    """Return revenue by purchase month, for a line chart."""
    return revenue_trend(tables, scope).select(
        "month", F.col("total_revenue").alias("revenue")
    )


def top_states(
    tables: TableSet, scope: Scope = ALL_HISTORY, top: int = 15
) -> DataFrame:
    """Return the top customer states by revenue, for a bar chart."""
    top_states_df = state_revenue(tables, scope).limit(top)
    return top_states_df.select(
        "customer_state", F.col("total_revenue").alias("revenue")
    )


def top_categories_all_orders(tables: TableSet, top: int = 20) -> DataFrame:
    """Return the top categories by total item price, regardless of order status."""
    product_totals_df = (
        tables[ITEMS].groupBy("product_id").agg(F.sum("price").alias("price"))
    )
    category_totals_df = (
        with_category(product_totals_df, tables, "inner")
        .groupBy(F.col(CATEGORY).alias("category"))
        .agg(F.sum("price").alias("revenue"))
    )
    return sort_by_measure(category_totals_df, "revenue", "category").limit(top)


def revenue_charts(tables: TableSet, scope: Scope = ALL_HISTORY) -> DataFrame:
    """Union the month, state and category revenue series, numbering the points of each chart."""

    def to_chart_points(
        chart: str, series_df: DataFrame, order_by: list[Column]
    ) -> DataFrame:
        # An unpartitioned window is safe here: it covers only this chart's points.
        position = F.row_number().over(Window.orderBy(*order_by)).alias("position")
        return series_df.toDF("label", "revenue").select(
            F.lit(chart).alias("chart"), position, "*"
        )

    monthly_df = revenue_series(tables, scope).withColumn(
        "month", F.date_format("month", "yyyy-MM")
    )
    return union_all(
        [
            to_chart_points("month", monthly_df, [F.asc_nulls_last("label")]),
            to_chart_points(
                "state", top_states(tables, scope), ranking_order("revenue", "label")
            ),
            to_chart_points(
                "category",
                top_categories_all_orders(tables),
                ranking_order("revenue", "label"),
            ),
        ]
    )
