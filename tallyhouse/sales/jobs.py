"""Sales jobs. `data_dir` points to raw tables or a loaded warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.numbers import cast_decimals_to_double
from tallyhouse.sales import baskets, marts, payments, reconciliation, reports, sellers
from tallyhouse.scope import ALL_HISTORY, REPORTING_PERIOD, Scope
from tallyhouse.tables import open_tables


def total_revenue(
    spark: SparkSession, data_dir: str, scope: Scope = ALL_HISTORY
) -> DataFrame:
    """Compute the order count and total revenue of all delivered orders."""
    return cast_decimals_to_double(
        reports.total_revenue(open_tables(spark, data_dir), scope)
    )


def revenue_trend(
    spark: SparkSession, data_dir: str, scope: Scope = ALL_HISTORY
) -> DataFrame:
    """Aggregate delivered orders and revenue by purchase month over all history."""
    return cast_decimals_to_double(
        reports.revenue_trend(open_tables(spark, data_dir), scope)
    )


def revenue_growth(
    spark: SparkSession, data_dir: str, scope: Scope = ALL_HISTORY
) -> DataFrame:
    """Compute month-over-month revenue growth."""
    return cast_decimals_to_double(
        reports.revenue_growth(open_tables(spark, data_dir), scope)
    )


def state_revenue(
    spark: SparkSession, data_dir: str, scope: Scope = ALL_HISTORY
) -> DataFrame:
    """Rank customer states by revenue over all history."""
    return cast_decimals_to_double(
        reports.state_revenue(open_tables(spark, data_dir), scope)
    )


def top_categories(
    spark: SparkSession, data_dir: str, scope: Scope = ALL_HISTORY, top: int = 20
) -> DataFrame:
    """Return the top product categories by revenue, excluding freight."""
    return cast_decimals_to_double(
        reports.top_categories(open_tables(spark, data_dir), scope, top)
    )


def top_customers(
    spark: SparkSession, data_dir: str, scope: Scope = ALL_HISTORY, top: int = 10
) -> DataFrame:
    """Return the top customers by total spend."""
    return cast_decimals_to_double(
        reports.top_customers(open_tables(spark, data_dir), scope, top)
    )


def top_sellers(
    spark: SparkSession, data_dir: str, scope: Scope = ALL_HISTORY, top: int = 20
) -> DataFrame:
    """Return the top sellers by revenue, excluding freight."""
    return cast_decimals_to_double(
        reports.top_sellers(open_tables(spark, data_dir), scope, top)
    )


def review_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count and share of reviews for each score."""
    return cast_decimals_to_double(
        reports.review_distribution(open_tables(spark, data_dir))
    )


def review_by_delivery(
    spark: SparkSession, data_dir: str, scope: Scope = ALL_HISTORY
) -> DataFrame:
    """Compare review scores for late and on-time deliveries."""
    return cast_decimals_to_double(
        reports.review_by_delivery(open_tables(spark, data_dir), scope)
    )


def repeat_purchase_rate(
    spark: SparkSession, data_dir: str, scope: Scope = ALL_HISTORY
) -> DataFrame:
    """Compute the share of unique customers with more than one order."""
    return cast_decimals_to_double(
        reports.repeat_purchase_rate(open_tables(spark, data_dir), scope)
    )


def explore_revenue(
    spark: SparkSession, data_dir: str, scope: Scope = ALL_HISTORY
) -> DataFrame:
    """Return the data for three revenue charts: monthly trend, top states and top categories."""
    return cast_decimals_to_double(
        reports.revenue_charts(open_tables(spark, data_dir), scope)
    )


def orders_fact(
    spark: SparkSession,
    data_dir: str,
    scope: Scope = REPORTING_PERIOD,
    merge_reviews: bool = False,
) -> DataFrame:
    """Build the fact table of sold items, with customer, seller, review and delivery details."""
    return cast_decimals_to_double(
        marts.orders_fact(open_tables(spark, data_dir), scope, merge_reviews)
    )


def monthly_revenue(
    spark: SparkSession, data_dir: str, scope: Scope = REPORTING_PERIOD
) -> DataFrame:
    """Build the mart of orders, unique customers and revenue per month, for trend charts."""
    return cast_decimals_to_double(
        marts.monthly_revenue(open_tables(spark, data_dir), scope)
    )


def revenue_by_state(
    spark: SparkSession, data_dir: str, scope: Scope = REPORTING_PERIOD
) -> DataFrame:
    """Build the mart of orders, unique customers and revenue per customer state, for maps."""
    return cast_decimals_to_double(
        marts.revenue_by_state(open_tables(spark, data_dir), scope)
    )


def revenue_by_category(
    spark: SparkSession,
    data_dir: str,
    scope: Scope = REPORTING_PERIOD,
    merge_reviews: bool = False,
) -> DataFrame:
    """Build the mart of orders, products, revenue and review score per category."""
    tables = open_tables(spark, data_dir)
    return cast_decimals_to_double(
        marts.revenue_by_category(tables, scope, merge_reviews)
    )


def delivery_review_summary(
    spark: SparkSession,
    data_dir: str,
    scope: Scope = REPORTING_PERIOD,
    merge_reviews: bool = False,
) -> DataFrame:
    """Build the mart of review score, delivery time and revenue per delivery status."""
    tables = open_tables(spark, data_dir)
    return cast_decimals_to_double(
        marts.delivery_review_summary(tables, scope, merge_reviews)
    )


def kpi_summary(
    spark: SparkSession,
    data_dir: str,
    scope: Scope = REPORTING_PERIOD,
    merge_reviews: bool = False,
) -> DataFrame:
    """Compute the metrics for the dashboard's KPI cards."""
    return cast_decimals_to_double(
        marts.kpi_summary(open_tables(spark, data_dir), scope, merge_reviews)
    )


def kpi_summary_merged_reviews(
    spark: SparkSession, data_dir: str, scope: Scope = REPORTING_PERIOD
) -> DataFrame:
    """Compute the KPIs, counting each order once regardless of how many reviews it has."""
    return kpi_summary(spark, data_dir, scope, merge_reviews=True)


def dashboard_slices(
    spark: SparkSession, data_dir: str, scope: Scope = REPORTING_PERIOD
) -> DataFrame:
    """Precompute metrics for every dashboard filter, since distinct counts are not additive."""
    return cast_decimals_to_double(
        marts.dashboard_slices(open_tables(spark, data_dir), scope)
    )


def revenue_reconciliation(
    spark: SparkSession, data_dir: str, scope: Scope = REPORTING_PERIOD
) -> DataFrame:
    """Report how much the fact table overstates each month's revenue, and why."""
    return cast_decimals_to_double(
        reconciliation.revenue_reconciliation(open_tables(spark, data_dir), scope)
    )


def payment_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each order as matched, overpaid, underpaid, unpaid or having no items."""
    return cast_decimals_to_double(
        reconciliation.payment_reconciliation(open_tables(spark, data_dir))
    )


def payment_mix(
    spark: SparkSession, data_dir: str, scope: Scope = REPORTING_PERIOD
) -> DataFrame:
    """Break down monthly payment totals by payment type."""
    return cast_decimals_to_double(
        payments.payment_mix(open_tables(spark, data_dir), scope)
    )


def seller_scorecard(
    spark: SparkSession, data_dir: str, scope: Scope = REPORTING_PERIOD
) -> DataFrame:
    """Score each seller on revenue, late deliveries and reviews, with a rank within their state."""
    return cast_decimals_to_double(
        sellers.seller_scorecard(open_tables(spark, data_dir), scope)
    )


def product_pairs(
    spark: SparkSession, data_dir: str, scope: Scope = REPORTING_PERIOD
) -> DataFrame:
    """Find products that are frequently bought together, for upselling."""
    return baskets.product_pairs(open_tables(spark, data_dir), scope)
