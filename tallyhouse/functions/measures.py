"""Aggregate expressions for DataFrames with one row per order and its item or review totals."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import rounded_ratio
from tallyhouse.model import CUSTOMER_UNIQUE_ID


def total_orders() -> Column:
    """Count orders. Each has exactly one row, so no distinct count is needed."""
    return F.count("*").alias("total_orders")


def total_customers() -> Column:
    """Count distinct customers, ignoring null IDs."""
    return F.count_distinct(CUSTOMER_UNIQUE_ID).alias("total_customers")


def total_revenue() -> Column:
    """Sum price plus freight; null if no item has both."""
    return F.sum("order_value").alias("total_revenue")


def avg_item_value() -> Column:
    """Return the mean value per item (not per order), rounded to two decimal places."""
    return rounded_ratio(F.sum("order_value"), F.sum("valued_items")).alias(
        "avg_item_value"
    )


def review_count() -> Column:
    """Count reviews across orders."""
    return F.sum("review_count").alias("review_count")


def avg_review_score() -> Column:
    """Return the mean score per review (not per order), rounded to two decimal places."""
    return rounded_ratio(F.sum("score_sum"), F.sum("review_count")).alias(
        "avg_review_score"
    )
