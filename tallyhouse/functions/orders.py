"""Business definitions shared by all reports, as expressions on cleaned order and item columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.functions.times import elapsed_days, elapsed_seconds, month_start
from tallyhouse.model import DELIVERED_AT, ESTIMATED_DELIVERY_AT, PURCHASED_AT


def item_value() -> Column:
    """Return an item's price plus freight; null if either is missing."""
    return F.col("price") + F.col("freight_value")


def order_month() -> Column:
    """Truncate the purchase timestamp to the start of its month."""
    return month_start(PURCHASED_AT)


def is_late() -> Column:
    """Check whether delivery was after the estimate, even by a second; null if either is missing."""
    return F.col(DELIVERED_AT) > F.col(ESTIMATED_DELIVERY_AT)


def delivery_status() -> Column:
    """Return 'Late' or 'On Time', or 'Unknown' if the delivery time or estimate is missing."""
    late = is_late()
    return F.when(late, "Late").when(~late, "On Time").otherwise("Unknown")


def delivery_seconds() -> Column:
    """Return the seconds from purchase to delivery."""
    return elapsed_seconds(F.col(PURCHASED_AT), F.col(DELIVERED_AT))


def delivery_days() -> Column:
    """Return the whole days from purchase to delivery."""
    return elapsed_days(F.col(PURCHASED_AT), F.col(DELIVERED_AT))


def delay_days() -> Column:
    """Return the whole days from estimated to actual delivery; negative for an early delivery."""
    return elapsed_days(F.col(ESTIMATED_DELIVERY_AT), F.col(DELIVERED_AT))


def is_low_score(score_col: str) -> Column:
    """Check whether a review score is low (1 or 2)."""
    return F.col(score_col) <= 2
