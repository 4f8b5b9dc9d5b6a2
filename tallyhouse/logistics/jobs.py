"""Logistics jobs. `data_dir` holds raw tables or a loaded warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.numbers import cast_decimals_to_double
from tallyhouse.logistics import delivery, places
from tallyhouse.model import GEOLOCATION
from tallyhouse.scope import REPORTING_PERIOD, Scope
from tallyhouse.tables import open_tables


def delivery_days_by_state(
    spark: SparkSession, data_dir: str, scope: Scope = REPORTING_PERIOD
) -> DataFrame:
    """Report the average delivery time, overall and per customer state."""
    return cast_decimals_to_double(
        delivery.delivery_days_by_state(open_tables(spark, data_dir), scope)
    )


def approx_delivery_percentiles(
    spark: SparkSession, data_dir: str, scope: Scope = REPORTING_PERIOD
) -> DataFrame:
    """Estimate p50, p90 and p99 delivery times per customer state."""
    return delivery.delivery_time_percentiles(open_tables(spark, data_dir), scope)


def fulfilment_stages(
    spark: SparkSession, data_dir: str, scope: Scope = REPORTING_PERIOD
) -> DataFrame:
    """Break delivery time down into approval, handling and transit to show where delays occur."""
    return cast_decimals_to_double(
        delivery.fulfilment_stages(open_tables(spark, data_dir), scope)
    )


def delay_vs_review(
    spark: SparkSession, data_dir: str, scope: Scope = REPORTING_PERIOD
) -> DataFrame:
    """Report review scores by the number of days a delivery was early or late."""
    return cast_decimals_to_double(
        delivery.delay_vs_review(open_tables(spark, data_dir), scope)
    )


def daily_delivery_backlog(
    spark: SparkSession, data_dir: str, scope: Scope = REPORTING_PERIOD
) -> DataFrame:
    """Count the open orders for each day, and how many of them are overdue."""
    return delivery.daily_backlog(open_tables(spark, data_dir), scope)


def zip_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one coordinate pair per zip prefix, so geolocation joins do not fan out."""
    return places.zip_locations(open_tables(spark, data_dir)[GEOLOCATION])


def delivery_by_distance(
    spark: SparkSession, data_dir: str, scope: Scope = REPORTING_PERIOD
) -> DataFrame:
    """Report freight cost, delivery time and late items by seller-to-customer distance."""
    return places.delivery_by_distance(open_tables(spark, data_dir), scope)
