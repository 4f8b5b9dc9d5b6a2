"""Delivery time metrics, order backlog, and review scores by delivery delay."""

from __future__ import annotations

from itertools import pairwise, starmap

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.enrichment import with_customer, with_reviews
from tallyhouse.functions import measures
from tallyhouse.functions.numbers import rounded_ratio
from tallyhouse.functions.orders import (
    delay_days,
    delivery_status,
    order_month,
    delivery_seconds,
)
from tallyhouse.functions.times import SECONDS_PER_DAY, elapsed_seconds
from tallyhouse.model import (
    APPROVED_AT,
    DELIVERED_AT,
    ESTIMATED_DELIVERY_AT,
    SHIPPED_AT,
    PURCHASED_AT,
    TableSet,
)
from tallyhouse.operators.reports import build_constant_rows
from tallyhouse.scope import REPORTING_PERIOD, Scope

_PERCENTILES = (50, 90, 99)


def _orders_with_delivery_time(tables: TableSet, scope: Scope) -> DataFrame:
    return scope.orders(tables).filter(delivery_seconds().isNotNull())


def delivery_days_by_state(
    tables: TableSet, scope: Scope = REPORTING_PERIOD
) -> DataFrame:
    """Compute the average delivery time in days, overall and per customer state."""
    group_cols = ["has_customer", "customer_state"]
    totals = (
        with_customer(_orders_with_delivery_time(tables, scope), tables, "left")
        .groupBy(*group_cols)
        .agg(F.count("*").alias("orders"), F.sum(delivery_seconds()).alias("seconds"))
    )
    # A zero-count placeholder ensures the grand total row is present even for empty input.
    placeholder = build_constant_rows(totals.sparkSession, [{"orders": 0}])
    avg_days = rounded_ratio(F.sum("seconds"), F.sum("orders") * SECONDS_PER_DAY)
    return (
        totals.unionByName(placeholder, allowMissingColumns=True)
        .groupingSets([group_cols, []], *group_cols)
        .agg(
            F.when(F.grouping_id() == 0, "state").otherwise("all").alias("level"),
            F.sum("orders").alias("order_count"),
            avg_days.alias("avg_delivery_days"),
        )
        .filter((F.col("level") == "all") | F.col("has_customer"))
        .select("level", "customer_state", "order_count", "avg_delivery_days")
    )


def delivery_time_percentiles(
    tables: TableSet, scope: Scope = REPORTING_PERIOD, accuracy: int = 10_000
) -> DataFrame:
    """Estimate p50, p90 and p99 delivery days per state, with relative rank error 1 / `accuracy`."""
    quantiles = [percentile / 100 for percentile in _PERCENTILES]
    days = F.percentile_approx(
        delivery_seconds() / SECONDS_PER_DAY, quantiles, accuracy
    )
    return (
        with_customer(_orders_with_delivery_time(tables, scope), tables)
        .groupBy("customer_state")
        .agg(
            F.count("*").alias("order_count"),
            *(days[index].alias(f"p{p}_days") for index, p in enumerate(_PERCENTILES)),
        )
    )


def fulfilment_stages(tables: TableSet, scope: Scope = REPORTING_PERIOD) -> DataFrame:
    """Compute average approval, handling and transit days per month and delivery status.

    Only orders whose four timestamps are non-null and in chronological order are included, so the
    three stages sum to the total delivery time.
    """
    intervals = pairwise(
        map(F.col, (PURCHASED_AT, APPROVED_AT, SHIPPED_AT, DELIVERED_AT))
    )
    durations = dict(
        zip(("approval", "handling", "transit"), starmap(elapsed_seconds, intervals))
    )
    approval, handling, transit = durations.values()
    denominator = F.count("*") * SECONDS_PER_DAY
    return (
        scope.orders(tables)
        .filter((approval >= 0) & (handling >= 0) & (transit >= 0))
        .groupBy(
            order_month().alias("order_month"),
            delivery_status().alias("delivery_status"),
        )
        .agg(
            F.count("*").alias("order_count"),
            *(
                rounded_ratio(F.sum(seconds), denominator).alias(f"avg_{name}_days")
                for name, seconds in durations.items()
            ),
        )
    )


def delay_vs_review(tables: TableSet, scope: Scope = REPORTING_PERIOD) -> DataFrame:
    """Compute review count and average score by delivery delay, in whole days early or late."""
    return (
        with_reviews(
            scope.orders(tables).filter(delay_days().isNotNull()), tables, "inner"
        )
        .groupBy(delay_days().alias("delivery_delay_days"))
        .agg(measures.review_count(), measures.avg_review_score())
    )


def daily_backlog(tables: TableSet, scope: Scope = REPORTING_PERIOD) -> DataFrame:
    """Count orders purchased, delivered, open at midnight and overdue for each day of the period.

    An order enters and exits each backlog once, so it produces at most four dated events no matter
    how long it stays open. The backlog is the running sum of those events.
    """
    purchase_date, delivery_date, due_date = (
        F.to_date(name) for name in (PURCHASED_AT, DELIVERED_AT, ESTIMATED_DELIVERY_AT)
    )
    overdue_from = F.greatest(purchase_date, due_date)
    was_overdue = due_date.isNotNull() & (overdue_from < delivery_date)
    event_dates = {
        "purchased": purchase_date,
        "delivered": delivery_date,
        "fell_overdue": F.when(was_overdue, overdue_from),
        "left_overdue": F.when(was_overdue, delivery_date),
    }
    events = (
        _orders_with_delivery_time(tables, scope)
        .select(*(day.alias(name) for name, day in event_dates.items()))
        .unpivot([], None, "event", "day")
    )

    start_date, end_date = map(F.lit, scope.calendar())
    date_range = F.explode(F.sequence(start_date, end_date)).alias("day")
    date_spine = events.sparkSession.range(1, numPartitions=1).select(date_range)

    def running_balance(inflow_col: str, outflow_col: str) -> Column:
        # An unpartitioned window is safe here because there is only one row per day.
        return F.sum(F.col(inflow_col) - F.col(outflow_col)).over(Window.orderBy("day"))

    return (
        events.filter(F.col("day") <= end_date)
        .unionByName(date_spine, allowMissingColumns=True)
        .groupBy("day")
        .agg(*(F.count_if(F.col("event") == name).alias(name) for name in event_dates))
        .select(
            "day",
            F.col("purchased").alias("purchased_orders"),
            F.col("delivered").alias("delivered_orders"),
            running_balance("purchased", "delivered").alias("open_orders"),
            running_balance("fell_overdue", "left_overdue").alias("overdue_orders"),
        )
    )
