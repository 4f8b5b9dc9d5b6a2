"""Campaign analyses based on RFM segments: win-back targeting and segment migration."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.customers import rfm
from tallyhouse.enrichment import CATEGORY, with_category
from tallyhouse.functions.numbers import percent
from tallyhouse.functions.times import time_literal
from tallyhouse.model import ITEMS, CUSTOMER_UNIQUE_ID, PURCHASED_AT, TableSet
from tallyhouse.operators.joins import skew_aware_join
from tallyhouse.scope import REPORTING_PERIOD, Scope
from tallyhouse.sources.scratch import materialize


def winback_targets(tables: TableSet, scope: Scope = REPORTING_PERIOD) -> DataFrame:
    """Return high-value lapsed customers with their latest state and top category by spend."""
    order_values = materialize(rfm.order_values(tables, scope, "customer_state"))
    latest_state = F.max_by("customer_state", F.struct(PURCHASED_AT, "order_id"))
    targets = (
        rfm.with_segments(
            rfm.rfm_metrics(order_values, latest_state.alias("customer_state"))
        )
        .filter(F.col("segment").isin(*rfm.LAPSED_SEGMENTS))
        .select(CUSTOMER_UNIQUE_ID, "segment", "recency", "monetary", "customer_state")
    )
    target_orders = skew_aware_join(
        order_values.select(CUSTOMER_UNIQUE_ID, "order_id"),
        targets.select(CUSTOMER_UNIQUE_ID),
        CUSTOMER_UNIQUE_ID,
    )
    favourite_categories = (
        with_category(skew_aware_join(tables[ITEMS], target_orders, "order_id"), tables)
        .groupBy(CUSTOMER_UNIQUE_ID, CATEGORY)
        .agg(F.zeroifnull(F.sum("price")).alias("spent"))
        .groupBy(CUSTOMER_UNIQUE_ID)
        .agg(
            F.min_by(CATEGORY, F.struct(-F.col("spent"), CATEGORY)).alias(
                "favourite_category"
            )
        )
    )
    return targets.join(favourite_categories, CUSTOMER_UNIQUE_ID)


def segment_migration(order_values: DataFrame, cutoff: date) -> DataFrame:
    """Count customers by their segment as of `cutoff` and their current segment.

    Each segmentation has its own reference time and quintiles. Both are computed from the same
    per-customer row, which avoids a join.
    """
    prior_totals = F.struct(
        *rfm.person_totals(F.col(PURCHASED_AT) < time_literal(cutoff))
    )
    dated_orders = order_values.filter(F.col(PURCHASED_AT).isNotNull())
    totals = materialize(
        dated_orders.groupBy(CUSTOMER_UNIQUE_ID).agg(
            *rfm.person_totals(), prior_totals.alias("before")
        )
    )

    current_segments = rfm.with_segments(
        rfm.with_recency(totals, rfm.latest_purchase(totals))
    )
    prior_metrics = current_segments.select(
        CUSTOMER_UNIQUE_ID, "before.*", F.col("segment").alias("to_segment")
    )
    # New customers have null prior metrics, which the quintile calculation ignores.
    prior_metrics = rfm.with_recency(
        prior_metrics, rfm.latest_purchase(totals.select("before.*"))
    )
    from_segment = F.when(F.col("frequency") > 0, F.col("segment")).otherwise("New")

    customer_count = F.col("customer_count")
    from_segment_total = F.sum(customer_count).over(Window.partitionBy("from_segment"))
    return (
        rfm.with_segments(prior_metrics)
        .groupBy(from_segment.alias("from_segment"), "to_segment")
        .agg(F.count("*").alias("customer_count"))
        .withColumn("pct_of_from", percent(customer_count, from_segment_total))
    )
