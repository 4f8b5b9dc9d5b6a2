"""Row-level lineage explaining why dashboard revenue is lower than the raw order item total."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.cleaning.rules import clean, rejection_reason
from tallyhouse.functions.orders import item_value
from tallyhouse.model import ITEMS, LINE_NO, ORDERS, PURCHASED_AT, TableSet
from tallyhouse.operators.joins import skew_aware_join
from tallyhouse.operators.screening import (
    REJECT_REASON,
    filter_accepted,
    first_violation,
)
from tallyhouse.plans.loading import screen_tables
from tallyhouse.scope import REPORTING_PERIOD, Scope
from tallyhouse.sources.scratch import materialize


def _order_outcomes(orders_df: DataFrame, scope: Scope) -> DataFrame:
    exclusion_rules = {
        "not_delivered": ~Scope(scope.status, None, None).covers().eqNullSafe(True),
        "out_of_period": ~Scope(None, scope.start, scope.end).covers().eqNullSafe(True),
        "no_customer": F.isnull("customer_id"),
    }
    return orders_df.select(
        "order_id", first_violation(exclusion_rules).alias("order_fault")
    )


def trace_item_outcomes(
    raw_tables: TableSet, scope: Scope = REPORTING_PERIOD
) -> DataFrame:
    """Return each raw item's value and the first cleaning, load or reporting rule that drops it."""
    items_df = raw_tables[ITEMS].drop("shipping_limit_date")
    orders_df = clean(ORDERS, raw_tables[ORDERS]).select(
        "order_id", "customer_id", "order_status", PURCHASED_AT
    )
    staged_tables = (
        raw_tables.map(clean)
        .replace(ITEMS, items_df)
        .replace(ORDERS, materialize(orders_df))
    )
    validated_tables = screen_tables(staged_tables)

    duplicate_keys_df = (
        items_df.groupBy(*ITEMS.key)
        .agg(F.min(LINE_NO).alias("first_line"), F.count("*").alias("copies"))
        .filter("copies > 1")
    )
    excluded_orders_df = _order_outcomes(
        filter_accepted(validated_tables[ORDERS]), scope
    ).dropna(subset="order_fault")
    lineage_df = skew_aware_join(
        validated_tables[ITEMS], duplicate_keys_df, ITEMS.key, "left"
    )
    key_violations = {
        "null_key": F.isnull("order_id") | F.isnull("order_item_id"),
        "repeat": F.col(LINE_NO) > F.col("first_line"),
    }
    outcomes = (
        first_violation(key_violations),
        rejection_reason(ITEMS),
        REJECT_REASON,
        "order_fault",
        F.lit("reported"),
    )
    return skew_aware_join(lineage_df, excluded_orders_df, "order_id", "left").select(
        LINE_NO,
        item_value().alias("item_value"),
        F.coalesce(*outcomes).alias("outcome"),
    )


def summarise_outcomes(outcomes_df: DataFrame) -> DataFrame:
    """Return the item count and total value per outcome, sorted by value descending."""
    totals = F.count("*").alias("item_count"), F.sum("item_value").alias("total_value")
    return (
        outcomes_df.groupBy("outcome")
        .agg(*totals)
        .orderBy(F.desc("total_value"), "outcome")
    )
