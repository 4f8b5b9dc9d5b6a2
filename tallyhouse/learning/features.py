"""Feature engineering and time-based train/test splits for each model."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.enrichment import with_customer, with_items, with_person, with_reviews
from tallyhouse.functions.orders import is_late, is_low_score
from tallyhouse.functions.times import fractional_days, time_literal
from tallyhouse.learning.models import Examples
from tallyhouse.logistics.places import build_shipments
from tallyhouse.model import (
    DELIVERED_AT,
    ESTIMATED_DELIVERY_AT,
    SHIPPED_AT,
    ITEMS,
    ORDERS,
    CUSTOMER_UNIQUE_ID,
    PRODUCTS,
    PURCHASED_AT,
    TableSet,
)
from tallyhouse.operators.joins import skew_aware_join
from tallyhouse.scope import Scope
from tallyhouse.sources.scratch import materialize

# Smoothing prior: add this many average orders to each seller's history to dampen small samples.
SELLER_PRIOR_ORDERS = 5
REPEAT_HORIZON_MONTHS = 4
FINAL_STATUSES = ("delivered", "canceled", "unavailable")


def _clipped_log1p(value: Column) -> Column:
    """Return ln(1 + value), clipping negative values to 0 and preserving nulls."""
    return F.log1p(F.when(value < 0, 0.0).otherwise(value.cast("double")))


def _days_between(start: str, end: str) -> Column:
    return fractional_days(F.col(start), F.col(end))


def _to_feature_columns(features: Mapping[str, Column]) -> list[Column]:
    return [value.cast("double").alias(name) for name, value in features.items()]


def _build_shipments(tables: TableSet, orders: DataFrame, is_past: Column) -> DataFrame:
    """Return one row per order and seller. `handling` is populated only for past orders."""
    # Join orders last, so that each shipment's items are pre-aggregated before the next shuffle.
    items_with_products = skew_aware_join(
        tables[ITEMS], tables[PRODUCTS], "product_id", "left"
    )
    items = build_shipments(tables.replace(ITEMS, items_with_products), orders)
    log_handling_days = F.when(
        is_past, _clipped_log1p(_days_between(PURCHASED_AT, SHIPPED_AT))
    )
    return items.groupBy("order_id", "seller_id").agg(
        F.count("*").alias("items"),
        F.min("order_item_id").alias("first_item"),
        F.max("distance_km").alias("km"),
        F.max(F.col("seller_state") != F.col("customer_state")).alias("crosses_states"),
        F.max("freight_value").alias("freight"),
        F.max("product_weight_g").alias("weight"),
        F.max(log_handling_days).alias("handling"),
    )


def _with_seller_handling_delay(shipments: DataFrame) -> DataFrame:
    """Add `slowness`: the seller's smoothed mean excess log handling time on other past orders."""
    global_mean = shipments.agg(F.avg("handling")).scalar()
    excess_df = shipments.withColumn("excess", F.col("handling") - global_mean)
    seller_stats = excess_df.groupBy("seller_id").agg(
        F.sum("excess").alias("all_excess"), F.count("excess").alias("past_orders")
    )
    # Leave-one-out: exclude each past order from its own seller's stats to avoid label leakage.
    other_excess = F.col("all_excess") - F.zeroifnull("excess")
    other_count = F.col("past_orders") - F.isnotnull("excess").cast("int")
    delay = other_excess / (other_count + SELLER_PRIOR_ORDERS)
    return skew_aware_join(excess_df, seller_stats, "seller_id", "left").withColumn(
        "slowness", delay
    )


def purchase_features(
    tables: TableSet, orders: DataFrame, cutoff: date
) -> tuple[DataFrame, list[str]]:
    """Add the features available at purchase time; return the orders and the feature names.

    Seller statistics use only the given orders that were delivered before the cutoff.
    """
    is_past = F.col(DELIVERED_AT) < time_literal(cutoff)
    shipments = materialize(
        _build_shipments(tables, with_customer(orders, tables, "left"), is_past)
    )
    shipment_features = {
        "farthest_km": F.max("km"),
        "log_farthest_km": _clipped_log1p(F.max("km")),
        "log_first_km": _clipped_log1p(F.min_by("km", "first_item")),
        "share_across_states": F.avg(F.col("crosses_states").cast("int")),
        "log_items": _clipped_log1p(F.sum("items")),
        "log_sellers": _clipped_log1p(F.count("*")),
        "log_first_freight": _clipped_log1p(F.min_by("freight", "first_item")),
        "log_first_weight": _clipped_log1p(F.min_by("weight", "first_item")),
        "log_heaviest": _clipped_log1p(F.max("weight")),
        "first_seller_slowness": F.min_by("slowness", "first_item"),
        "worst_seller_slowness": F.max("slowness"),
    }
    order_features = {
        "log_promised_days": _clipped_log1p(
            _days_between(PURCHASED_AT, ESTIMATED_DELIVERY_AT)
        )
    }
    shipment_stats = (
        _with_seller_handling_delay(shipments)
        .groupBy("order_id")
        .agg(*_to_feature_columns(shipment_features))
    )
    features_df = orders.join(shipment_stats, "order_id", "left").withColumns(
        order_features
    )
    return features_df, [*shipment_features, *order_features]


def _is_open() -> Column:
    return ~F.col("order_status").isin(*FINAL_STATUSES) & F.isnull(DELIVERED_AT)


@dataclass(frozen=True)
class OrderFeatures:
    """In-scope orders and open orders, materialized with their `purchase_features`.

    Open orders are excluded from seller statistics, so they do not affect other orders' features.
    """

    rows: DataFrame
    features: list[str]
    scope: Scope
    cutoff: date


def build_order_features(tables: TableSet, scope: Scope, cutoff: date) -> OrderFeatures:
    """Compute the features once, for all the delivery models and for scoring."""
    orders = tables[ORDERS].filter(_is_open() | scope.covers())
    features_df, feature_cols = purchase_features(tables, orders, cutoff)
    df = features_df.select(
        "order_id",
        "order_status",
        PURCHASED_AT,
        DELIVERED_AT,
        ESTIMATED_DELIVERY_AT,
        *feature_cols,
    )
    return OrderFeatures(materialize(df), feature_cols, scope, cutoff)


def build_delivery_dataset(
    orders: OrderFeatures, label_col: str, label_expr: Column
) -> Examples:
    """Split labelled orders into train (delivered before the cutoff) and test (bought on or after)."""
    labelled_df = orders.rows.filter(orders.scope.covers()).withColumn(
        label_col, label_expr
    )
    df = labelled_df.dropna(subset=label_col).drop(
        "order_status", ESTIMATED_DELIVERY_AT
    )
    cutoff = time_literal(orders.cutoff)
    train_df = df.filter(F.col(DELIVERED_AT) < cutoff)
    test_df = df.filter(F.col(PURCHASED_AT) >= cutoff)
    return Examples(train_df, test_df, orders.features, label_col)


def open_order_features(orders: OrderFeatures) -> DataFrame:
    """Return the open orders, with the same features as in `build_delivery_dataset`."""
    return orders.rows.filter(_is_open())


def build_review_dataset(tables: TableSet, scope: Scope, cutoff: date) -> Examples:
    """Build a dataset of reviewed orders to predict low scores from delivery and item features."""
    features = {
        "was_late": is_late(),
        "log_days_late": _clipped_log1p(
            _days_between(ESTIMATED_DELIVERY_AT, DELIVERED_AT)
        ),
        "log_days_waited": _clipped_log1p(_days_between(PURCHASED_AT, DELIVERED_AT)),
        "delivery_unrecorded": F.isnull(DELIVERED_AT),
        "log_items": _clipped_log1p(F.col("item_count")),
        "log_value": _clipped_log1p(F.col("order_value")),
    }
    label = is_low_score("lowest_score").alias("is_low")
    orders = with_items(with_reviews(scope.orders(tables), tables, "inner"), tables)
    df = materialize(
        orders.select("order_id", PURCHASED_AT, label, *_to_feature_columns(features))
    )
    is_past = F.col(PURCHASED_AT) < time_literal(cutoff)
    return Examples(df.filter(is_past), df.filter(~is_past), list(features), "is_low")


def _history_features(as_of: Column) -> dict[str, Column]:
    """Return point-in-time aggregate features of a customer's orders before `as_of`."""
    is_past = F.col(PURCHASED_AT) < as_of
    past_purchased_at = F.when(is_past, F.col(PURCHASED_AT))
    recency_days = fractional_days(F.max(past_purchased_at), as_of)
    was_late = is_past & (F.col(ESTIMATED_DELIVERY_AT) < as_of) & is_late()
    return {
        "log_orders": _clipped_log1p(F.count(past_purchased_at)),
        "idle_days": recency_days,
        "log_idle_days": _clipped_log1p(recency_days),
        "log_order_value": _clipped_log1p(F.avg(F.when(is_past, F.col("order_value")))),
        "had_late_order": F.count_if(was_late) > 0,
    }


def build_repeat_purchase_dataset(
    tables: TableSet, scope: Scope, cutoff: date
) -> Examples:
    """Build a dataset to predict whether a customer buys again within the horizon.

    The training snapshot is taken one horizon before the cutoff, so that its labels also use only
    pre-cutoff data. The train and test snapshots are computed in a single aggregation.
    """

    def shift_cutoff(horizons: int) -> Column:
        return F.add_months(F.lit(cutoff), horizons * REPEAT_HORIZON_MONTHS).cast(
            "timestamp_ntz"
        )

    def build_snapshot(as_of: Column, label_end: Column) -> Column:
        purchased_at = F.col(PURCHASED_AT)
        label = (
            F.count_if((purchased_at >= as_of) & (purchased_at < label_end)) > 0
        ).alias("bought_again")
        return F.when(
            F.min(purchased_at) < as_of,
            F.struct(label, *_to_feature_columns(_history_features(as_of))),
        )

    orders = with_items(scope.orders(tables), tables)
    snapshots = materialize(
        with_person(orders, tables)
        .groupBy(CUSTOMER_UNIQUE_ID)
        .agg(
            build_snapshot(shift_cutoff(-1), shift_cutoff(0)).alias("past"),
            build_snapshot(shift_cutoff(0), shift_cutoff(1)).alias("present"),
        )
    )
    train_df, test_df = (
        snapshots.dropna(subset=name).select(CUSTOMER_UNIQUE_ID, f"{name}.*")
        for name in ("past", "present")
    )
    return Examples(train_df, test_df, train_df.columns[2:], "bought_again")
