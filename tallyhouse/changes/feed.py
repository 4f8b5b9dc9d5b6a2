"""Process the change feed, which may contain duplicate, late or out-of-order updates."""

from __future__ import annotations

from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.cleaning.rules import repair_orders
from tallyhouse.functions.text import tidy_lower
from tallyhouse.functions.times import elapsed_seconds, time_literal
from tallyhouse.operators.dedup import keep_latest
from tallyhouse.operators.ordered import find_consecutive_runs

# Sort key for an order's updates. Uses event time, not arrival time.
UPDATE_ORDER = ("changed_at", "update_id")


def latest_updates(updates: DataFrame) -> DataFrame:
    """Return the latest update for each order, with the order cleaning rules applied."""
    return repair_orders(keep_latest(updates, ["order_id"], UPDATE_ORDER))


def split_by_arrival_time(updates: DataFrame, num_batches: int) -> list[DataFrame]:
    """Split the feed into batches covering equal arrival-time intervals, earliest first."""
    received_at = F.col("received_at")
    min_ts, max_ts = updates.agg(F.min(received_at), F.max(received_at)).first()
    if min_ts is None:
        return []
    starts = [
        time_literal(min_ts + (max_ts - min_ts) * i / num_batches)
        for i in range(num_batches)
    ]
    filters = [
        (received_at >= start) & (received_at < end) for start, end in pairwise(starts)
    ]
    return [
        updates.filter(condition) for condition in (*filters, received_at >= starts[-1])
    ]


def build_status_history(updates: DataFrame) -> DataFrame:
    """Return one row per order status interval (SCD Type 2); the latest interval is open-ended."""
    events = updates.select(
        "order_id", *UPDATE_ORDER, tidy_lower("order_status").alias("order_status")
    ).distinct()
    return find_consecutive_runs(
        events, ["order_id"], "order_status", *UPDATE_ORDER
    ).select(
        "order_id",
        F.col("run_no").cast("int").alias("spell_no"),
        "order_status",
        F.col("run_start").alias("valid_from"),
        F.col("run_end").alias("valid_to"),
        elapsed_seconds(F.col("run_start"), F.col("run_end")).alias(
            "seconds_in_status"
        ),
    )
