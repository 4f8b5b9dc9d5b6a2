"""Views of the order change stream."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.changes.feed import UPDATE_ORDER
from tallyhouse.cleaning.rules import repair_orders
from tallyhouse.functions.orders import delivery_status
from tallyhouse.model import BIGINT, DATE, TEXT, TIMESTAMP
from tallyhouse.operators.dedup import keep_latest
from tallyhouse.streaming.view import KeyedView

LATE_AFTER = "INTERVAL 24 HOURS"


class OrderState(KeyedView):
    """Current order status, delivery status and update count for each order."""

    key = {"order_id": TEXT}
    values = {
        "update_id": BIGINT,
        "changed_at": TIMESTAMP,
        "order_status": TEXT,
        "delivery_status": TEXT,
        "update_count": BIGINT,
    }
    output_mode = "update"

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        delivery_status_col = delivery_status().alias("delivery_status")
        updates_df = (
            repair_orders(stream_df)
            .select("order_id", *UPDATE_ORDER, "order_status", delivery_status_col)
            .dropDuplicates(["update_id"])
        )
        return keep_latest(
            updates_df, ["order_id"], UPDATE_ORDER, F.count("*").alias("update_count")
        )


class DailyActivity(KeyedView):
    """Update counts per day and status. Late-arriving updates count toward their event date."""

    key = {"day": DATE, "order_status": TEXT}
    values = {"update_count": BIGINT, "late_count": BIGINT}
    output_mode = "update"

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        event_date = F.to_date("changed_at").alias("day")
        is_late_arrival = (
            F.col("received_at") - F.col("changed_at") > F.expr(LATE_AFTER)
        ).alias("late")
        return (
            repair_orders(stream_df)
            .select("update_id", event_date, "order_status", is_late_arrival)
            .dropDuplicates(["update_id"])
            .groupBy(*self.key)
            .agg(
                F.count("*").alias("update_count"),
                F.count_if("late").alias("late_count"),
            )
        )
