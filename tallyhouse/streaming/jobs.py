"""Jobs that backfill a streaming view from the tables in `data_dir`, in several micro-batches.

The view and its checkpoint are stored in `output_dir`, which defaults to a new folder in shared
scratch storage. Rerunning a job with the same `output_dir` resumes from the checkpoint and also
ingests any Parquet files added to the view's `landing` folders since the last run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.numbers import cast_decimals_to_double
from tallyhouse.model import ITEMS, ORDERS, REVIEWS, UPDATES_NAME, Table
from tallyhouse.scope import REPORTING_PERIOD, Scope
from tallyhouse.sources.raw import open_raw, read_updates
from tallyhouse.sources.scratch import new_scratch_path
from tallyhouse.streaming.orders import DailyActivity, OrderState
from tallyhouse.streaming.reviews import DeliveryReviews, ReviewScores
from tallyhouse.streaming.totals import CustomerMetrics, SellerRevenue
from tallyhouse.tables import open_tables

BATCHES = 3


def _resolve_output_folder(
    spark: SparkSession, output_dir: str | None, view_name: str
) -> str:
    return f"{output_dir or new_scratch_path(spark, 'stream')}/{view_name}"


def _load_updates_source(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {UPDATES_NAME: read_updates(spark, data_dir)}


def _load_raw_source(
    spark: SparkSession, data_dir: str, table: Table
) -> dict[str, DataFrame]:
    return {table.raw_name: open_raw(spark, data_dir)[table]}


def stream_order_state(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = BATCHES,
) -> DataFrame:
    """Maintain each order's current order status and delivery status from the change stream."""
    view = OrderState(spark, _resolve_output_folder(spark, output_dir, "order_state"))
    return view.backfill(_load_updates_source(spark, data_dir), batches)


def stream_daily_order_activity(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = BATCHES,
) -> DataFrame:
    """Maintain total and late-arriving order update counts per day and status."""
    view = DailyActivity(
        spark, _resolve_output_folder(spark, output_dir, "daily_activity")
    )
    return view.backfill(_load_updates_source(spark, data_dir), batches)


def stream_review_scores(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = BATCHES,
) -> DataFrame:
    """Deduplicate and store streamed reviews, and maintain the monthly score distribution."""
    view = ReviewScores(
        spark, _resolve_output_folder(spark, output_dir, "review_scores")
    )
    return cast_decimals_to_double(
        view.backfill(_load_raw_source(spark, data_dir, REVIEWS), batches)
    )


def stream_delivery_reviews(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = BATCHES,
) -> DataFrame:
    """Join the delivery and review streams, and flag low review scores on late orders."""
    view = DeliveryReviews(
        spark, _resolve_output_folder(spark, output_dir, "delivery_reviews")
    )
    return view.backfill(
        _load_updates_source(spark, data_dir)
        | _load_raw_source(spark, data_dir, REVIEWS),
        batches,
    )


def stream_seller_revenue(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = BATCHES,
    scope: Scope = REPORTING_PERIOD,
) -> DataFrame:
    """Maintain each seller's monthly revenue from the order item stream."""
    folder = _resolve_output_folder(spark, output_dir, "seller_revenue")
    view = SellerRevenue(spark, folder, open_tables(spark, data_dir), scope)
    return cast_decimals_to_double(
        view.backfill(_load_raw_source(spark, data_dir, ITEMS), batches)
    )


def stream_rfm_metrics(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = BATCHES,
    scope: Scope = REPORTING_PERIOD,
) -> DataFrame:
    """Maintain recency, frequency and monetary value per unique customer from the order stream."""
    folder = _resolve_output_folder(spark, output_dir, "customer_metrics")
    view = CustomerMetrics(spark, folder, open_tables(spark, data_dir), scope)
    return cast_decimals_to_double(
        view.backfill(_load_raw_source(spark, data_dir, ORDERS), batches)
    )
