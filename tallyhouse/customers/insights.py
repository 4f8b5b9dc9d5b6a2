"""RFM segmentation reports: input profiling, distributions, key metrics and chart data."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.customers import rfm
from tallyhouse.functions.numbers import percent
from tallyhouse.model import CUSTOMER_UNIQUE_ID, PURCHASED_AT
from tallyhouse.operators.joins import skew_aware_join
from tallyhouse.operators.ordered import running_totals
from tallyhouse.operators.quantiles import filter_at_or_below_quantile


def order_profile(order_values: DataFrame) -> DataFrame:
    """Profile order values in one row: row count, distinct counts, date range and null counts."""
    return order_values.agg(
        F.count("*").alias("row_count"),
        F.count_distinct(CUSTOMER_UNIQUE_ID).alias("unique_customers"),
        # The input has one row per order, so no distinct count is needed.
        F.count("order_id").alias("unique_orders"),
        F.min(PURCHASED_AT).alias("first_purchase"),
        F.max(PURCHASED_AT).alias("last_purchase"),
        F.count_if(F.isnull(CUSTOMER_UNIQUE_ID)).alias("missing_customer_ids"),
        F.count_if(F.isnull("order_value")).alias("missing_order_values"),
    )


def distributions(segments: DataFrame, max_frequency_bins: int = 20) -> DataFrame:
    """Count customers per score value and for the lowest `max_frequency_bins` frequency values."""
    value_rank = F.row_number().over(
        Window.partitionBy("metric").orderBy("metric_value")
    )
    return (
        segments.unpivot([], ["frequency", *rfm.SCORES], "metric", "metric_value")
        .groupBy("metric", "metric_value")
        .agg(F.count("*").alias("customer_count"))
        .withColumn("place", value_rank)
        .filter(
            (F.col("metric") != "frequency") | (F.col("place") <= max_frequency_bins)
        )
        .drop("place")
        .orderBy("metric", "metric_value")
    )


def segment_insights(summary: DataFrame) -> DataFrame:
    """Reduce a segment summary to one row of key metrics. Metrics for absent segments are null."""

    def top_segment_value(measure: str, column: str) -> Column:
        return F.min_by(column, F.struct(-F.col(measure), "segment"))

    def sum_for_segments(column: str, *segments: str) -> Column:
        return F.sum(F.when(F.col("segment").isin(*segments), F.col(column)))

    return summary.agg(
        F.zeroifnull(F.sum("customer_count")).alias("total_customers"),
        F.zeroifnull(F.sum("total_revenue")).alias("total_revenue"),
        top_segment_value("customer_count", "segment").alias("largest_segment"),
        top_segment_value("customer_count", "customer_count").alias(
            "largest_customers"
        ),
        top_segment_value("customer_count", "customer_pct").alias(
            "largest_customer_pct"
        ),
        top_segment_value("total_revenue", "segment").alias("richest_segment"),
        top_segment_value("total_revenue", "total_revenue").alias("richest_revenue"),
        top_segment_value("total_revenue", "revenue_pct").alias("richest_revenue_pct"),
        sum_for_segments("customer_pct", rfm.CHAMPIONS).alias("champions_customer_pct"),
        sum_for_segments("revenue_pct", rfm.CHAMPIONS).alias("champions_revenue_pct"),
        sum_for_segments("customer_count", *rfm.LAPSED_SEGMENTS).alias(
            "at_risk_customers"
        ),
        sum_for_segments("total_revenue", *rfm.LAPSED_SEGMENTS).alias(
            "at_risk_revenue"
        ),
    )


def scatter_points(segments: DataFrame, upper_quantile: float = 0.99) -> DataFrame:
    """Return recency vs. monetary points, excluding high-spend outliers that distort the scale."""
    points = segments.select(CUSTOMER_UNIQUE_ID, "recency", "monetary", "segment")
    return filter_at_or_below_quantile(points, "monetary", upper_quantile)


def sample_segments(
    points: DataFrame, rows_per_segment: int = 200, seed: int = 0
) -> DataFrame:
    """Sample each segment uniformly, weighting each row by the number of customers it represents.

    Sampling uses a seeded hash of the customer ID, so it is independent of partitioning and row
    order. Each task shuffles only its top-ranked rows, for any sample size up to the session's
    spark.sql.optimizer.windowGroupLimitThreshold.
    """
    sample_window = Window.partitionBy("segment").orderBy(
        F.xxhash64(F.lit(seed), CUSTOMER_UNIQUE_ID), CUSTOMER_UNIQUE_ID
    )
    sampled = points.withColumn("draw", F.row_number().over(sample_window)).filter(
        F.col("draw") <= rows_per_segment
    )
    weight = F.count("*") / F.least(F.count("*"), F.lit(rows_per_segment))
    weights = points.groupBy("segment").agg(weight.alias("weight"))
    return sampled.join(weights, "segment").select(*points.columns, "weight")


def revenue_concentration(metrics: DataFrame) -> DataFrame:
    """Rank customers by revenue, with cumulative customer and revenue shares that include ties."""
    totals_by_spend = metrics.groupBy("monetary").agg(
        F.count("*").alias("people"), F.sum("monetary").alias("revenue")
    )

    def cumulative_pct(column: str) -> Column:
        return percent(
            F.col(f"{column}_before") + F.col(column), F.col(f"{column}_total")
        )

    rankings = running_totals(
        totals_by_spend, [], [F.desc("monetary")], ["people", "revenue"]
    ).select(
        "monetary",
        (F.col("people_before") + 1).alias("revenue_rank"),
        cumulative_pct("people").alias("top_customer_pct"),
        cumulative_pct("revenue").alias("top_revenue_pct"),
    )
    return skew_aware_join(metrics, rankings, "monetary").select(
        CUSTOMER_UNIQUE_ID, *rankings.columns
    )
