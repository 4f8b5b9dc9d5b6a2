"""Customer jobs. `data_dir` holds raw tables or, unless a job says otherwise, a warehouse."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.customers import campaigns, cohorts, insights, reach, rfm
from tallyhouse.customers.identities import resolve_identities
from tallyhouse.functions.numbers import cast_decimals_to_double
from tallyhouse.model import CUSTOMERS, CUSTOMER_UNIQUE_ID, PURCHASED_AT
from tallyhouse.operators.quantiles import describe
from tallyhouse.plans.exports import export_segments
from tallyhouse.scope import REPORTING_PERIOD, Scope
from tallyhouse.sources.files import overwrite_writer
from tallyhouse.sources.raw import open_raw
from tallyhouse.sources.scratch import new_scratch_path
from tallyhouse.tables import open_tables


def assign_cohorts(
    spark: SparkSession, data_dir: str, scope: Scope = REPORTING_PERIOD
) -> DataFrame:
    """Label each order with its customer's first purchase month and its cohort index."""
    return cohorts.assign_cohorts(open_tables(spark, data_dir), scope)


def cohort_retention(
    spark: SparkSession, data_dir: str, scope: Scope = REPORTING_PERIOD
) -> DataFrame:
    """Compute monthly retention for each acquisition cohort."""
    return cohorts.retention(cohorts.cohort_counts(open_tables(spark, data_dir), scope))


def cohort_matrix(
    spark: SparkSession, data_dir: str, scope: Scope = REPORTING_PERIOD
) -> DataFrame:
    """Pivot cohort counts and retention to one column per month, for a heatmap."""
    return cohorts.cohort_matrix(
        cohort_retention(spark, data_dir, scope), scope.month_count()
    )


def retention_summary(
    spark: SparkSession, data_dir: str, scope: Scope = REPORTING_PERIOD
) -> DataFrame:
    """Compute mean cohort retention after one, three and six months."""
    return cohorts.retention_summary(cohort_retention(spark, data_dir, scope))


def retention_curve(
    spark: SparkSession, data_dir: str, scope: Scope = REPORTING_PERIOD
) -> DataFrame:
    """Compute retention by months since first purchase, over all eligible customers to avoid bias."""
    counts = cohorts.cohort_counts(open_tables(spark, data_dir), scope)
    return cohorts.retention_curve(counts, scope)


def new_vs_returning_revenue(
    spark: SparkSession, data_dir: str, scope: Scope = REPORTING_PERIOD
) -> DataFrame:
    """Split monthly revenue between new and returning customers."""
    return cast_decimals_to_double(
        cohorts.new_vs_returning(open_tables(spark, data_dir), scope)
    )


def cohort_lifetime_value(
    spark: SparkSession, data_dir: str, scope: Scope = REPORTING_PERIOD
) -> DataFrame:
    """Compute each cohort's cumulative revenue per acquired customer by month."""
    return cast_decimals_to_double(
        cohorts.lifetime_value(open_tables(spark, data_dir), scope)
    )


def repeat_by_first_delivery(
    spark: SparkSession, data_dir: str, scope: Scope = REPORTING_PERIOD
) -> DataFrame:
    """Compare repeat purchase rates by the first order's delivery status and review score."""
    return cohorts.repeat_by_first_delivery(open_tables(spark, data_dir), scope)


def order_values(
    spark: SparkSession, data_dir: str, scope: Scope = REPORTING_PERIOD
) -> DataFrame:
    """Return the segmentation input: each order with its customer and value."""
    orders = rfm.order_values(open_tables(spark, data_dir), scope)
    return cast_decimals_to_double(orders).orderBy(
        F.asc_nulls_last(CUSTOMER_UNIQUE_ID), PURCHASED_AT, "order_id"
    )


def order_values_profile(
    spark: SparkSession, data_dir: str, scope: Scope = REPORTING_PERIOD
) -> DataFrame:
    """Profile the segmentation input for size, date range and missing values."""
    return insights.order_profile(rfm.order_values(open_tables(spark, data_dir), scope))


def rfm_metrics(
    spark: SparkSession, data_dir: str, scope: Scope = REPORTING_PERIOD
) -> DataFrame:
    """Compute recency, frequency and monetary value for each customer."""
    return cast_decimals_to_double(
        rfm.rfm_metrics(rfm.order_values(open_tables(spark, data_dir), scope))
    )


def rfm_scores(
    spark: SparkSession,
    data_dir: str,
    scope: Scope = REPORTING_PERIOD,
    strict: bool = False,
) -> DataFrame:
    """Score each customer from 1 to 5 on recency, frequency and monetary value."""
    segments = rfm.segment_customers(open_tables(spark, data_dir), scope, strict)
    return segments.select(CUSTOMER_UNIQUE_ID, *rfm.SCORES, "rfm_score", "rfm_combined")


def rfm_segments(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    scope: Scope = REPORTING_PERIOD,
    strict: bool = False,
) -> DataFrame:
    """Assign each customer a segment, and export the assignments and segment summary as CSV."""
    segments = rfm.segment_customers(open_tables(spark, data_dir), scope, strict)
    export_segments(segments, output_dir or new_scratch_path(spark, "segments"))
    return cast_decimals_to_double(segments)


def approx_rfm_segments(
    spark: SparkSession, data_dir: str, scope: Scope = REPORTING_PERIOD
) -> DataFrame:
    """Segment customers using approximate quintile boundaries computed in a single pass."""
    metrics = rfm.rfm_metrics(rfm.order_values(open_tables(spark, data_dir), scope))
    segments = cast_decimals_to_double(
        rfm.with_segments(metrics, rfm.QuintileBoundaries.approximate(metrics))
    )
    return segments.select(
        CUSTOMER_UNIQUE_ID, "recency", "frequency", "monetary", *rfm.SCORES, "segment"
    )


def rfm_describe(
    spark: SparkSession, data_dir: str, scope: Scope = REPORTING_PERIOD
) -> DataFrame:
    """Compute summary statistics for the three RFM metrics and the combined score."""
    segments = rfm.segment_customers(open_tables(spark, data_dir), scope)
    return describe(segments, ["recency", "frequency", "monetary", "rfm_combined"])


def rfm_distributions(
    spark: SparkSession, data_dir: str, scope: Scope = REPORTING_PERIOD
) -> DataFrame:
    """Count customers by order frequency and by each of the three RFM scores."""
    return insights.distributions(
        rfm.segment_customers(open_tables(spark, data_dir), scope)
    )


def rfm_segment_summary(
    spark: SparkSession, data_dir: str, scope: Scope = REPORTING_PERIOD
) -> DataFrame:
    """Return each segment's size, mean RFM metrics and revenue share."""
    segments = rfm.segment_customers(open_tables(spark, data_dir), scope)
    return cast_decimals_to_double(rfm.segment_summary(segments))


def rfm_segment_insights(
    spark: SparkSession, data_dir: str, scope: Scope = REPORTING_PERIOD
) -> DataFrame:
    """Report the top segments by size and revenue, the Champions' shares and the revenue at risk."""
    segments = rfm.segment_customers(open_tables(spark, data_dir), scope)
    return cast_decimals_to_double(
        insights.segment_insights(rfm.segment_summary(segments))
    )


def rfm_trim_outliers(
    spark: SparkSession, data_dir: str, scope: Scope = REPORTING_PERIOD
) -> DataFrame:
    """Return recency vs. monetary scatter points, excluding spend above the 99th percentile."""
    segments = rfm.segment_customers(open_tables(spark, data_dir), scope)
    return cast_decimals_to_double(insights.scatter_points(segments))


def sample_rfm_scatter(
    spark: SparkSession, data_dir: str, scope: Scope = REPORTING_PERIOD, seed: int = 0
) -> DataFrame:
    """Sample up to 200 customers per segment to keep the scatter plot small enough to render."""
    return insights.sample_segments(
        rfm_trim_outliers(spark, data_dir, scope), seed=seed
    )


def customer_revenue_concentration(
    spark: SparkSession, data_dir: str, scope: Scope = REPORTING_PERIOD
) -> DataFrame:
    """Rank customers by revenue and compute the cumulative revenue share at each rank."""
    metrics = rfm.rfm_metrics(rfm.order_values(open_tables(spark, data_dir), scope))
    return cast_decimals_to_double(insights.revenue_concentration(metrics))


def winback_targets(
    spark: SparkSession, data_dir: str, scope: Scope = REPORTING_PERIOD
) -> DataFrame:
    """List high-value lapsed customers with their state and favourite category."""
    return cast_decimals_to_double(
        campaigns.winback_targets(open_tables(spark, data_dir), scope)
    )


def rfm_segment_migration(
    spark: SparkSession,
    data_dir: str,
    scope: Scope = REPORTING_PERIOD,
    cutoff: date = date(2018, 3, 1),
) -> DataFrame:
    """Count customer transitions between segments since the cutoff date."""
    orders = rfm.order_values(open_tables(spark, data_dir), scope)
    return campaigns.segment_migration(orders, cutoff)


def approx_customer_reach(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    scope: Scope = REPORTING_PERIOD,
) -> DataFrame:
    """Write customer HLL sketches per month and state, and estimate every rollup from them."""
    path = f"{output_dir or new_scratch_path(spark, 'reach')}/reach_summaries"
    sketches = reach.reach_summaries(open_tables(spark, data_dir), scope)
    overwrite_writer(sketches).parquet(path)
    return reach.roll_up_reach(spark.read.schema(sketches.schema).parquet(path))


def resolve_customer_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the unique customer IDs linked by duplicate records in the raw customers table."""
    return resolve_identities(open_raw(spark, data_dir)[CUSTOMERS])
