"""Monthly acquisition cohorts and customer retention.

A customer's cohort is the month of their first purchase within the scope. `cohort_index` counts
calendar months from that month, starting at 1.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.enrichment import with_items, with_person, with_reviews
from tallyhouse.functions.numbers import percent, ratio
from tallyhouse.functions.orders import delivery_status, order_month
from tallyhouse.functions.times import SECONDS_PER_DAY, calendar_months, elapsed_seconds
from tallyhouse.model import CUSTOMER_UNIQUE_ID, PURCHASED_AT, TableSet
from tallyhouse.operators.joins import skew_aware_join
from tallyhouse.scope import REPORTING_PERIOD, Scope
from tallyhouse.sources.scratch import materialize

_COHORT_KEYS = ("cohort_month", "cohort_index")


def _with_cohort_index(df: DataFrame) -> DataFrame:
    return df.withColumn(
        "cohort_index", calendar_months("cohort_month", "order_month") + 1
    )


def _last_cohort_index(scope: Scope) -> Column:
    """Return a cohort's index in the last month of the period."""
    return calendar_months("cohort_month", F.lit(scope.calendar()[1])) + 1


def _person_months(purchases: DataFrame) -> DataFrame:
    """Return one row per customer and active month, with the cohort month and index."""
    # The set size is bounded by the number of calendar months, regardless of order count.
    customers = purchases.groupBy(CUSTOMER_UNIQUE_ID).agg(
        F.collect_set(order_month()).alias("months")
    )
    cohort_month = F.array_min("months")
    active_month = F.explode("months")
    return _with_cohort_index(
        customers.withColumn("cohort_month", cohort_month).withColumn(
            "order_month", active_month
        )
    )


def assign_cohorts(tables: TableSet, scope: Scope = REPORTING_PERIOD) -> DataFrame:
    """Return identified customers' orders with their order month, cohort month and cohort index."""
    purchases = materialize(
        with_person(scope.orders(tables), tables).select(
            "order_id",
            CUSTOMER_UNIQUE_ID,
            PURCHASED_AT,
            order_month().alias("order_month"),
        )
    )
    # A window would put a reseller's orders in one task; this join splits them by month at least.
    cohort_orders = skew_aware_join(
        purchases, _person_months(purchases), [CUSTOMER_UNIQUE_ID, "order_month"]
    )
    return cohort_orders.select(*purchases.columns, *_COHORT_KEYS)


def cohort_counts(tables: TableSet, scope: Scope = REPORTING_PERIOD) -> DataFrame:
    """Count active customers per cohort and month. Months with no activity are omitted."""
    customer_months = _person_months(with_person(scope.orders(tables), tables))
    return customer_months.groupBy(*_COHORT_KEYS).agg(F.count("*").alias("customers"))


def retention(counts: DataFrame) -> DataFrame:
    """Add the cohort label, cohort size and retention percentage to cohort counts."""
    cohort_size = F.first("customers").over(
        Window.partitionBy("cohort_month").orderBy("cohort_index")
    )
    return counts.select(
        *_COHORT_KEYS,
        F.date_format("cohort_month", "MMM yyyy").alias("cohort_label"),
        "customers",
        cohort_size.alias("cohort_size"),
        percent(F.col("customers"), cohort_size).alias("retention_pct"),
    )


def cohort_matrix(retention_rates: DataFrame, month_count: int) -> DataFrame:
    """Pivot counts and retention to one column per cohort index. Cells with no activity are null."""
    return (
        retention_rates.unpivot(
            [*_COHORT_KEYS, "cohort_label"],
            ["customers", "retention_pct"],
            "measure",
            "value",
        )
        .withColumn("heading", F.concat(F.lit("index_"), "cohort_index"))
        .groupBy("cohort_month", "measure", "cohort_label")
        .pivot("heading", [f"index_{index}" for index in range(1, month_count + 1)])
        .max("value")
    )


def retention_summary(
    retention_rates: DataFrame, month_offsets: Sequence[int] = (1, 3, 6)
) -> DataFrame:
    """Compute mean retention at month offsets from the first purchase, weighting cohorts equally.

    A cohort with no active customers in a month is excluded, not counted as zero.
    """
    index = F.col("cohort_index")
    retention_pct = F.col("retention_pct")
    return retention_rates.agg(
        *(
            F.avg(F.when(index == m + 1, retention_pct)).alias(f"month_{m}_retention")
            for m in month_offsets
        )
    )


def retention_curve(counts: DataFrame, scope: Scope = REPORTING_PERIOD) -> DataFrame:
    """Compute retention by months since first purchase, over cohorts that have reached that age.

    Unlike `retention_summary`, this weights cohorts by size and includes months with no activity.
    """
    index = F.col("cohort_index")
    customer_count = F.col("customers")
    # A cohort's first row holds its size, so replicate it for every age the cohort has reached.
    ages = F.when(index == 1, F.sequence(index, _last_cohort_index(scope))).otherwise(
        F.array(index)
    )
    eligible_count = F.sum(F.when(index == 1, customer_count))
    active_count = F.zeroifnull(F.sum(F.when(index == F.col("age"), customer_count)))
    return (
        counts.withColumn("age", F.explode(ages))
        .groupBy((F.col("age") - 1).alias("months_since_first"))
        .agg(
            F.count_if(index == 1).alias("cohorts"),
            eligible_count.alias("eligible_customers"),
            active_count.alias("active_customers"),
            percent(active_count, eligible_count).alias("retention_pct"),
        )
        .orderBy("months_since_first")
    )


def _monthly_revenue_per_person(tables: TableSet, scope: Scope) -> DataFrame:
    """Aggregate revenue per customer and active month, with the cohort month and index."""
    orders = with_items(scope.orders(tables), tables)
    # After aggregation, each customer's window partition has only one row per month.
    return _with_cohort_index(
        with_person(orders, tables)
        .groupBy(CUSTOMER_UNIQUE_ID, order_month().alias("order_month"))
        .agg(F.sum("order_value").alias("revenue"))
        .withColumn(
            "cohort_month",
            F.min("order_month").over(Window.partitionBy(CUSTOMER_UNIQUE_ID)),
        )
    )


def new_vs_returning(tables: TableSet, scope: Scope = REPORTING_PERIOD) -> DataFrame:
    """Split monthly customer counts and revenue into new (first month) and returning customers."""
    is_new = F.col("cohort_index") == 1
    revenue = F.col("revenue")
    new_revenue, returning_revenue = (
        F.zeroifnull(F.sum(F.when(condition, revenue)))
        for condition in (is_new, ~is_new)
    )
    return (
        _monthly_revenue_per_person(tables, scope)
        .groupBy("order_month")
        .agg(
            F.count_if(is_new).alias("new_customers"),
            F.count_if(~is_new).alias("returning_customers"),
            new_revenue.alias("new_revenue"),
            returning_revenue.alias("returning_revenue"),
            percent(returning_revenue, new_revenue + returning_revenue).alias(
                "returning_revenue_pct"
            ),
        )
        .orderBy("order_month")
    )


def lifetime_value(tables: TableSet, scope: Scope = REPORTING_PERIOD) -> DataFrame:
    """Compute each cohort's cumulative revenue per customer by month, through the period's end."""
    cohort_revenue = (
        _monthly_revenue_per_person(tables, scope)
        .groupBy("cohort_month", F.col("cohort_index").alias("active_index"))
        .agg(
            F.count("*").alias("buyers"),
            F.zeroifnull(F.sum("revenue")).alias("revenue"),
        )
    )

    # Forward-fill from each active month into the inactive months that follow it.
    cohort_window = Window.partitionBy("cohort_month").orderBy("active_index")
    gap_filled = cohort_revenue.withColumns(
        {
            "cohort_size": F.first("buyers").over(cohort_window),
            "cumulative_revenue": F.sum("revenue").over(cohort_window),
            "last_index": F.coalesce(
                F.lead("active_index").over(cohort_window) - 1,
                _last_cohort_index(scope),
            ),
        }
    ).withColumn("cohort_index", F.explode(F.sequence("active_index", "last_index")))
    is_active = F.col("cohort_index") == F.col("active_index")
    return gap_filled.select(
        *_COHORT_KEYS,
        "cohort_size",
        F.when(is_active, F.col("revenue")).otherwise(0).alias("revenue"),
        "cumulative_revenue",
        ratio(F.col("cumulative_revenue"), F.col("cohort_size")).alias(
            "value_per_customer"
        ),
    )


def repeat_by_first_delivery(
    tables: TableSet, scope: Scope = REPORTING_PERIOD
) -> DataFrame:
    """Compute repeat rate and days to reorder by first-order delivery status and review score."""
    # Spark pushes the rank limit below the shuffle, so a task emits at most two orders per customer.
    order_rank = F.row_number().over(
        Window.partitionBy(CUSTOMER_UNIQUE_ID).orderBy(PURCHASED_AT, "order_id")
    )
    gap_seconds = elapsed_seconds(F.min(PURCHASED_AT), F.max(PURCHASED_AT))
    customers = (
        with_person(with_reviews(scope.orders(tables), tables), tables)
        .withColumn("delivery_status", delivery_status())
        .withColumn("place", order_rank)
        .filter(F.col("place") <= 2)
        .groupBy(CUSTOMER_UNIQUE_ID)
        .agg(
            F.min_by("delivery_status", "place").alias("delivery_status"),
            F.min_by("lowest_score", "place").alias("first_review_score"),
            F.when(F.count("*") == 2, gap_seconds).alias("gap"),
        )
    )
    return customers.groupBy("delivery_status", "first_review_score").agg(
        F.count("*").alias("customers"),
        F.count("gap").alias("repeat_customers"),
        percent(F.count("gap"), F.count("*")).alias("repeat_rate_pct"),
        (F.avg("gap") / SECONDS_PER_DAY).alias("avg_days_to_second"),
    )
