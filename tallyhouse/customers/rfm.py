"""Customer segmentation by recency (R), frequency (F) and monetary value (M)."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.enrichment import orders_with_items, with_customer
from tallyhouse.functions.numbers import percent, ratio
from tallyhouse.functions.times import elapsed_days, time_literal
from tallyhouse.model import CUSTOMER_UNIQUE_ID, PURCHASED_AT, TableSet
from tallyhouse.operators.quantiles import Number, assign_bucket, exact_quantiles
from tallyhouse.operators.reports import sort_by_measure
from tallyhouse.operators.screening import DataQualityError
from tallyhouse.scope import REPORTING_PERIOD, Scope
from tallyhouse.sources.scratch import materialize

QUINTILES = (0.2, 0.4, 0.6, 0.8)
SCORES = ("r_score", "f_score", "m_score")

# Frequency scores for one, two, three, and four or more orders. Most customers order once, so
# quintiles cannot separate them. The scale skips 2 to give a second order extra weight.
FREQUENCY_SCORES = (1, 3, 4, 5)

CHAMPIONS = "Champions"
AT_RISK = "At Risk"
CANNOT_LOSE = "Can't Lose Them"
LAPSED_SEGMENTS = (AT_RISK, CANNOT_LOSE)

# Inclusive (min, max) R, F and M score ranges for each segment. The first matching rule applies.
SEGMENT_RULES = (
    (CHAMPIONS, (4, 5), (3, 5), (4, 5)),
    ("Loyal Customers", (3, 5), (3, 5), (1, 5)),
    ("Potential Loyalists", (4, 5), (1, 1), (3, 5)),
    ("Recent Customers", (4, 5), (1, 1), (1, 5)),
    ("Promising", (3, 3), (1, 1), (3, 5)),
    (CANNOT_LOSE, (1, 2), (3, 5), (3, 5)),
    (AT_RISK, (1, 2), (3, 5), (1, 5)),
    (AT_RISK, (1, 2), (1, 5), (4, 5)),
    ("Lost", (1, 1), (1, 1), (1, 2)),
    ("Needs Attention", (1, 5), (1, 5), (1, 5)),
)


def order_values(
    tables: TableSet, scope: Scope = REPORTING_PERIOD, *extra_columns: str
) -> DataFrame:
    """Return customer, timestamp, value and `extra_columns` per order with a customer and items."""
    orders = with_customer(orders_with_items(tables, scope), tables)
    return orders.select(
        CUSTOMER_UNIQUE_ID, "order_id", PURCHASED_AT, "order_value", *extra_columns
    )


def person_totals(condition: Column | bool = True) -> list[Column]:
    """Build per-customer aggregate expressions over the orders that satisfy `condition`."""
    condition = F.lit(condition)
    return [
        F.max(F.when(condition, F.col(PURCHASED_AT))).alias("last_purchase_date"),
        F.count_if(condition).alias("frequency"),
        F.sum(F.when(condition, F.zeroifnull("order_value"))).alias("monetary"),
    ]


def latest_purchase(totals: DataFrame) -> datetime | None:
    """Return the latest purchase timestamp across all customers, including unidentified ones."""
    return totals.agg(F.max("last_purchase_date")).first()[0]


def with_recency(totals: DataFrame, latest_purchase_at: datetime | None) -> DataFrame:
    """Keep identified customers and add recency in whole days, as of `latest_purchase_at` + 1 day."""
    recency = (
        elapsed_days(F.col("last_purchase_date"), time_literal(latest_purchase_at)) + 1
    )
    other_columns = [
        column
        for column in totals.columns
        if column not in (CUSTOMER_UNIQUE_ID, "last_purchase_date")
    ]
    customers = totals.filter(F.col(CUSTOMER_UNIQUE_ID).isNotNull())
    return customers.select(
        CUSTOMER_UNIQUE_ID,
        "last_purchase_date",
        recency.alias("recency"),
        *other_columns,
    )


def rfm_metrics(orders: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Compute recency, frequency, monetary value and any `extra_aggs` for each customer.

    The totals are materialized because the reference time and the quintiles each scan them.
    """
    dated_orders = orders.filter(F.col(PURCHASED_AT).isNotNull())
    totals = materialize(
        dated_orders.groupBy(CUSTOMER_UNIQUE_ID).agg(*person_totals(), *extra_aggs)
    )
    return with_recency(totals, latest_purchase(totals))


@dataclass(frozen=True)
class QuintileBoundaries:
    """The four quintile boundaries for each of recency and monetary value."""

    recency: Sequence[Number]
    monetary: Sequence[Number]

    @classmethod
    def exact(cls, metrics: DataFrame, strict: bool = False) -> QuintileBoundaries:
        """Compute exact quintile boundaries.

        Duplicate boundaries leave a score unused. Strict mode raises `DataQualityError` on
        duplicates, treating the minimum and maximum as boundaries too.
        """
        probabilities = (0, *QUINTILES, 1) if strict else QUINTILES
        boundaries = {}
        for column, quantiles in exact_quantiles(
            metrics, ["recency", "monetary"], probabilities
        ).items():
            if strict and len({quantile.value for quantile in quantiles}) < len(
                quantiles
            ):
                values = [float(quantile.value) for quantile in quantiles]
                raise DataQualityError(
                    f"the quintile edges of {column} repeat: {values}"
                )
            boundaries[column] = [
                q.lower
                for probability, q in zip(probabilities, quantiles)
                if probability in QUINTILES
            ]
        return cls(**boundaries)

    @classmethod
    def approximate(
        cls, metrics: DataFrame, accuracy: int = 10_000
    ) -> QuintileBoundaries:
        """Estimate boundaries in one pass, with a relative rank error of at most 1 / `accuracy`."""
        boundaries = [
            F.percentile_approx(column, QUINTILES, accuracy)
            for column in ("recency", "monetary")
        ]
        recency, monetary = metrics.agg(*boundaries).first()
        return cls(recency or [], monetary or [])


def frequency_score(frequency: Column) -> Column:
    """Map an order count to its F score."""
    capped = F.least(frequency, F.lit(len(FREQUENCY_SCORES))).cast("int")
    return F.get(F.lit(list(FREQUENCY_SCORES)), capped - 1)


def assign_segment(*scores: Column) -> Column:
    """Return the first segment whose rule matches the R, F and M scores."""
    matches = []
    for segment, *score_ranges in SEGMENT_RULES:
        r_in_range, f_in_range, m_in_range = (
            score.between(*bounds) for score, bounds in zip(scores, score_ranges)
        )
        matches.append(F.when(r_in_range & f_in_range & m_in_range, segment))
    return F.coalesce(*matches)


def with_segments(
    metrics: DataFrame, boundaries: QuintileBoundaries | None = None
) -> DataFrame:
    """Add RFM scores, their concatenation and sum, and the segment. Boundaries default to exact."""
    boundaries = boundaries or QuintileBoundaries.exact(metrics)
    r, f, m = map(F.col, SCORES)
    return metrics.withColumns(
        {
            "r_score": 6 - assign_bucket(F.col("recency"), boundaries.recency),
            "f_score": frequency_score(F.col("frequency")),
            "m_score": assign_bucket(F.col("monetary"), boundaries.monetary),
        }
    ).withColumns(
        {
            "rfm_score": F.concat(r, f, m),
            "rfm_combined": r + f + m,
            "segment": assign_segment(r, f, m),
        }
    )


def segment_customers(
    tables: TableSet, scope: Scope = REPORTING_PERIOD, strict: bool = False
) -> DataFrame:
    """Compute each customer's RFM metrics, scores and segment."""
    metrics = rfm_metrics(order_values(tables, scope))
    return with_segments(metrics, QuintileBoundaries.exact(metrics, strict))


def segment_summary(segments: DataFrame) -> DataFrame:
    """Return segment sizes, mean metrics, and customer and revenue shares, by descending revenue."""

    def pct_of_total(column: str) -> Column:
        # The unpartitioned window is safe because there is only one row per segment.
        return percent(F.col(column), F.sum(column).over(Window.partitionBy()))

    summary = segments.groupBy("segment").agg(
        F.count("*").alias("customer_count"),
        F.avg("recency").alias("avg_recency"),
        F.avg("frequency").alias("avg_frequency"),
        ratio(F.sum("monetary"), F.count("*")).alias("avg_monetary"),
        F.sum("monetary").alias("total_revenue"),
    )
    shares = {
        "customer_pct": pct_of_total("customer_count"),
        "revenue_pct": pct_of_total("total_revenue"),
    }
    return sort_by_measure(summary.withColumns(shares), "total_revenue", "segment")
