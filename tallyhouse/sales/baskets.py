"""Market basket analysis of products that are bought together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.enrichment import items_in_scope
from tallyhouse.model import TableSet
from tallyhouse.operators.cooccurrence import count_cooccurring_pairs
from tallyhouse.scope import REPORTING_PERIOD, Scope
from tallyhouse.sources.scratch import materialize


def product_pairs(tables: TableSet, scope: Scope = REPORTING_PERIOD) -> DataFrame:
    """Return product pairs that co-occur in at least two orders, with no limit on basket size.

    `lift` is the ratio of observed co-occurrences to those expected under independence.
    """
    order_products_df = (
        items_in_scope(tables, scope)
        .select("order_id", "product_id")
        .dropna()
        .distinct()
    )
    baskets_df = materialize(order_products_df.toDF("basket", "member"))
    basket_count = baskets_df.agg(F.count_distinct("basket")).scalar()
    lift_denominator = F.col("baskets_a").cast("double") * F.col("baskets_b")
    return count_cooccurring_pairs(baskets_df).select(
        F.col("member_a").alias("product_a"),
        F.col("member_b").alias("product_b"),
        F.col("shared").alias("pair_orders"),
        F.col("baskets_a").alias("orders_a"),
        F.col("baskets_b").alias("orders_b"),
        (F.col("shared").cast("double") * basket_count / lift_denominator).alias(
            "lift"
        ),
    )
