"""Approximate distinct customers using HyperLogLog sketches, which, unlike counts, are mergeable."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.enrichment import with_person
from tallyhouse.functions.orders import order_month
from tallyhouse.model import CUSTOMER_UNIQUE_ID, TableSet
from tallyhouse.scope import REPORTING_PERIOD, Scope

# 2^14 HyperLogLog registers: at most 16 KiB per sketch, for a standard error of 0.8%.
SKETCH_PRECISION = 14

_GROUP_KEYS = ("order_month", "customer_state")
# Indexed by the cube's grouping ID.
_ROLLUP_LEVELS = ["month_state", "month", "state", "all"]


def reach_summaries(tables: TableSet, scope: Scope = REPORTING_PERIOD) -> DataFrame:
    """Compute the exact order count and an HLL sketch of customers per month and state."""
    return (
        with_person(scope.orders(tables), tables)
        .withColumn("order_month", order_month())
        .groupBy(*_GROUP_KEYS)
        .agg(
            F.count("*").alias("order_count"),
            F.hll_sketch_agg(F.xxhash64(CUSTOMER_UNIQUE_ID), SKETCH_PRECISION).alias(
                "people"
            ),
        )
    )


def roll_up_reach(sketches: DataFrame) -> DataFrame:
    """Roll up order counts and distinct customer estimates by month, state, both and overall."""
    return (
        sketches.cube(*_GROUP_KEYS)
        .agg(
            F.get(F.lit(_ROLLUP_LEVELS), F.grouping_id().cast("int")).alias("level"),
            F.sum("order_count").alias("order_count"),
            F.hll_sketch_estimate(F.hll_union_agg("people")).alias("approx_customers"),
        )
        .select("level", *_GROUP_KEYS, "order_count", "approx_customers")
    )
