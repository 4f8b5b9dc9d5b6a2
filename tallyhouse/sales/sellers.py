"""Seller performance metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.enrichment import join_orders, with_reviews
from tallyhouse.functions import measures
from tallyhouse.functions.numbers import ratio
from tallyhouse.functions.orders import is_late
from tallyhouse.model import ITEMS, SELLERS, TableSet
from tallyhouse.operators.ordered import with_rank
from tallyhouse.scope import REPORTING_PERIOD, Scope
from tallyhouse.sources.scratch import materialize


def seller_orders(tables: TableSet, orders_df: DataFrame) -> DataFrame:
    """Return one row per order and seller, with `price` summed over that seller's items."""
    subtotals_df = (
        tables[ITEMS]
        .groupBy("order_id", "seller_id")
        .agg(F.sum("price").alias("price"))
    )
    return join_orders(subtotals_df, orders_df, tables)


def seller_scorecard(tables: TableSet, scope: Scope = REPORTING_PERIOD) -> DataFrame:
    """Return revenue, late orders, review metrics and in-state revenue rank per known seller."""
    totals_df = (
        seller_orders(tables, with_reviews(scope.orders(tables), tables))
        .groupBy("seller_id")
        .agg(
            F.zeroifnull(F.sum("price")).alias("seller_revenue"),
            measures.total_orders(),
            F.count_if(is_late()).alias("late_orders"),
            F.zeroifnull(F.sum("review_count")).alias("review_count"),
            ratio(F.sum("score_sum"), F.sum("review_count")).alias("avg_review_score"),
        )
    )
    scorecard_df = (
        tables[SELLERS].select("seller_id", "seller_state").join(totals_df, "seller_id")
    )
    ranked_df = with_rank(
        materialize(scorecard_df), ["seller_state"], "seller_revenue", "state_rank"
    )
    return ranked_df.select(*scorecard_df.columns, "state_rank")
