"""Payment method analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.enrichment import join_orders
from tallyhouse.functions.numbers import percent, ratio
from tallyhouse.functions.orders import order_month
from tallyhouse.functions.text import tidy_lower
from tallyhouse.model import PAYMENTS, TableSet
from tallyhouse.scope import REPORTING_PERIOD, Scope


def payment_mix(tables: TableSet, scope: Scope = REPORTING_PERIOD) -> DataFrame:
    """Compute payment count, total, share and mean installments by purchase month and type."""
    paid_total = F.col("paid_total")
    avg_installments = ratio(
        F.sum("payment_installments"), F.count("payment_installments")
    )
    return (
        join_orders(tables[PAYMENTS], scope.orders(tables), tables)
        .withColumns(
            {"order_month": order_month(), "payment_type": tidy_lower("payment_type")}
        )
        .groupBy("order_month", "payment_type")
        .agg(
            F.count("*").alias("payment_count"),
            F.sum("payment_value").alias("paid_total"),
            avg_installments.alias("avg_installments"),
        )
        .withColumn(
            "pct_of_month",
            percent(
                paid_total, F.sum(paid_total).over(Window.partitionBy("order_month"))
            ),
        )
    )
