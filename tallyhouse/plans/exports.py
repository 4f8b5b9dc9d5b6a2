"""CSV exports for the dashboard and analysts."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse import model
from tallyhouse.concurrency import map_concurrently, run_concurrently
from tallyhouse.customers import rfm
from tallyhouse.enrichment import SALE_COLUMNS, prejoin_items, prejoin_orders
from tallyhouse.model import TableSet
from tallyhouse.operators.reports import RowSpec, count_literal, build_constant_rows
from tallyhouse.sales import marts, reports
from tallyhouse.scope import ALL_HISTORY, REPORTING_PERIOD, Scope
from tallyhouse.sources.csv_files import read_export, write_csv

MARTS = {
    "orders_fact": marts.orders_fact,
    "monthly_revenue": marts.monthly_revenue,
    "revenue_by_state": marts.revenue_by_state,
    "revenue_by_category": marts.revenue_by_category,
    "delivery_review_summary": marts.delivery_review_summary,
    "kpi_summary": marts.kpi_summary,
}
SEGMENT_EXPORTS = ("rfm_segments", "rfm_segment_summary")
REPORTS = {
    "total_revenue": reports.total_revenue,
    "revenue_trend": reports.revenue_trend,
    "state_revenue": reports.state_revenue,
    "top_categories": reports.top_categories,
    "review_distribution": reports.review_distribution,
    "review_by_delivery": reports.review_by_delivery,
    "repeat_purchase_rate": reports.repeat_purchase_rate,
    "top_customers": reports.top_customers,
    "top_sellers": reports.top_sellers,
    "revenue_growth": reports.revenue_growth,
}

# Default query for `export_query`.
INTERSTATE_TRADE_SQL = """
WITH sales AS (
    SELECT order_id, seller_state, customer_state, customer_zip_code_prefix AS zip_prefix,
        coalesce(product_category_name_english, product_category_name, 'unknown') AS category,
        sum(price + freight_value) AS revenue
    FROM orders
    JOIN customers USING (customer_id)
    JOIN order_items USING (order_id)
    JOIN sellers USING (seller_id)
    LEFT JOIN (
        SELECT product_id, product_category_name, product_category_name_english
        FROM products LEFT JOIN product_category_translation USING (product_category_name)
    ) USING (product_id)
    WHERE order_status = 'delivered'
        AND order_purchase_timestamp >= '2017-01-01' AND order_purchase_timestamp < '2018-09-01'
    GROUP BY ALL
), in_installments AS (
    SELECT DISTINCT order_id, true AS has_installments
    FROM order_payments WHERE payment_installments > 1
), reviewed AS (
    SELECT DISTINCT order_id, true AS is_reviewed FROM order_reviews
), mapped AS (
    SELECT DISTINCT geolocation_zip_code_prefix AS zip_prefix, true AS is_mapped FROM geolocation
)
SELECT seller_state, customer_state, category,
    sum(revenue) AS total_revenue,
    count(*) AS total_orders,
    count(has_installments) AS installment_orders,
    count(is_reviewed) AS reviewed_orders,
    count(is_mapped) AS mapped_orders
FROM sales
LEFT JOIN in_installments USING (order_id)
LEFT JOIN reviewed USING (order_id)
LEFT JOIN mapped USING (zip_prefix)
GROUP BY seller_state, customer_state, category
"""

# Columns the reports read more than once, apart from the pre-joined tables.
SHARED_REPORT_COLUMNS = {
    model.ITEMS: SALE_COLUMNS,
    model.REVIEWS: ("order_id", "review_score"),
}
# Tables the marts already shuffle for joins, so cleaning them needs no separate shuffle.
IN_PLACE_FOR_MARTS = (model.ORDERS, model.ITEMS, model.CUSTOMERS, model.REVIEWS)

# Revenue column overrides for exports that do not use total_revenue.
_REVENUE_COLUMNS = {"orders_fact": "total_value", "rfm_segments": "monetary"}


def export_mart(
    name: str, tables: TableSet, output_dir: str, scope: Scope = REPORTING_PERIOD
) -> None:
    """Write one mart to CSV, overwriting any existing export."""
    write_csv(MARTS[name](tables, scope), f"{output_dir}/{name}")


def export_marts(
    spark: SparkSession,
    tables: TableSet,
    output_dir: str,
    scope: Scope = REPORTING_PERIOD,
) -> DataFrame:
    """Overwrite all six mart exports and return their manifest."""
    joined_tables = prejoin_items(tables, scope)
    map_concurrently(
        spark, lambda name: export_mart(name, joined_tables, output_dir, scope), MARTS
    )
    return build_manifest(spark, output_dir, MARTS)


def export_segments(segments_df: DataFrame, output_dir: str) -> None:
    """Overwrite the customer segment and segment summary exports."""
    segments_path, summary_path = (f"{output_dir}/{name}" for name in SEGMENT_EXPORTS)
    run_concurrently(
        segments_df.sparkSession,
        lambda: write_csv(segments_df, segments_path),
        lambda: write_csv(rfm.segment_summary(segments_df), summary_path),
    )


def build_manifest(
    spark: SparkSession, output_dir: str, export_names: Iterable[str]
) -> DataFrame:
    """Return the row count and revenue of each export.

    Totals are computed from the written files so that consumers can verify their copies.
    """

    def build_manifest_row(name: str) -> RowSpec:
        amount = F.col(_REVENUE_COLUMNS.get(name, "total_revenue")).cast(
            "decimal(28, 2)"
        )
        export_df = read_export(spark, f"{output_dir}/{name}")
        row_count, revenue = export_df.agg(F.count("*"), F.sum(amount)).first()
        return {
            "export_name": name,
            "row_count": count_literal(row_count),
            "revenue": F.lit(revenue).cast("double"),
        }

    return build_constant_rows(
        spark, map_concurrently(spark, build_manifest_row, export_names)
    )


def export_and_count(df: DataFrame, path: str) -> int:
    """Overwrite an export and return the row count read back from its files."""
    write_csv(df, path)
    return read_export(df.sparkSession, path, df.schema).count()


def export_reports(spark: SparkSession, tables: TableSet, output_dir: str) -> DataFrame:
    """Overwrite the ten business report exports and return their row counts."""
    joined_tables = prejoin_orders(tables, ALL_HISTORY)

    def export_report(name: str) -> int:
        return export_and_count(REPORTS[name](joined_tables), f"{output_dir}/{name}")

    row_counts = zip(REPORTS, map_concurrently(spark, export_report, REPORTS))
    return build_constant_rows(
        spark,
        (
            {
                "report_name": name,
                "report_no": report_no,
                "row_count": count_literal(row_count),
            }
            for report_no, (name, row_count) in enumerate(row_counts, start=1)
        ),
    )
