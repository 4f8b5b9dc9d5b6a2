"""Tests for warehouse and database loads, exports, and the resumable refresh."""

import re

import pytest
from tallyhouse.customers.jobs import rfm_segments
from tallyhouse.sales.jobs import monthly_revenue, orders_fact, payment_reconciliation
from tallyhouse.sources.csv_files import LOSSLESS_CSV, write_csv
from tests.support import (
    read_csv_rows,
    collect_rows,
)

SHOP_MANIFEST = {
    "orders_fact": (7, 671),
    "monthly_revenue": (3, 506),
    "revenue_by_state": (2, 506),
    "revenue_by_category": (3, 671),
    "delivery_review_summary": (3, 671),
    "kpi_summary": (1, 671),
    "rfm_segments": (3, 506),
    "rfm_segment_summary": (3, 506),
}


def by_name(df):
    return {row[0]: row[1:] for row in collect_rows(df)}


class TestExports:

    def test_rfm_export_overwrites_previous_output(self, spark, shop, messy, tmp_path):
        for data_dir in (messy, shop):
            rfm_segments(spark, data_dir, str(tmp_path))
        assert len(read_csv_rows(tmp_path / "rfm_segments")) == 3
        top_segment = read_csv_rows(tmp_path / "rfm_segment_summary")[0]
        assert (top_segment["segment"], float(top_segment["customer_pct"])) == (
            "Loyal Customers",
            100 / 3,
        )
