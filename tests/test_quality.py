"""Tests for data profiling and data quality checks."""

import pandas as pd
import pytest

from tallyhouse import model
from tallyhouse.operators.screening import DataQualityError
from tallyhouse.quality import jobs
from tests.support import assert_rows_equal, collect_rows, write_data


def test_profile_matches_pandas(spark, messy):
    expected = []
    for table in model.TABLES:
        pdf = pd.read_parquet(f"{messy}/{table.raw_name}.parquet")[table.columns]
        key_columns = ["review_id"] if table is model.REVIEWS else list(table.key)
        duplicate_count = (
            int(pdf.duplicated(key_columns).sum()) if key_columns else None
        )
        for position, (name, missing_count) in enumerate(
            pdf.isna().sum().items(), start=1
        ):
            expected.append(
                (
                    table.raw_name,
                    name,
                    position,
                    len(pdf),
                    missing_count,
                    duplicate_count,
                )
            )
    assert_rows_equal(
        collect_rows(jobs.profile_raw_tables(spark, messy).drop("data_type")), expected
    )


def test_csv_profile_uses_custom_file_names_and_actual_columns(spark, tmp_path):
    for table in model.TABLES:
        (tmp_path / f"{table.raw_name}.csv").write_text(",".join(table.columns) + "\n")
    (tmp_path / "shops.csv").write_text("seller_city,staff\nx,1\nNA,2\n")

    with pytest.warns(UserWarning, match="no column seller_id"):
        profile_df = jobs.profile_raw_tables(
            spark, str(tmp_path), {"sellers": "shops.csv"}
        )

    assert collect_rows(profile_df.where("table_name = 'raw_sellers'")) == [
        ("raw_sellers", "seller_city", 1, "string", 2, 1, None),
        ("raw_sellers", "staff", 2, "bigint", 2, 0, None),
    ]
    with pytest.raises(FileNotFoundError, match="lost.csv"):
        jobs.profile_raw_tables(spark, str(tmp_path), {"orders": "lost.csv"})


def test_missing_values_report_is_sorted_descending(spark, tmp_path):
    point = dict(zip(model.GEOLOCATION.columns, [1, 0.0, None, "", " "]))
    points = [point, point, {**point, "geolocation_lat": float("nan")}]
    assert collect_rows(
        jobs.missing_values(spark, write_data(tmp_path, raw_geolocation=points))
    ) == [
        ("raw_geolocation", "geolocation_lng", 3, 100),
        ("raw_geolocation", "geolocation_lat", 1, 33.33),
    ]


def test_strict_checks_report_each_failure_with_violation_count(spark, tmp_path):
    data_dir = write_data(
        tmp_path,
        raw_sellers=[{"seller_id": seller} for seller in ("a", "a", "a", None, None)],
        raw_orders=[{"order_id": "o1", "customer_id": "ghost"}, {"order_id": "o2"}],
    )
    with pytest.raises(
        DataQualityError, match="2 checks.*null seller_id: 2.*unique seller_id: 3"
    ):
        jobs.check_keys_and_ranges(spark, data_dir, strict=True)
    with pytest.raises(
        DataQualityError, match="1 checks.*raw_orders customer_id raw_customers: 1"
    ):
        jobs.check_foreign_keys(spark, data_dir, strict=True)


def test_strict_checks_pass_on_valid_data(spark, shop):
    assert jobs.check_keys_and_ranges(spark, shop, strict=True).count() == 18
    assert jobs.check_foreign_keys(spark, shop, strict=True).count() == 6
