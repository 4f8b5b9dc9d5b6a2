"""Tests for cleaning rules, quarantine, outputs and quality reports. Dirty rows are synthetic."""

from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tallyhouse import model
from tallyhouse.cleaning import jobs
from tallyhouse.cleaning.rules import clean
from tallyhouse.model import DELIVERED_AT, PURCHASED_AT
from tallyhouse.operators import dedup
from tallyhouse.operators.screening import DataQualityError
from tallyhouse.sources.raw import open_raw
from tests.support import (
    assert_rows_equal,
    read_csv_rows,
    expected_rows,
    collect_rows,
    write_data,
)


def read_quality_report(out_dir, table_name):
    rows = read_csv_rows(out_dir / "reports" / table_name)
    return {(row["measure"], row["subject"]): int(row["row_count"]) for row in rows}


def test_items_are_deduplicated_to_first_occurrence_before_validation(spark, tmp_path):
    items = [
        {"order_id": order_id, "order_item_id": 1, "price": price, "freight_value": 1}
        for order_id, price in [
            ("a", 5),
            ("a", -1),
            ("b", -1),
            ("b", 5),
            ("c", 0),
            ("d", None),
        ]
    ]
    data_dir = write_data(
        tmp_path / "data", raw_order_items=[*items, {}, {"order_id": "a"}]
    )
    out_dir = tmp_path / "out"

    cleaned_df = jobs.clean_order_items(spark, data_dir, str(out_dir))

    assert_rows_equal(
        collect_rows(cleaned_df, "order_id", "total_item_value"),
        [("a", 6), ("c", 1), ("d", None)],
    )
    quarantine_df = spark.read.parquet(str(out_dir / "quarantine" / "order_items"))
    assert_rows_equal(
        collect_rows(quarantine_df, "line_no", "reject_reason"),
        [(3, "negative_amount"), (7, "null_key"), (8, "null_key")],
    )
    report = read_quality_report(out_dir, "order_items")
    measures = ["rows_before_dedup", "rows_after_dedup", "rows_rejected", "rows_staged"]
    assert [report[measure, ""] for measure in measures] == [8, 6, 3, 3]
    assert report["missing_values", "price"] == 1


def test_clean_orders_repairs_values_and_reports_metrics(spark, tmp_path):
    noon = "2017-03-01 12:00:00"
    before_noon = "2017-03-01 11:59:59"
    timestamps = {
        "early": (noon, before_noon),
        "same": (noon, noon),
        "undated": ("2017-03-01", before_noon),
    }
    orders = [
        {
            "order_id": order_id,
            "order_status": " Delivered\n",
            PURCHASED_AT: purchased_at,
            DELIVERED_AT: delivered_at,
        }
        for order_id, (purchased_at, delivered_at) in timestamps.items()
    ]
    data_dir = write_data(tmp_path / "data", raw_orders=[*orders, {"order_id": "same"}])
    out_dir = tmp_path / "out"

    jobs.clean_orders(spark, data_dir, str(out_dir))

    staged = {
        row["order_id"]: row[DELIVERED_AT]
        for row in read_csv_rows(out_dir / "cleaned" / "orders")
    }
    assert staged == {"early": "", "same": noon, "undated": before_noon}
    report = read_quality_report(out_dir, "orders")
    assert report["deliveries_blanked", ""] == 1
    assert report["nulls_after_parsing", PURCHASED_AT] == 2
    assert report["status", "delivered"] == 3


def test_duplicate_translations_are_quarantined(spark, messy, tmp_path):
    jobs.clean_translation(spark, messy, str(tmp_path))
    quarantine_df = spark.read.parquet(
        str(tmp_path / "quarantine" / model.TRANSLATION.name)
    )
    assert_rows_equal(
        collect_rows(quarantine_df, "product_category_name_english", "reject_reason"),
        [("ignored", "duplicate_key"), ("nameless", "null_key")],
    )


def test_strict_mode_raises_with_violation_counts_and_writes_nothing(spark, tmp_path):
    reviews = [{"order_id": "o1", "review_score": score} for score in (0, 6, None, 3)]
    data_dir = write_data(
        tmp_path / "data", raw_order_reviews=[*reviews, {"review_score": 3}]
    )
    with pytest.raises(
        DataQualityError, match="4 rows.*invalid_score: 3.*null_order_id: 1"
    ):
        jobs.clean_reviews(spark, data_dir, str(tmp_path / "out"), strict=True)
    assert not (tmp_path / "out").exists()


@pytest.mark.parametrize(
    "table", [model.CUSTOMERS, model.SELLERS, model.PRODUCTS], ids=repr
)
def test_cleaning_is_idempotent(spark, messy, tmp_path, table):
    cleaned_rows = clean(table, open_raw(spark, messy)[table]).collect()
    cleaned_dir = write_data(
        tmp_path, **{table.raw_name: [row.asDict() for row in cleaned_rows]}
    )
    assert_rows_equal(
        clean(table, open_raw(spark, cleaned_dir)[table]).collect(), cleaned_rows
    )


def test_csv_records_are_cast_to_schema_or_quarantined_with_raw_text(spark, tmp_path):
    csv_inputs = [
        ("sellers", ",".join(model.SELLERS.columns)),
        ("sellers", 's1,01037.0,"a, ""b""",NA'),
        ("sellers", "s2,far,x,QAX"),
        ("sellers", 's3,1,"x,QA'),
        ("order_items", "o1,1,p,s,2018-10-01 10:00:00,999999999999999.999,-1"),
    ]
    records = [{"table_name": name, "csv_text": text} for name, text in csv_inputs]
    out_dir = tmp_path / "out"

    jobs.conform_csv_to_schema(
        spark, write_data(tmp_path / "data", csv_records=records), str(out_dir)
    )

    def read_output(name):
        return spark.read.parquet(str(out_dir / name))

    assert collect_rows(read_output("sellers")) == [(2, "s1", 1037, 'a, "b"', None)]
    assert collect_rows(read_output("order_items"), "shipping_limit_date", "price") == [
        (datetime(2018, 10, 1, 10), Decimal(10**15))
    ]
    assert read_output("products").isEmpty()
    assert_rows_equal(
        collect_rows(read_output("quarantine"), "csv_text", "verdict", "bad_column"),
        [
            (csv_inputs[2][1], "bad_value", "seller_zip_code_prefix"),
            (csv_inputs[3][1], "malformed", None),
        ],
    )


def test_review_ingestion_writes_valid_rows_and_quarantines_malformed_rows(
    spark, messy, tmp_path
):
    jobs.ingest_review_csv(spark, messy, str(tmp_path))
    reviews_df = spark.read.parquet(str(tmp_path / "order_reviews"))
    assert_rows_equal(
        collect_rows(reviews_df), expected_rows(messy, "ingest_review_csv")
    )

    validation_rows = expected_rows(messy, "conform_csv_to_schema")
    malformed = [
        row[:1] for row in validation_rows if row[1:3] == ("order_reviews", "malformed")
    ]
    assert malformed
    assert_rows_equal(
        collect_rows(spark.read.parquet(str(tmp_path / "quarantine")), "line_no"),
        malformed,
    )


@pytest.mark.parametrize("table", [model.ITEMS, model.REVIEWS], ids=repr)
@pytest.mark.parametrize("trouble", [None, "colliding_hashes", "too_many_repeats"])
def test_in_place_cleaning_matches_default_cleaning(
    spark, messy, monkeypatch, table, trouble
):
    if trouble == "colliding_hashes":
        monkeypatch.setattr(
            F, "xxhash64", lambda *cols: F.hash(*cols).cast("long") % 50
        )
    if trouble == "too_many_repeats":
        monkeypatch.setattr(dedup, "broadcast_if_small", lambda df: df)
    raw_df = open_raw(spark, messy)[table]
    assert_rows_equal(
        collect_rows(clean(table, raw_df, in_place=True)),
        collect_rows(clean(table, raw_df)),
    )


def test_in_place_cleaning_raises_on_null_line_number(spark, tmp_path):
    raw_tables = open_raw(
        spark, write_data(tmp_path, raw_sellers=[{"seller_id": "s", "line_no": None}])
    )
    with pytest.raises(Exception, match="without a line_no"):
        clean(model.SELLERS, raw_tables[model.SELLERS], in_place=True).collect()
