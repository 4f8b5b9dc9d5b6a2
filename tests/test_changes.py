"""Tests for change feed processing: replays, late-arriving updates and incremental refreshes."""

from datetime import datetime

from tallyhouse import enrichment, model, open_tables
from tallyhouse.changes import jobs
from tallyhouse.changes.merging import MonthlyMart, OrderStore
from tallyhouse.model import DELIVERED_AT, PURCHASED_AT
from tallyhouse.sources.raw import read_updates
from tallyhouse.sources.warehouse import Warehouse
from tests.small_shop import SMALL_SHOP
from tests.support import (
    assert_rows_equal,
    read_csv_rows,
    expected_rows,
    collect_rows,
    write_data,
)


def write_shop_with_updates(data_dir, *updates):
    timestamps = {"changed_at": "2018-10-01", "received_at": "2018-10-01"}
    feed = [
        {"update_id": i, **timestamps, **update} for i, update in enumerate(updates)
    ]
    return write_data(data_dir, **SMALL_SHOP, order_updates=feed)


def test_append_cleans_new_orders_and_is_idempotent(spark, tmp_path):
    invalid_timestamps = {PURCHASED_AT: "2018-09-02", DELIVERED_AT: "2018-09-01"}
    data_dir = write_shop_with_updates(
        tmp_path / "data",
        {"order_id": "o1", "order_status": "canceled"},
        {"order_id": "n1", "order_status": " Shipped", **invalid_timestamps},
        {"order_id": "n2", "customer_id": "ghost"},
    )
    out_dir = str(tmp_path / "out")
    new_order = ("n1", None, "shipped", datetime(2018, 9, 2), None, None, None, None)
    expected = [*expected_rows(data_dir, "clean_orders"), new_order]

    def read_quarantine():
        return collect_rows(
            spark.read.parquet(f"{out_dir}/quarantine/new_orders"),
            "order_id",
            "outcome",
        )

    expected_rejects = [("o1", "duplicate_key"), ("n2", "unknown_customer")]
    jobs.append_new_orders(spark, data_dir, out_dir)
    assert_rows_equal(read_quarantine(), expected_rejects)
    assert_rows_equal(
        collect_rows(Warehouse(spark, out_dir).read(model.ORDERS)), expected
    )

    assert (
        jobs.append_new_orders(spark, data_dir, out_dir)
        .filter("outcome = 'appended'")
        .isEmpty()
    )
    assert_rows_equal(read_quarantine(), expected_rejects)
    assert_rows_equal(
        collect_rows(Warehouse(spark, out_dir).read(model.ORDERS)), expected
    )

    next_data_dir = write_shop_with_updates(
        tmp_path / "later", {"order_id": "n1", "update_id": 9}
    )
    jobs.append_new_orders(spark, next_data_dir, out_dir)
    assert_rows_equal(read_quarantine(), [*expected_rejects, ("n1", "duplicate_key")])


def test_merge_handles_out_of_order_batches_and_is_idempotent(spark, messy, tmp_path):
    store = OrderStore(spark, str(tmp_path))
    store.start(open_tables(spark, messy)[model.ORDERS])
    updates_df = read_updates(spark, messy)

    first_counts = store.merge(updates_df.filter("changed_at >= '2018-09-05'"))
    second_counts = store.merge(updates_df.filter("changed_at < '2018-09-07'"))

    expected = expected_rows(messy, "upsert_orders")
    assert first_counts.inserted + second_counts.inserted == len(expected) - len(
        expected_rows(messy, "clean_orders")
    )
    assert sum(first_counts + second_counts) == sum(
        row[-1] is not None for row in expected
    )
    assert store.merge(updates_df) == (0, 0)
    assert_rows_equal(collect_rows(store.read()), expected)


def test_rerun_completes_interrupted_merge(spark, messy, tmp_path):
    jobs.upsert_orders(spark, messy, str(tmp_path), batches=2)
    next(tmp_path.glob("current_orders/*2-changes/_SUCCESS")).unlink()

    merged_df = jobs.upsert_orders(spark, messy, str(tmp_path), batches=2)

    assert_rows_equal(collect_rows(merged_df), expected_rows(messy, "upsert_orders"))
    replayed_batch, retried_batch = read_csv_rows(tmp_path / "merge_report")
    assert replayed_batch == {"batch_no": "1", "inserted": "0", "updated": "0"}
    assert int(retried_batch["updated"]) > 0


def test_merge_report_includes_empty_batches(spark, tmp_path):
    data_dir = write_shop_with_updates(
        tmp_path / "data", {"order_id": "o1"}, {"order_id": "n1"}
    )
    jobs.upsert_orders(spark, data_dir, str(tmp_path / "out"), batches=2)
    report = [
        tuple(row.values()) for row in read_csv_rows(tmp_path / "out" / "merge_report")
    ]
    assert report == [("1", "0", "0"), ("2", "1", "1")]


def test_refresh_rewrites_only_affected_months_and_drops_empty_months(spark, tmp_path):
    order = {"order_id": "o2", "customer_id": "c2", "order_status": "delivered"}
    data_dir = write_shop_with_updates(
        tmp_path / "data", {**order, PURCHASED_AT: "2017-03-01"}
    )

    for _ in range(2):
        mart_df = jobs.refresh_monthly_revenue(spark, data_dir, str(tmp_path / "out"))
        assert collect_rows(mart_df, "order_month", "total_revenue", "refreshed") == [
            (datetime(2017, 1, 1), 198, False),
            (datetime(2017, 3, 1), 220, True),
            (datetime(2017, 4, 1), 88, False),
        ]
    rewritten_df = spark.read.parquet(
        *map(str, tmp_path.glob("out/monthly_mart/*-changes"))
    )
    assert {row.order_month.month for row in rewritten_df.collect()} == {2, 3}

    feed = [
        {**order, PURCHASED_AT: "2017-03-01"},
        {**order, PURCHASED_AT: "2017-04-01"},
    ]
    next_data_dir = write_shop_with_updates(tmp_path / "later", *feed)
    mart_df = jobs.refresh_monthly_revenue(spark, next_data_dir, str(tmp_path / "out"))
    assert collect_rows(mart_df, "total_revenue", "refreshed") == [
        (198, False),
        (308, True),
    ]


def test_sequential_feeds_produce_same_mart_as_their_union(spark, tmp_path):
    cancellation = {"update_id": 1, "order_id": "o3", "order_status": "canceled"}
    date_change = {
        "update_id": 2,
        "order_id": "o2",
        "customer_id": "c2",
        "order_status": "delivered",
    }
    date_change[PURCHASED_AT] = "2017-04-01"
    for name, update in {"first": cancellation, "second": date_change}.items():
        data_dir = write_shop_with_updates(tmp_path / name, update)
        mart_df = jobs.refresh_monthly_revenue(spark, data_dir, str(tmp_path / "out"))

    assert collect_rows(mart_df, "total_revenue") == [(165,), (308,)]
    union_dir = write_shop_with_updates(tmp_path / "union", cancellation, date_change)
    assert_rows_equal(
        collect_rows(mart_df), expected_rows(union_dir, "refresh_monthly_revenue")
    )


def test_recompute_aggregates_only_items_in_target_month(
    spark, shop, tmp_path, monkeypatch
):
    item_totals = enrichment.item_totals
    captured_dfs = []
    monkeypatch.setattr(
        enrichment, "item_totals", lambda df: captured_dfs.append(df) or item_totals(df)
    )
    tables = open_tables(spark, shop)
    april_df = spark.sql("SELECT TIMESTAMP_NTZ '2017-04-01' AS order_month")

    metrics_df = MonthlyMart(spark, str(tmp_path)).figures(
        tables, tables[model.ORDERS], april_df
    )

    assert collect_rows(metrics_df, "total_revenue") == [(88,)]
    assert [collect_rows(items_df, "order_id") for items_df in captured_dfs] == [
        [("o4",)]
    ]
