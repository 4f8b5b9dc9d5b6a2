"""Streaming views: resuming after a stop, and rows that arrive after their copies."""

import pytest

from tallyhouse.concurrency import map_concurrently
from tallyhouse.model import (
    DELIVERED_AT,
    CUSTOMER_UNIQUE_ID,
    PURCHASED_AT,
    UPDATES_NAME,
    UPDATES_SCHEMA,
)
from tallyhouse.sources.keyed_table import KeyedTable
from tallyhouse.sources.raw import read_updates
from tallyhouse.streaming import jobs
from tallyhouse.streaming.feeds import read_landing_stream
from tallyhouse.streaming.orders import OrderState
from tests.support import (
    assert_rows_equal,
    expected_rows,
    collect_rows,
    write_data,
    write_table,
)

JOBS = [
    jobs.stream_order_state,
    jobs.stream_daily_order_activity,
    jobs.stream_review_scores,
    jobs.stream_delivery_reviews,
    jobs.stream_seller_revenue,
    jobs.stream_rfm_metrics,
]


def remove_last_commit(folder):
    """Leave the checkpoint as a stop just before the last batch's commit would have."""
    commits = sorted(folder.glob("*/checkpoint/commits/[0-9]*"))
    assert len(commits) == 2
    for path in commits[-1].parent.glob(f"*{commits[-1].name}*"):
        path.unlink()


@pytest.fixture(scope="module")
def resumed(spark, messy, tmp_path_factory):
    """Each job's folder, and its rows after a stop that came after, then during, the last write."""
    folders = {job: tmp_path_factory.mktemp(job.__name__) for job in JOBS}

    def stop_and_resume(job):
        folder = folders[job]
        job(spark, messy, str(folder), batches=2)
        remove_last_commit(folder)
        after_write = collect_rows(job(spark, messy, str(folder), batches=2))
        remove_last_commit(folder)
        for pattern in ("*/table/*1-changes/_SUCCESS", "*/matches/_spark_metadata/*1*"):
            for marker in folder.glob(pattern):
                marker.unlink()
        return folder, [
            after_write,
            collect_rows(job(spark, messy, str(folder), batches=2)),
        ]

    return dict(zip(JOBS, map_concurrently(spark, stop_and_resume, JOBS)))


@pytest.mark.parametrize("job", JOBS)
def test_a_stop_loses_and_repeats_nothing(resumed, messy, job):
    wanted = expected_rows(messy, job.__name__)
    assert wanted
    for rows in resumed[job][1]:
        assert_rows_equal(rows, wanted)


def test_each_review_is_stored_once_or_quarantined(spark, resumed, messy):
    folder = resumed[jobs.stream_review_scores][0] / "review_scores"
    stored = spark.read.parquet(str(folder / "accepted")).drop("batch")
    assert_rows_equal(collect_rows(stored), expected_rows(messy, "clean_reviews"))

    wanted = expected_rows(messy, "quarantined_reviews")
    quarantine = spark.read.parquet(str(folder / "quarantine"))
    assert_rows_equal(collect_rows(quarantine, "review_id", "reject_reason"), wanted)


def test_a_view_follows_a_landing_folder_and_leaves_the_session_as_it_was(
    spark, tmp_path
):
    def land(name, *updates):
        rows = [
            {"update_id": day, "order_id": "o1", "order_status": status}
            | dict.fromkeys(["changed_at", "received_at"], f"2018-10-0{day}")
            for day, status in updates
        ]
        write_table(tmp_path / name, UPDATES_NAME, rows)
        (tmp_path / "landing" / name).hardlink_to(tmp_path / name)
        query.processAllAvailable()
        return collect_rows(view.read(), "order_status", "update_count")

    (tmp_path / "landing").mkdir()
    settings = spark.conf.getAll
    view = OrderState(spark, str(tmp_path / "view"))
    stream = read_landing_stream(
        spark, str(tmp_path / "landing"), UPDATES_SCHEMA, files_per_batch=1
    )
    query = view.start(stream, partitions=3)
    try:
        assert spark.conf.getAll == settings
        assert land("first.parquet", (2, "shipped")) == [("shipped", 1)]
        assert land("second.parquet", (1, "created"), (2, "shipped")) == [
            ("shipped", 2)
        ]
    finally:
        query.stop()
    assert len(list(tmp_path.glob("view/checkpoint/state/0/*/1.changelog"))) == 3


def test_an_items_earlier_copy_takes_back_what_was_counted(spark, shop, tmp_path):
    jobs.stream_seller_revenue(spark, shop, str(tmp_path), batches=1)
    copies = [
        {
            "line_no": -1,
            "order_id": "o1",
            "order_item_id": 1,
            "seller_id": "s2",
            "price": 1,
        },
        {
            "line_no": -2,
            "order_id": "o2",
            "order_item_id": 1,
            "seller_id": "s1",
            "price": -5,
        },
        {
            "line_no": -3,
            "order_id": "o4",
            "order_item_id": 1,
            "seller_id": "s1",
            "price": None,
        },
        {
            "line_no": 99,
            "order_id": "o3",
            "order_item_id": 1,
            "seller_id": "s1",
            "price": 500,
        },
    ]
    landing = tmp_path / "seller_revenue/landing/raw_order_items"
    write_table(landing / "late.parquet", "raw_order_items", copies)

    totals = jobs.stream_seller_revenue(spark, shop, str(tmp_path), batches=1).collect()

    months = [(row.seller_id, row.order_month.month, *row[2:]) for row in totals]
    assert sorted(months) == [("s1", 4, 1, None), ("s2", 1, 3, 81)]


def test_an_orders_earlier_copy_moves_recency_and_can_remove_a_person(
    spark, shop, tmp_path, monkeypatch
):
    read, read_whole = KeyedTable.read, set()
    monkeypatch.setattr(
        KeyedTable, "read", lambda t: read_whole.add(t.folder) or read(t)
    )
    jobs.stream_rfm_metrics(spark, shop, str(tmp_path), batches=1)
    canceled = {"order_status": "canceled", PURCHASED_AT: "2017-06-01 00:00:00"}
    copies = [
        {"line_no": -1, "order_id": "o4", "customer_id": "c4", **canceled},
        {"line_no": -2, "order_id": "o2", "customer_id": "c2", **canceled},
    ]
    landing = tmp_path / "customer_metrics/landing/raw_orders"
    write_table(landing / "late.parquet", "raw_orders", copies)

    metrics = jobs.stream_rfm_metrics(spark, shop, str(tmp_path), batches=1)

    people = collect_rows(
        metrics, CUSTOMER_UNIQUE_ID, "recency", "frequency", "monetary"
    )
    assert sorted(people) == [("u1", 20, 1, 165), ("u2", 1, 1, 33)]
    assert read_whole == {str(tmp_path / "customer_metrics/table")}


def test_one_order_s_reviews_are_spread_over_the_state(spark, tmp_path):
    delivered = dict.fromkeys(["changed_at", "received_at", DELIVERED_AT], "2018-01-05")
    review = {
        "order_id": "o1",
        "review_score": 1,
        "review_answer_timestamp": "2018-01-06 00:00:00",
    }
    data = write_data(
        tmp_path / "data",
        order_updates=[
            dict(delivered, update_id=1, order_id="o1", order_status="delivered")
        ],
        raw_order_reviews=[
            {"review_id": f"r{number}", **review} for number in range(100)
        ],
    )
    matches = jobs.stream_delivery_reviews(spark, data, str(tmp_path), batches=1)
    by_partition = collect_rows(matches.groupBy("_metadata.file_path").count(), "count")
    assert sum(count for (count,) in by_partition) == 100 and len(by_partition) > 1


def test_a_long_history_is_cut_into_batches_by_size(spark, messy, tmp_path):
    history = {UPDATES_NAME: read_updates(spark, messy).repartition(2)}
    OrderState(spark, str(tmp_path)).backfill(history, batches=1, batch_bytes=1)
    assert len(list(tmp_path.glob("checkpoint/commits/[0-9]"))) == 2
