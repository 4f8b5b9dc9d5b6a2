"""Tests for readers and writers. The edge-case strings and malformed files are synthetic."""

from datetime import datetime
from decimal import Decimal
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tallyhouse import model, open_tables
from tallyhouse.cleaning.rules import clean
from tallyhouse.concurrency import run_concurrently
from tallyhouse.model import ORDERS, SELLERS
from tallyhouse.sources import csv_files, scratch
from tallyhouse.sources.csv_files import CsvTable
from tallyhouse.sources.keyed_table import KeyedTable, StoredIndex
from tallyhouse.sources.raw import RawFolder
from tallyhouse.sources.warehouse import Warehouse
from tests.support import (
    assert_rows_equal,
    read_csv_rows,
    get_final_plan,
    collect_rows,
    count_scanned_rows,
    write_data,
)

SELLER_HEADER = ",".join(SELLERS.columns)
EDGE_CASE_STRINGS = [
    None,
    "",
    " ",
    " a ",
    "NA",
    'a,"b"',
    '"',
    "a\r\nb",
    "\r",
    "\\",
    "#",
    "🙂" * 40_000,
]


def test_csv_export_round_trips(spark, tmp_path):
    timestamp = datetime(2017, 1, 2, 1, 0, 0)
    amount = Decimal("-9999999999999999.99")
    rows = [(text, timestamp, amount, 1e-9) for text in EDGE_CASE_STRINGS] + [
        (None,) * 4
    ]
    schema = "text string, time timestamp_ntz, money decimal(18,2), ratio double"
    df = spark.createDataFrame(rows, schema)
    path = str(tmp_path)
    csv_files.write_csv(df, path)

    assert_rows_equal(collect_rows(csv_files.read_export(spark, path, df.schema)), rows)
    typed_df = CsvTable(spark, path, csv_format=csv_files.LOSSLESS_CSV).typed(df.schema)
    assert_rows_equal(collect_rows(typed_df), [(*row, None, None) for row in rows])
    assert [row["text"] for row in read_csv_rows(tmp_path)] == [
        row[0] or "" for row in rows
    ]
    assert read_csv_rows(tmp_path)[0]["time"] == "2017-01-02 01:00:00"


def test_single_column_export_keeps_null_rows(spark, tmp_path):
    csv_files.write_csv(
        spark.createDataFrame([("a",), (None,)], "text string"), str(tmp_path)
    )
    assert read_csv_rows(tmp_path) == [{"text": "a"}, {"text": ""}]


def test_csv_reader_keeps_long_numeric_ids_as_strings_and_requires_header(
    spark, tmp_path
):
    (tmp_path / "ids.csv").write_text("id\n" + "9" * 32)
    assert collect_rows(CsvTable(spark, str(tmp_path / "ids.csv")).texts()) == [
        ("9" * 32,)
    ]
    (tmp_path / "blank.csv").touch()
    with pytest.raises(ValueError, match="blank.csv has no header"):
        CsvTable(spark, str(tmp_path / "blank.csv"))


def test_malformed_records_are_flagged_or_fail_the_read(spark, tmp_path):
    lines = [
        "seller_state,seller_city,seller_zip_code_prefix,seller_id",
        "QA,n/a,01037.0,good",
    ]
    lines += ["QA,x,north,wordy", "QA,x,1", "QA,x,1,long,extra"]
    (tmp_path / "shops.csv").write_bytes("\r\n".join(lines).encode())
    source = RawFolder(spark, str(tmp_path), {"sellers": "shops.csv"})

    valid_row, bad_value_row, short_row, long_row = source.screen(SELLERS).collect()
    assert valid_row[1:] == ("good", 1037, None, "QA", None, None)
    assert bad_value_row.reject_reason == "bad_value:seller_zip_code_prefix"
    assert "north" in bad_value_row.origin.text
    assert (short_row.reject_reason, long_row.reject_reason) == (
        "unreadable",
        "unreadable",
    )
    assert [short_row.origin.text, long_row.origin.text] == lines[3:]
    with pytest.raises(PySparkException, match="record in .*shops.csv: QA,x,north"):
        source.read(SELLERS).collect()


def test_dedup_keeps_first_record_in_file_order_across_files_and_splits(
    session_with, tmp_path
):
    parts_dir = tmp_path / "raw_sellers.csv"
    parts_dir.mkdir()
    for part, row_count in enumerate([300, 900, 600]):
        lines = (f"s{line % 50},{part * 1000 + line},x,QA" for line in range(row_count))
        (parts_dir / f"{part}.csv").write_text("\n".join([SELLER_HEADER, *lines]))
    session = session_with({"spark.sql.files.maxPartitionBytes": "2k"})
    source = RawFolder(session, str(tmp_path))

    assert source.read(SELLERS).rdd.getNumPartitions() > 6
    cleaned_df = clean(SELLERS, source.read(SELLERS))
    assert_rows_equal(
        collect_rows(cleaned_df), [(f"s{line}", line, "x", "QA") for line in range(50)]
    )


def test_errors_identify_missing_inputs_columns_and_line_numbers(spark, tmp_path):
    (tmp_path / "raw_sellers.csv").write_text("seller_id,seller_city\ns1,x\n")
    source = RawFolder(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError, match="raw_orders.csv"):
        source.read(ORDERS)
    with pytest.raises(ValueError, match="seller_zip_code_prefix, seller_state"):
        source.read(SELLERS)

    data_dir = write_data(
        tmp_path / "data", raw_sellers=[{"seller_id": "s1", "line_no": None}]
    )
    with pytest.raises(PySparkException, match="without a line_no"):
        open_tables(spark, data_dir)[SELLERS].collect()


def test_warehouse_enforces_schema_appends_by_name_and_registers_sql_tables(
    spark, tmp_path
):
    warehouse = Warehouse(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError, match="not loaded"):
        warehouse.read(SELLERS)
    warehouse.create_tables()
    for table in model.TABLES:
        assert spark.read.parquet(warehouse.path(table)).schema == table.schema

    reordered_df = spark.createDataFrame(
        [("QA", "x", "7", "s1")], SELLERS.columns[::-1]
    )
    warehouse.append(SELLERS, reordered_df)
    warehouse.register("shop")
    assert collect_rows(spark.sql("SELECT * FROM shop.sellers")) == [
        ("s1", 7, "x", "QA")
    ]

    warehouse.create_tables()
    warehouse.register("shop")
    assert spark.table("shop.sellers").isEmpty()


class TestKeyedTable:
    @pytest.fixture
    def table(self, spark, tmp_path):
        schema = model.build_schema({"key": model.TEXT, "amount": model.BIGINT})
        return KeyedTable(
            spark, str(tmp_path / "table"), schema, ["key"], compact_after=3
        )

    @pytest.fixture
    def frame(self, spark, table):
        return lambda *rows: spark.createDataFrame(rows, table.schema).coalesce(1)

    def test_upserts_and_deletes_survive_compaction(self, table, frame):
        assert (collect_rows(table.read()), table.next_version()) == ([], 0)
        table.replace(0, frame(("a", 1), ("b", 1), (None, 1)))
        table.upsert(
            1, frame(("b", 0), (None, 2), ("c", 2)), remove_if=F.col("amount") == 0
        )
        table.accumulate(2, frame(("b", 5), (None, 5)))
        assert_rows_equal(
            collect_rows(table.read()), [("a", 1), ("b", 5), ("c", 2), (None, 7)]
        )
        assert_rows_equal(
            collect_rows(table.lookup(frame(("b", 0), (None, 0)), before=2)),
            [(None, 2)],
        )

        table.upsert(3, frame(("a", 0)), remove_if=True)
        assert all("3-snapshot" in path for path in table.read().inputFiles())
        assert_rows_equal(collect_rows(table.read()), [("b", 5), ("c", 2), (None, 7)])

    def test_single_key_lookup_prunes_scan_and_uses_broadcast_join(
        self, session_with, table
    ):
        settings = {
            "spark.sql.adaptive.enabled": "false",
            "parquet.page.row.count.limit": "500",
        }
        session = session_with(
            {**settings, "spark.sql.autoBroadcastJoinThreshold": "-1"}
        )
        store = KeyedTable(session, table.folder, table.schema, table.key)
        df = (
            session.range(50_000)
            .selectExpr("string(id) AS key", "id AS amount")
            .coalesce(1)
        )
        store.replace(0, df)
        store.upsert(1, df.filter("amount % 2 = 1").withColumn("amount", F.lit(0)))
        keys_df = session.range(777, 778).selectExpr("string(id) AS key")

        index = StoredIndex(df, "key")
        for result_df, amount in (store.lookup(keys_df), 0), (
            index.lookup(keys_df),
            777,
        ):
            assert count_scanned_rows(result_df) <= 2000
            assert collect_rows(result_df) == [("777", amount)]
            assert "BroadcastHashJoin" in get_final_plan(result_df)

    def test_version_writes_are_idempotent(self, table, frame):
        for _ in range(2):
            table.accumulate(0, frame(("a", 1)))
            table.accumulate(1, frame(("a", 1)))
        assert collect_rows(table.read()) == [("a", 2)]

    def test_uncommitted_version_is_ignored_and_can_be_retried(self, table, frame):
        table.replace(0, frame(("a", 1)))
        table.upsert(1, frame(("a", 99), ("b", 99)))
        next(Path(table.folder).glob("*1-changes/_SUCCESS")).unlink()
        assert (collect_rows(table.read()), table.next_version()) == ([("a", 1)], 1)

        table.upsert(1, frame(("a", 2)))
        assert collect_rows(table.read()) == [("a", 2)]


def test_scratch_tables_use_checkpoint_dir_and_are_deleted_on_block_exit(spark):
    def write_scratch_file():
        return Path(urlparse(scratch.materialize(spark.range(3)).inputFiles()[0]).path)

    unscoped_path = write_scratch_file()
    with scratch.scratch_block(spark):
        scoped_paths = run_concurrently(spark, write_scratch_file, write_scratch_file)
        assert all(path.exists() for path in scoped_paths)
    assert unscoped_path.exists() and not any(path.exists() for path in scoped_paths)
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert all(
        path.is_relative_to(checkpoint_dir) for path in (unscoped_path, *scoped_paths)
    )


def test_local_mode_gets_default_checkpoint_dir_without_changing_config():
    context = SimpleNamespace(master="local[2]", getCheckpointDir=lambda: None)
    checkpoint_dir = scratch.get_checkpoint_dir(
        SimpleNamespace(sparkContext=context, conf={})
    )
    assert Path(urlparse(checkpoint_dir).path).is_dir()


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_explicit_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))
