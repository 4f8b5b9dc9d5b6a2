"""Helpers for writing small test datasets and comparing results."""

from __future__ import annotations

import csv
import math
import os
import uuid
from collections.abc import Callable, Iterable, Mapping, Sequence
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from tallyhouse import model
from tallyhouse.definitions import sql_definition

SCHEMAS = {table.raw_name: table.raw_schema for table in model.TABLES} | {
    model.UPDATES_NAME: model.UPDATES_SCHEMA,
    model.RECORDS_NAME: model.RECORDS_SCHEMA,
}


def sample_dir(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def selected_names(request: pytest.FixtureRequest) -> set[str]:
    """Return the `name` parameter values of the selected tests in the requesting module."""
    items = (item for item in request.session.items if item.module is request.module)
    return {item.callspec.params["name"] for item in items if hasattr(item, "callspec")}


def write_table(path: Path, name: str, rows: Iterable[Mapping]) -> None:
    """Write one input table. Omitted columns are null; line numbers follow the order of `rows`."""
    schema = to_arrow_schema(SCHEMAS[name])

    def coerce_value(value: object, dtype: pa.DataType) -> object:
        if value is not None and pa.types.is_decimal(dtype):
            return Decimal(str(value))
        is_timestamp_string = isinstance(value, str) and pa.types.is_timestamp(dtype)
        return datetime.fromisoformat(value) if is_timestamp_string else value

    numbered_rows = (
        {model.LINE_NO: line_no, **row} for line_no, row in enumerate(rows, start=1)
    )
    records = [
        {f.name: coerce_value(row.get(f.name), f.type) for f in schema}
        for row in numbered_rows
    ]
    path.parent.mkdir(parents=True, exist_ok=True)
    # Write rows in reverse so tests cannot pass by relying on storage order.
    pq.write_table(pa.Table.from_pylist(records[::-1], schema), path)


def write_data(data_dir: Path, **tables: Iterable[Mapping]) -> str:
    """Write the input tables to a directory and return its path. Omitted tables are empty."""
    assert tables.keys() <= SCHEMAS.keys()
    for name in SCHEMAS:
        write_table(data_dir / f"{name}.parquet", name, tables.get(name, []))
    return str(data_dir)


def run_sql(data_dir: str, sql: str) -> duckdb.DuckDBPyRelation:
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
    return connection.sql(sql)


def expected_rows(data_dir: str, name: str) -> list[tuple]:
    """Run the named result's SQL definition in DuckDB and return its rows."""
    return run_sql(data_dir, sql_definition(name)).fetchall()


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    return [tuple(row) for row in (df.select(*columns) if columns else df).collect()]


def read_csv_rows(export_dir: Path) -> list[dict[str, str]]:
    """Read a CSV export in file order, using a parser independent of Spark."""
    rows = []
    for part_path in sorted(export_dir.glob("part-*.csv")):
        with part_path.open(newline="", encoding="utf-8") as csv_file:
            rows += csv.DictReader(csv_file)
    return rows


def _sort_key(row: Sequence) -> tuple:
    exact = [repr(value) for value in row if not isinstance(value, float | Decimal)]
    return exact, [
        f"{float(value):.6f}" for value in row if isinstance(value, float | Decimal)
    ]


def _values_match(left: object, right: object) -> bool:
    if None in (left, right) or not (
        isinstance(left, float) or isinstance(right, float)
    ):
        return left == right
    return math.isclose(left, right, rel_tol=1e-11) or (
        math.isnan(left) and math.isnan(right)
    )


def assert_rows_equal(
    actual: Iterable[Sequence], expected: Iterable[Sequence], ordered: bool = False
):
    """Assert that rows match, including duplicate counts, with a small tolerance for floats."""
    normalize = list if ordered else lambda rows: sorted(rows, key=_sort_key)
    actual = normalize(actual)
    expected = normalize(expected)
    for got, want in zip(actual, expected):
        assert len(got) == len(want) and all(
            map(_values_match, got, want)
        ), f"{got} != {want}"
    assert len(actual) == len(expected)


def get_final_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def count_scanned_rows(df: DataFrame) -> int:
    """Execute the DataFrame and count the rows read from Parquet. Requires AQE to be disabled."""
    df.collect()
    leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
    scans = (leaves.apply(i) for i in range(leaves.size()))
    parquet_scans = (scan for scan in scans if "parquet" in scan.nodeName())
    return sum(scan.metrics().apply("numOutputRows").value() for scan in parquet_scans)


def measure_io_bytes(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run `action` and return its Spark jobs' total shuffle write, disk spill and output bytes."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    stage_ids = {stage_id for job in jobs for stage_id in job.stageIds}
    # Skipped stages may already have been evicted from Spark's status store.
    stages = map(store.lastStageAttempt, filter(tracker.getStageInfo, stage_ids))
    return sum(
        s.shuffleWriteBytes() + s.diskBytesSpilled() + s.outputBytes() for s in stages
    )


def folder_bytes(directory: str) -> int:
    return sum(
        path.stat().st_size for path in Path(directory).rglob("*") if path.is_file()
    )


def get_file_mtimes(directory: Path) -> dict[Path, int]:
    """Return the modification time, in nanoseconds, of each file under a directory."""
    return {
        path: path.stat().st_mtime_ns for path in directory.rglob("*") if path.is_file()
    }


def smallest_in_component(edges: Iterable[tuple]) -> dict:
    """Map each node to the smallest node in its connected component, using set unions."""
    components = {}
    for edge in edges:
        merged = set().union(*(components.get(node, {node}) for node in edge))
        components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}
