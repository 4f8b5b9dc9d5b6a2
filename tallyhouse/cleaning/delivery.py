"""Ingest a delivery of CSV files and report a validation result for every record."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.concurrency import map_concurrently, run_concurrently
from tallyhouse.model import TABLES, Table
from tallyhouse.operators.ordered import running_totals
from tallyhouse.operators.reports import union_all
from tallyhouse.operators.screening import (
    REJECT_REASON,
    DataQualityError,
    filter_rejected,
)
from tallyhouse.sources.csv_files import ORIGIN
from tallyhouse.sources.files import overwrite_writer
from tallyhouse.sources.raw import (
    RawFolder,
    filter_parsed_records,
    select_malformed_lines,
)


def raise_on_invalid_files(validated_dfs: Iterable[DataFrame]) -> None:
    """Raise `DataQualityError` with per-file counts on any malformed line or invalid value."""
    errors = [
        filter_rejected(df).select(f"{ORIGIN}.file")
        for df in validated_dfs
        if REJECT_REASON in df.columns
    ]
    counts = (
        sorted(union_all(errors).groupBy("file").count().collect()) if errors else []
    )
    if counts:
        details = ", ".join(f"{file}: {count}" for file, count in counts)
        raise DataQualityError(
            f"unreadable lines or bad values in {len(counts)} files ({details})"
        )


def _get_validation_results(source: RawFolder, table: Table) -> DataFrame:
    csv_source = source.csv[table]
    reason_parts = F.split(csv_source.reason(table.raw_schema), ":")
    return csv_source.records.withColumn("parts", reason_parts).select(
        F.lit(table.raw_name).alias("table_name"),
        "file",
        "file_no",
        "line_no",
        F.lit(1).alias("records"),
        F.coalesce(F.get("parts", 0), F.lit("ok")).alias("verdict"),
        F.get("parts", 1).alias("bad_column"),
        F.col("text").alias("record_text"),
    )


def ingest(source: RawFolder, target: RawFolder, strict: bool = False) -> DataFrame:
    """Write the nine source tables as raw Parquet, and return each record's validation result.

    Malformed lines are quarantined in `unreadable/<table>`. Records with invalid values are
    flagged but kept, because they still take part in deduplication by key; cleaning rejects them
    later. In strict mode, either case raises an error and nothing is written.
    """
    spark = source.spark
    source.require_all()
    validated = dict(zip(TABLES, map_concurrently(spark, source.screen, TABLES)))
    if strict:
        raise_on_invalid_files(validated.values())

    def write_table(table: Table) -> None:
        quarantine_writer = overwrite_writer(select_malformed_lines(validated[table]))
        run_concurrently(
            spark,
            lambda: target.write(table, filter_parsed_records(validated[table])),
            lambda: quarantine_writer.parquet(
                f"{target.folder}/unreadable/{table.name}"
            ),
        )

    map_concurrently(spark, write_table, TABLES)
    results = union_all(_get_validation_results(source, table) for table in TABLES)
    return running_totals(results, ["file"], ["line_no"], ["records"]).select(
        "table_name",
        "file_no",
        (F.col("records_before") + 1).alias("record_no"),
        "verdict",
        "bad_column",
        "record_text",
    )
