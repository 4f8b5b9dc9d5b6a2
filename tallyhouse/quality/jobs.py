"""Data quality jobs for a directory of raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.numbers import cast_decimals_to_double
from tallyhouse.model import ORDERS
from tallyhouse.operators.reports import value_counts
from tallyhouse.quality import audits, checks
from tallyhouse.quality.profile import profile_tables, summarize_missing_values
from tallyhouse.sources.csv_files import DELIVERED_CSV, CsvFormat
from tallyhouse.sources.raw import FileNames, RawFolder, open_raw
from tallyhouse.sources.scratch import materialize
from tallyhouse.tables import open_tables


def profile_raw_tables(
    spark: SparkSession,
    data_dir: str,
    file_names: FileNames = None,
    csv_format: CsvFormat = DELIVERED_CSV,
) -> DataFrame:
    """Profile the nine raw tables (Parquet or CSV): shape, types, missing values, duplicate keys."""
    return profile_tables(RawFolder(spark, data_dir, file_names, csv_format))


def missing_values(
    spark: SparkSession,
    data_dir: str,
    file_names: FileNames = None,
    csv_format: CsvFormat = DELIVERED_CSV,
) -> DataFrame:
    """List raw columns with missing values, worst first. Skips key checks to avoid their shuffle."""
    source = RawFolder(spark, data_dir, file_names, csv_format)
    return cast_decimals_to_double(
        summarize_missing_values(profile_tables(source, check_keys=False))
    )


def check_keys_and_ranges(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Validate raw tables for non-null unique keys, non-negative amounts and in-range scores."""
    report_df = checks.check_rows(open_raw(spark, data_dir))
    if strict:
        report_df = materialize(report_df)
        checks.enforce(
            report_df, ["table_name", "check_name", "column_name"], "violations"
        )
    return report_df


def check_foreign_keys(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Validate the six foreign keys of the raw tables by counting orphan rows."""
    report_df = checks.check_references(open_raw(spark, data_dir))
    if strict:
        report_df = materialize(report_df)
        checks.enforce(
            report_df, ["child_table", "child_column", "parent_table"], "orphan_rows"
        )
    return report_df


def timestamp_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing and unparseable timestamps separately for each column."""
    return audits.audit_all_timestamps(open_raw(spark, data_dir))


def dedup_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows removed by deduplication and keys with conflicting records, per table."""
    return audits.audit_all_duplicates(open_raw(spark, data_dir))


def order_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the cleaned orders in each status, most frequent first."""
    return value_counts(
        open_tables(spark, data_dir)[ORDERS], "order_status", "order_count"
    )
