"""Cleaning jobs. Each writes to `output_dir`, or to a new shared scratch directory."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tallyhouse import model
from tallyhouse.cleaning import delivery, records
from tallyhouse.cleaning.staging import StagingArea
from tallyhouse.concurrency import map_concurrently
from tallyhouse.functions.numbers import cast_decimals_to_double
from tallyhouse.model import LINE_NO, Table
from tallyhouse.sources.csv_files import DELIVERED_CSV, CsvFormat
from tallyhouse.sources.files import overwrite_writer
from tallyhouse.sources.raw import FileNames, RawFolder, read_records
from tallyhouse.sources.scratch import materialize, new_scratch_path


def _stage(
    source: RawFolder, table: Table, output_dir: str | None, strict: bool
) -> DataFrame:
    staging = StagingArea(
        source.spark, output_dir or new_scratch_path(source.spark, "staging")
    )
    return cast_decimals_to_double(staging.stage(table, source.stored(table), strict))


def clean_customers(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
    file_names: FileNames = None,
    csv_format: CsvFormat = DELIVERED_CSV,
) -> DataFrame:
    """Standardise customer cities and states, keep the first row per id, and write to staging."""
    source = RawFolder(spark, data_dir, file_names, csv_format)
    return _stage(source, model.CUSTOMERS, output_dir, strict)


def clean_sellers(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
    file_names: FileNames = None,
    csv_format: CsvFormat = DELIVERED_CSV,
) -> DataFrame:
    """Standardise seller cities and states, keep the first row per id, and write to staging."""
    source = RawFolder(spark, data_dir, file_names, csv_format)
    return _stage(source, model.SELLERS, output_dir, strict)


def clean_products(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
    file_names: FileNames = None,
    csv_format: CsvFormat = DELIVERED_CSV,
) -> DataFrame:
    """Standardise and fill product categories, keep the first row per id, and write to staging."""
    source = RawFolder(spark, data_dir, file_names, csv_format)
    return _stage(source, model.PRODUCTS, output_dir, strict)


def clean_translation(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
    file_names: FileNames = None,
    csv_format: CsvFormat = DELIVERED_CSV,
) -> DataFrame:
    """Deduplicate the lookup to at most one English name per category, and write to staging."""
    source = RawFolder(spark, data_dir, file_names, csv_format)
    return _stage(source, model.TRANSLATION, output_dir, strict)


def clean_geolocation(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
    file_names: FileNames = None,
    csv_format: CsvFormat = DELIVERED_CSV,
) -> DataFrame:
    """Standardise geolocation cities and states, and write to staging without deduplicating."""
    source = RawFolder(spark, data_dir, file_names, csv_format)
    return _stage(source, model.GEOLOCATION, output_dir, strict)


def clean_orders(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
    file_names: FileNames = None,
    csv_format: CsvFormat = DELIVERED_CSV,
) -> DataFrame:
    """Parse order timestamps, null invalid delivery times, deduplicate, and write to staging."""
    source = RawFolder(spark, data_dir, file_names, csv_format)
    return _stage(source, model.ORDERS, output_dir, strict)


def clean_order_items(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
    file_names: FileNames = None,
    csv_format: CsvFormat = DELIVERED_CSV,
) -> DataFrame:
    """Keep the first row per item, reject negative amounts, add totals, and write to staging."""
    source = RawFolder(spark, data_dir, file_names, csv_format)
    return _stage(source, model.ITEMS, output_dir, strict)


def clean_payments(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
    file_names: FileNames = None,
    csv_format: CsvFormat = DELIVERED_CSV,
) -> DataFrame:
    """Keep the first row per payment, with its values unchanged, and write to staging."""
    source = RawFolder(spark, data_dir, file_names, csv_format)
    return _stage(source, model.PAYMENTS, output_dir, strict)


def clean_reviews(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
    file_names: FileNames = None,
    csv_format: CsvFormat = DELIVERED_CSV,
) -> DataFrame:
    """Parse timestamps, fill comments, validate scores, drop exact duplicates, and stage reviews."""
    source = RawFolder(spark, data_dir, file_names, csv_format)
    return _stage(source, model.REVIEWS, output_dir, strict)


def ingest_delivery(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    strict: bool = False,
    file_names: FileNames = None,
    csv_format: CsvFormat = DELIVERED_CSV,
) -> DataFrame:
    """Ingest CSV files into nine raw tables, and report on each record and malformed line."""
    source = RawFolder(spark, data_dir, file_names, csv_format)
    return delivery.ingest(source, RawFolder(spark, output_dir), strict)


def _write_tables_and_quarantine(
    validated: DataFrame, tables: Sequence[Table], output_dir: str | None
) -> DataFrame:
    """Write each table's typed rows and the quarantine, parsing every record only once."""
    spark = validated.sparkSession
    base_dir = output_dir or new_scratch_path(spark, "records")
    materialized = materialize(
        records.drop_redundant_payload(validated), partition_by="table_name"
    )
    outputs = {
        table.name: records.cast_valid_records(materialized, table) for table in tables
    }
    outputs["quarantine"] = records.get_rejected_records(materialized)
    map_concurrently(
        spark,
        lambda name: overwrite_writer(outputs[name]).parquet(f"{base_dir}/{name}"),
        outputs,
    )
    return materialized


def ingest_review_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse raw CSV review records into a typed table, and quarantine malformed ones."""
    parsed = records.split_records(read_records(spark, data_dir), [model.REVIEWS])
    return records.cast_valid_records(
        _write_tables_and_quarantine(parsed, [model.REVIEWS], output_dir), model.REVIEWS
    )


def conform_csv_to_schema(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load CSV records that match their table's schema, and report why the rest were not loaded."""
    validated = records.conform_to_schema(
        records.split_records(read_records(spark, data_dir))
    )
    materialized = _write_tables_and_quarantine(
        validated, records.RECORD_TABLES, output_dir
    )
    return materialized.select(LINE_NO, "table_name", "verdict", "bad_column")


def infer_csv_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column types of raw CSV records to detect schema drift before loading."""
    return records.infer_types(records.split_records(read_records(spark, data_dir)))
