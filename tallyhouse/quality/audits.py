"""Audits of data lost during cleaning: unparseable timestamps and duplicate rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse import model
from tallyhouse.cleaning.rules import review_dedup_key, standardise
from tallyhouse.functions.times import parse_time
from tallyhouse.model import Table, TableSet
from tallyhouse.operators.reports import RowSpec, build_report_rows, union_all


def _with_table_name(table: Table, audit_df: DataFrame) -> DataFrame:
    return audit_df.select(F.lit(table.raw_name).alias("table_name"), "*")


def audit_timestamps(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count missing and unparseable values in each timestamp string column."""

    def build_audit_row(column: str) -> RowSpec:
        total = F.count("*")
        non_null = F.count(column)
        parsed = F.count(parse_time(F.col(column)))
        return {
            "column_name": column,
            "missing_count": total - non_null,
            "unparseable_count": non_null - parsed,
            "null_after_parsing": total - parsed,
        }

    return build_report_rows(df, map(build_audit_row, columns))


def audit_duplicates(
    df: DataFrame, key_cols: Sequence[Column | str], compare_cols: Sequence[str] = ()
) -> DataFrame:
    """Return one row with the counts before and after deduplication. Null keys compare equal.

    `conflicting_keys` counts keys whose duplicates differ in `compare_cols`, if any are given.
    """
    payload = F.struct(*compare_cols)
    has_conflict = F.min(payload) != F.max(payload) if compare_cols else F.lit(False)
    key_stats_df = df.groupBy(*key_cols).agg(
        F.count("*").alias("copies"), has_conflict.alias("in_conflict")
    )
    rows_before = F.zeroifnull(F.sum("copies"))
    rows_after = F.count("*")
    conflict_count = (
        F.count_if("in_conflict") if compare_cols else F.lit(None).cast("bigint")
    )
    return key_stats_df.agg(
        rows_before.alias("rows_before"),
        rows_after.alias("rows_after"),
        (rows_before - rows_after).alias("rows_removed"),
        conflict_count.alias("conflicting_keys"),
    )


def audit_all_timestamps(raw_tables: TableSet) -> DataFrame:
    """Run `audit_timestamps` on every timestamp column of the raw tables."""
    tables = [table for table in model.TABLES if table.time_columns]
    return union_all(
        _with_table_name(table, audit_timestamps(raw_tables[table], table.time_columns))
        for table in tables
    )


def audit_all_duplicates(raw_tables: TableSet) -> DataFrame:
    """Run `audit_duplicates` on the tables that are deduplicated during cleaning."""
    audits = {
        table: audit_duplicates(
            raw_tables[table], table.key, table.columns[len(table.key) :]
        )
        for table in (
            model.CUSTOMERS,
            model.SELLERS,
            model.PRODUCTS,
            model.ORDERS,
            model.ITEMS,
        )
    }
    reviews_df = standardise(model.REVIEWS, raw_tables[model.REVIEWS])
    audits[model.REVIEWS] = audit_duplicates(reviews_df, review_dedup_key())
    return union_all(
        _with_table_name(table, audit_df) for table, audit_df in audits.items()
    )
