"""Helpers for building small reports from aggregates."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

RowSpec = Mapping[str, object]


def _to_struct_array(row_specs: Iterable[RowSpec]) -> Column:
    struct_fields = (
        [F.lit(value).alias(name) for name, value in spec.items()] for spec in row_specs
    )
    return F.array(*map(F.struct, struct_fields))


def build_report_rows(df: DataFrame, row_specs: Iterable[RowSpec]) -> DataFrame:
    """Build one row per spec in a single pass. Each value is an aggregate or a constant."""
    return df.agg(_to_struct_array(row_specs).alias("lines")).select(F.inline("lines"))


def build_constant_rows(spark: SparkSession, row_specs: Iterable[RowSpec]) -> DataFrame:
    """Build a small DataFrame of constants without starting a Python worker."""
    return spark.range(1, numPartitions=1).select(F.inline(_to_struct_array(row_specs)))


def count_literal(count: int) -> Column:
    """Return a bigint literal, matching the type of Spark's `count`."""
    return F.lit(count).cast("bigint")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames that have the same columns, matching columns by name."""
    return reduce(DataFrame.unionByName, dfs)


def value_counts(df: DataFrame, column: str, count_col: str = "count") -> DataFrame:
    """Count occurrences of each non-null value, most frequent first."""
    counts_df = (
        df.dropna(subset=column).groupBy(column).agg(F.count("*").alias(count_col))
    )
    return sort_by_measure(counts_df, count_col, column)


def sort_by_measure(df: DataFrame, measure_col: str, label_col: str) -> DataFrame:
    """Sort by measure descending, then by label. Chain with `limit` to get the top N."""
    return df.orderBy(*ranking_order(measure_col, label_col))


def ranking_order(measure_col: str, label_col: str) -> list[Column]:
    """Return sort expressions for measure descending, breaking ties by label.

    Nulls sort as the highest value, as in many SQL databases.
    """
    return [F.desc_nulls_first(measure_col), F.asc_nulls_last(label_col)]
