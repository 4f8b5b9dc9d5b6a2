"""Row-level validation using a `reject_reason` column, which is null for accepted rows."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

REJECT_REASON = "reject_reason"


class DataQualityError(ValueError):
    """Raised in strict mode when the data violates a quality rule."""


def first_violation(conditions: Mapping[str, Column]) -> Column:
    """Return the name of the first condition that is true, or null if none is."""
    reason_exprs = [F.when(condition, name) for name, condition in conditions.items()]
    return F.coalesce(*reason_exprs, F.lit(None).cast("string"))


def filter_accepted(validated_df: DataFrame) -> DataFrame:
    """Return the rows that passed validation, without the reject reason column."""
    return validated_df.filter(F.col(REJECT_REASON).isNull()).drop(REJECT_REASON)


def filter_rejected(validated_df: DataFrame) -> DataFrame:
    """Return the rows to quarantine, with their reject reason."""
    return validated_df.filter(F.col(REJECT_REASON).isNotNull())


def raise_on_rejections(validated_tables: Mapping[str, DataFrame]) -> None:
    """Raise `DataQualityError` with counts by table and reason if any row was rejected."""
    rejected_dfs = [
        filter_rejected(df).select(F.lit(name).alias("table"), REJECT_REASON)
        for name, df in validated_tables.items()
    ]
    counts = sorted(
        reduce(DataFrame.union, rejected_dfs)
        .groupBy("table", REJECT_REASON)
        .count()
        .collect()
    )
    if counts:
        details = ", ".join(
            f"{table} {reason}: {count}" for table, reason, count in counts
        )
        raise DataQualityError(
            f"{sum(row['count'] for row in counts)} rows rejected ({details})"
        )
