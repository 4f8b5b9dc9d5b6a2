"""Join helpers that keep tasks balanced when join keys are skewed."""

from __future__ import annotations

import operator
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from tallyhouse.session import SKEW_SETTINGS, apply_defaults

BROADCAST_BYTES = 128 << 20
# Per-row overhead in a join's hash table, in bytes.
_ROW_OVERHEAD = 80


def unique_column_name(name: str, *dfs: DataFrame) -> str:
    """Return a temporary column name that is unused in all the DataFrames, ignoring case."""
    existing_names = {column.lower() for df in dfs for column in df.columns}
    while name.lower() in existing_names:
        name += "_"
    return name


def _estimate_field_bytes(field: StructField) -> Column:
    if isinstance(field.dataType, StringType | BinaryType):
        return 8 + F.zeroifnull(F.octet_length(field.name))
    if isinstance(field.dataType, ArrayType | MapType | StructType):
        return 8 + F.zeroifnull(F.octet_length(F.to_json(field.name)))
    return F.lit(8)


def broadcast_if_small(df: DataFrame, max_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """Scan a materialized DataFrame and add a broadcast hint if its estimated size fits `max_bytes`.

    Broadcasting avoids shuffling the other side of a join. A larger DataFrame is returned
    unchanged and falls back to a shuffle join.
    """
    size = df.agg(
        F.sum(sum(map(_estimate_field_bytes, df.schema), F.lit(_ROW_OVERHEAD)))
    ).first()[0]
    return F.broadcast(df) if (size or 0) <= max_bytes else df


def _hash_join_key(columns: Iterable[str]) -> Column:
    return F.xxhash64(*(F.col(name).cast("string") for name in columns))


def skew_aware_join(
    left: DataFrame,
    right: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    match_nulls: bool = False,
) -> DataFrame:
    """Perform an inner, left, semi or anti equi-join that lets Spark split hot keys across tasks.

    Adaptive query execution (AQE) splits a skewed partition only when both inputs come directly
    from that join's own shuffles. A deduplicated or aggregated input is already partitioned by its
    key, so Spark would reuse that partitioning and send a hot key, or all null keys, to one task.
    Adding the key's hash to the join condition matches the same rows but forces new shuffles.
    No broadcast is forced: Spark chooses one when it finds a side below its size threshold.

    The required skew join settings are applied as defaults if the session has not set them.
    """
    apply_defaults(left.sparkSession, SKEW_SETTINGS)
    keys = [on] if isinstance(on, str) else on
    right_aliases = {
        name: unique_column_name(f"_right_{name}", left, right) for name in keys
    }
    hash_col = unique_column_name("_key_hash", left, right)
    equal = F.equal_null if match_nulls else operator.eq
    # The left hash is a temporary column, so the next join cannot reuse this partitioning either.
    hashed = left.withColumn(hash_col, _hash_join_key(right_aliases))
    same_hash = F.col(hash_col) == _hash_join_key(right_aliases.values())
    same_key = [
        equal(F.col(name), F.col(alias)) for name, alias in right_aliases.items()
    ]
    joined = hashed.join(
        right.withColumnsRenamed(right_aliases), [same_hash, *same_key], how
    )
    return joined.drop(hash_col, *right_aliases.values())
