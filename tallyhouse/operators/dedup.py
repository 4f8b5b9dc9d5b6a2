"""Deduplicate rows by key.

Rows are selected with an aggregation, so duplicates are combined map-side before the shuffle,
and columns that are unused downstream are pruned instead of shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.joins import broadcast_if_small, unique_column_name
from tallyhouse.sources.scratch import materialize


def split_duplicate_candidates(
    df: DataFrame, key: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split a materialized DataFrame into rows with a known unique key and possible duplicates.

    Runs eagerly and shuffles only the key hashes; a collision just makes a row a candidate. If
    there are too many duplicate hashes to broadcast, every row is returned as a candidate.
    """
    hash_col = unique_column_name("_key_hash", df)
    key_hash = F.xxhash64(*key)
    hash_counts = df.groupBy(key_hash.alias(hash_col)).count()
    duplicate_hashes = materialize(
        hash_counts.filter(F.col("count") > 1).select(hash_col)
    )
    lookup_df = broadcast_if_small(duplicate_hashes)
    if lookup_df is duplicate_hashes:
        return df.limit(0), df
    same_hash = key_hash == F.col(hash_col)
    return df.join(lookup_df, same_hash, "left_anti"), df.join(
        lookup_df, same_hash, "left_semi"
    )


def keep_first(
    df: DataFrame, key: Sequence[str], order_col: str, *tallies: Column
) -> DataFrame:
    """Return the row with the lowest `order_col` per key. That column must be unique and non-null.

    `tallies` are additional aggregates over all rows for a key, such as a row count.
    """
    value_cols = [name for name in df.columns if name not in (*key, order_col)]
    return df.groupBy(*key).agg(
        F.min(order_col).alias(order_col),
        *(F.min_by(name, order_col).alias(name) for name in value_cols),
        *tallies,
    )


def keep_latest(
    df: DataFrame, key: Sequence[str], version_cols: Sequence[str], *tallies: Column
) -> DataFrame:
    """Return the latest row per key by `version_cols`. Tied rows must be exact duplicates."""
    value_cols = [name for name in df.columns if name not in key]
    latest = F.max_by(F.struct(*value_cols), F.struct(*version_cols)).alias("latest")
    grouped = df.groupBy(*key).agg(latest, *tallies)
    return grouped.select(*key, "latest.*", *grouped.columns[len(key) + 1 :])
