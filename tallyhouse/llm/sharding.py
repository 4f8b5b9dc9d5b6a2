"""Assign records to weighted shards by rendezvous hashing.

Each (shard, key) pair is hashed to a score, and the key goes to the highest-scoring shard
(Thaler and Ravishankar, 1998; weights as in Schindelhauer and Schomaker, 2005). A score does not
depend on the other shards, so adding a shard or changing its weight moves records only into or
out of that shard.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.llm.frames import let, lookup, shuffle_partitions
from tallyhouse.operators.joins import unique_column_name

_SLICES_PER_TASK = 16


def _validate_shard_weights(shards: int | Sequence[float]) -> list[float]:
    weights = (
        [1.0] * shards
        if isinstance(shards, int)
        else [float(weight) for weight in shards]
    )
    if not any(weights) or not all(0 <= weight < math.inf for weight in weights):
        raise ValueError("shard weights must be finite, not negative, and not all zero")
    return weights


def rendezvous_shard(
    key: Column, shards: int | Sequence[float], seed: int = 0
) -> Column:
    """Return a key's zero-based shard, given a count of equal shards or per-shard weights.

    A weight of 0 disables a shard without renumbering the others. Keys are hashed as strings, so
    widening their type does not change assignments. All null keys map to the same shard.
    """
    weights = F.lit(_validate_shard_weights(shards))

    def select_shard(key_hash: Column) -> Column:
        def score_shard(weight: Column, shard: Column) -> Column:
            uniform = (
                F.shiftrightunsigned(F.xxhash64(shard, key_hash), 12) + 0.5
            ) / 2.0**52
            return F.struct(
                (weight / -F.log(uniform)).alias("score"), shard.alias("shard")
            )

        return F.array_max(F.transform(weights, score_shard))["shard"]

    return let(F.xxhash64(F.lit(seed), key.cast("string")), select_shard)


def assign_shards(
    df: DataFrame,
    shards: int | Sequence[float],
    key: str = "doc_id",
    tie_break: Sequence[str] = (),
    seed: int = 0,
) -> DataFrame:
    """Add each row's `shard` and `slot`, its position within that shard.

    Slots are consecutive from 0, in a deterministic pseudorandom order. Rows with the same key,
    including null, share a shard but get distinct slots; the `tie_break` columns spread them
    across it.

    To avoid sorting a whole shard in one task, each shard is split into slices by hash. A row's
    slot is its rank within its slice plus the sizes of the preceding slices. The input is scanned
    twice; the first scan reads only the key and tie-break columns.
    """
    weights = _validate_shard_weights(shards)
    tasks_per_shard = shuffle_partitions(df.sparkSession) * max(weights) / sum(weights)
    num_slices = math.ceil(_SLICES_PER_TASK * tasks_per_shard)
    order_col, slice_col, offset_col = (
        unique_column_name(name, df) for name in ("_order", "_slice", "_offset")
    )
    sharded_df = df.withColumns(
        {
            "shard": rendezvous_shard(F.col(key), weights, seed),
            order_col: F.shiftrightunsigned(
                F.xxhash64(key, *tie_break, F.lit(seed)), 32
            ),
        }
    ).withColumn(slice_col, F.shiftright(F.col(order_col) * num_slices, 32))

    running_count = F.sum("count").over(Window.partitionBy("shard").orderBy(slice_col))
    slice_sizes = sharded_df.groupBy("shard", slice_col).count()
    # Safe to broadcast: at most one row per shard and slice, regardless of input size.
    offsets = F.broadcast(
        slice_sizes.select(
            "shard", slice_col, (running_count - F.col("count")).alias(offset_col)
        )
    )
    rank = F.row_number().over(
        Window.partitionBy("shard", slice_col).orderBy(order_col, key, *tie_break)
    )
    return (
        lookup(
            sharded_df, offsets, {"shard": F.col("shard"), slice_col: F.col(slice_col)}
        )
        .withColumn("slot", F.col(offset_col) + rank - 1)
        .drop(order_col, slice_col, offset_col)
    )


def write_shards(sharded_df: DataFrame, output_dir: str) -> None:
    """Write Parquet to a new directory, partitioned by `shard`, with file names in slot order."""
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.parquet(output_dir, partitionBy="shard")
