"""A Parquet table that supports key lookups and upserts without a full scan or rewrite."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhouse.operators.dedup import keep_latest
from tallyhouse.operators.joins import broadcast_if_small, skew_aware_join
from tallyhouse.sources import files
from tallyhouse.sources.scratch import materialize

KEY_BUCKETS = 4096

_VERSION = "_version"
_REMOVED = "_removed"
_BUCKET = "_bucket"
_CHANGES, _SNAPSHOT = "changes", "snapshot"


def _key_bucket(key_columns: Sequence[str]) -> Column:
    key_hash = F.xxhash64(*(F.col(name).cast("string") for name in key_columns))
    return F.pmod(key_hash, F.lit(KEY_BUCKETS)).cast("int")


def _cluster_by_bucket(df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Cluster rows by key bucket so that Parquet statistics enable data skipping."""
    bucketed_df = df.withColumn(_BUCKET, _key_bucket(key_columns))
    return bucketed_df.hint("rebalance", _BUCKET).sortWithinPartitions(_BUCKET)


def _lookup_by_keys(
    stored_df: DataFrame, keys_df: DataFrame, key_columns: Sequence[str]
) -> DataFrame:
    """Return the clustered rows that match `keys_df`, reading only those keys' buckets.

    The stored rows are not shuffled unless the key set is too large to broadcast.
    """
    lookup_keys_df = keys_df.select(*key_columns)
    buckets = lookup_keys_df.agg(
        F.array_join(F.collect_set(_key_bucket(key_columns).cast("string")), ",")
    ).first()
    pruned_df = stored_df.filter(f"{_BUCKET} IN ({buckets[0] or 'NULL'})")
    return skew_aware_join(
        pruned_df,
        broadcast_if_small(lookup_keys_df.distinct()),
        key_columns,
        "semi",
        True,
    )


class StoredIndex:
    """A static lookup table, materialized once so that each batch reads only its keys' buckets."""

    def __init__(self, df: DataFrame, key: str):
        self._stored = materialize(_cluster_by_bucket(df, [key]))
        self._key = [key]

    def lookup(self, keys_df: DataFrame) -> DataFrame:
        return _lookup_by_keys(self._stored, keys_df, self._key).drop(_BUCKET)


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table: a full snapshot plus one change directory per later version.

    A directory becomes visible only once committed and is immutable afterwards, so partial writes
    are ignored and writing the same version again is a no-op. After `compact_after` versions, the
    table is compacted into a new snapshot. Superseded directories are no longer read and can be
    left to the storage lifecycle policy. Concurrent writers are not supported.

    Rows are clustered and looked up by `key`, or by the subset of it named in `found_by`.
    """

    spark: SparkSession
    folder: str
    schema: StructType
    key: Sequence[str]
    compact_after: int = 64
    found_by: Sequence[str] = ()

    def read(self, before: int | None = None) -> DataFrame:
        """Return the current rows, or the table state prior to version `before`."""
        snapshot_dirs, change_dirs = self._live_folders(before)
        if not change_dirs:
            return self._scan(snapshot_dirs).select(self.schema.names)
        changes_df = self._scan(change_dirs)
        if not snapshot_dirs:
            return self._newest(changes_df)
        changed_keys_df = changes_df.select(*self.key).distinct()
        unchanged_df = skew_aware_join(
            self._scan(snapshot_dirs), changed_keys_df, self.key, "anti", True
        )
        return unchanged_df.select(self.schema.names).union(self._newest(changes_df))

    def lookup(self, keys_df: DataFrame, before: int | None = None) -> DataFrame:
        """Like `read`, but return only the rows whose keys appear in `keys_df`."""
        snapshot_dirs, change_dirs = self._live_folders(before)
        stored_df = self._scan(snapshot_dirs + change_dirs)
        if not snapshot_dirs + change_dirs:
            return stored_df.select(self.schema.names)
        return self._newest(
            _lookup_by_keys(stored_df, keys_df, self.found_by or self.key)
        )

    def changes(self, version: int) -> DataFrame:
        """Return the rows written by the given version's `upsert`."""
        return self._scan([_folder_name(version, _CHANGES)]).select(self.schema.names)

    def next_version(self) -> int:
        """Return the latest committed version plus one, or 0 for a new table."""
        snapshot_dirs, change_dirs = self._live_folders(None)
        return max(
            (_parse_version(name) + 1 for name in snapshot_dirs + change_dirs),
            default=0,
        )

    def replace(self, version: int, df: DataFrame) -> None:
        """Replace the table contents by writing `df` as a full snapshot."""
        self._write(version, _SNAPSHOT, df, False)

    def upsert(
        self, version: int, df: DataFrame, remove_if: Column | bool = False
    ) -> None:
        """Upsert one row per key, or delete the key where `remove_if` is true."""
        self._write(version, _CHANGES, df, remove_if)
        if len(self._live_folders(version + 1)[1]) >= self.compact_after:
            self.replace(version, self.read(before=version + 1))

    def accumulate(
        self, version: int, deltas_df: DataFrame, remove_if: Column | bool = False
    ) -> None:
        """Add `deltas_df` to the stored totals. All non-key columns must be additive."""
        sums = [
            F.sum(name).alias(name)
            for name in self.schema.names
            if name not in self.key
        ]
        combined_df = self.lookup(deltas_df, before=version).unionByName(deltas_df)
        self.upsert(version, combined_df.groupBy(*self.key).agg(*sums), remove_if)

    def _write(
        self, version: int, kind: str, df: DataFrame, is_removed: Column | bool
    ) -> None:
        path = f"{self.folder}/{_folder_name(version, kind)}"
        if not files.is_complete(self.spark, path):
            versioned_df = df.select(
                *(F.col(field.name).cast(field.dataType) for field in self.schema),
                F.lit(version).cast("bigint").alias(_VERSION),
                F.lit(is_removed).alias(_REMOVED),
            )
            files.overwrite_writer(
                _cluster_by_bucket(versioned_df, self.found_by or self.key)
            ).parquet(path)

    def _live_folders(self, before: int | None) -> tuple[list[str], list[str]]:
        """Return the latest committed snapshot, if any, and later committed change directories."""
        change_dirs = []
        dir_names = files.list_child_names(self.spark, self.folder)
        for name in reversed(
            [name for name in dir_names if name.endswith((_CHANGES, _SNAPSHOT))]
        ):
            too_new = before is not None and _parse_version(name) >= before
            if too_new or not files.is_complete(self.spark, f"{self.folder}/{name}"):
                continue
            if name.endswith(_SNAPSHOT):
                return [name], change_dirs
            change_dirs.append(name)
        return [], change_dirs

    def _scan(self, dir_names: Sequence[str]) -> DataFrame:
        storage_schema = (
            StructType(list(self.schema)).add(_VERSION, "long").add(_REMOVED, "boolean")
        )
        reader = self.spark.read.schema(storage_schema.add(_BUCKET, "integer"))
        df = reader.parquet(*(f"{self.folder}/{name}" for name in dir_names))
        return df if dir_names else df.limit(0)

    def _newest(self, df: DataFrame) -> DataFrame:
        latest_df = keep_latest(df, self.key, [_VERSION])
        return latest_df.filter(~F.col(_REMOVED)).select(self.schema.names)


def _folder_name(version: int, kind: str) -> str:
    return f"{version:010d}-{kind}"


def _parse_version(dir_name: str) -> int:
    return int(dir_name.partition("-")[0])
