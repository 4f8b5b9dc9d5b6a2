"""Find exact duplicate documents by merging sorted runs of digests in a binomial tree.

Each input partition becomes a run with one entry per distinct text. Each shuffle merges `fan_in`
adjacent runs into the first of them, retaining only the preferred id for each text. A merge thus
sees at most `fan_in` entries per text, however many duplicates there are. Runs are partitioned by
digest, so the final merge has the same parallelism as the first.

Entries merge only if their digest, length and an independent checksum all match.
After the final merge, the texts in each group are compared byte for byte.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.frames import ascii_lower, lookup, text_or_empty
from tallyhouse.operators.joins import (
    broadcast_if_small,
    skew_aware_join,
    unique_column_name,
)
from tallyhouse.sources.scratch import materialize

_FINGERPRINT_COLUMNS = ("digest", "n_bytes", "checksum")


class DigestCollision(RuntimeError):
    """Raised when different texts have the same digest, length and checksum."""


def _fingerprint(text: Column) -> list[Column]:
    parts = F.unhex(F.sha2(text, 256)), F.octet_length(text), F.xxhash64(text)
    return [part.alias(name) for part, name in zip(parts, _FINGERPRINT_COLUMNS)]


def _merge_adjacent_runs(entries: DataFrame, width: int, keep: str) -> DataFrame:
    """Merge each group of `width` adjacent runs into its first run.

    Aggregating over structs ranks null ids last and forces a sort-based aggregation.
    """
    candidate = F.col("keep_id")
    if keep == "smallest":
        preferred = F.min(F.struct(candidate.isNull(), candidate))
    else:
        preferred = F.max(F.struct(candidate.isNotNull(), candidate))
    target_run = F.col("run") - F.col("run") % width
    return entries.groupBy(target_run.alias("run"), *_FINGERPRINT_COLUMNS).agg(
        preferred["keep_id"].alias("keep_id"), F.sum("group_size").alias("group_size")
    )


def merge_runs(fingerprints: DataFrame, fan_in: int, keep: str) -> DataFrame:
    """Reduce rows of `run`, `doc_id` and fingerprint to a `keep_id` and `group_size` per text."""
    last_run = fingerprints.agg(F.max("run")).first()[0] or 0
    entries = fingerprints.withColumns(
        {"keep_id": F.col("doc_id"), "group_size": F.lit(1)}
    )
    width = fan_in
    while width <= last_run:
        entries = _merge_adjacent_runs(entries, width, keep)
        width *= fan_in
    return _merge_adjacent_runs(entries, width, keep).drop("run")


def _check_digest_collisions(texts: DataFrame, grouped: DataFrame) -> None:
    """Raise if a group contains different texts. Only texts with duplicates are shuffled."""
    duplicate_ids = broadcast_if_small(
        grouped.filter(F.col("group_size") > 1).select("doc_id")
    )
    distinct_texts = (
        lookup(texts, duplicate_ids, {"doc_id": F.col("doc_id")}, "semi")
        .select("text")
        .distinct()
    )
    if (
        not distinct_texts.groupBy(*_fingerprint(F.col("text")))
        .count()
        .filter("count > 1")
        .isEmpty()
    ):
        raise DigestCollision(
            "different texts have the same digest, length and checksum"
        )


def find_exact_duplicates(
    docs: DataFrame,
    keep: Literal["smallest", "largest"] = "smallest",
    normalise: Callable[[Column], Column] = ascii_lower,
    fan_in: int = 8,
    compare_texts: bool = True,
) -> DataFrame:
    """Return `doc_id`, the canonical `keep_id`, `group_size`, `kept` and `digest` for each row.

    Texts are duplicates if identical after `normalise`; `digest` is the normalised text's SHA-256.
    Null text is treated as empty. Repeated rows each count toward `group_size` and, since they
    share an id, get the same `kept` flag. A null id is kept only if its group has no other id.
    """
    if keep not in ("smallest", "largest") or fan_in < 2:
        raise ValueError("keep must be 'smallest' or 'largest', and fan_in at least 2")
    texts = docs.select("doc_id", normalise(text_or_empty("text")).alias("text"))
    # Materialize so that run assignments are stable across task retries.
    fingerprints = materialize(
        texts.select(
            "doc_id", *_fingerprint(F.col("text")), F.spark_partition_id().alias("run")
        )
    )
    is_canonical = F.col("doc_id").eqNullSafe(F.col("keep_id"))
    grouped = materialize(
        skew_aware_join(
            fingerprints, merge_runs(fingerprints, fan_in, keep), _FINGERPRINT_COLUMNS
        ).select(
            "doc_id", "keep_id", "group_size", is_canonical.alias("kept"), "digest"
        )
    )
    if compare_texts:
        _check_digest_collisions(texts, grouped)
    return grouped


def drop_exact_duplicates(
    docs: DataFrame,
    duplicates: DataFrame,
    normalise: Callable[[Column], Column] = ascii_lower,
) -> DataFrame:
    """Return the row that `find_exact_duplicates` kept for each text, with its columns unchanged.

    `normalise` must match the one used to find `duplicates`. Of rows with the same id and text, an
    arbitrary one is kept. The lookup table has one entry per duplicated text.
    """
    canonical_col = unique_column_name("_keeper", docs)
    canonical_ids = materialize(
        duplicates.filter("kept AND group_size > 1")
        .groupBy("digest", "doc_id")
        .agg((F.count("*") > 1).alias("repeated"))
        .select("digest", F.struct("digest", "doc_id", "repeated").alias(canonical_col))
    )
    digest = _fingerprint(normalise(text_or_empty("text")))[0]
    joined = lookup(docs, broadcast_if_small(canonical_ids), {"digest": digest})
    is_canonical = F.col(canonical_col)["doc_id"].eqNullSafe(F.col("doc_id"))
    is_repeated = F.col(canonical_col)["repeated"]
    deduped = joined.filter(F.col(canonical_col).isNull() | is_canonical & ~is_repeated)
    if not canonical_ids.filter(is_repeated).isEmpty():
        deduped = deduped.union(
            joined.filter(is_canonical & is_repeated).dropDuplicates([canonical_col])
        )
    return deduped.drop(canonical_col)
