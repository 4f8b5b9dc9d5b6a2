"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

import string
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.joins import skew_aware_join, unique_column_name
from tallyhouse.session import overridden
from tallyhouse.sources.scratch import scratch_block

# Tasks process text in small chunks, so larger batches would only use more off-heap memory.
SMALL_ARROW_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": "4m"}

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def text_or_empty(column: Column | str) -> Column:
    return F.coalesce(column, F.lit(""))


def utf8(column: Column | str) -> Column:
    """Return the UTF-8 bytes of a text column, treating null as empty."""
    return text_or_empty(column).cast("binary")


def ascii_lower(text: Column) -> Column:
    """Lower-case ASCII letters only. `lower` is much faster, but only safe on all-ASCII text."""
    translated = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        translated
    )


def content_digest(content: Column) -> Column:
    """Return the first 128 bits of the SHA-256, used as a key to avoid shuffling the full text."""
    return F.unhex(F.substring(F.sha2(content, 256), 1, 32))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once even if a lambda in `body` references it."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def remove_byte_spans(content: Column, spans: Column) -> Column:
    """Remove byte spans from `content`. The spans must be sorted and non-overlapping."""

    def remove_spans(data: Column) -> Column:
        starts = F.concat(F.array(F.lit(0)), spans["end"])
        ends = F.concat(spans["start"], F.array(F.length(data)))
        segments = F.zip_with(
            starts, ends, lambda a, b: data.substr(a + 1, b - a).cast("string")
        )
        return F.array_join(segments, "").cast("binary")

    return let(content, remove_spans)


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def working_tables(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Open a `scratch_block` that cleans up each step's shuffle files once its table is written.

    Peak disk usage is then that of an operator's largest step rather than the sum of its steps.
    The operators are CPU-bound, so their tables use the session's compression codec.
    """
    conf = _SHUFFLE_CLEANUP_CONF | SMALL_ARROW_BATCH_CONF
    with overridden(spark, conf), scratch_block(spark, codec=None) as materialize:
        yield materialize


def lookup(
    df: DataFrame, lookup_df: DataFrame, on: Mapping[str, Column], how: str = "left"
) -> DataFrame:
    """Join `lookup_df` to `df`, splitting skewed keys and avoiding join key name collisions.

    `on` maps each key column of `lookup_df` to an expression over `df`; the comparison is
    null-safe. The other columns of `lookup_df` are added, replacing any with the same name.
    """
    key_aliases = {name: unique_column_name(f"_{name}", df, lookup_df) for name in on}
    value_cols = (
        []
        if how in ("semi", "anti")
        else [name for name in lookup_df.columns if name not in on]
    )
    keyed = df.withColumns({key_aliases[name]: expr for name, expr in on.items()}).drop(
        *value_cols
    )
    join_keys = list(key_aliases.values())
    joined = skew_aware_join(
        keyed,
        lookup_df.withColumnsRenamed(key_aliases),
        join_keys,
        how,
        match_nulls=True,
    )
    return joined.drop(*join_keys)
