"""Helpers for building small synthetic test corpora."""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string"

# Names that collide with the operators' internal columns.
CLASHING_NAMES = (
    "digest",
    "count",
    "_key_hash",
    "_digest",
    "_order",
    "_rule",
    "_stays",
    "a.b",
)

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def make_documents(
    spark: SparkSession, rows: Iterable[tuple], partitions: int = 3
) -> DataFrame:
    """Create a documents DataFrame from (id, text) tuples, with optional language and source."""
    padded_rows = [(*row, *("en", "web")[len(row) - 2 :]) for row in rows]
    return table(spark, padded_rows, DOCUMENTS_SCHEMA, partitions)


def table(
    spark: SparkSession, rows: Iterable[tuple], schema: str, partitions: int = 2
) -> DataFrame:
    return spark.createDataFrame(
        spark.sparkContext.parallelize(list(rows), partitions), schema
    )


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit(name) for name in CLASHING_NAMES})


def has_clashing_columns(df: DataFrame) -> bool:
    """Check that the columns added by `with_clashing_columns` are present and unchanged."""
    distinct_rows = (
        df.select(*(f"`{name}`" for name in CLASHING_NAMES)).distinct().collect()
    )
    return distinct_rows == [CLASHING_NAMES]


def lower(text: str | None) -> str:
    return (text or "").translate(_LOWER)


def tokenize(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", lower(text))


def generate_text(rng: random.Random, n_words: int, vocab_size: int = 5000) -> str:
    """Generate synthetic text with a long-tailed word frequency distribution."""
    return " ".join(f"wörd{int(vocab_size ** rng.random())}" for _ in range(n_words))


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    """Return the text with random word substitutions, insertions and deletions."""
    words = text.split(" ")
    for _ in range(n_edits):
        position = rng.randrange(len(words) + 1)
        words[position : position + rng.randrange(2)] = [
            f"new{rng.randrange(10**6)}"
        ] * rng.randrange(2)
    return " ".join(words)
