"""Tests for exact deduplication by merging sorted runs of digests."""

import hashlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tallyhouse.llm import exact_dedup
from tallyhouse.llm.exact_dedup import (
    DigestCollision,
    drop_exact_duplicates,
    find_exact_duplicates,
)
from tests.llm.corpus import (
    make_documents,
    has_clashing_columns,
    lower,
    with_clashing_columns,
)
from tests.support import assert_rows_equal, get_final_plan, collect_rows

ROWS = [(n, f"Text {n % 7}" if n % 3 else "HOT") for n in range(10, 200)]
ROWS += [(1, None), (2, ""), (3, "É"), (4, "é"), (5, "Café"), (6, "cAFé"), (7, "café ")]
ROWS += [(8, "x" * 10**6), (9, "X" * 10**6), (3, "É"), (None, "hot"), (None, "alone")]


@pytest.mark.parametrize(
    "keep, fan_in", [("smallest", 2), ("largest", 3), ("largest", 16)]
)
def test_duplicate_groups_are_independent_of_fan_in(spark, keep, fan_in):
    ids_by_text = defaultdict(list)
    for doc_id, text in ROWS:
        ids_by_text[lower(text)].append(doc_id)
    expected = []
    for text, ids in ids_by_text.items():
        keep_id = {"smallest": min, "largest": max}[keep](
            set(ids) - {None}, default=None
        )
        digest = hashlib.sha256(text.encode()).digest()
        expected += [
            (doc_id, keep_id, len(ids), doc_id == keep_id, digest) for doc_id in ids
        ]
    docs_df = with_clashing_columns(make_documents(spark, ROWS, partitions=9))
    assert_rows_equal(
        collect_rows(find_exact_duplicates(docs_df, keep, fan_in=fan_in)), expected
    )


def test_three_way_merge_of_nine_runs_uses_two_shuffles_and_no_hash_aggregate(spark):
    key_cols = dict.fromkeys(["digest", "n_bytes", "checksum"], F.col("id") % 2)
    runs_df = spark.range(9).withColumns(
        {"run": F.col("id"), "doc_id": F.col("id"), **key_cols}
    )
    plan = get_final_plan(exact_dedup.merge_runs(runs_df, 3, "smallest"))
    assert plan.count("Exchange") == 2 and "HashAggregate" not in plan


def test_digest_collisions_do_not_merge_distinct_texts(spark, monkeypatch):
    docs_df = make_documents(spark, [(1, "one"), (2, "two"), (3, "two")])
    monkeypatch.setattr(F, "sha2", lambda *_: F.lit("00"))
    assert_rows_equal(
        collect_rows(find_exact_duplicates(docs_df), "doc_id", "keep_id"),
        [(1, 1), (2, 2), (3, 2)],
    )
    monkeypatch.setattr(F, "xxhash64", lambda *_: F.lit(0))
    with pytest.raises(DigestCollision):
        find_exact_duplicates(docs_df)


def test_drop_exact_duplicates_keeps_one_row_per_text(spark):
    docs_df = with_clashing_columns(
        make_documents(spark, [*ROWS, (None, "ALONE"), (1, "other")])
    )
    deduplicated_df = drop_exact_duplicates(docs_df, find_exact_duplicates(docs_df))
    expected_id_by_text = {"hot": 12, "alone": None, "other": 1}
    for doc_id, text in ROWS:
        expected_id_by_text.setdefault(lower(text), doc_id)
    actual = [
        (lower(text), doc_id)
        for text, doc_id in collect_rows(deduplicated_df, "text", "doc_id")
    ]
    assert_rows_equal(actual, list(expected_id_by_text.items()))
    assert deduplicated_df.columns == docs_df.columns and has_clashing_columns(
        deduplicated_df
    )
