"""Tests for rendezvous sharding: balance, minimal reassignment and contiguous slots."""

from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tallyhouse.llm.sharding import assign_shards, rendezvous_shard, write_shards
from tests.llm.corpus import make_documents, has_clashing_columns, with_clashing_columns
from tests.support import assert_rows_equal, collect_rows

NUM_KEYS = 20_000


def collect_shard_assignments(spark, *layouts):
    return collect_rows(
        spark.range(NUM_KEYS),
        *(rendezvous_shard(F.col("id"), layout) for layout in layouts),
    )


def test_shard_sizes_are_proportional_to_weights(spark):
    sizes = Counter(
        shard for (shard,) in collect_shard_assignments(spark, [1, 0, 3, 6])
    )
    fractions = [sizes[shard] / NUM_KEYS for shard in range(4)]
    assert fractions == pytest.approx([0.1, 0, 0.3, 0.6], abs=0.01)
    assert not sizes[1]


def test_changing_one_shard_only_moves_records_to_or_from_it(spark):
    assignments = collect_shard_assignments(
        spark, 9, 10, [1, 1, 0, *[1] * 6], [1, 1, 2, *[1] * 6]
    )
    assert {
        after_add for before, after_add, _, _ in assignments if after_add != before
    } == {9}
    assert {
        before for before, _, after_remove, _ in assignments if after_remove != before
    } == {2}
    assert {
        after_reweight
        for before, _, _, after_reweight in assignments
        if after_reweight != before
    } == {2}
    assert sum(row[0] != row[1] for row in assignments) / NUM_KEYS == pytest.approx(
        0.1, abs=0.01
    )


def test_slots_are_contiguous_and_independent_of_partitioning(spark, scattered):
    rows = [(n, f"text {n}") for n in range(300)] + [
        (None, f"text {n}") for n in range(150)
    ]
    rows += [(1, "text 1"), (2, None), (3, ""), (4, "long " * 200_000)]

    def shard_documents(session, partitions):
        docs = make_documents(session, rows, partitions).withColumn("slot", F.lit("x"))
        docs = with_clashing_columns(docs)
        return assign_shards(docs, 4, tie_break=["text"])

    assignments = collect_rows(
        shard_documents(spark, 1), "doc_id", "text", "shard", "slot"
    )
    assert_rows_equal(
        assignments,
        collect_rows(shard_documents(scattered, 5), "doc_id", "text", "shard", "slot"),
    )
    assert_rows_equal([row[:2] for row in assignments], rows)
    assert len({(doc_id, shard) for doc_id, _, shard, _ in assignments}) == 301
    slots_by_shard = defaultdict(list)
    for *_, shard, slot in assignments:
        slots_by_shard[shard].append(slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    assert has_clashing_columns(shard_documents(spark, 1))


def test_shard_files_are_written_in_slot_order(scattered, tmp_path):
    write_shards(
        assign_shards(scattered.range(100), 1, key="id"), str(tmp_path / "out")
    )
    files = sorted(tmp_path.glob("out/shard=0/*.parquet"))
    slots = [slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()]
    assert len(files) > 1 and slots == list(range(100))


@pytest.mark.parametrize("shards", [0, [], [0, 0], [1, -1], [float("nan")]])
def test_rejects_invalid_weights(spark, shards):
    with pytest.raises(ValueError, match="weights"):
        rendezvous_shard(F.lit(1), shards)
