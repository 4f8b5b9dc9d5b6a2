"""Tests for source mixing against hand-computed targets and sort-based sampling."""

import random
from collections import Counter

import pytest

from tallyhouse.llm import mixing
from tests.llm.corpus import (
    make_documents,
    has_clashing_columns,
    generate_text,
    table,
    with_clashing_columns,
)
from tests.support import assert_rows_equal, collect_rows

WEIGHTS_SCHEMA = "source string, weight double"


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(11)
    sources = ["hot"] * 500 + ["B"] * 100 + ["a"] * 12 + [None] * 60
    rows = [
        (n, generate_text(rng, rng.randrange(60)), "en", s)
        for n, s in enumerate(sources)
    ]
    null_id_rows = [(None, generate_text(rng, 20), None, "B") for _ in range(30)]
    return make_documents(
        spark,
        [
            *rows,
            *null_id_rows,
            rows[0],
            (900, None, "en", "a"),
            (901, "", "en", "void"),
        ],
    )


def test_round_robin_weights_follow_code_point_order_with_nulls_last(docs):
    weights = dict(collect_rows(mixing.assign_round_robin_weights(docs, [5, 2, 1])))
    assert weights == {"B": 5, "a": 2, "hot": 1, "void": 5, None: 2}


def test_excess_is_redistributed_until_no_source_exceeds_its_cap(spark):
    # The budget of 1000 splits 500/300/100/100. Capping a at 30 raises b to 582, over its cap of 450.
    sizes = [("a", 10), ("b", 150), ("c", 700), (None, 100), ("unweighted", 40)]
    weight_rows = [("a", 5.0), ("b", 3.0), ("c", 1.0), (None, 1.0), ("absent", 9.0)]
    weights_df = table(spark, weight_rows, WEIGHTS_SCHEMA)
    sizes_df = table(spark, sizes, "source string, size long")
    targets = dict(
        collect_rows(
            mixing.compute_source_targets(sizes_df, weights_df, 1, 3),
            "source",
            "target",
        )
    )
    assert targets == {"a": 30, "b": 450, "c": 260, None: 260, "unweighted": 0}


@pytest.mark.parametrize("bucket_bits", [3, 12])
def test_threshold_sampling_matches_sorting_by_hash(docs, bucket_bits):
    sizes_df = mixing.measure_documents(docs)
    weights_df = mixing.assign_round_robin_weights(docs, [5, 2, 1])
    plan = mixing.plan_mix(sizes_df, weights_df, bucket_bits=bucket_bits)
    rows = mixing.count_copies(sizes_df, plan).collect()
    assert sum(target for (target,) in collect_rows(plan, "target")) == pytest.approx(
        sum(row["size"] for row in rows)
    )
    targets = collect_rows(
        plan.filter("source_size > 0"), "source", "source_size", "target"
    )
    for source, size, target in targets:
        source_rows = [row for row in rows if row.source == source and row["size"]]
        epochs, remainder = divmod(target, size)
        for row in source_rows:
            preceding_size = sum(
                other["size"] for other in source_rows if other.draw < row.draw
            )
            tied_size = sum(
                other["size"] for other in source_rows if other.draw == row.draw
            )
            assert (
                row.copies
                == epochs + (preceding_size + tied_size / 2 <= remainder)
                <= 3
            )

    mixed_df = mixing.apply_mix(with_clashing_columns(docs), plan)
    expected_ids = [(row.doc_id,) for row in rows for _ in range(row.copies)]
    assert_rows_equal(collect_rows(mixed_df, "doc_id"), expected_ids)
    assert mixed_df.columns == with_clashing_columns(
        docs
    ).columns and has_clashing_columns(mixed_df)


def test_larger_budget_selects_superset_of_smaller_budget(spark, docs):
    sizes_df = mixing.measure_documents(docs)
    weights_df = table(spark, [("hot", 1.0), ("B", 1.0)], WEIGHTS_SCHEMA)
    small_mix, large_mix = (
        Counter(
            collect_rows(
                mixing.apply_mix(docs, mixing.plan_mix(sizes_df, weights_df, fraction))
            )
        )
        for fraction in (0.2, 0.5)
    )
    assert Counter() < small_mix < large_mix
