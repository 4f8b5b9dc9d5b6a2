"""Tests for the generic operators against brute force, with hot keys spread over many tasks."""

import itertools
import random
import statistics
from collections import Counter, defaultdict
from decimal import Decimal
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyhouse.operators import ordered
from tallyhouse.operators.components import find_connected_components
from tallyhouse.operators.cooccurrence import count_cooccurring_pairs
from tallyhouse.operators.dedup import keep_first, keep_latest
from tallyhouse.operators.joins import skew_aware_join
from tallyhouse.operators.quantiles import (
    filter_at_or_below_quantile,
    describe,
    exact_quantiles,
)
from tests.support import (
    assert_rows_equal,
    get_final_plan,
    collect_rows,
    smallest_in_component,
)

GROUP_KEYS = ["hot"] * 6 + [None, None, "a", "b", "z"]


def group_rows(rows):
    groups = defaultdict(list)
    for key, *rest in rows:
        groups[key].append(tuple(rest))
    return groups


def test_dedup_keeps_whole_row_including_nulls(scattered):
    rows = [
        ("a", 9, "late", 1),
        ("a", 2, None, 2),
        ("a", 5, "middle", None),
        (None, 1, "x", 3),
    ]
    df = scattered.createDataFrame(
        rows, "key string, place int, text string, number int"
    )
    assert_rows_equal(
        collect_rows(keep_first(df, ["key"], "place")), [rows[1], rows[3]]
    )
    assert_rows_equal(
        collect_rows(keep_latest(df, ["key"], ["place"])), [rows[0], rows[3]]
    )


@pytest.mark.parametrize(
    ("how", "hot_key"), [("inner", 7), ("left", 7), ("left", None)]
)
def test_skewed_partition_is_split_in_each_join_with_deduplicated_table(
    scattered, how, hot_key
):
    scattered.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k"
    )
    assert (
        scattered.conf.get("spark.sql.adaptive.skewJoin.skewedPartitionFactor", None)
        is None
    )
    scattered.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    join_key = F.when(F.col("id") % 3 == 0, hot_key).otherwise(F.col("id")).alias("key")
    fact_df = scattered.range(30_000, numPartitions=6).select(
        join_key, F.md5(F.bin("id")).alias("load")
    )
    dim_df = keep_first(
        scattered.range(30_000).withColumn("key", F.col("id")), ["key"], "id"
    )

    first_join_df = skew_aware_join(
        fact_df, dim_df.withColumnRenamed("id", "first"), "key", how
    )
    second_join_df = skew_aware_join(first_join_df, dim_df, "key", how)
    summary_df = second_join_df.agg(
        F.count("*"), F.max("load"), F.max("first"), F.max("id")
    )

    assert get_final_plan(summary_df).count("skew=true") == 2
    assert summary_df.collect()[0][0] == 30_000


def test_null_safe_join_is_opt_in_and_key_types_may_differ(scattered):
    left_df = scattered.createDataFrame(
        [(1, "a"), (None, "b"), (3, "c")], "key int, name string"
    )
    right_df = scattered.createDataFrame([(1, 10), (None, 20)], "key bigint, size int")
    assert_rows_equal(
        collect_rows(skew_aware_join(left_df, right_df, "key")), [(1, "a", 10)]
    )
    null_safe_df = skew_aware_join(left_df, right_df, "key", "left", match_nulls=True)
    assert_rows_equal(
        collect_rows(null_safe_df), [(1, "a", 10), (None, "b", 20), (3, "c", None)]
    )


def test_quantiles_are_exact_for_ties_tight_clusters_and_wide_ranges(scattered):
    rng = random.Random(2)
    columns = {
        "tied": [rng.choice([5, 5, 5, 0, -3, 70]) for _ in range(997)],
        "money": [Decimal(int(rng.lognormvariate(9, 4))) / 100 for _ in range(997)],
        "tight": [1e6 + rng.random() * 10 ** -rng.randrange(8) for _ in range(997)],
        "signed": [rng.uniform(-1, 1) * 10 ** rng.randint(-20, 20) for _ in range(997)],
    }
    rows = [*zip(*columns.values()), (None, None, float("nan"), None)]
    schema = "tied int, money decimal(38,2), tight double, signed double"
    probabilities = [0, 0.2, 0.25, 0.5, 0.99, 1]

    actual = exact_quantiles(
        scattered.createDataFrame(rows, schema), list(columns), probabilities
    )

    for name, values in columns.items():
        exact_values = np.array([Fraction(value) for value in values])
        expected = [
            np.quantile(exact_values, Fraction(str(prob))) for prob in probabilities
        ]
        assert [quantile.value for quantile in actual[name]] == expected


def test_quantile_filter_keeps_ties_at_threshold(spark):
    df = spark.createDataFrame(zip([1, 2, 2, 2, 9]), "value int")
    assert_rows_equal(
        collect_rows(filter_at_or_below_quantile(df, "value", 0.25)), zip([1, 2, 2, 2])
    )
    assert_rows_equal(
        collect_rows(filter_at_or_below_quantile(df, "value", 0.99)), zip([1, 2, 2, 2])
    )


def test_describe_returns_null_stddev_for_single_value(spark):
    df = spark.createDataFrame([(4,)], "value int")
    assert collect_rows(describe(df, ["value"])) == [
        ("value", 1, 4, None, 4, 4, 4, 4, 4)
    ]


def test_running_totals_carry_across_partitions(scattered):
    rng = random.Random(3)
    rows = [
        (rng.choice(GROUP_KEYS), position, rng.randint(-5, 9))
        for position in range(400)
    ]
    df = scattered.createDataFrame(rows, "team string, place int, weight int")
    expected = [
        (
            team,
            position,
            weight,
            sum(w for p, w in members if p > position),
            sum(w for _, w in members),
        )
        for team, members in group_rows(rows).items()
        for position, weight in members
    ]
    totals_df = ordered.running_totals(df, ["team"], [F.desc("place")], ["weight"])
    assert_rows_equal(collect_rows(totals_df), expected)


def test_ties_share_a_rank(scattered):
    rng = random.Random(4)
    rows = [
        (rng.choice(GROUP_KEYS), rng.choice([0, rng.randrange(60)])) for _ in range(300)
    ]
    df = scattered.createDataFrame(rows, "team string, score int")
    expected = [
        (*row, 1 + sum(t == row[0] and s > row[1] for t, s in rows)) for row in rows
    ]
    assert_rows_equal(
        collect_rows(ordered.with_rank(df, ["team"], "score", "rank")), expected
    )


def test_medians_are_exact_for_odd_even_and_skewed_groups(scattered):
    rng = random.Random(5)
    rows = {
        (rng.choice(GROUP_KEYS), float(rng.randrange(9)), rng.random())
        for _ in range(300)
    }
    rows |= {("one", 1.0, 2.0), ("two", 1.0, 2.0), ("two", 4.0, -3.0)}
    df = scattered.createDataFrame(list(rows), "team string, x double, y double")
    expected = [
        (team, len(points), *map(statistics.median, zip(*points)))
        for team, points in group_rows(rows).items()
    ]
    assert_rows_equal(
        collect_rows(ordered.exact_medians(df, ["team"], ["x", "y"])), expected
    )


@pytest.mark.parametrize("change_rate", [0.01, 0.2, 0.9])
def test_consecutive_runs_span_partitions(scattered, change_rate):
    rng = random.Random(6)
    rows, status = [], None
    for number in range(500):
        status = (
            rng.choice(["open", "shut", None]) if rng.random() < change_rate else status
        )
        rows.append((rng.choice(GROUP_KEYS), number // 7, number, status))
    expected = []
    for team, events in group_rows(rows).items():
        starts = [
            next(run)
            for _, run in itertools.groupby(events, key=lambda event: event[2])
        ]
        ends = [time for time, _, _ in starts[1:]] + [None]
        for number, ((time, _, status), end) in enumerate(zip(starts, ends), start=1):
            expected.append((team, number, status, time, end))

    df = scattered.createDataFrame(
        rows[::-1], "team string, time int, no int, status string"
    )
    assert_rows_equal(
        collect_rows(
            ordered.find_consecutive_runs(df, ["team"], "status", "time", "no")
        ),
        expected,
    )


def test_connected_components_handle_long_chains_hubs_and_cycles(spark):
    rng = random.Random(7)
    chain = rng.sample(range(300), 300)
    edges = [*itertools.pairwise(chain), *((999, leaf) for leaf in range(400, 600))]
    edges += [(rng.randrange(700, 800), rng.randrange(700, 800)) for _ in range(90)]
    edges += [(900, 900), (901, 902), (902, 901)]
    expected = [
        pair for pair in smallest_in_component(edges).items() if pair[0] != pair[1]
    ]
    assert_rows_equal(
        collect_rows(
            find_connected_components(spark.createDataFrame(edges, "a int, b int"))
        ),
        expected,
    )


def test_pair_counts_are_exact_with_large_and_equal_sized_baskets(scattered):
    rng = random.Random(8)
    sizes = [70, 70, 60, 25, *(rng.randint(1, 5) for _ in range(150))]
    baskets = [sorted(rng.sample(range(110), size)) for size in sizes]
    pair_counts = Counter(
        pair for basket in baskets for pair in itertools.combinations(basket, 2)
    )
    member_counts = Counter(itertools.chain(*baskets))
    expected = [
        (a, b, count, member_counts[a], member_counts[b])
        for (a, b), count in pair_counts.items()
        if count > 1
    ]

    rows = [
        (basket_id, member)
        for basket_id, basket in enumerate(baskets)
        for member in basket
    ]
    df = scattered.createDataFrame(rows, "basket int, member int")
    assert_rows_equal(collect_rows(count_cooccurring_pairs(df, tile_size=8)), expected)


def test_huge_basket_is_counted_without_generating_all_pairs(spark):
    # Generating every pair in the first basket would produce twenty billion rows.
    members_df = spark.range(200_000).toDF("member")
    huge_basket_df = members_df.withColumn("basket", F.lit(-1))
    small_baskets_df = members_df.withColumn("basket", F.floor(F.col("member") / 2))
    pairs_df = count_cooccurring_pairs(huge_basket_df.union(small_baskets_df))
    assert collect_rows(
        pairs_df.groupBy("shared", F.expr("member_b - member_a")).count()
    ) == [(2, 1, 100_000)]
