"""Tests for cohort, segmentation and identity resolution results not covered by SQL definitions."""

import math
import statistics
from collections import Counter
from datetime import date, datetime
from itertools import pairwise, product

import pytest
from pyspark.sql import functions as F

from tallyhouse import Scope
from tallyhouse.customers import jobs, rfm
from tallyhouse.model import CUSTOMER_UNIQUE_ID, PURCHASED_AT
from tallyhouse.operators.screening import DataQualityError
from tests.support import (
    assert_rows_equal,
    expected_rows,
    collect_rows,
    run_sql,
    smallest_in_component,
    write_data,
)

# Expected segments by recency score, for (low, medium, high) monetary scores.
ONE_TIME_BUYER_SEGMENTS = {
    5: ("Recent Customers", "Potential Loyalists", "Potential Loyalists"),
    4: ("Recent Customers", "Potential Loyalists", "Potential Loyalists"),
    3: ("Needs Attention", "Promising", "Promising"),
    2: ("Needs Attention", "Needs Attention", "At Risk"),
    1: ("Lost", "Needs Attention", "At Risk"),
}
REPEAT_BUYER_SEGMENTS = {
    5: ("Loyal Customers", "Loyal Customers", "Champions"),
    4: ("Loyal Customers", "Loyal Customers", "Champions"),
    3: ("Loyal Customers", "Loyal Customers", "Loyal Customers"),
    2: ("At Risk", "Can't Lose Them", "Can't Lose Them"),
    1: ("At Risk", "Can't Lose Them", "Can't Lose Them"),
}


def create_rfm_metrics(spark, amounts):
    rows = [(i, i, amount) for i, amount in enumerate(amounts, start=1)]
    return spark.createDataFrame(rows, "recency int, frequency bigint, monetary int")


def test_retention_for_large_cohort_with_few_repeat_customers(spark, tmp_path):
    repeat_purchases = [(0, 2), (1, 2), (1, 2), (2, 3), (3, 3), (0, 4)]
    purchases = [(customer, 1) for customer in range(718)] + repeat_purchases
    data_dir = write_data(
        tmp_path,
        raw_customers=[
            {"customer_id": f"c{c}", CUSTOMER_UNIQUE_ID: f"u{c}"} for c in range(718)
        ],
        raw_orders=[
            {
                "order_id": f"o{n}",
                "customer_id": f"c{c}",
                PURCHASED_AT: f"2017-0{month}-15 10:00:00",
            }
            for n, (c, month) in enumerate(purchases)
        ],
    )
    matrix_df = jobs.cohort_matrix(
        spark, data_dir, Scope(None, date(2017, 1, 1), date(2017, 6, 1))
    )
    counts, retention_rates = sorted(collect_rows(matrix_df))
    assert counts == (datetime(2017, 1, 1), "customers", "Jan 2017", 718, 2, 2, 1, None)
    assert [round(rate, 2) for rate in retention_rates[3:7]] == [100, 0.28, 0.28, 0.14]


def test_retention_and_segments_match_hand_calculated_values(spark, shop):
    assert collect_rows(jobs.retention_summary(spark, shop)) == [(50, 100, None)]
    segments_df = jobs.rfm_segments(spark, shop)
    assert sorted(
        collect_rows(
            segments_df,
            CUSTOMER_UNIQUE_ID,
            "recency",
            "monetary",
            "rfm_score",
            "segment",
        )
    ) == [
        ("u1", 49, 385, "335", "Loyal Customers"),
        ("u2", 76, 33, "111", "Lost"),
        ("u3", 1, 88, "513", "Potential Loyalists"),
    ]


def test_every_valid_rfm_score_maps_to_expected_segment(spark):
    scores = list(product(range(1, 6), rfm.FREQUENCY_SCORES, range(1, 6)))
    df = spark.createDataFrame(scores, list(rfm.SCORES))
    for r, f, m, segment in collect_rows(
        df.select("*", rfm.assign_segment(*map(F.col, rfm.SCORES)))
    ):
        low, medium, high = (
            ONE_TIME_BUYER_SEGMENTS if f == 1 else REPEAT_BUYER_SEGMENTS
        )[r]
        assert segment == (low, low, medium, high, high)[m - 1]


def test_ties_share_a_score_and_boundary_values_fall_in_lower_quintile(spark):
    metrics_df = create_rfm_metrics(spark, [1, 2, 2, 2, 3, 4, 5, 6, 7, 20])
    scored_df = rfm.with_segments(
        metrics_df, rfm.QuintileBoundaries.exact(metrics_df, strict=True)
    ).orderBy("recency")
    r_scores, f_scores, m_scores = zip(*collect_rows(scored_df, *rfm.SCORES))
    assert r_scores == (5, 5, 4, 4, 3, 3, 2, 2, 1, 1)
    assert f_scores == (1, 3, 4, 5, 5, 5, 5, 5, 5, 5)
    assert m_scores == (1, 1, 1, 1, 3, 3, 4, 4, 5, 5)


def test_duplicate_boundaries_skip_scores_or_raise_in_strict_mode(spark):
    metrics_df = create_rfm_metrics(spark, [1, 1, 1, 1, 2])
    assert sorted(row.m_score for row in rfm.with_segments(metrics_df).collect()) == [
        1,
        1,
        1,
        1,
        5,
    ]
    with pytest.raises(DataQualityError, match="edges of monetary repeat"):
        rfm.QuintileBoundaries.exact(metrics_df, strict=True)


@pytest.mark.parametrize("data", ["messy", "sample", "empty"])
def test_identity_resolution_is_transitive(spark, request, data):
    data_dir = request.getfixturevalue(data)
    sql = f"SELECT customer_id, {CUSTOMER_UNIQUE_ID} FROM raw_customers WHERE {CUSTOMER_UNIQUE_ID} IS NOT NULL ORDER BY 1"
    id_pairs = run_sql(data_dir, sql).fetchall()
    edges = [
        (a, b)
        for (key, a), (next_key, b) in pairwise(id_pairs)
        if key and key == next_key
    ]
    roots = smallest_in_component(
        [*edges, *((unique_id,) for _, unique_id in id_pairs)]
    )
    component_sizes = Counter(roots.values())
    expected = [
        (unique_id, root, component_sizes[root]) for unique_id, root in roots.items()
    ]
    assert_rows_equal(
        collect_rows(jobs.resolve_customer_identities(spark, data_dir)), expected
    )


def test_approximate_boundaries_are_close_to_exact_quintiles(spark, sample):
    customers = jobs.approx_rfm_segments(spark, sample).collect()
    expected = [
        (unique_id, *metrics)
        for unique_id, _, *metrics in expected_rows(sample, "rfm_metrics")
    ]
    assert_rows_equal([row[:4] for row in customers], expected)

    last_index = len(customers) - 1
    for buckets in (
        sorted((row.recency, 6 - row.r_score) for row in customers),
        sorted((row.monetary, row.m_score) for row in customers),
    ):
        assert all(a <= b and (a == b or x < y) for (x, a), (y, b) in pairwise(buckets))
        for quintile, probability in enumerate(rfm.QUINTILES, start=1):
            lower_bound, _ = buckets[math.floor((probability - 0.005) * last_index)]
            upper_bound, _ = buckets[math.ceil((probability + 0.005) * last_index)]
            assert all(
                bucket <= quintile for value, bucket in buckets if value <= lower_bound
            )
            assert all(
                bucket > quintile for value, bucket in buckets if value > upper_bound
            )


@pytest.mark.parametrize("data", ["messy", "sample", "empty"])
def test_reach_estimates_from_stored_sketches_are_within_tolerance(
    spark, request, data, tmp_path
):
    data_dir = request.getfixturevalue(data)
    exact = expected_rows(data_dir, "exact_customer_reach")
    reach_df = jobs.approx_customer_reach(spark, data_dir, str(tmp_path))

    assert all("reach_summaries" in path for path in reach_df.inputFiles())
    estimates = {row[:4]: row[4] for row in collect_rows(reach_df)}
    assert estimates == {
        row[:4]: pytest.approx(row[4], rel=0.03, abs=1) for row in exact
    }


@pytest.mark.parametrize("job", [jobs.approx_rfm_segments, jobs.sample_rfm_scatter])
def test_approximate_jobs_return_no_rows_for_empty_input(spark, empty, job):
    assert job(spark, empty).collect() == []
