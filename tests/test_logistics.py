"""Tests for delivery analytics not covered by the SQL reference queries."""

import math
from datetime import date

import pytest

from tallyhouse import ALL_HISTORY, Scope
from tallyhouse.logistics import jobs
from tests.support import expected_rows, collect_rows


@pytest.mark.parametrize("data", ["messy", "sample", "empty"])
def test_approx_percentiles_are_within_rank_tolerance(spark, request, data):
    data_dir = request.getfixturevalue(data)
    days_by_state = dict(expected_rows(data_dir, "sorted_waits_by_state"))
    rows = collect_rows(jobs.approx_delivery_percentiles(spark, data_dir))

    assert {row[0]: row[1] for row in rows} == {
        state: len(days) for state, days in days_by_state.items()
    }
    for state, count, *estimates in rows:
        assert estimates == sorted(estimates)
        for probability, estimate in zip((0.5, 0.9, 0.99), estimates):
            lower_index = max(math.floor((probability - 0.002) * (count - 1)) - 1, 0)
            upper_index = min(
                math.ceil((probability + 0.002) * (count - 1)) + 1, count - 1
            )
            assert (
                days_by_state[state][lower_index]
                <= estimate
                <= days_by_state[state][upper_index]
            )


def test_backlog_counts_order_at_each_midnight_between_purchase_and_delivery(
    spark, shop
):
    week = Scope(start=date(2017, 2, 15), end=date(2017, 2, 22))
    days = sorted(collect_rows(jobs.daily_delivery_backlog(spark, shop, week)))
    assert [day[1:] for day in days] == [
        (1, 0, 1, 0),
        *[(0, 0, 1, 0)] * 4,
        (0, 1, 0, 0),
        (0,) * 4,
    ]


def test_backlog_requires_bounded_date_range(spark, shop):
    with pytest.raises(ValueError, match="a start and an end"):
        jobs.daily_delivery_backlog(spark, shop, ALL_HISTORY)
