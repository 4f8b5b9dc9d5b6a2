"""Tests for sales reports and marts against hand-computed results for the small shop dataset."""

from datetime import date, datetime

import pytest

from tallyhouse import Scope
from tallyhouse.concurrency import map_concurrently
from tallyhouse.sales import jobs
from tests.support import assert_rows_equal, get_final_plan, collect_rows

JAN, FEB, APR, SEP = (
    datetime(*month, 1) for month in [(2017, 1), (2017, 2), (2017, 4), (2018, 9)]
)

EXPECTED_ROWS_BY_JOB = {
    jobs.total_revenue: [(5, 550, 91.67)],
    jobs.revenue_trend: [(JAN, 2, 198), (FEB, 1, 220), (APR, 1, 88), (SEP, 1, 44)],
    jobs.state_revenue: [("SP", 3, 473, 118.25), ("RJ", 2, 77, 38.5)],
    jobs.top_categories: [
        ("books", 3, 340, 113.33),
        ("jogos", 2, 130, 65),
        ("unknown", 1, 30, 30),
    ],
    jobs.review_by_delivery: [("On Time", 3, 4), ("Late", 1, 1)],
    jobs.repeat_purchase_rate: [(3, 3, 100)],
    jobs.top_customers: [("u1", 2, 385), ("u3", 1, 88), ("u2", 2, 77)],
    jobs.top_sellers: [("s1", "SP", 3, 380), ("s2", "PR", 3, 120)],
    jobs.revenue_growth: [
        (JAN, 198, None, None),
        (FEB, 220, 198, 11.11),
        (APR, 88, 220, -60),
        (SEP, 44, 88, -50),
    ],
    jobs.monthly_revenue: [
        (JAN, 2, 2, 198, 66),
        (FEB, 1, 1, 220, 220),
        (APR, 1, 1, 88, 88),
    ],
    jobs.revenue_by_category: [
        ("books", 2, 1, 440, 146.67, 3),
        ("jogos", 2, 1, 198, 66, 4),
        ("unknown", 1, 1, 33, 33, None),
    ],
    jobs.delivery_review_summary: [
        ("On Time", 2, 4, 7.4, 418),
        ("Late", 1, 1, 4, 220),
        ("Unknown", 1, None, None, 33),
    ],
    jobs.kpi_summary: [(4, 3, 671, 167.75, 3.5, 75, 66.67)],
}


@pytest.fixture(scope="module")
def figures(spark, shop):
    return dict(
        zip(
            EXPECTED_ROWS_BY_JOB,
            map_concurrently(
                spark, lambda job: collect_rows(job(spark, shop)), EXPECTED_ROWS_BY_JOB
            ),
        )
    )


@pytest.mark.parametrize("job", EXPECTED_ROWS_BY_JOB)
def test_job_output_matches_hand_computed_rows(figures, job):
    assert_rows_equal(figures[job], EXPECTED_ROWS_BY_JOB[job], ordered=True)


def test_fact_table_has_one_row_per_item_and_review(spark, shop):
    fact_df = jobs.orders_fact(spark, shop)
    assert collect_rows(
        fact_df, "order_id", "delivery_days", "delivery_delay_days", "delivery_status"
    ) == [
        *[("o1", 7, -1, "On Time")] * 4,
        ("o3", None, None, "Unknown"),
        ("o2", 4, 0, "Late"),
        ("o4", 9, 0, "On Time"),
    ]


def test_merge_reviews_makes_revenue_consistent_across_marts(spark, shop):
    fact_df = jobs.orders_fact(spark, shop, merge_reviews=True)
    expected = [(110, 4), (55, 4), (33, None), (220, 1), (88, 4)]
    assert collect_rows(fact_df, "total_value", "review_score") == expected
    assert collect_rows(jobs.kpi_summary(spark, shop, merge_reviews=True)) == [
        (4, 3, 506, 126.5, 3.25, 75, 66.67)
    ]
    for job in (jobs.revenue_by_category, jobs.delivery_review_summary):
        mart_df = job(spark, shop, merge_reviews=True)
        assert sum(row.total_revenue for row in mart_df.collect()) == 506


def test_status_date_range_and_top_n_are_configurable(spark, shop):
    assert collect_rows(jobs.total_revenue(spark, shop, Scope("canceled"))) == [
        (1, 1000, 1000)
    ]
    february = Scope(None, date(2017, 2, 1), date(2017, 3, 1))
    assert collect_rows(jobs.top_customers(spark, shop, february, top=1)) == [
        ("u4", 1, 1000)
    ]
    with pytest.raises(ValueError, match="must start before it ends"):
        Scope(start=date(2019, 1, 1))


def test_cleaning_preserves_column_pruning(session_with, shop):
    session = session_with({"spark.sql.maxMetadataStringLength": "1000"})
    plan = get_final_plan(jobs.monthly_revenue(session, shop))
    assert plan.count("FileScan") == 3
    for pruned_column in (
        "product_id",
        "shipping_limit_date",
        "order_approved_at",
        "customer_city",
    ):
        assert pruned_column not in plan
