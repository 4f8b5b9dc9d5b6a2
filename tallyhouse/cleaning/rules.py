"""Cleaning rules for the raw tables.

Rows are standardised, deduplicated to the first row per key, and then validated, which includes
checking for invalid values flagged at ingestion. A rejected row is never replaced by a later
duplicate. `clean` returns the accepted rows. `screen` also returns rejected rows and duplicate
counts, for quarantine and reporting.
"""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse import model
from tallyhouse.functions.orders import item_value
from tallyhouse.functions.text import stand_in, tidy_lower, tidy_upper
from tallyhouse.functions.times import parse_time
from tallyhouse.model import (
    DELIVERED_AT,
    ITEMS,
    LINE_NO,
    ORDERS,
    PURCHASED_AT,
    REVIEWS,
    Table,
)
from tallyhouse.operators.dedup import keep_first, split_duplicate_candidates
from tallyhouse.operators.reports import union_all
from tallyhouse.operators.screening import (
    REJECT_REASON,
    filter_accepted,
    first_violation,
)
from tallyhouse.sources.raw import get_read_error
from tallyhouse.sources.scratch import materialize

# Number of raw rows that a deduplicated row represents.
COPY_COUNT_COLUMN = "copies"
# Flags orders whose delivery timestamp was set to null because it preceded the purchase.
DELIVERY_BLANKED = "delivery_blanked"

_COMMENT_COLUMNS = ("review_comment_title", "review_comment_message")


def _standardise_category(name: str) -> Column:
    return F.coalesce(tidy_lower(name), F.lit(model.UNKNOWN_CATEGORY))


def _empty_if_null(name: str) -> Column:
    return F.coalesce(name, F.lit(""))


# Standardisation rule per text column. Timestamps are parsed, and all other columns pass through.
_TEXT_RULES = {
    model.CUSTOMERS: {"customer_city": tidy_lower, "customer_state": tidy_upper},
    model.SELLERS: {"seller_city": tidy_lower, "seller_state": tidy_upper},
    model.PRODUCTS: {"product_category_name": _standardise_category},
    model.TRANSLATION: {"product_category_name": tidy_lower},
    model.GEOLOCATION: {"geolocation_city": tidy_lower, "geolocation_state": F.upper},
    model.REVIEWS: dict.fromkeys(_COMMENT_COLUMNS, _empty_if_null),
}


def repair_orders(orders: DataFrame) -> DataFrame:
    """Standardise the status of typed orders, and null delivery times that precede the purchase."""
    delivered_before_purchase = (F.col(DELIVERED_AT) < F.col(PURCHASED_AT)).eqNullSafe(
        True
    )
    return orders.withColumns(
        {
            "order_status": tidy_lower("order_status"),
            DELIVERED_AT: F.when(~delivered_before_purchase, F.col(DELIVERED_AT)),
            DELIVERY_BLANKED: delivered_before_purchase,
        }
    )


def standardise(table: Table, raw: DataFrame) -> DataFrame:
    """Standardise text columns and parse timestamps. Also supports streaming DataFrames."""
    text_cols = {name: rule(name) for name, rule in _TEXT_RULES.get(table, {}).items()}
    time_cols = {name: parse_time(F.col(name)) for name in table.time_columns}
    df = raw.withColumns(text_cols | time_cols)
    return repair_orders(df) if table is ORDERS else df


def rejection_reason(table: Table) -> Column:
    """Return the rejection reason for a standardised row, or null if its values are valid."""
    if table is ITEMS:
        return first_violation(
            {"negative_amount": F.least("price", "freight_value") < 0}
        )
    if table is REVIEWS:
        in_range = F.col("review_score").between(
            model.LOWEST_SCORE, model.HIGHEST_SCORE
        )
        return first_violation(
            {
                "invalid_score": ~in_range.eqNullSafe(True),
                "null_order_id": F.isnull("order_id"),
            }
        )
    return first_violation({})


def review_dedup_key() -> list[Column]:
    """Return the key for exact deduplication of standardised reviews. Long comments are hashed."""
    other_cols = [
        F.col(name) for name in REVIEWS.columns if name not in _COMMENT_COLUMNS
    ]
    return [
        *other_cols,
        *(stand_in(F.col(name)).alias(f"{name}_key") for name in _COMMENT_COLUMNS),
    ]


def _has_key(table: Table) -> Column:
    return reduce(operator.and_, map(F.isnotnull, table.key))


def _deduplicate_rows(table: Table, df: DataFrame) -> DataFrame:
    copy_count = F.count("*").alias(COPY_COUNT_COLUMN)
    if table.key:
        return keep_first(df, table.key, LINE_NO, copy_count)
    comment_aggs = [F.first(name).alias(name) for name in _COMMENT_COLUMNS]
    error_cols = [name for name in df.columns if name not in table.columns]
    grouped = df.groupBy(*review_dedup_key(), *error_cols)
    return grouped.agg(*comment_aggs, copy_count).select(*df.columns, COPY_COUNT_COLUMN)


def standardise_and_deduplicate(
    table: Table, raw: DataFrame, in_place: bool = False
) -> DataFrame:
    """Return the first standardised row for each fully non-null key, with its copy count.

    Reviews have no key, so only exact duplicates are removed. Queries that read only review scores
    shuffle the comment hashes rather than the full text. Geolocation rows are not deduplicated.

    With `in_place`, rows with duplicate keys are eagerly deduplicated and materialized, while the
    rest are read from the source without a shuffle. This helps with wide or repeated reads.
    """
    df = standardise(table, raw)
    if table is model.GEOLOCATION:
        return df.withColumn(COPY_COUNT_COLUMN, F.lit(1))
    if table.key:
        df = df.filter(_has_key(table))
    if not in_place or table is model.TRANSLATION:
        return _deduplicate_rows(table, df)
    unique, candidates = split_duplicate_candidates(
        df, table.key or ("review_id", "order_id")
    )
    if table.key:
        # Force evaluation of the line number: a missing one only raises an error when it is read.
        unique = unique.filter(F.isnotnull(LINE_NO))
    return materialize(_deduplicate_rows(table, candidates)).unionByName(
        unique.withColumn(COPY_COUNT_COLUMN, F.lit(1))
    )


def _cleaned_columns(table: Table) -> list[Column | str]:
    derived_cols = [item_value().alias("total_item_value")] if table is ITEMS else []
    return [*table.columns, *derived_cols]


def clean(table: Table, raw: DataFrame, in_place: bool = False) -> DataFrame:
    """Return the cleaned table. Evaluation is lazy unless `in_place` is set."""
    is_valid = get_read_error(raw).isNull() & rejection_reason(table).isNull()
    return (
        standardise_and_deduplicate(table, raw, in_place)
        .filter(is_valid)
        .select(_cleaned_columns(table))
    )


def screen(table: Table, raw: DataFrame, in_place: bool = False) -> DataFrame:
    """Return accepted and rejected rows, each with its copy count and rejection reason, if any."""

    def mark_rejected(df: DataFrame, reason: str) -> DataFrame:
        reason_col = F.coalesce(get_read_error(raw), F.lit(reason))
        return standardise(table, df).withColumns(
            {COPY_COUNT_COLUMN: F.lit(1), REJECT_REASON: reason_col}
        )

    validated = standardise_and_deduplicate(table, raw, in_place)
    validated = validated.withColumn(
        REJECT_REASON, F.coalesce(get_read_error(raw), rejection_reason(table))
    )
    if table is model.TRANSLATION:
        # A second English name for a category is a conflict to investigate, so reject it explicitly.
        duplicates = raw.filter(_has_key(table)).join(validated, LINE_NO, "left_anti")
        validated = union_all(
            [
                validated.withColumn(COPY_COUNT_COLUMN, F.lit(1)),
                mark_rejected(duplicates, "duplicate_key"),
            ]
        )
    if table.key:
        validated = union_all(
            [validated, mark_rejected(raw.filter(~_has_key(table)), "null_key")]
        )
    return validated


def select_cleaned_rows(table: Table, validated: DataFrame) -> DataFrame:
    """Select the accepted rows from the output of `screen`, matching the result of `clean`."""
    return filter_accepted(validated).select(_cleaned_columns(table))
