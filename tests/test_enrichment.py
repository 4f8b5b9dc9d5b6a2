"""Tests that marts built from shared pre-joined tables match marts that run their own joins."""

import pytest
from pyspark.sql import functions as F

from tallyhouse import enrichment, open_tables
from tallyhouse.model import ITEMS
from tallyhouse.plans.exports import MARTS
from tallyhouse.scope import REPORTING_PERIOD
from tests.small_shop import SMALL_SHOP
from tests.support import assert_rows_equal, collect_rows, write_data


@pytest.fixture(scope="module")
def wholesale(tmp_path_factory):
    """Write the small shop with some o1 item IDs and all o2 item IDs above MAX_BASKET_SIZE."""
    item_ids = {
        "o1": range(-2, 2 * enrichment.MAX_BASKET_SIZE),
        "o2": [9000, 9001],
        "gone": [1, 9000],
    }
    new_items = [
        {
            "order_id": order_id,
            "order_item_id": item_id,
            "product_id": f"p{item_id % 5}" if item_id % 11 else None,
            "seller_id": f"s{item_id % 3}",
            "price": abs(item_id) if item_id % 7 else None,
            "freight_value": 1,
        }
        for order_id in item_ids
        for item_id in item_ids[order_id]
    ]
    other_items = [
        item
        for item in SMALL_SHOP["raw_order_items"]
        if item["order_id"] not in item_ids
    ]
    tables = SMALL_SHOP | {"raw_order_items": other_items + new_items}
    return write_data(tmp_path_factory.mktemp("wholesale"), **tables)


def test_prejoin_preserves_items_with_null_item_id(spark, shop):
    tables = open_tables(spark, shop)
    items_df = tables[ITEMS].withColumn(
        "order_item_id", F.nullif("order_item_id", F.lit(1))
    )
    tables = tables.replace(ITEMS, items_df)
    prejoined = enrichment.prejoin_items(tables, REPORTING_PERIOD)
    for name in ("orders_fact", "monthly_revenue"):
        assert_rows_equal(
            collect_rows(MARTS[name](prejoined)), collect_rows(MARTS[name](tables))
        )
