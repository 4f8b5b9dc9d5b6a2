"""A synthetic dataset of seven orders, small enough to calculate expected results by hand.

o1 is placed exactly at the period start and has two items and two reviews. o2 is late by less
than a day. o3 has no delivery timestamp or review. o4 is delivered exactly at its estimated time.
o5 is canceled. o6 is placed exactly at the exclusive period end. o7 has no items.
"""

from __future__ import annotations

from tallyhouse.model import DELIVERED_AT, ESTIMATED_DELIVERY_AT, PURCHASED_AT


def _make_table(columns: str, *rows: tuple) -> list[dict]:
    return [dict(zip(columns.split(), row, strict=True)) for row in rows]


def _order(number: int, status: str, *date_hours: str | None) -> tuple:
    return (
        f"o{number}",
        f"c{number}",
        status,
        *(hour and f"{hour}:00:00" for hour in date_hours),
    )


SMALL_SHOP = {
    "raw_customers": _make_table(
        "customer_id customer_unique_id customer_state",
        ("c1", "u1", "SP"),
        ("c2", "u1", "SP"),
        ("c3", "u2", "RJ"),
        ("c4", "u3", "SP"),
        ("c5", "u4", "MG"),
        ("c6", "u2", "RJ"),
        ("c7", "u3", "SP"),
    ),
    "raw_orders": _make_table(
        f"order_id customer_id order_status {PURCHASED_AT} {DELIVERED_AT} {ESTIMATED_DELIVERY_AT}",
        _order(1, "delivered", "2017-01-01 00", "2017-01-08 12", "2017-01-10 00"),
        _order(2, "delivered", "2017-02-15 23", "2017-02-20 10", "2017-02-20 00"),
        _order(3, "delivered", "2017-01-20 08", None, "2017-02-01 00"),
        _order(4, "delivered", "2017-04-05 09", "2017-04-15 00", "2017-04-15 00"),
        _order(5, "canceled", "2017-02-01 10", None, "2017-02-20 00"),
        _order(6, "delivered", "2018-09-01 00", "2018-09-05 00", "2018-09-10 00"),
        _order(7, "delivered", "2017-07-01 12", "2017-07-03 12", "2017-07-10 00"),
    ),
    "raw_order_items": _make_table(
        "order_id order_item_id product_id seller_id price freight_value",
        ("o1", 1, "p1", "s1", 100, 10),
        ("o1", 2, "p2", "s2", 50, 5),
        ("o2", 1, "p1", "s1", 200, 20),
        ("o3", 1, "p3", "s2", 30, 3),
        ("o4", 1, "p2", "s1", 80, 8),
        ("o5", 1, "p1", "s1", 999, 1),
        ("o6", 1, "p1", "s2", 40, 4),
    ),
    "raw_order_reviews": _make_table(
        "review_id order_id review_score",
        ("r1", "o1", 5),
        ("r2", "o1", 3),
        ("r3", "o2", 1),
        ("r3", "o4", 4),
        ("r5", "o5", 2),
    ),
    "raw_products": _make_table(
        "product_id product_category_name",
        ("p1", "livros"),
        ("p2", "jogos"),
        ("p3", None),
    ),
    "raw_category_translation": _make_table(
        "product_category_name product_category_name_english", ("livros", "books")
    ),
    "raw_sellers": _make_table("seller_id seller_state", ("s1", "SP"), ("s2", "PR")),
}
